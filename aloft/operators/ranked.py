"""Exact values by rank, without sorting the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 4096


def value_at_rank(rows: DataFrame, column: str, rank: int, few: int = 10_000) -> float | None:
    """The ``rank``-th smallest value (from 1, repeated ones kept) of a double column; null if there is none.

    Each pass counts the values of the range left in equal buckets and goes on
    with the bucket that holds the rank, until it holds one value or ``few``
    rows, which are then sorted here. Cache ``rows`` if they are costly.
    """
    value = F.col(column)
    n, low, high = rows.agg(F.count(value), F.min(value), F.max(value)).first()
    if not 0 < rank <= n:
        return None
    while low < high and n > few:
        place = F.least(F.floor((value - low) / (high - low) * BUCKETS), F.lit(BUCKETS - 1))
        buckets = rows.where(value.between(low, high)).groupBy(place.alias("place")).agg(F.count(value), F.min(value), F.max(value))
        for _, n, low, high in sorted(buckets.collect()):
            if rank <= n:
                break
            rank -= n
    if low == high:
        return low
    return sorted(r[0] for r in rows.where(value.between(low, high)).select(value).collect())[rank - 1]
