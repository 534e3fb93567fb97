"""Order-dependent row logic within groups of any size: successors and sessions.

A window over ``partitionBy(group)`` (or a session window keyed by the group)
hands every group to one task, so a single hot group (one aircraft carrying a
third of all rows, say) would run on one core however large the cluster. Here
rows are instead range-partitioned on the whole order key ``group + order``:
the range bounds cut through a hot group as easily as between groups, and
every task gets a similar share of rows.

Inside each range partition, already sorted, the order-dependent step runs
over Arrow batches with vectorised compute (no per-row Python). Only the rows
at the start or end of a partition need a neighbour from another partition;
those come from small tables with one row per partition, whose size is bounded
by the partition count, so they are broadcast to the final stitch.

The result of the in-partition step is checkpointed once to the session's
checkpoint folder: the edge tables and the stitch then read the same rows,
and the lineage before the sort is cut, so a lost executor does not repeat
the shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StructField, StructType

from aloft.plans.workspace import checkpoint_root

_PID = "_range_partition"
_IS_FIRST = "_partition_first"
_IS_LAST = "_partition_last"
_EDGE = "_edge"
_OPEN = "_open_run"


def _same(a, b):
    """Null-safe equality: two nulls are the same group, as in ``partitionBy``."""
    eq = pc.or_kleene(pc.equal(a, b), pc.and_(pc.is_null(a), pc.is_null(b)))
    return pc.fill_null(eq, False)


def _same_group(cur: pa.Table, other: pa.Table, group: list[str]):
    same = None
    for g in group:
        s = _same(cur.column(g), other.column(g))
        same = s if same is None else pc.and_(same, s)
    return same


def _flags(n: int, first: bool, last: bool) -> dict[str, pa.Array]:
    is_first = np.zeros(n, dtype=bool)
    is_last = np.zeros(n, dtype=bool)
    if n:
        is_first[0] = first
        is_last[-1] = last
    return {_IS_FIRST: pa.array(is_first), _IS_LAST: pa.array(is_last)}


def _out_struct(df: DataFrame, extra: list[StructField]) -> StructType:
    return StructType([*df.schema.fields, StructField(_PID, IntegerType(), False), *extra,
                       StructField(_IS_FIRST, BooleanType(), False), StructField(_IS_LAST, BooleanType(), False)])


def _in_ranges(df: DataFrame, keys: list[str], partitions: int | None, fn, out_struct: StructType) -> DataFrame:
    """Range-partition and sort ``df`` on ``keys``, run ``fn`` over each partition's Arrow batches, checkpoint."""
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
            .withColumn(_PID, F.spark_partition_id())
            .mapInArrow(fn, out_struct)
            .checkpoint(eager=True))


# --- successor ------------------------------------------------------------------

def _shift_partition(group: list[str], carry: list[str], prefix: str):
    """Arrow function: each row with its successor inside one sorted partition."""

    def emit(cur: pa.Table, nxt: pa.Table | None, first: bool, last: bool) -> pa.Table:
        n = cur.num_rows
        cols = {name: cur.column(name) for name in cur.column_names}
        same = None if nxt is None else _same_group(cur, nxt, group)
        for c in carry:
            nulls = pa.nulls(n, cur.schema.field(c).type)
            cols[prefix + c] = nulls if nxt is None else pc.if_else(same, nxt.column(c), nulls)
        cols.update(_flags(n, first, last))
        return pa.table(cols)

    def run(batches):
        held = None
        first = True
        for batch in batches:
            table = pa.Table.from_batches([batch])
            if held is not None:
                table = pa.concat_tables([held, table])
            if table.num_rows == 0:
                continue
            k = table.num_rows - 1
            held = table.slice(k)
            if k:
                yield from emit(table.slice(0, k), table.slice(1), first, False).to_batches()
                first = False
        if held is not None:
            yield from emit(held, None, first, True).to_batches()

    return run


def with_successor(df: DataFrame, group: list[str], order: list[str], carry: list[str],
                   prefix: str = "next_", partitions: int | None = None) -> DataFrame:
    """``df`` with ``prefix + c`` for each ``c`` in ``carry``: the value of the next row of its group.

    Rows of a group are ordered by ``order`` ascending, nulls first; ``group +
    order`` must identify a row. The last row of each group gets nulls. The
    same result as ``F.lead(c).over(Window.partitionBy(*group).orderBy(*order))``,
    without sending a group to a single task.
    """
    keys = [*group, *order]
    types = {f.name: f.dataType for f in df.schema.fields}
    out_struct = _out_struct(df, [StructField(prefix + c, types[c], True) for c in carry])
    ranged = _in_ranges(df, keys, partitions, _shift_partition(group, carry, prefix), out_struct)

    # The first row of every non-empty partition (one row per partition), keyed by the partition before it.
    edge_cols = [*keys, *[c for c in carry if c not in keys]]
    firsts = (ranged.where(F.col(_IS_FIRST))
              .select(F.lag(_PID).over(Window.orderBy(_PID)).alias(_PID), F.struct(*edge_cols).alias(_EDGE))
              .where(F.col(_PID).isNotNull()))

    stitched = ranged.join(F.broadcast(firsts), _PID, "left")
    same = F.lit(True)
    for g in group:
        same = same & F.col(_EDGE)[g].eqNullSafe(F.col(g))
    at_edge = F.col(_IS_LAST) & F.col(_EDGE).isNotNull() & same
    nexts = [F.when(at_edge, F.col(_EDGE)[c]).otherwise(F.col(prefix + c)).alias(prefix + c) for c in carry]
    return stitched.select(*df.columns, *nexts)


# --- segments and sessions ------------------------------------------------------

def _segment_partition(group: list[str], label: str, breaks, out_name: str):
    """Arrow function: the label of the first row of each row's segment inside one sorted partition.

    A row starts a segment when its group differs from the previous row's or
    ``breaks(cur, prev)`` (two aligned Arrow tables, each row with the row
    before it) is true. The partition's first row starts a segment only
    provisionally: it and the rows after it up to the next real start
    (flagged ``_open_run``) may continue a segment of the previous partition,
    which the stitch settles.
    """

    def run(batches):
        prev = None        # the last row seen in this partition, as a one-row table
        start = None       # label of the segment in effect after the last row seen
        open_run = True    # still inside the partition's first, provisional run
        pending = None     # the last emitted table is held back to flag the partition's last row
        for batch in batches:
            table = pa.Table.from_batches([batch])
            n = table.num_rows
            if n == 0:
                continue
            first = prev is None
            shifted = table.slice(0, 1) if first else prev
            if n > 1:
                shifted = pa.concat_tables([shifted, table.slice(0, n - 1)])
            same = np.asarray(_same_group(table, shifted, group))
            is_start = ~same | np.asarray(pc.fill_null(breaks(table, shifted), False))
            if first:
                is_start[0] = False
                start = table.column(label)[0]
            idx = np.maximum.accumulate(np.where(is_start, np.arange(n), -1))
            labels = table.column(label).take(pa.array(np.maximum(idx, 0)))
            labels = pc.if_else(pa.array(idx >= 0), labels, pa.repeat(start, n))
            opened = (idx < 0) & open_run
            open_run = bool(opened[-1])
            start = labels[n - 1]
            prev = table.slice(n - 1)
            cols = {name: table.column(name) for name in table.column_names}
            cols[out_name] = labels
            cols[_OPEN] = pa.array(opened)
            cols.update(_flags(n, first, False))
            if pending is not None:
                yield from pending.to_batches()
            pending = pa.table(cols)
        if pending is not None:
            last = np.zeros(pending.num_rows, dtype=bool)
            last[-1] = True
            i = pending.schema.get_field_index(_IS_LAST)
            yield from pending.set_column(i, _IS_LAST, pa.array(last)).to_batches()

    return run


def _with_segment_start(df: DataFrame, group: list[str], order: list[str], label: str, breaks,
                        breaks_at_edge, needs: list[str], out_name: str, partitions: int | None) -> DataFrame:
    keys = [*group, *order]
    out_struct = _out_struct(df, [StructField(out_name, df.schema[label].dataType, True),
                                  StructField(_OPEN, BooleanType(), False)])
    ranged = _in_ranges(df, keys, partitions, _segment_partition(group, label, breaks, out_name), out_struct)

    # One row per non-empty partition: does its first row continue the previous partition's
    # last segment, and which segment is in effect at its end if the partition settles that itself.
    fields = list(dict.fromkeys([*group, *needs]))
    firsts = ranged.where(F.col(_IS_FIRST)).select(_PID, F.struct(*fields).alias("f"))
    lasts = ranged.where(F.col(_IS_LAST)).select(_PID, F.struct(*fields).alias("l"),
                                                 F.col(_OPEN).alias("l_open"), F.col(out_name).alias("l_start"))
    w = Window.orderBy(_PID)
    prev_last = F.lag("l").over(w)
    same = F.lit(True)
    for g in group:
        same = same & F.col("f")[g].eqNullSafe(prev_last[g])
    cont = F.coalesce(same & ~F.coalesce(breaks_at_edge(F.col("f"), prev_last), F.lit(False)), F.lit(False))
    edges = firsts.join(lasts, _PID).withColumn("cont", cont)
    settled = F.when(~F.col("l_open") | ~F.col("cont"), F.struct(F.col("l_start").alias("v")))
    carried = F.last(settled, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1))
    edges = edges.select(_PID, F.when(F.col("cont"), carried).alias("_carried"))

    stitched = ranged.join(F.broadcast(edges), _PID, "left")
    start = F.when(F.col(_OPEN) & F.col("_carried").isNotNull(), F.col("_carried.v")).otherwise(F.col(out_name))
    return stitched.select(*df.columns, start.alias(out_name))


def with_segment_start(df: DataFrame, group: list[str], order: list[str], starts: str, label: str,
                       out_name: str = "segment", partitions: int | None = None) -> DataFrame:
    """``df`` with ``out_name``: the ``label`` of the first row of the segment each row belongs to.

    Rows of a group are taken in ``order`` (ascending, nulls first; ``group +
    order`` must identify a row). A row begins a new segment when it is the
    first of its group or its boolean column ``starts`` is true. With a unique
    ``label`` (the row id), ``(group, out_name)`` identifies a segment, the
    same as a running count of ``starts`` over the group, computed without
    sending a group to a single task.
    """
    return _with_segment_start(
        df, group, order, label,
        breaks=lambda cur, prev: cur.column(starts),
        breaks_at_edge=lambda first, last: first[starts],
        needs=[starts], out_name=out_name, partitions=partitions)


def with_session_start(df: DataFrame, group: list[str], time: str, gap_seconds: int,
                       out_name: str = "session_start", partitions: int | None = None) -> DataFrame:
    """``df`` with ``out_name``: the start of the session each row belongs to.

    Rows of a group are taken in ``time`` order (a non-null timestamp); a row
    more than ``gap_seconds`` after the previous row of its group starts a new
    session, whose start is that row's time. These are the sessions of Spark's
    ``session_window`` with a gap one microsecond longer, found without sending
    a group to a single task, so the caller can aggregate per
    ``(group, session_start)`` with map-side partial aggregation.
    """
    gap_us = gap_seconds * 1_000_000

    def breaks(cur: pa.Table, prev: pa.Table):
        t = pc.cast(cur.column(time), pa.int64())
        p = pc.cast(prev.column(time), pa.int64())
        return pc.greater(pc.subtract(t, p), gap_us)

    return _with_segment_start(
        df, group, [time], time, breaks,
        breaks_at_edge=lambda first, last: F.unix_micros(first[time]) - F.unix_micros(last[time]) > gap_us,
        needs=[time], out_name=out_name, partitions=partitions)
