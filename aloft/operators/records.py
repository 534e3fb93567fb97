"""Data-quality operators on typed flight records: profiling and re-deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aloft.functions.codes import norm_code
from aloft.schema import ONTIME_COLUMNS, TEXT_COLUMNS


def flight_quality_report(flights: DataFrame) -> DataFrame:
    """One row per column: rows, nulls and, for text columns, empty, padded and not-upper counts.

    All counts come from one aggregate over the table; the wide result row is
    then unpivoted into one row per column.
    """
    cols = flights.columns
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in cols:
        aggs.append(F.count(F.when(F.col(c).isNull(), 1)).alias(f"{c}__nulls"))
        if c in TEXT_COLUMNS:
            t = F.trim(F.col(c))
            aggs.append(F.count(F.when(t == "", 1)).alias(f"{c}__empty"))
            aggs.append(F.count(F.when((t != "") & (t != F.col(c)), 1)).alias(f"{c}__padded"))
            aggs.append(F.count(F.when(F.upper(F.col(c)) != F.col(c), 1)).alias(f"{c}__not_upper"))
    wide = flights.agg(*aggs)
    null_long = F.lit(None).cast("bigint")
    rows = []
    for c in cols:
        text = c in TEXT_COLUMNS
        rows.append(F.struct(
            F.lit(c).alias("column"), F.col("_rows").alias("rows"), F.col(f"{c}__nulls").alias("nulls"),
            (F.col(f"{c}__empty") if text else null_long).alias("empty"),
            (F.col(f"{c}__padded") if text else null_long).alias("padded"),
            (F.col(f"{c}__not_upper") if text else null_long).alias("not_upper"),
        ))
    return wide.select(F.inline(F.array(*rows)))


def dedup_flight_records(flights: DataFrame, fields: list[str] = ONTIME_COLUMNS) -> DataFrame:
    """One row per distinct record (all 29 fields equal, nulls equal): smallest flight_id and copies.

    ``min`` and ``count`` combine map-side, so even a group of copies holding a
    large share of all rows is reduced inside each task before the shuffle.
    """
    return (flights.groupBy(*fields)
            .agg(F.min("flight_id").alias("flight_id"), F.count(F.lit(1)).alias("copies"))
            .select("flight_id", "copies"))


def dedup_flight_rows(flights: DataFrame, fields: list[str] = ONTIME_COLUMNS) -> DataFrame:
    """The flight records with re-delivered copies removed (the copy with the smallest flight_id stays)."""
    keep = dedup_flight_records(flights, fields).select("flight_id")
    return flights.join(keep, on="flight_id", how="left_semi")


def conflicting_flight_versions(flights: DataFrame, fields: list[str] = ONTIME_COLUMNS) -> DataFrame:
    """Natural keys delivered in two or more differing versions, with row and version counts.

    First the distinct versions are formed (rows per distinct 29-field record),
    then versions are folded per natural key; both steps aggregate map-side.
    """
    versions = flights.groupBy(*fields).agg(F.count(F.lit(1)).alias("_rows"))
    key = [F.col("year"), F.col("month"), F.col("day_of_month"), norm_code("unique_carrier").alias("carrier"),
           F.col("flight_num"), norm_code("origin").alias("origin"), F.col("crs_dep_time")]
    out = (versions.groupBy(*key)
           .agg(F.sum("_rows").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("versions"),
                F.min("arr_delay").alias("min_arr_delay"), F.max("arr_delay").alias("max_arr_delay")))
    return out.where(F.col("versions") >= 2)
