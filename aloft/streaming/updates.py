"""Streaming jobs over the flight change feed.

Every job reads the feed with an explicit schema, keeps its progress and
operator state in a checkpoint folder, and writes with an exactly-once sink: a
Parquet file sink (append) or ``foreachBatch`` commits keyed by the micro-batch
id, which a replayed batch rewrites identically. A job stopped at any point
and started again with the same checkpoint neither loses nor repeats a change.

Deduplication by ``update_id`` keeps one key per change in the state store for
as long as the job runs, because a repeated delivery may come arbitrarily late.
Use the RocksDB state store provider for large feeds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aloft.functions.clocks import flight_date, hhmm_minutes, utc_time_on_date
from aloft.functions.codes import change_kind, norm_code
from aloft.operators.changes import (
    apply_changes, current_flights, initial_state, latest_change_per_flight, normalize_changes,
)
from aloft.schema import flight_updates_schema
from aloft.sources.snapshots import MergeOnReadTable, SnapshotTable
from aloft.streaming.common import parquet_stream, run

LATE_AFTER_SECONDS = 7 * 24 * 3600
# Logged batches after which a merge-on-read table is compacted into a new base.
COMPACT_EVERY = 8
_MICROS_PER_DAY = 86_400_000_000


def _feed(spark: SparkSession, source: str, file_glob: str | None, max_files: int | None) -> DataFrame:
    return parquet_stream(spark, source, flight_updates_schema(), file_glob, max_files)


def dedup_updates(spark: SparkSession, source: str, output: str, checkpoint: str, file_glob: str | None = None,
                  max_files: int | None = None, available_now: bool = True):
    """Pass each change of the feed on exactly once (by ``update_id``) to a Parquet table at ``output``."""
    feed = _feed(spark, source, file_glob, max_files)
    out = (feed.dropDuplicates(["update_id"])
           .select("update_id", "flight_id", "received_at", change_kind("change_kind").alias("kind")))
    return run(lambda: out.writeStream.format("parquet").option("path", output)
               .option("checkpointLocation", checkpoint).outputMode("append"), available_now)


def update_count_events(feed: DataFrame, window: str = "1 hour") -> DataFrame:
    """Two dedup events per change: one keyed by the change, one by (window, kind, flight).

    Deduplicating both kinds of key in one pass lets a single aggregate count
    distinct changes and distinct flights per window and kind.
    """
    s = feed.select("update_id", "flight_id", F.window("received_at", window).start.alias("window_start"),
                    change_kind("change_kind").alias("kind"))
    change_key = F.concat(F.lit("u:"), F.col("update_id").cast("string"))
    flight_key = F.concat_ws("|", F.lit("f"), F.unix_micros("window_start").cast("string"), F.col("kind"),
                             F.col("flight_id").cast("string"))
    events = F.array(F.struct(change_key.alias("key"), F.lit(0).alias("is_flight")),
                     F.struct(flight_key.alias("key"), F.lit(1).alias("is_flight")))
    return s.select("window_start", "kind", F.inline(events))


def count_update_events(events: DataFrame) -> DataFrame:
    """Changes and flights per (window_start, kind) from deduplicated events."""
    return events.groupBy("window_start", "kind").agg(
        (F.count(F.lit(1)) - F.sum("is_flight")).cast("bigint").alias("changes"),
        F.sum("is_flight").cast("bigint").alias("flights"))


def update_counts_hourly(spark: SparkSession, source: str, table_root: str, checkpoint: str,
                         file_glob: str | None = None, max_files: int | None = None, available_now: bool = True):
    """Distinct changes and changed flights per hour of arrival and kind; no change is dropped as late.

    The result (one row per hour and kind, growing with calendar time, not with
    data volume) is rewritten whole each micro-batch as a snapshot of ``table_root``.
    """
    events = update_count_events(_feed(spark, source, file_glob, max_files)).dropDuplicates(["key"])
    counts = count_update_events(events)
    table = SnapshotTable(spark, table_root)

    def commit(df: DataFrame, batch_id: int) -> None:
        table.commit(df, batch_id)

    return run(lambda: counts.writeStream.outputMode("complete").foreachBatch(commit)
               .option("checkpointLocation", checkpoint), available_now)


def scheduled_departure() -> F.Column:
    """Scheduled departure: the flight date at 00:00 UTC plus the scheduled clock in minutes."""
    return utc_time_on_date(flight_date(), hhmm_minutes("crs_dep_time"))


def enrich_upserts(changes: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Upserts with carrier, scheduled time, lag after it (microseconds) and the late flag."""
    ups = changes.where(change_kind("change_kind") == "upsert")
    lag = F.unix_micros("received_at") - F.unix_micros(scheduled_departure())
    return ups.select("update_id", "flight_id", "received_at", norm_code("unique_carrier").alias("carrier"),
                      "year", "month", scheduled_departure().alias("scheduled_at"), lag.alias("lag_micros"),
                      (lag > F.lit(late_after_seconds * 1_000_000).cast("bigint")).alias("late"))


def summarize_late_upserts(enriched: DataFrame) -> DataFrame:
    """Upserts, late upserts and the largest lag (micros) per carrier and flight month."""
    return enriched.groupBy("carrier", "year", "month").agg(
        F.count(F.lit(1)).alias("upserts"), F.count(F.when(F.col("late"), 1)).alias("late"),
        F.max("lag_micros").alias("max_lag_micros"))


def late_update_audit(spark: SparkSession, source: str, audit_path: str, summary_root: str, checkpoint: str,
                      file_glob: str | None = None, max_files: int | None = None, available_now: bool = True):
    """Write each late upsert to an audit table as it arrives, and keep per-carrier-month counts.

    Two queries share the source: the audit appends late upserts through the
    exactly-once file sink; the summary aggregates all upserts and rewrites
    its small result as a snapshot each micro-batch.
    """
    enriched = enrich_upserts(_feed(spark, source, file_glob, max_files).dropDuplicates(["update_id"]))
    audit = run(lambda: enriched.where("late").writeStream.format("parquet").option("path", audit_path)
                .option("checkpointLocation", f"{checkpoint}/audit").outputMode("append"), available_now)
    table = SnapshotTable(spark, summary_root)

    def commit(df: DataFrame, batch_id: int) -> None:
        table.commit(df, batch_id)

    summary = run(lambda: summarize_late_upserts(enriched).writeStream.outputMode("complete")
                  .foreachBatch(commit).option("checkpointLocation", f"{checkpoint}/summary"), available_now)
    return audit, summary


def late_update_report(spark: SparkSession, summary_root: str) -> DataFrame:
    """The latest summary as the report: lag in whole days, rounded down."""
    s = SnapshotTable(spark, summary_root).read()
    return s.select("carrier", "year", "month", "upserts", "late",
                    F.floor(F.col("max_lag_micros") / _MICROS_PER_DAY).cast("bigint").alias("max_lag_days"))


_STATE_SCHEMA = T.StructType([
    T.StructField("flight_id", T.LongType()), T.StructField("kind", T.StringType()),
    T.StructField("update_id", T.LongType()), T.StructField("received_at", T.TimestampType()),
    T.StructField("arr_delay", T.DoubleType()), T.StructField("cancelled", T.IntegerType()),
    T.StructField("changes", T.LongType()),
])


def flight_state_table(spark: SparkSession, root: str) -> MergeOnReadTable:
    """The latest-state table: a base plus a log of the rows each micro-batch emitted.

    Every emitted row carries the whole state of its flight so far, so a read
    keeps, per flight, the row of the latest batch that emitted it.
    """
    def latest_rows(logged: DataFrame) -> DataFrame:
        cols = [f.name for f in _STATE_SCHEMA.fields]
        return (logged.groupBy("flight_id").agg(F.max(F.struct("_batch", *cols)).alias("r"))
                .select(*[F.col(f"r.{c}").alias(c) for c in cols]))

    def replace_rows(base: DataFrame, rows: DataFrame) -> DataFrame:
        return base.join(rows.select("flight_id"), "flight_id", "left_anti").unionByName(rows)

    return MergeOnReadTable(spark, root, apply=replace_rows, reduce=latest_rows)


def latest_flight_state(spark: SparkSession, source: str, table_root: str, checkpoint: str,
                        file_glob: str | None = None, max_files: int | None = None, available_now: bool = True,
                        compact_every: int = COMPACT_EVERY):
    """Keep the latest known state of every changed flight in an upserted table.

    Per flight the streaming aggregate holds the winning change (greatest
    received_at, then update_id - so an older change read later loses) and
    the number of distinct changes. Each micro-batch emits the flights it
    changed and logs those rows under its batch id (a replay rewrites the same
    entry), so a batch costs what it emits, not the size of the table;
    every ``compact_every`` batches the log is folded into a new base.
    """
    changes = (_feed(spark, source, file_glob, max_files).dropDuplicates(["update_id"])
               .select("flight_id", "update_id", "received_at", change_kind("change_kind").alias("kind"),
                       "arr_delay", "cancelled"))
    state = changes.groupBy("flight_id").agg(
        F.max(F.struct("received_at", "update_id", "kind", "arr_delay", "cancelled")).alias("w"),
        F.count(F.lit(1)).alias("changes"))
    table = flight_state_table(spark, table_root)
    if not table.exists():
        table.create(spark.createDataFrame([], _STATE_SCHEMA))

    def upsert(df: DataFrame, batch_id: int) -> None:
        if df.isEmpty():
            return
        rows = df.select("flight_id", "w.kind", "w.update_id", "w.received_at", "w.arr_delay", "w.cancelled",
                         "changes", F.lit(batch_id).cast("bigint").alias("_batch"))
        table.append(rows, batch_id)
        if table.pending_batches() >= compact_every:
            table.compact()

    return run(lambda: state.writeStream.outputMode("update").foreachBatch(upsert)
               .option("checkpointLocation", checkpoint), available_now)


def flights_table(spark: SparkSession, root: str) -> MergeOnReadTable:
    """The merged flights table: a versioned base plus a log of normalised changes."""
    return MergeOnReadTable(spark, root, apply=apply_changes, reduce=latest_change_per_flight)


def merge_updates_stream(spark: SparkSession, source: str, table_root: str, checkpoint: str,
                         initial_flights: DataFrame | None = None, file_glob: str | None = None,
                         max_files: int | None = None, available_now: bool = True,
                         compact_every: int = COMPACT_EVERY):
    """Merge the change feed into the flights table one micro-batch at a time.

    Each micro-batch appends its changes to the table's change log under its
    batch id (a narrow write, no shuffle), so its cost grows with the batch
    and not with the table; a replayed batch rewrites the same log entry.
    Reading reduces the logged changes to the winning change per flight.
    Every ``compact_every`` logged batches the changes are folded into a new
    base. The table keeps per flight the version of the change
    applied last and a tombstone for deletes, so a change that is not newer
    than the applied one is ignored: repeated deliveries, arrival order and
    restarts do not change the end state, which equals the batch merge.
    """
    table = flights_table(spark, table_root)
    if not table.exists():
        if initial_flights is None:
            raise ValueError("a new flights table needs its initial flights")
        table.create(initial_state(initial_flights))
    feed = _feed(spark, source, file_glob, max_files)

    def merge(df: DataFrame, batch_id: int) -> None:
        if df.isEmpty():
            return
        table.append(normalize_changes(df), batch_id)
        if table.pending_batches() >= compact_every:
            table.compact()

    return run(lambda: feed.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint),
               available_now)


def merged_flights(spark: SparkSession, table_root: str) -> DataFrame:
    """Live rows of a merged flights table with the id of the change applied last."""
    state = flights_table(spark, table_root).read()
    live = state.where(~F.col("_deleted"))
    return live.select("flight_id", "arr_delay", "cancelled", F.col("_update_id").alias("last_update_id"))


def merged_flight_records(spark: SparkSession, table_root: str) -> DataFrame:
    """Live rows of a merged flights table in the flight_records layout."""
    return current_flights(flights_table(spark, table_root).read())
