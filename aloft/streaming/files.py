"""Ingest on-time text files as they land in a folder.

Files land under ``<watch>/source_file=<name>/``. Each micro-batch classifies
its lines once and writes them once: valid lines as typed flights, the others to
a quarantine. The file source records every processed file in the checkpoint,
and the write goes to a folder named by the micro-batch id that a replay
overwrites, so a file's lines land exactly once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aloft.schema import ONTIME_COLUMNS
from aloft.sources import lines as L
from aloft.sources.text_files import numbered_lines, placed_lines
from aloft.streaming.common import run

LANDED_SCHEMA = T.StructType([T.StructField("value", T.StringType()), T.StructField("source_file", T.StringType())])


def ingest_files(spark: SparkSession, watch_dir: str, landed_root: str, checkpoint: str,
                 max_files: int | None = None, available_now: bool = True):
    """Append the lines of new files to ``landed_root``; see :func:`landed_flights` and :func:`quarantined_lines`."""
    reader = spark.readStream.schema(LANDED_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", int(max_files))

    def land(batch: DataFrame, batch_id: int) -> None:
        with numbered_lines(batch) as numbered:
            L.landing_rows(numbered).write.partitionBy("outcome").mode("overwrite").parquet(f"{landed_root}/batch={batch_id}")

    # each landed file has a folder of its own, which Spark would list in a task of its own
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    saved = spark.conf.get(setting)
    spark.conf.set(setting, spark.sparkContext.defaultParallelism)
    try:
        placed = placed_lines(reader.text(watch_dir))
        return run(lambda: placed.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint),
                   available_now)
    finally:
        spark.conf.set(setting, saved)


def landed_flights(spark: SparkSession, landed_root: str) -> DataFrame:
    """All typed flights that a file-ingest job has written."""
    landed = spark.read.parquet(landed_root).where(F.col("outcome") == "flights")
    return landed.select("source_file", "line_no", *ONTIME_COLUMNS)


def quarantined_lines(spark: SparkSession, landed_root: str) -> DataFrame:
    """All malformed lines that a file-ingest job has set aside, with their reason."""
    landed = spark.read.parquet(landed_root).where(F.col("outcome") == "quarantine")
    return landed.select("source_file", "line_no", "line", "reason")
