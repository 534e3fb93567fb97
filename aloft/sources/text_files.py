"""Reading text files by path, with the position of every line in its file.

Spark cuts large files into blocks that different tasks read, so no task knows
how many lines lie before its own. The lines of each block are counted first;
the sums of those counts then turn places in a block into line numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aloft.plans.workspace import new_folder


def read_text(spark: SparkSession, path: str, source: str = "text") -> DataFrame:
    """The text files at ``path``; values in folder names stay text, so that a file named ``007`` keeps its name."""
    setting = "spark.sql.sources.partitionColumnTypeInference.enabled"
    saved = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        return spark.read.format(source).load(path)
    finally:
        spark.conf.set(setting, saved)


def file_names(files: DataFrame) -> list[Column]:
    """``source_file`` and ``file``, the path, of each row.

    ``source_file`` is the partition column of that name, if the folder has
    one, and else the file's path.
    """
    name = F.col("source_file") if "source_file" in files.columns else F.col("_metadata.file_path")
    return [name.cast("string").alias("source_file"), F.col("_metadata.file_path").alias("file")]


def read_new_text(spark: SparkSession, path: str, loaded: DataFrame) -> DataFrame:
    """The text files at ``path`` whose ``source_file`` is not in ``loaded``; the others are not opened."""
    listed = read_text(spark, path, "binaryFile")  # one row per file; contents are read only if selected
    new = listed.select(*file_names(listed)).join(loaded, "source_file", "left_anti")
    return read_text(spark, path).where(F.col("_metadata.file_path").isin([r.file for r in new.collect()]))


def placed_lines(files: DataFrame) -> DataFrame:
    """``source_file``, ``file``, ``block`` and ``line`` of a batch or streaming text source; see :func:`file_names`."""
    return files.select(*file_names(files), F.col("_metadata.file_block_start").alias("block"), F.col("value").alias("line"))


@contextmanager
def numbered_lines(placed: DataFrame) -> Iterator[DataFrame]:
    """``source_file``, ``line_no`` (from 1, counting every line of the file) and ``line``.

    The lines are kept on the executors' disks while the context is open: both
    passes must see the input cut in the same way.
    """
    spark = placed.sparkSession
    rows = placed.withColumn("at", F.monotonically_increasing_id()).persist(StorageLevel.DISK_ONLY)
    try:
        blocks = rows.groupBy("file", "block").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("lines"))
        earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
        before = F.coalesce(F.sum("lines").over(earlier), F.lit(0))
        path = new_folder(spark, "text-blocks")
        blocks.select("file", "block", (before + 1 - F.col("first")).alias("shift")).write.parquet(path)
        # one row per block; its size on disk tells Spark whether to broadcast it
        numbered = rows.join(spark.read.parquet(path), ["file", "block"])
        yield numbered.select("source_file", (F.col("at") + F.col("shift")).alias("line_no"), "line")
    finally:
        rows.unpersist()
