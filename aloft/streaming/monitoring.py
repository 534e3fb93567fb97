"""Error of a saved model on flights that it was not trained on, as their actual delays arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aloft.functions.codes import change_kind
from aloft.operators import examples
from aloft.operators.cleaning import drop_cancelled
from aloft.operators.mllib import load_model
from aloft.schema import FEATURE_COLUMNS, flight_updates_schema
from aloft.streaming.common import parquet_stream, run

SUMS = "day date, changes long, error double, absolute double, squared double"


def landed_flights(changes: DataFrame) -> DataFrame:
    """Upserts of flown flights whose actual arrival delay is known."""
    return drop_cancelled(changes).where((change_kind("change_kind") == "upsert") & F.col("arr_delay").isNotNull())


def without_known(changes: DataFrame, known: DataFrame) -> DataFrame:
    """The changes whose flight is not in ``known``.

    ``known`` may be far larger than the changes. It is first reduced to the
    flights that change, so Spark can broadcast a small batch to it instead of
    shuffling it.
    """
    hit = known.select("flight_id").join(changes.select("flight_id"), "flight_id", "left_semi")
    return changes.join(hit, "flight_id", "left_anti")


def error_sums(changes: DataFrame, model) -> DataFrame:
    """Per UTC day of arrival: the number of changes and the sums from which their error follows."""
    utc_day = F.date_from_unix_date(F.floor(F.unix_seconds("received_at") / 86_400).cast("int"))
    rows = changes.select(utc_day.alias("day"),
                          F.col("arr_delay").cast("double").alias("actual"),
                          *[examples.feature_value(f).alias(f) for f in FEATURE_COLUMNS])
    error = F.col("prediction") - F.col("actual")
    return model.transform(examples.assemble_features(rows)).groupBy("day").agg(
        F.count(F.lit(1)).alias("changes"), F.sum(error).alias("error"), F.sum(F.abs(error)).alias("absolute"),
        F.sum(error * error).alias("squared"))


def monitor_model_error(spark: SparkSession, source: str, model_path: str, trained_on: DataFrame, output: str,
                        checkpoint: str, file_glob: str | None = None, max_files: int | None = None,
                        available_now: bool = True):
    """Score each new flight of the change feed with a saved model and keep the sums of its errors under ``output``.

    Flights in ``trained_on`` are left out. A repeated delivery counts once. Each
    micro-batch writes its own sums under its id, which a replay after a restart
    overwrites, so no change counts twice; no change is dropped as late.
    """
    model = load_model(model_path)
    feed = parquet_stream(spark, source, flight_updates_schema(), file_glob, max_files)
    landed = landed_flights(feed.dropDuplicates(["update_id"]))
    # no sums yet, so that a report of a feed without changes is an empty one
    spark.createDataFrame([], SUMS).write.mode("overwrite").parquet(f"{output}/batch=-1")

    def add(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            error_sums(without_known(batch, trained_on), model).write.mode("overwrite").parquet(f"{output}/batch={batch_id}")
        finally:
            batch.unpersist()

    return run(lambda: landed.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint), available_now)


def model_error_report(spark: SparkSession, output: str) -> DataFrame:
    """Changes, mean error (prediction less actual delay), MAE and RMSE per day, from the sums kept under ``output``."""
    sums = spark.read.parquet(output).groupBy("day").agg(*[F.sum(c).alias(c) for c in ("changes", "error", "absolute", "squared")])
    return sums.select("day", "changes", (F.col("error") / F.col("changes")).alias("mean_error"),
                       (F.col("absolute") / F.col("changes")).alias("mae"), F.sqrt(F.col("squared") / F.col("changes")).alias("rmse"))
