"""Comparing the distribution of model features between two tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aloft.operators.cleaning import drop_cancelled
from aloft.operators.examples import feature_value
from aloft.schema import FEATURE_COLUMNS


def feature_drift(flights: DataFrame, requests: DataFrame, features: list[str] = FEATURE_COLUMNS) -> DataFrame:
    """Missing shares, means and the largest gap between the distributions of each feature.

    ``max_gap`` is the exact Kolmogorov-Smirnov distance. Rows are counted per
    distinct value before the running sums, so these see minutes and miles, not
    flights.
    """

    def values(rows: DataFrame, training: int) -> DataFrame:
        each = F.array(*(F.struct(F.lit(f).alias("feature"), feature_value(f).alias("value"), F.col(f).isNull().alias("missing")) for f in features))
        return rows.select(F.inline(each)).withColumn("training", F.lit(training))

    sides = {"train": F.col("training") == 1, "request": F.col("training") == 0}
    both = values(drop_cancelled(flights), 1).unionByName(values(requests, 0))
    counted = both.groupBy("feature", "value").agg(
        *(F.count_if(side).alias(f"{s}_rows") for s, side in sides.items()),
        *(F.count_if(side & F.col("missing")).alias(f"{s}_nulls") for s, side in sides.items()))
    whole = Window.partitionBy("feature")
    upto = whole.orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    share = {s: F.try_divide(F.sum(f"{s}_rows").over(upto), F.sum(f"{s}_rows").over(whole)) for s in sides}
    gaps = counted.withColumn("gap", F.abs(share["train"] - share["request"]))
    total = {s: F.sum(f"{s}_rows") for s in sides}
    return gaps.groupBy("feature").agg(
        *(F.try_divide(F.sum(f"{s}_nulls"), total[s]).alias(f"{s}_missing") for s in sides),
        *(F.try_divide(F.sum(F.col("value") * F.col(f"{s}_rows")), total[s]).alias(f"{s}_mean") for s in sides),
        F.max("gap").alias("max_gap"))
