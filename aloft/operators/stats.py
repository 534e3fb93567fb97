"""Descriptive statistics of the model variables, each in one aggregate pass.

The wide aggregate row is unpivoted on Spark with ``inline`` of an array of
structs, so the result stays a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aloft.operators.linear import moments_frame


def feature_summary(examples: DataFrame, variables: list[str]) -> DataFrame:
    """Per variable: n, mean, population standard deviation, min, max and number of zeros."""
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, v in enumerate(variables):
        c = F.col(v).cast("double")
        aggs += [F.avg(c).alias(f"mean_{i}"), F.stddev_pop(c).alias(f"sd_{i}"), F.min(c).alias(f"min_{i}"),
                 F.max(c).alias(f"max_{i}"), F.count(F.when(c == 0, 1)).alias(f"zeros_{i}")]
    wide = examples.agg(*aggs)
    rows = [F.struct(F.lit(v).alias("column"), F.col("n").alias("n"), F.col(f"mean_{i}").alias("mean"),
                     F.col(f"sd_{i}").alias("stddev_pop"), F.col(f"min_{i}").alias("min"),
                     F.col(f"max_{i}").alias("max"), F.col(f"zeros_{i}").alias("zeros"))
            for i, v in enumerate(variables)]
    return wide.select(F.inline(F.array(*rows)))


def _pair(i: int, j: int) -> tuple[int, int]:
    return (i, j) if i <= j else (j, i)


def feature_correlation(examples: DataFrame, variables: list[str]) -> DataFrame:
    """Pearson correlation of every ordered pair of variables (symmetric, unit diagonal).

    Null when either variable is constant.
    """
    wide = moments_frame(examples, variables)
    k = len(variables)
    rows = []
    for i in range(k):
        for j in range(k):
            a, b = _pair(i, j)
            sd_a = F.sqrt(F.col(f"cov_{i}_{i}"))
            sd_b = F.sqrt(F.col(f"cov_{j}_{j}"))
            if i == j:
                corr = F.when(sd_a > 0, F.lit(1.0))
            else:
                corr = F.when((sd_a > 0) & (sd_b > 0), F.col(f"cov_{a}_{b}") / (F.sqrt(F.col(f"cov_{a}_{a}"))
                                                                              * F.sqrt(F.col(f"cov_{b}_{b}"))))
            rows.append(F.struct(F.lit(variables[i]).alias("a"), F.lit(variables[j]).alias("b"),
                                 corr.cast("double").alias("correlation")))
    return wide.select(F.inline(F.array(*rows)))


def pair_moments(examples: DataFrame, variables: list[str]) -> DataFrame:
    """Per ordered pair: n, both means, population covariance and raw mean of the product."""
    wide = moments_frame(examples, variables)
    k = len(variables)
    rows = []
    for i in range(k):
        for j in range(k):
            a, b = _pair(i, j)
            rows.append(F.struct(F.lit(variables[i]).alias("a"), F.lit(variables[j]).alias("b"),
                                 F.col("n").alias("n"), F.col(f"mean_{i}").alias("mean_a"),
                                 F.col(f"mean_{j}").alias("mean_b"), F.col(f"cov_{a}_{b}").alias("cov_pop"),
                                 F.col(f"raw_{a}_{b}").alias("raw")))
    return wide.select(F.inline(F.array(*rows)))
