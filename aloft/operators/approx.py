"""Approximate aggregates: sketches that keep per-group state small and bounded.

Distinct counts use HyperLogLog++ and quantiles use Greenwald-Khanna sketches,
both merged map-side, so a hub that holds a large share of all rows costs one
small sketch per task instead of a shuffle of its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aloft.functions.codes import clean_tail, flag_not_one, norm_code

# Relative standard deviation of the distinct-count sketches.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketches: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_delay_quantiles_by_carrier(flights: DataFrame, rsd_accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile of arrival delay per carrier over arrived flights."""
    arrived = flag_not_one("cancelled") & flag_not_one("diverted") & F.col("arr_delay").isNotNull()
    q = F.percentile_approx("arr_delay", [0.5, 0.9, 0.99], rsd_accuracy)
    out = (flights.where(arrived)
           .groupBy(norm_code("unique_carrier").alias("carrier"))
           .agg(F.count(F.lit(1)).alias("flights"), q.alias("q")))
    return out.select("carrier", "flights", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                      F.col("q")[2].alias("p99"))


def approx_taxi_out_percentiles_by_origin(flights: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median and 95th percentile taxi-out per origin airport."""
    q = F.percentile_approx("taxi_out", [0.5, 0.95], accuracy)
    out = (flights.where(flag_not_one("cancelled") & F.col("taxi_out").isNotNull())
           .groupBy(norm_code("origin").alias("origin"))
           .agg(F.count(F.lit(1)).alias("flights"), q.alias("q")))
    return out.select("origin", "flights", F.col("q")[0].cast("int").alias("p50"),
                      F.col("q")[1].cast("int").alias("p95"))


def approx_distinct_tails_by_carrier(flights: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate number of distinct usable tail numbers per carrier and year."""
    df = flights.select(norm_code("unique_carrier").alias("carrier"), "year", clean_tail("tail_num").alias("tail"))
    return (df.where(F.col("tail").isNotNull()).groupBy("carrier", "year")
            .agg(F.approx_count_distinct("tail", rsd).alias("tails")))


def approx_distinct_destinations_by_origin(flights: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Flights and approximate number of distinct destinations per origin, cancelled flights left out."""
    return (flights.where(flag_not_one("cancelled"))
            .groupBy(norm_code("origin").alias("origin"))
            .agg(F.count(F.lit(1)).alias("flights"),
                 F.approx_count_distinct(norm_code("dest"), rsd).alias("destinations")))


def approx_top_origins(flights: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest origin airports by departures (cancelled flights left out).

    Counting per origin is a partial aggregate: each task emits one row per
    origin it saw, so the shuffle is bounded by tasks x airports whatever the
    hub skew, and the counts are exact (well inside any heavy-hitter error bound).
    """
    counts = (flights.where(flag_not_one("cancelled"))
              .groupBy(norm_code("origin").alias("origin")).agg(F.count(F.lit(1)).alias("departures")))
    order = [F.col("departures").desc(), F.col("origin").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "origin", "departures")
