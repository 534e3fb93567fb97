"""How far the delay model can be trusted: ranges around predictions, quantile models, and bounds on the metrics."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aloft.operators import examples, linear, quantile_fit, resampled
from aloft.operators.linear import LinearFit
from aloft.operators.ranked import value_at_rank
from aloft.plans.modeling import RIDGE, holdout_pairs, split_examples
from aloft.plans.workspace import new_folder
from aloft.schema import FEATURE_COLUMNS
from aloft.sources import tables

MODEL = "features array<string>, coefficients array<double>, intercept double"


def model_row(fit: LinearFit) -> tuple:
    return list(fit.features), [float(w) for w in fit.coefficients], float(fit.intercept)


# --- ranges around predictions ---------------------------------------------------

def train_with_range(flights: DataFrame, model_path: str, tail: int = 20) -> None:
    """Fit the ridge model with a range that all but one in ``tail`` actual delays at either end lie in, and save both.

    Two folds of the training side give the model. The third one, which it has
    not seen, gives the range: the errors of the right ranks. ``model_path`` must
    not exist; it also gets ``test_share``, the share of test-side flights within
    their range. With fewer than ``tail`` - 1 errors the range is null.
    """
    split = split_examples(flights)
    fit = linear.fit_exact(split.where("is_train and fold < 2"), RIDGE)
    error = F.col("label") - fit.prediction()
    scored = split.select("is_train", "fold", error.alias("error")).where("not is_train or fold = 2").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        unseen = scored.where("is_train")
        n = unseen.count()
        k = (n + 1) // tail
        low, high = (value_at_rank(unseen, "error", rank) if k else None for rank in (k, n + 1 - k))
        within = F.col("error").between(F.lit(low).cast("double"), F.lit(high).cast("double"))
        share = scored.where("not is_train").agg(F.avg(within.cast("double"))).first()[0]
    finally:
        scored.unpersist()
    saved = flights.sparkSession.createDataFrame([(*model_row(fit), low, high, share)], f"{MODEL}, low double, high double, test_share double")
    saved.coalesce(1).write.mode("errorifexists").parquet(model_path)


def score_with_range(spark: SparkSession, model_path: str, requests_path: str, output_path: str) -> DataFrame:
    """Score the take-off requests at ``requests_path`` with a model that :func:`train_with_range` saved.

    Writes ``request_id``, ``prediction``, ``lower`` and ``upper`` to
    ``output_path``, which must not exist, and returns them.
    """
    model = spark.read.parquet(model_path).first()
    prediction = LinearFit(model.features, model.coefficients, model.intercept).prediction()
    scored = examples.request_features(spark.read.parquet(requests_path)).select("request_id", prediction.alias("prediction"))
    end = lambda error: F.col("prediction") + F.lit(error).cast("double")
    scored.select("*", end(model.low).alias("lower"), end(model.high).alias("upper")).write.mode("errorifexists").parquet(output_path)
    return spark.read.parquet(output_path)


def score_with_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted arrival delay of each take-off request, with a range that holds the actual one nine times in ten."""
    out = new_folder(spark, "ranges")
    train_with_range(tables.flight_records(spark, data_dir), f"{out}/model")
    return score_with_range(spark, f"{out}/model", tables.table_path(data_dir, "departures"), f"{out}/predictions")


# --- quantile models ----------------------------------------------------------------

def train_quantiles(flights: DataFrame, percentiles: tuple[int, ...], model_path: str) -> DataFrame:
    """Fit a linear model of each percentile of arrival delay, save them to ``model_path``, and measure them on both sides.

    ``test_share`` is the share of test labels at or below their prediction.
    """
    split = split_examples(flights).select("is_train", "label", *FEATURE_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
    fits = dict(zip(percentiles, quantile_fit.fit_quantiles(split.where("is_train"), [p / 100 for p in percentiles])))
    rows = [(percentile, *model_row(fit)) for percentile, fit in fits.items()]
    flights.sparkSession.createDataFrame(rows, f"percentile int, {MODEL}").coalesce(1).write.mode("errorifexists").parquet(model_path)

    def measured(percentile: int, prediction: Column) -> Column:
        loss = quantile_fit.quantile_loss(percentile / 100, F.col("label"), prediction)
        test = ~F.col("is_train")
        return F.struct(F.lit(percentile).alias("percentile"), F.avg(F.when(~test, loss)).alias("train_loss"), F.avg(F.when(test, loss)).alias("test_loss"),
                        F.avg(F.when(test, (F.col("label") <= prediction).cast("double"))).alias("test_share"))

    found = split.agg(F.array(*(measured(p, fit.prediction()) for p, fit in fits.items())).alias("found")).first().found
    split.unpersist()
    return flights.sparkSession.createDataFrame(found, "percentile int, train_loss double, test_loss double, test_share double")


def fit_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The good, the usual and the bad case of arrival delay: models of its 10th, 50th and 90th percentile."""
    return train_quantiles(tables.flight_records(spark, data_dir), (10, 50, 90), new_folder(spark, "delay-quantiles"))


# --- bounds on the metrics ------------------------------------------------------------

def metrics_confidence_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five hold-out metrics of the ridge model with their 95% confidence bounds."""
    return resampled.confidence_bounds(holdout_pairs(tables.flight_records(spark, data_dir)))
