"""Model jobs: examples, splits, fits, hold-out scoring and metrics.

The standard model is least squares on the seven take-off features with a
ridge penalty of 0.01 and an intercept, trained on the keyed training side
(md5 buckets of ``flight_id``, seed 11) of the flown flights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aloft.functions import metrics as M
from aloft.functions.clocks import flight_date, scheduled_hour
from aloft.functions.codes import norm_code
from aloft.operators import cleaning, examples, linear, stats
from aloft.operators import coded as coding
from aloft.operators.linear import Candidate, LinearFit
from aloft.schema import FEATURE_COLUMNS
from aloft.sources import tables

RIDGE = Candidate(0.01, True, 0.0)
MODEL_VARIABLES = FEATURE_COLUMNS + ["arr_delay"]


def _flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.flight_records(spark, data_dir)


def split_examples(flights: DataFrame, keep: tuple[str, ...] = ("flight_id",)) -> DataFrame:
    """Flown-flight examples with ``is_train`` and ``fold`` from the keyed split."""
    keep = tuple(dict.fromkeys(("flight_id",) + tuple(keep)))
    return examples.keyed_split(examples.model_examples(flights, keep=keep))


def fit_ridge_model(flights: DataFrame) -> LinearFit:
    """The standard ridge model, solved exactly on the keyed training side (one aggregate pass)."""
    train = split_examples(flights).where("is_train")
    return linear.fit_exact(train, RIDGE)


def holdout_pairs(flights: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Test-side examples scored by the ridge model: ``flight_id``, ``keep``, ``label``, ``prediction``."""
    fit = fit_ridge_model(flights)
    test = split_examples(flights, keep).where(~F.col("is_train"))
    return test.select("flight_id", *keep, "label", fit.prediction().alias("prediction"))


def _terms_frame(spark: SparkSession, terms: list[tuple[str, float]]) -> DataFrame:
    schema = T.StructType([T.StructField("term", T.StringType()), T.StructField("coefficient", T.DoubleType())])
    return spark.createDataFrame(terms, schema)


# --- examples and preparation ------------------------------------------------

def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.fill_missing(_flights(spark, data_dir))


def clock_to_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clock_to_minutes(_flights(spark, data_dir)).select(
        "flight_id", "dep_time", "crs_dep_time", "arr_time", "crs_arr_time")


def drop_cancelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.drop_cancelled(_flights(spark, data_dir)).select("flight_id", "cancelled", "diverted")


def takeoff_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.takeoff_projection(_flights(spark, data_dir))


def prepare_training_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return examples.prepare_training_examples(_flights(spark, data_dir))


def departure_features(spark: SparkSession, data_dir: str) -> DataFrame:
    req = examples.request_features(tables.departures(spark, data_dir))
    return req.select("request_id", examples.features_array().alias("features"))


def keyed_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_examples(_flights(spark, data_dir)).select("flight_id", "is_train", "fold")


def random_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded random 60/40 split of the examples; the training side is cached."""
    ex = examples.model_examples(_flights(spark, data_dir))
    train, test = examples.random_split(ex)
    return (train.select("flight_id", F.lit(True).alias("is_train"))
            .unionByName(test.select("flight_id", F.lit(False).alias("is_train"))))


def sample_training_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    ex = examples.sample_examples(examples.model_examples(_flights(spark, data_dir)))
    return ex.select("flight_id", examples.features_array().alias("features"), "label")


# --- statistics ------------------------------------------------------------

def _variables_frame(flights: DataFrame, train_only: bool) -> DataFrame:
    ex = split_examples(flights) if train_only else examples.model_examples(flights)
    if train_only:
        ex = ex.where("is_train")
    return ex.withColumnRenamed("label", "arr_delay")


def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.feature_summary(_variables_frame(_flights(spark, data_dir), False), MODEL_VARIABLES)


def feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.feature_correlation(_variables_frame(_flights(spark, data_dir), False), MODEL_VARIABLES)


def training_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.pair_moments(_variables_frame(_flights(spark, data_dir), True), MODEL_VARIABLES)


# --- fits ------------------------------------------------------------------

def fit_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    return _terms_frame(spark, fit_ridge_model(_flights(spark, data_dir)).terms())


def fit_ordinary_least_squares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpenalised least squares with intercept; fails when the solution is not unique."""
    train = split_examples(_flights(spark, data_dir)).where("is_train")
    fit = linear.fit_exact(train, Candidate(0.0, True, 0.0), require_unique=True)
    return _terms_frame(spark, fit.terms() + [("train_rmse", fit.extra["train_rmse"])])


def fit_elastic_net_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    train = split_examples(_flights(spark, data_dir)).where("is_train")
    fit = linear.fit_exact(train, Candidate(0.1, True, 0.5))
    return _terms_frame(spark, fit.terms())


PATH_PENALTIES = (1.0, 0.3, 0.1, 0.03, 0.01, 0.003, 0.001)


def elastic_net_path(spark: SparkSession, data_dir: str, penalties=PATH_PENALTIES,
                     l1_share: float = 0.5) -> DataFrame:
    """Converged coefficients over a descending sequence of penalties, from one moments pass."""
    train = split_examples(_flights(spark, data_dir)).where("is_train")
    m = linear.collect_moments(train, FEATURE_COLUMNS + ["label"])
    rows = []
    for lam in penalties:
        fit = linear.fit_from_moments(m, Candidate(float(lam), True, l1_share))
        rows += [(float(lam), t, c, fit.extra["train_rmse"]) for t, c in fit.terms()]
    schema = T.StructType([T.StructField("lambda", T.DoubleType()), T.StructField("term", T.StringType()),
                           T.StructField("coefficient", T.DoubleType()),
                           T.StructField("train_rmse", T.DoubleType())])
    return spark.createDataFrame(rows, schema)


def cross_validate_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    train = split_examples(_flights(spark, data_dir)).where("is_train")
    return linear.cross_validate_exact(train).scores_frame(spark)


def feature_importance_by_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardised weights of the cross-validation winner, trained without each fold in turn.

    Comes from the same per-fold moments as the search (one pass over the
    training side); the row with a null fold is the winner refitted on all folds.
    """
    train = split_examples(_flights(spark, data_dir)).where("is_train")
    return linear.cross_validate_exact(train).fold_coefficients_frame(spark)


# --- hold-out scoring and metrics -------------------------------------------

def predict_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    return holdout_pairs(_flights(spark, data_dir))


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return holdout_pairs(_flights(spark, data_dir)).agg(*M.regression_metric_columns())


def metrics_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs = holdout_pairs(_flights(spark, data_dir), keep=("unique_carrier",))
    return pairs.groupBy("unique_carrier").agg(
        F.count(F.lit(1)).alias("n"), M.mse().alias("mse"), M.rmse().alias("rmse"), M.mae().alias("mae"),
        M.r2().alias("r2"), F.avg(F.col("prediction") - F.col("label")).alias("mean_error"))


def metrics_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs = holdout_pairs(_flights(spark, data_dir), keep=("year", "month"))
    return pairs.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("n"), M.rmse().alias("rmse"), M.mae().alias("mae"),
        F.avg("label").alias("mean_label"), F.avg("prediction").alias("mean_prediction"))


def holdout_metrics_by_distance_band(spark: SparkSession, data_dir: str, width: int = 250) -> DataFrame:
    """Hold-out error of the ridge model per ``width``-mile band of flight distance.

    The band is ``floor(distance / width) * width`` of the distance the model
    sees (a missing distance counts as 0, as in the examples). Per band: test
    flights, MSE, RMSE, MAE, R squared and mean error (prediction minus
    label), to see whether long flights need a model of their own.
    """
    flights = _flights(spark, data_dir)
    fit = fit_ridge_model(flights)
    test = split_examples(flights).where(~F.col("is_train"))
    band = (F.floor(F.col("distance") / width) * width).cast("bigint")
    scored = test.select(band.alias("distance_band"), "label", fit.prediction().alias("prediction"))
    return scored.groupBy("distance_band").agg(
        F.count(F.lit(1)).alias("n"), M.mse().alias("mse"), M.rmse().alias("rmse"), M.mae().alias("mae"),
        M.r2().alias("r2"), F.avg(F.col("prediction") - F.col("label")).alias("mean_error"))


def carrier_delay_model_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out residuals of the ridge model per carrier and origin airport.

    The model sees neither code. A group whose mean residual (label minus
    prediction) stays far from zero over many flights is delay the codes would
    explain, which tells whether encoding them is worth it. Codes are trimmed
    and upper-cased; every group is kept.
    """
    pairs = holdout_pairs(_flights(spark, data_dir), keep=("unique_carrier", "origin"))
    residual = F.col("label") - F.col("prediction")
    return (pairs.groupBy(norm_code("unique_carrier").alias("carrier"), norm_code("origin").alias("origin"))
            .agg(F.count(F.lit(1)).alias("n"), F.avg(residual).alias("mean_residual"),
                 M.rmse().alias("rmse"), F.avg("label").alias("mean_label")))


def holdout_calibration(spark: SparkSession, data_dir: str, width: int = 15) -> DataFrame:
    """Calibration of the ridge model: hold-out flights per ``width``-minute bin of predicted delay.

    Per bin (``floor(prediction / width) * width``): flights, mean prediction,
    mean actual arrival delay, their difference (positive where the model
    predicts too little) and the RMSE inside the bin. A grouped aggregate
    with map-side partial aggregation, so a crowded bin costs one partial row
    per task.
    """
    pairs = holdout_pairs(_flights(spark, data_dir))
    bin_start = (F.floor(F.col("prediction") / width) * width).cast("bigint")
    return (pairs.groupBy(bin_start.alias("predicted_bin"))
            .agg(F.count(F.lit(1)).alias("flights"), F.avg("prediction").alias("mean_prediction"),
                 F.avg("label").alias("mean_label"),
                 F.avg(F.col("label") - F.col("prediction")).alias("mean_residual"),
                 M.rmse().alias("rmse")))


def worst_predictions_top_k(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` test flights with the largest absolute error (top-k per task, then one merge)."""
    pairs = holdout_pairs(_flights(spark, data_dir)).withColumn(
        "abs_error", F.abs(F.col("label") - F.col("prediction")))
    order = [F.col("abs_error").desc(), F.col("flight_id").asc()]
    top = pairs.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "flight_id", "label", "prediction", "abs_error")


def diverted_holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out metrics over all test pairs and over those not diverted, in one pass."""
    pairs = holdout_pairs(_flights(spark, data_dir), keep=("diverted",))
    subsets = F.filter(F.array(F.lit("all"), F.when(F.coalesce(F.col("diverted"), F.lit(0)) == 0,
                                                    F.lit("not_diverted"))), lambda s: s.isNotNull())
    long = pairs.select(F.explode(subsets).alias("subset"), "label", "prediction")
    return long.groupBy("subset").agg(
        F.count(F.lit(1)).alias("n"), M.mse().alias("mse"), M.rmse().alias("rmse"), M.r2().alias("r2"),
        M.mae().alias("mae"), M.explained_variance().alias("explained_variance"))


LOAD_FEATURE = "origin_hour_load"


def origin_hour_load(flights: DataFrame) -> DataFrame:
    """Flights scheduled out of each origin per date and scheduled hour, cancelled ones included.

    A plain grouped count, pre-aggregated inside every task, so the hub's
    busy hours cost one partial row per task.
    """
    return (flights.groupBy(norm_code("origin").alias("_origin"), flight_date().alias("_date"),
                            scheduled_hour().alias("_hour"))
            .agg(F.count(F.lit(1)).cast("double").alias(LOAD_FEATURE)))


def with_origin_hour_load(flights: DataFrame) -> DataFrame:
    """Flight records with ``origin_hour_load``: the congestion of their origin in their scheduled hour.

    The load table has one row per (airport, date, hour), so it grows with the
    data: Spark broadcasts it only under its own size limit, and otherwise
    shuffles the join, where adaptive execution splits the partitions of a hot
    airport-hour.
    """
    keyed = flights.withColumns({"_origin": norm_code("origin"), "_date": flight_date(),
                                 "_hour": scheduled_hour()})
    joined = keyed.join(origin_hour_load(flights), on=["_origin", "_date", "_hour"], how="left")
    return joined.drop("_origin", "_date", "_hour")


def origin_hourly_load_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out error of the ridge model with and without origin congestion as an eighth feature.

    Both models are the standard ridge candidate on the keyed split; one
    aggregate pass gives the training moments of all eight features, from
    which both fits are solved exactly, and one pass over the test side scores
    both. Returns one row per model: ``model``, ``features``, ``holdout_rows``,
    ``train_rmse``, ``rmse``, ``mae``, ``r2`` and the load coefficient
    (minutes of arrival delay per scheduled departure in the hour).
    """
    features = FEATURE_COLUMNS + [LOAD_FEATURE]
    flights = with_origin_hour_load(_flights(spark, data_dir))
    split = examples.keyed_split(examples.model_examples(flights, features=features))
    m8 = linear.collect_moments(split.where("is_train"), features + ["label"])
    fits = {"seven_features": linear.fit_from_moments(m8.subset(FEATURE_COLUMNS + ["label"]), RIDGE),
            "with_origin_hour_load": linear.fit_from_moments(m8, RIDGE)}
    test = split.where(~F.col("is_train")).select(
        "label", *[fit.prediction().alias(name) for name, fit in fits.items()])
    aggs = [F.count(F.lit(1)).alias("holdout_rows")]
    for name in fits:
        aggs += [M.rmse("label", name).alias(f"{name}_rmse"), M.mae("label", name).alias(f"{name}_mae"),
                 M.r2("label", name).alias(f"{name}_r2")]
    row = test.agg(*aggs)
    models = []
    for name, fit in fits.items():
        coef = dict(fit.terms()).get(LOAD_FEATURE)
        models.append(F.struct(F.lit(name).alias("model"), F.lit(len(fit.features)).alias("features"),
                               F.col("holdout_rows"), F.lit(fit.extra["train_rmse"]).alias("train_rmse"),
                               F.col(f"{name}_rmse").alias("rmse"), F.col(f"{name}_mae").alias("mae"),
                               F.col(f"{name}_r2").alias("r2"),
                               F.lit(coef).cast("double").alias("load_coefficient")))
    return row.select(F.inline(F.array(*models)))


CODES = ("unique_carrier", "origin", "dest", "month", "day_of_week")


def categorical_feature_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ridge model with and without carrier, airport and calendar codes, on the same training and test sides."""
    flights = _flights(spark, data_dir)
    coded = flights.withColumns(dict(zip(CODES, coding.code_values(CODES))))
    split = split_examples(coded, keep=CODES)
    train, test = split.where("is_train"), split.where(~F.col("is_train"))
    plain = linear.fit_exact(train, RIDGE)
    with_codes = coding.fit_coded(train, RIDGE, list(CODES), FEATURE_COLUMNS)
    scored = with_codes.transform(test, "with_codes").select("label", plain.prediction().alias("numeric"), "with_codes")
    rows = {"numeric": (len(FEATURE_COLUMNS), plain.extra["train_rmse"]),
            "with_codes": (len(FEATURE_COLUMNS) + len(with_codes.weights), with_codes.train_rmse)}
    measured = scored.agg(*(F.struct(M.rmse("label", name).alias("rmse"), M.mae("label", name).alias("mae"), M.r2("label", name).alias("r2")).alias(name)
                            for name in rows))
    found = [F.struct(F.lit(name).alias("feature_set"), F.lit(n).cast("long").alias("features"), F.lit(float(rmse)).alias("train_rmse"), f"{name}.*")
             for name, (n, rmse) in rows.items()]
    return measured.select(F.inline(F.array(*found)))
