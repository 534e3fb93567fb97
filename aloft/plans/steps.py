"""One job per step of the arrival-delay pipeline, each run on the tables of a data folder.

The steps chain as: scan lines, drop headers, split fields, type records (NA as
zero), drop cancelled flights, drop post-take-off, categorical and calendar
columns, assemble the seven features, label, split, fit (MLlib), search the
grid, cross-validate, take the best model, predict, reduce to prediction pairs
and report the five metrics. These jobs expose each step's output on its own.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aloft.functions import metrics as M
from aloft.operators import cleaning, examples, mllib
from aloft.plans.training import assembled_split, cv_scores_frame, fit_ridge_mllib
from aloft.plans.workspace import new_folder
from aloft.schema import FEATURE_COLUMNS
from aloft.sources import lines, tables


def _flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.flight_records(spark, data_dir)


def scan_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw lines as scanned: one row per line with its file and position."""
    return tables.ontime_lines(spark, data_dir).select("source_file", "line_no", F.col("line").alias("value"))


def parse_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid data lines typed into the 29 columns with NA as zero (malformed lines are left out)."""
    return lines.parse_valid_lines(tables.ontime_lines(spark, data_dir), missing="zero")


def drop_post_takeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.drop_post_takeoff(_flights(spark, data_dir))


def drop_categoricals(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.drop_categoricals(_flights(spark, data_dir))


def drop_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.drop_calendar(_flights(spark, data_dir))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flown flights with their seven features assembled into a vector (shown as an array)."""
    ex = examples.assemble_features(examples.model_examples(_flights(spark, data_dir), label=None))
    return ex.select("flight_id", vector_to_array("features").alias("features"))


def labeled_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    ex = examples.assemble_features(examples.model_examples(_flights(spark, data_dir)))
    out = examples.labeled_examples(ex, label="label", keep=("flight_id",))
    return out.select("flight_id", vector_to_array("features").alias("features"), "label")


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed 60/40 split of the examples (reproducible by flight id)."""
    ex = examples.keyed_split(examples.model_examples(_flights(spark, data_dir)))
    return ex.select("flight_id", "is_train")


def _terms(spark: SparkSession, intercept: float, coefficients) -> DataFrame:
    rows = [("intercept", float(intercept))] + [(n, float(w)) for n, w in zip(FEATURE_COLUMNS, coefficients)]
    schema = T.StructType([T.StructField("term", T.StringType()), T.StructField("coefficient", T.DoubleType())])
    return spark.createDataFrame(rows, schema)


def _train(spark: SparkSession, data_dir: str) -> DataFrame:
    return assembled_split(_flights(spark, data_dir)).where("is_train").select("features", "label", "fold")


def fit_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """MLlib fit of the ridge model on the training side: its coefficients."""
    model = fit_ridge_mllib(_train(spark, data_dir))
    return _terms(spark, model.intercept, model.coefficients)


def grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """All 12 candidates fitted by MLlib (ten iterations at most) on the whole training side."""
    train = _train(spark, data_dir).cache()
    try:
        fitted = mllib.grid_search(train)
        rows = []
        for pm, model in fitted:
            vals = {p.name: v for p, v in pm.items()}
            s = model.summary
            rows.append((float(vals["regParam"]), bool(vals["fitIntercept"]), float(vals["elasticNetParam"]),
                         float(s.rootMeanSquaredError), int(s.totalIterations)))
    finally:
        train.unpersist()
    schema = T.StructType([
        T.StructField("reg_param", T.DoubleType()), T.StructField("fit_intercept", T.BooleanType()),
        T.StructField("elastic_net_param", T.DoubleType()), T.StructField("train_rmse", T.DoubleType()),
        T.StructField("iterations", T.IntegerType())])
    return spark.createDataFrame(rows, schema)


def _cross_validated(spark: SparkSession, data_dir: str):
    train = _train(spark, data_dir).cache()
    try:
        return mllib.cross_validate(train, fold_col="fold")
    finally:
        train.unpersist()


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """MLlib cross-validation on the keyed folds: mean validation RMSE per candidate."""
    return cv_scores_frame(spark, _cross_validated(spark, data_dir))


def best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the cross-validation winner, refitted on the whole training side."""
    model = mllib.best_model(_cross_validated(spark, data_dir))
    return _terms(spark, model.intercept, model.coefficients)


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    data = assembled_split(_flights(spark, data_dir))
    model = fit_ridge_mllib(data.where("is_train").select("features", "label"))
    return mllib.predict(model, data.where(~F.col("is_train")).select("flight_id", "features", "label"))


def predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-side flights scored by the MLlib ridge model."""
    return _scored(spark, data_dir).select("flight_id", "prediction")


def prediction_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(prediction, label)`` per test-side flight, picked by name."""
    return _scored(spark, data_dir).select("flight_id", "prediction", "label")


def _metric(spark: SparkSession, data_dir: str, fn, name: str) -> DataFrame:
    return _scored(spark, data_dir).agg(fn().alias(name))


def mse(spark: SparkSession, data_dir: str) -> DataFrame:
    return _metric(spark, data_dir, M.mse, "mse")


def rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    return _metric(spark, data_dir, M.rmse, "rmse")


def r2(spark: SparkSession, data_dir: str) -> DataFrame:
    return _metric(spark, data_dir, M.r2, "r2")


def mae(spark: SparkSession, data_dir: str) -> DataFrame:
    return _metric(spark, data_dir, M.mae, "mae")


def explained_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    return _metric(spark, data_dir, M.explained_variance, "explained_variance")


def metrics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All five hold-out metrics of the MLlib ridge model in one aggregate."""
    return _scored(spark, data_dir).agg(*M.regression_metric_columns())


def save_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the ridge model, save it to a new folder and return what was stored there."""
    path = new_folder(spark, "saved-model")
    mllib.save_model(fit_ridge_mllib(_train(spark, data_dir)), path)
    stored = spark.read.parquet(f"{path}/data")
    return stored.select(F.lit(path).alias("path"), "intercept",
                         vector_to_array("coefficients").alias("coefficients"))


def load_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the ridge model, load it back from storage and return the loaded coefficients."""
    path = new_folder(spark, "saved-model")
    mllib.save_model(fit_ridge_mllib(_train(spark, data_dir)), path)
    loaded = mllib.load_model(path)
    return _terms(spark, loaded.intercept, loaded.coefficients)


