"""Retraining on corrected flights, and watching a model in service."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aloft.functions import metrics as M
from aloft.operators import changes, examples, mllib
from aloft.operators.linear import LinearFit
from aloft.plans.streams import UPDATES, merge_into_table
from aloft.plans.training import assembled_split, fit_ridge_mllib, save_ridge_model
from aloft.plans.workspace import new_folder
from aloft.schema import FEATURE_COLUMNS
from aloft.sources import tables
from aloft.sources.serving import ServingModel
from aloft.streaming import monitoring
from aloft.streaming.updates import flights_table, merged_flight_records

#: A candidate must lower the error by more than this share; less is rounding, and counts as a tie.
TIE = 1e-9


def fit_and_save(flights: DataFrame, path: str) -> int:
    """Fit the ridge model on the training side of ``flights`` and save it to a new folder; returns the number of examples."""
    train = assembled_split(flights).where("is_train").select("features", "label")
    model = fit_ridge_mllib(train)
    mllib.save_model(model, path)
    return model.summary.numInstances


def load_fit(path: str) -> LinearFit:
    model = mllib.load_model(path)
    return LinearFit(FEATURE_COLUMNS, model.coefficients.toArray(), model.intercept)


def retrain(flights: DataFrame, serving: ServingModel, model_path: str) -> DataFrame:
    """Train a candidate on ``flights``, save it to ``model_path``, and let it serve if it beats the serving model.

    Both score the test side of ``flights`` in one pass. Returns one row per
    model: ``current`` (serving until now) and ``candidate``. A tie, or a test
    side without rows, leaves the current model in place.
    """
    current_path, current_rows = serving.current()
    candidate_rows = fit_and_save(flights, model_path)
    names = {"current": load_fit(current_path), "candidate": load_fit(model_path)}
    test = examples.keyed_split(examples.model_examples(flights)).where(~F.col("is_train"))
    scored = test.select("label", *(fit.prediction().alias(name) for name, fit in names.items()))
    measures = [f("label", name).alias(f"{name}_{f.__name__}") for name in names for f in (M.rmse, M.mae)]
    found = scored.agg(F.count(F.lit(1)).alias("rows"), *measures).first()
    wins = found.rows > 0 and found.candidate_rmse < found.current_rmse * (1 - TIE)
    if wins:
        serving.switch(model_path, candidate_rows)
    rows = [("current", current_rows, found.rows, found.current_rmse, found.current_mae, not wins),
            ("candidate", candidate_rows, found.rows, found.candidate_rmse, found.candidate_mae, wins)]
    return flights.sparkSession.createDataFrame(
        rows, "model string, train_rows long, test_rows long, rmse double, mae double, serves boolean")


def retrain_after_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change feed to the flights table, retrain on the result, and keep the better model serving."""
    out = new_folder(spark, "retraining")
    flights = tables.flight_records(spark, data_dir)
    serving = ServingModel(spark, f"{out}/serving")
    serving.switch(f"{out}/models/0", fit_and_save(flights, f"{out}/models/0"))
    table = flights_table(spark, f"{out}/flights")
    table.create(changes.initial_state(flights))
    merge_into_table(table, tables.flight_updates(spark, data_dir))
    table.compact()  # the candidate's fit and the test both read the merged rows
    return retrain(merged_flight_records(spark, f"{out}/flights"), serving, f"{out}/models/1")


def stream_monitor_model_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the ridge model fitted on all flown flights, then follow its error on new flights of the change feed."""
    out = new_folder(spark, "model-error")
    save_ridge_model(spark, data_dir, f"{out}/model", training="all")
    monitoring.monitor_model_error(spark, data_dir, f"{out}/model", tables.flight_records(spark, data_dir),
                                   f"{out}/sums", f"{out}/checkpoint", file_glob=UPDATES)
    return monitoring.model_error_report(spark, f"{out}/sums")
