"""Jobs that start from text files, and scoring with a model that an earlier run saved."""

from __future__ import annotations

import os
import subprocess
import sys

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from aloft.operators import linear
from aloft.plans import training
from aloft.schema import FEATURE_COLUMNS
from aloft.sources import tables
from aloft.sources.text_files import numbered_lines, placed_lines


@pytest.fixture(scope="module")
def text_folder(spark, sf_small, tmp_path_factory):
    """The raw lines table as text files, one per source file."""
    path = str(tmp_path_factory.mktemp("text") / "input")
    rows = tables.ontime_lines(spark, sf_small).repartition("source_file").sortWithinPartitions("source_file", "line_no")
    rows.selectExpr("source_file", "line as value").write.partitionBy("source_file").text(path)
    return path


def test_line_numbers_hold_when_a_file_is_cut_into_blocks(spark, sf_small, text_folder):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        placed = placed_lines(spark.read.text(text_folder))
        assert placed.select("file", "block").distinct().count() > 3
        with numbered_lines(placed) as numbered:
            assert sorted(numbered.collect()) == sorted(tables.ontime_lines(spark, sf_small).select("source_file", "line_no", "line").collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_training_from_text_equals_a_plain_fit(spark, text_folder, scratch):
    got = training.train_from_text(spark, text_folder, f"{scratch}/metrics", f"{scratch}/landed", grid=[linear.Candidate(0.0, True, 0.0)]).first()
    landed = spark.read.parquet(f"{scratch}/landed").where("outcome = 'flights'")
    rows = training.examples.model_examples(landed, keep=("is_train",)).toPandas()
    x = np.c_[np.ones(len(rows)), rows[FEATURE_COLUMNS].to_numpy()]
    y, train = rows.label.to_numpy(), rows.is_train.to_numpy(bool)
    predicted = x[~train] @ np.linalg.lstsq(x[train], y[train], rcond=None)[0]
    y = y[~train]
    mse = np.mean((y - predicted) ** 2)
    expected = [mse, mse**0.5, 1 - mse / y.var(), np.abs(y - predicted).mean(), np.mean((predicted - y.mean()) ** 2)]
    assert list(got) == pytest.approx(expected, rel=1e-6)


def in_another_process(job: str, *paths: str) -> None:
    """Run a scoring job in a Spark session of its own, which has nothing but the paths."""
    code = (f"import sys; from pyspark.sql import SparkSession; from aloft.plans.training import {job}; "
            f"{job}(SparkSession.builder.master('local[2]').config('spark.ui.enabled', 'false').getOrCreate(), *sys.argv[1:])")
    subprocess.run([sys.executable, "-c", code, *paths], check=True, timeout=120, cwd=os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def test_a_saved_search_scores_alike_in_another_process(spark, sf_small, scratch):
    search = training.train_and_evaluate(tables.flight_records(spark, sf_small)).cross_validation
    linear.save_search(search, spark, f"{scratch}/search")
    with pytest.raises(AnalysisException):
        linear.save_search(search, spark, f"{scratch}/search")
    requests = tables.table_path(sf_small, "departures")
    in_another_process("score_with_search", f"{scratch}/search", requests, f"{scratch}/scored")
    features = training.examples.request_features(spark.read.parquet(requests))
    expected = search.best_fit.transform(features).select("request_id", "prediction")
    assert sorted(spark.read.parquet(f"{scratch}/scored").collect()) == sorted(expected.collect())


def test_a_saved_ridge_model_scores_requests_in_another_process(spark, sf_small, scratch):
    training.save_ridge_model(spark, sf_small, f"{scratch}/model", training="all")
    requests = tables.table_path(sf_small, "departures")
    in_another_process("score_with_ridge", f"{scratch}/model", requests, f"{scratch}/scored")
    fit = linear.fit_exact(training.examples.model_examples(tables.flight_records(spark, sf_small)), training.RIDGE)
    expected = fit.transform(training.examples.request_features(spark.read.parquet(requests)))
    right = {r.request_id: r.prediction for r in expected.collect()}
    got = {r.request_id: r.prediction for r in spark.read.parquet(f"{scratch}/scored").collect()}
    assert got == pytest.approx(right, rel=1e-6, abs=1e-6)


def test_a_reloaded_model_scores_the_test_side_as_before(spark, sf_small):
    got = training.model_roundtrip(spark, sf_small).collect()
    split = training.examples.keyed_split(training.examples.model_examples(tables.flight_records(spark, sf_small)))
    assert {r.flight_id for r in got} == {r.flight_id for r in split.where("not is_train").collect()}
    assert all(r.same for r in got)
