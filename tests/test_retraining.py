"""Retraining on corrected flights, a model's error in service, code features, and the steps that pick model columns."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from aloft.operators import coded, examples, linear, mllib
from aloft.operators.linear import Candidate
from aloft.plans import retraining, steps
from aloft.plans.training import RIDGE, fit_ridge_mllib
from aloft.schema import FEATURE_COLUMNS, ONTIME_COLUMNS, flight_records_schema, flight_updates_schema
from aloft.sources.serving import ServingModel
from aloft.streaming import monitoring

FLIGHT = dict.fromkeys(ONTIME_COLUMNS) | {"year": 2022, "month": 3, "day_of_month": 1, "day_of_week": 2, "unique_carrier": "AA",
                                          "flight_num": 7, "origin": "AAA", "dest": "BBB", "cancelled": 0}


def made_up_flight(draw: random.Random, slope: float = 1.0, **fields) -> tuple:
    """29 made-up fields of a flight whose arrival delay follows its departure delay."""
    row = FLIGHT | {"dep_time": draw.randint(6, 22) * 100 + 30, "crs_dep_time": draw.randint(6, 22) * 100, "crs_arr_time": draw.randint(6, 23) * 100,
                    "crs_elapsed_time": draw.randint(50, 400), "dep_delay": draw.randint(-9, 90), "distance": draw.randint(100, 3000), "taxi_out": draw.randint(5, 40)}
    row["arr_delay"] = slope * row["dep_delay"] + 0.3 * row["taxi_out"] + draw.gauss(0, 2)
    row |= fields
    return tuple(row[c] for c in ONTIME_COLUMNS)


def minutes(row: dict) -> list[float]:
    clocks = ("dep_time", "crs_dep_time", "crs_arr_time")
    return [float((row[f] or 0) // 100 * 60 + (row[f] or 0) % 100 if f in clocks else row[f] or 0) for f in FEATURE_COLUMNS]


def test_the_better_model_serves(spark, scratch):
    draw = random.Random(1)
    old = spark.createDataFrame([(i, *made_up_flight(draw)) for i in range(300)], flight_records_schema())
    new = spark.createDataFrame([(i, *made_up_flight(draw, slope=2.0)) for i in range(400)], flight_records_schema())
    serving = ServingModel(spark, f"{scratch}/serving")
    with pytest.raises(FileNotFoundError):
        serving.current()
    rows = retraining.fit_and_save(old, f"{scratch}/0")
    serving.switch(f"{scratch}/0", rows)

    same = {r.model: r for r in retraining.retrain(old.repartition(5), serving, f"{scratch}/1").collect()}
    assert (same["current"].serves, same["candidate"].serves) == (True, False)  # a tie
    assert same["current"].rmse == pytest.approx(same["candidate"].rmse)
    assert serving.current() == (f"{scratch}/0", rows)

    got = {r.model: r for r in retraining.retrain(new, serving, f"{scratch}/2").collect()}
    assert got["candidate"].serves and not got["current"].serves
    assert serving.current() == (f"{scratch}/2", got["candidate"].train_rows)
    split = examples.keyed_split(examples.model_examples(new))
    assert got["candidate"].train_rows == split.where("is_train").count()
    test = split.where("not is_train").collect()
    for name, path in (("current", 0), ("candidate", 2)):
        model = mllib.load_model(f"{scratch}/{path}")
        error = np.array([np.dot(model.coefficients.toArray(), [r[f] for f in FEATURE_COLUMNS]) + model.intercept - r.label for r in test])
        assert (got[name].test_rows, got[name].train_rows) == (len(test), rows if name == "current" else got[name].train_rows)
        assert [got[name].rmse, got[name].mae] == pytest.approx([np.sqrt(np.mean(error**2)), np.abs(error).mean()])

    assert [r.serves for r in retraining.retrain(old, serving, f"{scratch}/3").orderBy("model").collect()] == [True, False]
    untested = new.where(F.col("flight_id").isin([r.flight_id for r in split.where("is_train").collect()]))
    assert [r.serves for r in retraining.retrain(untested, serving, f"{scratch}/4").orderBy("model").collect()] == [False, True]
    assert serving.current()[0] == f"{scratch}/3"


def test_model_error_counts_each_new_flight_once(spark, scratch):
    draw = random.Random(2)
    trained = spark.createDataFrame([(i, *made_up_flight(draw)) for i in range(200)], flight_records_schema())
    model = fit_ridge_mllib(examples.assemble_features(examples.model_examples(trained)))
    mllib.save_model(model, f"{scratch}/model")
    start = dt.datetime(2022, 5, 1, 12, tzinfo=dt.timezone.utc)
    changes = []
    for i in range(120):
        fields = draw.choice([{}, {}, {"cancelled": 1}, {"cancelled": None}, {"arr_delay": None}, {"dep_delay": None}])
        changes.append((i, 150 + i, start + dt.timedelta(hours=5 * i), draw.choice(["upsert", " UPSERT "]), *made_up_flight(draw, **fields)))
    changes += [(200, 310, start, "upsert", *made_up_flight(draw)), (201, 310, start, "upsert", *made_up_flight(draw))]  # two changes of one flight
    changes.append((202, 999, start, "delete", *[None] * 29))
    landings = [changes[:50], changes[40:90] + changes[:3], changes[90:] + changes[60:70]]

    def watch():
        monitoring.monitor_model_error(spark, f"{scratch}/feed", f"{scratch}/model", trained, f"{scratch}/sums", f"{scratch}/checkpoint")
        return {r.day: tuple(r)[1:] for r in monitoring.model_error_report(spark, f"{scratch}/sums").collect()}

    spark.createDataFrame([], flight_updates_schema()).write.parquet(f"{scratch}/feed")
    assert watch() == {}
    for landing in reversed(landings):
        spark.createDataFrame(landing, flight_updates_schema()).write.mode("append").parquet(f"{scratch}/feed")
        watch()
    errors = defaultdict(list)
    for _, flight, at, kind, *values in changes:
        row = dict(zip(ONTIME_COLUMNS, values))
        if flight >= 200 and kind != "delete" and row["cancelled"] != 1 and row["arr_delay"] is not None:
            errors[at.date()].append(np.dot(model.coefficients.toArray(), minutes(row)) + model.intercept - row["arr_delay"])
    right = {day: (len(e), np.mean(e), np.abs(e).mean(), np.sqrt(np.mean(np.square(e)))) for day, e in errors.items()}
    for got in (watch(), watch()):  # a restart with nothing new changes nothing
        assert got.keys() == right.keys()
        assert all(got[day] == pytest.approx(right[day]) for day in right)


def test_code_features_equal_a_fit_on_wide_rows(spark):
    draw = random.Random(3)
    rows = []
    for i in range(500):
        a, b = draw.choice(["x", " X", "y", "z", None]), draw.randint(1, 4)
        u, v = draw.gauss(5, 2), draw.gauss(100, 30)
        rows.append((a, b, u, v, 3 * u + 0.1 * v + (a == "y") * 5 - b + draw.gauss(0, 1)))
    table = spark.createDataFrame(rows, "a string, b int, u double, v double, label double")
    table = table.withColumns(dict(zip("ab", coded.code_values(["a", "b"]))))
    fit = coded.fit_coded(table, Candidate(0.5, True, 0.0), ["a", "b"], ["u", "v"])

    clean = [(a and a.strip().upper(), str(b)) for a, b, *_ in rows]
    values = [("a", x) for x in "XYZ"] + [("b", x) for x in "1234"]
    wide = np.array([[u, v, *(float(code["ab".index(c)] == x) for c, x in values)] for code, (_, _, u, v, _) in zip(clean, rows)])
    y = np.array([r[-1] for r in rows])
    x = wide - wide.mean(axis=0)
    weights = np.linalg.solve(x.T @ x / len(y) + np.diag(0.5 / y.std() * wide.var(axis=0)), x.T @ (y - y.mean()) / len(y))
    assert list(fit.weights) == values
    assert [*fit.numeric.coefficients, *fit.weights.values()] == pytest.approx(weights, rel=1e-6)
    error = y - y.mean() - x @ weights
    assert fit.train_rmse == pytest.approx(np.sqrt(np.mean(error**2)))

    new = spark.createDataFrame([("Y", "9", 1.0, 2.0), (None, "2", 0.0, 0.0)], "a string, b string, u double, v double")
    got = sorted(r.prediction for r in fit.transform(new).collect())
    base = y.mean() - wide.mean(axis=0) @ weights
    assert got == pytest.approx(sorted([base + weights[0] + 2 * weights[1] + weights[3], base + weights[6]]))


def test_examples_and_pairs_pick_their_columns(spark, scratch):
    draw = random.Random(4)
    flights = [(i, *made_up_flight(draw, **draw.choice([{}, {"arr_delay": None}, {"cancelled": 1}]))) for i in range(200)]
    spark.createDataFrame(flights, flight_records_schema()).write.parquet(f"{scratch}/flight_records.parquet")
    rows = {i: dict(zip(ONTIME_COLUMNS, v)) for i, *v in flights}
    flown = {i: r for i, r in rows.items() if r["cancelled"] != 1}
    got = {r.flight_id: r for r in steps.labeled_examples(spark, scratch).collect()}
    assert got.keys() == flown.keys()
    for i, r in flown.items():
        assert (got[i].features, got[i].label) == (minutes(r), r["arr_delay"] or 0.0)

    split = examples.keyed_split(examples.model_examples(spark.read.parquet(f"{scratch}/flight_records.parquet")))
    fit = linear.fit_exact(split.where("is_train"), RIDGE)
    pairs = {r.flight_id: r for r in steps.prediction_pairs(spark, scratch).collect()}
    assert pairs.keys() == {r.flight_id for r in split.where("not is_train").collect()}
    for i, r in pairs.items():
        assert r.label == (flown[i]["arr_delay"] or 0.0)
        assert r.prediction == pytest.approx(fit.intercept + np.dot(fit.coefficients, minutes(flown[i])), rel=1e-6, abs=1e-6)
