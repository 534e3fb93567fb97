"""Ranges, quantile models and confidence bounds against plain versions on made-up flights."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from aloft.operators import quantile_fit, resampled
from aloft.operators.ranked import value_at_rank
from aloft.plans import uncertainty
from aloft.plans.modeling import RIDGE, split_examples
from aloft.operators.linear import fit_exact
from aloft.schema import FEATURE_COLUMNS, flight_records_schema
from tests.test_retraining import made_up_flight


def test_value_at_rank_equals_sorting(spark):
    draw = random.Random(1)
    values = [draw.gauss(0, 1) * 10 ** draw.randint(-3, 6) for _ in range(900)] + [2.5] * 400 + [None] * 5
    rows = spark.createDataFrame([(v,) for v in values], "v double")
    ordered = sorted(v for v in values if v is not None)
    for rank in (1, 2, 450, 700, 1299, 1300):
        assert value_at_rank(rows, "v", rank, few=3) == ordered[rank - 1]
    assert value_at_rank(rows, "v", 0) is None and value_at_rank(rows, "v", 1301) is None and value_at_rank(rows.limit(0), "v", 1) is None


def flights_of(spark, n: int, seed: int = 2):
    draw = random.Random(seed)
    return spark.createDataFrame([(i, *made_up_flight(draw)) for i in range(n)], flight_records_schema())


def test_nine_in_ten_delays_lie_within_the_saved_range(spark, scratch):
    flights = flights_of(spark, 3000)
    uncertainty.train_with_range(flights, f"{scratch}/model")
    split = split_examples(flights)
    fit = fit_exact(split.where("fold in (0, 1)"), RIDGE)
    errors = sorted(r.e for r in split.where("fold = 2").select((F.col("label") - fit.prediction()).alias("e")).collect())
    k = (len(errors) + 1) // 20
    model = spark.read.parquet(f"{scratch}/model").first()
    assert [model.low, model.high] == pytest.approx([errors[k - 1], errors[-k]])
    assert model.test_share == pytest.approx(0.9, abs=0.03)

    flights.limit(5).select(F.col("flight_id").alias("request_id"), *FEATURE_COLUMNS).write.parquet(f"{scratch}/requests")
    got = {r.request_id: r for r in uncertainty.score_with_range(spark, f"{scratch}/model", f"{scratch}/requests", f"{scratch}/out").collect()}
    expected = {r.flight_id: r.p for r in split.select("flight_id", fit.prediction().alias("p")).collect()}
    for i, r in got.items():
        assert [r.prediction, r.lower, r.upper] == pytest.approx([expected[i], expected[i] + model.low, expected[i] + model.high])
    assert len(got) == 5


def test_too_few_errors_give_no_range(spark, scratch):
    uncertainty.train_with_range(flights_of(spark, 40), f"{scratch}/model")
    model = spark.read.parquet(f"{scratch}/model").first()
    assert (model.low, model.high, model.test_share) == (None, None, None)


def test_quantile_loss_is_the_least_of_all_lines_through_two_points(spark):
    draw = random.Random(3)
    rows = [(float(x), 2.0 * x + draw.expovariate(0.1)) for x in (draw.randint(0, 30) for _ in range(60))] + [(4.0, 300.0)] * 2
    train = spark.createDataFrame(rows, "x double, label double").cache()
    xs, ys = np.array(rows).T
    loss = lambda q, w, b: np.maximum(q * (ys - w * xs - b), (q - 1) * (ys - w * xs - b)).mean()
    lines = [(w, a[1] - w * a[0]) for a, b in combinations(set(rows), 2) if a[0] != b[0] for w in [(a[1] - b[1]) / (a[0] - b[0])]]
    quantiles = [0.1, 0.5, 0.9]
    for q, fit in zip(quantiles, quantile_fit.fit_quantiles(train, quantiles, ["x"])):
        least = min(loss(q, *line) for line in lines)
        assert least * (1 - 1e-9) <= loss(q, fit.coefficients[0], fit.intercept) <= least * 1.001
    assert quantile_fit.fit_quantiles(train.limit(0), [0.5], ["x"])[0].intercept == 0


def test_quantile_models_are_saved_and_hold_their_share(spark, scratch):
    got = {r.percentile: r for r in uncertainty.train_quantiles(flights_of(spark, 3000), (10, 90), f"{scratch}/models").collect()}
    assert {p: r.test_share for p, r in got.items()} == pytest.approx({10: 0.1, 90: 0.9}, abs=0.04)
    assert {r.percentile for r in spark.read.parquet(f"{scratch}/models").collect()} == {10, 90}


def test_bounds_equal_those_of_drawing_rows(spark):
    draw = np.random.default_rng(4)
    y = draw.normal(10, 30, 400)
    p = y + draw.normal(1, 8, 400)
    rows = [(i, float(a), float(b)) for i, (a, b) in enumerate(zip(y, p))] + [(0, float(y[0]), float(p[0]))] * 100  # each repeat can be drawn alone
    pairs = spark.createDataFrame(rows, "flight_id long, label double, prediction double")
    got = {r.metric: r for r in resampled.confidence_bounds(pairs).collect()}
    again = resampled.confidence_bounds(pairs.orderBy("prediction").repartition(7)).collect()
    y, p = np.array(rows)[:, 1:].T
    plain = {name: [] for name in got}
    for _ in range(4000):
        of = draw.integers(len(y), size=len(y))
        a, b = y[of], p[of]
        error = ((a - b) ** 2).mean()
        for name, value in zip(plain, (error, error**0.5, 1 - error / a.var(), np.abs(a - b).mean(), ((b - a.mean()) ** 2).mean())):
            plain[name].append(value)
    assert list(got) == ["mse", "rmse", "r2", "mae", "explained_variance"]
    for name, values in plain.items():
        lower, upper = np.quantile(values, [0.025, 0.975])
        assert [got[name].lower, got[name].upper] == pytest.approx([lower, upper], abs=(upper - lower) / 8)
        assert got[name].lower < got[name].value < got[name].upper
    assert [r[1:] for r in again] == [pytest.approx(got[r.metric][1:], rel=1e-9) for r in again]


def test_undefined_metrics_have_no_bounds(spark):
    pairs = spark.createDataFrame([(i, 3.0, float(i)) for i in range(9)], "flight_id long, label double, prediction double")
    got = {r.metric: r for r in resampled.confidence_bounds(pairs).collect()}
    assert got["r2"][1:] == (None, None, None) and got["mse"].upper > got["mse"].lower
    assert all(r[1:] == (None, None, None) for r in resampled.confidence_bounds(pairs.limit(0)).collect())
