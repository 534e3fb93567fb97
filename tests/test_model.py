"""Clocks, examples, splits, metrics and the exact linear solver."""

from __future__ import annotations

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from aloft.functions import metrics as M
from aloft.functions.clocks import clock_to_minutes
from aloft.operators import examples, linear, mllib
from aloft.operators.linear import Candidate
from aloft.plans import modeling
from aloft.schema import FEATURE_COLUMNS
from aloft.sources import tables

CLOCKS = [(0, 0), (5, 5), (59, 59), (60, 60), (99, 99), (100, 60), (159, 119), (175, 135), (1230, 750),
          (1955, 1195), (2359, 1439), (2400, 1440), (2530, 1530), (-5, -5), (-130, -130), (None, None)]


def test_clock_table(spark):
    df = spark.createDataFrame([(a,) for a, _ in CLOCKS], "t int")
    got = [r[0] for r in df.select(clock_to_minutes("t")).collect()]
    assert got == [b for _, b in CLOCKS]


@settings(max_examples=30, deadline=None)
@given(h=st.integers(1, 99), m=st.integers(0, 99))
def test_clock_maps_hours_and_minutes(spark, h, m):
    t = 100 * h + m
    got = spark.createDataFrame([(t,)], "t int").select(clock_to_minutes("t")).first()[0]
    assert got == 60 * h + m


def test_metrics_golden_case(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 2.0), (3.0, 5.0), (6.0, 5.0)], "label double, prediction double")
    r = df.agg(*M.regression_metric_columns()).first()
    assert r["mse"] == pytest.approx(1.5)
    assert r["rmse"] == pytest.approx(1.224745, abs=1e-6)
    assert r["r2"] == pytest.approx(0.571429, abs=1e-6)
    assert r["mae"] == pytest.approx(1.0)
    assert r["explained_variance"] == pytest.approx(2.5)
    assert r["mae"] <= r["rmse"]


def test_metrics_are_null_when_undefined(spark):
    empty = spark.createDataFrame([], "label double, prediction double").agg(*M.regression_metric_columns()).first()
    assert all(v is None for v in empty)
    const = spark.createDataFrame([(3.0, 2.0), (3.0, 4.0)], "label double, prediction double")
    assert const.agg(M.r2().alias("r2")).first()["r2"] is None


def _line_data(spark):
    return spark.createDataFrame([(float(x), 2.0 * x + 1.0) for x in range(1, 6)], "x double, label double")


def test_ridge_golden_values(spark):
    m = linear.collect_moments(_line_data(spark), ["x", "label"])
    w, b = linear.solve_elastic_net(m, 0.1, 0.0, True)
    assert w[0] == pytest.approx(1.931704, abs=1e-6) and b == pytest.approx(1.204888, abs=1e-6)
    w, b = linear.solve_elastic_net(m, 0.1, 0.0, False)
    assert w[0] == pytest.approx(2.258211, abs=1e-6) and b == 0.0


@pytest.mark.parametrize("alpha,slope,intercept,slope_no_b", [
    (0.5, 1.930518, 1.208447, 2.259038), (1.0, 1.929289, 1.212132, 2.259871)])
def test_one_feature_l1_matches_closed_form(spark, alpha, slope, intercept, slope_no_b):
    m = linear.collect_moments(_line_data(spark), ["x", "label"])
    w, b = linear.solve_elastic_net(m, 0.1, alpha, True)
    assert w[0] == pytest.approx(slope, abs=1e-5) and b == pytest.approx(intercept, abs=1e-5)
    w, _ = linear.solve_elastic_net(m, 0.1, alpha, False)
    assert w[0] == pytest.approx(slope_no_b, abs=1e-5)


def _objective(X, y, w, b, lam, alpha, sd, sd_y):
    r = y - X @ w - b
    return (r @ r) / (2 * len(y)) + lam * alpha * np.sum(sd * np.abs(w)) + \
        lam * (1 - alpha) / (2 * sd_y) * np.sum(sd ** 2 * w ** 2)


def _coordinate_descent(X, y, lam, alpha, fit_intercept, sweeps=20000):
    """Brute-force reference: many coordinate-descent sweeps on standardised data."""
    n, p = X.shape
    mx = X.mean(0) if fit_intercept else np.zeros(p)
    my = y.mean() if fit_intercept else 0.0
    sd = X.std(0)
    sd_y = y.std()
    Z = (X - mx) / sd
    t = y - my
    v = np.zeros(p)
    l1 = lam * alpha
    l2 = lam * (1 - alpha) / sd_y
    for _ in range(sweeps):
        for j in range(p):
            r = t - Z @ v + Z[:, j] * v[j]
            rho = Z[:, j] @ r / n
            zz = Z[:, j] @ Z[:, j] / n + l2
            v[j] = np.sign(rho) * max(abs(rho) - l1, 0) / zz
    w = v / sd
    b = my - mx @ w if fit_intercept else 0.0
    return w, b


@pytest.mark.parametrize("lam,alpha,fit_intercept", [(0.1, 0.5, True), (0.3, 1.0, True), (0.05, 0.5, False),
                                                     (0.01, 0.0, True), (0.5, 1.0, False)])
def test_exact_solver_reaches_the_optimum(spark, lam, alpha, fit_intercept):
    rng = np.random.default_rng(7)
    n = 400
    x1 = rng.normal(10, 3, n)
    x2 = x1 + rng.normal(0, 0.3, n)          # nearly collinear with x1
    x3 = rng.normal(0, 1, n)
    y = 2 * x1 - x2 + 0.5 * x3 + rng.normal(0, 1, n) + 4
    X = np.column_stack([x1, x2, x3])
    df = spark.createDataFrame([tuple(map(float, r)) + (float(t),) for r, t in zip(X, y)],
                               "a double, b double, c double, label double")
    m = linear.collect_moments(df, ["a", "b", "c", "label"])
    w, b = linear.solve_elastic_net(m, lam, alpha, fit_intercept)
    cw, cb = _coordinate_descent(X, y, lam, alpha, fit_intercept)
    sd, sd_y = X.std(0), y.std()
    if not fit_intercept:
        sd, sd_y = X.std(0), y.std()
    ours = _objective(X, y, w, b, lam, alpha, sd, sd_y)
    ref = _objective(X, y, cw, cb, lam, alpha, sd, sd_y)
    assert ours <= ref + 1e-9
    np.testing.assert_allclose(w, cw, atol=1e-4)


def test_ridge_matches_mllib_normal_solver(spark, sf_mid):
    flights = tables.flight_records(spark, sf_mid)
    train = modeling.split_examples(flights).where("is_train")
    for fit_intercept in (True, False):
        fit = linear.fit_exact(train, Candidate(0.01, fit_intercept, 0.0))
        model = mllib.fit_linear(examples.assemble_features(train), 0.01, 0.0, fit_intercept, solver="normal")
        np.testing.assert_allclose(fit.coefficients, model.coefficients.toArray(), rtol=1e-7, atol=1e-9)
        assert fit.intercept == pytest.approx(model.intercept, rel=1e-7, abs=1e-9)


def test_one_pass_cross_validation_equals_refitting_each_fold(spark, sf_small):
    flights = tables.flight_records(spark, sf_small)
    train = modeling.split_examples(flights).where("is_train")
    cv = linear.cross_validate_exact(train)
    assert len(cv.avg_rmse) == 12
    assert cv.best_index == min(range(12), key=lambda i: (cv.avg_rmse[i], i))
    for i, cand in enumerate(cv.grid):
        scores = []
        for k in range(3):
            fit = linear.fit_exact(train.where(F.col("fold") != k), cand)
            val = train.where(F.col("fold") == k).select("label", fit.prediction().alias("prediction"))
            scores.append(val.agg(M.rmse()).first()[0])
        assert cv.avg_rmse[i] == pytest.approx(sum(scores) / 3, rel=1e-9)


def test_ordinary_least_squares_fails_when_not_unique(spark):
    df = spark.createDataFrame([(1.0, 2.0, 3.0), (2.0, 4.0, 5.0), (3.0, 6.0, 8.0)], "a double, b double, label double")
    with pytest.raises(ValueError, match="no unique solution"):
        linear.fit_exact(df, Candidate(0.0, True, 0.0), features=["a", "b"], require_unique=True)


def test_constant_feature_gets_zero_weight(spark):
    df = spark.createDataFrame([(1.0, 5.0, 3.0), (2.0, 5.0, 5.0), (3.0, 5.0, 8.0)], "a double, k double, label double")
    fit = linear.fit_exact(df, Candidate(0.01, True, 0.0), features=["a", "k"])
    assert fit.coefficients[1] == 0.0


def test_keyed_split_ignores_partitioning_and_repeats(spark, sf_small):
    flights = tables.flight_records(spark, sf_small)
    a = modeling.split_examples(flights).select("flight_id", "is_train", "fold")
    b = modeling.split_examples(flights.repartition(7).unionByName(flights.limit(50))).select(
        "flight_id", "is_train", "fold").distinct()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    n_train = a.where("is_train").count()
    assert abs(n_train / a.count() - 0.6) < 0.05
    assert a.where("is_train AND fold IS NULL").count() == 0
    assert a.where("NOT is_train AND fold IS NOT NULL").count() == 0


def test_random_split_is_disjoint_complete_and_near_sixty_percent(spark, sf_mid):
    df = modeling.random_train_test_split(spark, sf_mid)
    n = df.count()
    assert df.select("flight_id").distinct().count() == n
    share = df.where("is_train").count() / n
    assert abs(share - 0.6) <= 4 * math.sqrt(0.24 / n)
    assert n == examples.model_examples(tables.flight_records(spark, sf_mid)).count()


def test_sample_is_reproducible_and_about_one_percent(spark, sf_mid):
    a = modeling.sample_training_examples(spark, sf_mid)
    b = modeling.sample_training_examples(spark, sf_mid)
    n = examples.model_examples(tables.flight_records(spark, sf_mid)).count()
    k = a.count()
    assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.0099 * n)
    assert a.exceptAll(b).count() == 0


def test_changing_a_post_takeoff_column_changes_nothing(spark, sf_small):
    flights = tables.flight_records(spark, sf_small)
    fit_a = modeling.fit_ridge_model(flights)
    fit_b = modeling.fit_ridge_model(flights.withColumn("air_time", F.lit(1)).withColumn("taxi_in", F.lit(None)))
    np.testing.assert_array_equal(fit_a.coefficients, fit_b.coefficients)


def test_feature_order_is_fixed():
    assert FEATURE_COLUMNS == ["dep_time", "crs_dep_time", "crs_arr_time", "crs_elapsed_time", "dep_delay",
                               "distance", "taxi_out"]


def test_residuals_by_carrier_and_origin_match_a_direct_computation(spark, sf_small):
    flights = tables.flight_records(spark, sf_small)
    fit = modeling.fit_ridge_model(flights)
    test = (modeling.split_examples(flights, keep=("unique_carrier", "origin"))
            .where(~F.col("is_train")).toPandas())
    test["residual"] = test["label"] - (test[FEATURE_COLUMNS].to_numpy(dtype=float) @ fit.coefficients
                                        + fit.intercept)
    test["carrier"] = test["unique_carrier"].str.strip().str.upper()
    test["origin"] = test["origin"].str.strip().str.upper()
    want = test.groupby(["carrier", "origin"]).agg(
        n=("residual", "size"), mean_residual=("residual", "mean"),
        rmse=("residual", lambda r: math.sqrt(float(np.mean(np.square(r))))),
        mean_label=("label", "mean"))
    got = {(r["carrier"], r["origin"]): r for r in modeling.carrier_delay_model_residuals(spark, sf_small).collect()}
    assert len(got) == len(want) and sum(r["n"] for r in got.values()) == len(test)
    for key, row in want.iterrows():
        g = got[key]
        assert g["n"] == row["n"]
        for c in ("mean_residual", "rmse", "mean_label"):
            assert g[c] == pytest.approx(row[c], rel=1e-9, abs=1e-9), (key, c)


def test_fold_weights_equal_fits_on_the_rows_outside_each_fold(spark, sf_small):
    train = modeling.split_examples(tables.flight_records(spark, sf_small)).where("is_train")
    cv = linear.cross_validate_exact(train)
    best = cv.grid[cv.best_index]
    got = cv.fold_coefficients_frame(spark).collect()
    assert len(got) == 4 * len(FEATURE_COLUMNS)
    rows = train.select(*FEATURE_COLUMNS, "label", "fold").toPandas()
    for k in (0, 1, 2, None):
        part = rows if k is None else rows[rows["fold"] != k]
        fit = linear.fit_exact(train if k is None else train.where(F.col("fold") != k), best)
        sd_y = part["label"].std(ddof=0)
        mine = {r["feature"]: r for r in got if r["fold"] == k}
        for j, name in enumerate(FEATURE_COLUMNS):
            assert mine[name]["coefficient"] == pytest.approx(fit.coefficients[j], rel=1e-7, abs=1e-9)
            want = fit.coefficients[j] * part[name].std(ddof=0) / sd_y
            assert mine[name]["standardized"] == pytest.approx(want, rel=1e-6, abs=1e-9)
    np.testing.assert_allclose([r["coefficient"] for r in got if r["fold"] is None],
                               cv.best_fit.coefficients, rtol=1e-9, atol=1e-12)


def test_origin_hourly_load_effect_matches_numpy(spark, sf_mid):
    """Both ridge fits and their hold-out errors, recomputed with pandas and numpy from the raw table."""
    import numpy as np
    import pandas as pd

    from aloft.plans import modeling

    got = {r["model"]: r for r in modeling.origin_hourly_load_effect(spark, sf_mid).collect()}
    assert set(got) == {"seven_features", "with_origin_hour_load"}

    pdf = pd.read_parquet(f"{sf_mid}/flight_records.parquet")
    hour = (pdf["crs_dep_time"] // 100).replace(24, 0)
    pdf["origin_hour_load"] = pdf.groupby(
        [pdf["origin"].str.strip().str.upper(), pdf["year"], pdf["month"], pdf["day_of_month"], hour]
    )["flight_id"].transform("size").astype(float)
    split = {r["flight_id"]: r["is_train"] for r in modeling.split_examples(
        spark.read.parquet(f"{sf_mid}/flight_records.parquet")).select("flight_id", "is_train").collect()}
    flown = pdf[pdf["cancelled"].fillna(0) != 1].copy()
    feats = ["dep_time", "crs_dep_time", "crs_arr_time", "crs_elapsed_time", "dep_delay", "distance", "taxi_out"]
    for c in feats[:3]:
        t = flown[c].fillna(0)
        flown[c] = np.where(t > 99, (t // 100) * 60 + t % 100, t)
    x_all = flown[feats + ["origin_hour_load"]].fillna(0).astype(float).to_numpy()
    y_all = flown["arr_delay"].fillna(0).astype(float).to_numpy()
    is_train = flown["flight_id"].map(split).to_numpy().astype(bool)

    for name, k in [("seven_features", 7), ("with_origin_hour_load", 8)]:
        x, y = x_all[is_train, :k], y_all[is_train]
        sd_x, sd_y = x.std(axis=0), y.std()
        cov = np.cov(np.column_stack([x, y]), rowvar=False, bias=True)
        w = np.linalg.solve(cov[:k, :k] + np.diag(sd_x ** 2) * (0.01 / sd_y), cov[:k, k])
        b = y.mean() - w @ x.mean(axis=0)
        xt, yt = x_all[~is_train, :k], y_all[~is_train]
        err = yt - (xt @ w + b)
        row = got[name]
        assert row["features"] == k and row["holdout_rows"] == len(yt)
        assert np.isclose(row["rmse"], np.sqrt(np.mean(err ** 2)), rtol=1e-9)
        assert np.isclose(row["mae"], np.mean(np.abs(err)), rtol=1e-9)
        assert np.isclose(row["train_rmse"], np.sqrt(np.mean((y - x @ w - b) ** 2)), rtol=1e-9)
        if k == 8:
            assert np.isclose(row["load_coefficient"], w[7], rtol=1e-7)
        else:
            assert row["load_coefficient"] is None


def test_holdout_calibration_regroups_holdout_pairs(spark, sf_mid):
    """The bins recomputed with pandas from the scored hold-out pairs."""
    import numpy as np

    from aloft.plans import modeling

    got = {r["predicted_bin"]: r for r in modeling.holdout_calibration(spark, sf_mid).collect()}
    pdf = modeling.holdout_pairs(spark.read.parquet(f"{sf_mid}/flight_records.parquet")).toPandas()
    pdf["bin"] = (np.floor(pdf["prediction"] / 15) * 15).astype("int64")
    assert sum(r["flights"] for r in got.values()) == len(pdf)
    for b, g in pdf.groupby("bin"):
        row = got[b]
        assert row["flights"] == len(g)
        assert np.isclose(row["mean_label"], g["label"].mean(), rtol=1e-9, atol=1e-9)
        assert np.isclose(row["mean_residual"], (g["label"] - g["prediction"]).mean(), rtol=1e-9, atol=1e-9)
        assert np.isclose(row["rmse"], np.sqrt(((g["label"] - g["prediction"]) ** 2).mean()), rtol=1e-9)


def test_holdout_metrics_by_distance_band_regroups_holdout_pairs(spark, sf_mid):
    """The bands recomputed with pandas from the scored hold-out examples."""
    import numpy as np

    from aloft.plans import modeling

    flights = spark.read.parquet(f"{sf_mid}/flight_records.parquet")
    got = {r["distance_band"]: r for r in modeling.holdout_metrics_by_distance_band(spark, sf_mid).collect()}
    fit = modeling.fit_ridge_model(flights)
    pdf = (modeling.split_examples(flights).where("not is_train")
           .select("distance", "label", fit.prediction().alias("prediction")).toPandas())
    pdf["band"] = (np.floor(pdf["distance"] / 250) * 250).astype("int64")
    assert sum(r["n"] for r in got.values()) == len(pdf)
    for b, g in pdf.groupby("band"):
        err = g["label"] - g["prediction"]
        assert got[b]["n"] == len(g)
        assert np.isclose(got[b]["rmse"], np.sqrt((err ** 2).mean()), rtol=1e-9)
        assert np.isclose(got[b]["mae"], err.abs().mean(), rtol=1e-9)
        assert np.isclose(got[b]["mean_error"], -err.mean(), rtol=1e-9, atol=1e-9)
