"""Boosted trees on top of the linear model: used where they help, and left out where they don't."""

from __future__ import annotations

import random

import pytest

from aloft.functions import metrics as M
from aloft.operators import boosted, examples, linear
from aloft.plans import training


def sides(spark, step: float):
    draw = random.Random(5)
    rows = []
    for i in range(1500):
        u, v = draw.uniform(0, 10), draw.uniform(0, 10)
        rows.append((u, v, 2 * u - v + step * (u > 6 and v > 5) + draw.gauss(0, 1), i % 3, i % 5 > 0))
    data = examples.assemble_features(spark.createDataFrame(rows, "u double, v double, label double, fold int, is_train boolean"), ["u", "v"]).cache()
    return data.where("is_train"), data.where("not is_train")


def test_trees_learn_what_the_linear_model_leaves(spark):
    train, test = sides(spark, step=20.0)
    search = linear.cross_validate_exact(train, features=["u", "v"])
    fit = boosted.tune(train, search, depths=(1, 3), most_trees=8, step=0.3)
    assert (fit.depth, fit.n_trees) == (3, 8)
    error = lambda model: model.transform(test).agg(M.rmse()).first()[0]
    assert error(fit) < 0.5 * error(search.best_fit)


def test_no_trees_where_the_linear_model_is_right(spark):
    train, test = sides(spark, step=0.0)
    search = linear.cross_validate_exact(train, features=["u", "v"])
    fit = boosted.tune(train, search, depths=(4,), most_trees=3, step=0.9)
    assert fit.n_trees == 0 and fit.avg_rmse == pytest.approx(search.avg_rmse[search.best_index])
    assert fit.transform(test).select("prediction").collect() == search.best_fit.transform(test).select("prediction").collect()


def test_report_compares_both_on_the_test_side(spark, sf_small):
    got = {r.model: r for r in training.tune_boosted_trees(spark, sf_small).collect()}
    metrics = training.train_and_evaluate_job(spark, sf_small).first()
    assert [got["linear"].rmse, got["linear"].mae, got["linear"].r2] == pytest.approx([metrics.rmse, metrics.mae, metrics.r2])
    assert got["boosted_trees"].test_rows == got["linear"].test_rows
    assert got["boosted_trees"].avg_rmse <= got["linear"].avg_rmse * (1 + 1e-9)
