"""Grid search, cross-validation, the best model and persistence, against the ridge solution worked out with numpy."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from aloft.operators import mllib

FOLDS = 3


def ridge(x: np.ndarray, y: np.ndarray, penalty: float, intercept: bool) -> tuple[np.ndarray, float]:
    """Weights and intercept that minimise squared error / 2n plus the penalty on standardised features and label."""
    scale = penalty / y.std() * x.var(axis=0)
    mx, my = (x.mean(axis=0), y.mean()) if intercept else (0.0, 0.0)
    cx, cy = x - mx, y - my
    w = np.linalg.solve(cx.T @ cx / len(x) + np.diag(scale), cx.T @ cy / len(x))
    return w, float(my - np.dot(mx, w)) if intercept else 0.0


@pytest.fixture(scope="module")
def sample():
    draw = np.random.default_rng(3)
    x = draw.normal(size=(240, 3)) * [1, 5, 20] + [3, 0, 50]
    return x, x @ [2.0, -1.0, 0.1] + 7 + draw.normal(size=240)


@pytest.fixture(scope="module")
def examples(spark, sample):
    x, y = sample
    return spark.createDataFrame([(Vectors.dense(a), float(b), i % FOLDS) for i, (a, b) in enumerate(zip(x, y))], ["features", "label", "fold"]).cache()


def settings(param_map) -> dict:
    return {p.name: v for p, v in param_map.items()}


def test_grid_search_fits_every_candidate(examples, sample):
    found = mllib.grid_search(examples)
    assert len(found) == 12
    for s, model in ((settings(m), model) for m, model in found):
        assert (model.intercept != 0) == s["fitIntercept"]
        if s["elasticNetParam"] == 0 and s["fitIntercept"]:
            w, b = ridge(*sample, s["regParam"], True)
            assert model.coefficients.toArray() == pytest.approx(w, rel=1e-6)
            assert model.intercept == pytest.approx(b, rel=1e-6)


def test_cross_validation_scores_and_best_model(examples, sample):
    x, y = sample
    fold = np.arange(len(y)) % FOLDS
    cv = mllib.cross_validate(examples, folds=FOLDS, fold_col="fold", reg_params=(5.0, 0.01), intercepts=(True,), l1_shares=(0.0,))
    expected = []
    for penalty in (5.0, 0.01):
        errors = []
        for f in range(FOLDS):
            w, b = ridge(x[fold != f], y[fold != f], penalty, True)
            errors.append(np.sqrt(np.mean((x[fold == f] @ w + b - y[fold == f]) ** 2)))
        expected.append(np.mean(errors))
    assert cv.avgMetrics == pytest.approx(expected, rel=1e-6)
    best = mllib.best_model(cv)
    assert best.coefficients.toArray() == pytest.approx(ridge(x, y, (5.0, 0.01)[int(np.argmin(expected))], True)[0], rel=1e-6)


def test_saved_models_score_alike_and_are_not_overwritten(examples, scratch):
    cv = mllib.cross_validate(examples, folds=2, reg_params=(0.1,), intercepts=(True,), l1_shares=(0.0,))
    scores = lambda model: [r.prediction for r in mllib.predict(model, examples).collect()]
    for kind, model in (("linear", mllib.best_model(cv)), ("cross_validation", cv)):
        path = f"{scratch}/{kind}"
        mllib.save_model(model, path)
        assert scores(mllib.load_model(path, kind)) == scores(model)
        with pytest.raises(Exception, match="already exists"):
            mllib.save_model(model, path)
