"""The arrival-delay model with Spark MLlib: estimator, grid, cross-validation, persistence.

These operators keep MLlib's own semantics, including its iteration cap for
penalties with an L1 part. With only an L2 penalty, MLlib's normal-equation
solver aggregates the Gram matrix in one pass and solves it exactly.
"""

from __future__ import annotations

from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.ml.tuning import CrossValidator, CrossValidatorModel, ParamGridBuilder
from pyspark.sql import DataFrame

from aloft.functions.keys import DEFAULT_SEED

DEFAULT_MAX_ITER = 10


def linear_regression(reg_param: float = 0.0, elastic_net: float = 0.0, fit_intercept: bool = True,
                      max_iter: int = DEFAULT_MAX_ITER, solver: str = "auto") -> LinearRegression:
    """Least squares with an elastic-net penalty, standardised features, on ``features``/``label``."""
    return LinearRegression(featuresCol="features", labelCol="label", regParam=reg_param,
                            elasticNetParam=elastic_net, fitIntercept=fit_intercept, maxIter=max_iter,
                            standardization=True, solver=solver)


def fit_linear(train: DataFrame, reg_param: float = 0.0, elastic_net: float = 0.0, fit_intercept: bool = True,
               max_iter: int = DEFAULT_MAX_ITER, solver: str = "auto") -> LinearRegressionModel:
    """Fit one linear model on assembled examples (``features`` vector, ``label``)."""
    return linear_regression(reg_param, elastic_net, fit_intercept, max_iter, solver).fit(train)


def default_param_grid(lr: LinearRegression, reg_params=(0.1, 0.01), intercepts=(True, False),
                       l1_shares=(0.0, 0.5, 1.0)) -> list:
    """The 12 candidates: penalty x intercept x L1 share, penalty outermost."""
    return (ParamGridBuilder()
            .addGrid(lr.regParam, list(reg_params))
            .addGrid(lr.fitIntercept, list(intercepts))
            .addGrid(lr.elasticNetParam, list(l1_shares))
            .build())


def grid_search(train: DataFrame, max_iter: int = DEFAULT_MAX_ITER, grid: list | None = None) -> list:
    """Fit every candidate of the grid on ``train``; returns ``[(param_map, model)]``."""
    lr = linear_regression(max_iter=max_iter)
    maps = grid if grid is not None else default_param_grid(lr)
    models = lr.fit(train, maps)
    return list(zip(maps, models))


def cross_validate(train: DataFrame, folds: int = 3, seed: int = DEFAULT_SEED, fold_col: str | None = None,
                   max_iter: int = DEFAULT_MAX_ITER, parallelism: int | None = None,
                   reg_params=(0.1, 0.01), intercepts=(True, False), l1_shares=(0.0, 0.5, 1.0)) -> CrossValidatorModel:
    """Score each candidate by mean validation RMSE over ``folds`` folds and refit the best.

    Pass ``fold_col`` (an int column in ``0..folds-1``) for folds that do not
    depend on partitioning; otherwise MLlib draws folds with ``seed``.
    ``parallelism`` fits candidates concurrently (by default all candidates of
    a fold at once); each fit is a distributed job, so concurrent fits keep the
    cluster busy between the short aggregation jobs of the iterative solver.
    """
    lr = linear_regression(max_iter=max_iter)
    grid = default_param_grid(lr, reg_params, intercepts, l1_shares)
    parallelism = parallelism or len(grid)
    cv = CrossValidator(estimator=lr, estimatorParamMaps=grid, evaluator=RegressionEvaluator(metricName="rmse"),
                        numFolds=folds, seed=seed, parallelism=parallelism)
    if fold_col is not None:
        cv = cv.setFoldCol(fold_col)
    return cv.fit(train)


def best_model(cv_model: CrossValidatorModel) -> LinearRegressionModel:
    """The lowest-RMSE candidate, refitted on the whole training set."""
    return cv_model.bestModel


def predict(model, df: DataFrame) -> DataFrame:
    """Append ``prediction = w.x + b`` to each row of assembled examples."""
    return model.transform(df)


def save_model(model, path: str, overwrite: bool = False) -> None:
    """Save a fitted model (or cross-validation result) to ``path``; refuses an existing path by default."""
    writer = model.write()
    if overwrite:
        writer = writer.overwrite()
    writer.save(path)


def load_model(path: str, kind: str = "linear"):
    """Load a model saved by :func:`save_model` (``kind`` ``linear`` or ``cross_validation``)."""
    if kind == "cross_validation":
        return CrossValidatorModel.load(path)
    return LinearRegressionModel.load(path)
