"""Gradient-boosted trees that start from the linear model and learn what it leaves.

Arrival delay is close to linear in the take-off features, which trees can only
follow in steps. So boosting starts from the linear model's prediction, and
cross-validation decides how many trees it takes; none means that the linear
model is best as it is.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aloft.functions.keys import DEFAULT_SEED
from aloft.operators import linear
from aloft.operators.linear import CrossValidation, LinearFit


@dataclass
class BoostedFit:
    """A linear model, and trees for what it leaves (None: no tree helps)."""

    base: LinearFit
    trees: GBTRegressionModel | None
    depth: int
    n_trees: int
    avg_rmse: float

    def transform(self, df: DataFrame, output: str = "prediction") -> DataFrame:
        """``df``, which has the feature columns and their vector ``features``, with the prediction."""
        if self.trees is None:
            return self.base.transform(df, output)
        trees = self.trees.copy().setPredictionCol("_trees")
        return trees.transform(df).withColumn(output, self.base.prediction() + F.col("_trees")).drop("_trees")


def _trees(depth: int, n: int, step: float, seed: int) -> GBTRegressor:
    return GBTRegressor(featuresCol="features", labelCol="_left", maxDepth=depth, maxIter=n, stepSize=step, seed=seed)


def _left_by(fit: LinearFit, df: DataFrame) -> DataFrame:
    return df.select("features", (F.col("label") - fit.prediction()).alias("_left"))


def tune(train: DataFrame, search: CrossValidation, depths: tuple[int, ...] = (2, 4), most_trees: int = 12, step: float = 0.1,
         seed: int = DEFAULT_SEED) -> BoostedFit:
    """Choose depth and number of trees by cross-validation on the folds of ``search``, and refit on all of ``train``.

    ``search`` is the tuned linear model's; each fold's trees start from that model
    fitted without the fold. One fit per depth and fold scores every number of
    trees up to ``most_trees``. Fits run at the same time.
    """
    candidate, folds = search.grid[search.best_index], sorted(search.fold_moments)

    def errors(depth: int, fold: int) -> list[float]:
        """RMSE on the fold with 0, 1, 2 ... trees."""
        others = linear.merge_all(search.fold_moments[k] for k in folds if k != fold)
        base = linear.fit_from_moments(others, candidate)
        model = _trees(depth, most_trees, step, seed).fit(_left_by(base, train.where(F.col("fold") != fold)))
        without = linear.mse_from_moments(search.fold_moments[fold], base.coefficients, base.intercept)
        return np.sqrt([without, *model.evaluateEachIteration(_left_by(base, train.where(F.col("fold") == fold)), "squared")])

    turns = [(depth, fold) for depth in depths for fold in folds]
    with ThreadPoolExecutor(len(turns)) as pool:
        found = np.array(list(pool.map(lambda turn: errors(*turn), turns)))
    average = found.reshape(len(depths), len(folds), -1).mean(axis=1)
    n, at = min((n, at) for at, n in np.argwhere(average <= average.min() * (1 + 1e-9)))  # fewest trees among equals
    base = search.best_fit
    trees = _trees(depths[at], int(n), step, seed).fit(_left_by(base, train)) if n else None
    return BoostedFit(base, trees, depths[at] if n else 0, int(n), float(average[at, n]))
