"""Penalised least squares from sufficient statistics.

The data work is one Spark aggregate: counts, means, population covariances and
raw second moments of the features and the label, optionally per group (per
cross-validation fold). That is a fixed-size partial aggregate per task, so it
scales with the table and never moves rows. Everything after it works on a
(p+1) x (p+1) matrix on the driver:

- fits: the optimum of the elastic-net objective, solved exactly;
- cross-validation: the training moments of a fold are the merge of the other
  folds' moments, and its validation error follows from the fold's own moments,
  so all candidates on all folds cost one pass over the data;
- refit on all training rows: the merge of all folds.

The objective, with penalty ``lam``, L1 share ``alpha`` and population standard
deviations ``sd`` over the fitted rows, is

    (1/2n) sum (y - w.x - b)^2 + lam alpha sum sd_j |w_j|
        + (lam (1 - alpha) / (2 sd_y)) sum sd_j^2 w_j^2

with ``b = 0`` without intercept. A feature with ``sd_j = 0`` gets weight 0.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aloft.schema import FEATURE_COLUMNS


# ---------------------------------------------------------------------------
# Sufficient statistics
# ---------------------------------------------------------------------------

def _shift_of(df: DataFrame, variables: list[str]) -> list[float]:
    """Values of one complete row of ``df`` (zeros for an empty frame), to centre the sums on.

    Any constant gives the same moments; one close to the data, such as a
    row of it, keeps the sums of products from cancelling when a variable's
    mean is large against its spread.
    """
    complete = F.lit(True)
    for v in variables:
        complete = complete & F.col(v).isNotNull()
    row = df.where(complete).select(*[F.col(v).cast("double") for v in variables]).first()
    return [0.0] * len(variables) if row is None else [float(x) for x in row]


def moments_frame(df: DataFrame, variables: list[str], by: list[str] | None = None) -> DataFrame:
    """Moments of ``variables`` over ``df`` (or per group of ``by``) in one pass.

    Columns: ``n``, ``mean_i``, ``cov_i_j`` (population) and ``raw_i_j``
    (mean of the product) for ``i <= j``, over the rows where no variable is
    null. The pass sums the values and their pairwise products after
    subtracting one row's values, then derives the moments from those sums:
    ``1 + k + k(k+1)/2`` plain sums (55 for 9 variables), few enough for the
    aggregate to stay in whole-stage code generation, and each pre-combined
    map-side.
    """
    by = list(by or [])
    k = len(variables)
    shift = _shift_of(df, variables)
    complete = F.lit(True)
    for v in variables:
        complete = complete & F.col(v).isNotNull()
    d = [(F.col(v).cast("double") - F.lit(shift[i])) for i, v in enumerate(variables)]
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.sum(d[i]).alias(f"_s_{i}") for i in range(k)]
    aggs += [F.sum(d[i] * d[j]).alias(f"_s_{i}_{j}") for i in range(k) for j in range(i, k)]
    rows = df.where(complete)
    sums = rows.groupBy(*by).agg(*aggs) if by else rows.agg(*aggs)
    n = F.col("n").cast("double")
    centred = [F.try_divide(F.col(f"_s_{i}"), n) for i in range(k)]
    mean = [F.lit(shift[i]) + centred[i] for i in range(k)]
    cols = [*[F.col(b) for b in by], F.col("n")]
    cols += [mean[i].alias(f"mean_{i}") for i in range(k)]
    for i in range(k):
        for j in range(i, k):
            cov = F.try_divide(F.col(f"_s_{i}_{j}"), n) - centred[i] * centred[j]
            cols.append(cov.alias(f"cov_{i}_{j}"))
            cols.append((cov + mean[i] * mean[j]).alias(f"raw_{i}_{j}"))
    return sums.select(*cols)


@dataclass
class Moments:
    """Count, means, population covariances and raw second moments of some variables."""

    names: list[str]
    n: int
    mean: np.ndarray
    cov: np.ndarray
    raw: np.ndarray

    @classmethod
    def from_row(cls, row, names: list[str]) -> "Moments":
        k = len(names)
        n = int(row["n"])
        mean = np.array([_num(row[f"mean_{i}"]) for i in range(k)])
        cov = np.zeros((k, k))
        raw = np.zeros((k, k))
        for i in range(k):
            for j in range(i, k):
                cov[i, j] = cov[j, i] = _num(row[f"cov_{i}_{j}"])
                raw[i, j] = raw[j, i] = _num(row[f"raw_{i}_{j}"])
        return cls(list(names), n, mean, cov, raw)

    def merge(self, other: "Moments") -> "Moments":
        """Moments of the union of two disjoint row sets (pairwise update of centred moments)."""
        if self.n == 0:
            return other
        if other.n == 0:
            return self
        n = self.n + other.n
        d = other.mean - self.mean
        mean = self.mean + d * (other.n / n)
        cov = (self.n * self.cov + other.n * other.cov) / n + np.outer(d, d) * (self.n * other.n / (n * n))
        raw = (self.n * self.raw + other.n * other.raw) / n
        return Moments(self.names, n, mean, cov, raw)

    def subset(self, names: list[str]) -> "Moments":
        """The moments of some of the variables, in the order given."""
        idx = [self.names.index(n) for n in names]
        sub = np.ix_(idx, idx)
        return Moments(list(names), self.n, self.mean[idx], self.cov[sub], self.raw[sub])

    @property
    def sd(self) -> np.ndarray:
        return np.sqrt(np.clip(np.diag(self.cov), 0.0, None))


def _num(v) -> float:
    return float("nan") if v is None else float(v)


def collect_moments(df: DataFrame, variables: list[str], by: str | None = None):
    """Moments on the driver: one :class:`Moments`, or a dict per value of ``by``.

    Only the aggregate rows (a few hundred numbers each) reach the driver.
    """
    if by is None:
        return Moments.from_row(moments_frame(df, variables).first(), variables)
    rows = moments_frame(df, variables, [by]).collect()
    return {r[by]: Moments.from_row(r, variables) for r in rows}


def merge_all(parts) -> Moments:
    out = None
    for m in parts:
        out = m if out is None else out.merge(m)
    return out


# ---------------------------------------------------------------------------
# Exact elastic-net solve on the normal equations
# ---------------------------------------------------------------------------

@dataclass(frozen=True)
class Candidate:
    """One setting of the linear model."""

    reg_param: float
    fit_intercept: bool
    elastic_net_param: float


# The standard search grid: penalty outermost, then intercept, then L1 share.
DEFAULT_GRID: list[Candidate] = [
    Candidate(r, fi, a) for r in (0.1, 0.01) for fi in (True, False) for a in (0.0, 0.5, 1.0)
]


@dataclass
class LinearFit:
    """A fitted linear model: ``prediction = intercept + sum coefficients_j * x_j``."""

    features: list[str]
    coefficients: np.ndarray
    intercept: float
    candidate: Candidate | None = None
    extra: dict = field(default_factory=dict)

    def prediction(self) -> Column:
        """The prediction as a Column expression (whole-stage codegen, no Python, no vectors)."""
        expr = F.lit(float(self.intercept))
        for name, w in zip(self.features, self.coefficients):
            expr = expr + F.lit(float(w)) * F.col(name).cast("double")
        return expr

    def transform(self, df: DataFrame, output: str = "prediction") -> DataFrame:
        return df.withColumn(output, self.prediction())

    def terms(self) -> list[tuple[str, float]]:
        return [("intercept", float(self.intercept))] + [
            (n, float(w)) for n, w in zip(self.features, self.coefficients)]


def _solve_l1(Q: np.ndarray, q: np.ndarray, lam1: float) -> np.ndarray:
    """Exact minimiser of ``1/2 v'Qv - q'v + lam1 |v|_1`` for a positive-definite ``Q``, by active sets.

    The weight that improves the objective most joins the active set with the
    sign of its slope. With signs fixed the problem is a linear system; on the
    way to its solution, a weight that reaches zero leaves the set. Every round
    lowers the objective, so no active set comes up twice.
    """
    v = np.zeros(len(q))
    signs = np.zeros(len(q))
    tolerance = 1e-11 * max(1.0, float(np.abs(q).max(initial=0.0)))
    while True:
        slope = q - Q @ v
        gain = np.where(signs == 0, np.abs(slope) - lam1, -np.inf)
        joining = int(gain.argmax())
        if gain[joining] <= tolerance:
            return v
        signs[joining] = np.sign(slope[joining])
        while True:
            on = np.flatnonzero(signs)
            goal = np.linalg.solve(Q[np.ix_(on, on)], q[on] - lam1 * signs[on])
            crossing = goal * signs[on] < 0
            if not crossing.any():
                v[on] = goal
                break
            share = np.where(crossing, v[on] / np.where(crossing, v[on] - goal, 1.0), np.inf)
            v[on] += share.min() * (goal - v[on])
            gone = on[share == share.min()]
            v[gone] = signs[gone] = 0.0


def solve_elastic_net(m: Moments, reg_param: float, elastic_net_param: float, fit_intercept: bool,
                      require_unique: bool = False) -> tuple[np.ndarray, float]:
    """Optimal ``(w, b)`` of the objective above from moments whose last variable is the label."""
    p = len(m.names) - 1
    sd = m.sd
    sd_x, sd_y = sd[:p], sd[p]
    if fit_intercept:
        G, c = m.cov[:p, :p], m.cov[:p, p]
    else:
        G, c = m.raw[:p, :p], m.raw[:p, p]
    w = np.zeros(p)
    active = sd_x > 0
    if require_unique and not active.all():
        raise ValueError("least squares has no unique solution: a feature is constant")
    lam2 = reg_param * (1.0 - elastic_net_param)
    lam1 = reg_param * elastic_net_param
    if sd_y == 0 and lam2 > 0:
        b = float(m.mean[p]) if fit_intercept else 0.0
        return w, b
    idx = np.flatnonzero(active)
    if idx.size:
        s = sd_x[idx]
        Q = G[np.ix_(idx, idx)] / np.outer(s, s)
        q = c[idx] / s
        if lam2 > 0:
            Q = Q + np.eye(idx.size) * (lam2 / sd_y)
        if require_unique and np.linalg.matrix_rank(Q, tol=1e-12 * max(1.0, np.abs(Q).max())) < idx.size:
            raise ValueError("least squares has no unique solution: features are linearly dependent")
        v = np.linalg.solve(Q, q) if lam1 == 0 else _solve_l1(Q, q, lam1)
        w[idx] = v / s
    b = float(m.mean[p] - w @ m.mean[:p]) if fit_intercept else 0.0
    return w, b


def mse_from_moments(m: Moments, w: np.ndarray, b: float) -> float:
    """Mean squared error of ``y - w.x - b`` over the rows summarised by ``m``."""
    p = len(w)
    mean_r = m.mean[p] - float(w @ m.mean[:p]) - b
    var_r = m.cov[p, p] - 2.0 * float(w @ m.cov[:p, p]) + float(w @ m.cov[:p, :p] @ w)
    return max(var_r, 0.0) + mean_r * mean_r


def fit_from_moments(m: Moments, candidate: Candidate, require_unique: bool = False) -> LinearFit:
    w, b = solve_elastic_net(m, candidate.reg_param, candidate.elastic_net_param, candidate.fit_intercept,
                             require_unique=require_unique)
    fit = LinearFit(list(m.names[:-1]), w, b, candidate)
    fit.extra["train_rmse"] = math.sqrt(mse_from_moments(m, w, b))
    fit.extra["n"] = m.n
    return fit


def fit_exact(train: DataFrame, candidate: Candidate, features: list[str] = FEATURE_COLUMNS,
              label: str = "label", require_unique: bool = False) -> LinearFit:
    """Fit one candidate to optimum on ``train`` (one aggregate pass)."""
    m = collect_moments(train, list(features) + [label])
    return fit_from_moments(m, candidate, require_unique)


@dataclass
class CrossValidation:
    """Scores of every candidate, the winner, and the winner refitted on all training rows."""

    grid: list[Candidate]
    avg_rmse: list[float]
    fold_rmse: list[list[float]]
    best_index: int
    best_fit: LinearFit
    fold_moments: dict = field(default_factory=dict)

    def fold_coefficients_frame(self, spark: SparkSession) -> DataFrame:
        """The winner's weights when trained without each fold, and on all folds (``fold`` null).

        ``standardized`` is the weight times the feature's standard deviation
        over the label's, both on the rows the weight was trained on, so
        weights of features in different units compare directly.
        """
        cand = self.grid[self.best_index]
        folds = sorted(self.fold_moments)
        fits = [(k, merge_all(self.fold_moments[j] for j in folds if j != k)) for k in folds]
        fits.append((None, merge_all(self.fold_moments[k] for k in folds)))
        rows = []
        for k, m in fits:
            w, _ = solve_elastic_net(m, cand.reg_param, cand.elastic_net_param, cand.fit_intercept)
            sd = m.sd
            p = len(w)
            for j, name in enumerate(m.names[:p]):
                z = float(w[j] * sd[j] / sd[p]) if sd[p] > 0 else None
                rows.append((k, name, float(w[j]), z))
        schema = T.StructType([
            T.StructField("fold", T.IntegerType()), T.StructField("feature", T.StringType()),
            T.StructField("coefficient", T.DoubleType()), T.StructField("standardized", T.DoubleType())])
        return spark.createDataFrame(rows, schema)

    def scores_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(c.reg_param, c.fit_intercept, c.elastic_net_param, float(s), i == self.best_index)
                for i, (c, s) in enumerate(zip(self.grid, self.avg_rmse))]
        schema = T.StructType([
            T.StructField("reg_param", T.DoubleType()), T.StructField("fit_intercept", T.BooleanType()),
            T.StructField("elastic_net_param", T.DoubleType()), T.StructField("avg_rmse", T.DoubleType()),
            T.StructField("is_best", T.BooleanType())])
        return spark.createDataFrame(rows, schema)


def save_search(search: CrossValidation, spark: SparkSession, path: str) -> None:
    """Save every candidate with its score and its model refitted on all training rows; refuses an existing path."""
    total = merge_all(search.fold_moments.values())
    fits = [fit_from_moments(total, c) for c in search.grid]
    rows = [(i, c.reg_param, c.fit_intercept, c.elastic_net_param, float(search.avg_rmse[i]), i == search.best_index,
             float(f.intercept), f.features, [float(w) for w in f.coefficients])
            for i, (c, f) in enumerate(zip(search.grid, fits))]
    schema = ("candidate int, reg_param double, fit_intercept boolean, elastic_net_param double, avg_rmse double, "
              "is_best boolean, intercept double, features array<string>, coefficients array<double>")
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("errorifexists").parquet(path)


def load_best(spark: SparkSession, path: str) -> LinearFit:
    """The best model of a search saved by :func:`save_search`."""
    r = spark.read.parquet(path).where("is_best").first()
    return LinearFit(list(r.features), np.array(r.coefficients), r.intercept,
                     Candidate(r.reg_param, r.fit_intercept, r.elastic_net_param))


def cross_validate_exact(train: DataFrame, grid: list[Candidate] = DEFAULT_GRID,
                         features: list[str] = FEATURE_COLUMNS, label: str = "label",
                         fold_col: str = "fold") -> CrossValidation:
    """K-fold cross-validation of every candidate, each solved to optimum, in one pass over ``train``.

    A candidate's score is the plain mean of its per-fold validation RMSEs; the
    lowest wins and the earlier candidate wins a tie. The winner is refitted on
    the merged moments of all folds, with no further pass over the data.
    """
    per_fold = collect_moments(train, list(features) + [label], by=fold_col)
    folds = sorted(k for k in per_fold if k is not None)
    avg, per = [], []
    for cand in grid:
        scores = []
        for k in folds:
            tr = merge_all(per_fold[j] for j in folds if j != k)
            w, b = solve_elastic_net(tr, cand.reg_param, cand.elastic_net_param, cand.fit_intercept)
            scores.append(math.sqrt(mse_from_moments(per_fold[k], w, b)))
        per.append(scores)
        avg.append(sum(scores) / len(scores))
    best = min(range(len(grid)), key=lambda i: (avg[i], i))
    total = merge_all(per_fold[k] for k in folds)
    return CrossValidation(list(grid), avg, per, best, fit_from_moments(total, grid[best]),
                           {k: per_fold[k] for k in folds})
