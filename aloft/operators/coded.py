"""The linear model with codes (carrier, airport, month) as features, from sums over pairs of codes.

Each distinct value of a code column is a feature of its own: 1 in its rows, else
0. Least squares needs only how often two features are 1 together, and the
sums of the numeric features over each value's rows. Spark adds these up per
value and per pair of values, so no row ever becomes a wide vector, and the
result grows with the number of distinct codes, not with the flights.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aloft.functions.codes import norm_code
from aloft.operators import linear
from aloft.operators.linear import Candidate, LinearFit, Moments


def code_values(columns: list[str]) -> list[Column]:
    """The code columns as text, trimmed and in upper case. A null stays null and sets none of its column's features."""
    return [norm_code(F.col(c).cast("string")).alias(c) for c in columns]


def code_sums(train: DataFrame, codes: list[str], numbers: list[str], centre: np.ndarray) -> list:
    """Rows per value and per pair of values of two code columns, with the sums of the ``numbers`` less their ``centre``.

    One aggregate computes all groupings; each task combines its rows first.
    """
    sets = [[F.col(c)] for c in codes] + [[F.col(a), F.col(b)] for a, b in combinations(codes, 2)]
    columns = [F.col(c) for c in codes]
    sums = [F.sum(F.col(n) - F.lit(float(m))).alias(f"sum_{i}") for i, (n, m) in enumerate(zip(numbers, centre))]
    grouped = train.groupingSets(sets, *columns).agg(F.grouping_id(*columns).alias("grouping"), F.count(F.lit(1)).alias("n"), *sums)
    return grouped.collect()


def coded_moments(train: DataFrame, codes: list[str], features: list[str], label: str = "label") -> tuple[Moments, list[tuple[str, str]]]:
    """Moments of the numeric features, one 0/1 feature per code value, and the label; and the (column, value) of each code feature."""
    numbers = [*features, label]
    plain = linear.collect_moments(train, numbers)
    rows = code_sums(train, codes, numbers, plain.mean)
    sets = {}
    for row in rows:
        held = [(c, row[c]) for i, c in enumerate(codes) if not row.grouping >> (len(codes) - 1 - i) & 1]
        if all(value is not None for _, value in held):
            sets[tuple(held)] = row
    values = sorted(key[0] for key in sets if len(key) == 1)
    place = {value: i for i, value in enumerate(values)}

    p, k = len(features), len(values)
    share = np.zeros(k)
    together = np.zeros((k, k))  # share of rows in which both are 1
    beside = np.zeros((k, p + 1))  # covariance with the numbers, which are centred
    for key, row in sets.items():
        at = [place[value] for value in key]
        if len(at) == 1:
            share[at[0]] = together[at[0], at[0]] = row.n / plain.n
            beside[at[0]] = [row[f"sum_{i}"] / plain.n for i in range(p + 1)]
        else:
            together[at[0], at[1]] = together[at[1], at[0]] = row.n / plain.n
    cov = np.zeros((p + k + 1, p + k + 1))
    numeric = [*range(p), p + k]
    cov[np.ix_(numeric, numeric)] = plain.cov
    cov[p : p + k, p : p + k] = together - np.outer(share, share)
    cov[p : p + k, numeric] = beside
    cov[numeric, p : p + k] = beside.T
    mean = np.r_[plain.mean[:p], share, plain.mean[p]]
    names = [*features, *(f"{c}={v}" for c, v in values), label]
    return Moments(names, plain.n, mean, cov, cov + np.outer(mean, mean)), values


@dataclass
class CodedFit:
    """A fitted model: the ``numeric`` part and a weight per (column, value) of the codes."""

    numeric: LinearFit
    weights: dict[tuple[str, str], float]
    train_rmse: float

    def transform(self, df: DataFrame, output: str = "prediction") -> DataFrame:
        """``df`` with the prediction. A value without a weight adds nothing."""
        spark, total = df.sparkSession, self.numeric.prediction()
        columns = sorted({c for c, _ in self.weights})
        for c in columns:
            rows = [(v, w) for (column, v), w in self.weights.items() if column == c]
            table = spark.createDataFrame(rows, f"`{c}` string, `_weight_{c}` double")  # one row per code
            df = df.join(F.broadcast(table), c, "left")
            total = total + F.coalesce(F.col(f"_weight_{c}"), F.lit(0.0))
        return df.withColumn(output, total).drop(*(f"_weight_{c}" for c in columns))


def fit_coded(train: DataFrame, candidate: Candidate, codes: list[str], features: list[str]) -> CodedFit:
    """Fit the model to optimum on ``train``, whose code columns are those of :func:`code_values`. The penalty must have an L2 part."""
    moments, values = coded_moments(train, codes, features)
    fit = linear.fit_from_moments(moments, candidate)
    p = len(features)
    numeric = LinearFit(features, fit.coefficients[:p], fit.intercept, candidate)
    return CodedFit(numeric, dict(zip(values, map(float, fit.coefficients[p:]))), fit.extra["train_rmse"])
