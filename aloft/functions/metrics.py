"""Regression error metrics as aggregate Columns.

All of them are plain aggregates, so Spark computes them with a partial
aggregate per task and one small final merge, in one pass over the pairs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def mse(y: str | Column = "label", p: str | Column = "prediction") -> Column:
    """Mean squared error."""
    return F.avg(F.pow(_col(y) - _col(p), 2))


def rmse(y: str | Column = "label", p: str | Column = "prediction") -> Column:
    """Root mean squared error."""
    return F.sqrt(mse(y, p))


def r2(y: str | Column = "label", p: str | Column = "prediction") -> Column:
    """``1 - SSE/SST`` around the mean label, even for a model without intercept.

    Null when the label is constant or there are no rows.
    """
    sse = F.avg(F.pow(_col(y) - _col(p), 2))
    sst = F.var_pop(_col(y))
    return F.when(sst > 0, 1 - sse / sst)


def mae(y: str | Column = "label", p: str | Column = "prediction") -> Column:
    """Mean absolute error."""
    return F.avg(F.abs(_col(y) - _col(p)))


def explained_variance(y: str | Column = "label", p: str | Column = "prediction") -> Column:
    """``sum (p - mean y)^2 / n``, in squared label units (not a ratio)."""
    return F.var_pop(_col(p)) + F.pow(F.avg(_col(p)) - F.avg(_col(y)), 2)


def regression_metric_columns(y: str | Column = "label", p: str | Column = "prediction") -> list[Column]:
    """The five hold-out metrics, in report order, named."""
    return [
        mse(y, p).alias("mse"),
        rmse(y, p).alias("rmse"),
        r2(y, p).alias("r2"),
        mae(y, p).alias("mae"),
        explained_variance(y, p).alias("explained_variance"),
    ]
