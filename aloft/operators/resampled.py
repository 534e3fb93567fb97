"""Confidence bounds of the regression metrics by resampling.

Rows are dealt to a fixed number of cells by a hash of their key, and each cell
keeps the few sums from which all metrics follow. Resamples draw cells, not rows,
so a thousand of them cost the same at any table size: one pass over the rows,
then work on at most ``CELLS`` rows of sums. With fewer rows than cells this is
all but drawing the rows themselves.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aloft.functions import metrics as M

CELLS = 65_536
SUMS = {"y": "label", "yy": "label * label", "p": "prediction", "pp": "prediction * prediction",
        "ee": "(label - prediction) * (label - prediction)", "e": "abs(label - prediction)"}


def cell_sums(pairs: DataFrame, key: str = "flight_id") -> DataFrame:
    """``cell``, ``n`` and the sums of each cell.

    Rows equal in key, label and prediction are counted first and then spread
    over cells, as each of them can be drawn without the others. The cell does not
    depend on the prediction, whose last digits may differ between runs.
    """
    counted = pairs.groupBy(F.col(key).alias("key"), "label", "prediction").agg(F.count(F.lit(1)).alias("rows"))
    parts = F.least("rows", F.lit(CELLS))
    spread = counted.withColumn("parts", parts).select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"))
    share = F.expr("rows div parts + if(part < rows % parts, 1, 0)")
    placed = spread.select(F.pmod(F.xxhash64("key", "label", "part"), F.lit(CELLS)).alias("cell"), share.alias("n"), "label", "prediction")
    return placed.groupBy("cell").agg(F.sum("n").alias("n"), *(F.sum(F.col("n") * F.expr(s)).alias(name) for name, s in SUMS.items()))


def metrics_of(sums: np.ndarray) -> np.ndarray:
    """The five metrics, in report order, of rows of ``n`` and the sums; NaN where undefined."""
    with np.errstate(divide="ignore", invalid="ignore"):
        y, yy, p, pp, ee, e = (sums[:, 1:] / sums[:, :1]).T
        spread = yy - y * y
        r2 = np.where(spread > 1e-12 * yy, 1 - ee / spread, np.nan)
    return np.stack([ee, np.sqrt(ee), r2, e, pp - 2 * p * y + y * y], axis=1)


def confidence_bounds(pairs: DataFrame, key: str = "flight_id", confidence: float = 0.95, resamples: int = 2000, seed: int = 11) -> DataFrame:
    """``metric``, ``value``, ``lower`` and ``upper`` of the five metrics of ``label`` and ``prediction``.

    The bounds are percentiles over random resamples with replacement. They are
    the same whatever the order and partitioning of the rows. A metric that is
    undefined on the whole table has neither value nor bounds.
    """
    values = pairs.agg(*M.regression_metric_columns()).first()
    cells = np.array(sorted(tuple(float(x) for x in r) for r in cell_sums(pairs, key).collect())).reshape(-1, len(SUMS) + 2)[:, 1:]
    drawn = np.random.default_rng(seed)
    found = np.full((resamples, len(values)), np.nan)
    if len(cells):
        times = (np.bincount(drawn.integers(len(cells), size=len(cells)), minlength=len(cells)) for _ in range(resamples))
        found = metrics_of(np.array([t @ cells for t in times]))
    tail = (1 - confidence) / 2
    rows = []
    for (name, value), column in zip(values.asDict().items(), found.T):
        defined = column[~np.isnan(column)]
        bounds = np.quantile(defined, [tail, 1 - tail]).tolist() if value is not None and len(defined) else [None, None]
        rows.append((name, value, *bounds))
    return pairs.sparkSession.createDataFrame(rows, "metric string, value double, lower double, upper double")
