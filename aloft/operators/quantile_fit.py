"""Linear models of quantiles of the label.

A quantile model has the least mean loss, which charges ``q`` a unit for labels
above the prediction and ``1 - q`` for those below. The kink of this loss is
rounded over a width that shrinks from pass to pass, and each pass over the rows
gives the slope and curvature for one Newton step of every model. Tasks return
only sums.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aloft.operators.linear import Candidate, LinearFit, collect_moments, fit_from_moments
from aloft.schema import FEATURE_COLUMNS


def quantile_loss(q: float, label: Column, prediction: Column) -> Column:
    """Loss of one row."""
    return F.greatest(q * (label - prediction), (q - 1) * (label - prediction))


def pass_sums(rows: DataFrame, centre: np.ndarray, scale: np.ndarray, quantiles: list[float], points: np.ndarray, widths: np.ndarray) -> np.ndarray:
    """For each model: its loss, what the rounding adds to it, the slope, and the curvature, summed over all rows.

    The last column of ``rows`` is the label; the others are centred and scaled.
    """
    size = len(centre) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(quantiles), 2 + size + size * size))
        for batch in batches:
            *features, y = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            x = np.column_stack([np.ones(len(y)), *((f - c) / s for f, c, s in zip(features, centre, scale))])
            for out, q, point, width in zip(total, quantiles, points, widths):
                error = y - x @ point
                near = np.exp(-np.abs(error) / width)
                below = np.where(error > 0, near, 1) / (1 + near)
                out[0] += np.maximum(q * error, (q - 1) * error).sum()
                out[1] += width * np.log1p(near).sum()
                out[2 : 2 + size] += x.T @ (q - below)
                out[2 + size :] += (x.T @ (x * (below * (1 - below) / width)[:, None])).ravel()
        yield pa.RecordBatch.from_pydict({"place": pa.array(np.arange(total.size), pa.int64()), "total": pa.array(total.ravel())})

    flat = np.zeros(len(quantiles) * (2 + size + size * size))
    for place, total in rows.mapInArrow(run, "place long, total double").groupBy("place").agg(F.sum("total")).collect():
        flat[place] = total
    return flat.reshape(len(quantiles), -1)


def fit_quantiles(train: DataFrame, quantiles: list[float], features: list[str] = FEATURE_COLUMNS, label: str = "label",
                  tolerance: float = 2e-4, passes: int = 80) -> list[LinearFit]:
    """A model with intercept for each quantile, with a mean loss on ``train`` within about ``tolerance`` of the least possible.

    Starts from least squares. Each model keeps the best point it has met.
    Cache ``train``: it is read up to ``passes`` times. An empty table gives
    models that predict 0.
    """
    moments = collect_moments(train, [*features, label])
    if not moments.n:
        return [LinearFit(list(features), np.zeros(len(features)), 0.0) for _ in quantiles]
    spread = moments.sd
    centre, scale = moments.mean[:-1], np.where(spread[:-1] > 0, spread[:-1], 1.0)
    rows = train.select(*features, label)
    size, models = len(features) + 1, range(len(quantiles))
    start = fit_from_moments(moments, Candidate(0.0, True, 0.0))
    base = np.tile(np.r_[start.intercept + start.coefficients @ centre, start.coefficients * scale], (len(quantiles), 1))
    points, best = base.copy(), base.copy()
    widths = np.full(len(quantiles), max(start.extra["train_rmse"], 1e-9))
    least, reached, done = (np.full(len(quantiles), v) for v in (np.inf, np.inf, False))
    for _ in range(passes):
        for i, sums in zip(models, pass_sums(rows, centre, scale, quantiles, points, widths) / moments.n):
            loss, rounding, slope, curvature = sums[0], sums[1], sums[2 : 2 + size], sums[2 + size :].reshape(size, size)
            if loss < least[i]:
                least[i], best[i] = loss, points[i]
            if loss + rounding > reached[i] * (1 + 1e-12):  # the step went too far
                points[i] = (base[i] + points[i]) / 2
                continue
            base[i], reached[i] = points[i], loss + rounding
            step = np.linalg.pinv(curvature, rcond=1e-10, hermitian=True) @ slope
            if slope @ step > max(tolerance * loss, 0.3 * rounding):
                points[i] = base[i] + step
            elif rounding > tolerance * loss and widths[i] > 1e-9 * spread[-1]:
                widths[i], reached[i] = widths[i] / 4, np.inf
            else:
                done[i] = True
        if done.all():
            break
    weights = best[:, 1:] / scale
    return [LinearFit(list(features), w, float(b - w @ centre)) for w, b in zip(weights, best[:, 0])]
