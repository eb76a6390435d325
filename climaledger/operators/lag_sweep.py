"""Best lag between one series and many others, computed series by series with numpy.

A monthly series is short, but a sweep pairs it with every lag of every measure.
Spark deals out the series; one call then sweeps all measures of a series at once
instead of turning every row into one row per measure and lag.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Ship this module's code with the task, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def lag_correlations(y: np.ndarray, x: np.ndarray, lags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """r(k) = corr(y[t], x[t-k]) and its number of complete pairs, per lag and column of ``x``.

    NaN stands for a missing value; r is NaN with fewer than two pairs or
    where one side does not vary.
    """
    at = np.arange(len(y)) - lags[:, None]
    inside = (at >= 0) & (at < len(y))
    moved = np.where(inside[..., None], x[np.where(inside, at, 0)], np.nan)
    fixed = np.broadcast_to(y[None, :, None], moved.shape)
    both = ~np.isnan(moved) & ~np.isnan(fixed)
    n = both.sum(axis=1)

    def centred(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        known = np.where(both, values, 0.0)
        mean = known.sum(axis=1, keepdims=True) / np.maximum(n, 1)[:, None]
        varies = (np.where(both, values, np.inf).min(axis=1, initial=np.inf)
                  < np.where(both, values, -np.inf).max(axis=1, initial=-np.inf))
        return np.where(both, values - mean, 0.0), varies

    (a, a_varies), (b, b_varies) = centred(fixed), centred(moved)
    with np.errstate(invalid="ignore", divide="ignore"):
        r = (a * b).sum(axis=1) / np.sqrt((a * a).sum(axis=1) * (b * b).sum(axis=1))
    return np.where((n >= 2) & a_varies & b_varies, r, np.nan), n


def best_lag_per_measure(df: DataFrame, series: Sequence[str], order: str, y: str, measures: Sequence[str],
                         lags: Sequence[int]) -> DataFrame:
    """``series, measure, lag, r, n`` of the lag with the largest |r| for each series and measure.

    Rows are ordered by ``order``, rows of the same date by ``y``.  |r| is compared
    rounded to 12 places; ties go to the smallest lag, and a measure without any
    defined r has no row.  A series must fit a task.
    """
    keys, names, steps = list(series), list(measures), np.array(sorted(lags))

    def sweep(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([(order, "ascending"), (y, "ascending")])
        number = lambda c: rows[c].to_numpy().astype(float)
        r, n = lag_correlations(number(y), np.stack([number(m) for m in names], axis=1), steps)
        strength = np.where(np.isnan(r), -1.0, np.round(np.abs(r), 12))
        best = strength.argmax(axis=0)
        found = [i for i in range(len(names)) if strength[best[i], i] >= 0]
        first = rows.slice(0, 1).to_pylist()[0]
        return pa.table({
            **{k: pa.array([first[k]] * len(found), rows.schema.field(k).type) for k in keys},
            "measure": pa.array([names[i] for i in found], pa.string()),
            "lag": pa.array([int(steps[best[i]]) for i in found], pa.int32()),
            "r": pa.array([float(r[best[i], i]) for i in found], pa.float64()),
            "n": pa.array([int(n[best[i], i]) for i in found], pa.int64())})

    kinds = dict(df.dtypes)
    schema = ", ".join([f"`{k}` {kinds[k]}" for k in keys] + ["measure string", "lag int", "r double", "n long"])
    columns = [*keys, order, y, *[F.col(m).cast("double").alias(m) for m in names]]
    return df.select(*columns).groupBy(*keys).applyInArrow(sweep, schema)
