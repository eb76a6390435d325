"""Pairwise-complete co-moments of many numeric columns, one row per pair and task.

Each task reduces its rows to, for every pair of columns (i <= j), the count
of rows where both are present, the two means over those rows and the
centred sums of squares and cross-products.  Values are shifted by the
batch's column means before any product is formed, and batches are merged
with the parallel update of Chan, Golub and LeVeque, so large offsets (ids,
air pressure) do not cancel digits.  The per-task rows are merged in Spark
(``merge_comoments``), so no data passes through the driver.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Ship this module's code with the task, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

OUTPUT_SCHEMA = ("i int, j int, n double, mx double, my double, "
                 "cxx double, cyy double, cxy double, "
                 "x_lo double, x_hi double, y_lo double, y_hi double")


def batch_moments(x: np.ndarray):
    """(n, mx, my, cxx, cyy, cxy) as k x k arrays for one block of rows (NaN = missing)."""
    present = ~np.isnan(x)
    m = present.astype(np.float64)
    counts = m.sum(axis=0)
    shift = np.where(counts > 0, np.nansum(x, axis=0) / np.maximum(counts, 1), 0.0)
    xs = np.where(present, x - shift, 0.0)
    n = m.T @ m
    s = xs.T @ m                       # s[i, j]: sum of x_i where i and j are present
    q = (xs * xs).T @ m                # q[i, j]: sum of x_i^2 where both are present
    p = xs.T @ xs                      # p[i, j]: sum of x_i x_j where both are present
    with np.errstate(invalid="ignore", divide="ignore"):
        mi = np.where(n > 0, s / n, 0.0)
        mj = np.where(n > 0, s.T / n, 0.0)
    cxx = q - n * mi * mi
    cyy = q.T - n * mj * mj
    cxy = p - n * mi * mj
    return n, mi + shift[:, None], mj + shift[None, :], cxx, cyy, cxy


def batch_extremes(x: np.ndarray):
    """(x_lo, x_hi) as k x k arrays: min and max of column i over rows where i and j are present.

    They make a zero variance exact: rounding in the moments can leave a
    tiny positive variance for a column that is constant on a pair's rows.
    """
    present = ~np.isnan(x)
    k = x.shape[1]
    lo = np.full((k, k), np.inf)
    hi = np.full((k, k), -np.inf)
    for j in range(k):
        both = present & present[:, j:j + 1]
        lo[:, j] = np.where(both, x, np.inf).min(axis=0)
        hi[:, j] = np.where(both, x, -np.inf).max(axis=0)
    return lo, hi


def merge(a, b):
    """Combine two sets of pairwise moments (Chan et al. parallel update)."""
    na, mxa, mya, cxxa, cyya, cxya = a
    nb, mxb, myb, cxxb, cyyb, cxyb = b
    n = na + nb
    with np.errstate(invalid="ignore", divide="ignore"):
        wb = np.where(n > 0, nb / n, 0.0)
        f = np.where(n > 0, na * nb / n, 0.0)
    dx, dy = mxb - mxa, myb - mya
    dx = np.where((na > 0) & (nb > 0), dx, 0.0)
    dy = np.where((na > 0) & (nb > 0), dy, 0.0)
    mx = np.where(na > 0, mxa + dx * wb, mxb)
    my = np.where(na > 0, mya + dy * wb, myb)
    return (n, mx, my, cxxa + cxxb + dx * dx * f, cyya + cyyb + dy * dy * f,
            cxya + cxyb + dx * dy * f)


def partition_moments(columns: list[str]):
    """mapInArrow function emitting one row per column pair (i <= j) for the whole task."""
    k = len(columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = lo = hi = None
        for batch in batches:
            if batch.num_rows == 0:
                continue
            x = np.column_stack([
                batch.column(c).to_numpy(zero_copy_only=False).astype(np.float64)
                for c in columns])
            moments = batch_moments(x)
            b_lo, b_hi = batch_extremes(x)
            if total is None:
                total, lo, hi = moments, b_lo, b_hi
            else:
                total = merge(total, moments)
                lo, hi = np.minimum(lo, b_lo), np.maximum(hi, b_hi)
        if total is None:
            return
        iu, ju = np.triu_indices(k)
        out = {"i": iu.astype(np.int32), "j": ju.astype(np.int32)}
        for name, arr in zip(["n", "mx", "my", "cxx", "cyy", "cxy"], total):
            out[name] = arr[iu, ju]
        # x is column i, y is column j; y's extremes on the pair rows are lo[j, i].
        out["x_lo"], out["x_hi"] = lo[iu, ju], hi[iu, ju]
        out["y_lo"], out["y_hi"] = lo[ju, iu], hi[ju, iu]
        for name in ["x_lo", "x_hi", "y_lo", "y_hi"]:
            out[name] = np.where(np.isfinite(out[name]), out[name], np.nan)
        yield pa.RecordBatch.from_pydict(out)

    return run
