"""Join helpers that only broadcast what is proven small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a dimension-like side may have before it is shipped to every executor.
DEFAULT_BROADCAST_ROWS = 2_000_000


def broadcast_if_bounded(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS,
                         known_rows: int | None = None,
                         bound_by: DataFrame | None = None) -> DataFrame:
    """Broadcast ``df`` when it provably has at most ``max_rows`` rows, else leave it to a shuffle join.

    The bound comes from, in order of preference:

    * ``known_rows``: an upper bound that follows from how ``df`` is built,
      e.g. one row per day of a fixed date range;
    * ``bound_by``: a cheaper table with at least as many rows as ``df``
      (``df`` filters, projects or aggregates it), counted instead;
    * counting ``df`` itself, stopping at ``max_rows + 1``.

    Beyond the bound the plan keeps a shuffle join, so growth of the side
    cannot exhaust executor memory.
    """
    if known_rows is not None:
        return F.broadcast(df) if known_rows <= max_rows else df
    probe = bound_by if bound_by is not None else df
    if probe.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    if bound_by is not None:
        return broadcast_if_bounded(df, max_rows)
    return df


def spread_if_few_splits(df: DataFrame) -> DataFrame:
    """Deal rows out to all cores when the source comes in fewer pieces, e.g. as one large row group.

    A source that already has a piece for every core is left alone, without a shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df
