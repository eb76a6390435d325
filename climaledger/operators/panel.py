"""Gap-free daily panels: one row per series and calendar day of a range.

The panel is built in one pass over the observations, without a spine join
or a cross join.  The observations are hash-partitioned on the series key
and sorted by day; each observed day then emits itself plus the missing
days up to the next observed day of its series (the first one also emits
the days from the range start).  A repeated day shows up as a next day equal
to the current one and fails the job.  The fill windows reuse the same
partitioning, so the whole panel costs a single shuffle of the observations.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _days(lo: Column, hi: Column) -> Column:
    """Days lo..hi inclusive; empty when lo > hi (sequence would count down)."""
    return F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<date>"))


def fill_both_ways(key: str, order: str, c: str) -> Column:
    """Last earlier value within the key, else the first later one."""
    w = Window.partitionBy(key).orderBy(order)
    forward = F.last(c, ignorenulls=True).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    backward = F.first(c, ignorenulls=True).over(
        w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return F.coalesce(forward, backward)


def densify_daily(obs: DataFrame, key: str, day: str, start: Column, end: Column,
                  fill: list[str], values: list[str], observed: str | None = None,
                  what: str = "station-day", partitioned: bool = False) -> DataFrame:
    """One row per key and day of [start, end]; ``fill`` columns filled both ways.

    Every key of ``obs`` gets the full range, also a key seen only outside
    it; days outside the range are dropped.  A repeated (key, day) anywhere
    in ``obs`` is an error.  ``observed`` names an optional boolean column
    that tells whether the row is backed by an observation.  Pass
    ``partitioned=True`` when ``obs`` is already hash-partitioned by ``key``.
    """
    w = Window.partitionBy(key).orderBy(day)
    d = F.col(day)
    nxt, prev = F.lead(day).over(w), F.lag(day).over(w)
    source = obs if partitioned else obs.repartition(key)
    checked = (source
               .select(key, *values, d.alias("_d"), nxt.alias("_next"), prev.alias("_prev"))
               .withColumn("_d", F.when(F.col("_next").isNull() | (F.col("_next") != F.col("_d")),
                                        F.col("_d"))
                           .otherwise(F.raise_error(F.concat(
                               F.lit(f"repeated {what}: "), F.col(key).cast("string"),
                               F.lit(" "), F.col("_d").cast("string"))).cast("date"))))
    cur, after = F.col("_d"), F.col("_next")
    own = F.when(cur.between(start, end), F.array(cur)).otherwise(F.array().cast("array<date>"))
    before = F.when(F.col("_prev").isNull(),
                    _days(start, F.least(F.date_sub(cur, 1), end))).otherwise(F.array().cast("array<date>"))
    gap = _days(F.greatest(F.date_add(cur, 1), start),
                F.least(F.coalesce(F.date_sub(after, 1), end), end))
    emitted = checked.select(key, *values, cur.alias("_d"),
                             F.explode(F.concat(before, own, gap)).alias(day))
    is_own = F.col(day) == F.col("_d")
    rows = emitted.select(key, day, *[F.when(is_own, F.col(c)).alias(c) for c in values],
                          *([is_own.alias(observed)] if observed else []))
    extra = [observed] if observed else []
    return rows.select(key, day,
                       *[fill_both_ways(key, day, c).alias(c) if c in fill else F.col(c)
                         for c in values], *extra)


def lit_date(d: dt.date | str) -> Column:
    if isinstance(d, str):
        d = dt.date.fromisoformat(d)
    return F.lit(d)
