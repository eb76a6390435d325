"""Correlation operators over many series at once.

All operators take the series key, ordering and value columns as arguments,
so one plan handles every region, category or measure together.  Pearson r
is always taken over complete pairs and is null when undefined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from climaledger.functions.stats import pearson_from_parts, pearson_parts

# Lags of the sweep, in rows of the series (months for monthly series).
DEFAULT_LAGS = range(-30, 31)


def shifted(x: str, k: int, w: Window) -> Column:
    """Value k rows earlier (k > 0) or -k rows later (k < 0); null past the ends."""
    if k == 0:
        return F.col(x)
    return F.lag(x, k).over(w) if k > 0 else F.lead(x, -k).over(w)


def lag_sweep(df: DataFrame, series: Sequence[str], order: Sequence[str], y: str, x: str,
              lags: Sequence[int] = DEFAULT_LAGS) -> DataFrame:
    """r(k) = corr(y[t], x[t-k]) for every lag k, per series.

    All shifted copies come from one window (one sort per series), are laid
    out as (lag, x) pairs with a generator, and reduced by one aggregation
    keyed by (series, lag) whose partial aggregate runs before the shuffle.
    Returns series columns, lag, r and n (pairs with both values present).
    """
    w = Window.partitionBy(*series).orderBy(*order)
    wide = df.select(*series, F.col(y).alias("y"),
                     *[shifted(x, k, w).alias(f"_x{i}") for i, k in enumerate(lags)])
    pairs = F.explode(F.array(*[F.struct(F.lit(k).alias("lag"), F.col(f"_x{i}").alias("x"))
                                for i, k in enumerate(lags)]))
    long = wide.select(*series, "y", pairs.alias("p")).select(*series, "y", "p.lag", "p.x")
    parts = long.groupBy(*series, "lag").agg(*pearson_parts("y", "x", "c"))
    return parts.select(*series, "lag",
                        pearson_from_parts(F.col("c_n"), F.col("c_sxx"), F.col("c_syy"),
                                           F.col("c_sxy")).alias("r"),
                        F.col("c_n").alias("n"))


def best_lag(sweep: DataFrame, series: Sequence[str]) -> DataFrame:
    """Lag with the largest |r| (rounded to 12 places) per series; ties to the smallest lag."""
    w = Window.partitionBy(*series).orderBy(F.desc(F.round(F.abs("r"), 12)), F.asc("lag"))
    return (sweep.where(F.col("r").isNotNull())
            .withColumn("_rank", F.row_number().over(w))
            .where("_rank = 1").drop("_rank"))


def rank_within(df: DataFrame, series: Sequence[str], by_abs: bool = False,
                name: str = "position", tie: str = "feature") -> DataFrame:
    """Position 1 = largest r (signed, or |r| rounded to 12 places); nulls last; ties by name."""
    key = F.round(F.abs("r"), 12) if by_abs else F.round("r", 12)
    w = (Window.partitionBy(*series) if series else Window.partitionBy()).orderBy(
        F.desc_nulls_last(key), F.asc(tie))
    return df.withColumn(name, F.row_number().over(w))


ROWS_FEATURE = "__rows"


def pooled_target_correlations(day_stats: DataFrame, targets: DataFrame, series: Sequence[str],
                               day: str, y: str, day_features: Sequence[str] = ()) -> DataFrame:
    """Pearson r of pooled row-level features with a per-day target, from per-day moments.

    The target is constant within a day, so the pooled co-moments follow
    from each day's count c, mean m and sum of squared deviations q of a
    feature: n = sum c, Sxx = sum(q + c (m - mean)^2), Syy = sum c (y - ybar)^2
    and Sxy = sum c (m - mean)(y - ybar).  The row-level table is reduced to
    one row per day and feature before any join, so the cost does not grow
    with the number of rows per day.

    ``day_stats`` comes from ``day_moments`` (columns day, feature, c, m, q).
    ``targets`` has the series columns, ``day``, ``y`` and any ``day_features``:
    values constant within the day (taken from the target side), weighted by
    the day's row count.  Returns series columns, feature, r and n.
    """
    joined = targets.where(F.col(y).isNotNull()).join(day_stats, day)
    # One pass over the join: a row-level feature stays as it is, the day's
    # row-count entry turns into one entry per day-level feature.
    own = F.array(F.struct(F.col("feature"), F.col("c"), F.col("m"), F.col("q"),
                           F.col("lo"), F.col("hi")))
    per_day = F.array(*[
        F.struct(F.lit(f).alias("feature"),
                 F.when(F.col(f).isNotNull(), F.col("c")).otherwise(F.lit(0)).alias("c"),
                 F.col(f).cast("double").alias("m"), F.lit(0.0).alias("q"),
                 F.col(f).cast("double").alias("lo"), F.col(f).cast("double").alias("hi"))
        for f in day_features]) if day_features else F.array().cast(
            "array<struct<feature:string,c:bigint,m:double,q:double,lo:double,hi:double>>")
    entries = F.when(F.col("feature") == F.lit(ROWS_FEATURE), per_day).otherwise(own)
    long = (joined.select(*series, F.col(y).cast("double").alias("y"),
                          F.explode(entries).alias("s"))
            .select(*series, "y", "s.feature", "s.c", "s.m", "s.q", "s.lo", "s.hi"))
    long = long.where(F.col("c") > 0)
    w = Window.partitionBy(*series, "feature")
    n = F.sum("c").over(w)
    centred = long.select(*series, "feature", "c", "q", "lo", "hi", "y",
                          (F.col("m") - F.sum(F.col("c") * F.col("m")).over(w) / n).alias("dx"),
                          (F.col("y") - F.sum(F.col("c") * F.col("y")).over(w) / n).alias("dy"))
    sums = exact_zero_variance(centred.groupBy(*series, "feature").agg(
        F.sum("c").alias("n"),
        F.sum(F.col("q") + F.col("c") * F.col("dx") * F.col("dx")).alias("sxx"),
        F.sum(F.col("c") * F.col("dy") * F.col("dy")).alias("syy"),
        F.sum(F.col("c") * F.col("dx") * F.col("dy")).alias("sxy"),
        F.min("lo").alias("x_lo"), F.max("hi").alias("x_hi"),
        F.min("y").alias("y_lo"), F.max("y").alias("y_hi")))
    return sums.select(*series, "feature",
                       pearson_from_parts(F.col("n"), F.col("sxx"), F.col("syy"),
                                          F.col("sxy")).alias("r"),
                       F.col("n").cast("bigint").alias("n"))


def day_moments(df: DataFrame, day: str, features: Sequence[str]) -> DataFrame:
    """Per day and feature: count c, mean m, sum of squared deviations q, min lo and max hi.

    Long form (one row per day and feature, plus a ``__rows`` feature whose
    count is the day's row count) keeps the aggregation to three functions,
    well inside whole-stage code generation however many features there are.
    """
    items = F.explode(F.array(
        F.struct(F.lit(ROWS_FEATURE).alias("feature"), F.lit(1.0).alias("x")),
        *[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("x"))
          for f in features]))
    long = df.select(day, items.alias("s")).select(day, "s.feature", "s.x")
    return long.groupBy(day, "feature").agg(
        F.count("x").alias("c"), F.avg("x").alias("m"),
        (F.var_pop("x") * F.count("x")).alias("q"),
        F.min("x").alias("lo"), F.max("x").alias("hi"))


def merge_comoments(parts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge partial co-moments (n, mx, my, cxx, cyy, cxy) into one row per key.

    Two small steps: the pooled means, then the centred sums plus the
    between-part terms n_p (mx_p - mx)(my_p - my).
    """
    w = Window.partitionBy(*keys)
    n = F.sum("n").over(w)
    centred = parts.where(F.col("n") > 0).select(
        *keys, "n", "cxx", "cyy", "cxy", "x_lo", "x_hi", "y_lo", "y_hi",
        (F.col("mx") - F.sum(F.col("n") * F.col("mx")).over(w) / n).alias("dx"),
        (F.col("my") - F.sum(F.col("n") * F.col("my")).over(w) / n).alias("dy"))
    sums = centred.groupBy(*keys).agg(
        F.sum("n").alias("n"),
        F.sum(F.col("cxx") + F.col("n") * F.col("dx") * F.col("dx")).alias("sxx"),
        F.sum(F.col("cyy") + F.col("n") * F.col("dy") * F.col("dy")).alias("syy"),
        F.sum(F.col("cxy") + F.col("n") * F.col("dx") * F.col("dy")).alias("sxy"),
        F.min("x_lo").alias("x_lo"), F.max("x_hi").alias("x_hi"),
        F.min("y_lo").alias("y_lo"), F.max("y_hi").alias("y_hi"))
    return exact_zero_variance(sums)


def exact_zero_variance(sums: DataFrame) -> DataFrame:
    """Zero the co-moments of a side that is constant on the pair rows (min == max).

    Centred sums of a constant column can come out as a tiny positive number
    after rounding; the extremes decide exactly.
    """
    flat_x = F.col("x_lo") == F.col("x_hi")
    flat_y = F.col("y_lo") == F.col("y_hi")
    return sums.select(
        *[c for c in sums.columns if c not in ("sxx", "syy", "sxy", "x_lo", "x_hi", "y_lo", "y_hi")],
        F.when(flat_x, F.lit(0.0)).otherwise(F.col("sxx")).alias("sxx"),
        F.when(flat_y, F.lit(0.0)).otherwise(F.col("syy")).alias("syy"),
        F.when(flat_x | flat_y, F.lit(0.0)).otherwise(F.col("sxy")).alias("sxy"))


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """r and n for every ordered pair of columns, each pair on its own complete rows.

    Every task reduces its rows to one co-moment row per unordered pair with
    vectorised numpy (``mapInArrow``); Spark merges those few rows.  The
    result is mirrored, and a diagonal entry is 1 wherever the variance is
    positive.  Work is linear in rows and quadratic only in the (small)
    number of columns.
    """
    from climaledger.operators.comoments import OUTPUT_SCHEMA, partition_moments
    spark = df.sparkSession
    cols = list(columns)
    numeric = df.select(*[F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate(cols)])
    parts = numeric.mapInArrow(partition_moments([f"c{i}" for i in range(len(cols))]),
                               OUTPUT_SCHEMA)
    merged = merge_comoments(parts, ["i", "j"])
    r = pearson_from_parts(F.col("n"), F.col("sxx"), F.col("syy"), F.col("sxy"))
    r = F.when(F.col("i") == F.col("j"), F.when(r.isNotNull(), F.lit(1.0))).otherwise(r)
    upper = merged.select("i", "j", r.alias("r"), F.col("n").cast("bigint").alias("n"))
    # Mirror with a generator rather than a union, which would compute the moments twice.
    mirrored = F.when(F.col("i") == F.col("j"), F.array(F.struct("i", "j"))).otherwise(
        F.array(F.struct("i", "j"), F.struct(F.col("j").alias("i"), F.col("i").alias("j"))))
    both = (upper.select(F.explode(mirrored).alias("k"), "r", "n")
            .select("k.i", "k.j", "r", "n"))
    grid = spark.createDataFrame(
        [(i, j, a, b) for i, a in enumerate(cols) for j, b in enumerate(cols)],
        "i int, j int, col_x string, col_y string")
    # At most len(columns)^2 entries: small by construction.
    return (grid.join(F.broadcast(both), ["i", "j"], "left")
            .select("col_x", "col_y", "r", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))
