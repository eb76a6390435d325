"""How much of campsite revenue's trend- and season-adjusted variance weather explains.

Both revenue and weather are monthly.  Each series is adjusted with the
classical additive decomposition: the trend is the centred 2x12 moving
average (weights 1/24, 1/12 x 11, 1/24 over 13 consecutive months; months
without a full window have no trend), and the seasonal effect is the mean
detrended value of the calendar month, centred to sum to zero.  What is left
is regressed on the adjusted weather measures:

* one row per measure: share of adjusted revenue variance explained by that
  measure alone (r squared) over the months where both are present;
* one row ``all``: the multiple-regression R squared (and adjusted R squared)
  over the months where revenue and every usable measure are present.

The heavy part, the daily all-station means of the panel, is a Spark
aggregation; the monthly series are a few hundred rows per measure.  Only
the (k+1) x (k+1) co-moment matrix of the adjusted series reaches the
driver, to solve the normal equations.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from climaledger.operators.correlation import correlation_matrix
from climaledger.plans.analysis import CAMPSITES, NATIONAL
from climaledger.plans.panel import build_panel, daily_means
from climaledger.plans.revenue import revenue_rows
from climaledger.session import shared_dir
from climaledger.sources.tables import MEASURES

OUTPUT_SCHEMA = "scope string, measure string, n bigint, r2 double, adj_r2 double"

# Weather measures used as explanatory series; the two quality-level columns
# describe the data, not the weather, and are left out.
WEATHER_MEASURES = [m for m in MEASURES if m not in ("qn_3", "qn_4")]


def month_index(month: Column) -> Column:
    return F.year(month) * 12 + F.month(month) - 1


def adjust(series: DataFrame, key: str, value: str) -> DataFrame:
    """Trend- and season-adjusted values of monthly series (columns key, month, value)."""
    base = series.where(F.col(value).isNotNull()).withColumn("_mi", month_index(F.col("month")))
    order = Window.partitionBy(key).orderBy("_mi")
    window = order.rangeBetween(-6, 6)
    after = F.first(value).over(order.rangeBetween(6, 6))
    before = F.first(value).over(order.rangeBetween(-6, -6))
    # Centred 2x12 moving average: the two outer months of the window count half.
    trend = F.when(F.count(value).over(window) == 13,
                   (F.sum(value).over(window) - (after + before) / 2) / 12)
    detrended = (base.select(key, "month", F.month("month").alias("_m"),
                             (F.col(value) - trend).alias("_d"))
                 .where(F.col("_d").isNotNull()))
    effects = detrended.groupBy(key, "_m").agg(F.avg("_d").alias("_s"))
    effects = effects.select(key, "_m", (F.col("_s") - F.avg("_s").over(Window.partitionBy(key)))
                             .alias("_c"))
    return (detrended.join(effects, [key, "_m"])
            .select(key, "month", (F.col("_d") - F.col("_c")).alias(value)))


def monthly_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Monthly campsite revenue (mean over export copies) and monthly weather measures (long)."""
    rev = revenue_rows(spark, data_dir).where(
        (F.col("auspraegung5_label") == CAMPSITES) & (F.col("auspraegung1_code") == NATIONAL))
    revenue = (rev.groupBy(F.col("zeit").alias("month")).agg(F.avg("umsatz").alias("value"))
               .select(F.lit("umsatz").alias("measure"), "month", "value"))
    daily = daily_means(build_panel(spark, data_dir), WEATHER_MEASURES)
    monthly = (daily.groupBy(F.trunc("mess_datum", "month").alias("month"))
               .agg(*[F.avg(m).alias(m) for m in WEATHER_MEASURES]))
    weather = monthly.unpivot(["month"], WEATHER_MEASURES, "measure", "value")
    return revenue, weather


def explained_share(adjusted: DataFrame, measures: list[str]) -> list[tuple]:
    """Rows of OUTPUT_SCHEMA from adjusted monthly series (measure, month, value)."""
    wide = (adjusted.groupBy("month").pivot("measure", ["umsatz", *measures])
            .agg(F.first("value")))
    single = correlation_matrix(wide, ["umsatz", *measures]).where(
        (F.col("col_x") == "umsatz") & (F.col("col_y") != "umsatz"))
    rows = []
    usable = []
    for r in single.collect():   # one row per measure
        r2 = None if r.r is None else float(r.r) ** 2
        rows.append(("single", r.col_y, int(r.n), r2, None))
        if r.r is not None:
            usable.append(r.col_y)
    usable.sort(key=measures.index)
    complete = wide.where(F.col("umsatz").isNotNull())
    for m in usable:
        complete = complete.where(F.col(m).isNotNull())
    k = len(usable)
    n = complete.count()
    r2 = adj = None
    if k and n > k + 1:
        cols = ["umsatz", *usable]
        stats = complete.agg(*[F.sum(F.col(a) * F.col(b)).alias(f"{i}_{j}")
                               for i, a in enumerate(cols) for j, b in enumerate(cols) if i <= j],
                             *[F.sum(c).alias(f"s{i}") for i, c in enumerate(cols)]).first()
        sums = np.array([stats[f"s{i}"] for i in range(k + 1)])
        gram = np.zeros((k + 1, k + 1))
        for i in range(k + 1):
            for j in range(i, k + 1):
                gram[i, j] = gram[j, i] = stats[f"{i}_{j}"]
        cov = gram - np.outer(sums, sums) / n
        syy, sxy, sxx = cov[0, 0], cov[1:, 0], cov[1:, 1:]
        if syy > 0:
            beta, _, rank, _ = np.linalg.lstsq(sxx, sxy, rcond=None)
            r2 = float(sxy @ beta / syy)
            # Measures that follow from others explain nothing more and cost no degree of freedom.
            adj = 1 - (1 - r2) * (n - 1) / (n - int(rank) - 1)
    rows.append(("all", ",".join(usable), n, r2, adj))
    return rows


def adjusted_variance_explained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of adjusted campsite revenue variance explained by each measure and by all jointly."""
    revenue, weather = monthly_inputs(spark, data_dir)
    shared_dir(spark)   # the checkpoint goes to the cluster's shared folder
    # A few hundred rows per measure; checkpointing them once keeps the
    # follow-up statistics from recomputing the panel.
    adjusted = adjust(revenue.unionByName(weather), "measure", "value").checkpoint()
    return spark.createDataFrame(explained_share(adjusted, WEATHER_MEASURES), OUTPUT_SCHEMA)
