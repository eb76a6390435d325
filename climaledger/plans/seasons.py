"""How revenue follows the seasons: trend and season of each series, and school holidays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from climaledger.functions.stats import pearson
from climaledger.functions.text import state_slug
from climaledger.plans.holidays import manifest, school_holiday_days
from climaledger.plans.revenue import SERIES, revenue_rows

REGION_SERIES = ["auspraegung1_label", "auspraegung5_label"]


def decompose(rev: DataFrame) -> DataFrame:
    """Classical additive decomposition of monthly series; exact copies of rows count once.

    The trend is the centred average over thirteen calendar months, the outer two
    weighing half; a month without a value leaves a gap in it.  The seasonal means of
    the calendar months are centred, so that they add nothing to a series' level.
    """
    series = Window.partitionBy(*SERIES)
    by_month = series.orderBy("month_no")
    inner, outer = by_month.rangeBetween(-5, 5), by_month.rangeBetween(-6, 6)
    calendar_month = Window.partitionBy(*SERIES, "month")
    detrended = F.col("umsatz") - F.col("trend")
    # Every calendar month counts once, however many rows it has.
    weight = F.when(F.col("seasonal_mean").isNotNull(), 1 / F.col("rows"))
    return (rev.distinct().select(*SERIES, F.col("zeit").alias("datum"), "umsatz",
                                  F.month("zeit").alias("month"),
                                  (F.year("zeit") * 12 + F.month("zeit")).alias("month_no"))
            .withColumn("trend", F.when(F.count("umsatz").over(outer) == 13, (
                F.sum("umsatz").over(outer) + F.sum("umsatz").over(inner)) / 24))
            .withColumn("seasonal_mean", F.avg(detrended).over(calendar_month))
            .withColumn("rows", F.count(F.lit(1)).over(calendar_month))
            .withColumn("season", F.col("seasonal_mean") - F.try_divide(
                F.sum(F.col("seasonal_mean") * weight).over(series), F.sum(weight).over(series)))
            .select(*SERIES, "datum", "umsatz", "trend", "season",
                    (detrended - F.col("season")).alias("remainder")))


def with_holiday_share(rev: DataFrame, days: DataFrame) -> DataFrame:
    """Adds ``share``, the part of the month's days that are school holidays in the row's state.

    It is null in years for which no holiday of the state is known.
    """
    days = days.select(state_slug("bundesland").alias("slug"), "datum")
    months = days.groupBy("slug", F.trunc("datum", "month").alias("zeit")).agg(
        F.count("datum").alias("free_days"))
    years = days.select("slug", F.year("datum").alias("year"), F.lit(True).alias("known")).distinct()
    share = F.coalesce("free_days", F.lit(0)) / F.day(F.last_day("zeit"))
    own = rev.withColumn("slug", state_slug("auspraegung1_label")).withColumn("year", F.year("zeit"))
    return (own.join(years, ["slug", "year"], "left").join(months, ["slug", "zeit"], "left")
            .withColumn("share", F.when(F.col("known"), share)))


def holiday_correlations(rev: DataFrame) -> DataFrame:
    """Correlation of ``umsatz`` and ``share`` per region and category, also within calendar months."""
    both = F.col("umsatz").isNotNull() & F.col("share").isNotNull()
    same_month = Window.partitionBy(*REGION_SERIES, F.month("zeit"), both)

    def apart_from_season(value: str) -> Column:
        # Equal values have no deviation at all, not one of a rounding error.
        equal = F.min(value).over(same_month) == F.max(value).over(same_month)
        return F.when(equal, F.lit(0.0)).otherwise(F.col(value) - F.avg(value).over(same_month))

    rows = rev.select(*REGION_SERIES, "umsatz", "share", both.alias("both"),
                      F.when(both, apart_from_season("umsatz")).alias("own_umsatz"),
                      F.when(both, apart_from_season("share")).alias("own_share"))
    return rows.groupBy(*REGION_SERIES).agg(
        pearson("umsatz", "share").alias("r"), pearson("own_umsatz", "own_share").alias("r_season"),
        F.count_if("both").alias("n"))


# --- jobs over a data folder -------------------------------------------------

def revenue_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend, season and remainder of every monthly revenue series."""
    return decompose(revenue_rows(spark, data_dir))


def school_holiday_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """How revenue moves with the share of school-holiday days, overall and apart from the season."""
    # Ten states, as the manifest is fixed.
    states = F.broadcast(manifest(spark).select("slug").distinct())
    rev = (revenue_rows(spark, data_dir).withColumn("slug", state_slug("auspraegung1_label"))
           .join(states, "slug", "left_semi"))
    return holiday_correlations(with_holiday_share(rev, school_holiday_days(spark, data_dir)))
