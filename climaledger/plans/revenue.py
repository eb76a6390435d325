"""Monthly hospitality revenue index from the flat statistics export.

The export has one row per region, month and business category, with the
period split into a year (``zeit``) and a month code (``MONAT07``).  Values
use a decimal comma and ``...`` where no figure exists; anything else that
is not a number fails the job rather than turning silently into null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from climaledger.functions.parsing import month_code, month_start, strict_decimal_comma
from climaledger.operators.ordering import with_grouped_position
from climaledger.sources import tables

REVENUE_COLUMNS = ["statistik_code", "statistik_label", "zeit_code", "zeit",
                   "auspraegung1_code", "auspraegung1_label", "auspraegung4_code",
                   "auspraegung4_label", "auspraegung5_code", "auspraegung5_label", "umsatz"]
SERIES = ["auspraegung1_code", "auspraegung5_label"]

# Season of each calendar month, within the same year.
SEASONS = {1: "winter", 2: "winter", 12: "winter", 3: "spring", 4: "spring", 5: "spring",
           6: "summer", 7: "summer", 8: "summer", 9: "autumn", 10: "autumn", 11: "autumn"}


def typed_revenue(export: DataFrame) -> DataFrame:
    """Month code as int, ``zeit`` as the first day of the month, ``umsatz`` as double."""
    month = month_code("auspraegung4_code")
    return export.select(
        "statistik_code", "statistik_label", "zeit_code",
        month_start("zeit", month).alias("zeit"),
        "auspraegung1_code", "auspraegung1_label",
        month.alias("auspraegung4_code"),
        "auspraegung4_label", "auspraegung5_code", "auspraegung5_label",
        strict_decimal_comma("ums002_umsatz_2015_100", what="revenue").alias("umsatz"))


def revenue_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed_revenue(tables.revenue_export(spark, data_dir))


def series_order() -> list:
    """Within a category: month, then region; nulls last; the rest only breaks ties."""
    return [F.asc_nulls_last(c) for c in
            ["zeit", "auspraegung1_code", "auspraegung5_code",
             "statistik_code", "zeit_code", "auspraegung4_code", "umsatz",
             "statistik_label", "auspraegung1_label", "auspraegung4_label"]]


def sorted_series(rev: DataFrame) -> DataFrame:
    """Typed revenue rows with their position in category, month, region order."""
    return (with_grouped_position(rev, "auspraegung5_label", series_order())
            .select(*REVENUE_COLUMNS, "position"))


def completeness(rev: DataFrame) -> DataFrame:
    """Per series: rows, months with a value, first/last such month, repeated rows."""
    distinct_rows = (rev.groupBy(*rev.columns).agg(F.count(F.lit(1)).alias("_copies"))
                     .groupBy(*SERIES).agg(F.count(F.lit(1)).alias("_distinct")))
    valued = F.when(F.col("umsatz").isNotNull(), F.col("zeit"))
    per_series = rev.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(valued).alias("months_with_value"),
        F.min(valued).alias("first_month"), F.max(valued).alias("last_month"))
    return (per_series.join(distinct_rows, SERIES)
            .select(*SERIES, "rows", "months_with_value", "first_month", "last_month",
                    (F.col("rows") - F.col("_distinct")).alias("repeated_rows")))


def season_share(rev: DataFrame) -> DataFrame:
    """Each season's share of the year's summed index, per region and category."""
    season = F.element_at(F.create_map(*[x for m, s in SEASONS.items()
                                         for x in (F.lit(m), F.lit(s))]),
                          F.month("zeit"))
    totals = (rev.where(F.col("umsatz").isNotNull())
              .groupBy(*SERIES, F.year("zeit").alias("jahr"), season.alias("season"))
              .agg(F.sum("umsatz").alias("total")))
    year_total = F.sum("total").over(Window.partitionBy(*SERIES, "jahr"))
    return totals.select(*SERIES, "jahr", "season", "total",
                         F.try_divide(F.col("total"), F.when(year_total != 0, year_total))
                         .alias("share"))


# --- jobs over a data folder -------------------------------------------------

def revenue_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed monthly revenue rows with their position in category, month, region order."""
    return sorted_series(revenue_rows(spark, data_dir))


def revenue_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many months of each revenue series carry a value, and where the values start and end."""
    return completeness(revenue_rows(spark, data_dir))


def season_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each season's share of a year's summed revenue index per region and category."""
    return season_share(revenue_rows(spark, data_dir))
