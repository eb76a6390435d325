"""Reports from tables that are built once: the campsite report and the weather cube."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from climaledger.functions.stats import pearson
from climaledger.functions.text import repair_umlaut
from climaledger.plans import analysis
from climaledger.plans.panel import build_panel, daily_means
from climaledger.plans.revenue import revenue_series
from climaledger.session import fresh_subdir
from climaledger.sinks.published import read_dataset, write_dataset
from climaledger.sources import tables

CUBE_LEVELS = ["bundesland", "jahr", "monat"]


def campsite_answers(panel: DataFrame, revenue: DataFrame) -> DataFrame:
    """How national campsite revenue depends on the weather, from a stored panel and series.

    One row per question and item with its correlation; ``answer`` marks the strongest.
    """
    campsites = analysis.campsite_revenue(revenue)
    aligned = analysis.align_first_day(campsites, daily_means(panel, ["tmk"]), "tmk")
    temperature = aligned.agg(pearson("umsatz", "mean_temperature").alias("r"),
                              F.regr_count("umsatz", "mean_temperature").alias("n"))
    lags = analysis.sweep_series(aligned, analysis.SERIES)
    kept = panel.where(~F.col("stations_id").eqNullSafe(F.lit(analysis.EXCLUDED_STATION)))
    drivers = analysis.all_features(panel.sparkSession,
                                    analysis.driver_correlations(kept, campsites, []))

    def rows(question: str, item, found: DataFrame, strength, tie) -> DataFrame:
        return found.withColumn("r", F.round("r", 9)).select(
            F.lit(question).alias("question"), item.cast("string").alias("item"), "r", "n",
            strength.alias("strength"), tie.cast("string").alias("tie"))

    r, none = F.col("r"), F.lit(0)
    found = (rows("temperature", F.lit("tmk"), temperature, r, none)
             .union(rows("lag", F.col("lag"), lags, F.abs("r"),
                        F.format_string("%02d", F.col("lag") + 30)))
             .union(rows("driver", F.col("feature"), drivers, r, F.col("feature"))))
    # At most 61 rows share a question.
    best = Window.partitionBy("question").orderBy(F.desc_nulls_last("strength"), "tie")
    return found.select("question", "item", "r", "n", (
        (F.row_number().over(best) == 1) & r.isNotNull()).alias("answer"))


def cube(panel: DataFrame, states: DataFrame) -> DataFrame:
    """Weather statistics by state, year and calendar month with all subtotals.

    ``states`` has one row per station.  Station-days are first added up per
    station and month, so the eight groupings multiply small rows only.
    """
    means, extremes = ["tmk", "rsk", "sdk"], [(F.max, "txk"), (F.min, "tnk")]
    monthly = (panel.groupBy("stations_id", F.year("mess_datum").alias("jahr"),
                             F.month("mess_datum").alias("monat"))
               .agg(*[F.sum(m).alias(m) for m in means], *[F.count(m).alias(f"{m}_days") for m in means],
                    *[f(m).alias(m) for f, m in extremes])
               .join(states, "stations_id", "left"))
    level = F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in CUBE_LEVELS])
    return (monthly.cube(*CUBE_LEVELS)
            .agg(level.alias("level"), F.count_distinct("stations_id").alias("stations"),
                 F.sum("tmk_days").alias("tmk_days"),
                 *[F.try_divide(F.sum(m), F.sum(f"{m}_days")).alias(f"{m}_mean") for m in means],
                 F.max("txk").alias("txk_max"), F.min("tnk").alias("tnk_min"))
            .withColumn("level", F.when(F.col("level") == "", "total").otherwise(F.col("level")))
            .select("level", *CUBE_LEVELS, "stations", "tmk_days", *[f"{m}_mean" for m in means],
                    "txk_max", "tnk_min"))


# --- jobs over a data folder -------------------------------------------------

def campsite_report(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Store the weather panel and the revenue series once and answer from the stored tables."""
    root = out_root or fresh_subdir(spark, "campsite-report")
    write_dataset(build_panel(spark, data_dir), root, "weather_panel", "parquet")
    write_dataset(revenue_series(spark, data_dir), root, "revenue_series", "parquet")
    return campsite_answers(read_dataset(spark, root, "weather_panel", "parquet"),
                            read_dataset(spark, root, "revenue_series", "parquet"))


def weather_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather statistics by federal state, year and month for reports with subtotals."""
    states = tables.station_sheet(spark, data_dir).groupBy("stations_id").agg(
        F.min(repair_umlaut("bundesland")).alias("bundesland"))
    return cube(build_panel(spark, data_dir), states)
