"""How weather relates to revenue: alignment, lag sweeps and driver rankings.

Revenue is monthly and dated on the first of the month; by default it is
compared with the all-station mean of that first day, with variants that use
the whole month's mean.  Every analysis runs for all revenue series in one plan.

Jobs build the weather panel and the revenue series from the raw tables, or read
them from ``stored``, the folder into which ``publish_datasets`` has written them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from climaledger.operators.correlation import (DEFAULT_LAGS, best_lag, correlation_matrix,
                                               day_moments, lag_sweep, pooled_target_correlations,
                                               rank_within)
from climaledger.functions.stats import pearson
from climaledger.operators.joins import broadcast_if_bounded
from climaledger.operators.lag_sweep import best_lag_per_measure
from climaledger.plans.panel import (PANEL_DAYS, build_panel, daily_means, state_daily,
                                     station_states)
from climaledger.plans.revenue import SERIES, revenue_rows
from climaledger.sinks.published import read_dataset
from climaledger.sources import tables
from climaledger.sources.tables import GEO_COLUMNS, MEASURES

# The national campsite series that the driver ranking studies.
CAMPSITES = "Campingplätze"
NATIONAL = "DG"
# Station left out of the driver ranking.
EXCLUDED_STATION = 5792
# Numeric panel columns ranked as drivers, plus the month number of the revenue row.
PANEL_FEATURES = ["stations_id", *MEASURES, *GEO_COLUMNS]
DRIVER_FEATURES = [*PANEL_FEATURES, "auspraegung4_code"]


def align_first_day(rev: DataFrame, daily: DataFrame, value: str,
                    out: str = "mean_temperature", days: int = PANEL_DAYS) -> DataFrame:
    """Each revenue row beside the day value of its month's first day (inner join).

    ``daily`` has one row per day of the panel range, so ``days`` bounds it.
    """
    day_values = daily.select(F.col("mess_datum").alias("zeit"), value)
    return (rev.join(broadcast_if_bounded(day_values, known_rows=days), "zeit")
            .select(F.col("zeit").alias("datum"), *SERIES, "umsatz", F.col(value).alias(out)))


def monthly_of_daily(daily: DataFrame, value: str) -> DataFrame:
    """Mean of the non-null daily values per calendar month, keyed by the month's first day."""
    return (daily.groupBy(F.trunc("mess_datum", "month").alias("mess_datum"))
            .agg(F.avg(value).alias(value)))


def prepared(spark: SparkSession, data_dir: str, stored: str | None = None) -> tuple[DataFrame, DataFrame]:
    """The weather panel and the typed revenue rows, built anew or read from a published folder."""
    if stored is None:
        return build_panel(spark, data_dir), revenue_rows(spark, data_dir)
    return tuple(read_dataset(spark, stored, name, "parquet") for name in ("weather_panel", "revenue_series"))


def first_day_temperature(spark: SparkSession, data_dir: str, stored: str | None = None) -> DataFrame:
    panel, rev = prepared(spark, data_dir, stored)
    return align_first_day(rev, daily_means(panel, ["tmk"]), "tmk")


def month_mean_temperature(spark: SparkSession, data_dir: str, stored: str | None = None) -> DataFrame:
    panel, rev = prepared(spark, data_dir, stored)
    return align_first_day(rev, monthly_of_daily(daily_means(panel, ["tmk"]), "tmk"), "tmk")


def sweep_series(aligned: DataFrame, series: list[str], x: str = "mean_temperature") -> DataFrame:
    return lag_sweep(aligned, series, ["datum", "umsatz", x], "umsatz", x)


def driver_table(spark: SparkSession, data_dir: str, stored: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Panel rows without the excluded station, and the typed revenue rows."""
    panel, rev = prepared(spark, data_dir, stored)
    return panel.where(~F.col("stations_id").eqNullSafe(F.lit(EXCLUDED_STATION))), rev


def driver_correlations(panel: DataFrame, rev: DataFrame, series: list[str]) -> DataFrame:
    """r of every driver feature with the revenue of each series over pooled station-days."""
    # Revenue exists for first days of months only; no other day can pair with it.
    days = rev.select(F.col("zeit").alias("mess_datum")).distinct()
    panel = panel.join(broadcast_if_bounded(days, known_rows=PANEL_DAYS), "mess_datum", "left_semi")
    # One row per panel day and feature: bounded by the length of the date range.
    stats = broadcast_if_bounded(day_moments(panel, "mess_datum", PANEL_FEATURES),
                                 known_rows=PANEL_DAYS * (len(PANEL_FEATURES) + 1))
    targets = rev.select(*series, F.col("zeit").alias("mess_datum"), "umsatz", "auspraegung4_code")
    return pooled_target_correlations(stats, targets, series, "mess_datum", "umsatz",
                                      day_features=["auspraegung4_code"])


def campsite_revenue(rev: DataFrame) -> DataFrame:
    return rev.where((F.col("auspraegung5_label") == CAMPSITES)
                     & (F.col("auspraegung1_code") == NATIONAL))


# --- jobs over a data folder -------------------------------------------------

def temperature_vs_revenue(spark: SparkSession, data_dir: str, stored: str | None = None) -> DataFrame:
    """Each monthly revenue row beside the all-station mean temperature of the month's first day."""
    return first_day_temperature(spark, data_dir, stored)


def preview_rows(spark: SparkSession, data_dir: str, stored: str | None = None) -> DataFrame:
    """First five rows of the revenue and temperature table, by date and series."""
    order = [F.asc("datum"), F.asc("auspraegung1_code"), F.asc("auspraegung5_label"),
             F.asc("umsatz"), F.asc("mean_temperature")]
    top = first_day_temperature(spark, data_dir, stored).orderBy(*order).limit(5)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("position"), "*")


def revenue_temperature_long(spark: SparkSession, data_dir: str, stored: str | None = None) -> DataFrame:
    """Long table behind the revenue and temperature chart."""
    wide = first_day_temperature(spark, data_dir, stored)
    return wide.unpivot(["datum", *SERIES], ["umsatz", "mean_temperature"], "variable", "value")


def cross_correlation(spark: SparkSession, data_dir: str, stored: str | None = None) -> DataFrame:
    """Correlation of each revenue series with the first-day temperature at lags -30..30 months."""
    return sweep_series(first_day_temperature(spark, data_dir, stored), SERIES)


def lag_analysis(spark: SparkSession, data_dir: str, stored: str | None = None) -> DataFrame:
    """Per region and category, the lag in months with the strongest revenue-temperature correlation."""
    return best_lag(cross_correlation(spark, data_dir, stored), SERIES)


def lag_analysis_monthly_mean(spark: SparkSession, data_dir: str, stored: str | None = None) -> DataFrame:
    """Best lag per revenue series against the whole month's mean temperature."""
    return best_lag(sweep_series(month_mean_temperature(spark, data_dir, stored), SERIES), SERIES)


def monthly_weather_vs_revenue(spark: SparkSession, data_dir: str, stored: str | None = None) -> DataFrame:
    """Correlation of each revenue series with the whole month's mean temperature."""
    aligned = month_mean_temperature(spark, data_dir, stored)
    return aligned.groupBy(*SERIES).agg(
        pearson("umsatz", "mean_temperature").alias("r"),
        F.regr_count("umsatz", "mean_temperature").alias("n"))


def measure_lag_sweep(spark: SparkSession, data_dir: str, stored: str | None = None) -> DataFrame:
    """Best lag per revenue series and measure, against each measure's first-day all-station mean."""
    panel, rev = prepared(spark, data_dir, stored)
    daily = daily_means(panel, MEASURES).withColumnRenamed("mess_datum", "zeit")
    aligned = rev.select("zeit", *SERIES, "umsatz").join(broadcast_if_bounded(daily, known_rows=PANEL_DAYS), "zeit")
    return best_lag_per_measure(aligned, SERIES, "zeit", "umsatz", MEASURES, DEFAULT_LAGS)


def state_lag_analysis(spark: SparkSession, data_dir: str, stored: str | None = None) -> DataFrame:
    """Best lag per state and category against the first-day mean temperature of the state's stations."""
    sheet = tables.station_sheet(spark, data_dir)
    states = station_states(sheet)
    panel, rev = prepared(spark, data_dir, stored)
    per_state = state_daily(panel, states, sheet=sheet)
    rev = rev.where(F.col("auspraegung1_code") != F.lit(NATIONAL))
    day = per_state.select(F.col("bundesland").alias("auspraegung1_label"),
                           F.col("mess_datum").alias("zeit"), "mean_tmk")
    # At most one row per sheet state and panel day.
    n_states = states.select("bundesland").distinct().count()
    aligned = (rev.join(broadcast_if_bounded(day, known_rows=n_states * PANEL_DAYS),
                        ["auspraegung1_label", "zeit"])
               .select(F.col("zeit").alias("datum"), "auspraegung1_label", "auspraegung5_label",
                       "umsatz", F.col("mean_tmk").alias("mean_temperature")))
    series = ["auspraegung1_label", "auspraegung5_label"]
    return best_lag(sweep_series(aligned, series), series)


def driver_ranking(spark: SparkSession, data_dir: str, stored: str | None = None) -> DataFrame:
    """Numeric panel columns ranked by signed correlation with national campsite revenue."""
    panel, rev = driver_table(spark, data_dir, stored)
    corr = driver_correlations(panel, campsite_revenue(rev), [])
    full = all_features(spark, corr)
    return rank_within(full, []).select("feature", "r", "n", "position")


def driver_ranking_by_abs(spark: SparkSession, data_dir: str, stored: str | None = None) -> DataFrame:
    """National campsite drivers ranked by strength of correlation regardless of sign."""
    panel, rev = driver_table(spark, data_dir, stored)
    corr = driver_correlations(panel, campsite_revenue(rev), [])
    full = all_features(spark, corr)
    return rank_within(full, [], by_abs=True).select("feature", "r", "n", "position")


def category_driver_ranking(spark: SparkSession, data_dir: str, stored: str | None = None) -> DataFrame:
    """Driver ranking for every region and category, each over its own pooled station-days."""
    panel, rev = driver_table(spark, data_dir, stored)
    corr = driver_correlations(panel, rev, SERIES)
    grid = (rev.select(*SERIES).distinct()
            .select(*SERIES, F.explode(F.array(*[F.lit(f) for f in DRIVER_FEATURES]))
                    .alias("feature")))
    full = grid.join(corr, [*SERIES, "feature"], "left").select(
        *SERIES, "feature", "r", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))
    return rank_within(full, SERIES).select(*SERIES, "feature", "r", "n", "position")


def all_features(spark: SparkSession, corr: DataFrame) -> DataFrame:
    """One row per driver feature, with n = 0 and null r where no pair exists."""
    features = spark.createDataFrame([(f,) for f in DRIVER_FEATURES], "feature string")
    # At most one correlation per feature: small by construction.
    return features.join(F.broadcast(corr), "feature", "left").select(
        "feature", "r", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


def campsite_matrix(spark: SparkSession, data_dir: str, stored: str | None = None) -> DataFrame:
    """Pearson r of every pair of numeric columns of the campsite driver table."""
    panel, rev = driver_table(spark, data_dir, stored)
    camp = campsite_revenue(rev).select(F.col("zeit").alias("mess_datum"), "umsatz",
                                        "auspraegung4_code")
    table = panel.join(broadcast_if_bounded(camp, bound_by=rev), "mess_datum", "left")
    return correlation_matrix(table, [*DRIVER_FEATURES, "umsatz"])
