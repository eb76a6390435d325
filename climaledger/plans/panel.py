"""The gap-free daily weather panel and the summaries built on it.

The panel holds one row per station and calendar day of a range (by default
1994-01-01 to 2023-12-23, 10,949 days).  Measures come from the station's
main product file and are never imputed; the end-of-record marker and the
geography are carried forward, then backward, within each station.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from climaledger.functions.parsing import compact_date
from climaledger.functions.text import repair_umlaut, strip_spaces
from climaledger.operators.joins import broadcast_if_bounded
from climaledger.operators.panel import densify_daily, lit_date
from climaledger.plans.observations import main_file_lines, type_main_lines
from climaledger.sources import tables
from climaledger.sources.tables import GEO_COLUMNS, MEASURES

# Day range of the published panel, both ends included.
PANEL_START = dt.date(1994, 1, 1)
PANEL_END = dt.date(2023, 12, 23)

PANEL_DAYS = (PANEL_END - PANEL_START).days + 1

PANEL_COLUMNS = ["stations_id", "mess_datum", *MEASURES, "eor", *GEO_COLUMNS]
FILLED = ["eor", *GEO_COLUMNS]
# Marker column: true on panel rows backed by a main-file line.
OBSERVED = "observed"


def panel_from_observations(obs: DataFrame, start: Column, end: Column,
                            with_marker: bool = False, partitioned: bool = False) -> DataFrame:
    """Densify typed main-file observations into the daily panel."""
    return densify_daily(obs, "stations_id", "mess_datum", start, end, fill=FILLED,
                         values=[*MEASURES, "eor", *GEO_COLUMNS],
                         observed=OBSERVED if with_marker else None, partitioned=partitioned)


def partitioned_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed main-file observations of a data folder, hash-partitioned by station."""
    return partition_observations(tables.landing_files(spark, data_dir),
                                  tables.weather_lines(spark, data_dir),
                                  tables.geo_lines(spark, data_dir))


def partition_observations(files: DataFrame, lines: DataFrame, geo: DataFrame) -> DataFrame:
    """Typed main-file observations, hash-partitioned by station.

    The raw text is shuffled and typed after the exchange: the panel needs
    this shuffle anyway, and typing then runs in as many tasks as there are
    station partitions rather than in as many as there are input splits.
    """
    return partition_lines(main_file_lines(files, lines, geo))


def partition_lines(raw: DataFrame) -> DataFrame:
    """Raw main-file lines with geography, hash-partitioned by station and typed there."""
    stripped = raw.select("folder", "line_no", "stations_id", *GEO_COLUMNS,
                          *[strip_spaces(c).alias(c) for c in ["mess_datum", *MEASURES, "eor"]])
    return type_main_lines(stripped.repartition("stations_id"))


def build_panel(spark: SparkSession, data_dir: str, start: dt.date | None = PANEL_START,
                end: dt.date | None = PANEL_END, with_marker: bool = False) -> DataFrame:
    """Panel over [start, end]; ``None`` bounds take the data's own first or last day."""
    return panel_from_tables(tables.landing_files(spark, data_dir),
                             tables.weather_lines(spark, data_dir),
                             tables.geo_lines(spark, data_dir), start, end, with_marker)


def panel_from_tables(files: DataFrame, lines: DataFrame, geo: DataFrame,
                      start: dt.date | None = PANEL_START, end: dt.date | None = PANEL_END,
                      with_marker: bool = False) -> DataFrame:
    """Panel from a file listing, product-file lines and geography lines (tables or raw files)."""
    if start is None or end is None:
        # The data's own range: one small aggregate (partial min/max per task)
        # whose two values then enter the panel plan as literals.
        days = main_file_lines(files, lines, geo).select(
            compact_date("mess_datum").alias("d"))
        first, last = days.agg(F.min("d"), F.max("d")).first()
        start = start if start is not None else first or PANEL_START
        end = end if end is not None else last or PANEL_START
    obs = partition_observations(files, lines, geo)
    return panel_from_observations(obs, lit_date(start), lit_date(end), with_marker,
                                   partitioned=True)


# --- summaries ---------------------------------------------------------------

def daily_means(panel: DataFrame, columns: list[str], day: str = "mess_datum") -> DataFrame:
    """Cross-station mean per day of each column, over non-null values."""
    return panel.groupBy(day).agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in columns])


def completeness(panel: DataFrame) -> DataFrame:
    """Per station and measure: days with a value, observed days, first and last valued day."""
    aggs = [F.count(F.when(F.col(OBSERVED), F.lit(1))).alias("days_observed")]
    for m in MEASURES:
        valued_day = F.when(F.col(m).isNotNull(), F.col("mess_datum"))
        aggs += [F.count(m).alias(f"{m}__n"), F.min(valued_day).alias(f"{m}__first"),
                 F.max(valued_day).alias(f"{m}__last")]
    per_station = panel.groupBy("stations_id").agg(*aggs)
    per_measure = F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(f"{m}__n").alias("days_with_value"),
                 F.col(f"{m}__first").alias("first_day"), F.col(f"{m}__last").alias("last_day"))
        for m in MEASURES]))
    return (per_station.select("stations_id", "days_observed", per_measure.alias("m"))
            .select("stations_id", "m.measure", "m.days_with_value", "days_observed",
                    "m.first_day", "m.last_day"))


def monthly_means(panel: DataFrame) -> DataFrame:
    """Mean of each measure per station and month, with the observed day count."""
    return (panel.groupBy("stations_id", F.trunc("mess_datum", "month").alias("month"))
            .agg(*[F.avg(m).alias(m) for m in MEASURES],
                 F.count(F.when(F.col(OBSERVED), F.lit(1))).alias("days")))


def station_states(sheet: DataFrame) -> DataFrame:
    """Distinct (station, repaired state) pairs of the station sheet; null states left out."""
    return (sheet.select("stations_id", repair_umlaut("bundesland").alias("bundesland"))
            .where(F.col("bundesland").isNotNull()).distinct())


def state_daily(panel: DataFrame, states: DataFrame, value: str = "tmk",
                sheet: DataFrame | None = None) -> DataFrame:
    """Per state and day: mean of the non-null values of its stations and their number."""
    return (panel.select("stations_id", "mess_datum", value)
            .join(broadcast_if_bounded(states, bound_by=sheet), "stations_id")
            .groupBy("bundesland", "mess_datum")
            .agg(F.avg(value).alias(f"mean_{value}"), F.count(value).alias("stations")))


# --- jobs over a data folder -------------------------------------------------

def weather_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free daily panel 1994-01-01..2023-12-23 for every main-file station."""
    return build_panel(spark, data_dir)


def weather_panel_own_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """The panel over the first to the last day found in the main files."""
    return build_panel(spark, data_dir, start=None, end=None)


def panel_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many panel days carry each measure per station, and its first and last day."""
    return completeness(build_panel(spark, data_dir, with_marker=True))


def monthly_station_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly mean of each measure per panel station."""
    return monthly_means(build_panel(spark, data_dir, with_marker=True))


def daily_mean_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unweighted all-station mean of the daily mean temperature, per panel day."""
    return (daily_means(build_panel(spark, data_dir), ["tmk"])
            .withColumnRenamed("tmk", "mean_tmk"))


def daily_mean_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per panel day, the cross-station mean of every numeric panel column."""
    return daily_means(build_panel(spark, data_dir),
                       ["stations_id", *MEASURES, *GEO_COLUMNS])


def state_daily_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean temperature per federal state over the stations the sheet places there."""
    sheet = tables.station_sheet(spark, data_dir)
    return state_daily(build_panel(spark, data_dir), station_states(sheet), sheet=sheet)
