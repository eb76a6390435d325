"""Station names and states from the station sheet, and the enriched daily panel.

The station sheet export breaks 'ü' into U+00B8 and stores spa towns as
'<name>, Bad'.  Both are repaired before the sheet is joined to the panel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climaledger.functions.calendar import flag_public_holidays, public_holidays
from climaledger.functions.text import repair_umlaut, reorder_spa_name, state_slug
from climaledger.operators.joins import broadcast_if_bounded
from climaledger.plans import holidays as hol
from climaledger.plans.panel import (PANEL_COLUMNS, PANEL_END, PANEL_START,
                                    panel_from_observations, partitioned_observations)
from climaledger.operators.panel import lit_date
from climaledger.sources import tables


def repaired_sheet(sheet: DataFrame) -> DataFrame:
    return sheet.select("sheet_row", "stations_id",
                        reorder_spa_name(repair_umlaut("stationsname")).alias("stationsname"),
                        repair_umlaut("bundesland").alias("bundesland"))


def catalogue_for(sheet: DataFrame, station_ids: DataFrame) -> DataFrame:
    """Repaired sheet rows of the given stations; repeated sheet rows are kept."""
    return repaired_sheet(sheet).join(station_ids, "stations_id", "left_semi").select(
        "sheet_row", "stations_id", "stationsname", "bundesland")


def enrich(panel: DataFrame, catalogue: DataFrame, calendar: DataFrame,
           sheet: DataFrame | None = None) -> DataFrame:
    """Panel with station name and state (one copy per sheet row) and the holiday flag.

    The catalogue is a subset of the station sheet, so the sheet's row count
    bounds it.
    """
    names = broadcast_if_bounded(catalogue.select("stations_id", "stationsname", "bundesland"),
                                 bound_by=sheet)
    named = panel.join(names, "stations_id", "left")
    return flag_public_holidays(named, "mess_datum", calendar).select(
        *PANEL_COLUMNS, "stationsname", "bundesland", "feiertag")


def enriched_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel joined to the repaired sheet.

    Sheet rows of stations outside the panel can never match a panel row, so
    the left join needs no separate restriction to panel stations (which
    would scan the line table a second time).
    """
    obs = partitioned_observations(spark, data_dir)
    panel = panel_from_observations(obs, lit_date(PANEL_START), lit_date(PANEL_END),
                                    partitioned=True)
    sheet = tables.station_sheet(spark, data_dir)
    return enrich(panel, repaired_sheet(sheet),
                  public_holidays(spark, PANEL_START.year, PANEL_END.year), sheet)


def holiday_flag(enriched: DataFrame, days: DataFrame, man: DataFrame) -> DataFrame:
    """True on school-holiday days of the station's state, false on other days of a manifest
    state, null when the state is unknown or not in the manifest."""
    states = man.select("bundesland", "slug").distinct()
    day_slugs = (days.join(F.broadcast(states), "bundesland")
                 .select("slug", F.col("datum").alias("mess_datum"), F.lit(True).alias("_hit")))
    manifest_slugs = states.select("slug", F.lit(True).alias("_known"))
    rows = enriched.select("stations_id", "mess_datum", "bundesland", "feiertag",
                           state_slug("bundesland").alias("slug"))
    # At most one row per manifest state and calendar day: small by construction.
    flagged = (rows.join(F.broadcast(day_slugs), ["slug", "mess_datum"], "left")
               .join(F.broadcast(manifest_slugs), "slug", "left"))
    ferien = F.when(F.col("_hit"), F.lit(True)).when(F.col("_known"), F.lit(False))
    return flagged.select("stations_id", "mess_datum", "bundesland", "feiertag",
                          ferien.alias("ferien"))


# --- jobs over a data folder -------------------------------------------------

def station_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station sheet rows of panel stations with names and states repaired."""
    stations = partitioned_observations(spark, data_dir).select("stations_id").distinct()
    return catalogue_for(tables.station_sheet(spark, data_dir), stations)


def enriched_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather panel with station name, state and the nationwide public-holiday flag."""
    return enriched_panel(spark, data_dir)


def school_holiday_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per enriched panel row, whether the station's state has school holidays that day."""
    days = hol.school_holiday_days(spark, data_dir)
    return holiday_flag(enriched_panel(spark, data_dir), days, hol.manifest(spark))
