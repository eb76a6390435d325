"""Datasets built straight from files as delivered, stored as a table of paths and bytes.

Paths alone decide which files matter: station files lie in
``<weather root>/<folder>/``, workbooks loose in the weather root and revenue
exports in the revenue root.  Only the bytes of chosen files are decoded.  From
there on, the same rules apply as for tables of lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climaledger.functions.text import reorder_spa_name, repair_umlaut
from climaledger.operators.joins import broadcast_if_bounded
from climaledger.operators.panel import lit_date
from climaledger.plans.observations import with_geography
from climaledger.plans.panel import PANEL_END, PANEL_START, panel_from_observations, partition_lines
from climaledger.plans.revenue import sorted_series, typed_revenue
from climaledger.sources import station_files, tables
from climaledger.sources.landing import main_files
from climaledger.sources.revenue_csv import csv_rows
from climaledger.sources.workbook import first_sheets, sheet_columns

WEATHER_ROOT = "raw/Wetterdaten"
REVENUE_ROOT = "raw/Umsatzdaten"

# Header of the revenue export and the columns of the revenue table.
EXPORT_COLUMNS = {
    "Statistik_Code": "statistik_code", "Statistik_Label": "statistik_label",
    "Zeit_Code": "zeit_code", "Zeit": "zeit",
    "1_Auspraegung_Code": "auspraegung1_code", "1_Auspraegung_Label": "auspraegung1_label",
    "4_Auspraegung_Code": "auspraegung4_code", "4_Auspraegung_Label": "auspraegung4_label",
    "5_Auspraegung_Code": "auspraegung5_code", "5_Auspraegung_Label": "auspraegung5_label",
    "UMS002__Umsatz__2015=100": "ums002_umsatz_2015_100"}
SHEET_COLUMNS = {"Stations_id": "stations_id", "Stationsname": "stationsname", "Bundesland": "bundesland"}


def files_below(files: DataFrame, root: str, levels: int) -> DataFrame:
    """Files exactly ``levels`` levels below ``root``, with ``folder`` (two levels) and ``file_name``."""
    names = F.split(F.substring("path", len(root) + 2, 1 << 30), "/")
    return (files.where(F.col("path").startswith(root + "/") & (F.size(names) == levels))
            .withColumns({"folder": F.get(names, F.lit(levels - 2)), "file_name": F.element_at(names, -1)}))


def main_lines(files: DataFrame, root: str = WEATHER_ROOT) -> DataFrame:
    """Raw lines of each station folder's main product file, with its geography."""
    placed = files_below(files, root, levels=2).withColumn("modified_at", F.lit(None).cast("timestamp_ntz"))
    chosen = main_files(placed.select("folder", "file_name"))

    def contents(column: str) -> DataFrame:
        names = broadcast_if_bounded(chosen.select("folder", F.col(column).alias("file_name")),
                                     bound_by=placed.select("file_name"))
        return placed.join(names, ["folder", "file_name"], "left_semi")

    return with_geography(station_files.product_lines(contents("product_file")), chosen,
                          station_files.geography_records(contents("geo_file")))


def panel_from_raw(files: DataFrame, root: str = WEATHER_ROOT) -> DataFrame:
    return panel_from_observations(partition_lines(main_lines(files, root)), lit_date(PANEL_START),
                                   lit_date(PANEL_END), partitioned=True)


def catalogue_from_raw(files: DataFrame, root: str = WEATHER_ROOT) -> DataFrame:
    """Workbook rows of stations that have a main product file, names and states repaired."""
    books = files_below(files, root, levels=1).where(F.col("file_name").endswith(".xlsx"))
    text = lambda c: F.when(F.col(c) != F.lit(""), F.col(c))
    rows = sheet_columns(first_sheets(books), SHEET_COLUMNS).select(
        "path", (F.col("row_idx") + 1).alias("sheet_row"),
        F.trim("stations_id").try_cast("double").cast("bigint").alias("stations_id"),
        reorder_spa_name(repair_umlaut(text("stationsname"))).alias("stationsname"),
        repair_umlaut(text("bundesland")).alias("bundesland"))
    return rows.join(main_lines(files, root).select("stations_id").distinct(), "stations_id", "left_semi").select(
        "path", "sheet_row", "stations_id", "stationsname", "bundesland")


# --- jobs over a data folder -------------------------------------------------

def raw_weather_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gap-free daily panel, built from station files as delivered."""
    return panel_from_raw(tables.raw_files(spark, data_dir))


def raw_revenue_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed, sorted monthly revenue series, read from the export as delivered."""
    exports = files_below(tables.raw_files(spark, data_dir), REVENUE_ROOT, levels=1).where(
        F.col("file_name").endswith(".csv"))
    return sorted_series(typed_revenue(csv_rows(exports, EXPORT_COLUMNS)))


def raw_station_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name and state of the raw panel's stations, read from station workbooks."""
    return catalogue_from_raw(tables.raw_files(spark, data_dir))
