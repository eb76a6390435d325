"""Jobs that start from raw deliveries instead of the stored tables.

``root`` is a landing zone of station folders (see
``climaledger.sources.station_files``); the revenue export is a CSV file.
The jobs are the same plans as for the stored tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from climaledger.plans.observations import station_observations_from
from climaledger.plans.panel import PANEL_END, PANEL_START, panel_from_tables
from climaledger.plans.publish import default_root, publish
from pyspark.sql import functions as F

from climaledger.sources import station_files
from climaledger.sources.revenue_csv import read_revenue_csv
from climaledger.sources.workbook import read_first_sheets, sheet_columns

# Name of the revenue index column in the national statistics export.
REVENUE_VALUE_COLUMN = "UMS002__Umsatz__2015=100"


def landing_zone_tables(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (station_files.landing_files(spark, root), station_files.weather_lines(spark, root),
            station_files.geo_lines(spark, root))


def station_observations_from_files(spark: SparkSession, root: str) -> DataFrame:
    """Typed main-file lines with geography, read from station folders."""
    return station_observations_from(*landing_zone_tables(spark, root))


def weather_panel_from_files(spark: SparkSession, root: str, start: dt.date | None = PANEL_START,
                             end: dt.date | None = PANEL_END) -> DataFrame:
    """The gap-free daily panel built from station folders."""
    return panel_from_tables(*landing_zone_tables(spark, root), start=start, end=end)


def station_sheet_from_workbooks(spark: SparkSession, path: str) -> DataFrame:
    """The station sheet (first sheet of the workbooks under ``path``) as a table.

    ``sheet_row`` numbers the data rows within each workbook; ids written as
    numbers (``11.0``) become integers.
    """
    rows = sheet_columns(read_first_sheets(spark, path),
                         {"Stations_id": "stations_id", "Stationsname": "stationsname",
                          "Bundesland": "bundesland"})
    return rows.select(F.col("row_idx").cast("bigint").alias("sheet_row"),
                       F.col("stations_id").cast("double").cast("bigint").alias("stations_id"),
                       "stationsname", "bundesland", "path")


def publish_from_files(spark: SparkSession, root: str, revenue_csv: str,
                       out_root: str | None = None,
                       value_col: str = REVENUE_VALUE_COLUMN) -> DataFrame:
    """Build the panel from station folders and the revenue series from the CSV export;
    publish both as Parquet and CSV."""
    revenue = read_revenue_csv(spark, revenue_csv, value_col)
    datasets = {"weather_panel": weather_panel_from_files(spark, root), "revenue_series": revenue}
    return publish(spark, datasets, out_root or default_root(spark))
