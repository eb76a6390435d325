"""Load the stored input tables of a data folder.

Every table is one Parquet dataset ``<data_dir>/<name>.parquet``.  Reads are
lazy: Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The 16 daily measures of a station product file, in file order.
MEASURES = ["qn_3", "fx", "fm", "qn_4", "rsk", "rskf", "sdk", "shk_tag",
            "nm", "vpm", "pm", "tmk", "upm", "txk", "tnk", "tgk"]

# Geography columns attached to every observation.
GEO_COLUMNS = ["geogr_breite", "geogr_laenge", "stationshoehe"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landing_files")


def weather_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weather_lines")


def geo_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "geo_lines")


def station_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "station_sheet")


def revenue_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "revenue_export")


def holiday_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "holiday_pages")


def raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_files")
