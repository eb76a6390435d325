"""Typed station observations from the raw product-file lines.

Raw lines keep every value as text, padded with spaces, with -999 for
"not measured", an occasional decimal comma and rare junk.  Typing is a pure
projection inside whole-stage code generation; it runs in the scan stage, or,
for the panel, right after the exchange by station that the panel needs anyway.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from climaledger.functions.parsing import compact_date, lenient_number, null_sentinel, readable_number
from climaledger.functions.text import strip_spaces
from climaledger.operators.joins import broadcast_if_bounded
from climaledger.sources import tables
from climaledger.sources.landing import main_files
from climaledger.sources.tables import GEO_COLUMNS, MEASURES

PASS_THROUGH = ["line_id", "folder", "file_name", "line_no", "delivered_at", "stations_id"]


def type_lines(lines: DataFrame, keep: list[str] = PASS_THROUGH, readable: bool = False) -> DataFrame:
    """Day as a date, measures as doubles (unreadable or -999 null), eor without spaces.

    The typing runs as three small projections (strip, parse, null the
    sentinel).  Each intermediate is used twice by the next step, so Catalyst
    keeps them apart; one fused expression for 16 measures would be too large
    for the JIT compiler and run several times slower.

    ``readable`` says that every measure was found to be a number, empty or
    null, so that its text need not be tested once more.
    """
    number = readable_number if readable else lenient_number
    text = ["mess_datum", *MEASURES, "eor"]
    stripped = lines.select(*keep, *[strip_spaces(c).alias(c) for c in text])
    parsed = stripped.select(*keep, compact_date("mess_datum").alias("mess_datum"),
                             *[number(m).alias(m) for m in MEASURES], "eor")
    return parsed.select(*keep, "mess_datum", *[null_sentinel(m).alias(m) for m in MEASURES],
                         "eor")


def geo_first_record(geo: DataFrame) -> DataFrame:
    """First record in file order per geography file and station id.

    ``min_by`` is a partial aggregate: each task keeps one candidate per key
    before the shuffle, so relocations or repeated records never pile up.
    """
    rec = F.struct("line_no", "stationshoehe", "geogr_breite", "geogr_laenge",
                   "von_datum", "bis_datum", "stationsname")
    first = (geo.groupBy("folder", "file_name", "stations_id")
             .agg(F.min_by(rec, F.col("line_no")).alias("r")))
    return first.select("folder", "file_name", "stations_id", "r.line_no",
                        null_sentinel("r.stationshoehe").alias("stationshoehe"),
                        "r.geogr_breite", "r.geogr_laenge", "r.von_datum", "r.bis_datum",
                        "r.stationsname")


def main_file_lines(files: DataFrame, lines: DataFrame, geo: DataFrame) -> DataFrame:
    """Raw lines of each used folder's main product file with its first geography record.

    Both the chosen-file table (one row per folder) and the geography table
    (one row per station record) are dimension-sized, so after a size check
    they are broadcast and the large line table is never shuffled for them.
    """
    chosen = main_files(files)
    # At most one chosen file per folder: the landing-zone listing bounds it.
    product = broadcast_if_bounded(
        chosen.select("folder", F.col("product_file").alias("file_name")), bound_by=files)
    main_lines = lines.join(product, ["folder", "file_name"], "left_semi")
    return with_geography(main_lines, chosen, geo)


def with_geography(main_lines: DataFrame, chosen: DataFrame, geo: DataFrame) -> DataFrame:
    """Attach the first record of the folder's chosen geography file for the line's station, if any."""
    geo_of_folder = (geo_first_record(geo).alias("g")
                     .join(chosen.alias("c"),
                           (F.col("g.folder") == F.col("c.folder"))
                           & (F.col("g.file_name") == F.col("c.geo_file")))
                     .select("g.folder", "g.stations_id", *[f"g.{c}" for c in GEO_COLUMNS]))
    geo_of_folder = broadcast_if_bounded(geo_of_folder, bound_by=geo)
    return main_lines.join(geo_of_folder, ["folder", "stations_id"], "left")


def type_main_lines(raw: DataFrame) -> DataFrame:
    """Typed main-file lines in the column order of the station observations."""
    typed = type_lines(raw, keep=["folder", "line_no", "stations_id", *GEO_COLUMNS])
    return typed.select("stations_id", "mess_datum", *MEASURES, "eor", *GEO_COLUMNS,
                        "folder", "line_no")


def station_observations_from(files: DataFrame, lines: DataFrame, geo: DataFrame) -> DataFrame:
    """Typed lines of each used folder's main product file with its first geography record."""
    return type_main_lines(main_file_lines(files, lines, geo))


EARTH_RADIUS_KM = 6371.0088  # mean Earth radius (IUGG)


def great_circle_km(lat1, lon1, lat2, lon2):
    """Haversine distance in km between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat, dlon = p2 - p1, F.radians(lon2) - F.radians(lon1)
    h = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.lit(1.0), F.sqrt(h)))


def relocations(geo: DataFrame) -> DataFrame:
    """Each station's geography records in validity order, with the move from the previous one.

    Records are ordered by ``von_datum`` (then line) within a geography file
    and station; exact repeats of a record are kept once.  ``moved_km`` and
    ``elevation_change_m`` are null for a station's first record or when a
    coordinate is missing.
    """
    records = (geo.select("folder", "file_name", "stations_id", "von_datum", "bis_datum",
                          null_sentinel("stationshoehe").alias("stationshoehe"),
                          "geogr_breite", "geogr_laenge", "stationsname", "line_no")
               .groupBy("folder", "file_name", "stations_id", "von_datum", "bis_datum",
                        "stationshoehe", "geogr_breite", "geogr_laenge", "stationsname")
               .agg(F.min("line_no").alias("line_no")))
    w = Window.partitionBy("folder", "file_name", "stations_id").orderBy("von_datum", "line_no")
    prev_lat, prev_lon = F.lag("geogr_breite").over(w), F.lag("geogr_laenge").over(w)
    return records.select(
        "folder", "stations_id", "von_datum", "bis_datum", "stationsname", "geogr_breite",
        "geogr_laenge", "stationshoehe",
        F.row_number().over(w).alias("record"),
        great_circle_km(prev_lat, prev_lon, F.col("geogr_breite"), F.col("geogr_laenge"))
        .alias("moved_km"),
        (F.col("stationshoehe") - F.lag("stationshoehe").over(w)).alias("elevation_change_m"))


# --- jobs over a data folder -------------------------------------------------

def typed_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every product-file line of the landing zone, typed."""
    return type_lines(tables.weather_lines(spark, data_dir))


def discover_station_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station folder: the product and geography file the panel reads, and whether it is used."""
    from climaledger.sources.landing import discover_station_files as discover
    return discover(tables.landing_files(spark, data_dir))


def geo_first_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """First record per geography file and station id, elevation -999 as null."""
    return geo_first_record(tables.geo_lines(spark, data_dir))


def station_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed main-file lines per station folder with the folder's geography attached."""
    return station_observations_from(tables.landing_files(spark, data_dir),
                                     tables.weather_lines(spark, data_dir),
                                     tables.geo_lines(spark, data_dir))


def station_relocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geography records per station in validity order, with distance and elevation moved."""
    return relocations(tables.geo_lines(spark, data_dir))
