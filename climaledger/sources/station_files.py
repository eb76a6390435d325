"""Read a landing zone of station files directly.

Layout: ``<root>/<station folder>/produkt_klima_tag*`` (UTF-8, ``;``-separated
daily observations with a header row) and ``<root>/<station folder>/Metadaten_Geographie_*``
(ISO-8859-1, ``;``-separated station records), plus unrelated or loose
files.  The readers give the same tables as the stored inputs
(``landing_files``, ``weather_lines``, ``geo_lines``), so every job of the
library runs unchanged on raw deliveries.

Each file is one ``binaryFile`` row, decoded and split into numbered lines on
the executors (a file is one station's record, so it fits a task).  Columns
are matched by header name, case-insensitively and ignoring padding, so files
whose columns come in a different order are read correctly; a column missing
from a file is null.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from climaledger.sources.landing import GEO_PREFIX, PRODUCT_PREFIX
from climaledger.sources.tables import MEASURES

PRODUCT_COLUMNS = ["stations_id", "mess_datum", *MEASURES, "eor"]
GEO_FILE_COLUMNS = ["stations_id", "stationshoehe", "geogr.breite", "geogr.laenge", "von_datum",
                    "bis_datum", "stationsname"]


_BINARY_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def _listing(spark: SparkSession, root: str, pattern: str | None = None,
             with_content: bool = False) -> DataFrame:
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    try:
        df = reader.load(root)
    except AnalysisException as err:
        # A landing zone that does not exist (yet) holds no files: empty tables, not an error.
        if "PATH_NOT_FOUND" not in str(err.getCondition() or err):
            raise
        df = spark.createDataFrame([], _BINARY_SCHEMA)
    # Station folders lie directly in the landing zone; files deeper down are not delivered ones.
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    top = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(place).toString()
    segments = F.split(F.substring("path", len(top.rstrip("/")) + 2, 1 << 30), "/")
    df = df.where(F.size(segments) <= 2)
    cols = [F.col("path"),
            F.when(F.size(segments) == 2, F.element_at(segments, 1)).alias("folder"),
            F.element_at(segments, -1).alias("file_name"),
            F.col("length").alias("size_bytes"),
            F.col("modificationTime").cast("timestamp_ntz").alias("modified_at")]
    if with_content:
        cols.append(F.col("content"))
    return df.select(*cols)


def landing_files(spark: SparkSession, root: str) -> DataFrame:
    """One row per file under ``root`` (no file contents are read)."""
    files = _listing(spark, root)
    return files.select(F.xxhash64("path").alias("file_id"), "path", "folder", "file_name",
                        "size_bytes", "modified_at")


def _fields(files: DataFrame, encoding: str, names: list[str], keep: list[str]) -> DataFrame:
    """``line_no`` and the ``names`` fields, as text, of every data line of every file.

    Where a name stands in a file's header is looked up once per file.  A field
    is null when its name is absent or the line is too short.  ``posexplode_outer``
    keeps Spark from testing the lines of files that a later join leaves out.
    """
    lines = F.split(F.decode(F.col("content"), encoding), r"\r?\n")
    header = F.transform(F.split(F.element_at(lines, 1), ";"), lambda h: F.lower(F.trim(h)))
    places = F.transform(F.array(*[F.lit(n) for n in names]), lambda n: F.array_position("_header", n).cast("int") - 1)
    rows = (files.select(*keep, lines.alias("_lines"), header.alias("_header"))
            .select(*keep, places.alias("_places"), F.posexplode_outer("_lines").alias("line_no", "_line"))
            .where((F.col("line_no") > 0) & (F.trim("_line") != F.lit("")))
            .select(*keep, "line_no", "_places", F.split("_line", ";").alias("_values")))
    # A place of -1 stands for an absent name; ``get`` gives null for it.
    return rows.select(*keep, F.col("line_no").cast("int").alias("line_no"),
                       *[F.get("_values", F.get("_places", F.lit(i))).alias(n.replace(".", "_"))
                         for i, n in enumerate(names)])


def product_lines(files: DataFrame) -> DataFrame:
    """Data lines of product files given with their bytes, values as raw text."""
    rows = _fields(files, "UTF-8", PRODUCT_COLUMNS, ["folder", "file_name", "modified_at"])
    return rows.select(
        F.xxhash64("folder", "file_name", "line_no").alias("line_id"),
        "folder", "file_name", "line_no", F.col("modified_at").alias("delivered_at"),
        F.trim("stations_id").cast("bigint").alias("stations_id"), "mess_datum", *MEASURES, "eor")


def weather_lines(spark: SparkSession, root: str) -> DataFrame:
    """Data lines of all product files, values as raw text (like the stored ``weather_lines``)."""
    return product_lines(_listing(spark, root, PRODUCT_PREFIX + "*", with_content=True))


def _geo_number(c: Column) -> Column:
    text = F.replace(F.trim(c), F.lit(","), F.lit("."))
    return F.when(text.rlike(r"^[+-]?[0-9]+(\.[0-9]+)?$"), text.cast("double"))


def geography_records(files: DataFrame) -> DataFrame:
    """Records of geography files given with their bytes; decimal comma or dot."""
    rows = _fields(files, "ISO-8859-1", GEO_FILE_COLUMNS, ["folder", "file_name"])
    return rows.select(
        F.xxhash64("folder", "file_name", "line_no").alias("geo_line_id"),
        "folder", "file_name", "line_no",
        F.trim("stations_id").cast("bigint").alias("stations_id"),
        *[_geo_number(F.col(c)).alias(c) for c in ("stationshoehe", "geogr_breite", "geogr_laenge")],
        *[F.nullif(F.trim(c), F.lit("")).alias(c) for c in ("von_datum", "bis_datum")],
        F.trim("stationsname").alias("stationsname"))


def geo_lines(spark: SparkSession, root: str) -> DataFrame:
    """Records of all geography files (like the stored ``geo_lines``)."""
    return geography_records(_listing(spark, root, GEO_PREFIX + "*", with_content=True))
