"""Read a flat revenue statistics export delivered as CSV.

The export names its columns after the statistic (for example ``Zeit``,
``4_Auspraegung_Code``, ``5_Auspraegung_Label``, ``UMS002__Umsatz__2015=100``);
the caller names the four that matter and the rest pass through.  Every
field is read as text; typing follows the revenue rules (decimal comma,
``...`` missing, anything else unreadable fails).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from climaledger.functions.parsing import month_code, month_start, strict_decimal_comma


def read_revenue_csv(spark: SparkSession, path: str, value_col: str, time_col: str = "Zeit",
                     month_code_col: str = "4_Auspraegung_Code",
                     category_col: str = "5_Auspraegung_Label", sep: str = ";",
                     encoding: str = "ISO-8859-1", missing_token: str = "...") -> DataFrame:
    """Typed rows: ``Zeit`` (first of the month), month code (int), category, ``Umsatz`` (double).

    Column names are trimmed; other columns pass through as text.
    """
    raw = (spark.read.option("header", "true").option("sep", sep).option("encoding", encoding)
           .option("inferSchema", "false").csv(path))
    raw = raw.toDF(*[c.strip() for c in raw.columns])
    month = month_code(F.col(f"`{month_code_col}`"))
    others = [F.col(f"`{c}`") for c in raw.columns
              if c not in (time_col, month_code_col, category_col, value_col)]
    return raw.select(
        month_start(F.col(f"`{time_col}`"), month).alias(time_col),
        month.alias(month_code_col),
        F.col(f"`{category_col}`").alias(category_col),
        strict_decimal_comma(F.col(f"`{value_col}`"), missing_token, "revenue").alias("Umsatz"),
        *others)


# A field and its separator: quoted, with quotes inside doubled, or plain.
_CSV_FIELD = r'("[^"]*(?:""[^"]*)*"|[^;]*);'


def csv_fields(line: Column) -> Column:
    """The fields of one ``;``-separated line, without the quotes around them."""
    def plain(field: Column) -> Column:
        quoted = (F.length(field) > 1) & field.startswith('"') & field.endswith('"')
        inner = F.substring(field, F.lit(2), F.length(field) - 2)
        return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)

    return F.transform(F.regexp_extract_all(F.concat(line, F.lit(";")), F.lit(_CSV_FIELD), F.lit(1)), plain)


def csv_rows(files: DataFrame, names: dict[str, str], encoding: str = "ISO-8859-1") -> DataFrame:
    """Rows of CSV files given with their bytes (``content``), every field as text.

    ``names`` maps header texts to output columns; each file's own header, with
    padding removed, decides where a field stands.  A name that the header
    lacks gives null, blank lines are skipped and repeated lines kept.  A quoted
    field ends on the line on which it starts.
    """
    lines = F.split(F.decode(F.col("content"), encoding), r"\r?\n")
    header = F.transform(csv_fields(F.element_at("_lines", 1)), lambda h: F.trim(h))
    places = F.transform(F.array(*[F.lit(n) for n in names]), lambda n: F.array_position("_header", n).cast("int") - 1)
    rows = (files.select(lines.alias("_lines")).select("_lines", header.alias("_header"))
            .select(places.alias("_places"), F.posexplode_outer("_lines").alias("_number", "_line"))
            .where((F.col("_number") > 0) & (F.trim("_line") != F.lit("")))
            # One file is one row up to here: spread its lines before they are parsed.
            .repartition("_line").select("_places", csv_fields(F.col("_line")).alias("_values")))
    return rows.select(*[F.get("_values", F.get("_places", F.lit(i))).alias(out)
                         for i, out in enumerate(names.values())])
