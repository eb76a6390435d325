"""School-holiday periods from stored holiday-calendar pages.

A fixed manifest names one page per holiday kind and federal state.  Each
manifest URL is resolved to its latest stored fetch; the pages' tables hold
a year and a period text such as ``06.04. - 18.04.`` (several periods are
joined by `` + ``).  Periods become dated intervals per state and kind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climaledger.functions.parsing import dotted_date
from climaledger.functions.text import capitalize_first, state_slug
from climaledger.sources import tables
from climaledger.sources.html_tables import extract_tables

# Holiday kinds of the calendar site, as they appear in its URLs.
HOLIDAY_KINDS = ["ostern", "pfingsten", "sommer", "herbst", "weihnachten", "winter"]
# The ten federal states whose pages are collected, in manifest order.
MANIFEST_STATES = ["Brandenburg", "Baden-Wuerttemberg", "Mecklenburg-Vorpommern", "Bayern",
                   "Niedersachsen", "Nordrhein-Westfalen", "Rheinland-Pfalz", "Berlin",
                   "Hamburg", "Hessen"]
# Page address for a holiday kind and a state slug.
URL_TEMPLATE = "https://ferienkalender.example/deutschland/ferien/%s/%s/"

PERIOD_PARTS = r" \+ "    # separator of combined periods (space, plus, space)
RANGE_SEPARATOR = " - "   # separator of a period's start and end


def manifest(spark: SparkSession, kinds: list[str] = HOLIDAY_KINDS,
             states: list[str] = MANIFEST_STATES, template: str = URL_TEMPLATE) -> DataFrame:
    """Every kind with every state: (url, kind, bundesland, slug)."""
    grid = spark.createDataFrame([(k, s) for k in kinds for s in states],
                                 "kind string, bundesland string")
    slug = state_slug("bundesland")
    return grid.select(F.format_string(template, F.col("kind"), slug).alias("url"),
                       "kind", "bundesland", slug.alias("slug"))


def latest_fetches(pages: DataFrame, urls: DataFrame) -> DataFrame:
    """Latest fetch per URL (latest fetched_at, ties to the larger page_id), manifest URLs only."""
    wanted = pages.join(F.broadcast(urls.select("url")), "url", "left_semi")
    rec = F.struct("page_id", "http_status", "fetched_at", "html")
    return (wanted.groupBy("url")
            .agg(F.max_by(rec, F.struct("fetched_at", "page_id")).alias("p"))
            .select("url", "p.page_id", "p.http_status", "p.fetched_at", "p.html"))


def resolve(pages: DataFrame, man: DataFrame) -> DataFrame:
    """Each manifest URL with its latest fetch, or status 'missing_page'."""
    latest = latest_fetches(pages, man)
    return (latest.join(man, "url", "right")
            .select("url", "kind", "bundesland", "page_id", "http_status", "fetched_at",
                    F.char_length("html").alias("html_chars"),
                    F.when(F.col("page_id").isNull(), F.lit("missing_page"))
                    .otherwise(F.lit("ok")).alias("status"), "html"))


def page_errors(pages: DataFrame, man: DataFrame) -> DataFrame:
    """Manifest pages that yield no table: missing_page, no_table or parse_error."""
    resolved = resolve(pages, man)
    rows = extract_tables(resolved.where(F.col("page_id").isNotNull()))
    per_page = rows.groupBy("page_id").agg(
        F.max(F.col("error")).alias("parse_error"),
        F.count(F.when(F.col("error").isNull(), F.lit(1))).alias("data_rows"))
    # One row per resolved manifest page: small by construction.
    checked = resolved.join(F.broadcast(per_page), "page_id", "left")
    error = (F.when(F.col("page_id").isNull(), F.lit("missing_page"))
             .when(F.col("parse_error").isNotNull(), F.col("parse_error"))
             .when(F.coalesce(F.col("data_rows"), F.lit(0)) == 0, F.lit("no_table")))
    return (checked.select("url", "bundesland", "kind", error.alias("error"))
            .where(F.col("error").isNotNull()))


def period_parts(pages: DataFrame, man: DataFrame) -> DataFrame:
    """Year and period texts of all tables of the manifest pages, combined periods split."""
    resolved = resolve(pages, man).where(F.col("page_id").isNotNull())
    rows = (extract_tables(resolved.select("page_id", "url", "html"))
            .where(F.col("error").isNull() & (F.size("cells") >= 2)))
    tagged = rows.join(F.broadcast(man.select("url", "kind", "bundesland")), "url")
    return tagged.select(
        "bundesland", capitalize_first("kind").alias("ferienart"), "url", "table_idx", "row_idx",
        F.get(F.col("cells"), 0).alias("jahr"),
        F.posexplode(F.split(F.get(F.col("cells"), 1), PERIOD_PARTS)).alias("part_idx", "termin"))


def periods(parts: DataFrame, roll_year: bool = False, close_single_day: bool = False) -> DataFrame:
    """Start and end dates of each period part; rows without any date are dropped.

    Both dates take the row's year.  ``roll_year`` moves an end that precedes
    its start into the next year; ``close_single_day`` gives a single-day
    holiday its start as end.
    """
    bounds = F.split(F.col("termin"), RANGE_SEPARATOR)
    placeholder = F.col("termin") == F.lit("-")
    start_text, end_text = F.get(bounds, 0), F.get(bounds, 1)
    start = F.when(~placeholder, dotted_date(F.concat(start_text, F.col("jahr"))))
    end = F.when(~placeholder, dotted_date(F.concat(end_text, F.col("jahr"))))
    out = parts.select("bundesland", "ferienart", start.alias("startdatum"),
                       end.alias("enddatum"), F.size(bounds).alias("_parts"))
    out = out.where(F.col("startdatum").isNotNull() | F.col("enddatum").isNotNull())
    if roll_year:
        out = out.withColumn("enddatum", F.when(F.col("enddatum") < F.col("startdatum"),
                                                F.add_months("enddatum", 12))
                             .otherwise(F.col("enddatum")))
    if close_single_day:
        out = out.withColumn("enddatum", F.when((F.col("_parts") == 1)
                                                & F.col("startdatum").isNotNull(),
                                                F.col("startdatum"))
                             .otherwise(F.col("enddatum")))
    return out.drop("_parts")


def covered_days(holidays: DataFrame) -> DataFrame:
    """One row per state and day inside a period, with the sorted distinct kinds covering it."""
    ok = holidays.where(F.col("startdatum").isNotNull() & F.col("enddatum").isNotNull()
                        & (F.col("startdatum") <= F.col("enddatum")))
    days = ok.select("bundesland", "ferienart",
                     F.explode(F.sequence("startdatum", "enddatum")).alias("datum"))
    return (days.groupBy("bundesland", "datum")
            .agg(F.array_sort(F.collect_set("ferienart")).alias("ferienarten")))


# --- jobs over a data folder -------------------------------------------------

def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return tables.holiday_pages(spark, data_dir), manifest(spark)


def holiday_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page address that is collected, with the number of its stored fetches."""
    pages, addresses = _inputs(spark, data_dir)
    fetches = pages.groupBy("url").agg(F.count(F.lit(1)).alias("fetches"))
    return addresses.join(fetches, "url", "left").select(
        "url", "kind", "bundesland", F.coalesce("fetches", F.lit(0)).cast("long").alias("fetches"))


def resolve_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each manifest URL with its latest stored fetch, or marked missing."""
    return resolve(*_inputs(spark, data_dir)).drop("html")


def holiday_page_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest pages that yield no holiday table, with the reason."""
    return page_errors(*_inputs(spark, data_dir))


def extract_html_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every table data row of every stored page, as cell texts."""
    rows = extract_tables(tables.holiday_pages(spark, data_dir))
    return rows.where(F.col("error").isNull()).drop("error")


def extract_first_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data rows of the first table of every stored page."""
    return (extract_html_tables(spark, data_dir).where(F.col("table_idx") == 0)
            .select("page_id", "url", "row_idx", "cells"))


def explode_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tagged year and period texts of the manifest pages, one row per combined-period part."""
    return period_parts(*_inputs(spark, data_dir)).select(
        "bundesland", "ferienart", "url", "table_idx", "row_idx", "part_idx", "jahr", "termin")


def school_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    """School-holiday periods per state and kind, dated with the row's year."""
    return periods(period_parts(*_inputs(spark, data_dir)))


def school_holidays_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods with New Year ends rolled forward and single days closed."""
    return periods(period_parts(*_inputs(spark, data_dir)), roll_year=True, close_single_day=True)


def school_holiday_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per state and calendar day covered by a school-holiday period."""
    return covered_days(school_holidays_corrected(spark, data_dir))
