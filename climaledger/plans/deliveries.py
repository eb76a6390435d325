"""Quality control and merging of delivered product-file lines.

Product files arrive repeatedly: recent deliveries overlap older ones and
revise values, and one station's archive may hold a large share of all
lines.  Every job here groups by (station, day) with aggregates that keep one
row per group (max_by, min/max, counts), so a station-day that was delivered
very often is never held in memory as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from climaledger.functions.parsing import NUMBER_PATTERN, compact_date, try_compact_date
from climaledger.functions.text import strip_spaces
from climaledger.plans.observations import type_lines
from climaledger.session import fresh_subdir
from climaledger.sinks import monthly
from climaledger.sinks.published import new_run
from climaledger.sources import tables
from climaledger.sources.tables import MEASURES


UPSERT_COLUMNS = ["stations_id", "mess_datum", *MEASURES, "eor", "delivered_at", "file_name",
                  "line_no"]
UPSERT_SCHEMA = ", ".join(["stations_id long", "mess_datum date", *[f"{m} double" for m in MEASURES],
                           "eor string", "delivered_at timestamp_ntz", "file_name string", "line_no int"])
OBSERVATIONS = "observations"
# Lines of one month that a task takes; the stations of larger months are dealt to several.
MONTH_PART_LINES = 250_000


def quarantine_reason(lines: DataFrame) -> DataFrame:
    """Adds ``reason``: bad_date, truncated or bad_number (first that applies), else null."""
    number = NUMBER_PATTERN.strip("^$")
    # All measures in one text, so that one pattern tests them.  Their number is fixed, so a
    # measure that holds the separator itself does not pass for two.
    measures = strip_spaces(F.concat_ws("\x01", *[F.coalesce(m, F.lit("")) for m in MEASURES]))
    any_bad = ~measures.rlike(f"^(?:{number})?(?:\\x01(?:{number})?){{{len(MEASURES) - 1}}}$")
    reason = (F.when(try_compact_date("mess_datum").isNull(), F.lit("bad_date"))
              .when(F.col("eor").isNull(), F.lit("truncated"))
              .when(any_bad, F.lit("bad_number")))
    return lines.withColumn("reason", reason)


def split_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted typed lines, quarantined lines with reason); every line lands in exactly one."""
    checked = quarantine_reason(lines)
    accepted = type_lines(checked.where(F.col("reason").isNull()), readable=True)
    rejected = checked.where(F.col("reason").isNotNull()).select(
        "line_id", "reason", "folder", "file_name", "line_no")
    return accepted, rejected


def latest_per_station_day(typed: DataFrame) -> DataFrame:
    """The winning line per (station, day): latest delivery, then larger file name, then line."""
    rank = F.struct("delivered_at", "file_name", "line_no")
    rec = F.struct(*MEASURES, "eor", "delivered_at", "file_name", "line_no")
    return (typed.groupBy("stations_id", "mess_datum")
            .agg(F.max_by(rec, rank).alias("w"))
            .select("stations_id", "mess_datum", *[f"w.{c}" for c in UPSERT_COLUMNS[2:]]))


def merge_latest(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch of typed lines into an observation table of winners.

    The merge is the same reduction as ``latest_per_station_day`` over the
    union, so it is commutative, associative and idempotent: deliveries can
    arrive in any order or batches, and a repeated batch changes nothing.
    """
    return latest_per_station_day(current.select(*UPSERT_COLUMNS)
                                  .unionByName(batch.select(*UPSERT_COLUMNS)))


def observation_table(spark: SparkSession, root: str, months: set[str] | None = None) -> DataFrame:
    """The merged observation table under ``root``, whole or only some months (``1994-01``)."""
    return monthly.read_months(spark, root, OBSERVATIONS, UPSERT_SCHEMA, months)


def merge_into_table(lines: DataFrame, root: str) -> DataFrame:
    """Merge delivered product-file lines into the observation table under ``root``; return the table.

    The batch meets what the table holds for its months, and the latest line of each
    station-day stays.  Lines are dealt out by month and station, the way they are
    written, so each of them is shuffled once.  Only months in which a line of the
    batch wins are replaced, so a repeated batch changes nothing, and batches may
    come in any order.
    """
    spark = lines.sparkSession
    batch = type_lines(lines, keep=["stations_id", "delivered_at", "file_name", "line_no", "line_id"])
    batch = batch.withColumn("delivered_at", F.col("delivered_at").cast("timestamp_ntz")).withColumn(
        "held", F.lit(False))
    sizes = monthly.month_sizes(lines.select(compact_date("mess_datum").alias("day")), "day")
    if not sizes:
        return observation_table(spark, root)
    parts = max(sizes.values()) // MONTH_PART_LINES + 1
    if shared := set(sizes) & set(monthly.stored_months(spark, root, OBSERVATIONS)):
        held = observation_table(spark, root, shared)
        parts += max(monthly.month_sizes(held, "mess_datum").values()) // MONTH_PART_LINES
        batch = batch.unionByName(held.withColumn("line_id", F.lit(None).cast("long")).withColumn(
            "held", F.lit(True)))
    # What the table holds wins a tie; within a batch the larger line id does.
    rank = F.struct("delivered_at", "file_name", "line_no", "held", "line_id")
    rec = F.struct(*UPSERT_COLUMNS[2:], "held")
    merged = (batch.withColumn(monthly.MONTH, monthly.month_of("mess_datum"))
              .withColumn("_part", F.pmod(F.hash("stations_id"), F.lit(parts)))
              .repartition(monthly.MONTH, "_part")
              .groupBy(monthly.MONTH, "_part", "stations_id", "mess_datum").agg(F.max_by(rec, rank).alias("w")))
    won = Observation()
    merged = merged.observe(won, F.collect_set(F.when(~F.col("w.held"), F.col(monthly.MONTH))).alias("months"))
    written = monthly.write_months(
        merged.select("stations_id", "mess_datum", *[f"w.{c}" for c in UPSERT_COLUMNS[2:]], monthly.MONTH),
        f"{root}/{OBSERVATIONS}/run-{new_run()}")
    if changed := set(won.get["months"]):
        monthly.list_months(spark, {m: written[m] for m in changed}, root, OBSERVATIONS)
    return observation_table(spark, root)


def revisions(typed: DataFrame) -> DataFrame:
    """Station-days delivered more than once whose typed values differ.

    Identical copies are first collapsed per (station, day, values) with
    partial aggregation; the second aggregation then sees one row per
    distinct version, so even a massively repeated key stays cheap.
    """
    version = [*MEASURES, "eor"]
    per_version = typed.groupBy("stations_id", "mess_datum", *version).agg(
        F.count(F.lit(1)).alias("copies"), F.min("delivered_at").alias("first_d"),
        F.max("delivered_at").alias("last_d"))
    per_key = per_version.groupBy("stations_id", "mess_datum").agg(
        F.sum("copies").alias("lines"), F.count(F.lit(1)).alias("versions"),
        F.min("first_d").alias("first_delivered"), F.max("last_d").alias("last_delivered"))
    return per_key.where((F.col("lines") >= 2) & (F.col("versions") >= 2))


def lateness(lines: DataFrame) -> DataFrame:
    """Per product file: lines, days covered, and how many days after the day lines were delivered.

    The median is exact.  Delays are whole days, so its buffer holds one count
    per distinct delay, however many lines a file has.
    """
    day = try_compact_date("mess_datum")
    delay = F.datediff(F.to_date("delivered_at"), day)
    return (lines.where(day.isNotNull()).withColumn("delay", delay)
            .groupBy("folder", "file_name")
            .agg(F.min("stations_id").alias("stations_id"),
                 F.count(F.lit(1)).alias("lines"),
                 F.min(day).alias("first_day"), F.max(day).alias("last_day"),
                 F.expr("percentile_disc(0.5) within group (order by delay)")
                 .cast("int").alias("median_delay_days"),
                 F.max(delay).alias("max_delay_days")))


# --- jobs over a data folder -------------------------------------------------

def observation_upsert(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Merge all delivered lines into an observation table and return it.

    ``root`` names the table's folder, by default a new one.
    """
    return merge_into_table(tables.weather_lines(spark, data_dir), root or fresh_subdir(spark, "observations"))


def delivery_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station-days whose deliveries disagree: lines, versions, first and last delivery."""
    return revisions(type_lines(tables.weather_lines(spark, data_dir)))


def delivery_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long after the measured day each product file's lines were delivered."""
    return lateness(tables.weather_lines(spark, data_dir))
