"""Keep the observation table and the daily mean temperature current as lines arrive.

Each micro-batch is merged into the observation table by month
(``deliveries.merge_into_table``).  The merge ignores order and repeats, so a
batch that runs again after a failure is harmless, late deliveries are applied
like any other, and the stream itself keeps no state but the list of files that
it has read, in Spark's checkpoint.

Daily means are derived from the observation table, one month at a time.  Their
list of months records which observation files each month was computed from;
months whose files have changed since are computed anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from climaledger.plans.deliveries import OBSERVATIONS, merge_into_table, observation_table
from climaledger.session import fresh_subdir
from climaledger.sinks import monthly
from climaledger.sinks.published import _fs
from climaledger.sources import tables

DAILY_MEANS = "daily_means"
DAILY_SCHEMA = "mess_datum date, mean_tmk double, stations long"
# Parts in which a stored table is replayed as deliveries.
WAVES = 2


def read_lines_stream(spark: SparkSession, folder: str, schema,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files of delivered lines in ``folder`` as a stream, oldest files first.

    Files count whatever their time stamp: by default Spark would skip files
    over a week older than the newest one, without an error.
    """
    reader = (spark.readStream.schema(schema).option("latestFirst", "false")
              .option("maxFileAge", "36500d"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def daily_means(spark: SparkSession, root: str) -> DataFrame:
    """All-station mean temperature per day, as last refreshed."""
    return monthly.read_months(spark, root, DAILY_MEANS, DAILY_SCHEMA)


def refresh_daily_means(spark: SparkSession, root: str) -> None:
    """Compute the months anew whose observations have changed since the last refresh."""
    observed = {name: m.folder for name, m in monthly.stored_months(spark, root, OBSERVATIONS).items()}
    known = {name: m.source for name, m in monthly.stored_months(spark, root, DAILY_MEANS).items()}
    stale = {name for name, folder in observed.items() if known.get(name) != folder}
    if stale:
        means = observation_table(spark, root, stale).groupBy("mess_datum").agg(
            F.avg("tmk").alias("mean_tmk"), F.count("tmk").alias("stations"))
        monthly.replace_months(means, "mess_datum", root, DAILY_MEANS, sources=observed)


def start_ingest(lines: DataFrame, root: str, checkpoint: str, with_daily: bool = False,
                 available_now: bool = True) -> StreamingQuery:
    """Merge a stream of lines into the tables under ``root``; ``checkpoint`` lets it go on after a stop."""
    def merge(batch: DataFrame, _: int) -> None:
        merge_into_table(batch, root)
        if with_daily:
            refresh_daily_means(batch.sparkSession, root)

    writer = lines.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def replay(lines: DataFrame, run: str, with_daily: bool = False, waves: int = WAVES,
           until: int | None = None) -> None:
    """Deliver stored lines once more, in the order of ``delivered_at``, and ingest them as a stream.

    Lines arrive in ``waves``; those of one file share a delivery time and so
    arrive together.  After each wave the stream runs to its end and later goes on
    from its checkpoint.  Everything lies under ``run``: a replay that was stopped,
    or ended after ``until`` waves, continues there and skips what has arrived.
    """
    spark = lines.sparkSession
    shares = [i / waves for i in range(1, waves)]
    seconds = F.unix_micros(F.col("delivered_at").cast("timestamp"))
    # A few numbers: the delivery times at which waves end.
    ends = lines.agg(F.percentile_approx(seconds, shares)).first()[0] if shares else []
    wave = sum((F.when(seconds > end, 1).otherwise(0) for end in ends or []), F.lit(0))
    fs, jvm = _fs(spark, run)
    for number in range(waves if until is None else until):
        folder = f"{run}/arrived/{number}"
        if not fs.exists(jvm.org.apache.hadoop.fs.Path(f"{folder}/_SUCCESS")):
            lines.where(wave == number).write.mode("append").parquet(folder)
        stream = read_lines_stream(spark, f"{run}/arrived/*", lines.schema)
        start_ingest(stream, f"{run}/tables", f"{run}/checkpoint", with_daily).awaitTermination()


# --- jobs over a data folder -------------------------------------------------

def stream_observation_ingest(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """Stream the product-file lines into the observation table; return the table.

    ``run`` names the folder of an earlier run to go on from, by default a new one.
    """
    run = run or fresh_subdir(spark, "observation-stream")
    replay(tables.weather_lines(spark, data_dir), run)
    return observation_table(spark, f"{run}/tables")


def stream_daily_mean_temperature(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """Stream the lines and maintain the all-station daily mean temperature; return it."""
    run = run or fresh_subdir(spark, "temperature-stream")
    replay(tables.weather_lines(spark, data_dir), run, with_daily=True)
    return daily_means(spark, f"{run}/tables")
