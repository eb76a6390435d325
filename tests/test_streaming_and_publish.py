"""Streaming ingestion across restarts, and atomic publishing."""

import os

import pytest
from pyspark.sql import functions as F

from climaledger.plans import publish
from climaledger.plans.deliveries import (latest_per_station_day, merge_into_table, observation_table,
                                          observation_upsert)
from climaledger.plans.observations import type_lines
from climaledger.sinks.monthly import stored_months
from climaledger.sinks.published import current_folder, read_dataset, write_dataset
from climaledger.sources.tables import read_table
from climaledger.streaming import ingest


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stream_restart_equals_batch_upsert(spark, sf001, tmp_path):
    lines = spark.read.parquet(os.path.join(sf001, "weather_lines.parquet"))
    # Deliveries land as one file per delivered product file, oldest first.
    landing = tmp_path / "landing"
    files = [r.file_name for r in lines.select("file_name", "delivered_at").distinct()
             .orderBy("delivered_at", "file_name").collect()]
    half = len(files) // 2
    lines.where(lines.file_name.isin(files[:half])).coalesce(1).write.parquet(str(landing / "part1"))
    tables, ckpt = str(tmp_path / "run" / "tables"), str(tmp_path / "run" / "ckpt")
    stream = ingest.read_lines_stream(spark, str(landing / "*"), lines.schema)
    ingest.start_ingest(stream, tables, ckpt, with_daily=True).awaitTermination()
    first = observation_table(spark, tables)
    assert _same(first, latest_per_station_day(type_lines(
        lines.where(lines.file_name.isin(files[:half])))))
    # Restart from the checkpoint after more deliveries arrived.
    lines.where(lines.file_name.isin(files[half:])).coalesce(1).write.parquet(str(landing / "part2"))
    stream = ingest.read_lines_stream(spark, str(landing / "*"), lines.schema)
    ingest.start_ingest(stream, tables, ckpt, with_daily=True).awaitTermination()
    expected = latest_per_station_day(type_lines(lines))
    assert _same(observation_table(spark, tables), expected)
    means = ingest.daily_means(spark, tables)
    exp_means = expected.groupBy("mess_datum").agg({"tmk": "avg"}).withColumnRenamed("avg(tmk)", "m")
    joined = means.join(exp_means, "mess_datum", "full")
    assert joined.count() == exp_means.count()
    bad = joined.where("abs(coalesce(mean_tmk, 1e9) - coalesce(m, 1e9)) > 1e-9").count()
    assert bad == 0


def test_stopped_replay_goes_on_where_it_was(spark, sf001, tmp_path):
    """A job that ends after one wave and is started again gives the table of the batch job."""
    lines = read_table(spark, sf001, "weather_lines")
    run = str(tmp_path / "run")
    ingest.replay(lines, run, until=1)
    part = observation_table(spark, f"{run}/tables")
    assert 0 < part.count() < (whole := observation_upsert(spark, sf001)).count()
    assert part.agg({"delivered_at": "max"}).first()[0] <= whole.agg({"delivered_at": "max"}).first()[0]
    assert _same(ingest.stream_observation_ingest(spark, sf001, run), whole)
    before = stored_months(spark, f"{run}/tables", "observations")
    assert _same(ingest.stream_observation_ingest(spark, sf001, run), whole)
    assert stored_months(spark, f"{run}/tables", "observations") == before


def test_daily_means_catch_up_after_a_stop(spark, sf001, tmp_path):
    """Observations merged by a run that stopped before the daily means are not forgotten."""
    lines = read_table(spark, sf001, "weather_lines").where("mess_datum like '2001%'")
    root = str(tmp_path)
    merge_into_table(lines.where("stations_id % 2 = 0"), root)
    ingest.refresh_daily_means(spark, root)
    merge_into_table(lines, root)
    ingest.refresh_daily_means(spark, root)
    want = observation_table(spark, root).groupBy("mess_datum").agg(
        F.avg("tmk").alias("mean_tmk"), F.count("tmk").alias("stations"))
    rounded = lambda df: df.withColumn("mean_tmk", F.round("mean_tmk", 9))
    assert _same(rounded(ingest.daily_means(spark, root)), rounded(want))


def test_publish_replaces_whole_outputs(spark, tmp_path):
    root = str(tmp_path / "out")
    # A made-up value with a quote and padding spaces, to check CSV quoting.
    df1 = spark.createDataFrame([(1, ' say "hi" '), (2, None)], "id int, text string")
    write_dataset(df1, root, "d", "parquet")
    write_dataset(df1, root, "d", "csv")
    df2 = spark.createDataFrame([(3, "x")], "id int, text string")
    first = current_folder(spark, root, "d", "csv")
    write_dataset(df2, root, "d", "csv")
    assert current_folder(spark, root, "d", "csv") != first
    assert [tuple(r) for r in read_dataset(spark, root, "d", "csv", "id int, text string").collect()] == [(3, "x")]
    back = read_dataset(spark, root, "d", "parquet").collect()
    assert sorted((r.id, r.text) for r in back) == [(1, ' say "hi" '), (2, None)]
    text = "".join(open(os.path.join(first, f)).read() for f in sorted(os.listdir(first))
                   if f.endswith(".csv"))
    assert '" say ""hi"" "' in text and text.startswith("id,text")


def test_stream_reads_backdated_files_and_folders(spark, sf001, tmp_path):
    """A file stamped long before the others still counts, and a table may have many part files."""
    lines = read_table(spark, sf001, "weather_lines").limit(400)
    table = tmp_path / "data" / "weather_lines.parquet"
    lines.repartition(3).write.parquet(str(table))
    for part in sorted(table.glob("part-*"))[:1]:
        os.utime(part, (10**9, 10**9))
    got = ingest.stream_observation_ingest(spark, str(tmp_path / "data"))
    assert _same(got, latest_per_station_day(type_lines(spark.read.parquet(str(table)))))


def test_holidays_and_quarantine_are_written(spark, sf001, tmp_path):
    root = str(tmp_path)
    found = publish.school_holidays(spark, sf001, root)
    assert found.count() == read_dataset(spark, root, "school_holidays", "csv").count() > 0
    rejected = publish.observation_quarantine(spark, sf001, root).count()
    accepted = read_dataset(spark, root, "typed_observations", "parquet").count()
    assert accepted + rejected == read_table(spark, sf001, "weather_lines").count()


def test_a_stopped_run_leaves_all_earlier_outputs_in_place(spark, tmp_path):
    root = str(tmp_path / "together")
    old = {name: spark.range(3) for name in ("a", "b")}
    publish.publish(spark, old, root)
    broken = spark.range(9).selectExpr("if(id = 8, raise_error('stopped'), id) as id")
    with pytest.raises(Exception, match="stopped"):
        publish.publish(spark, {"a": spark.range(5), "b": broken}, root)
    for name in old:
        assert [read_dataset(spark, root, name, fmt).count() for fmt in publish.FORMATS] == [3, 3]
    publish.publish(spark, {"a": spark.range(5), "b": spark.range(6)}, root)
    assert [read_dataset(spark, root, n, "csv").count() for n in ("a", "b")] == [5, 6]
