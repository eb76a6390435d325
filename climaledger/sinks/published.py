"""Publish datasets so that a new run replaces the old one all at once.

Each run writes its files into fresh folders ``<root>/<dataset>/<format>/run-<run>``
and, only after every file of every dataset is committed, drops one empty marker
``<root>/_committed/<run>``.  Readers take the newest marked run that holds the
dataset, so they see either the previous complete outputs or the new ones, never
a mix; a run that stops half-way leaves unmarked folders that no reader picks
up.  A run folder holds plain Parquet or CSV files that any tool can open.
Nothing is deleted: older runs stay until an operator's retention job removes them.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

# CSV as spreadsheet tools expect it: UTF-8, comma, one header row, quotes
# inside values doubled, spaces around values kept.
CSV_OPTIONS = {"header": "true", "sep": ",", "encoding": "UTF-8", "quote": '"',
               "escape": '"', "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false"}


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm


def new_run() -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:12]}"


def write_files(df: DataFrame, root: str, dataset: str, fmt: str, run: str,
                partition_by: list[str] | None = None) -> str:
    """Write ``df`` in ``fmt`` ('parquet' or 'csv') as part of a run that is not yet visible.

    ``partition_by`` lays Parquet output out in ``column=value`` folders
    (for example by year), so readers filtering on those columns skip whole
    folders.
    """
    target = os.path.join(root, dataset, fmt, f"run-{run}")
    if fmt == "parquet":
        writer = df.write.partitionBy(*partition_by) if partition_by else df.write
        writer.parquet(target)
    elif fmt == "csv":
        df.write.options(**CSV_OPTIONS).csv(target)
    else:
        raise ValueError(f"unknown format {fmt}")
    return target


def commit_run(spark: SparkSession, root: str, run: str) -> None:
    """Make everything that the run wrote visible at once."""
    fs, jvm = _fs(spark, root)
    fs.create(jvm.org.apache.hadoop.fs.Path(os.path.join(root, "_committed", run)), False).close()


def write_dataset(df: DataFrame, root: str, dataset: str, fmt: str,
                  partition_by: list[str] | None = None) -> str:
    """Write one dataset in one format as a run of its own; return its folder."""
    run = new_run()
    target = write_files(df, root, dataset, fmt, run, partition_by)
    commit_run(df.sparkSession, root, run)
    return target


def current_folder(spark: SparkSession, root: str, dataset: str, fmt: str) -> str | None:
    """Folder of the newest committed run, or None when nothing was published."""
    fs, jvm = _fs(spark, root)
    base = jvm.org.apache.hadoop.fs.Path(os.path.join(root, dataset, fmt))
    markers = jvm.org.apache.hadoop.fs.Path(os.path.join(root, "_committed"))
    if not fs.exists(markers) or not fs.exists(base):
        return None
    committed = {s.getPath().getName() for s in fs.listStatus(markers)}
    written = {s.getPath().getName().removeprefix("run-") for s in fs.listStatus(base)}
    runs = committed & written
    return os.path.join(root, dataset, fmt, f"run-{max(runs)}") if runs else None


def read_dataset(spark: SparkSession, root: str, dataset: str, fmt: str,
                 schema=None) -> DataFrame:
    folder = current_folder(spark, root, dataset, fmt)
    if folder is None:
        raise FileNotFoundError(f"{dataset} ({fmt}) has not been published under {root}")
    if fmt == "parquet":
        return spark.read.parquet(folder)
    reader = spark.read.options(**CSV_OPTIONS)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(folder)
