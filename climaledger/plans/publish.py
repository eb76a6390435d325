"""Publishing jobs: write datasets as Parquet and CSV for downstream users.

The CSV copy is derived from the Parquet copy just written, so the dataset is
computed once and both formats hold the same rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from climaledger.operators.joins import spread_if_few_splits
from climaledger.plans import deliveries, holidays, panel, revenue
from climaledger.session import shared_dir
from climaledger.sinks.published import commit_run, new_run, read_dataset, write_files
from climaledger.sources import tables

FORMATS = ["parquet", "csv"]


def publish(spark: SparkSession, datasets: dict[str, DataFrame], root: str) -> DataFrame:
    """Write each dataset in both formats; return (dataset, format, rows) as read back.

    All outputs become visible together, once the last one is written.
    """
    run = new_run()
    for name, df in datasets.items():
        stored = spark.read.parquet(write_files(df, root, name, "parquet", run))
        write_files(stored, root, name, "csv", run)
    commit_run(spark, root, run)
    counts = [(name, fmt, read_dataset(spark, root, name, fmt).count())
              for name in datasets for fmt in FORMATS]
    return spark.createDataFrame(counts, "dataset string, format string, rows bigint")


def default_root(spark: SparkSession) -> str:
    return os.path.join(shared_dir(spark), "published")


# --- jobs over a data folder -------------------------------------------------

def publish_datasets(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Build the weather panel and revenue series and publish each as Parquet and CSV."""
    datasets = {"weather_panel": panel.weather_panel(spark, data_dir),
                "revenue_series": revenue.revenue_series(spark, data_dir)}
    return publish(spark, datasets, out_root or default_root(spark))


def school_holidays(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Write the school-holiday periods as Parquet and CSV; return them as read back."""
    root = out_root or default_root(spark)
    publish(spark, {"school_holidays": holidays.school_holidays(spark, data_dir)}, root)
    return read_dataset(spark, root, "school_holidays", "parquet")


def observation_quarantine(spark: SparkSession, data_dir: str,
                           out_root: str | None = None) -> DataFrame:
    """Write accepted lines typed and unreadable ones with their reason; return the latter."""
    root = out_root or default_root(spark)
    lines = spread_if_few_splits(tables.weather_lines(spark, data_dir))
    accepted, rejected = deliveries.split_lines(lines)
    run = new_run()
    for name, df in [("typed_observations", accepted), ("observation_quarantine", rejected)]:
        write_files(df, root, name, "parquet", run)
    commit_run(spark, root, run)
    return read_dataset(spark, root, "observation_quarantine", "parquet")
