"""Spark session defaults for the weather, revenue and calendar jobs.

The jobs are written for a large cluster: adaptive execution re-plans joins
and shuffle sizes at runtime, skewed join partitions are split, and the
session time zone is pinned so that timestamp and date arithmetic does not
depend on where a task runs.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Running winners per station-day can outgrow executor memory; keep them in RocksDB.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Arrow batches sent to Python workers (HTML pages, workbooks, co-moments)
    # are capped by size as well as by row count.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(64 << 20),
}


def build_session(master: str | None = None, app_name: str = "climaledger",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the defaults above."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by all executors for checkpoints and job outputs.

    It is read from ``spark.checkpoint.dir``.  Only a local-mode session may
    lack one; it then gets a fresh folder of its own, which is safe because
    the driver and its executors share one machine.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        if jdir.isDefined():
            path = jdir.get()
    if not path:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a folder shared by the cluster")
        path = tempfile.mkdtemp(prefix="climaledger-")
        spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def fresh_subdir(spark: SparkSession, name: str) -> str:
    """A new, empty sub-folder of the shared folder for one run of a job."""
    import uuid
    return os.path.join(shared_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")
