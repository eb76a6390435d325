"""Tables stored by month, of which a run replaces only the months that it changes.

A run writes each month into a folder of its own.  A small list, published with
a commit marker, says which folder holds each month now.  Readers see either the
old or the new list, months that a run leaves alone keep their files, and nothing
is deleted.  One run at a time may write to a table.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from climaledger.sinks.published import _fs, current_folder, new_run, read_dataset, write_dataset

MONTH = "_month"


class Month(NamedTuple):
    """Where a month's rows are, and for a derived table the folder they were derived from."""
    folder: str
    source: str | None


def stored_months(spark: SparkSession, root: str, table: str) -> dict[str, Month]:
    """The current folder of each month.  The driver holds one entry per month."""
    if current_folder(spark, root, f"{table}_months", "parquet") is None:
        return {}
    rows = read_dataset(spark, root, f"{table}_months", "parquet").collect()
    return {r.month: Month(r.folder, r.source) for r in rows}


def read_months(spark: SparkSession, root: str, table: str, schema: StructType | str,
                months: set[str] | None = None) -> DataFrame:
    """Rows of the given months, or of all."""
    stored = stored_months(spark, root, table)
    folders = [m.folder for name, m in stored.items() if months is None or name in months]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def month_of(day: str) -> Column:
    return F.coalesce(F.date_format(day, "yyyy-MM"), F.lit("none"))


def month_sizes(rows: DataFrame, day: str) -> dict[str, int]:
    """Number of rows of each month."""
    return {r[0]: r[1] for r in rows.groupBy(month_of(day)).count().collect()}


def write_months(rows: DataFrame, folder: str) -> dict[str, str]:
    """Write rows into one folder per value of their column ``_month``; return the folders."""
    rows.write.partitionBy(MONTH).parquet(folder)
    fs, jvm = _fs(rows.sparkSession, folder)
    names = [s.getPath().getName() for s in fs.listStatus(jvm.org.apache.hadoop.fs.Path(folder))]
    return {n.removeprefix(f"{MONTH}="): f"{folder}/{n}" for n in names if n.startswith(f"{MONTH}=")}


def list_months(spark: SparkSession, written: dict[str, str], root: str, table: str,
                sources: dict[str, str] | None = None) -> None:
    """Publish the folders in ``written`` as the whole content of their months."""
    stored = stored_months(spark, root, table) | {
        name: Month(folder, (sources or {}).get(name)) for name, folder in written.items()}
    listed = spark.createDataFrame([(name, *month) for name, month in sorted(stored.items())],
                                   "month string, folder string, source string")
    write_dataset(listed.coalesce(1), root, f"{table}_months", "parquet")


def replace_months(rows: DataFrame, day: str, root: str, table: str,
                   sources: dict[str, str] | None = None) -> None:
    """Publish ``rows`` as the whole content of the months that they belong to; large months get several files."""
    dealt = rows.withColumn(MONTH, month_of(day)).hint("rebalance", MONTH)
    list_months(rows.sparkSession, write_months(dealt, f"{root}/{table}/run-{new_run()}"), root, table, sources)
