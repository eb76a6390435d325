"""Global row positions without funnelling the data through one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from climaledger.operators.joins import broadcast_if_bounded
from climaledger.session import shared_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def with_position(df: DataFrame, order: list[Column], name: str = "position",
                  partitions: int | None = None, dtype: str = "int") -> DataFrame:
    """1-based position of each row in the total order ``order``.

    A window without a partition would sort everything in one task.  Here
    the rows are range-partitioned and sorted within partitions, then
    checkpointed once to the shared checkpoint folder, so the partition
    layout is fixed: each row's index inside its partition comes from
    ``monotonically_increasing_id``, and the partitions' row counts (one
    small row per partition, broadcast) give the offsets.  Without the
    checkpoint the counting pass and the row pass could see different
    partitions (adaptive execution sizes upstream shuffles per pass).
    """
    spark = df.sparkSession
    shared_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order).checkpoint()
    numbered = (ranged.withColumn("_pid", F.spark_partition_id())
                .withColumn("_local", F.monotonically_increasing_id()
                            .bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))))
    counts = numbered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid", (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_offset"))
    # One row per partition: small by construction.
    return (numbered.join(F.broadcast(offsets), "_pid")
            .withColumn(name, (F.col("_offset") + F.col("_local") + 1).cast(dtype))
            .drop("_pid", "_local", "_offset"))


def with_grouped_position(df: DataFrame, group: str, order: list[Column], name: str = "position") -> DataFrame:
    """1-based position of each row by ``group``, nulls last, then by ``order``.

    Rows are numbered within their group, and a running total of the group sizes
    says where each group starts.  No task sorts more than one group, and nothing
    has to be stored in between.  Each group must fit a task.
    """
    sizes = df.groupBy(F.col(group).alias("_group")).agg(F.count(F.lit(1)).alias("_size"))
    # One row per group.
    ends = F.sum("_size").over(Window.orderBy(F.asc_nulls_last("_group")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow))
    starts = sizes.select("_group", (ends - F.col("_size")).alias("_start"))
    within = F.row_number().over(Window.partitionBy(group).orderBy(*order))
    return (df.withColumn(name, within).join(broadcast_if_bounded(starts), F.col(group).eqNullSafe(F.col("_group")))
            .withColumn(name, (F.col("_start") + F.col(name)).cast("int")).drop("_group", "_start"))
