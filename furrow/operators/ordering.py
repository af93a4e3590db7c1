"""Ranked listings without funnelling rows through one task.

``row_number()`` over an un-partitioned window moves every row to a single
task. :func:`global_rank` instead sorts with a range-partitioned exchange,
numbers rows inside each sorted partition, and adds the row counts of the
partitions before it (a table with one row per partition, broadcast back).
The sorted rows are materialized once (checkpointed to the shared folder when
one is configured), so the counts and the numbering see the same partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _materialize(df: DataFrame) -> DataFrame:
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    return df.persist()


def global_rank(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Add a 1-based ``rank`` column: the position of each row in ``order``.

    The ordering should be total (end with a unique tie-break) for the rank to be
    repeatable.
    """
    sorted_df = (df.orderBy(*order)
                 .withColumn("_pid", F.spark_partition_id())
                 .withColumn("_mid", F.monotonically_increasing_id()))
    sorted_df = _materialize(sorted_df)
    counts = sorted_df.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    # one row per partition: bounded by the partition count, safe to broadcast
    ranked = sorted_df.join(F.broadcast(offsets.select("_pid", "_offset", "_first")), "_pid")
    return ranked.withColumn(name, (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).cast("int")) \
                 .drop("_pid", "_mid", "_offset", "_first")


def top_n(df: DataFrame, order: Sequence[Column], n: int, name: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order`` with their rank (a distributed top-k, then a tiny rank)."""
    head = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return head.withColumn(name, F.row_number().over(w))
