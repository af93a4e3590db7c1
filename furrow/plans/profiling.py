"""Data-quality reports over typed record lines.

All of these aggregate with partial (map-side) aggregation, so a key holding a
large share of the rows reaches the shuffle as one partial row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.layouts import Layout
from furrow.operators.ordering import top_n
from furrow.operators.records import line_verdicts, typed_records


def key_collisions(lines: DataFrame, lay: Layout, hidden: Sequence[str]) -> DataFrame:
    """Keys whose valid rows differ in columns the key omits (rows the load overwrites).

    Invalid rows take part in the grouping but not in the counts (conditional
    aggregates), so no filter is pushed under the typing.
    """
    typed = typed_records(lines, lay)
    out = typed.groupBy(*lay.key).agg(
        F.count_distinct(F.when(F.col("valid"), F.struct(*hidden))).cast("bigint").alias("variants"),
        F.count_if(F.col("valid")).cast("bigint").alias("rows"),
    )
    return out.filter(F.col("variants") > 1)


def profile_keys(lines: DataFrame) -> DataFrame:
    """Per target table: rows, distinct keys, repeated keys and keys whose dependents vary.

    A key varies when the smallest and greatest hash of its dependent columns differ
    (in either of two hashes), so the per-key step needs only min and max of numbers,
    not a distinct count. Both steps are partial aggregations; invalid rows count nowhere.
    """
    v = line_verdicts(lines, with_dependents=True)
    valid = F.col("valid")
    per_key = v.groupBy("target_table", "key_text").agg(
        F.count_if(valid).alias("n"),
        *[f(F.when(valid, F.col(f"dependents_{h}"))).alias(f"{h}_{name}") for h in "ab" for name, f in (("min", F.min), ("max", F.max))],
    )
    return per_key.groupBy("target_table").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.count_if(F.col("n") > 0).cast("bigint").alias("distinct_keys"),
        F.count_if(F.col("n") > 1).cast("bigint").alias("repeated_keys"),
        F.count_if(F.expr("a_min <> a_max OR b_min <> b_max")).cast("bigint").alias("varying_keys"),
    ).filter(F.col("rows") > 0)


def approx_key_profile(lines: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Per target table: exact rows, HyperLogLog distinct keys and the top key's share.

    Both estimates ship only sketches through the shuffle, never a row per key. The
    top share comes from a sketch of frequent items with 4,096 places, whose counts are
    off by less than a thousandth of all rows. Where no key stands out from that, the sketch
    names none; the share is then that of a single row.
    """
    v = line_verdicts(lines).withColumn("_h", F.when(F.col("valid"), F.xxhash64("key_text")))
    sketch = v.groupBy("target_table").agg(
        F.count_if(F.col("valid")).cast("bigint").alias("rows"),
        F.approx_count_distinct("_h", rsd).cast("double").alias("approx_distinct_keys"),
        F.expr("approx_top_k(_h, 1, 4096) FILTER (WHERE valid)").alias("top"),
    )
    return sketch.filter(F.col("rows") > 0).select(
        "target_table", "rows", "approx_distinct_keys",
        (F.coalesce(F.expr("get(top, 0).count"), F.lit(1)) / F.col("rows")).cast("double").alias("approx_top_key_share"))


def rejected_reasons(lines: DataFrame, *, first_only: bool = False) -> DataFrame:
    """One row per (rejected line, distinct reason), or per rejected line with its first reason.

    The reasons are exploded with ``posexplode_outer`` and the empty arrays of
    valid lines removed after the generator, where the filter stays cheap.
    """
    v = line_verdicts(lines)
    arr = F.array_distinct("reasons")
    out = v.select("target_table", "file_name", "archive_name", "line_number",
                   F.posexplode_outer(arr).alias("_pos", "reason"))
    out = out.filter(F.col("reason").isNotNull())
    if first_only:
        out = out.filter(F.col("_pos") == 0)
    return out.drop("_pos")


def rejected_rows_report(lines: DataFrame) -> DataFrame:
    """Rejected lines per (target table, reason), with the first (file, line) showing it."""
    r = rejected_reasons(lines)
    return r.groupBy("target_table", "reason").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.min(F.struct("file_name", "line_number")).alias("_first"),
    ).select("target_table", "reason", "lines", F.col("_first.file_name").alias("first_file_name"),
             F.col("_first.line_number").alias("first_line_number"))


def sample_errors(lines: DataFrame, n: int = 5) -> DataFrame:
    """The first n rejected lines by (file_name, line_number) and the count of the rest.

    The rejected lines are materialized once; the head is a distributed top-n and
    the number of rejected lines is one count (a single number returned to the
    driver), so no rows leave the executors.
    """
    r = rejected_reasons(lines, first_only=True)
    # the rejected lines are few: materialize them once for both the count and the head
    r = r.checkpoint() if r.sparkSession.sparkContext.getCheckpointDir() else r.persist()
    order = [F.col("file_name").asc(), F.col("line_number").asc(), F.col("archive_name").asc_nulls_first()]
    total = r.count()
    head = top_n(r, order, n)
    shown = min(total, n)
    return head.select(F.col("rank").cast("int"), "file_name", "line_number", "reason",
                       F.lit(total - shown).cast("bigint").alias("remaining"))


def rejected_by_file(lines: DataFrame) -> DataFrame:
    """Rejected lines per record file (or archive member) and reason: which published files carry bad rows."""
    r = rejected_reasons(lines)
    return r.groupBy("archive_name", "file_name", "target_table", "reason").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.min("line_number").alias("first_line_number"))
