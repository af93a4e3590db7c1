"""Tasks hold a part of a table whose size does not grow with the table."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from furrow.functions.text import EDGE_SPACE_CHARS, strip_edges
from furrow.layouts import layout
from furrow.operators.dedup import dedup_last_wins
from furrow.operators.records import split_fields, typed_records, with_trimmed_fields
from furrow.plans.loading import load_tables
from furrow.plans.staging import stage_record_lines
from furrow.session import new_work_dir, prepare, spread
from furrow.sinks.warehouse import Warehouse


@pytest.fixture
def small_tasks(spark):
    """Tasks of about 64 KB."""
    name = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(name, "64MB")
    spark.conf.set(name, "64KB")
    yield
    spark.conf.set(name, before)


def made_up(spark, rows: int):
    return spark.range(0, rows, 1, 1).select(F.lit("made_up.txt").alias("file_name"), F.col("id").alias("line_number"), F.sha2(F.col("id").cast("string"), 512).alias("line"))


def test_lines_of_one_row_group_are_dealt_to_many_tasks(spark, small_tasks):
    assert len(spread(made_up(spark, 160_000)).groupBy(F.spark_partition_id()).agg(F.max("line")).collect()) >= 8


def test_rows_are_not_sorted_to_be_written_by_folder(spark):
    path = new_work_dir(prepare(spark), "folders")
    made_up(spark, 1000).withColumn("odd", F.col("line_number") % 2).write.partitionBy("odd").parquet(path)
    assert [r["line_number"] for r in spark.read.parquet(path).where("odd = 1").collect()] == list(range(1, 1000, 2))
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "32"


def test_windows_sort_less_in_a_task_than_few_shuffle_partitions_would_give(spark, small_tasks):
    prepare(spark)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "2")
        newest = dedup_last_wins(made_up(spark, 160_000).repartition(2), ["line"])
        assert len(newest.groupBy(F.spark_partition_id()).agg(F.max("line")).collect()) >= 8
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_typing_a_line_runs_compiled(spark):
    # the JVM interprets generated methods above this size, and typing a layout takes a larger one
    assert prepare(spark).conf.get("spark.sql.codegen.hugeMethodLimit") == "8000"


def test_only_rejected_lines_are_kept_beside_their_typed_rows(spark):
    lines = spark.createDataFrame([("2026_A00420_made_up.txt", None, 1, "header"), ("2026_A00420_made_up.txt", None, 2, "A00420|00|2026|2026|0041|Corn|Corn|A|20250101||"),
                                   ("2026_A00420_made_up.txt", None, 3, "A00420")], "file_name string, archive_name string, line_number bigint, line string")
    warehouse = Warehouse(spark, new_work_dir(spark, "typed-lines"))
    load_tables(spark, stage_record_lines(lines), warehouse, dt.datetime(2027, 1, 1), "made-up")
    typed = spark.read.parquet(f"{warehouse.root}/_typed/made-up/*")
    assert typed.where("NOT valid AND line IS NULL").isEmpty() and typed.where("valid AND line IS NOT NULL").isEmpty()
    assert typed.select("valid").distinct().count() == 2


def test_a_line_is_trimmed_once_and_not_for_each_field(spark):
    space = [*EDGE_SPACE_CHARS, "", "a", " a b ", "\ufeff\r a\u3000", "é\u200b ", " " * 50_000 + "x" + " " * 50_000 + "y"]
    lines = spark.createDataFrame([("|".join(space[i:] + space[:i]) + end,) for i in range(len(space)) for end in ("", "\r", " \r\r", "|")], "line string")
    fields = with_trimmed_fields(lines).select("fields", F.transform(split_fields(F.col("line")), strip_edges).alias("each"))
    assert fields.where("fields <> each").isEmpty() and fields.count() == 4 * len(space)
    coverage = layout("A01040")
    typed = typed_records(made_up(prepare(spark), 1).withColumn("archive_name", F.lit(None).cast("string")), coverage)
    assert typed._jdf.queryExecution().optimizedPlan().toString().count("trim(") < 5 < len(coverage.kept)
