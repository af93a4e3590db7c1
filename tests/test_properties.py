"""Properties of loads: independence from input partitioning and per-file count identities."""

from __future__ import annotations

from pyspark.sql import functions as F

from furrow.layouts import layout
from furrow.operators.records import line_verdicts
from furrow.plans.loading import file_load_counts, loaded_table


def test_loaded_tables_do_not_depend_on_partitioning(spark, small):
    lines = spark.read.parquet(f"{small}/adm_lines.parquet")
    for code in ("A01040", "A00030", "A01100"):
        lay = layout(code)
        one = loaded_table(lines.coalesce(1), lay)
        many = loaded_table(lines.repartition(13), lay)
        assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0


def test_processed_splits_into_rejected_and_valid(spark, small):
    lines = spark.read.parquet(f"{small}/adm_lines.parquet").filter(F.col("archive_name").isNull())
    counts = {r["file_name"]: r for r in file_load_counts(lines).collect()}
    valid = {r["file_name"]: r["n"] for r in
             line_verdicts(lines).filter("valid").groupBy("file_name").agg(F.count(F.lit(1)).alias("n")).collect()}
    for name, r in counts.items():
        assert r["rows_processed"] == r["rows_rejected"] + valid.get(name, 0)
        assert r["rows_upserted"] <= valid.get(name, 0)
        if not r["supported"]:
            assert (r["rows_processed"], r["rows_rejected"], r["rows_upserted"]) == (0, 0, 0)
