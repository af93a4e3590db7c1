"""Full loads: counts agree with the counting plan, and a reload changes no table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from furrow.layouts import layout
from furrow.plans import loading
from furrow.plans.staging import stage_record_lines
from furrow.session import new_work_dir
from furrow.sinks.warehouse import Warehouse


def test_load_counts_and_idempotent_reload(spark, small):
    lines = spark.read.parquet(f"{small}/adm_lines.parquet").filter(F.col("archive_name").isNull())
    wh = Warehouse(spark, new_work_dir(spark, "load-test"))
    first = loading.load_record_files(spark, lines, wh, dt.datetime(2027, 1, 1), "r1", log_files=True)
    expected = loading.file_load_counts(lines, stage_record_lines(lines))
    assert first.exceptAll(expected).count() == 0 and expected.exceptAll(first).count() == 0
    log = wh.read_appended("ingestion_log")
    assert log.count() == first.filter("supported").count()
    assert {r["status"] for r in log.collect()} <= {"success", "partial"}
    cld = layout("A01040")
    before = wh.read(cld.table)
    loading.load_record_files(spark, lines, wh, dt.datetime(2027, 2, 1), "r2")
    after = wh.read(cld.table)
    assert before.exceptAll(after).count() == 0 and after.exceptAll(before).count() == 0
    # the first insert time survives the reload
    assert after.agg(F.max("ingested_at")).first()[0] == dt.datetime(2027, 1, 1)
    assert wh.read(cld.table).count() == loading.loaded_table(lines, cld).count()
