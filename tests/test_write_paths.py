"""Write paths: handbook catalog gate, serving view versions, archive load side effects."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from furrow import jobs
from furrow.plans import views
from furrow.session import new_work_dir
from furrow.sinks import catalog
from furrow.sinks.warehouse import Warehouse
from furrow.sources import manifests


def _handbooks(spark, entries):
    rows = [(i, json.dumps(e)) for i, e in enumerate(entries)]
    return manifests.parse_handbook_entries(spark.createDataFrame(rows, "entry_index bigint, entry_json string"))


def test_handbook_gate(spark):
    # made-up handbook manifest and files
    good = [{"filename": "A.pdf", "document_short": "A", "document_full": "A book", "document_version": "2026",
             "reinsurance_year": 2026}]
    files = spark.createDataFrame([("handbooks/A.pdf", 5)], "path string, size_bytes bigint")
    contents = files.select("path", F.encode("path", "UTF-8").alias("content"))
    wh = Warehouse(spark, new_work_dir(spark, "handbooks-test"))
    out = catalog.ingest_handbooks(_handbooks(spark, good), files, wh, dt.datetime(2027, 1, 1), contents=contents)
    assert out["catalog"].count() == 1 and out["errors"].count() == 0
    row = wh.read(catalog.HANDBOOK_CATALOG).first()
    assert row["storage_path"] == "a/2026/A.pdf" and row["uploaded_at"] == dt.datetime(2027, 1, 1)
    bad = good + [{"filename": "B.pdf", "document_short": "B", "document_full": "", "document_version": "1"}]
    wh2 = Warehouse(spark, new_work_dir(spark, "handbooks-bad"))
    out = catalog.ingest_handbooks(_handbooks(spark, bad), files, wh2, dt.datetime(2027, 1, 1), contents=contents)
    # one error: the blank required field stops that entry before its file is looked up
    assert out["catalog"].count() == 0 and out["errors"].count() == 1
    assert not wh2.exists(catalog.HANDBOOK_CATALOG) and not wh2.exists(catalog.DOCUMENT_STORE)


@pytest.fixture
def odd_handbooks(spark):
    """A folder with a made-up manifest whose two entries name files that are not there."""
    root = new_work_dir(spark, "odd-handbooks")
    entries = [{"filename": f"{x}.pdf", "document_short": x, "document_full": f"{x} book", "document_version": "1"} for x in "AB"]
    spark.createDataFrame([(i, json.dumps(e)) for i, e in enumerate(entries)], "entry_index bigint, entry_json string") \
         .write.parquet(f"{root}/handbook_entries.parquet")
    spark.createDataFrame([("handbooks/C.pdf", 5)], "path string, size_bytes bigint").write.parquet(f"{root}/document_files.parquet")
    return root


def test_view_refresh_versions(spark, small):
    wh = Warehouse(spark, new_work_dir(spark, "views-test"))
    first = jobs.refresh_serving_views(spark, small, warehouse=wh)
    second = jobs.refresh_serving_views(spark, small, warehouse=wh)
    assert wh.versions(views.COVERAGE_VIEW) == [1, 2] and wh.versions(views.COMBINATIONS_VIEW) == [1, 2]
    assert first.exceptAll(second).count() == 0 and first.count() == jobs.offer_coverage(spark, small).count()
    log = wh.read_appended("view_refreshes").collect()
    assert sorted(r["view"] for r in log) == 2 * [views.COMBINATIONS_VIEW] + 2 * [views.COVERAGE_VIEW]
    assert all(r["duration_ms"] >= 0 for r in log)


def test_rejected_lines_are_quarantined(spark, small):
    wh = Warehouse(spark, new_work_dir(spark, "schema-test"))
    rejected = jobs.enforce_schema(spark, small, warehouse=wh).where("NOT valid").select("file_name", "line_number", "reasons")
    kept = wh.read_appended("quarantine/coverage_level_differential")
    assert rejected.count() > 0 and kept.where("line IS NULL").isEmpty()
    assert rejected.exceptAll(kept.select(*rejected.columns)).isEmpty() and kept.count() == rejected.count()


def test_handbook_errors_reach_the_caller(spark, odd_handbooks):
    told = []
    assert jobs.ingest_handbooks(spark, odd_handbooks, dry_run=True, on_errors=told.append).isEmpty()
    assert len(told) == 1 and told[0].count() == 2


def test_archive_load_side_effects(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    wh = Warehouse(spark, new_work_dir(spark, "archives-test"))
    out = {r["manifest_key"]: r for r in jobs.load_record_archives(spark, root, warehouse=wh).collect()}
    loaded = {k for k, r in out.items() if r["status"] in ("success", "partial")}
    log = wh.read_appended("ingestion_log").collect()
    assert sorted(r["manifest_key"] for r in log) == sorted(loaded)
    manifest = {r["manifest_key"]: r for r in wh.read("file_manifest").collect()}
    for key, r in out.items():
        if r["status"] == "success":
            assert manifest[key]["parsed"] and manifest[key]["parsed_at"] is not None
        elif key in manifest and r["status"] == "partial":
            assert not manifest[key]["parsed"]
    rejected = sum(r["rows_rejected"] or 0 for r in out.values())
    quarantined = spark.read.parquet(f"{wh.root}/quarantine/*/log").count() if rejected else 0
    assert quarantined == rejected
