"""Filing ingest writes: bytes before catalog rows, newest filing kept across runs, dry runs write nothing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from furrow.session import new_work_dir
from furrow.sinks import catalog
from furrow.sinks.warehouse import Warehouse

OLD = "t/special_provisions/2026/20251001/02/0041/19_007_02_0041_20251001.pdf"
NEW = "t/special_provisions/2026/20251101/02/0041/19_007_02_0041_20251101.pdf"


def _files(spark, paths):
    return spark.createDataFrame([(p, 10, dt.datetime(2026, 1, 1)) for p in paths],
                                 "path string, size_bytes bigint, modified_at timestamp")


def _contents(files):
    # made-up document bytes: the path itself
    return files.select("path", F.encode("path", "UTF-8").alias("content"))


def test_latest_filing_survives_runs(spark):
    wh = Warehouse(spark, new_work_dir(spark, "catalog-test"))
    runs = [[OLD], [OLD, NEW], [OLD]]
    for i, paths in enumerate(runs):
        files = _files(spark, paths)
        catalog.ingest_filings(files, wh, dt.datetime(2027, 1, 1 + i), contents=_contents(files))
    rows = wh.read(catalog.FILING_CATALOG).collect()
    assert len(rows) == 1 and rows[0]["path"] == NEW and rows[0]["filing_date"] == dt.date(2025, 11, 1)
    stored = wh.read(catalog.DOCUMENT_STORE).collect()
    assert len(stored) == 1 and bytes(stored[0]["content"]).decode() == NEW
    assert stored[0]["storage_path"] == "2026/19_007_02_0041.pdf"


def test_dry_run_and_missing_bytes(spark):
    wh = Warehouse(spark, new_work_dir(spark, "catalog-dry"))
    files = _files(spark, [OLD])
    out = catalog.ingest_filings(files, wh, dt.datetime(2027, 1, 1), dry_run=True)
    assert out["catalog"].count() == 1 and not wh.exists(catalog.FILING_CATALOG)
    # no bytes for the winner: it is reported as failed and gets no catalog row
    out = catalog.ingest_filings(files, wh, dt.datetime(2027, 1, 1), contents=_contents(files.limit(0)))
    assert [r["status"] for r in out["outcomes"].collect()] == ["failed"]
    assert wh.read(catalog.FILING_CATALOG).count() == 0
