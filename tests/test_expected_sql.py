"""Queries compared with SQL stating their expected result, run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pytest

from furrow import jobs
from furrow.plans import changes, documents, loading

CASES = {
    "manifest_summary": changes.MANIFEST_SUMMARY_SQL,
    "pending_loads": changes.PENDING_LOADS_SQL,
    "list_files": changes.LIST_FILES_SQL,
    "parse_filing_paths": documents.PARSE_FILING_PATHS_SQL,
    "latest_filings": documents.LATEST_FILINGS_SQL,
    "filings_by_year": documents.FILINGS_BY_YEAR_SQL,
    "inventory_files": documents.INVENTORY_FILES_SQL,
    "classify_files": loading.CLASSIFY_FILES_SQL,
}
TABLES = ("file_manifest", "load_requests", "document_files", "listing_pages", "handbook_entries", "adm_lines")


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_expected_sql(spark, data_dir, folder, name):
    root = os.path.join(data_dir, folder)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    want = sorted((tuple(_norm(v) for v in r) for r in con.execute(CASES[name]).fetchall()), key=repr)
    df = getattr(jobs, name)(spark, root)
    got = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)
    assert got == want
