"""Filing paths, latest filings, handbook validation, listing pages and manifests."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from furrow.plans import changes, documents
from furrow.sources import listings, manifests

BASE = "in/special_provisions/2026/20251015/02/0041/19_007_02_0041_20251015.pdf"


def _parse(spark, paths):
    df = spark.createDataFrame([(p, 100) for p in paths], "path string, size_bytes bigint")
    return {r["path"]: r for r in documents.parse_filing_paths(df).collect()}


def test_filing_paths_accept_and_reject(spark):
    ok = [BASE, r"C:\data\special_provisions\2026\20251015\02\0041\19_007_02_0041_20251015.pdf",
          "/mnt/a/b/special_provisions/2026/20251015/02/0041/19_007_02_0041_20251015.PDF",
          "x/special_provisions/2024/20240229/02/0041/19_007_02_0041_20240229.pdf"]
    bad = [BASE.replace(".pdf", ".txt"), BASE.replace("special_provisions", "other_root"),
           BASE.replace("/02/0041/19_007_02", "/03/0041/19_007_02"),
           BASE.replace("/0041/19_007_02_0041", "/0042/19_007_02_0041"),
           BASE.replace("20251015.pdf", "20251016.pdf"),
           "x/special_provisions/2026/20251315/02/0041/19_007_02_0041_20251315.pdf",
           "x/special_provisions/2025/20250229/02/0041/19_007_02_0041_20250229.pdf", ""]
    got = _parse(spark, ok + bad)
    base = got[BASE]
    assert base["valid"] and base["reinsurance_year"] == 2026 and base["state_code"] == "19"
    assert (base["county_code"], base["insurance_plan_code"], base["commodity_code"]) == ("007", "02", "0041")
    assert base["filing_date"] == dt.date(2025, 10, 15)
    assert all(got[p]["valid"] for p in ok)
    assert not any(got[p]["valid"] for p in bad)
    assert got[bad[0]]["state_code"] is None


def test_natural_key_storage_path_and_latest_filing(spark):
    paths = [BASE, BASE.replace("20251015", "20251101"), "b/" + BASE.replace("20251015", "20251101")]
    df = spark.createDataFrame([(p, 10) for p in paths], "path string, size_bytes bigint")
    parsed = documents.parse_filing_paths(df)
    keys = documents.derive_document_paths(parsed.limit(1), manifests.parse_handbook_entries(
        spark.createDataFrame([], "entry_index bigint, entry_json string"))).collect()
    assert keys[0]["natural_key"] == "2026|19|007|02|0041"
    assert keys[0]["storage_path"] == "2026/19_007_02_0041.pdf"
    latest = documents.latest_filings(parsed).collect()
    assert len(latest) == 1 and latest[0]["path"] == "b/" + BASE.replace("20251015", "20251101")


def _entry(i, **kw):
    base = {"filename": f"H{i}.pdf", "document_short": f"H{i}", "document_full": "Made-up handbook",
            "document_version": "2026", "fcic_number": None, "reinsurance_year": 2026,
            "rma_source_url": None, "notes": None}
    base.update(kw)
    return (i, json.dumps({k: v for k, v in base.items() if v is not ...}))


def test_handbook_validation_stages(spark):
    # made-up manifest entries, one per failure kind
    entries = [_entry(0), _entry(1, document_short="H0"), _entry(2, document_version=2026),
               _entry(3, filename="  ", document_full=None), _entry(4), _entry(5), _entry(6), _entry(7, notes="ünï")]
    files = [("handbooks/H0.pdf", 10), ("handbooks/H1.pdf", 10), ("handbooks/H5.pdf", 0),
             ("handbooks/H6.pdf", 52_428_801), ("handbooks/H7.pdf", 52_428_800)]
    hb = manifests.parse_handbook_entries(spark.createDataFrame(entries, "entry_index bigint, entry_json string"))
    f = spark.createDataFrame(files, "path string, size_bytes bigint")
    valid, errors = documents.validate_handbooks(hb, f)
    errs = sorted((r["entry_index"], r["code"], r["field"], r["first_index"]) for r in errors.collect())
    assert errs == [(1, "duplicate", None, 0), (2, "missing_field", "document_version", None),
                    (3, "missing_field", "document_full", None), (3, "missing_field", "filename", None),
                    (4, "not_found", None, None), (5, "empty", None, None), (6, "too_large", None, None)]
    assert sorted(r["entry_index"] for r in valid.collect()) == [0, 7]


LISTING = """<pre><a href="../">..</a>
10/09/2019 12:00 AM        &lt;dir&gt; <a href="./archive/">archive/</a><br>
07/04/2026 12:05 AM     2048 <a href="./a%20b.zip">a b.zip</a><br>
07/04/2026 12:05 pm  4096 <a href="./noon.ZIP">noon.ZIP</a><br>
07/04/2026  1:30   PM 10 <a href="./spaces.zip">spaces.zip</a><br>
07/04/2026 1:30 PM 1,024 <a href="./comma.zip">comma.zip</a><br>
12/17/2021 8:24 AM     2048 <a href="./Readme.txt">Readme.txt</a><br>
02/30/2025 10:15 AM     4096 <a href="./bad.zip">bad.zip</a><br></pre>"""


def test_listing_extraction(spark):
    pages = spark.createDataFrame([(1, "adm", 2026, "https://example.org/pub/2026", dt.datetime(2026, 7, 5), LISTING)],
                                  "page_id bigint, source string, year int, base_url string, fetched_at timestamp, "
                                  "html string")
    rows = {r["filename"]: r for r in listings.extract_listings(pages).collect()}
    assert set(rows) == {"a b.zip", "noon.ZIP", "spaces.zip", "bad.zip"}
    a = rows["a b.zip"]
    assert a["remote_date"] == dt.datetime(2026, 7, 4, 6, 5) and a["remote_size"] == 2048
    # the parent and folder lines carry no size, so the first match is the first file
    assert a["url"] == "https://example.org/pub/2026/a%20b.zip" and a["position"] == 0
    assert rows["noon.ZIP"]["remote_date"] == dt.datetime(2026, 7, 4, 18, 5)
    assert rows["spaces.zip"]["remote_date"] == dt.datetime(2026, 7, 4, 19, 30)
    assert rows["bad.zip"]["remote_date"] is None


def test_encode_uri_component(spark):
    from furrow.functions.text import encode_uri_component
    df = spark.createDataFrame([("a b!'()~*+é/.zip",)], "v string")
    assert df.select(encode_uri_component(F.col("v"))).first()[0] == "a%20b!'()~*%2B%C3%A9%2F.zip"


def test_diff_new_updated_unchanged(spark):
    listed = spark.createDataFrame(
        [(1, 0, "adm", 2026, "n.zip", dt.datetime(2026, 1, 1), 5), (1, 1, "adm", 2026, "u.zip", dt.datetime(2026, 1, 1), 5),
         (1, 2, "adm", 2026, "s.zip", dt.datetime(2026, 1, 1), 5), (1, 3, "adm", 2026, "e.zip", None, 5)],
        "page_id bigint, position int, source string, year int, filename string, remote_date timestamp, "
        "remote_size bigint")
    manifest = spark.createDataFrame(
        [("adm", "u.zip", dt.datetime(2026, 1, 1), 6), ("adm", "s.zip", dt.datetime(2026, 1, 1), 5),
         ("adm", "e.zip", dt.datetime(2026, 1, 1), 5)],
        "source string, filename string, remote_date timestamp, remote_size bigint")
    got = {r["filename"]: r["change"] for r in changes.diff_listing(listed, manifest).collect()}
    assert got == {"n.zip": "new", "u.zip": "updated", "s.zip": "unchanged", "e.zip": "updated"}
    summary = {r["source"]: r for r in changes.scan_summary(changes.diff_listing(listed, manifest)).collect()}
    assert summary["adm"]["new"] == 1 and summary["adm"]["errors"] == 1 and summary["sob"]["new"] == 0
    assert summary["sob"]["label"] == "Summary of Business"


def test_manifest_json_round_trip(spark, small, tmp_path):
    manifest = spark.read.parquet(f"{small}/file_manifest.parquet")
    folder = str(tmp_path / "manifest")
    manifests.manifest_document(manifest).coalesce(1).write.text(folder)
    back = manifests.read_file_manifests(spark, [folder]).select(*manifests.MANIFEST_COLUMNS)
    assert back.exceptAll(manifest.select(*manifests.MANIFEST_COLUMNS)).count() == 0
    assert manifest.select(*manifests.MANIFEST_COLUMNS).exceptAll(back).count() == 0
    assert manifests.read_file_manifests(spark, [str(tmp_path / "absent")]).count() == 0


def test_numbers_keep_their_json_text(spark):
    from furrow.sources.manifests import parse_handbook_entries
    # made-up entries; the notes quote a field with another number
    texts = ['{"notes": "\\"fcic_number\\": 9", "fcic_number": 1.10, "document_version" : 25.0, "reinsurance_year": 2026}',
             '{"fcic_number": -1e5, "document_version": "1.10", "notes": null, "reinsurance_year": 2026.5}']
    rows = parse_handbook_entries(spark.createDataFrame(list(enumerate(texts)), "entry_index bigint, entry_json string")).orderBy("entry_index").collect()
    assert [(r["fcic_number"], r["document_version"], r["notes"], r["reinsurance_year"]) for r in rows] == [
        ("1.10", "25.0", '"fcic_number": 9', 2026), ("-1e5", "1.10", None, None)]
