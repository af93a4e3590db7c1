"""Every offer label lookup, handbook manifest files and handbook lookups."""

from __future__ import annotations

import json

import pytest

from furrow.layouts import layout
from furrow.plans import documents, serving
from furrow.plans.loading import loaded_table
from furrow.sources import manifests


def test_all_labels_keep_one_row_per_offer(spark, small):
    lines = spark.read.parquet(f"{small}/adm_lines.parquet")
    lookups = {t: loaded_table(lines, layout(t)) for t, *_ in serving.ALL_OFFER_LABELS}
    offers = loaded_table(lines, layout("A00030"))
    out = serving.label_offers(offers, lookups, serving.ALL_OFFER_LABELS)
    assert out.count() == offers.count()
    assert {"interval_name", "sub_class_name", "organic_practice_name"} <= set(out.columns)


def test_handbook_manifest_file(spark, tmp_path):
    # made-up manifest: one good entry and one with a numeric version
    doc = {"handbooks": [{"filename": "A.pdf", "document_short": "A", "document_full": "A book",
                          "document_version": "2026"},
                         {"filename": "B.pdf", "document_short": "B", "document_full": "B book",
                          "document_version": 2026}]}
    path = tmp_path / "manifest.json"
    path.write_text(json.dumps(doc, indent=2))
    entries = manifests.read_handbook_manifest(spark, str(path))
    parsed = {r["entry_index"]: r for r in manifests.parse_handbook_entries(entries).collect()}
    assert parsed[0]["document_version_is_string"] and not parsed[1]["document_version_is_string"]
    assert parsed[1]["document_version"] == "2026"
    bad = tmp_path / "bad.json"
    bad.write_text(json.dumps({"other": []}))
    with pytest.raises(ValueError):
        manifests.read_handbook_manifest(spark, str(bad))


def test_lookup_handbooks(spark):
    catalog = spark.createDataFrame([("A", 2026, "FCIC-1"), ("B", 2025, "FCIC-2")],
                                    "document_short string, reinsurance_year smallint, fcic_number string")
    assert [r["document_short"] for r in documents.lookup_handbooks(catalog, reinsurance_year=2026).collect()] == ["A"]
    assert [r["document_short"] for r in documents.lookup_handbooks(catalog, fcic_number="FCIC-2").collect()] == ["B"]
