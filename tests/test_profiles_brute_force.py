"""Key profiles, key collisions and upserts against plain-Python readings of the same lines."""

from __future__ import annotations

import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from furrow import jobs
from furrow.layouts import LAYOUTS, layout
from furrow.plans.profiling import approx_key_profile
from test_against_brute_force import brute_force_table, typed_records_of


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def rows(request, data_dir):
    root = os.path.join(data_dir, request.param)
    raw = pq.read_table(f"{root}/adm_lines.parquet").to_pylist()
    return root, [(r["file_name"], r["archive_name"], r["line_number"], r["line"]) for r in raw]


def test_profile_key(spark, rows):
    root, lines = rows
    want = {}
    for lay in LAYOUTS:
        per_key = defaultdict(list)
        for _, _, _, ok, rec in typed_records_of(lines, lay.code):
            if ok:
                per_key[tuple(rec[k] for k in lay.key)].append(tuple(rec[d] for d in lay.dependents))
        if per_key:
            want[lay.table] = (sum(len(v) for v in per_key.values()), len(per_key),
                               sum(len(v) > 1 for v in per_key.values()),
                               sum(len(set(v)) > 1 for v in per_key.values()))
    got = {r["target_table"]: (r["rows"], r["distinct_keys"], r["repeated_keys"], r["varying_keys"])
           for r in jobs.profile_key(spark, root).collect()}
    assert got == want


def test_key_collision_report(spark, rows):
    root, lines = rows
    lay = layout("A01040")
    per_key = defaultdict(list)
    for _, _, _, ok, rec in typed_records_of(lines, "A01040"):
        if ok:
            per_key[tuple(rec[k] for k in lay.key)].append((rec["sub_county_code"], rec["insurance_option_code"]))
    want = {k: (len(set(v)), len(v)) for k, v in per_key.items() if len(set(v)) > 1}
    got = {tuple(r[k] for k in lay.key): (r["variants"], r["rows"])
           for r in jobs.key_collision_report(spark, root).collect()}
    assert got == want


def _merge(target, incoming, key_cols, null_safe):
    out = []
    inc = {tuple(r[k] for k in key_cols): r for r in incoming}
    matchable = {k: r for k, r in inc.items() if null_safe or all(v is not None for v in k)}
    for t in target:
        k = tuple(t[c] for c in key_cols)
        if k in matchable and (null_safe or all(v is not None for v in k)):
            continue
        out.append(dict(t, origin="target"))
    out += [dict(r, origin="incoming") for r in incoming]
    return out


@pytest.mark.parametrize("code,null_safe,query", [("A01040", False, "upsert"), ("A01090", True, "upsert_null_safe")])
def test_upserts(spark, rows, code, null_safe, query):
    root, lines = rows
    lay = layout(code)
    cols = lay.output_columns

    def table(part):
        return [dict(zip(cols, r)) for r in brute_force_table(part, code)]
    target = table([r for r in lines if r[1] is None])
    incoming = table([r for r in lines if r[1] is not None])
    df = getattr(jobs, query)(spark, root)
    want = sorted((tuple(r[c] for c in df.columns) for r in _merge(target, incoming, lay.key, null_safe)), key=repr)
    got = sorted((tuple(r) for r in df.collect()), key=repr)
    assert got == want


def test_approx_key_profile_accuracy(spark, rows):
    root, lines = rows
    got = {r["target_table"]: r for r in jobs.approx_key_profile(spark, root).collect()}
    for lay in LAYOUTS:
        per_key = defaultdict(int)
        for _, _, _, ok, rec in typed_records_of(lines, lay.code):
            if ok:
                per_key[tuple(rec[k] for k in lay.key)] += 1
        if not per_key:
            assert lay.table not in got
            continue
        r = got[lay.table]
        total = sum(per_key.values())
        assert r["rows"] == total
        assert abs(r["approx_distinct_keys"] - len(per_key)) <= 0.05 * len(per_key)
        assert abs(r["approx_top_key_share"] - max(per_key.values()) / total) <= 0.01


def test_outcome_summary(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    statuses = [r["status"] for r in jobs.load_record_archives(spark, root).collect()]
    got = jobs.outcome_summary(spark, root).first().asDict()
    assert got == {"total": len(statuses), **{s: statuses.count(s)
                                             for s in ("success", "partial", "skipped", "failed", "error")}}


def test_a_profile_without_frequent_keys(spark):
    """Made-up factors, each with a key of its own, so that none stands out."""
    lay, count = layout("A01040"), 20_000
    fields = {f.position: {"reinsurance_year": "2026", "commodity_year": "2026", "coverage_level_percent": "0.5", "released_date": "20260101"}.get(f.name, "1")
              for f in lay.kept}
    place = lay.field("adm_insurance_offer_id").position
    text = "|".join("%d" if i == place else fields.get(i, "") for i in range(max(fields) + 1))
    lines = spark.range(2, count + 2).selectExpr("'2026_A01040_made_up.txt' AS file_name", "CAST(NULL AS string) AS archive_name", "id AS line_number",
                                                 f"format_string('{text}', id) AS line")
    (found,) = approx_key_profile(lines).collect()
    assert found["rows"] == count and abs(found["approx_distinct_keys"] - count) <= 0.05 * count
    assert 0 < found["approx_top_key_share"] <= 0.01
