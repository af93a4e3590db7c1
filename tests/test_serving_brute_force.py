"""Serving queries against plain-Python joins over independently loaded tables."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from furrow import jobs
from furrow.layouts import layout
from test_against_brute_force import brute_force_table


def _table(rows, code):
    lay = layout(code)
    return [dict(zip(lay.output_columns, r)) for r in brute_force_table(rows, code)]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def loaded(request, data_dir):
    root = os.path.join(data_dir, request.param)
    raw = pq.read_table(f"{root}/adm_lines.parquet").to_pylist()
    rows = [(r["file_name"], r["archive_name"], r["line_number"], r["line"]) for r in raw]
    return root, rows


def test_offer_coverage(spark, loaded):
    root, rows = loaded
    dims = ("commodity_year", "commodity_code", "insurance_plan_code", "state_code", "county_code")
    want = Counter(tuple(o[d] for d in dims) for o in _table(rows, "A00030"))
    got = {tuple(r[d] for d in dims): r["offer_count"] for r in jobs.offer_coverage(spark, root).collect()}
    assert got == dict(want)


def test_current_coverage_factors(spark, loaded):
    root, rows = loaded
    cld = _table(rows, "A01040")
    latest = {}
    for r in cld:
        if r["released_date"] is not None:
            latest[r["adm_insurance_offer_id"]] = max(latest.get(r["adm_insurance_offer_id"], ""), r["released_date"])
    want = sorted((r["adm_insurance_offer_id"], r["coverage_level_percent"], r["coverage_type_code"],
                   r["released_date"], r["rate_differential_factor"]) for r in cld
                  if r["released_date"] is not None and r["released_date"] == latest[r["adm_insurance_offer_id"]])
    got = sorted(tuple(r) for r in jobs.current_coverage_factors(spark, root).collect())
    assert got == want


def test_label_offers(spark, loaded):
    root, rows = loaded
    def index(code, keys, name):
        return {tuple(r[k] for k in keys): r[name] for r in _table(rows, code)}
    states = index("A00520", ["state_code"], "state_name")
    counties = index("A00440", ["state_code", "county_code"], "county_name")
    crops = index("A00420", ["commodity_code", "commodity_year"], "commodity_name")
    plans = index("A00460", ["plan_code"], "plan_name")
    types = index("A00540", ["commodity_code", "type_code"], "type_name")
    practices = index("A00510", ["commodity_code", "practice_code"], "practice_name")
    classes = index("A00410", ["class_code"], "class_name")

    def look(table, *key):
        return None if any(k is None for k in key) else table.get(key)
    want = sorted((o["adm_insurance_offer_id"], look(states, o["state_code"]),
                   look(counties, o["state_code"], o["county_code"]),
                   look(crops, o["commodity_code"], o["commodity_year"]), look(plans, o["insurance_plan_code"]),
                   look(types, o["commodity_code"], o["type_code"]),
                   look(practices, o["commodity_code"], o["practice_code"]), look(classes, o["class_code"]))
                  for o in _table(rows, "A00030"))
    got = sorted(tuple(r) for r in jobs.label_offers(spark, root).collect())
    assert got == want


def test_offer_yield_history_and_area_counts(spark, loaded):
    root, rows = loaded
    offers = _table(rows, "A00030")
    trends = _table(rows, "A01115")
    by_series = defaultdict(list)
    for t in trends:
        by_series[(t["historical_yield_trend_id"], t["reinsurance_year"])].append(t)
    want = sorted((o["adm_insurance_offer_id"], o["reinsurance_year"], o["historical_yield_trend_id"],
                   t["yield_year"], t["yield_amount"], t["trended_yield_amount"], t["detrended_yield_amount"])
                  for o in offers for t in by_series.get((o["historical_yield_trend_id"], o["reinsurance_year"]), [])
                  if o["historical_yield_trend_id"] is not None and o["reinsurance_year"] is not None)
    got = sorted(tuple(r) for r in jobs.offer_yield_history(spark, root).collect())
    assert got == want


def test_yield_methodology_areas_and_series(spark, loaded):
    root, rows = loaded
    offers, trends = _table(rows, "A00030"), _table(rows, "A01115")
    sources = {(s["reinsurance_year"], s["area_data_source_id"]): s for s in _table(rows, "A01120")}
    areas = defaultdict(list)
    for a in _table(rows, "A01125"):
        areas[(a["reinsurance_year"], a["production_area_id"])].append(a)
    method_cols = ("area_basis_code", "area_source_code", "index_value_code", "yield_conversion_factor",
                   "rate_method_code")

    def source_of(t):
        if t["reinsurance_year"] is None or t["area_data_source_id"] is None:
            return {}
        return sources.get((t["reinsurance_year"], t["area_data_source_id"]), {})
    want_method = sorted((t["reinsurance_year"], t["historical_yield_trend_id"], t["yield_year"],
                          t["area_data_source_id"], *[source_of(t).get(c) for c in method_cols]) for t in trends)
    got_method = sorted(tuple(r) for r in jobs.yield_methodology(spark, root).collect())
    assert got_method == want_method

    series = {(t["reinsurance_year"], t["historical_yield_trend_id"], t["production_area_id"]) for t in trends
              if t["production_area_id"] is not None}
    pairs = sorted((ry, hid, pid, a["state_code"], a["county_code"], a["production_area_state_code"],
                    a["production_area_county_code"]) for ry, hid, pid in series for a in areas.get((ry, pid), []))
    assert sorted(tuple(r) for r in jobs.production_area_counties(spark, root).collect()) == pairs

    per_series = Counter((p[0], p[1]) for p in pairs)
    by_trend = {(t["reinsurance_year"], t["historical_yield_trend_id"], t["yield_year"]): t for t in trends}
    want = []
    for o in offers:
        for t in trends:
            if (o["historical_yield_trend_id"] is not None and o["reinsurance_year"] is not None
                    and t["historical_yield_trend_id"] == o["historical_yield_trend_id"]
                    and t["reinsurance_year"] == o["reinsurance_year"]):
                src = source_of(by_trend[(t["reinsurance_year"], t["historical_yield_trend_id"], t["yield_year"])])
                want.append((o["adm_insurance_offer_id"], t["yield_year"], t["yield_amount"],
                             src.get("area_basis_code"), src.get("rate_method_code"),
                             per_series.get((t["reinsurance_year"], t["historical_yield_trend_id"]), 0)))
    got = sorted((tuple(r) for r in jobs.yield_series_with_areas(spark, root).collect()), key=repr)
    assert got == sorted(want, key=repr)


def test_remaining_serving_queries(spark, loaded):
    root, rows = loaded
    offers, cld = _table(rows, "A00030"), _table(rows, "A01040")
    geo = ("commodity_year", "state_code", "county_code", "commodity_code", "insurance_plan_code")

    sel = {tuple(o[g] for g in geo) for o in offers if o["state_code"] == "31"}
    sel = {s for s in sel if all(v is not None for v in s)}
    want = _s((*[r[g] for g in geo], r["adm_insurance_offer_id"], r["coverage_level_percent"],
                   r["coverage_type_code"], r["released_date"], r["rate_differential_factor"],
                   r["unit_residual_factor"]) for r in cld if tuple(r[g] for g in geo) in sel)
    assert _s(tuple(r) for r in jobs.coverage_differentials(spark, root).collect()) == want

    hist = defaultdict(list)
    for r in cld:
        hist[r["adm_insurance_offer_id"]].append(r["released_date"])
    want = _s((k, len({d for d in v if d is not None}), min((d for d in v if d is not None), default=None),
                   max((d for d in v if d is not None), default=None), len(v)) for k, v in hist.items())
    assert _s(tuple(r) for r in jobs.offer_release_history(spark, root).collect()) == want

    by_offer = {o["adm_insurance_offer_id"]: o for o in offers}
    want = _s((r["adm_insurance_offer_id"], by_offer[r["adm_insurance_offer_id"]]["reinsurance_year"],
                   by_offer[r["adm_insurance_offer_id"]]["state_code"],
                   by_offer[r["adm_insurance_offer_id"]]["county_code"], r["coverage_level_percent"],
                   r["coverage_type_code"], r["released_date"], r["rate_differential_factor"])
                  for r in cld if r["adm_insurance_offer_id"] in by_offer)
    assert _s(tuple(r) for r in jobs.offer_facts(spark, root).collect()) == want

    discounts = _table(rows, "A01090")
    want = _s((o["adm_insurance_offer_id"], o["reinsurance_year"], o["unit_discount_id"],
                   d["coverage_level_percent"], d["area_low_quantity"], d["area_high_quantity"],
                   d["optional_unit_discount_factor"], d["basic_unit_discount_factor"])
                  for o in offers if o["state_code"] == "31" for d in discounts
                  if o["unit_discount_id"] is not None and o["reinsurance_year"] is not None
                  and d["unit_discount_id"] == o["unit_discount_id"] and d["reinsurance_year"] == o["reinsurance_year"])
    assert _s(tuple(r) for r in jobs.offer_unit_discounts(spark, root).collect()) == want

    cols = ("adm_insurance_offer_id", "reinsurance_year", "commodity_year", "commodity_code", "insurance_plan_code",
            "state_code", "county_code", "type_code", "practice_code", "unit_discount_id", "historical_yield_trend_id")
    want = _s(tuple(o[c] for c in cols) for o in offers
                  if (o["commodity_year"], o["state_code"], o["county_code"], o["commodity_code"],
                      o["insurance_plan_code"]) == (2026, "31", "109", "0081", "01"))
    assert _s(tuple(r) for r in jobs.lookup_by_geography(spark, root).collect()) == want

    dims = ("commodity_year", "state_code", "commodity_code", "insurance_plan_code", "type_code", "practice_code")
    want = _s({tuple(o[d] for d in dims) for o in offers})
    assert sorted((tuple(r) for r in jobs.offer_combinations(spark, root).collect()), key=repr) == want

    yields = _table(rows, "A01100")
    first = min(yields, key=lambda y: (y["adm_insurance_offer_id"] is None, y["adm_insurance_offer_id"] or "",
                                       y["released_date"] is None, y["released_date"] or ""))
    target = tuple(first[g] for g in geo)
    ycols = ("adm_insurance_offer_id", "transitional_amount_code", "leaf_year", "released_date", *geo,
             "transitional_amount")
    want = _s(tuple(y[c] for c in ycols) for y in yields if tuple(y[g] for g in geo) == target)
    assert _s(tuple(r) for r in jobs.lookup_yields_by_geography(spark, root).collect()) == want


def _s(rows):
    return sorted(rows, key=repr)
