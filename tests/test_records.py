"""Typing of record lines: positions, trimming, numeric prefixes, validation and keys."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from conftest import lines_df
from furrow.layouts import LAYOUTS, layout
from furrow.operators.records import numeric_values, typed_records
from furrow.plans.loading import loaded_table

CLD_ROW = ("A01040|05|10000001|2026|2026|0041|02|19|007|AAA|016|003||0.75|A|||||||||||1.125000000|1.0100||1.0000"
           "||||||||20251001||20251015")
UD_ROWS = ["A01090|02|2026|1000001||||||||||||||||||1.000|0.850|0.800|Acres||20251001|",
           "A01090|04|2026|1000002|0.65|100.00|199.99|||||||||||||||1.000|0.850|0.800|Acres||20251001|"]
HEADER = "header"


def test_layout_field_counts_match_the_registry():
    counts = {lay.code: lay.field_count for lay in LAYOUTS}
    assert len(LAYOUTS) == 25
    assert counts["A01040"] == 39 and counts["A01090"] == 28 and counts["A00810"] == 84
    assert counts["A00030"] == 40 and counts["A01100"] == 37 and counts["A00070"] == 19
    assert counts["A00520"] == 11 and counts["A00440"] == 9 and counts["A01115"] == 13


def test_coverage_differential_row_types_and_drops(spark):
    df = lines_df(spark, {"2026_A01040_CoverageLevelDifferential_YTD.txt": [HEADER, CLD_ROW]})
    out = loaded_table(df, layout("A01040")).collect()
    assert len(out) == 1
    r = out[0].asDict()
    assert r["commodity_code"] == "0041" and r["insurance_plan_code"] == "02" and r["county_code"] == "007"
    assert r["sub_county_code"] == "AAA"
    assert r["reinsurance_year"] == 2026 and r["commodity_year"] == 2026
    assert r["coverage_level_percent"] == Decimal("0.7500")
    assert r["rate_differential_factor"] == Decimal("1.125000000")
    assert r["cat_residual_factor"] is None and r["deleted_date"] is None
    assert r["released_date"] == "20251001" and r["filing_date"] == "20251015"
    assert r["source_file"] == "2026_A01040_CoverageLevelDifferential_YTD.txt"
    for dropped in ("record_type_code", "record_category_code", "last_released_date"):
        assert dropped not in r


def test_unit_discount_rows_unbanded_and_banded(spark):
    df = lines_df(spark, {"2026_A01090_UnitDiscount_YTD.txt": [HEADER] + UD_ROWS})
    rows = {r["unit_discount_id"]: r.asDict() for r in loaded_table(df, layout("A01090")).collect()}
    assert rows["1000001"]["coverage_level_percent"] is None
    assert rows["1000001"]["area_low_quantity"] is None and rows["1000001"]["area_high_quantity"] is None
    assert rows["1000002"]["coverage_level_percent"] == Decimal("0.6500")
    assert rows["1000002"]["area_low_quantity"] == Decimal("100.00")
    assert rows["1000002"]["area_high_quantity"] == Decimal("199.99")
    assert "source_file" not in rows["1000001"] and "released_date" not in rows["1000001"]


def _cld_with(coverage: str, factor: str, year: str = "2026", state: str = "19") -> str:
    f = CLD_ROW.split("|")
    f[13], f[25], f[3], f[7] = coverage, factor, year, state
    return "|".join(f)


def test_numeric_prefixes(spark):
    cases = {
        "12abc": Decimal("12"), "1,234": Decimal("1"), "1e3x": Decimal("1000"), "-.5": Decimal("-0.5"),
        "0x10": Decimal("0"), "abc": None, "NaN": None, "Infinity": None, "": None,
    }
    texts = [HEADER] + [_cld_with("0.75", v).replace("10000001", f"O{i}") for i, v in enumerate(cases)]
    df = lines_df(spark, {"2026_A01040_X.txt": texts})
    got = numeric_values(df, layout("A01040"), {"rate_differential_factor": "value"}).collect()
    for r, want in zip(sorted(got, key=lambda r: r["line_number"]), cases.values()):
        assert r["value"] == want
    typed = {r["adm_insurance_offer_id"]: r for r in typed_records(df, layout("A01040")).collect()}
    # 1000 does not fit decimal(12,9): the prefix exists, so the row is rejected, not silently NULL
    assert typed["O2"]["reasons"] == ["overflow:rate_differential_factor"]
    assert typed["O5"]["valid"] and typed["O5"]["rate_differential_factor"] is None


def test_rounding_overflow_years_lengths_and_not_null(spark):
    texts = [HEADER,
             _cld_with("0.705", "1").replace("10000001", "round"),        # half-up to 0.7050 (scale 4)
             _cld_with("1.5", "1").replace("10000001", "big"),            # 1.5 fits decimal(5,4)
             _cld_with("100", "1").replace("10000001", "over"),           # 100 overflows decimal(5,4)
             _cld_with("0.7", "1", year="2026.0").replace("10000001", "y0"),
             _cld_with("0.7", "1", year="2026.5").replace("10000001", "y5"),
             _cld_with("0.7", "1", state="191").replace("10000001", "st"),
             _cld_with("", "1").replace("10000001", "nn"),
             _cld_with("  0.7 ", "\t1 ").replace("10000001", "ws")]
    df = lines_df(spark, {"2026_A01040_X.txt": texts})
    rows = {r["adm_insurance_offer_id"]: r for r in typed_records(df, layout("A01040")).collect()}
    assert rows["round"]["coverage_level_percent"] == Decimal("0.7050") and rows["round"]["valid"]
    assert rows["big"]["valid"]
    assert rows["over"]["reasons"] == ["overflow:coverage_level_percent"]
    assert rows["y0"]["reinsurance_year"] == 2026 and rows["y0"]["valid"]
    assert rows["y5"]["reasons"] == ["year:reinsurance_year"]
    assert rows["st"]["reasons"] == ["length:state_code"]
    assert rows["nn"]["reasons"] == ["not_null:coverage_level_percent"]
    assert rows["ws"]["coverage_level_percent"] == Decimal("0.7000") and rows["ws"]["valid"]


def test_short_surplus_crlf_quotes_and_blank_lines(spark):
    short = "|".join(CLD_ROW.split("|")[:30])
    texts = [HEADER, short.replace("10000001", "short"), CLD_ROW.replace("10000001", "long") + "|x|y",
             CLD_ROW.replace("10000001", "crlf") + "\r", "   ", "", CLD_ROW.replace("AAA", 'A"A')]
    df = lines_df(spark, {"2026_A01040_X.txt": texts})
    rows = {r["adm_insurance_offer_id"]: r for r in typed_records(df, layout("A01040")).collect()}
    assert set(rows) == {"short", "long", "crlf", "10000001"}
    assert rows["short"]["released_date"] is None and rows["short"]["valid"]
    assert rows["long"]["filing_date"] == "20251015"
    assert rows["crlf"]["filing_date"] == "20251015"
    assert rows["10000001"]["sub_county_code"] == 'A"A'


def test_empty_string_keys_and_null_blanks(spark):
    y = ["x"] * 37
    y[0], y[2], y[12], y[13] = "A01100", "OFF1", "  ", ""
    s = ["x"] * 19
    s[0], s[2], s[3], s[6], s[11] = "A00070", "2026", "", "0.70", " "
    o = ["1"] * 40
    o[0], o[2], o[5] = "A00030", "OFF9", "  "
    df = lines_df(spark, {"2026_A01100_Y.txt": [HEADER, "|".join(y)], "2026_A00070_S.txt": [HEADER, "|".join(s)],
                          "2026_A00030_O.txt": [HEADER, "|".join(o)]})
    yr = typed_records(df, layout("A01100")).collect()[0]
    assert yr["transitional_amount_code"] == "" and yr["leaf_year"] == ""
    sr = typed_records(df, layout("A00070")).collect()[0]
    assert sr["commodity_code"] == "" and sr["insurance_option_code"] == ""
    orow = typed_records(df, layout("A00030")).collect()[0]
    assert orow["commodity_code"] is None


def test_last_valid_row_wins_with_typed_keys(spark):
    first = _cld_with("0.70", "1.1")
    later = _cld_with("0.7", "2.2")
    rejected_later = _cld_with("0.7", "3.3", state="999")
    df = lines_df(spark, {"2026_A01040_a.txt": [HEADER, first, later], "2026_A01040_b.txt": [HEADER, rejected_later]})
    out = loaded_table(df, layout("A01040")).collect()
    assert len(out) == 1 and out[0]["rate_differential_factor"] == Decimal("2.200000000")


def test_header_only_file_loads_nothing(spark):
    df = lines_df(spark, {"2026_A01040_h.txt": [HEADER]})
    assert loaded_table(df, layout("A01040")).count() == 0
    assert typed_records(df, layout("A01040")).filter(F.col("valid")).count() == 0
