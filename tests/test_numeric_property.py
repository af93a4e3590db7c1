"""Property: the numeric-prefix reading agrees with a plain-Python reading on random field text."""

from __future__ import annotations

import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation, localcontext

from hypothesis import given, settings
from hypothesis import strategies as st

from furrow.layouts import layout
from furrow.operators.records import numeric_values

PREFIX = re.compile(r"[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?", re.ASCII)
ALPHABET = "0123456789+-.eE,x  \t"


def _expected(text: str):
    m = PREFIX.match(text.strip(" \t"))
    if not m:
        return None
    try:
        with localcontext(prec=80):  # the default of 28 digits is too short for 10 before and 18 after the point
            v = Decimal(m.group(0)).quantize(Decimal(1).scaleb(-18), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return v if abs(v) < Decimal(10) ** 20 else None


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=12), min_size=50, max_size=50))
def test_numeric_prefix_matches_python(spark, texts):
    # made-up coverage-differential lines whose rate factor field holds the random text
    base = ["A01040", "05", "OFFER"] + [""] * 36
    rows = [("2026_A01040_X.txt", None, 1, "header")]
    for i, t in enumerate(texts):
        f = list(base)
        f[25] = t.replace("|", "")
        rows.append(("2026_A01040_X.txt", None, i + 2, "|".join(f) or "x"))
    df = spark.createDataFrame(rows, "file_name string, archive_name string, line_number bigint, line string")
    got = {r["line_number"]: r["v"] for r in
           numeric_values(df, layout("A01040"), {"rate_differential_factor": "v"}).collect()}
    for i, t in enumerate(texts):
        assert got[i + 2] == _expected(t), t
