"""Property: listing times read at a fixed -06:00 agree with a plain-Python reading, impossible ones NULL."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from furrow.sources.listings import normalize_listing_time

stamp = st.tuples(st.integers(1, 13), st.integers(1, 31), st.integers(2019, 2027), st.integers(0, 13),
                  st.integers(0, 59), st.sampled_from(["AM", "PM", "am", "pm", "Am"]), st.sampled_from([" ", "  "]))


def _expected(month, day, year, hour, minute, half):
    if not 1 <= hour <= 12:
        return None
    h = hour % 12 + (12 if half.upper() == "PM" else 0)
    try:
        return dt.datetime(year, month, day, h, minute) + dt.timedelta(hours=6)
    except ValueError:
        return None


@settings(max_examples=5, deadline=None)
@given(st.lists(stamp, min_size=40, max_size=40))
def test_listing_times(spark, stamps):
    texts = [f"{m:02d}/{d:02d}/{y}{sp}{h}:{mi:02d}{sp}{half}" for m, d, y, h, mi, half, sp in stamps]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r["i"]: r["v"] for r in df.select("i", normalize_listing_time(F.col("t")).alias("v")).collect()}
    for i, (m, d, y, h, mi, half, _) in enumerate(stamps):
        assert got[i] == _expected(m, d, y, h, mi, half), texts[i]
