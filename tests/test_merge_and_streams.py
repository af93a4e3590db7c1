"""Keyed merges, and the incremental stream against the batch load."""

from __future__ import annotations

import datetime as dt
from furrow.operators.merge import upsert, upsert_null_safe
from furrow.plans.loading import loaded_table

SCHEMA = "k1 string, k2 string, v string, ingested_at string"


def test_upsert_null_key_parts_never_match(spark):
    target = spark.createDataFrame([("a", "x", "old", "t0"), ("b", None, "old", "t0")], SCHEMA)
    incoming = spark.createDataFrame([("a", "x", None, "t1"), ("b", None, "new", "t1"), ("c", "z", "new", "t1")],
                                     SCHEMA)
    out = upsert(target, incoming, ["k1", "k2"], keep_stored=("ingested_at",), origin=True)
    rows = sorted((r["k1"], r["k2"], r["v"], r["ingested_at"], r["origin"]) for r in out.collect())
    assert rows == [("a", "x", None, "t0", "incoming"), ("b", None, "new", "t1", "incoming"),
                    ("b", None, "old", "t0", "target"), ("c", "z", "new", "t1", "incoming")]


def test_null_safe_upsert_is_idempotent(spark):
    target = spark.createDataFrame([("b", None, "old", "t0")], SCHEMA)
    incoming = spark.createDataFrame([("b", None, "new", "t1"), ("c", None, "new", "t1")], SCHEMA)
    once = upsert_null_safe(target, incoming, ["k1", "k2"], keep_stored=("ingested_at",))
    twice = upsert_null_safe(once, incoming, ["k1", "k2"], keep_stored=("ingested_at",))
    assert sorted(once.collect()) == sorted(twice.collect())
    assert sorted((r["k1"], r["v"], r["ingested_at"]) for r in twice.collect()) == [("b", "new", "t0"),
                                                                                    ("c", "new", "t1")]
