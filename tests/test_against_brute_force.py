"""The Spark load of coverage differentials against a plain-Python reading of the same lines.

The Python side re-implements the loader rules line by line (no Spark): header
and blank lines skipped, fields trimmed as JavaScript trims, numbers read by
their longest prefix and rounded half-up, rows failing a rule rejected, and the
last valid row per typed key kept in (file, line) order.
"""

from __future__ import annotations

import os
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow.parquet as pq
import pytest

from furrow.layouts import layout
from furrow.operators.dedup import dedup_last_wins
from furrow.operators.records import typed_records

# JavaScript's trim set: ASCII white space, no-break space, BOM and the Unicode space separators
TRIM = " \t\n\r\x0b\x0c\u00a0\ufeff\u1680\u2028\u2029\u202f\u205f\u3000" + "".join(
    chr(c) for c in range(0x2000, 0x200B))
PREFIX = re.compile(r"[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?", re.ASCII)
TYPE = re.compile(r"A\d{5}", re.ASCII)


def _number(text, precision, scale):
    """(value, has_prefix, fits) of a trimmed field under decimal(precision, scale)."""
    m = PREFIX.match(text or "")
    if not m:
        return None, False, True
    try:
        v = Decimal(m.group(0)).quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None, True, False
    if abs(v) >= Decimal(10) ** (precision - scale):
        return None, True, False
    return v, True, True


def typed_records_of(rows, code):
    """(file_name, archive_name, line_number, valid, typed record) of each data line of one record type."""
    lay = layout(code)
    for file_name, archive, line_number, line in rows:
        m = TYPE.search(file_name)
        if not m or m.group(0) != code or line_number <= 1 or not line.strip(TRIM):
            continue
        fields = (line[:-1] if line.endswith("\r") else line).split("|")
        rec, ok = {}, True
        for f in lay.kept:
            raw = fields[f.position] if f.position < len(fields) else None
            text = raw.strip(TRIM) if raw is not None else None
            if f.kind == "str" and f.name in lay.empty_string_keys:
                rec[f.name] = text or ""
                if text is not None and len(text) > f.length:
                    ok = False
            elif f.kind == "str":
                rec[f.name] = text or None
                if f.not_null and not text:
                    ok = False
                if text is not None and len(text) > f.length:
                    ok = False
            elif f.kind == "short":
                v, has, _ = _number(text, 38, 18)
                whole = has and v is not None and v == v.to_integral_value() and -32768 <= v <= 32767
                rec[f.name] = int(v) if whole else None
                if (f.not_null and not has) or (has and not whole):
                    ok = False
            else:
                v, has, fits = _number(text, f.precision, f.scale)
                rec[f.name] = v
                if (f.not_null and not has) or not fits:
                    ok = False
        yield file_name, archive, line_number, ok, rec


def typed_lines(rows):
    """(file_name, archive_name, line_number, valid, key, rate factor) of each A01040 data line."""
    lay = layout("A01040")
    for file_name, archive, line_number, ok, rec in typed_records_of(rows, "A01040"):
        yield file_name, archive, line_number, ok, tuple(rec[k] for k in lay.key), rec["rate_differential_factor"]


def brute_force_table(rows, code):
    """The loaded table of one record type: last valid row per key, as output rows."""
    lay = layout(code)
    best = {}
    for file_name, archive, line_number, ok, rec in typed_records_of(rows, code):
        if not ok:
            continue
        key = tuple(rec[k] for k in lay.key)
        pos = (file_name, line_number)
        if key not in best or pos > best[key][0]:
            out = dict(rec, source_file=archive if archive is not None else file_name)
            best[key] = (pos, tuple(out[c] for c in lay.output_columns))
    return sorted((v for _, v in best.values()), key=repr)


def brute_force_load(rows):
    best = {}
    for file_name, _, line_number, ok, key, factor in typed_lines(rows):
        pos = (file_name, line_number)
        if ok and (key not in best or pos > best[key][0]):
            best[key] = (pos, factor)
    return {k: (p[0], p[1], v) for k, (p, v) in best.items()}


def brute_force_file_counts(rows):
    """Per stand-alone A01040 file: (processed, rejected, distinct valid keys)."""
    counts = {}
    for file_name, archive, _, ok, key, _ in typed_lines(rows):
        if archive is not None:
            continue
        processed, rejected, keys = counts.get(file_name, (0, 0, set()))
        if ok:
            keys.add(key)
        counts[file_name] = (processed + 1, rejected + (not ok), keys)
    return {f: (p, r, len(k)) for f, (p, r, k) in counts.items()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_last_wins_load_matches_brute_force(spark, data_dir, folder):
    path = os.path.join(data_dir, folder, "adm_lines.parquet")
    rows = pq.read_table(path, columns=["file_name", "archive_name", "line_number", "line"]).to_pylist()
    want = brute_force_load([(r["file_name"], r["archive_name"], r["line_number"], r["line"]) for r in rows])
    lay = layout("A01040")
    got_df = dedup_last_wins(typed_records(spark.read.parquet(path), lay), lay.key, valid="valid")
    got = {tuple(r[k] for k in lay.key): (r["file_name"], r["line_number"], r["rate_differential_factor"])
           for r in got_df.collect()}
    assert len(got) == len(want)
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_file_counts_match_brute_force(spark, data_dir, folder):
    from furrow.plans.loading import file_load_counts
    path = os.path.join(data_dir, folder, "adm_lines.parquet")
    rows = pq.read_table(path, columns=["file_name", "archive_name", "line_number", "line"]).to_pylist()
    want = brute_force_file_counts([(r["file_name"], r["archive_name"], r["line_number"], r["line"]) for r in rows])
    got = {r["file_name"]: (r["rows_processed"], r["rows_rejected"], r["rows_upserted"])
           for r in file_load_counts(spark.read.parquet(path)).collect() if r["record_type"] == "A01040"}
    assert {f: c for f, c in got.items() if c[0] > 0} == want


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_loaded_table_matches_brute_force(spark, data_dir, folder):
    from furrow.layouts import LAYOUTS
    from furrow.plans.loading import loaded_table
    path = os.path.join(data_dir, folder, "adm_lines.parquet")
    rows = pq.read_table(path, columns=["file_name", "archive_name", "line_number", "line"]).to_pylist()
    rows = [(r["file_name"], r["archive_name"], r["line_number"], r["line"]) for r in rows]
    lines = spark.read.parquet(path)
    for lay in LAYOUTS:
        want = brute_force_table(rows, lay.code)
        got = sorted((tuple(r) for r in loaded_table(lines, lay).select(*lay.output_columns).collect()), key=repr)
        assert got == want, lay.code
