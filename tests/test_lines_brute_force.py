"""Line-level queries against plain-Python readings: splitting, binding, trimming, reasons, archives."""

from __future__ import annotations

import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from furrow import jobs
from furrow.layouts import LAYOUTS, layout
from test_against_brute_force import PREFIX, TRIM, TYPE, _number


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def lines(request, data_dir):
    root = os.path.join(data_dir, request.param)
    raw = pq.read_table(f"{root}/adm_lines.parquet").to_pylist()
    return root, [(r["file_name"], r["archive_name"], r["line_number"], r["line"]) for r in raw]


def _data(rows, code=None, standalone=None):
    for file_name, archive, n, line in rows:
        m = TYPE.search(file_name)
        if code is not None and (not m or m.group(0) != code):
            continue
        if standalone is not None and (archive is None) != standalone:
            continue
        if n <= 1 or not line.strip(TRIM):
            continue
        yield file_name, archive, n, (line[:-1] if line.endswith("\r") else line)


def _reasons(lay, fields):
    out = []
    for f in lay.kept:
        raw = fields[f.position] if f.position < len(fields) else None
        text = raw.strip(TRIM) if raw is not None else None
        if f.kind == "str":
            if f.not_null and f.name not in lay.empty_string_keys and not text:
                out.append(f"not_null:{f.name}")
            if text is not None and len(text) > f.length:
                out.append(f"length:{f.name}")
            continue
        has = bool(PREFIX.match(text or ""))
        if f.not_null and not has:
            out.append(f"not_null:{f.name}")
        if f.kind == "short":
            v, _, _ = _number(text, 38, 18)
            if has and not (v is not None and v == v.to_integral_value() and -32768 <= v <= 32767):
                out.append(f"year:{f.name}")
        elif has and not _number(text, f.precision, f.scale)[2]:
            out.append(f"overflow:{f.name}")
    return out


def test_read_records_and_project_layout(spark, lines):
    root, rows = lines
    want = sorted((f, n, line.split("|")) for f, _, n, line in _data(rows, standalone=True))
    assert sorted((r["file_name"], r["line_number"], r["fields"]) for r in jobs.read_records(spark, root).collect()) == want
    pos = {"adm_insurance_offer_id": 2, "coverage_level_percent": 13, "coverage_type_code": 14,
           "rate_differential_factor": 25, "released_date": 36}
    want = sorted((f, n, *[(p.split("|") + [None] * 40)[i] for i in pos.values()], len(p.split("|")))
                  for f, _, n, p in _data(rows, "A01040"))
    got = sorted(tuple(r) for r in jobs.project_layout(spark, root).collect())
    assert got == want


def test_normalize_blanks(spark, lines):
    root, rows = lines
    want = []
    for f, _, n, line in _data(rows, "A01100"):
        fields = line.split("|") + [None] * 40
        def clean(i, empty=None):
            t = fields[i].strip(TRIM) if fields[i] is not None else None
            return t if t else empty
        want.append((f, n, clean(2), clean(12, ""), clean(13, ""), clean(30), clean(34)))
    assert sorted(tuple(r) for r in jobs.normalize_blanks(spark, root).collect()) == sorted(want)


def test_enforce_schema_and_reports(spark, lines):
    root, rows = lines
    lay = layout("A01040")
    want = sorted((f, n, not _reasons(lay, line.split("|")), _reasons(lay, line.split("|")))
                  for f, _, n, line in _data(rows, "A01040"))
    got = sorted((r["file_name"], r["line_number"], r["valid"], r["reasons"])
                 for r in jobs.enforce_schema(spark, root).collect())
    assert got == want

    per_reason, rejected = defaultdict(list), []
    for lay in LAYOUTS:
        for f, a, n, line in _data(rows, lay.code):
            reasons = _reasons(lay, line.split("|"))
            if reasons:
                rejected.append((f, n, a, reasons[0]))
                for reason in dict.fromkeys(reasons):
                    per_reason[(lay.table, reason)].append((f, n))
    want = sorted((t, reason, len(v), *min(v)) for (t, reason), v in per_reason.items())
    assert sorted(tuple(r) for r in jobs.rejected_rows_report(spark, root).collect()) == want
    head = sorted(rejected, key=lambda r: (r[0], r[1], r[2] is not None, r[2] or ""))[:5]
    got = [(r["rank"], r["file_name"], r["line_number"], r["reason"], r["remaining"])
           for r in sorted(jobs.sample_errors(spark, root).collect(), key=lambda r: r["rank"])]
    assert got == [(i + 1, f, n, reason, len(rejected) - len(head)) for i, (f, n, _, reason) in enumerate(head)]


def test_read_archives(spark, lines, data_dir):
    root, rows = lines
    manifest = pq.read_table(f"{root}/file_manifest.parquet").to_pylist()
    archives = {m["filename"] for m in manifest if m["source"] == "adm"}
    codes = {lay.code for lay in LAYOUTS}
    present = {a for _, a, _, _ in rows if a is not None}
    want = [(a, f, n, line, None) for f, a, n, line in _data(rows, standalone=False)
            if a in archives and TYPE.search(f) and TYPE.search(f).group(0) in codes]
    want += [(a, None, None, None, "missing") for a in archives - present]
    got = [tuple(r) for r in jobs.read_archives(spark, root).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
