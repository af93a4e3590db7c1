"""Listing extraction, handbook validation and archive outcomes against plain-Python readings."""

from __future__ import annotations

import datetime as dt
import json
import os
import re
from collections import defaultdict
from urllib.parse import quote

import pyarrow.parquet as pq
import pytest

from furrow import jobs
from test_against_brute_force import TRIM, typed_records_of

ENTRY = re.compile(r'(\d{1,2}/\d{1,2}/\d{4}\s+\d{1,2}:\d{2}\s+[AP]M)\s+(\d+)\s+<a\s+href="([^"]+)">([^<]+)</a>',
                   re.IGNORECASE | re.ASCII)


def _time(text):
    date, clock, half = text.split()
    month, day, year = (int(x) for x in date.split("/"))
    hour, minute = (int(x) for x in clock.split(":"))
    if not 1 <= hour <= 12:
        return None
    hour = hour % 12 + (12 if half.upper() == "PM" else 0)
    try:
        local = dt.datetime(year, month, day, hour, minute)
    except ValueError:
        return None
    return local + dt.timedelta(hours=6)


def _tables(root, *names):
    return [pq.read_table(f"{root}/{n}.parquet").to_pylist() for n in names]


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_extract_listings(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    (pages,) = _tables(root, "listing_pages")
    want = []
    for p in pages:
        for pos, m in enumerate(ENTRY.finditer(p["html"])):
            raw_time, size, href, raw_name = m.groups()
            name = raw_name.strip(TRIM)
            if name == ".." or href.endswith("/") or not name.lower().endswith(".zip"):
                continue
            base = p["base_url"] if p["base_url"].endswith("/") else p["base_url"] + "/"
            want.append((p["page_id"], pos, p["source"], p["year"], name, base + quote(name, safe="!~*'()"),
                         _time(raw_time), int(size)))
    got = [tuple(r) for r in jobs.extract_listings(spark, root).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def _required_ok(entry, name):
    v = entry.get(name)
    return isinstance(v, str) and v.strip(TRIM) != ""


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_validate_handbooks(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    entries, files = _tables(root, "handbook_entries", "document_files")
    sizes = {f["path"]: f["size_bytes"] for f in files}
    claimed, want = {}, []
    for e in sorted(entries, key=lambda e: e["entry_index"]):
        i, doc = e["entry_index"], json.loads(e["entry_json"])
        missing = [n for n in ("filename", "document_short", "document_full", "document_version")
                   if not _required_ok(doc, n)]
        if missing:
            want += [(i, "missing_field", n, None) for n in missing]
            continue
        key = (doc["document_short"], doc["document_version"])
        if key in claimed:
            want.append((i, "duplicate", None, claimed[key]))
            continue
        claimed[key] = i
        size = sizes.get("handbooks/" + doc["filename"])
        if size is None:
            want.append((i, "not_found", None, None))
        elif size > 52_428_800:
            want.append((i, "too_large", None, None))
        elif size == 0:
            want.append((i, "empty", None, None))
    got = [tuple(r) for r in jobs.validate_handbooks(spark, root).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_archive_outcomes(spark, data_dir, folder):
    from furrow.layouts import LAYOUTS
    root = os.path.join(data_dir, folder)
    requests, manifest, lines = _tables(root, "load_requests", "file_manifest", "adm_lines")
    entries = {m["manifest_key"]: m for m in manifest}
    rows = [(r["file_name"], r["archive_name"], r["line_number"], r["line"]) for r in lines if r["archive_name"]]
    archives_with_lines = {r[1] for r in rows}
    members = {}
    for lay in LAYOUTS:
        per_member = {}
        for file_name, archive, _, ok, rec in typed_records_of(rows, lay.code):
            c = per_member.setdefault((archive, file_name), [0, 0, set()])
            c[0] += 1
            c[1] += not ok
            if ok:
                c[2].add(tuple(rec[k] for k in lay.key))
        for (archive, file_name), (p, r, keys) in per_member.items():
            members.setdefault(archive, []).append((lay.phase, lay.code, p, len(keys), r))
        for archive, file_name in {(r[1], r[0]) for r in rows}:
            m = re.search(r"A\d{5}", file_name)
            if m and m.group(0) == lay.code and (archive, file_name) not in per_member:
                members.setdefault(archive, []).append((lay.phase, lay.code, 0, 0, 0))
    want = []
    for key in {r["manifest_key"] for r in requests}:
        e = entries.get(key)
        if e is None:
            want.append((key, "error", None, None, None, None))
        elif e["parsed"]:
            want.append((key, "skipped", None, None, None, None))
        elif e["filename"] not in archives_with_lines:
            want.append((key, "failed", None, None, None, None))
        else:
            ms = sorted(members.get(e["filename"], []))
            rejected = sum(m[4] for m in ms)
            want.append((key, "partial" if rejected else "success", ",".join(m[1] for m in ms),
                         sum(m[2] for m in ms), sum(m[3] for m in ms), rejected))
    got = [tuple(r) for r in jobs.load_record_archives(spark, root).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_scan_sources(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    pages, manifest = _tables(root, "listing_pages", "file_manifest")
    entries = {(m["source"], m["filename"]): m for m in manifest}
    latest = {}
    for p in pages:
        for pos, m in enumerate(ENTRY.finditer(p["html"])):
            raw_time, size, href, raw_name = m.groups()
            name = raw_name.strip(TRIM)
            if name == ".." or href.endswith("/") or not name.lower().endswith(".zip"):
                continue
            rank = (p["fetched_at"], p["page_id"], pos)
            key = (p["source"], p["year"], name)
            if key not in latest or rank > latest[key][0]:
                latest[key] = (rank, _time(raw_time), int(size))
    want = []
    for (source, year, name), (_, when, size) in latest.items():
        e = entries.get((source, name))
        if e is None:
            change = "new"
        elif when is None or when != _norm(e["remote_date"]) or size != e["remote_size"]:
            change = "updated"
        else:
            change = "unchanged"
        want.append((source, year, name, when, size, change))
    got = [tuple(r) for r in jobs.scan_sources(spark, root).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def _norm(v):
    if v is not None and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _listed(pages):
    out = []
    for p in pages:
        for pos, m in enumerate(ENTRY.finditer(p["html"])):
            raw_time, size, href, raw_name = m.groups()
            name = raw_name.strip(TRIM)
            if name == ".." or href.endswith("/") or not name.lower().endswith(".zip"):
                continue
            out.append(dict(page_id=p["page_id"], position=pos, source=p["source"], year=p["year"], filename=name,
                            remote_date=_time(raw_time), remote_size=int(size), raw_time=raw_time))
    return out


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_work_lists_and_stale_entries(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    pages, manifest = _tables(root, "listing_pages", "file_manifest")
    listed = _listed(pages)
    entries = {(m["source"], m["filename"]): m for m in manifest}

    def change(r):
        e = entries.get((r["source"], r["filename"]))
        if e is None:
            return "new"
        same = r["remote_date"] is not None and r["remote_date"] == _norm(e["remote_date"]) \
            and r["remote_size"] == e["remote_size"]
        return "unchanged" if same else "updated"
    changed = [r for r in listed if change(r) in ("new", "updated")]
    got = {(r["page_id"], r["position"]) for r in jobs.changed_files(spark, root).collect()}
    assert got == {(r["page_id"], r["position"]) for r in changed}
    got = {(r["page_id"], r["position"]) for r in jobs.files_not_landed(spark, root).collect()}
    assert got == {(r["page_id"], r["position"]) for r in changed if (r["source"], r["filename"]) not in entries}
    shown = {(r["source"], r["filename"]) for r in listed}
    got = {r["manifest_key"] for r in jobs.stale_manifest_entries(spark, root).collect()}
    assert got == {m["manifest_key"] for m in manifest if (m["source"], m["filename"]) not in shown}
    times = {(r["page_id"], r["position"]): (r["raw_time"], r["remote_date"]) for r in listed}
    got = {(r["page_id"], r["position"]): (r["raw_time"], r["remote_date"])
           for r in jobs.normalize_listing_times(spark, root).collect()}
    assert got == times
    got = {(r["page_id"], r["position"]): (r["manifest_key"], r["landing_path"])
           for r in jobs.derive_file_locations(spark, root).collect()}
    assert got == {(r["page_id"], r["position"]): (
        f"{r['source']}/{r['filename']}",
        f"{r['source']}/{r['filename']}" if r["year"] is None else f"{r['source']}/{r['year']}/{r['filename']}")
        for r in listed}


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_load_summary_history_and_marks(spark, data_dir, folder):
    from furrow.layouts import LAYOUTS
    root = os.path.join(data_dir, folder)
    requests, manifest, lines = _tables(root, "load_requests", "file_manifest", "adm_lines")
    rows = [(r["file_name"], r["archive_name"], r["line_number"], r["line"]) for r in lines if r["archive_name"]]
    units = {(r[1], r[0]) for r in rows}
    members = {}
    for lay in LAYOUTS:
        for archive, file_name in units:
            m = re.search(r"A\d{5}", file_name)
            if m and m.group(0) == lay.code:
                members[(archive, file_name)] = [lay.code, 0, 0, set()]
        for file_name, archive, _, ok, rec in typed_records_of(rows, lay.code):
            c = members[(archive, file_name)]
            c[1] += 1
            c[2] += not ok
            if ok:
                c[3].add(tuple(rec[k] for k in lay.key))
    want = [(a, f, "member", c[0], c[1], len(c[3]), c[2]) for (a, f), c in members.items()]
    per_archive = defaultdict(lambda: [0, 0, 0])
    for (a, _), c in members.items():
        per_archive[a][0] += c[1]
        per_archive[a][1] += len(c[3])
        per_archive[a][2] += c[2]
    want += [(a, None, "archive", None, p, u, r) for a, (p, u, r) in per_archive.items()]
    got = [tuple(r) for r in jobs.load_summary(spark, root).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)

    outcomes = {r["manifest_key"]: r for r in jobs.load_record_archives(spark, root).collect()}
    marked = {r["manifest_key"]: (r["parsed"], r["parsed_at"]) for r in jobs.mark_parsed(spark, root).collect()}
    for m in manifest:
        if outcomes.get(m["manifest_key"], {"status": None})["status"] == "success":
            assert marked[m["manifest_key"]][0] is True
        else:
            assert marked[m["manifest_key"]] == (m["parsed"], _norm(m["parsed_at"]))
    first_request = {}
    for r in requests:
        first_request[r["manifest_key"]] = min(first_request.get(r["manifest_key"], r["requested_at"]),
                                               r["requested_at"])
    loaded = [(entry_key, r) for entry_key, r in outcomes.items() if r["status"] in ("success", "partial")]
    names = {m["manifest_key"]: m["filename"] for m in manifest}
    order = sorted(loaded, key=lambda kr: (-first_request[kr[0]].timestamp(), names[kr[0]]))
    got = [(r["rank"], r["filename"], r["status"]) for r in
           sorted(jobs.load_history(spark, root).collect(), key=lambda r: r["rank"])]
    assert got == [(i + 1, names[k], r["status"]) for i, (k, r) in enumerate(order)]


DIR = re.compile(r"special_provisions/(\d{4})/(\d{8})/([^/]+)/([^/]+)/([^/]+\.pdf)$", re.IGNORECASE | re.ASCII)
NAME = re.compile(r"^(\d+)_(\d+)_(\d+)_(\d+)_(\d{8})\.pdf$", re.IGNORECASE | re.ASCII)


def _parse(path):
    d = DIR.search(path.replace("\\", "/"))
    if not d:
        return None
    f = NAME.match(d.group(5))
    if not f or f.group(3) != d.group(3) or f.group(4) != d.group(4) or f.group(5) != d.group(2):
        return None
    try:
        date = dt.datetime.strptime(d.group(2), "%Y%m%d").date()
    except ValueError:
        return None
    return (int(d.group(1)), f.group(1), f.group(2), f.group(3), f.group(4), date)


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_document_queries(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    files, entries = _tables(root, "document_files", "handbook_entries")
    parsed = {f["path"]: _parse(f["path"]) for f in files}
    want = sorted((p, *v) for p, v in parsed.items() if v and v[0] == 2026)
    assert sorted(tuple(r) for r in jobs.filter_catalog(spark, root).collect()) == want
    pdfs = [f["path"] for f in files if f["path"].lower().endswith(".pdf")]
    ok = [parsed[p] for p in pdfs if parsed[p]]
    want = (len(pdfs), len(pdfs) - len(ok), sum(v[0] != 2026 for v in ok), len({v[:5] for v in ok if v[0] == 2026}))
    assert tuple(jobs.discovery_summary(spark, root).first()) == want

    docs = [json.loads(e["entry_json"]) for e in sorted(entries, key=lambda e: e["entry_index"])]
    complete = {e["entry_index"]: d for e, d in zip(sorted(entries, key=lambda e: e["entry_index"]), docs)
                if all(_required_ok(d, n) for n in ("filename", "document_short", "document_full",
                                                     "document_version"))}
    want = [("filing", p, "|".join(str(x) for x in v[:5]), f"{v[0]}/{v[1]}_{v[2]}_{v[3]}_{v[4]}.pdf",
             re.split(r"[/\\]", p)[-1]) for p, v in parsed.items() if v]
    want += [("handbook", str(i), f"{d['document_short']}|{d['document_version']}",
              f"{d['document_short'].lower()}/{d['document_version']}/{d['filename']}", d["filename"])
             for i, d in complete.items()]
    got = [tuple(r) for r in jobs.derive_document_paths(spark, root).collect()]
    assert sorted(got) == sorted(want)

    got = {r["entry_index"]: r for r in jobs.read_handbook_manifests(spark, root).collect()}
    for e, d in zip(sorted(entries, key=lambda e: e["entry_index"]), docs):
        r = got[e["entry_index"]]
        for n in ("filename", "document_short", "document_full", "document_version"):
            assert r[f"{n}_is_string"] == isinstance(d.get(n), str)
            v = d.get(n)
            assert r[n] == (None if v is None else v if isinstance(v, str) else json.dumps(v))
        ry = d.get("reinsurance_year")
        whole = isinstance(ry, (int, float)) and not isinstance(ry, bool) and float(ry).is_integer() \
            and -32768 <= ry <= 32767
        assert r["reinsurance_year"] == (int(ry) if whole else None)
