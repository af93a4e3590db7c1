"""A landing folder of real files, and stored tables that batches and streams load in turn."""

from __future__ import annotations

import datetime as dt
import hashlib
import zipfile

import pytest

from furrow.layouts import layout
from furrow.plans import loading
from furrow.session import new_work_dir
from furrow.sinks.warehouse import Warehouse
from furrow.sources import landing

T1, T2 = dt.datetime(2027, 1, 1), dt.datetime(2027, 2, 1)


def state(code: str, name: str) -> str:
    lay = layout("A00520")
    fields = [""] * (max(f.position for f in lay.kept) + 1)
    for f in lay.kept:
        fields[f.position] = {"state_code": code, "state_name": name}.get(f.name, "1" if f.numeric else "x")
    return "|".join(fields)


@pytest.fixture
def folder(tmp_path):
    """Made-up files with odd names, a blank first line, odd bytes, no lines at all, and damaged archives."""
    texts = {"a+b A00520_State.txt": ["header", state("01", "One"), "", state("02", "Two\r")],
             "c%20d_A00520_State.TXT": ["", state("02", "Zwei"), state("too long", "Bad")],
             "e_A00990_Other.txt": ["header", "x"], "empty_A00520.txt": []}
    for name, lines in texts.items():
        (tmp_path / name).write_bytes(b"".join(t.encode() + b"\n" for t in lines))
    (tmp_path / "f_A00520_State.txt").write_bytes(b"header\n" + state("03", "na?ve").encode().replace(b"?", b"\xef"))
    with zipfile.ZipFile(tmp_path / "Z.ZIP", "w") as zf:
        zf.writestr("g_A00520_State.txt", "header\n" + state("04", "Four") + "\n")
        zf.writestr("h_A00520_State.txt", "header\nDAMAGED\n")
        zf.writestr("note.txt", "made-up")
    (tmp_path / "Z.ZIP").write_bytes((tmp_path / "Z.ZIP").read_bytes().replace(b"DAMAGED", b"damaged"))
    (tmp_path / "broken.zip").write_bytes(b"no archive")
    return tmp_path


def test_every_file_and_member_is_accounted_for(spark, folder):
    wh = Warehouse(spark, new_work_dir(spark, "landing-test"))
    found = {(r["archive_name"], r["file_name"]): r for r in loading.load_folder(spark, str(folder), wh, T1, "run").collect()}
    counts = {k: (r["rows_processed"], r["rows_rejected"], r["rows_upserted"], r["supported"], bool(r["error"])) for k, r in found.items()}
    assert counts == {
        (None, "a+b A00520_State.txt"): (2, 0, 2, True, False), (None, "c%20d_A00520_State.TXT"): (2, 1, 1, True, False),
        (None, "e_A00990_Other.txt"): (0, 0, 0, False, False), (None, "empty_A00520.txt"): (0, 0, 0, True, False),
        (None, "f_A00520_State.txt"): (1, 0, 1, True, False), ("Z.ZIP", "g_A00520_State.txt"): (1, 0, 1, True, False),
        ("Z.ZIP", "h_A00520_State.txt"): (0, 0, 0, True, True), ("Z.ZIP", "note.txt"): (0, 0, 0, False, False),
        ("broken.zip", None): (0, 0, 0, False, True)}
    for (archive, name), r in found.items():
        if not archive:
            data = (folder / name).read_bytes()
            assert (r["size_bytes"], r["sha256"]) == (len(data), hashlib.sha256(data).hexdigest())
    assert found["Z.ZIP", "note.txt"]["sha256"] == hashlib.sha256(b"made-up").hexdigest()
    names = {r["state_code"]: r["state_name"] for r in wh.read("states").collect()}
    assert names == {"01": "One", "02": "Zwei", "03": "na�ve", "04": "Four"}
    assert [r["line_number"] for r in wh.read_appended("quarantine/states").collect()] == [3]


def test_splits_change_no_line_number(spark, tmp_path):
    rows = [f"{i:05d}|" + "x" * (i % 90) for i in range(3000)]
    rows[1500] = ""
    (tmp_path / "1_A00520.txt").write_bytes("\n".join(rows).encode())
    (tmp_path / "2_A00520.txt").write_bytes(b"header\r\n\nlast")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "7000")
        lines = landing.read_text_lines(spark, str(tmp_path))
        found = {(r["file_name"], r["line_number"]): r["line"] for r in lines.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert found == {**{("1_A00520.txt", i + 1): t for i, t in enumerate(rows)},
                     ("2_A00520.txt", 1): "header\r", ("2_A00520.txt", 2): "", ("2_A00520.txt", 3): "last"}
