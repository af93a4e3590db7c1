"""The ZIP reader round-trips archive members written from the sample lines."""

from __future__ import annotations

import zipfile
from collections import defaultdict

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from furrow.layouts import LAYOUTS
from furrow.sources.archives import read_archive_members


def test_zip_members_round_trip(spark, small, tmp_path):
    rows = pq.read_table(f"{small}/adm_lines.parquet").to_pylist()
    members = defaultdict(list)
    for r in rows:
        if r["archive_name"]:
            members[(r["archive_name"], r["file_name"])].append((r["line_number"], r["line"]))
    archives = defaultdict(list)
    for (arch, member), lines in members.items():
        archives[arch].append((member, [t for _, t in sorted(lines)]))
    paths = []
    for arch, items in archives.items():
        path = tmp_path / arch
        with zipfile.ZipFile(path, "w") as zf:
            for member, texts in items:
                zf.writestr(member, "\n".join(texts) + "\n")
            zf.writestr("notes/readme.pdf", b"made-up")
        paths.append((str(path), arch))
    paths.append((str(tmp_path / "missing.zip"), "missing.zip"))
    listing = spark.createDataFrame(paths, "path string, archive_name string")
    lines, accounts = read_archive_members(spark, listing)
    got = lines.select("archive_name", F.col("member_name").alias("file_name"), "line_number", "line")
    codes = [lay.code for lay in LAYOUTS]
    want = spark.read.parquet(f"{small}/adm_lines.parquet").filter(
        F.col("archive_name").isNotNull() & F.regexp_extract("file_name", r"A\d{5}", 0).isin(codes))
    assert got.exceptAll(want.select(*got.columns)).count() == 0
    assert want.select(*got.columns).exceptAll(got).count() == 0
    assert [(r["archive_name"], r["member_name"]) for r in accounts.where("error IS NOT NULL").collect()] == [("missing.zip", None)]


def test_a_damaged_member_does_not_stop_the_rest(spark, tmp_path):
    path = tmp_path / "a.zip"
    with zipfile.ZipFile(path, "w", zipfile.ZIP_STORED) as zf:
        # made-up members: one with a byte that is not UTF-8, one that is damaged below
        zf.writestr("2026_A00030_X.txt", b"header\nna\xefve|1\r\n")
        zf.writestr("2026_A01040_X.txt", b"header\nDAMAGED\n")
    path.write_bytes(path.read_bytes().replace(b"DAMAGED", b"damaged"))
    lines, accounts = read_archive_members(spark, spark.createDataFrame([(str(path), "a.zip")], "path string, archive_name string"))
    good = lines.where("member_name LIKE '%A00030%'").orderBy("line_number").collect()
    assert [(r["line_number"], r["line"]) for r in good] == [(1, "header"), (2, "na\ufffdve|1\r")]
    found = {r["member_name"]: (r["size_bytes"], r["error"] and "CRC" in r["error"]) for r in accounts.collect()}
    assert found == {"2026_A00030_X.txt": (16, None), "2026_A01040_X.txt": (None, True)}
