"""Landed files keep their true names and digests."""

from __future__ import annotations

import hashlib

from furrow.sinks.catalog import read_document_contents
from furrow.sources.listings import read_landed_files


def test_landed_names_are_taken_as_they_are(spark, tmp_path):
    names = ["adm/2026/a b.zip", "adm/2026/a+b.zip", "adm/c%20d.zip", "adm/100%.zip", "adm/U.ZIP"]
    for name in names:
        path = tmp_path / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(name.encode())
    (tmp_path / "adm/notes.txt").write_bytes(b"made-up")
    for root in (str(tmp_path), f"file://{tmp_path}/"):
        found = {r["landing_path"]: (r["checksum"], r["file_size_bytes"]) for r in read_landed_files(spark, root).collect()}
        assert found == {n: (hashlib.sha256(n.encode()).hexdigest(), len(n)) for n in names}
    contents = {r["path"]: bytes(r["content"]) for r in read_document_contents(spark, str(tmp_path), "*.zip").collect()}
    assert contents == {n: n.encode() for n in names if n.endswith(".zip")}
