"""Downloaded ZIP archives of record files, expanded into member lines.

Two entry points:

* :func:`archive_lines` works on lines already expanded (the ``adm_lines``
  table, where a member's rows carry its archive's name) and the manifest.
* :func:`read_archive_members` expands real ZIP files. ZIP members cannot be
  split, so the unit of parallelism is the (archive, member) pair: a first pass
  lists members, Spark spreads the pairs over tasks, and each task streams its
  members with ``zipfile`` in bounded Arrow batches, never holding a whole
  member in memory.
"""

from __future__ import annotations

import hashlib
import io
import re
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.functions.text import drop_trailing_cr, is_blank, record_type_of
from furrow.layouts import BY_CODE, LAYOUTS, RECORD_TYPE_PATTERN
from furrow.session import new_work_dir

LINE_SCHEMA = ("archive_name string, member_name string, member_index int, line_number bigint, line string, "
               "size_bytes bigint, sha256 string, error string, record_type string")
MEMBER_SCHEMA = "path string, archive_name string, member_name string, member_index int, error string"
_BATCH_LINES = 8192
# What reading a damaged, encrypted or missing archive raises; Arrow's own errors are values or system errors.
UNREADABLE = (OSError, ValueError, EOFError, RuntimeError, NotImplementedError, zipfile.BadZipFile, zlib.error)

_ARROW_MEMBERS = pa.schema([("path", pa.string()), ("archive_name", pa.string()), ("member_name", pa.string()),
                            ("member_index", pa.int32()), ("error", pa.string())])
_ARROW_LINES = pa.schema([("archive_name", pa.string()), ("member_name", pa.string()), ("member_index", pa.int32()),
                          ("line_number", pa.int64()), ("line", pa.string()), ("size_bytes", pa.int64()),
                          ("sha256", pa.string()), ("error", pa.string()), ("record_type", pa.string())])


def archive_lines(manifest: DataFrame, lines: DataFrame, source: str = "adm") -> DataFrame:
    """One row per data line of each registered-type member of the manifest's archives.

    Line 1 and lines empty or white space after removing a trailing CR are
    skipped; the CR is removed from the line. An archive with no lines at all
    gives one row with NULL member, line and error 'missing'.
    """
    codes = [lay.code for lay in LAYOUTS]
    arch = manifest.filter(F.col("source") == F.lit(source)).select(F.col("filename").alias("archive_name")).distinct()
    members = lines.filter(F.col("archive_name").isNotNull())
    text = drop_trailing_cr(F.col("line"))
    data = (members.filter(record_type_of(F.col("file_name")).isin(codes) & (F.col("line_number") > 1))
            .select("archive_name", F.col("file_name").alias("member_name"), "line_number", text.alias("line"))
            .filter(~is_blank(F.col("line"))))
    found = data.join(arch, "archive_name", "left_semi").withColumn("error", F.lit(None).cast("string"))
    present = members.select("archive_name").distinct()
    missing = arch.join(present, "archive_name", "left_anti").select(
        "archive_name", F.lit(None).cast("string").alias("member_name"), F.lit(None).cast("bigint").alias("line_number"),
        F.lit(None).cast("string").alias("line"), F.lit("missing").alias("error"))
    return found.unionByName(missing)


def file_system(path: str):
    """The Arrow file system of a local path or a URI (hdfs://, s3://, ...), and the path in it, taken as it is."""
    from pyarrow import fs
    remote = None if path.startswith("file:") else re.match("([A-Za-z][A-Za-z0-9+.-]*://[^/]*)(.*)", path, re.DOTALL)
    if not remote:
        return fs.LocalFileSystem(), re.sub("^file:(//)?", "", path)
    system, base = fs.FileSystem.from_uri(remote[1] + "/")
    return system, base.rstrip("/") + remote[2]


def open_file(path: str):
    """A seekable binary file for a path of :func:`file_system`."""
    system, inner = file_system(path)
    return system.open_input_file(inner)


def tasks_for(spark: SparkSession) -> int:
    """How many tasks share files of unknown sizes: a few for each core, so that no core waits long for the last."""
    return 4 * spark.sparkContext.defaultParallelism


class _Digested(io.RawIOBase):
    """A member's bytes on their way to a reader, counted and hashed."""

    def __init__(self, member) -> None:
        self.member, self.size, self.digest = member, 0, hashlib.sha256()

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        data = self.member.read(len(buffer))
        buffer[:len(data)] = data
        self.digest.update(data)
        self.size += len(data)
        return len(data)


def _members_of(archives: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in archives:
        for path, archive_name in zip(batch.column("path").to_pylist(), batch.column("archive_name").to_pylist()):
            try:
                with open_file(path) as file, zipfile.ZipFile(file) as zf:
                    found = [(i, info.filename, None) for i, info in enumerate(zf.infolist())
                             if not info.is_dir() and info.filename.lower().endswith(".txt")]
            except UNREADABLE as e:
                found = [(None, None, f"{type(e).__name__}: {e}")]
            yield pa.RecordBatch.from_pylist([{"path": path, "archive_name": archive_name, "member_index": i, "member_name": name, "error": error}
                                              for i, name, error in found], schema=_ARROW_MEMBERS)


def _contents_of(members: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in members:
        for member in batch.to_pylist():
            yield from _member_contents(member)


def _member_contents(member: dict) -> Iterator[pa.RecordBatch]:
    """A member's lines in batches, then a row without a line that accounts for it: its size and digest, or the error
    that stopped its reading. Members of unregistered types give the last row only."""
    def batch(rows: list[dict]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{k: member[k] for k in ("archive_name", "member_name", "member_index")} | r for r in rows], schema=_ARROW_LINES)

    code = re.search(RECORD_TYPE_PATTERN, member["member_name"] or "")
    code, first, lines = code and code[0] in BY_CODE and code[0], 1, []
    account = {"error": member["error"]}
    try:
        if not member["error"]:
            with open_file(member["path"]) as file, zipfile.ZipFile(file) as zf, zf.open(zf.infolist()[member["member_index"]]) as inner:
                content = _Digested(inner)
                reader = io.BufferedReader(content, 1 << 20)
                if code:
                    for raw in io.TextIOWrapper(reader, encoding="utf-8", errors="replace", newline="\n"):
                        lines.append({"line_number": first + len(lines), "line": raw.removesuffix("\n"), "record_type": code})
                        if len(lines) >= _BATCH_LINES:
                            yield batch(lines)
                            lines, first = [], first + len(lines)
                else:
                    while reader.read(1 << 20):
                        pass
                account = {"size_bytes": content.size, "sha256": content.digest.hexdigest()}
    except UNREADABLE as e:
        account = {"error": f"{type(e).__name__}: {e}"}
    if lines:
        yield batch(lines)
    yield batch([account | {"record_type": "account"}])


def read_archive_members(spark: SparkSession, archives: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Expand ZIP files once, to a staged copy of their lines by record type; return (lines, accounts).

    ``archives`` has ``path`` (a local path or a file-system URI that Arrow can open on the executors) and
    ``archive_name``. Lines are those of members of registered types, headers included: archive_name, member_name,
    member_index, line_number, line and record_type. Each text member has one row of accounts: archive_name,
    member_name, size_bytes and sha256 of its uncompressed bytes, and error. A damaged member keeps the lines before
    the fault; a damaged archive has one row without a member. Bytes that are not UTF-8 are replaced.
    """
    members = archives.select("path", "archive_name").repartition(tasks_for(spark)).mapInArrow(_members_of, MEMBER_SCHEMA)
    staged = new_work_dir(spark, "archive-members")
    members.repartition(tasks_for(spark)).mapInArrow(_contents_of, LINE_SCHEMA).write.partitionBy("record_type").parquet(staged)
    found = spark.read.schema(LINE_SCHEMA).parquet(staged)
    return (found.where("record_type <> 'account'").select("archive_name", "member_name", "member_index", "line_number", "line", "record_type"),
            found.where("record_type = 'account'").select("archive_name", "member_name", "size_bytes", "sha256", "error"))
