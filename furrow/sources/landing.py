"""Files of a landing folder: their listing, their digests and their lines.

A listing reads no contents. Digests are computed on the executors in chunks, so that a file may have any
size. Lines of text files come from Spark's own scan, which splits large files; the place of each split in
its file restores the line numbers. Members of ZIP archives are streamed by :mod:`furrow.sources.archives`.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from furrow.functions.text import record_type_of
from furrow.layouts import LAYOUTS
from furrow.session import new_work_dir
from furrow.sources.archives import file_system, open_file, tasks_for

CHUNK = 8 << 20
_FILES = pa.schema([("path", pa.string()), ("landing_path", pa.string()), ("file_name", pa.string()), ("size_bytes", pa.int64())])
_DIGESTS = pa.schema([("landing_path", pa.string()), ("file_size_bytes", pa.int64()), ("checksum", pa.string()), ("error", pa.string())])


def list_folder(spark: SparkSession, root: str, names: str = r"(?i).*\.(txt|zip)") -> DataFrame:
    """The files below ``root`` whose names match a pattern: path, landing_path (below root), file_name and size_bytes.

    Names are taken exactly as they are, and empty files are listed too. ``root`` is a local path or a URI
    of a file system that Arrow can open on the executors.
    """
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow.fs import FileSelector, FileType
        for batch in batches:
            for folder in batch.column("root").to_pylist():
                system, base = file_system(folder.rstrip("/"))
                found = [i for i in system.get_file_info(FileSelector(base, recursive=True))
                         if i.type == FileType.File and re.fullmatch(names, i.base_name, re.DOTALL)]
                for start in range(0, len(found), 10_000):
                    yield pa.RecordBatch.from_pylist([
                        {"path": folder.rstrip("/") + i.path[len(base):], "landing_path": i.path[len(base) + 1:], "file_name": i.base_name,
                         "size_bytes": i.size} for i in found[start:start + 10_000]], schema=_FILES)

    return spark.createDataFrame([(root,)], "root string").mapInArrow(
        listed, "path string, landing_path string, file_name string, size_bytes bigint")


def hash_files(files: DataFrame) -> DataFrame:
    """The SHA-256 and real size of each file of a listing, read in chunks; a file that can't be read gives an error instead."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, landing_path in zip(*(batch.column(c).to_pylist() for c in ("path", "landing_path"))):
                digest, size, error = hashlib.sha256(), 0, None
                try:
                    with open_file(path) as file:
                        while chunk := file.read(CHUNK):
                            digest.update(chunk)
                            size += len(chunk)
                except OSError as e:
                    error = f"{type(e).__name__}: {e}"
                yield pa.RecordBatch.from_pylist([{"landing_path": landing_path, "file_size_bytes": None if error else size,
                                                   "checksum": None if error else digest.hexdigest(), "error": error}], schema=_DIGESTS)

    return (files.select("path", "landing_path").repartition(tasks_for(files.sparkSession))
            .mapInArrow(hashed, "landing_path string, file_size_bytes bigint, checksum string, error string"))


def fetch_files(files: DataFrame) -> DataFrame:
    """Copy files in chunks from ``origin`` to ``target`` (paths or URIs); the result has the columns of :func:`hash_files`.

    A file appears at its target only when it is whole; one that can't be copied gives an error. The copies are made when the
    result is read, so write it once.
    """
    def fetched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for origin, target, landing_path in zip(*(batch.column(c).to_pylist() for c in ("origin", "target", "landing_path"))):
                digest, size, error = hashlib.sha256(), 0, None
                system, path = file_system(target)
                partial = f"{path}.{uuid.uuid4().hex}.part"
                try:
                    with open_file(origin) as file:
                        system.create_dir(path.rpartition("/")[0], recursive=True)
                        with system.open_output_stream(partial) as out:
                            while chunk := file.read(CHUNK):
                                digest.update(chunk)
                                size += len(chunk)
                                out.write(chunk)
                    system.move(partial, path)
                except OSError as e:
                    error = f"{type(e).__name__}: {e}"
                yield pa.RecordBatch.from_pylist([{"landing_path": landing_path, "file_size_bytes": None if error else size,
                                                   "checksum": None if error else digest.hexdigest(), "error": error}], schema=_DIGESTS)

    return (files.select("origin", "target", "landing_path").repartition(tasks_for(files.sparkSession))
            .mapInArrow(fetched, "landing_path string, file_size_bytes bigint, checksum string, error string"))


def plain_path(uri: Column) -> Column:
    """The path of a file that a scan names by an encoded URI."""
    return F.regexp_replace(F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B"))), "^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")


def read_text_lines(spark: SparkSession, root: str) -> DataFrame:
    """The lines of all text files of registered types below ``root``, staged by record type.

    Only LF ends a line, and bytes that are not UTF-8 are replaced. Columns: file_name, archive_name (NULL),
    line_number, line and record_type. A large file is read in splits; each row keeps its split's place in the file
    and its own place in the split. The splits' line counts then give the line numbers, whatever the splits were.
    Spark's scan passes over files whose names begin with ``_`` or a dot.
    """
    path = plain_path(F.col("_metadata.file_path"))
    scanned = (spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.[tT][xX][tT]").text(root)
               .select(path.alias("path"), F.col("_metadata.file_block_start").alias("split"), F.monotonically_increasing_id().alias("place"),
                       F.make_valid_utf8("value").alias("line")))
    name = F.substring_index("path", "/", -1)
    staged = new_work_dir(spark, "text-lines")
    (scanned.select("*", name.alias("file_name"), record_type_of(name).alias("record_type"))
     .where(F.col("record_type").isin([lay.code for lay in LAYOUTS])).write.partitionBy("record_type").parquet(staged))
    lines = spark.read.schema("path string, split bigint, place bigint, line string, file_name string, record_type string").parquet(staged)
    splits = lines.groupBy("path", "split").agg(F.min("place").alias("first"), F.count("*").alias("lines"))
    before = F.sum("lines").over(Window.partitionBy("path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1))
    counted = new_work_dir(spark, "text-splits")
    splits.select("path", "split", (F.coalesce(before, F.lit(0)) + 1 - F.col("first")).alias("shift")).write.parquet(counted)
    return lines.join(spark.read.schema("path string, split bigint, shift bigint").parquet(counted), ["path", "split"]).select(
        "file_name", F.lit(None).cast("string").alias("archive_name"), (F.col("place") + F.col("shift")).alias("line_number"), "line", "record_type")
