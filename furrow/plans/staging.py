"""Stage record lines once so that per-layout plans read only their own type.

Typing is per layout, so a report over every record type is a union of 25
branches. Reading the raw lines in each branch would scan the whole line table
25 times. Instead the data lines of registered types are written once to the
shared folder, partitioned by record type; each branch then filters on the
partition column and Spark prunes the scan to that type's files. The source is
read once and the staged copy once more in total.

Without a shared folder (``spark.checkpoint.dir`` unset) the staged lines are
persisted instead; the branches then filter the cached rows.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.functions.text import is_blank
from furrow.layouts import LAYOUTS
from furrow.operators.records import with_record_type
from furrow.session import new_work_dir, shared_dir

STAGED_COLUMNS = ("file_name", "archive_name", "line_number", "line")


def registered_data_lines(lines: DataFrame) -> DataFrame:
    """Data lines (no header, no blank line) of registered record types, with ``record_type``."""
    codes = [lay.code for lay in LAYOUTS]
    return (with_record_type(lines.select(*STAGED_COLUMNS))
            .filter(F.col("record_type").isin(codes) & (F.col("line_number") > 1) & ~is_blank(F.col("line"))))


def stage_record_lines(lines: DataFrame) -> DataFrame:
    """The registered data lines of ``lines``, materialized once and partitioned by record type."""
    spark = lines.sparkSession
    data = registered_data_lines(lines)
    if shared_dir(spark, required=False) is None:
        return data.persist(StorageLevel.MEMORY_AND_DISK)
    path = new_work_dir(spark, "record-lines")
    # no shuffle before the write: every scan task writes its own slice of each
    # type's folder, so the staged copy is split as evenly as the input (one record
    # type may hold most lines; gathering a type into one task would serialize it)
    data.write.partitionBy("record_type").parquet(path)
    # with the schema, since lines without any data line leave no file
    return spark.read.schema(data.schema).parquet(path)
