"""Tables that are stored between steps."""

from __future__ import annotations

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from furrow.llm.batches import LARGE_ROWS, stored


def test_large_rows_are_stored_in_small_groups(spark):
    rows = stored(spark.range(0, 12, 1, 1).select("id", F.expr("randstr(4000000, 1)").alias("text")), "large", **LARGE_ROWS)
    (file,) = rows.inputFiles()
    assert pq.ParquetFile(file.removeprefix("file://")).metadata.num_row_groups > 1


def test_texts_are_stored_in_less_room_than_by_default(spark):
    (file,) = stored(spark.range(0, 12, 1, 1).select("id", F.expr("randstr(1000, 1)").alias("text")), "small").inputFiles()
    assert pq.ParquetFile(file.removeprefix("file://")).metadata.row_group(0).column(1).compression == "ZSTD"
