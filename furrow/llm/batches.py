"""Helpers for Arrow batches of texts and for tables shared between stages."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from furrow.session import new_work_dir

class remembered:
    """A function that keeps its results. Unlike those of functools, it travels to workers by value, without
    them, so that workers need no installed copy of this package."""

    def __init__(self, function: Callable) -> None:
        self.function, self.results = function, {}

    def __call__(self, *arguments):
        if arguments not in self.results:
            self.results[arguments] = self.function(*arguments)
        return self.results[arguments]

    def __reduce__(self):
        return type(self), (self.function,)


# Bytes of text that a task handles at a time. A longer text is handled alone.
SLICE_BYTES = 16 << 20


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that the texts of each piece take about ``most`` bytes at most."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        ends, start = np.cumsum(sizes, dtype=np.int64), 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + most, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def texts_of(batch: pa.RecordBatch, column: str = "text") -> pa.Array:
    """The texts of a batch; a null counts as an empty text."""
    return pc.fill_null(batch.column(column), "")


# For tables with rows of megabytes: Parquet else gathers a hundred rows before it looks at their size,
# and a scan decodes a whole row group at once.
LARGE_ROWS = {"parquet.block.size": 16 << 20, "parquet.page.size.row.check.min": 1}


def stored(df: DataFrame, purpose: str, **options: int) -> DataFrame:
    """Write a DataFrame to the cluster's shared folder and read it back, so that later steps
    neither repeat its work nor depend on the executors that did it. ``options`` are the writer's.
    Texts take about a third less room with zstd than with Spark's default."""
    path = new_work_dir(df.sparkSession, purpose)
    df.write.options(**{"compression": "zstd", **options}).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def task_count(df: DataFrame) -> int:
    """How many partitions to deal a table's rows to: as many as its scan has, and no fewer than
    the session's shuffle setting."""
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), df.rdd.getNumPartitions())
