"""Keyed upserts of a DataFrame into an external SQL database.

Spark's JDBC writer can only insert or overwrite, so the upsert runs inside the
tasks: the rows are deduplicated by key, hash-partitioned by key (each writer
owns disjoint keys, so writers never contend for the same rows), sorted within
partitions, and each task sends ``INSERT ... ON CONFLICT (key) DO UPDATE``
statements in batches. A batch that fails with a transient error is retried
with exponential back-off and jitter; one outcome row per batch is returned.

A unique constraint treats NULLs as different, so a row with a NULL key part would never
conflict with the stored one. Such a stored row is deleted in the transaction that inserts the new one.

The connection factory must be picklable (it runs on the executors) and return
a DB-API 2 connection whose driver uses the ``qmark`` (``?``) parameter style,
as SQLite does; ``placeholder`` changes that.
"""

from __future__ import annotations

import random
import time
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.operators.dedup import dedup_last_wins
from furrow.session import new_work_dir

OUTCOME_SCHEMA = ("partition_id int, batch_number int, rows bigint, attempts int, status string, error string")
OUTCOME_FIELDS = pa.schema([("partition_id", pa.int32()), ("batch_number", pa.int32()), ("rows", pa.int64()),
                            ("attempts", pa.int32()), ("status", pa.string()), ("error", pa.string())])

# Errors worth retrying: lock and serialization conflicts between concurrent writers.
TRANSIENT_MARKERS = ("locked", "busy", "deadlock", "serialization", "could not serialize", "timeout")


def upsert_statement(table: str, columns: Sequence[str], key: Sequence[str], placeholder: str = "?") -> str:
    """Insert a row, or update the stored one of its key if a value differs: a replay writes nothing."""
    cols = ", ".join(columns)
    marks = ", ".join([placeholder] * len(columns))
    values = [c for c in columns if c not in key]
    updates = ", ".join(f"{c} = excluded.{c}" for c in values)
    differs = " OR ".join(f"{table}.{c} IS DISTINCT FROM excluded.{c}" for c in values)
    action = f"DO UPDATE SET {updates} WHERE {differs}" if values else "DO NOTHING"
    return f"INSERT INTO {table} ({cols}) VALUES ({marks}) ON CONFLICT ({', '.join(key)}) {action}"


def null_key_deletes(table: str, columns: Sequence[str], key: Sequence[str], rows: Sequence[tuple],
                     placeholder: str = "?") -> dict[str, list[tuple]]:
    """The statements, each with its parameters, that delete the stored rows of ``rows`` with a NULL key part."""
    places = [columns.index(c) for c in key]
    deletes = defaultdict(list)
    for row in rows:
        values = [row[i] for i in places]
        if None in values:
            tests = [f"{c} IS NULL" if v is None else f"{c} = {placeholder}" for c, v in zip(key, values)]
            deletes[f"DELETE FROM {table} WHERE {' AND '.join(tests)}"].append(tuple(v for v in values if v is not None))
    return deletes


def _is_transient(exc: Exception) -> bool:
    text = str(exc).lower()
    return any(m in text for m in TRANSIENT_MARKERS)


def _writer(connect: Callable, table: str, columns: Sequence[str], key: Sequence[str], placeholder: str, batch_size: int,
            max_retries: int, base_delay: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    statement = upsert_statement(table, columns, key, placeholder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        pid = TaskContext.get().partitionId()
        conn = connect()
        batch_no = 0
        try:
            for batch in batches:
                for start in range(0, batch.num_rows, batch_size):
                    chunk = batch.slice(start, batch_size)
                    # Python scalars: an integer stays one beside a NULL
                    rows = list(zip(*[chunk.column(c).to_pylist() for c in columns]))
                    deletes = null_key_deletes(table, columns, key, rows, placeholder)
                    attempts, status, error = 0, "ok", None
                    while True:
                        attempts += 1
                        try:
                            cur = conn.cursor()
                            for delete, keys in deletes.items():
                                cur.executemany(delete, keys)
                            cur.executemany(statement, rows)
                            conn.commit()
                            break
                        except Exception as exc:
                            conn.rollback()
                            if _is_transient(exc) and attempts <= max_retries:
                                time.sleep(base_delay * 2 ** (attempts - 1) + random.random() * 0.5)
                                continue
                            status, error = "failed", f"{type(exc).__name__}: {exc}"
                            break
                    yield pa.RecordBatch.from_pylist(
                        [{"partition_id": pid, "batch_number": batch_no, "rows": len(rows), "attempts": attempts,
                          "status": status, "error": error}], OUTCOME_FIELDS)
                    batch_no += 1
        finally:
            conn.close()
    return write


def export_upsert(df: DataFrame, connect: Callable, table: str, key: Sequence[str], *, batch_size: int = 5000,
                  parallelism: int = 8, max_retries: int = 8, base_delay: float = 1.0,
                  order: Sequence[str] | None = None, placeholder: str = "?") -> DataFrame:
    """Upsert ``df`` into ``table`` by ``key``; returns one outcome row per batch.

    Incoming keys must be unique per statement batch, so rows are first reduced
    to one per key (the last in ``order`` when given). Values are sent as Python
    scalars, decimals and dates as text; the target table must exist with a unique
    constraint on ``key``. The rows are sent once, before this returns: the outcomes
    are written to the shared folder and read from there.
    """
    rows = dedup_last_wins(df, key, order) if order else df.dropDuplicates(list(key))
    columns = [c for c in df.columns if not order or c not in order]
    # database drivers take decimals and dates exactly as text
    text_cols = [F.col(c).cast("string").alias(c) if str(dict(df.dtypes)[c]).startswith(("decimal", "date",
                                                                                          "timestamp"))
                 else F.col(c) for c in columns]
    spread = rows.select(*text_cols).repartition(parallelism, *key).sortWithinPartitions(*key)
    outcomes = spread.mapInArrow(_writer(connect, table, columns, key, placeholder, batch_size, max_retries, base_delay),
                                 OUTCOME_SCHEMA)
    path = new_work_dir(df.sparkSession, "export-outcomes")
    outcomes.write.parquet(path)
    return df.sparkSession.read.schema(OUTCOME_SCHEMA).parquet(path)
