"""Keyed upserts computed as joins.

Plain Parquet tables cannot be updated in place, so a merge is a full outer
join of the stored table and the incoming rows; the caller writes the result to
a new folder and repoints readers at it. Incoming keys must be unique (run
:func:`furrow.operators.dedup.dedup_last_wins` first).

* :func:`upsert` - a NULL key part never matches, as in a SQL unique index.
* :func:`upsert_null_safe` - NULL key parts are equal, so reloading the same
  rows is idempotent.

A matched key takes every column the incoming rows supply, NULLs included;
columns the incoming rows do not supply (such as a first ``ingested_at``) keep
their stored values. Nothing is ever deleted.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _merge(target: DataFrame, incoming: DataFrame, key: Sequence[str], null_safe: bool,
           origin: bool, keep_stored: Sequence[str] = ()) -> DataFrame:
    t = target.withColumn("_in_target", F.lit(True)).alias("t")
    i = incoming.withColumn("_in_incoming", F.lit(True)).alias("i")
    if null_safe:
        conds = [F.col(f"t.{k}").eqNullSafe(F.col(f"i.{k}")) for k in key]
    else:
        conds = [F.col(f"t.{k}") == F.col(f"i.{k}") for k in key]
    cond = reduce(lambda a, b: a & b, conds)
    joined = t.join(i, cond, "full_outer")
    from_incoming = F.col("i._in_incoming").isNotNull()
    supplied = set(incoming.columns)
    cols = []
    for c in target.columns:
        if c in supplied and c in keep_stored:
            cols.append(F.when(F.col("t._in_target").isNotNull(), F.col(f"t.{c}")).otherwise(F.col(f"i.{c}")).alias(c))
        elif c in supplied:
            cols.append(F.when(from_incoming, F.col(f"i.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
        else:
            cols.append(F.col(f"t.{c}").alias(c))
    for c in incoming.columns:
        if c not in set(target.columns):
            cols.append(F.col(f"i.{c}").alias(c))
    if origin:
        cols.append(F.when(from_incoming, F.lit("incoming")).otherwise(F.lit("target")).alias("origin"))
    return joined.select(*cols)


def upsert(target: DataFrame, incoming: DataFrame, key: Sequence[str], *, origin: bool = False,
           keep_stored: Sequence[str] = ()) -> DataFrame:
    """Merge where a NULL key part never matches, so such rows are inserted beside stored ones.

    Columns in ``keep_stored`` take the incoming value only for new keys (for
    example a first-insert ``ingested_at``).
    """
    return _merge(target, incoming, key, null_safe=False, origin=origin, keep_stored=keep_stored)


def upsert_null_safe(target: DataFrame, incoming: DataFrame, key: Sequence[str], *,
                     origin: bool = False, keep_stored: Sequence[str] = ()) -> DataFrame:
    """Merge with NULL key parts equal; merging the same rows twice equals merging once."""
    return _merge(target, incoming, key, null_safe=True, origin=origin, keep_stored=keep_stored)
