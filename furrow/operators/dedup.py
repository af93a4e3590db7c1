"""Order-dependent deduplication as ranking windows.

Every function here ranks within a key and keeps rank 1. Spark plans
``row_number() = 1`` with a WindowGroupLimit on both sides of the shuffle, so
each map task forwards at most one row per key: a key holding a third of all
rows costs one row per input partition in the exchange, not a third of the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ORDER = ("file_name", "line_number")


def dedup_last_wins(df: DataFrame, key: Sequence[str], order: Sequence[str] = DEFAULT_ORDER,
                    valid: str | None = None) -> DataFrame:
    """The last row per key in input order; NULL key parts group together.

    With ``valid`` (a boolean column), only rows where it is true compete: the
    ranking puts them first, and keys without a valid row drop out after the
    window. Filtering before the window would be equivalent, but the optimizer
    would push that filter under the typing projections and evaluate every
    validation rule twice per line; after the window it stays a cheap test.
    """
    ranking = ([F.col(valid).desc()] if valid else []) + [F.col(c).desc() for c in order]
    w = Window.partitionBy(*key).orderBy(*ranking)
    keep = F.col("_rank") == 1
    if valid:
        keep = keep & F.col(valid)
    return df.withColumn("_rank", F.row_number().over(w)).filter(keep).drop("_rank")
