"""Packs tokenized documents into training sequences by vector best fit.

Each sequence has several capacities at once: tokens, documents, and attention cost (the sum of the
squared lengths of its pieces). Pieces are placed longest first, each into the open sequence that
suits it best among those with room in every capacity: the one that would be left with the least
weighted residual norm, or whose residual has the greatest weighted dot product with the piece.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from furrow.llm.batches import stored, text_slices, texts_of
from furrow.llm.encoding import library_encoder, split_ids

# Pieces that one task packs together. More would save less than a sequence in a thousand.
POOL = 20_000


@dataclass(frozen=True)
class Capacity:
    """What a sequence can hold. By default only its tokens bind it."""

    tokens: int = 2048
    documents: int | None = None
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)
    rule: str = "norm"  # or "dot"

    def limits(self) -> np.ndarray:
        return np.array([self.tokens, self.documents or self.tokens, self.attention or self.tokens ** 2], float)


def best_fit(lengths: np.ndarray, capacity: Capacity) -> tuple[np.ndarray, np.ndarray]:
    """The sequence number of each piece and its offset there. A piece that breaks a capacity even
    alone gets a sequence of its own."""
    limits, weights = capacity.limits(), np.array(capacity.weights)
    sizes = np.stack([lengths, np.ones(len(lengths)), lengths.astype(float) ** 2], axis=1) / limits
    order = np.argsort(-lengths, kind="stable")
    least = sizes.min(axis=0) if len(sizes) else np.zeros(3)
    numbers, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    room, names, filled, opened = np.zeros((len(lengths), 3)), np.zeros(len(lengths), np.int64), {}, 0
    count = 0  # of open sequences; they stand first in room and names
    for i in order:
        size = sizes[i]
        left = room[:count] - size
        fits = np.flatnonzero((left >= -1e-12).all(axis=1))
        if len(fits):
            score = -(left[fits] ** 2 @ weights) if capacity.rule == "norm" else room[fits] @ (weights * size)
            at = fits[np.argmax(score)]
            room[at] = left[at]
        else:
            at, count = count, count + 1
            room[at], names[at], filled[opened] = 1 - size, opened, 0
            opened += 1
        name = names[at]
        numbers[i], offsets[i] = name, filled[name]
        filled[name] += int(lengths[i])
        if (room[at] < least - 1e-12).any():  # nothing fits any more
            count -= 1
            room[at], names[at] = room[count], names[count]
    return numbers, offsets


def cut(docs: DataFrame, tokenizer_json: str, end_id: int, most: int) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text) and cut what is longer than ``most`` ids; the first piece of a
    cut document takes the remainder. One row a piece, with its ids (little-endian unsigned 32-bit).

    A null text counts as empty: a single ``end_id``. Other columns are ignored.
    """
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = library_encoder(tokenizer_json)
        for batch in text_slices(batches):
            rows = []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), split_ids(encode(texts_of(batch))), strict=True):
                ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                cuts = [0, *range((len(ids) - 1) % most + 1, len(ids) + 1, most)]
                rows += [(doc_id, k, a, b - a, ids[a:b].tobytes()) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            columns = [list(c) for c in zip(*rows)]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(
                columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()), strict=True)],
                names=["doc_id", "piece", "start", "length", "ids"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(pieces, "doc_id long, piece int, start long, length long, ids binary"))


def place(pieces: DataFrame, capacity: Capacity = Capacity()) -> DataFrame:
    """Add sequence_id and offset to pieces (doc_id, piece, length and any other columns but these two).

    Pieces are dealt to pools by a hash, so that no document, source or length gathers in one of
    them, and each pool is packed alone.
    """
    pieces = stored(pieces, "pieces")
    pools = max(1, math.ceil(pieces.count() / POOL))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, schema=arrow)
        if not table.num_rows:
            return
        numbers, offsets = best_fit(table.column("length").to_numpy(), capacity)
        base = TaskContext.get().partitionId() << 40
        table = table.append_column("sequence_id", pa.array(numbers + base)).append_column("offset", pa.array(offsets))
        yield from table.to_batches(max_chunksize=POOL)

    arrow = to_arrow_schema(pieces.schema)
    schema = pieces.schema.add("sequence_id", "long").add("offset", "long")
    return (pieces.repartition(pools, F.xxhash64("doc_id", "piece", "start"))
            .sortWithinPartitions(F.desc("length"), "doc_id", "piece").mapInArrow(packed, schema))

