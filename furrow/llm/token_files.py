"""Token files: every document's ids packed into 64-bit words with Simple-8b, block by block.

A word holds a 4-bit selector and 60 bits of ids, all of the selector's width: 240 zeros, or from 60
ids of one bit to one id of 60 bits. An id of more bits is escaped: the selector ``ESCAPE`` announces
that the next word is the id itself. Each block of documents is packed alone and starts at a word of
its own, so that a reader decodes any block without the others, one selector at a time for all words.

The files are Parquet, one row a block, written and committed by Spark.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.llm.batches import task_count, text_slices, texts_of
from furrow.llm.encoding import library_encoder, split_ids

# Selector by place: (ids in a word, bits of each).
SELECTORS = [(240, 0), (60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10), (5, 12),
             (4, 15), (3, 20), (2, 30), (1, 60)]
ESCAPE = 15
# Ids whose documents share a block. A document is never cut, so that a long one makes a longer block.
BLOCK_IDS = 1 << 18
BLOCK_SCHEMA = "shard int, block int, first long, doc_ids array<long>, counts array<long>, words binary"


def pack(ids: np.ndarray) -> np.ndarray:
    """Pack unsigned integers into 64-bit words, as many as fit into each."""
    ids = np.asarray(ids, np.uint64)
    n = len(ids)
    # selectors of more ids come last and win wherever a run of ids that are narrow enough starts
    choice, top = np.full(n, ESCAPE, np.uint8), int(ids.max()) if n else 0
    for selector in range(len(SELECTORS) - 1, -1, -1):
        count, bits = SELECTORS[selector]
        if top < 1 << bits:
            choice[:max(0, n - count + 1)] = selector
            continue
        narrow = np.flatnonzero(ids < np.uint64(1 << bits))
        if len(narrow) >= count:
            choice[narrow[:len(narrow) - count + 1][narrow[count - 1:] - narrow[:len(narrow) - count + 1] == count - 1]] = selector
    reach = np.array([c for c, _ in SELECTORS] + [1])[choice].tolist()
    starts, at = [], 0
    add = starts.append
    while at < n:
        add(at)
        at += reach[at]
    starts = np.array(starts, np.int64)
    chosen = choice[starts]
    places = np.cumsum(1 + (chosen == ESCAPE)) - 1 - (chosen == ESCAPE)
    words = np.zeros(len(starts) + int((chosen == ESCAPE).sum()), np.uint64)
    words[places] = chosen.astype(np.uint64) << np.uint64(60)
    escaped = chosen == ESCAPE
    words[places[escaped] + 1] = ids[starts[escaped]]
    for selector, (count, bits) in enumerate(SELECTORS):
        mine = np.flatnonzero(chosen == selector)
        if not len(mine) or not bits:
            continue
        word, at = words[places[mine]], starts[mine]
        for k in range(count):
            word |= ids[at + k] << np.uint64(k * bits)
        words[places[mine]] = word
    return words


def unpack(words: np.ndarray) -> np.ndarray:
    """The integers of packed words."""
    words = np.asarray(words, np.uint64)
    selectors = (words >> np.uint64(60)).astype(np.int64)
    if (selectors == ESCAPE).any():
        # the word after an escape is an id; it may look like an escape itself
        raw, after = np.zeros(len(words), bool), -1
        for at in np.flatnonzero(selectors == ESCAPE).tolist():
            if at != after:
                after = at + 1
                raw[after] = True
        selectors = np.where(raw, len(SELECTORS) + 1, selectors)
    counts = np.array([c for c, _ in SELECTORS] + [0, 1])[selectors]
    starts = np.cumsum(counts) - counts
    out = np.zeros(int(counts.sum()), np.uint64)
    for selector, (count, bits) in enumerate(SELECTORS):
        mine = selectors == selector
        for k in range(count if bits and mine.any() else 0):
            out[starts[mine] + k] = (words[mine] >> np.uint64(k * bits)) & np.uint64((1 << bits) - 1)
    own = selectors == len(SELECTORS) + 1
    out[starts[own]] = words[own]
    return out


def write_token_files(docs: DataFrame, tokenizer_json: str, path: str, end_id: int) -> None:
    """Encode ``docs`` (doc_id, text) and write their ids to new files in ``path``.

    Documents follow each other by ascending doc_id (nulls first, equal ids by text), each with
    ``end_id`` after its ids. A null text counts as empty. Other columns are ignored.
    """
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, shard, first = library_encoder(tokenizer_json), TaskContext.get().partitionId(), 0
        schema = pa.schema([("shard", pa.int32()), ("block", pa.int32()), ("first", pa.int64()),
                            ("doc_ids", pa.list_(pa.int64())), ("counts", pa.list_(pa.int64())), ("words", pa.binary())])
        block = 0
        for batch in text_slices(batches):
            ids = [np.append(x, np.uint32(end_id)) for x in split_ids(encode(texts_of(batch)))]
            counts, doc_ids = np.fromiter(map(len, ids), np.int64, len(ids)), batch.column("doc_id")
            groups = (np.cumsum(counts) - counts) // BLOCK_IDS
            cuts = [0, *(np.flatnonzero(np.diff(groups)) + 1).tolist(), len(ids)]
            for a, b in zip(cuts, cuts[1:]):
                words = pack(np.concatenate(ids[a:b])).astype("<u8").tobytes()
                yield pa.record_batch([[shard], [block], [first], [doc_ids[a:b].to_pylist()], [counts[a:b]], [words]], schema=schema)
                first += int(counts[a:b].sum())
                block += 1

    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
     .repartitionByRange(task_count(docs), "doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(blocks, BLOCK_SCHEMA).write.parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of token files: doc_id, start (ids of all documents before it), and its ids as
    little-endian unsigned 32-bit integers."""
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    # one row for each writing task
    totals = (blocks.groupBy("shard").agg(F.sum(F.expr("aggregate(counts, 0L, (a, x) -> a + x)")).alias("n"))
              .orderBy("shard").collect())
    before, total = {}, 0
    for row in totals:
        before[row["shard"]], total = total, total + row["n"]

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                block = {c: batch.column(c)[row].as_py() for c in ("shard", "first", "doc_ids", "counts", "words")}
                ids = unpack(np.frombuffer(block["words"], "<u8")).astype("<u4")
                ends = np.cumsum(block["counts"])
                starts = ends - block["counts"]
                yield pa.record_batch(
                    [pa.array(block["doc_ids"], pa.int64()), pa.array(starts + before[block["shard"]] + block["first"]),
                     pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())],
                    names=["doc_id", "start", "ids"])

    return blocks.mapInArrow(documents, "doc_id long, start long, ids binary")
