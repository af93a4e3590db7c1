"""Aligns the tokens that two tokenizers make of the same text.

Both token sequences cover the same bytes. A sparse matrix has a row for each token and a column for each
byte that it covers. The product of one tokenizer's matrix with the other's transpose has an entry for
each two tokens that overlap: the number of bytes that they share. Bytes between two neighbouring borders
belong to the same tokens, so they form one column with a weight. Where both tokenizers end a token, a
group ends; the same product over groups links all tokens of a group.

Matrices are in compressed rows, and the product goes row by row: for each entry of a row, the other
matrix has a row of its own, and their sum is the row of the product. This runs for a whole slice of
texts at once, since no token crosses the end of a text.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.llm.batches import text_slices
from furrow.llm.encoding import Runs, encode_by_chunk, gather, joined, library_encoder
from furrow.llm.word_pieces import byte_letters

SLICE = 1 << 20  # a worker needs about 100 bytes for each byte of a slice
PAIR = 1 << 32  # an id pair is a * PAIR + b


class Rows(NamedTuple):
    """A sparse matrix in compressed rows: where each row starts (and the end), the columns, and the values."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray


def ends_of(counts: np.ndarray) -> np.ndarray:
    """Where each of consecutive runs starts, and the end of the last."""
    return np.append(0, np.cumsum(counts))


def spread(first: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each start, so many consecutive numbers."""
    ends = np.cumsum(counts)
    return np.repeat(first - (ends - counts), counts) + np.arange(int(ends[-1]) if len(ends) else 0)


def product(a: Rows, b: Rows) -> Rows:
    """The product of two sparse matrices."""
    sizes = np.diff(b.starts)[a.columns]  # entries that each entry of a brings
    at = spread(b.starts[a.columns], sizes)
    row = np.repeat(np.repeat(np.arange(len(a.starts) - 1), np.diff(a.starts)), sizes)
    column, value = b.columns[at], np.repeat(a.values, sizes) * b.values[at]
    order = np.lexsort((column, row)) if np.any((row[1:] == row[:-1]) & (column[1:] < column[:-1])) else slice(None)
    row, column, value = row[order], column[order], value[order]
    new = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (column[1:] != column[:-1]))) if len(row) else np.zeros(0, np.int64)
    return Rows(np.searchsorted(row[new], np.arange(len(a.starts))), column[new], np.add.reduceat(value, new) if len(new) else value)


def transposed(a: Rows, width: int) -> Rows:
    rows, order = np.repeat(np.arange(len(a.starts) - 1), np.diff(a.starts)), slice(None)
    if np.any(a.columns[1:] < a.columns[:-1]):
        order = np.argsort(a.columns, kind="stable")
    return Rows(ends_of(np.bincount(a.columns, minlength=width)), rows[order], a.values[order])


class Aligned(NamedTuple):
    """Two token sequences over the same bytes: the end and the group of each token, and for each place whether
    a token of either side ends there, and whether tokens of both do."""

    ends: tuple[np.ndarray, np.ndarray]
    groups: tuple[np.ndarray, np.ndarray]
    borders: np.ndarray
    cuts: np.ndarray

    def overlaps(self) -> Rows:
        """For each token of the first side, those of the second that share bytes with it."""
        before, width = np.cumsum(self.borders), np.diff(np.flatnonzero(self.borders), prepend=0)
        a, b = (Rows(np.append(0, before[ends]), np.arange(len(width)), w) for ends, w in zip(self.ends, (width, np.ones_like(width))))
        return product(a, transposed(b, len(width)))

    def together(self) -> Rows:
        """For each token of the first side, those of the second in its group."""
        a, b = (Rows(np.arange(len(g) + 1), g, np.ones(len(g), np.int64)) for g in self.groups)
        return product(a, transposed(b, int(self.cuts.sum())))


def aligned(sizes: tuple[np.ndarray, np.ndarray]) -> Aligned:
    """Align two token sequences by the bytes of each token."""
    ends = tuple(np.cumsum(s) for s in sizes)
    there = np.zeros((2, 1 + int(sizes[0].sum())), bool)
    for side, end in zip(there, ends):
        side[end] = True
    cuts = there[0] & there[1]
    before = np.cumsum(cuts)
    return Aligned(ends, tuple(before[e - 1] for e in ends), there[0] | there[1], cuts)


class Side(NamedTuple):
    """One tokenizer: its encoder of many texts, and the bytes of each of its tokens."""

    encode: Callable[[pa.Array], Runs]
    tokens: pa.Array


def byte_level_side(tokenizer_json: str) -> Side:
    """A byte-level vocabulary of the tokenizers library. The names of special tokens in a text are plain text."""
    spec = json.loads(tokenizer_json)
    letters = {letter: i for i, letter in enumerate(byte_letters())}
    tokens = [b""] * (max(spec["model"]["vocab"].values()) + 1)
    for token, i in spec["model"]["vocab"].items():
        tokens[i] = bytes(map(letters.get, token)) if all(map(letters.__contains__, token)) else token.encode()
    encode = library_encoder(json.dumps(spec | {"added_tokens": []}))
    return Side(lambda texts: encode(pc.binary_join_element_wise(pa.scalar(""), texts, pa.scalar(" "))), pa.array(tokens, pa.binary()))


def piece_side(model: bytes) -> Side:
    """A sentencepiece model, which sets a space before each text.

    No piece but plain runs of spaces has a space inside, so texts are encoded by the chunks between single
    spaces, each distinct one once; texts with other spaces go to the library whole.
    """
    import sentencepiece
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = [library.id_to_piece(i) for i in range(library.get_piece_size())]
    tokens = [bytes([int(p[3:-1], 16)]) if library.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]

    def whole(texts: pa.Array) -> Runs:
        found = library.encode(texts.to_pylist(), num_threads=1)
        counts = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.uint32, int(counts.sum())), counts

    def encode(texts: pa.Array) -> Runs:
        odd = pc.match_substring_regex(texts, "^ |  | $").to_numpy(zero_copy_only=False)
        parts = joined(encode_by_chunk(texts.filter(pa.array(~odd)), whole), whole(texts.filter(pa.array(odd))))
        return gather(parts, np.where(odd, (~odd).sum() + np.cumsum(odd) - 1, np.cumsum(~odd) - 1))

    return Side(encode, pa.array(tokens, pa.binary()))


def matching(found: Runs, tokens: pa.Array, texts: pa.Array) -> np.ndarray:
    """Which texts their tokens spell out."""
    spelt = tokens.take(pa.array(found[0]))
    offsets = np.frombuffer(spelt.buffers()[1], np.int32, len(spelt) + 1)[ends_of(found[1])]
    whole = pa.BinaryArray.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(offsets), spelt.buffers()[2]])
    return pc.equal(whole, texts).to_numpy(zero_copy_only=False)


class GroupTexts:
    """Writes the groups of texts as ids: ``a1,a2|b1;a3|b2``."""

    def __init__(self, size: int) -> None:
        self.size, self.names = size, pa.array([f"{i}{sign}" for sign in (",", "|", ";", "") for i in range(size)])

    def write(self, found: Aligned, ids: tuple[np.ndarray, np.ndarray], counts: np.ndarray) -> tuple[np.ndarray, pa.Buffer]:
        """The ends of the texts' strings and their characters; ``counts`` has the tokens of each text on both sides."""
        groups, codes = int(found.cuts.sum()), np.zeros(len(ids[0]) + len(ids[1]), np.int64)
        for side, other in ((0, 1), (1, 0)):
            mine = found.groups[side]
            others = ends_of(np.bincount(found.groups[other], minlength=groups))
            last = np.append(mine[1:] != mine[:-1], True)[:len(mine)]
            codes[np.arange(len(mine)) + others[mine + side]] = ids[side] + np.where(last, (side + 1) * self.size, 0)
        ends = ends_of(counts)
        codes[ends[1:][counts > 0] - 1] += self.size
        text = self.names.take(pa.array(codes))
        return np.frombuffer(text.buffers()[1], np.int32, len(text) + 1)[ends], text.buffers()[2]


DOCUMENT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, links binary"
BLOCK = f"block long, pairs array<long>, counts array<long>, documents array<struct<{DOCUMENT.replace(' ', ':').replace(',:', ',')}>>"


def align(docs: DataFrame, tokenizer_json: str, piece_model: bytes) -> DataFrame:
    """Align the tokens of each text of ``docs`` (doc_id, text) by a byte-level vocabulary (a) and a piece model (b).

    Documents come in blocks, one row for each: the id pairs that its links have, how many links have each, and its
    documents. A document has its numbers of tokens, groups and links, its groups as text, and the place in the
    block's pairs of each link (32-bit numbers). A link joins two tokens that overlap and end together.

    A text that is null or empty, or that a tokenizer changes (such as one with U+2581), has no tokens. Repeated rows
    stay; other columns are ignored.
    """
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sides = byte_level_side(tokenizer_json), piece_side(piece_model)
        sizes = [pc.binary_length(s.tokens).to_numpy() for s in sides]
        groups, block = GroupTexts(max(map(len, sizes))), TaskContext.get().partitionId() * PAIR
        for batch in text_slices(batches, most=SLICE):
            filled = np.flatnonzero(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False))
            texts = batch.column("text").take(pa.array(filled))
            runs = [s.encode(texts) for s in sides]
            spelt = pc.binary_join_element_wise(pa.scalar(""), texts, pa.scalar(" ")).cast(pa.binary())
            good = np.flatnonzero(matching(runs[0], sides[0].tokens, spelt) & matching(runs[1], sides[1].tokens, spelt))
            (a, n_a), (b, n_b) = (gather(r, good) for r in runs)
            both = aligned((sizes[0][a], sizes[1][b]))
            over = both.overlaps()
            left = np.repeat(np.arange(len(a)), np.diff(over.starts))
            end = both.ends[0][left] == both.ends[1][over.columns]
            left, right = left[end], over.columns[end]
            links = pa.array(a[left].astype(np.int64) * PAIR + b[right]).dictionary_encode()
            # of each row of the batch: its tokens, groups and links; rows without tokens have none
            counts = np.zeros((4, batch.num_rows), np.int64)
            text_ends = ends_of(sizes[0][a])[ends_of(n_a)]
            counts[:, filled[good]] = (n_a, n_b, np.diff(np.cumsum(both.cuts)[text_ends]),
                                       np.diff(np.searchsorted(both.ends[0][left], text_ends, side="right")))
            written, characters = groups.write(both, (a, b), counts[0] + counts[1])
            documents = pa.StructArray.from_arrays(
                [batch.column("doc_id"), *map(pa.array, counts),
                 pa.StringArray.from_buffers(batch.num_rows, pa.py_buffer(written), characters),
                 pa.BinaryArray.from_buffers(pa.binary(), batch.num_rows,
                                             [None, pa.py_buffer((4 * ends_of(counts[3])).astype(np.int32)), links.indices.buffers()[1]])],
                names=[c.split()[0] for c in DOCUMENT.split(", ")])
            used = pa.array(np.bincount(links.indices.to_numpy(), minlength=len(links.dictionary)))
            row = [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in (links.dictionary, used, documents)]
            yield pa.record_batch([pa.array([block]), *row], names=["block", "pairs", "counts", "documents"])
            block += 1

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(found, BLOCK)


def weigh_links(blocks: DataFrame) -> DataFrame:
    """Add to the documents of ``align`` how common their links are: one row for each document.

    A pair of ids counts as often as links of any document have it. n_best is the number of links whose pair is the
    most common one of its second id, ties included; count_sum is the sum of the counts of all links. ``blocks`` must
    be a written table, since it is read twice. Each block gets the counts of its own pairs only.
    """
    uses = blocks.select("block", F.posexplode(F.arrays_zip("pairs", "counts")).alias("place", "use")).select("block", "place", "use.*")
    totals = uses.groupBy("pairs").agg(F.sum("counts").alias("total"))
    best = F.expr(f"total = max(total) OVER (PARTITION BY pairs % {PAIR})").alias("best")
    known = (uses.join(totals.select("pairs", "total", best), "pairs")
             .groupBy("block").agg(F.collect_list(F.struct("place", "total", "best")).alias("known")))
    kept = [c.split()[0] for c in DOCUMENT.split(", ")][:-1]

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                known, documents = (batch.column(c).slice(i, 1).flatten() for c in ("known", "documents"))
                place, total, best = (x.to_numpy(zero_copy_only=False) for x in known.flatten())
                table = np.zeros((2, len(place)), np.int64)
                table[:, place] = best, total
                parts = dict(zip([f.name for f in documents.type], documents.flatten()))
                links = parts.pop("links")
                at = np.frombuffer(b"".join(links.to_pylist()), np.int32)
                ends = np.cumsum(parts["n_links"].to_numpy())
                sums = np.append(np.zeros((2, 1), np.int64), np.cumsum(table[:, at], axis=1), axis=1)[:, np.append(0, ends)]
                yield pa.record_batch([*parts.values(), *map(pa.array, np.diff(sums, axis=1))], names=[*parts, "n_best", "count_sum"])

    return (blocks.select("block", "documents").join(known, "block", "left")
            .select(F.coalesce("known", F.expr("array()")).alias("known"), "documents")
            .mapInArrow(weighed, DOCUMENT.removesuffix(", links binary") + ", n_best long, count_sum long").select(*kept, "n_best", "count_sum"))
