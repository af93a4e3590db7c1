"""Fingerprints under which texts that differ by few edits agree in most places.

A randomised embedding maps edit distance to Hamming distance: all texts take the same random walk.
At every step the walk writes down the character it stands on and then stays or moves on, as a random
bit decides that is shared by all texts for this step and character. Two walks that were pulled apart
by an inserted or deleted character soon fall into step again.

A walk over a long text has many steps, so a fingerprint keeps a fixed number of them. The sampled
steps depend on the text's length class alone, and a longer class samples the same steps as a shorter
one as far as it can. So texts of different lengths can be compared.

Similar texts are found by bands: a few sampled places that two fingerprints share bring them together.
Each text is first compared with one hub of each band. Texts that still meet across groups are then
compared in full, block by block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from furrow.llm.batches import remembered, stored, task_count, text_slices, texts_of
from furrow.llm.similarity_join import MEETING, groups_of, whole_meetings

SAMPLES = 256  # steps that a fingerprint keeps
PERIOD = 4096  # steps after which the shared random bits repeat
CLASSES = 64  # of characters that share their random bits
CHUNK = 4 << 20  # characters walked over at a time
LEAST_ID = -(1 << 63)  # stands for a null id
BANDS, PLACES = 24, 6  # two fingerprints that agree in 0.8 of their places miss all bands once in 1,500 times
NEAR = 2  # length classes that texts may lie apart; at 0.8 their lengths differ by a quarter at most
BLOCK = 1024  # texts of a band that meet those of one other block in a task


def mixed(x: np.ndarray) -> np.ndarray:
    """A pseudo-random 64-bit number for each integer."""
    x = np.asarray(x).astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@remembered
def stays() -> np.ndarray:
    """How many steps a walk stays on a character of each class that it reaches at each step."""
    moves = (mixed(np.arange(CLASSES * PERIOD)) & np.uint64(1)).astype(bool).reshape(CLASSES, PERIOD)
    out, count = np.zeros((CLASSES, PERIOD), np.int32), np.full(CLASSES, PERIOD, np.int32)
    for step in [*range(PERIOD - 1, -1, -1)] * 2:
        count = np.where(moves[:, step], 1, count + 1)
        out[:, step] = count
    return out.ravel()


@remembered
def characters() -> tuple[np.ndarray, np.ndarray]:
    """For the low 16 bits of a character: where its class begins in ``stays()``, and its byte in a fingerprint."""
    marks = mixed(np.arange(1 << 16) + (1 << 50))
    return ((marks % np.uint64(CLASSES)).astype(np.int32) * PERIOD,
            ((marks >> np.uint64(32)) % np.uint64(255) + np.uint64(1)).astype(np.uint8))


@remembered
def sampled(length_class: int) -> np.ndarray:
    """The steps that a length class samples: those with the least random numbers, ascending."""
    steps = np.arange(max(SAMPLES, math.ceil(2 * 2 ** (length_class / 4))))
    return np.sort(np.argpartition(mixed(steps + (1 << 40)), SAMPLES - 1)[:SAMPLES])


def class_of(n_chars: int) -> int:
    """Lengths in steps of about a fifth."""
    return math.ceil(4 * math.log2(n_chars)) if n_chars > 1 else 0


def fingerprints(texts: list[str]) -> list[bytes]:
    """A byte for the length class (0 for an empty text), then one for the character at each sampled
    step; 0 where the walk has ended."""
    order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    out = [b""] * len(texts)
    at = 0
    while at < len(order):
        group, size = [], 0
        while at < len(order) and (not group or size + len(texts[order[at]]) <= CHUNK):
            group.append(order[at])
            size += len(texts[order[at]])
            at += 1
        for i, found in zip(group, _walk([texts[i] for i in group])):
            out[i] = found
    return out


def _walk(texts: list[str]) -> list[bytes]:
    """Fingerprints of texts that stand by falling length; all walks move on together."""
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    lengths = np.array([len(t) for t in texts])
    starts = np.cumsum(lengths) - lengths
    row_of, symbol_of = characters()
    letters = (codes & 0xFFFF).astype(np.uint16)
    classes = row_of[letters]
    reached, steps, table = np.zeros(len(codes), np.int32), np.zeros(len(texts), np.int32), stays()
    walking = len(texts) - np.searchsorted(lengths[::-1], np.arange(lengths[0] if len(lengths) else 0), side="right")
    for i, active in enumerate(walking.tolist()):
        now, place = steps[:active], starts[:active] + i
        now += table[classes[place] + now % PERIOD]
        reached[place] = now  # the step at which the walk leaves this character
    out = []
    for start, n in zip(starts.tolist(), lengths.tolist()):
        kind = class_of(n)
        where = np.searchsorted(reached[start:start + n], sampled(kind), side="right")
        found = np.zeros(SAMPLES, np.uint8)
        inside = where < n
        found[inside] = symbol_of[letters[start + where[inside]]]
        out.append(bytes([kind + 1 if n else 0]) + found.tobytes())
    return out


@remembered
def _shared(short: int, long: int) -> tuple[np.ndarray, np.ndarray]:
    _, a, b = np.intersect1d(sampled(short), sampled(long), assume_unique=True, return_indices=True)
    return a, b


def likeness(a: bytes, b: bytes) -> float:
    """The share of sampled steps at which two walks stood on the same character, from 0 to 1."""
    if a == b:
        return 1.0
    if not a[0] or not b[0]:
        return 0.0
    if a[0] > b[0]:
        a, b = b, a
    x, y = np.frombuffer(a, np.uint8)[1:], np.frombuffer(b, np.uint8)[1:]
    if a[0] != b[0]:
        mine, theirs = _shared(a[0] - 1, b[0] - 1)
        padded = np.zeros(SAMPLES, np.uint8)
        padded[theirs] = x[mine]
        x = padded
    return float(((x == y) & (x > 0)).sum() / max(1, ((x > 0) | (y > 0)).sum()))


def half_replaced(text: str, following: str) -> str:
    """The text with its last half replaced by as much of the beginning of another."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def with_next(docs: DataFrame) -> DataFrame:
    """Deal ``docs`` (doc_id, text) to ranges of doc_id, each followed by the first row of the next range.

    Returns part, own (false for the row that only follows), doc_id and text. The last range is followed
    by the very first row. Only ids are read to find the ranges, and each text moves once, but for the
    first of each range. A null doc_id counts as the least.
    """
    parts = task_count(docs)
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(LEAST_ID)).alias("doc_id"), "text")
    cuts = [i / parts for i in range(1, parts)]
    bounds = np.unique(np.array(docs.approxQuantile("doc_id", cuts, 0.1 / parts) if cuts else [], float).astype(np.int64))

    @F.pandas_udf("int")
    def part_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, ids, side="left").astype("int32"))

    dealt = docs.withColumn("part", part_of("doc_id"))
    firsts = sorted(dealt.groupBy("part").agg(F.min("doc_id").alias("first")).collect())  # one row for each range
    before = {row["first"]: firsts[i - 1]["part"] for i, row in enumerate(firsts)}
    rows = F.array(F.struct("part", F.lit(True).alias("own")))
    if before:
        follows = F.create_map(*[F.lit(x) for pair in before.items() for x in pair])[F.col("doc_id")]
        rows = F.when(F.col("doc_id").isin(list(before)), F.concat(rows, F.array(F.struct(
            follows.alias("part"), F.lit(False).alias("own"))))).otherwise(rows)
    return (dealt.select(F.inline(rows), "doc_id", "text").repartition(parts, "part")
            .sortWithinPartitions("part", F.desc("own"), "doc_id", "text"))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): its fingerprint, that of its text with the last half
    replaced by the beginning of the next document's, and how alike its fingerprint is to this one's and
    to the next document's.

    The next document has the next greater doc_id (rows with equal ids follow each other by text); after
    the last comes the first. A null text counts as empty; empty texts are alike. Other columns are ignored.
    """
    schema = ("doc_id long, n_chars long, edited string, fingerprint binary, edited_fingerprint binary, "
              "near_edited double, near_next double")

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple] = []  # the last row seen, which still needs its next one
        for batch in text_slices(batches, most=CHUNK // 2):
            rows = waiting + list(zip(*(batch.column(c).to_pylist() for c in ("part", "own", "doc_id")),
                                      texts_of(batch).to_pylist()))
            pairs = [i for i in range(len(rows) - 1) if rows[i][1] and rows[i][0] == rows[i + 1][0]]
            edited = [half_replaced(rows[i][3], rows[i + 1][3]) for i in pairs]
            found = fingerprints([r[3] for r in rows] + edited)
            prints, changed = found[:len(rows)], found[len(rows):]
            waiting = rows[-1:]
            yield pa.record_batch([
                pa.array([None if rows[i][2] == LEAST_ID else rows[i][2] for i in pairs], pa.int64()),
                pa.array([len(rows[i][3]) for i in pairs], pa.int64()), pa.array(edited, pa.string()),
                pa.array([prints[i] for i in pairs], pa.binary()), pa.array(changed, pa.binary()),
                pa.array([likeness(prints[i], c) for i, c in zip(pairs, changed)], pa.float64()),
                pa.array([likeness(prints[i], prints[i + 1]) for i in pairs], pa.float64())],
                names=[f.split(" ")[0] for f in schema.split(", ")])

    return with_next(docs).mapInArrow(compared, schema)


def in_class(prints: np.ndarray, kind: int) -> np.ndarray:
    """The characters of fingerprints, one in each row, at the steps that a length class samples; no text is of a longer class."""
    out = np.zeros((len(prints), SAMPLES), np.uint8)
    for own in np.unique(prints[:, 0]).tolist():
        rows, (mine, theirs) = np.flatnonzero(prints[:, 0] == own), _shared(own - 1, kind)
        out[rows[:, None], theirs] = prints[rows[:, None], mine + 1]
    return out


def agreement(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """``likeness`` for each pair of rows of one length class."""
    return ((x == y) & (x > 0)).sum(axis=1) / np.maximum(1, ((x > 0) | (y > 0)).sum(axis=1))


def rows_of(prints: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(prints.to_pylist()), np.uint8).reshape(-1, SAMPLES + 1)


@remembered
def band_places(kind: int) -> np.ndarray:
    """The places that make up each band of a length class, among those that the walks of its texts reach."""
    reached = np.searchsorted(sampled(kind), 1.6 * 2 ** (kind / 4))
    return (mixed(np.arange(BANDS * PLACES) + (1 << 41)) % np.uint64(max(1, reached))).astype(np.int64).reshape(BANDS, PLACES)


def band_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The row of each fingerprint and its key in each band of its own length class and the next longer ones.

    A key holds the characters of the band, the band's number (5 bits) and the length class (7 bits)."""
    own, found = prints[:, 0].astype(np.int64) - 1, [(np.zeros(0, np.int64),) * 2]
    for kind in np.unique(own[:, None] + np.arange(NEAR + 1)).tolist():
        rows = np.flatnonzero((own <= kind) & (own >= kind - NEAR))
        places = in_class(prints[rows], kind)[:, band_places(kind)].astype(np.int64)
        letters = (places << (8 * np.arange(PLACES))).sum(axis=2)
        at, band = np.nonzero(letters)
        found.append((rows[at], letters[at, band] << 12 | band << 7 | kind))
    return np.concatenate([x for x, _ in found]), np.concatenate([x for _, x in found])


def group_similar(prints: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Group documents by their fingerprints, given as ``prints`` (doc_id, fingerprint): one row for each doc_id.

    Returns doc_id and class_id, the least doc_id of its group. Two documents are linked if their fingerprints
    share a band and agree in at least ``threshold`` of their places; groups are what such links connect. Empty
    texts are alone. Rows with one id count as one document; those without an id are left out.
    """
    def banded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = rows_of(batch.column("fingerprint"))
            rows, keys = band_keys(values)
            yield pa.record_batch([batch.column("text_id").take(pa.array(rows)), pa.array(values[rows, 0].astype(np.int32) - 1), pa.array(keys)],
                                  names=["text_id", "own", "band"])

    @F.pandas_udf("double")
    def alike(a: pd.Series, b: pd.Series) -> pd.Series:
        x, y = rows_of(pa.array(a, pa.binary())), rows_of(pa.array(b, pa.binary()))
        out, longer = np.zeros(len(x)), np.maximum(x[:, 0], y[:, 0])
        for kind in np.unique(longer).tolist():
            at = np.flatnonzero(longer == kind)
            out[at] = agreement(in_class(x[at], kind - 1), in_class(y[at], kind - 1))
        return pd.Series(out)

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_meetings(batches):
            found: list[tuple[int, int]] = []
            for i, j in zip(starts, np.append(starts[1:], table.num_rows)):
                found += links_across(table.slice(i, j - i), threshold)
            yield pa.record_batch([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], names=["a", "b"])

    ids = prints.select(F.col("doc_id").cast("long").alias("doc_id"), "fingerprint").where("doc_id IS NOT NULL")
    texts = stored(ids.where("NOT startswith(fingerprint, X'00')").groupBy("fingerprint").agg(F.min("doc_id").alias("text_id")), "prints")
    # A text has dozens of bands, and most are its own alone. So they move once, and only shared ones are stored.
    # A pair meets in the class of its longer text; that text is the hub.
    together, kind = Window.partitionBy("band"), F.col("band").bitwiseAND(127)
    bands = texts.mapInArrow(banded, "text_id long, own int, band long").select(
        "band", "text_id", F.min(F.struct(F.col("own") < kind, "text_id")).over(together).alias("hub"), F.count("*").over(together).alias("count"))
    met = stored(bands.where("count > 1 AND NOT hub.col1").select("band", "text_id", F.col("hub.text_id").alias("hub")), "met")
    sides = [texts.select(F.col("text_id").alias(s), F.col("fingerprint").alias(f"print_{s}")) for s in ("text", "hub")]
    pairs = met.where("text_id <> hub").select(F.col("text_id").alias("text"), "hub").distinct()
    near = pairs.join(sides[0], "text").join(sides[1], "hub").where(alike("print_text", "print_hub") >= threshold).select("text", "hub")
    # one link for each text; groups that this leaves apart meet below
    bonds = stored(near.groupBy(F.col("text").alias("a")).agg(F.min("hub").alias("b")), "bonds")
    groups = groups_of(bonds)

    now = met.join(groups, F.col("text_id") == F.col("node"), "left").select("band", "text_id", F.coalesce("group", "text_id").alias("group"))
    sizes = now.groupBy("band").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"), F.min("group").alias("least"),
                                    F.max("group").alias("most")).where("least < most").select("band", "blocks")
    dealt = (now.join(sizes, "band").withColumn("block", F.expr("CAST(pmod(xxhash64(text_id), blocks) AS int)"))
             .select("*", F.explode(F.expr("sequence(0, blocks - 1)")).alias("other"))
             .select("band", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "text_id", "group")
             .join(texts, "text_id"))
    rest = stored(dealt.repartition(*MEETING).sortWithinPartitions(*MEETING, "text_id").mapInArrow(linked, "a long, b long"), "links").distinct()
    if not rest.isEmpty():
        groups = groups_of(bonds.unionAll(rest))
    members = ids.join(texts, "fingerprint", "left").join(groups, F.col("text_id") == F.col("node"), "left")
    return members.groupBy("doc_id").agg(F.min(F.coalesce("group", "text_id", "doc_id")).alias("class_id"))


def links_across(meeting: pa.Table, threshold: float) -> list[tuple[int, int]]:
    """Pairs of groups with similar texts that meet in a band: all texts of two blocks, or those of one."""
    band, low, high, block, given = (meeting.column(c).to_numpy() for c in (*MEETING, "block", "group"))
    kind, group, prints, found = int(band[0]) & 127, given.copy(), rows_of(meeting.column("fingerprint")), []
    symbols, longest, within = in_class(prints, kind), prints[:, 0] == kind + 1, low[0] == high[0]
    for i in range(len(group) - 1):
        later = slice(i + 1, None)
        others = i + 1 + np.flatnonzero((group[later] != group[i]) & (longest[later] | longest[i]) & (within | (block[later] != block[i])))
        similar = others[agreement(symbols[i][None], symbols[others]) >= threshold]
        if len(similar):
            joined, first = np.unique(group[similar], return_index=True)
            found += [(int(given[i]), int(given[j])) for j in similar[first]]
            group[np.isin(group, joined)] = group[i]
    return found


def similar_documents(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Group ``docs`` (doc_id, text) by the likeness of their fingerprints, as ``group_similar`` does. A null text counts as empty."""
    def printed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, most=CHUNK):
            yield pa.record_batch([batch.column("doc_id"), pa.array(fingerprints(texts_of(batch).to_pylist()), pa.binary())], names=["doc_id", "fingerprint"])

    return group_similar(stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        printed, "doc_id long, fingerprint binary"), "fingerprints"), threshold)
