"""Groups texts that share most of their runs of five words.

Two texts are linked if the Jaccard similarity of their sets of word runs reaches a threshold. MinHash
signatures propose pairs: texts that agree in all values of a band meet there. A pair's signatures are
then compared a few values at a time, and the pair is dropped as soon as the posterior probability
that it reaches the threshold falls below a tolerance. What remains is verified on the texts.

Texts with the same words in the same order are joined first and count as one. All different texts that share
a band are compared, block by block, so that every link is counted and only texts move, never pairs. Both
the bands and the tolerance are chosen so that a pair at the threshold is lost less than once in ten million times.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.llm.batches import stored, text_slices, texts_of
from furrow.llm.ngrams import Words

RUN = 5  # words
BANDS, BAND = 40, 4  # a pair at 0.8 misses all bands once in a billion times
VALUES = BANDS * BAND
STEP = 16  # signature values compared at a time
TOLERANCE = 1e-9
SLICE = 2 << 20
BLOCK = 1024  # texts of a band that meet those of one other block in a task
GATHERED, GATHERED_BYTES = 8192, 16 << 20  # rows, or their bytes, that a task gathers before it compares them
PAIRS = 1 << 18  # compared at a time
_SPACE = re.compile("[\t-\r ]+")


def signatures(words: Words) -> np.ndarray:
    """The MinHash values of each text that has a word; one row for each text."""
    hashes, rows = words.ngrams(RUN)
    out = np.zeros((len(words.counts), VALUES), np.uint32)
    if not len(rows):
        return out
    starts = np.flatnonzero(np.append(True, rows[1:] != rows[:-1]))
    low, rng = (hashes >> np.uint64(32)).astype(np.uint32), np.random.RandomState(11)
    for k in range(VALUES):
        a, b = (np.uint32(x) for x in rng.randint(0, 1 << 32, 2, dtype=np.uint64))
        out[rows[starts], k] = np.minimum.reduceat((low * (a | np.uint32(1)) + b) ^ (low >> np.uint32(15)), starts)
    return out


def word_runs(text: str) -> set[tuple[str, ...]]:
    """The runs of five words of a text; all its words if it has fewer."""
    words = [w for w in _SPACE.split(text) if w]
    return {tuple(words[i:i + RUN]) for i in range(max(1, len(words) - RUN + 1))} if words else set()


def jaccard(a: str, b: str) -> float:
    """The similarity of two texts; 0 if one has no word."""
    x, y = word_runs(a), word_runs(b)
    return len(x & y) / len(x | y) if x and y else 0.0


def least_matches(threshold: float, tolerance: float = TOLERANCE) -> dict[int, int]:
    """For each number of compared values, the matches that a pair needs so as to stay.

    With a uniform prior, the probability that the similarity reaches t after m matches of n is that of
    at most m successes in n + 1 trials of chance t.
    """
    def posterior(m: int, n: int) -> float:
        return sum(comb(n + 1, i) * threshold ** i * (1 - threshold) ** (n + 1 - i) for i in range(m + 1))

    return {n: next(m for m in range(n + 1) if posterior(m, n) >= tolerance or m == n) for n in range(STEP, VALUES + 1, STEP)}


def values_of(signatures: pa.Array) -> np.ndarray:
    """The values of packed signatures, one row for each."""
    return np.frombuffer(b"".join(signatures.to_pylist()), np.uint32).reshape(-1, VALUES)


def matches(values: np.ndarray, a: np.ndarray, b: np.ndarray, least: dict[int, int]) -> np.ndarray:
    """The matching signature values of the pairs of rows a and b, or -1 for pairs that were dropped on the way."""
    out, alive = np.zeros(len(a), np.int32), np.arange(len(a))
    for n, needed in least.items():
        part = values[:, n - STEP:n]
        out[alive] += (part[a[alive]] == part[b[alive]]).sum(axis=1, dtype=np.int32)
        out[alive[out[alive] < needed]] = -1
        alive = alive[out[alive] >= 0]
    return out


def sketches(docs: DataFrame) -> DataFrame:
    """For each text with a word: doc_id, a checksum of its words in order, and its signature."""
    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, most=SLICE):
            words = Words(texts_of(batch))
            place = (np.arange(len(words.hashes)) - np.repeat(words.first[:-1], words.counts)).astype(np.uint64)
            sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum((words.hashes ^ np.uint64(s)) * (2 * place + np.uint64(s)) ** 2)])
                    for s in (3, 0x9E3779B97F4A7C15)]
            same = np.stack([s[words.first[1:]] - s[words.first[:-1]] for s in sums] + [words.counts.astype(np.uint64)], axis=1)
            there = np.flatnonzero(words.counts)
            found = signatures(words)[there]
            yield pa.record_batch([batch.column("doc_id").take(pa.array(there)), pa.array([r.tobytes() for r in same[there]], pa.binary()),
                                   pa.array([r.tobytes() for r in found], pa.binary())], names=["doc_id", "words", "signature"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL")
            .mapInArrow(sketched, "doc_id long, words binary, signature binary"))


def groups_of(links: DataFrame) -> DataFrame:
    """The connected groups of ``links`` (a, b): node, and group, the least node that it reaches.

    Each step takes the least group among a node and its neighbours. From the fourth step on it also takes
    that group's own group, so that long chains need no more than the logarithm of their length.
    """
    both = stored(links.select(F.inline(F.array(*[F.struct(F.col(x).alias("a"), F.col(y).alias("b")) for x, y in ("ab", "ba", "aa", "bb")])))
                  .distinct(), "links")
    now, total, step = stored(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("group")), "groups"), None, 0
    while True:
        now = both.join(now, both.b == now.node).groupBy(F.col("a").alias("node")).agg(F.min("group").alias("group"))
        now, step = stored(now, "groups"), step + 1
        # groups only ever sink, so that an equal sum means that none did
        before, total = total, now.agg(F.sum(F.col("group").cast("decimal(38,0)"))).first()[0]
        if total == before:
            return now
        if step > 3:
            further = now.select(F.col("node").alias("other"), F.col("group").alias("further"))
            now = stored(now.join(further, F.col("group") == F.col("other")).select("node", F.col("further").alias("group")), "groups")


MEETING = ["band", "low", "high"]  # a band, and the two blocks of its texts that are compared


def whole_meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Gather sorted batches into tables that hold all rows of their meetings, with the first row of each meeting."""
    def first_rows(table: pa.Table) -> np.ndarray:
        keys = np.stack([table.column(c).to_numpy() for c in MEETING])
        return np.flatnonzero(np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0)))

    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(x.num_rows for x in held) >= GATHERED or sum(x.nbytes for x in held) >= GATHERED_BYTES:
            table = pa.Table.from_batches(held)
            starts = first_rows(table)
            if len(starts) > 1:
                yield table.slice(0, starts[-1]), starts[:-1]
            held = table.slice(starts[-1]).to_batches()
    if sum(x.num_rows for x in held):
        table = pa.Table.from_batches(held)
        yield table, first_rows(table)


def first_shared(values: np.ndarray, band: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which of the pairs of rows a and b, met in band[a], share no band before it."""
    halves = values.view(np.uint64)  # of the bands
    left, found = np.arange(len(a)), []
    for i in range(BANDS):
        here = band[a[left]] == i
        found.append(left[here])
        left = left[~here]
        x, y = a[left], b[left]
        left = left[(halves[x, 2 * i] != halves[y, 2 * i]) | (halves[x, 2 * i + 1] != halves[y, 2 * i + 1])]
        if not len(left):
            break
    return np.concatenate(found)


def likely_pairs(table: pa.Table, starts: np.ndarray, least: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """The rows of likely pairs. A pair counts only in the first of the bands that it shares."""
    values = values_of(table.column("signature"))
    low, high, block, number = (table.column(c).to_numpy() for c in ("low", "high", "block", "number"))
    n, found = table.num_rows, [(np.zeros(0, np.int64),) * 2]
    later = np.repeat(np.append(starts[1:], n), np.diff(np.append(starts, n))) - np.arange(n) - 1
    total, at = np.append(0, np.cumsum(later)), 0
    while at < n:
        stop = max(at + 1, int(np.searchsorted(total, total[at] + PAIRS, side="right")) - 1)
        a = np.repeat(np.arange(at, stop), later[at:stop])
        b = a + 1 + np.arange(len(a)) - (total[a] - total[at])
        # two texts of one block meet where the block meets itself
        apart = (low[a] == high[a]) | (block[a] != block[b])
        a, b = a[apart], b[apart]
        here = first_shared(values, number, a, b)
        a, b = a[here], b[here]
        likely = matches(values, a, b, least) >= 0
        found.append((a[likely], b[likely]))
        at = stop
    return np.concatenate([x for x, _ in found]), np.concatenate([x for _, x in found])


def verified(runs: list[np.ndarray], partners: list[np.ndarray], threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """For each text, given by its runs: the first text of its group, and how many of the pairs with
    ``partners`` reach the threshold."""
    sizes = np.array([len(r) for r in runs])
    first = np.cumsum(sizes) - sizes
    kinds, names = np.unique(np.concatenate(runs), return_inverse=True)
    mine, group, count = np.zeros(len(kinds), bool), np.arange(len(runs)), np.zeros(len(runs), np.int64)
    for a, others in enumerate(partners):
        if not len(others):
            continue
        own = names[first[a]:first[a] + sizes[a]]
        mine[own] = True
        if 8 * len(others) > len(runs):
            both = np.add.reduceat(mine[names], first, dtype=np.int64)[others]
        else:
            both = np.array([np.count_nonzero(mine[names[first[b]:first[b] + sizes[b]]]) for b in others])
        mine[own] = False
        similar = others[both / (sizes[a] + sizes[others] - both) >= threshold]
        if len(similar):
            count[a] += len(similar)
            count[similar] += 1
            if (group[similar] != group[a]).any():
                joined = np.unique(group[np.append(similar, a)])
                group[np.isin(group, joined)] = joined[0]
    return group, count


def link_met(bands: DataFrame, near: DataFrame, bodies: DataFrame, threshold: float) -> DataFrame:
    """Compare all texts that share one of ``bands`` (band, number, text_id, count: how many texts it has).

    A band's texts are dealt to blocks, and each two blocks meet in one task; only texts move, never pairs.
    Returns a, b and partners: text a belongs to the group of b, and was verified as similar to so many texts.
    No pair is counted twice.
    """
    least = least_matches(threshold)

    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_meetings(batches):
            a, b = likely_pairs(table, starts, least)
            order = np.argsort(a, kind="stable")
            a, b, ids = a[order], b[order], table.column("text_id").to_numpy()
            rows = np.union1d(a, b)
            offsets = np.append(np.searchsorted(a, rows), len(a)).astype(np.int32)
            yield pa.record_batch([*(pa.array(table.column(c).to_numpy()[rows]) for c in (*MEETING, "text_id")),
                                   pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids[b]))], names=[*MEETING, "text_id", "partners"])

    def with_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, most=SLICE):
            hashes, rows = Words(texts_of(batch)).ngrams(RUN)
            cuts = np.searchsorted(rows, np.arange(batch.num_rows + 1))
            yield pa.record_batch([batch.column("text_id"), pa.array([np.unique(hashes[i:j]).tobytes() for i, j in zip(cuts, cuts[1:])], pa.binary())],
                                  names=["text_id", "runs"])

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_meetings(batches):
            for i, j in zip(starts, np.append(starts[1:], table.num_rows)):
                part = table.slice(i, j - i)
                ids = part.column("text_id").to_numpy()  # sorted
                partners = [np.searchsorted(ids, np.array(p, np.int64)) for p in part.column("partners").to_pylist()]
                group, count = verified([np.frombuffer(r, np.uint64) for r in part.column("runs").to_pylist()], partners, threshold)
                there = np.flatnonzero(count)
                yield pa.record_batch([pa.array(ids[there]), pa.array(ids[group[there]]), pa.array(count[there])], names=["a", "b", "partners"])

    dealt = (bands.withColumn("blocks", F.expr("CAST(ceil(count / %d) AS int)" % BLOCK))
             .withColumn("block", F.expr("CAST(pmod(xxhash64(text_id), blocks) AS int)"))
             .select("band", "number", "text_id", "block", F.explode(F.expr("sequence(0, blocks - 1)")).alias("other"))
             .select("band", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "number", "text_id")
             .join(near.select("text_id", "signature"), "text_id"))
    pairs = stored(dealt.repartition(*MEETING).sortWithinPartitions(*MEETING, "text_id").mapInArrow(
        likely, "band long, low int, high int, text_id long, partners array<long>"), "pairs")
    runs = bodies.join(pairs.select("text_id"), "text_id", "left_semi").mapInArrow(with_runs, "text_id long, runs binary")
    return stored(pairs.join(runs, "text_id").repartition(*MEETING).sortWithinPartitions(*MEETING, "text_id")
                  .mapInArrow(linked, "a long, b long, partners long"), "links")


def link_similar(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Group ``docs`` (doc_id, text) by similarity: one row for each row with a doc_id.

    Returns doc_id, class_id (the least doc_id of the group) and n_links: the other documents with the
    same words, plus all different texts that are similar to this one. A null, empty or white text is linked to
    nothing. Repeated ids count as one document and keep their rows. Other columns are ignored.
    """
    found = stored(sketches(docs), "sketches")
    texts = found.groupBy("words").agg(F.min(F.struct("doc_id", "signature")).alias("own"), F.count_distinct("doc_id").alias("copies"))
    texts = stored(texts.select("words", F.col("own.doc_id").alias("text_id"), "own.signature", "copies"), "texts")
    bands = texts.select("text_id", F.posexplode(F.array(*[
        F.xxhash64(F.lit(i), F.substring("signature", 4 * BAND * i + 1, 4 * BAND)) for i in range(BANDS)])).alias("number", "band"))
    # similar texts share many bands: of those with the same texts, the first one will do
    members = [F.bit_xor(F.xxhash64("text_id", F.lit(i))).alias(f"members{i}") for i in range(2)]
    shared = (bands.groupBy("number", "band").agg(F.count("*").alias("count"), *members).where("count > 1")
              .groupBy("count", "members0", "members1").agg(F.min(F.struct("number", "band")).alias("first")).select("first.*", "count"))
    met = stored(bands.join(shared, ["number", "band"]), "bands")
    near = stored(texts.join(met, "text_id", "left_semi").select("text_id", "signature"), "near")
    bodies = (docs.select(F.col("doc_id").cast("long").alias("text_id"), "text")
              .join(near.select("text_id"), "text_id", "left_semi").dropDuplicates(["text_id"]))

    links = link_met(met, near, bodies, threshold)
    ends = links.groupBy("a").agg(F.sum("partners").alias("count"))
    groups = groups_of(links.select("a", "b"))
    linked = (texts.join(groups, texts.text_id == groups.node, "left").join(ends, texts.text_id == ends.a, "left")
              .select("words", F.coalesce("group", "text_id").alias("class_id"),
                      (F.col("copies") - 1 + F.coalesce("count", F.lit(0))).alias("n_links")))
    members = found.select("doc_id", "words").join(linked, "words").select("doc_id", "class_id", "n_links")
    alone = docs.select(F.col("doc_id").cast("long").alias("doc_id")).where("doc_id IS NOT NULL").join(
        found.select("doc_id"), "doc_id", "left_anti").select("doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("long").alias("n_links"))
    return members.unionAll(alone)
