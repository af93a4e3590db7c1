"""Compares the word use of all sources of a language with each other.

A source's share of a term is smoothed and counted in billionths, so that all arithmetic is on whole numbers.
Two sources differ in a term by (p - q)² / (p + q), and as a whole by the sum over all terms.

Every pair of sources needs every term, which no task could hold. The work is a cube: sources are dealt to
blocks on two axes and terms to blocks on the third. A task owns one cell: two blocks of sources and one of
terms. Shares are copied to each cell that needs them; a cell gives a partial sum for each of its pairs, and
these are added up along the terms.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from furrow.llm.batches import stored, text_slices, texts_of

ONE = 1_000_000_000  # the sum of all shares
LEAST_DOCS = 10
TOP = 10
SOURCES, TERMS = 32, 4096  # in a block, on average
SLICE = 32 << 20
# Letters of terms are A-Z, a-z and all beyond ASCII; capitals of ASCII become small, the rest parts terms.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def terms(texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
    """The terms of an array of texts in order, and the row of each."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    data = bytes(memoryview(texts.buffers()[2] or b"")[offsets[0]:offsets[-1]]).translate(_LETTERS)
    spaced = pa.StringArray.from_buffers(len(texts), pa.py_buffer(offsets - offsets[0]), pa.py_buffer(data))
    lists = pc.ascii_split_whitespace(spaced)
    rows, found = lists.value_parent_indices().to_numpy(), lists.flatten()
    filled = pc.not_equal(found, "")
    return rows[filled.to_numpy(zero_copy_only=False)], found.filter(filled).dictionary_encode()


def term_counts(docs: DataFrame) -> DataFrame:
    """How often each source of a language uses each term, and in how many documents: lang, source, term, uses, docs.

    All counts of a term meet in one partition, so that sums over its sources need no further shuffle.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, most=SLICE):
            rows, words = terms(texts_of(batch))
            if not len(rows):
                continue
            lang, source = (batch.column(c).dictionary_encode() for c in ("lang", "source"))
            group = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
            size = len(words.dictionary)
            in_doc, uses = np.unique(rows.astype(np.int64) * size + words.indices.to_numpy(), return_counts=True)
            keys, place = np.unique(group[in_doc // size] * size + in_doc % size, return_inverse=True)
            group, term = np.divmod(keys, size)
            yield pa.record_batch([
                lang.dictionary.take(pa.array(group // len(source.dictionary))), source.dictionary.take(pa.array(group % len(source.dictionary))),
                words.dictionary.take(pa.array(term)), pa.array(np.bincount(place, uses).astype(np.int64)), pa.array(np.bincount(place))],
                names=["lang", "source", "term", "uses", "docs"])

    return (docs.mapInArrow(counted, "lang string, source string, term string, uses long, docs long")
            .repartition("lang", "term").groupBy("lang", "source", "term").agg(F.sum("uses").alias("uses"), F.sum("docs").alias("docs")))


def share(uses: str, words: str, kinds: str) -> Column:
    """The share of a term in billionths, plus one: of ``words`` uses of ``kinds`` terms, each counted two more."""
    return F.expr(f"1 + ({ONE} * CAST({uses} + 2 AS decimal(28, 0))) div greatest(CAST({words} + 2 * {kinds} AS decimal(28, 0)), 1)")


def shares(docs: DataFrame, least_docs: int = LEAST_DOCS) -> tuple[DataFrame, DataFrame]:
    """The groups of ``docs`` (lang, source, text), and the share of each term that they use.

    Groups have lang, source, kinds (the number of kept terms of the language) and none (the share of a term
    that the group never uses); terms have lang, source, term, p, q, the share in the whole language, and first,
    which marks one of a term's sources.
    """
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    term = Window.partitionBy("lang", "term")
    used = stored(term_counts(docs).select(
        "lang", "source", "term", "uses", F.sum("docs").over(term).alias("docs"), F.sum("uses").over(term).alias("all_uses"),
        (F.min("source").over(term) == F.col("source")).alias("first")).where(F.col("docs") >= least_docs).drop("docs"), "terms")
    languages = used.groupBy("lang").agg(F.count_if("first").alias("kinds"), F.sum("uses").alias("all_words"))
    groups = stored(docs.select("lang", "source").distinct().join(languages, "lang", "left")
                    .join(used.groupBy("lang", "source").agg(F.sum("uses").alias("words")), ["lang", "source"], "left")
                    .na.fill(0, ["kinds", "all_words", "words"]), "groups")
    found = used.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", "first", share("uses", "words", "kinds").alias("p"), share("all_uses", "all_words", "kinds").alias("q"))
    return groups.select("lang", "source", "kinds", share("0", "words", "kinds").alias("none")), stored(found, "shares")


def cell_sums(cell: pa.Table) -> pa.Table:
    """The partial divergences of all pairs of sources that meet in a cell.

    A row without a term stands for its source's share of the terms that it never uses, and tells how many
    terms the block has. In a cell of two different blocks, only sources of different blocks meet.
    """
    source = cell["source"].combine_chunks().dictionary_encode()
    at, p = source.indices.to_numpy(), cell["p"].to_numpy()
    head = cell["term"].is_null().to_numpy()
    none, block = np.zeros(len(source.dictionary), np.int64), np.zeros(len(source.dictionary), np.int64)
    none[at[head]], block[at[head]] = p[head], cell["block"].to_numpy()[head]
    term = cell["term"].combine_chunks().dictionary_encode()
    table = np.repeat(none[:, None], len(term.dictionary), axis=1)
    table[at[~head], term.indices.drop_null().to_numpy()] = p[~head]
    # terms that no source here uses are all alike
    unseen = int(cell["kinds"].to_numpy()[head][0]) - len(term.dictionary)
    apart = cell["low"][0].as_py() != cell["high"][0].as_py()
    found = []
    for i in range(len(none) - 1):
        others = i + 1 + np.flatnonzero((block[i + 1:] != block[i]) | (not apart))
        difference = lambda x, y: (x - y) ** 2 // (x + y)
        value = difference(table[others], table[i]).sum(axis=1) + unseen * difference(none[others], none[i])
        found.append((np.full(len(others), i), others, value))
    a, b, value = (np.concatenate([np.zeros(0, np.int64), *(f[k] for f in found)]) for k in range(3))
    names = source.dictionary
    return pa.table({"lang": pa.repeat(cell["lang"][0], len(a)), "a": names.take(pa.array(a)), "b": names.take(pa.array(b)), "value": value})


def pair_divergences(groups: DataFrame, found: DataFrame) -> DataFrame:
    """The divergence of each two sources of a language: lang, source, item (the other source) and value, both ways round."""
    axes = groups.groupBy("lang").agg(F.ceil(F.count("*") / SOURCES).alias("source_blocks"),
                                      F.greatest(F.lit(1), F.ceil(F.max("kinds") / TERMS)).alias("term_blocks"))
    block, part = F.expr("pmod(xxhash64(source), source_blocks)").alias("block"), F.expr("pmod(xxhash64(term), term_blocks)").alias("part")
    sizes = found.where("first").join(axes, "lang").groupBy("lang", part).agg(F.count("*").alias("kinds"))
    heads = (groups.drop("kinds").join(axes, "lang")
             .select("lang", "source", F.lit(None).cast("string").alias("term"), F.col("none").alias("p"), "source_blocks", block,
                     F.explode(F.expr("sequence(0L, term_blocks - 1)")).alias("part"))
             .join(sizes, ["lang", "part"], "left").na.fill(0, ["kinds"]))
    slices = found.join(axes, "lang").select("lang", "source", "term", "p", "source_blocks", block, part, F.lit(0).cast("long").alias("kinds"))
    cells = (slices.unionByName(heads).withColumn("other", F.explode(F.expr("sequence(0L, source_blocks - 1)")))
             .select("lang", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "part", "source", "term", "p", "block", "kinds"))
    sums = (cells.groupBy("lang", "low", "high", "part").applyInArrow(cell_sums, "lang string, a string, b string, value long")
            .groupBy("lang", F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(F.sum("value").alias("value")))
    return sums.select("lang", F.inline(F.expr("array(struct(a AS source, b AS item), struct(b AS source, a AS item))")), "value")


def ranked(found: DataFrame) -> DataFrame:
    """Number the items of each source by falling value, then by name."""
    order = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    return found.withColumn("rank", F.row_number().over(order))


def audit(docs: DataFrame, least_docs: int = LEAST_DOCS, top: int = TOP) -> DataFrame:
    """How much the sources of each language differ, and by which terms each stands out.

    ``docs`` has lang, source and text; other columns are ignored, and a null in these is an empty text.
    Only terms in at least ``least_docs`` documents of a language count; repeated rows are documents of their
    own. Returns lang, source, part, item, value and rank: in part 'pair', the divergence from each other source
    of the language (0 if no term counts); in part 'term', the ``top`` terms that the source uses more than the
    language does. A source without terms still has its pairs. An empty table gives an empty one.
    """
    groups, found = shares(docs, least_docs)
    above = found.where("p > q").select("lang", "source", F.col("term").alias("item"), F.expr("(p - q) * (p - q) div (p + q)").alias("value"))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return (ranked(pair_divergences(groups, found)).withColumn("part", F.lit("pair")).select(*columns)
            .unionAll(ranked(above).where(F.col("rank") <= top).withColumn("part", F.lit("term")).select(*columns)))
