"""Queries over a folder of tables: each applies one operator to its whole table.

Every function takes (spark, folder) and returns a DataFrame. Where a reader needs to compare results
rather than texts, ids or files, the query returns digests of the operator's output.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.llm import (
    alignment,
    conversations,
    divergence,
    edit_fingerprints,
    license_scan,
    mixing,
    packing,
    personal_data,
    quality_classifier,
    quality_rules,
    similarity_join,
    token_files,
    word_pieces,
)
from furrow.llm.batches import LARGE_ROWS, stored
from furrow.llm.encoding import read_vocabulary
from furrow.session import new_work_dir, read_table


def _vocabulary(name: str, folder: str | None) -> str:
    return read_vocabulary(os.path.join(folder or os.environ["TOKENIZER_DIR"], name))


def token_file_round_trip(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents to token files and read them back: place, length and checksum of each."""
    path = new_work_dir(spark, "token-files")
    token_files.write_token_files(read_table(spark, root, "documents"), _vocabulary("byte_bpe_50k.json", tokenizer_dir),
                                  path, end_id=2)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens: the place and checksum of each piece."""
    pieces = packing.cut(read_table(spark, root, "documents"), _vocabulary("byte_bpe_50k.json", tokenizer_dir),
                         end_id=0, most=2048)
    return packing.place(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), packing.Capacity(2048)).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def word_piece_round_trip(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode all documents with a word-end vocabulary: digests of ids and decoded text."""
    vocabulary = _vocabulary("word_bpe_49k.json", tokenizer_dir)
    return word_pieces.encode(read_table(spark, root, "documents"), vocabulary, decoded=True).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def edited_document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint every document and its text after a large edit: how alike they are, how alike
    neighbours are, and the group of documents with similar fingerprints."""
    found = stored(edit_fingerprints.compare_with_edits(read_table(spark, root, "documents")).withColumn("edited", F.sha2("edited", 256)), "compared")
    return found.join(edit_fingerprints.group_similar(found), "doc_id", "left").select(
        "doc_id", "n_chars", F.col("edited").alias("edited_sha256"), F.hex("fingerprint").alias("fingerprint"),
        F.hex("edited_fingerprint").alias("edited_fingerprint"), "near_edited", "near_next", "class_id")


def personal_data_report(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts of the basic kinds, their digest, and all spans."""
    found = personal_data.find(read_table(spark, root, "documents").select("doc_id", "text"))
    basic = F.expr("filter(spans, s -> s.kind IN ('email', 'ip', 'card', 'phone'))")
    counts = [F.size(F.expr(f"filter(spans, s -> s.kind = '{kind}')")).cast("long").alias(f"n_{kind}")
              for kind in ("email", "ip", "card", "phone")]
    return found.select("doc_id", "spans", basic.alias("basic"), *counts).select(
        "doc_id", "n_email", "n_ip", "n_card", "n_phone",
        F.sha2(personal_data.joined("basic"), 256).alias("base_sha256"), personal_data.joined("spans").alias("spans"))


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training: a quarter of them, by a checksum of the id."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Score the quality of every document with a classifier trained on labelled ones; a quarter is held out."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    labels = read_table(spark, root, "labels").select("doc_id", "quality").where(~held_out())
    model = quality_classifier.train(docs, labels)
    return quality_classifier.score(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def similar_document_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of similar texts that each document belongs to, and how many links it has."""
    return similarity_join.link_similar(read_table(spark, root, "documents"))


def document_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """The measures of every document, and whether the rules keep it."""
    measured = quality_rules.measure(read_table(spark, root, "documents").select("doc_id", "text"))
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    votes = measured.select(*columns, quality_rules.votes().alias("votes"), quality_rules.failed().alias("base_failed"))
    return quality_rules.judge(stored(votes, "votes")).select(*columns, "base_failed", "kept", "p_good", "votes")


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """The licences that each document names."""
    return license_scan.scan(read_table(spark, root, "documents"))


def rendered_conversations(spark: SparkSession, root: str) -> DataFrame:
    """Every logged conversation that is not the beginning of another, as one text."""
    return conversations.render_maximal(read_table(spark, root, "conversations"))


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes."""
    sized = stored(read_table(spark, root, "documents").select("doc_id", "source", *mixing.measures()), "sizes")
    return mixing.take(sized, mixing.plan(sized)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"))


def source_divergences(spark: SparkSession, root: str) -> DataFrame:
    """How much the sources of each language differ in their words, and which terms set each apart."""
    return divergence.audit(read_table(spark, root, "documents"))


def aligned_tokens(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers align in every document, and how common its links are."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        pieces = f.read()
    blocks = alignment.align(read_table(spark, root, "documents"), _vocabulary("byte_bpe_50k.json", tokenizer_dir), pieces)
    # only digests of the groups are stored
    digest = F.transform("documents", lambda d: d.withField("groups", F.when(d.groups == "", "").otherwise(F.sha2(d.groups, 256))))
    return alignment.weigh_links(stored(blocks.withColumn("documents", digest), "alignment", **LARGE_ROWS)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))
