"""Prepares a text corpus for training: filter, remove near copies and personal data, pack.

``STAGES`` names each stage and its function of (spark, docs, folder). Every stage gets all that the
one before it kept. All but the last return the columns of the ``documents`` table; the last returns
where each piece of a document lies in the training sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.llm import packing, personal_data, quality_classifier, quality_rules, similarity_join
from furrow.llm.batches import stored
from furrow.llm.encoding import read_vocabulary
from furrow.session import read_table


def drop_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the weakly supervised quality rules reject."""
    return quality_rules.keep_good(docs)


def drop_by_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a quality score under 0.7, by a classifier trained on the folder's labelled documents."""
    model = quality_classifier.train(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
    rows = docs.select(F.struct("*").alias("row"), "text")
    return quality_classifier.score(rows, model).where("score >= 0.7").select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of similar texts: the one with the least doc_id; a row without an id only if none has one.

    ``docs`` is a stored table, so that its rows keep their numbers. Texts without a word are alone.
    """
    rows = docs.select("*", F.monotonically_increasing_id().alias("_row"))
    groups = similarity_join.link_similar(rows.select(F.col("_row").alias("doc_id"), "text")).select(F.col("doc_id").alias("_row"), "class_id")
    members = rows.select("_row", "doc_id").join(groups, "_row")
    # only groups of several rows lose any
    kept = members.groupBy("class_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).alias("first"), F.count("*").alias("n")).where("n > 1")
    others = members.join(kept, "class_id").where("_row <> first._row").select("_row")
    return rows.join(others, "_row", "left_anti").select(*docs.columns)


def remove_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by markers, and count their characters anew."""
    clean = personal_data.remove(docs)
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns) if "n_chars" in docs.columns else clean


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 2,048 tokens; returns the ids and the place of each piece."""
    vocabulary = read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return packing.place(packing.cut(docs, vocabulary, end_id=0, most=2048), packing.Capacity(2048))


STAGES = [
    ("quality rules", drop_by_rules),
    ("quality classifier", drop_by_classifier),
    ("near copies", drop_near_copies),
    ("personal data", remove_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; what each returns is written before the next one reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
