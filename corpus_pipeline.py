"""From raw documents to packed training sequences.

Each stage takes what the one before it kept, and its result is written before the next
one reads it: documents in no known language go, then exact copies, then all but one of
each group of near copies; the rest is mixed to target weights and packed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm import exact, language, mixing, near, packing
from kiln.llm.queries import MIXTURE, mixture_levels, read, tokenizer_path
from kiln.llm.workers import small_batches
from kiln.operators.keys import measure
from kiln.sinks.store import stored

# The part of all words that the mixture takes.
MIXTURE_SHARE = 0.8
# Bytes for words in each worker that packs; executors hold memory of the earlier stages too.
WORD_MEMORY = 60_000_000


def kept_of(docs: DataFrame, own: Column, judge: Callable[[DataFrame], DataFrame], kept: str) -> DataFrame:
    """``docs`` but for the rows that ``judge`` does not keep; texts move only if the dropped ones are too many to broadcast.

    Each row is judged by itself: ``own`` tells rows apart that share a doc_id or have none.  Of
    equals the one with the smallest doc_id comes first, and those without a doc_id last."""
    rows = docs.withColumn("_row", F.struct(F.col("doc_id").isNull().alias("missing"), F.col("doc_id").alias("id"), own.alias("own")))
    judged = judge(rows.withColumn("doc_id", F.col("_row")).drop("_row"))
    dropped = judged.where(~F.expr(kept)).select(F.col("doc_id").alias("_row"))
    return rows.join(measure(dropped).joinable(), "_row", "left_anti").select(docs.columns)


def one_of_each(docs: DataFrame, judge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``docs`` without the rows that ``judge`` finds to be copies of a kept one."""
    rows = stored(docs.withColumn("_number", F.monotonically_increasing_id()), "rows")
    return kept_of(rows, F.col("_number"), judge, "kept").select(docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in one of the labelled languages, with ``lang`` as found in the text.

    Every labelled document teaches both what its language looks like and how well a text in it scores.
    Without any labelled document no language can be told, and all documents stay as they are."""
    with small_batches(spark):
        profiles = language.fit_profiles(docs, fit_docs=None)
        if not profiles:
            return docs
        least = language.least_scores(docs)
    found = language.predict(docs, profiles, least).where(F.col("lang_pred") != language.UNKNOWN)
    return found.withColumn("lang", F.col("lang_pred")).select(docs.columns)


def exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return one_of_each(docs, exact.exact_duplicates)


def near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    with small_batches(spark):
        return one_of_each(docs, near.near_duplicates)


def mixture(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents chosen so that domains, languages and sources come near their target weights."""

    def judge(rows: DataFrame) -> DataFrame:
        return mixing.mix(rows, mixture_levels(rows), MIXTURE, share=MIXTURE_SHARE, seed=1)

    # No two texts are equal here, and unlike a row's number a text's hash does not depend on how the table is stored.
    return kept_of(docs, F.xxhash64("text"), judge, "copies > 0")


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of all documents in training sequences."""
    with small_batches(spark):
        return stored(packing.pack(docs, tokenizer_path(), memory=WORD_MEMORY), "sequences")


STAGES = [
    ("language", known_language),
    ("exact duplicates", exact_copies),
    ("near duplicates", near_copies),
    ("mixture", mixture),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The packed sequences of the ``documents`` table in ``tables_dir``."""
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
