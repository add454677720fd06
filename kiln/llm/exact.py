"""Exact deduplication by content-defined chunk recipes.

A text is cut into chunks at places that its own characters choose.  Each chunk
gets an identifier, the head of its SHA-256 digest, and a dictionary of all
distinct chunks verifies that no two chunks share one.  Texts are then equal
when their recipes, the ordered lists of identifiers, are equal.  Every text is
read once, where it lies; only digests are ever shuffled.

White space does not count: texts that differ only in space, tab, line feed,
vertical tab, form feed or carriage return are equal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiln.sinks.store import stored

# Cut behind the first comma, full stop or similar mark after 500 characters, or
# after 4,000 characters where no mark comes.
CHUNK = r"(?s).{500,4000}?[.,;:!?。、，]|.{1,4000}"
# Bytes of a digest that serve as a chunk's identifier: 96 bits.
ID_BYTES = 12
SPACES = (" ", "\t", "\n", "\x0b", "\x0c", "\r")


def without_spaces(text: Column) -> Column:
    """``text`` without its white space; NULL counts as empty."""
    out = F.coalesce(text, F.lit(""))
    for space in SPACES:
        out = F.replace(out, F.lit(space), F.lit(""))
    return out


def recipes(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, n_chars (code points of the original text), text_sha256 of the
    text without white space, and ``chunks``, the digests of its chunks in order."""
    bare = docs.select(
        "doc_id", F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("n_chars"), without_spaces(F.col("text")).alias("bare")
    )
    chunks = F.transform(F.regexp_extract_all("bare", F.lit(CHUNK), F.lit(0)), lambda c: F.unhex(F.sha2(c, 256)))
    return bare.select("doc_id", "n_chars", F.sha2("bare", 256).alias("text_sha256"), chunks.alias("chunks"))


def identifiers_clash(cut: DataFrame, id_bytes: int) -> bool:
    """Whether two different chunks share their first ``id_bytes`` digest bytes."""
    chunk = cut.select(F.explode("chunks").alias("digest"))
    dictionary = chunk.groupBy(F.substring("digest", 1, id_bytes).alias("id")).agg(F.min("digest").alias("low"), F.max("digest").alias("high"))
    return not dictionary.where("low <> high").isEmpty()


def exact_duplicates(docs: DataFrame, id_bytes: int = ID_BYTES) -> DataFrame:
    """One row per document, saying which of its equal texts stays.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    doc_id, keep_id, group_size, kept and text_sha256.  The row with the most code
    points in its original text stays, then the smallest doc_id.  NULL and blank
    texts equal the empty text.  Rows that repeat a doc_id are counted one by one and
    share their fate.  An empty table gives an empty result.
    """
    cut = stored(recipes(docs), "recipes")
    recipe = F.col("chunks")
    if not identifiers_clash(cut, id_bytes):
        recipe = F.transform(recipe, lambda digest: F.substring(digest, 1, id_bytes))
    listed = cut.select("doc_id", "n_chars", "text_sha256", recipe.alias("recipe"))
    # Partial aggregation leaves one row per task of even the largest group.
    groups = listed.groupBy("recipe").agg(
        F.min(F.struct((-F.col("n_chars")).alias("shortness"), "doc_id")).alias("best"), F.count("*").alias("group_size")
    )
    keep = groups.select(F.col("recipe").alias("of"), F.col("best.doc_id").alias("keep_id"), "group_size")
    return listed.join(keep, F.col("recipe") == F.col("of")).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )
