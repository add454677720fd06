"""Jobs over the corpus tables.

Each function takes a Spark session and the folder that holds the tables and returns
the job's whole result.  ``documents`` holds doc_id, text, lang and source; ``pages`` holds
page_id, url and html; ``conversations`` holds conv_id, turn, role and text.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm import chat, contamination, divergence, exact, fingerprints, language, mixing, near, packing, pages, search, sharding, urls
from kiln.sources.tables import table_path

TOKENIZER_FILE = "word_bpe_49k.json"
# Of four parts of the documents, the one that is never learned from.
PARTS, HELD_OUT = 4, 2
# The mixture: crawled sources against edited ones, then languages, then sources alike.
CRAWLED = [f"src{i}" for i in range(10)]
MIXTURE = {"domain": {"crawled": 0.6, "edited": 0.4}, "lang": {"en": 0.4, "de": 0.2, "fr": 0.2, "es": 0.2}, "source": {}}


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def tokenizer_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which of each group of equal texts stays, white space aside."""
    return exact.exact_duplicates(read(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences, with a checksum of its tokens."""
    return packing.pack(read(spark, tables_dir, "documents"), tokenizer_path(), checksums=True)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % PARTS == HELD_OUT
    profiles = language.fit_profiles(docs.where(~held_out))
    return language.predict(docs.select("doc_id", "text"), profiles).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85 of 100 three-word shingles."""
    return near.near_duplicates(read(spark, tables_dir, "documents"), words=3, similarity=0.85)


def mixture_levels(docs: DataFrame) -> dict:
    domain = F.when(docs["source"].isin(CRAWLED), "crawled").when(docs["source"].isNotNull(), "edited")
    return {"domain": domain, "lang": docs["lang"], "source": docs["source"]}


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each document goes into a mixture of half the corpus's size."""
    docs = read(spark, tables_dir, "documents")
    return mixing.mix(docs, mixture_levels(docs), MIXTURE, share=0.5, epochs=2, seed=1)


# Address rules of the crawl: host with subdomains, start of the path, verdict.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The longest fitting address rule of every page and its verdict."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return urls.judge_urls(read(spark, tables_dir, "pages"), rules)


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forty shards of nearly equal bytes that keep equal texts together."""
    columns = ["doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")]
    return sharding.shard_documents(read(spark, tables_dir, "documents")).select(*columns)


def article_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return pages.extract(read(spark, tables_dir, "pages"))


def version_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents, compared with an edited version and with the next document."""
    return fingerprints.compare_versions(read(spark, tables_dir, "documents"))


def chat_turns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All conversations with their roles repaired, rendered turn by turn."""
    return chat.format_chats(read(spark, tables_dir, "conversations"))


def source_divergences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and which words set each apart."""
    return divergence.source_divergences(read(spark, tables_dir, "documents"))


def ranked_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifty best documents for the text of every benchmark item."""
    return search.search(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold passages of which benchmark items, and how many of their words those are."""
    return contamination.contamination(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
