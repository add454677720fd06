"""Ranked lexical search of a set of queries over all documents.

Every task looks at its documents in blocks.  For each query, the block's documents are
grouped by their presence mask, the bitmap of the query's words that they hold.  No document can
score more than the sum of the best that any of the block makes of the words in its mask.  So masks are
evaluated from the highest such bound down, and the search ends as soon as no remaining mask can
reach the best documents found so far.  Each task hands on its best documents only.

A first pass counts documents, words, and the documents that hold each word of the queries.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from kiln.llm.terms import LETTERS_AND_DIGITS, as_bytes, word_lists
from kiln.sinks.store import stored

TOP = 50
# Documents in a block.
DOCUMENTS = 2048
# Words of queries that are looked for in one pass over the documents, and at a time within it.
PASS_TERMS, BLOCK_TERMS = 500_000, 10_000


@dataclass
class Query:
    """A query by its number in the pass: its words' places in the block's vocabulary, and their weights."""

    number: int
    places: np.ndarray
    weights: np.ndarray


@dataclass
class QueryBlock:
    vocabulary: dict[bytes, int]
    queries: list[Query]


def word_counts(text: bytes) -> Counter:
    counts: Counter = Counter()
    for words in word_lists(text, LETTERS_AND_DIGITS):
        counts.update(words)
    return counts


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        terms = [sorted(word_counts(text.as_py())) for text in batch["text"]]
        yield pa.RecordBatch.from_arrays([batch["item_id"], pa.array(terms, pa.list_(pa.binary()))], ["item_id", "terms"])


def statistics(texts: DataFrame, vocabulary: frozenset[bytes]) -> tuple[int, int, dict[bytes, int]]:
    """Documents with a word, words of all documents, and the documents that hold each word of ``vocabulary``."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = words = 0
        holding: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                own = word_counts(text.as_py())
                documents += bool(own)
                words += own.total()
                holding.update(vocabulary & own.keys())
        columns = [pa.array([None, *holding], pa.binary()), pa.array([documents, *holding.values()], pa.int64()), pa.array([words] + [0] * len(holding), pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["term", "documents", "words"])

    found = texts.select("text").mapInArrow(counted, "term binary, documents long, words long")
    rows = found.groupBy("term").agg(F.sum("documents").alias("documents"), F.sum("words").alias("words")).collect()
    by_term = {None if r.term is None else bytes(r.term): r for r in rows}
    whole = by_term.pop(None, None)
    return (whole.documents, whole.words, {t: r.documents for t, r in by_term.items()}) if whole else (0, 0, {})


def query_blocks(queries: list[list[bytes]], documents: int, holding: dict[bytes, int]) -> list[QueryBlock]:
    """``queries`` with the weights of their words, in blocks of a bounded vocabulary; words in no document are left out."""
    blocks = [QueryBlock({}, [])]
    for number, terms in enumerate(queries):
        terms = [t for t in terms if t in holding]
        if len(blocks[-1].vocabulary) + len(terms) > BLOCK_TERMS and blocks[-1].queries:
            blocks.append(QueryBlock({}, []))
        places = [blocks[-1].vocabulary.setdefault(t, len(blocks[-1].vocabulary)) for t in terms]
        weights = [floor(1000 * log((2 * documents + 2) / (2 * holding[t] + 1))) for t in terms]
        if terms:
            blocks[-1].queries.append(Query(number, np.array(places), np.array(weights, np.int64)))
    return blocks


def impacts(counts: list[Counter], measures: list[int], vocabulary: dict[bytes, int]) -> np.ndarray:
    """What each word of ``vocabulary`` makes of each document, before its weight; 0 where it is missing."""
    found = [(vocabulary[t], at, own[t]) for at, own in enumerate(counts) for t in vocabulary.keys() & own.keys()]
    out = np.zeros((len(vocabulary), len(counts)), np.int32)
    if found:
        place, at, n = np.array(found, np.int64).T
        out[place, at] = (1_000_000_000 * n) // (1000 * n + 20 * np.array(measures, np.int64)[at])
    return out


def masks(own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct presence masks among the columns of ``own``, as rows of bits, and the mask of each column."""
    packed = np.packbits(own > 0, axis=0).T
    width = 8 * ceil(packed.shape[1] / 8)
    rows = np.zeros((len(packed), width), np.uint8)
    rows[:, : packed.shape[1]] = packed
    keys = rows.view(np.uint64 if width == 8 else f"V{width}").ravel()
    _, first, group = np.unique(keys, return_index=True, return_inverse=True)
    return np.unpackbits(rows[first], axis=1)[:, : len(own)], group


class Best:
    """The best documents of one query so far: highest score first, equal ones by name, those without a name last."""

    def __init__(self, top: int):
        self.top = top
        self.found: list[tuple[int, bool, object]] = []

    @property
    def least(self) -> int:
        """The score that a document needs at least to get in."""
        return -self.found[-1][0] if len(self.found) == self.top else 1

    def add(self, scores: np.ndarray, names: list) -> None:
        good = np.flatnonzero(scores >= self.least)
        new = [(-int(scores[i]), names[i] is None, names[i]) for i in good]
        self.found = sorted(self.found + new, key=lambda f: (f[0], f[1], 0 if f[1] else f[2]))[: self.top]


def evaluate(query: Query, table: np.ndarray, names: list, best: Best) -> None:
    """Add the block's documents that belong to the query's best, masks with the highest bound first."""
    own = table[query.places]
    bits, group = masks(own)
    bounds = (bits @ (query.weights * own.max(axis=1)))[group]
    order = np.argsort(-bounds, kind="stable")
    at, size = 0, best.top
    while at < len(order) and bounds[order[at]] >= best.least:
        some = order[at : at + size]
        best.add(query.weights @ own[:, some], [names[i] for i in some])
        at, size = at + size, 2 * size


def _ranked(docs: DataFrame, queries: list[list[bytes]], top: int) -> DataFrame:
    """number, doc_id and score of every task's best documents for each of ``queries``."""
    documents, words, holding = statistics(docs, frozenset(t for terms in queries for t in terms))
    blocks = query_blocks(queries, documents, holding)
    name_type = to_arrow_type(docs.schema["doc_id"].dataType)

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {query.number: Best(top) for block in blocks for query in block.queries}
        for batch in batches:
            for start in range(0, len(batch), DOCUMENTS):
                part = batch.slice(start, DOCUMENTS)
                names, counts = part["doc_id"].to_pylist(), [word_counts(text.as_py()) for text in part["text"]]
                measures = [50 + 50 * own.total() * documents // words for own in counts]
                for block in blocks:
                    table = impacts(counts, measures, block.vocabulary)
                    for query in block.queries:
                        evaluate(query, table, names, best[query.number])
        rows = [(number, name, -score) for number, own in best.items() for score, _, name in own.found]
        if rows:
            kinds = [pa.int64(), name_type, pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], ["number", "doc_id", "score"])

    return docs.mapInArrow(searched, f"number long, doc_id {docs.schema['doc_id'].dataType.simpleString()}, score long")


def search(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` highest-scoring documents for the text of each item.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and ``text``; other columns are
    ignored.  Words are runs of letters, digits and code points beyond ASCII.  A word weighs the more the
    fewer documents hold it, and counts the more the oftener a document has it for its length.
    Returns item_id, rank (from 1), doc_id and score; equal scores go by doc_id, NULL last.
    Documents with score 0 are never listed; a NULL or empty text has no words.  Rows that repeat
    an item or a document count as items and documents of their own.

    Queries are handled in passes of about ``PASS_TERMS`` words, each over all documents.
    """
    texts = docs.select("doc_id", as_bytes("text").alias("text"))
    kind = items.schema["item_id"].dataType.simpleString()
    wanted = items.select("item_id", as_bytes("text").alias("text")).mapInArrow(_query_terms, f"item_id {kind}, terms array<binary>")
    wanted = stored(wanted.withColumn("part", F.monotonically_increasing_id()), "queries")
    passes = max(1, ceil((wanted.agg(F.sum(F.size("terms"))).first()[0] or 0) / PASS_TERMS))
    found = None
    for n in range(passes):
        rows = wanted.where(F.pmod(F.xxhash64("part"), F.lit(passes)) == n).orderBy("part").collect()
        ranked = _ranked(texts, [[bytes(t) for t in r.terms] for r in rows], top)
        names = docs.sparkSession.createDataFrame([(i, r.item_id) for i, r in enumerate(rows)], f"number long, item_id {kind}")
        best_first = Window.partitionBy("number").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        placed = ranked.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= top)
        named = placed.join(names, "number").select("item_id", "rank", "doc_id", "score")
        found = named if found is None else found.union(named)
    return found
