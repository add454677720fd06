"""How far the sources of a language differ in the words they use.

Every source of a language is a row of a large table of word probabilities, and each
pair of rows is compared over all words.  The comparisons form a cube: a task owns the
cell of one block of sources, another block of sources and one block of words.  It gets
just those slices of the table, sums the differences of its pairs over its words, and the
partial sums are added up along the words.  So neither all words of a source nor all
sources of a language ever meet in one task.

A word counts if enough documents of its language hold it.  Probabilities are smoothed, in
billionths, and exact: they are whole numbers throughout.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kiln.llm.terms import LETTERS, as_bytes, word_lists
from kiln.sinks.store import stored

# Documents of a language that hold a word at least, and what is added to every count.
LEAST_DOCUMENTS = 30
SMOOTHING = 5
# Words reported for each source.
TOP_TERMS = 50
# Sources and words in a block, about.
SOURCES, TERMS = 16, 4096
# Words whose counts a task holds before it hands them on.
HELD = 300_000

COUNTED = "lang string, source string, term binary, n long, documents long"


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each word per source, and documents that hold it, added up in the task."""
    held: dict[tuple[str, str], tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))

    def handed_on() -> Iterator[pa.RecordBatch]:
        for (lang, source), (occurrences, documents) in held.items():
            n = len(occurrences)
            columns = [[lang] * n, [source] * n, list(occurrences), list(occurrences.values()), [documents[t] for t in occurrences]]
            kinds = [pa.string(), pa.string(), pa.binary(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["lang", "source", "term", "n", "documents"])
        held.clear()

    for batch in batches:
        for lang, source, text in zip(*(batch[c] for c in ("lang", "source", "text")), strict=True):
            occurrences, documents = held[lang.as_py(), source.as_py()]
            own: set[bytes] = set()
            for words in word_lists(text.as_py(), LETTERS):
                occurrences.update(words)
                own.update(words)
            documents.update(own)
        if sum(len(o) for o, _ in held.values()) > HELD:
            yield from handed_on()
    yield from handed_on()


def kept_terms(docs: DataFrame, least_documents: int) -> DataFrame:
    """lang, source, term and n for every word that enough documents of its language hold, with
    ``lang_n``, its occurrences in the language, and ``first``, true in one row per word of a language."""
    counts = docs.mapInArrow(_counted, COUNTED)
    # Dealt by word once: the sums per source and per language then stay within their tasks.
    summed = counts.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
    word = Window.partitionBy("lang", "term")
    placed = summed.select(
        "lang",
        "source",
        F.col("term").cast("string").alias("term"),
        "n",
        F.sum("documents").over(word).alias("documents"),
        F.sum("n").over(word).alias("lang_n"),
        (F.min("source").over(word) == F.col("source")).alias("first"),
    )
    return placed.where(F.col("documents") >= least_documents).drop("documents")


def probability(n: str, total: str) -> Column:
    """The smoothed probability in billionths, from 1, of a word with ``n`` of ``total`` occurrences; ``terms`` is the number of words.

    Decimals keep the product exact for any count."""
    return F.expr(f"1 + (1000000000BD * ({n} + {SMOOTHING})) div ({total} + {SMOOTHING} * terms)")


CELL = ["lang", "row_block", "column_block", "term_block"]
PARTIAL = "lang string, source string, item string, part long, seen long, rest long, terms long"


def _cell(cell: pa.Table) -> pa.Table:
    """The differences of the cell's pairs over its words.

    Rows without a term give each source's probability of a word it doesn't use.  ``seen`` counts the
    cell's words, ``rest`` is what any word that none of its sources uses adds to a pair."""
    terms = cell["term"].combine_chunks().dictionary_encode()
    place = terms.indices.fill_null(-1).to_numpy(zero_copy_only=False)
    sources = cell["source"].combine_chunks().dictionary_encode()
    names, row = sources.dictionary.to_pylist(), sources.indices.to_numpy(zero_copy_only=False)
    p, block = cell["p"].to_numpy(), cell["block"].to_numpy()
    base, blocks = np.zeros(len(names), np.int64), np.zeros(len(names), np.int64)
    base[row[place < 0]] = p[place < 0]
    blocks[row] = block
    table = np.repeat(base[:, None], len(terms.dictionary), axis=1)
    table[row[place >= 0], place[place >= 0]] = p[place >= 0]
    across = cell["row_block"][0].as_py() != cell["column_block"][0].as_py()
    out: dict[str, list] = {c: [] for c in ("source", "item", "part", "rest")}
    for one, name in enumerate(names):
        others = np.flatnonzero(blocks > blocks[one]) if across else np.arange(one + 1, len(names))
        out["source"] += [name] * len(others)
        out["item"] += [names[i] for i in others]
        out["part"] += np.abs(table[others] - table[one]).sum(axis=1).tolist()
        out["rest"] += np.abs(base[others] - base[one]).tolist()
    n = len(out["source"])
    columns = [[cell["lang"][0].as_py()] * n, out["source"], out["item"], out["part"], [table.shape[1]] * n, out["rest"], [cell["terms"][0].as_py()] * n]
    kinds = [pa.string()] * 3 + [pa.int64()] * 4
    return pa.table([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["lang", "source", "item", "part", "seen", "rest", "terms"])


def pair_divergences(kept: DataFrame, groups: DataFrame) -> DataFrame:
    """lang, source, item and value for each ordered pair of sources of a language.

    ``groups`` has lang, source, ``total`` (occurrences of its kept words), ``terms`` (kept words of the
    language) and ``sources`` (sources of the language)."""
    source_blocks = F.ceil(F.col("sources") / SOURCES)
    term_blocks = F.greatest(F.ceil(F.col("terms") / TERMS), F.lit(1))
    placed = groups.withColumns({"blocks": source_blocks, "term_blocks": term_blocks, "block": F.pmod(F.xxhash64("source"), source_blocks)})
    used = kept.join(placed, ["lang", "source"]).select(
        "lang", "source", "term", probability("n", "total").alias("p"), "terms", "block", "blocks", F.pmod(F.xxhash64("term"), "term_blocks").alias("term_block")
    )
    unused = placed.select(
        "lang",
        "source",
        F.lit(None).cast("string").alias("term"),
        F.when(F.col("terms") > 0, probability("0", "total")).otherwise(0).alias("p"),
        "terms",
        "block",
        "blocks",
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("term_blocks") - 1)).alias("term_block"),
    )
    slices = used.union(unused).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    cells = slices.select(
        "lang", F.least("block", "other").alias("row_block"), F.greatest("block", "other").alias("column_block"), "term_block", "source", "term", "p", "terms", "block"
    )
    parts = cells.groupBy(*CELL).applyInArrow(_cell, PARTIAL)
    value = F.sum("part") + (F.max("terms") - F.sum("seen")) * F.max("rest")
    # Cells name a pair in either order.
    pair = [F.col("lang"), F.least("source", "item").alias("source"), F.greatest("source", "item").alias("item")]
    pairs = stored(parts.groupBy(*pair).agg(value.alias("value")), "pairs")
    return pairs.union(pairs.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value"))


def source_divergences(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """How far each source of a language is from every other, and which words set it apart.

    ``docs`` needs ``text``, ``lang`` and ``source``; other columns are ignored, and NULL counts as
    empty text in all three.  Words are runs of letters and code points beyond ASCII; those
    in at least ``least_documents`` documents of their language count.  Returns lang, source, part, item,
    value and rank, largest value first, equal ones by item:

    * part ``pair``: item is another source, value the sum of the differences of all words'
      probabilities, in billionths; 0 in a language where no word counts;
    * part ``term``: item is a word that the source uses more than its language does, value the
      difference, for the first ``top_terms`` words.

    A source whose texts hold no word is compared too.  An empty table gives an empty result.
    """
    named = {c: F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("lang", "source")}
    docs = docs.select(*[c.alias(n) for n, c in named.items()], as_bytes("text").alias("text"))
    kept = stored(kept_terms(docs, least_documents), "terms")
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    langs = kept.groupBy("lang").agg(F.count_if("first").alias("terms"), F.sum("n").alias("lang_total"))
    sources = docs.groupBy("lang", "source").count().drop("count")
    sizes = sources.groupBy("lang").agg(F.count("*").alias("sources"))
    groups = sources.join(totals, ["lang", "source"], "left").join(langs, "lang", "left").join(sizes, "lang")
    groups = stored(groups.fillna(0, ["total", "terms", "lang_total"]), "groups")

    pairs = pair_divergences(kept, groups).withColumn("part", F.lit("pair"))
    higher = kept.join(groups, ["lang", "source"]).select(
        "lang", "source", F.col("term").alias("item"), (probability("n", "total") - probability("lang_n", "lang_total")).alias("value"), F.lit("term").alias("part")
    )
    best_first = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    terms = higher.where("value > 0").withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= top_terms)
    ranked = pairs.withColumn("rank", F.row_number().over(best_first)).unionByName(terms)
    return ranked.select("lang", "source", "part", "item", "value", "rank")
