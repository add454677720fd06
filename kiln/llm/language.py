"""Language identification by rank-order profiles.

A language's profile is the list of its most frequent letter n-grams.  A document
is compared by the out-of-place distance: each of its own most frequent n-grams
adds the difference between its rank there and its rank in the profile, or the
profile's length where the profile lacks it.  The nearest profile wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kiln.llm.workers import give_back, giving_back

# N-grams kept per profile, and the longest n-gram.
PROFILE = 300
LONGEST = 3
# About this many labelled documents of each language are read to fit its profile.
FIT_DOCS = 2000
UNKNOWN = "und"
# A text is in a known language if it scores LENIENCE times what all but RARE of the labelled
# beginnings with about as many n-grams reach.  Fewer than ENOUGH of them teach nothing.
STARTS = (3, 6, 12, 25, 50, 100, 200, 400)
LENIENCE, RARE, ENOUGH = 0.8, 0.01, 50
# Levels that there can be: bits of a number of n-grams.
LEVELS = 64
# Characters handled at once, so that memory stays bounded for any length of text.
BLOCK = 1 << 20
# Stands for whatever lies between two runs of letters.
GAP = np.int64(ord(" "))


@lru_cache(1)
def _letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), dtype=bool, count=0x110000)


def _merged(codes: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    if len(codes) == 1:
        return codes[0], counts[0]
    distinct, place = np.unique(np.concatenate(codes), return_inverse=True)
    return distinct, np.bincount(place, weights=np.concatenate(counts), minlength=len(distinct)).astype(np.int64)


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Codes and counts of the letter n-grams of ``text``; anything between letters is one gap."""
    codes, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    carried = np.full(1, GAP)
    for at in range(0, len(text), BLOCK):
        points = np.frombuffer(text[at : at + BLOCK].lower().encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
        points[~_letters()[points]] = GAP
        new, line = len(carried), np.concatenate([carried, points])
        keep = np.ones(len(line), bool)
        keep[1:] = (line[1:] != GAP) | (line[:-1] != GAP)
        new, line = int(keep[:new].sum()), line[keep]
        grams, gram = [], line
        for n in range(1, LONGEST + 1):
            if n > 1:
                gram = (gram[:-1] << 21) | line[n - 1 :]
            fresh = gram[max(0, new - n + 1) :]
            grams.append(fresh[fresh != GAP])
        block_codes, block_counts = np.unique(np.concatenate(grams), return_counts=True)
        codes.append(block_codes)
        counts.append(block_counts)
        carried = line[-(LONGEST - 1) :]
    return _merged(codes[1:] or codes, counts[1:] or counts)


def top_grams(codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The most frequent n-grams, most frequent first; ties go by code."""
    if len(codes) > PROFILE:
        least = np.partition(counts, len(counts) - PROFILE)[len(counts) - PROFILE]
        codes, counts = codes[counts >= least], counts[counts >= least]
    return codes[np.lexsort((codes, -counts))][:PROFILE]


def _chosen(labelled: DataFrame, fit_docs: int | None) -> DataFrame | None:
    """About ``fit_docs`` labelled documents of each language (None: every one), or None if there are none at all."""
    rows = labelled.where("lang is not null and text is not null").select("doc_id", "lang", "text")
    if fit_docs is None:
        return rows
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return None
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, fit_docs / n))])
    return rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))


def fit_profiles(labelled: DataFrame, fit_docs: int | None = FIT_DOCS) -> dict[str, list[int]]:
    """A profile for each ``lang`` of ``labelled``, from its ``text``.

    Of each language about ``fit_docs`` documents are read, chosen by a hash of
    ``doc_id``, or all of them with None; rows without language or text are left out.  Counting is spread over
    the cluster; the driver gets ``PROFILE`` n-grams per language.
    """
    chosen = _chosen(labelled, fit_docs)
    if chosen is None:
        return {}

    columns = pa.schema([("lang", pa.string()), ("gram", pa.int64()), ("n", pa.int64())])  # else texts without letters give columns of no type

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.table({"lang": batch["lang"], "text": batch["text"]}).to_pandas()
            for lang, texts in table.groupby("lang")["text"]:
                codes, counts = _merged(*map(list, zip(*map(ngram_counts, texts), strict=True)))
                yield pa.RecordBatch.from_pydict({"lang": [lang] * len(codes), "gram": codes, "n": counts.astype(np.int64)}, schema=columns)

    grams = chosen.select("lang", "text").mapInArrow(giving_back(count), "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    profiles: dict[str, list[int]] = {}
    for r in sorted(grams.withColumn("place", place).where(F.col("place") <= PROFILE).collect(), key=lambda r: r["place"]):
        profiles.setdefault(r["lang"], []).append(r["gram"])
    return profiles


def detector(profiles: dict[str, list[int]], least: dict[int, float] | None = None):
    """A column function from text to struct(lang, score, level); score is 1 for a document
    whose ranks equal the profile's and 0 for one that shares nothing with it.  ``level`` is
    the number of bits of its number of n-grams; with ``least``, a text that scores 0 or less
    than its level's least score is in no known language."""
    names = sorted(profiles)
    tables = []
    for name in names:
        grams = np.asarray(profiles[name], np.int64)
        order = np.argsort(grams)
        tables.append((grams[order], order))

    def judge(text: str | None) -> tuple[str, float, int]:
        grams = top_grams(*ngram_counts(text or ""))
        if not len(grams) or not tables:
            return UNKNOWN, 0.0, 0
        rank = np.arange(len(grams))
        scores = []
        for known, ranks in tables:
            at = np.minimum(np.searchsorted(known, grams), len(known) - 1)
            off = np.where(known[at] == grams, np.minimum(np.abs(ranks[at] - rank), PROFILE), PROFILE)
            scores.append(1.0 - off.sum() / (PROFILE * len(grams)))
        best = int(np.argmax(scores))
        level = len(grams).bit_length()
        foreign = least is not None and (scores[best] <= 0 or scores[best] < least.get(level, 0.0))
        return UNKNOWN if foreign else names[best], float(scores[best]), level

    @F.pandas_udf("lang string, score double, level long")
    def detect(texts: pd.Series) -> pd.DataFrame:
        found = pd.DataFrame([judge(t) for t in texts], columns=["lang", "score", "level"])
        give_back()
        return found

    # Else a filter on the result would be moved before it, and every text judged twice, by two workers at once.
    return detect.asNondeterministic()


def _scores(labelled: DataFrame, profiles: dict[str, list[int]]) -> DataFrame:
    """Level and score of each text and of its beginnings, since short texts score differently from long ones."""
    texts = labelled.select(F.explode(F.array(*[F.substring("text", 1, n) for n in STARTS], "text")).alias("text"))
    return texts.select(detector(profiles)("text").alias("d")).select("d.level", "d.score")


def least_scores(labelled: DataFrame) -> dict[int, float]:
    """For each level of :func:`detector` the least score of a text in one of the known languages.

    Learned from all ``labelled`` documents and their beginnings: each half is judged by the profiles of the other."""
    rows = _chosen(labelled, None).withColumn("half", F.pmod(F.xxhash64(F.lit("half"), "doc_id"), F.lit(2)))
    found = []
    for half in (0, 1):
        profiles = fit_profiles(rows.where(F.col("half") != half), None)
        if profiles:
            found.append(_scores(rows.where((F.col("half") == half) & F.col("lang").isin(*profiles)), profiles))
    if not found:
        return {}
    scores = reduce(DataFrame.unionByName, found).groupBy("level")
    levels = scores.agg(F.percentile_approx("score", RARE).alias("low"), F.count("*").alias("n")).where(F.col("n") >= ENOUGH)
    known = {r["level"]: LENIENCE * r["low"] for r in levels.collect()}
    # Longer texts score higher, so a level with too few samples takes the score of the next shorter one with enough.
    return {level: known[max(k for k in known if k <= level)] for level in range(min(known, default=0), LEVELS) if known}


def predict(docs: DataFrame, profiles: dict[str, list[int]], least: dict[int, float] | None = None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, from the whole ``text`` alone.

    A NULL text or one without a letter is ``und`` with score 0, as is every text when
    there are no profiles.  With the :func:`least_scores` a text in none of the profiles'
    languages is ``und`` too.  Rows and all other columns stay as they are.
    """
    found = docs.withColumn("lang_pred", detector(profiles, least)("text"))
    return found.withColumns({"score": F.col("lang_pred.score"), "lang_pred": F.col("lang_pred.lang")})
