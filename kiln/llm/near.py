"""Near-duplicate detection with b-bit MinHash.

1. Every document's shingle set gives band keys: hashes of a few minima each.  Sets
   that meet in a band are candidates.  Documents with equal sets form one class, and
   only one of each class goes on.
2. Candidates get a packed signature, one scrambled bit of each of many minima.  Counting
   equal bits, corrected for those equal by chance, bounds a pair's similarity.
3. Pairs that the signature leaves open are confirmed on the full sets.

A band shared by thousands of copies would give millions of pairs.  So each band's
documents first meet only its hub, the one with the most company in all bands.  What
that links is joined into components, and afterwards only pairs from different
components of a band still need a look.  No link that could join two components is
skipped, so the components are those of all links.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log, sqrt

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiln.llm.components import connected_components
from kiln.llm.shingles import mixed, shingles
from kiln.llm.workers import giving_back
from kiln.operators.keys import measure
from kiln.sinks.store import stored

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# Minima per band, and the chance at which a pair of just the asked similarity may
# meet in no band.
BAND_ROWS = 4
MISSED = 1e-7
# Bits of a packed signature, and the standard deviations left below the expected
# number of equal bits before a pair is ruled out.
SIGNATURE_BITS = 1024
DEVIATIONS = 5


def _minima(hashes: np.ndarray, n: int) -> np.ndarray:
    """The minima of ``hashes`` under ``n`` different orders."""
    factors = mixed(np.arange(1, n + 1, dtype=np.uint64)) | np.uint64(1)
    out = np.full(n, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(hashes), 4096):
        np.minimum(out, (factors[:, None] * hashes[None, at : at + 4096]).min(axis=1), out=out)
    return out


def band_count(similarity: float) -> int:
    return ceil(log(MISSED) / log(1 - similarity**BAND_ROWS))


def band_keys(docs: DataFrame, words: int, similarity: float) -> DataFrame:
    """Per row of ``docs``: doc_id, n_shingles, a 128-bit key of the set, and its band keys."""
    bands = band_count(similarity)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, low, high, keys = [], [], [], []
            for text in batch["text"]:
                found = shingles(text.as_py(), words)
                sizes.append(len(found))
                low.append(int(found.sum(dtype=np.uint64).view(np.int64)))
                high.append(int(mixed(found).sum(dtype=np.uint64).view(np.int64)))
                key = np.arange(bands if len(found) else 0, dtype=np.uint64)
                if len(found):
                    for minima in _minima(found, bands * BAND_ROWS).reshape(bands, BAND_ROWS).T:
                        key = mixed(key ^ minima)
                keys.append(key.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(low, pa.int64()), pa.array(high, pa.int64()), pa.array(keys, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_low", "set_high", "bands"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        giving_back(sketch), f"doc_id {kind}, n_shingles long, set_low long, set_high long, bands array<long>"
    )


def signatures(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, the packed signature as an array of longs, and the sorted shingle set as bytes.

    A minimum is scrambled before its bit is taken: an odd factor leaves a hash's lowest bit as it was."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingles(text.as_py(), words) for text in batch["text"]]
            bits = [np.packbits((mixed(_minima(s, SIGNATURE_BITS)) & np.uint64(1)).astype(bool)).view(np.int64) for s in found]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(bits, pa.list_(pa.int64())), pa.array([s.tobytes() for s in found], pa.binary())], ["doc_id", "bits", "shingles"]
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(giving_back(sign), f"doc_id {kind}, bits array<long>, shingles binary")


def may_be_similar(a: Column, b: Column, similarity: float) -> Column:
    """Whether two signatures have as many equal bits as ``similarity`` makes likely.

    Half of the bits of unlike minima are equal by chance, so a similarity s shows as a
    share (1 + s) / 2 of equal bits."""
    share = (1 + similarity) / 2
    least = SIGNATURE_BITS * share - DEVIATIONS * sqrt(SIGNATURE_BITS * share * (1 - share))
    unequal = sum((F.bit_count(a[i].bitwiseXOR(b[i])) for i in range(SIGNATURE_BITS // 64)), F.lit(0))
    return unequal <= int(SIGNATURE_BITS - least)


def _confirmed(pairs: DataFrame, signed: DataFrame, similarity: float) -> DataFrame:
    """Those of ``pairs`` (a, b) whose full shingle sets are similar enough."""
    hundredths = round(100 * similarity)

    @F.pandas_udf("boolean")
    def similar(left: pd.Series, right: pd.Series) -> pd.Series:
        out = []
        for x, y in zip(left, right, strict=True):
            x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
            both = np.concatenate([x, y])
            both.sort()
            shared = int((both[1:] == both[:-1]).sum())
            out.append(100 * shared >= hundredths * (len(both) - shared))
        return pd.Series(out, dtype=bool)

    sides = pairs
    for side in ("a", "b"):
        own = signed.select(F.col("doc_id").alias(side), F.col("bits").alias(f"bits_{side}"), F.col("shingles").alias(f"set_{side}"))
        sides = sides.join(own, side)
    return sides.where(may_be_similar(F.col("bits_a"), F.col("bits_b"), similarity)).where(similar("set_a", "set_b")).select("a", "b")


def _hub_pairs(shared: DataFrame) -> DataFrame:
    """Each document of a band with the band's hub."""
    company = shared.groupBy("doc_id").agg(F.sum("n").alias("company"))
    placed = shared.join(company, "doc_id")
    hub = placed.groupBy("band").agg(F.max_by("doc_id", F.struct("company", "doc_id")).alias("hub"))
    return shared.join(hub, "band").where("doc_id <> hub").select(F.greatest("doc_id", "hub").alias("a"), F.least("doc_id", "hub").alias("b")).distinct()


def _open_pairs(shared: DataFrame, components: DataFrame, signed: DataFrame, similarity: float) -> DataFrame:
    """Pairs that meet in a band, are likely similar and are not in one component yet."""
    placed = shared.join(components, F.col("doc_id") == F.col("node"), "left").select(
        "band", "doc_id", F.coalesce("component", "doc_id").alias("component")
    )
    parts = placed.groupBy("band", "component").count()
    largest = parts.groupBy("band").agg(F.max_by("component", F.struct("count", "component")).alias("main"), F.count("*").alias("parts"))
    every_band = shared.groupBy("doc_id").agg(F.collect_set("band").alias("bands"))
    known = signed.select("doc_id", "bits").join(every_band, "doc_id")
    mixed_bands = placed.join(largest.where("parts > 1"), "band").join(known, "doc_id")
    few = mixed_bands.where("component <> main").select(
        "band", F.col("doc_id").alias("a"), F.col("component").alias("own"), F.col("bits").alias("bits_a"), F.col("bands").alias("bands_a")
    )
    rest = mixed_bands.select("band", F.col("doc_id").alias("b"), "component", "main", "bits", "bands")
    once = (F.col("component") == F.col("main")) | (F.col("a") > F.col("b"))
    likely = may_be_similar(F.col("bits_a"), F.col("bits"), similarity)
    # A pair that meets in several bands is looked at in one of them.
    here = F.array_min(F.array_intersect("bands_a", "bands")) == few["band"]
    return few.join(rest, (few["band"] == rest["band"]) & (F.col("own") != F.col("component")) & once & likely & here).select("a", "b")


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, similarity: float = SIMILARITY) -> DataFrame:
    """One row per document with its group of near copies.

    Two documents are linked when their sets of ``words``-word shingles have at least
    ``similarity`` (in whole hundredths) of their union in common.  ``docs`` needs
    ``doc_id`` and ``text``; other columns are ignored.  Returns doc_id, n_shingles,
    component_id (the smallest doc_id that links lead to) and kept, true for that one
    document.  A NULL text or one without words has no shingles and stays alone.  A NULL
    doc_id cannot be grouped: the row stays, with a NULL component_id.
    """
    sketched = stored(band_keys(docs, words, similarity), "band-keys")
    same_set = ["n_shingles", "set_low", "set_high"]
    classes = sketched.where("n_shingles > 0 and doc_id is not null").groupBy(*same_set).agg(F.min("doc_id").alias("first_id"))
    firsts = sketched.join(classes.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
    bands = firsts.select("doc_id", F.explode("bands").alias("band"))
    met = bands.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    shared = stored(bands.join(met, "band"), "shared-bands")

    candidates = measure(shared.select("doc_id").distinct()).joinable()
    signed = stored(signatures(docs.select("doc_id", "text").join(candidates, "doc_id", "left_semi"), words), "signatures")
    links = stored(_confirmed(_hub_pairs(shared), signed, similarity), "hub-links")
    components = connected_components(links)
    more = stored(_confirmed(_open_pairs(shared, components, signed, similarity), signed, similarity), "open-links")
    if not more.isEmpty():
        components = connected_components(components.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more))

    grouped = classes.join(components, F.col("first_id") == F.col("node"), "left").select(*same_set, F.coalesce("component", "first_id").alias("group_id"))
    return sketched.join(grouped, same_set, "left").select(
        "doc_id", "n_shingles", F.coalesce("group_id", "doc_id").alias("component_id")
    ).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
