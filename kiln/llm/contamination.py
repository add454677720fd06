"""Benchmark passages in documents, found by winnowing.

A text's k-grams are hashed, and of every few k-grams in a row the one with the smallest
hash is kept as a fingerprint.  Which one that is depends on nothing but the words of those k-grams.  So a
passage as long as all of them gives both texts the same fingerprint in the same place.
Fingerprints that documents share with benchmark items are extended word by word, which
settles each hit exactly, whatever the hashes.

Documents are read once.  A bitmap of the items' fingerprints, of bounded size, tells most other k-grams
apart while the text is at hand, so that only likely fingerprints leave it, each with the few
words around it that the extension can reach.  All steps are DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiln.operators.keys import measure
from kiln.sinks.store import stored

# Words of a passage that counts; an item with fewer counts as a whole.
PASSAGE = 10
# Words of a k-gram.
GRAM = 5
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# What parts words, once A-Z is lower-cased.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Bits of the bitmap for each fingerprint of the items, and the most 64-bit parts it may have.
# With more fingerprints than it is made for, more k-grams are looked up in vain.
BITS, MOST_PARTS = 512, 1 << 16


@dataclass(frozen=True)
class Scheme:
    """Fingerprints for passages of ``passage`` words: k-grams of ``gram`` words, the smallest of each window."""

    passage: int
    gram: int

    @property
    def window(self) -> int:
        """K-grams in a passage, of which one is kept."""
        return self.passage - self.gram + 1

    @property
    def reach(self) -> int:
        """Words that a passage can go on beyond a k-gram of its own, on either side."""
        return self.passage - self.gram


def scheme(passage: int) -> Scheme:
    return Scheme(passage, min(passage, GRAM))


def words(text: Column) -> Column:
    """The words of a text in order; NULL has none."""
    plain = F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)
    return F.array_remove(F.split(plain, BETWEEN), "")


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def up_to(last: Column) -> Column:
    """0, 1, ... below ``last``; empty if that is 0 or less."""
    return F.when(last > 0, F.sequence(F.lit(0), last - 1)).otherwise(F.array().cast("array<int>"))


def fingerprints(own: Column, by: Scheme, likely: Callable[[Column], Column]) -> Column:
    """The fingerprints among the k-grams of the words ``own`` for which ``likely`` holds.

    Each has its hash, its place ``at``, and ``around``, the k-gram with the words in reach, NULL beyond the text."""

    def gram_hash(at: Column) -> Column:
        return F.xxhash64(F.lit(by.passage), *[F.get(own, at + i) for i in range(by.gram)])

    def picked(hashes: Column) -> Column:
        def smallest(at: Column) -> Column:
            first, last = F.greatest(at - (by.window - 1), F.lit(0)), F.least(at, F.size(hashes) - by.window)
            starts = F.sequence(first, last)
            return F.exists(starts, lambda start: F.array_min(F.slice(hashes, start + 1, by.window)) == F.get(hashes, at))

        def fingerprint(at: Column) -> Column:
            around = F.transform(F.sequence(at - by.reach, at + (by.gram + by.reach - 1)), lambda i: F.get(own, i))
            return F.struct(F.lit(by.passage).alias("passage"), F.get(hashes, at).alias("hash"), at.alias("at"), around.alias("around"))

        return F.transform(F.filter(F.filter(up_to(F.size(hashes)), lambda at: likely(F.get(hashes, at))), smallest), fingerprint)

    hashes = F.transform(up_to(F.size(own) - (by.gram - 1)), gram_hash)
    long_enough = F.size(own) >= by.passage
    return F.when(long_enough, bound(hashes, picked)).otherwise(F.array().cast("array<struct<passage:int,hash:bigint,at:int,around:array<string>>>"))


def item_fingerprints(items: DataFrame, passage: int) -> DataFrame:
    """item_id, passage, hash and around of the items' fingerprints; passage is the item's own length if that is shorter."""
    split = stored(items.select("item_id", words(F.col("text")).alias("words")), "items")
    lengths = [r.passage for r in split.select(F.least(F.size("words"), F.lit(passage)).alias("passage")).where("passage > 0").distinct().collect()]
    found = None
    for length in sorted({passage, *lengths}):
        own = split.where(F.least(F.size("words"), F.lit(passage)) == length)
        marks = F.explode(bound(F.col("words"), lambda w: fingerprints(w, scheme(length), lambda _: F.lit(True))))
        marked = own.select("item_id", marks.alias("f")).select("item_id", "f.passage", "f.hash", "f.around").distinct()
        found = marked if found is None else found.union(marked)
    return stored(found, "item-fingerprints")


def bitmap(hashes: DataFrame) -> Callable[[Column], Column]:
    """A test that holds for every hash in ``hashes`` and for few others."""
    wanted = BITS * hashes.count() // 64
    parts = min(MOST_PARTS, 1 << wanted.bit_length())
    part, bit = F.pmod(F.shiftright("hash", 6), F.lit(parts)), F.col("hash").bitwiseAND(F.lit(63)).cast("int")
    found = hashes.select(part.cast("int").alias("part"), bit.alias("bit")).distinct().groupBy("part").agg(F.collect_list("bit").alias("bits")).collect()
    values = [0] * parts
    for row in found:
        value = sum(1 << b for b in row.bits)
        values[row.part] = value - (1 << 64) if value >> 63 else value
    # A constant, so it is made into an array once and not for every row.
    bits = F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>")
    return lambda h: F.getbit(F.get(bits, F.pmod(F.shiftright(h, 6), F.lit(parts)).cast("int")), h.bitwiseAND(F.lit(63)).cast("int")) == 1


def extended(hits: DataFrame) -> DataFrame:
    """``hits`` with ``start`` and ``stop``, the document's words that both texts share around a fingerprint, where they make a passage.

    ``around`` and ``item_around`` are aligned on the fingerprint; the shared words are counted from it both ways."""
    gram = F.least("passage", F.lit(GRAM))
    reach = F.col("passage") - gram
    same = F.zip_with("around", "item_around", lambda a, b: F.coalesce(a == b, F.lit(False)))

    def run(side: Column) -> Column:
        """How many of ``side`` are true before the first that isn't."""
        first = F.array_position(side, False).cast("int")
        return F.when(first > 0, first - 1).otherwise(F.size(side))

    compared = hits.withColumns({"same": same, "reach": reach, "gram": gram})
    compared = compared.where(~F.array_contains(F.slice("same", F.col("reach") + 1, F.col("gram")), False))
    before = run(F.reverse(F.slice("same", F.lit(1), F.col("reach"))))
    after = run(F.slice("same", F.col("reach") + F.col("gram") + 1, F.col("reach")))
    ranged = compared.withColumns({"start": F.col("at") - before, "stop": F.col("at") + F.col("gram") + after})
    return ranged.where(F.col("stop") - F.col("start") >= F.col("passage"))


def contamination(docs: DataFrame, items: DataFrame, passage: int = PASSAGE) -> DataFrame:
    """How much of every document is passages of benchmark items.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and ``text``; other columns are ignored.
    A word of a document is hit if it lies in ``passage`` words in a row that an item has too; an item
    with fewer words must occur whole.  Words are runs of digits, letters and code points beyond ASCII, A-Z
    lower-cased.  Returns doc_id, n_words, n_hit, n_items, items_sha256 (of the items' ids as text, sorted
    and joined by commas; of the empty text if there are none) and contaminated.

    NULL and empty texts have no words.  Rows that repeat a document are judged one by one;
    items that share an item_id count once, and one without an item_id marks words but isn't counted.
    """
    known = item_fingerprints(items, passage)
    likely = bitmap(known.select("hash").distinct())
    lengths = sorted({passage} | {r.passage for r in known.select("passage").distinct().collect()})

    def read(own: Column) -> Column:
        found = F.concat(*[fingerprints(own, scheme(length), likely) for length in lengths])
        return F.struct(F.size(own).cast("long").alias("n_words"), found.alias("found"))

    scanned = docs.select("doc_id", bound(words(F.col("text")), read).alias("r")).select("doc_id", F.monotonically_increasing_id().alias("number"), "r.*")
    scanned = stored(scanned, "document-fingerprints")
    item_side = measure(known.withColumnRenamed("around", "item_around")).joinable()
    candidates = scanned.select("number", F.explode("found").alias("f")).select("number", "f.*")
    hits = extended(candidates.join(item_side, ["passage", "hash"])).select("number", "item_id", "start", "stop")
    hits = stored(hits, "passages")

    hit_words = hits.select("number", "start", "stop").distinct().select("number", F.explode(F.sequence("start", F.col("stop") - 1)).alias("at")).distinct()
    n_hit = hit_words.groupBy("number").agg(F.count("*").alias("n_hit"))
    named = hits.select("number", F.col("item_id").cast("string").alias("item")).distinct()
    listed = named.groupBy("number").agg(F.sort_array(F.collect_list("item")).alias("items"))
    found = n_hit.join(listed, "number")
    own_items = F.coalesce("items", F.array().cast("array<string>"))
    return scanned.select("doc_id", "number", "n_words").join(measure(found).joinable(), "number", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.size(own_items).cast("long").alias("n_items"),
        F.sha2(F.array_join(own_items, ","), 256).alias("items_sha256"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )
