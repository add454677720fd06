from collections import defaultdict
from zlib import crc32

import numpy as np
from corpus_rows import documents, texts
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kiln.llm import packing
from kiln.llm.mixing import leaf_budgets, mix
from kiln.llm.queries import tokenizer_path


def test_packed_pieces_hold_every_token_once(spark):
    rows = texts() | {900: "a\x1cb c", 901: "İstanbul'S <|endoftext|>x e\u0301", 902: "Ａ\u3000b\u2028c", 903: "İ, aİ."}
    pieces = packing.pack(documents(spark, rows), tokenizer_path()).collect()
    tokenizer = Tokenizer.from_file(tokenizer_path())
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p["doc_id"]].append(p)
        by_sequence[p["sequence_id"]].append(p)
    for i, text in rows.items():
        own = sorted(by_doc.pop(i), key=lambda p: p["start"])
        ids = np.frombuffer(b"".join(p["ids"] for p in own), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_OF_DOCUMENT]
        assert all(p["doc_tokens"] == len(ids) and len(p["ids"]) == 4 * p["length"] for p in own)
        assert [p["start"] for p in own] == np.cumsum([0, *[p["length"] for p in own]])[:-1].tolist()
    assert not by_doc
    sums = {(p["doc_id"], p["start"], p["ids_crc32"]) for p in packing.pack(documents(spark, rows), tokenizer_path(), checksums=True).collect()}
    assert sums == {(p["doc_id"], p["start"], crc32(p["ids"])) for p in pieces}
    for own in by_sequence.values():
        own.sort(key=lambda p: p["offset"])
        ends = np.cumsum([0, *[p["length"] for p in own]])
        assert [p["offset"] for p in own] == ends[:-1].tolist() and ends[-1] <= packing.CAPACITY


def test_cut_pieces_fill_sequences():
    for n in range(1, 9000, 7):
        lengths = packing.cut_lengths(n)
        assert sum(lengths) == n
        assert all(packing.CAPACITY % length < packing.SHORTEST for length in lengths)
    full = list(packing.sequences((i, b"\0" * 4 * (1 + i * 37 % 5000)) for i in range(3000)))
    assert sum(p.length for s in full for p in s) > 0.995 * packing.CAPACITY * len(full)


def test_new_words_are_looked_up_without_reading_all_remembered_ones():
    class Remembered(dict):
        def __iter__(self):
            raise AssertionError("all remembered words were read")

    tokenizer = packing.WordTokenizer(tokenizer_path())
    text = "Größe, größe: ÉTÉ été's naïve. Ωmega ΟΔΟΣ, İx \xaa\xb5 word"
    expected = tokenizer.ids([text, "another word"])
    tokenizer.older, tokenizer.known = Remembered(tokenizer.known), {}
    assert tokenizer.ids([text, "another word"]) == expected
    whole = Tokenizer.from_file(tokenizer_path()).encode(text, add_special_tokens=False).ids
    assert np.frombuffer(expected[0], "<u4").tolist() == whole


def test_long_pieces_are_handed_over_in_batches_of_bounded_size():
    long = packing.CAPACITY
    batches = list(packing.placed(([packing.Piece(i, 0, long, b"", long)] for i in range(1000)), 7))
    assert [row[5] for rows in batches for row in rows] == list(range(7, 1007))
    assert max(len(rows) * long for rows in batches) <= packing.TOKENS


def test_a_shortage_goes_to_siblings_first(spark):
    # a/x has 10 of the 50 tokens that are its share; a/y takes the rest, and b keeps its own share.
    leaves = spark.createDataFrame([("a", "x", 10), ("a", "y", 500), ("b", "x", 290), ("b", "z", 200)], "top string, leaf string, tokens long")
    found = leaf_budgets(leaves, {"top": {"a": 1, "b": 1}, "leaf": {"x": 1, "y": 1, "z": 0}}, share=0.2, epochs=1)
    assert {(r["top"], r["leaf"]): round(r["budget"], 6) for r in found.collect()} == {("a", "x"): 10, ("a", "y"): 90, ("b", "x"): 100, ("b", "z"): 0}
    # All of a is too small for its half of 800, so b fills up.
    found = leaf_budgets(leaves.where("leaf <> 'y'"), {"top": {}, "leaf": {}}, share=0.8, epochs=1)
    assert {(r["top"], r["leaf"]): round(r["budget"], 6) for r in found.collect()} == {("a", "x"): 10, ("b", "x"): 195, ("b", "z"): 195}


def test_unlisted_groups_take_part_and_unusable_ones_are_not_counted_on(spark):
    leaves = spark.createDataFrame([("a", "x", 100), ("a", "z", 900), ("b", "x", 800), ("(none)", "x", 200)], "top string, leaf string, tokens long")
    found = leaf_budgets(leaves, {"top": {"a": 1, "b": 1}, "leaf": {"x": 1, "z": 0}}, share=0.5, epochs=1)
    # a can only give 100 of its 400; b and the group without a listed weight share the other 900 as 2 to 1, as far as they can.
    assert {(r["top"], r["leaf"]): round(r["budget"], 6) for r in found.collect()} == {("a", "x"): 100, ("a", "z"): 0, ("b", "x"): 700, ("(none)", "x"): 200}


def test_the_mixture_meets_its_budgets(spark):
    docs = documents(spark, {i: "word " * (1 + i % 50) for i in range(3000)} | {5000: None, 5001: ""})
    found = mix(docs, {"lang": docs["lang"]}, {"lang": {"en": 3, "de": 1, "(none)": 0}}, share=0.6, epochs=2, seed=4)
    assert found.count() == 3002
    total = found.agg(F.sum("tokens")).first()[0]
    taken = {r["lang"]: r["taken"] for r in found.groupBy("lang").agg(F.sum(F.col("tokens") * F.col("copies")).alias("taken")).collect()}
    assert taken["(none)"] == 0
    assert abs(taken["en"] - 0.45 * total) <= 50 and abs(taken["de"] - 0.15 * total) <= 50
    again = mix(docs.repartition(5), {"lang": docs["lang"]}, {"lang": {"en": 3, "de": 1, "(none)": 0}}, share=0.6, epochs=2, seed=4)
    assert sorted(found.collect()) == sorted(again.collect())
    assert mix(documents(spark, {}), {"lang": F.col("lang")}, {}, share=0.5).count() == 0
