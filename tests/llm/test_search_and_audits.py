"""Search, source divergences and benchmark contamination against plain versions."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pytest
from corpus_rows import WORDS, documents, sentence, texts

from kiln.llm import divergence, search
from kiln.llm.contamination import contamination

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ITEMS = "item_id long, text string, doc_id string, words string"


def ascii_lower(text):
    return (text or "").translate(str.maketrans(UPPER, UPPER.lower()))


def letter_words(text):
    return re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", ascii_lower(text))


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def plain_divergences(rows, least, top):
    """``rows`` are (text, lang, source); the same result by looking at every word of every pair."""
    counts, holding, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        own = Counter(letter_words(text))
        counts[lang or "", source or ""].update(own)
        holding[lang or ""].update(own.keys())
        groups[lang or ""].add(source or "")
    out = set()
    for lang, sources in groups.items():
        kept = sorted(t for t, n in holding[lang].items() if n >= least)

        def table(own, kept=kept):
            total = sum(own[t] for t in kept)
            return {t: 1 + 10**9 * (own[t] + 5) // (total + 5 * len(kept)) for t in kept}

        whole = table(sum((counts[lang, s] for s in sources), Counter()))
        tables = {s: table(counts[lang, s]) for s in sources}
        for source, own in tables.items():
            pairs = [(-sum(abs(own[t] - other[t]) for t in kept), name.encode()) for name, other in tables.items() if name != source]
            terms = [(whole[t] - own[t], t.encode()) for t in kept if counts[lang, source][t] and own[t] > whole[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, start=1)}
    return out


def sourced_rows():
    """Made-up texts of 40 sources in one language, of two in others, and sources without any word."""
    pick = random.Random(5)
    rows = [(" ".join(pick.choices(WORDS, k=30) + [f"x{chr(97 + i % 7)}é"]), "en", f"s{i % 40}") for i in range(160)]
    rows += [("River river STONE 12", "de", "a"), ("river lamp", "de", "b"), (None, "de", "c"), ("", None, None), ("12", "fr", "é"), ("?", "fr", None)]
    return rows + [(rows[0][0], None, "only"), ("lamp " * 50_000, "en", "s1")]


@pytest.mark.parametrize("terms", [4096, 4])
def test_divergences_equal_those_over_all_words_at_once(spark, monkeypatch, terms):
    monkeypatch.setattr(divergence, "TERMS", terms)
    rows = sourced_rows()
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "text string, lang string, source string, n long, term string")
    found = divergence.source_divergences(docs, least_documents=2, top_terms=5).collect()
    assert len(found) == len({tuple(r) for r in found})
    assert {tuple(r) for r in found} == plain_divergences(rows, 2, 5)
    assert divergence.source_divergences(docs.limit(0)).count() == 0


def plain_search(docs, items, top):
    """The best documents of each item by scoring all of them."""
    counts = {i: Counter(words(t)) for i, t in docs}
    n_docs, n_words = sum(map(bool, counts.values())), sum(c.total() for c in counts.values())
    holding = Counter(t for c in counts.values() for t in c)
    out = set()
    for item, text in items:
        weights = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) for t in set(words(text))}
        scores = []
        for i, own in counts.items():
            m = 50 + 50 * own.total() * n_docs // n_words
            score = sum(w * (10**9 * own[t] // (1000 * own[t] + 20 * m)) for t, w in weights.items())
            scores += [(-score, i)] * (score > 0)
        out |= {(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:top], start=1)}
    return out


@pytest.mark.parametrize("top, block_documents, block_terms", [(3, 2048, 10_000), (50, 7, 20)])
def test_search_finds_the_documents_that_score_highest(spark, monkeypatch, top, block_documents, block_terms):
    monkeypatch.setattr(search, "DOCUMENTS", block_documents)
    monkeypatch.setattr(search, "BLOCK_TERMS", block_terms)
    rows = texts()
    items = [(1, "River1 stone2, lamp3!"), (2, sentence(1, 90)), (3, None), (4, "no-such word9999"), (5, "漢字 öne one"), (6, "river1 " * 9 + sentence(105, 20))]
    found = search.search(documents(spark), spark.createDataFrame([(*i, "a", "b") for i in items], ITEMS), top).collect()
    assert len(found) == len({(r.item_id, r["rank"]) for r in found})
    assert {tuple(r) for r in found} == plain_search(rows.items(), items, top)


def test_search_takes_repeated_and_missing_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "red fish"), (2, "red fish"), (2, "red fish"), (3, "blue"), (4, None)], "doc_id long, text string")
    items = spark.createDataFrame([(7, "red"), (7, "red"), (None, "blue")], "item_id long, text string")
    found = [(r.item_id, r["rank"], r.doc_id) for r in search.search(docs, items).collect()]
    assert Counter(found) == Counter({(7, 1, 2): 2, (7, 2, 2): 2, (7, 3, None): 2, (None, 1, 3): 1})
    assert search.search(docs.limit(0), items).count() == 0
    assert search.search(docs, items.limit(0)).count() == 0


def plain_contamination(text, items, passage):
    own, hit, named = words(text), set(), set()
    for item, item_text in items:
        whole = words(item_text)
        n = min(passage, len(whole))
        windows = {tuple(whole[i : i + n]) for i in range(len(whole) - n + 1)} if n else set()
        for at in range(len(own) - n + 1):
            if tuple(own[at : at + n]) in windows:
                hit.update(range(at, at + n))
                named |= {str(item)} if item is not None else set()
    digest = hashlib.sha256(",".join(sorted(named)).encode()).hexdigest()
    return len(own), len(hit), len(named), digest, bool(hit)


def benchmark_items():
    """Made-up items: long ones, one that repeats itself, short ones, and ones that share passages."""
    base = sentence(1, 120).split()
    return [
        (1, " ".join(base[10:30])),
        (20, "; ".join(base[5:14]).upper()),
        (3, " ".join(base[40:50])),
        (3, " ".join(base[50:61])),
        (4, "la " * 30),
        (5, "one"),
        (6, None),
        (7, "..."),
        (None, " ".join(base[80:95])),
        (8, "two words"),
        (9, " ".join(sentence(2, 60_000).split()[-12:])),
    ]


def test_every_passage_of_an_item_is_found(spark):
    items, base = benchmark_items(), sentence(1, 120).split()
    rows = texts() | {
        500: "la " * 9,
        501: "x " + "la " * 10 + "y " + "la " * 25,
        502: " ".join(base[10:19]) + " gap " + " ".join(base[11:21]),
        503: " ".join(base[35:65]),
        504: "Two, WORDS and one",
        505: " ".join(base[21:30] + base[10:20]),
    }
    found = contamination(documents(spark, rows), spark.createDataFrame([(*i, "a", "b") for i in items], ITEMS)).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == {i: plain_contamination(t, items, 10) for i, t in rows.items()}
    assert len(found) == len(rows)


def test_passages_of_random_texts_of_few_words(spark):
    """With two words, k-grams repeat and tie all the time."""
    pick = random.Random(3)
    rows = {i: " ".join(pick.choices("ab", k=pick.randrange(40))) for i in range(200)}
    items = [(i, " ".join(pick.choices("ab", k=n))) for i, n in enumerate([10, 11, 12, 14, 9, 6])]
    docs = spark.createDataFrame(list(rows.items()), "doc_id long, text string")
    found = contamination(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == {i: plain_contamination(t, items, 10) for i, t in rows.items()}


def test_contamination_of_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one two"), (1, "one two"), (None, "two"), (2, None)], "doc_id long, text string")
    items = spark.createDataFrame([(1, "One two")], "item_id long, text string")
    assert sorted((r.doc_id or 0, r.n_hit) for r in contamination(docs, items).collect()) == [(0, 0), (1, 2), (1, 2), (2, 0)]
    assert contamination(docs.limit(0), items).count() == 0
    assert [r.contaminated for r in contamination(docs, items.limit(0)).collect()] == [False] * 4
