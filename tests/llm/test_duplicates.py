import hashlib
import random
import re

import pytest
from corpus_rows import documents, sentence, texts
from datasets import data_dir

from kiln.llm.components import connected_components
from kiln.llm.exact import exact_duplicates
from kiln.llm.near import near_duplicates
from kiln.llm.queries import read


def groups_of(links, nodes):
    """The smallest member of each node's group, by plain search."""
    top = {n: n for n in nodes}

    def find(n):
        while top[n] != n:
            n = top[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        top[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


@pytest.mark.parametrize("id_bytes", [12, 1])
def test_exact_duplicates_are_those_equal_without_white_space(spark, id_bytes):
    rows = texts()
    bare = {i: re.sub(r"[\x20\x09-\x0d]", "", t or "") for i, t in rows.items()}
    found = {r["doc_id"]: r for r in exact_duplicates(documents(spark), id_bytes).collect()}
    assert found.keys() == rows.keys()
    for i, r in found.items():
        same = [j for j in rows if bare[j] == bare[i]]
        keep = min(same, key=lambda j: (-len(rows[j] or ""), j))
        assert (r["keep_id"], r["group_size"], r["kept"]) == (keep, len(same), i == keep)
        assert r["text_sha256"] == hashlib.sha256(bare[i].encode()).hexdigest()


def shingle_set(text, words):
    found = re.findall(r"[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()


def expected_groups(rows, words, hundredths):
    sets = {i: shingle_set(t, words) for i, t in rows.items()}
    links = [(a, b) for a in rows for b in rows if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= hundredths * len(sets[a] | sets[b])]
    return {i: (len(sets[i]), group) for i, group in groups_of(links, rows).items()}


@pytest.mark.parametrize(("words", "similarity"), [(3, 0.85), (5, 0.8)])
def test_near_duplicates_match_all_pairs(spark, words, similarity):
    found = near_duplicates(documents(spark), words, similarity).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == expected_groups(texts(), words, round(100 * similarity))
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found)


@pytest.mark.parametrize(("words", "similarity"), [(3, 0.85), (5, 0.8)])
def test_short_texts_just_alike_enough_are_linked(spark, words, similarity):
    rows = {}
    for i in range(150):
        rows[2 * i] = sentence(1000 + i, 8)
        rows[2 * i + 1] = f"{rows[2 * i]} more"
    found = near_duplicates(documents(spark, rows), words, similarity).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == expected_groups(rows, words, round(100 * similarity))


def test_near_duplicates_of_a_corpus_match_all_pairs(spark):
    docs = read(spark, data_dir("sf0.001"), "documents")
    rows = {r["doc_id"]: r["text"] for r in docs.collect()}
    found = near_duplicates(docs, 3, 0.85).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == expected_groups(rows, 3, 85)


def test_components_of_paths_stars_and_random_links(spark):
    pick = random.Random(5)
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)] + [(200, 200)]
    links += [(pick.randrange(300, 400), pick.randrange(300, 400)) for _ in range(60)]
    table = spark.createDataFrame(links, "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(table).collect()}
    linked = {n for a, b in links if a != b for n in (a, b)}
    assert found == {n: g for n, g in groups_of(links, {n for link in links for n in link}).items() if n in linked}


def test_empty_tables(spark):
    empty = documents(spark, {})
    assert exact_duplicates(empty).count() == near_duplicates(empty).count() == 0
