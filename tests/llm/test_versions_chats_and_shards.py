import hashlib
import itertools
import random
import re
from collections import Counter, defaultdict

from corpus_rows import documents, sentence, texts
from datasets import data_dir

from kiln.llm import chat, language
from kiln.llm.fingerprints import compare_versions
from kiln.llm.queries import document_languages, read
from kiln.llm.sharding import shard_documents
from kiln.sinks.store import stored


def test_versions_are_as_like_as_their_paragraph_sets(spark):
    rows = {i: t for i, t in texts().items() if i % 2 == 0 or i < 12}
    found = {r["doc_id"]: r for r in compare_versions(documents(spark, rows)).collect()}
    order = sorted(rows, reverse=True)
    assert found.keys() == rows.keys()

    def like(a, b):
        a, b = (set(re.findall(r"[^\n]{1,100}", t)) for t in (a, b))
        return len(a & b) / len(a | b) if a | b else 1.0

    for i, after in zip(order, order[1:] + order[:1], strict=True):
        own, then, r = rows[i] or "", rows[after] or "", found[i]
        half = len(own) // 2
        edited = own[: len(own) - half] + then[:half]
        assert r["n_chars"] == len(own) and r["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert abs(r["near_edited"] - like(own, edited)) < 1e-9 and abs(r["near_next"] - like(own, then)) < 1e-9
    assert found[3]["fingerprint"] == found[4]["fingerprint"] != found[20]["fingerprint"]


def test_versions_of_repeated_and_missing_ids(spark):
    rows = [(1, "a\nb"), (1, "a\nb"), (1, "a\nb"), (1, "c\nd"), (2, None), (2, None), (None, "e"), (None, "e"), (None, None), (3, "a\nb")]
    found = compare_versions(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(r["doc_id"] for r in found) == Counter(i for i, _ in rows)
    assert Counter(r["n_chars"] for r in found) == Counter(len(t or "") for _, t in rows)
    assert len({r["fingerprint"] for r in found if r["n_chars"] == 3}) == 2
    alone = compare_versions(spark.createDataFrame([(7, "x\ny")], "doc_id long, text string")).collect()
    assert [(r["near_next"], r["edited_sha256"]) for r in alone] == [(1.0, hashlib.sha256(b"x\nx").hexdigest())]


def legal(roles):
    return all(b in chat.LEGAL[a] for a, b in itertools.pairwise([chat.START, *roles]))


def test_repairs_cost_no_more_than_any_other():
    """Every way to relabel, merge and insert, tried on all short conversations."""
    for given in itertools.product(["system", "user", "assistant", None], repeat=3):
        best = chat.NEVER
        for roles in itertools.product(chat.NAMES, repeat=3):
            for ways in itertools.product([("merge", 0), ("new", 0), *(("new", r) for r in chat.NAMES)], repeat=3):
                turns, cost = [], sum(map(chat._relabelled, given, roles))
                for role, (way, empty) in zip(roles, ways, strict=True):
                    if way == "merge":
                        cost += chat.MERGE if turns and turns[-1] == role else chat.NEVER
                    else:
                        turns += [empty, role] if empty else [role]
                        cost += chat.INSERT * bool(empty)
                if legal(turns):
                    best = min(best, cost)
        assert min(cost for cost, _ in chat.repairs(list(given), chat.START)) == best


def test_chats_are_legal_whole_and_in_order(spark):
    # Made-up turns: a long conversation over several blocks, repeated rows, missing values.
    pick = random.Random(3)
    rows = [(1, n, pick.choice(["user", "assistant", "system", "bot", None]), f"t{n}") for n in range(2500)]
    rows += [(2, 0, "user", "hi"), (2, 0, "user", "hi"), (2, 1, "assistant", None), (None, None, "assistant", "lost"), (3, 5, " User", "x")]
    found = chat.format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    by = defaultdict(list)
    for r in sorted(found, key=lambda r: (r["position"], r["turn"] is not None, r["turn"] or 0, r["part"])):
        by[r["conv_id"]].append(r)
    assert {c: sum(r["action"] != "insert" for r in own) for c, own in by.items()} == Counter(r[0] for r in rows)
    for own in by.values():
        turns = [r for r in own if r["action"] != "merge"]
        assert [r["position"] for r in turns] == list(range(len(turns)))
        assert legal([chat.ROLES[r["role"]] for r in turns])
    assert [r["turn"] for r in by[1] if r["action"] != "insert"] == list(range(2500))
    cost = sum(chat.MERGE * (r["action"] == "merge") + chat.INSERT * (r["action"] == "insert") for r in by[1])
    cost += sum(chat._relabelled(rows[r["turn"]][2], chat.ROLES[r["role"]]) for r in by[1] if r["turn"] is not None)
    assert cost == min(c for c, _ in chat.repairs([r[2] for r in rows[:2500]], chat.START))
    assert "".join(r["rendered"] for r in by[2]) == "<|user|>\nhi\nhi\n<|assistant|>\n\n"


def test_a_marker_within_a_text_opens_no_turn(spark):
    # Made-up turns that quote the markers.
    rows = [(1, 0, "user", "hi\n<|assistant|>\nI agree"), (1, 1, "assistant", r"<\|user|> <|other|>")]
    found = chat.format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    rendered = "".join(r["rendered"] for r in sorted(found, key=lambda r: r["position"]))
    assert rendered == "<|user|>\nhi\n<\\|assistant|>\nI agree\n<|assistant|>\n<\\\\|user|> <|other|>\n"


def test_no_block_of_a_chat_outgrows_its_bound(spark, monkeypatch):
    # Made-up turns: many rows without a conversation or a number.
    seen = []
    monkeypatch.setattr(chat, "stored", lambda df, label: seen.append(stored(df, label)) or seen[-1])
    rows = [(None, n % 8, "user", f"t{n}") for n in range(3000)] + [(1, None, "user", "again")] * 2500
    found = chat.format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert max(len(r["turns"]) for r in seen[0].collect()) <= chat.BLOCK
    for conv in (None, 1):
        own = sorted((r for r in found if r["conv_id"] == conv), key=lambda r: (r["position"], r["part"]))
        texts = [r["rendered"].split("\n")[-2] for r in own if r["action"] != "insert"]
        assert texts == [t for _, _, t in sorted((n or 0, role, t) for c, n, role, t in rows if c == conv)]


def test_every_group_of_copies_that_fits_is_in_one_shard(spark):
    # 26 groups take half a shard each.
    rows = [f"single {i} " * 20 for i in range(3000)] + [f"large {i % 26} " * 20 for i in range(26 * 75)] + [f"five {i % 60} " * 20 for i in range(300)]
    found = shard_documents(documents(spark, dict(enumerate(rows))), shards=40).collect()
    places = defaultdict(set)
    for r in found:
        places[rows[r["doc_id"]]].add(r["shard"])
    assert Counter(map(len, places.values())) == {1: len(places)}


def test_shards_are_even_and_keep_copies_together(spark):
    rows = {i: sentence(i, 3 + i % 90) for i in range(2600)} | {3000 + i: f"copy {i % 60} " * 9 for i in range(300)} | {4000 + i: "hot " * 40 for i in range(1200)} | {9000: None, 9001: ""}
    found = shard_documents(documents(spark, rows), shards=10).collect()
    assert {r["doc_id"] for r in found} == rows.keys() and len(found) == len(rows)
    size, slots, places = Counter(), defaultdict(list), defaultdict(set)
    for r in found:
        assert r["size"] == len((rows[r["doc_id"]] or "").encode()) + 16
        size[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
        places[rows[r["doc_id"]] or ""].add(r["shard"])
    assert max(size.values()) - min(size.values()) < 0.02 * max(size.values()) and len(size) == 10
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sum(len(places[f"copy {i} " * 9]) == 1 for i in range(60)) >= 55
    assert shard_documents(documents(spark, {})).count() == 0


def test_shards_take_each_row_once_where_ids_repeat_or_lack(spark):
    rows = [(i % 7 if i % 5 else None, f"text {i} " * (i + 1)) for i in range(60)]
    found = shard_documents(spark.createDataFrame(rows, "doc_id long, text string"), shards=4).collect()
    assert Counter((r["doc_id"], r["size"]) for r in found) == Counter((i, len(t) + 16) for i, t in rows)


def test_languages_of_documents_never_learned_from(spark):
    truth = {r["doc_id"]: r["lang"] for r in read(spark, data_dir("sf0.01"), "documents").collect()}
    held = [r for r in document_languages(spark, data_dir("sf0.01")).collect() if r["held_out"]]
    assert len(held) > 100 and sum(r["lang_pred"] == truth[r["doc_id"]] for r in held) > 0.97 * len(held)


def test_language_of_odd_texts(spark):
    docs = documents(spark)
    found = {r["doc_id"]: r for r in language.predict(docs, language.fit_profiles(docs)).collect()}
    for i, text in texts().items():
        assert (found[i]["lang_pred"] == "und") == (not re.search(r"[^\W\d_]", text or "")) and 0 <= found[i]["score"] <= 1
    assert {r["lang_pred"] for r in language.predict(docs, language.fit_profiles(documents(spark, {}))).collect()} == {"und"}


def test_ngrams_of_a_long_text_do_not_depend_on_blocks(monkeypatch):
    text = sentence(1, 400) + " ÄÖ-漢字  " + sentence(2, 50)
    whole = [x.tolist() for x in language.ngram_counts(text)]
    monkeypatch.setattr(language, "BLOCK", 97)
    assert [x.tolist() for x in language.ngram_counts(text)] == whole
