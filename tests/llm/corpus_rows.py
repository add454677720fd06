"""Small made-up documents for the tests, odd ones among them."""

import random

WORDS = "river stone lamp window garden copper silent forest marble engine velvet harbor candle meadow signal thunder basket mirror".split()
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, size string, shard string, component_id string"


def sentence(seed, n):
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randrange(30)) for _ in range(n))


def edited(text, seed, changes):
    pick, words = random.Random(seed), text.split()
    for _ in range(changes):
        words[pick.randrange(len(words))] = f"new{pick.randrange(10**6)}"
    return " ".join(words)


def texts():
    """Texts by doc_id: copies, near copies of every degree, empty and very long texts."""
    base, long_text = sentence(1, 120), sentence(2, 60_000)
    out = [base] * 5 + [base.replace(" ", "\n ")] + [edited(base, i, i % 12) for i in range(40)]
    out += [long_text, edited(long_text, 3, 50), None, "", " \t\n", "one", "One", "two words", "¡ß漢字！ öne\u00a0x", "x" * 30_000, "12 34 --"]
    return dict(enumerate(out + [sentence(i, 30) for i in range(100, 130)], start=3))


def documents(spark, rows=None):
    """The documents as a table whose further columns bear names that the operators use themselves."""
    rows = texts() if rows is None else rows
    langs = ["en", "de", None]
    data = [(i, t, langs[i % 3], None if i % 7 == 0 else f"src{i % 12}", None, "a", "b", "c", "d") for i, t in rows.items()]
    return spark.createDataFrame(data, SCHEMA)
