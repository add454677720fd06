"""The column builders reproduce Python's str.strip/title/istitle/islower."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kiln.functions import text

SAMPLES = [
    "anne-marie o'neil",
    "McKay",
    "Bo O'Neil",
    "  padded  ",
    "　ideographic　",
    "\x1c\x1dseparators\x1e\x1f",
    "tab\t",
    "ÉCOLE élève",
    "Øsrike Garbrawen",
    "van der Berg",
    "12345",
    "",
    "a1b2c3",
    "x-y z",
    "DROPPED",
    "hello world",
    "Hello World",
    "ǅemal",
    "ΣΊΣΥΦΟΣ",
    "über straße",
]

# Characters the generator mixes: letters of several scripts, digits, punctuation and whitespace.
ALPHABET = "abcXYZéÉøØßñΣσ1 -'\t　\x1c.ǅ"


def run(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(fn(F.col("s"))).collect()]


def test_strip_matches_python(spark):
    assert run(spark, SAMPLES, text.strip) == [s.strip() for s in SAMPLES]


def plain_case(s):
    """True when no character has a title-case form different from its upper case
    (such as 'ß' or the digraph 'ǅ'; Spark upper-cases where Python title-cases),
    and no Greek sigma, whose final form Python decides by looking past punctuation."""
    return all(c.title() == c.upper() for c in s) and not any(c in "Σσς" for c in s)


def test_title_matches_python(spark):
    plain = [s for s in SAMPLES if plain_case(s)]
    assert run(spark, plain, text.title) == [s.title() for s in plain]


def test_case_tests_match_python(spark):
    assert run(spark, SAMPLES, text.is_title) == [s.istitle() for s in SAMPLES]
    assert run(spark, SAMPLES, text.is_lower) == [s.islower() for s in SAMPLES]


def test_null_in_null_out(spark):
    for fn in (text.strip, text.title, text.is_title, text.is_lower):
        assert run(spark, [None], fn) == [None]


def test_missing_tokens(spark):
    values = ["NA", " NA", "nan", "NaN", "", "None", "x", "#N/A N/A", None]
    assert run(spark, values, text.null_missing) == [None, " NA", None, None, None, None, "x", None, None]


def test_blank(spark):
    values = [None, "", "  ", "　\t", " a ", "\x1c"]
    assert run(spark, values, text.is_blank) == [True, True, True, True, False, True]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=12), min_size=1, max_size=30))
def test_generated_strings(spark, values):
    plain = [v for v in values if plain_case(v)]
    if not plain:
        return
    assert run(spark, plain, text.strip) == [v.strip() for v in plain]
    assert run(spark, plain, text.title) == [v.title() for v in plain]
    assert run(spark, plain, text.is_title) == [v.istitle() for v in plain]
    assert run(spark, plain, text.is_lower) == [v.islower() for v in plain]


@pytest.mark.parametrize(
    "raw,normal",
    [("NetBanking", "Netbanking"), ("Net Banking", "Net Banking"), (" UPI ", "Upi"), ("credit card", "Credit Card")],
)
def test_method_normalisation(spark, raw, normal):
    assert run(spark, [raw], text.normalize_method) == [normal]
