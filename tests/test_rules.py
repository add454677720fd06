"""The rule chain: order of effects, and plans that grow in step with the rules."""

import json
import time

from pyspark.sql import functions as F

from kiln.operators import rules as R


def test_rules_apply_in_order(spark):
    rules = [
        R.not_null(["a"], "no a"),
        R.repair("b", lambda c: c == F.lower(c), F.lower, "case"),
        R.normalize("b", lambda c: F.concat(c, F.lit("!"))),
        R.one_of("b", ["x!", "y!"], "enum"),
        R.in_range("a", 0, 9, "range"),
    ]
    rows = spark.createDataFrame([(1, "X"), (None, "X"), (50, "Z"), (50, "y"), (2, None)], "a int, b string")
    out = R.apply_rules(rows, ["a", "b"], rules).collect()
    seen = [(r["_alive"], [(h["reason"], json.loads(h["rejected_data"])["b"]) for h in r["_hits"]]) for r in out]
    assert seen == [
        (True, [("case", "X")]),
        (False, [("no a", "X")]),
        (False, [("case", "Z"), ("enum", "z!")]),
        (False, [("range", "y!")]),
        (False, [("case", None), ("enum", None)]),
    ]
    assert out[0]["b"] == "x!"


def test_forty_rules_plan_quickly(spark):
    rows = spark.createDataFrame([(1, "x")], "a int, b string")
    start = time.monotonic()
    out = R.apply_rules(rows, ["a", "b"], [R.in_range("a", -n, n + 1, f"range {n}") for n in range(40)]).collect()
    assert out[0]["_alive"] and time.monotonic() - start < 60
