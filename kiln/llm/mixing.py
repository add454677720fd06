"""Mixing sources to target weights by hierarchical budgeting.

A token budget is handed down a tree of groups, for example domain, language and
source, in proportion to the weights of the groups at each level.  A group that has
fewer tokens than its share gives the rest to its siblings; only when a whole branch
runs short does the shortage reach the level above.  Each leaf then takes documents in
a seeded random order until its budget is used: whole passes over the leaf first, then
the start of one more pass.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kiln.operators.keys import measure
from kiln.sinks.store import stored

# Each leaf's random order is cut into this many slices, so that running sums are taken
# over slices and within one slice, never over a whole leaf.
SLICES = 1024
MISSING = "(none)"
# The weight of a value that a level's weights do not list, as a part of their smallest above 0.
UNLISTED = 0.5


def word_count(text: Column) -> Column:
    """White-space separated words, as a measure of length that needs no tokenizer."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def _weight(name: str, weights: Mapping[str, float]) -> Column:
    if not weights:
        return F.lit(1.0)
    unlisted = UNLISTED * min((float(w) for w in weights.values() if w > 0), default=1.0)
    return F.coalesce(F.create_map(*[F.lit(x) for k, w in weights.items() for x in (k, float(w))])[F.col(name)], F.lit(unlisted))


def _shares(groups: DataFrame, parent: Sequence[str], name: str, weights: Mapping[str, float]) -> DataFrame:
    """``give`` for each of ``groups`` (supply, budget of the parent): weighted shares that never exceed the supply."""
    weight = _weight(name, weights)
    siblings = Window.partitionBy(*parent)
    # From the group that runs short first to the one that runs short last.
    ordered = siblings.orderBy(F.col("weight") == 0, F.col("supply") / F.nullif("weight", F.lit(0.0)), name)
    before = F.coalesce(F.sum("supply").over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    remaining = F.sum("weight").over(ordered.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = (F.col("budget") - before) / F.nullif(remaining, F.lit(0.0))
    return (
        groups.withColumn("weight", weight)
        .withColumn("level", F.when(F.col("weight") > 0, level))
        .withColumn("give", F.greatest(F.lit(0.0), F.least("supply", F.coalesce(F.max("level").over(siblings), F.lit(0.0)) * F.col("weight"))))
        .drop("weight", "level")
    )


def leaf_budgets(leaves: DataFrame, weights: Mapping[str, Mapping[str, float]], share: float, epochs: float) -> DataFrame:
    """``leaves`` (the levels and ``tokens``) with each leaf's ``budget`` in tokens.

    The whole budget is ``share`` of all tokens; a leaf can give its tokens ``epochs``
    times.  ``weights`` maps each level, outermost first, to the weights of its values: an
    empty mapping weighs all alike, a value that a mapping lacks has ``UNLISTED`` times its
    smallest weight above 0.  Only a weight of 0 leaves a group out, and a branch is not
    counted on for the tokens of such groups.
    """
    levels = list(weights)
    usable = reduce(and_, (_weight(name, weights[name]) > 0 for name in levels), F.lit(True))
    supplied = leaves.withColumn("supply", F.when(usable, F.col("tokens") * float(epochs)).otherwise(0.0))
    # Every group hangs below one root, so that the first level has a parent as well.
    budgets = supplied.groupBy(F.lit(0).alias("root")).agg((F.sum("tokens") * float(share)).alias("budget"))
    for depth, name in enumerate(levels):
        parent = ["root", *levels[:depth]]
        groups = supplied.withColumn("root", F.lit(0)).groupBy(*parent, name).agg(F.sum("supply").cast("double").alias("supply"))
        budgets = _shares(groups.join(budgets, parent), parent, name, weights[name]).select(*parent, name, F.col("give").alias("budget"))
    return leaves.join(budgets.drop("root"), levels)


def mix(
    docs: DataFrame, levels: Mapping[str, Column], weights: Mapping[str, Mapping[str, float]], share: float, epochs: float = 1, seed: int = 0
) -> DataFrame:
    """How often each document of ``docs`` goes into the mixture.

    ``levels`` names the tree's levels, outermost first, and gives each as a column of
    ``docs``; ``weights`` and ``share`` are those of :func:`leaf_budgets`.  Returns doc_id,
    the levels, tokens (white-space separated words) and copies, 0 for a document left out.
    A missing value of a level is a group named ``(none)``.  A leaf's last document is
    taken whole, so a leaf exceeds its budget by less than one document.  Documents without a word
    take no room and are taken whenever their place in the order is.  Columns of ``docs``
    other than ``doc_id``, ``text`` and those of ``levels`` are ignored.
    """
    names = list(levels)
    groups = [F.coalesce(column.cast("string"), F.lit(MISSING)).alias(name) for name, column in levels.items()]
    sized = docs.select("doc_id", *groups, word_count(F.col("text")).alias("tokens"))
    turn = F.xxhash64(F.lit(seed), "doc_id")
    sized = stored(sized.select("*", turn.alias("turn"), F.pmod(turn, F.lit(SLICES)).alias("slice")), "sized")

    slices = sized.groupBy(*names, "slice").agg(F.sum("tokens").alias("slice_tokens"))
    leaves = leaf_budgets(slices.groupBy(*names).agg(F.sum("slice_tokens").alias("tokens")), {n: weights.get(n, {}) for n in names}, share, epochs)
    passes = F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens"))).otherwise(0)
    leaves = leaves.select(*names, passes.alias("passes"), (F.col("budget") - passes * F.col("tokens")).alias("rest"))
    so_far = F.sum("slice_tokens").over(Window.partitionBy(*names).orderBy("slice")) - F.col("slice_tokens")
    placed = slices.withColumn("before", so_far).join(leaves, names).drop("slice_tokens").withColumn("room", F.col("rest") - F.col("before")).drop("rest", "before")
    # Slices before the last one taken are taken whole, so only that one is put in order.
    ends = slices.select(*names, "slice", "slice_tokens")
    placed = placed.join(ends, [*names, "slice"])
    rows = sized.join(measure(placed).joinable(), [*names, "slice"])
    split = (F.col("room") > 0) & (F.col("room") < F.col("slice_tokens"))
    within = Window.partitionBy(*names, "slice").orderBy("turn", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    cut = rows.where(split).withColumn("more", F.coalesce(F.sum("tokens").over(within), F.lit(0)) < F.col("room"))
    whole = rows.where(~split).withColumn("more", F.col("room") > 0)
    return cut.unionByName(whole).select("doc_id", *names, "tokens", (F.col("passes") + F.col("more").cast("long")).cast("long").alias("copies"))
