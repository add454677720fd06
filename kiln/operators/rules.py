"""An ordered chain of data-quality rules with an audit trail.

Each rule sees the rows that survived the rules before it, with their repairs
applied.  A drop rule removes the row; a repair rule rewrites one column and keeps
the row.  Every hit is recorded with the row as that rule saw it.

The whole chain is projections over the input: each rule's test is computed once, the
first drop rule that fires ends the chain, and hit records are built only where a rule
fires, so the plan grows in step with the number of rules.  The clean rows and the audit records are two filters of that
single annotated frame, so the data is read and shuffled once.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DROP = "drop"
REPAIR = "repair"
NORMALIZE = "normalize"

ALIVE = "_alive"
HITS = "_hits"
END = "_end"

Test = Callable[[Mapping[str, Column]], Column]


@dataclass(frozen=True)
class Rule:
    """One validation rule.

    ``fires`` maps the current columns to a predicate; NULL counts as not firing.
    A repair rule names the ``column`` it rewrites and the ``fix`` applied to it.
    """

    reason: str
    fires: Test
    action: str = DROP
    column: str | None = None
    fix: Callable[[Column], Column] | None = None


def not_null(columns: Sequence[str], reason: str) -> Rule:
    """Drop rows where any of ``columns`` is NULL."""

    def fires(c: Mapping[str, Column]) -> Column:
        out = F.lit(False)
        for name in columns:
            out = out | c[name].isNull()
        return out

    return Rule(reason, fires)


def not_blank(column: str, reason: str, blank: Callable[[Column], Column]) -> Rule:
    """Drop rows whose ``column`` is NULL or blank by the given test."""
    return Rule(reason, lambda c: blank(c[column]))


def in_range(column: str, low: int, high: int, reason: str) -> Rule:
    """Drop rows whose ``column`` lies outside ``[low, high]``; NULL passes."""
    return Rule(reason, lambda c: ~c[column].between(low, high))


def one_of(column: str, allowed: Sequence[str], reason: str) -> Rule:
    """Drop rows whose ``column`` is not exactly one of ``allowed``; NULL fails."""
    return Rule(reason, lambda c: ~F.coalesce(c[column].isin(*allowed), F.lit(False)))


def repair(column: str, acceptable: Callable[[Column], Column], fix: Callable[[Column], Column], reason: str) -> Rule:
    """Audit rows whose ``column`` is not acceptable (NULL included), rewrite it with ``fix`` and keep them."""
    return Rule(reason, lambda c: ~F.coalesce(acceptable(c[column]), F.lit(False)), REPAIR, column, fix)


def normalize(column: str, fix: Callable[[Column], Column]) -> Rule:
    """Rewrite ``column`` for all later rules; no row is dropped or audited."""
    return Rule("", lambda c: F.lit(True), NORMALIZE, column, fix)


def flagged(flags: Sequence[str], reason: str) -> Rule:
    """Drop rows on which any precomputed boolean flag column is true."""

    def fires(_: Mapping[str, Column]) -> Column:
        out = F.lit(False)
        for name in flags:
            out = out | F.coalesce(F.col(name), F.lit(False))
        return out

    return Rule(reason, fires)


def hit_record(rule_no: int, rule: Rule, seen: Column) -> Column:
    return F.struct(
        F.lit(rule_no).alias("rule_no"),
        F.lit(rule.reason).alias("reason"),
        F.lit(rule.action).alias("action"),
        seen.alias("rejected_data"),
    )


def row_json(current: Mapping[str, Column], columns: Sequence[str]) -> Column:
    """The row as a JSON object of ``columns``; NULL fields are written as null."""
    return F.to_json(F.struct(*[current[c].alias(c) for c in columns]), {"ignoreNullFields": "false"})


def apply_rules(df: DataFrame, columns: Sequence[str], rules: Sequence[Rule]) -> DataFrame:
    """Annotate ``df`` with the outcome of ``rules`` applied in order.

    Returns every input column (entity ``columns`` carrying their repaired values)
    plus ``_alive`` (survived every drop rule) and ``_hits``, an array of
    ``struct<rule_no, reason, action, rejected_data>`` for each rule that fired.
    """
    current: dict[str, Column] = {c: F.col(c) for c in columns}
    waiting: dict[str, Column] = {}
    audited: list[tuple[Rule, str, dict[str, Column]]] = []
    work = df
    for rule in rules:
        if rule.action != NORMALIZE:
            flag = f"_fires_{len(audited) + 1}"
            waiting[flag] = F.coalesce(rule.fires(current), F.lit(False))
            audited.append((rule, flag, dict(current)))
        if rule.action != DROP:
            # The rewritten value becomes a column, so that later rules refer to it by name.
            assert rule.column is not None and rule.fix is not None
            work, waiting = work.withColumns(waiting) if waiting else work, {}
            old, new = current[rule.column], f"_{rule.column}_{len(audited)}"
            fixed = rule.fix(old)
            work = work.withColumn(new, fixed if rule.action == NORMALIZE else F.when(F.col(flag), fixed).otherwise(old))
            current[rule.column] = F.col(new)
    # The first drop rule that fires ends the chain for its row.
    ends = [F.when(F.col(flag), F.lit(n)) for n, (rule, flag, _) in enumerate(audited, start=1) if rule.action == DROP]
    work = (work.withColumns(waiting) if waiting else work).withColumn(END, F.coalesce(*ends, F.lit(len(audited) + 1)))
    hits = [
        F.when(F.col(flag) & (F.col(END) >= n), hit_record(n, rule, row_json(seen, columns)))
        for n, (rule, flag, seen) in enumerate(audited, start=1)
    ]
    hit_array = F.filter(F.array(*hits), lambda h: h.isNotNull()) if hits else F.array()
    return work.select(
        *[current[c].alias(c) for c in columns],
        *[F.col(c) for c in df.columns if c not in current],
        (F.col(END) > len(audited)).alias(ALIVE),
        hit_array.alias(HITS),
    )


def survivors(annotated: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The rows that passed every drop rule, with repairs applied."""
    return annotated.where(F.col(ALIVE)).select(*columns)


def hits(annotated: DataFrame, table_name: str, position: Sequence[str] = ("src_file", "src_line")) -> DataFrame:
    """One row per rule hit: table, source position, rule number, reason, action and row JSON."""
    return (
        annotated.where(F.size(HITS) > 0)
        .select(F.lit(table_name).alias("table_name"), *position, F.explode(HITS).alias("h"))
        .select("table_name", *position, "h.rule_no", "h.reason", "h.action", "h.rejected_data")
    )
