"""Bringing stored marts up to date from the clean rows that were merged in since.

Merges only ever add clean rows, so a mart changes in one of three ways:

* ``ADD``: sums, counts and earliest and latest dates of the new rows are added to the stored ones;
* ``SIGNED``: what a few touched entities contribute is taken off as it was before and
  added as it is now, for counts that a new row can also lower;
* ``REPLACE``: the rows of touched keys are built anew, for means and distinct counts.

Each way runs the mart's own definition, over the new rows or over the rows of the touched
entities.  Stored rows of other keys are carried over as they are.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.functions.metrics import pct
from kiln.operators.keys import measure
from kiln.plans.cleaning import FrozenSilver
from kiln.plans.entities import DIMENSIONS
from kiln.plans.marts import MART_FACTS, MART_KEYS, MARTS

ADD, SIGNED, REPLACE = "add", "signed", "replace"
Frames = Mapping[str, DataFrame]


@dataclass(frozen=True)
class Refresh:
    """How a mart follows new clean rows.

    ``totals`` says how each measure is put together (sum, min or max), ``shares`` gives percentages as
    (part, whole) columns, where a whole written ``*`` is the total of the part over all rows.
    ``touched`` are the columns that name the entities whose rows are looked at again."""

    way: str
    totals: Mapping[str, str] = field(default_factory=dict)
    shares: Mapping[str, tuple[str, str]] = field(default_factory=dict)
    touched: tuple[str, ...] = ()


SPENT = {"total_spent": "sum", "last_payment_date": "max"}
REFRESHES: dict[str, Refresh] = {
    "student_overview": Refresh(ADD),
    "students_with_no_payments": Refresh(REPLACE, touched=("student_id",)),
    "student_engagement": Refresh(
        SIGNED,
        {"total_enrolled_students": "sum", "students_attempted_assessment": "sum"},
        {"percentage_engaged": ("students_attempted_assessment", "total_enrolled_students")},
        ("student_id",),
    ),
    "top_students_by_score": Refresh(REPLACE, touched=("student_id",)),
    "monthly_revenue_summary": Refresh(ADD, {"total_monthly_revenue": "sum"}),
    "top_students_by_spending": Refresh(REPLACE, touched=("student_id",)),
    "course_payments_summary": Refresh(ADD, {"total_revenue": "sum", "total_payments": "sum", "first_payment_date": "min", "last_payment_date": "max"}),
    "course_assessment_summary": Refresh(REPLACE, touched=("course_id",)),
    "payment_method_distribution": Refresh(
        ADD, {"payment_count": "sum", "total_revenue": "sum", "last_payment_date": "max"}, {"percentage_of_payments": ("payment_count", "*")}
    ),
    "students_with_active_courses": Refresh(ADD, {"active_courses_count": "sum", "last_enroll_date": "max"}),
    "students_with_courses_not_attempted": Refresh(REPLACE, touched=("student_id",)),
    "revenue_per_course": Refresh(ADD, {"total_revenue": "sum"}),
    "dropout_rate_per_course": Refresh(
        ADD,
        {"dropped_students": "sum", "total_enrolled_students": "sum", "last_enroll_date": "max"},
        {"dropout_rate_percentage": ("dropped_students", "total_enrolled_students")},
    ),
    "total_spending_per_student": Refresh(ADD, SPENT),
    "pass_fail_rate": Refresh(
        SIGNED, {"failing_students": "sum", "passing_students": "sum"}, {"pass_rate_percentage": ("passing_students", "failing_students + passing_students")}, ("course_id", "student_id")
    ),
}


def restricted(frames: Frames, touched: DataFrame, columns: tuple[str, ...]) -> FrozenSilver:
    """The clean tables with only the rows of ``touched`` entities; tables without those columns stay whole."""
    out = {}
    for name, frame in frames.items():
        # A parent table is narrowed by its own key alone.
        mine = all(c in frame.columns for c in columns)
        out[name] = frame.join(touched, list(columns), "left_semi") if mine else frame
    return FrozenSilver(out)


def summed(rows: DataFrame, how: Refresh, keys: tuple[str, ...], columns: list[str]) -> DataFrame:
    """``rows``, parts of mart rows, put together by key; shares follow from the new totals."""
    carried = [c for c in columns if c not in keys and c not in how.totals and c not in how.shares]
    totals = [getattr(F, f)(c).cast(rows.schema[c].dataType).alias(c) for c, f in how.totals.items()]
    out = rows.groupBy(*keys).agg(*totals, *[F.max(c).alias(c) for c in carried])
    for share, (part, whole) in how.shares.items():
        if whole == "*":
            out = out.crossJoin(F.broadcast(out.agg(F.sum(part).alias("_whole"))))  # one row
        else:
            out = out.withColumn("_whole", F.expr(whole))
        out = out.withColumn(share, pct(part, "_whole")).drop("_whole")
    return out.select(*columns)


def refreshed(name: str, stored: DataFrame, before: Frames, new: Frames, after: Frames) -> DataFrame:
    """Mart ``name`` as it is over the clean tables ``after``, from its ``stored`` rows over the tables ``before``.

    ``new`` has the rows that were added in between."""
    mart, how, keys = MARTS[name], REFRESHES[name], MART_KEYS[name]
    if how.way == ADD:
        # New facts may belong to earlier parents, but every row of a plain listing is its own.
        parents = {d: after[d] for d in DIMENSIONS} if MART_FACTS[name] else {}
        added = mart.build(FrozenSilver({**new, **parents})).select(*stored.columns)
        return summed(stored.union(added), how, keys, stored.columns) if how.totals else stored.union(added)
    sources = [new[n].select(*how.touched) for n in (*DIMENSIONS, *MART_FACTS[name]) if all(c in new[n].columns for c in how.touched)]
    touched = sources[0]
    for more in sources[1:]:
        touched = touched.union(more)
    touched = measure(touched.distinct()).joinable()
    now = mart.build(restricted(after, touched, how.touched)).select(*stored.columns)
    if how.way == REPLACE:
        return stored.join(touched, list(how.touched), "left_anti").union(now)
    was = mart.build(restricted(before, touched, how.touched))
    was = was.select(*[(-F.col(c)).cast(stored.schema[c].dataType).alias(c) if c in how.totals else F.col(c) for c in stored.columns])
    return summed(stored.union(now).union(was), how, keys, stored.columns)


def differences(old: DataFrame, new: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """One row: how many rows were added, removed and changed, matched by ``keys`` (NULL matches NULL)."""
    values = F.struct(*[F.col(c) for c in new.columns if c not in keys]) if len(keys) < len(new.columns) else F.struct(F.lit(1))
    sides = [frame.select(*keys, values.alias("_values"), F.lit(side).alias("_side")) for side, frame in enumerate((old, new))]
    matched = sides[0].union(sides[1]).groupBy(*keys).agg(
        F.min("_side").alias("first"), F.max("_side").alias("last"), F.min("_values").eqNullSafe(F.max("_values")).alias("same")
    )
    return matched.agg(
        F.count_if(F.expr("first = 1")).alias("rows_added"),
        F.count_if(F.expr("last = 0")).alias("rows_removed"),
        F.count_if(F.expr("first = 0 and last = 1 and not same")).alias("rows_changed"),
    )


