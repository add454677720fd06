"""Consistency checks across the clean tables and the marts.

Each check returns a small result whose law holds on any input; a data team runs
them after a build to catch a broken join or rule before readers do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.plans import marts
from kiln.plans.cleaning import Silver
from kiln.plans.entities import ENTITIES, FACTS
from kiln.plans.reports import union_all

SUM_TYPE = "decimal(38,10)"


def _total(df: DataFrame, column: str, alias: str) -> DataFrame:
    return df.agg(F.sum(column).cast(SUM_TYPE).alias(alias))


def revenue_reconciliation(s: Silver) -> DataFrame:
    """Revenue summed over every revenue-carrying mart, against the clean payments total."""
    parts = [
        _total(marts.monthly_revenue_summary(s), "total_monthly_revenue", "rev_monthly"),
        _total(marts.top_students_by_spending(s), "total_spent", "rev_by_student"),
        _total(marts.course_payments_summary(s), "total_revenue", "rev_by_course"),
        _total(marts.payment_method_distribution(s), "total_revenue", "rev_by_method"),
        _total(marts.revenue_per_course(s), "total_revenue", "rev_by_course_month"),
        _total(marts.total_spending_per_student(s), "total_spent", "rev_total_spending"),
        _total(s.payments, "amount", "_clean_total"),
    ]
    row = parts[0]
    for p in parts[1:]:
        row = row.crossJoin(p)  # one-row aggregates only
    names = ["rev_monthly", "rev_by_student", "rev_by_course", "rev_by_method", "rev_by_course_month", "rev_total_spending"]
    zero = F.lit(0).cast(SUM_TYPE)
    agree = F.lit(True)
    for n in names:
        agree = agree & (F.coalesce(F.col(n), zero) == F.coalesce(F.col("_clean_total"), zero))
    return row.select(*names, agree.alias("agree"))


def student_partition_check(s: Silver) -> DataFrame:
    """Students with and without payments must split the clean students exactly."""
    overview = marts.student_overview(s).agg(F.count(F.lit(1)).alias("students"))
    without = marts.students_with_no_payments(s)
    with_pay = marts.total_spending_per_student(s)
    without_n = without.agg(F.count(F.lit(1)).alias("without_payments"))
    with_n = with_pay.agg(F.count(F.lit(1)).alias("with_payments"))
    overlap = without.select("student_id").join(with_pay.select("student_id"), "student_id").agg(
        F.count(F.lit(1)).alias("overlap")
    )
    row = overview.crossJoin(without_n).crossJoin(with_n).crossJoin(overlap)  # one-row aggregates only
    return row.select(
        "students",
        "without_payments",
        "with_payments",
        "overlap",
        ((F.col("overlap") == 0) & (F.col("without_payments") + F.col("with_payments") == F.col("students"))).alias(
            "is_partition"
        ),
    )


def foreign_key_integrity(s: Silver) -> DataFrame:
    """Unique non-NULL keys per clean table, and every fact reference resolving to a clean parent."""
    frames = []
    for name, entity in ENTITIES.items():
        table = s.clean(name)
        key = entity.key
        dup = (
            table.where(F.col(key).isNotNull())
            .groupBy(key)
            .count()
            .where(F.col("count") > 1)
            .agg(F.count(F.lit(1)).alias("violations"))
            .select(F.lit(name).alias("table_name"), F.lit("duplicate_keys").alias("check_name"), "violations")
        )
        nulls = table.agg(F.count_if(F.col(key).isNull()).alias("violations")).select(
            F.lit(name).alias("table_name"), F.lit("null_keys").alias("check_name"), "violations"
        )
        frames += [dup, nulls]
        if name in FACTS:
            for column, parent, check in (
                ("student_id", "students", "missing_student"),
                ("course_id", "courses", "missing_course"),
            ):
                parent_keys = s.clean(parent).select(F.col(ENTITIES[parent].key).alias(column))
                missing = table.join(parent_keys, column, "left_anti").agg(F.count(F.lit(1)).alias("violations"))
                frames.append(missing.select(F.lit(name).alias("table_name"), F.lit(check).alias("check_name"), "violations"))
    return union_all(frames)


def as_raw_text(annotated: DataFrame, columns) -> DataFrame:
    """Clean rows written back as raw text (dates as yyyy-MM-dd, numbers as plain
    decimals, NULL kept), keeping their source positions."""
    from kiln.operators.rules import ALIVE
    from kiln.plans.cleaning import POSITION

    def text(c: str):
        dtype = dict(annotated.dtypes)[c]
        return F.date_format(F.col(c), "yyyy-MM-dd") if dtype == "date" else F.col(c).cast("string")

    return annotated.where(F.col(ALIVE)).select(*[text(c).alias(c) for c in columns], *POSITION)


def reclean_stability(raws) -> DataFrame:
    """Clean the raw tables, feed the clean rows back as raw text, clean again, and
    count what the second pass keeps, drops and repairs per table."""
    from kiln.operators.rules import ALIVE, DROP, HITS, REPAIR
    from kiln.plans.cleaning import clean_tables

    from kiln.sinks.store import stored

    # The second pass and the count of clean rows start from stored first-pass rows rather than re-deriving them.
    first = {n: stored(as_raw_text(c.annotated, c.entity.columns), "recleaned") for n, c in clean_tables(raws).cleaned.items()}
    again = clean_tables(first)
    frames = []
    for name in ENTITIES:
        one = first[name].agg(F.count(F.lit(1)).alias("clean_rows"))
        two = again.cleaned[name].annotated.agg(
            F.count_if(F.col(ALIVE)).alias("reclean_rows"),
            F.coalesce(F.sum(F.size(F.filter(HITS, lambda h: h["action"] == DROP))), F.lit(0)).cast("bigint").alias("reclean_drops"),
            F.coalesce(F.sum(F.size(F.filter(HITS, lambda h: h["action"] == REPAIR))), F.lit(0)).cast("bigint").alias("reclean_repairs"),
        )
        frames.append(one.crossJoin(two).select(F.lit(name).alias("table_name"), "*"))  # one-row aggregates
    return union_all(frames)
