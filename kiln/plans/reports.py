"""Diagnostic reports over the cleaning layer.

These explain what cleaning does to the raw rows: how each text column parses,
which key groups collapse, which rows each rule would flag when tested on its own,
which rows the chain drops or repairs, and how every raw row is accounted for.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiln.functions import coerce, text
from kiln.operators import dedup
from kiln.operators.rules import ALIVE, DROP, HITS, REPAIR
from kiln.plans.cleaning import POSITION, RAW_PREFIX, Silver, deduplicate, prepare, raw_column
from kiln.plans.entities import (
    ENTITIES,
    METHODS,
    REPAIR_REASONS,
    STATUSES,
    Entity,
)
from kiln.sinks.store import Catalog


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def deduplicated_with_raw(raw: DataFrame, entity: Entity, keep_raw: Sequence[str] = ()) -> DataFrame:
    """Coerced, deduplicated rows (methods normalised) that also carry chosen raw
    columns as stored, as ``_raw_<name>``."""
    rows = dedup.keep_first(prepare(raw, entity, tuple(keep_raw)), entity.key, POSITION)
    if entity.name == "payments":
        rows = rows.withColumn("method", text.normalize_method(F.col("method")))
    return rows


def _unpivot(raws: Mapping[str, DataFrame], columns_of, value_name: str, cast: str | None) -> DataFrame:
    """One row per (raw row, column): the text as stored and its parsed value.

    Each table is read and parsed once; its columns are unpivoted with a single
    ``explode`` rather than one scan per column.  Rows delivered at the same position are
    copies, which are left out before there are as many cells as columns for each.
    """
    frames = []
    for name, raw in raws.items():
        entity = ENTITIES[name]
        cols = columns_of(entity)
        if not cols:
            continue
        rows = dedup.distinct_rows(raw.select(*POSITION, *cols), POSITION)
        typed = prepare(rows, entity, tuple(cols))
        cells = F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col(RAW_PREFIX + c).alias("raw_value"),
                        (F.col(c).cast(cast) if cast else F.col(c)).alias(value_name),
                    )
                    for c in cols
                ]
            )
        )
        frames.append(
            typed.select(F.lit(name).alias("table_name"), *POSITION, cells.alias("cell")).select(
                "table_name", *POSITION, "cell.*"
            )
        )
    return union_all(frames)


def coerce_numeric_report(raws: Mapping[str, DataFrame]) -> DataFrame:
    """Every numeric raw value with the exact decimal it parses to (NULL if none)."""
    return _unpivot(raws, lambda e: e.numeric_columns, "number", coerce.DECIMAL_TYPE)


def coerce_dates_report(raws: Mapping[str, DataFrame]) -> DataFrame:
    """Every raw date value with the calendar date it parses to (NULL if none)."""
    return _unpivot(raws, lambda e: e.date_columns, "date", None)


def string_cleanup_report(students: DataFrame) -> DataFrame:
    """Names and emails with the loader's stripping, title casing and case tests."""
    name = raw_column(students, "name")
    email = raw_column(students, "email")
    return students.select(
        *POSITION,
        name.alias("name"),
        email.alias("email"),
        text.strip(email).alias("email_stripped"),
        text.title(name).alias("name_title"),
        text.is_title(name).alias("name_is_title"),
        text.is_lower(name).alias("name_is_lower"),
    ).distinct()


def normalize_method_report(payments: DataFrame) -> DataFrame:
    """Per raw method spelling: its normal form, whether it is allowed, and how many rows hold it."""
    positions = payments.select(F.col("method").alias("method_raw"), *POSITION).distinct()
    counted = positions.groupBy("method_raw").agg(F.count(F.lit(1)).alias("payments"))
    method = text.normalize_method(text.null_missing(F.col("method_raw")))
    return counted.select(
        "method_raw",
        method.alias("method"),
        F.coalesce(method.isin(*METHODS), F.lit(False)).alias("valid"),
        "payments",
    )


def dedup_report(raws: Mapping[str, DataFrame]) -> DataFrame:
    """Key groups with more than one row: the key, the group size and the row kept."""
    frames = []
    for name, raw in raws.items():
        entity = ENTITIES[name]
        rows = deduplicate(prepare(raw, entity), entity)
        frames.append(
            rows.where(F.col(dedup.GROUP_ROWS) > 1).select(
                F.lit(name).alias("table_name"),
                F.col(entity.key).alias("key_value"),
                F.col(dedup.GROUP_ROWS).alias("rows"),
                F.col("src_file").alias("kept_src_file"),
                F.col("src_line").alias("kept_src_line"),
            )
        )
    return union_all(frames)


# Required column groups tested by the not-null rules.
REQUIRED = {
    "students": (("student_id",),),
    "courses": (("course_id",), ("price",)),
    "enrollment": (("enrollment_id",), ("student_id", "course_id")),
    "assessment": (("assessment_id",), ("student_id", "course_id"), ("score",)),
    "payments": (("payment_id",), ("student_id", "course_id"), ("amount",)),
}


def _standalone(rows: DataFrame, table: str, tests: Sequence[tuple[Column, Column]]) -> DataFrame:
    """Explode (fires, payload struct) pairs into one row per firing test."""
    arr = F.filter(F.array(*[F.when(t, p) for t, p in tests]), lambda x: x.isNotNull())
    return rows.select(F.lit(table).alias("table_name"), *POSITION, F.explode(arr).alias("t")).select(
        "table_name", *POSITION, "t.*"
    )


def rule_not_null_report(raws: Mapping[str, DataFrame]) -> DataFrame:
    frames = []
    for name, raw in raws.items():
        rows = deduplicated_with_raw(raw, ENTITIES[name])
        tests = []
        for group in REQUIRED[name]:
            fires = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in group])
            tests.append((fires, F.struct(F.lit("/".join(group)).alias("required"))))
        frames.append(_standalone(rows, name, tests))
    return union_all(frames)


def rule_not_blank_report(students: DataFrame) -> DataFrame:
    rows = deduplicated_with_raw(students, ENTITIES["students"], keep_raw=("city",))
    return rows.where(text.is_blank(F.col("city"))).select(
        *POSITION, "student_id", F.col(RAW_PREFIX + "city").alias("city_raw")
    )


# Inclusive allowed ranges of the range rules.
RANGES = {"courses": ("price", 50, 500), "assessment": ("score", 0, 100), "payments": ("amount", 50, 500)}


def rule_range_report(raws: Mapping[str, DataFrame]) -> DataFrame:
    frames = []
    for name, (column, low, high) in RANGES.items():
        rows = deduplicated_with_raw(raws[name], ENTITIES[name])
        frames.append(
            rows.where(~F.col(column).between(low, high)).select(
                F.lit(name).alias("table_name"), *POSITION, F.lit(column).alias("column_name"), F.col(column).alias("value")
            )
        )
    return union_all(frames)


def rule_enum_report(enrollment: DataFrame, payments: DataFrame) -> DataFrame:
    frames = []
    for name, raw, column, allowed in (
        ("enrollment", enrollment, "status", STATUSES),
        ("payments", payments, "method", METHODS),
    ):
        rows = deduplicated_with_raw(raw, ENTITIES[name], keep_raw=(column,))
        frames.append(
            rows.where(~F.coalesce(F.col(column).isin(*allowed), F.lit(False))).select(
                F.lit(name).alias("table_name"),
                *POSITION,
                F.lit(column).alias("column_name"),
                F.col(RAW_PREFIX + column).alias("value_raw"),
            )
        )
    return union_all(frames)


def rule_repair_report(students: DataFrame, courses: DataFrame) -> DataFrame:
    def payload(column: str, fix: Column) -> Column:
        return F.struct(F.lit(column).alias("column_name"), F.col(column).alias("before"), fix.alias("after"))

    s = deduplicated_with_raw(students, ENTITIES["students"])
    email, name = F.col("email"), F.col("name")
    student_hits = _standalone(
        s,
        "students",
        [
            (email.isNull() | (text.strip(email) != email), payload("email", text.strip(email))),
            (~F.coalesce(text.is_title(name), F.lit(False)), payload("name", text.title(name))),
        ],
    )
    c = deduplicated_with_raw(courses, ENTITIES["courses"])
    category = F.col("category")
    course_hits = _standalone(
        c, "courses", [(~F.coalesce(text.is_lower(category), F.lit(False)), payload("category", F.lower(category)))]
    )
    return student_hits.unionByName(course_hits)


def quarantine(silver: Silver) -> DataFrame:
    """Rows removed by a drop rule, with the reason that removed them."""
    frames = []
    for name, cleaned in silver.cleaned.items():
        drop_hit = F.filter(HITS, lambda h: h["action"] == DROP)[0]
        frames.append(
            cleaned.annotated.where(~F.col(ALIVE)).select(
                F.lit(name).alias("table_name"),
                *POSITION,
                F.col(cleaned.entity.key).alias("key_value"),
                drop_hit["reason"].alias("reason"),
            )
        )
    return union_all(frames)


def run_metrics(hits: DataFrame) -> DataFrame:
    """Audit records per table and reason, marked as a drop or a repair."""
    return hits.groupBy("table_name", "reason").agg(
        F.first("action").alias("action"), F.count(F.lit(1)).alias("hits")
    ).select(
        "table_name",
        "reason",
        F.when(F.col("reason").isin(*REPAIR_REASONS), F.lit(REPAIR)).otherwise(F.lit(DROP)).alias("action"),
        "hits",
    )


def audit_history(catalog: Catalog) -> DataFrame:
    """Audit records per committed run, table and reason; runs count from 1 in the order of their commits."""
    runs = list(dict.fromkeys(r.run_id for r in catalog.history() if r.layer == "audit"))
    spark = catalog.spark
    numbers = spark.createDataFrame(list(enumerate(runs, start=1)), "run_no int, run_id string")  # one row per run
    if not runs:
        return spark.createDataFrame([], "run_no int, table_name string, reason string, run_at timestamp, action string, hits bigint")
    counts = catalog.read_audit(runs).groupBy("run_id", "table_name", "reason").agg(F.max("timestamp").alias("run_at"), F.count(F.lit(1)).alias("hits"))
    action = F.when(F.col("reason").isin(*REPAIR_REASONS), F.lit(REPAIR)).otherwise(F.lit(DROP)).alias("action")
    return counts.join(numbers, "run_id").select("run_no", "table_name", "reason", "run_at", action, "hits")


def row_accounting(silver: Silver) -> DataFrame:
    """Every raw row per table as a removed duplicate, a dropped row or a clean row."""
    frames = []
    for name, cleaned in silver.cleaned.items():
        has_repair = F.exists(HITS, lambda h: h["action"] == REPAIR)
        frames.append(
            cleaned.annotated.agg(
                F.coalesce(F.sum(dedup.GROUP_ROWS), F.lit(0)).cast("bigint").alias("raw_rows"),
                F.coalesce(F.sum(F.col(dedup.GROUP_ROWS) - 1), F.lit(0)).cast("bigint").alias("duplicate_rows"),
                F.count_if(~F.col(ALIVE)).alias("dropped_rows"),
                F.count_if(F.col(ALIVE)).alias("clean_rows"),
                F.count_if(F.col(ALIVE) & has_repair).alias("repaired_rows"),
            ).select(F.lit(name).alias("table_name"), "*")
        )
    return union_all(frames)


def orphan_references(raws: Mapping[str, DataFrame], silver: Silver) -> DataFrame:
    """Parsed ids in deduplicated fact rows that no clean parent holds, with their row counts."""
    frames = []
    for name in ("enrollment", "assessment", "payments"):
        entity = ENTITIES[name]
        rows = deduplicate(prepare(raws[name], entity), entity)
        for column, parent in entity.parent_refs:
            per_value = rows.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("ref_value")).agg(
                F.count(F.lit(1)).alias("rows")
            )
            parent_keys = silver.clean(parent).select(F.col(ENTITIES[parent].key).alias("ref_value"))
            frames.append(
                per_value.join(parent_keys, "ref_value", "left_anti").select(
                    F.lit(name).alias("table_name"), F.lit(column).alias("ref_column"), "ref_value", "rows"
                )
            )
    return union_all(frames)
