"""Batch jobs over a folder of raw tables.

Each function takes a Spark session and the folder holding the raw Parquet
tables (``students``, ``courses``, ``enrollment``, ``assessment``, ``payments``
and ``landing_files``) and returns a lazy DataFrame with the job's result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln import pipeline
from kiln.plans import approx, checks, lateness, marts, reports
from kiln.plans.cleaning import (
    POSITION,
    Silver,
    all_hits,
    audit_records,
    clean_tables,
    new_run,
    read_raw,
    shared,
    silver_from_tables,
)
from kiln.plans.entities import ENTITIES, FACTS
from kiln.sinks.declared import declare_tables, declared_tables
from kiln.sinks.store import AUDIT, Catalog, work_root


def _silver(spark: SparkSession, tables_dir: str, facts: tuple[str, ...] = FACTS) -> Silver:
    return silver_from_tables(spark, tables_dir, facts)


# Clean tables -----------------------------------------------------------------


def job_catalog(spark: SparkSession, label: str) -> Catalog:
    """The catalog that jobs write to: ``spark.kiln.catalog`` if the session names one,
    else a fresh one in the shared folder."""
    return Catalog(spark, spark.conf.get("spark.kiln.catalog", None) or work_root(spark, label))


def _cleaned(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One clean table, stored together with the audit records of its rule hits."""
    facts = (name,) if name in FACTS else ()
    return pipeline.store_cleaned(job_catalog(spark, "clean"), _silver(spark, tables_dir, facts).cleaned[name])


def clean_students(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Students with an id and a city; emails stripped and names title-cased."""
    return _cleaned(spark, tables_dir, "students")


def clean_courses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Courses with an id and a price in range; categories lower-cased."""
    return _cleaned(spark, tables_dir, "courses")


def clean_enrollment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrollments with valid ids, an allowed status and known student and course."""
    return _cleaned(spark, tables_dir, "enrollment")


def clean_assessment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attempts with valid ids, a score in 0..100 and known student and course."""
    return _cleaned(spark, tables_dir, "assessment")


def clean_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments with valid ids, an amount in 50..500, an allowed method and known student and course."""
    return _cleaned(spark, tables_dir, "payments")


# Audit and accounting ---------------------------------------------------------


def audit_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rule hit of one cleaning run, with the row as the rule saw it, appended to the audit table."""
    run_id, run_time = new_run()
    catalog = job_catalog(spark, "audit")
    for name, cleaned in _silver(spark, tables_dir).cleaned.items():
        catalog.write_audit(run_id, name, audit_records(cleaned.hits, run_id, run_time))
    catalog.commit(run_id, [("audit", AUDIT, run_id)])
    columns = ["table_name", "reason", "src_file", "src_line", "rejected_data", "id", "timestamp"]
    return catalog.read_audit([run_id]).select(*columns)


def quarantine_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows dropped by a rule, with the reason that dropped them."""
    return reports.quarantine(_silver(spark, tables_dir))


def run_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit records per table and reason."""
    return reports.run_metrics(all_hits(_silver(spark, tables_dir)))


def row_accounting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows per table split into duplicates, drops and clean rows."""
    return reports.row_accounting(_silver(spark, tables_dir))


def orphan_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact references to students or courses that no clean parent holds."""
    raws = read_raw(spark, tables_dir)
    return reports.orphan_references(raws, clean_tables(raws, ()))


# Column semantics -------------------------------------------------------------


def coerce_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every numeric raw value and its exact decimal."""
    return reports.coerce_numeric_report(read_raw(spark, tables_dir))


def coerce_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw date value and its calendar date."""
    return reports.coerce_dates_report(read_raw(spark, tables_dir, ("students", "enrollment", "assessment", "payments")))


def string_cleanup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Student names and emails under the loader's text semantics."""
    return reports.string_cleanup_report(read_raw(spark, tables_dir, ("students",))["students"])


def normalize_method(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw payment method spelling, normalised and checked."""
    return reports.normalize_method_report(read_raw(spark, tables_dir, ("payments",))["payments"])


def dedup_keep_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key groups that deduplication collapses, with the row kept."""
    return reports.dedup_report(read_raw(spark, tables_dir))


# Rules tested on their own ----------------------------------------------------


def rule_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.rule_not_null_report(read_raw(spark, tables_dir))


def rule_not_blank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.rule_not_blank_report(read_raw(spark, tables_dir, ("students",))["students"])


def rule_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.rule_range_report(read_raw(spark, tables_dir, ("courses", "assessment", "payments")))


def rule_enum(spark: SparkSession, tables_dir: str) -> DataFrame:
    raws = read_raw(spark, tables_dir, ("enrollment", "payments"))
    return reports.rule_enum_report(raws["enrollment"], raws["payments"])


def rule_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    raws = read_raw(spark, tables_dir, ("students", "courses"))
    return reports.rule_repair_report(raws["students"], raws["courses"])


# Marts ------------------------------------------------------------------------


def _mart(name: str):
    def run(spark: SparkSession, tables_dir: str) -> DataFrame:
        return marts.MARTS[name].sorted(_silver(spark, tables_dir, marts.MART_FACTS[name]))

    run.__name__ = name
    run.__doc__ = f"The {name.replace('_', ' ')} mart over freshly cleaned tables, in its stated order."
    return run


student_overview = _mart("student_overview")
students_with_no_payments = _mart("students_with_no_payments")
student_engagement = _mart("student_engagement")
top_students_by_score = _mart("top_students_by_score")
monthly_revenue_summary = _mart("monthly_revenue_summary")
top_students_by_spending = _mart("top_students_by_spending")
course_payments_summary = _mart("course_payments_summary")
course_assessment_summary = _mart("course_assessment_summary")
payment_method_distribution = _mart("payment_method_distribution")
students_with_active_courses = _mart("students_with_active_courses")
students_with_courses_not_attempted = _mart("students_with_courses_not_attempted")
revenue_per_course = _mart("revenue_per_course")
dropout_rate_per_course = _mart("dropout_rate_per_course")
total_spending_per_student = _mart("total_spending_per_student")
pass_fail_rate = _mart("pass_fail_rate")


def latest_attempt(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each student's latest attempt per course and whether it passes."""
    return marts.latest_attempts(_silver(spark, tables_dir, ("assessment",)).assessment)


def mart_reader(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored mart's rows by number in their stated order, with their keys."""
    catalog = Catalog(spark, work_root(spark, "reader"))
    pipeline.silver_build(spark, read_raw(spark, tables_dir), catalog).collect()
    pipeline.gold_build(spark, catalog).collect()
    frames = []
    for name, keys in marts.MART_KEYS.items():
        key = F.array(*[F.col(k).cast("string") for k in keys]).cast("array<string>")
        frames.append(pipeline.numbered_mart(catalog, name).select(F.lit(name).alias("mart_name"), "row_no", key.alias("row_key")))
    return reports.union_all(frames)


# Checks and estimates ---------------------------------------------------------


def revenue_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every revenue-carrying mart adds up to the clean payments total."""
    silver = _silver(spark, tables_dir, ("payments",))
    return checks.revenue_reconciliation(shared(silver, ("students", "courses", "payments")))


def student_partition_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Students with and without payments split the clean students exactly."""
    silver = _silver(spark, tables_dir, ("payments",))
    return checks.student_partition_check(shared(silver, ("students", "courses", "payments")))


def foreign_key_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean keys are unique and non-NULL and every fact resolves to clean parents."""
    return checks.foreign_key_integrity(shared(_silver(spark, tables_dir), ("students", "courses", "enrollment", "assessment", "payments")))


def approx_distinct_payers_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_distinct_payers_by_month(_silver(spark, tables_dir, ("payments",)))


def approx_student_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_student_engagement(_silver(spark, tables_dir, ("enrollment", "assessment")))


# Delivered files ----------------------------------------------------------------


def _landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    from kiln.sources.tables import table_path

    return spark.read.parquet(table_path(tables_dir, "landing_files"))


# Layered runs (write into a fresh catalog under the shared checkpoint folder) -----


def bronze_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load delivered files into raw tables of a fresh catalog."""
    return pipeline.bronze_load(spark, _landing(spark, tables_dir), Catalog(spark, work_root(spark, "bronze")))


def silver_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the raw tables into a fresh catalog, appending the audit records."""
    return pipeline.silver_build(spark, read_raw(spark, tables_dir), Catalog(spark, work_root(spark, "silver")))


def gold_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the raw tables, then build and store all fifteen marts."""
    catalog = Catalog(spark, work_root(spark, "gold"))
    pipeline.silver_build(spark, read_raw(spark, tables_dir), catalog).collect()
    return pipeline.gold_build(spark, catalog)


def mart_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and store the marts, then publish them to the target configured in the
    session (``spark.kiln.publish.url``); without one, nothing is published."""
    target = pipeline.target_from_conf(spark)
    catalog = Catalog(spark, work_root(spark, "publish"))
    if target is not None:
        pipeline.silver_build(spark, read_raw(spark, tables_dir), catalog).collect()
        pipeline.gold_build(spark, catalog).collect()
    return pipeline.publish_marts(spark, catalog, target)


def etl_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered files to stored (and, if configured, published) marts in a fresh catalog."""
    catalog = Catalog(spark, work_root(spark, "etl"))
    return pipeline.etl_run(spark, _landing(spark, tables_dir), catalog, pipeline.target_from_conf(spark))


def audit_rerun_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean twice into one catalog: clean tables are replaced, audit records accumulate."""
    catalog = Catalog(spark, work_root(spark, "rerun"))
    raws = read_raw(spark, tables_dir)
    rows = []
    for run_no in (1, 2):
        pipeline.silver_build(spark, raws, catalog).collect()
        clean_rows = sum(catalog.read("clean", n).count() for n in ENTITIES)
        rows.append((run_no, clean_rows, catalog.read_audit().count()))
    return spark.createDataFrame(rows, "run_no int, clean_rows bigint, audit_records_total bigint")


def layer_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declare every table of a fresh catalog by name, load, clean and build marts, and describe what SQL users then read."""
    catalog = Catalog(spark, work_root(spark, "declared"))
    declare_tables(catalog)
    run_id = new_run()[0]
    for name, raw in read_raw(spark, tables_dir).items():
        catalog.write("raw", name, run_id, raw.select(*ENTITIES[name].columns, *POSITION))
    catalog.commit(run_id, [("raw", name, run_id) for name in ENTITIES])
    pipeline.silver_build(spark, pipeline.raw_tables(spark, catalog), catalog).collect()
    pipeline.gold_build(spark, catalog).collect()
    return declared_tables(spark)


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per table and month, the share of clean rows delivered among rows of much later dates."""
    raws = read_raw(spark, tables_dir)
    return lateness.late_arrivals(raws, clean_tables(raws))


def reclean_stability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaning clean tables again keeps every row and drops nothing."""
    return checks.reclean_stability(read_raw(spark, tables_dir))


def silver_incremental_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the raw tables, then merge the delivered files into the clean tables
    incrementally, equal to cleaning old and new rows together."""
    catalog = Catalog(spark, work_root(spark, "merge"))
    raws = read_raw(spark, tables_dir)
    pipeline.silver_build(spark, raws, catalog).collect()
    return pipeline.merge_deliveries(spark, _landing(spark, tables_dir), catalog)


def gold_incremental_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the marts of the raw tables, merge the delivered files into the clean tables, and
    bring the marts up to date from what changed."""
    catalog = Catalog(spark, work_root(spark, "refresh"))
    raws = read_raw(spark, tables_dir)
    pipeline.silver_build(spark, raws, catalog).collect()
    pipeline.gold_build(spark, catalog).collect()
    pipeline.merge_deliveries(spark, _landing(spark, tables_dir), catalog).collect()
    return pipeline.refresh_marts(spark, catalog)


def version_cleanup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the whole load twice into a fresh catalog, then delete the table versions that the second run replaced."""
    catalog = Catalog(spark, work_root(spark, "cleanup"))
    for _ in range(2):
        pipeline.etl_run(spark, _landing(spark, tables_dir), catalog).collect()
    return pipeline.remove_replaced_versions(spark, catalog)
