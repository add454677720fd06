"""Laws that hold on any input, checked on the odd tables."""

import pytest

from datasets import data_dir
from kiln import queries as jobs


@pytest.fixture(scope="module")
def odd():
    return data_dir("odd")


def test_row_accounting_adds_up(spark, odd):
    for r in jobs.row_accounting(spark, odd).collect():
        assert r.raw_rows == r.duplicate_rows + r.dropped_rows + r.clean_rows
        assert r.repaired_rows <= r.clean_rows


def test_dropped_rows_equal_drop_hits(spark, odd):
    drops = {}
    for r in jobs.run_metrics(spark, odd).collect():
        if r.action == "drop":
            drops[r.table_name] = drops.get(r.table_name, 0) + r.hits
    for r in jobs.row_accounting(spark, odd).collect():
        assert r.dropped_rows == drops.get(r.table_name, 0)


def test_integrity_and_reconciliation(spark, odd):
    assert all(r.violations == 0 for r in jobs.foreign_key_integrity(spark, odd).collect())
    assert jobs.revenue_reconciliation(spark, odd).collect()[0].agree
    assert jobs.student_partition_check(spark, odd).collect()[0].is_partition


def test_audit_ids_unique(spark, odd):
    audit = jobs.audit_log(spark, odd)
    assert audit.select("id").distinct().count() == audit.count()
    assert audit.select("timestamp").distinct().count() == 1


def test_approximations_within_bounds(spark, odd):
    exact = {r.payment_month: r for r in jobs.monthly_revenue_summary(spark, odd).collect()}
    from pyspark.sql import functions as F

    payers = {
        r.payment_month: r.n
        for r in jobs.clean_payments(spark, odd)
        .groupBy(F.trunc("payment_date", "month").alias("payment_month"))
        .agg(F.count_distinct("student_id").alias("n"))
        .collect()
    }
    est = {r.payment_month: r.payers for r in jobs.approx_distinct_payers_by_month(spark, odd).collect()}
    assert set(est) == set(exact) == set(payers)
    for month, n in payers.items():
        assert abs(est[month] - n) <= 0.02 * n
    e = jobs.student_engagement(spark, odd).collect()[0]
    a = jobs.approx_student_engagement(spark, odd).collect()[0]
    assert abs(a.enrolled_estimate - e.total_enrolled_students) <= 0.02 * e.total_enrolled_students
    assert abs(a.attempted_estimate - e.students_attempted_assessment) <= 0.02 * e.students_attempted_assessment
    assert abs(a.percentage_estimate - e.percentage_engaged) <= 0.05 * e.percentage_engaged
