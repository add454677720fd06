"""Cleaning and marts on a small hand-worked set of rows."""

import datetime
from decimal import Decimal

import pytest

from fixture_rows import raw_frames
from kiln.plans import marts, reports
from kiln.plans.cleaning import all_hits, clean_tables

d = datetime.date


@pytest.fixture(scope="module")
def silver(spark):
    return clean_tables(raw_frames(spark))


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_clean_counts(silver):
    counts = {n: silver.clean(n).count() for n in silver.cleaned}
    assert counts == {"students": 3, "courses": 2, "enrollment": 4, "assessment": 5, "payments": 3}


def test_audit_hits(silver):
    hits = all_hits(silver)
    assert hits.count() == 26
    per_reason = {(r.table_name, r.reason): r.hits for r in reports.run_metrics(hits).collect()}
    assert per_reason[("students", "Whitespace in email")] == 2
    assert per_reason[("courses", "Invalid casing in category")] == 2
    assert per_reason[("payments", "Invalid method enum")] == 2
    assert per_reason[("assessment", "Invalid FK student_id/course_id")] == 1


def test_repairs_applied(silver):
    s = {r.student_id: r for r in silver.students.collect()}
    assert s[2].name == "Bo O'Neil" and s[2].email == "b@example.com" and s[2].signup_date is None
    assert s[3].email is None


def test_audit_row_as_rule_saw_it(silver):
    import json

    recs = [r for r in all_hits(silver).collect() if r.table_name == "courses" and r.src_line == 4]
    by_reason = {r.reason: json.loads(r.rejected_data) for r in recs}
    # The category repair happens before the price drop, so the drop record shows the repaired category.
    assert by_reason["Invalid casing in category"]["category"] == "ART"
    assert by_reason["Price out of range [50,500]"]["category"] == "art"
    assert by_reason["Price out of range [50,500]"]["price"] == 501


def test_marts(silver):
    assert rows(marts.student_engagement(silver), "total_enrolled_students", "students_attempted_assessment", "percentage_engaged") == [(3, 2, 66.67)]
    assert rows(marts.pass_fail_rate(silver), "course_name", "failing_students", "passing_students", "pass_rate_percentage") == [
        ("Algebra", 1, 2, 66.67)
    ]
    assert rows(marts.dropout_rate_per_course(silver), "course_name", "dropped_students", "total_enrolled_students", "dropout_rate_percentage", "last_enroll_date") == [
        ("Algebra", 1, 4, 25.0, d(2024, 3, 4))
    ]
    monthly = {r.payment_month: r.total_monthly_revenue for r in marts.monthly_revenue_summary(silver).collect()}
    assert monthly == {d(2024, 5, 1): Decimal("50"), d(2024, 6, 1): Decimal("500"), None: Decimal("99.5")}
    assert rows(marts.students_with_no_payments(silver), "student_id") == [(3,)]
    assert rows(marts.students_with_courses_not_attempted(silver), "student_id", "courses_not_attempted_count", "last_enroll_date") == [
        (1, 1, d(2024, 3, 2)),
        (3, 1, d(2024, 3, 4)),
    ]
    pm = rows(marts.payment_method_distribution(silver), "method", "payment_count", "percentage_of_payments")
    assert pm == [("Credit Card", 1, 33.33), ("Paypal", 1, 33.33), ("Upi", 1, 33.33)]
    scores = {r.student_id: r.average_score for r in marts.top_students_by_score(silver).collect()}
    assert scores[1] == 65.0 and abs(scores[2] - 170 / 3) < 1e-12


def test_sorted_mart_order(silver):
    avg = [r.avg_score for r in marts.MARTS["course_assessment_summary"].sorted(silver).collect()]
    assert avg == sorted(avg, reverse=True)
    months = [r.payment_month for r in marts.MARTS["monthly_revenue_summary"].sorted(silver).collect()]
    assert months == [d(2024, 5, 1), d(2024, 6, 1), None]
    ids = [r.student_id for r in marts.MARTS["student_overview"].sorted(silver).collect()]
    assert ids == [1, 2, 3]


def test_empty_tables(spark):
    empty = {n: f.limit(0) for n, f in raw_frames(spark).items()}
    s = clean_tables(empty)
    assert rows(marts.student_engagement(s), "total_enrolled_students", "students_attempted_assessment", "percentage_engaged") == [
        (0, 0, None)
    ]
