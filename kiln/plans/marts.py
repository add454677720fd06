"""The fifteen analytical marts over the clean tables.

Every mart aggregates the fact table by its own key first (partial aggregation
runs before the shuffle, so hot students or courses collapse map-side) and only
then joins the dimension for names, so a join never sees more than one row per
key.  Marts grouped by course *name* regroup after that join, because several
course ids can share a name.

``MARTS`` lists each mart with its sort order; the order is applied when a mart
is returned or stored, as readers expect.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kiln.functions.metrics import mean, pct
from kiln.operators.latest import latest_per_group
from kiln.plans.cleaning import Silver
from kiln.plans.entities import PASS_SCORE


def month(c: str) -> Column:
    """First day of the month of a date column (NULL stays NULL)."""
    return F.trunc(F.col(c), "month")


def student_overview(s: Silver) -> DataFrame:
    return s.students.select("student_id", "name", "email", "city", "signup_date")


def students_with_no_payments(s: Silver) -> DataFrame:
    payers = s.payments.select("student_id").distinct()
    return s.students.join(payers, "student_id", "left_anti").select(
        "student_id", F.col("name").alias("student_name"), "email", "signup_date"
    )


def student_engagement(s: Silver) -> DataFrame:
    enrolled = s.enrollment.select("student_id").distinct()
    attempted = s.assessment.select("student_id").distinct().withColumn("_attempted", F.lit(1))
    counts = enrolled.join(attempted, "student_id", "left").agg(
        F.count(F.lit(1)).alias("total_enrolled_students"),
        F.count("_attempted").alias("students_attempted_assessment"),
    )
    return counts.select(
        "total_enrolled_students",
        "students_attempted_assessment",
        pct("students_attempted_assessment", "total_enrolled_students").alias("percentage_engaged"),
    )


def top_students_by_score(s: Silver) -> DataFrame:
    per_student = s.assessment.groupBy("student_id").agg(
        F.sum("score").alias("_total"), F.count(F.lit(1)).alias("_n"), F.max("attempt_date").alias("last_attempt_date")
    )
    return per_student.join(s.students, "student_id").select(
        "student_id",
        F.col("name").alias("student_name"),
        "email",
        mean(F.col("_total"), F.col("_n")).alias("average_score"),
        "last_attempt_date",
    )


def monthly_revenue_summary(s: Silver) -> DataFrame:
    return s.payments.groupBy(month("payment_date").alias("payment_month")).agg(
        F.sum("amount").alias("total_monthly_revenue")
    )


def top_students_by_spending(s: Silver) -> DataFrame:
    # Two aggregation levels instead of COUNT(DISTINCT): per (student, course) first,
    # then per student, both partially aggregated before their shuffles.
    per_course = s.payments.groupBy("student_id", "course_id").agg(
        F.sum("amount").alias("_spent"), F.max("payment_date").alias("_last")
    )
    per_student = per_course.groupBy("student_id").agg(
        F.sum("_spent").alias("total_spent"),
        F.count(F.lit(1)).alias("courses_purchased_count"),
        F.max("_last").alias("last_payment_date"),
    )
    return per_student.join(s.students, "student_id").select(
        "student_id",
        F.col("name").alias("student_name"),
        "email",
        "total_spent",
        "courses_purchased_count",
        "last_payment_date",
    )


def course_payments_summary(s: Silver) -> DataFrame:
    per_course = s.payments.groupBy("course_id").agg(
        F.sum("amount").alias("total_revenue"),
        F.count(F.lit(1)).alias("total_payments"),
        F.min("payment_date").alias("first_payment_date"),
        F.max("payment_date").alias("last_payment_date"),
    )
    return per_course.join(s.courses, "course_id").select(
        "course_id", "course_name", "total_revenue", "total_payments", "first_payment_date", "last_payment_date"
    )


def course_assessment_summary(s: Silver) -> DataFrame:
    per_course = s.assessment.groupBy("course_id").agg(
        F.sum("score").alias("_total"), F.count(F.lit(1)).alias("total_attempts"), F.max("attempt_date").alias("last_attempt_date")
    )
    return per_course.join(s.courses, "course_id").select(
        "course_id",
        "course_name",
        mean(F.col("_total"), F.col("total_attempts")).alias("avg_score"),
        "total_attempts",
        "last_attempt_date",
    )


def payment_method_distribution(s: Silver) -> DataFrame:
    per_method = s.payments.groupBy("method").agg(
        F.count(F.lit(1)).alias("payment_count"),
        F.sum("amount").alias("total_revenue"),
        F.max("payment_date").alias("last_payment_date"),
    )
    # One row per allowed method (at most seven), so the total over the grouped
    # rows is a window over a handful of rows, not a pass over the payments.
    with_total = per_method.withColumn("_all", F.sum("payment_count").over(Window.partitionBy()))
    return with_total.select(
        "method",
        "payment_count",
        "total_revenue",
        pct("payment_count", "_all").alias("percentage_of_payments"),
        "last_payment_date",
    )


def students_with_active_courses(s: Silver) -> DataFrame:
    per_student = (
        s.enrollment.where(F.col("status") == "active")
        .groupBy("student_id")
        .agg(F.count(F.lit(1)).alias("active_courses_count"), F.max("enroll_date").alias("last_enroll_date"))
    )
    return per_student.join(s.students, "student_id").select(
        "student_id", F.col("name").alias("student_name"), "active_courses_count", "last_enroll_date"
    )


def students_with_courses_not_attempted(s: Silver) -> DataFrame:
    attempted_pairs = s.assessment.select("student_id", "course_id").distinct()
    unattempted = s.enrollment.join(attempted_pairs, ["student_id", "course_id"], "left_anti")
    per_student = unattempted.groupBy("student_id").agg(
        F.count(F.lit(1)).alias("courses_not_attempted_count"), F.max("enroll_date").alias("last_enroll_date")
    )
    return per_student.join(s.students, "student_id").select(
        "student_id", F.col("name").alias("student_name"), "courses_not_attempted_count", "last_enroll_date"
    )


def revenue_per_course(s: Silver) -> DataFrame:
    per_course_month = s.payments.groupBy("course_id", month("payment_date").alias("payment_month")).agg(
        F.sum("amount").alias("_revenue")
    )
    named = per_course_month.join(s.courses.select("course_id", "course_name", "category"), "course_id")
    return named.groupBy("course_name", "category", "payment_month").agg(F.sum("_revenue").alias("total_revenue")).select(
        "course_name", "category", "total_revenue", "payment_month"
    )


def dropout_rate_per_course(s: Silver) -> DataFrame:
    per_course = s.enrollment.groupBy("course_id").agg(
        F.count_if(F.col("status") == "dropped").alias("_dropped"),
        F.count(F.lit(1)).alias("_total"),
        F.max("enroll_date").alias("_last"),
    )
    named = per_course.join(s.courses.select("course_id", "course_name"), "course_id")
    per_name = named.groupBy("course_name").agg(
        F.sum("_dropped").alias("dropped_students"),
        F.sum("_total").alias("total_enrolled_students"),
        F.max("_last").alias("last_enroll_date"),
    )
    return per_name.select(
        "course_name",
        "dropped_students",
        "total_enrolled_students",
        pct("dropped_students", "total_enrolled_students").alias("dropout_rate_percentage"),
        "last_enroll_date",
    )


def total_spending_per_student(s: Silver) -> DataFrame:
    per_student = s.payments.groupBy("student_id").agg(
        F.sum("amount").alias("total_spent"), F.max("payment_date").alias("last_payment_date")
    )
    return per_student.join(s.students, "student_id").select(
        "student_id", F.col("name").alias("student_name"), "total_spent", "last_payment_date"
    )


def latest_attempts(assessment: DataFrame) -> DataFrame:
    """Each (course, student) pair's latest attempt: latest date first, a NULL date
    counting as latest, ties to the higher assessment id; with its pass flag."""
    latest = latest_per_group(
        assessment,
        ["course_id", "student_id"],
        order=[F.col("attempt_date").isNull(), F.col("attempt_date"), F.col("assessment_id")],
        carry=["assessment_id", "score", "attempt_date"],
    )
    return latest.withColumn("is_pass", F.col("score") >= PASS_SCORE)


def pass_fail_by_course_name(latest: DataFrame, courses: DataFrame) -> DataFrame:
    """Pass and fail counts per course name from each pair's latest attempt."""
    per_course = latest.groupBy("course_id").agg(
        F.count_if(F.col("is_pass")).alias("_pass"), F.count_if(~F.col("is_pass")).alias("_fail")
    )
    named = per_course.join(courses.select("course_id", "course_name"), "course_id")
    per_name = named.groupBy("course_name").agg(
        F.sum("_fail").alias("failing_students"), F.sum("_pass").alias("passing_students")
    )
    return per_name.withColumn("_judged", F.col("failing_students") + F.col("passing_students")).select(
        "course_name",
        "failing_students",
        "passing_students",
        pct("passing_students", "_judged").alias("pass_rate_percentage"),
    )


def pass_fail_rate(s: Silver) -> DataFrame:
    return pass_fail_by_course_name(latest_attempts(s.assessment), s.courses)


ASC = "asc"  # ascending, NULL last
DESC = "desc"  # descending, NULL first


@dataclass(frozen=True)
class Mart:
    """A mart: its name, how to build it, and the order readers expect, as
    ``(column, ASC | DESC)`` pairs."""

    name: str
    build: Callable[[Silver], DataFrame]
    order: tuple[tuple[str, str], ...]

    def order_columns(self) -> list[Column]:
        return [F.col(c).asc_nulls_last() if d == ASC else F.col(c).desc_nulls_first() for c, d in self.order]

    def total_order(self) -> list[Column]:
        """The stated order, its ties broken by the key columns."""
        stated = {c for c, _ in self.order}
        return self.order_columns() + [F.col(k).asc_nulls_last() for k in MART_KEYS[self.name] if k not in stated]

    def sorted(self, s: Silver) -> DataFrame:
        df = self.build(s)
        return df.orderBy(*self.order_columns()) if self.order else df


MARTS: dict[str, Mart] = {
    m.name: m
    for m in (
        Mart("student_overview", student_overview, (("student_id", ASC),)),
        Mart("students_with_no_payments", students_with_no_payments, ()),
        Mart("student_engagement", student_engagement, ()),
        Mart("top_students_by_score", top_students_by_score, (("average_score", DESC),)),
        Mart("monthly_revenue_summary", monthly_revenue_summary, (("payment_month", ASC),)),
        Mart("top_students_by_spending", top_students_by_spending, (("total_spent", DESC),)),
        Mart("course_payments_summary", course_payments_summary, (("total_revenue", DESC),)),
        Mart("course_assessment_summary", course_assessment_summary, (("avg_score", DESC),)),
        Mart("payment_method_distribution", payment_method_distribution, (("total_revenue", DESC),)),
        Mart(
            "students_with_active_courses",
            students_with_active_courses,
            (("active_courses_count", DESC),),
        ),
        Mart(
            "students_with_courses_not_attempted",
            students_with_courses_not_attempted,
            (("courses_not_attempted_count", DESC),),
        ),
        Mart(
            "revenue_per_course",
            revenue_per_course,
            (("payment_month", ASC), ("total_revenue", DESC)),
        ),
        Mart(
            "dropout_rate_per_course",
            dropout_rate_per_course,
            (("dropout_rate_percentage", DESC),),
        ),
        Mart("total_spending_per_student", total_spending_per_student, (("total_spent", DESC),)),
        Mart(
            "pass_fail_rate",
            pass_fail_rate,
            (("pass_rate_percentage", DESC), ("course_name", ASC)),
        ),
    )
}

# The facts each mart reads, so a single mart cleans only what it needs.
MART_FACTS: dict[str, tuple[str, ...]] = {
    "student_overview": (),
    "students_with_no_payments": ("payments",),
    "student_engagement": ("enrollment", "assessment"),
    "top_students_by_score": ("assessment",),
    "monthly_revenue_summary": ("payments",),
    "top_students_by_spending": ("payments",),
    "course_payments_summary": ("payments",),
    "course_assessment_summary": ("assessment",),
    "payment_method_distribution": ("payments",),
    "students_with_active_courses": ("enrollment",),
    "students_with_courses_not_attempted": ("enrollment", "assessment"),
    "revenue_per_course": ("payments",),
    "dropout_rate_per_course": ("enrollment",),
    "total_spending_per_student": ("payments",),
    "pass_fail_rate": ("assessment",),
}

# The columns that tell a mart's rows apart.
MART_KEYS: dict[str, tuple[str, ...]] = {
    "student_overview": ("student_id",),
    "students_with_no_payments": ("student_id",),
    "student_engagement": (),
    "top_students_by_score": ("student_id",),
    "monthly_revenue_summary": ("payment_month",),
    "top_students_by_spending": ("student_id",),
    "course_payments_summary": ("course_id",),
    "course_assessment_summary": ("course_id",),
    "payment_method_distribution": ("method",),
    "students_with_active_courses": ("student_id",),
    "students_with_courses_not_attempted": ("student_id",),
    "revenue_per_course": ("course_name", "category", "payment_month"),
    "dropout_rate_per_course": ("course_name",),
    "total_spending_per_student": ("student_id",),
    "pass_fail_rate": ("course_name",),
}
