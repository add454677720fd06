"""The five entities of the course business and the validation rules for each.

Columns are listed primary key first.  The rule lists run in the order given;
their reason texts are part of the output (the audit table) and must not change.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import functions as F

from kiln.functions import text
from kiln.operators import rules as R


@dataclass(frozen=True)
class Entity:
    name: str
    key: str
    columns: tuple[str, ...]
    id_columns: tuple[str, ...] = ()
    decimal_columns: tuple[str, ...] = ()
    date_columns: tuple[str, ...] = ()
    parent_refs: tuple[tuple[str, str], ...] = ()  # (column, parent entity name)

    @property
    def numeric_columns(self) -> tuple[str, ...]:
        return tuple(c for c in self.columns if c in self.id_columns or c in self.decimal_columns)


STUDENTS = Entity(
    "students",
    "student_id",
    ("student_id", "name", "email", "city", "signup_date"),
    id_columns=("student_id",),
    date_columns=("signup_date",),
)
COURSES = Entity(
    "courses",
    "course_id",
    ("course_id", "course_name", "category", "price", "instructor"),
    id_columns=("course_id",),
    decimal_columns=("price",),
)
ENROLLMENT = Entity(
    "enrollment",
    "enrollment_id",
    ("enrollment_id", "student_id", "course_id", "enroll_date", "status"),
    id_columns=("enrollment_id", "student_id", "course_id"),
    date_columns=("enroll_date",),
    parent_refs=(("student_id", "students"), ("course_id", "courses")),
)
ASSESSMENT = Entity(
    "assessment",
    "assessment_id",
    ("assessment_id", "student_id", "course_id", "score", "attempt_date"),
    id_columns=("assessment_id", "student_id", "course_id"),
    decimal_columns=("score",),
    date_columns=("attempt_date",),
    parent_refs=(("student_id", "students"), ("course_id", "courses")),
)
PAYMENTS = Entity(
    "payments",
    "payment_id",
    ("payment_id", "student_id", "course_id", "amount", "payment_date", "method"),
    id_columns=("payment_id", "student_id", "course_id"),
    decimal_columns=("amount",),
    date_columns=("payment_date",),
    parent_refs=(("student_id", "students"), ("course_id", "courses")),
)

ENTITIES = {e.name: e for e in (STUDENTS, COURSES, ENROLLMENT, ASSESSMENT, PAYMENTS)}
DIMENSIONS = ("students", "courses")
FACTS = ("enrollment", "assessment", "payments")

# Allowed enrollment statuses, exact text.
STATUSES = ("active", "completed", "dropped")
# Allowed payment methods after normalisation, exact text.
METHODS = ("Credit Card", "Debit Card", "Upi", "Netbanking", "Paypal", "Cash", "Bank Transfer")
# Passing score, inclusive.
PASS_SCORE = 70

# Reason texts of the rules, as they appear in the audit table.
REASON_STUDENT_ID = "Non-numeric student_id"
REASON_CITY = "Missing city"
REASON_EMAIL = "Whitespace in email"
REASON_NAME = "Invalid casing in name"
REASON_COURSE_ID = "Non-numeric course_id"
REASON_PRICE = "Non-numeric price"
REASON_CATEGORY = "Invalid casing in category"
REASON_PRICE_RANGE = "Price out of range [50,500]"
REASON_ENROLLMENT_ID = "Non-numeric enrollment_id"
REASON_REFS = "Non-numeric student_id/course_id"
REASON_STATUS = "Invalid status enum"
REASON_ASSESSMENT_ID = "Non-numeric assessment_id"
REASON_SCORE = "Non-numeric score"
REASON_SCORE_RANGE = "Score out of range [0,100]"
REASON_PAYMENT_ID = "Non-numeric payment_id"
REASON_AMOUNT = "Non-numeric amount"
REASON_AMOUNT_RANGE = "Amount out of range [50,500]"
REASON_METHOD = "Invalid method enum"
REASON_FK = "Invalid FK student_id/course_id"

REPAIR_REASONS = (REASON_EMAIL, REASON_NAME, REASON_CATEGORY)

ORPHAN_STUDENT = "_orphan_student"
ORPHAN_COURSE = "_orphan_course"
ORPHAN_FLAGS = {"student_id": ORPHAN_STUDENT, "course_id": ORPHAN_COURSE}


def _email_clean(c):
    return c.isNotNull() & (text.strip(c) == c)


RULES: dict[str, tuple[R.Rule, ...]] = {
    "students": (
        R.not_null(["student_id"], REASON_STUDENT_ID),
        R.not_blank("city", REASON_CITY, text.is_blank),
        R.repair("email", _email_clean, text.strip, REASON_EMAIL),
        R.repair("name", text.is_title, text.title, REASON_NAME),
    ),
    "courses": (
        R.not_null(["course_id"], REASON_COURSE_ID),
        R.not_null(["price"], REASON_PRICE),
        R.repair("category", text.is_lower, F.lower, REASON_CATEGORY),
        R.in_range("price", 50, 500, REASON_PRICE_RANGE),
    ),
    "enrollment": (
        R.not_null(["enrollment_id"], REASON_ENROLLMENT_ID),
        R.not_null(["student_id", "course_id"], REASON_REFS),
        R.one_of("status", STATUSES, REASON_STATUS),
        R.flagged([ORPHAN_STUDENT, ORPHAN_COURSE], REASON_FK),
    ),
    "assessment": (
        R.not_null(["assessment_id"], REASON_ASSESSMENT_ID),
        R.not_null(["student_id", "course_id"], REASON_REFS),
        R.not_null(["score"], REASON_SCORE),
        R.in_range("score", 0, 100, REASON_SCORE_RANGE),
        R.flagged([ORPHAN_STUDENT, ORPHAN_COURSE], REASON_FK),
    ),
    "payments": (
        R.not_null(["payment_id"], REASON_PAYMENT_ID),
        R.not_null(["student_id", "course_id"], REASON_REFS),
        R.not_null(["amount"], REASON_AMOUNT),
        R.in_range("amount", 50, 500, REASON_AMOUNT_RANGE),
        R.normalize("method", text.normalize_method),
        R.one_of("method", METHODS, REASON_METHOD),
        R.flagged([ORPHAN_STUDENT, ORPHAN_COURSE], REASON_FK),
    ),
}
