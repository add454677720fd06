"""The cleaning layer, reports and marts restated as plain DuckDB SQL.

These statements are an independent second implementation, written directly from
the rules rather than from the Spark plans, over views named after the raw tables
(``students``, ``courses``, ``enrollment``, ``assessment``, ``payments``).  Tests
run both and compare the results.  The SQL uses window functions and per-character
list transforms that would not scale; it is a checking tool, not a production path.
"""

from __future__ import annotations

from kiln.functions.coerce import ISO_DATE, ISO_DATETIME_SPACE, ISO_DATETIME_T, NUMBER_PATTERN, US_DATE
from kiln.functions.text import MISSING_TOKENS, WHITESPACE_CLASS
from kiln.plans.entities import ENTITIES, METHODS, REPAIR_REASONS, STATUSES

CASED = r"[\p{Lu}\p{Ll}\p{Lt}]"


def _q(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def _list(values) -> str:
    return ", ".join(_q(v) for v in values)


def nulled(c: str) -> str:
    return f"(CASE WHEN {c} IN ({_list(MISSING_TOKENS)}) THEN NULL ELSE {c} END)"


def strip(c: str) -> str:
    return f"regexp_replace({c}, '^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$', '', 'g')"


def is_blank(c: str) -> str:
    return f"({c} IS NULL OR regexp_full_match({c}, '{WHITESPACE_CLASS}*'))"


def title(c: str) -> str:
    return (
        f"(CASE WHEN {c} IS NULL THEN NULL WHEN {c} = '' THEN '' ELSE array_to_string(list_transform(range(1, length({c}) + 1), "
        f"lambda i: CASE WHEN i > 1 AND regexp_matches(substr({c}, i - 1, 1), '{CASED}') "
        f"THEN lower(substr({c}, i, 1)) ELSE upper(substr({c}, i, 1)) END), '') END)"
    )


def is_title(c: str) -> str:
    return (
        f"(regexp_matches({c}, '{CASED}') AND NOT regexp_matches({c}, '{CASED}[\\p{{Lu}}\\p{{Lt}}]') "
        f"AND NOT regexp_matches({c}, '(^|[^\\p{{Lu}}\\p{{Ll}}\\p{{Lt}}])\\p{{Ll}}'))"
    )


def is_lower(c: str) -> str:
    return f"(regexp_matches({c}, '{CASED}') AND NOT regexp_matches({c}, '[\\p{{Lu}}\\p{{Lt}}]'))"


def decimal(c: str) -> str:
    s = strip(c)
    return f"(CASE WHEN regexp_full_match({s}, '{NUMBER_PATTERN[1:-1]}') THEN TRY_CAST({s} AS DECIMAL(28,10)) END)"


def whole(c: str) -> str:
    d = decimal(c)
    return f"(CASE WHEN {d} = floor({d}) THEN CAST({d} AS BIGINT) END)"


def date(c: str) -> str:
    s = strip(c)
    return (
        f"(CASE WHEN regexp_full_match({s}, '{ISO_DATE[1:-1]}') THEN CAST(try_strptime({s}, '%Y-%m-%d') AS DATE) "
        f"WHEN regexp_full_match({s}, '{ISO_DATETIME_SPACE[1:-1]}') THEN CAST(try_strptime({s}, '%Y-%m-%d %H:%M:%S') AS DATE) "
        f"WHEN regexp_full_match({s}, '{ISO_DATETIME_T[1:-1]}') THEN CAST(try_strptime({s}, '%Y-%m-%dT%H:%M:%S') AS DATE) "
        f"WHEN regexp_full_match({s}, '{US_DATE[1:-1]}') THEN CAST(try_strptime({s}, '%m/%d/%Y') AS DATE) END)"
    )


def pct(n: str, d: str) -> str:
    return f"(CASE WHEN ({d}) = 0 THEN NULL ELSE ((20000 * CAST(({n}) AS BIGINT) + ({d})) // (2 * ({d}))) / 100.0 END)"


def mean(total: str, n: str) -> str:
    return f"(CAST({total} AS DOUBLE) / {n})"


def typed(entity_name: str, c: str) -> str:
    e = ENTITIES[entity_name]
    v = nulled(c)
    if c in e.id_columns:
        return whole(v)
    if c in e.decimal_columns:
        return decimal(v)
    if c in e.date_columns:
        return date(v)
    return v


def deduped(entity_name: str, extra: str = "") -> str:
    """Coerced rows ranked within their key group by arrival order."""
    e = ENTITIES[entity_name]
    cols = ", ".join(f"{typed(entity_name, c)} AS {c}" for c in e.columns)
    inner = f"SELECT {cols}, src_file, src_line{extra} FROM {entity_name}"
    method = ""
    if entity_name == "payments":
        method = f", {title(strip('method'))} AS method_norm"
    return (
        f"SELECT *{method}, row_number() OVER (PARTITION BY {e.key} ORDER BY src_file, src_line) AS rn, "
        f"count(*) OVER (PARTITION BY {e.key}) AS grp FROM ({inner})"
    )


def _fk(prefix: str) -> str:
    return (
        f"({prefix}student_id NOT IN (SELECT student_id FROM clean_students) "
        f"OR {prefix}course_id NOT IN (SELECT course_id FROM clean_courses))"
    )


# Per entity: ordered rules as (reason, action, SQL predicate over the row as the rule sees it).
RULE_PREDICATES = {
    "students": [
        ("Non-numeric student_id", "drop", "student_id IS NULL"),
        ("Missing city", "drop", is_blank("city")),
        ("Whitespace in email", "repair", f"(email IS NULL OR {strip('email')} <> email)"),
        ("Invalid casing in name", "repair", f"NOT coalesce({is_title('name')}, false)"),
    ],
    "courses": [
        ("Non-numeric course_id", "drop", "course_id IS NULL"),
        ("Non-numeric price", "drop", "price IS NULL"),
        ("Invalid casing in category", "repair", f"NOT coalesce({is_lower('category')}, false)"),
        ("Price out of range [50,500]", "drop", "NOT (price BETWEEN 50 AND 500)"),
    ],
    "enrollment": [
        ("Non-numeric enrollment_id", "drop", "enrollment_id IS NULL"),
        ("Non-numeric student_id/course_id", "drop", "(student_id IS NULL OR course_id IS NULL)"),
        ("Invalid status enum", "drop", f"NOT coalesce(status IN ({_list(STATUSES)}), false)"),
        ("Invalid FK student_id/course_id", "drop", _fk("")),
    ],
    "assessment": [
        ("Non-numeric assessment_id", "drop", "assessment_id IS NULL"),
        ("Non-numeric student_id/course_id", "drop", "(student_id IS NULL OR course_id IS NULL)"),
        ("Non-numeric score", "drop", "score IS NULL"),
        ("Score out of range [0,100]", "drop", "NOT (score BETWEEN 0 AND 100)"),
        ("Invalid FK student_id/course_id", "drop", _fk("")),
    ],
    "payments": [
        ("Non-numeric payment_id", "drop", "payment_id IS NULL"),
        ("Non-numeric student_id/course_id", "drop", "(student_id IS NULL OR course_id IS NULL)"),
        ("Non-numeric amount", "drop", "amount IS NULL"),
        ("Amount out of range [50,500]", "drop", "NOT (amount BETWEEN 50 AND 500)"),
        ("Invalid method enum", "drop", f"NOT coalesce(method IN ({_list(METHODS)}), false)"),
        ("Invalid FK student_id/course_id", "drop", _fk("")),
    ],
}


def judged(entity_name: str) -> str:
    """Deduplicated rows with their drop reason (NULL when clean) and repair flags.

    None of the tests depends on a column an earlier repair rewrites, so every test
    reads the coerced row; a repair counts only for rows no earlier drop removed.
    """
    rules = RULE_PREDICATES[entity_name]
    cases = []
    alive = []
    repair_cols = []
    for i, (reason, action, pred) in enumerate(rules):
        guard = " AND ".join(f"NOT coalesce({p}, false)" for p in alive) or "true"
        if action == "drop":
            cases.append(f"WHEN {guard} AND coalesce({pred}, false) THEN {_q(reason)}")
            alive.append(pred)
        else:
            repair_cols.append(f"({guard} AND coalesce({pred}, false)) AS repair_{i}")
    base = f"SELECT * FROM ({deduped(entity_name)}) WHERE rn = 1"
    if entity_name == "payments":
        base = f"SELECT * REPLACE (method_norm AS method) FROM ({base})"
    drop = "CASE " + " ".join(cases) + " END AS drop_reason"
    extra = ", ".join([drop] + repair_cols)
    return f"SELECT *, {extra} FROM ({base})"


def _clean(entity_name: str) -> str:
    e = ENTITIES[entity_name]
    cols = []
    for c in e.columns:
        if entity_name == "students" and c == "email":
            cols.append(f"{strip('email')} AS email")
        elif entity_name == "students" and c == "name":
            cols.append(f"CASE WHEN coalesce({is_title('name')}, false) THEN name ELSE {title('name')} END AS name")
        elif entity_name == "courses" and c == "category":
            cols.append(f"CASE WHEN coalesce({is_lower('category')}, false) THEN category ELSE lower(category) END AS category")
        else:
            cols.append(c)
    return f"SELECT {', '.join(cols)} FROM j_{entity_name} WHERE drop_reason IS NULL"


def _ctes() -> str:
    parts = []
    for name in ("students", "courses", "enrollment", "assessment", "payments"):
        parts.append(f"j_{name} AS ({judged(name)})")
        parts.append(f"clean_{name} AS ({_clean(name)})")
    return "WITH " + ",\n".join(parts) + "\n"


CLEAN_CTES = _ctes()

CLEAN_STUDENTS_SQL = CLEAN_CTES + "SELECT * FROM clean_students"
CLEAN_COURSES_SQL = CLEAN_CTES + "SELECT * FROM clean_courses"
CLEAN_ENROLLMENT_SQL = CLEAN_CTES + "SELECT * FROM clean_enrollment"
CLEAN_ASSESSMENT_SQL = CLEAN_CTES + "SELECT * FROM clean_assessment"
CLEAN_PAYMENTS_SQL = CLEAN_CTES + "SELECT * FROM clean_payments"

QUARANTINE_ROWS_SQL = CLEAN_CTES + " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, src_file, src_line, {ENTITIES[n].key} AS key_value, drop_reason AS reason "
    f"FROM j_{n} WHERE drop_reason IS NOT NULL"
    for n in ENTITIES
)


def _metric_rows(n: str) -> str:
    rows = [f"SELECT '{n}' AS table_name, drop_reason AS reason FROM j_{n} WHERE drop_reason IS NOT NULL"]
    for i, (reason, action, _) in enumerate(RULE_PREDICATES[n]):
        if action == "repair":
            rows.append(f"SELECT '{n}', {_q(reason)} FROM j_{n} WHERE repair_{i}")
    return " UNION ALL ".join(rows)


RUN_METRICS_SQL = (
    CLEAN_CTES
    + "SELECT table_name, reason, CASE WHEN reason IN ("
    + _list(REPAIR_REASONS)
    + ") THEN 'repair' ELSE 'drop' END AS action, count(*) AS hits FROM ("
    + " UNION ALL ".join(_metric_rows(n) for n in ENTITIES)
    + ") GROUP BY table_name, reason"
)


def _accounting(n: str) -> str:
    repairs = [f"repair_{i}" for i, (_, a, _) in enumerate(RULE_PREDICATES[n]) if a == "repair"]
    repaired = " OR ".join(repairs) if repairs else "false"
    return (
        f"SELECT '{n}' AS table_name, (SELECT count(*) FROM {n}) AS raw_rows, "
        f"(SELECT count(*) FROM {n}) - count(*) AS duplicate_rows, "
        f"count(*) FILTER (WHERE drop_reason IS NOT NULL) AS dropped_rows, "
        f"count(*) FILTER (WHERE drop_reason IS NULL) AS clean_rows, "
        f"count(*) FILTER (WHERE drop_reason IS NULL AND ({repaired})) AS repaired_rows FROM j_{n}"
    )


ROW_ACCOUNTING_SQL = CLEAN_CTES + " UNION ALL ".join(_accounting(n) for n in ENTITIES)

DEDUP_KEEP_FIRST_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, {ENTITIES[n].key} AS key_value, grp AS rows, src_file AS kept_src_file, "
    f"src_line AS kept_src_line FROM ({deduped(n)}) WHERE rn = 1 AND grp > 1"
    for n in ENTITIES
)

COERCE_NUMERIC_SQL = " UNION ".join(
    f"SELECT '{n}' AS table_name, src_file, src_line, '{c}' AS column_name, {c} AS raw_value, "
    f"CAST({typed(n, c)} AS DECIMAL(28,10)) AS number FROM {n}"
    for n, e in ENTITIES.items()
    for c in e.numeric_columns
)

COERCE_DATES_SQL = " UNION ".join(
    f"SELECT '{n}' AS table_name, src_file, src_line, '{c}' AS column_name, {c} AS raw_value, {typed(n, c)} AS date FROM {n}"
    for n, e in ENTITIES.items()
    for c in e.date_columns
)

STRING_CLEANUP_SQL = (
    f"SELECT DISTINCT src_file, src_line, name, email, {strip('email')} AS email_stripped, {title('name')} AS name_title, "
    f"{is_title('name')} AS name_is_title, {is_lower('name')} AS name_is_lower "
    f"FROM (SELECT src_file, src_line, {nulled('name')} AS name, {nulled('email')} AS email FROM students)"
)

NORMALIZE_METHOD_SQL = (
    f"SELECT method_raw, {title(strip(nulled('method_raw')))} AS method, "
    f"coalesce({title(strip(nulled('method_raw')))} IN ({_list(METHODS)}), false) AS valid, count(*) AS payments "
    f"FROM (SELECT DISTINCT method AS method_raw, src_file, src_line FROM payments) GROUP BY method_raw"
)

_REQUIRED = {
    "students": [["student_id"]],
    "courses": [["course_id"], ["price"]],
    "enrollment": [["enrollment_id"], ["student_id", "course_id"]],
    "assessment": [["assessment_id"], ["student_id", "course_id"], ["score"]],
    "payments": [["payment_id"], ["student_id", "course_id"], ["amount"]],
}

RULE_NOT_NULL_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, src_file, src_line, '{'/'.join(g)}' AS required FROM ({deduped(n)}) "
    f"WHERE rn = 1 AND ({' OR '.join(c + ' IS NULL' for c in g)})"
    for n, groups in _REQUIRED.items()
    for g in groups
)

RULE_NOT_BLANK_SQL = (
    f"SELECT src_file, src_line, student_id, city_raw FROM ({deduped('students', ', city AS city_raw')}) "
    f"WHERE rn = 1 AND {is_blank('city')}"
)

RULE_RANGE_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, src_file, src_line, '{c}' AS column_name, {c} AS value FROM ({deduped(n)}) "
    f"WHERE rn = 1 AND NOT ({c} BETWEEN {lo} AND {hi})"
    for n, c, lo, hi in (("courses", "price", 50, 500), ("assessment", "score", 0, 100), ("payments", "amount", 50, 500))
)

RULE_ENUM_SQL = (
    f"SELECT 'enrollment' AS table_name, src_file, src_line, 'status' AS column_name, status_raw AS value_raw "
    f"FROM ({deduped('enrollment', ', status AS status_raw')}) WHERE rn = 1 AND NOT coalesce(status IN ({_list(STATUSES)}), false) "
    f"UNION ALL SELECT 'payments', src_file, src_line, 'method', method_raw "
    f"FROM ({deduped('payments', ', method AS method_raw')}) WHERE rn = 1 AND NOT coalesce(method_norm IN ({_list(METHODS)}), false)"
)

RULE_REPAIR_SQL = (
    f"SELECT 'students' AS table_name, src_file, src_line, 'email' AS column_name, email AS before, {strip('email')} AS after "
    f"FROM ({deduped('students')}) WHERE rn = 1 AND (email IS NULL OR {strip('email')} <> email) "
    f"UNION ALL SELECT 'students', src_file, src_line, 'name', name, {title('name')} "
    f"FROM ({deduped('students')}) WHERE rn = 1 AND NOT coalesce({is_title('name')}, false) "
    f"UNION ALL SELECT 'courses', src_file, src_line, 'category', category, lower(category) "
    f"FROM ({deduped('courses')}) WHERE rn = 1 AND NOT coalesce({is_lower('category')}, false)"
)

ORPHAN_REFERENCES_SQL = CLEAN_CTES + " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, '{c}' AS ref_column, {c} AS ref_value, count(*) AS rows "
    f"FROM ({deduped(n)}) WHERE rn = 1 AND {c} IS NOT NULL AND {c} NOT IN (SELECT {c} FROM clean_{p}) GROUP BY {c}"
    for n in ("enrollment", "assessment", "payments")
    for c, p in (("student_id", "students"), ("course_id", "courses"))
)

LATEST_ATTEMPT_SQL = (
    CLEAN_CTES
    + "SELECT course_id, student_id, assessment_id, score, attempt_date, score >= 70 AS is_pass FROM ("
    "SELECT *, row_number() OVER (PARTITION BY course_id, student_id "
    "ORDER BY attempt_date DESC NULLS FIRST, assessment_id DESC) AS pick FROM clean_assessment) WHERE pick = 1"
)

_M = CLEAN_CTES

STUDENT_OVERVIEW_SQL = _M + "SELECT student_id, name, email, city, signup_date FROM clean_students ORDER BY student_id"

STUDENTS_WITH_NO_PAYMENTS_SQL = (
    _M
    + "SELECT s.student_id, s.name AS student_name, s.email, s.signup_date FROM clean_students s "
    "WHERE s.student_id NOT IN (SELECT student_id FROM clean_payments)"
)

STUDENT_ENGAGEMENT_SQL = (
    _M
    + "SELECT e AS total_enrolled_students, a AS students_attempted_assessment, "
    + pct("a", "e")
    + " AS percentage_engaged FROM (SELECT (SELECT count(DISTINCT student_id) FROM clean_enrollment) AS e, "
    "(SELECT count(DISTINCT student_id) FROM clean_enrollment WHERE student_id IN (SELECT student_id FROM clean_assessment)) AS a)"
)

TOP_STUDENTS_BY_SCORE_SQL = (
    _M
    + "SELECT a.student_id, s.name AS student_name, s.email, "
    + mean("sum(a.score)", "count(*)")
    + " AS average_score, max(a.attempt_date) AS last_attempt_date FROM clean_assessment a "
    "JOIN clean_students s ON a.student_id = s.student_id GROUP BY a.student_id, s.name, s.email ORDER BY average_score DESC"
)

MONTHLY_REVENUE_SUMMARY_SQL = (
    _M
    + "SELECT CAST(date_trunc('month', payment_date) AS DATE) AS payment_month, "
    "CAST(sum(amount) AS DECIMAL(38,10)) AS total_monthly_revenue FROM clean_payments GROUP BY 1 ORDER BY 1 NULLS LAST"
)

TOP_STUDENTS_BY_SPENDING_SQL = (
    _M
    + "SELECT p.student_id, s.name AS student_name, s.email, CAST(sum(p.amount) AS DECIMAL(38,10)) AS total_spent, "
    "count(DISTINCT p.course_id) AS courses_purchased_count, max(p.payment_date) AS last_payment_date "
    "FROM clean_payments p JOIN clean_students s ON p.student_id = s.student_id "
    "GROUP BY p.student_id, s.name, s.email ORDER BY total_spent DESC"
)

COURSE_PAYMENTS_SUMMARY_SQL = (
    _M
    + "SELECT c.course_id, c.course_name, CAST(sum(p.amount) AS DECIMAL(38,10)) AS total_revenue, count(*) AS total_payments, "
    "min(p.payment_date) AS first_payment_date, max(p.payment_date) AS last_payment_date "
    "FROM clean_courses c JOIN clean_payments p ON c.course_id = p.course_id GROUP BY c.course_id, c.course_name "
    "ORDER BY total_revenue DESC"
)

COURSE_ASSESSMENT_SUMMARY_SQL = (
    _M
    + "SELECT c.course_id, c.course_name, "
    + mean("sum(a.score)", "count(*)")
    + " AS avg_score, count(*) AS total_attempts, max(a.attempt_date) AS last_attempt_date "
    "FROM clean_courses c JOIN clean_assessment a ON c.course_id = a.course_id GROUP BY c.course_id, c.course_name "
    "ORDER BY avg_score DESC"
)

PAYMENT_METHOD_DISTRIBUTION_SQL = (
    _M
    + "SELECT method, n AS payment_count, total_revenue, "
    + pct("n", "t")
    + " AS percentage_of_payments, last_payment_date FROM (SELECT method, count(*) AS n, "
    "CAST(sum(amount) AS DECIMAL(38,10)) AS total_revenue, max(payment_date) AS last_payment_date, "
    "(SELECT count(*) FROM clean_payments) AS t FROM clean_payments GROUP BY method) ORDER BY total_revenue DESC"
)

STUDENTS_WITH_ACTIVE_COURSES_SQL = (
    _M
    + "SELECT s.student_id, s.name AS student_name, count(*) AS active_courses_count, max(e.enroll_date) AS last_enroll_date "
    "FROM clean_students s JOIN clean_enrollment e ON s.student_id = e.student_id WHERE e.status = 'active' "
    "GROUP BY s.student_id, s.name ORDER BY active_courses_count DESC"
)

STUDENTS_WITH_COURSES_NOT_ATTEMPTED_SQL = (
    _M
    + "SELECT s.student_id, s.name AS student_name, count(*) AS courses_not_attempted_count, max(e.enroll_date) AS last_enroll_date "
    "FROM clean_students s JOIN clean_enrollment e ON s.student_id = e.student_id "
    "WHERE NOT EXISTS (SELECT 1 FROM clean_assessment a WHERE a.student_id = e.student_id AND a.course_id = e.course_id) "
    "GROUP BY s.student_id, s.name ORDER BY courses_not_attempted_count DESC"
)

REVENUE_PER_COURSE_SQL = (
    _M
    + "SELECT c.course_name, c.category, CAST(sum(p.amount) AS DECIMAL(38,10)) AS total_revenue, "
    "CAST(date_trunc('month', p.payment_date) AS DATE) AS payment_month "
    "FROM clean_courses c JOIN clean_payments p ON c.course_id = p.course_id GROUP BY 1, 2, 4 "
    "ORDER BY payment_month NULLS LAST, total_revenue DESC"
)

DROPOUT_RATE_PER_COURSE_SQL = (
    _M
    + "SELECT course_name, d AS dropped_students, t AS total_enrolled_students, "
    + pct("d", "t")
    + " AS dropout_rate_percentage, last_enroll_date FROM (SELECT c.course_name, "
    "count(*) FILTER (WHERE e.status = 'dropped') AS d, count(*) AS t, max(e.enroll_date) AS last_enroll_date "
    "FROM clean_courses c JOIN clean_enrollment e ON c.course_id = e.course_id GROUP BY c.course_name) "
    "ORDER BY dropout_rate_percentage DESC"
)

TOTAL_SPENDING_PER_STUDENT_SQL = (
    _M
    + "SELECT s.student_id, s.name AS student_name, CAST(sum(p.amount) AS DECIMAL(38,10)) AS total_spent, "
    "max(p.payment_date) AS last_payment_date FROM clean_students s JOIN clean_payments p ON s.student_id = p.student_id "
    "GROUP BY s.student_id, s.name ORDER BY total_spent DESC"
)

PASS_FAIL_RATE_SQL = (
    _M
    + "SELECT course_name, f AS failing_students, p AS passing_students, "
    + pct("p", "p + f")
    + " AS pass_rate_percentage FROM (SELECT c.course_name, count(*) FILTER (WHERE l.score < 70) AS f, "
    "count(*) FILTER (WHERE l.score >= 70) AS p FROM (SELECT *, row_number() OVER (PARTITION BY course_id, student_id "
    "ORDER BY attempt_date DESC NULLS FIRST, assessment_id DESC) AS pick FROM clean_assessment) l "
    "JOIN clean_courses c ON c.course_id = l.course_id WHERE l.pick = 1 GROUP BY c.course_name) "
    "ORDER BY pass_rate_percentage DESC, course_name"
)

_REV = "CAST(coalesce(sum({c}), 0) AS DECIMAL(38,10))"

REVENUE_RECONCILIATION_SQL = (
    _M
    + "SELECT t AS rev_monthly, t AS rev_by_student, t AS rev_by_course, t AS rev_by_method, t AS rev_by_course_month, "
    "t AS rev_total_spending, true AS agree FROM (SELECT CAST(sum(amount) AS DECIMAL(38,10)) AS t FROM clean_payments)"
)

STUDENT_PARTITION_CHECK_SQL = (
    _M
    + "SELECT n AS students, w AS without_payments, p AS with_payments, 0::BIGINT AS overlap, (w + p = n) AS is_partition "
    "FROM (SELECT (SELECT count(*) FROM clean_students) AS n, "
    "(SELECT count(*) FROM clean_students WHERE student_id NOT IN (SELECT student_id FROM clean_payments)) AS w, "
    "(SELECT count(DISTINCT student_id) FROM clean_payments) AS p)"
)


def _fk_rows() -> str:
    rows = []
    for n, e in ENTITIES.items():
        rows.append(
            f"SELECT '{n}' AS table_name, 'duplicate_keys' AS check_name, "
            f"(SELECT count(*) FROM (SELECT {e.key} FROM clean_{n} WHERE {e.key} IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS violations"
        )
        rows.append(f"SELECT '{n}', 'null_keys', (SELECT count(*) FROM clean_{n} WHERE {e.key} IS NULL)")
        if e.parent_refs:
            rows.append(
                f"SELECT '{n}', 'missing_student', (SELECT count(*) FROM clean_{n} WHERE student_id NOT IN (SELECT student_id FROM clean_students))"
            )
            rows.append(
                f"SELECT '{n}', 'missing_course', (SELECT count(*) FROM clean_{n} WHERE course_id NOT IN (SELECT course_id FROM clean_courses))"
            )
    return " UNION ALL ".join(rows)


FOREIGN_KEY_INTEGRITY_SQL = _M + _fk_rows()

BILLING_RECONCILIATION_SQL = (
    _M
    + """SELECT student_id, course_id, coalesce(e.n, 0) AS enrollments, coalesce(p.n, 0) AS payments,
CAST(CASE WHEN e.n IS NULL THEN 0 ELSE c.price END AS DECIMAL(28,10)) AS amount_due,
CAST(coalesce(p.paid, 0) AS DECIMAL(38,10)) AS amount_paid,
CAST(coalesce(p.paid, 0) - CASE WHEN e.n IS NULL THEN 0 ELSE c.price END AS DECIMAL(38,10)) AS balance
FROM (SELECT student_id, course_id, count(*) AS n FROM clean_enrollment GROUP BY ALL) e
FULL JOIN (SELECT student_id, course_id, count(*) AS n, sum(amount) AS paid FROM clean_payments GROUP BY ALL) p USING (student_id, course_id)
LEFT JOIN clean_courses c USING (course_id)"""
)

COURSE_RECOMMENDATIONS_SQL = (
    _M
    + """, members AS (SELECT course_id, list(DISTINCT student_id) AS who FROM clean_enrollment GROUP BY course_id),
alike AS (SELECT a.course_id AS own, b.course_id AS other,
1000000 * len(list_intersect(a.who, b.who)) // len(list_distinct(list_concat(a.who, b.who))) AS likeness
FROM members a JOIN members b ON a.course_id <> b.course_id),
scores AS (SELECT t.student_id, other AS course_id, CAST(sum(likeness) AS BIGINT) AS score
FROM (SELECT DISTINCT student_id, course_id FROM clean_enrollment) t JOIN alike ON own = t.course_id
WHERE (t.student_id, other) NOT IN (SELECT (student_id, course_id) FROM clean_enrollment) GROUP BY ALL)
SELECT student_id, CAST(row_number() OVER (PARTITION BY student_id ORDER BY score DESC, course_id) AS INTEGER) AS rank, course_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 5"""
)
