"""A small hand-made set of raw rows that fires every rule at least once.

All names, emails and ids are made up for the tests.  ``None`` is an empty CSV
field; quoted whitespace is kept.  Rows are listed in arrival order.
"""

STUDENTS = [
    ("1", "Ann Lee", "a@example.com", "Pune", "2024-01-05"),
    ("1.0", "Ann Again", "a2@example.com", "Pune", "2024-01-06"),
    ("2", "bo o'neil", " b@example.com ", "Goa", "junk"),
    ("3", "Cy Roy", None, "Agra", "2024-02-01"),
    ("4", "Di Sen", "d@example.com", "  ", "2024-02-02"),
    ("4", "Di Sen", "d@example.com", "Pune", "2024-02-02"),
    ("abc", "Ed Rao", "e@example.com", "Pune", "2024-02-03"),
    ("xyz", "Fay Das", "f@example.com", "Pune", "2024-02-04"),
]

COURSES = [
    ("10", "Algebra", "math", "50", "T1"),
    ("11", "Algebra", "Math", "500", "T2"),
    ("12", "Drawing", "ART", "501", "T1"),
    ("13", "Contracts", "LAW", "free", "T2"),
    ("c", "Botany", "biology", "100", "T1"),
]

ENROLLMENT = [
    ("1", "1", "10", "2024-03-01", "active"),
    ("2", "1", "11", "2024-03-02", "dropped"),
    ("3", "2", "10", "2024-03-03", "completed"),
    ("4", "3", "11", "2024-03-04", "active"),
    ("5", "2", "11", "2024-03-05", "Active"),
    ("6", "4", "10", "2024-03-06", "active"),
    ("7", "s", "10", "2024-03-07", "paused"),
    ("e", "1", "10", "2024-03-08", "active"),
]

ASSESSMENT = [
    ("1", "1", "10", "90", "2024-04-01"),
    ("2", "1", "10", "40", None),
    ("3", "2", "10", "0", "2024-04-02"),
    ("4", "2", "10", "70", "2024-04-02"),
    ("5", "2", "11", "100", "2024-04-03"),
    ("6", "1", "10", "101", "2024-04-04"),
    ("7", "1", "10", "absent", "2024-04-05"),
    ("8", "1", "c", "50", "2024-04-06"),
    ("a", "1", "10", "50", "2024-04-07"),
    ("9", "1", "12", "50", "2024-04-08"),
]

PAYMENTS = [
    ("1", "1", "10", "50", "2024-05-31", " UPI "),
    ("2", "1", "11", "500", "2024-06-01", "credit card"),
    ("3", "2", "10", "99.5", None, "PayPal"),
    ("4", "2", "10", "49.999", "2024-06-02", "Cash"),
    ("5", "2", "10", "ten", "2024-06-03", "Cash"),
    ("6", "2", "10", "100", "2024-06-04", "Net Banking"),
    ("7", "2", "10", "100", "2024-06-05", None),
    ("8", None, "10", "100", "2024-06-06", "Cash"),
    ("p", "1", "10", "100", "2024-06-07", "Cash"),
    ("9", "99", "12", "100", "2024-06-08", "Cash"),
]

ROWS = {
    "students": STUDENTS,
    "courses": COURSES,
    "enrollment": ENROLLMENT,
    "assessment": ASSESSMENT,
    "payments": PAYMENTS,
}


def raw_frames(spark):
    """The rows as raw tables: all text, plus src_file and src_line."""
    from kiln.plans.entities import ENTITIES

    frames = {}
    for name, rows in ROWS.items():
        cols = ENTITIES[name].columns
        schema = ", ".join(f"{c} string" for c in cols) + ", src_file string, src_line bigint"
        data = [(*r, f"fixture/{name}.csv", i + 2) for i, r in enumerate(rows)]
        frames[name] = spark.createDataFrame(data, schema)
    return frames
