"""Reports over raw rows: one row per value, with work and memory that follow the number of rows.

All rows are made up for the tests."""

from fixture_rows import ROWS
from pyspark.sql import functions as F

from kiln.functions import text
from kiln.operators import dedup
from kiln.plans import checks, reports
from kiln.plans.entities import ENTITIES


def raw_tables(spark, folder):
    """Every raw table as stored files, each row delivered twice."""
    out = {}
    for name, rows in ROWS.items():
        columns = ", ".join(f"{c} string" for c in ENTITIES[name].columns)
        placed = [(*row, f"{name}.csv", line) for line, row in enumerate(rows, start=2)]
        spark.createDataFrame(placed * 2, f"{columns}, src_file string, src_line bigint").write.parquet(f"{folder}/{name}")
        out[name] = spark.read.parquet(f"{folder}/{name}")
    return out


def plan_of(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_copies_are_left_out_before_rows_become_cells(spark, scratch):
    report = reports.coerce_numeric_report(raw_tables(spark, scratch))
    assert report.count() == sum(len(ENTITIES[n].numeric_columns) * len(rows) for n, rows in ROWS.items())
    plan = plan_of(report)
    assert "Aggregate" in plan and "Aggregate" not in plan[: plan.index("Generate")]


def test_tasks_that_compare_rows_follow_their_number(spark, scratch, monkeypatch):
    monkeypatch.setattr(dedup, "ROWS_PER_TASK", 1)
    students = raw_tables(spark, scratch)["students"]
    report = reports.coerce_dates_report({"students": students})
    assert report.rdd.getNumPartitions() > 2 * len(ROWS["students"])
    assert report.count() == len(ROWS["students"])


def test_cleaning_again_starts_from_stored_rows(spark, scratch):
    stability = checks.reclean_stability(raw_tables(spark, scratch))
    assert not [f for f in stability.inputFiles() if scratch in f]
    assert all(r.clean_rows == r.reclean_rows > 0 and r.reclean_drops == 0 for r in stability.collect())


def test_text_without_edge_space_is_not_trimmed(spark):
    values = ["a", " a", "a　", "\x85a", "é ", "", "~a~", "a b", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    stripped = df.select(text.strip(F.col("v")).alias("s"))
    assert [r.s for r in stripped.collect()] == [v and v.strip() for v in values]
    assert "CASE WHEN" in plan_of(stripped)
