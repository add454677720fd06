"""Tables declared by name follow the commits of their catalog."""

from fixture_rows import raw_frames
from kiln import pipeline
from kiln.plans.reports import audit_history
from kiln.sinks.declared import declare_tables, declared_tables
from kiln.sinks.store import Catalog
from sql_compare import same


def test_names_follow_completed_runs(spark, scratch):
    catalog = Catalog(spark, scratch)
    declare_tables(catalog)
    empty = declared_tables(spark).collect()
    assert len(empty) == 26 and all(r.row_count == 0 for r in empty)
    raws = raw_frames(spark)
    pipeline.silver_build(spark, raws, catalog).collect()
    students = catalog.read("clean", "students").collect()
    assert students and same(spark.sql("SELECT * FROM clean.students").collect(), students)
    assert spark.table("clean.students").dtypes == catalog.read("clean", "students").dtypes
    records = spark.table("audit.rejected_rows").count()
    # A run that stopped before its commit: written, but never seen.
    catalog.write("clean", "students", "stopped", catalog.read("clean", "students").limit(1))
    catalog.write_audit("stopped", "students", catalog.read_audit().select(*spark.table("audit.rejected_rows").columns))
    assert spark.table("clean.students").count() == len(students) and spark.table("audit.rejected_rows").count() == records > 0
    # Rows merged in are seen, until the next full build replaces them.
    catalog.write("clean_delta", "students", "merged", catalog.read("clean", "students").limit(1))
    catalog.commit("merged", [("clean_delta", "students", "merged")])
    assert spark.table("clean.students").count() == len(students) + 1
    pipeline.silver_build(spark, {**raws, "payments": raws["payments"].limit(0)}, catalog).collect()
    declare_tables(catalog)
    assert spark.table("clean.students").count() == len(students) and spark.table("clean.payments").count() == 0
    history = {(r.run_no, r.table_name, r.reason): (r.hits, r.action) for r in audit_history(catalog).collect()}
    assert sum(hits for (run, _, _), (hits, _) in history.items() if run == 1) == records
    first = {key[1:]: value for key, value in history.items() if key[0] == 1 and key[1] != "payments"}
    assert first == {key[1:]: value for key, value in history.items() if key[0] == 2}
