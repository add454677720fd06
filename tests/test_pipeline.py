"""Layer runs: atomic refresh, append-only audit, marts, publishing and re-cleaning."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from fixture_rows import raw_frames
from kiln import pipeline
from kiln.plans import checks
from kiln.plans.entities import ENTITIES
from kiln.plans.marts import MART_KEYS, MARTS
from kiln.sinks.store import Catalog


@pytest.fixture
def catalog(spark, scratch):
    return Catalog(spark, f"{scratch}/catalog")


def clean_total(catalog):
    return sum(catalog.read("clean", n).count() for n in ENTITIES)


def test_rerun_replaces_clean_and_appends_audit(spark, catalog):
    raws = raw_frames(spark)
    first = {r.table_name: r for r in pipeline.silver_build(spark, raws, catalog).collect()}
    assert first["payments"].clean_rows == 3 and sum(r.audit_records for r in first.values()) == 26
    audit_1 = catalog.read_audit().count()
    pipeline.silver_build(spark, raws, catalog).collect()
    assert clean_total(catalog) == 3 + 2 + 4 + 5 + 3
    assert catalog.read_audit().count() == 2 * audit_1 == 52
    keys = ["table_name", "src_file", "src_line", "reason", "rejected_data"]
    per_run = catalog.read_audit().groupBy(*keys).agg(F.count_distinct("run_id").alias("runs"))
    assert per_run.where("runs != 2").count() == 0


def test_failed_run_leaves_previous_tables(spark, catalog):
    raws = raw_frames(spark)
    pipeline.silver_build(spark, raws, catalog).collect()
    before = clean_total(catalog), catalog.read_audit().count()
    broken = dict(raws)
    broken["payments"] = raws["payments"].withColumn("amount", F.raise_error(F.lit("unreadable delivery")))
    with pytest.raises(Exception):
        pipeline.silver_build(spark, broken, catalog).collect()
    assert (clean_total(catalog), catalog.read_audit().count()) == before


def test_gold_and_publish(spark, catalog):
    pipeline.silver_build(spark, raw_frames(spark), catalog).collect()
    marts = {r.mart_name: r.row_count for r in pipeline.gold_build(spark, catalog).collect()}
    assert len(marts) == 15 and marts["pass_fail_rate"] == 1 and marts["student_overview"] == 3
    order = [r.student_id for r in catalog.read("mart", "student_overview").collect()]
    assert order == sorted(order)
    # An in-memory database inside this test's JVM, made up for the test.
    target = pipeline.JdbcTarget(f"jdbc:derby:memory:t{uuid.uuid4().hex[:8]};create=true", {"driver": "org.apache.derby.jdbc.EmbeddedDriver"})
    published = pipeline.publish_marts(spark, catalog, target).collect()
    assert len(published) == 15 and all(r.rows_written == r.rows_read_back == marts[r.mart_name] for r in published)
    assert pipeline.publish_marts(spark, catalog, None).count() == 0


def test_bronze_keeps_missing_entities(spark, catalog):
    header = "payment_id,student_id,course_id,amount,payment_date,method\n"
    files = [("landing/x/payments/p.csv", None, 0, bytearray((header + "1,1,10,50,2024-01-01,Cash\n").encode()))]
    landing = spark.createDataFrame(files, "file_path string, modified timestamp, n_bytes bigint, content binary")
    status = {r.table_name: (r.files, r.records, r.status) for r in pipeline.bronze_load(spark, landing, catalog).collect()}
    assert status["payments"] == (1, 1, "loaded") and status["students"] == (0, 0, "missing")
    assert not catalog.has("raw", "students") and catalog.read("raw", "payments").count() == 1


def test_reclean_is_stable(spark):
    for r in checks.reclean_stability(raw_frames(spark)).collect():
        assert r.reclean_rows == r.clean_rows and r.reclean_drops == 0


def delivered(spark, files):
    rows = [(p, None, len(c.encode()), bytearray(c.encode())) for p, c in files.items()]
    return spark.createDataFrame(rows, "file_path string, modified timestamp, n_bytes bigint, content binary")


# Deliveries made up for the test.  The first brings new students, a second course and facts of
# all kinds; the second lets a pass become a failure, fills a course not attempted and pays for a new month.
DELIVERIES = [
    {
        "l/1/students/s.csv": "student_id,name,email,city,signup_date\n90,New One,n@example.com,Goa,2024-09-01\n91,No Pay,p@example.com,Pune,\n",
        "l/1/enrollment/e.csv": "enrollment_id,student_id,course_id,enroll_date,status\n900,90,10,2024-09-02,active\n901,91,10,2024-09-02,dropped\n902,1,10,2025-01-01,active\n",
        "l/1/assessment/a.csv": "assessment_id,student_id,course_id,score,attempt_date\n900,90,10,95.5,2024-09-03\n901,1,10,12,2020-01-01\n",
        "l/1/payments/p.csv": "payment_id,student_id,course_id,amount,payment_date,method\n900,90,10,75,2024-09-03,Cash\n901,1,10,99.5,,upi\n",
    },
    {
        "l/2/assessment/a.csv": "assessment_id,student_id,course_id,score,attempt_date\n910,90,10,20,2024-10-03\n911,91,10,71,\n",
        "l/2/payments/p.csv": "payment_id,student_id,course_id,amount,payment_date,method\n910,91,10,60,2025-02-03,Cash\n",
    },
]


def test_refreshed_marts_equal_rebuilt_ones(spark, catalog):
    from sql_compare import same

    raws = raw_frames(spark)
    pipeline.silver_build(spark, raws, catalog).collect()
    pipeline.gold_build(spark, catalog).collect()
    old = {m: catalog.read("mart", m).collect() for m in MARTS}
    for files in DELIVERIES:
        pipeline.merge_deliveries(spark, delivered(spark, files), catalog).collect()
        found = {r.mart_name: r for r in pipeline.refresh_marts(spark, catalog).collect()}
        new = {m: catalog.read("mart", m).collect() for m in MARTS}
        silver = pipeline.stored_silver(catalog)
        for name, mart in MARTS.items():
            assert same(new[name], mart.build(silver).select(*new[name][0].__fields__).collect()), name

            def by_key(rows, keys=MART_KEYS[name]):
                return {tuple(r[k] for k in keys): r for r in rows}

            was, now, r = by_key(old[name]), by_key(new[name]), found[name]
            counts = len(now), len(now.keys() - was.keys()), len(was.keys() - now.keys()), sum(was[k] != now[k] for k in was.keys() & now.keys())
            assert (r.row_count, r.rows_added, r.rows_removed, r.rows_changed) == counts, name
        old = new
    assert found["pass_fail_rate"].rows_changed == 1 and found["students_with_no_payments"].rows_removed == 1
    versions = catalog.versions()
    assert not any(r.rows_added or r.rows_removed or r.rows_changed for r in pipeline.refresh_marts(spark, catalog).collect())
    assert catalog.versions() == versions


def test_replaced_versions_go_and_current_tables_stay(spark, catalog):
    raws = raw_frames(spark)
    for _ in range(2):
        pipeline.silver_build(spark, raws, catalog).collect()
    pipeline.merge_deliveries(spark, delivered(spark, DELIVERIES[0]), catalog).collect()
    before = {n: pipeline.current_clean(catalog, n).count() for n in ENTITIES}
    audit = catalog.read_audit().count()
    other = Catalog(spark, catalog.root)
    assert other.remove_replaced() == {}, "versions of another session are not touched"
    found = {(r.layer, r.table_name): r for r in pipeline.remove_replaced_versions(spark, catalog).collect()}
    assert all(found["clean", n].versions_deleted == 1 and found["clean", n].versions_left == 0 for n in ENTITIES)
    assert {n: pipeline.current_clean(catalog, n).count() for n in ENTITIES} == before and catalog.read_audit().count() == audit
    assert len(os.listdir(f"{catalog.root}/clean/students")) == 1
    assert catalog.remove_replaced() == {}
