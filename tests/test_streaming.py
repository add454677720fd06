"""Streams give the batch answer, and a restart neither loses nor repeats rows."""

from pyspark.sql import functions as F

from fixture_rows import raw_frames
from kiln.plans.cleaning import clean_tables, parent_key_sets
from kiln.plans.entities import DIMENSIONS
from kiln.plans.marts import monthly_revenue_summary
from kiln.streaming import cleaning as S
from sql_compare import same


def write_arrivals(frame, dest, cuts):
    """Split fixture rows into arrival files at the given source lines (made-up arrivals)."""
    bounds = [0, *cuts, 10**9]
    for i, (lo, hi) in enumerate(zip(bounds, bounds[1:])):
        frame.where((F.col("src_line") > lo) & (F.col("src_line") <= hi)).coalesce(1).write.parquet(f"{dest}/a{i:03d}")


def test_payment_stream_matches_batch_across_restart(spark, scratch):
    raws = raw_frames(spark)
    batch = clean_tables(raws)
    pkeys = parent_key_sets({n: batch.clean(n) for n in DIMENSIONS})
    # A later duplicate of payment 2 that must lose to the first one (made-up row).
    extra = spark.createDataFrame([("2", "1", "11", "400", "2024-07-01", "Cash", "fixture/payments_late.csv", 2)], raws["payments"].schema)
    payments = raws["payments"].unionByName(extra)
    src = f"{scratch}/arrivals"
    write_arrivals(raws["payments"], src, [4, 7])
    out = f"{scratch}/out"
    S.run_cleaning_stream(spark, "payments", f"{src}/a*", pkeys, out, S.revenue_by_month)
    extra.coalesce(1).write.parquet(f"{src}/a999")
    query = S.run_cleaning_stream(spark, "payments", f"{src}/a*", pkeys, out, S.revenue_by_month)
    got = S.read_part(spark, out, "clean").collect()
    want = clean_tables({**raws, "payments": payments}).payments.collect()
    assert same(got, want)
    monthly = S.fold_revenue_by_month(S.read_part(spark, out, "summary")).collect()
    assert same(monthly, monthly_revenue_summary(batch).collect())
    # Nine parsed ids and the single NULL key; the late duplicate adds none.
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 10


def test_files_that_arrived_together_make_one_batch(spark, scratch):
    raws = raw_frames(spark)
    batch = clean_tables(raws)
    pkeys = parent_key_sets({n: batch.clean(n) for n in DIMENSIONS})
    write_arrivals(raws["payments"], f"{scratch}/arrivals", [2, 4, 7])
    provider = spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    query = S.run_cleaning_stream(spark, "payments", f"{scratch}/arrivals/a*", pkeys, f"{scratch}/out", files_per_batch=None)
    assert [p["batchId"] for p in query.recentProgress if p["numInputRows"]] == [0]
    assert same(S.read_part(spark, f"{scratch}/out", "clean").collect(), batch.payments.collect())
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass") == provider


def test_keys_are_only_counted_if_asked_for(spark, scratch):
    raws = raw_frames(spark)
    batch = clean_tables(raws)
    pkeys = parent_key_sets({n: batch.clean(n) for n in DIMENSIONS})
    write_arrivals(raws["payments"], f"{scratch}/arrivals", [4])
    query = S.run_cleaning_stream(spark, "payments", f"{scratch}/arrivals/a*", pkeys, f"{scratch}/out", count_keys=False)
    state = query.lastProgress["stateOperators"][0]
    assert state["numRowsUpdated"] > 0 and state["numRowsTotal"] == 0
    assert same(S.read_part(spark, f"{scratch}/out", "clean").collect(), batch.payments.collect())
    assert spark.conf.get(S.COUNT_KEYS, None) is None
