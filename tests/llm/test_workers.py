import pyarrow as pa

from kiln.llm import workers


def test_small_batches_bound_the_rows_a_worker_gets_and_leave_the_setting(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"n": [batch.num_rows]})

    before = spark.conf.get(workers.BATCH_SETTING)
    with workers.small_batches(spark):
        got = [r["n"] for r in spark.range(0, 1200, 1, 1).mapInArrow(sizes, "n long").collect()]
    assert sum(got) == 1200 and max(got) == workers.BATCH_ROWS
    assert spark.conf.get(workers.BATCH_SETTING) == before
