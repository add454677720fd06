"""Cleaning raw rows continuously as they arrive.

A Structured Streaming query reads newly arrived raw rows and, per micro-batch,
runs the same cleaning plan as the batch layer against fixed clean parents:

* deduplication is first-wins across the whole stream: within a batch the first
  row per key in arrival order is kept, and a key already seen in an earlier batch
  makes the row a silent duplicate.  Spark's keyed state store holds the first row of each
  key (NULL included, as one key), so a batch looks up its own keys and reads no others;
* the ordered rules run as in the batch layer, and the audit records are appended;
* an optional per-batch summary (for example revenue per month) is written next
  to the clean rows, so a reader can fold all batches into a current answer.

Every write goes to a folder named after the batch id and replaces it, so a batch
replayed after a restart rewrites exactly what it wrote before: nothing is lost
and nothing is counted twice.  Progress itself lives in the query's checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.operators import rules as R
from kiln.plans.cleaning import POSITION, audit_records, judged, new_run, prepare
from kiln.plans.entities import ENTITIES, Entity

Summary = Callable[[DataFrame], DataFrame]

# The first rows of all keys are kept in RocksDB, on disk, since they may outgrow the executors' memory.
STATE_ON_DISK = {"spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"}
COUNT_KEYS = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"


def _batch_path(root: str, part: str, batch_id: int) -> str:
    return f"{root}/{part}/batch={batch_id:012d}"


def first_rows(rows: DataFrame, entity: Entity) -> DataFrame:
    """The parsed rows of a stream that are the first of their key, each given out once.

    Needs the output mode ``update``.  A key that a batch meets again is given out as well, so
    those whose first row is from an earlier batch are left out: all rows of a batch
    share its time, which a replayed batch keeps."""
    came = prepare(rows, entity).withColumn("_came", F.current_timestamp())
    first = F.min(F.struct("_came", *POSITION, *entity.columns)).alias("_first")
    groups = came.groupBy(F.col(entity.key).alias("_key")).agg(first, F.max("_came").alias("_last"))
    return groups.where(F.col("_first._came") == F.col("_last")).select("_first.*").drop("_came")


class StreamCleaner:
    """The foreachBatch handler that judges one entity's first rows batch by batch."""

    def __init__(self, entity: Entity, parent_keys: Mapping[str, DataFrame], root: str, summary: Summary | None = None):
        self.entity = entity
        self.parent_keys = parent_keys
        self.root = root.rstrip("/")
        self.summary = summary

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        entity = self.entity
        rows = batch.persist()
        annotated = judged(rows, rows, entity, self.parent_keys).annotated.persist()
        clean = R.survivors(annotated, entity.columns)
        clean.write.mode("overwrite").parquet(_batch_path(self.root, "clean", batch_id))
        run_id, run_time = new_run()
        audit = audit_records(R.hits(annotated, entity.name, POSITION), f"{run_id}-b{batch_id}", run_time)
        audit.write.mode("overwrite").parquet(_batch_path(self.root, "audit", batch_id))
        if self.summary is not None:
            self.summary(clean).write.mode("overwrite").parquet(_batch_path(self.root, "summary", batch_id))
        annotated.unpersist()
        rows.unpersist()


def raw_schema(entity: Entity) -> str:
    return ", ".join(f"{c} string" for c in entity.columns) + ", src_file string, src_line bigint"


def run_cleaning_stream(
    spark: SparkSession,
    entity_name: str,
    source: str,
    parent_keys: Mapping[str, DataFrame],
    root: str,
    summary: Summary | None = None,
    files_per_batch: int | None = 1,
    count_keys: bool = True,
):
    """Start the cleaning stream over raw-row files arriving under ``source`` and
    process everything available now; returns the finished query.

    Each batch costs a few seconds however small it is.  With ``files_per_batch`` None, all files
    that have arrived make one batch, in which rows come in the order of their source position.
    With ``count_keys`` the query's progress tells how many keys it has seen; for that each write to
    the state looks its key up first, which large deliveries can do without."""
    entity = ENTITIES[entity_name]
    reader = spark.readStream.schema(raw_schema(entity))
    stream = (reader if files_per_batch is None else reader.option("maxFilesPerTrigger", files_per_batch)).parquet(source)
    writer = (
        first_rows(stream, entity)
        .writeStream.outputMode("update")
        .foreachBatch(StreamCleaner(entity, parent_keys, root, summary))
        .option("checkpointLocation", f"{root.rstrip('/')}/_checkpoint")
        .trigger(availableNow=True)
    )
    settings = STATE_ON_DISK | {COUNT_KEYS: str(count_keys).lower()}
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        query = writer.start()  # takes the settings as they are now
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
    query.awaitTermination()
    return query


def read_part(spark: SparkSession, root: str, part: str) -> DataFrame:
    """Everything the stream has written to ``part`` (clean, audit or summary)."""
    return spark.read.parquet(f"{root.rstrip('/')}/{part}").drop("batch")


# Per-batch summaries and the folds that turn them into current answers ----------


def revenue_by_month(clean_payments: DataFrame) -> DataFrame:
    """Revenue of one batch's clean payments per payment month."""
    return clean_payments.groupBy(F.trunc("payment_date", "month").alias("payment_month")).agg(
        F.sum("amount").alias("revenue")
    )


def fold_revenue_by_month(deltas: DataFrame) -> DataFrame:
    """Current revenue per month from every batch's delta; a late row's batch adds to its own month."""
    return deltas.groupBy("payment_month").agg(F.sum("revenue").cast("decimal(38,10)").alias("total_monthly_revenue"))


def latest_attempt_per_pair(clean_assessment: DataFrame) -> DataFrame:
    """Each (course, student) pair's latest attempt within one batch, with its ordering key."""
    from kiln.plans.marts import latest_attempts

    return latest_attempts(clean_assessment)


def fold_latest_attempts(partials: DataFrame) -> DataFrame:
    """The latest attempt per pair over every batch: the same max as within a batch,
    so an attempt arriving later with an older date never replaces a newer one."""
    from kiln.operators.latest import latest_per_group

    return latest_per_group(
        partials,
        ["course_id", "student_id"],
        order=[F.col("attempt_date").isNull(), F.col("attempt_date"), F.col("assessment_id")],
        carry=["assessment_id", "score", "attempt_date", "is_pass"],
    )
