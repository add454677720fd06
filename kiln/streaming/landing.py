"""Ingesting delivered files continuously.

A Structured Streaming query reads the table of delivered files as new files
arrive.  Each micro-batch parses its CSV data files once, with each entity's
declared columns (never inferred from the data), and appends the records to that
entity's raw table with their source position.  Writes are keyed by batch id and
replace their folder, so a batch replayed after a restart neither loses nor
repeats a file; the query's checkpoint remembers which files were processed.
A copy delivered under another path is a new file and is ingested again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.plans.entities import ENTITIES
from kiln.sources import landing as L

LANDING_SCHEMA = "file_path string, modified timestamp, n_bytes bigint, content binary"


class LandingAppender:
    """foreachBatch handler: append each data file's records to its entity's raw table."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        L.manifest(batch).write.mode("overwrite").parquet(f"{self.root}/files/batch={batch_id:012d}")
        recs = L.records(batch).persist()
        for name in ENTITIES:
            rows = L.entity_rows(recs, name, iso_dates=False)
            rows.write.mode("overwrite").parquet(f"{self.root}/raw/{name}/batch={batch_id:012d}")
        recs.unpersist()


def run_landing_stream(spark: SparkSession, source: str, root: str, files_per_batch: int = 1):
    """Ingest every delivered file available under ``source`` into raw tables under ``root``."""
    stream = spark.readStream.schema(LANDING_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    query = (
        stream.writeStream.foreachBatch(LandingAppender(root))
        .option("checkpointLocation", f"{root.rstrip('/')}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def ingested_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per entity with a data file: files and records appended so far."""
    files = spark.read.parquet(f"{root.rstrip('/')}/files").where(F.col("status") == "loaded")
    return files.groupBy("table_name").agg(F.count(F.lit(1)).alias("files"), F.sum("records").alias("records"))
