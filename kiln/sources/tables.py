"""Reading the raw entity tables.

Raw tables hold every entity column as text, exactly as delivered, plus
``src_file`` and ``src_line``: the delivery file and line each row came from,
which together give the arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

POSITION = ("src_file", "src_line")
# Scans in fewer partitions than this, at most about 1 GB, are spread.
HANDFUL = 8


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame, columns=POSITION) -> DataFrame:
    """Hash-spread a scan that yields only a handful of partitions.

    A table stored as one Parquet row group is read by a single task, and every
    projection after it would run serially.  Large tables arrive in many splits
    and are returned unchanged, so this costs nothing at scale.  Hash partitioning
    on the source position needs no sort and is deterministic on retry.
    """
    cores = min(HANDFUL, df.sparkSession.sparkContext.defaultParallelism)
    if all(c in df.columns for c in columns) and df.rdd.getNumPartitions() < cores:
        return df.repartition(cores, *[F.col(c) for c in columns])
    return df


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` from the folder ``tables_dir``."""
    return spread(spark.read.parquet(table_path(tables_dir, name)))
