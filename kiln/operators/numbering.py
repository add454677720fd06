"""Numbering the rows of a table in a total order, without gathering them in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kiln.sinks.store import stored


def numbered(df: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """``df`` with ``name``, each row's place in ``order``, from 1 without gaps.

    Ranges of the order go to tasks of their own; each numbers its rows and starts
    where the ranges before it end.  An empty ``order`` numbers rows as they come.
    """
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = list(order) or [F.monotonically_increasing_id()]
    ranged = stored(df.repartitionByRange(tasks, *order).withColumn("_range", F.spark_partition_id()), "ranges")
    sizes = ranged.groupBy("_range").count()
    before = F.sum("count").over(Window.orderBy("_range")) - F.col("count")  # one row per task
    own = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    placed = ranged.withColumn("_own", own).join(F.broadcast(sizes.select("_range", before.alias("_before"))), "_range")
    return placed.withColumn(name, (F.col("_before") + F.col("_own")).cast("bigint")).drop("_range", "_own", "_before")
