"""Rows delivered late, judged by the dates of the rows delivered next to them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kiln.functions.metrics import pct
from kiln.operators.rules import ALIVE
from kiln.plans.cleaning import POSITION, Silver, prepare
from kiln.plans.entities import ENTITIES
from kiln.plans.reports import union_all
from kiln.sinks.store import stored

DATES = {"students": "signup_date", "enrollment": "enroll_date", "assessment": "attempt_date", "payments": "payment_date"}
# A row is late when its date lies so many days or more before those of its neighbours.
LATE_DAYS = 30


def with_neighbours(rows: DataFrame, date: str) -> DataFrame:
    """The dated rows, one per source position, with ``date_before`` and ``date_after``: the dates
    of the nearest dated rows in the same file, NULL at its ends.

    A file may hold any part of all rows, so files are cut into ranges of lines that go to
    tasks of their own; only the first and last date of each range pass between them."""
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dated = rows.where(F.col(date).isNotNull()).groupBy(*POSITION).agg(F.min(date).alias(date))
    ranged = stored(dated.repartitionByRange(tasks, *POSITION).withColumn("_range", F.spark_partition_id()), "lines")
    own = Window.partitionBy("_range", "src_file").orderBy("src_line")
    ends = ranged.groupBy("_range", "src_file").agg(F.min_by(date, "src_line").alias("_first"), F.max_by(date, "src_line").alias("_last"))
    ranges = Window.partitionBy("src_file").orderBy("_range")  # at most one row per task
    borders = ends.select("_range", "src_file", F.lag("_last").over(ranges).alias("_before"), F.lead("_first").over(ranges).alias("_after"))
    near = ranged.withColumns({"date_before": F.lag(date).over(own), "date_after": F.lead(date).over(own)}).join(borders, ["_range", "src_file"])
    return near.select(*POSITION, date, F.coalesce("date_before", "_before").alias("date_before"), F.coalesce("date_after", "_after").alias("date_after"))


def late_positions(rows: DataFrame, date: str) -> DataFrame:
    """Source positions of the rows dated ``LATE_DAYS`` or more before every neighbour they have."""
    # The earlier of the two neighbours' dates decides; least() passes over a missing one.
    return with_neighbours(rows, date).where(F.datediff(F.least("date_before", "date_after"), date) >= LATE_DAYS).select(*POSITION)


def late_arrivals(raws: Mapping[str, DataFrame], silver: Silver) -> DataFrame:
    """Per table and month of the rows' own dates: clean rows, the late ones among them, and their share."""
    found = []
    for name, date in DATES.items():
        late = late_positions(prepare(raws[name], ENTITIES[name]), date).withColumn("_late", F.lit(True))
        clean = silver.cleaned[name].annotated.where(F.col(ALIVE) & F.col(date).isNotNull()).select(*POSITION, date)
        months = clean.join(late, list(POSITION), "left").groupBy(F.trunc(date, "month").alias("event_month"))
        found.append(months.agg(F.count(F.lit(1)).alias("clean_rows"), F.count("_late").alias("late_rows")).withColumn("table_name", F.lit(name)))
    return union_all(found).select("table_name", "event_month", "clean_rows", "late_rows", pct("late_rows", "clean_rows").alias("late_percentage"))
