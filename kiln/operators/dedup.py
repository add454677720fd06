"""Keep-first deduplication by key.

Rows sharing a key collapse to the first one in arrival order.  It is written as
an aggregate of ``min(struct(order..., row...))`` rather than a window: the
aggregate is partially evaluated before the shuffle, so a hot key (for instance
the single group of every unparseable key) collapses to one row per map task
instead of landing whole in one reducer.  NULL keys form one group, as in SQL
grouping.  Identical copies of a row tie on every field and collapse too.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GROUP_ROWS = "_group_rows"
# Rows that one task compares at a time to find copies.
ROWS_PER_TASK = 1_000_000


def keep_first(df: DataFrame, key: str, order: Sequence[str] = ("src_file", "src_line")) -> DataFrame:
    """One row per distinct ``key`` value: the row that sorts first by ``order``.

    The result has the input's columns plus ``_group_rows``, the number of input
    rows in the key's group (repeated rows included).
    """
    rest = [c for c in df.columns if c != key and c not in order]
    first = F.min(F.struct(*[F.col(c) for c in (*order, *rest)])).alias("_first")
    grouped = df.groupBy(key).agg(first, F.count(F.lit(1)).alias(GROUP_ROWS))
    return grouped.select(*[F.col(f"_first.{c}").alias(c) if c != key else F.col(key) for c in df.columns], GROUP_ROWS)


def distinct_rows(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """``df`` without copies of rows, which all have the same ``key``.

    The number of tasks follows the number of rows, so that a task's memory doesn't grow with the table:
    text that repeats is so small once compressed that its size says little about it."""
    tasks = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), df.count() // ROWS_PER_TASK + 1)
    return df.repartition(tasks, *key).distinct()
