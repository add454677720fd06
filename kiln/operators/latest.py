"""Latest row per group.

Expressed as ``max(struct(order..., carried...))`` per group rather than a
``row_number`` window: the aggregate is computed partially on each map task, so
a group with millions of rows is reduced before the shuffle and never sorted
whole in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], carry: Sequence[str]) -> DataFrame:
    """One row per ``keys`` group: the ``carry`` columns of the row that is greatest
    by ``order`` (compared left to right; put ``col.isNull()`` first to rank NULL last-arriving
    values as greatest)."""
    fields = [o.alias(f"_o{i}") for i, o in enumerate(order)] + [F.col(c).alias(f"_c_{c}") for c in carry]
    best = df.groupBy(*keys).agg(F.max(F.struct(*fields)).alias("_best"))
    return best.select(*keys, *[F.col(f"_best._c_{c}").alias(c) for c in carry])
