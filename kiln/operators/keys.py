"""Key-membership tests between a fact table and its parent tables.

A fact row is an orphan when its reference is missing from the parent.  Rather
than shuffling the whole fact by each reference column, the distinct references
are reduced first (partial aggregation), anti-joined with the parent keys, and
only that orphan set meets the fact rows: broadcast when its size has been
measured below a bound, an ordinary shuffle join beyond it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest key set that is broadcast to every task (ids are 8-byte longs).
BROADCAST_MAX_ROWS = 2_000_000


@dataclass
class Measured:
    """A persisted frame together with its row count."""

    frame: DataFrame
    rows: int

    def joinable(self, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
        """The frame, marked for broadcast when its measured size is within ``max_rows``."""
        return F.broadcast(self.frame) if self.rows <= max_rows else self.frame


def measure(df: DataFrame) -> Measured:
    """Materialise ``df`` and count it, so later size decisions rest on a measured fact
    and later joins read the stored rows instead of recomputing them.

    With a shared checkpoint folder configured the rows are checkpointed there,
    which survives the loss of executors and cuts the lineage, so plans built on
    the set stay small; otherwise they are persisted.
    """
    spark = df.sparkSession
    folder = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(folder)
        kept = df.checkpoint(eager=True)
    else:
        kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    return Measured(kept, kept.count())


def tagged_orphans(refs: DataFrame, columns: dict[str, str], parents: dict[str, DataFrame]) -> DataFrame:
    """Orphan ids of several reference columns at once, as ``(tag, ref)`` rows.

    ``columns`` maps each reference column to a tag and ``parents`` maps each tag
    to its parent key set (column ``ref``).  One pass over the fact reads every
    reference column, so all orphan sets of a table cost a single job.
    """
    cells = F.explode(F.array(*[F.struct(F.lit(tag).alias("tag"), F.col(c).alias("ref")) for c, tag in columns.items()]))
    wanted = refs.select(cells.alias("cell")).select("cell.*").where(F.col("ref").isNotNull()).distinct()
    have = None
    for tag, keys_df in parents.items():
        tagged = keys_df.select(F.lit(tag).alias("tag"), "ref")
        have = tagged if have is None else have.unionByName(tagged)
    return wanted.join(have, ["tag", "ref"], "left_anti")


def flag_members(df: DataFrame, column: str, keys: DataFrame, flag: str) -> DataFrame:
    """Add boolean ``flag``: true where ``df[column]`` is one of ``keys.ref``, else NULL.

    ``keys`` is a small key set; mark it for broadcast only after measuring it
    (see :func:`measure`)."""
    marked = keys.select(F.col("ref").alias(f"_{flag}_ref"), F.lit(True).alias(flag))
    return df.join(marked, df[column] == marked[f"_{flag}_ref"], "left").drop(f"_{flag}_ref")
