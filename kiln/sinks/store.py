"""A catalog of Parquet tables with all-or-nothing replacement.

Plain Parquet has no multi-table transactions, so each table is written as a new
version folder and becomes visible only when a commit record naming it is
appended to the catalog's commit log.  Readers resolve every table through the
log, so a failed or half-written run is never seen, and the previous versions
stay readable.  One commit record may name several tables, which makes a layer
refresh atomic.  The audit table is append-only: each run adds its own
partition, and readers see the partitions of committed runs.

Everything is written through Spark to the catalog root the caller names (a
shared file system or object store), so the same code works on a laptop and on
a cluster.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMITS = "_commits"
AUDIT = "rejected_rows"
# Ends the layer name of parts that are merged into a table, until the next full build replaces them.
DELTA = "_delta"


def shared_folder(spark: SparkSession) -> str:
    """The folder that the driver and all executors share, from ``spark.checkpoint.dir``.

    A session that runs in one local process may leave it unset; a temporary folder
    then becomes its checkpoint folder.  On a cluster an unset folder is an error,
    since no machine's own disk is visible to the others."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="kiln-"))
        folder = context.getCheckpointDir()
    return folder.rstrip("/")


def work_root(spark: SparkSession, label: str) -> str:
    """A fresh folder for one job's tables under the shared folder."""
    return f"{shared_folder(spark)}/kiln-{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the shared folder and read back: later plans start from
    the files, read only the columns they need, and survive the loss of executors."""
    path = work_root(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_if_there(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing was ever written there; any
    other failure to read it is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


class Catalog:
    """Versioned tables under ``root``, organised in layers (``raw``, ``clean``, ``mart``)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.made: list[tuple[str, str, str]] = []

    def path(self, layer: str, name: str, version: str) -> str:
        return f"{self.root}/{layer}/{name}/v={version}"

    def audit_path(self, run_id: str) -> str:
        return f"{self.root}/audit/{AUDIT}/run_id={run_id}"

    def write(self, layer: str, name: str, version: str, df: DataFrame) -> str:
        """Write ``df`` as a new, not yet visible version of ``layer.name``."""
        path = self.path(layer, name, version)
        df.write.mode("overwrite").parquet(path)
        self.made.append((layer, name, version))
        return path

    def write_audit(self, run_id: str, table_name: str, records: DataFrame) -> None:
        """Write one table's audit records of a run; visible once the run commits.

        The table name is carried by the partition folder, not stored in the files."""
        records.drop("table_name").write.mode("overwrite").parquet(f"{self.audit_path(run_id)}/table_name={table_name}")

    def commit(self, run_id: str, entries: list[tuple[str, str, str]]) -> None:
        """Make ``(layer, name, version)`` entries visible together, in one record."""
        now = datetime.now(timezone.utc)
        rows = [(run_id, layer, name, version, now) for layer, name, version in entries]
        schema = "run_id string, layer string, name string, version string, committed_at timestamp"
        self.spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{self.root}/{COMMITS}")

    def history(self) -> list:
        """All committed table versions in the order of their commits, with run_id, layer, name and version."""
        log = read_if_there(self.spark, f"{self.root}/{COMMITS}")
        if log is None:  # no commit yet
            return []
        # The log holds one row per committed table version: small metadata, not data.
        return log.orderBy("committed_at", "run_id").collect()

    def versions(self) -> dict[tuple[str, str], str]:
        """The current version of every committed table, by ``(layer, name)``."""
        out: dict[tuple[str, str], str] = {}
        for r in self.history():
            out[(r.layer, r.name)] = r.version
        return out

    def committed_runs(self, layer: str = "audit") -> list[str]:
        return sorted({r.run_id for r in self.history() if r.layer == layer})

    def parts(self, layer: str, name: str, since: tuple[str, str] | None = None) -> list[str]:
        """Committed versions of an append-only table, oldest first; with ``since``
        (a ``(layer, name)``), only those committed after that table's current version,
        so a full rebuild of the base supersedes the parts appended to the old one."""
        log = self.history()
        start = 0
        if since is not None:
            for i, r in enumerate(log):
                if (r.layer, r.name) == since:
                    start = i + 1
        return [r.version for r in log[start:] if r.layer == layer and r.name == name]

    def read_parts(self, layer: str, name: str, since: tuple[str, str] | None = None) -> DataFrame | None:
        """The committed parts of an append-only table together, or None if there are none."""
        paths = [self.path(layer, name, v) for v in self.parts(layer, name, since)]
        return self.spark.read.parquet(*paths) if paths else None

    def in_use(self) -> set[tuple[str, str, str]]:
        """Every (layer, name, version) that a reader can reach: current versions, and the parts merged into them."""
        current: dict[tuple[str, str], list[str]] = {}
        for r in self.history():
            if not r.layer.endswith(DELTA):
                current[r.layer, r.name] = [r.version]
                current.pop((r.layer + DELTA, r.name), None)  # a full build holds all that was merged before it
            else:
                current.setdefault((r.layer, r.name), []).append(r.version)
        return {(layer, name, version) for (layer, name), versions in current.items() for version in versions}

    def remove_replaced(self) -> dict[tuple[str, str], int]:
        """Delete the table versions that later ones replaced, and say how many of each (layer, name).

        Only versions that this catalog object wrote itself are deleted; those of other sessions are
        theirs to remove.  Audit records are never deleted.  No reader resolves a replaced version, so stopping halfway
        leaves every current table whole, and the next call deletes the rest."""
        in_use, removed = self.in_use(), {}
        for table in dict.fromkeys(self.made):
            if table not in in_use:
                path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path(*table))
                path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
                removed[table[:2]] = removed.get(table[:2], 0) + 1
        self.made = [table for table in self.made if table in in_use]
        return removed

    def has(self, layer: str, name: str) -> bool:
        return (layer, name) in self.versions()

    def read(self, layer: str, name: str) -> DataFrame:
        version = self.versions().get((layer, name))
        if version is None:
            raise KeyError(f"{layer}.{name} has no committed version in {self.root}")
        return self.spark.read.parquet(self.path(layer, name, version))

    def read_audit(self, runs: list[str] | None = None) -> DataFrame | None:
        """Audit records of every committed run (append-only across runs), or of ``runs`` alone."""
        runs = self.committed_runs("audit") if runs is None else runs
        if not runs:
            return None
        paths = [self.audit_path(r) for r in runs]
        frame = self.spark.read.option("basePath", f"{self.root}/audit/{AUDIT}").parquet(*paths)
        return frame.withColumn("run_id", F.col("run_id").cast("string")).withColumn(
            "table_name", F.col("table_name").cast("string")
        )
