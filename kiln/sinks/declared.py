"""Stored tables by name, for users of SQL: ``select * from clean.students``.

Each table is a view that looks its current version up in the commit log whenever it is
read.  So names follow every completed run without being declared again, and show nothing
of a run that failed or still writes.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from kiln.plans.cleaning import FrozenSilver
from kiln.plans.entities import ENTITIES
from kiln.plans.marts import MARTS
from kiln.sinks.store import AUDIT, COMMITS, DELTA, Catalog, read_if_there

# The version that a table has before its first run: no rows.
EMPTY = "none"
AUDIT_COLUMNS = {"table_name": "string", "reason": "string", "src_file": "string", "src_line": "bigint", "rejected_data": "string", "id": "string", "timestamp": "timestamp"}
COMMIT_COLUMNS = "run_id string, layer string, name string, version string, committed_at timestamp"


def _ddl(columns: Mapping[str, str]) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in columns.items())


def _clean_columns(name: str) -> dict[str, str]:
    entity = ENTITIES[name]
    kinds = dict.fromkeys(entity.id_columns, "bigint") | dict.fromkeys(entity.decimal_columns, "decimal(28,10)") | dict.fromkeys(entity.date_columns, "date")
    return {c: kinds.get(c, "string") for c in entity.columns}


def _columns(schema: StructType) -> dict[str, str]:
    return {field.name: field.dataType.simpleString() for field in schema}


def table_columns(spark: SparkSession) -> dict[tuple[str, str], dict[str, str]]:
    """The columns and types of every stored table, by (layer, name)."""
    raw = {("raw", n): dict.fromkeys(e.columns, "string") | {"src_file": "string", "src_line": "bigint"} for n, e in ENTITIES.items()}
    clean = {("clean", n): _clean_columns(n) for n in ENTITIES}
    no_rows = FrozenSilver({n: spark.createDataFrame([], _ddl(clean["clean", n])) for n in ENTITIES})
    marts = {("mart", m.name): _columns(m.build(no_rows).schema) for m in MARTS.values()}
    return raw | clean | marts | {("audit", AUDIT): AUDIT_COLUMNS}


def _view_text(root: str, layer: str, name: str, columns: Mapping[str, str]) -> str:
    """The query behind a declared table; its subqueries choose folders before any file is read."""
    listed = ", ".join(f"`{c}`" for c in columns)
    log = f"parquet.`{root}/{COMMITS}`"
    if layer == "audit":
        runs = f"SELECT collect_set(run_id) FROM {log} WHERE layer = 'audit'"
        return f"SELECT {listed} FROM parquet.`{root}/audit/{name}` WHERE array_contains(({runs}), CAST(run_id AS string))"
    mine = f"layer = '{layer}' AND name = '{name}'"
    current = f"SELECT max_by(version, struct(committed_at, run_id)) FROM {log} WHERE {mine}"
    text = f"SELECT {listed} FROM parquet.`{root}/{layer}/{name}` WHERE CAST(v AS string) = ({current})"
    if layer == "clean":  # rows merged in since the last full build
        built = f"SELECT max(struct(committed_at, run_id)) FROM {log} WHERE {mine}"
        merged = f"SELECT collect_set(version) FROM {log} WHERE layer = '{layer}{DELTA}' AND name = '{name}' AND struct(committed_at, run_id) > ({built})"
        text += f" UNION ALL SELECT {listed} FROM parquet.`{root}/{layer}{DELTA}/{name}` WHERE array_contains(({merged}), CAST(v AS string))"
    return text


def declare_tables(catalog: Catalog) -> None:
    """Declare every table of ``catalog`` as ``layer.name``, whether it has data yet or not."""
    spark = catalog.spark

    def prepared(path: str, columns: str, *parts: str) -> None:
        """Give a table that was never written a folder with its columns and no rows."""
        if read_if_there(spark, path) is None:
            spark.createDataFrame([], columns).coalesce(1).write.mode("append").parquet("/".join((path, *parts)))

    prepared(f"{catalog.root}/{COMMITS}", COMMIT_COLUMNS)
    for (layer, name), columns in table_columns(spark).items():
        if layer == "audit":
            stored = {c: kind for c, kind in columns.items() if c != "table_name"}
            prepared(f"{catalog.root}/audit/{name}", _ddl(stored), f"run_id={EMPTY}", f"table_name={EMPTY}")
        else:
            for kind in (layer, layer + DELTA) if layer == "clean" else (layer,):
                prepared(f"{catalog.root}/{kind}/{name}", _ddl(columns), f"v={EMPTY}")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer}")
        spark.sql(f"CREATE OR REPLACE VIEW {layer}.{name} AS {_view_text(catalog.root, layer, name, columns)}")


def declared_tables(spark: SparkSession) -> DataFrame:
    """One row per declared table: layer, table_name, its columns with their types, and row_count."""
    rows = []
    for layer, name in table_columns(spark):
        table = spark.table(f"{layer}.{name}")
        rows.append((layer, name, [f"{c} {kind}" for c, kind in table.dtypes], table.count()))
    return spark.createDataFrame(rows, "layer string, table_name string, columns array<string>, row_count bigint")
