"""The layered run: delivered files to raw tables, raw to clean with an audit
trail, clean to marts, and marts published to a second target.

Each layer writes new table versions into a :class:`~kiln.sinks.store.Catalog`
and commits them together, so a failed layer leaves the previous tables readable
and later layers never run on partial input.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.operators import rules as R
from kiln.operators.dedup import GROUP_ROWS
from kiln.operators.keys import Measured, flag_members
from kiln.operators.numbering import numbered
from kiln.plans.cleaning import (
    POSITION,
    Cleaned,
    FrozenSilver,
    audit_records,
    clean_entity,
    deduplicate,
    judged,
    new_run,
    orphan_set,
    parent_key_sets,
    prepare,
)
from kiln.plans.entities import DIMENSIONS, ENTITIES, FACTS, ORPHAN_FLAGS
from kiln.plans.marts import MART_FACTS, MART_KEYS, MARTS
from kiln.plans.refresh import differences, refreshed
from kiln.plans.reports import union_all
from kiln.sinks import seen_keys
from kiln.sinks.store import AUDIT, DELTA, Catalog
from kiln.sources import landing as L
from kiln.sources.csv_folder import data_files, folder_records


class StoredSilver(FrozenSilver):
    """Clean tables read from storage, usable wherever the marts expect a :class:`Silver`."""


def empty_raw(spark: SparkSession, name: str) -> DataFrame:
    """An empty raw table of entity ``name``: every column text, plus the source position."""
    cols = ", ".join(f"{c} string" for c in ENTITIES[name].columns)
    return spark.createDataFrame([], f"{cols}, src_file string, src_line bigint")


def _summary(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


# Raw layer ---------------------------------------------------------------------


def load_csv_folder(spark: SparkSession, folder: str, catalog: Catalog) -> DataFrame:
    """Replace each entity's raw table with the records of its data files below ``folder``.

    Files are read where they lie, whatever their size.  Entities without a data file keep their table;
    all replaced ones become visible in one commit.  Returns the loaded records: table_name,
    src_file (the path below ``folder``), src_line and values, the fields in the order of the entity's columns.
    """
    run_id = new_run()[0]
    recs = folder_records(spark, folder)
    delivered = [r["table_name"] for r in data_files(spark, folder).select("table_name").distinct().collect()]
    for name in delivered:
        catalog.write("raw", name, run_id, L.entity_rows(recs, name))
    catalog.commit(run_id, [("raw", name, run_id) for name in delivered])
    loaded = [
        catalog.read("raw", name).select(F.lit(name).alias("table_name"), *POSITION, F.array(*ENTITIES[name].columns).alias("values")) for name in delivered
    ]
    return union_all(loaded or [spark.createDataFrame([], "table_name string, src_file string, src_line bigint, values array<string>")])


def bronze_load(spark: SparkSession, landing: DataFrame, catalog: Catalog, run_id: str | None = None) -> DataFrame:
    """Replace each entity's raw table with the records of its delivered data files.

    Entities without a data file, or with one that cannot be read, keep their previous
    raw table; the others load.  The per-file
    manifest (entity, status, record count, MD5) is stored with the load, and all
    replaced tables become visible in one commit.  Returns one row per entity:
    ``table_name, files, records, status``.
    """
    run_id = run_id or new_run()[0]
    manifest = L.manifest(landing).persist(StorageLevel.MEMORY_AND_DISK)
    catalog.write("raw", "_manifest", run_id, manifest)
    # One row per delivered file: metadata, small enough to bring back.
    files_per_entity: dict[str, int] = {}
    failed: set[str] = set()
    for r in manifest.where("status <> 'ignored'").groupBy("table_name", "status").count().collect():
        files_per_entity[r["table_name"]] = files_per_entity.get(r["table_name"], 0) + r["count"]
        if r["status"] == "failed":
            failed.add(r["table_name"])
    recs = L.records(landing).persist(StorageLevel.MEMORY_AND_DISK)
    entries = [("raw", "_manifest", run_id)]
    out = []
    for name in ENTITIES:
        files = files_per_entity.get(name, 0)
        if files == 0 or name in failed:
            out.append((name, files, 0, "failed" if files else "missing"))
            continue
        rows = L.entity_rows(recs, name).sortWithinPartitions(*POSITION)
        path = catalog.write("raw", name, run_id, rows)
        entries.append(("raw", name, run_id))
        out.append((name, files, spark.read.parquet(path).count(), "loaded"))
    catalog.commit(run_id, entries)
    recs.unpersist()
    manifest.unpersist()
    return _summary(spark, out, "table_name string, files bigint, records bigint, status string")


def raw_tables(spark: SparkSession, catalog: Catalog) -> dict[str, DataFrame]:
    """The committed raw tables; an entity never loaded is an empty table."""
    return {n: catalog.read("raw", n) if catalog.has("raw", n) else empty_raw(spark, n) for n in ENTITIES}


# Clean layer -------------------------------------------------------------------


@dataclass
class LayerStats:
    raw_rows: int
    clean_rows: int
    audit_records: int


def _store_cleaned(catalog: Catalog, run_id: str, run_time, cleaned: Cleaned) -> LayerStats:
    """Write one entity's clean rows and audit records from a single annotated pass."""
    name = cleaned.entity.name
    annotated = cleaned.annotated.persist(StorageLevel.MEMORY_AND_DISK)
    catalog.write("clean", name, run_id, R.survivors(annotated, cleaned.entity.columns))
    seen_keys.write(catalog, name, run_id, annotated.select(F.col(cleaned.entity.key).alias(seen_keys.KEY)))
    catalog.write_audit(run_id, name, audit_records(R.hits(annotated, name, POSITION), run_id, run_time))
    stats = annotated.agg(
        F.coalesce(F.sum(GROUP_ROWS), F.lit(0)).alias("raw_rows"),
        F.count_if(F.col(R.ALIVE)).alias("clean_rows"),
        F.coalesce(F.sum(F.size(R.HITS)), F.lit(0)).alias("audit_records"),
    ).collect()[0]
    annotated.unpersist()
    return LayerStats(int(stats["raw_rows"]), int(stats["clean_rows"]), int(stats["audit_records"]))


def store_cleaned(catalog: Catalog, cleaned: Cleaned) -> DataFrame:
    """One entity's clean table as a new version, committed together with its audit records."""
    run_id, run_time = new_run()
    name = cleaned.entity.name
    _store_cleaned(catalog, run_id, run_time, cleaned)
    catalog.commit(run_id, [("clean", name, run_id), (seen_keys.LAYER, name, run_id), ("audit", AUDIT, run_id)])
    return catalog.read("clean", name)


def silver_build(spark: SparkSession, raws: Mapping[str, DataFrame], catalog: Catalog) -> DataFrame:
    """Clean the five raw tables, append their audit records, and commit all six at once.

    Dimensions are cleaned first; facts are tested against the stored clean
    dimensions, which also cuts the lineage between the two.  Returns one row per
    entity: ``table_name, raw_rows, clean_rows, audit_records``.
    """
    run_id, run_time = new_run()
    stats: dict[str, LayerStats] = {}
    for name in DIMENSIONS:
        stats[name] = _store_cleaned(catalog, run_id, run_time, clean_entity(raws[name], ENTITIES[name]))
    parents = {n: spark.read.parquet(catalog.path("clean", n, run_id)) for n in DIMENSIONS}
    pkeys = parent_key_sets(parents)
    for name in FACTS:
        stats[name] = _store_cleaned(catalog, run_id, run_time, clean_entity(raws[name], ENTITIES[name], pkeys))
    for frame in pkeys.values():
        frame.unpersist()
    catalog.commit(run_id, [(layer, n, run_id) for n in ENTITIES for layer in ("clean", seen_keys.LAYER)] + [("audit", AUDIT, run_id)])
    rows = [(n, s.raw_rows, s.clean_rows, s.audit_records) for n, s in stats.items()]
    return _summary(spark, rows, "table_name string, raw_rows bigint, clean_rows bigint, audit_records bigint")


def stored_silver(catalog: Catalog) -> StoredSilver:
    """The committed clean tables, including rows merged in since the last full build."""
    return StoredSilver({n: current_clean(catalog, n) for n in ENTITIES})


# Mart layer --------------------------------------------------------------------


def gold_build(spark: SparkSession, catalog: Catalog) -> DataFrame:
    """Build every mart from the committed clean tables and store each in its stated
    order, committing each on its own so one failure leaves the others intact.
    Returns ``mart_name, row_count``; raises after trying all marts if any failed."""
    run_id = new_run()[0]
    silver = stored_silver(catalog)
    out, failures = [], []
    for mart in MARTS.values():
        try:
            path = catalog.write("mart", mart.name, run_id, mart.sorted(silver))
            catalog.commit(run_id, [("mart", mart.name, run_id)])
            out.append((mart.name, spark.read.parquet(path).count()))
        except Exception as exc:  # keep building the others, report at the end
            failures.append((mart.name, exc))
    if failures:
        names = ", ".join(n for n, _ in failures)
        raise RuntimeError(f"marts failed: {names}") from failures[0][1]
    return _summary(spark, out, "mart_name string, row_count bigint")


def refresh_marts(spark: SparkSession, catalog: Catalog) -> DataFrame:
    """Bring every stored mart up to date with the clean rows merged in since it was stored.

    Equal to building the marts anew, but works from the new rows and the entities they touch.  A mart
    that has no new rows stays as it is; one that was never stored, or is older than the last full build of the clean tables, is built whole.  Each is
    committed on its own, so a stopped refresh leaves all readable.  Returns mart_name, row_count, and
    rows_added, rows_removed and rows_changed against the mart as it was.
    """
    run_id = new_run()[0]
    log = [(r.layer, r.name, r.version) for r in catalog.history()]
    at = {(layer, name): i for i, (layer, name, _) in enumerate(log)}
    none = {n: catalog.read("clean", n).limit(0) for n in ENTITIES}

    def merged(name: str, since: int, until: int) -> list[str]:
        return [catalog.path(*entry) for entry in log[since:until] if entry[:2] == ("clean" + DELTA, name)]

    out, rows_of = [], {}
    for mart in MARTS.values():
        place = at.get(("mart", mart.name), -1)
        built = {n: at["clean", n] for n in ENTITIES}
        after = {n: spark.read.parquet(catalog.path(*log[built[n]]), *merged(n, built[n], len(log))) for n in ENTITIES}
        old = catalog.read("mart", mart.name) if place >= 0 else None
        parts = {n: merged(n, place + 1, len(log)) for n in (*DIMENSIONS, *MART_FACTS[mart.name])}
        for path in (p for paths in parts.values() for p in paths):
            rows_of[path] = rows_of[path] if path in rows_of else spark.read.parquet(path).count()
        if old is None or place < max(built.values()):
            fresh = mart.build(FrozenSilver(after))
        elif any(rows_of[p] for paths in parts.values() for p in paths):
            new = {n: spark.read.parquet(*parts[n]) if parts.get(n) else none[n] for n in ENTITIES}
            before = {n: spark.read.parquet(catalog.path(*log[built[n]]), *merged(n, built[n], place)) for n in ENTITIES}
            fresh = refreshed(mart.name, old, before, new, after)
        else:
            out.append((mart.name, old.count(), 0, 0, 0))
            continue
        path = catalog.write("mart", mart.name, run_id, fresh.orderBy(*mart.order_columns()) if mart.order else fresh)
        stored_now = spark.read.parquet(path)
        changes = differences(stored_now.limit(0) if old is None else old, stored_now, MART_KEYS[mart.name]).first()
        catalog.commit(run_id, [("mart", mart.name, run_id)])
        out.append((mart.name, stored_now.count(), *changes))
    return _summary(spark, out, "mart_name string, row_count bigint, rows_added bigint, rows_removed bigint, rows_changed bigint")


def remove_replaced_versions(spark: SparkSession, catalog: Catalog) -> DataFrame:
    """Delete the raw, clean and mart versions of this run that later ones replaced; audit records stay.

    Returns one row per stored table: layer, table_name, row_count, versions_deleted and
    versions_left, the replaced versions of this run that are still stored."""
    removed = catalog.remove_replaced()
    in_use = catalog.in_use()
    rows = []
    for layer, names in (("raw", ENTITIES), ("clean", ENTITIES), ("mart", MARTS)):
        for name in names:
            count = catalog.read(layer, name).count() if catalog.has(layer, name) else 0
            left = sum(table[:2] == (layer, name) and table not in in_use for table in catalog.made)
            rows.append((layer, name, count, removed.get((layer, name), 0), left))
    audit = catalog.read_audit()
    rows.append(("audit", AUDIT, 0 if audit is None else audit.count(), 0, 0))
    return _summary(spark, rows, "layer string, table_name string, row_count bigint, versions_deleted bigint, versions_left bigint")


def read_mart(catalog: Catalog, name: str) -> DataFrame:
    """A stored mart in its total order, which is the same on every read."""
    return catalog.read("mart", name).orderBy(*MARTS[name].total_order())


def numbered_mart(catalog: Catalog, name: str) -> DataFrame:
    """A stored mart with ``row_no``, each row's place in its total order from 1, to page through it."""
    return numbered(catalog.read("mart", name), MARTS[name].total_order(), "row_no")


@dataclass(frozen=True)
class JdbcTarget:
    """A relational database supplied by the caller; credentials go in ``properties``."""

    url: str
    properties: Mapping[str, str]


def publish_marts(spark: SparkSession, catalog: Catalog, target: JdbcTarget | None) -> DataFrame:
    """Write every stored mart, as stored, to ``target``, replacing same-named tables,
    and read each back.  With no target nothing is written and no rows are returned."""
    schema = "mart_name string, rows_written bigint, rows_read_back bigint"
    if target is None:
        return _summary(spark, [], schema)
    out = []
    props = dict(target.properties)
    for name in MARTS:
        stored = catalog.read("mart", name)
        stored.write.jdbc(target.url, name, mode="overwrite", properties=props)
        written = stored.count()
        back = spark.read.jdbc(target.url, name, properties=props).count()
        out.append((name, written, back))
    return _summary(spark, out, schema)


def target_from_conf(spark: SparkSession) -> JdbcTarget | None:
    """The publish target named in the session (``spark.kiln.publish.url`` plus optional
    ``.user``, ``.password`` and ``.driver``), or None when none is configured."""
    url = spark.conf.get("spark.kiln.publish.url", None)
    if not url:
        return None
    props = {}
    for key in ("user", "password", "driver"):
        value = spark.conf.get(f"spark.kiln.publish.{key}", None)
        if value:
            props[key] = value
    return JdbcTarget(url, props)


# Whole run ---------------------------------------------------------------------


def etl_run(spark: SparkSession, landing: DataFrame, catalog: Catalog, target: JdbcTarget | None = None) -> DataFrame:
    """Delivered files to published marts in one session.  Returns one row per stored
    table: ``layer, table_name, row_count`` (the audit row counts this run's records)."""
    bronze_load(spark, landing, catalog)
    silver = silver_build(spark, raw_tables(spark, catalog), catalog).collect()
    marts = gold_build(spark, catalog).collect()
    publish_marts(spark, catalog, target)
    rows = [("raw", n, catalog.read("raw", n).count() if catalog.has("raw", n) else 0) for n in ENTITIES]
    rows += [("clean", r["table_name"], r["clean_rows"]) for r in silver]
    rows.append(("audit", AUDIT, sum(r["audit_records"] for r in silver)))
    rows += [("mart", r["mart_name"], r["row_count"]) for r in marts]
    return _summary(spark, rows, "layer string, table_name string, row_count bigint")


# Incremental merge ---------------------------------------------------------------


def current_clean(catalog: Catalog, name: str) -> DataFrame:
    """A clean table as readers see it: the committed base plus every merged delta."""
    base = catalog.read("clean", name)
    deltas = catalog.read_parts("clean_delta", name, since=("clean", name))
    return base if deltas is None else base.unionByName(deltas)


def _quarantined_for_parents(catalog: Catalog, entity) -> DataFrame:
    """Fact rows whose only fault was a missing parent, recovered from their audit
    records (which hold the row as the foreign-key rule saw it, already typed)."""
    from kiln.plans.entities import REASON_FK

    # A row that an earlier build set aside may be corrected by now; only the records
    # since the current base tell what is missing from it.
    base = catalog.versions()["clean", entity.name]
    audit = catalog.read_audit([base, *catalog.parts("clean_delta", entity.name, since=("clean", entity.name))])
    fields = []
    for c in entity.columns:
        kind = "bigint" if c in entity.id_columns else "decimal(28,10)" if c in entity.decimal_columns else "string"
        fields.append(f"{c} {kind}")
    parsed = audit.where((F.col("table_name") == entity.name) & (F.col("reason") == REASON_FK)).select(
        F.from_json("rejected_data", ", ".join(fields)).alias("r")
    )
    typed = parsed.select(*[(F.col(f"r.{c}").cast("date") if c in entity.date_columns else F.col(f"r.{c}")).alias(c) for c in entity.columns])
    return typed.distinct()


def merge_deliveries(spark: SparkSession, landing: DataFrame, catalog: Catalog) -> DataFrame:
    """Bring the committed clean tables up to date with newly delivered files.

    Equal to cleaning old and new rows together, without reading old raw rows or
    rewriting untouched clean ones:

    * a new row whose parsed key is in the stored index of seen keys is a silent
      duplicate, since earlier rows win;
    * the first new row per unseen key is judged by the same ordered rules, with
      foreign keys tested against the grown clean parents; its hits are appended
      to the audit table;
    * a fact row quarantined earlier only for a missing parent is admitted once
      that parent has arrived.

    Clean tables only gain rows, so each merge appends one delta per table and
    commits all deltas together; merging the same files again adds nothing.
    Returns ``table_name, clean_rows_before, clean_rows_after``.
    """
    run_id, run_time = new_run()
    before = {n: current_clean(catalog, n).count() for n in ENTITIES}
    recs = L.records(landing).persist(StorageLevel.MEMORY_AND_DISK)
    entries = []
    pkeys = None
    for name in DIMENSIONS + FACTS:
        entity = ENTITIES[name]
        firsts = deduplicate(prepare(L.entity_rows(recs, name, iso_dates=False), entity), entity)
        rows = seen_keys.unseen(catalog, name, firsts, entity.key)
        if name in FACTS and pkeys is None:
            parents = {n: spark.read.parquet(*_clean_paths(catalog, n, run_id)) for n in DIMENSIONS}
            pkeys = parent_key_sets(parents)
        annotated = judged(rows, rows, entity, pkeys).annotated.persist(StorageLevel.MEMORY_AND_DISK)
        delta = R.survivors(annotated, entity.columns)
        if entity.parent_refs:
            pending = _quarantined_for_parents(catalog, entity)
            held = current_clean(catalog, name).select(F.col(entity.key).alias("_held"))
            pending = pending.join(held, F.col(entity.key) == F.col("_held"), "left_anti")
            delta = delta.unionByName(_with_parents(pending, entity, pkeys))
        catalog.write("clean" + DELTA, name, run_id, delta)
        entries += [("clean" + DELTA, name, run_id), seen_keys.add(catalog, name, run_id, annotated.select(F.col(entity.key).alias(seen_keys.KEY)))]
        catalog.write_audit(run_id, name, audit_records(R.hits(annotated, name, POSITION), run_id, run_time))
        annotated.unpersist()
    entries.append(("audit", AUDIT, run_id))
    catalog.commit(run_id, entries)
    recs.unpersist()
    for frame in pkeys.values():
        frame.unpersist()
    rows = [(n, before[n], current_clean(catalog, n).count()) for n in ENTITIES]
    return _summary(spark, rows, "table_name string, clean_rows_before bigint, clean_rows_after bigint")


def _with_parents(rows: DataFrame, entity, parent_keys: Mapping[str, DataFrame]) -> DataFrame:
    """The rows of a fact whose references all have a clean parent."""
    orphans = orphan_set(rows, entity, parent_keys)
    for column, parent in entity.parent_refs:
        one = Measured(orphans.frame.where(F.col("tag") == parent).select("ref"), orphans.rows)
        rows = flag_members(rows, column, one.joinable(), ORPHAN_FLAGS[column])
    for column, _ in entity.parent_refs:
        rows = rows.where(F.col(ORPHAN_FLAGS[column]).isNull())
    return rows.select(*entity.columns)


def _clean_paths(catalog: Catalog, name: str, run_id: str) -> list[str]:
    """Paths of a clean table's committed base and deltas plus this run's own delta."""
    versions = catalog.versions()
    paths = [catalog.path("clean", name, versions[("clean", name)])]
    paths += [catalog.path("clean_delta", name, v) for v in catalog.parts("clean_delta", name, since=("clean", name))]
    return paths + [catalog.path("clean_delta", name, run_id)]
