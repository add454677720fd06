"""Raw to clean: coerce, deduplicate, validate and audit the five entities.

Per entity the plan is: one projection that reads missing-value tokens as NULL
and parses typed columns; one keep-first aggregate on the parsed key (the only
full shuffle); for facts, a join with the small set of orphan references; and
one projection that runs the ordered rules.  Clean rows and audit hits are two
filters of that annotated frame.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.functions import coerce, text
from kiln.operators import dedup, keys
from kiln.operators import rules as R
from kiln.plans.entities import DIMENSIONS, ENTITIES, FACTS, ORPHAN_FLAGS, RULES, Entity
from kiln.sources.tables import read_table

POSITION = ("src_file", "src_line")


def raw_column(raw: DataFrame, name: str) -> Column:
    """A raw text column with missing-value tokens read as NULL; NULL if the table lacks it."""
    if name in raw.columns:
        return text.null_missing(F.col(name).cast("string"))
    return F.lit(None).cast("string")


RAW_PREFIX = "_raw_"


def column_kinds(entity: Entity) -> dict[str, str]:
    """How each typed column of ``entity`` is parsed."""
    kinds = {c: coerce.ID for c in entity.id_columns}
    kinds.update({c: coerce.DECIMAL for c in entity.decimal_columns})
    kinds.update({c: coerce.DATE for c in entity.date_columns})
    return kinds


def prepare(raw: DataFrame, entity: Entity, keep_raw: tuple[str, ...] = ()) -> DataFrame:
    """Entity columns with missing tokens as NULL and typed columns parsed, plus the
    source position and, for each name in ``keep_raw``, the text as stored (``_raw_<name>``)."""
    nulled = raw.select(
        *[raw_column(raw, c).alias(c) for c in entity.columns],
        *[F.col(c).alias(RAW_PREFIX + c) for c in keep_raw],
        *[F.col(c) for c in POSITION],
    )
    return coerce.typed_frame(nulled, column_kinds(entity))


def deduplicate(prepared: DataFrame, entity: Entity) -> DataFrame:
    """First row in arrival order per parsed primary key (NULL keys form one group)."""
    return dedup.keep_first(prepared, entity.key, POSITION)


@dataclass
class Cleaned:
    """The outcome of cleaning one entity.

    ``annotated`` holds every deduplicated row with its repaired values, the
    ``_alive`` flag, its rule hits and ``_group_rows`` (rows sharing its key).
    """

    entity: Entity
    annotated: DataFrame

    @property
    def clean(self) -> DataFrame:
        return R.survivors(self.annotated, self.entity.columns)

    @property
    def hits(self) -> DataFrame:
        return R.hits(self.annotated, self.entity.name, POSITION)


def parent_key_sets(parents: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Primary keys of the clean parents as column ``ref``, persisted because each fact tests against them."""
    out = {}
    for name, frame in parents.items():
        key = ENTITIES[name].key
        out[name] = frame.select(F.col(key).alias("ref")).persist(StorageLevel.MEMORY_AND_DISK)
    return out


def orphan_set(prepared: DataFrame, entity: Entity, parent_keys: Mapping[str, DataFrame]) -> keys.Measured:
    """The parsed reference ids the clean parents lack, as ``(tag, ref)`` with the
    parent entity's name as tag, persisted and counted.

    Taken over all parsed rows, a superset of the deduplicated ones: whether an id
    is an orphan depends on the id alone, so this needs no deduplication shuffle.
    """
    columns = {column: parent for column, parent in entity.parent_refs}
    found = keys.tagged_orphans(prepared, columns, {p: parent_keys[p] for p in columns.values()})
    return keys.measure(found)


def clean_entity(raw: DataFrame, entity: Entity, parent_keys: Mapping[str, DataFrame] | None = None) -> Cleaned:
    """Clean one raw entity table; facts need the clean parents' key sets."""
    prepared = prepare(raw, entity)
    return judged(deduplicate(prepared, entity), prepared, entity, parent_keys)


def judged(rows: DataFrame, prepared: DataFrame, entity: Entity, parent_keys: Mapping[str, DataFrame] | None = None) -> Cleaned:
    """``rows`` under the entity's rules; their references are among those of ``prepared``."""
    if entity.parent_refs:
        if parent_keys is None:
            raise ValueError(f"{entity.name} needs the clean students and courses")
        orphans = orphan_set(prepared, entity, parent_keys)
        for column, parent in entity.parent_refs:
            one_parent = keys.Measured(orphans.frame.where(F.col("tag") == parent).select("ref"), orphans.rows)
            rows = keys.flag_members(rows, column, one_parent.joinable(), ORPHAN_FLAGS[column])
    return Cleaned(entity, R.apply_rules(rows, entity.columns, RULES[entity.name]))


@dataclass
class Silver:
    """Cleaned outcomes of all five entities, dimensions first."""

    cleaned: dict[str, Cleaned] = field(default_factory=dict)

    def clean(self, name: str) -> DataFrame:
        return self.cleaned[name].clean

    @property
    def students(self) -> DataFrame:
        return self.clean("students")

    @property
    def courses(self) -> DataFrame:
        return self.clean("courses")

    @property
    def enrollment(self) -> DataFrame:
        return self.clean("enrollment")

    @property
    def assessment(self) -> DataFrame:
        return self.clean("assessment")

    @property
    def payments(self) -> DataFrame:
        return self.clean("payments")


class FrozenSilver(Silver):
    """Clean tables given as frames (stored or cached), usable wherever a :class:`Silver` is."""

    def __init__(self, frames: Mapping[str, DataFrame]):
        super().__init__({})
        self.frames = dict(frames)

    def clean(self, name: str) -> DataFrame:
        return self.frames[name]


def shared(silver: Silver, names) -> FrozenSilver:
    """The named clean tables persisted once, for jobs that read each several times."""
    return FrozenSilver({n: silver.clean(n).persist(StorageLevel.MEMORY_AND_DISK) for n in names})


def clean_dimensions(raws: Mapping[str, DataFrame]) -> dict[str, Cleaned]:
    return {name: clean_entity(raws[name], ENTITIES[name]) for name in DIMENSIONS}


def clean_tables(raws: Mapping[str, DataFrame], facts: tuple[str, ...] = FACTS) -> Silver:
    """Clean the dimensions, then each requested fact against the clean dimensions."""
    silver = Silver(clean_dimensions(raws))
    if facts:
        pkeys = parent_key_sets({name: silver.clean(name) for name in DIMENSIONS})
        for name in facts:
            silver.cleaned[name] = clean_entity(raws[name], ENTITIES[name], pkeys)
    return silver


def read_raw(spark: SparkSession, tables_dir: str, names=tuple(ENTITIES)) -> dict[str, DataFrame]:
    return {name: read_table(spark, tables_dir, name) for name in names}


def silver_from_tables(spark: SparkSession, tables_dir: str, facts: tuple[str, ...] = FACTS) -> Silver:
    """Clean tables computed from the raw tables in ``tables_dir``."""
    names = DIMENSIONS + tuple(facts)
    return clean_tables(read_raw(spark, tables_dir, names), tuple(facts))


def new_run() -> tuple[str, datetime]:
    """A run identifier and the run's single audit timestamp (UTC)."""
    now = datetime.now(timezone.utc)
    return now.strftime("%Y%m%dT%H%M%S%fZ"), now


def audit_records(hit_rows: DataFrame, run_id: str, run_time: datetime) -> DataFrame:
    """Audit table rows for ``hit_rows``: a unique id per record and one timestamp per run."""
    record_id = F.concat_ws(
        "|", F.lit(run_id), F.col("table_name"), F.col("rule_no").cast("string"), F.col("src_file"), F.col("src_line").cast("string")
    )
    return hit_rows.select(
        "table_name",
        "reason",
        "src_file",
        "src_line",
        "rejected_data",
        record_id.alias("id"),
        F.lit(run_time).cast("timestamp").alias("timestamp"),
    )


def all_hits(silver: Silver) -> DataFrame:
    """Rule hits of every entity, in one frame."""
    frames = [silver.cleaned[name].hits for name in silver.cleaned]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
