"""Balanced label propagation: documents to shards of even size, with few links cut.

Documents with equal texts are linked.  They start in shards by hash of doc_id; then in
each round every group votes, its members propose to move to the shard that holds most of
it among those with room for all of it, and as many moves are made as the quotas of the
shards allow.  Documents without links come last and fill every shard to the same number of bytes.
"""

from __future__ import annotations

from heapq import heapify, heapreplace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kiln.operators.keys import measure
from kiln.sinks.store import stored

SHARDS = 40
# At most; they end once every group is in one place.
ROUNDS = 16
# Moves are allowed by slices of their random order, in whole slices.
SLICES = 256
# So many of the largest documents without links are placed one by one, each into the
# emptiest shard; all others are small against a shard.
LARGEST = 2000
# Bytes that a document takes besides its text, and rows numbered by one task, about.
OVERHEAD = 16
NUMBERED = 100_000


def _loads(placed: DataFrame, shards: int) -> list[int]:
    found = {r["shard"]: r["bytes"] for r in placed.groupBy("shard").agg(F.sum("size").alias("bytes")).collect()}
    return [found.get(s, 0) for s in range(shards)]


def _looked_up(values: list, index: Column) -> Column:
    return F.array(*[F.lit(v) for v in values])[index]


def propagate(linked: DataFrame, shards: int, capacity: float) -> DataFrame:
    """``linked`` (doc_id, size, link, ...) with a ``shard`` for each row, its link's members together
    as far as no shard exceeds ``capacity`` bytes by the moves."""
    placed = stored(linked.withColumn("shard", F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int")), "labels")
    for turn in range(ROUNDS):
        room = [capacity - load for load in _loads(placed, shards)]
        votes = placed.groupBy("link", "shard").agg(F.sum("size").alias("bytes"))
        held = votes.groupBy("link").agg(F.map_from_entries(F.collect_list(F.struct("shard", "bytes"))).alias("held"), F.sum("bytes").alias("link_bytes"))

        def offer(s: Column) -> Column:
            own, free = F.coalesce(F.try_element_at("held", s), F.lit(0)), _looked_up(room, s)
            # The best shard has room for the whole group, or else any room, and holds most of it.
            return F.struct((free >= F.col("link_bytes") - own).alias("fits"), (free > 0).alias("open"), own.alias("own"), F.xxhash64("link", s, F.lit(turn)).alias("chance"), s.alias("shard"))

        best = F.array_max(F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), offer))
        wanted = held.where(F.size("held") > 1).select("link", "link_bytes", best["shard"].alias("wanted"))
        # Only a group that would overfill a shard alone moves by its members.
        unit = F.when(F.col("link_bytes") > capacity, F.xxhash64("link", "doc_id", F.lit(turn))).otherwise(F.xxhash64("link", F.lit(turn)))
        proposed = placed.join(wanted, "link", "left").withColumn("slice", F.pmod(unit, F.lit(SLICES)).cast("int"))
        moving = F.coalesce(F.col("shard") != F.col("wanted"), F.lit(False))
        allowed = [0] * shards
        stopped: set[int] = set()
        asked = proposed.where(moving).groupBy("wanted", "slice").agg(F.sum("size").alias("bytes"))
        for r in sorted(asked.collect(), key=lambda r: r["slice"]):  # at most SLICES rows per shard
            to = r["wanted"]
            if r["bytes"] > room[to]:
                stopped.add(to)
            if to not in stopped:
                room[to] -= r["bytes"]
                allowed[to] = r["slice"] + 1
        if not any(allowed):
            if not stopped:
                break
            continue
        moves = moving & (F.col("slice") < _looked_up(allowed, F.col("wanted")))
        placed = stored(proposed.withColumn("shard", F.when(moves, F.col("wanted")).otherwise(F.col("shard"))).select(placed.columns), "labels")
    return placed


def numbered(rows: DataFrame, by: str, key: str, total: int, name: str) -> DataFrame:
    """``rows`` with ``name``, their number within ``by``, gapless from 0, in tasks of bounded size."""
    rows = rows.withColumn("_part", F.pmod(F.xxhash64(key), F.lit(total // NUMBERED + 1)))
    before = F.sum("count").over(Window.partitionBy(by).orderBy("_part")) - F.col("count")
    starts = rows.groupBy(by, "_part").count().withColumn("_before", before).drop("count")
    own = F.row_number().over(Window.partitionBy(by, "_part").orderBy(key)) - 1
    return rows.withColumn("_own", own).join(starts, [by, "_part"]).withColumn(name, F.col("_before") + F.col("_own")).drop("_part", "_before", "_own")


def fill(single: DataFrame, loads: list[int], total: int) -> DataFrame:
    """``single`` (doc_id, size, ...) with a ``shard`` for each row, so that all shards come to the same bytes."""
    # Rows that share a doc_id are placed as one; those without go with the rest.
    sizes = single.where("doc_id is not null").groupBy("doc_id").agg(F.sum("size").alias("size"))
    largest = sizes.orderBy(F.desc("size"), "doc_id").limit(LARGEST).collect()
    heap = [(load, s) for s, load in enumerate(loads)]
    heapify(heap)
    chosen = []
    for r in largest:
        load, s = heap[0]
        chosen.append((r["doc_id"], s))
        heapreplace(heap, (load + r["size"], s))
    spark = single.sparkSession
    kind = single.schema["doc_id"].dataType.simpleString()
    first = spark.createDataFrame(chosen, f"doc_id {kind}, shard int")  # LARGEST rows at most
    placed = single.join(F.broadcast(first), "doc_id", "left")

    # The rest, in one line by running bytes, is cut where each shard is full.
    rest = placed.where("shard is null").drop("shard").withColumn("_part", F.pmod(F.xxhash64("doc_id"), F.lit(total // NUMBERED + 1)))
    parts = rest.groupBy("_part").agg(F.sum("size").alias("bytes"))
    parts = parts.withColumn("_before", F.sum("bytes").over(Window.orderBy("_part")) - F.col("bytes")).drop("bytes")
    own = F.sum("size").over(Window.partitionBy("_part").orderBy("doc_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("size") / 2
    now = sorted((s, load) for load, s in heap)
    left = rest.agg(F.sum("size")).first()[0] or 0
    # Shards above the common level get nothing.
    level, open_loads = 0.0, sorted(load for _, load in now)
    for n in range(1, len(open_loads) + 1):
        level = (left + sum(open_loads[:n])) / n
        if n == len(open_loads) or level <= open_loads[n]:
            break
    ends, at = [], 0.0
    for _, load in now:
        at += max(0.0, level - load)
        ends.append(at)
    shard = F.least(F.lit(len(ends) - 1), sum((F.when(F.col("_at") >= end, 1).otherwise(0) for end in ends), F.lit(0)))
    rest = rest.withColumn("_own", own).join(parts, "_part").withColumn("_at", F.col("_before") + F.col("_own"))
    return placed.where("shard is not null").unionByName(rest.withColumn("shard", shard.cast("int")).drop("_part", "_before", "_own", "_at"))


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """A shard from 0 to ``shards`` - 1 for every document, all of nearly the same bytes.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A document counts as the
    UTF-8 bytes of its text (none for NULL) plus ``OVERHEAD``.  Returns doc_id, size, text_crc32,
    shard and slot, its gapless number there.  Documents with equal texts go to one shard unless
    they alone would overfill it.  Every row gives one row, also where a doc_id repeats or is
    NULL.  An empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    size = (F.octet_length(text) + OVERHEAD).cast("long")
    rows = stored(docs.select("doc_id", size.alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.unhex(F.sha2(text, 256)).alias("link")), "documents")
    total, count = rows.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    groups = measure(rows.groupBy("link").count().where("count > 1").select("link")).joinable()
    placed = propagate(rows.join(groups, "link", "left_semi").select(rows.columns), shards, total / shards)
    single = fill(rows.join(groups, "link", "left_anti").select(rows.columns), _loads(placed, shards), count)
    everything = stored(placed.unionByName(single.select(placed.columns)).drop("link"), "shards")
    return numbered(everything, "shard", "doc_id", count, "slot").select("doc_id", "size", "text_crc32", "shard", "slot")
