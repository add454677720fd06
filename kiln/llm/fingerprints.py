"""Document fingerprints as invertible Bloom lookup sketches.

A text's paragraphs, long ones in pieces, are hashed to digests, and every digest is added to
three cells of a small table; a cell holds the number of its digests, their XOR and the XOR of
their check values.  Subtracting the tables of two versions cancels what they share.  A
cell left with one digest reveals it; taken out of its other cells, it uncovers more, until
all differing digests are known.  A table too small for the difference does not peel to
nothing, and the comparison is repeated with a larger one.

A larger table is a row of small ones, to which digests are dealt by hash, so that the work
per comparison grows with the number of its paragraphs.  All steps are DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kiln.operators.keys import measure
from kiln.sinks.store import stored

# A paragraph is cut every so many characters.
PIECE = r"[^\n]{1,100}"
HASHES = 3
# Cells for each hash: in a fingerprint, and in each table of a larger sketch.
SHORT, LONG = 4, 12
# Differing digests that a table of a larger sketch should get, about.
LOAD = 6
# Digests that uncover each other in a chain longer than this count as a failure.
PEELS = 12
# Enlargements by four after which a failure can only be a fault.
ROUNDS = 12


def digests(text: Column) -> Column:
    """The distinct digests of the paragraph pieces of ``text``."""
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(PIECE), F.lit(0)), lambda piece: F.xxhash64(piece)))


def check_value(key: Column) -> Column:
    return F.xxhash64(F.lit(1), key)


def cell_of(key: Column, number: int, width: int) -> Column:
    """The cell that hash ``number`` gives ``key``; every hash has ``width`` cells of its own."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(2), key), 20 * number)
    return (F.pmod(bits, F.lit(width)) + number * width).cast("int")


def sketch(entries: DataFrame, by: list[str], width: int) -> DataFrame:
    """The cells that are not empty, for each group of ``entries`` (``by``, key, sign)."""
    cells = F.explode(F.array(*[cell_of(F.col("key"), i, width) for i in range(HASHES)]))
    sums = [F.sum("sign").alias("n"), F.bit_xor("key").alias("key"), F.bit_xor("check").alias("check")]
    summed = entries.select(*by, "key", "sign", check_value(F.col("key")).alias("check"), cells.alias("cell")).groupBy(*by, "cell").agg(*sums)
    return summed.where("n <> 0 or key <> 0")


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def peeled(cells: Column, width: int) -> Column:
    """struct(cells, added, removed): the cells left after peeling, and the digests found on either side."""

    def keys(pure: Column, sign: int) -> Column:
        return F.array_distinct(F.transform(F.filter(pure, lambda c: c["n"] == sign), lambda c: c["key"]))

    def entries(keys: Column, sign: int) -> Column:
        def entry(key: Column) -> Column:
            at = F.array(*[cell_of(key, i, width) for i in range(HASHES)])
            return F.struct(F.lit(sign).cast("long").alias("n"), key.alias("key"), check_value(key).alias("check"), at.alias("at"))

        return F.transform(keys, entry)

    def without(cell: Column, known: Column) -> Column:
        return F.aggregate(
            F.filter(known, lambda k: F.array_contains(k["at"], cell["cell"])),
            cell,
            lambda c, k: F.struct(
                c["cell"].alias("cell"),
                (c["n"] - k["n"]).alias("n"),
                c["key"].bitwiseXOR(k["key"]).alias("key"),
                c["check"].bitwiseXOR(k["check"]).alias("check"),
            ),
        )

    def step(state: Column, _: Column) -> Column:
        def after(found: Column) -> Column:
            known = F.concat(entries(found["added"], 1), entries(found["removed"], -1))
            left = bound(known, lambda known: F.transform(state["cells"], lambda cell: without(cell, known)))
            return F.struct(
                F.filter(left, lambda c: (c["n"] != 0) | (c["key"] != 0)).alias("cells"),
                F.concat(state["added"], found["added"]).alias("added"),
                F.concat(state["removed"], found["removed"]).alias("removed"),
            )

        pure = F.filter(state["cells"], lambda c: (F.abs(c["n"]) == 1) & (check_value(c["key"]) == c["check"]))
        found = bound(pure, lambda pure: F.struct(keys(pure, 1).alias("added"), keys(pure, -1).alias("removed")))
        return F.when(F.size(state["cells"]) == 0, state).otherwise(bound(found, after))

    none = F.array().cast("array<bigint>")
    start = F.struct(cells.alias("cells"), none.alias("added"), none.alias("removed"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(PEELS)), start, step)


def signed(keys: str, sign: int) -> Column:
    return F.transform(keys, lambda key: F.struct(key.alias("key"), F.lit(sign).cast("long").alias("sign")))


def differences(pairs: DataFrame, by: list[str]) -> DataFrame:
    """How many digests differ between the two sides of each pair.

    ``pairs`` has the columns ``by``, which name a pair, and the digest arrays ``a`` and ``b``.
    Returns ``by``, only_a and only_b.  Every round enlarges the sketches of those pairs
    whose difference did not peel to nothing.
    """
    open_pairs = pairs.withColumn("tables", F.greatest(F.lit(1), F.ceil((F.size("a") + F.size("b")) / LOAD)).cast("long"))
    done = None
    for _ in range(ROUNDS):
        # Dealt by pair once; the groupings below then stay within their tasks.
        here = open_pairs.repartition(*by)
        sides = F.concat(signed("a", 1), signed("b", -1))
        entries = here.select(*by, "tables", F.explode(sides).alias("e")).select(*by, "e.key", "e.sign", F.pmod(F.xxhash64(F.lit(3), "tables", "e.key"), "tables").alias("table"))
        cells = sketch(entries, [*by, "table"], LONG).groupBy(*by, "table").agg(F.collect_list(F.struct("cell", "n", "key", "check")).alias("cells"))
        result = cells.select(*by, peeled(F.col("cells"), LONG).alias("p")).groupBy(*by).agg(
            F.sum(F.size("p.cells")).alias("left"),
            F.sum(F.size("p.added")).alias("only_a"),
            F.sum(F.size("p.removed")).alias("only_b"),
        )
        result = stored(result, "differences")
        solved = result.where("left = 0").drop("left")
        done = solved if done is None else done.union(solved)
        failed = measure(result.where("left > 0").select(*by))
        if not failed.rows:
            # Pairs without any difference left no cell.
            found = pairs.select(*by).join(done, by, "left")
            return found.select(*by, F.coalesce("only_a", F.lit(0)).alias("only_a"), F.coalesce("only_b", F.lit(0)).alias("only_b"))
        open_pairs = stored(open_pairs.join(failed.joinable(), by, "left_semi").withColumn("tables", F.col("tables") * 4 + 1), "open-pairs")
    raise RuntimeError(f"{failed.rows} pairs do not peel, however large the sketch")


def hashed(keys: Column) -> Column:
    """Each digest with its check value and the bits that choose its cells."""
    return F.transform(keys, lambda k: F.struct(k.alias("key"), check_value(k).alias("check"), F.xxhash64(F.lit(2), k).alias("bits")))


def fingerprint(entries: Column) -> Column:
    """The short sketch of :func:`hashed` digests as text: per cell its count, XOR and check value.

    Two fingerprints can be subtracted cell by cell, which is enough for a few differing paragraphs."""

    def cell(hash_number: int, number: int) -> Column:
        own = F.filter(entries, lambda e: F.pmod(F.shiftrightunsigned(e["bits"], 20 * hash_number), F.lit(SHORT)) == number)
        start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("key"), F.lit(0).cast("long").alias("check"))
        total = F.aggregate(
            own,
            start,
            lambda x, e: F.struct((x["n"] + 1).alias("n"), x["key"].bitwiseXOR(e["key"]).alias("key"), x["check"].bitwiseXOR(e["check"]).alias("check")),
            lambda x: F.concat_ws(".", F.hex(x["n"]), F.hex(x["key"]), F.hex(x["check"])),
        )
        return total

    return F.concat_ws(".", *[cell(i, number) for i in range(HASHES) for number in range(SHORT)])


def likeness(a: Column, b: Column, differing: Column) -> Column:
    """Shared digests as a share of all, from the sizes of two sets and the number that differ."""
    return F.coalesce((F.size(a) + F.size(b) - differing) / F.nullif(F.size(a) + F.size(b) + differing, F.lit(0)), F.lit(1.0))


def identified(docs: DataFrame) -> DataFrame:
    """``text`` with ``id``: doc_id and a hash of the text, which tells and orders rows that share a doc_id."""
    return docs.select(F.struct("doc_id", F.xxhash64("text").alias("version")).alias("id"), "text")


def following(docs: DataFrame) -> DataFrame:
    """id, next_id, n_chars and copies (repeated rows): documents by descending id, the first again after the last."""
    tasks = max(1, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    n_chars = F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("n_chars")
    sized = docs.select("id", n_chars).groupBy("id").agg(F.max("n_chars").alias("n_chars"), F.count("*").alias("copies"))
    placed = stored(sized.repartitionByRange(tasks, F.desc("id")).withColumn("part", F.spark_partition_id()), "order")
    # One row per task links the end of each part to the start of the next one.
    parts = placed.groupBy("part").agg(F.max("id").alias("first"))
    top = F.max("first").over(Window.partitionBy())
    parts = parts.select("part", F.coalesce(F.lead("first").over(Window.orderBy("part")), top).alias("then"))
    after = F.lead("id").over(Window.partitionBy("part").orderBy(F.desc("id")))
    linked = placed.withColumn("after", after).join(F.broadcast(parts), "part")
    return linked.select("id", F.coalesce("after", "then").alias("next_id"), "n_chars", "copies")


def edited_versions(docs: DataFrame) -> DataFrame:
    """Every document beside a version whose second half is the start of the next document.

    Returns doc_id, copies, n_chars, edited_sha256 and the digests of the text (``own``), of its
    edited version (``edited``) and of the next document (``next``).  Only half of each text is moved."""
    docs = identified(docs)
    order = stored(following(docs), "next")
    if not order.where("copies > 1").isEmpty():
        docs = docs.dropDuplicates(["id"])
    half = F.floor(F.col("n_chars") / 2).cast("int")
    text = F.coalesce("text", F.lit(""))
    kept = F.substring(text, F.lit(1), F.length(text) - F.floor(F.length(text) / 2).cast("int"))
    heads = docs.select("id", F.length(text).cast("long").alias("n_chars"), kept.alias("head"), digests(text).alias("own"))
    asked = measure(order.select(F.col("next_id").alias("id"), F.col("id").alias("of"), half.alias("wanted"), "copies")).joinable()
    tails = docs.join(asked, "id").select(
        F.col("of").alias("id"), "copies", F.substring(text, F.lit(1), F.col("wanted")).alias("tail"), digests(text).alias("next")
    )
    edited = F.concat("head", "tail")
    return heads.join(tails, "id").select(
        "id.doc_id", "copies", "n_chars", F.sha2(edited, 256).alias("edited_sha256"), "own", digests(edited).alias("edited"), "next"
    )


def compare_versions(docs: DataFrame) -> DataFrame:
    """Fingerprints of every document and of its edited version, and how near they are.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, and near_edited and near_next, the shares
    of common paragraph pieces with the edited version and with the next document.  The returned
    fingerprints are short: subtracted, they recover a few differing pieces.  The likenesses
    come from longer sketches of the same digests, made large enough to recover all.  A NULL
    text counts as empty; two empty texts are alike (1).  Different texts that share a doc_id
    are documents of their own, next to each other; a repeated row repeats its result.  A
    NULL doc_id comes last.
    """
    versions = stored(edited_versions(docs).withColumn("number", F.monotonically_increasing_id()), "versions")
    sides = F.explode(F.array(*[F.struct(F.lit(name).alias("side"), F.col(name).alias("b")) for name in ("edited", "next")]))
    pairs = versions.select("number", F.col("own").alias("a"), sides.alias("s")).select("number", "s.side", "a", "s.b")
    found = differences(pairs, ["number", "side"])
    differing = F.col("only_a") + F.col("only_b")
    by_doc = found.groupBy("number").agg(*[F.max(F.when(F.col("side") == s, differing)).alias(f"{s}_differ") for s in ("edited", "next")])
    sketched = versions.withColumns({"own_hashed": hashed(F.col("own")), "edited_hashed": hashed(F.col("edited"))})
    compared = sketched.join(by_doc, "number").select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        fingerprint(F.col("own_hashed")).alias("fingerprint"),
        fingerprint(F.col("edited_hashed")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("edited"), F.col("edited_differ")).alias("near_edited"),
        likeness(F.col("own"), F.col("next"), F.col("next_differ")).alias("near_next"),
        F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("copy"),
    )
    return compared.drop("copy")
