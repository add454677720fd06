"""Chat formatting with a minimum-cost repair of roles.

A legal conversation may begin with a system turn; after that user and assistant take turns,
the user first.  Where the given roles break this, a turn is merged into the one before,
given another role, or an empty turn is put before it.  Dynamic programming over the states
of this automaton finds the cheapest repair of the whole conversation.

A conversation is handled in blocks of at most ``BLOCK`` rows.  For every state before a block
the cheapest way to every state behind it is found first; chaining these few numbers gives
the states at the block's borders, and then each block is repaired on its own.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from kiln.operators.numbering import numbered
from kiln.sinks.store import stored

BLOCK = 1000
START, ROLES = 0, {"system": 1, "user": 2, "assistant": 3}
NAMES = {number: role for role, number in ROLES.items()}
STATES = range(4)
# A marker within a text, with the backslashes that tell it from one that opens a turn.
MARKER = rf"<(\\*)\|({'|'.join(ROLES)})\|>"
# The roles that may follow each state, and the costs of a repair.
LEGAL = {0: (1, 2), 1: (2,), 2: (3,), 3: (2,)}
MERGE, INSERT, RELABEL, NAME_UNKNOWN = 2, 3, 4, 1
NEVER = 1 << 40

# How a turn can follow a state: (state before, role) -> (cost, role of an empty turn before it, new turn).
MOVES: dict[tuple[int, int], tuple[int, int, bool]] = {}
for _before in STATES:
    for _role in NAMES:
        _ways = [(0, 0, True)] * (_role in LEGAL[_before]) + [(MERGE, 0, False)] * (_role == _before)
        _ways += [(INSERT, empty, True) for empty in LEGAL[_before] if _role in LEGAL[empty]]
        if _ways:
            MOVES[_before, _role] = min(_ways)


def _relabelled(given: str | None, role: int) -> int:
    known = ROLES.get((given or "").strip().lower())
    return 0 if known == role else RELABEL if known else NAME_UNKNOWN


def repairs(roles: list[str | None], before: int) -> list[tuple[int, list[tuple[int, int, bool]]]]:
    """For each state behind ``roles`` the least cost from ``before`` and its steps
    (role, role of an empty turn before it or 0, whether it opens a turn)."""
    costs = [0 if s == before else NEVER for s in STATES]
    steps: list[list[tuple[int, int, int, bool] | None]] = []
    for given in roles:
        best: list[tuple[int, int, int, bool] | None] = [None] * len(STATES)
        now = [NEVER] * len(STATES)
        for (state, role), (cost, empty, new) in MOVES.items():
            cost += costs[state] + _relabelled(given, role)
            if cost < now[role]:
                now[role], best[role] = cost, (state, role, empty, new)
        costs = now
        steps.append(best)
    out = []
    for state in STATES:
        path: list[tuple[int, int, bool]] = []
        at = state
        if costs[state] < NEVER:
            for best in reversed(steps):
                at, role, empty, new = best[at]
                path.append((role, empty, new))
        out.append((costs[state], path[::-1]))
    return out


@F.pandas_udf(ArrayType(LongType()))
def border_costs(roles: pd.Series) -> pd.Series:
    """Cost and number of turns for every pair of states before and behind a block."""
    out = []
    for given in roles:
        ways = [way for before in STATES for way in repairs(list(given), before)]
        out.append([x for cost, path in ways for x in (cost, sum(new + bool(empty) for _, empty, new in path))])
    return pd.Series(out)


@F.pandas_udf(ArrayType(StructType().add("before", LongType()).add("behind", LongType()).add("first", LongType())))
def chained(blocks: pd.Series) -> pd.Series:
    """The states around each block of a conversation in its cheapest repair, and the number of turns before it."""
    out = []
    for costs in blocks:
        ways = {START: (0, 0, [])}
        for block in costs:
            after: dict[int, tuple] = {}
            for before, (cost, turns, path) in ways.items():
                for behind in STATES:
                    step, more = block[2 * (4 * before + behind) : 2 * (4 * before + behind) + 2]
                    if step < NEVER and (behind not in after or cost + step < after[behind][0]):
                        after[behind] = (cost + step, turns + more, (path, (before, behind, turns)))
            ways = after
        _, _, path = min(ways.values(), key=lambda way: way[0])
        borders = []
        while path:
            path, border = path
            borders.append(border)
        out.append([dict(zip(("before", "behind", "first"), map(int, b), strict=True)) for b in reversed(borders)])
    return pd.Series(out)


@F.pandas_udf(ArrayType(StructType().add("role", StringType()).add("empty", StringType()).add("position", LongType()).add("action", StringType())))
def repaired(roles: pd.Series, before: pd.Series, behind: pd.Series, first: pd.Series) -> pd.Series:
    out = []
    for given, start, end, position in zip(roles, before, behind, first, strict=True):
        position, rows = int(position) - 1, []
        for was, (role, empty, new) in zip(given, repairs(list(given), start)[end][1], strict=True):
            position += new + bool(empty)
            action = "merge" if not new else "relabel" if _relabelled(was, role) else "keep"
            rows.append({"role": NAMES[role], "empty": NAMES.get(empty), "position": position, "action": action})
        out.append(rows)
    return pd.Series(out)


def format_chats(turns: DataFrame) -> DataFrame:
    """Every conversation with legal roles, rendered for training.

    ``turns`` needs conv_id, turn, role and text; other columns are ignored.  Returns one row
    per given turn and per empty turn put in: conv_id, position (the repaired turn's number from 0), part
    (order within it), turn (NULL for an empty one), role, action (keep, relabel, merge or
    insert) and rendered.  ``rendered`` of a conversation, joined by position and part, is its
    training text.  Turns go by number, then role and text; those without a number come first.  A
    NULL role or one of another name gets the role that fits; a NULL text is empty.  A text that
    itself holds a marker such as ``<|user|>`` gets a backslash before its first bar (one more if it has some), so
    only true turns open with a marker.  Rows
    without a conv_id form one conversation, and a repeated row is a turn of its own.
    """
    given = F.struct("turn", "role", "text")
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    # The last column deals out rows that are equal in all others.
    rows = rows.withColumn("_given", F.monotonically_increasing_id())
    line = numbered(rows, [F.col(c) for c in rows.columns], "_place")
    block = F.floor(F.col("_place") / BLOCK)
    blocks = stored(line.groupBy("conv_id", block.alias("block")).agg(F.sort_array(F.collect_list(given)).alias("turns")), "turns")
    costs = blocks.select("conv_id", "block", F.size("turns").alias("rows"), border_costs("turns.role").alias("costs"))
    earlier = F.sum("rows").over(Window.partitionBy("conv_id").orderBy("block")) - F.col("rows")
    costs = costs.withColumn("earlier", earlier)
    chains = costs.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("block", "earlier", "costs"))).alias("line"))
    zipped = F.arrays_zip("line.block", "line.earlier", chained("line.costs").alias("around"))
    borders = chains.select(F.col("conv_id").alias("id"), F.explode(zipped).alias("b"))
    borders = borders.select("id", F.col("b.block").alias("at"), "b.earlier", "b.around.*")
    same = F.col("conv_id").eqNullSafe(F.col("id")) & (F.col("block") == F.col("at"))
    plan = repaired("turns.role", "before", "behind", "first")
    rows = blocks.join(borders, same).select("conv_id", "earlier", F.posexplode(F.arrays_zip("turns", plan.alias("plan"))).alias("part", "r"))

    def header(role: str) -> Column:
        return F.concat(F.lit("<|"), F.col(role), F.lit("|>\n"))

    escaped = F.regexp_replace("r.turns.text", MARKER, r"<$1\\|$2|>")
    own = F.struct(
        F.col("r.plan.position").alias("position"), (F.col("earlier") + F.col("part") + 1).cast("int").alias("part"), F.col("r.turns.turn").alias("turn"), F.col("r.plan.role").alias("role"),
        F.col("r.plan.action").alias("action"), F.concat(F.when(F.col("r.plan.action") == "merge", "").otherwise(header("r.plan.role")), escaped, F.lit("\n")).alias("rendered"),
    )
    empty = F.struct(
        (F.col("r.plan.position") - 1).alias("position"), F.lit(0).alias("part"), F.lit(None).cast(turns.schema["turn"].dataType).alias("turn"), F.col("r.plan.empty").alias("role"),
        F.lit("insert").alias("action"), F.concat(header("r.plan.empty"), F.lit("\n")).alias("rendered"),
    )
    both = F.when(F.col("r.plan.empty").isNull(), F.array(own)).otherwise(F.array(empty, own))
    return rows.select("conv_id", F.explode(both).alias("row")).select("conv_id", "row.*")
