"""URL rules by a sort-merge range join.

A rule names a host, with all its subdomains, and the start of a path.  Written with
its labels reversed, a host comes right before its subdomains in sorted order, so a rule's
host covers an interval of hosts, and its path an interval of paths.  Intervals of such
prefixes are nested or apart.  One sorted sweep over points and interval ends therefore
needs no more than a stack of the rules now open, and the top one is the longest.

The first sweep runs over distinct hosts and finds the rules that reach each of them;
the second runs over the URLs of those hosts by path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kiln.operators.keys import measure
from kiln.sinks.store import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
# Points that one task sweeps, about; larger hosts are dealt to several.
SWEPT = 100_000
# Ends the labels of a host; lower than any character within one.
LABEL_END = "\x01"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z lower-cased, and path of ``url``; both empty for NULL or a text without ``://``."""
    host, path = (F.coalesce(F.regexp_extract(url, URL, i), F.lit("")) for i in (1, 2))
    return F.translate(host, UPPER, LOWER), path


def host_key(host: Column) -> Column:
    """``host`` with its labels reversed, so that a host is a prefix of its subdomains."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), LABEL_END), F.lit(LABEL_END))


def open_intervals(points: DataFrame, prefixes: DataFrame, part: list[str]) -> DataFrame:
    """``points`` with ``open``, the values of all ``prefixes`` of their ``key``, longest last.

    Both have the columns ``part`` and a text ``key``; ``prefixes`` has a ``value`` and no key
    twice in a part.  Each part is sorted once and swept in that order.
    """
    payload = [c for c in points.columns if c not in (*part, "key")]
    start = F.col("key").cast("binary")
    ends = prefixes.select(*part, F.explode(F.array(F.struct(start.alias("at"), F.lit(0).alias("kind")), F.struct(F.concat(start, F.lit(b"\xff")).alias("at"), F.lit(2).alias("kind")))).alias("e"), "value")
    ends = ends.select(*part, "e.at", "e.kind", "value")
    order = Window.partitionBy(*part).orderBy("at", "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    depth = F.sum(F.when(F.col("kind") == 0, 1).when(F.col("kind") == 2, -1).otherwise(0)).over(order)
    deepest = ends.select(depth.alias("depth")).agg(F.max("depth")).first()[0] or 0
    events = points.select(*part, start.alias("at"), F.lit(1).alias("kind"), *payload).unionByName(ends, allowMissingColumns=True)
    swept = events.withColumn("depth", depth)
    # The stack's entry at a depth is the last rule that opened there.
    stack = [F.last(F.when((F.col("kind") == 0) & (F.col("depth") == d), F.col("value")), ignorenulls=True).over(order) for d in range(1, deepest + 1)]
    swept = swept.withColumn("stack", F.array(*stack) if stack else F.array().cast(f"array<{prefixes.schema['value'].dataType.simpleString()}>"))
    return swept.where("kind = 1").select(*part, *payload, F.slice("stack", 1, F.col("depth").cast("int")).alias("open"))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """The rule and verdict for every URL.

    ``pages`` needs ``page_id`` and ``url``; ``rules`` has host, path and verdict.  A rule
    fits a URL on its host or a subdomain of it if the URL's path starts with the rule's.  Of
    those that fit, the one with the longest path wins, then the one with the longest host; of
    rules given twice, the smallest verdict.  Returns page_id, host, path, rule (host and path
    of the rule, or NULL) and verdict (``default`` without a rule).  Every row of ``pages``
    gives one row.
    """
    host, path = url_parts(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    rules = rules.groupBy(F.translate("host", UPPER, LOWER).alias("rule_host"), F.col("path").alias("rule_path")).agg(F.min("verdict").alias("verdict"))

    hosts = stored(urls.groupBy("host").agg(F.count("*").alias("n")), "hosts")
    parts = hosts.count() // SWEPT + 1
    points = hosts.select(F.pmod(F.xxhash64("host"), F.lit(parts)).alias("part"), host_key(F.col("host")).alias("key"), "host", "n")
    names = rules.select(F.col("rule_host").alias("value")).distinct()
    spread = names.select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))).alias("part"), host_key(F.col("value")).alias("key"), "value")
    reached = open_intervals(points, spread, ["part"]).select("host", "n", F.explode("open").alias("rule_host"))
    rule = F.struct(F.length("rule_host").alias("size"), F.concat("rule_host", "rule_path").alias("rule"), "verdict")
    local = reached.join(rules, "rule_host").groupBy("host", F.col("rule_path").alias("key")).agg(F.max("n").alias("n"), F.max(rule).alias("value"))
    local = stored(local.withColumn("shares", F.floor(F.col("n") / SWEPT) + 1), "host-rules")

    shares = measure(local.select("host", "shares").distinct()).joinable()
    placed = urls.join(shares, "host", "left")
    ruled = placed.where("shares is not null").withColumn("share", F.pmod(F.xxhash64("page_id", "path"), F.col("shares"))).withColumn("key", F.col("path")).drop("shares")
    prefixes = local.select("host", "key", "value", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shares") - 1)).alias("share"))
    judged = open_intervals(ruled, prefixes, ["host", "share"]).withColumn("top", F.try_element_at("open", F.lit(-1)))
    judged = judged.select("page_id", "host", "path", F.col("top.rule").alias("rule"), F.coalesce("top.verdict", F.lit(default)).alias("verdict"))
    free = placed.where("shares is null").select("page_id", "host", "path", F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))
    return judged.union(free)
