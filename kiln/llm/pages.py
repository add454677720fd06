"""Main text of web pages by a site style tree.

The pages of a host are laid over each other: every element is a node, the path of elements
with their classes that leads to it.  Where a node's branch, all text in and below it, is the
same few texts on many pages its entropy is low, and it is a template's, not the article's.
A node's importance is that entropy, as a share of the most it could be, times the weight of its
presentation: nothing for elements that are no part of an article by their very name and are not around it, double
for those that hold one.  Branches of low importance are removed from each page.  An article that
begins with the same words on every page stays whole, since its branch differs.  A heading is
judged with what is around it, never alone.

Few pages of a host say little about its templates, so the mean over all hosts counts along as
if it were some more pages.  An article that is copied must not pass for a template: pages that
show the same text in a node count once if the longest text outside of it is the same too.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from html import unescape

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from kiln.llm.urls import url_parts
from kiln.operators.keys import measure
from kiln.sinks.store import stored

IMPORTANT = 0.8
# The mean over all hosts counts like so many pages of a host.
EVERYWHERE = 2

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+>|[^>]*>)""", re.S)
ATTRIBUTE = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.I)
# Elements whose content is no markup, and those without an end tag.
RAW = {"script", "style", "noscript", "template", "textarea", "title", "iframe", "svg"}
VOID = {"area", "base", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr", "br"}
# Elements within a line of text.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr img".split())
# A start tag of these ends an open element of the same group.
CLOSED_BY = {name: group for group in ({"p"}, {"li"}, {"dt", "dd"}, {"tr"}, {"td", "th"}, {"option"}) for name in group}
CLOSES_P = set("address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header main nav ol p pre section table ul".split())
NO_ARTICLE = set("head nav header footer aside form button select menu dialog object".split())
ARTICLE = {"article", "main"}
# Words of a class, id or role that name something beside the article.
BESIDE = set(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie"
    " cookies disclaimer discussion footer form header masthead menu modal nav navbar navigation newsletter notice notices notification pager"
    " pagination popup promo promotion promoted related replies reply respond search share sharing sidebar signup skip social sponsor sponsored"
    " subscribe toolbar widget".split()
)


def _words(attributes: str) -> list[str]:
    found = (next(filter(None, m.groups()[1:]), "") for m in ATTRIBUTE.finditer(attributes))
    return [w for value in found for w in value.lower().split()]


def _beside(tag: str, names: list[str]) -> bool:
    return tag in NO_ARTICLE or any(BESIDE.intersection(re.split(r"[-_:]+", n)) for n in names) and tag not in ("body", "html", *ARTICLE)


def blocks(html: str) -> Iterator[tuple[str, str]]:
    """The blocks of text of a page in order, each with its node.

    Elements that are no part of an article by name are left out with all within them, but for
    those around the article: outside any article or main, with most of the text that the page has
    in such elements, or most of all its text if it has none there.  A line break, like any white
    space, is one space.  Tags left open, crossed or without a start are fine."""
    found = list(_all_blocks(html))
    inner = [b for b in found if b[3]] or found
    half = sum(len(text) for _, text, _, _ in inner) / 2
    held: Counter[int] = Counter()
    for _, text, beside, _ in inner:
        for element in beside:
            held[element] += len(text)
    for node, text, beside, _ in found:
        if all(element > 0 and held[element] > half for element in beside):
            yield node, text


def _all_blocks(html: str) -> Iterator[tuple[str, str, tuple[int, ...], bool]]:
    """Every block with its node, the elements around it that are beside an article by name, and
    whether it is in an article or main.  Elements have numbers, below 0 where they cannot be around an article."""
    opened: list[tuple[str, str, tuple[int, ...], bool]] = []
    parts: list[str] = []
    at = 0

    def ended() -> Iterator[tuple[str, str, tuple[int, ...], bool]]:
        text = " ".join(unescape("".join(parts)).split())
        parts.clear()
        if text:
            yield ">".join(o[1] for o in opened), text, opened[-1][2] if opened else (), bool(opened) and opened[-1][3]

    while at < len(html):
        tag = TAG.search(html, at)
        parts.append(html[at : tag.start() if tag else len(html)])
        if not tag:
            break
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if name in RAW:
            if not tag[1]:
                close = re.compile(rf"</{re.escape(name)}\b[^>]*>", re.I).search(html, at)
                at = close.end() if close else len(html)
            continue
        if name in INLINE:
            hidden = not tag[1] and name not in VOID and _beside(name, _words(tag[3]))
            if not hidden and not any(o[0] == name for o in opened):
                parts.append(" " if name == "br" else "")
                continue
        yield from ended()
        if tag[1]:
            if any(o[0] == name for o in opened):
                while opened.pop()[0] != name:
                    pass
        elif name not in VOID:
            same = CLOSED_BY.get(name, set()) | ({"p"} if name in CLOSES_P else set())
            if opened and opened[-1][0] in same:
                opened.pop()
            names = _words(tag[3])
            beside, within = opened[-1][2:] if opened else ((), False)
            if _beside(name, names):
                # Of elements made for something else only a form is put around whole pages.
                around = not within and (name not in NO_ARTICLE or name == "form")
                beside = (*beside, at if around else -at)
            opened.append((name, ".".join([name, *names]), beside, within or name in ARTICLE))
    yield from ended()


def _digest(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


def _branches(node: str) -> list[str]:
    """``node`` and all nodes above it."""
    return [node[: m.start()] for m in re.finditer(">", node)] + [node]


def _judged(node: str) -> bool:
    """Whether a node may be removed by itself: any but headings within something else than the whole page."""
    above, _, own = node.rpartition(">")
    return not re.match(r"h[1-6](\.|$)", own) or re.match(r"(html|body|)(\.|$)", above.rpartition(">")[2]) is not None


def page_contents(html: str) -> dict[str, tuple[int, int]]:
    """For each node of a page a digest of its branch, and of the longest text outside of it (0 if there is none)."""
    found = [(node + ">", _digest(text), len(text)) for node, text in blocks(html)]
    longest = sorted(found, key=lambda f: -f[2])
    branches: dict[str, int] = {}
    for node, digest, _ in found:
        for branch in _branches(node[:-1]):
            # A digest of the texts in their order, modulo 2 ** 61 - 1.
            branches[branch] = (branches.get(branch, 1) * 1_000_003 + digest) % ((1 << 61) - 1)
    return {b: (content, next((d for node, d, _ in longest if not node.startswith(b + ">")), 0)) for b, content in branches.items() if _judged(b)}


def style_tree(pages: DataFrame) -> DataFrame:
    """The nodes of little importance of every host, as (host, nodes)."""

    def contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(host.as_py(), node, *own) for host, html in zip(batch["host"], batch["html"], strict=True) for node, own in page_contents(html.as_py() or "").items()]
            columns = zip(*rows, strict=True) if rows else [[]] * 4
            kinds = [pa.string(), pa.string(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["host", "node", "content", "outside"])

    shown = pages.select("host", "html").mapInArrow(contents, "host string, node string, content long, outside long")
    counts = shown.distinct().groupBy("host", "node", "content").agg(F.count("*").alias("n"))
    total = F.sum("n")
    spread = F.log(total) - F.sum(F.col("n") * F.log("n")) / total
    own = stored(counts.groupBy("host", "node").agg(total.alias("pages"), F.when(total > 1, spread / F.log(total)).otherwise(1.0).alias("entropy")), "entropies")
    everywhere = own.groupBy("node").agg(F.coalesce(F.avg(F.when(F.col("pages") > 1, F.col("entropy"))), F.lit(1.0)).alias("mean"))
    weight = F.when(F.col("node").rlike(rf"(^|>)({'|'.join(sorted(ARTICLE))})\b"), 2.0).otherwise(1.0)
    importance = weight * (F.col("pages") * F.col("entropy") + EVERYWHERE * F.col("mean")) / (F.col("pages") + EVERYWHERE)
    return own.join(everywhere, "node").where(importance < IMPORTANT).groupBy("host").agg(F.collect_list("node").alias("nodes"))


@F.pandas_udf(StringType())
def main_text(html: pd.Series, unimportant: pd.Series) -> pd.Series:
    """The blocks of each page that lie below none of its host's unimportant nodes."""
    out = []
    for page, nodes in zip(html, unimportant, strict=True):
        removed = tuple(f"{n}>" for n in nodes) if nodes is not None else ()
        out.append("\n\n".join(text for node, text in blocks(page or "") if not f"{node}>".startswith(removed)))
    return pd.Series(out, dtype=object)


def extract(pages: DataFrame) -> DataFrame:
    """The article of every page, without menus, notices, adverts, forms, comments and markup.
    Headings stay with the part of the page that they are in, also where every page has them.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored.  Returns
    page_id, url, text (blocks in page order, two line feeds between them) and n_chars.  A
    NULL html or a page without an article gives an empty text; pages whose url has no
    host count as one host.  Rows that repeat a page give one row each.
    """
    placed = pages.select("page_id", "url", "html", url_parts(F.col("url"))[0].alias("host"))
    tree = measure(style_tree(placed)).joinable()
    text = main_text("html", "nodes")
    return placed.join(tree, "host", "left").select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))
