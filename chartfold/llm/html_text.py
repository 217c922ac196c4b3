"""Main text of web pages, with what a host repeats on many pages taken out.

Mark-up first tells which blocks of a page can be its article. Then word streams
of all pages of a host go into suffix arrays, and Spark adds up how many distinct
pages hold each word run. Runs that many share are boilerplate, and blocks that
such runs cover go.

Near copies of an article share its text as well. So where ``article`` or ``main``
names the text, boilerplate is learnt from what stands outside of it, such as menus
and notices, and goes from an article only if the articles of many pages hold it.
"""

from __future__ import annotations

import re
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartfold.llm.texts import RangeHashes, map_texts
from chartfold.operators.storage import materialize

#: Pages of one host whose streams are sorted together. Runs are counted over all of a host's groups.
GROUP_PAGES = 400

#: Words of a run, and the share of a host's distinct pages (three at least) that makes it boilerplate.
RUN_WORDS = 8
COMMON_SHARE = 0.5

#: The share of a host's distinct pages (three at least) that have a text outside of their articles, and in them, if it does not belong there.
HOUSE_SHARE = 0.25

#: Rows up to which what is known of each host is sent to all tasks; a larger table is joined by a shuffle.
SENT_ROWS = 10_000

#: Elements whose content is never part of the article.
_OUTSIDE = frozenset("head nav footer aside form button select menu dialog svg iframe object audio video canvas".split())

#: Words that mark such content in a class, id or role, and words that may stand beside them in one name.
_OUTSIDE_WORDS = (
    r"ads?|advert\w*|sponsor(?:s|ed)?|promo(?:tion)?s?|banner|cookies?|consent|notice|popup|modal|newsletter|subscribe|side-?bar|menu|nav|navbar"
    r"|navigation|breadcrumbs?|footer|share|sharing|social|related|comments?|respond|replies|login|search|complementary|contentinfo"
)
_NEUTRAL_WORDS = (
    r"site|page|post|article|main|top|bottom|left|right|primary|secondary|global|box|block|wrap|wrapper|container|section|area|bar|list|links?"
    r"|widget|buttons?|icons?|posts|articles|stories|slot|unit|form|message|\d+\w*"
)
_OUTSIDE_NAME = re.compile(rf"(?:(?:{_NEUTRAL_WORDS})[-_]+)*(?:{_OUTSIDE_WORDS})(?:[-_]+(?:{_OUTSIDE_WORDS}|{_NEUTRAL_WORDS}))*")

#: Names of a page's header; an article's own header belongs to it.
_HEADER_NAME = re.compile(r"(?:site-?)?header|masthead|top-?bar")

#: Elements that can wrap a whole page although their name or kind says otherwise.
_WRAPPERS = frozenset("div form section table tbody tr td span center".split())
_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|popup|modal|newsletter|subscribe"
    r"|side-?bar|menu|nav\w*|breadcrumbs?|footer|share|social|related|comments?|respond|replies|login|search)(?=$|[\s_-])"
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

#: Elements that end the running text of the block before them.
_BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 head header hr html legend li main nav ol option p pre section summary table tbody td tfoot th thead tr ul".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

#: Comments, elements with raw text as a whole, and tags.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|noscript|template|textarea|title)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"""|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<rest>(?:[^>"']|"[^"]*"|'[^']*')*)(?:>|\Z)|<[!?][^>]*>""",
    re.I | re.S,
)


def article_blocks(page: str) -> tuple[list[str], list[str], bool]:
    """The text blocks of a page that can belong to its article, those outside of it, and whether mark-up names it.

    The first are the blocks inside ``article`` or ``main`` if there are any, else
    all of the page, without menus, notices, forms and the like. An element that
    turns out to hold the article is none of these, whatever its name. All are in
    page order.
    """
    blocks: list[tuple[str, str]] = []
    running: list[str] = []
    at, skipped, depth, inside = 0, "", 0, 0

    def close() -> None:
        text = " ".join(unescape("".join(running)).split())
        if text:
            blocks.append(("skipped" if skipped else "article" if inside else "beside", text))
        running.clear()

    for found in _MARKUP.finditer(page):
        if found.start() > at:
            running.append(page[at : found.start()])
        at = found.end()
        tag = found["tag"]
        if not tag:
            continue
        tag, ends, rest = tag.lower(), bool(found["end"]), found["rest"]
        if skipped:
            starts_article = not ends and not inside and (tag in ("article", "main") and not _outside(rest, True) or tag == "h1" and skipped == "form")
            if starts_article and skipped in _WRAPPERS and not any(place == "article" for place, _ in blocks):
                close()
                skipped = ""
            else:
                depth = _depth_after(skipped, depth, tag, ends)
                if depth <= 0 or tag in _BLOCKS:
                    close()
                elif tag == "br":
                    running.append(" ")
                if depth > 0:
                    continue
                skipped = ""
                if not depth:
                    continue
        if tag == "br":
            running.append(" ")
        elif tag in _BLOCKS:
            close()
        if ends or tag in _VOID or tag in ("html", "body"):
            inside = max(0, inside - (tag in ("article", "main")))
        elif tag in _OUTSIDE or tag == "header" and not inside or "=" in rest and _outside(rest, inside > 0):
            close()
            skipped, depth = tag, 1
        elif tag in ("article", "main"):
            inside += 1
    running.append(page[at:])
    close()
    marked = any(place == "article" for place, _ in blocks)
    kept = "article" if marked else "beside"
    return [text for place, text in blocks if place == kept], [text for place, text in blocks if place != kept], marked


def _depth_after(skipped: str, depth: int, tag: str, ends: bool) -> int:
    """How deep a skipped element still is after a tag: 0 at its own end, -1 if it ended before the tag.

    The end tags of ``p`` and ``li`` may be missing. A paragraph ends with the next
    block, and a list item with the next item of its list or with the list.
    """
    if skipped == "p":
        return 0 if tag == "p" and ends else -1 if tag in _BLOCKS else depth
    if skipped == "li":
        if tag in ("ul", "ol"):
            return depth + 1 if not ends else depth - 1 or -1
        return depth if tag != "li" or depth > 1 else 0 if ends else -1
    return depth if tag != skipped else depth - 1 if ends else depth + 1


def _outside(attributes: str, inside: bool) -> bool:
    """Whether one whole name in a class, id or role says that an element is not part of the article."""
    names = " ".join("".join(values) for values in _NAMES.findall(attributes)).lower().split()
    return any(_OUTSIDE_NAME.fullmatch(name) or not inside and _HEADER_NAME.fullmatch(name) for name in names)


def run_hashes(blocks: list[str]) -> np.ndarray:
    """A hash of the ``RUN_WORDS`` words from each word of a page on, as far as there are so many."""
    text = " ".join(blocks).encode()
    ends = np.append(np.flatnonzero(np.frombuffer(text, np.uint8) == ord(" ")), len(text))
    starts = np.append(0, ends[:-1] + 1)
    runs = max(0, len(starts) - RUN_WORDS + 1)
    return RangeHashes(text).of(starts[:runs], ends[RUN_WORDS - 1 :]).view(np.int64) if runs else np.zeros(0, np.int64)


def shared_runs(pages: list[list[str]], weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all word runs of some pages, and the joint weight of the pages that hold each.

    Sorts the suffixes of the joint word stream by prefix doubling as far as a
    run is long. Each page ends with a word of its own, which no run can cross.
    """
    ids: dict[str, int] = {}
    stream, owner, hashes, whole = [], [], [], []
    for number, page in enumerate(pages):
        words = " ".join(page).split(" ")
        stream += [ids.setdefault(word, len(ids)) for word in words] + [-1 - number]
        owner += [number] * (len(words) + 1)
        found = run_hashes(page)
        hashes.append(np.append(found, np.zeros(len(words) + 1 - len(found), np.int64)))
        whole.append(np.arange(len(words) + 1) < len(found))
    rank, owners, known, n = np.array(stream), np.array(owner), 1, len(stream)
    while known < RUN_WORDS:
        step = min(known, RUN_WORDS - known)
        later = np.full(n, -1, np.int64)
        later[: n - step] = rank[step:]
        order = np.lexsort((later, rank))
        new = np.append(True, (rank[order][1:] != rank[order][:-1]) | (later[order][1:] != later[order][:-1]))[:n]
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(new) - 1
        known += step
    held = np.unique(rank * len(pages) + owners)
    holders = np.bincount(held // len(pages), weights[held % len(pages)], n).astype(np.int64)
    runs = np.flatnonzero(np.concatenate(whole))
    _, first = np.unique(rank[runs], return_index=True)
    return np.concatenate(hashes)[runs[first]], holders[rank[runs[first]]]


def covered_blocks(blocks: list[str], common: np.ndarray) -> list[bool]:
    """Whether common runs cover a block as a whole, for each block of a page."""
    starts = np.flatnonzero(np.isin(run_hashes(blocks), common))
    ends = np.cumsum([block.count(" ") + 1 for block in blocks])
    covered = np.zeros(int(ends[-1]) + 1 if len(ends) else 1, np.int64)
    np.add.at(covered, starts, 1)
    np.add.at(covered, starts + RUN_WORDS, -1)
    until = np.append(0, np.cumsum(np.cumsum(covered) > 0))
    return [bool(until[end] - until[end - block.count(" ") - 1] > block.count(" ")) for block, end in zip(blocks, ends)]


def _common_runs(streams: DataFrame, share: float) -> DataFrame:
    """``host, common``: the runs that at least ``share`` of a host's distinct pages have, three at least.

    ``streams`` has ``host``, different lists of ``blocks`` and how many
    distinct ``pages`` have each. A host has at most as many runs as two of its
    pages have words, or a few times that for a small share.
    """
    sizes = streams.groupBy("host").agg(F.sum("pages").alias("all"), F.count("*").alias("streams")).where("all >= 3")
    part = F.pmod(F.xxhash64("blocks"), F.ceil(F.col("streams") / GROUP_PAGES))

    def count(group: pa.Table) -> pa.Table:
        runs, holders = shared_runs(group.column("blocks").to_pylist(), group.column("pages").to_numpy())
        return pa.table({"host": pa.repeat(group.column("host")[0], len(runs)), "run": runs, "holders": holders})

    counted = streams.join(sizes, "host").groupBy("host", part.alias("part")).applyInArrow(count, "host string, run bigint, holders bigint")
    total = counted.groupBy("host", "run").agg(F.sum("holders").alias("holders")).join(sizes, "host")
    often = total.where(F.col("holders") >= _many(F.col("all"), share))
    return often.groupBy("host").agg(F.collect_list("run").alias("common"))


def _many(pages: F.Column, share: float) -> F.Column:
    return F.greatest(F.lit(3), F.ceil(pages * share))


def _per_host(table: DataFrame) -> DataFrame:
    """Write a table with a row per host, and mark it for broadcasting if it is small."""
    written = materialize(table)
    return F.broadcast(written) if written.count() <= SENT_ROWS else written


def _covered(rows: DataFrame) -> DataFrame:
    """Add ``covered``, which tells for each of the ``blocks`` whether the runs in ``common`` cover it."""

    def run(batches):
        for batch in batches:
            sides = zip(batch.column("blocks").to_pylist(), batch.column("common"), strict=True)
            found = [covered_blocks(blocks, common.values.to_numpy(zero_copy_only=False)) for blocks, common in sides]
            yield pa.record_batch([*batch.columns, pa.array(found, pa.list_(pa.bool_()))], [*batch.schema.names, "covered"])

    return rows.mapInArrow(run, ", ".join(f"{c} {t}" for c, t in [*rows.dtypes, ("covered", "array<boolean>")]))


def _house_blocks(marked: DataFrame) -> DataFrame:
    """``host, house``: hashes of blocks inside of articles that are the host's own text.

    Such a block consists of runs that many pages have outside of their
    articles, and the articles of many pages hold it. A headline that stands in
    the menu of all pages is in few articles, and what near copies of an article
    share is in no menu.
    """
    content = F.xxhash64("blocks").alias("content")
    streams = marked.select("host", "outside", content).groupBy("host", F.xxhash64("outside").alias("stream"))
    streams = streams.agg(F.first("outside").alias("blocks"), F.count_distinct("content").alias("pages")).drop("stream")
    rows = _covered(marked.join(_per_host(_common_runs(streams, HOUSE_SHARE)), "host").select("host", "blocks", "common"))
    hits = F.filter("blocks", lambda block, i: F.get("covered", i))
    hits = rows.select("host", content, F.explode(F.transform(hits, lambda block: F.xxhash64(block))).alias("block"))
    holders = hits.groupBy("host", "block").agg(F.count_distinct("content").alias("holders"))
    sizes = marked.select("host", content).groupBy("host").agg(F.count_distinct("content").alias("all"))
    often = holders.join(sizes, "host").where(F.col("holders") >= _many(F.col("all"), HOUSE_SHARE))
    return often.groupBy("host").agg(F.collect_list("block").alias("house"))


def extract_text(pages: DataFrame, id_: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """``id_``, ``url`` and the main ``text`` of every page, one line per block.

    Null and empty pages give an empty text. Pages whose address is null or has
    no host are compared with each other. Repeated rows stay repeated.
    """
    def start():
        return lambda texts: list(zip(*(article_blocks((t or b"").decode("utf-8", "replace")) for t in texts), strict=True))

    new = {"blocks": "array<string>", "outside": "array<string>", "marked": "boolean"}
    found = materialize(map_texts(pages.select(id_, url, html), html, start, new, [id_, url]))
    host = F.coalesce(F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://([^/?#]*)", 1), F.lit(""))
    found = found.select(F.struct(id_, url).alias("page"), "blocks", "outside", "marked", host.alias("host"))

    marked = found.where("marked")
    left = F.filter("blocks", lambda block: ~F.array_contains("house", F.xxhash64(block)))
    marked = marked.join(_per_host(_house_blocks(marked)), "host", "left").select("page", F.when(F.col("house").isNull(), F.col("blocks")).otherwise(left).alias("blocks"))

    rest = found.where("not marked").select("page", "blocks", "host")
    distinct = rest.where(F.size("blocks") > 0).groupBy("host", F.xxhash64("blocks").alias("content")).agg(F.first("blocks").alias("blocks"))
    common = _common_runs(distinct.select("host", "blocks", F.lit(1).cast("bigint").alias("pages")), COMMON_SHARE)
    rest = rest.join(common, "host", "left").select("page", "blocks", F.coalesce("common", F.array().cast("array<bigint>")).alias("common"))
    rest = _covered(rest).select("page", F.filter("blocks", lambda block, i: ~F.get("covered", i)).alias("blocks"))
    return marked.unionByName(rest).select("page.*", F.array_join("blocks", "\n").alias("text"))
