"""Benchmark passages inside documents, found by Wu-Manber search over words.

All windows of consecutive benchmark words are searched for at once. A table
keyed by blocks of two words tells how far the search may jump ahead. Where it
may not jump, the block's bucket names the windows that end with it, and these
are compared word by word.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartfold.llm.texts import map_texts, words

#: Bytes of benchmark text searched for in one pass over the documents; more makes further passes.
PASS_BYTES = 16_000_000


class WindowSearch:
    """Finds the occurrences of word windows of one length."""

    def __init__(self, windows: dict[tuple[bytes, ...], set[int]], length: int):
        self.length, self.block = length, min(2, length)
        self.jump: dict[tuple[bytes, ...], int] = {}
        self.ending: dict[tuple[bytes, ...], dict[tuple[bytes, ...], set[int]]] = defaultdict(dict)
        for window, items in windows.items():
            for end in range(self.block, length + 1):
                block = window[end - self.block : end]
                self.jump[block] = min(self.jump.get(block, length), length - end)
            self.ending[window[-self.block :]][window] = items

    def find(self, text: list[bytes]):
        """Yield the start and the items of every occurrence."""
        length, jump, farthest = self.length, self.jump.get, self.length - self.block + 1
        end, last = length, len(text)
        single = self.block == 1
        while end <= last:
            block = (text[end - 1],) if single else (text[end - 2], text[end - 1])
            ahead = jump(block, farthest)
            if ahead:
                end += ahead
                continue
            items = self.ending[block].get(tuple(text[end - length : end]))
            if items:
                yield end - length, items
            end += 1


def searches(items: list[tuple[int, bytes | None]], size: int) -> list[WindowSearch]:
    """One search per window length; items of fewer than ``size`` words are one window."""
    by_length: dict[int, dict] = defaultdict(lambda: defaultdict(set))
    for item, text in items:
        found = words(text)
        length = min(size, len(found))
        for at in range(len(found) - length + 1 if found else 0):
            by_length[length][tuple(found[at : at + length])].add(item)
    return [WindowSearch(windows, length) for length, windows in by_length.items()]


def _passes(benchmark: DataFrame, item: str, text: str, pass_bytes: int):
    """The benchmark in parts of about ``pass_bytes``, one at a time on the driver."""
    rows = benchmark.select(F.col(item).cast("bigint").alias("item"), F.col(text).cast("binary").alias("text"))
    rows = rows.where("item is not null and length(text) > 0")
    total = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = max(1, -(-total // pass_bytes))
    for part in range(parts):
        mine = rows if parts == 1 else rows.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part)
        yield [tuple(r) for r in mine.collect()]


def find_benchmark_text(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    text: str = "text",
    item: str = "item_id",
    keep: list[str] | None = None,
    pass_bytes: int = PASS_BYTES,
) -> DataFrame:
    """Append ``n_words``, ``n_hit`` and ``item_ids`` to the documents.

    A word is hit if it lies inside an occurrence of ``window`` consecutive
    words of a benchmark item, or of a whole shorter item. ``item_ids`` are the
    distinct items with occurrences, ascending.

    Null and empty texts have no words. Items without an id or without words
    take no part; items that share an id count as one, and so do equal windows.
    An empty benchmark hits nothing. Input columns named like a new one are
    replaced. A benchmark larger than ``pass_bytes`` is searched for in several
    passes, of which each adds to the hits of those before.
    """
    keep = [c for c in (keep or docs.columns) if c not in ("n_words", "n_hit", "item_ids", "hit_spans")]
    spans, found, out = "hit_spans", "item_ids", docs.select(*{*keep, text})
    first = True
    for items in _passes(benchmark, item, text, pass_bytes):
        tables = docs.sparkSession.sparkContext.broadcast(items)

        def start(tables=tables):
            search = searches(tables.value, window)
            return lambda texts: list(zip(*(_hits(words(t), search) for t in texts), strict=True))

        new = {"n_words": "bigint", "new spans": "array<bigint>", "new items": "array<bigint>"}
        out = map_texts(out, text, start, new)
        if first:
            out = out.withColumnsRenamed({"new spans": spans, "new items": found})
        else:
            out = out.withColumn(spans, F.concat(spans, "new spans")).withColumn(found, F.array_union(found, "new items"))
            out = out.drop("new spans", "new items").persist(StorageLevel.DISK_ONLY)
        first = False
    return out.select(*keep, "n_words", _covered(spans).alias("n_hit"), F.array_sort(found).alias(found))


def _hits(text: list[bytes], search: list[WindowSearch]) -> tuple[int, list[int], list[int]]:
    """Number of words, merged spans as start * 2**31 + end, and items."""
    found, items = [], set()
    for one in search:
        for start, its in one.find(text):
            items |= its
            found.append((start, start + one.length))
    merged: list[list[int]] = []
    for start, end in sorted(found):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return len(text), [start << 31 | end for start, end in merged], sorted(items)


def _covered(spans: str) -> F.Column:
    """Words that the spans cover together."""
    start, end = lambda s: F.shiftright(s, 31), lambda s: s.bitwiseAND(F.lit((1 << 31) - 1))
    none = F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0).cast("bigint").alias("end"))
    add = lambda sofar, s: F.struct(
        (sofar.n + F.greatest(F.lit(0), end(s) - F.greatest(start(s), sofar.end))).alias("n"),
        F.greatest(sofar.end, end(s)).alias("end"),
    )
    return F.aggregate(F.array_sort(spans), none, add, lambda sofar: sofar.n)
