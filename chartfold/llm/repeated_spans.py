"""Removal of long byte strings that occur more than once in a corpus.

Suffixes are sorted into buckets by their first bytes, and buckets are refined
by the bucket identifiers found further on in the same suffixes, which doubles
the length that a bucket vouches for each time. Only suffixes whose bucket holds
others stay in the sort.

Spark spreads the work by minimisers: equal strings of ``length`` bytes have the
same smallest hash among their short grams. Runs of neighbouring strings with
one minimiser travel together, equal runs are counted without their bytes, and
only runs that resemble others in part are sorted. Where one minimiser has very
many different runs, Spark refines their bucket first: it splits it by the bytes
around the minimiser, again and again, until every bucket is small.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartfold.llm.texts import RangeHashes, slices
from chartfold.operators.storage import materialize

#: Bytes of the grams among which a string's minimiser is chosen, and the most of a string that they may be. Long grams are rarely shared by chance.
GRAM = 32
GRAM_SHARE = 0.25

#: Low bits of a gram's rank that hold its position, so that of equal grams the first wins.
PLACE_BITS = 24

#: Bytes sorted at a time; runs with one minimiser are never parted.
SORT_BYTES = 1_000_000

#: Different runs in a bucket up to which one task sorts it; larger buckets are split.
BUCKET_RUNS = 4096

#: Runs in large buckets up to which their places are sent to all tasks; more are joined by a shuffle of the texts.
SENT_RUNS = 1_000_000


def _gram(length: int) -> int:
    return max(1, min(GRAM, int(length * GRAM_SHARE)))


def repeated_starts(data: np.ndarray, room: np.ndarray, length: int) -> np.ndarray:
    """Positions whose next ``length`` bytes also start at another position.

    ``room`` says how many bytes of its piece follow each position, itself
    included; strings never leave their piece.
    """
    known = min(8, length)
    padded = np.append(data, np.zeros(known, np.uint8)).astype(np.uint64)
    key = np.zeros(len(data), np.uint64)
    for i in range(known):
        key = key << np.uint64(8) | padded[i : i + len(data)]
    alive = np.flatnonzero(room >= known)
    key = key[alive]
    bucket = np.zeros(len(data), np.int64)
    base = np.zeros(len(alive), np.int64)
    while True:
        order = np.argsort(key)
        alive, key, base = alive[order], key[order], base[order]
        places = np.arange(len(key))
        new = np.append(True, key[1:] != key[:-1])[: len(key)]
        outer = np.append(True, base[1:] != base[:-1])[: len(key)]
        start = np.maximum.accumulate(np.where(new, places, 0))
        bucket[alive] = base + start - np.maximum.accumulate(np.where(outer, places, 0))
        alone = new & np.append(new[1:], True)[: len(key)]
        alive = alive[~alone]
        if known == length:
            return alive
        step = min(known, length - known)
        alive = alive[room[alive] >= known + step]
        base = bucket[alive]
        key = (base << 32 | bucket[alive + step]).astype(np.uint64)
        known += step


def minimiser_runs(text: bytes, length: int) -> tuple[np.ndarray, ...]:
    """Runs of strings of ``length`` bytes that share a minimiser: first start, count, minimiser and content hash."""
    if len(text) < length:
        return (np.zeros(0, np.int64),) * 4
    hashes = RangeHashes(text)
    grams = hashes.windows(_gram(length))
    mask = np.uint64((1 << PLACE_BITS) - 1)
    ranks = (grams & ~mask) | (np.arange(len(grams), dtype=np.uint64) & mask)
    width = length - _gram(length) + 1
    # running minimums from both ends of blocks of one width meet in every window
    blocks = np.full((-(-len(ranks) // width), width), np.iinfo(np.uint64).max, np.uint64)
    blocks.ravel()[: len(ranks)] = ranks
    forward = np.minimum.accumulate(blocks, axis=1).ravel()
    backward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(text) - length + 1
    least = np.minimum(backward[:n], forward[width - 1 : width - 1 + n])
    starts = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
    ends = np.append(starts[1:], n)
    place = starts + ((least[starts].astype(np.int64) - starts) & int(mask))
    return starts, ends - starts, grams[place].view(np.int64), hashes.of(starts, ends + length - 1).view(np.int64)


def _all_runs(docs: DataFrame, length: int) -> DataFrame:
    """``id, start, count, minimiser, content`` of all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1_000_000):
                found = [minimiser_runs(t.as_py() or b"", length) for t in part.column(1)]
                ids = np.repeat(part.column(0).to_numpy(), [len(f[0]) for f in found])
                starts, counts, least, content = (np.concatenate(x) for x in zip(*found, strict=True))
                columns = [ids, starts.astype(np.int32), counts.astype(np.int32), least, content]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["id", "start", "count", "minimiser", "content"])

    return docs.mapInArrow(run, "id bigint, start int, count int, minimiser bigint, content bigint")


def _cut(docs: DataFrame, runs: DataFrame, length: int, send: bool = False) -> DataFrame:
    """Runs ``id, start, minimiser, copies`` and their bytes, ``piece``, from runs that also have their ``count``.

    All texts are joined, with or without runs. The spans are joined to them in
    the same way later on, so that Spark deals out the texts only once. To
    ``send`` the runs to all tasks leaves the texts where they are.
    """
    each = runs.groupBy("id").agg(F.collect_list(F.struct("start", "count", "minimiser", "copies")).alias("runs"))
    joined = docs.join(F.broadcast(each) if send else each, "id", "left").select("id", "text", "runs")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                each, row = part.column(2).flatten(), pc.list_parent_indices(part.column(2))
                start, count, minimiser, copies = each.flatten()
                places = zip(row.to_pylist(), start.to_pylist(), count.to_pylist(), strict=True)
                texts = part.column(1).to_pylist()
                pieces = pa.array([texts[r][s : s + c + length - 1] for r, s, c in places], pa.binary())
                columns = [part.column(0).take(row), start, minimiser, copies, pieces]
                yield pa.RecordBatch.from_arrays(columns, ["id", "start", "minimiser", "copies", "piece"])

    return joined.mapInArrow(cut, "id bigint, start int, minimiser bigint, copies bigint, piece binary")


def _sorted_spans(pieces: DataFrame, length: int) -> DataFrame:
    """``id, span`` of repeated strings within runs that are the only ones of their content."""

    def spans(rows: list[tuple]) -> pa.RecordBatch:
        lengths = np.array([len(r[4]) for r in rows])
        ends = np.cumsum(lengths)
        data = np.frombuffer(b"".join(r[4] for r in rows), np.uint8)
        found = np.sort(repeated_starts(data, np.repeat(ends, lengths) - np.arange(len(data)), length))
        piece = np.searchsorted(ends, found, side="right")
        ids, starts, copies = (np.array([r[i] for r in rows], np.int64) for i in (0, 1, 3))
        found, piece = found[copies[piece] == 1], piece[copies[piece] == 1]
        first = np.append(True, (found[1:] != found[:-1] + 1) | (piece[1:] != piece[:-1]))[: len(found)]
        last = np.append(first[1:], True)[: len(found)]
        offset = starts[piece] - (ends - lengths)[piece]
        span = (found + offset)[first] << 31 | (found + offset)[last] + length
        return pa.RecordBatch.from_arrays([pa.array(ids[piece[first]]), pa.array(span)], ["id", "span"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if size >= SORT_BYTES and row[2] != rows[-1][2]:
                    yield spans(rows)
                    rows, size = [], 0
                rows.append(row)
                size += len(row[4])
        if rows:
            yield spans(rows)

    return pieces.repartition("minimiser").sortWithinPartitions("minimiser").mapInArrow(run, "id bigint, span bigint")


def _anchored(pieces: DataFrame, length: int) -> DataFrame:
    """Add ``at``, the place of the minimiser in the piece, and ``width``, its length."""

    gram = _gram(length)

    def place(piece: bytes, minimiser: int) -> int:
        return int(np.argmax(RangeHashes(piece).windows(gram).view(np.int64) == minimiser))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = [place(p.as_py(), m.as_py()) for p, m in zip(batch.column("piece"), batch.column("minimiser"), strict=True)]
            new = [pa.array(at, pa.int32()), pa.array([gram] * len(at), pa.int32())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], [*batch.schema.names, "at", "width"])

    return pieces.mapInArrow(run, "id bigint, start int, minimiser bigint, copies bigint, piece binary, at int, width int")


def _halves(pieces: DataFrame, length: int) -> DataFrame:
    """Split every piece in two and name its new bucket by more of its bytes.

    All strings of a piece hold the ``width`` bytes from ``at``. Of the rest of a
    string, half or more lies before these bytes or after them. Strings of the
    first kind share the half before, the others the half after, so equal
    strings stay together.
    """
    grow = F.ceil((length - F.col("width")) / 2).cast("int")
    last = F.col("at") - grow  # the last string with that many bytes before
    first = F.greatest(last + 1, F.lit(0))
    before = F.struct(
        F.col("start").alias("start"), F.substring("piece", F.lit(1), last + length).alias("piece"),
        last.alias("at"), (F.col("width") + grow).alias("width"),
    )
    after = F.struct(
        (F.col("start") + first).alias("start"), F.substring("piece", first + 1, F.length("piece")).alias("piece"),
        (F.col("at") - first).alias("at"), (length - grow + 1).alias("width"),
    )
    both = F.array(F.when(last >= 0, before), F.when(F.length("piece") - length >= first, after))
    rows = pieces.select("id", "copies", F.col("minimiser").alias("outer"), F.explode(F.array_compact(both)).alias("half"))
    known = F.substring("half.piece", F.col("half.at") + 1, F.col("half.width"))
    bucket = F.xxhash64("outer", "half.width", known)
    return rows.select("id", "half.*", "copies", bucket.alias("minimiser"), F.xxhash64("half.piece").alias("content"))


def _refined(pieces: DataFrame, length: int, bucket_runs: int) -> tuple[list[DataFrame], list[DataFrame]]:
    """Pieces of large buckets in small ones, and ``id, span`` of those found to be repeated as a whole."""
    small, spans, pieces = [], [], _anchored(pieces, length)
    while True:
        halves = materialize(_halves(pieces, length))
        run = F.min(F.struct("id", "start", "piece", "at", "width")).alias("run")
        contents = materialize(halves.groupBy("minimiser", "content").agg(F.sum("copies").alias("copies"), run))
        again = halves.join(contents.where("copies > 1").select("minimiser", "content"), ["minimiser", "content"])
        spans.append(again.select("id", _span(F.col("start"), F.col("start") + F.length("piece")).alias("span")))
        kinds = contents.groupBy("minimiser").agg(F.count("*").alias("kinds")).where("kinds > 1")
        left = contents.join(kinds, "minimiser").select("run.*", "minimiser", "copies", "kinds")
        small.append(left.where(F.col("kinds") <= bucket_runs).drop("kinds"))
        pieces = left.where(F.col("kinds") > bucket_runs)
        if pieces.isEmpty():
            return small, spans


def remove_repeated_spans(
    docs: DataFrame, id_: str = "doc_id", text: str = "text", length: int = 200, bucket_runs: int = BUCKET_RUNS
) -> DataFrame:
    """``id_``, ``n_bytes``, ``kept``, ``n_removed`` and ``n_spans`` of every document.

    A byte is removed if it lies in a string of ``length`` bytes that also starts
    anywhere else in the corpus, in the same text or another; overlapping places
    count. ``kept`` holds the bytes that remain, in order, and ``n_spans`` counts
    the runs taken out. All is judged on the texts as given, and no string
    reaches beyond its text. Null, empty and shorter texts keep all they have.
    ``id_`` must be a long that tells the rows apart; equal texts under several
    ids are copies of each other. One task sorts ``bucket_runs`` different runs
    with one minimiser at most; the result does not depend on it.
    """
    texts = docs.select(F.col(id_).cast("bigint").alias("id"), F.col(text).cast("binary").alias("text"))
    # finding the runs twice takes less than writing them would
    runs = _all_runs(texts, length)
    # the counts are written before they are joined, so that the join can split a frequent minimiser
    shared = materialize(runs.groupBy("minimiser").agg(F.count("*").alias("n")).where("n > 1").select("minimiser"))
    shared = materialize(runs.join(shared, "minimiser"))
    # one run stands for all of its content; any will do, for copies are repeated anyway
    any_run = [F.first(c).alias(c) for c in ("id", "start", "count")]
    contents = materialize(shared.groupBy("minimiser", "content").agg(F.count("*").alias("copies"), *any_run))
    whole = shared.join(contents.where("copies > 1").select("minimiser", "content"), ["minimiser", "content"])
    whole = whole.select("id", _span(F.col("start"), F.col("start") + F.col("count") + length - 1).alias("span"))

    several = materialize(contents.groupBy("minimiser").agg(F.count("*").alias("kinds")).where("kinds > 1"))
    unlike = lambda some: contents.join(some, "minimiser").select("id", "start", "count", "minimiser", "copies")
    large = several.where(F.col("kinds") > bucket_runs)
    pieces = _cut(texts, unlike(several.where(F.col("kinds") <= bucket_runs)), length)
    if in_large := large.agg(F.sum("kinds")).first()[0]:
        columns = ["id", "start", "minimiser", "copies", "piece"]
        places = unlike(F.broadcast(large) if in_large <= SENT_RUNS else large)
        small, found = _refined(_cut(texts, places, length, in_large <= SENT_RUNS), length, bucket_runs)
        pieces = reduce(DataFrame.unionByName, [part.select(columns) for part in small], pieces.select(columns))
        whole = reduce(DataFrame.unionByName, found, whole)
    spans = whole.unionByName(_sorted_spans(pieces, length)).groupBy("id").agg(F.collect_list("span").alias("spans"))
    return _without(texts.join(spans, "id", "left"), id_)


def _span(start: F.Column, end: F.Column) -> F.Column:
    return F.shiftleft(start.cast("bigint"), 31).bitwiseOR(end.cast("bigint"))


def _without(rows: DataFrame, id_: str) -> DataFrame:
    """Take the spans out of the texts."""

    def keep(text: bytes, spans: list[int]) -> tuple[int, bytes, int, int]:
        kept, end, removed = [], 0, 0
        for span in sorted(spans):
            start, stop = span >> 31, span & ((1 << 31) - 1)
            if start > end or not removed:
                kept.append(text[end:start])
                removed += 1
            end = max(end, stop)
        kept.append(text[end:])
        left = b"".join(kept)
        return len(text), left, len(text) - len(left), removed

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = [keep(t.as_py() or b"", s.as_py() or []) for t, s in zip(part.column(1), part.column(2), strict=True)]
                arrays = [pa.array(v, t) for v, t in zip(zip(*found, strict=True), types, strict=True)]
                yield pa.RecordBatch.from_arrays([part.column(0), *arrays], [id_, *names])

    names, types = ("n_bytes", "kept", "n_removed", "n_spans"), (pa.int64(), pa.binary(), pa.int64(), pa.int64())
    return rows.select("id", "text", "spans").mapInArrow(
        run, f"`{id_}` bigint, n_bytes bigint, kept binary, n_removed bigint, n_spans bigint"
    )
