"""How the tokens of two tokenizers correspond, counted over a whole corpus.

Both tokenizers cut the same bytes. Where tokens of both end, a group ends, and a
group's tokens of one side stand for those of the other: they are linked. All of a
batch's tokens lie flat in Arrow arrays, with the document of each beside them.
Running sums of token lengths give the byte at which each token ends; a hash join on
document and end finds the common ends; grouping counts the links.

Documents are worked on in chunks. Each chunk hands its own counts of linked ids to
Spark, which adds them up and sends every chunk the totals of just the ids it holds.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from chartfold.llm.bpe import PATTERN
from chartfold.llm.texts import slices
from chartfold.llm.words import share_file
from chartfold.operators.storage import materialize

#: Bytes of text per chunk; a longer document is a chunk of its own.
CHUNK_BYTES = 3_000_000

#: Links of one group beyond which its repeated ids are counted instead of listed.
LARGE_GROUP = 1000

#: Bytes of compressed ids whose links are made at a time; they take many times that memory.
LINKED_BYTES = 300_000

_CODEC = pa.Codec("zstd", 6)

_LISTS = ["a_ids", "b_ids", "a_sizes", "b_sizes"]


@lru_cache(maxsize=2)
def _byte_side(name: str) -> tuple[tiktoken.Encoding, pa.Array]:
    """A byte-level encoder, and the bytes of each of its tokens."""
    with open(SparkFiles.get(name), "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}), pa.array(tokens, pa.binary())


@lru_cache(maxsize=2)
def _piece_side(name: str) -> tuple[SentencePieceProcessor, pa.Array]:
    """A piece model, and the bytes of each of its pieces."""
    model = SentencePieceProcessor(model_file=SparkFiles.get(name))
    pieces = [model.id_to_piece(i) for i in range(model.vocab_size())]
    return model, pa.array([bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)], pa.binary())


def _lists(ids: list[bytes]) -> pa.ListArray:
    """Lists of ids from their bytes, four for each."""
    ends = np.cumsum([0, *map(len, ids)]) // 4
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4")))


def _packed(lists: pa.ListArray) -> pa.Array:
    """Each list of numbers as bytes: the bytes per number, how many these are in all, then their compressed form."""
    numbers = lists.flatten().to_numpy()
    width = 1 if (top := numbers.max(initial=0)) < 1 << 8 else 2 if top < 1 << 16 else 4
    ends, data = width * lists.offsets.to_numpy(), numbers.astype(f"<u{width}").tobytes()
    parts = [data[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]
    return pa.array([bytes([width]) + len(x).to_bytes(4, "little") + _CODEC.compress(x, asbytes=True) for x in parts], pa.binary())


def _unpacked(column: pa.ChunkedArray) -> pa.ListArray:
    whole = [(x[0], _CODEC.decompress(x[5:], int.from_bytes(x[1:5], "little"), asbytes=True)) for x in column.to_pylist()]
    return _lists([np.frombuffer(data, f"<u{width}").astype("<i4").tobytes() for width, data in whole])


def _joined(ids: pa.ListArray, tokens: pa.Array) -> pa.Array:
    """The bytes of each document's tokens, one after another."""
    return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, tokens.take(ids.flatten())), b"")


def _ends(ids: pa.ListArray, tokens: pa.Array, side: str) -> pa.Table:
    """Row of every token, and its document and end there as one number."""
    doc, lengths = pc.list_parent_indices(ids), pc.binary_length(tokens.take(ids.flatten()))
    total = pc.cumulative_sum(pc.cast(lengths, pa.int64()))
    before = pa.concat_arrays([pa.array([0], pa.int64()), total]).take(ids.offsets[:-1])
    end = pc.add(pc.subtract(total, before.take(doc)), pc.shift_left(doc, 32))
    return pa.table({"document end": end, side: pa.array(np.arange(len(doc)))})


def _group_sizes(a: pa.ListArray, b: pa.ListArray, a_tokens: pa.Array, b_tokens: pa.Array) -> tuple[pa.ListArray, pa.ListArray]:
    """Per document, how many tokens of each side its groups hold."""
    both = _ends(a, a_tokens, "a").join(_ends(b, b_tokens, "b"), "document end", join_type="inner", use_threads=False)
    groups = np.bincount(both["document end"].to_numpy() >> 32, minlength=len(a))
    offsets, sizes = pa.array(np.concatenate([[0], np.cumsum(groups)]), pa.int32()), []
    for side, ids in (("a", a), ("b", b)):
        last = np.zeros(len(ids.flatten()), bool)
        last[both[side].to_numpy()] = True
        sizes.append(pa.ListArray.from_arrays(offsets, pa.array(np.diff(np.flatnonzero(last), prepend=-1), pa.int32())))
    return tuple(sizes)


def _distinct(ids: np.ndarray, sizes: np.ndarray, large: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids by group, how often each stands there, and the groups' sizes; ids of ``large`` groups stand once."""
    group = np.repeat(np.arange(len(sizes)), sizes)
    inside = large[group]
    met, times = np.unique(group[inside] << 32 | ids[inside], return_counts=True)
    group = np.concatenate([group[~inside], met >> 32])
    order = np.argsort(group, kind="stable")
    ids, times = np.concatenate([ids[~inside], met & 0xFFFFFFFF]), np.concatenate([np.ones(np.count_nonzero(~inside), np.int64), times])
    return ids[order], times[order], np.bincount(group, minlength=len(sizes))


def _links(a: pa.ListArray, b: pa.ListArray, a_sizes: pa.ListArray, b_sizes: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, ids of both sides as one number, and count of the links in every group."""
    a_ids, b_ids, doc = a.flatten().to_numpy(), b.flatten().to_numpy(), pc.list_parent_indices(a_sizes).to_numpy()
    a_n, b_n = a_sizes.flatten().to_numpy().astype(np.int64), b_sizes.flatten().to_numpy().astype(np.int64)
    a_times, b_times = np.ones(len(a_ids), np.int64), np.ones(len(b_ids), np.int64)
    if (large := a_n * b_n > LARGE_GROUP).any():
        (a_ids, a_times, a_n), (b_ids, b_times, b_n) = _distinct(a_ids, a_n, large), _distinct(b_ids, b_n, large)
    group = np.repeat(np.arange(len(doc)), a_n)
    partners = b_n[group]
    left = np.repeat(np.arange(len(a_ids)), partners)
    # Each token of side a meets the group's tokens of side b in turn.
    right = np.arange(len(left)) - np.repeat(np.cumsum(partners) - partners, partners) + np.repeat((np.cumsum(b_n) - b_n)[group], partners)
    return doc[group[left]], a_ids[left].astype(np.int64) << 32 | b_ids[right], a_times[left] * b_times[right]


def _written(ids: pa.ListArray, sizes: pa.ListArray) -> pa.Array:
    """The ids of every group as decimal numbers, comma-joined."""
    ends = np.concatenate([[0], np.cumsum(sizes.flatten().to_numpy())])
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pc.cast(ids.flatten(), pa.string())), ",")


def _encoded(docs: DataFrame, byte_name: str, piece_name: str, keep: list[str]) -> DataFrame:
    """``docs`` with the chunk each belongs to, both lists of ids and the sizes of their groups."""
    types = {f.name: f.dataType.simpleString() for f in docs.schema.fields}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (byte_encoder, byte_tokens), (piece_model, piece_tokens) = _byte_side(byte_name), _piece_side(piece_name)
        chunk = TaskContext.get().partitionId() << 33
        for batch in batches:
            for part in slices(batch, CHUNK_BYTES):
                texts = [t or "" for t in part.column(len(keep)).to_pylist()]
                a = [array("I", byte_encoder.encode_ordinary(f" {t}") if t else []).tobytes() for t in texts]
                b = [array("I", piece_model.encode(t, num_threads=1)).tobytes() for t in texts]
                whole, lists = pa.array([f" {t}".encode() if t else b"" for t in texts], pa.binary()), (_lists(a), _lists(b))
                same = pc.and_(*[pc.equal(_joined(x, t), whole) for x, t in zip(lists, (byte_tokens, piece_tokens), strict=True)])
                if not pc.all(same).as_py():
                    lists = [_lists([ids if ok else b"" for ids, ok in zip(x, same.to_pylist(), strict=True)]) for x in (a, b)]
                sizes = _group_sizes(*lists, byte_tokens, piece_tokens)
                columns = [*part.columns[: len(keep)], pa.array(np.full(len(texts), chunk)), *map(_packed, [*lists, *sizes])]
                yield pa.RecordBatch.from_arrays(columns, [*keep, "chunk of texts", *_LISTS])
                chunk += 1

    schema = ", ".join([*(f"`{c}` {types[c]}" for c in keep), "`chunk of texts` bigint", *(f"{c} binary" for c in _LISTS)])
    return docs.select(*[F.col(f"`{c}`") for c in keep], F.col("text").alias("aligned text")).mapInArrow(run, schema)


def _chunk_counts(encoded: DataFrame) -> DataFrame:
    """``chunk, pair, docs``: in how many documents of its chunk each pair of ids is linked."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, table in _by_chunk(batches):
            found = []
            for part in _parts(table):
                doc, pair, _ = _links(*[_unpacked(part[c]) for c in _LISTS])
                links = pa.table({"doc": doc, "pair": pair}).group_by(["doc", "pair"], use_threads=False).aggregate([])
                found.append(links.group_by("pair", use_threads=False).aggregate([([], "count_all")]))
            counts = pa.concat_tables(found).group_by("pair", use_threads=False).aggregate([("count_all", "sum")])
            counts = pa.table({"chunk": np.full(len(counts), chunk), "pair": counts["pair"], "docs": counts["count_all_sum"]})
            yield from counts.to_batches(max_chunksize=100_000)

    return encoded.select("chunk of texts", *_LISTS).mapInArrow(run, "chunk bigint, pair bigint, docs bigint")


def _by_chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.Table]]:
    """Rows that stand together, chunk by chunk; one that two batches share comes in two parts."""
    for batch in batches:
        chunks = batch.column(0).to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(chunks)) + 1), len(chunks)]
        for start, end in zip(cuts[:-1], cuts[1:], strict=True):
            if end > start:
                yield int(chunks[start]), pa.Table.from_batches([batch.slice(start, end - start)])


def _parts(rows: pa.Table) -> Iterator[pa.Table]:
    """A few documents at a time, so that the memory for links does not depend on the size of a chunk."""
    for batch in rows.combine_chunks().to_batches():
        for part in slices(batch.select(_LISTS), LINKED_BYTES):
            yield pa.Table.from_batches([part])


def align_tokens(docs: DataFrame, byte_bpe: str, piece_model: str, keep: list[str] | None = None) -> DataFrame:
    """Link the tokens of two tokenizers in every whole ``text`` and weigh the links by the corpus.

    ``byte_bpe`` is the file with the ranks of a byte-level BPE (side a), ``piece_model`` a ``sentencepiece`` model (side b). Both
    read the text after one space. ``alignment`` writes the groups in order, as
    ``a1,a2|b1;a3|b2,b3``. ``n_a``, ``n_b``, ``n_groups`` and ``n_links`` count
    the document's tokens, groups and links. The weight of a link is the number
    of documents that link the same two ids: ``weight`` sums it over the links,
    and ``n_best`` counts the links of which no other partner of the same id of
    side a has a higher one.

    A text that is null or empty, or that either tokenizer does not give back
    byte for byte, has no tokens: its counts are 0 and ``alignment`` is empty.
    Every row counts as a document, repeated ones too. ``keep`` names the columns
    to pass on, all by default; one that bears the name of a new column is
    replaced by it.
    """
    new = {"n_a": "bigint", "n_b": "bigint", "n_groups": "bigint", "n_links": "bigint", "n_best": "bigint", "weight": "bigint", "alignment": "string"}
    keep = [c for c in (docs.columns if keep is None else keep) if c not in [*new, *_LISTS]]
    encoded = materialize(_encoded(docs, share_file(docs.sparkSession, byte_bpe), share_file(docs.sparkSession, piece_model), keep))

    partial = materialize(_chunk_counts(encoded))
    counts = partial.groupBy("pair").agg(F.sum("docs").alias("n"))
    # An id has at most as many partners as the other vocabulary has entries.
    counts = counts.withColumn("best", F.col("n") == F.max("n").over(Window.partitionBy(F.shiftright("pair", 32))))
    known = partial.select("chunk", "pair").join(counts, "pair").select("chunk", "pair", "n", "best")

    def weigh(rows: pa.Table, pairs: pa.Table) -> pa.Table:
        pairs = pairs.sort_by("pair")
        known = [pairs[c].to_numpy() for c in ("pair", "n", "best")]
        added = pa.concat_tables([_weighed(part, *known) for part in _parts(rows)])
        return pa.table({c: rows[c] for c in keep} | {c: added[c] for c in new})

    types = {f.name: f.dataType.simpleString() for f in docs.schema.fields}
    schema = ", ".join([*(f"`{c}` {types[c]}" for c in keep), *(f"{c} {t}" for c, t in new.items())])
    return encoded.groupBy("chunk of texts").cogroup(known.groupBy("chunk")).applyInArrow(weigh, schema)


def _weighed(rows: pa.Table, pairs: np.ndarray, n: np.ndarray, best: np.ndarray) -> pa.Table:
    """The new columns of some documents. ``pairs`` are sorted; ``n`` documents link each, and ``best`` marks the highest ``n`` of an id."""
    a, b, a_sizes, b_sizes = lists = [_unpacked(rows[c]) for c in _LISTS]
    doc, pair, times = _links(*lists)
    at = np.searchsorted(pairs, pair)
    total = lambda values: pa.array(_sums(doc, values, len(rows)))
    length = lambda ids: pc.cast(pc.list_value_length(ids), pa.int64())
    groups = pc.binary_join_element_wise(_written(a, a_sizes), _written(b, b_sizes), "|")
    return pa.table({
        "n_a": length(a), "n_b": length(b), "n_groups": length(a_sizes),
        "n_links": total(times), "n_best": total(times * best[at]), "weight": total(times * n[at]),
        "alignment": pc.binary_join(pa.ListArray.from_arrays(a_sizes.offsets, groups), ";"),
    })


def _sums(at: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """Exact sums of whole numbers per place."""
    out = np.zeros(n, np.int64)
    np.add.at(out, at, values)
    return out
