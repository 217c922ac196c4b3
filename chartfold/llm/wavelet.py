"""Token ids in searchable files: one wavelet matrix per block of documents.

A wavelet matrix keeps a sequence of numbers as one plane of bits for each binary
digit, highest first. Before each further plane the sequence is dealt anew, zeros
of the last digit before ones. With counts of ones at regular places, the planes
answer which token stands at a place, how often a token occurs before a place and
where its k-th occurrence is, each in as many steps as there are digits, and they
take no more room than the digits themselves.

Spark orders the documents, writes each run of them as one compressed Parquet
file and reads it back; a row of a file is one matrix.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartfold.llm.texts import slices
from chartfold.llm.words import json_word_ids, share_file
from chartfold.operators.nesting import broadcast_if_small

#: Tokens after which a matrix is closed; a document is never cut.
BLOCK_TOKENS = 1 << 20

#: Bits between two stored counts of ones.
SPAN = 512

#: Most matrices whose places in the whole sequence are sent to every task.
STARTS_BROADCAST_ROWS = 100_000

PLANES = "planes array<struct<zeros: int, bits: binary, ones: binary>>"
_ARROW_PLANES = pa.list_(pa.struct([("zeros", pa.int32()), ("bits", pa.binary()), ("ones", pa.binary())]))


class WaveletMatrix:
    """A sequence of token ids as planes of bits that can be counted and searched."""

    def __init__(self, n: int, planes: list[dict]):
        self.n = n
        self.zeros = [p["zeros"] for p in planes]
        self._words = [np.frombuffer(p["bits"], "<u8") for p in planes]
        self._ones = [np.frombuffer(p["ones"], "<u4").astype(np.int64) for p in planes]

    @staticmethod
    def planes(ids: np.ndarray) -> list[dict]:
        """The stored form of ``ids``: per binary digit its bits and the ones before every ``SPAN``-th bit."""
        digits = max(1, int(ids.max(initial=0)).bit_length())
        ids, out = ids.astype(np.uint16 if digits <= 16 else np.uint32), []
        for digit in reversed(range(digits)):
            ones = (ids >> digit & 1).astype(bool)
            bits = np.zeros(-(-(len(ids) + 1) // SPAN) * SPAN // 8, np.uint8)
            packed = np.packbits(ones, bitorder="little")
            bits[: len(packed)] = packed
            counts = np.bitwise_count(bits.view("<u8")).reshape(-1, SPAN // 64).sum(axis=1)
            before = np.concatenate([[0], np.cumsum(counts)])
            out.append({"zeros": int(len(ids) - before[-1]), "bits": bits.tobytes(), "ones": before.astype("<u4").tobytes()})
            ids = np.concatenate([ids[~ones], ids[ones]])
        return out

    def _bits(self, level: int) -> np.ndarray:
        return np.unpackbits(self._words[level].view(np.uint8), count=self.n, bitorder="little").astype(bool)

    def _rank(self, level: int, places: np.ndarray) -> np.ndarray:
        """Ones before each place."""
        span = places // SPAN
        words = self._words[level].reshape(-1, SPAN // 64)[span]
        left = np.clip((places % SPAN)[:, None] - 64 * np.arange(SPAN // 64), 0, 64).astype(np.uint64)
        masks = np.where(left == 64, np.uint64(2**64 - 1), (np.uint64(1) << (left % np.uint64(64))) - np.uint64(1))
        return self._ones[level][span] + np.bitwise_count(words & masks).sum(axis=1, dtype=np.int64)

    def _select(self, level: int, bit: bool, nth: np.ndarray) -> np.ndarray:
        """The place of each ``nth`` one or zero, counted from 0."""
        before = self._ones[level] if bit else SPAN * np.arange(len(self._ones[level])) - self._ones[level]
        span = np.searchsorted(before, nth, "right") - 1
        out = np.empty(len(nth), np.int64)
        for at in range(0, len(nth), 4096):
            part = slice(at, at + 4096)
            inside = self._words[level].reshape(-1, SPAN // 64)[span[part]].view(np.uint8)
            flags = np.unpackbits(inside, axis=1, bitorder="little") == bit
            seen = np.cumsum(flags, axis=1, dtype=np.int16)
            out[part] = span[part] * SPAN + np.argmax(seen > (nth[part] - before[span[part]])[:, None], axis=1)
        return out

    def tokens(self) -> np.ndarray:
        """The whole sequence."""
        kind = np.uint16 if len(self.zeros) <= 16 else np.uint32
        ids = np.zeros(self.n, kind)
        for digit, level in enumerate(reversed(range(len(self.zeros)))):
            ones, dealt = self._bits(level), ids
            ids = np.empty(self.n, kind)
            ids[~ones] = dealt[: self.zeros[level]]
            ids[ones] = dealt[self.zeros[level] :] | kind(1 << digit)
        return ids.astype(np.uint32)

    def access(self, places: np.ndarray) -> np.ndarray:
        """The tokens at some places."""
        places, ids = np.asarray(places, np.int64), np.zeros(len(places), np.uint32)
        for level, zeros in enumerate(self.zeros):
            before = self._rank(level, places)
            one = self._rank(level, places + 1) > before
            places = np.where(one, zeros + before, places - before)
            ids = ids << np.uint32(1) | one.astype(np.uint32)
        return ids

    def _range(self, token: int, end: int | None = None) -> tuple[int, int]:
        """Where the occurrences of ``token`` before ``end`` lie once all digits are dealt."""
        low, high = 0, self.n if end is None else end
        if token < 0 or token >> len(self.zeros):
            return 0, 0
        for level, zeros in enumerate(self.zeros):
            a, b = self._rank(level, np.array([low, high])).tolist()
            one = token >> (len(self.zeros) - 1 - level) & 1
            low, high = (zeros + a, zeros + b) if one else (low - a, high - b)
        return low, high

    def count(self, token: int, end: int | None = None) -> int:
        """How often ``token`` occurs before the place ``end``, or at all."""
        low, high = self._range(token, end)
        return high - low

    def find(self, token: int) -> np.ndarray:
        """All places of ``token``, in order."""
        places = np.arange(*self._range(token))
        for level in reversed(range(len(self.zeros))):
            one = bool(token >> (len(self.zeros) - 1 - level) & 1)
            places = self._select(level, one, places - self.zeros[level] if one else places)
        return places


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int | None = None, block_tokens: int = BLOCK_TOKENS) -> None:
    """Encode ``docs`` (``doc_id, text``) and write the ids to the new folder ``path`` in ascending order of ``doc_id``.

    ``tokenizer`` is the path of the JSON file of a tokenizer that drops white space; ``end_id`` is put after
    every document. Null texts count as empty. Rows without an id come
    first; equal ids stay apart, in the order of a hash of their texts. Other
    columns are not stored. Without rows the folder holds no matrix.
    """
    key = docs.schema["doc_id"].dataType.simpleString()
    ending = b"" if end_id is None else end_id.to_bytes(4, "little")
    name = share_file(docs.sparkSession, tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = json_word_ids(name)
        first = TaskContext.get().partitionId() << 33

        def block(number: int) -> pa.RecordBatch:
            sizes, ids = [len(x) // 4 for x in texts], np.frombuffer(b"".join(texts), "<u4")
            return pa.RecordBatch.from_pydict({
                "block": pa.array([first + number]),
                "n_tokens": pa.array([len(ids)], pa.int64()),
                "doc_ids": pa.ListArray.from_arrays([0, len(sizes)], pa.concat_arrays(keys)),
                "sizes": pa.array([sizes], pa.list_(pa.int32())),
                "planes": pa.array([WaveletMatrix.planes(ids)], _ARROW_PLANES),
            })

        keys, texts, held, number = [], [], 0, 0
        for batch in batches:
            for at, text in enumerate(batch.column(1)):
                # The tokenizer drops white space, so a newline parts words as a space does.
                text = text.as_py() or ""
                text = text.lower() if known.lower and text.isascii() else text
                words = text.replace("\n", " ").split(" ")
                texts.append(b"".join(map(known.__getitem__, words)) + ending)
                keys.append(batch.column(0).slice(at, 1))
                held += len(texts[-1]) // 4
                if held >= block_tokens:
                    yield block(number)
                    keys, texts, held, number = [], [], 0, number + 1
        if texts:
            yield block(number)

    order = [F.col("doc_id"), F.xxhash64("text")]
    ordered = docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
    schema = f"block bigint, n_tokens bigint, doc_ids array<{key}>, sizes array<int>, {PLANES}"
    ordered.mapInArrow(run, schema).write.option("compression", "zstd").parquet(path)


def _blocks(spark: SparkSession, path: str) -> DataFrame:
    """The matrices, each with ``start``: the tokens of all matrices before it."""
    blocks = spark.read.parquet(path)
    # Summed per file first, so that no task sees the matrices of all files.
    sizes = blocks.select("block", "n_tokens", F.shiftright("block", 33).alias("file"))
    files = sizes.groupBy("file").agg(F.sum("n_tokens").alias("n"))
    before = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("n").over(before(Window.orderBy("file"))), F.lit(0)).alias("file start"))
    inside = F.coalesce(F.sum("n_tokens").over(before(Window.partitionBy("file").orderBy("block"))), F.lit(0))
    starts = sizes.withColumn("inside", inside).join(files, "file").select("block", (F.col("file start") + F.col("inside")).alias("start"))
    return blocks.join(broadcast_if_small(starts, STARTS_BROADCAST_ROWS), "block")


def _read(batch: pa.RecordBatch, name: str):
    return batch.column(batch.schema.get_field_index(name))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, ids``: the documents written to ``path``.

    ``start`` counts the tokens of all documents before; ``ids`` holds the
    document's own as little-endian unsigned 32-bit integers.
    """
    blocks = _blocks(spark, path).select("start", "n_tokens", "doc_ids", "sizes", "planes")
    key = blocks.schema["doc_ids"].dataType.elementType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in slices(batch, 1):
                matrix = WaveletMatrix(_read(row, "n_tokens")[0].as_py(), _read(row, "planes")[0].as_py())
                ends = np.concatenate([[0], np.cumsum(_read(row, "sizes").flatten().to_numpy(), dtype=np.int64)])
                ids = matrix.tokens().astype("<u4").tobytes()
                texts = pa.array([ids[4 * a : 4 * b] for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.binary())
                starts = pa.array(ends[:-1] + _read(row, "start")[0].as_py())
                yield pa.RecordBatch.from_arrays([_read(row, "doc_ids").flatten(), starts, texts], ["doc_id", "start", "ids"])

    return blocks.mapInArrow(run, f"doc_id {key}, start bigint, ids binary")


def find_tokens(spark: SparkSession, path: str, tokens: list[int]) -> DataFrame:
    """``token_id, doc_id, at``: every place of some tokens, numbered from 0 in its document, without reading other tokens."""
    blocks = spark.read.parquet(path).select("n_tokens", "doc_ids", "sizes", "planes")
    key = blocks.schema["doc_ids"].dataType.elementType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in slices(batch, 1):
                matrix = WaveletMatrix(_read(row, "n_tokens")[0].as_py(), _read(row, "planes")[0].as_py())
                ends = np.cumsum(_read(row, "sizes").flatten().to_numpy(), dtype=np.int64)
                for token in set(tokens):
                    places = matrix.find(token)
                    doc = np.searchsorted(ends, places, "right")
                    at = places - np.concatenate([[0], ends])[doc]
                    columns = [pa.array(np.full(len(at), token, np.int32)), _read(row, "doc_ids").flatten().take(pa.array(doc)), pa.array(at)]
                    yield pa.RecordBatch.from_arrays(columns, ["token_id", "doc_id", "at"])

    return blocks.mapInArrow(run, f"token_id int, doc_id {key}, at bigint")


def count_tokens(spark: SparkSession, path: str, tokens: list[int]) -> DataFrame:
    """``token_id, n``: how often some tokens occur in all documents, by counts of bits alone."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = sorted(set(tokens))
        for batch in batches:
            for row in slices(batch, 1):
                matrix = WaveletMatrix(_read(row, "n_tokens")[0].as_py(), _read(row, "planes")[0].as_py())
                yield pa.RecordBatch.from_arrays([pa.array(wanted, pa.int32()), pa.array([matrix.count(t) for t in wanted], pa.int64())], ["token_id", "n"])

    counts = spark.read.parquet(path).select("n_tokens", "planes").mapInArrow(run, "token_id int, n bigint")
    return counts.groupBy("token_id").agg(F.sum("n").alias("n"))
