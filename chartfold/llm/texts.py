"""Shared helpers: texts in Arrow batches, words of a text, hashes of byte ranges."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Spark type name -> Arrow type, for the columns that operators add.
ARROW = {
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "array<int>": pa.list_(pa.int32()),
    "array<bigint>": pa.list_(pa.int64()),
    "array<string>": pa.list_(pa.string()),
    "array<struct<start:bigint,length:bigint,period:bigint>>": pa.list_(
        pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
    ),
}

#: Bytes of text handled at a time, so that memory does not depend on the size of a batch.
SLICE_BYTES = 4_000_000

#: Lower-cases A-Z and turns every ASCII character that is neither letter nor digit into a space.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)


def words(text: bytes | None) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and non-ASCII characters; null has none."""
    return text.translate(_WORD_BYTES).split() if text else []


def map_texts(
    df: DataFrame,
    column: str,
    start: Callable[[], Callable[[list], list]],
    new: dict[str, str],
    keep: list[str] | None = None,
) -> DataFrame:
    """Append the columns ``new`` (name to Spark type), computed from the bytes of ``column``.

    ``start`` runs once per task and returns the function that maps a list of
    texts (bytes or None) to one list of values per new column. ``keep`` names
    the input columns to pass on, all by default; one that bears the name of a
    new column is replaced by it.
    """
    keep = [c for c in (df.columns if keep is None else keep) if c not in new]
    source = df.select(*[F.col(f"`{c}`") for c in keep], F.col(f"`{column}`").cast("binary").alias("text bytes"))
    types = {f.name: f.dataType.simpleString() for f in source.schema.fields}
    schema = ", ".join(f"`{c}` {t}" for c, t in [*((c, types[c]) for c in keep), *new.items()])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            for part in slices(batch):
                added = compute(part.column(len(keep)).to_pylist())
                arrays = [pa.array(v, ARROW[t]) for v, t in zip(added, new.values(), strict=True)]
                yield pa.RecordBatch.from_arrays([*part.columns[: len(keep)], *arrays], [*keep, *new])

    return source.mapInArrow(run, schema)


def slices(batch: pa.RecordBatch, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows of about ``limit`` bytes each; one longer row stays whole."""
    rows = max(1, int(batch.num_rows * limit / max(1, batch.nbytes)))
    for at in range(0, batch.num_rows, rows):
        yield batch.slice(at, rows)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93))
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _grown_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n of the base and of its inverse, modulo 2**64."""
    if len(_powers[0]) <= n:
        size = 1 << (n + 1).bit_length()
        for k, base in enumerate((_BASE, _BASE_INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0], _powers[1]


class RangeHashes:
    """Position-free 64-bit hashes of any byte ranges of one text, by prefix sums."""

    def __init__(self, data: bytes):
        up, self._down = _grown_powers(len(data))
        values = _BYTE_VALUES[np.frombuffer(data, np.uint8)]
        values *= up[: len(data)]
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values, out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the ranges ``[start, end)``."""
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts])

    def windows(self, size: int) -> np.ndarray:
        """Hashes of all ranges of ``size`` bytes, by start."""
        n = len(self._sums) - size
        if n <= 0:
            return np.zeros(0, np.uint64)
        return mix((self._sums[size:] - self._sums[:n]) * self._down[:n])
