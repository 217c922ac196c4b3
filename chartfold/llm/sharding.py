"""Shards of nearly equal size by histogram sort.

Rows are ordered by a 64-bit key. Splitters between the shards are found by
counting exact bytes below ever closer candidate keys, without moving a row.
Then one exchange takes every row to its shard.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Bits of the key that one round of counting refines: 1024 probes per open interval.
ROUND_BITS = 10


@dataclass
class _Splitter:
    """Keys below ``prefix << (64 - bits)`` hold ``below`` bytes; the target lies in the interval behind."""

    target: float
    prefix: int = 0
    bits: int = 0
    below: int = 0
    done: bool = False


def _prefix(key: Column, bits: int) -> Column:
    """The first bits of an unsigned key."""
    return F.shiftrightunsigned(key, 64 - bits) if bits else F.lit(0).cast("bigint")


def find_splitters(keys: DataFrame, shards: int, tolerance: float = 0.001) -> list[int]:
    """Unsigned keys that cut the rows ``(key, size)`` into shards of nearly equal total size.

    Each round counts the bytes in equal parts of every interval that holds an
    open splitter. A splitter is settled when the bytes below a probe are within
    ``tolerance`` of a shard's size of its target, or when single keys are told apart.
    """
    total = keys.agg(F.sum("size")).first()[0] or 0
    found = [_Splitter(total * (i + 1) / shards) for i in range(shards - 1)]
    slack = tolerance * total / shards
    while total and (open_ := [s for s in found if not s.done]):
        bits = open_[0].bits
        finer = min(64, bits + ROUND_BITS)
        intervals = sorted({s.prefix for s in open_})
        signed = [p - (1 << 64) if p >= 1 << 63 else p for p in intervals]
        rows = keys.where(_prefix(F.col("key"), bits).isin(signed)) if bits else keys
        counts = rows.groupBy(_prefix(F.col("key"), finer).alias("part")).agg(F.sum("size").alias("size"))
        sizes = sorted((part % (1 << 64), size) for part, size in counts.collect())
        for s in open_:
            first, below = s.prefix << (finer - bits), s.below
            last = first + (1 << (finer - bits))
            for part, size in sizes:
                if first <= part < last:
                    if below + size > s.target:
                        s.prefix = part
                        break
                    below, s.prefix = below + size, part + 1
            s.below, s.bits = below, finer
            inside = dict(sizes).get(s.prefix, 0)
            s.done = s.target - below <= slack or finer == 64
            if below + inside - s.target <= (s.target - below if s.done else slack):
                s.prefix, s.done = s.prefix + 1, True
    return [s.prefix << (64 - s.bits) if s.bits else 0 for s in found]


def _around_groups(keys: DataFrame, splitters: list[int], shards: int, bits: int, largest: float) -> list[int]:
    """Move splitters out of groups of keys with the same first ``bits``, if a group weighs at most ``largest`` of a shard."""
    inside = {s >> (64 - bits) for s in splitters if s < 1 << 64 and s % (1 << (64 - bits))}
    if not inside:
        return splitters
    signed = [p - (1 << 64) if p >= 1 << 63 else p for p in inside]
    sizes = keys.where(_prefix(F.col("key"), bits).isin(signed)).groupBy(_prefix(F.col("key"), bits).alias("group")).agg(F.sum("size"))
    total = keys.agg(F.sum("size")).first()[0]
    small = {group % (1 << 64) for group, size in sizes.collect() if size <= largest * total / shards}
    return [s >> (64 - bits) << (64 - bits) if s >> (64 - bits) in small else s for s in splitters]


def shard_rows(
    df: DataFrame,
    shards: int,
    size: Column,
    key: Column,
    tolerance: float = 0.001,
    parts: int = 64,
    together: int = 0,
    largest: float = 0.01,
) -> DataFrame:
    """Append ``shard`` (0 to shards - 1) and ``slot`` (its rows counted from 0) to every row.

    ``size`` is a row's weight, ``key`` a long that decides the order; rows with
    equal keys stay together, so it should tell most rows apart. Rows whose keys
    agree in their first ``together`` bits form a group, which lies in one shard
    if it weighs at most the share ``largest`` of a shard.

    The rows move once: each shard's key range is cut into ``parts`` equal
    pieces, one task sorts one piece, and slots continue from piece to piece. An
    empty table gives an empty one, and a null key or size counts as 0. All
    columns stay, but for those named ``shard`` or ``slot``, which are replaced.
    """
    others = [F.col(f"`{c}`") for c in df.drop("shard", "slot").columns]
    zero = F.lit(0).cast("bigint")
    sized = df.select(F.struct(*others).alias("row"), F.coalesce(key, zero).alias("key"), F.coalesce(size, zero).alias("size"))
    keys = sized.select("key", "size")
    splitters = find_splitters(keys, shards, tolerance)
    if together:
        splitters = _around_groups(keys, splitters, shards, together, largest)
    flip = 1 << 63  # unsigned order as signed order
    limits = F.array(*[F.lit(s - flip) for s in splitters if s < 1 << 64]).cast("array<bigint>")
    ordered = F.col("key").bitwiseXOR(F.lit(-flip))
    below = F.size(F.filter(limits, lambda s: s <= ordered)) if splitters else F.lit(0)
    # the pieces follow the top bits of the key, so that they are in the order of the keys
    piece = F.shiftrightunsigned("key", 64 - (shards * parts).bit_length())
    placed = sized.select("row", "key", below.cast("int").alias("shard"), piece.alias("piece"))
    sizes = placed.groupBy("shard", "piece").agg(F.count("*").alias("rows"))
    before = F.sum("rows").over(Window.partitionBy("shard").orderBy("piece")) - F.col("rows")
    starts = sizes.select("shard", "piece", before.alias("start"))
    place = F.row_number().over(Window.partitionBy("shard", "piece").orderBy("key"))
    moved = placed.withColumn("place", place).join(F.broadcast(starts), ["shard", "piece"])
    return moved.select("row.*", "shard", (F.col("place") - 1 + F.col("start")).alias("slot"))
