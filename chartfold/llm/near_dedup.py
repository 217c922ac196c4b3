"""Near-duplicate documents by MinHash with tensored banding.

Two small collections of short MinHash keys are computed per document. A table
key is any pair of one key from each collection, so ``m`` keys of either kind
give ``m * m`` tables. Documents that meet in a table are compared on their full
shingle sets, and confirmed links are followed to whole groups.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartfold.llm.set_join import SUM_WORDS, may_be_alike, unconnected_pairs
from chartfold.llm.texts import RangeHashes, map_texts, mix
from chartfold.operators.graph import components_of_edges
from chartfold.operators.storage import materialize

#: Heaviest members of a table bucket with which the others are compared; a bucket of no more has all its pairs compared.
HEADS = 16


def shingles(text: bytes | None, size: int) -> np.ndarray:
    """Distinct hashes of all runs of ``size`` words, or of the whole of a shorter sequence.

    Words are lower-cased (A-Z) runs of anything but ASCII white space.
    """
    found = text.lower().split() if text else []
    if not found:
        return np.zeros(0, np.uint64)
    lengths = np.fromiter(map(len, found), np.int64, len(found))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    size = min(size, len(found))
    return np.unique(RangeHashes(b" ".join(found)).of(starts[: len(found) - size + 1], ends[size - 1 :]))


class MinHashKeys:
    """The two collections of ``keys`` MinHash keys, each made of ``joined`` minimums."""

    def __init__(self, keys: int, joined: int):
        self.shape = (2 * keys, joined)
        self.factors = mix(np.arange(1, 2 * keys * joined + 1, dtype=np.uint64)) | np.uint64(1)
        self.weights = mix(np.arange(1000, 1000 + joined, dtype=np.uint64)) | np.uint64(1)

    def of(self, hashes: np.ndarray) -> np.ndarray:
        least = np.empty(len(self.factors), np.uint64)
        for i, factor in enumerate(self.factors):
            least[i] = (hashes * factor).min()
        return mix((mix(least).reshape(self.shape) * self.weights).sum(axis=1, dtype=np.uint64)).view(np.int64)


def link_near_duplicates(
    docs: DataFrame,
    id_: str = "doc_id",
    text: str = "text",
    size: int = 5,
    percent: int = 80,
    keys: int = 6,
    joined: int = 2,
) -> DataFrame:
    """One row per document: ``id_``, ``n_shingles`` and ``component_id``.

    Documents are linked if their sets of ``size``-word shingles share at least
    ``percent`` per cent of their union. ``component_id`` is the smallest id that
    a document reaches over links, its own included. Documents without words
    (null and empty texts among them) have no shingles and are linked with
    nothing. ``id_`` must be a long and tell the rows apart; rows with a null id
    stay alone under a null component.

    A pair at the threshold misses all tables with a chance of
    ``2 * (1 - 0.8 ** joined) ** keys`` (0.4 % by default), more similar ones
    far less often.
    """

    def start():
        minhash = MinHashKeys(keys, joined)

        def signature(value: bytes | None):
            hashes = shingles(value, size)
            if not len(hashes):
                return 0, None, None, []
            spread = mix(hashes + np.uint64(1))
            return len(hashes), *(int(h) for h in np.stack([hashes.sum(), spread.sum()]).view(np.int64)), minhash.of(hashes)

        return lambda texts: list(zip(*map(signature, texts), strict=True))

    new = {"n_shingles": "bigint", "set a": "bigint", "set b": "bigint", "keys": "array<bigint>"}
    signed = materialize(map_texts(docs.select(id_, text), text, start, new, [id_]).withColumnRenamed(id_, "id"))

    # documents with one and the same set of shingles form a class, which its smallest id stands for
    same = ["n_shingles", "set a", "set b"]
    classes = signed.where("n_shingles > 0 and id is not null").groupBy(*same).agg(F.min("id").alias("class"))
    members = signed.join(classes, same, "left").select("id", "n_shingles", F.coalesce("class", "id").alias("class"))
    members = materialize(members)
    heads = signed.join(members.where("id = class").select("id"), "id", "left_semi").where("n_shingles > 0")

    links = _links(_buckets(heads, keys), docs.select(F.col(id_).alias("id"), F.col(text).cast("binary").alias("text")), size, percent)
    found = components_of_edges(links).select(F.col("id").alias("class"), "component")
    return members.join(found, "class", "left").select(
        F.col("id").alias(id_), "n_shingles", F.coalesce("component", "class").alias("component_id")
    )


def _buckets(heads: DataFrame, keys: int) -> DataFrame:
    """``bucket, id, weight`` of all table buckets with two members or more.

    Only keys that several documents share are paired. ``weight`` says how
    common a document's keys are: the text that others were edited from has the
    highest in its group.
    """
    single = heads.select("id", F.posexplode("keys").alias("place", "key"))
    shared = single.groupBy("place", "key").agg(F.count("*").alias("n")).where("n > 1")
    half = F.struct("place", "key")
    own = single.join(shared, ["place", "key"]).groupBy("id").agg(F.sum("n").alias("weight"), F.collect_list(half).alias("halves"))
    side = lambda first: F.filter("halves", lambda h: (h.place < keys) == F.lit(first))
    tables = own.select("id", "weight", F.explode(side(True)).alias("a"), side(False).alias("others"))
    tables = tables.select("id", "weight", "a", F.explode("others").alias("b"))
    rows = tables.select(F.xxhash64("a.place", "a.key", "b.place", "b.key").alias("bucket"), "id", "weight")
    return materialize(rows)


def _links(buckets: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Confirmed links ``src, dst`` that connect what the buckets bring together.

    Every document is first compared with one other, the heaviest of all that it
    meets. What few edits part from a group's common text is heavy, so this
    connects most of a group, however large, by one comparison for each member.
    Only buckets that are then still in several components go on. There the
    members are compared with the heaviest ones, which are all of a small bucket.
    Members of a large bucket that is in several components even then are joined
    by their rarest shingles, which finds every link that is left. Documents of
    one component are not compared again, and bit sums rule out unlike ones
    before any text is joined.
    """
    heaviest = F.struct((-F.col("weight")).alias("light"), "id")
    sizes = buckets.groupBy("bucket").agg(F.count("*").alias("n"), F.min(heaviest).alias("heaviest")).where("n > 1")
    rows = materialize(buckets.withColumnRenamed("id", "src").join(sizes, "bucket"))
    texts = materialize(texts.join(rows.select(F.col("src").alias("id")), "id", "left_semi"))
    met = rows.groupBy("src").agg(F.min("heaviest")["id"].alias("dst"))
    links = materialize(_confirmed(met, texts, size, percent))

    rows = _still_apart(rows.drop("heaviest"), links)
    sums = _bit_sums(texts.join(rows.select(F.col("src").alias("id")), "id", "left_semi"), size)
    summed = materialize(rows.join(sums.withColumnRenamed("id", "src"), "src"))
    place = F.row_number().over(Window.partitionBy("bucket").orderBy(F.desc("weight"), "src"))
    heads = summed.withColumn("place", place).where(F.col("place") <= HEADS)
    heads = heads.select("bucket", F.col("src").alias("dst"), F.col("component").alias("other"), F.col("sum").alias("other sum"))
    near = (F.col("component") != F.col("other")) & may_be_alike(F.col("sum"), F.col("other sum"), percent)
    pairs = summed.join(heads, "bucket").where(near).select("src", "dst")
    links = materialize(links.unionByName(_confirmed(pairs, texts, size, percent)))
    large = rows.where(F.col("n") > HEADS).drop("component")
    if large.isEmpty():
        return links

    rows = _still_apart(large, links).select(F.col("src").alias("id"), "component").distinct()
    start = lambda: lambda values: [[shingles(v, size).view(np.int64) for v in values]]
    sets = map_texts(rows.join(texts, "id"), "text", start, {"elements": "array<bigint>"}, ["id", "component"])
    return links.unionByName(_confirmed(unconnected_pairs(sets, sums, percent), texts, size, percent))


def _still_apart(rows: DataFrame, links: DataFrame) -> DataFrame:
    """The rows (``bucket, src`` and more) of buckets that the links leave in several components, with their ``component``."""
    found = components_of_edges(links).withColumnRenamed("id", "src")
    rows = materialize(rows.join(found, "src", "left").withColumn("component", F.coalesce("component", "src")))
    mixed = rows.groupBy("bucket").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least != most")
    return materialize(rows.join(mixed, "bucket", "left_semi"))


def _bit_sums(texts: DataFrame, size: int) -> DataFrame:
    """``id, sum``: how many shingles each text has, and their bit sum."""

    def sum_up(text: bytes | None) -> tuple[int, np.ndarray]:
        hashes = shingles(text, size)
        flips = np.bincount((hashes % np.uint64(64 * SUM_WORDS)).astype(np.int64), minlength=64 * SUM_WORDS)
        return len(hashes), np.packbits(flips.astype(np.uint8) & 1).view(np.int64)

    start = lambda: lambda values: list(zip(*map(sum_up, values), strict=True))
    summed = map_texts(texts, "text", start, {"n": "bigint", "words": "array<bigint>"}, ["id"])
    return materialize(summed.select("id", F.struct("n", *[F.get("words", F.lit(w)).alias(f"w{w}") for w in range(SUM_WORDS)]).alias("sum")))


def _confirmed(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The distinct pairs whose full shingle sets are similar enough."""
    pairs = pairs.where("src != dst").select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct()
    sides = pairs.join(texts.select(F.col("id").alias("src"), F.col("text").alias("one")), "src")
    sides = sides.join(texts.select(F.col("id").alias("dst"), F.col("text").alias("other")), "dst")

    def run(batches):
        known: dict[int, np.ndarray] = {}

        def of(id_: int, value) -> np.ndarray:
            if id_ not in known:
                if len(known) >= 256:
                    known.clear()
                known[id_] = shingles(value.as_py(), size)
            return known[id_]

        for batch in batches:
            keep = []
            for a, b, one, other in zip(*(batch.column(i).to_pylist() for i in (0, 1)), batch.column(2), batch.column(3), strict=True):
                x, y = of(a, one), of(b, other)
                if 100 * min(len(x), len(y)) < percent * max(len(x), len(y)):
                    keep.append(False)
                    continue
                both = np.concatenate([x, y])
                both.sort()
                common = int(np.count_nonzero(both[1:] == both[:-1]))
                keep.append(100 * common >= percent * (len(both) - common))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    tasks = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return sides.select("src", "dst", "one", "other").repartition(tasks, "dst", "src").mapInArrow(run, "src bigint, dst bigint")


def drop_near_duplicates(docs: DataFrame, id_: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """Keep the document with the smallest id of every group of near duplicates, with all its columns."""
    groups = link_near_duplicates(docs, id_, text, **options)
    return docs.join(groups.where(f"`{id_}` != component_id").select(id_), id_, "left_anti")
