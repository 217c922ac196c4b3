"""Exact top-k inner products over an impact-ordered index, score at a time.

The index cuts the vectors into blocks and splits every component into impacts:
multiples of a coarse unit first, then of ever finer ones. The postings of one
unit form a segment. A batch of queries reads the segments by descending impact
and adds up scores. It stops once what is still unread provably leaves only few
vectors that can reach the top k, and scores those exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors of one index block, and queries of one batch.
BLOCK_ROWS = 8192
BATCH_ROWS = 512


class ImpactIndex:
    """Posting segments of one block of integer vectors, by descending impact."""

    def __init__(self, vectors: np.ndarray, base: int = 8):
        self.vectors, self.segments = vectors, []
        unit, rest = 1, vectors
        while unit * base <= max(1, np.abs(vectors).max(initial=0)):
            unit *= base
        while unit:
            times = (rest + unit // 2) // unit
            rest = rest - times * unit
            self.segments.append((float(unit), times.astype(np.float32)))
            unit //= base

    def top(self, queries: np.ndarray, k: int, own: np.ndarray):
        """Yield per query the rows and exact scores of its ``k`` best vectors, ties to the smaller row.

        ``own`` names the row that a query leaves out, or -1.
        """
        n, asked = len(self.vectors), np.arange(len(queries))
        scores = np.zeros((len(queries), n))
        scores[asked[own >= 0], own[own >= 0]] = -np.inf
        k, weight = min(k, n), np.abs(queries).sum(axis=1, dtype=np.float64)
        for unit, times in self.segments:
            scores += unit * (queries.astype(np.float32) @ times.T)
            # the unread rest of a component is half a unit at most; single precision may round a little
            spread = weight * (unit // 2 + unit * np.abs(times).max(initial=0) * 2.0**-18)
            worst = np.partition(scores, n - k, axis=1)[:, n - k] - 2 * spread
            if np.count_nonzero(scores >= worst[:, None]) <= len(queries) * max(4 * k, n // 100):
                break
        for query, row, line, least in zip(queries, own, scores, worst, strict=True):
            possible = np.flatnonzero(line >= least)
            possible = possible[possible != row]
            exact = self.vectors[possible] @ query
            best = np.lexsort((possible, -exact))[:k]
            yield possible[best], exact[best]


def _packed(df: DataFrame, id_: str, vector: str, rows: int, name: str) -> tuple[DataFrame, int]:
    """Usable rows in numbered groups of about ``rows`` each, and the number of groups."""
    usable = f"`{id_}` is not null and size(`{vector}`) > 0 and not exists(`{vector}`, x -> x is null)"
    df = df.where(usable).select(F.col(id_).alias("id"), F.col(vector).alias("vector"), F.size(vector).alias("width"))
    groups = max(1, -(-df.count() // rows))
    return df.withColumn(name, F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int")), groups


def top_inner_products(
    queries: DataFrame, vectors: DataFrame, k: int, id_: str = "vec_id", vector: str = "vector"
) -> DataFrame:
    """The ``k`` highest inner products of every query with all other vectors, exactly.

    Both tables hold a unique long ``id_`` and an ``array<bigint>``; only vectors
    of the same length meet, and one with the query's own id is left out. Returns ``query_id``,
    ``rank`` from 1, ``id_`` and ``score``, ties to the smaller id, and fewer
    rows where there are fewer vectors. Null and empty vectors and those with null
    components take no part; empty tables give no rows.

    Queries come in batches, and each batch meets each block of the index in one
    task, so no task holds more than a block and a batch.
    """
    blocks, n_blocks = _packed(vectors, id_, vector, BLOCK_ROWS, "block")
    batches, n_batches = _packed(queries, id_, vector, BATCH_ROWS, "batch")
    everywhere = lambda df, name, n: df.withColumn(name, F.explode(F.sequence(F.lit(0), F.lit(n - 1))))
    index = everywhere(blocks, "batch", n_batches).groupBy("width", "block", "batch")
    asked = everywhere(batches, "block", n_blocks).groupBy("width", "block", "batch")

    def search(index: pa.Table, asked: pa.Table) -> pa.Table:
        found = [np.zeros(0, np.int64)] * 3
        if index.num_rows and asked.num_rows:
            ids, matrix = _matrix(index)
            own, questions = _matrix(asked)
            at = np.minimum(np.searchsorted(ids, own), len(ids) - 1)
            best = ImpactIndex(matrix).top(questions, k, np.where(ids[at] == own, at, -1))
            parts = [(np.full(len(rows), query), ids[rows], scores) for query, (rows, scores) in zip(own, best)]
            found = [np.concatenate(x) for x in zip(*parts, strict=True)]
        return pa.table(dict(zip(("query_id", id_, "score"), found, strict=True)))

    each = index.cogroup(asked).applyInArrow(search, f"query_id bigint, `{id_}` bigint, score bigint")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), id_)
    ranked = each.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", id_, "score")


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids in ascending order, and their vectors."""
    ids = table.column("id").to_numpy()
    values = table.column("vector").combine_chunks()
    values = (values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values).flatten().to_numpy()
    order = np.argsort(ids, kind="stable")
    return ids[order], values.reshape(len(ids), -1)[order]
