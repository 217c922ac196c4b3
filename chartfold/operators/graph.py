"""Iterative graph operators on DataFrames: connected components and pointer chains.

Both run rounds of distributed joins and aggregations. The Spark driver reads
only a few totals per round, to see whether anything still changes. Each round
is written to the session's checkpoint folder, so a lost executor costs one
round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartfold.operators.storage import materialize


def components_of_edges(edges: DataFrame) -> DataFrame:
    """``id, component`` for every node of ``edges`` (``src, dst``, undirected): the smallest id it can reach.

    Alternates two steps until the edges stay as they are. In the first, every
    node hands its larger neighbours on to its smallest neighbour; in the
    second, its smaller ones. Paths shrink by about half each time, and every
    component ends as a star around its smallest node. Null ends and loops are
    ignored.
    """
    links = edges.select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v"))
    links = materialize(links.where("src is not null and dst is not null and src != dst").distinct())
    before = None
    while (now := _totals(links)) != before:
        before = now
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        nearest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        links = both.where("v > u").join(nearest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        nearest = links.groupBy("u").agg(F.min("v").alias("m"))
        handed = links.join(nearest, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = materialize(handed.unionByName(nearest.withColumnRenamed("m", "v")).distinct())
    stars = links.select(F.col("u").alias("id"), F.col("v").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("id"), "component").distinct())


def _totals(links: DataFrame) -> tuple:
    """Number of links and a sum that tells sets of links apart."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``id, component``: the smallest node id of each node's connected component.

    ``nodes`` has an ``id`` column; ``edges`` has ``src, dst`` (undirected, ends
    that are not nodes are ignored). Nodes without edges are their own component.
    """
    ids = nodes.select("id").where(F.col("id").isNotNull()).distinct()
    for end in ("src", "dst"):
        edges = edges.join(ids.withColumnRenamed("id", end), end, "left_semi")
    found = components_of_edges(edges)
    return ids.join(found, "id", "left").select("id", F.coalesce("component", "id").alias("component"))


def follow_pointers(nodes: DataFrame) -> DataFrame:
    """Resolve chains of ``id -> next`` pointers by pointer doubling.

    ``nodes`` has ``id`` (unique) and ``next`` (null at the end of a chain;
    a ``next`` that is not an id ends the chain as unknown). Returns ``id,
    last, steps, state``: ``last`` is the final known node of the chain,
    ``steps`` the number of hops to it, and ``state`` is ``end`` (the last
    node has no ``next``), ``unknown`` (its ``next`` is not a node) or
    ``cycle`` (the chain never ends; ``last`` and ``steps`` are null).

    Each round doubles the hop length (jump to the jump of the jump), so a
    chain of length n resolves in about log2(n) rounds. Once a round resolves
    no further node the remaining ones lie on or lead into cycles.
    """
    n = nodes.select("id", "next").where(F.col("id").isNotNull())
    targets = n.select(F.col("id").alias("_t"))
    classified = n.join(targets, n["next"] == targets["_t"], "left").select(
        "id",
        F.when(F.col("next").isNull(), F.lit("end"))
        .when(F.col("_t").isNull(), F.lit("unknown"))
        .alias("terminal"),
        "next",
    )
    # State per node: jump target (the node itself once terminal), hops so far, terminal kind of the jump target.
    state = classified.select(
        "id",
        F.when(F.col("terminal").isNull(), F.col("next")).otherwise(F.col("id")).alias("jump"),
        F.when(F.col("terminal").isNull(), F.lit(1)).otherwise(F.lit(0)).alias("hops"),
        "terminal",
    )
    kinds = classified.select(F.col("id").alias("_k"), F.col("terminal").alias("_kind"))
    state = state.join(kinds, state["jump"] == kinds["_k"], "left").select(
        "id", "jump", "hops", F.col("_kind").alias("done")
    )
    state = materialize(state)
    pending = state.where(F.col("done").isNull()).count()
    while pending:
        nxt = state.select(F.col("id").alias("_j"), F.col("jump").alias("_jj"), F.col("hops").alias("_jh"), F.col("done").alias("_jd"))
        state = state.join(nxt, state["jump"] == nxt["_j"], "left").select(
            "id",
            F.when(F.col("done").isNull(), F.col("_jj")).otherwise(F.col("jump")).alias("jump"),
            F.when(F.col("done").isNull(), F.col("hops") + F.col("_jh")).otherwise(F.col("hops")).alias("hops"),
            F.when(F.col("done").isNull(), F.col("_jd")).otherwise(F.col("done")).alias("done"),
        )
        state = materialize(state)
        still = state.where(F.col("done").isNull()).count()
        if still == pending:
            break
        pending = still
    return state.select(
        "id",
        F.when(F.col("done").isNotNull(), F.col("jump")).alias("last"),
        F.when(F.col("done").isNotNull(), F.col("hops")).cast("int").alias("steps"),
        F.coalesce(F.col("done"), F.lit("cycle")).alias("state"),
    )
