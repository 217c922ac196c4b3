"""Iterative graph operators, bucketed numbering and similarity against brute force on rows built here."""

from __future__ import annotations

import itertools
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from chartfold.operators.graph import components_of_edges, connected_components, follow_pointers
from chartfold.operators.sequencing import sequence_within


def brute_components(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        if a in parent and b in parent:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_connected_components_match_union_find(spark):
    rnd = random.Random(7)
    nodes = [f"n{i:03d}" for i in range(60)]
    edges = [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(0, 20)]
    edges += [(rnd.choice(nodes), rnd.choice(nodes)) for _ in range(25)]
    edges += [("n050", "unknown"), (None, "n001"), ("n055", "n055")]
    ndf = spark.createDataFrame([(n,) for n in nodes], "id string")
    edf = spark.createDataFrame(edges, "src string, dst string")
    got = {r["id"]: r["component"] for r in connected_components(ndf, edf).collect()}
    assert got == brute_components(nodes, [e for e in edges if e[0] and e[1]])


def test_follow_pointers_states(spark):
    rows = [("r", None), ("a", "r"), ("b", "a"), ("c", "b"), ("u1", "zz"), ("u2", "u1"), ("x", "y"), ("y", "x"), ("z", "x"), ("s", "s")]
    df = spark.createDataFrame(rows, "id string, next string")
    got = {r["id"]: (r["last"], r["steps"], r["state"]) for r in follow_pointers(df).collect()}
    assert got["r"] == ("r", 0, "end") and got["c"] == ("r", 3, "end")
    assert got["u1"] == ("u1", 0, "unknown") and got["u2"] == ("u1", 1, "unknown")
    for n in ["x", "y", "z", "s"]:
        assert got[n] == (None, None, "cycle")


def test_long_chain_resolves(spark):
    n = 300
    rows = [(f"c{i:04d}", f"c{i - 1:04d}" if i else None) for i in range(n)]
    got = {r["id"]: r["steps"] for r in follow_pointers(spark.createDataFrame(rows, "id string, next string")).collect()}
    assert got[f"c{n - 1:04d}"] == n - 1


def test_sequence_within_matches_window(spark):
    rnd = random.Random(3)
    rows = [(f"p{rnd.randint(0, 4)}", f"e{i:04d}", rnd.choice([None, 1, 2, 3, 4, 5])) for i in range(400)]
    df = spark.createDataFrame(rows, "g string, id string, d int")
    order = [F.col("d").isNull(), F.col("d"), F.col("id")]
    got = sequence_within(df, "g", order, [F.col("d").isNull(), F.col("d"), F.substring("id", 1, 3)], ["id"])
    w = Window.partitionBy("g").orderBy(*order)
    want = df.withColumn("seq", F.row_number().over(w)).withColumn("previous_id", F.lag("id").over(w))
    a = sorted(tuple(r) for r in got.select("id", "seq", "previous_id").collect())
    b = sorted(tuple(r) for r in want.select("id", "seq", "previous_id").collect())
    assert a == b


def random_codes(seed: int, patients: int = 80):
    rnd = random.Random(seed)
    vocab = [f"C{i:02d}" for i in range(30)]
    weights = [1.0 / (i + 1) for i in range(30)]
    rows = set()
    for p in range(patients):
        for _ in range(rnd.randint(0, 6)):
            rows.add((f"P{p:03d}", rnd.choices(vocab, weights)[0]))
    return sorted(rows)


def brute_sets(rows):
    sets = {}
    for p, c in rows:
        sets.setdefault(p, set()).add(c)
    return sets


def test_long_path_in_falling_order_is_one_component(spark):
    n = 2000
    path = [("00000", f"{n:05d}"), *((f"{i:05d}", f"{i - 1:05d}") for i in range(n, 1, -1))]
    found = components_of_edges(spark.createDataFrame(path, "src string, dst string"))
    assert {r["component"] for r in found.collect()} == {"00000"}
