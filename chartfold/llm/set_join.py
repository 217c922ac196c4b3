"""Exact search for pairs of similar sets that other links do not connect yet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartfold.operators.storage import materialize


#: Words of 64 bits in which the elements of a set are summed up.
SUM_WORDS = 16


def may_be_alike(one: Column, other: Column, percent: int) -> Column:
    """False only where two sets have too many different elements to share ``percent`` per cent.

    Each is given by a struct of its size ``n`` and its bit sum ``w0``, ``w1``
    and so on: every element flips one bit, so each bit that differs stands for
    at least one element that only one of the sets has.
    """
    differing = sum((F.bit_count(one[f"w{w}"].bitwiseXOR(other[f"w{w}"])) for w in range(SUM_WORDS)), F.lit(0))
    close = F.least(one["n"], other["n"]) * 100 >= F.greatest(one["n"], other["n"]) * percent
    return close & (differing * (100 + percent) <= (one["n"] + other["n"]) * (100 - percent))


def unconnected_pairs(sets: DataFrame, sums: DataFrame, percent: int) -> DataFrame:
    """``src, dst`` of all rows of different components whose sets may share ``percent`` per cent of their union.

    ``sets`` has ``id``, ``component`` and ``elements``, an array of distinct
    longs; ``sums`` has ``id`` and ``sum``, as ``may_be_alike`` takes it. Two such sets share one of the rarest elements of either: if all of
    them differed, too few would be left to share. So only these are joined, and
    the join itself drops pairs whose sums rule them out. No similar pair is left
    out; those found still have to be compared.
    """
    rows = materialize(sets.select("id", "component", F.size("elements").alias("n"), F.explode("elements").alias("element")))
    often = rows.groupBy("element").agg(F.count("*").alias("often")).where("often > 1")
    rarest = F.row_number().over(Window.partitionBy("id").orderBy("often", "element"))
    # elements that no other set has come first of all, and nothing is found by them
    alone = F.col("n") - F.count("*").over(Window.partitionBy("id"))
    placed = rows.join(often, "element").withColumn("place", rarest + alone)
    first = materialize(placed.where(f"place <= n - ceil(n * {percent} / 100) + 1").select("element", "id", "component", "n"))

    # in each list the largest component is only joined to the others
    parts = first.groupBy("element", "component").agg(F.count("*").alias("members"))
    lists = parts.groupBy("element").agg(F.max_by("component", "members").alias("largest"), F.count("*").alias("parts")).where("parts > 1")
    mixed = materialize(first.drop("n").join(lists.drop("parts"), "element").join(sums, "id"))
    one = mixed.where("component != largest").select("element", F.col("id").alias("a"), F.col("component").alias("of a"), F.col("sum").alias("sum a"))
    other = mixed.select("element", F.col("id").alias("b"), F.col("component").alias("of b"), F.col("sum").alias("sum b"))
    near = may_be_alike(F.col("sum a"), F.col("sum b"), percent)
    pairs = one.join(other, "element").where((F.col("of a") != F.col("of b")) & near)
    return pairs.select(F.greatest("a", "b").alias("src"), F.least("a", "b").alias("dst")).distinct()
