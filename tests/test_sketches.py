"""Approximate summaries stay within their stated error of the exact answers."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from chartfold.plans import analytics as A
from chartfold.plans import sketches as SK
from chartfold.sources.tables import ResourceTables


def tables(spark):
    return ResourceTables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))


def test_distinct_patients_within_five_percent(spark):
    t = tables(spark)
    exact = {r["code"]: r["positive_patients"] for r in A.phenotype_frequencies(t).collect()}
    est = {r["code"]: r["patients_estimate"] for r in SK.distinct_patients_per_code(t).collect()}
    assert set(est) == set(exact)
    for code, n in exact.items():
        if n == 0:
            assert est[code] == 0
        else:
            assert abs(est[code] - n) <= 0.05 * n


def test_quantiles_within_one_percent_of_rank(spark):
    t = tables(spark)
    row = SK.observation_count_quantiles(t).first()
    pts = t.patient.select(F.col("id").alias("pid")).distinct()
    obs = t.observation.dropDuplicates(["id"]).groupBy(F.col("subject")["id"].alias("pid")).count()
    counts = sorted(r[0] for r in pts.join(obs, "pid", "left").select(F.coalesce("count", F.lit(0))).collect())
    n = len(counts)
    assert row["patients"] == n and row["max"] == counts[-1]
    for q, v in [(0.5, row["p50"]), (0.9, row["p90"]), (0.99, row["p99"])]:
        lo = sum(1 for c in counts if c < v)
        hi = sum(1 for c in counts if c <= v)
        target = q * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_top_phenotypes_are_the_most_frequent(spark):
    t = tables(spark)
    exact = sorted(((r["observations"], r["code"]) for r in A.phenotype_frequencies(t).collect()), key=lambda x: (-x[0], x[1]))
    got = [(r["estimate"], r["code"]) for r in SK.top_phenotypes(t, 20).collect()]
    assert got == exact[:20]
