"""Approximate summaries computed in one pass with mergeable sketches.

Distinct patients per phenotype use HyperLogLog sketches (``hll_sketch_agg``),
the spread of per-patient observation counts a KLL quantile sketch
(``kll_sketch_agg_bigint``). Both are built per partition and merged across
the shuffle, so their memory does not grow with the data. Frequent phenotype
codes are counted by code with a partial (map-side) aggregation, which is a
single pass whose shuffle carries one partial count per code and partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartfold.operators.dedup import latest_per_id
from chartfold.plans import analytics as A
from chartfold.sources.tables import ResourceTables

# log2 of the number of HyperLogLog buckets: about 0.8 % relative standard error.
HLL_LG_K = 14
# KLL sketch size: normalized rank error well under 1 %.
KLL_K = 2000


def distinct_patients_per_code(tables: ResourceTables) -> DataFrame:
    """``code, patients_estimate``: estimated distinct known patients with a positive finding, per code.

    Every carried code gets a row; a code never seen positive has exactly 0.
    """
    c = A.phenotype_carriers(tables).where(F.col("code").isNotNull())
    known = tables.patient.select(F.col("id").alias("_pid")).where(F.col("_pid").isNotNull()).distinct()
    flagged = c.join(known, c["subject_id"] == known["_pid"], "left")
    counted = F.when(F.col("positive") & F.col("_pid").isNotNull(), F.col("subject_id"))
    per_code = flagged.groupBy("code").agg(
        F.hll_sketch_agg(counted, HLL_LG_K).alias("_sketch"),
        F.count(counted).alias("_n"),
    )
    return per_code.select(
        "code",
        F.when(F.col("_n") == 0, F.lit(0.0)).otherwise(F.hll_sketch_estimate("_sketch").cast("double")).alias("patients_estimate"),
    )


def observation_count_quantiles(tables: ResourceTables) -> DataFrame:
    """``p50, p90, p99, max, patients`` of the number of observations per known patient (0 included)."""
    pts = tables.patient.select(F.col("id").alias("pid")).where(F.col("pid").isNotNull()).distinct()
    obs = latest_per_id(tables.observation.select("id", "meta", "subject"), copies=True)
    counts = obs.groupBy(F.col("subject")["id"].alias("_sid")).agg(F.count(F.lit(1)).alias("_n"))
    per_patient = pts.join(counts, pts["pid"] == counts["_sid"], "left").select(
        F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("n")
    )
    agg = per_patient.agg(
        F.kll_sketch_agg_bigint("n", KLL_K).alias("_s"),
        F.max("n").alias("max"),
        F.count(F.lit(1)).alias("patients"),
    )
    return agg.select(
        F.kll_sketch_get_quantile_bigint("_s", F.lit(0.5)).cast("bigint").alias("p50"),
        F.kll_sketch_get_quantile_bigint("_s", F.lit(0.9)).cast("bigint").alias("p90"),
        F.kll_sketch_get_quantile_bigint("_s", F.lit(0.99)).cast("bigint").alias("p99"),
        F.col("max").cast("bigint"),
        F.col("patients").cast("bigint"),
    )


def top_phenotypes(tables: ResourceTables, k: int = 20) -> DataFrame:
    """``code, estimate``: the ``k`` codes carried by the most observations, largest first."""
    c = A.phenotype_carriers(tables).where(F.col("code").isNotNull()).select("obs_id", "code").distinct()
    counts = c.groupBy("code").agg(F.count(F.lit(1)).cast("bigint").alias("estimate"))
    return counts.orderBy(F.col("estimate").desc(), F.col("code").asc()).limit(k)
