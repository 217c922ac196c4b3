"""Which patients a study can use, and what sets its cohort apart."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartfold.operators.storage import materialize
from chartfold.plans.analytics import positive_codes
from chartfold.plans.documents import DocumentParts

#: Relationship codes of a patient's parents.
MOTHER, FATHER = "MTH", "FTH"

#: Terms of a series that are summed at once.
TERMS = 4096


def trio_readiness(parts: DocumentParts) -> DataFrame:
    """Per proband: the parents that are patients themselves, and the available specimens of all three.

    Of several mothers or fathers the smallest id is taken. ``ready`` is true
    if there are two different parents and each of the three has a specimen.
    """
    probands = parts.patients.where("isProband").select("id", F.col("familyId").alias("family_id"), "link")
    links = probands.select("id", F.explode("link").alias("to")).where(F.col("to.relationship").isin(MOTHER, FATHER) & (F.col("to.id") != F.col("id")))
    known = links.select("id", "to.relationship", F.col("to.id").alias("person")).join(parts.patients.select(F.col("id").alias("person")), "person", "left_semi")
    parent = lambda kind: F.min(F.when(F.col("relationship") == kind, F.col("person")))
    parents = known.groupBy("id").agg(parent(MOTHER).alias("mother_id"), parent(FATHER).alias("father_id"))
    trios = probands.drop("link").join(parents, "id", "left")

    stored = parts.specimen_rows.where("status = 'available'").groupBy(F.col("subject.id").alias("person")).agg(F.count("*").alias("specimens"))
    roles = {"child": "id", "mother": "mother_id", "father": "father_id"}
    people = F.array(*[F.struct(F.lit(role).alias("role"), F.col(c).alias("person")) for role, c in roles.items()])
    counted = trios.select("id", F.explode(people).alias("of")).select("id", "of.*").join(stored, "person")
    of = lambda role: F.sum(F.when(F.col("role") == role, F.col("specimens"))).alias(f"{role}_specimens")
    counts = [f"{role}_specimens" for role in roles]
    trios = trios.join(counted.groupBy("id").agg(*map(of, roles)), "id", "left").fillna(0, counts)
    ready = (F.col("mother_id") != F.col("father_id")) & (F.least(*counts) > 0)
    return trios.select("id", "family_id", "mother_id", "father_id", *counts, F.coalesce(ready, F.lit(False)).alias("ready"))


def chance_of_more(population: int, carriers: int, drawn: int, found: int) -> float:
    """The chance that ``drawn`` of ``population`` people hold ``found`` of its ``carriers`` or more.

    Neighbouring terms of the hypergeometric series differ by a simple factor.
    So one term is computed from logarithms, and the tail that does not hold the
    mean is summed from there until further terms no longer count.
    """
    if found <= max(0, drawn + carriers - population):
        return 1.0
    upper = found * population > drawn * carriers
    at = found if upper else found - 1
    choose = lambda n, k: math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
    first = term = math.exp(choose(carriers, at) + choose(population - carriers, drawn - at) - choose(population, drawn))
    total, rest = first, population - carriers - drawn
    while term > total * 1e-18:
        i = at + np.arange(TERMS, dtype=float) * (1 if upper else -1)
        if upper:
            factors = np.maximum(carriers - i, 0) * np.maximum(drawn - i, 0) / ((i + 1) * (rest + i + 1))
        else:
            factors = np.maximum(i, 0) * np.maximum(rest + i, 0) / ((carriers - i + 1) * (drawn - i + 1))
        terms = term * np.cumprod(factors)
        total, term, at = total + terms.sum(), terms[-1], at + (TERMS if upper else -TERMS)
    return min(1.0, total) if upper else max(0.0, 1.0 - total)


def study_phenotype_enrichment(parts: DocumentParts) -> DataFrame:
    """Phenotypes of each study's cohort, with the chance to find as many carriers among patients drawn at random.

    ``q_value`` is that chance corrected for the number of codes tested, after
    Benjamini and Hochberg. Codes that nobody in the cohort carries count as
    tested with a chance of 1.
    """
    known = parts.patients.select(F.col("id").alias("patient"))
    population = known.count()
    codes = materialize(positive_codes(parts.tables).withColumnRenamed("patient_id", "patient"))
    carriers = codes.groupBy("code").agg(F.count("*").alias("all_carriers"))
    tested = carriers.count()
    enrolled = parts.study_enrollment.select(F.col("id").alias("study_id"), "patient").distinct().join(known, "patient", "left_semi")
    enrolled = materialize(enrolled)
    sizes = enrolled.groupBy("study_id").agg(F.count("*").alias("cohort_size"))
    found = enrolled.join(codes, "patient").groupBy("study_id", "code").agg(F.count("*").alias("cohort_carriers"))

    @F.pandas_udf("double")
    def chance(all_: pd.Series, drawn: pd.Series, some: pd.Series) -> pd.Series:
        return pd.Series([chance_of_more(population, *map(int, row)) for row in zip(all_, drawn, some)], dtype=float)

    rows = found.join(sizes, "study_id").join(carriers, "code").withColumn("p_value", chance("all_carriers", "cohort_size", "cohort_carriers"))
    by_chance = Window.partitionBy("study_id").orderBy("p_value")
    no_larger = F.count("*").over(by_chance.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    rows = rows.withColumn("share", F.least(F.lit(1.0), F.col("p_value") * tested / no_larger))
    corrected = F.min("share").over(by_chance.rangeBetween(Window.currentRow, Window.unboundedFollowing))
    return rows.select("study_id", "code", "cohort_size", "cohort_carriers", "all_carriers", "p_value", corrected.alias("q_value"))
