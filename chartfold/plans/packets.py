"""Patients' cases as Phenopackets, the exchange format of rare-disease tools."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartfold.plans.analytics import IGNORED_STATUSES
from chartfold.plans.documents import DocumentParts

#: Where the vocabulary of a code is described, by the prefix of the code.
REGISTRY = "https://bioregistry.io/"


def phenotype_packets(parts: DocumentParts, created: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """``id, sex, birth_date, features, biosamples, packet`` of every patient.

    A phenotype is excluded if it was only ever observed as absent. ``packet``
    says the same as the other columns, in JSON. ``created`` is the time that the
    packets give for themselves; it is fixed, so that a rerun gives the same text.
    """
    ignored = F.coalesce(F.col("status").isin(IGNORED_STATUSES), F.lit(False))
    seen = parts.observations.where(F.col("observed").isin("POS", "NEG") & ~ignored)
    seen = seen.select(F.col("subject.id").alias("id"), "observed", F.explode("phenotype").alias("of")).where("of.code is not null")
    per_code = seen.groupBy("id", F.col("of.code").alias("code")).agg(F.min("of.display").alias("label"), (F.max("observed") == "NEG").alias("excluded"))
    features = per_code.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("code", "label", "excluded"))).alias("features"))
    samples = _samples(parts)

    sex = F.when(F.col("gender").isin("male", "female"), F.upper("gender")).when(F.col("gender") == "other", "OTHER_SEX").otherwise("UNKNOWN_SEX")
    real_date = F.col("birthDate").rlike(r"\A\d{4}-\d{2}-\d{2}\z") & F.try_to_date("birthDate", "yyyy-MM-dd").isNotNull()
    rows = parts.patients.select("id", sex.alias("sex"), F.when(real_date, F.col("birthDate")).alias("birth_date"))
    rows = rows.join(features, "id", "left").join(samples, "id", "left")
    empty = lambda c, kind: F.coalesce(c, F.array().cast(kind))
    rows = rows.withColumns({
        "features": empty(F.col("features"), features.schema["features"].dataType),
        "biosamples": empty(F.col("biosamples"), "array<string>"),
    })
    return rows.withColumn("packet", _packet(created))


def _samples(parts: DocumentParts) -> DataFrame:
    owned = parts.specimen_rows.select(F.col("subject.id").alias("id"), F.col("id").alias("specimen"))
    return owned.groupBy("id").agg(F.array_sort(F.collect_list("specimen")).alias("biosamples"))


def _packet(created: str) -> Column:
    born = F.concat("birth_date", F.lit("T00:00:00Z")).alias("dateOfBirth")
    feature = lambda f: F.struct(F.struct(f.code.alias("id"), f.label.alias("label")).alias("type"), f.excluded.alias("excluded"))
    prefixes = F.array_distinct(F.transform("features", lambda f: F.substring_index(f.code, ":", 1)))
    page = lambda prefix: F.concat(F.lit(REGISTRY), F.lower(prefix))
    vocabulary = lambda prefix: F.struct(
        F.lower(prefix).alias("id"), prefix.alias("name"), page(prefix).alias("url"), F.lit("unknown").alias("version"),
        prefix.alias("namespacePrefix"), F.concat(page(prefix), F.lit(":")).alias("iriPrefix"),
    )
    about = F.struct(
        F.lit(created).alias("created"), F.lit("chartfold").alias("createdBy"),
        F.transform(prefixes, vocabulary).alias("resources"), F.lit("2.0").alias("phenopacketSchemaVersion"),
    )
    return F.to_json(F.struct(
        "id",
        F.struct("id", born, "sex").alias("subject"),
        F.transform("features", feature).alias("phenotypicFeatures"),
        F.transform("biosamples", lambda s: F.struct(s.alias("id"))).alias("biosamples"),
        about.alias("metaData"),
    ))
