"""Data-quality reports over the resource exports.

They show what the document job would silently lose or distort: dangling
references, records of unknown patients, records dropped by the inner joins,
repeated resources, conflicting identifiers, shared barcodes and invalid
coded or dated values. Each report is a handful of aggregations; where
several tables feed one report their rows are unioned first so a single
join or shuffle serves them all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartfold.functions import dates, paths
from chartfold.operators.dedup import latest_per_id, version_number
from chartfold.plans import resources as R
from chartfold.plans.documents import DocumentParts
from chartfold.sources.tables import ResourceTables


def patient_ids(tables: ResourceTables) -> DataFrame:
    """``id``: the distinct ids of the patient table."""
    return tables.patient.select("id").where(F.col("id").isNotNull()).distinct()


# Patient-owned resources: table name and the path of its patient reference.
PATIENT_OWNED = [
    ("observation", "subject"),
    ("clinical_impression", "subject"),
    ("family_history", "patient"),
    ("service_request", "subject"),
    ("specimen", "subject"),
]


def orphan_resources(tables: ResourceTables) -> DataFrame:
    """``resource, id, patient_ref``: records whose patient reference is null or unknown."""
    refs = None
    for name, ref in PATIENT_OWNED:
        part = latest_per_id(tables.table(name).select("id", "meta", ref), copies=True).select(
            F.lit(name).alias("resource"), "id", F.col(ref)["id"].alias("patient_ref")
        )
        refs = part if refs is None else refs.unionByName(part)
    known = patient_ids(tables)
    return refs.join(known, refs["patient_ref"] == known["id"], "left_anti")


def _stage(name: str, rows_in: DataFrame, key: str, matched_keys: DataFrame, rows_out: DataFrame) -> DataFrame:
    """Per-stage counters as tagged rows: one per input row and one per output row."""
    inputs = rows_in.select(F.col(key).alias("_k"))
    hits = matched_keys.select(F.col(key).alias("_m")).where(F.col("_m").isNotNull()).distinct()
    flagged = inputs.join(hits, inputs["_k"] == hits["_m"], "left").select(
        F.lit(name).alias("stage"),
        F.lit(1).alias("_in"),
        F.when(F.col("_m").isNotNull(), 1).otherwise(0).alias("_matched"),
        F.lit(0).alias("_out"),
    )
    produced = rows_out.select(F.lit(name).alias("stage"), F.lit(0).alias("_in"), F.lit(0).alias("_matched"), F.lit(1).alias("_out"))
    return flagged.unionByName(produced)


def dropped_by_joins(tables: ResourceTables) -> DataFrame:
    """``stage, rows_in, rows_matched, rows_out`` for each inner join of the document job.

    ``rows_matched`` counts input rows with at least one match; the join key
    of each stage is matched against the distinct keys of the other side.
    Input and output rows of all stages are tagged, unioned and summed in one
    aggregation.
    """
    p = DocumentParts(tables)
    d = p.directory
    stages = [
        _stage("practitioner_directory", p.practitioner_roles, "id", d.select(F.col("role_id").alias("id")), d),
        _stage(
            "observations_with_performer",
            p.observations,
            "performer_id",
            d.select(F.col("id").alias("performer_id")),
            p.observations_with_performer,
        ),
        _stage(
            "impressions_with_assessor",
            p.impressions,
            "assessor_role_id",
            d.select(F.col("role_id").alias("assessor_role_id")),
            p.impressions_with_assessor,
        ),
        _stage(
            "requests_with_impression",
            p.service_requests,
            "ci_ref",
            p.impressions_with_assessor.select(F.col("id").alias("ci_ref")),
            p.requests_with_impression,
        ),
        _stage(
            "requests_with_requester",
            p.requests_with_impression,
            "requester_role_id",
            d.select(F.col("role_id").alias("requester_role_id")),
            p.requests_with_requester,
        ),
    ]
    tagged = stages[0]
    for s in stages[1:]:
        tagged = tagged.unionByName(s)
    sums = tagged.groupBy("stage").agg(
        F.sum("_in").cast("bigint").alias("rows_in"),
        F.sum("_matched").cast("bigint").alias("rows_matched"),
        F.sum("_out").cast("bigint").alias("rows_out"),
    )
    names = tables.spark.createDataFrame([(n,) for n in DROP_STAGES], "stage string")
    return names.join(sums, "stage", "left").select(
        "stage", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ["rows_in", "rows_matched", "rows_out"]]
    )


DROP_STAGES = [
    "practitioner_directory",
    "observations_with_performer",
    "impressions_with_assessor",
    "requests_with_impression",
    "requests_with_requester",
]


# Reference paths checked for dangling targets: resource, path, target table,
# and a function from the stored row to the list of referenced ids.
REFERENCE_PATHS = [
    ("practitioner_role", "practitioner.id", "practitioner", lambda: F.array(F.col("practitioner")["id"])),
    ("practitioner_role", "organization.id", "organization", lambda: F.array(F.col("organization")["id"])),
    ("patient", "generalPractitioner.id", "practitioner_role", lambda: F.col("generalPractitioner")["id"]),
    ("patient", "managingOrganization.id", "organization", lambda: F.array(F.col("managingOrganization")["id"])),
    ("patient", "link.other.id", "patient", lambda: F.col("link")["other"]["id"]),
    ("observation", "subject.id", "patient", lambda: F.array(F.col("subject")["id"])),
    ("observation", "performer.id", "practitioner", lambda: F.col("performer")["id"]),
    ("clinical_impression", "subject.id", "patient", lambda: F.array(F.col("subject")["id"])),
    ("clinical_impression", "assessor.id", "practitioner_role", lambda: F.array(F.col("assessor")["id"])),
    (
        "clinical_impression",
        "investigation.item.uri",
        "item",
        lambda: F.flatten(F.transform("investigation", lambda i: F.coalesce(i["item"]["uri"], F.array().cast("array<string>")))),
    ),
    ("family_history", "patient.id", "patient", lambda: F.array(F.col("patient")["id"])),
    ("service_request", "subject.id", "patient", lambda: F.array(F.col("subject")["id"])),
    ("service_request", "requester.id", "practitioner_role", lambda: F.array(F.col("requester")["id"])),
    ("service_request", "specimen.id", "specimen", lambda: F.col("specimen")["id"]),
    (
        "service_request",
        "ci_ref",
        "clinical_impression",
        lambda: F.array(paths.reference_id(paths.extract_first_path("extension", 0, "valueReference", "reference"))),
    ),
    ("specimen", "subject.id", "patient", lambda: F.array(F.col("subject")["id"])),
    ("specimen", "request.id", "service_request", lambda: F.col("request")["id"]),
    ("specimen", "parent.id", "specimen", lambda: F.col("parent")["id"]),
    ("patient_group", "member.entity.id", "patient", lambda: F.col("member")["entity"]["id"]),
    ("research_study", "enrollment.id", "patient_group", lambda: F.col("enrollment")["id"]),
]

TARGET_TABLES = {
    "practitioner": ["practitioner"],
    "organization": ["organization"],
    "practitioner_role": ["practitioner_role"],
    "patient": ["patient"],
    "specimen": ["specimen"],
    "service_request": ["service_request"],
    "clinical_impression": ["clinical_impression"],
    "patient_group": ["patient_group"],
    "item": ["observation", "family_history"],
}


def dangling_references(tables: ResourceTables) -> DataFrame:
    """``resource, path, refs, dangling`` per reference path.

    Every list element counts, per stored row with repeats; ``dangling``
    counts values naming no id of the target table. All references are
    unioned and meet the union of all target ids in one join.
    """
    refs = None
    for resource, path, target, values in REFERENCE_PATHS:
        part = tables.table(resource).select(
            F.lit(resource).alias("resource"),
            F.lit(path).alias("path"),
            F.lit(target).alias("target"),
            F.explode(values()).alias("ref"),
        )
        refs = part if refs is None else refs.unionByName(part)
    refs = refs.where(F.col("ref").isNotNull())
    ids = None
    for target, names in TARGET_TABLES.items():
        for name in names:
            part = tables.table(name).select(F.lit(target).alias("t_target"), F.col("id").alias("t_id"))
            ids = part if ids is None else ids.unionByName(part)
    ids = ids.where(F.col("t_id").isNotNull()).distinct()
    joined = refs.join(ids, (refs["target"] == ids["t_target"]) & (refs["ref"] == ids["t_id"]), "left")
    counted = joined.groupBy("resource", "path").agg(
        F.count(F.lit(1)).alias("refs"), F.count(F.when(F.col("t_id").isNull(), 1)).alias("dangling")
    )
    paths_df = tables.spark.createDataFrame([(r, p) for r, p, _, _ in REFERENCE_PATHS], "resource string, path string")
    return paths_df.join(counted, ["resource", "path"], "left").select(
        "resource",
        "path",
        F.coalesce("refs", F.lit(0)).cast("bigint").alias("refs"),
        F.coalesce("dangling", F.lit(0)).cast("bigint").alias("dangling"),
    )


def duplicate_resources(tables: ResourceTables) -> DataFrame:
    """``resource, id, rows, distinct_rows, max_version`` for ids stored more than once."""
    out = None
    for name in R_TABLES:
        df = tables.table(name)
        whole = F.struct(*[F.col(c) for c in df.columns])
        per_row = df.groupBy("id", whole.alias("_row"), version_number("meta").alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
        part = (
            per_row.groupBy("id")
            .agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"), F.max("_v").alias("max_version"))
            .where(F.col("rows") > 1)
            .select(
                F.lit(name).alias("resource"),
                "id",
                F.col("rows").cast("bigint"),
                F.col("distinct_rows").cast("bigint"),
                F.col("max_version").cast("bigint"),
            )
        )
        out = part if out is None else out.unionByName(part)
    return out


R_TABLES = [
    "organization",
    "practitioner",
    "practitioner_role",
    "patient",
    "observation",
    "clinical_impression",
    "family_history",
    "service_request",
    "specimen",
    "patient_group",
    "research_study",
]


def _trim_space(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def identifier_values(tables: ResourceTables) -> DataFrame:
    """``id, system, value``: the distinct identifiers of each patient, trimmed; null and empty ones are left out."""
    p = latest_per_id(tables.patient).select("id", "meta", "identifier")
    return (
        p.select("id", F.explode("identifier").alias("e"))
        .select("id", F.col("e")["system"].alias("system"), _trim_space(F.col("e")["value"]).alias("value"))
        .where(F.col("system").isNotNull() & F.col("value").isNotNull() & (F.col("value") != ""))
        .distinct()
    )


def conflicting_identifiers(tables: ResourceTables) -> DataFrame:
    """``system, value, patients, n``: identifier values held by two or more patients.

    Values are compared case-sensitively. Repeated ``(value, patient)`` pairs are
    removed before the grouping.
    """
    return (
        identifier_values(tables).groupBy("system", "value")
        .agg(F.array_sort(F.collect_list("id")).alias("patients"))
        .withColumn("n", F.size("patients"))
        .where(F.col("n") >= 2)
    )


def duplicate_container_barcodes(tables: ResourceTables) -> DataFrame:
    """``barcode, specimens, n``: normalized container barcodes on two or more specimens."""
    s = latest_per_id(tables.specimen.select("id", "meta", "container"), copies=True)
    values = F.flatten(
        F.transform(
            "container",
            lambda c: F.coalesce(F.transform(c["identifier"], lambda i: i["value"]), F.array().cast("array<string>")),
        )
    )
    codes = (
        s.select("id", F.explode(values).alias("v"))
        .select("id", F.upper(_trim_space(F.col("v"))).alias("barcode"))
        .where(F.col("barcode").isNotNull() & (F.col("barcode") != ""))
        .distinct()
    )
    return (
        codes.groupBy("barcode")
        .agg(F.array_sort(F.collect_list("id")).alias("specimens"))
        .withColumn("n", F.size("specimens"))
        .where(F.col("n") >= 2)
    )


# Allowed codes: patient gender and observation status.
GENDERS = ["male", "female", "other", "unknown"]
OBSERVATION_STATUSES = [
    "registered",
    "preliminary",
    "final",
    "amended",
    "corrected",
    "cancelled",
    "entered-in-error",
    "unknown",
]

# Checked fields: table, reported field name, value expression, rule.
FIELD_RULES = [
    ("patient", "gender", lambda: F.col("gender"), lambda v: v.isin(GENDERS)),
    ("patient", "birthDate", lambda: F.col("birthDate"), dates.is_valid_date_time),
    ("family_history", "date", lambda: F.col("date"), dates.is_valid_date_time),
    ("service_request", "authoredOn", lambda: F.col("authoredOn"), dates.is_valid_date_time),
    ("observation", "effective.dateTime", lambda: F.col("effective")["dateTime"], dates.is_valid_date_time),
    ("clinical_impression", "effective.dateTime", lambda: F.col("effective")["dateTime"], dates.is_valid_date_time),
    ("specimen", "receivedTime", lambda: F.col("receivedTime"), dates.is_valid_date_time),
    ("observation", "status", lambda: F.col("status"), lambda v: v.isin(OBSERVATION_STATUSES)),
]


def invalid_field_values(tables: ResourceTables) -> DataFrame:
    """``resource, id, field, value`` for every non-null value that breaks its rule."""
    out = None
    deduped: dict[str, DataFrame] = {}
    for name, field, value, rule in FIELD_RULES:
        if name not in deduped:
            deduped[name] = latest_per_id(tables.table(name), copies=name != "patient")
        v = value()
        part = (
            deduped[name]
            .select(F.lit(name).alias("resource"), "id", F.lit(field).alias("field"), v.alias("value"))
            .where(F.col("value").isNotNull() & ~rule(F.col("value")))
        )
        out = part if out is None else out.unionByName(part)
    return out


def scan_projected(tables: ResourceTables) -> DataFrame:
    """``table, rows, distinct_ids, repeated_rows, null_ids`` for each resource table.

    Each table is read under its declared schema and grouped once by its
    whole row; every figure comes from that grouping.
    """
    out = None
    for name in R_TABLES:
        df = tables.table(name)
        grouped = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        part = grouped.agg(
            F.sum("_n").alias("rows"),
            F.count_distinct("id").alias("distinct_ids"),
            F.count(F.lit(1)).alias("_distinct_rows"),
            F.coalesce(F.sum(F.when(F.col("id").isNull() | (F.col("id") == ""), F.col("_n"))), F.lit(0)).alias("null_ids"),
        ).select(
            F.lit(name).alias("table"),
            F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
            F.col("distinct_ids").cast("bigint"),
            (F.coalesce(F.col("rows"), F.lit(0)) - F.col("_distinct_rows")).cast("bigint").alias("repeated_rows"),
            F.col("null_ids").cast("bigint"),
        )
        out = part if out is None else out.unionByName(part)
    return out
