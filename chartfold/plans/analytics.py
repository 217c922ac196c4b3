"""Analytics over the resource tables: workloads, cohorts, families, phenotypes and timelines.

All reports read the one-row-per-id projections. Counts are aggregated by
their natural key before any join, so joins meet one row per key; distinct
counts are computed in two steps (de-duplicate ``(key, value)``, then count),
which Spark combines partially before each shuffle even for very hot keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartfold.functions import dates, fhir, text
from chartfold.operators.dedup import latest_per_id
from chartfold.operators.sequencing import sequence_within
from chartfold.plans import resources as R
from chartfold.plans.documents import DocumentParts
from chartfold.sources.tables import ResourceTables


def _patient_ids(tables: ResourceTables) -> DataFrame:
    return tables.patient.select(F.col("id").alias("_pid")).where(F.col("_pid").isNotNull()).distinct()


def _count_by(df: DataFrame, key, name: str) -> DataFrame:
    return df.where(key.isNotNull()).groupBy(key.alias("_key")).agg(F.count(F.lit(1)).alias(name))


def practitioner_workload(tables: ResourceTables) -> DataFrame:
    """``id, observations, impressions, requests`` per practitioner.

    Observations count by ``performer[0].id``; consultations and requests by
    the practitioner of the assessing or requesting role, whatever its
    organization. Counts per role are formed first, then mapped to practitioners.
    """
    pr = latest_per_id(tables.practitioner.select("id", "meta"), copies=True).select("id")
    roles = latest_per_id(tables.practitioner_role.select("id", "meta", "practitioner"), copies=True).select(
        F.col("id").alias("_role"), F.col("practitioner")["id"].alias("_pr")
    )
    obs = _count_by(latest_per_id(tables.observation.select("id", "meta", "performer"), copies=True), F.get("performer", 0)["id"], "observations")
    ci_by_role = _count_by(latest_per_id(tables.clinical_impression.select("id", "meta", "assessor"), copies=True), F.col("assessor")["id"], "impressions")
    sr_by_role = _count_by(latest_per_id(tables.service_request.select("id", "meta", "requester"), copies=True), F.col("requester")["id"], "requests")

    def per_practitioner(by_role: DataFrame, name: str) -> DataFrame:
        return (
            by_role.join(roles, by_role["_key"] == roles["_role"], "inner")
            .groupBy(F.col("_pr").alias("_key"))
            .agg(F.sum(name).alias(name))
        )

    out = pr
    for part, name in [
        (obs, "observations"),
        (per_practitioner(ci_by_role, "impressions"), "impressions"),
        (per_practitioner(sr_by_role, "requests"), "requests"),
    ]:
        out = out.join(part, out["id"] == part["_key"], "left").drop("_key")
        out = out.withColumn(name, F.coalesce(F.col(name), F.lit(0)).cast("bigint"))
    return out.select("id", "observations", "impressions", "requests")


def organization_activity(tables: ResourceTables) -> DataFrame:
    """``id, patients, roles, impressions, requests`` per organization."""
    org = latest_per_id(tables.organization.select("id", "meta"), copies=True).select("id")
    roles = latest_per_id(tables.practitioner_role.select("id", "meta", "organization"), copies=True).select(
        F.col("id").alias("_role"), F.col("organization")["id"].alias("_org")
    )
    patients = _count_by(
        latest_per_id(tables.patient).select("id", "meta", "managingOrganization"),
        F.col("managingOrganization")["id"],
        "patients",
    )
    role_counts = _count_by(roles, F.col("_org"), "roles")
    ci_by_role = _count_by(latest_per_id(tables.clinical_impression.select("id", "meta", "assessor"), copies=True), F.col("assessor")["id"], "impressions")
    sr_by_role = _count_by(latest_per_id(tables.service_request.select("id", "meta", "requester"), copies=True), F.col("requester")["id"], "requests")

    def per_org(by_role: DataFrame, name: str) -> DataFrame:
        return (
            by_role.join(roles, by_role["_key"] == roles["_role"], "inner")
            .groupBy(F.col("_org").alias("_key"))
            .agg(F.sum(name).alias(name))
        )

    out = org
    for part, name in [
        (patients, "patients"),
        (role_counts, "roles"),
        (per_org(ci_by_role, "impressions"), "impressions"),
        (per_org(sr_by_role, "requests"), "requests"),
    ]:
        out = out.join(part, out["id"] == part["_key"], "left").drop("_key")
        out = out.withColumn(name, F.coalesce(F.col(name), F.lit(0)).cast("bigint"))
    return out.select("id", "patients", "roles", "impressions", "requests")


def study_cohort_sizes(tables: ResourceTables) -> DataFrame:
    """``id, title, enrolments, patients, unknown_members`` per research study."""
    studies = latest_per_id(tables.research_study, copies=True).select("id", "title")
    enrol = R.study_enrollment(tables.research_study, tables.patient_group)
    counts = enrol.groupBy(F.col("id").alias("_sid")).agg(F.count(F.lit(1)).alias("enrolments"))
    known = _patient_ids(tables)
    members = enrol.where(F.col("patient").isNotNull()).select(F.col("id").alias("_sid"), "patient").distinct()
    flagged = members.join(known, members["patient"] == known["_pid"], "left")
    distinct_counts = flagged.groupBy("_sid").agg(
        F.count(F.when(F.col("_pid").isNotNull(), 1)).alias("patients"),
        F.count(F.when(F.col("_pid").isNull(), 1)).alias("unknown_members"),
    )
    out = studies.join(counts, studies["id"] == counts["_sid"], "left").drop("_sid")
    out = out.join(distinct_counts, out["id"] == distinct_counts["_sid"], "left").drop("_sid")
    return out.select(
        "id",
        "title",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ["enrolments", "patients", "unknown_members"]],
    )


# Family compositions and the number of members each implies.
COMPOSITION_SIZES = {"solo": 1, "duo": 2, "trio": 3}


def family_pedigrees(tables: ResourceTables) -> DataFrame:
    """``family_id, members, probands, compositions, consistent`` per recorded family id."""
    p = R.patients(tables.patient).where(F.col("familyId").isNotNull())
    fam = p.groupBy(F.col("familyId").alias("family_id")).agg(
        F.count(F.lit(1)).alias("members"),
        F.count(F.when(F.col("isProband"), 1)).alias("probands"),
        F.array_sort(F.collect_set("familyComposition")).alias("compositions"),
    )
    expected = F.create_map(*[x for k, v in COMPOSITION_SIZES.items() for x in (F.lit(k), F.lit(v))])
    consistent = (F.size("compositions") == 1) & F.coalesce(
        F.get(F.col("compositions"), 0).isin(list(COMPOSITION_SIZES))
        & (F.element_at(expected, F.get(F.col("compositions"), 0)) == F.col("members")),
        F.lit(False),
    )
    return fam.select(
        "family_id",
        F.col("members").cast("bigint"),
        F.col("probands").cast("bigint"),
        "compositions",
        consistent.alias("consistent"),
    )


# Observation statuses whose findings are not counted.
IGNORED_STATUSES = ["entered-in-error", "cancelled"]
POSITIVE = "POS"


def phenotype_carriers(tables: ResourceTables) -> DataFrame:
    """``obs_id, subject_id, code, display, positive``: one row per coding of each counted observation."""
    obs = latest_per_id(tables.observation.select("id", "meta", "status", "subject", "value", "interpretation"), copies=True)
    obs = obs.where(~F.coalesce(F.col("status").isin(IGNORED_STATUSES), F.lit(False)))
    return obs.select(
        F.col("id").alias("obs_id"),
        F.col("subject")["id"].alias("subject_id"),
        F.coalesce(fhir.first_interpretation_code("interpretation") == POSITIVE, F.lit(False)).alias("positive"),
        F.explode(F.col("value")["CodeableConcept"]["coding"]).alias("c"),
    ).select("obs_id", "subject_id", F.col("c")["code"].alias("code"), F.col("c")["display"].alias("display"), "positive")


def positive_codes(tables: ResourceTables) -> DataFrame:
    """``patient_id, code``: distinct positive phenotype codes of known patients."""
    c = phenotype_carriers(tables).where(F.col("positive") & F.col("code").isNotNull())
    known = _patient_ids(tables)
    return (
        c.join(known, c["subject_id"] == known["_pid"], "left_semi")
        .select(F.col("subject_id").alias("patient_id"), "code")
        .distinct()
    )


def phenotype_frequencies(tables: ResourceTables) -> DataFrame:
    """``code, display, observations, positive_patients`` per carried phenotype code."""
    c = phenotype_carriers(tables).where(F.col("code").isNotNull())
    per_code = c.groupBy("code").agg(
        F.count_distinct("obs_id").alias("observations"), F.min("display").alias("display")
    )
    pos = positive_codes(tables).groupBy(F.col("code").alias("_code")).agg(F.count(F.lit(1)).alias("positive_patients"))
    out = per_code.join(pos, per_code["code"] == pos["_code"], "left")
    return out.select(
        "code",
        "display",
        F.col("observations").cast("bigint"),
        F.coalesce(F.col("positive_patients"), F.lit(0)).cast("bigint").alias("positive_patients"),
    )


def phenotype_cooccurrence(tables: ResourceTables, min_patients: int = 5) -> DataFrame:
    """``code_a, code_b, patients``: pairs of positive codes shared by at least ``min_patients`` patients.

    A pair can only reach the threshold if both codes do, so codes below it
    are removed before any pair is formed; pairs are then built inside each
    patient's (bounded) set of remaining codes and counted with a partial
    aggregation.
    """
    pc = positive_codes(tables)
    frequent = pc.groupBy("code").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= min_patients).select("code")
    kept = pc.join(frequent, "code", "left_semi")
    sets = kept.groupBy("patient_id").agg(F.array_sort(F.collect_list("code")).alias("codes"))
    pairs = F.flatten(
        F.transform(
            "codes",
            lambda a, i: F.transform(F.slice("codes", i + 2, F.size("codes") + 1), lambda b: F.struct(a.alias("code_a"), b.alias("code_b"))),
        )
    )
    return (
        sets.select(F.explode(pairs).alias("p"))
        .groupBy(F.col("p")["code_a"].alias("code_a"), F.col("p")["code_b"].alias("code_b"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("patients"))
        .where(F.col("patients") >= min_patients)
    )


def _id_prefix(col: str = "id", n: int = 3):
    return F.substring(F.col(col), 1, n)


def consultation_sequence(tables: ResourceTables) -> DataFrame:
    """``id, patient_id, date, seq, previous_id, days_since_previous`` per consultation of a known patient.

    Numbering is by date (nulls last), then id, and runs in date buckets so
    a very active patient is spread over many tasks.
    """
    ci = latest_per_id(tables.clinical_impression.select("id", "meta", "subject", "effective"), copies=True)
    known = _patient_ids(tables)
    rows = ci.select("id", F.col("subject")["id"].alias("patient_id"), dates.partial_date(F.col("effective")["dateTime"]).alias("date"))
    rows = rows.join(known, rows["patient_id"] == known["_pid"], "left_semi")
    seq = sequence_within(
        rows,
        "patient_id",
        order=[F.col("date").isNull(), F.col("date"), F.col("id")],
        buckets=[F.col("date").isNull(), F.col("date"), _id_prefix()],
        carry=["id", "date"],
    )
    return seq.select(
        "id",
        "patient_id",
        "date",
        "seq",
        F.col("previous_id"),
        F.datediff("date", "previous_date").cast("int").alias("days_since_previous"),
    )


def first_positive_phenotype(tables: ResourceTables) -> DataFrame:
    """``patient_id, code, first_date, observations`` per known patient and positive code."""
    obs = latest_per_id(tables.observation.select("id", "meta", "status", "subject", "value", "interpretation", "effective"), copies=True)
    obs = obs.where(~F.coalesce(F.col("status").isin(IGNORED_STATUSES), F.lit(False)))
    obs = obs.where(fhir.first_interpretation_code("interpretation") == POSITIVE)
    rows = obs.select(
        "id",
        F.col("subject")["id"].alias("patient_id"),
        dates.partial_date(F.col("effective")["dateTime"]).alias("date"),
        F.array_distinct(F.col("value")["CodeableConcept"]["coding"]["code"]).alias("codes"),
    ).select("id", "patient_id", "date", F.explode("codes").alias("code"))
    rows = rows.where(F.col("code").isNotNull())
    known = _patient_ids(tables)
    rows = rows.join(known, rows["patient_id"] == known["_pid"], "left_semi")
    return rows.groupBy("patient_id", "code").agg(
        F.min("date").alias("first_date"), F.count(F.lit(1)).cast("bigint").alias("observations")
    )


def monthly_observation_counts(tables: ResourceTables) -> DataFrame:
    """``month, status, observations``: observations per ``YYYY-MM`` of their effective date and status."""
    obs = latest_per_id(tables.observation.select("id", "meta", "status", "effective"), copies=True)
    t = F.col("effective")["dateTime"]
    month = F.when(t.rlike(r"^\d{4}-\d{2}"), F.substring(t, 1, 7))
    return obs.groupBy(month.alias("month"), "status").agg(F.count(F.lit(1)).cast("bigint").alias("observations"))


def request_turnaround(tables: ResourceTables) -> DataFrame:
    """``id, authored_on, first_received, turnaround_hours`` per service request."""
    sr = latest_per_id(tables.service_request.select("id", "meta", "authoredOn"), copies=True).select(
        "id", dates.instant("authoredOn").alias("authored_on")
    )
    sp = latest_per_id(tables.specimen.select("id", "meta", "request", "receivedTime"), copies=True)
    received = (
        sp.select(dates.instant("receivedTime").alias("_t"), F.explode(F.array_distinct(F.col("request")["id"])).alias("_rid"))
        .where(F.col("_rid").isNotNull())
        .groupBy("_rid")
        .agg(F.min("_t").alias("first_received"))
    )
    out = sr.join(received, sr["id"] == received["_rid"], "left")
    hours = (F.unix_micros("first_received") - F.unix_micros("authored_on")) / F.lit(3_600_000_000.0)
    return out.select("id", "authored_on", "first_received", hours.alias("turnaround_hours"))


def late_updates(tables: ResourceTables, min_days: float = 30.0) -> DataFrame:
    """``id, effective_at, last_updated, delay_days``: observations updated more than ``min_days`` after their effective instant."""
    obs = latest_per_id(tables.observation.select("id", "meta", "effective"), copies=True)
    rows = obs.select(
        "id",
        dates.instant(F.col("effective")["dateTime"]).alias("effective_at"),
        F.col("meta")["lastUpdated"].alias("last_updated"),
    )
    delay = (F.unix_micros("last_updated") - F.unix_micros("effective_at")) / F.lit(86_400_000_000.0)
    return rows.withColumn("delay_days", delay).where(F.col("delay_days") > min_days)


# Dated events of a patient timeline: table, patient reference, date text.
TIMELINE_SOURCES = [
    ("observation", "subject", lambda: F.col("effective")["dateTime"]),
    ("clinical_impression", "subject", lambda: F.col("effective")["dateTime"]),
    ("service_request", "subject", lambda: F.col("authoredOn")),
    ("specimen", "subject", lambda: F.col("receivedTime")),
    ("family_history", "patient", lambda: F.col("date")),
]


def patient_timeline(tables: ResourceTables) -> DataFrame:
    """``patient_id, kind, id, date, seq``: each known patient's dated records in one ordered list."""
    events = None
    for name, ref, when in TIMELINE_SOURCES:
        part = latest_per_id(tables.table(name), copies=True).select(
            F.col(ref)["id"].alias("patient_id"), F.lit(name).alias("kind"), "id", dates.partial_date(when()).alias("date")
        )
        events = part if events is None else events.unionByName(part)
    events = events.where(F.col("date").isNotNull())
    known = _patient_ids(tables)
    events = events.join(known, events["patient_id"] == known["_pid"], "left_semi")
    seq = sequence_within(
        events,
        "patient_id",
        order=[F.col("date"), F.col("kind"), F.col("id")],
        buckets=[F.col("date"), F.col("kind"), _id_prefix()],
        carry=["id"],
    )
    return seq.select("patient_id", "kind", "id", "date", "seq")


def age_at_consultation(tables: ResourceTables) -> DataFrame:
    """``id, computed_age, recorded_age, mismatch`` per consultation of a patient with a full birth date."""
    ci = R.impressions(tables.clinical_impression).select(
        "id",
        F.col("subject")["id"].alias("_pid"),
        dates.partial_date(F.col("ci_consultation_date")["dateTime"]).alias("_date"),
        F.col("runtimePatientAge").alias("recorded_age"),
    )
    pt = latest_per_id(tables.patient).select("id", "meta", "birthDate").select(
        F.col("id").alias("_patient"), F.col("birthDate")
    ).where(F.col("birthDate").rlike(r"^\d{4}-\d{2}-\d{2}$"))
    pt = pt.select("_patient", F.try_to_date("birthDate", "yyyy-MM-dd").alias("_birth")).where(F.col("_birth").isNotNull())
    joined = ci.where(F.col("_date").isNotNull()).join(pt, F.col("_pid") == F.col("_patient"), "inner")
    computed = dates.whole_years_between(F.col("_birth"), F.col("_date"))
    return joined.select(
        "id",
        computed.alias("computed_age"),
        "recorded_age",
        F.coalesce(F.abs(F.col("recorded_age") - computed) > 1, F.lit(False)).alias("mismatch"),
    )


def name_keys(tables: ResourceTables) -> DataFrame:
    """``id, family_key, given_key, birthDate`` of each patient, names normalized for matching."""
    p = latest_per_id(tables.patient).select("id", "meta", "name", "birthDate")
    first = F.get("name", 0)
    return p.select(
        "id",
        text.normalize_name(first["family"]).alias("family_key"),
        text.normalize_name(F.get(first["given"], 0)).alias("given_key"),
        "birthDate",
    )


def patient_name_search_keys(tables: ResourceTables) -> DataFrame:
    """``id, family_key, given_key``: accent- and case-insensitive name keys per patient."""
    return name_keys(tables).select("id", "family_key", "given_key")


def matching_keys(tables: ResourceTables) -> DataFrame:
    """``id, family_key, given_key, birthDate`` of the patients who have all three, the date in full."""
    return name_keys(tables).where(
        F.col("family_key").isNotNull() & F.col("given_key").isNotNull() & F.col("birthDate").rlike(r"^\d{4}-\d{2}-\d{2}$")
    )


def patient_record_linkage(tables: ResourceTables) -> DataFrame:
    """``id_a, id_b``: pairs of patient records with equal normalized names and full birth date.

    Records are blocked on the three keys; only records sharing all of them
    meet in the equi-join, and each pair is reported once (``id_a < id_b``).
    """
    keys = matching_keys(tables)
    a = keys.select(F.col("id").alias("id_a"), "family_key", "given_key", "birthDate")
    b = keys.select(F.col("id").alias("id_b"), "family_key", "given_key", "birthDate")
    return a.join(b, ["family_key", "given_key", "birthDate"], "inner").where(F.col("id_a") < F.col("id_b")).select("id_a", "id_b")
