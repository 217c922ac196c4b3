"""Projections and enrichment joins of the resource tables.

Projections reduce each table to one row per id (see ``latest_per_id``) and
to the columns the patient documents carry, with FHIR lists turned into
typed values. Enrichment joins attach the practitioner directory (role,
practitioner and organization) and resolve references between resources.

The joins are inner joins, as the documents require: a record whose
reference is null or dangling is dropped, and that cascades (an unknown
organization removes the role, the consultations it assessed and the
requests that point to those consultations). ``dropped_by_joins`` in
``chartfold.plans.quality`` reports those losses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartfold.functions import fhir, paths
from chartfold.operators.dedup import latest_per_id
from chartfold.operators.nesting import broadcast_if_small

# Largest directory (roles joined to practitioners and organizations) that is
# broadcast to the joins with observations, consultations and requests.
DIRECTORY_BROADCAST_ROWS = 100_000


def organizations(organization: DataFrame) -> DataFrame:
    """``id, name, alias``: one row per organization, ``alias`` its first alias."""
    return latest_per_id(organization, copies=True).select("id", "name", F.get("alias", 0).alias("alias"))


def practitioners(practitioner: DataFrame) -> DataFrame:
    """``id, name, identifier``: one row per practitioner with its identifier map."""
    return latest_per_id(practitioner, copies=True).select("id", "name", fhir.identifier_map("identifier").alias("identifier"))


def practitioner_roles(practitioner_role: DataFrame) -> DataFrame:
    """``id, practitioner, org_id``: one row per role, inactive roles included."""
    return latest_per_id(practitioner_role, copies=True).select(
        "id", "practitioner", F.col("organization")["id"].alias("org_id")
    )


PATIENT_COLUMNS = [
    "id",
    "active",
    "gender",
    "birthDate",
    "name",
    "generalPractitioner",
    "managingOrganization",
    "identifier",
    "link",
    "familyId",
    "ethnicity",
    "familyComposition",
    "isProband",
    "status",
]


def patient_fields(patient: DataFrame) -> DataFrame:
    """The patient projection of rows that are already one per id."""
    return patient.select(
        "id",
        "active",
        "gender",
        "birthDate",
        "name",
        "generalPractitioner",
        "managingOrganization",
        fhir.identifier_map("identifier").alias("identifier"),
        fhir.family_links("link").alias("link"),
        *fhir.extension_values("extension"),
    )


def patients(patient: DataFrame) -> DataFrame:
    """One row per patient: copied fields, identifier map, family links and the five family values."""
    return patient_fields(latest_per_id(patient))


def observations(observation: DataFrame) -> DataFrame:
    """One row per observation with phenotypes, interpretation code and first performer."""
    return latest_per_id(observation, copies=True).select(
        "id",
        "status",
        "code",
        "subject",
        "effective",
        fhir.phenotypes(F.col("value")["CodeableConcept"]["coding"]).alias("phenotype"),
        "note",
        fhir.first_interpretation_code("interpretation").alias("observed"),
        F.col("id").alias("obs_id"),
        paths.extract_first_path("performer", 0, "id").alias("performer_id"),
    )


def impressions(clinical_impression: DataFrame) -> DataFrame:
    """One row per consultation with its age, assessor role and first investigation's items."""
    return latest_per_id(clinical_impression, copies=True).select(
        "id",
        "subject",
        "status",
        F.col("effective").alias("ci_consultation_date"),
        paths.extract_first_path("extension", 0, "valueAge", "value").alias("runtimePatientAge"),
        F.col("assessor")["id"].alias("assessor_role_id"),
        paths.extract_first_path("investigation", 0, "item").alias("iiu"),
    )


def family_histories(family_history: DataFrame) -> DataFrame:
    """One row per family history, keyed ``fmh_id`` for nesting under consultations."""
    return latest_per_id(family_history, copies=True).select(
        F.col("id").alias("fmh_id"), "status", "patient", "relationship", "date", "note"
    )


def impression_reference(service_request: DataFrame) -> F.Column:
    """``extension[0].valueReference.reference`` of a service request."""
    return paths.extract_first_path("extension", 0, "valueReference", "reference")


def service_requests(service_request: DataFrame, fixed_width: bool = False) -> DataFrame:
    """One row per service request with the referenced consultation id and requester role.

    ``ci_ref`` is the id after the exact prefix ``ClinicalImpression/``. With
    ``fixed_width`` it is instead up to seven characters from character 20,
    unchecked, which cuts longer ids.
    """
    ref = impression_reference(service_request)
    ci_ref = paths.reference_id_fixed_width(ref) if fixed_width else paths.reference_id(ref)
    return latest_per_id(service_request, copies=True).select(
        "id",
        "status",
        "intent",
        "authoredOn",
        "code",
        "subject",
        "specimen",
        ci_ref.alias("ci_ref"),
        F.col("requester")["id"].alias("requester_role_id"),
    )


def specimen_rows(specimen: DataFrame) -> DataFrame:
    """One row per specimen: request ids, the first container's barcodes and the first parent id."""
    return latest_per_id(specimen, copies=True).select(
        "id",
        "subject",
        "status",
        paths.pluck_array_field("request", "id").alias("request"),
        paths.pluck_array_field(F.get("container", 0)["identifier"], "value").alias("container"),
        "type",
        paths.extract_first_path("parent", 0, "id").alias("parent"),
    )


def split_specimens(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(roots, samples)``: collected specimens (no parent) and derived samples."""
    return rows.where(F.col("parent").isNull()), rows.where(F.col("parent").isNotNull())


def specimen_kinds(rows: DataFrame) -> DataFrame:
    """``id, parent, kind``: every specimen row once, kind ``root`` or ``sample``."""
    return rows.select("id", "parent", F.when(F.col("parent").isNull(), "root").otherwise("sample").alias("kind"))


def practitioner_directory(roles: DataFrame, practitioner_rows: DataFrame, organization_rows: DataFrame) -> DataFrame:
    """One row per role whose practitioner and organization both exist.

    ``role_id, role_org_id`` describe the role; ``id, name, identifier`` the
    practitioner; ``org_name, org_alias, org_id`` the organization.
    """
    r = roles.select(
        F.col("id").alias("role_id"),
        F.col("org_id").alias("role_org_id"),
        F.col("practitioner")["id"].alias("_practitioner_id"),
    )
    with_practitioner = r.join(practitioner_rows, r["_practitioner_id"] == practitioner_rows["id"], "inner").select(
        "role_id", "role_org_id", practitioner_rows["id"], "name", "identifier"
    )
    o = organization_rows.select(
        F.col("name").alias("org_name"), F.col("alias").alias("org_alias"), F.col("id").alias("org_id")
    )
    return with_practitioner.join(o, with_practitioner["role_org_id"] == o["org_id"], "inner").select(
        "role_id", "role_org_id", "id", "name", "identifier", "org_name", "org_alias", "org_id"
    )


def observations_with_performer(observation_rows: DataFrame, directory: DataFrame) -> DataFrame:
    """Observations with each directory row of their performing practitioner.

    The key is the practitioner id, not the role: a performer with k roles
    yields k rows per observation. The directory is broadcast when its size
    is checked to be small, so the heavily skewed performer key never meets a
    shuffle.
    """
    d = broadcast_if_small(
        directory.select(
            F.col("id").alias("perf_id"),
            F.col("name").alias("performer_name"),
            F.col("org_name").alias("performer_org_name"),
        ),
        DIRECTORY_BROADCAST_ROWS,
    )
    return observation_rows.join(d, observation_rows["performer_id"] == d["perf_id"], "inner")


def impressions_with_assessor(impression_rows: DataFrame, directory: DataFrame) -> DataFrame:
    """Consultations with their assessing role's practitioner and organization."""
    d = broadcast_if_small(
        directory.select(
            "role_id",
            F.col("name").alias("assessor_name"),
            F.col("org_name").alias("assessor_org_name"),
            F.col("org_id").alias("assessor_org_id"),
            F.col("id").alias("assessor_id"),
        ),
        DIRECTORY_BROADCAST_ROWS,
    )
    return impression_rows.join(d, impression_rows["assessor_role_id"] == d["role_id"], "inner")


def requests_with_impression(request_rows: DataFrame, assessed: DataFrame) -> DataFrame:
    """Service requests with the status and assessor of the consultation they reference."""
    ci = assessed.select(F.col("status").alias("ci_status"), F.col("id").alias("ci_id"), "assessor_id")
    return request_rows.join(ci, request_rows["ci_ref"] == ci["ci_id"], "inner")


def requests_with_requester(with_impression: DataFrame, directory: DataFrame) -> DataFrame:
    """Requests with their requesting role's practitioner and organization."""
    d = broadcast_if_small(
        directory.select(
            "role_id",
            F.col("name").alias("requester_name"),
            F.col("org_name").alias("requester_org_name"),
            F.col("org_alias").alias("requester_org_alias"),
            F.col("org_id").alias("requester_org_id"),
            F.col("id").alias("requester_id"),
        ),
        DIRECTORY_BROADCAST_ROWS,
    )
    r = with_impression.drop("ci_id", "assessor_id")
    return r.join(d, r["requester_role_id"] == d["role_id"], "inner")


SPECIMEN_FIELDS = ["id", "subject", "status", "request", "container", "type"]


def samples_with_parent(samples: DataFrame, roots: DataFrame) -> DataFrame:
    """Derived samples with ``parent``: the six fields of their root specimen.

    A parent that is not a collected specimen (unknown, or itself a sample)
    gives a struct of nulls.
    """
    p = roots.select(*[F.col(c).alias(f"_p_{c}") for c in SPECIMEN_FIELDS])
    joined = samples.join(p, samples["parent"] == p["_p_id"], "left")
    return joined.select(
        *[samples[c] for c in SPECIMEN_FIELDS],
        F.struct(*[F.col(f"_p_{c}").alias(c) for c in SPECIMEN_FIELDS]).alias("parent"),
    )


def _enrolled_groups(research_study: DataFrame) -> DataFrame:
    return latest_per_id(research_study, copies=True).select(
        F.col("id").alias("study_id"), "title", F.explode(F.col("enrollment")["id"]).alias("group_id")
    )


def _members(patient_group: DataFrame, member: F.Column) -> DataFrame:
    return latest_per_id(patient_group, copies=True).select(F.col("id").alias("_group_id"), F.explode("member").alias("_m")).select(
        "_group_id", member.alias("patient")
    )


def _enrol(research_study: DataFrame, members: DataFrame) -> DataFrame:
    studies = broadcast_if_small(_enrolled_groups(research_study), DIRECTORY_BROADCAST_ROWS)
    return members.join(studies, members["_group_id"] == studies["group_id"], "inner").select(
        F.col("study_id").alias("id"), "title", "patient"
    )


def study_enrollment(research_study: DataFrame, patient_group: DataFrame) -> DataFrame:
    """``id, title, patient``: one row per study, enrolled group and member, repeats kept.

    Group members are exploded first and then meet the (small, size-checked)
    list of study enrolments, so a very large cohort is split across tasks
    with its group row.
    """
    return _enrol(research_study, _members(patient_group, F.col("_m")["entity"]["id"]))


def study_members(research_study: DataFrame, patient_group: DataFrame) -> DataFrame:
    """As :func:`study_enrollment`, with ``patient`` the whole member entry."""
    return _enrol(research_study, _members(patient_group, F.col("_m")))
