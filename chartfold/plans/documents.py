"""Patient documents: one nested, search-ready record per patient.

The document is the patient projection plus seven nested relations:
``practitioners`` (general practitioners' directory rows), ``samples`` and
``specimens``, ``clinicalImpressions`` (each with its ``observations`` and
``familyMemberHistory``), ``organization``, ``serviceRequests`` and
``studies``.

Plan shape: every child relation is first grouped by its patient id into an
ordered list (partial aggregation before the shuffle), and the patient rows
then meet one list per relation through equi-joins on the same key. All of
those joins share the hash partitioning of the patient id, so the patient
side is shuffled once and the growing patient row never goes through an
aggregate. A patient's records must still fit in one row, which is inherent
to one document per patient.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartfold.operators.storage import ensure_checkpoint_dir
from chartfold.operators.nesting import (
    broadcast_if_small,
    nest_by_membership,
    nest_many,
    nest_one,
)
from chartfold.plans import resources as R
from chartfold.sources.tables import ResourceTables

DOCUMENT_COLUMNS = R.PATIENT_COLUMNS + [
    "practitioners",
    "samples",
    "specimens",
    "clinicalImpressions",
    "organization",
    "serviceRequests",
    "studies",
]


@dataclass
class DocumentParts:
    """The projections and enriched relations a patient document is built from.

    Each attribute is a lazily defined DataFrame; the same instance hands out
    the same DataFrame, so a relation used by several later steps is one node
    in the plan.
    """

    tables: ResourceTables
    fixed_width: bool = False

    @cached_property
    def organizations(self) -> DataFrame:
        return R.organizations(self.tables.organization)

    @cached_property
    def practitioners(self) -> DataFrame:
        return R.practitioners(self.tables.practitioner)

    @cached_property
    def practitioner_roles(self) -> DataFrame:
        return R.practitioner_roles(self.tables.practitioner_role)

    @cached_property
    def directory(self) -> DataFrame:
        """The directory, materialized once: it is small, checked before each broadcast and used by five joins."""
        ensure_checkpoint_dir(self.tables.spark)
        return R.practitioner_directory(self.practitioner_roles, self.practitioners, self.organizations).checkpoint()

    @cached_property
    def patients(self) -> DataFrame:
        return R.patients(self.tables.patient)

    @cached_property
    def observations(self) -> DataFrame:
        return R.observations(self.tables.observation)

    @cached_property
    def observations_with_performer(self) -> DataFrame:
        return R.observations_with_performer(self.observations, self.directory)

    @cached_property
    def impressions(self) -> DataFrame:
        return R.impressions(self.tables.clinical_impression)

    @cached_property
    def impressions_with_assessor(self) -> DataFrame:
        return R.impressions_with_assessor(self.impressions, self.directory)

    @cached_property
    def family_histories(self) -> DataFrame:
        return R.family_histories(self.tables.family_history)

    @cached_property
    def service_requests(self) -> DataFrame:
        return R.service_requests(self.tables.service_request, fixed_width=self.fixed_width)

    @cached_property
    def requests_with_impression(self) -> DataFrame:
        return R.requests_with_impression(self.service_requests, self.impressions_with_assessor)

    @cached_property
    def requests_with_requester(self) -> DataFrame:
        return R.requests_with_requester(self.requests_with_impression, self.directory)

    @cached_property
    def specimen_rows(self) -> DataFrame:
        return R.specimen_rows(self.tables.specimen)

    @cached_property
    def roots(self) -> DataFrame:
        return R.split_specimens(self.specimen_rows)[0]

    @cached_property
    def samples(self) -> DataFrame:
        return R.split_specimens(self.specimen_rows)[1]

    @cached_property
    def samples_with_parent(self) -> DataFrame:
        return R.samples_with_parent(self.samples, self.roots)

    @cached_property
    def study_enrollment(self) -> DataFrame:
        return R.study_enrollment(self.tables.research_study, self.tables.patient_group)

    @cached_property
    def impression_documents(self) -> DataFrame:
        return impression_documents(self.impressions_with_assessor, self.observations_with_performer, self.family_histories)


def impression_documents(assessed: DataFrame, observations: DataFrame, histories: DataFrame) -> DataFrame:
    """Consultations with ``observations`` and ``familyMemberHistory``.

    Both are nested by membership of their id in the consultation's first
    investigation items (``iiu.uri``); the observations' and histories' own
    patient references are not compared.
    """
    with_obs = nest_by_membership(
        assessed, observations, "id", F.col("iiu")["uri"], "obs_id", "observations",
        order_by=["obs_id", "perf_id", "performer_org_name"],
    )
    return nest_by_membership(
        with_obs, histories, "id", F.col("iiu")["uri"], "fmh_id", "familyMemberHistory", order_by=["fmh_id"]
    )


def patient_care_team(patient_rows: DataFrame, directory: DataFrame, organization_rows: DataFrame) -> DataFrame:
    """Patients with ``practitioners`` (directory rows of the roles they list) and ``organization``."""
    with_team = nest_by_membership(
        patient_rows, directory, "id", F.col("generalPractitioner")["id"], "role_id", "practitioners",
        order_by=["role_id"], broadcast_child_rows=R.DIRECTORY_BROADCAST_ROWS,
    )
    return nest_one(
        with_team, broadcast_if_small(organization_rows, R.DIRECTORY_BROADCAST_ROWS),
        F.col("managingOrganization")["id"], "id", "organization",
    )


def patient_biospecimens(patient_rows: DataFrame, samples: DataFrame, roots: DataFrame) -> DataFrame:
    """Patients with ``samples`` and ``specimens``, each by the child's ``subject.id``."""
    with_samples = nest_many(patient_rows, samples, "id", F.col("subject")["id"], "samples", order_by=["id"])
    return nest_many(with_samples, roots, "id", F.col("subject")["id"], "specimens", order_by=["id"])


def patient_activity(
    patient_rows: DataFrame, impression_docs: DataFrame, requests: DataFrame, enrolment: DataFrame
) -> DataFrame:
    """Patients with ``clinicalImpressions``, ``serviceRequests`` (by ``subject.id``) and ``studies``."""
    with_ci = nest_many(
        patient_rows, impression_docs, "id", F.col("subject")["id"], "clinicalImpressions", order_by=["id"]
    )
    with_sr = nest_many(with_ci, requests, "id", F.col("subject")["id"], "serviceRequests", order_by=["id"])
    return nest_many(with_sr, enrolment, "id", "patient", "studies", order_by=["id", "title"])


def documents_from_parts(parts: DocumentParts, patient_rows: DataFrame | None = None) -> DataFrame:
    """Assemble the documents of ``patient_rows`` (default: all patients) from ``parts``."""
    p = parts.patients if patient_rows is None else patient_rows
    team = patient_care_team(p, parts.directory, parts.organizations)
    bio = patient_biospecimens(team, parts.samples_with_parent, parts.roots)
    docs = patient_activity(bio, parts.impression_documents, parts.requests_with_requester, parts.study_enrollment)
    return docs.select(*DOCUMENT_COLUMNS)


def patient_documents(tables: ResourceTables, fixed_width: bool = False) -> DataFrame:
    """One nested document per patient, inactive patients included.

    Children of unknown patients are left out, as are records lost by the
    inner joins through the practitioner directory.
    """
    return documents_from_parts(DocumentParts(tables, fixed_width))


def nested_records() -> Column:
    """How many records a document nests, those of its consultations included and its organization left out."""
    lists = ["practitioners", "samples", "specimens", "clinicalImpressions", "serviceRequests", "studies"]
    investigated = F.transform("clinicalImpressions", lambda c: F.size(c.observations) + F.size(c.familyMemberHistory))
    return sum(map(F.size, lists), F.reduce(investigated, F.lit(0), lambda n, more: n + more)).cast("bigint")


# Relations a document nests, in document order: relation name, list column and child id field.
RELATIONS = [
    ("practitioner", "practitioners", "role_id"),
    ("organization", "organization", "id"),
    ("sample", "samples", "id"),
    ("specimen", "specimens", "id"),
    ("impression", "clinicalImpressions", "id"),
    ("observation", "observations", "obs_id"),
    ("family_history", "familyMemberHistory", "fmh_id"),
    ("request", "serviceRequests", "id"),
    ("study", "studies", "id"),
]


def document_edges(parts: DocumentParts) -> DataFrame:
    """``id, relation, child_id``: one row per nested child of each patient document.

    The edges are derived from the same flat relations the documents are
    built from, without building the nested rows, so sizing and auditing the
    documents never has to hold a whole document in one row. Exploding the
    documents gives exactly these rows.
    """
    pid = parts.patients.select(F.col("id").alias("_pid"))

    def owned(df: DataFrame, patient: F.Column, relation: str, child: str) -> DataFrame:
        e = df.select(patient.alias("id"), F.lit(relation).alias("relation"), F.col(child).alias("child_id"))
        return e.join(pid, e["id"] == pid["_pid"], "left_semi")

    p = parts.patients
    team = p.select("id", F.explode(F.array_distinct(F.col("generalPractitioner")["id"])).alias("_role"))
    d = broadcast_if_small(parts.directory.select("role_id"), R.DIRECTORY_BROADCAST_ROWS)
    practitioners = team.join(d, team["_role"] == d["role_id"], "inner").select(
        "id", F.lit("practitioner").alias("relation"), F.col("role_id").alias("child_id")
    )
    orgs = broadcast_if_small(parts.organizations.select(F.col("id").alias("_org")), R.DIRECTORY_BROADCAST_ROWS)
    organization = p.join(orgs, p["managingOrganization"]["id"] == orgs["_org"], "inner").select(
        "id", F.lit("organization").alias("relation"), F.col("_org").alias("child_id")
    )
    samples = owned(parts.samples_with_parent, F.col("subject")["id"], "sample", "id")
    specimens = owned(parts.roots, F.col("subject")["id"], "specimen", "id")
    assessed = parts.impressions_with_assessor
    impressions = owned(assessed, F.col("subject")["id"], "impression", "id")
    items = assessed.select(
        F.col("subject")["id"].alias("_owner"), F.explode(F.array_distinct(F.col("iiu")["uri"])).alias("_item")
    )
    items = items.join(pid, items["_owner"] == pid["_pid"], "left_semi")
    obs = parts.observations_with_performer.select("obs_id")
    observations = items.join(obs, items["_item"] == obs["obs_id"], "inner").select(
        F.col("_owner").alias("id"), F.lit("observation").alias("relation"), F.col("obs_id").alias("child_id")
    )
    fmh = parts.family_histories.select("fmh_id")
    histories = items.join(fmh, items["_item"] == fmh["fmh_id"], "inner").select(
        F.col("_owner").alias("id"), F.lit("family_history").alias("relation"), F.col("fmh_id").alias("child_id")
    )
    requests = owned(parts.requests_with_requester, F.col("subject")["id"], "request", "id")
    studies = owned(parts.study_enrollment, F.col("patient"), "study", "id")
    out = practitioners
    for e in [organization, samples, specimens, impressions, observations, histories, requests, studies]:
        out = out.unionByName(e)
    return out


def flatten_documents(parts: DocumentParts) -> DataFrame:
    """``id, relation, child_id, copies``: each distinct nested child of each document and how often it occurs."""
    return document_edges(parts).groupBy("id", "relation", "child_id").agg(F.count(F.lit(1)).cast("int").alias("copies"))


# Count columns of document_child_counts, by relation.
COUNT_COLUMNS = [
    ("n_practitioners", "practitioner"),
    ("n_samples", "sample"),
    ("n_specimens", "specimen"),
    ("n_impressions", "impression"),
    ("n_observations", "observation"),
    ("n_family_histories", "family_history"),
    ("n_requests", "request"),
    ("n_studies", "study"),
]


def document_child_counts(parts: DocumentParts) -> DataFrame:
    """Per patient document: the length of each nested list and whether it has an organization.

    Counted from :func:`document_edges` with one partial aggregation, so the
    report sizes documents before (or instead of) building them.
    """
    counts = document_edges(parts).groupBy(F.col("id").alias("_pid")).agg(
        *[F.count(F.when(F.col("relation") == r, 1)).alias(c) for c, r in COUNT_COLUMNS],
        F.count(F.when(F.col("relation") == "organization", 1)).alias("_orgs"),
    )
    p = parts.patients.select("id")
    out = p.join(counts, p["id"] == counts["_pid"], "left")
    return out.select(
        "id",
        F.coalesce(F.col("n_practitioners"), F.lit(0)).cast("int").alias("n_practitioners"),
        (F.coalesce(F.col("_orgs"), F.lit(0)) > 0).alias("has_organization"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("int").alias(c) for c, _ in COUNT_COLUMNS[1:]],
    )


def largest_documents(parts: DocumentParts, n: int = 100) -> DataFrame:
    """``rank, id, total``: the ``n`` documents with the most nested records, ties by smaller id.

    ``total`` sums the eight list lengths. The top ``n`` are taken with a
    global ordering and limit, which Spark plans as a per-partition top-k
    followed by a merge of at most ``n`` rows per partition.
    """
    counts = document_child_counts(parts)
    total = sum((F.col(c) for c, _ in COUNT_COLUMNS), F.lit(0)).cast("bigint")
    top = counts.select("id", total.alias("total")).orderBy(F.col("total").desc(), F.col("id").asc()).limit(n)
    from pyspark.sql import Window

    w = Window.orderBy(F.col("total").desc(), F.col("id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "id", "total")
