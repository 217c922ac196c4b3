"""The parts of a patient document on their own, nested records written as JSON text.

Each function gives one step of the document job with the records it nests, for
checks and for consumers that want only that part. As text, a record keeps the same
shape in every store, whatever fields its kind gains later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartfold.functions.json_text import by_key, json_text
from chartfold.operators import nesting
from chartfold.plans import documents as D
from chartfold.plans import resources as R
from chartfold.plans.documents import DocumentParts


def _as_text(df: DataFrame, *lists: str) -> DataFrame:
    return df.withColumns({c: F.transform(c, json_text) for c in lists})


def _directory(parts: DocumentParts) -> DataFrame:
    """The practitioner directory with identifiers in the order of their codes, so that equal rows have equal texts."""
    return parts.directory.withColumn("identifier", by_key(F.col("identifier")))


def impression_documents(parts: DocumentParts) -> DataFrame:
    """Consultations with the observations and family histories that they investigated."""
    return _as_text(parts.impression_documents, "observations", "familyMemberHistory")


def patient_care_team(parts: DocumentParts) -> DataFrame:
    """Patients with the directory rows of their general practitioners and their managing organization."""
    return _as_text(D.patient_care_team(parts.patients, _directory(parts), parts.organizations), "practitioners")


def patient_biospecimens(parts: DocumentParts) -> DataFrame:
    """Patients with their derived samples and their collected specimens."""
    return _as_text(D.patient_biospecimens(parts.patients, parts.samples_with_parent, parts.roots), "samples", "specimens")


def patient_activity(parts: DocumentParts) -> DataFrame:
    """Patients with their consultations, service requests and studies."""
    rows = D.patient_activity(parts.patients, parts.impression_documents, parts.requests_with_requester, parts.study_enrollment)
    return _as_text(rows, "clinicalImpressions", "serviceRequests")


def documents_as_text(parts: DocumentParts) -> DataFrame:
    """Whole patient documents whose nested records are JSON text, but for studies and the organization."""
    rows = D.patient_care_team(parts.patients, _directory(parts), parts.organizations)
    rows = D.patient_biospecimens(rows, parts.samples_with_parent, parts.roots)
    rows = D.patient_activity(rows, parts.impression_documents, parts.requests_with_requester, parts.study_enrollment)
    return _as_text(rows, "practitioners", "samples", "specimens", "clinicalImpressions", "serviceRequests")


def samples_with_parent(parts: DocumentParts) -> DataFrame:
    """Derived samples with the collected specimen that each was taken from; ``{}`` where that is none."""
    return parts.samples_with_parent.withColumn("parent", json_text(F.col("parent")))


def requests_with_specimens(parts: DocumentParts) -> DataFrame:
    """Service requests with the specimens that they name."""
    rows = nesting.nest_by_membership(
        parts.service_requests, parts.specimen_rows, "id", F.col("specimen")["id"], "id", "specimens", order_by=["id"]
    )
    return _as_text(rows, "specimens")


def patients_with_home_role(parts: DocumentParts) -> DataFrame:
    """Patients with the role of a general practitioner who works at their managing organization, if there is one.

    The condition compares two ids, so Spark joins on these and tests the rest of
    it on the matches only.
    """
    child = nesting.broadcast_if_small(_directory(parts), R.DIRECTORY_BROADCAST_ROWS)
    role = F.col("_child")["v"]
    condition = F.array_contains(F.col("generalPractitioner")["id"], role["role_id"]) & (role["role_org_id"] == F.col("managingOrganization")["id"])
    rows = nesting.nest_one_where(parts.patients, child, condition, "id", "home_role", order_by=["role_id"])
    return rows.withColumn("home_role", json_text(F.col("home_role")))
