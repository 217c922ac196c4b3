"""Runnable jobs: each function takes a Spark session and the folder holding the exports.

Every job opens the resource tables under ``base`` (``<base>/<table>.parquet``)
with their declared schemas and returns a DataFrame; nothing is collected to
the driver. Jobs that write (exports, upserts, quarantine tables, streams)
write below a new folder inside the session's shared checkpoint folder
(``spark.checkpoint.dir``) and return what they wrote, read back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartfold.operators.graph import connected_components, follow_pointers
from chartfold.operators.storage import materialize
from chartfold.plans import analytics as A
from chartfold.plans import changes as C
from chartfold.plans import cohorts
from chartfold.plans import documents as D
from chartfold.plans import export as X
from chartfold.plans import fields as FL
from chartfold.plans import history
from chartfold.plans import packets
from chartfold.plans import parts as PT
from chartfold.plans import persons
from chartfold.plans import quality as Q
from chartfold.plans import resources as R
from chartfold.plans import similarity as SIM
from chartfold.plans import sketches as SK
from chartfold.plans.release import release_documents
from chartfold.plans.sizes import document_sizes
from chartfold.sources import lines as L
from chartfold.sources.tables import ResourceTables
from chartfold.streaming import delta as ST


def _parts(spark: SparkSession, base: str, fixed_width: bool = False) -> D.DocumentParts:
    return D.DocumentParts(ResourceTables(spark, base), fixed_width)


# --- the document job ----------------------------------------------------------------------


def patient_documents(spark: SparkSession, base: str) -> DataFrame:
    """One nested document per patient (the flagship job)."""
    return D.documents_from_parts(_parts(spark, base))


def document_child_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per document, the number of records of each nested kind."""
    return D.document_child_counts(_parts(spark, base))


def largest_documents(spark: SparkSession, base: str) -> DataFrame:
    """The hundred documents with the most nested records."""
    return D.largest_documents(_parts(spark, base))


def flatten_documents(spark: SparkSession, base: str) -> DataFrame:
    """Patient-to-child edges of the documents, with multiplicities."""
    return D.flatten_documents(_parts(spark, base))


def document_sizes_bytes(spark: SparkSession, base: str) -> DataFrame:
    """Length in bytes of each document as JSON, to find those too large for the search index."""
    return document_sizes(_parts(spark, base))


def impression_documents(spark: SparkSession, base: str) -> DataFrame:
    """Consultations with the observations and family histories that they investigated, as JSON."""
    return PT.impression_documents(_parts(spark, base))


def patient_care_team(spark: SparkSession, base: str) -> DataFrame:
    """Patients with their general practitioners' directory rows and their managing organization."""
    return PT.patient_care_team(_parts(spark, base))


def patient_biospecimens(spark: SparkSession, base: str) -> DataFrame:
    """Patients with their derived samples and collected specimens, as JSON."""
    return PT.patient_biospecimens(_parts(spark, base))


def patient_activity(spark: SparkSession, base: str) -> DataFrame:
    """Patients with their consultations, service requests and studies."""
    return PT.patient_activity(_parts(spark, base))


def samples_with_parent(spark: SparkSession, base: str) -> DataFrame:
    """Derived samples with the collected specimen that each was taken from."""
    return PT.samples_with_parent(_parts(spark, base))


def nest_by_membership(spark: SparkSession, base: str) -> DataFrame:
    """Service requests with the specimens that they name."""
    return PT.requests_with_specimens(_parts(spark, base))


def nest_one_where(spark: SparkSession, base: str) -> DataFrame:
    """Patients with the general practitioner's role at their managing organization."""
    return PT.patients_with_home_role(_parts(spark, base))


def person_documents(spark: SparkSession, base: str) -> DataFrame:
    """One document per person, with the records of all their patient ids."""
    return persons.person_documents(_parts(spark, base))


# --- projections and enrichment joins ------------------------------------------------------


def organizations(spark: SparkSession, base: str) -> DataFrame:
    """Organizations with their first alias, one row per id."""
    return _parts(spark, base).organizations


def practitioners(spark: SparkSession, base: str) -> DataFrame:
    """Practitioners with their identifier map, one row per id."""
    return _parts(spark, base).practitioners


def practitioner_roles(spark: SparkSession, base: str) -> DataFrame:
    """Practitioner roles with their practitioner reference and organization id."""
    return _parts(spark, base).practitioner_roles


def patients(spark: SparkSession, base: str) -> DataFrame:
    """Patients with identifier map, family links and family extension values."""
    return _parts(spark, base).patients


def observations(spark: SparkSession, base: str) -> DataFrame:
    """Observations with phenotypes, interpretation code and first performer."""
    return _parts(spark, base).observations


def impressions(spark: SparkSession, base: str) -> DataFrame:
    """Consultations with recorded age, assessor role and first investigation's items."""
    return _parts(spark, base).impressions


def family_histories(spark: SparkSession, base: str) -> DataFrame:
    """Family histories keyed for nesting under consultations."""
    return _parts(spark, base).family_histories


def service_requests(spark: SparkSession, base: str) -> DataFrame:
    """Service requests with the referenced consultation id and requester role."""
    return _parts(spark, base).service_requests


def specimen_rows(spark: SparkSession, base: str) -> DataFrame:
    """Specimens with request ids, first container's barcodes and first parent id."""
    return _parts(spark, base).specimen_rows


def split_specimens(spark: SparkSession, base: str) -> DataFrame:
    """Every specimen once, with its parent and kind (root or sample)."""
    return R.specimen_kinds(_parts(spark, base).specimen_rows)


def practitioner_directory(spark: SparkSession, base: str) -> DataFrame:
    """One directory row per role with its practitioner and organization."""
    return _parts(spark, base).directory


def observations_with_performer(spark: SparkSession, base: str) -> DataFrame:
    """Observations with each directory row of their performing practitioner."""
    return _parts(spark, base).observations_with_performer


def impressions_with_assessor(spark: SparkSession, base: str) -> DataFrame:
    """Consultations with their assessing role's practitioner and organization."""
    return _parts(spark, base).impressions_with_assessor


def requests_with_impression(spark: SparkSession, base: str) -> DataFrame:
    """Service requests with the status and assessor of their consultation."""
    return _parts(spark, base).requests_with_impression


def requests_with_impression_fixed_width(spark: SparkSession, base: str) -> DataFrame:
    """Requests joined to consultations with the seven-character fixed-width reference."""
    return _parts(spark, base, fixed_width=True).requests_with_impression


def requests_with_requester(spark: SparkSession, base: str) -> DataFrame:
    """Service requests with their requesting role's practitioner and organization."""
    return _parts(spark, base).requests_with_requester


def study_enrollment(spark: SparkSession, base: str) -> DataFrame:
    """Patients each research study enrols through its groups, repeats kept."""
    t = ResourceTables(spark, base)
    return R.study_enrollment(t.research_study, t.patient_group)


def study_members(spark: SparkSession, base: str) -> DataFrame:
    """Study enrolment keeping each group's whole member entry."""
    t = ResourceTables(spark, base)
    return R.study_members(t.research_study, t.patient_group)


# --- nested-field functions on whole tables ------------------------------------------------


def nest_many(spark: SparkSession, base: str) -> DataFrame:
    """Organizations with the list of their practitioner roles."""
    return FL.organizations_with_roles(ResourceTables(spark, base))


def nest_one(spark: SparkSession, base: str) -> DataFrame:
    """Patients with their managing organization as a struct."""
    return FL.patients_with_organization(ResourceTables(spark, base))


def extract_first_path(spark: SparkSession, base: str) -> DataFrame:
    """First investigation item, first investigation code and recorded age of each consultation."""
    return FL.first_paths(ResourceTables(spark, base))


def pluck_array_field(spark: SparkSession, base: str) -> DataFrame:
    """Member entity ids of each patient group, in order."""
    return FL.group_member_ids(ResourceTables(spark, base))


def reference_id(spark: SparkSession, base: str) -> DataFrame:
    """Consultation id of each request's literal reference, whole-id and fixed-width."""
    return FL.request_references(ResourceTables(spark, base))


def explode_references(spark: SparkSession, base: str) -> DataFrame:
    """One edge per element of each specimen's request list."""
    return FL.specimen_requests(ResourceTables(spark, base))


def identifier_map(spark: SparkSession, base: str) -> DataFrame:
    """Identifier maps of patients and practitioners."""
    return FL.identifier_maps(ResourceTables(spark, base))


def extension_values(spark: SparkSession, base: str) -> DataFrame:
    """Family extension values of each patient."""
    return FL.patient_extension_values(ResourceTables(spark, base))


def family_links(spark: SparkSession, base: str) -> DataFrame:
    """Links to relatives of each patient as relationship and id pairs."""
    return FL.patient_family_links(ResourceTables(spark, base))


def phenotypes(spark: SparkSession, base: str) -> DataFrame:
    """Phenotype code and display pairs of each observation."""
    return FL.observation_phenotypes(ResourceTables(spark, base))


def drop_nested_column(spark: SparkSession, base: str) -> DataFrame:
    """Observations without the ``display`` of each ``code.coding`` entry."""
    return FL.observations_without(ResourceTables(spark, base), "code.coding.display")


# --- data quality --------------------------------------------------------------------------


def orphan_resources(spark: SparkSession, base: str) -> DataFrame:
    """Patient-owned records whose patient is missing or unknown."""
    return Q.orphan_resources(ResourceTables(spark, base))


def dropped_by_joins(spark: SparkSession, base: str) -> DataFrame:
    """Rows in, matched and out of each inner join of the document job."""
    return Q.dropped_by_joins(ResourceTables(spark, base))


def dangling_references(spark: SparkSession, base: str) -> DataFrame:
    """References per path, and how many name no existing resource."""
    return Q.dangling_references(ResourceTables(spark, base))


def duplicate_resources(spark: SparkSession, base: str) -> DataFrame:
    """Resource ids stored more than once, with their distinct copies and top version."""
    return Q.duplicate_resources(ResourceTables(spark, base))


def conflicting_identifiers(spark: SparkSession, base: str) -> DataFrame:
    """Identifier values held by more than one patient."""
    return Q.conflicting_identifiers(ResourceTables(spark, base))


def duplicate_container_barcodes(spark: SparkSession, base: str) -> DataFrame:
    """Normalized container barcodes found on more than one specimen."""
    return Q.duplicate_container_barcodes(ResourceTables(spark, base))


def invalid_field_values(spark: SparkSession, base: str) -> DataFrame:
    """Coded and dated values that break their rule."""
    return Q.invalid_field_values(ResourceTables(spark, base))


def scan_projected(spark: SparkSession, base: str) -> DataFrame:
    """Rows, distinct ids, repeated rows and empty ids of each resource table."""
    return Q.scan_projected(ResourceTables(spark, base))


# --- analytics -----------------------------------------------------------------------------


def practitioner_workload(spark: SparkSession, base: str) -> DataFrame:
    """Observations performed and consultations and requests handled per practitioner."""
    return A.practitioner_workload(ResourceTables(spark, base))


def organization_activity(spark: SparkSession, base: str) -> DataFrame:
    """Managed patients, roles, consultations and requests per organization."""
    return A.organization_activity(ResourceTables(spark, base))


def study_cohort_sizes(spark: SparkSession, base: str) -> DataFrame:
    """Enrolments, known patients and unknown members per research study."""
    return A.study_cohort_sizes(ResourceTables(spark, base))


def family_pedigrees(spark: SparkSession, base: str) -> DataFrame:
    """Members, probands and composition consistency per family id."""
    return A.family_pedigrees(ResourceTables(spark, base))


def phenotype_frequencies(spark: SparkSession, base: str) -> DataFrame:
    """Carrying observations and positive patients per phenotype code."""
    return A.phenotype_frequencies(ResourceTables(spark, base))


def phenotype_cooccurrence(spark: SparkSession, base: str) -> DataFrame:
    """Patients sharing each pair of positive phenotype codes (at least five)."""
    return A.phenotype_cooccurrence(ResourceTables(spark, base))


def trio_readiness(spark: SparkSession, base: str) -> DataFrame:
    """Probands with their parents and whether all three have an available specimen."""
    return cohorts.trio_readiness(_parts(spark, base))


def study_phenotype_enrichment(spark: SparkSession, base: str) -> DataFrame:
    """Phenotypes of each study's cohort and whether they are more common there than among all patients."""
    return cohorts.study_phenotype_enrichment(_parts(spark, base))


def consultation_sequence(spark: SparkSession, base: str) -> DataFrame:
    """Each patient's consultations in date order with the gap since the previous one."""
    return A.consultation_sequence(ResourceTables(spark, base))


def first_positive_phenotype(spark: SparkSession, base: str) -> DataFrame:
    """First date each patient was observed positive for each code."""
    return A.first_positive_phenotype(ResourceTables(spark, base))


def monthly_observation_counts(spark: SparkSession, base: str) -> DataFrame:
    """Observations per month of effective date and status."""
    return A.monthly_observation_counts(ResourceTables(spark, base))


def request_turnaround(spark: SparkSession, base: str) -> DataFrame:
    """Hours from ordering each service request to its first received specimen."""
    return A.request_turnaround(ResourceTables(spark, base))


def late_updates(spark: SparkSession, base: str) -> DataFrame:
    """Observations updated more than thirty days after their effective time."""
    return A.late_updates(ResourceTables(spark, base))


def patient_timeline(spark: SparkSession, base: str) -> DataFrame:
    """Each patient's dated records of all kinds in one ordered sequence."""
    return A.patient_timeline(ResourceTables(spark, base))


def age_at_consultation(spark: SparkSession, base: str) -> DataFrame:
    """Recorded age at each consultation against the age implied by birth date."""
    return A.age_at_consultation(ResourceTables(spark, base))


def patient_name_search_keys(spark: SparkSession, base: str) -> DataFrame:
    """Accent- and case-insensitive family and given name keys per patient."""
    return A.patient_name_search_keys(ResourceTables(spark, base))


def patient_record_linkage(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of patient records with equal name keys and full birth date."""
    return A.patient_record_linkage(ResourceTables(spark, base))


def person_index(spark: SparkSession, base: str) -> DataFrame:
    """The person each patient record belongs to, by shared identifiers or equal name and birth date."""
    return persons.person_index(ResourceTables(spark, base))


def patient_history(spark: SparkSession, base: str) -> DataFrame:
    """Every version of each patient, from the table and the delta, with the period in which it was current."""
    t = ResourceTables(spark, base)
    return history.patient_history(t.patient, L.parsed_resources(L.loaded_lines(t.export_lines), "pt"))


def family_link_components(spark: SparkSession, base: str) -> DataFrame:
    """Patients grouped into families by following links to relatives transitively."""
    t = ResourceTables(spark, base)
    pts = R.patients(t.patient)
    edges = pts.select(F.col("id").alias("src"), F.explode(F.col("link")["id"]).alias("dst"))
    comp = connected_components(pts.select("id"), edges)
    sizes = comp.groupBy(F.col("component").alias("_c")).agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, comp["component"] == sizes["_c"], "inner").select("id", "component", F.col("size").cast("bigint"))


def specimen_lineage(spark: SparkSession, base: str) -> DataFrame:
    """Each specimen's chain of parents resolved to its collected root."""
    rows = _parts(spark, base).specimen_rows
    chains = follow_pointers(rows.select("id", F.col("parent").alias("next")))
    return chains.select(
        "id",
        F.when(F.col("state") == "end", F.col("last")).alias("root_id"),
        F.when(F.col("state") != "cycle", F.col("steps")).cast("int").alias("depth"),
        F.when(F.col("state") == "end", F.lit("ok")).when(F.col("state") == "unknown", F.lit("unknown_parent")).otherwise(F.lit("cycle")).alias("status"),
    )


def similar_patients_by_phenotype(spark: SparkSession, base: str) -> DataFrame:
    """Each patient's five most similar patients by positive phenotype sets (exact)."""
    return SIM.top_similar_patients(A.positive_codes(ResourceTables(spark, base)), k=5)


def approx_similar_patients(spark: SparkSession, base: str) -> DataFrame:
    """Patient pairs whose positive phenotype sets have similarity at least 0.5."""
    return SIM.similar_pairs(A.positive_codes(ResourceTables(spark, base)), min_similarity=0.5)


def approx_distinct_patients_per_phenotype(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct positive patients per phenotype code (HyperLogLog)."""
    return SK.distinct_patients_per_code(ResourceTables(spark, base))


def approx_observation_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Quantiles of observations per patient from a KLL sketch, with exact max and count."""
    return SK.observation_count_quantiles(ResourceTables(spark, base))


def approx_top_phenotypes(spark: SparkSession, base: str) -> DataFrame:
    """The twenty phenotype codes carried by the most observations."""
    return SK.top_phenotypes(ResourceTables(spark, base), k=20)


# --- raw delta lines -----------------------------------------------------------------------


def scan_ndjson(spark: SparkSession, base: str) -> DataFrame:
    """Every non-empty delta line parsed under its resource schema, bad lines kept visible."""
    return L.scan_lines(ResourceTables(spark, base).export_lines)


def quarantine_bad_lines(spark: SparkSession, base: str) -> DataFrame:
    """Route rejected delta lines to a quarantine table and accepted ones to parsed tables.

    Writes ``quarantine`` and ``accepted/<file>`` below a new run folder and
    returns the quarantine table.
    """
    out = X.run_folder(spark, "quarantine")
    routed = L.route_lines(ResourceTables(spark, base).export_lines)
    routed.where(F.col("reason").isNotNull()).select("line_id", "resource_file", "reason", "line").write.parquet(
        os.path.join(out, "quarantine")
    )
    accepted = routed.where(F.col("reason").isNull())
    for name in ("pt", "obs"):
        L.parsed_resources(accepted, name).write.parquet(os.path.join(out, "accepted", name))
    return spark.read.parquet(os.path.join(out, "quarantine"))


# --- exports -------------------------------------------------------------------------------


def export_search_documents(spark: SparkSession, base: str) -> DataFrame:
    """Build the documents, write them as bulk-load files and return the records."""
    records = materialize(X.bulk_records(patient_documents(spark, base)))
    X.write_bulk_files(records, os.path.join(X.run_folder(spark, "bulk"), "documents"))
    return records


def documents_from_dump_folder(spark: SparkSession, dump: str) -> DataFrame:
    """The whole job from a server's dump folder: bulk files are written, and each document is returned with its nested records counted.

    The folder must hold all eleven line-delimited files under the names in
    ``sources.tables.DUMP_NAMES``; a missing one fails the job.
    """
    docs = D.documents_from_parts(D.DocumentParts(ResourceTables(spark, dump, fmt="json")))
    stored = materialize(X.bulk_records(docs, also=[D.nested_records().alias("nested")]))
    X.write_bulk_files(stored, os.path.join(X.run_folder(spark, "bulk"), "documents"))
    return stored.select(F.col("doc_id").alias("id"), "document", "nested")


def phenotype_packets(spark: SparkSession, base: str) -> DataFrame:
    """Every patient's case as a Phenopacket; the packets are written as line-delimited JSON, one per patient."""
    stored = materialize(packets.phenotype_packets(_parts(spark, base)))
    stored.select("packet").write.text(os.path.join(X.run_folder(spark, "packets"), "packets"))
    return stored


def resume_document_export(spark: SparkSession, base: str, buckets: int = 8) -> DataFrame:
    """Export in two runs (the first stops half-way) and count the records per document id."""
    out = X.run_folder(spark, "export")
    records = X.bulk_records(patient_documents(spark, base))
    X.export_resumable(spark, records, out, buckets=buckets, max_buckets=buckets // 2)
    paths = X.export_resumable(spark, records, out, buckets=buckets)
    actions = X.read_bulk_actions(spark, paths)
    return actions.groupBy("doc_id").agg(F.count(F.lit(1)).alias("copies"))


def upsert_documents(spark: SparkSession, base: str) -> DataFrame:
    """Merge the delta's patient resources into the document store, written to a new location."""
    parts = _parts(spark, base)
    out = X.run_folder(spark, "store")
    existing = X.write_store(X.document_store(parts), os.path.join(out, "v0"))
    incoming = X.latest_delta_patients(parts.tables.export_lines)
    merged = X.write_store(X.upsert_documents(existing, parts, incoming), os.path.join(out, "v1"))
    return merged.select("id", "version_id", "active", "gender", "from_delta")


def deidentified_documents(spark: SparkSession, base: str) -> DataFrame:
    """The documents without direct identifiers; the crosswalk to their pseudonyms is written apart."""
    stored = materialize(patient_documents(spark, base))
    return release_documents(stored, X.run_folder(spark, "released"), X.run_folder(spark, "crosswalk"))


def document_changes(spark: SparkSession, base: str) -> DataFrame:
    """The documents that the delta's patients change, and in which columns; these alone are written as bulk files."""
    parts = _parts(spark, base)
    changes, documents = C.changed_by_patients(parts, parts.tables.export_lines)
    X.write_bulk_files(X.bulk_records(documents), os.path.join(X.run_folder(spark, "changes"), "documents"))
    return changes


REFRESH_SINCE = "2021-07-01T00:00:00Z"


def refresh_from_resource_delta(spark: SparkSession, base: str, since: str = REFRESH_SINCE) -> DataFrame:
    """The documents changed by resources of any kind updated since ``since``; these alone are written as bulk files."""
    changes, documents = C.changed_by_resources(*C.updated_since(ResourceTables(spark, base), since))
    X.write_bulk_files(X.bulk_records(documents), os.path.join(X.run_folder(spark, "changes"), "documents"))
    return changes


def incremental_document_refresh(spark: SparkSession, base: str, since: str = REFRESH_SINCE) -> DataFrame:
    """Rebuild only the documents touched since ``since`` and upsert them into the store."""
    parts = _parts(spark, base)
    out = X.run_folder(spark, "refresh")
    existing = X.write_store(X.document_store(parts), os.path.join(out, "v0"))
    touched = X.touched_patients(parts, since)
    X.write_store(X.refresh_documents(existing, parts, touched), os.path.join(out, "v1"))
    return touched


# --- streams -------------------------------------------------------------------------------


def _stream_folders(spark: SparkSession, name: str) -> tuple[str, str]:
    out = X.run_folder(spark, name)
    return os.path.join(out, "table"), os.path.join(out, "checkpoint")


def stream_export_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Latest version of every resource of the delta stream, as a keyed table."""
    table, ckpt = _stream_folders(spark, "stream-upsert")
    return ST.stream_export_upsert(spark, base, table, ckpt)


def stream_hourly_line_counts(spark: SparkSession, base: str) -> DataFrame:
    """Delta lines per hour of receipt, lines later than a one-day watermark dropped."""
    table, ckpt = _stream_folders(spark, "stream-hourly")
    return ST.stream_hourly_line_counts(spark, base, table, ckpt)


def stream_new_observations_per_patient(spark: SparkSession, base: str) -> DataFrame:
    """Running count of distinct new observations per subject from the delta stream."""
    table, ckpt = _stream_folders(spark, "stream-observations")
    return ST.stream_new_observations_per_patient(spark, base, table, ckpt)


def stream_document_refresh(spark: SparkSession, base: str) -> DataFrame:
    """The patient document store kept current as delta patient lines stream in."""
    table, ckpt = _stream_folders(spark, "stream-documents")
    current = ST.stream_document_refresh(spark, base, _parts(spark, base), table, ckpt)
    return current.select("id", "version_id", "active", "gender", "from_delta")
