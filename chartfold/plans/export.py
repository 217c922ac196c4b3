"""Writing patient documents out: bulk-load files, resumable export, upserts and refreshes.

Search engines load documents in bulk as newline-delimited pairs of an
action line and a document line. :func:`bulk_records` builds those pairs as
columns, :func:`write_bulk_files` writes them as text, one pair per row so
both lines always land in the same file. :func:`export_resumable` stages the
records once and then publishes them bucket by bucket, recording each
committed bucket in a manifest, so a stopped export resumes without writing
any document twice. :func:`upsert_documents` merges a delta of patient
resources into a document store written at a new location, and
:func:`refresh_documents` rebuilds only the documents touched since a cutoff.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from chartfold.functions import paths
from chartfold.operators.dedup import latest_per_id, version_number
from chartfold.operators.storage import ensure_checkpoint_dir
from chartfold.plans import resources as R
from chartfold.plans.documents import DOCUMENT_COLUMNS, DocumentParts, documents_from_parts, impression_documents
from chartfold.sources import lines as L

INDEX = "patient"
STORE_COLUMNS = DOCUMENT_COLUMNS + ["version_id", "from_delta"]


def _checked_id(doc_id: Column) -> Column:
    return F.when(doc_id.isNull(), F.raise_error(F.lit("patient document without id"))).otherwise(doc_id)


def bulk_records(docs: DataFrame, index: str = INDEX, mapping_type: str | None = None, also: Sequence[Column] = ()) -> DataFrame:
    """``doc_id, action, document``: one bulk-load record per document.

    ``action`` is ``{"index":{"_index":<index>,"_id":<doc_id>}}`` (plus
    ``_type`` when a mapping type is given, for older engines); ``document``
    is the whole row as one JSON object, null fields omitted. A document
    with a null id fails the job when the records are computed. ``also`` gives
    further columns, computed from those of the document.
    """
    doc_id = _checked_id(F.col("id"))
    target = [F.lit(index).alias("_index")]
    if mapping_type:
        target.append(F.lit(mapping_type).alias("_type"))
    target.append(doc_id.alias("_id"))
    action = F.to_json(F.struct(F.struct(*target).alias("index")))
    document = F.to_json(F.struct(*[F.col(c) for c in docs.columns]))
    return docs.select(doc_id.alias("doc_id"), action.alias("action"), document.alias("document"), *also)


def write_bulk_files(records: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write records as newline-delimited bulk files: the action line, then the document line."""
    records.select(F.concat_ws("\n", "action", "document").alias("value")).write.mode(mode).text(path)


def write_index(
    docs: DataFrame,
    index: str = INDEX,
    options: dict[str, str] | None = None,
    mapping_type: str | None = None,
) -> None:
    """Write documents straight into a search index through the Elasticsearch Spark connector.

    Needs the connector on the classpath; ``options`` carries its settings
    (``es.nodes``, ``es.port``, ...). Each document is keyed by its ``id`` so
    a re-run replaces documents instead of adding copies; a null id fails the
    job first. Without the connector use :func:`write_bulk_files`.
    """
    resource = f"{index}/{mapping_type}" if mapping_type else index
    checked = docs.withColumn("id", _checked_id(F.col("id")))
    (
        checked.write.format("org.elasticsearch.spark.sql")
        .options(**(options or {}))
        .option("es.mapping.id", "id")
        .option("es.write.operation", "index")
        .mode("append")
        .save(resource)
    )


def read_bulk_actions(spark: SparkSession, paths_: list[str]) -> DataFrame:
    """``doc_id, action``: the action lines of bulk files, with the document id they announce.

    Bulk files alternate action and document lines; action lines are the
    ones whose JSON has an ``index`` object, so every line can be classified
    on its own, whatever way the files are split.
    """
    if not paths_:
        return spark.createDataFrame([], "doc_id string, action string")
    action_schema = "struct<index:struct<_index:string,_id:string>>"
    lines = spark.read.text(paths_)
    parsed = lines.select(F.col("value").alias("action"), F.from_json("value", action_schema)["index"].alias("i"))
    return parsed.where(F.col("i").isNotNull() & F.col("i")["_index"].isNotNull()).select(
        F.col("i")["_id"].alias("doc_id"), "action"
    )


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a job, under the session's shared checkpoint folder."""
    base = ensure_checkpoint_dir(spark)
    return os.path.join(base, f"{name}-{uuid.uuid4().hex}")


def _manifest(spark: SparkSession, out_dir: str) -> dict[int, str]:
    """Committed bucket -> the folder holding its committed attempt (at most a few rows)."""
    try:
        rows = spark.read.parquet(os.path.join(out_dir, "_manifest")).groupBy("bucket").agg(F.min("path").alias("path")).collect()
    except AnalysisException:
        return {}
    return {r["bucket"]: r["path"] for r in rows}


def _commit(spark: SparkSession, out_dir: str, bucket: int, path: str) -> None:
    spark.createDataFrame([(bucket, path)], "bucket int, path string").coalesce(1).write.mode("append").parquet(
        os.path.join(out_dir, "_manifest")
    )


def _attempt() -> str:
    return f"attempt={uuid.uuid4().hex}"


STAGED = -1


def export_resumable(
    spark: SparkSession,
    records: DataFrame,
    out_dir: str,
    buckets: int = 16,
    max_buckets: int | None = None,
) -> list[str]:
    """Write bulk records to ``out_dir`` so that a stopped run can be restarted safely.

    The records are first staged as Parquet, partitioned into ``buckets`` by
    a hash of the document id; then each bucket is written as bulk files to
    ``out_dir/bucket=<b>`` and recorded in a manifest (``out_dir/_manifest``).
    Every attempt writes into a new folder of its own, so nothing is ever
    overwritten or deleted. A restart skips the staging and every bucket the
    manifest lists and writes interrupted buckets again into fresh attempt
    folders, so each document is published exactly once: readers take only
    the attempt the manifest names (:func:`committed_paths`), and an
    abandoned attempt is never exposed. ``buckets`` counts for the first run
    alone; a restart keeps the number it was staged with. ``max_buckets`` stops after that many buckets, to
    split an export over several runs. Returns the committed bucket paths.
    """
    done = _manifest(spark, out_dir)
    if STAGED in done:  # the stored documents stay in the buckets they were dealt to
        staging = done[STAGED]
        buckets = int(re.search(r"buckets=(\d+)", staging)[1])
    else:
        staging = os.path.join(out_dir, "_staging", f"buckets={buckets}", _attempt())
        staged = records.withColumn("bucket", F.pmod(F.xxhash64("doc_id"), F.lit(buckets)).cast("int"))
        staged.write.partitionBy("bucket").parquet(staging)
        _commit(spark, out_dir, STAGED, staging)
    written = 0
    for b in range(buckets):
        if b in done:
            continue
        if max_buckets is not None and written >= max_buckets:
            break
        part = spark.read.parquet(staging).where(F.col("bucket") == b).drop("bucket")
        target = os.path.join(out_dir, f"bucket={b}", _attempt())
        write_bulk_files(part, target)
        _commit(spark, out_dir, b, target)
        written += 1
    return committed_paths(spark, out_dir)


def committed_paths(spark: SparkSession, out_dir: str) -> list[str]:
    """The bucket folders of ``out_dir`` whose writes were committed."""
    done = _manifest(spark, out_dir)
    return [done[b] for b in sorted(done) if b != STAGED]


def document_store(parts: DocumentParts) -> DataFrame:
    """The documents with ``version_id`` (numeric ``meta.versionId``) and ``from_delta`` false."""
    docs = documents_from_parts(parts)
    versions = latest_per_id(parts.tables.patient).select("id", "meta").select(
        F.col("id").alias("_vid"), version_number("meta").alias("version_id")
    )
    return docs.join(versions, docs["id"] == versions["_vid"], "left").drop("_vid").withColumn("from_delta", F.lit(False))


def latest_delta_patients(export_lines: DataFrame) -> DataFrame:
    """Patient resources of loaded delta lines: one per id, highest version, ties to the highest ``line_id``."""
    loaded = L.loaded_lines(export_lines)
    pts = L.parsed_resources(loaded, "pt")
    order = F.struct(version_number("meta").alias("v"), F.col("line_id"))
    packed = F.struct(*[F.col(c) for c in pts.columns if c not in ("line_id", "received")])
    best = pts.groupBy("id").agg(F.max_by(packed, order).alias("r"))
    return best.select("r.*")


def narrowed_documents(parts: DocumentParts, patient_rows: DataFrame) -> DataFrame:
    """Documents of ``patient_rows`` only; children of other patients are dropped before nesting."""
    ids = patient_rows.select(F.col("id").alias("_only"))

    def only(df: DataFrame, key: Column) -> DataFrame:
        return df.join(ids, key == ids["_only"], "left_semi")

    narrowed = DocumentParts(parts.tables, parts.fixed_width)
    narrowed.__dict__["samples_with_parent"] = only(parts.samples_with_parent, F.col("subject")["id"])
    narrowed.__dict__["roots"] = only(parts.roots, F.col("subject")["id"])
    assessed = only(parts.impressions_with_assessor, F.col("subject")["id"])
    narrowed.__dict__["impression_documents"] = impression_documents(
        assessed, parts.observations_with_performer, parts.family_histories
    )
    narrowed.__dict__["requests_with_requester"] = only(parts.requests_with_requester, F.col("subject")["id"])
    narrowed.__dict__["study_enrollment"] = only(parts.study_enrollment, F.col("patient"))
    for name in ["directory", "organizations"]:
        narrowed.__dict__[name] = getattr(parts, name)
    return documents_from_parts(narrowed, patient_rows)


def newer_patients(existing: DataFrame, incoming_patients: DataFrame) -> DataFrame:
    """The incoming patients whose id is new or whose version exceeds the one in ``existing`` (``id, version_id``)."""
    current = existing.select(F.col("id").alias("_eid"), F.col("version_id").alias("_ev"))
    joined = incoming_patients.join(current, incoming_patients["id"] == current["_eid"], "left")
    newer = F.col("_eid").isNull() | (version_number(incoming_patients["meta"]) > F.col("_ev"))
    return joined.where(newer).select(*incoming_patients.columns)


def upsert_documents(existing: DataFrame, parts: DocumentParts, incoming_patients: DataFrame) -> DataFrame:
    """Merge incoming patient resources into a document store.

    An incoming patient wins when its id is new or its version exceeds the
    stored one; its whole document is rebuilt from ``parts`` and replaces
    the stored one (``from_delta`` true). All other documents stay. Applying
    the same delta twice changes nothing more.
    """
    winner_rows = newer_patients(existing, incoming_patients)
    rebuilt = narrowed_documents(parts, R.patient_fields(winner_rows))
    rebuilt = rebuilt.join(
        winner_rows.select(F.col("id").alias("_wid"), version_number("meta").alias("version_id")),
        F.col("id") == F.col("_wid"),
        "inner",
    ).drop("_wid").withColumn("from_delta", F.lit(True))
    kept = existing.join(winner_rows.select(F.col("id").alias("_wid")), existing["id"] == F.col("_wid"), "left_anti")
    return kept.unionByName(rebuilt.select(*existing.columns))


def write_store(store: DataFrame, path: str) -> DataFrame:
    """Write a document store to a new location (never over an existing one) and read it back."""
    store.write.mode("errorifexists").parquet(path)
    return store.sparkSession.read.parquet(path)


def _max_time(*cols: Column) -> Column:
    return F.greatest(*cols)


def touched_patients(parts: DocumentParts, since: str) -> DataFrame:
    """``id, changed_at``: patients whose document content changed at or after ``since``.

    A patient is touched when its own row or any record its document nests
    (directly, through a consultation, a request, a sample's parent or a
    study's group) was updated at or after ``since``; a changed role,
    practitioner or organization touches every document that holds it.
    ``changed_at`` is the latest such update.
    """
    t = parts.tables
    cut = F.to_timestamp(F.lit(since))
    ci_ref = paths.reference_id_fixed_width if parts.fixed_width else paths.reference_id

    def lu(df: DataFrame, key: str = "id", name: str = "_t") -> DataFrame:
        return latest_per_id(df.select("id", "meta"), copies=True).select(F.col("id").alias(key), F.col("meta")["lastUpdated"].alias(name))

    role_t = lu(t.practitioner_role, "_role", "_rt")
    pr_t = lu(t.practitioner, "_pr", "_pt")
    org_t = lu(t.organization, "_org", "_ot")
    d = parts.directory.select("role_id", "id", "org_id")
    dir_t = (
        d.join(role_t, d["role_id"] == role_t["_role"], "left")
        .join(pr_t, d["id"] == pr_t["_pr"], "left")
        .join(org_t, d["org_id"] == org_t["_org"], "left")
        .select("role_id", F.col("id").alias("practitioner_id"), _max_time(F.col("_rt"), F.col("_pt"), F.col("_ot")).alias("dir_t"))
    )
    by_role = dir_t.select(F.col("role_id").alias("_k"), "dir_t")
    by_pr = dir_t.groupBy(F.col("practitioner_id").alias("_k")).agg(F.max("dir_t").alias("dir_t"))

    def with_ref(df: DataFrame, ref: Column, table: DataFrame) -> DataFrame:
        # Inner: a record whose directory reference is unknown is dropped from the documents too.
        keyed = df.withColumn("_ref", ref)
        return keyed.join(table, keyed["_ref"] == table["_k"], "inner").drop("_ref", "_k")

    events = []
    pts = latest_per_id(t.patient).select("id", "meta", "generalPractitioner", "managingOrganization")
    events.append(pts.select(F.col("id").alias("pid"), F.col("meta")["lastUpdated"].alias("t")))
    gp = pts.select(F.col("id").alias("pid"), F.explode(F.array_distinct(F.col("generalPractitioner")["id"])).alias("_r"))
    gp = gp.join(by_role, gp["_r"] == by_role["_k"], "inner")
    events.append(gp.select("pid", F.col("dir_t").alias("t")))
    mo = pts.join(org_t, pts["managingOrganization"]["id"] == org_t["_org"], "inner")
    events.append(mo.select(F.col("id").alias("pid"), F.col("_ot").alias("t")))

    sp = latest_per_id(t.specimen.select("id", "meta", "subject", "parent"), copies=True)
    # Only a collected specimen is nested as a sample's parent.
    sp_t = sp.where(F.get("parent", 0)["id"].isNull()).select(F.col("id").alias("_k"), F.col("meta")["lastUpdated"].alias("_spt"))
    spn = sp.select(F.col("subject")["id"].alias("pid"), F.col("meta")["lastUpdated"].alias("t"), F.get("parent", 0)["id"].alias("_p"))
    spn = spn.join(sp_t, spn["_p"] == sp_t["_k"], "left")
    events.append(spn.select("pid", _max_time(F.col("t"), F.col("_spt")).alias("t")))

    ci = latest_per_id(t.clinical_impression.select("id", "meta", "subject", "assessor", "investigation"), copies=True)
    ci_rows = with_ref(
        ci.select(
            "id",
            F.col("subject")["id"].alias("pid"),
            F.col("meta")["lastUpdated"].alias("_cit"),
            F.col("assessor")["id"].alias("_a"),
            F.get("investigation", 0)["item"]["uri"].alias("_items"),
        ),
        F.col("_a"),
        by_role,
    )
    events.append(ci_rows.select("pid", _max_time(F.col("_cit"), F.col("dir_t")).alias("t")))
    items = ci_rows.select("pid", F.explode(F.array_distinct("_items")).alias("_item"))
    obs = latest_per_id(t.observation.select("id", "meta", "performer"), copies=True)
    obs_t = with_ref(
        obs.select(F.col("id").alias("_oid"), F.col("meta")["lastUpdated"].alias("_obt"), F.get("performer", 0)["id"].alias("_perf")),
        F.col("_perf"),
        by_pr,
    ).select("_oid", _max_time(F.col("_obt"), F.col("dir_t")).alias("_ot2"))
    io = items.join(obs_t, items["_item"] == obs_t["_oid"], "inner")
    events.append(io.select("pid", F.col("_ot2").alias("t")))
    fmh_t = lu(t.family_history, "_fid", "_ft")
    ifm = items.join(fmh_t, items["_item"] == fmh_t["_fid"], "inner")
    events.append(ifm.select("pid", F.col("_ft").alias("t")))

    sr = latest_per_id(t.service_request.select("id", "meta", "subject", "requester", "extension"), copies=True)
    ci_lu = ci_rows.select(F.col("id").alias("_k"), _max_time(F.col("_cit"), F.col("dir_t")).alias("_cit2"))
    sr_rows = with_ref(
        sr.select(
            F.col("subject")["id"].alias("pid"),
            F.col("meta")["lastUpdated"].alias("_srt"),
            F.col("requester")["id"].alias("_rq"),
            ci_ref(paths.extract_first_path("extension", 0, "valueReference", "reference")).alias("_ci"),
        ),
        F.col("_rq"),
        by_role,
    )
    sr_rows = sr_rows.join(ci_lu, sr_rows["_ci"] == ci_lu["_k"], "inner")
    events.append(sr_rows.select("pid", _max_time(F.col("_srt"), F.col("dir_t"), F.col("_cit2")).alias("t")))

    st = latest_per_id(t.research_study.select("id", "meta", "enrollment"), copies=True)
    grp = latest_per_id(t.patient_group.select("id", "meta", "member"), copies=True)
    st_rows = st.select(F.col("meta")["lastUpdated"].alias("_stt"), F.explode(F.col("enrollment")["id"]).alias("_g"))
    gm = grp.select(F.col("id").alias("_gid"), F.col("meta")["lastUpdated"].alias("_gt"), F.explode(F.col("member")["entity"]["id"]).alias("pid"))
    sg = gm.join(st_rows, gm["_gid"] == st_rows["_g"], "inner")
    events.append(sg.select("pid", _max_time(F.col("_stt"), F.col("_gt")).alias("t")))

    all_events = events[0]
    for e in events[1:]:
        all_events = all_events.unionByName(e)
    touched = all_events.where(F.col("t") >= cut).groupBy("pid").agg(F.max("t").alias("changed_at"))
    known = parts.patients.select(F.col("id").alias("_known"))
    return touched.join(known, touched["pid"] == known["_known"], "left_semi").select(F.col("pid").alias("id"), "changed_at")


def refresh_documents(existing: DataFrame, parts: DocumentParts, touched: DataFrame) -> DataFrame:
    """Rebuild only the touched documents and upsert them into ``existing``; others stay untouched.

    A rebuilt document bears the version of the patient row it was built from. It
    never replaces one that a delta brought with a higher version.
    """
    ids = touched.select(F.col("id").alias("_tid"))
    rows = parts.patients.join(ids, parts.patients["id"] == ids["_tid"], "left_semi")
    rebuilt = narrowed_documents(parts, rows)
    versions = latest_per_id(parts.tables.patient).select(
        F.col("id").alias("_vid"), version_number("meta").alias("version_id")
    )
    rebuilt = rebuilt.join(versions, rebuilt["id"] == versions["_vid"], "left").drop("_vid").withColumn("from_delta", F.lit(False))
    newer = existing.select(F.col("id").alias("_nid"), F.col("version_id").alias("_nv"), F.col("from_delta").alias("_nd"))
    stale = (rebuilt["id"] == newer["_nid"]) & newer["_nd"] & (newer["_nv"] > rebuilt["version_id"])
    rebuilt = rebuilt.join(newer, stale, "left_anti")
    kept = existing.join(rebuilt.select(F.col("id").alias("_tid")), existing["id"] == F.col("_tid"), "left_anti")
    return kept.unionByName(rebuilt.select(*existing.columns))


__all__ = [
    "DOCUMENT_COLUMNS",
    "bulk_records",
    "write_bulk_files",
    "read_bulk_actions",
    "write_index",
    "export_resumable",
    "committed_paths",
    "document_store",
    "latest_delta_patients",
    "upsert_documents",
    "write_store",
    "touched_patients",
    "refresh_documents",
]
