"""Delta lines, exports, upserts and streams on rows built here (all lines are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from chartfold import schemas
from chartfold.plans import export as X
from chartfold.plans.documents import DocumentParts, documents_from_parts
from tests.golden import golden_tables

T0 = dt.datetime(2022, 1, 1, 0, 0, 0)


def pt(pid: str, version: str, active: str = "true") -> str:
    return '{"id":"%s","meta":{"versionId":"%s","lastUpdated":"2022-01-01T00:00:00Z"},"active":%s,"gender":"male","resourceType":"Patient"}' % (pid, version, active)


def obs(oid: str, subject: str) -> str:
    return '{"id":"%s","meta":{"versionId":"1"},"status":"final","subject":{"id":"%s"},"resourceType":"Observation"}' % (oid, subject)


LINES = [
    (1, "pt", T0, pt("PA1", "2", "false")),
    (2, "pt", T0 + dt.timedelta(hours=1), "   "),
    (3, "pt", T0 + dt.timedelta(hours=1), '{"id":"PA9","active":tr'),
    (4, "pt", T0 + dt.timedelta(hours=2), '{"id":"PA8","active":"yes"}'),
    (5, "pt", T0 + dt.timedelta(hours=2), '{"active":true}'),
    (6, "pt", T0 + dt.timedelta(hours=3), "  " + pt("PA4", "1") + " \r"),
    (7, "pt", T0 + dt.timedelta(hours=3), pt("PA4", "1")),
    (8, "obs", T0 + dt.timedelta(hours=4), obs("OX1", "PA1")),
    (9, "obs", T0 + dt.timedelta(hours=4), obs("OX1", "PA1")),
    (10, "obs", T0 + dt.timedelta(hours=5), obs("OX2", "PA1")),
    (11, "pt", T0 - dt.timedelta(days=2), pt("PA1", "3", "true")),
    (12, "obs", T0 + dt.timedelta(hours=5), '{"id":"OX3"} {"id":"OX4"}'),
    (13, "pt", T0 + dt.timedelta(hours=6), pt("PA1", "1", "false")),
]


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame(LINES, schemas.EXPORT_LINES)


def test_bulk_records_and_null_id(spark):
    docs = spark.createDataFrame([("A\"1", 1), ("B", None)], "id string, n int")
    rows = {r["doc_id"]: r for r in X.bulk_records(docs).collect()}
    assert rows["B"]["action"] == '{"index":{"_index":"patient","_id":"B"}}'
    assert rows["A\"1"]["action"] == '{"index":{"_index":"patient","_id":"A\\"1"}}'
    assert rows["B"]["document"] == '{"id":"B"}'
    bad = spark.createDataFrame([(None, 1)], "id string, n int")
    with pytest.raises(Exception):
        X.bulk_records(bad).collect()


def test_resumable_export_writes_each_document_once(spark, tmp_path):
    docs = spark.range(0, 200).select(F.format_string("D%03d", "id").alias("id"), F.col("id").alias("n"))
    records = X.bulk_records(docs)
    out = str(tmp_path / "export")
    first = X.export_resumable(spark, records, out, buckets=6, max_buckets=2)
    assert len(first) == 2
    X.export_resumable(spark, records, out, buckets=6, max_buckets=1)
    paths = X.export_resumable(spark, records, out, buckets=6)
    assert len(paths) == 6
    counts = X.read_bulk_actions(spark, paths).groupBy("doc_id").count().collect()
    assert len(counts) == 200 and all(r["count"] == 1 for r in counts)
    assert X.export_resumable(spark, records, out, buckets=6) == paths


@pytest.mark.parametrize("buckets", [2, 9])
def test_restart_with_another_bucket_number_keeps_all_documents(spark, tmp_path, buckets):
    records = X.bulk_records(spark.range(0, 100).select(F.format_string("D%03d", "id").alias("id")))
    out = str(tmp_path / "export")
    X.export_resumable(spark, records, out, buckets=5, max_buckets=1)
    paths = X.export_resumable(spark, records, out, buckets=buckets)
    counts = X.read_bulk_actions(spark, paths).groupBy("doc_id").count().collect()
    assert len(counts) == 100 and all(r["count"] == 1 for r in counts)


def test_upsert_is_idempotent(spark, lines, tmp_path):
    parts = DocumentParts(golden_tables(spark))
    store = X.write_store(X.document_store(parts), str(tmp_path / "v0"))
    incoming = X.latest_delta_patients(lines)
    once = X.write_store(X.upsert_documents(store, parts, incoming), str(tmp_path / "v1"))
    twice = X.write_store(X.upsert_documents(once, parts, incoming), str(tmp_path / "v2"))
    sel = ["id", "version_id", "active", "from_delta"]
    a = sorted(tuple(r) for r in once.select(*sel).collect())
    b = sorted(tuple(r) for r in twice.select(*sel).collect())
    assert a == b
    got = {r["id"]: (r["version_id"], r["active"], r["from_delta"]) for r in once.collect()}
    assert got["PA1"] == (3, True, True)
    assert got["PA4"] == (1, True, True)
    assert got["PA2"] == (1, False, False)
    pa1 = once.where(F.col("id") == "PA1").first()
    assert pa1["practitioners"] == []
    assert [c["id"] for c in pa1["clinicalImpressions"]] == ["CI00001"]


def test_refresh_rebuilds_only_touched(spark, tmp_path):
    parts = DocumentParts(golden_tables(spark))
    store = X.write_store(X.document_store(parts), str(tmp_path / "s0"))
    touched = spark.createDataFrame([("PA2", T0)], "id string, changed_at timestamp")
    out = X.refresh_documents(store, parts, touched)
    assert out.count() == 3
    full = {r["id"]: r for r in documents_from_parts(parts).collect()}
    new = {r["id"]: r for r in out.collect()}
    assert new["PA2"]["clinicalImpressions"] == full["PA2"]["clinicalImpressions"]


def write_lines(spark, folder, rows, name):
    spark.createDataFrame(rows, schemas.EXPORT_LINES).coalesce(1).write.parquet(os.path.join(folder, name))


def test_touched_patients_bounds(spark):
    parts = DocumentParts(golden_tables(spark))
    assert X.touched_patients(parts, "2100-01-01T00:00:00Z").count() == 0
    got = {r["id"]: r["changed_at"] for r in X.touched_patients(parts, "2000-01-01T00:00:00Z").collect()}
    assert sorted(got) == ["PA1", "PA2", "PA3"]
    assert all(v == dt.datetime(2020, 1, 1) for v in got.values())


def test_refresh_builds_consultations_of_its_patients_only(spark):
    parts = DocumentParts(golden_tables(spark))
    rows = parts.patients.where("id = 'PA2'")
    full = {r["id"]: r for r in documents_from_parts(parts).collect()}
    assert [r for r in X.narrowed_documents(parts, rows).collect()] == [full["PA2"]]
