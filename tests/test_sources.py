"""Readers: NDJSON dumps under declared schemas give the same documents as in-memory tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import types as T

from chartfold import schemas
from chartfold.__main__ import main
from chartfold.plans import export as X
from chartfold.plans import resources as R
from chartfold.plans.documents import DocumentParts, documents_from_parts
from chartfold.sources.tables import DUMP_NAMES, ResourceTables, scan_ndjson
from tests.golden import RECORDS, golden_tables, with_meta


@pytest.fixture(scope="module")
def dump_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("dumps")
    for name, records in RECORDS.items():
        with open(folder / f"{name}.ndjson", "w") as f:
            f.write("\n".join(with_meta(r) for r in records) + "\n")
    return str(folder)


def test_ndjson_round_trip_gives_same_documents(spark, dump_dir):
    from_files = documents_from_parts(DocumentParts(ResourceTables(spark, dump_dir, fmt="json")))
    in_memory = documents_from_parts(DocumentParts(golden_tables(spark)))
    a = sorted(r.asDict(recursive=True).__repr__() for r in from_files.collect())
    b = sorted(r.asDict(recursive=True).__repr__() for r in in_memory.collect())
    assert a == b


def test_malformed_line_is_kept_or_fails(spark, tmp_path):
    path = tmp_path / "org.ndjson"
    # One valid and one truncated line, made up for the test.
    path.write_text('{"id":"OR1","name":"North"}\n{bad\n')
    rows = scan_ndjson(spark, str(path), schemas.ORGANIZATION).collect()
    assert len(rows) == 2
    bad = [r for r in rows if r["id"] is None][0]
    assert bad["_corrupt_record"] == "{bad"
    with pytest.raises(Exception):
        scan_ndjson(spark, str(path), schemas.ORGANIZATION, mode="FAILFAST").collect()


def test_command_line_export(spark, dump_dir, tmp_path):
    out = str(tmp_path / "bulk")
    main([dump_dir, out, "--format", "json", "--buckets", "3"])
    ids = sorted(r["doc_id"] for r in X.read_bulk_actions(spark, X.committed_paths(spark, out)).collect())
    assert ids == ["PA1", "PA2", "PA3"]
    assert os.path.isdir(os.path.join(out, "_manifest"))


def test_command_line_reads_server_dump_names(spark, tmp_path):
    for name, short in DUMP_NAMES.items():
        lines = [with_meta(r) for r in RECORDS.get(name, [])]
        (tmp_path / f"{short}.ndjson").write_text("\n".join(lines) + "\n")
    out = str(tmp_path / "bulk")
    main([str(tmp_path), out, "--format", "json", "--buckets", "2"])
    ids = sorted(r["doc_id"] for r in X.read_bulk_actions(spark, X.committed_paths(spark, out)).collect())
    assert ids == ["PA1", "PA2", "PA3"]


def test_own_schema_keeps_undeclared_fields(spark, dump_dir, tmp_path):
    # a made-up patient whose name has a field that the library does not declare
    (tmp_path / "patient.ndjson").write_text('{"id":"PA1","meta":{"versionId":"1"},"name":[{"family":"Cedar","period":"2001"}]}\n')
    name = T.ArrayType(T.StructType().add("family", "string").add("period", "string"))
    own = T.StructType([T.StructField(f.name, name if f.name == "name" else f.dataType) for f in schemas.PATIENT.fields])
    tables = ResourceTables(spark, str(tmp_path), fmt="json", declared={"patient": own})
    assert R.patients(tables.patient).first()["name"][0]["period"] == "2001"
