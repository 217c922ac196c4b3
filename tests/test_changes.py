"""Document sizes, changes, patient history and person index on hand-written rows, and against full rebuilds."""

from __future__ import annotations

import json

import pytest

from chartfold import jobs, schemas
from chartfold.plans import history, sizes
from chartfold.plans.documents import DocumentParts, patient_documents
from chartfold.sources.tables import ResourceTables
from tests.golden import golden_tables


def without_nulls(value):
    """A row as it stands in JSON: null fields are left out, null list entries and map values stay."""
    if hasattr(value, "asDict"):
        return {k: without_nulls(v) for k, v in zip(value.__fields__, value) if v is not None}
    if isinstance(value, dict):
        return {k: without_nulls(v) for k, v in value.items()}
    return [without_nulls(v) for v in value] if isinstance(value, list) else value


@pytest.mark.parametrize("source", ["golden", "odd"])
def test_sizes_equal_the_written_documents(spark, odd_dir, source):
    # Made-up names with characters that JSON escapes or that take several bytes.
    odd_name = '{"id":"PA9","name":[{"family":"Ö\\"x\\\\\\n\\u0001 😀","given":[null,"é"]},null],"managingOrganization":{"id":"OR1"}}'
    tables = golden_tables(spark, {"patient": [odd_name]}) if source == "golden" else ResourceTables(spark, odd_dir)
    got = dict(sizes.document_sizes(DocumentParts(tables)).collect())
    texts = {r.id: json.dumps(without_nulls(r), ensure_ascii=False, separators=(",", ":")) for r in patient_documents(tables).collect()}
    assert got == {i: len(text.encode()) for i, text in texts.items()}


DOC = "id string, name array<string>, identifier map<string,string>, samples array<struct<id:string,n:int>>, clinicalImpressions array<struct<id:string,observations:array<struct<id:string>>>>"


def found(pair):
    return {r.id: (r.change, r.changed_columns) for r in pair[0].collect()}


def test_history_of_versions(spark):
    rows = [
        ("P", "1", "2020-01-01", True, "A"), ("P", "1", "2020-01-05", False, "B"), ("P", "10", "2020-03-01", True, None), ("P", "2", None, None, "C"),
        ("P", "x", "2020-02-01", True, "D"), ("Q", "7", "2020-01-01", None, None), (None, "1", "2020-01-01", True, "A"),
    ]
    made = spark.createDataFrame(rows, "id string, v string, t string, active boolean, o string").selectExpr(
        "id", "named_struct('versionId', v, 'lastUpdated', cast(t as timestamp)) meta", "active", "named_struct('id', o) managingOrganization"
    )
    out = history.patient_history(made, made.limit(3))
    day = lambda t: t and str(t.date())
    got = [(r.id, r.version_id, day(r.valid_from), day(r.valid_to), r.is_current, r.active, r.organization_id) for r in out.orderBy("id", "version_id").collect()]
    assert got == [
        ("P", 1, "2020-01-01", None, False, False, "B"), ("P", 2, None, "2020-03-01", False, None, "C"),
        ("P", 10, "2020-03-01", None, True, True, None), ("Q", 7, "2020-01-01", None, True, None, None),
    ]
    assert history.patients_as_of(out.where("version_id = 10 or id = 'Q'"), "2020-02-01").select("id").collect() == [("Q",)]


def test_person_index_equals_listed_pairs(spark, odd_dir):
    parent = {r.id: r.id for r in jobs.patients(spark, odd_dir).select("id").collect()}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    groups = [r.patients for r in jobs.conflicting_identifiers(spark, odd_dir).collect()]
    for group in groups + [list(r) for r in jobs.patient_record_linkage(spark, odd_dir).collect()]:
        first = min(map(root, group))
        for i in group:
            parent[root(i)] = first
    assert {r.id: r.person_id for r in jobs.person_index(spark, odd_dir).collect()} == {i: root(i) for i in parent}


def test_parts_with_nested_text(spark, monkeypatch):
    monkeypatch.setattr(jobs, "_parts", lambda spark, base: DocumentParts(golden_tables(spark)))
    rows = lambda job: {r.id: r for r in getattr(jobs, job)(spark, "").collect()}
    impression = rows("impression_documents")["CI00001"]
    ids = [(json.loads(o)["obs_id"], json.loads(o)["performer_org_name"]) for o in impression.observations]
    assert ids == [("OB1", "North Hospital"), ("OB1", "South Lab"), ("OB2", "South Lab")]
    assert [json.loads(x)["fmh_id"] for x in impression.familyMemberHistory] == ["FM1"]
    team = rows("patient_care_team")
    assert [json.loads(x)["role_id"] for x in team["PA1"].practitioners] == ["RL1", "RL4"] and team["PA1"].organization.name == "North Hospital"
    assert (team["PA2"].practitioners, team["PA2"].organization, team["PA3"].practitioners) == ([], None, [])
    assert {i: r.parent for i, r in rows("samples_with_parent").items()}["SP3"] == "{}"
    held = rows("patient_biospecimens")["PA1"]
    assert [json.loads(x)["id"] for x in held.samples] == ["SP2", "SP3"] and held.specimens == [
        '{"id":"SP1","subject":{"id":"PA1"},"status":"available","request":["SR1"],"container":["a","b"],"type":{"text":"blood"}}'
    ]
    active = rows("patient_activity")["PA1"]
    assert [len(json.loads(x)["observations"]) for x in active.clinicalImpressions] == [3] and [s.id for s in active.studies] == ["ST1", "ST1"]
    assert [json.loads(x)["id"] for x in rows("nest_by_membership")["SR1"].specimens] == ["SP1"] and rows("nest_by_membership")["SR2"].specimens == []
    home = rows("nest_one_where")
    assert json.loads(home["PA1"].home_role)["role_id"] == "RL1" and home["PA2"].home_role is None and home["PA3"].home_role is None
