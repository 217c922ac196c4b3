"""The document job on the hand-written golden resources."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from chartfold.plans.documents import DOCUMENT_COLUMNS, DocumentParts, documents_from_parts, flatten_documents
from chartfold.plans.documents import document_child_counts
from tests.golden import golden_tables


@pytest.fixture(scope="module")
def parts(spark):
    return DocumentParts(golden_tables(spark))


@pytest.fixture(scope="module")
def docs(parts):
    rows = documents_from_parts(parts).collect()
    return {r["id"]: r.asDict(recursive=True) for r in rows}


def test_one_document_per_patient(docs, parts):
    assert sorted(docs) == ["PA1", "PA2", "PA3"]
    assert list(documents_from_parts(parts).columns) == DOCUMENT_COLUMNS


def test_patient_fields(docs):
    pa1, pa2, pa3 = docs["PA1"], docs["PA2"], docs["PA3"]
    assert pa1["identifier"] == {"MR": "new"}
    assert pa2["identifier"] is None and pa3["identifier"] is None
    assert pa1["link"] == [{"relationship": "MTH", "id": "PA2"}]
    assert pa2["link"] == [] and pa3["link"] is None
    assert (pa1["familyId"], pa1["ethnicity"], pa1["familyComposition"], pa1["isProband"], pa1["status"]) == ("FA1", "E1", "duo", True, False)
    assert pa2["isProband"] is None and pa2["status"] is None


def test_care_team(docs):
    assert [p["role_id"] for p in docs["PA1"]["practitioners"]] == ["RL1", "RL4"]
    assert docs["PA2"]["practitioners"] == [] and docs["PA3"]["practitioners"] == []
    assert docs["PA1"]["organization"] == {"id": "OR1", "name": "North Hospital", "alias": "NH"}
    assert docs["PA2"]["organization"] is None


def test_specimens_and_samples(docs):
    pa1 = docs["PA1"]
    assert [s["id"] for s in pa1["specimens"]] == ["SP1"]
    assert pa1["specimens"][0]["container"] == ["a", "b"]
    samples = {s["id"]: s for s in pa1["samples"]}
    assert sorted(samples) == ["SP2", "SP3"]
    assert samples["SP2"]["parent"]["id"] == "SP1"
    assert all(v is None for v in samples["SP3"]["parent"].values())
    assert docs["PA2"]["samples"] == [] and docs["PA2"]["specimens"] == []


def test_impressions(docs):
    ci = docs["PA1"]["clinicalImpressions"]
    assert [c["id"] for c in ci] == ["CI00001"]
    assert ci[0]["runtimePatientAge"] == 6.0
    assert [o["obs_id"] for o in ci[0]["observations"]] == ["OB1", "OB1", "OB2"]
    assert [f["fmh_id"] for f in ci[0]["familyMemberHistory"]] == ["FM1"]
    ci2 = docs["PA2"]["clinicalImpressions"]
    assert [c["id"] for c in ci2] == ["CI000010"] and ci2[0]["runtimePatientAge"] is None
    assert ci2[0]["observations"] == [] and ci2[0]["familyMemberHistory"] == []


def test_requests_and_studies(docs):
    assert [(r["id"], r["ci_status"]) for r in docs["PA1"]["serviceRequests"]] == [("SR1", "completed")]
    assert [(r["id"], r["ci_status"]) for r in docs["PA2"]["serviceRequests"]] == [("SR3", "in-progress")]
    assert [s["id"] for s in docs["PA1"]["studies"]] == ["ST1", "ST1"]
    assert [s["id"] for s in docs["PA2"]["studies"]] == ["ST1"]
    assert docs["PA3"]["studies"] == []


def test_row_counts_on_the_way(parts):
    assert parts.directory.count() == 3
    assert parts.observations_with_performer.count() == 4
    assert parts.impressions_with_assessor.count() == 2
    assert parts.requests_with_requester.count() == 2
    assert parts.roots.count() == 2
    assert parts.samples_with_parent.count() == 2
    assert parts.study_enrollment.count() == 3


def test_fixed_width_reference_changes_the_join(spark):
    fixed = DocumentParts(golden_tables(spark), fixed_width=True)
    rows = {r["id"]: r["ci_status"] for r in fixed.requests_with_impression.collect()}
    assert rows["SR3"] == "completed"


def test_edges_equal_exploded_documents(parts, docs):
    want = {}
    lists = [("practitioner", "practitioners", "role_id"), ("sample", "samples", "id"), ("specimen", "specimens", "id"),
             ("impression", "clinicalImpressions", "id"), ("request", "serviceRequests", "id"), ("study", "studies", "id")]
    for pid, d in docs.items():
        for rel, col, key in lists:
            for child in d[col]:
                want[(pid, rel, child[key])] = want.get((pid, rel, child[key]), 0) + 1
        if d["organization"]:
            want[(pid, "organization", d["organization"]["id"])] = 1
        for ci in d["clinicalImpressions"]:
            for o in ci["observations"]:
                want[(pid, "observation", o["obs_id"])] = want.get((pid, "observation", o["obs_id"]), 0) + 1
            for f in ci["familyMemberHistory"]:
                want[(pid, "family_history", f["fmh_id"])] = want.get((pid, "family_history", f["fmh_id"]), 0) + 1
    got = {(r["id"], r["relation"], r["child_id"]): r["copies"] for r in flatten_documents(parts).collect()}
    assert got == want


def test_child_counts_are_list_lengths(parts, docs):
    counts = {r["id"]: r.asDict() for r in document_child_counts(parts).collect()}
    for pid, d in docs.items():
        c = counts[pid]
        assert c["n_practitioners"] == len(d["practitioners"])
        assert c["has_organization"] == (d["organization"] is not None)
        assert c["n_samples"] == len(d["samples"]) and c["n_specimens"] == len(d["specimens"])
        assert c["n_impressions"] == len(d["clinicalImpressions"])
        assert c["n_observations"] == sum(len(ci["observations"]) for ci in d["clinicalImpressions"])
        assert c["n_requests"] == len(d["serviceRequests"]) and c["n_studies"] == len(d["studies"])


def test_plan_has_no_nested_loop_or_python(parts):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        documents_from_parts(parts).explain("formatted")
    plan = out.getvalue()
    assert "SortMergeJoin" in plan or "BroadcastHashJoin" in plan
    for bad in ["BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython"]:
        assert bad not in plan


def test_repeated_rows_collapse(spark):
    dup = golden_tables(spark, {"observation": ['{"id":"OB1","status":"final","subject":{"id":"PA1"},"performer":[{"id":"PR1"}],'
                                                '"value":{"CodeableConcept":{"coding":[{"code":"HP:0001250","display":"Seizure","system":"urn:hpo"}]}},'
                                                '"interpretation":[{"coding":[{"code":"POS"}]}]}']})
    p = DocumentParts(dup)
    assert p.observations.count() == 4
    assert p.observations.where(F.col("id") == "OB1").count() == 1
