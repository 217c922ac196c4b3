"""Trios, cohorts, persons, packets and dump folders on hand-written rows."""

from __future__ import annotations

import json
from itertools import combinations

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chartfold import jobs
from chartfold.functions.json_text import row_text
from chartfold.plans import cohorts, packets
from chartfold.plans.documents import DocumentParts, document_child_counts, patient_documents
from chartfold.sources.tables import DUMP_NAMES, scan_columns
from tests.golden import golden_tables


def link(kind: str, other: str) -> str:
    return f'{{"extension":[{{"valueCode":"{kind}"}}],"other":{{"id":"{other}"}}}}'


def patient(id_: str, links: list[str], rest: str = "") -> str:
    family = '"extension":[{"extension":[{"url":"isProband","valueBoolean":true}]}]'
    return f'{{"id":"{id_}","link":[{",".join(links)}],{family}{rest}}}'


def test_trios(spark):
    people = [
        patient("T1", [link("MTH", "PA3"), link("MTH", "PA2"), link("FTH", "F1"), link("FTH", "gone")]),
        patient("T2", [link("MTH", "PA2"), link("FTH", "PA2")]),
        patient("T3", [link("FTH", "T3"), link("mth", "PA2")]),
        '{"id":"F1"}',
    ]
    specimens = [f'{{"id":"S{i}","subject":{{"id":"{p}"}},"status":"available"}}' for i, p in enumerate(["T1", "T1", "T2", "PA2", "F1"])]
    specimens.append('{"id":"S9","subject":{"id":"T3"},"status":"unavailable"}')
    got = {r.id: tuple(r)[2:] for r in cohorts.trio_readiness(DocumentParts(golden_tables(spark, {"patient": people, "specimen": specimens}))).collect()}
    assert got == {
        "PA1": ("PA2", None, 1, 1, 0, False),
        "T1": ("PA2", "F1", 2, 1, 1, True),
        "T2": ("PA2", "PA2", 1, 1, 1, False),
        "T3": (None, None, 0, 0, 0, False),
    }


def test_chance_equals_counting():
    for carriers in range(1, 9):
        for drawn in range(1, 9):
            draws = [sum(i < carriers for i in d) for d in combinations(range(8), drawn)]
            for found in range(0, min(carriers, drawn) + 1):
                want = sum(x >= found for x in draws) / len(draws)
                assert cohorts.chance_of_more(8, carriers, drawn, found) == pytest.approx(want, rel=1e-12)
    # one certain draw of all carriers: 1 / C(1000000, 3)
    assert cohorts.chance_of_more(10**6, 3, 3, 3) == pytest.approx(6 / (10**6 * (10**6 - 1) * (10**6 - 2)), rel=1e-6)


def test_enrichment(spark):
    finding = lambda i, p, code: f'{{"id":"E{i}","status":"final","subject":{{"id":"{p}"}},"value":{{"CodeableConcept":{{"coding":[{{"code":"{code}"}}]}}}},"interpretation":[{{"coding":[{{"code":"POS"}}]}}]}}'
    rows = [finding(0, "PA2", "A"), finding(1, "PA1", "A"), finding(2, "PA3", "B"), finding(3, "PA3", "A")]
    got = {r.code: tuple(r)[2:] for r in cohorts.study_phenotype_enrichment(DocumentParts(golden_tables(spark, {"observation": rows}))).collect()}
    # the cohort is PA1 and PA2 of three patients; one of them alone has a seizure, and B is tested too
    assert got == {"A": (2, 2, 3, 1.0, 1.0), "HP:0001250": (2, 1, 1, pytest.approx(2 / 3), 1.0)}


def test_packets(spark):
    finding = lambda i, code, seen, more="": f'{{"id":"K{i}","status":"final","subject":{{"id":"PA1"}},"value":{{"CodeableConcept":{{"coding":[{{"code":"{code}"{more}}}]}}}},"interpretation":[{{"coding":[{{"code":"{seen}"}}]}}]}}'
    rows = [finding(1, "HP:0001250", "NEG"), finding(2, "A", "NEG", ',"display":"b"'), finding(3, "A", "NEG", ',"display":"a"'), finding(4, "B", "IND")]
    got = {r.id: r for r in packets.phenotype_packets(DocumentParts(golden_tables(spark, {"observation": rows}))).collect()}
    one = got["PA1"]
    assert (one.sex, one.birth_date, one.biosamples) == ("FEMALE", "2012-03-04", ["SP1", "SP2", "SP3"])
    assert [tuple(f) for f in one.features] == [("A", "a", True), ("HP:0001250", "Seizure", False)]
    packet = json.loads(one.packet)
    assert packet["subject"] == {"id": "PA1", "dateOfBirth": "2012-03-04T00:00:00Z", "sex": "FEMALE"}
    assert packet["phenotypicFeatures"][0] == {"type": {"id": "A", "label": "a"}, "excluded": True}
    assert tuple(got["PA2"])[1:5] == ("UNKNOWN_SEX", None, [], []) and got["PA3"].features == []


def test_dump_folder(spark, tmp_path):
    tables = golden_tables(spark)
    for table, name in DUMP_NAMES.items():
        rows = tables.table(table)
        if name != "study":
            rows.select(row_text(rows)).write.text(f"{tmp_path}/{name}.ndjson")
    with pytest.raises(AnalysisException, match="study"):
        jobs.documents_from_dump_folder(spark, str(tmp_path))
    tables.research_study.select(row_text(tables.research_study)).write.text(f"{tmp_path}/study.ndjson")
    docs = patient_documents(tables)
    want = {r.id: json.loads(r.text) for r in docs.select("id", row_text(docs).alias("text")).collect()}
    rows = jobs.documents_from_dump_folder(spark, str(tmp_path)).collect()
    assert {r.id: json.loads(r.document) for r in rows} == want
    counts = {r.id: sum(v for c, v in r.asDict().items() if c.startswith("n_")) for r in document_child_counts(DocumentParts(tables)).collect()}
    assert {r.id: r.nested for r in rows} == counts


def test_callers_schema(spark, tmp_path):
    lines = ['{"id":"1","name":[{"family":"Öl ","text":"x"}],"active":true}', '{"id":"1","name":[]}', '{"id":"2"}']
    spark.createDataFrame([(x,) for x in lines], "line string").write.text(f"{tmp_path}/pt")
    schema = T.StructType.fromDDL("id string, maritalStatus string, name array<struct<family:string,text:string>>")
    got = scan_columns(spark, f"{tmp_path}/pt", schema, ["name", "id", "maritalStatus"])
    assert got.columns == ["name", "id", "maritalStatus"]
    assert sorted(map(str, got.select(F.to_json("name"), "id", "maritalStatus").collect())) == sorted(
        map(str, spark.createDataFrame([('[{"family":"Öl ","text":"x"}]', "1", None), ("[]", "1", None), (None, "2", None)], "`to_json(name)` string, id string, maritalStatus string").collect())
    )
