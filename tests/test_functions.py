"""Column functions and generic operators on small rows built here (all made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from chartfold import schemas
from chartfold.functions import fhir, paths
from chartfold.operators.dedup import latest_per_id
from chartfold.operators.nesting import drop_nested_column, nest_by_membership, nest_many, nest_many_where, nest_one, nest_one_where


def one_col(spark, values, dtype):
    return spark.createDataFrame([(v,) for v in values], T.StructType([T.StructField("c", dtype, True)]))


def test_identifier_map_last_wins_and_null_cases(spark):
    rows = [
        [{"system": None, "type": {"coding": [{"code": "MR", "display": None, "system": None}], "text": None}, "value": "old"},
         {"system": "x", "type": {"coding": [{"code": "MR", "display": None, "system": None}], "text": None}, "value": "new"},
         {"system": None, "type": {"coding": [], "text": None}, "value": "skip"},
         {"system": None, "type": None, "value": "skip2"},
         {"system": None, "type": {"coding": [{"code": None, "display": None, "system": None}], "text": None}, "value": "skip3"},
         {"system": None, "type": {"coding": [{"code": "mr", "display": None, "system": None}], "text": None}, "value": "lower"}],
        [],
        None,
        [{"system": None, "type": None, "value": "v"}],
    ]
    df = one_col(spark, rows, schemas.IDENTS)
    got = [r[0] for r in df.select(fhir.identifier_map("c")).collect()]
    assert got == [{"MR": "new", "mr": "lower"}, None, None, None]


def test_extension_values_by_name_first_match(spark):
    ext_type = schemas.PATIENT["extension"].dataType
    rows = [
        [{"url": "f", "extension": [{"url": "familyId", "valueBoolean": None, "valueCode": None, "valueId": "A"},
                                    {"url": "familyId", "valueBoolean": None, "valueCode": None, "valueId": "B"},
                                    {"url": "IsProband", "valueBoolean": True, "valueCode": None, "valueId": None},
                                    {"url": "status", "valueBoolean": False, "valueCode": None, "valueId": None}]},
         {"url": "g", "extension": [{"url": "ethnicity", "valueBoolean": None, "valueCode": "E", "valueId": None}]}],
        [],
        None,
    ]
    df = one_col(spark, rows, ext_type).select(*fhir.extension_values("c"))
    got = [tuple(r) for r in df.collect()]
    assert got[0] == ("A", None, None, None, False)
    assert got[1] == (None,) * 5 and got[2] == (None,) * 5


def test_extension_value_ignores_field_order(spark):
    t = T.ArrayType(T.StructType([T.StructField("valueId", T.StringType()), T.StructField("url", T.StringType())]))
    df = one_col(spark, [[{"valueId": "X", "url": "familyId"}]], t)
    assert df.select(fhir.extension_value("c", "familyId", "valueId")).first()[0] == "X"


def test_family_links_and_phenotypes(spark):
    link_type = schemas.PATIENT["link"].dataType
    df = one_col(spark, [[{"extension": [{"url": "r", "valueCode": "MTH"}], "other": {"id": "P2", "resourceType": None}, "type": "seealso"},
                          {"extension": None, "other": None, "type": None}], [], None], link_type)
    got = [r[0] for r in df.select(fhir.family_links("c")).collect()]
    assert [[tuple(x) for x in g] if g is not None else None for g in got] == [[("MTH", "P2"), (None, None)], [], None]
    coding = T.ArrayType(schemas.CODING)
    df = one_col(spark, [[{"code": "A", "display": "a", "system": "s"}, {"code": "A", "display": "a", "system": "s"}], [], None], coding)
    got = [r[0] for r in df.select(fhir.phenotypes("c")).collect()]
    assert [[tuple(x) for x in g] if g is not None else None for g in got] == [[("A", "a"), ("A", "a")], [], None]


def test_reference_ids(spark):
    refs = ["ClinicalImpression/12", "ClinicalImpression/12/_history/2", "clinicalimpression/12", "Observation/12", "12",
            "ClinicalImpression/", "ClinicalImpression/123456789", None, " ClinicalImpression/1"]
    df = one_col(spark, refs, T.StringType())
    got = [tuple(r) for r in df.select(paths.reference_id("c"), paths.reference_id_fixed_width("c")).collect()]
    assert got == [("12", "12"), ("12", "12/_his"), (None, "12"), (None, ""), (None, ""), (None, ""), ("123456789", "1234567"),
                   (None, None), (None, "/1")]


def test_first_paths_and_plucks(spark):
    t = schemas.CLINICAL_IMPRESSION["investigation"].dataType
    df = one_col(spark, [[{"code": None, "item": [{"uri": "A"}, {"uri": "B"}]}], [{"code": None, "item": []}, {"code": None, "item": [{"uri": "C"}]}], [], None], t)
    got = [r[0] for r in df.select(paths.extract_first_path("c", 0, "item", 0, "uri")).collect()]
    assert got == ["A", None, None, None]
    members = schemas.PATIENT_GROUP["member"].dataType
    df = one_col(spark, [[{"entity": {"id": "P1", "resourceType": None}}, {"entity": None}, {"entity": {"id": "P1", "resourceType": None}}], [], None], members)
    got = [r[0] for r in df.select(paths.pluck_array_field("c", "entity", "id")).collect()]
    assert got == [["P1", None, "P1"], [], None]


def test_explode_references_keeps_positions_and_repeats(spark):
    df = spark.createDataFrame([("S1", ["a", "b", "a"]), ("S2", []), ("S3", None)], "id string, r array<string>")
    got = sorted(tuple(r) for r in paths.explode_references(df, "id", "r").collect())
    assert got == [("S1", 0, "a"), ("S1", 1, "b"), ("S1", 2, "a")]


def test_latest_per_id_prefers_version_then_completeness(spark):
    s = T.StructType([T.StructField("id", T.StringType()), T.StructField("meta", schemas.META), T.StructField("v", T.StringType())])
    t0 = dt.datetime(2020, 1, 1)
    rows = [("A", {"versionId": "1", "lastUpdated": t0}, "old"), ("A", {"versionId": "10", "lastUpdated": t0}, "new"),
            ("A", {"versionId": "9", "lastUpdated": t0}, "mid"), ("B", {"versionId": "1", "lastUpdated": t0}, None),
            ("B", {"versionId": "1", "lastUpdated": t0}, "full"), ("C", {"versionId": "1", "lastUpdated": t0}, "x"),
            ("C", {"versionId": "1", "lastUpdated": t0}, "x")]
    got = {r["id"]: r["v"] for r in latest_per_id(spark.createDataFrame(rows, s)).collect()}
    assert got == {"A": "new", "B": "full", "C": "x"}


def test_drop_nested_column_keeps_shapes(spark):
    df = spark.createDataFrame(
        [(1, [{"a": 1, "b": 2}], {"x": 1, "y": {"p": 1, "q": 2}}), (2, None, None), (3, [], {"x": None, "y": None})],
        "k int, xs array<struct<a:int,b:int>>, s struct<x:int,y:struct<p:int,q:int>>",
    )
    out = drop_nested_column(df, "xs.b")
    assert out.schema["xs"].dataType.simpleString() == "array<struct<a:int>>"
    assert [r["xs"] for r in out.orderBy("k").collect()] == [[(1,)], None, []]
    out = drop_nested_column(df, "s.y.q")
    assert [r["s"] for r in out.orderBy("k").collect()] == [(1, (1,)), None, (None, None)]
    assert drop_nested_column(df, "s.nothing").columns == df.columns
    assert drop_nested_column(df, "xs").columns == ["k", "s"]


def test_nest_operators(spark):
    parent = spark.createDataFrame([("P1",), ("P2",), ("P3",)], "id string")
    child = spark.createDataFrame([("C2", "P1"), ("C1", "P1"), ("C3", "P2"), ("C4", None), ("C5", "PX")], "cid string, pid string")
    got = {r["id"]: [c["cid"] for c in r["kids"]] for r in nest_many(parent, child, "id", "pid", "kids", ["cid"]).collect()}
    assert got == {"P1": ["C1", "C2"], "P2": ["C3"], "P3": []}
    where = nest_many_where(parent, child, F.col("id") == F.col("_child.v.pid"), "id", "kids", ["cid"])
    assert {r["id"]: [c["cid"] for c in r["kids"]] for r in where.collect()} == got
    first = nest_one_where(parent, child, F.col("id") == F.col("_child.v.pid"), "id", "kid", ["cid"]).collect()
    assert {r["id"]: r["kid"] and r["kid"]["cid"] for r in first} == {"P1": "C1", "P2": "C3", "P3": None}
    lists = spark.createDataFrame([("P1", ["C1", "C1", "C3"]), ("P2", []), ("P3", None)], "id string, ids array<string>")
    m = {r["id"]: [c["cid"] for c in r["kids"]] for r in nest_by_membership(lists, child, "id", "ids", "cid", "kids", ["cid"]).collect()}
    assert m == {"P1": ["C1", "C3"], "P2": [], "P3": []}
    orgs = spark.createDataFrame([("O1", "b"), ("O1", "a"), ("O2", "c")], "oid string, name string")
    pats = spark.createDataFrame([("P1", "O1"), ("P2", None), ("P3", "O9")], "id string, org string")
    one = {r["id"]: r["o"] for r in nest_one(pats, orgs, "org", "oid", "o").collect()}
    assert one["P1"]["name"] == "a" and one["P2"] is None and one["P3"] is None
