"""Property tests: nest joins equal the plain join-then-group form on random rows."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from chartfold.operators.nesting import nest_by_membership, nest_many

ids = st.sampled_from(["a", "b", "c", "d", None])
parents_st = st.lists(st.sampled_from(["a", "b", "c", "d", "e"]), unique=True, min_size=1, max_size=5)
children_st = st.lists(st.tuples(st.integers(0, 50), ids), max_size=12)
lists_st = st.lists(st.one_of(st.none(), st.lists(ids, max_size=4)), min_size=1, max_size=5)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(parents=parents_st, children=children_st)
def test_nest_many_is_join_then_group(spark, parents, children):
    p = spark.createDataFrame([(x,) for x in parents], "id string")
    c = spark.createDataFrame([(f"c{i:03d}-{k}", fk) for k, (i, fk) in enumerate(children)], "cid string, fk string")
    got = {r["id"]: [x["cid"] for x in r["kids"]] for r in nest_many(p, c, "id", "fk", "kids", ["cid"]).collect()}
    want = {x: sorted(f"c{i:03d}-{k}" for k, (i, fk) in enumerate(children) if fk == x) for x in parents}
    assert got == want


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lists=lists_st, children=children_st)
def test_nest_by_membership_is_array_contains(spark, lists, children):
    rows = [(f"p{i}", ls) for i, ls in enumerate(lists)]
    kids = {}
    for k, (i, key) in enumerate(children):
        if key is not None:
            kids.setdefault(key, []).append(f"k{i:03d}-{k}")
    child_rows = [(cid, key) for key, cids in kids.items() for cid in cids]
    p = spark.createDataFrame(rows, "id string, ids array<string>")
    c = spark.createDataFrame(child_rows, "cid string, key string")
    got = {r["id"]: [x["cid"] for x in r["kids"]] for r in nest_by_membership(p, c, "id", "ids", "key", "kids", ["cid"]).collect()}
    want = {pid: sorted(cid for cid, key in child_rows if ls is not None and key in ls) for pid, ls in rows}
    assert got == want
