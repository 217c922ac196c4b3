"""The compacted store of a stream: same rows before, during and after a compaction, whatever stops midway."""

from __future__ import annotations

import datetime as dt

import pytest

from chartfold.streaming.store import KeyedStore, fill_store, latest_resources

LINES = "line_id bigint, resource_file string, received timestamp, line string"


def line(number, patient, version, day=1):
    """A made-up line of a delta export."""
    text = f'  {{"resourceType":"Patient","id":"{patient}","meta":{{"versionId":"{version}"}},"gender":"n{number}"}}\r'
    return (number, "pt", dt.datetime(2022, 1, day), text)


def state(df):
    return {r.id: (r.version_id, r.line_id) for r in df.collect()}


def test_stream_with_compactions_and_restart(spark, tmp_path):
    lines, store = f"{tmp_path}/lines", latest_resources(spark, f"{tmp_path}/store")
    first = [[line(1, "A", 1), line(2, "B", 9)], [line(3, "A", 3), (4, "pt", dt.datetime(2022, 1, 1), "{broken")], [line(5, "A", 2), line(6, "C", 1)]]
    for rows in first:
        spark.createDataFrame(rows, LINES).coalesce(1).write.mode("append").parquet(lines)
    assert state(fill_store(store, lines, f"{tmp_path}/checkpoint", compact_every=2)) == {"A": (3, 3), "B": (9, 2), "C": (1, 6)}
    # After a compaction an older version still loses, and of equal ones the latest received wins.
    spark.createDataFrame([line(7, "B", 8), line(8, "C", 1, day=2), line(9, "A", 3, day=1)], LINES).coalesce(1).write.mode("append").parquet(lines)
    out = fill_store(store, lines, f"{tmp_path}/checkpoint", compact_every=2)
    assert state(out) == {"A": (3, 9), "B": (9, 2), "C": (1, 8)}
    assert out.where("id = 'B'").first().resource == '{"resourceType":"Patient","id":"B","meta":{"versionId":"9"},"gender":"n2"}'


def test_stopped_and_repeated_steps_change_nothing(spark, tmp_path, monkeypatch):
    store = KeyedStore(spark, f"{tmp_path}/store", ["k"], ["v"])
    rows = lambda *pairs: spark.createDataFrame(list(pairs), "k string, v int, x string")
    content = lambda: sorted(map(tuple, store.read().collect()))
    assert store.read() is None
    store.compact()
    store.add(rows(("a", 1, "old"), ("b", 5, "b")), 0)
    store.add(rows(("a", 2, "new"), ("a", 1, "older")), 1)
    want = [("a", 2, "new"), ("b", 5, "b")]
    assert content() == want
    store.add(rows(("a", 99, "a batch that was taken before")), 1)
    assert content() == want

    def stop(*args):
        raise RuntimeError("stopped before the log entry")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(KeyedStore, "_log", stop)
        store.compact()
    assert content() == want and len(store._live()[1]) == 2
    reader = store.read()
    store.compact()
    assert content() == want == sorted(map(tuple, reader.collect())) and len(store._live()[1]) == 1
    store.compact()
    store.add(rows(("b", 4, "late"), ("c", 0, None)), 2)
    assert content() == [*want, ("c", 0, None)] and len(store._live()[1]) == 2
