"""Change-feed operators on small records built here (all content is made up for the tests)."""

from __future__ import annotations

import datetime
import json

from pyspark.sql import functions as F

from vectorfeed.operators import changes as ch
from vectorfeed.operators.sequence import with_dense_sequence
from vectorfeed.schemas import BROKER_RECORD_SCHEMA

TOPIC = "mongo-topic-.people_db.people_coll"
T0 = datetime.datetime(2026, 3, 2, 10, 0, 0)


def envelope(payload) -> bytes:
    body = payload if isinstance(payload, str) else json.dumps(payload, ensure_ascii=False)
    return json.dumps({"schema": {"type": "string", "optional": False}, "payload": body}, ensure_ascii=False).encode()


def event(op, oid, doc=None, db="people_db", coll="people_coll", t=None, i=1) -> dict:
    ev = {"operationType": op, "ns": {"db": db, "coll": coll}, "documentKey": {"_id": {"$oid": oid}}}
    if t is not None:
        ev["clusterTime"] = {"$timestamp": {"t": t, "i": i}}
    if doc is not None:
        ev["fullDocument"] = doc
    return ev


def records(spark, values, topic=TOPIC, keys=None):
    rows = []
    for offset, value in enumerate(values):
        key = None if keys is None else keys[offset]
        rows.append((key, value, topic, 0, offset, T0, 0))
    return spark.createDataFrame(rows, BROKER_RECORD_SCHEMA)


# Envelope and event cases: (value bytes, expected reason, expected doc).
CASES = [
    (envelope(event("insert", "a1", {"name": "Zoë", "age": 31})), None, {"name": "Zoë", "age": "31"}),
    (
        json.dumps({"payload": {"fullDocument": {"_id": {"$oid": "a1"}, "tags": [1, "z"], "ok": True, "x": 1.5, "z": None}}}).encode(),
        None,
        {"_id": '{"$oid":"a1"}', "tags": '[1,"z"]', "ok": "true", "x": "1.5", "z": None},
    ),
    (b'{"payload":{"fullDocument":{}}}', None, {}),
    (b'{"payload":{"fullDocument":{"a":1,"a":2}}}', "duplicate_key", None),
    (envelope({"operationType": "delete", "documentKey": {"_id": 7}}), "no_document", None),
    (b'{"payload":"not json"}', "bad_payload", None),
    (b'{"other":1}', "bad_envelope", None),
    (b"not json", "bad_envelope", None),
    (None, "null_value", None),
    (envelope(event("insert", "a2", {"n": 1})) + b" junk", "bad_envelope", None),
    (b'{"payload":"{\\"fullDocument\\":{\\"n\\":1}} tail"}', "bad_payload", None),
    (b'{"payload":null}', "bad_envelope", None),
    (b'{"payload":"{\\"fullDocument\\":{\\"v\\":1.50,\\"w\\":39.0}}"}', None, {"v": "1.5", "w": "39.0"}),
    (b'{"payload":{"fullDocument":{"o":{"s":"x\\ud83d\\ude00y"}}}}', None, {"o": '{"s":"x\U0001F600y"}'}),
]


def test_quarantine_reasons_and_documents(spark):
    df = records(spark, [c[0] for c in CASES])
    got = {r["offset"]: r for r in ch.quarantine_bad_records(df).collect()}
    for offset, (_, reason, doc) in enumerate(CASES):
        assert got[offset]["reason"] == reason, offset
        assert got[offset]["doc"] == doc, offset


def test_parse_full_document_keeps_repeats_and_operation(spark):
    value = envelope(event("update", "a1", {"k": "v"}))
    df = records(spark, [value, value])
    rows = ch.parse_full_document(df).collect()
    assert len(rows) == 2
    assert {r["operation"] for r in rows} == {"update"}
    assert rows[0]["doc"] == {"k": "v"}


def test_render_text_sorts_keys_and_escapes(spark):
    doc = {"name": "Zoë", "age": 31, "notes": 'a\nb"c\\', "b": None}
    df = records(spark, [envelope(event("insert", "a1", doc))])
    text = ch.render_document_text(df).first()["text"]
    assert text == '{"fullDocument":{"age":"31","b":null,"name":"Zoë","notes":"a\\nb\\"c\\\\"}}'
    assert json.loads(text)["fullDocument"]["notes"] == 'a\nb"c\\'


def test_render_text_ignores_field_order(spark):
    a = envelope(event("insert", "a1", {"x": "1", "y": "2"}))
    b = envelope(event("insert", "a1", {"y": "2", "x": "1"}))
    texts = [r["text"] for r in ch.render_document_text(records(spark, [a, b])).orderBy("offset").collect()]
    assert texts[0] == texts[1]


def test_render_repr_matches_python_literal(spark):
    doc = {"name": "O'Neil", "q": 'say "hi"', "both": "it's \"x\"", "tab": "a\tb\r\n", "ctl": "\x01​", "none": None, "ë": "ü"}
    df = records(spark, [envelope(event("insert", "a1", doc))])
    expected = repr({"fullDocument": {k: (None if v is None else str(v)) for k, v in doc.items()}})
    assert ch.render_document_repr(df).first()["text"] == expected


def test_scope_keeps_namespace_and_names_topic(spark):
    values = [
        envelope(event("insert", "a1", {"n": 1})),
        envelope(event("insert", "a2", {"n": 1}, db="crm_db")),
        envelope(event("insert", "a3", {"n": 1}, coll="People_coll")),
        b"junk",
    ]
    rows = ch.scope_change_feed(records(spark, values)).collect()
    assert [(r["offset"], r["target_topic"]) for r in rows] == [(0, TOPIC)]


def test_assign_ids_packs_partition_and_offset(spark):
    rows = [(None, b"{}", TOPIC, 3, 5, T0, 0), (None, b"{}", TOPIC, 3, 5, T0, 0), (None, b"{}", TOPIC, 0, 7, T0, 0)]
    df = spark.createDataFrame(rows, BROKER_RECORD_SCHEMA)
    got = sorted(tuple(r) for r in ch.assign_ids(df).collect())
    assert got == [(0, 7, 7), (3, 5, 3 * 2**48 + 5)]


def test_drop_redelivered_records(spark):
    k, v = b'{"_id":1}', envelope(event("insert", "a1", {"n": 1}))
    rows = [
        (k, v, TOPIC, 0, 0, T0, 0),
        (k, v, TOPIC, 0, 0, T0, 0),  # the same record delivered twice
        (k, v, TOPIC, 0, 4, T0, 0),  # redelivered under a later offset
        (None, v, TOPIC, 0, 5, T0, 0),  # NULL key: deduplicated by offset only
        (k, None, TOPIC, 0, 6, T0, 0),
        (k, v, "other", 0, 9, T0, 0),  # another topic keeps its own first copy
    ]
    df = spark.createDataFrame(rows, BROKER_RECORD_SCHEMA)
    once = ch.drop_redelivered_records(df)
    assert sorted((r["topic"], r["offset"]) for r in once.collect()) == sorted([("other", 9), (TOPIC, 0), (TOPIC, 5), (TOPIC, 6)])
    twice = ch.drop_redelivered_records(once)
    assert sorted(map(repr, twice.collect())) == sorted(map(repr, once.collect()))


def test_latest_state_orders_snapshot_first_then_cluster_time(spark):
    values = [
        envelope(event("update", "d1", {"v": "late"}, t=200)),
        envelope(event("insert", "d1", {"v": "snapshot"})),  # snapshot copy: no cluster time
        envelope(event("replace", "d1", {"v": "early"}, t=100)),
        envelope(event("insert", "d2", {"v": "x"}, t=50)),
        envelope(event("delete", "d2", t=60)),
        envelope(event("update", "d3", None, t=70)),  # update whose document was gone: skipped
        envelope(event("insert", "d4", {"v": "other"}, db="crm_db", t=10)),
    ]
    state = {r["oid"]: r for r in ch.latest_document_state(records(spark, values)).collect()}
    assert set(state) == {"d1"}
    assert state["d1"]["doc"] == {"v": "late"} and state["d1"]["offset"] == 0


def test_merge_is_idempotent(spark):
    values = [envelope(event("insert", "d1", {"v": "1"}, t=1)), envelope(event("update", "d1", {"v": "2"}, t=2))]
    events = ch.latest_state_events(records(spark, values))
    first = ch.merge_latest(events)
    again = ch.merge_latest(first.unionByName(events))
    assert sorted(map(str, first.collect())) == sorted(map(str, again.collect()))


def test_lookup_uses_current_collection(spark):
    values = [envelope(event("update", "d1", {"v": "old"}, t=1)), envelope(event("update", "gone", {"v": "x"}, t=2))]
    current = spark.createDataFrame([("d1", '{"v":"now"}', T0)], "oid string, doc string, read_at timestamp")
    updates = ch.update_events(records(spark, values))
    rows = {r["oid"]: r["doc"] for r in ch.lookup_full_document(updates, current).collect()}
    assert rows == {"d1": '{"v":"now"}', "gone": None}


def test_hot_keys_are_broadcast_or_dealt_among_copies(spark, scratch_dir):
    import os

    from vectorfeed.operators.rows import hot_keys, join_with_hot_keys

    left = spark.createDataFrame([(i, "hot" if i % 3 == 0 else f"k{i}") for i in range(300)] + [(999, None)], "n long, oid string")
    right = spark.createDataFrame([("hot", "H"), ("k1", "one")], "oid string, doc string")
    assert hot_keys(left, "oid", share=0.1) == ["hot"]
    plain = sorted(map(repr, left.join(right, "oid", "left").select("n", "oid", "doc").collect()))
    small = join_with_hot_keys(left, right, "oid", "left")
    split = join_with_hot_keys(left, right, "oid", "left", os.path.join(scratch_dir, "left"), max_broadcast_bytes=0)
    hot_only = join_with_hot_keys(left, right, "oid", "left", os.path.join(scratch_dir, "again"), max_broadcast_bytes=5)
    for joined in (small, split, hot_only):
        assert sorted(map(repr, joined.select("n", "oid", "doc").collect())) == plain


def test_snapshot_and_encode_round_trip(spark):
    current = spark.createDataFrame(
        [("d1", '{"b": 2, "a": "x", "n": null}', T0), ("d2", '{"a":1,"a":2}', T0), ("d3", "[1]", T0)],
        "oid string, doc string, read_at timestamp",
    )
    snap = {r["oid"]: r["doc"] for r in ch.snapshot_as_inserts(current).collect()}
    assert snap == {"d1": {"b": "2", "a": "x", "n": None}, "d2": None, "d3": None}
    encoded = ch.encode_change_records(ch.snapshot_as_inserts(current))
    assert [r["oid"] for r in encoded.collect()] == ["d1"]
    as_records = encoded.select(
        "key", "value", "topic", F.lit(0).alias("partition"), F.lit(0).cast("long").alias("offset"),
        F.lit(T0).alias("timestamp"), F.lit(0).alias("timestampType"),
    )
    back = ch.quarantine_bad_records(as_records).first()
    assert back["reason"] is None and back["doc"] == {"b": "2", "a": "x", "n": None}
    assert ch.parse_full_document(as_records).first()["operation"] == "insert"


def test_dense_sequence_is_global_and_dense(spark):
    df = spark.range(0, 1000, 1, 7).select((F.col("id") * 7919 % 1000).alias("k"))
    got = [r["seq"] for r in with_dense_sequence(df, [F.col("k")]).orderBy("k").collect()]
    assert got == list(range(1, 1001))


def test_copy_existing_numbers_snapshot_then_changes(spark):
    current = spark.createDataFrame([("b", '{"v":1}', T0), ("a", '{"v":2}', T0)], "oid string, doc string, read_at timestamp")
    copy_key = json.dumps({"_id": {"_id": {"$oid": "a"}, "copyingData": True}}).encode()
    values = [
        envelope(event("insert", "a", {"v": 2})),
        envelope(event("update", "b", {"v": 9}, t=5)),
        envelope(event("delete", "a", t=6)),
    ]
    df = records(spark, values, keys=[copy_key, b'{"_id":{"_data":"1"}}', None])
    parts = ch.copy_existing_changes(current, df)
    rows = with_dense_sequence(parts, ch.sequence_order()).orderBy("seq").collect()
    assert [(r["seq"], r["source"], r["oid"], r["operation"]) for r in rows] == [
        (1, "snapshot", "a", "insert"),
        (2, "snapshot", "b", "insert"),
        (3, "change", "b", "update"),
        (4, "change", "a", "delete"),
    ]
    assert rows[2]["doc"] == {"v": "1"} and rows[3]["doc"] is None


def test_document_change_counts(spark):
    values = [
        envelope(event("insert", "hot", {"v": 1}, t=1)),
        envelope(event("update", "hot", {"v": 2}, t=2)),
        envelope(event("update", "hot", {"v": 3}, t=3)),
        envelope(event("delete", "hot", t=4)),
        envelope(event("replace", "cold", {"v": 1}, t=5)),
        envelope(event("insert", "elsewhere", {"v": 1}, db="crm_db", t=6)),
        b"broken",
    ]
    df = records(spark, values).unionByName(records(spark, values[:1]))  # a repeated delivery counts once
    got = {r["oid"]: tuple(r)[1:] for r in ch.document_change_counts(df).collect()}
    assert got == {"hot": (4, 1, 2, 0, 1), "cold": (1, 0, 0, 1, 0)}
