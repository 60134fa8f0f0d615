"""Streaming ingest and streaming answers over folders of made-up files."""

from __future__ import annotations

import datetime
import json
import os
from vectorfeed.plans import jobs
from vectorfeed.schemas import BROKER_RECORD_SCHEMA

TOPIC = "mongo-topic-.people_db.people_coll"
T0 = datetime.datetime(2026, 3, 2, 10, 0, 0)


def value(oid, doc, op="insert"):
    ev = {"operationType": op, "ns": {"db": "people_db", "coll": "people_coll"}, "documentKey": {"_id": {"$oid": oid}}, "fullDocument": doc}
    return json.dumps({"payload": json.dumps(ev)}).encode()


def write_records(spark, folder, rows):
    spark.createDataFrame(rows, BROKER_RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_question_stream_reads_tables_kept_as_folders(spark, scratch_dir):
    """A table of several files is read as a stream like one of a single file."""
    path = lambda name: os.path.join(scratch_dir, f"{name}.parquet")
    log = spark.createDataFrame([(i, T0, f"/query?question=q{i}") for i in (1, 2)], "query_id long, ts timestamp, url string")
    log.repartition(2, "query_id").write.parquet(path("query_log"))
    spark.createDataFrame([(i, [1.0] * 768) for i in (1, 2)], "query_id long, embedding array<float>").write.parquet(path("question_vectors"))
    schema = "id long, batch_id long, text string, embedding array<float>, model string, embedded_at timestamp"
    spark.createDataFrame([(10, 0, "doc", [1.0] * 768, "m", T0)], schema).write.parquet(path("embedded_texts"))
    answers = jobs.answer_question_stream(spark, scratch_dir).collect()
    assert sorted((r.query_id, r.question, r.context) for r in answers) == [(1, "q1", '["doc"]'), (2, "q2", '["doc"]')]


def test_feed_is_read_from_a_table_kept_as_a_folder(spark, scratch_dir):
    """The service, and the feed on its own, take in the records of every file of the table."""
    path = lambda name: os.path.join(scratch_dir, f"{name}.parquet")
    for i in range(3):
        write_records(spark, path("change_records"), [(None, value("a", {"n": i}), TOPIC, 0, i, T0, 0)])
    spark.createDataFrame([(1, T0, "/query?question=n")], "query_id long, ts timestamp, url string").write.parquet(path("query_log"))
    assert [r.collection_rows for r in jobs.answer_from_live_feed(spark, scratch_dir).collect()] == [3]
    assert jobs.read_change_stream(spark, scratch_dir).count() == jobs.ingest_stream(spark, scratch_dir).count() == 3
