"""Inputs that once stopped or changed a job; all rows are made up for the tests."""

from __future__ import annotations

import datetime
import json
import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

import vectorfeed
from vectorfeed.operators.answers import completion_chunks
from vectorfeed.operators.changes import parse_full_document, snapshot_as_inserts
from vectorfeed.schemas import BROKER_RECORD_SCHEMA

TOPIC = "mongo-topic-.people_db.people_coll"
T0 = datetime.datetime(2026, 3, 2, 10, 0, 0)


def record(oid, doc, offset, op="insert", topic=TOPIC):
    event = {"operationType": op, "ns": {"db": "people_db", "coll": "people_coll"}, "documentKey": {"_id": {"$oid": oid}}}
    if doc is not None:
        event["fullDocument"] = doc
    return (None, json.dumps({"payload": json.dumps(event)}).encode(), topic, 0, offset, T0, 0)


def records(spark, *rows):
    return spark.createDataFrame(list(rows), BROKER_RECORD_SCHEMA)


def test_escapes_in_plain_text_stay(spark):
    """Made-up values: escapes written out in a plain string are text, whatever the string begins with."""
    escaped = "\\u" + "d83d" + "\\u" + "de00"
    values = {"text": escaped, "brace": f"{{see {escaped}}}", "json": f'{{"a":"{escaped}"}}', "nested": {"a": chr(0x1F600)}, "n": None}
    expected = values | {"nested": f'{{"a":"{chr(0x1F600)}"}}'}
    text = json.dumps(values)
    event = json.dumps({"payload": json.dumps({"fullDocument": values})})
    current = spark.createDataFrame([("a", text)], "oid string, doc string")
    assert snapshot_as_inserts(current).first().doc == expected
    change = spark.createDataFrame([(None, event.encode(), "t", 0, 0, T0, 0)], BROKER_RECORD_SCHEMA)
    assert parse_full_document(change).first().doc == expected


def test_reply_line_with_a_repeated_field_is_read(spark):
    lines = [
        'data: {"id":1,"id":2,"choices":[{"delta":{"content":"yes"}}]}',
        "data: [1,1]",
        'data: {"choices":[{"delta":{"content":"no","content":"last"}},{"delta":{"content":"no","content":5}},7]}',
    ]
    chunks = spark.createDataFrame([("\n".join(lines),)], "body string").select(completion_chunks(F.col("body")).alias("c")).first().c
    assert [tuple(c) for c in chunks] == [(0, 0, "yes"), (2, 0, "last"), (2, 1, ""), (2, 2, "")]


def test_first_job_of_a_session_without_settings_writes(tmp_path):
    code = (
        "from vectorfeed.session import local_session, work_dir\n"
        "spark = local_session(1, memory='1g')\n"
        "for name in 'ab':\n"
        "    path = work_dir(spark, name)\n"
        "    spark.range(3).write.parquet(path)\n"
        "    print('rows', spark.read.parquet(path).count())\n"
    )
    root = os.path.dirname(os.path.dirname(vectorfeed.__file__))
    run = subprocess.run(
        [sys.executable, "-c", code], env=os.environ | {"PYTHONPATH": root}, cwd=tmp_path, capture_output=True, text=True, timeout=300
    )
    assert run.stdout.split("\n")[:2] == ["rows 3", "rows 3"], run.stderr[-2000:]
