"""Checking, packing and storing rows in the vector collection (rows made up for the tests)."""

from __future__ import annotations

import datetime
import glob
import os


from vectorfeed.operators import store as st

ROW_SCHEMA = "id long, batch_id long, text string, embedding array<float>, model string, embedded_at timestamp"
T0 = datetime.datetime(2026, 3, 1, 12, 0, 0)


def vec(n=768, value=0.5):
    return [value] * n


CASES = [
    (1, "a" * 5000, vec(), None),
    (2, "a" * 5001, vec(), "text_too_long"),
    (3, "é" * 2501, vec(), "text_too_long"),
    (4, None, vec(), "null_text"),
    (5, "ok", vec(5), "bad_dimension"),
    (6, "ok", vec(767), "bad_dimension"),
    (7, "ok", vec(769), "bad_dimension"),
    (8, "ok", None, "bad_dimension"),
    (9, "ok", vec()[:-1] + [None], "bad_vector"),
    (10, "ok", vec()[:-1] + [float("nan")], "bad_vector"),
    (11, "ok", vec()[:-1] + [float("inf")], "bad_vector"),
    (12, "ok", vec(value=0.0), "bad_vector"),
    (13, "", vec(), None),
    (14, None, None, "null_text"),
]


def rows(spark, cases=CASES, batch=0):
    data = [(i, batch, t, e, "m", T0) for i, t, e, _ in cases]
    return spark.createDataFrame(data, ROW_SCHEMA)


def test_reasons_in_order(spark):
    got = {r["id"]: r for r in st.validate_vectors(rows(spark)).collect()}
    for i, text, _, reason in CASES:
        assert got[i]["reason"] == reason, i
        assert got[i]["status"] == ("stored" if reason is None else "rejected")
        assert got[i]["n_bytes"] == (None if text is None else len(text.encode("utf-8")))


def test_char_unit_accepts_two_byte_text(spark):
    got = st.validate_vectors(rows(spark, [CASES[2]]), unit="chars").first()
    assert got["reason"] is None


def test_pack_dynamic_fields_formats_utc_time(spark):
    data = [
        (1, 0, "t", vec(), "m1", datetime.datetime(2026, 3, 1, 12, 0, 0)),
        (2, 0, "t", vec(), None, datetime.datetime(2026, 3, 1, 12, 0, 0, 250000)),
        (3, 0, "t", vec(), "m3", None),
    ]
    packed = {r["id"]: r["extra"] for r in st.pack_dynamic_fields(spark.createDataFrame(data, ROW_SCHEMA)).collect()}
    assert packed[1] == {"model": "m1", "embedded_at": "2026-03-01 12:00:00"}
    assert packed[2] == {"model": None, "embedded_at": "2026-03-01 12:00:00.25"}
    assert packed[3] == {"model": "m3", "embedded_at": None}


def test_model_input_flattens_line_feeds_only(spark):
    df = spark.createDataFrame([(1, "a\r\nb\tc\n")], "id long, text string")
    row = st.model_input(df).first()
    assert row["model_input"] == "a\r b\tc " and len(row["model_input"]) == len(row["text"])


def test_ingest_report_counts(spark):
    outcomes = st.check_rows(rows(spark))
    report = {(r["status"], r["reason"]): r["n"] for r in st.ingest_report(outcomes).collect()}
    assert report[("stored", None)] == 2
    assert sum(report.values()) == len(CASES)
