"""Table-level jobs on the smallest test tables, against reference SQL and brute force."""

from __future__ import annotations

import json
import math
import os

import numpy as np
import pyarrow.parquet as pq
import pytest
from helpers import difference, duckdb_rows, spark_rows

from vectorfeed.plans import jobs
from vectorfeed.plans.reference_sql import names, reference_sql


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", names())
def test_job_matches_reference_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    want = duckdb_rows(data_dir, reference_sql(name))
    got = spark_rows(getattr(jobs, name)(spark, data_dir))
    missing, extra = difference(want, got)
    assert not missing and not extra, (missing[:2], extra[:2])


def _payload(value):
    try:
        envelope = json.loads(value.decode("utf-8", "replace"))
    except ValueError:
        return None
    payload = envelope.get("payload") if isinstance(envelope, dict) else None
    if payload is None or isinstance(payload, str):
        return payload
    return json.dumps(payload)


def test_quarantine_counts_match_python_reading(spark, small_dir):
    rows = pq.read_table(f"{small_dir}/change_records.parquet").to_pylist()
    seen = {}
    for r in rows:
        seen.setdefault((r["partition"], r["offset"]), r)
    want = {}
    for key, r in seen.items():
        if r["value"] is None:
            reason = "null_value"
        else:
            payload = _payload(r["value"])
            try:
                event = json.loads(payload) if payload is not None else None
            except ValueError:
                event = "bad"
            if payload is None:
                reason = "bad_envelope"
            elif not isinstance(event, dict):
                reason = "bad_payload"
            elif not isinstance(event.get("fullDocument"), dict):
                reason = "no_document"
            else:
                pairs = json.loads(payload, object_pairs_hook=lambda p: p)
                doc_pairs = [v for k, v in pairs if k == "fullDocument"][-1]
                keys = [k for k, _ in doc_pairs]
                reason = "duplicate_key" if len(keys) != len(set(keys)) else None
        want[key] = reason
    got = {(r["partition"], r["offset"]): r["reason"] for r in jobs.quarantine_bad_records(spark, small_dir).collect()}
    assert got == want
    report = jobs.quarantine_report(spark, small_dir).collect()
    assert sum(r["n"] for r in report) == len(seen)


def test_index_jobs_laws(spark, small_dir):
    recall = sorted((r["nprobe"], r["recall"]) for r in jobs.ivf_recall_at_k(spark, small_dir).collect())
    assert recall[0][1] <= recall[1][1] <= recall[2][1]
    cells = jobs.build_ivf_index(spark, small_dir).collect()
    stored = jobs._stored(spark, small_dir).count()
    assert len(cells) == stored == len({r["id"] for r in cells})


def test_ingest_jobs_agree(spark, small_dir):
    backfill = {(r["id"], r["text"]) for r in jobs.ingest_backfill(spark, small_dir).collect()}
    stream = {(r["id"], r["text"]) for r in jobs.ingest_stream(spark, small_dir).collect()}
    assert backfill == stream
    texts = {(r["partition"] << 48) + r["offset"]: r["text"] for r in jobs.render_document_text(spark, small_dir).collect()}
    assert all(texts[i] == t and len(t.encode("utf-8")) <= 5000 for i, t in backfill)


def test_answer_jobs_agree_with_retrieval(spark, small_dir):
    contexts = {r["query_id"]: r for r in jobs.retrieve(spark, small_dir).collect()}
    answers = jobs.answer_questions(spark, small_dir).collect()
    assert {r["query_id"] for r in answers} == set(contexts)
    for r in answers:
        assert r["context"] == contexts[r["query_id"]]["context"]
        assert r["answer"].startswith(r["question"])
    streamed = jobs.answer_question_stream(spark, small_dir).collect()
    assert sorted(map(tuple, streamed)) == sorted(map(tuple, answers))


def test_embeddings_are_finite_and_shared(spark, small_dir):
    rows = jobs.embed_questions(spark, small_dir).collect()
    by_question = {}
    for r in rows:
        by_question.setdefault(r["question"], set()).add(tuple(r["embedding"]))
        assert len(r["embedding"]) == 768 and all(math.isfinite(x) for x in r["embedding"])
    assert all(len(v) == 1 for v in by_question.values())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_decoded_values_and_payloads(spark, data_root, folder):
    rows = pq.read_table(f"{data_root}/{folder}/change_records.parquet").to_pylist()
    text = lambda r: None if r["value"] is None else r["value"].decode("utf-8", "replace")
    decoded = spark_rows(jobs.decode_value(spark, f"{data_root}/{folder}"))
    assert difference([(r["partition"], r["offset"], text(r)) for r in rows], decoded) == ([], [])
    # An object as payload comes back with its fields, whatever its spacing.
    plain = lambda payload: payload and json.dumps(json.loads(payload), sort_keys=True) if _is_json(payload) else payload
    want = [(r["partition"], r["offset"], plain(None if r["value"] is None else _payload(r["value"]))) for r in rows]
    got = [(p, o, plain(payload)) for p, o, payload in spark_rows(jobs.extract_payload(spark, f"{data_root}/{folder}"))]
    assert difference(want, got) == ([], [])


def _is_json(text):
    try:
        json.loads(text)
    except (TypeError, ValueError):
        return False
    return True


def test_cells_hold_the_most_similar_vectors(spark, small_dir):
    """Every stored vector is in the cell of the nearest of the given centroids."""
    stored = jobs._stored(spark, small_dir).select("id", "embedding").orderBy("id").collect()
    unit = lambda rows: np.array(rows, float) / np.linalg.norm(np.array(rows, float), axis=1)[:, None]
    centroids = [r.centroid for r in jobs.train_ivf(spark, small_dir).orderBy("cell").collect()]
    similar = unit([r.embedding for r in stored]) @ unit(centroids).T
    got = jobs.assign_cells(spark, small_dir).orderBy("id").collect()
    assert [r.id for r in got] == [r.id for r in stored]
    for row, scores in zip(got, similar):
        assert scores[row.cell] > scores.max() - 1e-12 and abs(row.similarity - scores.max()) < 1e-6


def test_contexts_by_index_are_parts_of_the_exact_ones(spark, small_dir):
    """The index may miss texts but ranks those it finds as the exact search does."""
    exact = {r.query_id: (r.question, json.loads(r.context)) for r in jobs.retrieve(spark, small_dir).collect()}
    found = {r.query_id: r for r in jobs.retrieve_with_index(spark, small_dir).collect()}
    assert set(found) == set(exact)
    for query_id, (question, texts) in exact.items():
        row, left = found[query_id], iter(texts)
        assert row.question == question and row.n_chars == len(row.context)
        assert all(text in left for text in json.loads(row.context)) and bool(json.loads(row.context)) == bool(texts)
