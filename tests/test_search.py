"""Exact and index search against brute force on vectors built here."""

from __future__ import annotations

import math
import os
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from vectorfeed.functions.vectors import cosine_similarity, cosine_similarity_batched
from vectorfeed.operators import search as srch


def round6(x: float) -> float:
    return float(Decimal(x).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP))


def brute_force(questions, vectors, k):
    out = []
    for qid, q in questions:
        if q is None:
            continue
        q = np.asarray(q, dtype=np.float32).astype(np.float64)
        if not np.isfinite(q).all() or not q.any():
            continue
        scored = []
        for vid, v in vectors:
            v = np.asarray(v, dtype=np.float32).astype(np.float64)
            scored.append((round6(float(q @ v / (np.linalg.norm(q) * np.linalg.norm(v)))), vid))
        scored.sort(key=lambda t: (-t[0], t[1]))
        out += [(qid, rank + 1, vid, s) for rank, (s, vid) in enumerate(scored[:k])]
    return sorted(out)


def frames(spark, questions, vectors, dim):
    q = spark.createDataFrame(questions, "query_id long, embedding array<float>")
    v = spark.createDataFrame(vectors, "id long, embedding array<float>")
    return q, v


def test_fixture_cases_with_ties_negatives_and_zero(spark):
    vectors = [(1, [1.0, 0.0]), (2, [5.0, 0.0]), (3, [3.0, 4.0]), (4, [0.0, 1.0]), (5, [-1.0, 0.0])]
    questions = [(1, [1.0, 0.0]), (2, [0.0, 0.0]), (3, None), (4, [float("nan"), 1.0])]
    q, v = frames(spark, questions, vectors, 2)
    got = sorted(tuple(r) for r in srch.search_exact(q, v, k=400, dim=2).collect())
    assert got == [(1, 1, 1, 1.0), (1, 2, 2, 1.0), (1, 3, 3, 0.6), (1, 4, 4, 0.0), (1, 5, 5, -1.0)]


def test_both_plans_match_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(7)
    base = rng.normal(size=(40, 8))
    vectors = [(i, base[i % 30].tolist()) for i in range(40)]  # ids 30..39 repeat earlier vectors: ties
    questions = [(100 + j, rng.normal(size=8).tolist()) for j in range(9)]
    q, v = frames(spark, questions, vectors, 8)
    want = brute_force(questions, vectors, 5)
    qs = srch.valid_questions(q, 8).select("query_id", F.lit(0).alias("block"), F.col("embedding").alias("qvec"))
    vs = v.select("id", F.lit(0).alias("block"), "embedding").repartition(3)
    cogrouped = srch.cogroup_candidates(qs, vs, 5, 8, vectors_per_block=7, questions_per_block=2)
    assert sorted(tuple(r) for r in srch.rank_top_k(cogrouped, 5).collect()) == want
    monkeypatch.setattr(srch, "BROADCAST_QUESTIONS", 2)
    broadcast = srch.block_candidates(qs, vs, 5, 8, by_block=False, plan="broadcast")
    assert sorted(tuple(r) for r in srch.rank_top_k(broadcast, 5).collect()) == want
    assert sorted(tuple(r) for r in srch.search_exact(q, v, k=5, dim=8).collect()) == want


def test_cut_orders_ties_by_id_and_counts_repeats_once():
    q = np.array([0, 0, 0, 0, 0, 1, 1])
    v = np.array([3, 1, 1, 2, 4, 6, 5])
    s = srch.round_half_up(np.array([0.5000004, 0.9, 0.9, 0.5, 0.1, 0.2, 0.3]))
    kept = srch.prune_candidates(q, v, s, k=2)
    assert kept[1].tolist() == [1, 2, 5, 6]


def test_many_equal_vectors_leave_k_candidates_a_task(spark):
    q, v = frames(spark, [(1, [1.0, 1.0]), (2, [1.0, 1.0])], [(i, [2.0, 2.0]) for i in range(5000)], 2)
    qs = q.select("query_id", F.lit(0).alias("block"), F.col("embedding").alias("qvec"))
    vs = v.select("id", F.lit(0).alias("block"), "embedding").repartition(3)
    for plan in ("broadcast", "cogroup"):
        counts = srch.block_candidates(qs, vs, 10, 2, by_block=False, plan=plan).groupBy("query_id", F.spark_partition_id()).count()
        assert all(r["count"] <= 10 for r in counts.collect())
    hits = srch.search_exact(q, v, k=10, dim=2).collect()
    assert sorted((r["query_id"], r["rank"], r["id"]) for r in hits) == [(n, i + 1, i) for n in (1, 2) for i in range(10)]


def test_hits_texts_and_native_cosine(spark):
    vectors = [(1, [1.0, 0.0]), (2, [1.0, 1.0])]
    q, v = frames(spark, [(1, [1.0, 0.0])], vectors, 2)
    stored = v.withColumn("text", F.concat(F.lit("t"), F.col("id").cast("string")))
    hits = srch.fetch_output_fields(srch.search_exact(q, v, k=400, dim=2), stored)
    collected = srch.collect_hit_texts(hits).first()
    assert collected["texts"] == ["t1", "t2"] and collected["n_hits"] == 2
    pairs = spark.createDataFrame(
        [([3.0, 4.0], [3.0, 4.0]), ([1.0, 0.0], [0.0, 0.0]), ([1.0, 2.0], [2.0, 1.0]), ([1.0], [1.0, 0.0]), (None, [1.0])],
        "a array<double>, b array<double>",
    )
    native = [r[0] for r in pairs.select(cosine_similarity(F.col("a"), F.col("b"))).collect()]
    batched = [r[0] for r in pairs.select(cosine_similarity_batched(F.col("a"), F.col("b"))).collect()]
    assert math.isclose(native[0], 1.0) and native[1] is None and math.isclose(native[2], 0.8)
    assert native[3] is None and native[4] is None
    assert [None if x is None else round(x, 12) for x in batched] == [None if x is None else round(x, 12) for x in native]


def clustered(rng, n, dim, centers=6):
    means = rng.normal(size=(centers, dim)) * 3
    return [(i, (means[i % centers] + rng.normal(size=dim)).tolist()) for i in range(n)]


def test_tree_cut_equals_single_cut(spark):
    rng = np.random.default_rng(1)
    rows = [(int(q), int(i), float(np.round(rng.random(), 3))) for q in range(3) for i in range(300)]
    candidates = spark.createDataFrame(rows, srch.CANDIDATE_SCHEMA).repartition(40)
    single = srch.rank_top_k(candidates, k=25, buckets=1)
    tree = srch.rank_top_k(candidates, k=25, buckets=7)
    assert sorted(map(tuple, tree.collect())) == sorted(map(tuple, single.collect()))


def test_best_hits_hold_few_candidates_however_many_vectors_come():
    rng = np.random.default_rng(5)
    q_unit, v_unit = (srch.unit_rows(rng.normal(size=(n, 6))) for n in (300, 20_000))
    # The best vectors come last, so every part brings new candidates.
    v_unit = v_unit[np.argsort((v_unit @ q_unit.T).max(axis=1))]
    best = srch._BestHits(q_unit, 5)
    for start in range(0, len(v_unit), 200):
        best.add(np.arange(300), np.arange(start, start + 200), v_unit[start : start + 200])
        assert all(sum(len(part[0]) for part in held) <= 2 * 5 * srch.QUESTION_CHUNK for held in best.held)
    found = pa.Table.from_batches(best.hits(np.arange(300))).to_pandas()
    scores = srch.round_half_up(q_unit @ v_unit.T)
    for question, hits in found.groupby("query_id"):
        assert hits["id"].tolist() == np.lexsort((np.arange(len(v_unit)), -scores[question]))[:5].tolist()
    assert found["query_id"].nunique() == 300


def test_pair_scores_in_blocks_of_questions(spark):
    rng = np.random.default_rng(6)
    questions, vectors = ([(i, rng.normal(size=4).tolist()) for i in range(n)] for n in (40, 30))
    pairs = spark.createDataFrame([(q, v) for q in range(40) for v in range(q % 30)], "query_id long, id long")
    frames = [spark.createDataFrame(rows, f"{key} long, embedding array<float>") for rows, key in ((questions, "query_id"), (vectors, "id"))]
    scored = srch.pair_scores(pairs, *frames, dim=4, max_bytes=200).collect()
    assert sorted((r.query_id, r.id) for r in scored) == [(q, v) for q in range(40) for v in range(q % 30)]
    for r in scored:
        q, v = np.array(questions[r.query_id][1]), np.array(vectors[r.id][1])
        assert abs(r.score - q @ v / np.linalg.norm(q) / np.linalg.norm(v)) < 1e-6
