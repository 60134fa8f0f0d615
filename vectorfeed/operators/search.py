"""Cosine top-k search of question vectors against stored vectors.

Scoring questions against vectors is a matrix product, so it runs as one,
in NumPy inside tasks; no (question, vector) pair ever becomes a row.  Two
plans, chosen by the number of questions:

* **Broadcast scan** (bounded question sets).  Questions are cut into blocks
  whose size in bytes is checked against a hard cap; each block is broadcast
  and every task of the vector scan scores its rows against it.  Vectors are
  read where they lie and never shuffled; only each task's candidates move.
* **Co-grouped blocks** (beyond that bound).  Questions and vectors are split
  into bounded blocks by id hash, each pair of blocks meets in one
  co-grouped task, so memory per task stays bounded however many questions
  there are, at the price of shuffling the vectors.

Either way each task keeps at most k candidates per question, and a window
makes the final cut.  Equal question vectors are searched once and share
their hits.

Ranking is by the cosine rounded to 6 places, descending, then by id, so
equal vectors under different ids tie and are ordered by id.  Tasks cut by the
same order, so a text stored very often costs no more than any other.

Vectors may carry a ``block`` (an index cell, or the block of rows newer than
the index) and questions name the blocks they probe; the same scorers then
serve exact search, the inverted-file search and search with fresh rows.

Vectors may also carry the time ``at`` which they were stored, and questions
the time ``until`` which they look; a question then sees no later vector, and
none takes one of its k places.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vectorfeed.functions.vectors import cosine_similarity_batched, vector_problem
from vectorfeed.operators.rows import slices
from vectorfeed.schemas import DEFAULT_TOP_K, EMBEDDING_DIM
from vectorfeed.session import ship_package, work_dir

# Rows of a vector block and of a question block meeting in one co-grouped task.
VECTORS_PER_BLOCK = 65536
QUESTIONS_PER_BLOCK = 4096
# Broadcast scan: questions per broadcast block, its byte cap (float64 vectors),
# and the most blocks (vector scans) before the co-grouped plan is used instead.
BROADCAST_QUESTIONS = 4096
BROADCAST_MAX_BYTES = 64 * 1024 * 1024
MAX_BROADCAST_BLOCKS = 8
# Questions and vectors of one matrix product inside a task.
QUESTION_CHUNK = 256
VECTOR_SLICE = 2048
# Raw scores this far below the k-th best can still round to the same 6 places.
RANK_MARGIN = 1e-6 + 1e-9
# Ids that are broadcast at a time to fetch the rows of hits, and stretches of ids that their scan is narrowed to.
IDS_PER_BROADCAST = 4_000_000
ID_STRETCHES = 64
# Id buckets of a question's candidates that are cut on their own before the final cut.
RANK_BUCKETS = 64

CANDIDATE_SCHEMA = "query_id long, id long, score double"


def valid_questions(questions: DataFrame, dim: int = EMBEDDING_DIM) -> DataFrame:
    """Question rows whose vector is usable: ``dim`` wide, finite and not all zeros."""
    return questions.where(vector_problem(F.col("embedding"), dim).isNull())


def list_matrix(column: pa.ChunkedArray | pa.Array, dim: int) -> np.ndarray:
    """An Arrow list column of equal-width vectors as an (n, dim) float64 matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False)
    return flat.reshape(-1, dim)


def unit_rows(matrix: np.ndarray) -> np.ndarray:
    """Rows scaled to unit length (zero rows stay zero)."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return np.divide(matrix, norms, out=np.zeros_like(matrix), where=norms > 0)


def round_half_up(scores: np.ndarray) -> np.ndarray:
    """Scores rounded to 6 places, halves away from zero."""
    return np.sign(scores) * np.floor(np.abs(scores) * 1e6 + 0.5) / 1e6 + 0.0


def prune_candidates(q_idx, v_ids, scores, k: int):
    """Keep, per question, the ``k`` best candidates by score, then id; a repeated one counts once."""
    if len(q_idx) == 0:
        return q_idx, v_ids, scores
    order = np.lexsort((v_ids, -scores, q_idx))
    q_sorted, v_sorted, s_sorted = q_idx[order], v_ids[order], scores[order]
    new = np.r_[True, (np.diff(q_sorted) != 0) | (np.diff(v_sorted) != 0)]
    q_sorted, v_sorted, s_sorted = q_sorted[new], v_sorted[new], s_sorted[new]
    starts = np.r_[0, np.nonzero(np.diff(q_sorted))[0] + 1]
    counts = np.diff(np.r_[starts, len(q_sorted)])
    keep = np.arange(len(q_sorted)) - np.repeat(starts, counts) < k
    return q_sorted[keep], v_sorted[keep], s_sorted[keep]


class _BestHits:
    """The ``k`` best vectors of every question by rounded cosine, then id, over vectors that come in parts.

    Candidates are kept and cut for ``QUESTION_CHUNK`` questions at a time, and
    a vector that cannot reach a question's k-th best any more is dropped at
    once.  Memory so follows the number of questions, whatever the number of
    vectors.  With times, only the vectors ``at`` or before the question's
    ``until`` count.
    """

    def __init__(self, q_unit: np.ndarray, k: int, until: np.ndarray | None = None):
        self.q_unit, self.k, self.until = q_unit, k, until
        self.least = np.full(len(q_unit), -np.inf)
        self.held: list[list] = [[] for _ in range(0, len(q_unit), QUESTION_CHUNK)]

    def add(self, questions: np.ndarray, v_ids: np.ndarray, v_unit: np.ndarray, at: np.ndarray | None = None) -> None:
        """Score the questions with these (rising) numbers against some vectors."""
        n = len(v_ids)
        cuts = np.searchsorted(questions, np.arange(len(self.held) + 1) * QUESTION_CHUNK)
        for held, first, last in zip(self.held, cuts, cuts[1:]):
            if first == last:
                continue
            some = questions[first:last]
            scores = self.q_unit[some] @ v_unit.T
            if at is not None:
                scores[at[None, :] > self.until[some, None]] = -np.inf
            least = self.least[some]
            if n > self.k:
                least = np.maximum(least, np.partition(scores, n - self.k, axis=1)[:, n - self.k])
            rows, cols = np.nonzero((scores >= least[:, None] - RANK_MARGIN) & (scores > -np.inf))
            held.append((some[rows], v_ids[cols], round_half_up(scores[rows, cols])))
            if sum(len(part[0]) for part in held) > 2 * self.k * QUESTION_CHUNK:
                self._cut(held)

    def _cut(self, held: list) -> None:
        q, v, s = prune_candidates(*(np.concatenate(column) for column in zip(*held)), self.k)
        held[:] = [(q, v, s)]
        last = np.flatnonzero(np.diff(q, append=-1))
        full = last[np.diff(last, prepend=-1) == self.k]
        self.least[q[full]] = s[full]

    def hits(self, q_ids: np.ndarray) -> Iterator[pa.RecordBatch]:
        """``query_id, id, score`` of the best vectors, some questions at a time."""
        for held in self.held:
            if held:
                self._cut(held)
                q, v, s = held[0]
                columns = [pa.array(q_ids[q], pa.int64()), pa.array(v, pa.int64()), pa.array(s, pa.float64())]
                yield pa.RecordBatch.from_arrays(columns, ["query_id", "id", "score"])


def _scan_kernel(bc_questions, k: int, dim: int, by_block: bool):
    def scan(batches):
        q_ids, q_unit, probes, until = bc_questions.value
        best, everyone = _BestHits(q_unit, k, until), np.arange(len(q_ids))
        for batch in slices(batches, VECTOR_SLICE):
            v_ids = batch.column("id").to_numpy()
            v_unit = unit_rows(list_matrix(batch.column("embedding"), dim))
            at = None if until is None else batch.column("at").to_numpy()
            if not by_block:
                best.add(everyone, v_ids, v_unit, at)
                continue
            blocks = batch.column("block").to_numpy()
            for block in np.unique(blocks):
                asking = probes.get(int(block))
                if asking is not None:
                    rows = np.flatnonzero(blocks == block)
                    best.add(asking, v_ids[rows], v_unit[rows], None if at is None else at[rows])
        yield from best.hits(q_ids)

    return scan


def questions_by_id(questions: DataFrame) -> tuple[DataFrame, int]:
    """One row per question (its vector and the blocks it probes), cached, and their number."""
    kept = [F.first(c).alias(c) for c in ("qvec", "until") if c in questions.columns]
    per_question = questions.groupBy("query_id").agg(*kept, F.collect_set("block").alias("blocks"))
    per_question = per_question.persist(StorageLevel.MEMORY_AND_DISK)
    return per_question, per_question.count()


def broadcast_candidates(
    questions: DataFrame, vectors: DataFrame, k: int, dim: int, by_block: bool, grouped: tuple | None = None
) -> DataFrame:
    """Candidates from scanning the vectors once per broadcast block of questions.

    ``questions``: ``query_id, block, qvec``.  They are grouped per question
    (one vector, the list of probed blocks), cut into blocks of at most
    ``BROADCAST_QUESTIONS`` rows and ``BROADCAST_MAX_BYTES`` bytes, and each
    block is collected and broadcast on its own, so the driver never holds
    more than one bounded block.
    """
    spark = questions.sparkSession
    per_question, total = grouped if grouped is not None else questions_by_id(questions)
    rows_cap = max(1, min(BROADCAST_QUESTIONS, BROADCAST_MAX_BYTES // (8 * dim)))
    n_blocks = max(1, math.ceil(total / rows_cap))
    while True:
        keyed = per_question.withColumn("_qb", F.pmod(F.xxhash64("query_id"), F.lit(n_blocks)))
        largest = keyed.groupBy("_qb").count().agg(F.max("count")).first()[0] or 0
        if largest <= 2 * rows_cap:
            break
        n_blocks *= 2
    parts = []
    timed = "until" in questions.columns
    for b in range(n_blocks):
        block_rows = keyed.where(F.col("_qb") == b).drop("_qb").toArrow()
        if block_rows.num_rows == 0:
            continue
        q_ids = block_rows.column("query_id").to_numpy()
        q_unit = unit_rows(list_matrix(block_rows.column("qvec"), dim))
        probes: dict = {}
        for i, blocks in enumerate(block_rows.column("blocks").to_pylist()):
            for block in blocks:
                probes.setdefault(int(block), []).append(i)
        probes = {block: np.array(idx, dtype=np.int64) for block, idx in probes.items()}
        until = block_rows.column("until").to_numpy() if timed else None
        bc = spark.sparkContext.broadcast((q_ids, q_unit, probes, until))
        columns = ["id", *(["block"] if by_block else []), "embedding", *(["at"] if timed else [])]
        parts.append(vectors.select(*columns).mapInArrow(_scan_kernel(bc, k, dim, by_block), CANDIDATE_SCHEMA))
    per_question.unpersist()
    if not parts:
        return spark.createDataFrame([], CANDIDATE_SCHEMA)
    result = parts[0]
    for more in parts[1:]:
        result = result.unionByName(more)
    return result


def _block_kernel(k: int, dim: int):
    schema = pa.schema([("query_id", pa.int64()), ("id", pa.int64()), ("score", pa.float64())])

    def score(questions: pa.Table, vectors: pa.Table) -> pa.Table:
        if questions.num_rows == 0 or vectors.num_rows == 0:
            return schema.empty_table()
        timed = "at" in vectors.column_names
        q_unit = unit_rows(list_matrix(questions.column("qvec"), dim))
        best = _BestHits(q_unit, k, questions.column("until").to_numpy() if timed else None)
        everyone = np.arange(len(q_unit))
        for batch in slices(vectors.to_batches(), VECTOR_SLICE):
            v_unit = unit_rows(list_matrix(batch.column("embedding"), dim))
            best.add(everyone, batch.column("id").to_numpy(), v_unit, batch.column("at").to_numpy() if timed else None)
        return pa.Table.from_batches(best.hits(questions.column("query_id").to_numpy()), schema)

    return score


def _split_counts(counts: dict, per_block: int) -> dict:
    return {block: max(1, math.ceil(n / per_block)) for block, n in counts.items()}


def _lookup(mapping: dict, key_col):
    """``mapping[key]`` as a column; the map has one entry per block, so it stays small."""
    if not mapping:
        return F.lit(1)
    entries = []
    for key, value in mapping.items():
        entries += [F.lit(int(key)), F.lit(int(value))]
    return F.coalesce(F.element_at(F.create_map(*entries), key_col), F.lit(1))


def cogroup_candidates(
    questions: DataFrame,
    vectors: DataFrame,
    k: int = DEFAULT_TOP_K,
    dim: int = EMBEDDING_DIM,
    vectors_per_block: int = VECTORS_PER_BLOCK,
    questions_per_block: int = QUESTIONS_PER_BLOCK,
) -> DataFrame:
    """Candidates from co-grouped blocks of questions and vectors (unbounded question sets).

    ``questions``: ``query_id, block, qvec`` (one row per probed block);
    ``vectors``: ``id, block, embedding``.  A block larger than
    ``vectors_per_block`` is split into sub-blocks by id hash, and the
    questions probing it are repeated once per sub-block; likewise a block
    probed by many questions is split by question and its vectors repeated.
    The per-block row counts are collected to size the split: one row per
    block, so their size is bounded by the number of blocks.
    """
    ship_package(questions.sparkSession)
    v_counts = {r["block"]: r["n"] for r in vectors.groupBy("block").agg(F.count(F.lit(1)).alias("n")).collect()}
    q_counts = {r["block"]: r["n"] for r in questions.groupBy("block").agg(F.count(F.lit(1)).alias("n")).collect()}
    v_split = _split_counts(v_counts, vectors_per_block)
    q_split = _split_counts(q_counts, questions_per_block)

    vsub_n = _lookup(v_split, F.col("block"))
    qsub_n = _lookup(q_split, F.col("block"))
    q_side = (
        questions.withColumn("qsub", F.pmod(F.xxhash64("query_id"), qsub_n.cast("long")).cast("int"))
        .withColumn("vsub", F.explode(F.sequence(F.lit(0), vsub_n - 1)))
        .select("block", "vsub", "qsub", *[c for c in questions.columns if c != "block"])
    )
    v_side = (
        vectors.withColumn("vsub", F.pmod(F.xxhash64("id"), vsub_n.cast("long")).cast("int"))
        .withColumn("qsub", F.explode(F.sequence(F.lit(0), qsub_n - 1)))
        .select("block", "vsub", "qsub", *[c for c in vectors.columns if c != "block"])
    )
    keys = ["block", "vsub", "qsub"]
    return (
        q_side.groupBy(*keys)
        .cogroup(v_side.groupBy(*keys))
        .applyInArrow(_block_kernel(k, dim), CANDIDATE_SCHEMA)
    )


def block_candidates(
    questions: DataFrame,
    vectors: DataFrame,
    k: int = DEFAULT_TOP_K,
    dim: int = EMBEDDING_DIM,
    by_block: bool = True,
    plan: str = "auto",
) -> DataFrame:
    """Candidate hits ``(query_id, id, score)`` of questions against the blocks they probe.

    ``questions``: ``query_id, block, qvec`` (one row per probed block);
    ``vectors``: ``id, block, embedding``.  ``plan='auto'`` broadcasts the
    questions when they fit ``MAX_BROADCAST_BLOCKS`` bounded blocks and
    co-groups otherwise; ``'broadcast'`` and ``'cogroup'`` force a plan.
    """
    ship_package(questions.sparkSession)
    if plan == "cogroup":
        return cogroup_candidates(questions, vectors, k, dim)
    grouped = questions_by_id(questions)
    rows_cap = max(1, min(BROADCAST_QUESTIONS, BROADCAST_MAX_BYTES // (8 * dim)))
    if plan == "broadcast" or grouped[1] <= rows_cap * MAX_BROADCAST_BLOCKS:
        return broadcast_candidates(questions, vectors, k, dim, by_block, grouped)
    grouped[0].unpersist()
    return cogroup_candidates(questions, vectors, k, dim)


def _top_rows(df, keys: list, k: int):
    order = Window.partitionBy(*keys).orderBy(F.col("score").desc(), F.col("id").asc())
    return df.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def rank_top_k(candidates: DataFrame, k: int = DEFAULT_TOP_K, buckets: int = RANK_BUCKETS) -> DataFrame:
    """``(query_id, rank, id, score)``: score rounded to 6 places, best first, ties by id.

    A vector reached through several blocks counts once.  Every scan task
    contributes up to k candidates per question, so they are cut per
    (question, id bucket) first, where one shuffle serves both the removal of
    repeats and the cut, and then per question.
    """
    rounded = candidates.select(
        "query_id", "id", F.round("score", 6).alias("score"), F.pmod(F.xxhash64("id"), F.lit(buckets)).alias("_bucket")
    )
    once = rounded.repartition("query_id", "_bucket").dropDuplicates(["query_id", "_bucket", "id"])
    best = _top_rows(once, ["query_id", "_bucket"], k).select("query_id", "id", "score")
    return _top_rows(best, ["query_id"], k).select("query_id", "rank", "id", "score")


def for_distinct_vectors(questions: DataFrame, search) -> DataFrame:
    """``search`` applied to each distinct vector of ``questions`` once; equal questions share its hits.

    ``questions`` and the frame that ``search`` takes: ``query_id, embedding``.
    """
    first = questions.groupBy("embedding").agg(F.min("query_id").alias("first_id"))
    hits = search(first.select(F.col("first_id").alias("query_id"), "embedding"))
    asked = questions.join(first, "embedding").select("first_id", "query_id").distinct()
    return hits.withColumnRenamed("query_id", "first_id").join(asked, "first_id").select("query_id", "rank", "id", "score")


def search_exact(
    questions: DataFrame,
    vectors: DataFrame,
    k: int = DEFAULT_TOP_K,
    dim: int = EMBEDDING_DIM,
) -> DataFrame:
    """The ``k`` stored vectors most similar to each usable question vector.

    ``questions``: ``query_id, embedding``; ``vectors``: ``id, embedding``
    (already checked).  No threshold or filter; negative scores are kept.
    """
    v = vectors.select("id", F.lit(0).alias("block"), "embedding")

    def search(distinct: DataFrame) -> DataFrame:
        q = distinct.select("query_id", F.lit(0).alias("block"), F.col("embedding").alias("qvec"))
        return rank_top_k(block_candidates(q, v, k, dim, by_block=False), k)

    return for_distinct_vectors(valid_questions(questions, dim).select("query_id", "embedding"), search)


def pair_scores(
    pairs: DataFrame, questions: DataFrame, vectors: DataFrame, dim: int = EMBEDDING_DIM, max_bytes: int = BROADCAST_MAX_BYTES
) -> DataFrame:
    """``pairs`` (``query_id, id``) with the cosine of their two vectors, computed pair by pair, as ``score``.

    The stored vectors are joined by id, once per block of questions, and the
    question vectors of a block (at most about ``max_bytes``) are broadcast.  So
    no vector moves once per pair.  Each block's scores are written before the
    next begins, and one block is in memory at a time.
    """
    spark = pairs.sparkSession
    path = work_dir(spark, "pairs")
    pairs.write.parquet(f"{path}/pairs")
    pairs = spark.read.parquet(f"{path}/pairs")
    blocks = max(1, math.ceil(questions.count() * 4 * dim / max_bytes))
    block = F.pmod(F.xxhash64("query_id"), F.lit(blocks))
    for number in range(blocks):
        asked = questions.where(block == number).select("query_id", F.col("embedding").alias("_q"))
        found = pairs.where(block == number).join(vectors.select("id", F.col("embedding").alias("_v")), "id")
        scored = found.join(F.broadcast(asked), "query_id").withColumn("score", cosine_similarity_batched(F.col("_q"), F.col("_v")))
        scored.drop("_q", "_v").write.mode("append").parquet(f"{path}/scores")
    return spark.read.parquet(f"{path}/scores")


def search_as_of(
    questions: DataFrame, vectors: DataFrame, k: int = DEFAULT_TOP_K, dim: int = EMBEDDING_DIM, plan: str = "auto"
) -> DataFrame:
    """``search_exact`` where each question sees only the vectors stored by its own time.

    ``questions``: ``query_id, embedding, until``; ``vectors``: ``id,
    embedding, at``.  Both times are whole numbers of one unit, and a vector
    stored exactly at a question's time counts.  All questions of a block are
    scored in one scan, however many different times they have.
    """
    block = F.lit(0).alias("block")
    q = valid_questions(questions, dim).select("query_id", block, F.col("embedding").alias("qvec"), "until")
    v = vectors.select("id", block, "embedding", "at")
    return rank_top_k(block_candidates(q, v, k, dim, by_block=False, plan=plan), k)


def rows_with_ids(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``rows`` whose id is in ``ids`` (distinct), found where they lie.

    The ids are broadcast, at most about ``IDS_PER_BROADCAST`` at a time in
    ranges, so no other row is shuffled.  The scan reads only the stretches of
    ids that occur: few row groups for few ids, when the files are in id order.
    """
    total = ids.count()
    parts = math.ceil(total / IDS_PER_BROADCAST)
    inner = ids.approxQuantile("id", [i / parts for i in range(1, parts)], 0.1 / parts) if parts > 1 else []
    limits = [None, *sorted({int(x) for x in inner}), None]
    result = rows.limit(0)
    for low, high in zip(limits, limits[1:]):
        inside = F.lit(True)
        if low is not None:
            inside = inside & (F.col("id") >= low)
        if high is not None:
            inside = inside & (F.col("id") < high)
        some = ids.where(inside)
        first, last = some.agg(F.min("id"), F.max("id")).first()
        if first is None:
            continue
        width = (last - first) // ID_STRETCHES + 1
        stretch = F.floor((F.col("id") - F.lit(first)) / F.lit(width))
        found = some.groupBy(stretch).agg(F.min("id").alias("first"), F.max("id").alias("last")).collect()
        near = reduce(or_, [F.col("id").between(r["first"], r["last"]) for r in found])
        result = result.unionByName(rows.where(near).join(F.broadcast(some), "id", "left_semi"))
    return result


def fetch_output_fields(hits: DataFrame, stored: DataFrame, fields=("text",)) -> DataFrame:
    """Attach stored fields to ranked hits; only the fields of hits are shuffled.

    Rows of ``stored`` that share an id are copies.  The hits are written
    before they are used, so the search runs once.
    """
    spark = hits.sparkSession
    path = work_dir(spark, "hits")
    hits.select("query_id", "rank", "id", "score").write.parquet(path)
    hits = spark.read.parquet(path)
    found = rows_with_ids(stored.select("id", *fields), hits.select("id").distinct()).dropDuplicates(["id"])
    return hits.join(found, "id").select("query_id", "rank", "id", "score", *fields)


def collect_hit_texts(hits: DataFrame) -> DataFrame:
    """Per question, its hit texts best first (duplicates kept) and their count.

    A group holds at most k hits, so collecting it is bounded.
    """
    grouped = hits.groupBy("query_id").agg(F.array_sort(F.collect_list(F.struct("rank", "text"))).alias("_hits"))
    return grouped.select(
        "query_id",
        F.transform("_hits", lambda h: h["text"]).alias("texts"),
        F.size("_hits").alias("n_hits"),
    )


def hit_overlap(hits: DataFrame) -> DataFrame:
    """Per question: ``n_hits``, ``distinct_texts`` and ``repeated_hits`` among its ranked hits.

    The store keeps every version and every re-ingest, so equal texts under
    different ids can fill a question's hit list; ``repeated_hits`` counts
    the hits whose text already appeared at a better rank.  A question has
    at most k hits, so each group is bounded.
    """
    keyed = hits.withColumn("_text_key", F.sha2(F.col("text"), 256))
    counts = keyed.groupBy("query_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_hits"),
        F.countDistinct("_text_key").cast("int").alias("distinct_texts"),
    )
    return counts.withColumn("repeated_hits", F.col("n_hits") - F.col("distinct_texts"))
