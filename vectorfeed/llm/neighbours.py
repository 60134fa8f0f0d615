"""Approximate nearest neighbours by largest inner product: a k-means tree searched best bin first.

The tree is trained on a bounded sample and every vector is filed in a leaf.
A query walks the tree through a priority queue of nodes, best centre first,
and visits leaves until the calibrated number is reached.  The calibration
compares the walk with an exact search for some of the queries.  Leaves next
to each other share a bin, to which a query goes once with the leaves it
visits there.  Bins and their queries meet in blocks of bounded size, so a
leaf with a third of all vectors is many tasks.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vectorfeed.session import ship_package, work_dir

SAMPLE_PER_LEAF = 40
MAX_SAMPLE = 100_000
BRANCHES = 8
BLOCK_VECTORS = 20_000
BLOCK_QUERIES = 5_000
CALIBRATION_QUERIES = 200
# Queries whose way through the tree, or through the leaves of a bin, is worked out at a time.
QUERIES_AT_ONCE = 200
# Pairs of vectors multiplied at a time when preselected ones are summed anew.
SUMMED_PAIRS = 50_000


@dataclass
class Tree:
    """Nodes in breadth-first order: their centres, the children of each, and its leaf number or -1."""

    centres: np.ndarray
    children: list[list[int]]
    leaf: np.ndarray

    def file(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector: from the root down to the nearest centre of each level."""
        out, todo = np.empty(len(vectors), np.int32), [(0, np.arange(len(vectors)))]
        while todo:
            node, rows = todo.pop()
            if not self.children[node]:
                out[rows] = self.leaf[node]
            elif len(rows):
                centres = self.centres[self.children[node]]
                nearest = np.argmax(vectors[rows] @ centres.T - (centres**2).sum(1) / 2, axis=1)
                todo += [(child, rows[nearest == at]) for at, child in enumerate(self.children[node])]
        return out

    def walk(self, scores: np.ndarray) -> Iterator[int]:
        """Leaves best bin first, given the query's inner product with every centre."""
        queue = [(-scores[0], 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if not self.children[node]:
                yield int(self.leaf[node])
            for child in self.children[node]:
                heapq.heappush(queue, (-scores[child], child))


def _k_means(vectors: np.ndarray, k: int, rng: np.random.Generator, steps: int = 12) -> np.ndarray:
    """The cluster of each vector; clusters may stay empty."""
    centres = vectors[rng.choice(len(vectors), k, replace=False)]
    for _ in range(steps):
        group = np.argmax(vectors @ centres.T - (centres**2).sum(1) / 2, axis=1)
        for at in np.unique(group):
            centres[at] = vectors[group == at].mean(0)
    return np.argmax(vectors @ centres.T - (centres**2).sum(1) / 2, axis=1)


def train_tree(sample: np.ndarray, leaf_size: int = SAMPLE_PER_LEAF, branches: int = BRANCHES) -> Tree:
    """Split ``sample`` by k-means until a node has at most ``leaf_size`` vectors or only equal ones."""
    rng = np.random.default_rng(11)
    centres, children, members = [sample.mean(0)], [[]], [np.arange(len(sample))]
    at = 0
    while at < len(centres):
        rows = members[at]
        if len(rows) > leaf_size:
            group = _k_means(sample[rows], branches, rng)
            parts = [rows[group == g] for g in np.unique(group)]
            if len(parts) > 1:
                for part in parts:
                    children[at].append(len(centres))
                    centres.append(sample[part].mean(0))
                    children.append([])
                    members.append(part)
        at += 1
    ends = np.array([not c for c in children])
    return Tree(np.array(centres), children, np.where(ends, np.cumsum(ends) - 1, -1))


def _usable(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """One row for each id with a non-zero vector of finite numbers, as ``id`` and ``v`` (array<double>)."""
    v = F.col(vector).cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col(key).alias("id"), v.alias("v")).where(F.col("id").isNotNull() & finite & F.exists(v, lambda x: x != 0))
    return rows.dropDuplicates(["id"])


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()) if len(column) else np.empty((0, 0))


def _best(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> pd.DataFrame:
    """Each query's ``k`` best vectors but its own, ties to smaller ids.

    The matrix product only preselects: equal vectors may differ there in the
    last bit, so those near the cut are summed anew, each in the same order.
    """
    products = queries @ vectors.T
    products[query_ids[:, None] == ids] = -np.inf
    slack = 1e-9 * (np.abs(queries).max(1) * np.abs(vectors).max() * queries.shape[1] + 1e-300)
    cut = np.partition(products, -k, axis=1)[:, -k] - slack if len(ids) > k else np.full(len(queries), -np.inf)
    at, near = np.nonzero((products >= cut[:, None]) & (products > -np.inf))
    scores = np.empty(len(at))
    for first in range(0, len(at), SUMMED_PAIRS):
        pairs = slice(first, first + SUMMED_PAIRS)
        scores[pairs] = (vectors[near[pairs]] * queries[at[pairs]]).sum(1)
    order = np.lexsort((ids[near], -scores, at))
    held = np.bincount(at, minlength=len(queries))
    order = order[np.arange(len(at)) - np.repeat(np.cumsum(held) - held, held) < k]
    at, near = at[order], near[order]
    return pd.DataFrame({"query_id": query_ids[at], "vec_id": ids[near], "score": scores[order], "row": near})


def _bins(counts: dict[int, int], most: int) -> dict[int, int]:
    """The bin of each leaf: neighbouring leaves share one as long as they hold at most ``most`` vectors."""
    bins, at, held = {}, 0, 0
    for leaf in sorted(counts):
        if held and held + counts[leaf] > most:
            at, held = at + 1, 0
        bins[leaf] = at
        held += counts[leaf]
    return bins


def _best_in_bin(asking: pd.DataFrame, held: pd.DataFrame, k: int) -> pd.DataFrame:
    """Each query's ``k`` best vectors in those ``leaves`` of a bin that it visits."""
    vectors, ids = _matrix(held["v"]), held["id"].to_numpy()
    leaves = [(leaf, ids[rows], vectors[rows]) for leaf, rows in held.groupby("leaf").indices.items()]
    found = []
    for first in range(0, len(asking), QUERIES_AT_ONCE):
        some = asking.iloc[first : first + QUERIES_AT_ONCE]
        queries, query_ids = _matrix(some["v"]), some["query_id"].to_numpy()
        visited = np.concatenate(some["leaves"].to_list())
        owner = np.repeat(np.arange(len(some)), some["leaves"].map(len))
        near = [_best(query_ids[at], queries[at], *leaf, k) for name, *leaf in leaves if len(at := owner[visited == name])]
        if near:
            best = pd.concat(near).drop(columns="row").sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
            found.append(best.groupby("query_id").head(k))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def _cut(found: DataFrame, k: int) -> DataFrame:
    ranked = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)


def nearest_neighbours(
    vectors: DataFrame, is_query, k: int = 20, recall: float = 0.97, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each row where ``is_query`` holds.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.  A row is
    no candidate of its own; a query with fewer candidates gets all of them.
    Vectors that are null, all zero or hold null or non-finite numbers take
    no part, nor do those of another width than most; of rows with one id,
    one takes part.  ``recall`` is the share of true neighbours at which the
    calibration stops widening the search.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    folder = work_dir(spark, "neighbours")
    _usable(vectors, key, vector).write.parquet(f"{folder}/vectors")
    rows = spark.read.parquet(f"{folder}/vectors")
    widths = rows.groupBy(F.size("v").alias("width")).count().orderBy(F.desc("count"), "width").limit(1).collect()
    result = "query_id long, vec_id long, score double"
    if not widths:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows, total = rows.where(F.size("v") == widths[0].width), widths[0]["count"]
    size = min(MAX_SAMPLE, SAMPLE_PER_LEAF * max(16, int(total**0.5)))
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(size).toPandas()
    tree = train_tree(_matrix(sample["v"]))

    def file(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            if len(part):
                yield part.assign(leaf=tree.file(_matrix(part["v"])))

    rows.mapInPandas(file, "id long, v array<double>, leaf int").write.parquet(f"{folder}/filed")
    filed = spark.read.parquet(f"{folder}/filed")
    queries = filed.where(is_query(F.col("id"))).select(F.col("id").alias("query_id"), "v")
    counts = {r.leaf: r["count"] for r in filed.groupBy("leaf").count().collect()}

    some = queries.orderBy(F.xxhash64("query_id", F.lit(5)), "query_id").limit(CALIBRATION_QUERIES).toPandas()
    some_ids, some_vectors = some["query_id"].to_numpy(), _matrix(some["v"])

    def exact(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            if len(part) and len(some_ids):
                best = _best(some_ids, some_vectors, part["id"].to_numpy(), _matrix(part["v"]), k)
                yield best.assign(leaf=part["leaf"].to_numpy()[best["row"]]).drop(columns="row")

    truth = _cut(filed.mapInPandas(exact, f"{result}, leaf int"), k).select("query_id", "leaf").toPandas()
    visits = _visits_for(tree, some_ids, some_vectors, truth, recall)

    bins = _bins(counts, min(BLOCK_VECTORS, total // (4 * spark.sparkContext.defaultParallelism)))

    def route(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in (p.iloc[at : at + QUERIES_AT_ONCE] for p in parts for at in range(0, len(p), QUERIES_AT_ONCE)):
            rows = []
            for row, scores in enumerate(_matrix(part["v"]) @ tree.centres.T):
                met, visited = 0, defaultdict(list)
                for step, leaf in enumerate(tree.walk(scores)):
                    if step >= visits and met > k:
                        break
                    if leaf in counts:
                        met += counts[leaf]
                        visited[bins[leaf]].append(leaf)
                rows += [(row, at, leaves) for at, leaves in visited.items()]
            at, bin_, leaves = zip(*rows)
            yield part.iloc[list(at)].assign(bin=np.array(bin_, np.int32), leaves=leaves)

    routed = queries.mapInPandas(route, "query_id long, v array<double>, bin int, leaves array<int>")
    asked = {r.bin: r["count"] for r in routed.groupBy("bin").count().collect()}
    held = defaultdict(int)
    for leaf, n in counts.items():
        held[bins[leaf]] += n
    of = lambda numbers, name: F.create_map(*[F.lit(x) for pair in numbers.items() for x in pair])[F.col(name)]
    blocks = lambda sizes, most: F.coalesce(of({at: -(-n // most) for at, n in sizes.items()}, "bin"), F.lit(1))
    own = lambda name, n: F.pmod(F.xxhash64(name), n).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), (n - 1).cast("int")))
    if not asked:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    left = routed.withColumn("q_block", own("query_id", blocks(asked, BLOCK_QUERIES))).withColumn("v_block", every(blocks(held, BLOCK_VECTORS)))
    right = filed.withColumn("bin", of(bins, "leaf")).withColumn("v_block", own("id", blocks(held, BLOCK_VECTORS))).withColumn("q_block", every(blocks(asked, BLOCK_QUERIES)))

    def meet(asking: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        return _best_in_bin(asking, held, k)

    by = ["bin", "q_block", "v_block"]
    found = left.groupBy(*by).cogroup(right.groupBy(*by)).applyInPandas(meet, result)
    return _cut(found, k).select("query_id", "rank", "vec_id", "score")


def _visits_for(tree: Tree, ids: np.ndarray, vectors: np.ndarray, truth: pd.DataFrame, recall: float) -> int:
    """Leaves to visit so that ``recall`` of the true neighbours, taken together, lie in them."""
    if truth.empty:
        return 1
    needed, by_query = [], truth.groupby("query_id")["leaf"]
    order = {q: {leaf: step for step, leaf in enumerate(tree.walk(s))} for q, s in zip(ids, vectors @ tree.centres.T)}
    for query, leaves in by_query:
        needed += [order[query][leaf] + 1 for leaf in leaves]
    return int(np.quantile(needed, recall, method="higher"))
