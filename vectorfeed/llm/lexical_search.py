"""Ranked search by words: every query's best documents out of all documents.

A document's impact for a word grows with the word's rarity and with how
often the document has it, against its length.  Each document's impacts fold
into a short sketch: every word is hashed to a coordinate, which keeps the
largest impact.  Looking a query's words up in the sketch gives a bound that
the document's score cannot exceed.  Documents are then scored exactly in
the order of their bounds, until no bound reaches the score of the last
document that would be returned.

The documents are read once to count words and once to search them, for
every thousand queries.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vectorfeed.llm.terms import split_terms
from vectorfeed.llm.words import blocks
from vectorfeed.session import ship_package

COORDINATES = 1024
# Queries, and bytes of their texts, that are searched in one pass over the documents.
QUERIES_PER_PASS = 1000
QUERY_BYTES_PER_PASS = 4 << 20
# Documents that are sketched at a time, and the bytes of their texts.
DOCS_PER_SKETCH = 2048
TEXT_PER_SKETCH = 4 << 20
# Pairs of a document and a query's word that are looked up at a time.
LOOKUPS = 1 << 20
# Parts that a query's candidates are cut in before the final cut.
RANK_PARTS = 64


@dataclass
class Queries:
    """Some queries: their ids, the distinct terms of all, and the terms of each as ``term[first[i] : first[i + 1]]``."""

    ids: list
    vocabulary: pa.Array
    term: np.ndarray
    first: np.ndarray

    @classmethod
    def collect(cls, rows: DataFrame) -> Queries:
        table = rows.toArrow()
        terms = split_terms(table.column("text").combine_chunks())
        ids = table.column("id").combine_chunks().dictionary_encode()
        encoded = terms.array().dictionary_encode()
        # One row per query and term, in the order of the queries.
        pairs = np.unique(np.stack([ids.indices.to_numpy()[terms.doc], encoded.indices.to_numpy()]).astype(np.int64), axis=1)
        used, first = np.unique(pairs[0], return_index=True)
        return cls(ids.dictionary.take(pa.array(used)).to_pylist(), encoded.dictionary, pairs[1], np.append(first, pairs.shape[1]))


@dataclass
class Collection:
    """Counts over all documents that have a term: how many they are, their terms, and the documents with each query term."""

    docs: int
    terms: int
    weight: np.ndarray

    @classmethod
    def count(cls, docs: DataFrame, vocabulary: pa.Array) -> Collection:
        size = len(vocabulary)

        def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(size + 2, np.int64)
            for batch in batches:
                for block in blocks(batch):
                    found = _term_counts(block, vocabulary)
                    total[:size] += np.bincount(found.term, minlength=size)
                    total[size:] += np.count_nonzero(found.length), found.length.sum()
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict({"term": used, "n": total[used]})

        total = np.zeros(size + 2, np.int64)
        for row in docs.select("text").mapInArrow(tally, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toLocalIterator():
            total[row["term"]] = row["n"]
        n, terms = total[size:].tolist()
        weight = [math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) for df in total[:size].tolist()]
        return cls(n, terms, np.array(weight, np.int64))


@dataclass
class TermCounts:
    """How often each document of a block has each query term it has, in the order of document and term."""

    doc: np.ndarray
    term: np.ndarray
    times: np.ndarray
    length: np.ndarray


def _term_counts(block: pa.RecordBatch, vocabulary: pa.Array) -> TermCounts:
    terms = split_terms(block.column("text"))
    known = pc.fill_null(pc.index_in(terms.array(), value_set=vocabulary), -1).to_numpy()
    asked = known >= 0
    pair, times = np.unique(terms.doc[asked] * len(vocabulary) + known[asked], return_counts=True)
    return TermCounts(*np.divmod(pair, max(1, len(vocabulary))), times, terms.counts())


def _best(query: np.ndarray, key: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best documents of each query, by score and then key, with their place from 0."""
    order = np.lexsort((key, -score, query))
    query, key, score = query[order], key[order], score[order]
    place = np.arange(len(query)) - np.searchsorted(query, query)
    kept = place < k
    return query[kept], key[kept], score[kept], place[kept]


def _search(docs: DataFrame, queries: Queries, k: int) -> DataFrame:
    """Candidates (query, key, score): at most ``k`` documents of each task for every query."""
    spark = docs.sparkSession
    counts = Collection.count(docs, queries.vocabulary)
    coordinate = np.array([zlib.crc32(term.as_py()) % COORDINATES for term in queries.vocabulary], np.int64)
    shared = spark.sparkContext.broadcast((queries, counts, coordinate))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, counts, coordinate = shared.value
        n_queries, size = len(queries.ids), len(queries.vocabulary)
        n_terms = np.diff(queries.first)
        lookups = np.zeros((COORDINATES, n_queries))
        np.add.at(lookups, (coordinate[queries.term], np.repeat(np.arange(n_queries), n_terms)), 1)
        at_once = max(1, LOOKUPS // len(queries.term))
        best = (np.empty(0, np.int64),) * 3
        least = np.ones(n_queries, np.int64)
        for batch in batches:
            for block in blocks(batch, size=TEXT_PER_SKETCH):
                for row in range(0, block.num_rows, DOCS_PER_SKETCH):
                    part = block.slice(row, DOCS_PER_SKETCH)
                    keys = part.column("key").to_numpy()
                    found = _term_counts(part, queries.vocabulary)
                    norm = 50 + 50 * found.length * counts.docs // max(1, counts.terms)
                    impact = counts.weight[found.term] * (1_000_000_000 * found.times // (1000 * found.times + 20 * norm[found.doc]))
                    pair = found.doc * size + found.term
                    sketch = np.zeros((len(keys), COORDINATES))
                    np.maximum.at(sketch, (found.doc, coordinate[found.term]), impact)
                    bound = (sketch @ lookups).astype(np.int64)
                    order = np.argsort(-bound, axis=0, kind="stable")
                    for first in range(0, len(keys), at_once):
                        doc = order[first : first + at_once]
                        reached = np.take_along_axis(bound, doc, 0) >= least
                        if not reached.any():
                            break
                        query = np.nonzero(reached)[1]
                        doc = doc[reached]
                        # The words of each pair's query, one after another.
                        ends = np.cumsum(n_terms[query])
                        begin = ends - n_terms[query]
                        word = queries.term[np.arange(ends[-1]) + np.repeat(queries.first[query] - begin, n_terms[query])]
                        wanted = np.repeat(doc, n_terms[query]) * size + word
                        place = np.minimum(np.searchsorted(pair, wanted), len(pair) - 1)
                        score = np.add.reduceat(np.where(pair[place] == wanted, impact[place], 0), begin)
                        new = (query[score > 0], keys[doc[score > 0]], score[score > 0])
                        *best, at = _best(*(np.concatenate(x) for x in zip(best, new)), k)
                        last = at == k - 1
                        least[best[0][last]] = best[2][last]
        yield pa.RecordBatch.from_pydict({"query": best[0], "key": best[1], "score": best[2]})

    found = docs.mapInArrow(search, "query long, key long, score long")
    ids = spark.createDataFrame(list(enumerate(queries.ids)), f"query long, id {docs.schema['key'].dataType.simpleString()}")
    return found.join(F.broadcast(ids), "query").select("id", "key", "score")


def rank_documents(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 50,
    key: str = "doc_id",
    text: str = "text",
    query_key: str = "item_id",
    query_text: str = "text",
) -> DataFrame:
    """The ``k`` best rows of ``docs`` for each query: ``query_key``, ``rank`` from 1, ``key`` and ``score``.

    Keys are whole numbers.  Only documents with a score above 0 are
    returned, equal scores by the smaller key.  A null or empty text has no
    terms, so such a document is never found and such a query finds nothing.
    Rows of ``queries`` that share a key are one query with the terms of all.
    Rows of ``docs`` that share a key are ranked on their own.  Rows without a
    key take no part.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).where("key is not null")
    asked = queries.select(F.col(query_key).cast("long").alias("id"), F.col(query_text).alias("text")).where("id is not null")
    count, size = asked.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    passes = max(1, math.ceil(count / QUERIES_PER_PASS), math.ceil(size / QUERY_BYTES_PER_PASS))
    result = spark.createDataFrame([], "id long, key long, score long")
    for at in range(passes):
        some = Queries.collect(asked.where(F.pmod(F.xxhash64("id"), F.lit(passes)) == at))
        if some.ids:
            result = result.unionByName(_search(rows, some, k))

    def cut(found: DataFrame, *groups: str) -> DataFrame:
        order = Window.partitionBy(*groups).orderBy(F.desc("score"), F.asc("key"))
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    best = cut(result.withColumn("part", F.pmod(F.xxhash64("key"), F.lit(RANK_PARTS))), "id", "part").drop("rank", "part")
    return cut(best, "id").select(F.col("id").alias(query_key), "rank", F.col("key").alias(key), "score")
