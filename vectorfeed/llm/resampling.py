"""Importance resampling: draws texts that look like a target collection.

Features are runs of words, hashed to buckets by their CRC-32.  A bucket
weighs the log ratio of its share in the target to its share in the source.
A text's weight is the sum over its features; Gumbel noise, fixed by the
text's key and a seed, turns the highest sums into a random draw without
replacement in proportion to the weights.

The checksums are computed for many features at once: the distinct features
of one length form a matrix with a row for each, and one step per column
updates the checksums of all rows.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vectorfeed.llm.terms import Terms, split_terms
from vectorfeed.llm.words import blocks
from vectorfeed.operators.sequence import with_dense_sequence
from vectorfeed.session import ship_package, work_dir

# Longer features are rare, so they get their checksums one by one.
MATRIX_COLUMNS = 64


def _crc_table() -> np.ndarray:
    """What each value of a byte does to a CRC-32 with the reversed polynomial 0xEDB88320."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, table >> 1 ^ np.uint32(0xEDB88320), table >> 1)
    return table


_CRC = _crc_table()


def slice_checksums(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The CRC-32 of every slice of ``data``."""
    out = np.empty(len(start), np.uint32)
    length = end - start
    order = np.argsort(length, kind="stable")
    sizes, first = np.unique(length[order], return_index=True)
    for size, rows in zip(sizes.tolist(), np.split(order, first[1:])):
        if size > MATRIX_COLUMNS:
            out[rows] = [zlib.crc32(data[at : at + size]) for at in start[rows]]
            continue
        letters = data[start[rows][:, None] + np.arange(size)]
        features = pa.Array.from_buffers(pa.binary(size), len(rows), [None, pa.py_buffer(letters)]).dictionary_encode()
        distinct = np.frombuffer(features.dictionary.buffers()[1], np.uint8)[: len(features.dictionary) * size]
        value = np.full(len(features.dictionary), 0xFFFFFFFF, np.uint32)
        for column in np.ascontiguousarray(distinct.reshape(-1, size).T):
            value = _CRC[(value ^ column) & 0xFF] ^ value >> 8
        out[rows] = ~value[features.indices.to_numpy()]
    return out


def _features(terms: Terms, max_words: int, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For every run length, the text and the bucket of each run of words."""
    for more in range(max_words):
        n = max(0, len(terms.doc) - more)
        first = np.flatnonzero(terms.doc[:n] == terms.doc[more:])
        yield terms.doc[first], slice_checksums(terms.data, terms.start[first], terms.end[first + more]) % np.uint32(buckets)


def _bucket_counts(texts: DataFrame, max_words: int, buckets: int) -> np.ndarray:
    """How many features of ``texts`` (column text) each bucket holds."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for block in blocks(batch):
                for _, bucket in _features(split_terms(block.column("text")), max_words, buckets):
                    total += np.bincount(bucket, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": used, "n": total[used]})

    out = np.zeros(buckets, np.int64)
    for row in texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toLocalIterator():
        out[row["bucket"]] = row["n"]
    return out


def _gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log of each bucket's share in the target over that in the source, one added to every count."""
    buckets = len(source)
    all_source, all_target = int(source.sum()) + buckets, int(target.sum()) + buckets
    pairs = zip(source.tolist(), target.tolist())
    return np.array([math.floor(1000 * math.log((t + 1) * all_source / ((s + 1) * all_target))) for s, t in pairs], np.int64)


def draw_like_target(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    min_words: int = 20,
    max_words: int = 1,
    buckets: int = 10_000,
    seed: int = 2024,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """``key``, ``n_features``, ``weight``, ``score`` and ``rank`` of every row of ``docs``.

    ``target`` needs a column ``text``.  Features are the runs of 1 to
    ``max_words`` words, repeats counted.  Of the rows with at least
    ``min_words`` words, ``percent`` in a hundred are drawn, rounded down:
    those with the highest scores, equal ones by the smaller key.  ``rank``
    counts the drawn rows from 1 and is null for the others.  A null or empty
    text has no features and weight 0.  A row without a key has no score and
    is never drawn.  Rows that share a key are drawn on their own.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    source = _bucket_counts(rows.select("text"), max_words, buckets)
    gains = spark.sparkContext.broadcast(_gains(source, _bucket_counts(target.select("text"), max_words, buckets)))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch):
                terms = split_terms(block.column("text"))
                n_features, weight = np.zeros(block.num_rows, np.int64), np.zeros(block.num_rows, np.int64)
                for doc, bucket in _features(terms, max_words, buckets):
                    n_features += np.bincount(doc, minlength=block.num_rows)
                    np.add.at(weight, doc, gains.value[bucket])
                columns = [block.column("key"), pa.array(terms.counts()), pa.array(n_features), pa.array(weight)]
                yield pa.RecordBatch.from_arrays(columns, ["key", "n_words", "n_features", "weight"])

    kind = rows.schema["key"].dataType.simpleString()
    weighed = rows.mapInArrow(weigh, f"key {kind}, n_words long, n_features long, weight long")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("key").cast("string")), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 4294967296
    scored = weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform))))
    path = work_dir(spark, "resampling")
    scored.withColumn("eligible", F.col("score").isNotNull() & (F.col("n_words") >= min_words)).write.parquet(path)
    scored = spark.read.parquet(path)
    drawn = scored.where("eligible").count() * percent // 100
    ranked = with_dense_sequence(scored, [F.desc("eligible"), F.desc("score"), F.asc("key")], "place")
    return ranked.select(
        F.col("key").alias(key), "n_features", "weight", "score", F.when(F.col("place") <= drawn, F.col("place")).alias("rank")
    )
