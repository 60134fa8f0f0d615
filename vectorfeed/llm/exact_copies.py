"""Exact copies among texts, found by Bloom filters so that only possible copies are shuffled.

The first pass sets bits for the hash of every text and keeps those that were
set more than once.  The second pass looks every hash up in that filter: a
text that misses one of its bits has no copy and goes straight to the result.
Only the others are grouped, by the SHA-256 of the text, which also settles
the false alarms.

A filter has a fixed size.  Where the texts are too many for one, ranges of
the hash take turns; the passes read a table of digests that is sorted by
hash within its files, so each range reads only its own pages.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vectorfeed.llm.packing import pack, unpack
from vectorfeed.llm.words import mix
from vectorfeed.operators.rows import join_with_hot_keys
from vectorfeed.session import ship_package, work_dir

# Two bits a text in a filter of 16 bits a text: about 1.4 % of the texts without a copy are grouped in vain.
BITS_PER_TEXT = 16
PROBES = 2
# The size of one filter, which is sent to every executor.
FILTER_BYTES = 64 << 20
# Bits of a filter that are counted in one task.
SLICE_BITS = 1 << 23

# What ``mark_copies`` returns for the table ``documents``.
EXACT_COPIES_SQL = """
WITH hashed AS (
    SELECT doc_id,
           sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS text_sha256
    FROM documents
)
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept,
       text_sha256
FROM hashed
WINDOW same AS (PARTITION BY text_sha256)
"""


def _bits(hashes: np.ndarray, size: int) -> np.ndarray:
    """The bits of each hash in a filter of ``size`` bits, one row for each probe."""
    value = hashes.view(np.uint64)
    return np.stack([mix(value + np.uint64(probe)) % np.uint64(size) for probe in range(PROBES)]).astype(np.int64)


def _repeated_bits(hashes: DataFrame, size: int) -> np.ndarray:
    """The filter of the bits that more than one row of ``hashes`` (column hash) sets."""
    slices = math.ceil(size / SLICE_BITS)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bit, times = np.unique(_bits(batch.column("hash").to_numpy(), size), return_counts=True)
            bit = np.repeat(bit, np.minimum(times, 2))
            rows = list(pack(bit // SLICE_BITS, slices, {"bits": (bit % SLICE_BITS).astype(np.uint32)}))
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([("shard", pa.int32()), ("bits", pa.binary())]))

    def count(table: pa.Table) -> pa.Table:
        times = np.bincount(unpack(table, "bits", np.uint32), minlength=SLICE_BITS)
        return pa.table({"shard": table.column("shard")[:1], "bits": pa.array([np.packbits(times > 1).tobytes()], pa.binary())})

    layout = "shard int, bits binary"
    found = np.zeros((slices, SLICE_BITS // 8), np.uint8)
    for row in hashes.mapInArrow(place, layout).groupBy("shard").applyInArrow(count, layout).toLocalIterator():
        found[row["shard"]] = np.frombuffer(row["bits"], np.uint8)
    return found.reshape(-1)


def mark_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", filter_bytes: int = FILTER_BYTES) -> DataFrame:
    """``key``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` of every row of ``docs``.

    Texts are equal when they are the same after turning A to Z into a to z;
    null is an empty text.  Of equal texts the row with the largest key is
    kept, and its key is the ``keep_id`` of all of them.  Where several rows
    share that key, exactly one of them is kept.  A null key is the smallest.
    ``text_sha256`` is the digest of the text so lowered.
    """
    spark = docs.sparkSession
    ship_package(spark)
    path = work_dir(spark, "exact-copies")
    lowered = F.translate(F.coalesce(F.col(text), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    digests = docs.select(F.col(key).alias("key"), F.unhex(F.sha2(lowered, 256)).alias("digest"))
    digests = digests.select("key", "digest", F.xxhash64("digest").alias("hash"), F.monotonically_increasing_id().alias("row"))
    digests.sortWithinPartitions("hash").write.parquet(f"{path}/digests")
    digests = spark.read.parquet(f"{path}/digests")

    total = digests.count()
    ranges = max(1, math.ceil(total * BITS_PER_TEXT / (8 * filter_bytes)))
    size = max(1, math.ceil(total / ranges)) * BITS_PER_TEXT
    limits = [(i << 64) // ranges - (1 << 63) for i in range(ranges + 1)]
    for at, (low, high) in enumerate(zip(limits, limits[1:])):
        part = digests.where(F.col("hash").between(low, high - 1))
        repeated = spark.sparkContext.broadcast(_repeated_bits(part.select("hash"), size))

        def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                bit = _bits(batch.column("hash").to_numpy(), size)
                found = (repeated.value[bit >> 3] >> (7 - (bit & 7)).astype(np.uint8) & 1).astype(bool).all(0)
                yield batch.append_column("possible", pa.array(found))

        kinds = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in part.schema)
        part.mapInArrow(look_up, f"{kinds}, possible boolean").write.parquet(f"{path}/tested/range={at}")
        repeated.destroy()
    tested = spark.read.parquet(f"{path}/tested")

    possible = tested.where("possible").select("key", "row", "digest")
    groups = possible.groupBy("digest").agg(F.max(F.struct("key", "row")).alias("keep"), F.count(F.lit(1)).alias("group_size"))
    groups.select("digest", F.col("keep.key").alias("keep_id"), F.col("keep.row").alias("keep_row"), "group_size").write.parquet(f"{path}/groups")
    grouped = join_with_hot_keys(possible, spark.read.parquet(f"{path}/groups"), "digest", "inner", f"{path}/possible")
    sha256 = F.lower(F.hex("digest")).alias("text_sha256")
    alone = tested.where("not possible").select(
        F.col("key").alias(key), F.col("key").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), sha256
    )
    return alone.unionByName(
        grouped.select(F.col("key").alias(key), "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), sha256)
    )
