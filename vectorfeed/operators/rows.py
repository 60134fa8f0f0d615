"""Row selection and spreading helpers shared by the operators.

``keep_where``: Catalyst pushes a filter below the projections it depends
on by substituting their expressions, so a filter on a column computed by
JSON parsing (or any other expensive expression) would evaluate that work a
second time.  Selecting the rows through a generator (``inline`` of a zero-
or one-element array) keeps the computed columns evaluated once.

``spread``: a tiny or single-row-group table scans as one or two tasks; CPU-
heavy per-row work on it is spread over the cluster first.  Large tables
already scan as many splits, so for them this is a no-op.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_where(df: DataFrame, condition: Column, columns: list[str] | None = None) -> DataFrame:
    """Rows of ``df`` where ``condition`` holds, without re-evaluating computed columns.

    Only ``columns`` (default: all) are kept; naming them lets column pruning
    reach the scan, since the kept columns travel inside one struct.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in (columns or df.columns)])
    return df.select(F.inline(F.when(condition, F.array(row))))


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the default parallelism when it has fewer partitions."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism)
    return df


def slices(batches: Iterable[pa.RecordBatch], rows: int = 1024) -> Iterator[pa.RecordBatch]:
    """The rows of Arrow batches, at most ``rows`` at a time.

    Spark fills a batch with as many rows as a task has, up to thousands;
    what Python makes of them then takes the memory of a slice only.
    """
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def hot_keys(df: DataFrame, key: str, share: float = 1e-3, limit: int = 1000) -> list:
    """Keys holding more than ``share`` of the rows (at most ``limit``, busiest first).

    The count aggregates on the map side, so even a key with a third of all
    rows costs one row per task; only the bounded list reaches the driver.
    """
    total = df.count()
    threshold = max(1, int(total * share))
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    rows = counts.where(F.col("_n") > threshold).orderBy(F.col("_n").desc()).limit(limit).collect()
    return [r[key] for r in rows]


# Most bytes a whole side may have to be broadcast in a join.
BROADCAST_MAX_BYTES = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """Bytes of ``df``'s rows: text and binary lengths, JSON size of nested values, 8 per scalar."""
    sizes = []
    for field in df.schema.fields:
        col = F.col(f"`{field.name}`")
        kind = field.dataType.typeName()
        if kind in ("string", "binary"):
            sizes.append(F.coalesce(F.octet_length(col), F.lit(0)))
        elif kind in ("array", "map", "struct"):
            sizes.append(F.coalesce(F.octet_length(F.to_json(col)), F.lit(0)))
        else:
            sizes.append(F.lit(8))
    total = sizes[0]
    for size in sizes[1:]:
        total = total + size
    return int(df.agg(F.coalesce(F.sum(total), F.lit(0))).first()[0])


def join_with_hot_keys(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str = "left",
    work_path: str | None = None,
    max_broadcast_bytes: int = BROADCAST_MAX_BYTES,
    salts: int = 64,
    size_of: DataFrame | None = None,
) -> DataFrame:
    """Equi-join on ``key`` that no hot key can turn into a straggler.

    When the right side measures at most ``max_broadcast_bytes`` it is
    broadcast whole and the left side is never shuffled.  Otherwise the left
    side is written to ``work_path`` (so it is computed once), keys holding
    a large share of it are found, their rows join a broadcast of just
    those keys' right rows, and all other rows, NULL keys included, take the
    usual shuffle join.  Hot right rows too large to broadcast are repeated
    ``salts`` times instead, and the hot left rows dealt among the copies.
    ``size_of`` is
    a cheaper frame of the same size to measure instead of ``right`` (such
    as the raw text a parsed column comes from).
    """
    if estimated_bytes(right if size_of is None else size_of) <= max_broadcast_bytes:
        return left.join(F.broadcast(right), key, how)
    if work_path is not None:
        left.write.parquet(work_path)
        left = left.sparkSession.read.parquet(work_path)
    hot = hot_keys(left, key)
    if not hot:
        return left.join(right, key, how)
    is_hot = F.coalesce(F.col(key).isin(hot), F.lit(False))
    hot_right = right.where(is_hot)
    if estimated_bytes(hot_right) <= max_broadcast_bytes:
        hot_part = left.where(is_hot).join(F.broadcast(hot_right), key, how)
    else:
        hashable = [F.col(f"`{name}`") for name, kind in left.dtypes if "map<" not in kind]
        dealt = left.where(is_hot).withColumn("_salt", F.pmod(F.xxhash64(*hashable), F.lit(salts)).cast("int"))
        copies = hot_right.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
        hot_part = dealt.join(copies, [key, "_salt"], how).drop("_salt")
    cold_part = left.where(~is_hot).join(right.where(~is_hot), key, how)
    return hot_part.unionByName(cold_part)
