"""A dense, 1-based, global row number without a single-partition window.

``row_number()`` over an un-partitioned window pulls every row into one
task.  Instead the rows are range-partitioned and sorted on the ordering
columns, each partition counts its rows, and a running total over those
counts (one row per partition, so its size is bounded by the partition
count) gives every partition its starting number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vectorfeed.session import work_dir


def with_dense_sequence(df: DataFrame, order_by: list, name: str = "seq") -> DataFrame:
    """Add column ``name`` = 1-based position of each row in the order ``order_by``.

    The ordering must be total (unique) for the numbering to be repeatable.
    The range-partitioned rows are written once (under the session's
    checkpoint folder) so that the per-partition counts and the numbered rows
    come from the same materialised partitions, and the lineage is cut.
    """
    spark = df.sparkSession
    path = work_dir(spark, "sequence")
    (
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_seq_part", F.spark_partition_id())
        .withColumn("_seq_mid", F.monotonically_increasing_id())
        .write.parquet(path)
    )
    ranged = spark.read.parquet(path)
    counts = ranged.groupBy("_seq_part").agg(F.count(F.lit(1)).alias("_seq_n"))
    before = Window.orderBy("_seq_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_seq_part", F.coalesce(F.sum("_seq_n").over(before), F.lit(0)).alias("_seq_start"))
    index_in_part = F.col("_seq_mid") - F.shiftleft(F.col("_seq_part").cast("long"), 33)
    return (
        ranged.join(F.broadcast(starts), "_seq_part")
        .withColumn(name, (F.col("_seq_start") + index_in_part + 1).cast("long"))
        .drop("_seq_part", "_seq_mid", "_seq_start")
    )
