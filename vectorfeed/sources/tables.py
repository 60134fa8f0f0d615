"""Named Parquet tables in a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from vectorfeed.operators.rows import spread
from vectorfeed.sources.storage import is_folder


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` inside ``data_dir`` (``<name>.parquet``)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str, spread_rows: bool = False) -> DataFrame:
    """Read table ``name`` from ``data_dir``; column pruning and filters push into the scan.

    ``spread_rows`` spreads a table that scans as fewer splits than the
    cluster's parallelism, before CPU-heavy per-row work.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    return spread(df) if spread_rows else df


def stream_place(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str | None]:
    """The folder in which a file stream finds table ``name``, and the pattern that picks its files there.

    A table may be one file beside the others, or a folder of files with any names.
    """
    path = table_path(data_dir, name)
    return (path, None) if is_folder(spark, path) else (data_dir, os.path.basename(path))
