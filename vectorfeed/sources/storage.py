"""Small storage helpers: versioned tables and folder listing through Hadoop's FileSystem.

A versioned table is a folder of ``v=<n>`` sub-folders, each a complete
Parquet table.  A merge writes the next version and never rewrites the one
it reads, so a failed run leaves the last good version in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isDirectory())


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside ``path`` (empty when it does not exist)."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def latest_version(spark: SparkSession, path: str) -> int | None:
    """Highest committed version number of a versioned table, or None."""
    numbers = sorted((int(n[2:]) for n in child_names(spark, path) if n.startswith("v=") and n[2:].isdigit()), reverse=True)
    return next((n for n in numbers if path_exists(spark, f"{path}/v={n}/_SUCCESS")), None)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller wrote earlier in the same run."""
    fs, hpath = _fs_and_path(spark, path)
    fs.delete(hpath, True)


def read_latest(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest committed version of a versioned table, or None when there is none."""
    v = latest_version(spark, path)
    return None if v is None else spark.read.parquet(f"{path}/v={v}")


def write_next_version(df: DataFrame, path: str) -> str:
    """Write ``df`` as the next version of the table at ``path``; return its folder."""
    spark = df.sparkSession
    numbers = [int(n[2:]) for n in child_names(spark, path) if n.startswith("v=") and n[2:].isdigit()]
    target = f"{path}/v={max(numbers, default=-1) + 1}"
    df.write.mode("errorifexists").parquet(target)
    return target
