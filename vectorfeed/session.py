"""Session helpers: a sensible local session and the shared working folder.

Jobs that must write intermediate or output tables (quarantine tables, the
vector collection, model responses, state tables) put them under the folder
the cluster names in ``spark.checkpoint.dir``.  On a cluster that folder must
be shared storage; it is only created here when the session runs in local
mode and nothing was configured.
"""

from __future__ import annotations

import os
import zipfile
import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int | str = "*", app_name: str = "vectorfeed", memory: str = "8g") -> SparkSession:
    """Build (or get) a local session with the settings the jobs expect.

    ``memory`` sizes the single JVM (it only applies when this call starts it).
    """
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.driver.memory", memory)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared working folder of this session.

    It is ``spark.checkpoint.dir`` when set.  When it is unset and the
    session runs in local mode, a fresh folder is made and registered as the
    checkpoint directory; on a cluster an unset value is an error, because a
    machine-local folder is not visible to every executor.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.removeprefix("file:") if root.startswith("file:/") else root
    master = sc.master or ""
    if not master.startswith("local"):
        raise ValueError(
            "spark.checkpoint.dir is not set; point it at shared storage so that "
            "jobs can write their tables and checkpoints"
        )
    root = tempfile.mkdtemp(prefix="vectorfeed-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().removeprefix("file:")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path for one run of job ``name`` (not created)."""
    return os.path.join(checkpoint_root(spark), "vectorfeed", f"{name}-{uuid.uuid4().hex[:12]}")


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the session's Python workers.

    The operators that run Python on executors (Arrow kernels, model calls)
    refer to functions of this package, so it is zipped once per Spark
    context and added with ``addPyFile``, which serves it to every executor
    (the same as ``--py-files`` at submit time).
    """
    import vectorfeed

    sc = spark.sparkContext
    if getattr(sc, "_vectorfeed_shipped", False):
        return
    package_dir = os.path.dirname(os.path.abspath(vectorfeed.__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="vectorfeed-py-"), "vectorfeed.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    sc._vectorfeed_shipped = True
