"""Session helpers: a tuned session for jobs and a shared scratch folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed for. Adaptive execution re-plans joins at
# runtime (broadcasting a side only once its measured size is small, splitting
# skewed partitions); Arrow batches are capped in rows because one row can
# carry a whole document.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "512",
    "spark.sql.session.timeZone": "UTC",
    # Streaming state (seen msg_ids, running counts) kept off-heap and on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(master: str | None = None, app_name: str = "writflow", **conf: str) -> SparkSession:
    """Create or reuse a session with the recommended settings (and any overrides)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in `spark.checkpoint.dir`.

    Jobs keep their scratch tables, streaming checkpoints and default output
    folders there, because every executor must see them. Only a local-mode
    session without a checkpoint directory (a test, a laptop) gets a new local
    folder, registered as its checkpoint directory; on a cluster the setting
    is required.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        return configured.removeprefix("file:")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on storage shared by all executors")
    local = tempfile.mkdtemp(prefix="writflow-")
    sc.setCheckpointDir(local)
    return local


def new_scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, empty folder under the checkpoint root, unique to this call."""
    path = os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")
    if "://" not in path:  # Spark makes folders on other file systems when it writes
        os.makedirs(path)
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system the path names."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(found)


def remove_scratch_dir(spark: SparkSession, path: str) -> None:
    """Remove a folder that `new_scratch_dir` made in this run."""
    made = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    made.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(made, True)


def files_matching(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a pattern, on whatever file system it names."""
    wanted = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = wanted.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(wanted)
    return [status.getPath().toString() for status in found or []]


_SHIPPED: set[tuple[str, str]] = set()


def ship_package(spark: SparkSession, package: str = "writflow") -> None:
    """Make a Python package importable by the session's Python workers.

    Operators that run Python on the executors (file writes, listings,
    service fetches) call this first for this package; code that hands its
    own classes to them (a service client factory, say) can ship its package
    the same way. When the package is installed on the cluster nothing is
    needed, but a zip of it is added with `addPyFile` once per application so
    a plain checkout works too.
    """
    sc = spark.sparkContext
    key = (sc.applicationId, package)
    if key in _SHIPPED:
        return
    import importlib
    import zipfile

    package_dir = os.path.dirname(os.path.abspath(importlib.import_module(package).__file__))
    parent = os.path.dirname(package_dir)
    # Spark sends added files to the executors, so the zip itself can stay with the driver.
    target = os.path.join(tempfile.mkdtemp(prefix="writflow-"), f"{package}.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _dirs, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, parent))
    sc.addPyFile(target)
    _SHIPPED.add(key)
