"""Session settings and the shared work folder."""

import os
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for; callers may override any of them.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming state (seen bars, per-symbol windows) lives in RocksDB on local
    # disk with checkpointed changelogs, not on the executors' JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "barflow", conf: dict | None = None) -> SparkSession:
    """A session with :data:`RECOMMENDED_CONF` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder, from ``spark.checkpoint.dir``.

    Tables, checkpoints and stand-in sinks written by jobs go below it, so
    every executor and a restarted driver see them.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder to write to")
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared root for one run of job ``name``."""
    return os.path.join(shared_root(spark), "barflow", f"{name}-{uuid.uuid4().hex[:12]}")


_SHIPPED: set[tuple[int, str]] = set()


def ship_package(spark: SparkSession, package_dir: str | None = None) -> None:
    """Make a package importable by Python workers (default: this package).

    Executor-side Python (pandas state functions) refers to the package's
    modules; this zips the package into the shared folder and registers it
    with ``addPyFile`` once per Spark context.  When the shared folder is not
    a mounted file system (HDFS, object stores), the package is expected to be
    installed on the executors, as cluster deployments do, and nothing is shipped.
    """
    import zipfile

    package_dir = os.path.abspath(package_dir or os.path.dirname(__file__))
    token = (id(spark.sparkContext), package_dir)
    if token in _SHIPPED:
        return
    name = os.path.basename(package_dir)
    target_dir = new_work_dir(spark, "pyfiles")
    if "://" in target_dir and not target_dir.startswith("file:"):
        _SHIPPED.add(token)
        return
    local_dir = target_dir[len("file:"):] if target_dir.startswith("file:") else target_dir
    os.makedirs(local_dir, exist_ok=True)
    archive = os.path.join(local_dir, f"{name}.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for dirpath, dirnames, filenames in os.walk(package_dir):
            dirnames[:] = [d for d in dirnames if d != "__pycache__"]
            for f in filenames:
                if f.endswith((".py", ".sql")):
                    full = os.path.join(dirpath, f)
                    zf.write(full, os.path.join(name, os.path.relpath(full, package_dir)))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(token)
