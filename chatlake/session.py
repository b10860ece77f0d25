"""Session settings and shared storage locations."""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession


def build_session(app: str = "chatlake", master: str | None = None, **conf: str) -> SparkSession:
    """A session with the settings the jobs expect: UTC clock, AQE, no UI."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.ui.enabled": "false",
        # Stream state (window dedup, running counts) lives in RocksDB, so it
        # spills to local disk instead of the executor heap, and only changes
        # are uploaded at each checkpoint.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    settings.update(conf)
    for k, v in settings.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def pin_utc(spark: SparkSession) -> None:
    """Times are UTC throughout: day partitions, ISO text and windows."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


@contextmanager
def session_conf(spark: SparkSession, key: str, value: str):
    """A session setting that holds inside the `with` block."""
    old = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if old is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, old)


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job output.

    Read from `spark.checkpoint.dir` (or the context's checkpoint directory).
    A cluster names it; jobs never fall back to a machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        sc_dir = spark.sparkContext.getCheckpointDir()
        root = sc_dir.rsplit("/", 1)[0] if sc_dir else None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a shared folder the cluster can reach"
        )
    return root.rstrip("/")


def new_location(spark: SparkSession, label: str) -> str:
    """A fresh, unused folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/chatlake/{label}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point the context at the shared root so `DataFrame.checkpoint()` works."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_root(spark)}/rdd")


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of the session's
    application (once per application), for the steps that run Python in
    tasks. Clusters that install the package on every node do not need it;
    shipping it again is harmless."""
    import os
    import tempfile
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(package_dir)
    archive = os.path.join(tempfile.mkdtemp(prefix="chatlake-pkg-"), "chatlake.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, parent))
    sc.addPyFile(archive)
    _SHIPPED.add(app)
