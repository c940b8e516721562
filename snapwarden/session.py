"""Session settings the jobs rely on, and where they keep intermediate tables."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings every job assumes: UTC wall clock, adaptive execution (runtime broadcast of
# small join sides, skew splitting, partition coalescing) and Arrow for pandas stages.
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "snapwarden",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with :data:`SESSION_CONF` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write intermediate tables and streaming checkpoints there, so they must live on
    storage every executor and a restarted driver can reach. On a cluster the setting is
    required; a local-mode session without it gets a fresh temporary folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
        path = tempfile.mkdtemp(prefix="snapwarden-")
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in executor Python workers, as ``--py-files`` would.

    Jobs with Python stages call this; it zips the package once per Spark context into a
    temporary file of the driver, from which ``addPyFile`` serves it to the executors.
    Nothing happens when the package is installed on the executors already.
    """
    import importlib.util
    import shutil
    from pathlib import Path

    sc = spark.sparkContext
    if id(sc) in _SHIPPED:
        return
    _SHIPPED.add(id(sc))
    package_dir = Path(importlib.util.find_spec("snapwarden").origin).parent
    target = f"{tempfile.mkdtemp(prefix='snapwarden-package-')}/snapwarden-package"
    sc.addPyFile(shutil.make_archive(target, "zip", root_dir=package_dir.parent,
                                     base_dir=package_dir.name))
