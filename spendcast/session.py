"""Spark session settings and the shared folder that jobs write their outputs under."""

from __future__ import annotations

import os
import tempfile
import uuid
from pathlib import Path
from zipfile import ZipFile

from pyspark.sql import SparkSession

# Settings every job relies on: UTC timestamps, ANSI casts, adaptive execution with skew-join
# splitting, and the RocksDB state store so streaming state spills to disk instead of the heap.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "spendcast",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with ``DEFAULT_CONF`` plus ``conf``.

    The session gives this package to its executors, so they need only its dependencies.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    ship_package(spark)
    return spark


def ship_package(spark: SparkSession) -> None:
    """Let Python functions of this package run on the executors of ``spark``. Call it once for a
    session that ``build_session`` did not make, unless the package is installed everywhere."""
    if any("/spendcast-package-" in x for x in spark.sparkContext.listFiles):
        return
    package = Path(__file__).parent
    archive = Path(tempfile.mkdtemp()) / f"spendcast-package-{uuid.uuid4().hex[:12]}.zip"
    with ZipFile(archive, "w") as out:
        for file in sorted(package.rglob("*.py")):
            out.write(file, file.relative_to(package.parent))
    spark.sparkContext.addPyFile(str(archive))


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``.

    On a local master with no such setting, a fresh local folder is created and registered as
    the checkpoint directory. On a cluster the setting is required: a machine-local folder would
    not be visible to the executors and would not survive losing the driver host.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="spendcast-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared root for one run of job ``name``."""
    path = f"{shared_root(spark)}/spendcast/{name}-{uuid.uuid4().hex[:12]}"
    if path.startswith("/") or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path
