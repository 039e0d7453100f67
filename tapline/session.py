"""Session helpers: shared storage, run folders and recommended settings.

Jobs write their tables and checkpoints below the folder that the cluster
names in ``spark.checkpoint.dir``, which every executor can reach. A local
folder is only chosen when that setting is absent, as in tests.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a deployment should carry; the library never forces them.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; if unset, a new local one where Spark runs on this machine only."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return (spark.sparkContext.getCheckpointDir() or configured).rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors can reach")
    local = tempfile.mkdtemp(prefix="tapline-")
    spark.sparkContext.setCheckpointDir(local)
    return (spark.sparkContext.getCheckpointDir() or local).rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/tapline/{name}-{uuid.uuid4().hex[:12]}"


def build_session(master: str = "local[*]", app: str = "tapline", shuffle_partitions: int = 8,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the recommended settings, for tests and local runs."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    )
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on every executor's Python workers.

    Python data sources and grouped-map functions are pickled by reference;
    the package is zipped once per session into the shared folder and added
    to the session's Python files. On a cluster whose shared folder is not a
    local path, the deployment ships the package (``--py-files``) instead.
    """
    import os
    import shutil

    sc = spark.sparkContext
    if getattr(sc, "_tapline_shipped", False):
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    target = new_run_dir(spark, "package")
    if "://" in target.replace("file://", "") or (":" in target.split("/")[0] and not target.startswith("file:")):
        return
    local_target = target[len("file:"):] if target.startswith("file:") else target
    os.makedirs(local_target, exist_ok=True)
    archive = shutil.make_archive(
        os.path.join(local_target, "tapline"), "zip", os.path.dirname(package_dir), os.path.basename(package_dir)
    )
    sc.addPyFile(archive)
    sc._tapline_shipped = True
