"""Session helpers: building a session and finding shared storage for job outputs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every session of this package benefits from: adaptive execution re-plans joins and
# shuffle sizes at run time (broadcasting a side only once its measured size is under the
# threshold, splitting skewed partitions), and UTC keeps date formatting stable across machines.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def local_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "workforce",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Return a local session for tests and timing runs.

    When the session has no ``spark.checkpoint.dir``, a fresh folder under the system temporary
    directory is used; on a cluster the setting must point at shared storage instead.
    """
    builder = (SparkSession.builder.master(master).appName(app)
               .config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for key, value in {**DEFAULT_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if not shared_folder(spark):
        folder = tempfile.mkdtemp(prefix="workforce-")
        spark.conf.set("spark.checkpoint.dir", folder)
        spark.sparkContext.setCheckpointDir(folder)
    return spark


def shared_folder(spark: SparkSession) -> str | None:
    """The shared folder the cluster names in ``spark.checkpoint.dir``, or None."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    return folder.rstrip("/") if folder else None


def work_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared checkpoint folder for one job run's tables.

    Jobs run from ``catalog`` write their warehouse, stores and checkpoints here, so two runs never
    share state and every executor can read what another wrote.
    """
    base = shared_folder(spark)
    if not base and spark.sparkContext.master.startswith("local"):
        # A local session has one machine, so a temporary folder is shared by every task.
        base = tempfile.mkdtemp(prefix="workforce-")
        spark.conf.set("spark.checkpoint.dir", base)
    if not base:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for job outputs")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return f"{base}/workforce/{label}-{uuid.uuid4().hex[:12]}"
