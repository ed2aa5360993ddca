"""Session construction and lineage / output helpers shared by every job."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Session settings the jobs are written for. Callers on a cluster pass their own master and
# sizing; these only fix semantics (UTC timestamps, ANSI SQL, adaptive execution).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

OUTPUT_CONF = "betaweave.output.dir"


def build_session(master: str = "local[*]", app: str = "betaweave", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any."""
    directory = spark.sparkContext.getCheckpointDir()
    if directory:
        return directory
    return spark.conf.get("spark.checkpoint.dir", None) or None


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the configured checkpoint folder; set ``fallback`` only when none is configured."""
    directory = checkpoint_dir(spark)
    if directory is None:
        spark.sparkContext.setCheckpointDir(fallback)
        directory = spark.sparkContext.getCheckpointDir()
    return directory


def stable(df: DataFrame) -> DataFrame:
    """Cut lineage before a result is reused many times.

    With a shared checkpoint folder configured, the frame is checkpointed there (reliable: it
    survives the loss of the executors that computed it). Without one, it is persisted to memory
    and disk, keeping the lineage so a lost block is recomputed.
    """
    if checkpoint_dir(df.sparkSession) is not None:
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def work_partitions(spark: SparkSession, items: int | None = None) -> int:
    """Partitions for work that is heavy per group but small in bytes.

    Adaptive execution sizes shuffle partitions by bytes, so small inputs with heavy per-group
    work (cell products, correlation blocks, model trials) would be packed into a few tasks. An
    explicit count (the session's shuffle width, at least four per core, at most ``items`` when
    the number of groups is known) keeps that work spread; adaptive execution keeps explicit
    counts as they are.
    """
    configured = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    parts = max(configured, spark.sparkContext.defaultParallelism * 4)
    if items is not None:
        parts = min(parts, max(1, items))
    return parts


def output_root(spark: SparkSession) -> str | None:
    """Folder jobs write their tables to: ``betaweave.output.dir``, else under the checkpoint folder."""
    configured = spark.conf.get(OUTPUT_CONF, None)
    if configured:
        return configured
    directory = checkpoint_dir(spark)
    if directory:
        return directory.rstrip("/") + "/betaweave-output"
    return None


def run_folder(root: str, job: str) -> str:
    """A fresh folder for one run of a job, so runs never overwrite each other."""
    return os.path.join(root, job, uuid.uuid4().hex[:12])


def job_folder(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    """A fresh folder for one run of ``job`` under ``out_dir`` or the configured output folder.

    With neither, a session in local mode gets a new temporary folder. On a cluster that is an error,
    as executors don't share such folders.
    """
    root = out_dir or output_root(spark)
    if root:
        return run_folder(root, job)
    if spark.sparkContext.master.startswith("local") and not spark.sparkContext.master.startswith("local-cluster"):
        return tempfile.mkdtemp(prefix=f"betaweave-{job}-")
    raise RuntimeError(f"{job} writes tables: set {OUTPUT_CONF} or spark.checkpoint.dir to a folder that all executors share")
