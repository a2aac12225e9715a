"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


# Settings for large inputs (tens of terabytes on hundreds of executors).
# Shuffles start with many partitions and AQE merges them to about 256 MB
# each, so a stage neither spills from oversized partitions nor drowns in
# tiny tasks; skewed join partitions are split at run time; scans read
# 256 MB splits; a join side is broadcast only when AQE has measured it
# below 64 MB.
LARGE_INPUT_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "20000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.shuffle.partitions": "20000",
}


def build_session(master: str | None = None, app_name: str = "shoplens",
                  shuffle_partitions: int | None = None,
                  large_input: bool = False) -> SparkSession:
    """A session with the settings the jobs are written for.

    AQE re-plans joins and coalesces shuffle partitions at run time; the
    session time zone is UTC so timestamps print as the instants they are.
    ``large_input`` applies :data:`LARGE_INPUT_SETTINGS`.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false"))
    if large_input:
        for key, value in LARGE_INPUT_SETTINGS.items():
            builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    It is the folder already given to ``SparkContext.setCheckpointDir`` or,
    failing that, the one named by ``spark.checkpoint.dir``. Iterative jobs
    cut lineage there and multi-stage jobs keep their intermediate folders
    there, so executors on any node can reach them.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    root = sc.getConf().get(CHECKPOINT_CONF, None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach")
        # In local mode driver and executors share one machine, so a fresh
        # folder there is reachable by all of them.
        root = tempfile.mkdtemp(prefix="shoplens-checkpoints-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, or ``fallback`` when none is set."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir() and not sc.getConf().get(CHECKPOINT_CONF, None):
        sc.setCheckpointDir(fallback)
    return checkpoint_root(spark)


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unused folder path under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the session's shared checkpoint folder.

    For tables that many later steps read: they survive the loss of executors there,
    and plans start anew from them.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
