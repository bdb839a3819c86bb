"""Spark session settings used by the command-line runner and the tests."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings that suit the ad-load jobs: adaptive execution re-plans joins and
# coalesces shuffle partitions at run time, and splits skewed join partitions
# (a shared service account or one live sports title can hold a large share
# of all rows).
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def scale_conf(input_bytes: int, task_slots: int, target_partition_bytes: int = 128 * 1024 * 1024) -> dict:
    """Shuffle and split sizes for a run over ``input_bytes`` of source data.

    The first shuffle (the tier join or the rollup) moves roughly the pruned
    input; sizing it at ``target_partition_bytes`` per partition keeps each
    reducer's share in executor memory without spilling, and adaptive
    execution coalesces the later, smaller shuffles.  Scan splits stay at
    the same size, with at least one split per task slot.
    """
    partitions = max(task_slots * 2, -(-input_bytes // target_partition_bytes))
    split = max(16 * 1024 * 1024, min(target_partition_bytes, input_bytes // max(task_slots, 1)))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(split),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
    }


def build_session(master: str | None = None, app_name: str = "adlens", conf: dict | None = None) -> SparkSession:
    """A session with the library's defaults; ``conf`` entries override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``, if any."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    return spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None
    )


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one only where it is unset.

    On a cluster the folder must be shared storage named by
    ``spark.checkpoint.dir``; a machine-local folder is used only when the
    session runs in local mode (as in tests).
    """
    current = checkpoint_dir(spark)
    if current:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(current)
        return spark.sparkContext.getCheckpointDir() or current
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for checkpoints")
    folder = tempfile.mkdtemp(prefix="adlens-checkpoint-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir() or folder
