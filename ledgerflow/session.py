"""Spark session settings the jobs rely on, and the shared working folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# Settings every job assumes: UTC for parsing and printing times, adaptive
# execution with skew-join splitting, the RocksDB state store that the
# stateful streaming processors need, and small Arrow batches: each task holds
# several copies of one outside the heap, in the executor and its Python worker.
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": ROCKSDB_PROVIDER,
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def build_session(master: str | None = None, app: str = "ledgerflow", shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the job settings applied."""
    builder = SparkSession.builder.appName(app).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    for key, value in JOB_SETTINGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_job_settings(spark)
    return spark


def apply_job_settings(spark: SparkSession) -> None:
    """Apply the runtime settings to a session someone else built."""
    for key, value in JOB_SETTINGS.items():
        try:
            spark.conf.set(key, value)
        except Exception:
            # Static settings (the state store provider on a running session)
            # can only be given at launch; the launch config then decides.
            pass


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared working folder, from ``spark.checkpoint.dir``.

    Topic folders, snapshots and streaming checkpoints go below it so that a
    lost executor or a restarted job finds them again.  Only a local-mode
    session without the setting gets a folder of its own, made here and
    recorded on the session.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="ledgerflow-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder name below the shared folder for one run of one job."""
    return os.path.join(shared_dir(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")


def rename_folder(spark: SparkSession, written: str, target: str) -> None:
    """Give a folder that this run has written its final name; a ``target`` that exists is an error."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    files = path(target).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.exists(path(target)) or not files.rename(path(written), path(target)):
        raise OSError(f"could not rename {written} to {target}")


def job(fn):
    """Mark a plan function ``f(spark, data_dir, ...)``: the session gets the
    job settings (UTC, adaptive execution, state store) before the plan is
    built, whoever created the session."""
    import functools

    @functools.wraps(fn)
    def run(spark: SparkSession, *args, **kwargs):
        apply_job_settings(spark)
        return fn(spark, *args, **kwargs)

    return run
