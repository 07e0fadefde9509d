"""Spark session settings and shared working folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC session time (periods and load times are
# UTC), adaptive execution for runtime re-planning and skew splitting, no web
# UI, and dynamic partition overwrite so a job replaces only the partitions it
# writes.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Checkpoint files go once nothing refers to them any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    master: str | None = None,
    app_name: str = "hromada",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_job_conf(spark)
    return spark


def apply_job_conf(spark: SparkSession) -> None:
    """Pin the runtime settings the jobs depend on in an existing session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    # A task that writes rows of several months keeps a file open for each, instead of sorting all its rows.
    spark.conf.set("spark.sql.maxConcurrentOutputFileWriters", "100")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the folder must be set by whoever runs the job (it has to be
    visible to every executor). Only a local-mode session without a setting
    gets a fresh temporary folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    local = tempfile.mkdtemp(prefix="hromada-ckpt-")
    sc.setCheckpointDir(local)
    return local


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the checkpoint root for one run of ``job``."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/{job}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once as Parquet under the checkpoint root and read back.

    Cuts the lineage of loops and of tables that several later steps read. The
    files are on shared storage, so a lost executor costs no recomputation.
    """
    path = new_work_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
