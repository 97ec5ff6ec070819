"""Spark session settings and the shared work folder.

Jobs that write intermediate tables (snapshots, fitted state, stream sinks)
put them below the folder named by ``spark.checkpoint.dir``, which on a
cluster points at shared storage.  Only a local session without that setting
gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Pack many small files (one per date partition) into fewer read tasks.
    "spark.sql.files.openCostInBytes": str(1024 * 1024),
    # List date-partitioned tables with a bounded number of parallel tasks
    # (each lists many folders) instead of one task per folder.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
}


def build_session(
    master: str | None = None,
    app_name: str = "visitlens",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on."""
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
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder.

    The folder comes from ``spark.checkpoint.dir`` (or one already set on the
    context).  Only a local session without any gets a private temporary one.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if current:
        return configured or current
    if configured:
        sc.setCheckpointDir(configured)
        return configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs on a cluster")
    local = tempfile.mkdtemp(prefix="visitlens-ckpt-")
    sc.setCheckpointDir(local)
    return local


def work_path(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` inside the shared work area."""
    root = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{root}/visitlens/{job}/{uuid.uuid4().hex}"


def partitions(spark: SparkSession) -> int:
    """Number of tasks a job spreads generated rows over."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
