"""Spark session settings and shared working folders."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every planning job relies on: UTC dates, adaptive execution for broadcast and skew
# decisions at run time, dynamic partition overwrite so a retried load only replaces its own batch.
PLANNING_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.mergeSchema": "false",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the session settings the planning jobs assume (safe to call repeatedly)."""
    for key, value in PLANNING_CONF.items():
        spark.conf.set(key, value)
    return spark


def planning_session(master: str | None = None, app_name: str = "shelfwise", **conf) -> SparkSession:
    """Build or reuse a session with the planning settings; extra ``conf`` keys use dots as '__'."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in PLANNING_CONF.items():
        builder = builder.config(key, value)
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return configure(builder.getOrCreate())


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder that the cluster names in ``spark.checkpoint.dir``.

    A local session, whose executors share the machine, may leave it unset; then a folder beside its
    tables is used.  On a cluster that is an error, since executors would not see each other's files.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by all executors")
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def shared_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's tables, under the shared checkpoint folder.

    Each call returns a new path, so a rerun never reads or removes another run's output.
    """
    return f"{checkpoint_root(spark)}/shelfwise/{name}-{uuid.uuid4().hex[:12]}"
