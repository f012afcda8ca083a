"""Session helpers: a tuned local session for tests and tools, and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(app_name: str = "scorelake", master: str | None = None, shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session with the settings every job here assumes (UTC, ANSI, AQE, no UI).

    Without ``shuffle_partitions`` the cluster's own setting holds.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.variant.allowDuplicateKeys", "true")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    On a cluster this must be configured (a shared file system or object store). Only a local-mode
    session without one gets a fresh temporary folder, so tests and single-machine runs work.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    local = tempfile.mkdtemp(prefix="scorelake-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def fresh_dir(spark: SparkSession, prefix: str) -> str:
    """A new, unused folder under the shared folder, one per run of a job."""
    return f"{shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write a table to a new folder of the shared folder and read it back.

    Cuts the lineage: what follows reads finished files, also after an executor is lost.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table_path(folder: str, name: str) -> str:
    """Path of a landed Parquet table inside a folder of tables."""
    return os.path.join(folder, f"{name}.parquet")
