"""Session helpers: a local session for development and tests, and the folder used
to cut lineage with ``checkpoint()``."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "strata") -> SparkSession:
    """A local session with the settings the jobs expect (UTC, AQE, no UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared folder used for ``checkpoint()``.

    The cluster names it in ``spark.checkpoint.dir``; that setting wins. Only when it
    is unset (a local session) is a folder under the session's warehouse used, so
    nothing ever lands on a machine-local temporary folder of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = warehouse.rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A named folder next to the checkpoints, for intermediate tables a job writes
    and reads back (lineage cuts, stream landing and sinks)."""
    base = checkpoint_dir(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    return os.path.join(base, name) if "://" not in base else base.rstrip("/") + "/" + name


def fresh_scratch(spark: SparkSession, prefix: str) -> str:
    """A new, unused folder next to the checkpoints for one run of a job."""
    import uuid

    return scratch_path(spark, f"{prefix}-{uuid.uuid4().hex}")
