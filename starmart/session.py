"""Session-level helpers: where intermediate and sink data may be written.

Intermediate data (checkpoints that cut lineage, scratch sinks of one-off jobs) must live in
shared storage that every executor can reach. The cluster names that folder in
``spark.checkpoint.dir``; it is read from the session, and a session
without it is refused.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder; raises ValueError when none is set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder name next to the checkpoints for a job's own outputs."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/starmart-{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the reliable checkpoint folder and return a DataFrame reading it.

    Used where two passes over the same rows must see exactly the same rows in the same
    partitions (dense key numbering), and to cut long iterative lineages.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet in shared scratch storage and return a DataFrame reading it.

    Unlike a checkpoint it keeps column statistics, so later joins are planned by real sizes and
    adaptive execution can split a hot key's partition.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
