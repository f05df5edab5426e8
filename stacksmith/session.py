"""Session helpers: configuration the jobs rely on and lineage cuts."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession


def configure(spark: SparkSession) -> SparkSession:
    """Apply the SQL settings the jobs assume.

    ANSI mode stays on, so dirty values are parsed with ``try_*`` functions
    and never silently wrapped.  Adaptive execution re-plans joins from
    runtime sizes and splits skewed shuffle partitions.  Timestamps are
    rendered in UTC so default dates are stable across cluster time zones.
    """
    conf = spark.conf
    conf.set("spark.sql.ansi.enabled", "true")
    conf.set("spark.sql.adaptive.enabled", "true")
    conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, as the cluster names it.

    Reads the context's directory or ``spark.checkpoint.dir``.  Where neither is
    set, a session that runs on this machine alone gets a temporary folder; any
    other raises, since executors elsewhere could not read such a folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured and sc.master.partition("[")[0] == "local":
        configured = tempfile.mkdtemp(prefix="stacksmith-")
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "before running jobs that assign ids"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` with a reliable checkpoint.

    Used after non-deterministic steps (sampled range bounds, partition
    positions) so that every consumer, and every retry after a lost
    executor, sees the same rows.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet under the shared checkpoint folder and read back.

    Cuts the lineage like a checkpoint.  Later steps read only the columns they use, so
    this is the cheaper form for wide rows with several readers.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the shared checkpoint folder, for a job's own files."""
    import uuid

    return f"{checkpoint_dir(spark).rstrip('/')}/stacksmith-{name}-{uuid.uuid4().hex}"
