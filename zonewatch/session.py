"""Session helpers: shared scratch locations and a local session for tools."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for intermediate tables.

    It is the folder named by ``spark.checkpoint.dir``. Jobs that must cut
    lineage or write a next table version under a scratch name put it there,
    never in a machine-local temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for it")
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_location(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared root, unique to this call."""
    return f"{shared_root(spark)}/zonewatch/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df, name: str):
    """Checkpoint ``df`` to the shared checkpoint folder and return the checkpointed copy.

    This cuts the lineage: later reads see exactly the rows checkpointed,
    even where computing them again would sample or order differently, and
    the work behind them is not redone. The rows are kept in memory or on
    local disk while the checkpoint is written, so they are computed once.
    ``name`` labels the job in logs.
    """
    spark = df.sparkSession
    shared_root(spark)
    spark.sparkContext.setJobDescription(f"materialize {name}")
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return kept.checkpoint(eager=True)
    finally:
        kept.unpersist()
        spark.sparkContext.setJobDescription(None)


def local_session(cores: int = 8, partitions: int = 8, checkpoint_dir: str | None = None) -> SparkSession:
    """A local session with the settings the jobs are written for."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("zonewatch")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
