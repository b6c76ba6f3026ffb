"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job of this library relies on.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "eventide", master: str | None = None,
                  conf: dict | None = None) -> SparkSession:
    """A session with the library's settings (adaptive execution on, zstd Parquet)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``."""
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that write work tables need a "
            "folder shared by all executors")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared checkpoint folder, unique to this run."""
    return f"{checkpoint_root(spark)}/eventide/{purpose}-{uuid.uuid4().hex[:12]}"


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin repartition an input read as fewer splits than the cluster has cores.

    A Parquet file with a single row group is read by one task.  When an input
    is that coarse, one cheap exchange of the raw rows lets the expensive
    per-row work (JSON parsing, flattening) use every core.  Inputs already
    split finer than the cluster's parallelism are returned unchanged.
    """
    spark = df.sparkSession
    want = min_partitions or spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= want:
        return df
    return df.repartition(want)
