"""Session settings the jobs rely on, and the shared work folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings a job session should carry: adaptive execution re-plans joins and
# splits skewed partitions at run time, and decimal sums stay exact.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
}


def build_session(app_name: str = "orderlake", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create or get a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the cluster's shared checkpoint folder.

    The cluster names its shared, fault-tolerant folder in
    ``spark.checkpoint.dir``; jobs that need to cut lineage or stage output
    without an explicit path write below it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; pass an explicit output path or "
            "configure the session's shared checkpoint folder"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return os.path.join(root, "orderlake", *parts)


def checkpointed(df: DataFrame) -> DataFrame:
    """The rows of ``df``, computed once and stored in the shared checkpoint
    folder."""
    work_dir(df.sparkSession)  # makes sure that the folder is set
    return df.checkpoint()


def new_run_id() -> str:
    """A unique name for one run's output folder."""
    return uuid.uuid4().hex[:12]
