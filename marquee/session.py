"""Spark session settings for the catalogue jobs, and where they may put durable scratch data."""

from __future__ import annotations

import re
import uuid
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from marquee.sources import fs

# Settings every job relies on. Adaptive execution coalesces small shuffles, splits skewed
# join partitions and switches joins to broadcast only when runtime sizes prove it small.
JOB_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "marquee", **conf: str) -> SparkSession:
    """Start (or reuse) a session with the job settings; extra ``conf`` entries win."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**JOB_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``).

    Jobs keep durable intermediate data (checkpoints, stream progress, scratch warehouses)
    under it. Where the session names none, it is placed under the session's table warehouse
    location (``spark.sql.warehouse.dir``). On a cluster that must be shared storage: a local
    folder is refused, because every executor would write to a disk of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
        require_shared(root, spark.sparkContext.master)
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def require_shared(path: str, master: str) -> None:
    """Fail if executors of a session on ``master`` cannot share ``path``."""
    if urlparse(path).scheme in ("", "file") and not re.match(r"local(\[|$)", master):
        raise ValueError(f"{path} is on a local disk; set spark.checkpoint.dir to storage that all executors share")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder name under the checkpoint root for one run's durable scratch data."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def durable(df: DataFrame, purpose: str = "materialized") -> DataFrame:
    """Materialize ``df`` as a Parquet table in the shared checkpoint folder and read it back.

    The result reads those files, so its lineage is cut, it is computed once however often it
    is used, and it survives lost executors. Parquet is columnar and compressed, which makes
    it cheaper to write and read than a row-serialized RDD checkpoint.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    stored = df.sparkSession.read.schema(df.schema).parquet(path)
    stored.scratch_folder = path
    return stored


def discard(stored: DataFrame) -> None:
    """Delete the files behind a result of ``durable`` once nothing reads it any more.

    Takes only the very DataFrame that ``durable`` returned, so no other data can be lost. A
    garbage collection on the driver then lets Spark drop the shuffle files of finished queries too.
    """
    fs.delete(stored.sparkSession, stored.scratch_folder)
    stored.sparkSession.sparkContext._jvm.System.gc()
