"""Session settings and shared working folders."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on. Times are instants and every calendar date in
# this library is a UTC date, so the session time zone is pinned to UTC.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Join and aggregation state can outgrow executor memory; RocksDB keeps it on local
    # disk, and changelog checkpointing uploads only what changed in each batch.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "orderlake",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the library's settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    use_utc(spark)
    return spark


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Event dates, window bounds and rendered broker times are all defined in UTC;
    a host-dependent zone would move rows between days.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is the cluster's ``spark.checkpoint.dir``. When that is unset and Spark runs
    in local mode, a fresh local folder is created and registered; on a cluster an
    unset value is an error, since a machine-local folder would not survive the
    loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    context = spark.sparkContext
    root = context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        root = tempfile.mkdtemp(prefix="orderlake-")
        context.setCheckpointDir(root)
    return root


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder below the shared root, one per run."""
    return os.path.join(shared_root(spark), "orderlake", f"{purpose}-{uuid.uuid4().hex[:12]}")
