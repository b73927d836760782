"""Session settings and the shared work folder.

Operators never create a session; this module is for command-line runs and for
jobs that must cut lineage or keep state in a folder every executor can reach.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings that matter for these jobs at scale: adaptive execution coalesces the
# many small shuffle partitions of tiny aggregates and splits skewed ones; the
# RocksDB state store keeps large streaming dedup state off the JVM heap.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "logsmith", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    The setting is read from the session. It must name storage that every
    executor can reach; it is never replaced by a machine-local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def fresh_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared checkpoint folder for one run's files."""
    return f"{checkpoint_root(spark)}/logsmith-{purpose}-{uuid.uuid4().hex}"
