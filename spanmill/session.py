"""SparkSession setup for the jobs. The library also works with any caller-provided session."""

from __future__ import annotations

import os
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A job's queries run the same stages in every micro-batch, so let them share the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

LOCAL_SETTINGS = {
    # Use small pages and reuse the young generation to reduce memory allocation overhead in short tasks.
    "spark.buffer.pageSize": "2m",
    "spark.driver.defaultJavaOptions": "-Xmn600m -XX:ReservedCodeCacheSize=512m",
    # Without its native library, Hadoop forks a process for each local checksum file and symlink check.
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.driver.memory": "6g",
}

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def build_session(
    name: str, master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the recommended settings. ``master`` defaults to local except under ``spark-submit``."""
    if master is None and "PYSPARK_GATEWAY_PORT" not in os.environ:
        master = "local[*]"
    local_settings = LOCAL_SETTINGS if master and master.startswith("local") else {}
    builder = SparkSession.builder.appName(name).config(
        map={**RECOMMENDED_SETTINGS, **local_settings, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count to use where AQE does not apply. If unset, local mode uses the core count."""
    sc = spark.sparkContext
    if (
        sc.master.startswith("local")
        and spark.conf.get(_SHUFFLE_PARTITIONS, None) is None
    ):
        return sc.defaultParallelism
    return int(spark.conf.get(_SHUFFLE_PARTITIONS))


@contextmanager
def stream_settings(spark: SparkSession) -> Iterator[None]:
    """Apply ``get_shuffle_partitions`` to streams started in this block, and restore the session config on exit."""
    was_unset = spark.conf.get(_SHUFFLE_PARTITIONS, None) is None
    spark.conf.set(_SHUFFLE_PARTITIONS, get_shuffle_partitions(spark))
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(_SHUFFLE_PARTITIONS)
