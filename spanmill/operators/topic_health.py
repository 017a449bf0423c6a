"""Measure partition skew and out-of-order messages in a topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    lit,
    octet_length,
    unix_micros,
    zeroifnull,
)

from spanmill.operators.ordering import slice_number, with_preceding_max
from spanmill.storage import materialize

_OFFSETS_PER_SLICE = 1_000_000


def profile_topic_partitions(messages: DataFrame) -> DataFrame:
    """Compute message counts, payload sizes and lateness relative to lower offsets for each topic partition.

    The sizes reveal skewed partitions that would slow down their consumer. The maximum lateness is the minimum
    watermark delay that a stream over this topic must allow.
    """
    payload_bytes = zeroifnull(octet_length("payload"))
    arrival_us = unix_micros("arrival_ts")
    offset_stats = materialize(
        messages.groupBy("topic_partition", "log_offset").agg(
            count("*").alias("messages"),
            F.sum(payload_bytes).alias("bytes"),
            F.max(payload_bytes).alias("largest"),
            F.min(arrival_us).alias("first_us"),
            F.max(arrival_us).alias("last_us"),
        )
    )
    offset_slice = slice_number(col("log_offset"), _OFFSETS_PER_SLICE)
    lateness_us = greatest(col("newest_us") - col("first_us"), lit(0))
    return (
        with_preceding_max(
            offset_stats,
            ["topic_partition"],
            ["log_offset"],
            offset_slice,
            col("last_us"),
            "newest_us",
        )
        .groupBy("topic_partition")
        .agg(
            F.sum("messages").alias("message_count"),
            F.sum("bytes").alias("payload_bytes"),
            F.max("largest").alias("largest_bytes"),
            count_if(lateness_us > 0).alias("offsets_behind"),
            F.max(lateness_us).alias("max_behind_us"),
        )
    )
