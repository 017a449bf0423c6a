"""Sinks for encoded trace messages: a Kafka topic, or a folder that emulates one."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from spanmill import schemas, storage
from spanmill.operators.trace_encoding import COUNT_COLUMNS
from spanmill.sinks.tables import replace_partitions
from spanmill.sources.streams import TRACE_TOPIC, FolderSource

# monotonically_increasing_id() stores the row number within each partition in the lower 33 bits.
_ROWS_PER_TASK = 1 << 33


class Topic(Protocol):
    def publish(self, messages: DataFrame, batch_key: str) -> None:
        """Publish messages with ``message_id``, ``arrival_ts``, ``payload`` and the ``COUNT_COLUMNS``.

        ``batch_key`` identifies the batch. It must be a valid file name and stay the same across retries.
        """


@dataclass(frozen=True)
class FolderTopic:
    """A file-backed topic in the trace message schema. Each batch has its own segment, overwritten only on retry.

    Each write task acts as a topic partition, which avoids a shuffle. Offsets increase with the segment number.
    """

    path: str

    def publish(self, messages: DataFrame, batch_key: str) -> None:
        segment = lit(self._segment(messages.sparkSession, batch_key)).cast("bigint")
        records_df = messages.select(
            "message_id",
            spark_partition_id().cast("bigint").alias("topic_partition"),
            (
                segment * _ROWS_PER_TASK
                + monotonically_increasing_id() % _ROWS_PER_TASK
            ).alias("log_offset"),
            "arrival_ts",
            "payload",
            *COUNT_COLUMNS,
            segment.alias("segment"),
        )
        replace_partitions(records_df, self.path, "segment")

    def source(self) -> FolderSource:
        counts_ddl = ", ".join(f"{name} bigint" for name in COUNT_COLUMNS)
        return FolderSource(
            self.path, f"{schemas.TRACE_MESSAGES}, {counts_ddl}", nested=True
        )

    def _segment(self, spark: SparkSession, batch_key: str) -> int:
        """Return the batch's segment number, assigning it on first publish. Only one publisher may run at a time."""
        marker_path = f"{self.path}/_segments/{batch_key}"
        if not storage.exists(spark, marker_path):
            storage.write_text(
                spark,
                marker_path,
                str(len(storage.names(spark, f"{self.path}/_segments/*"))),
            )
        return int(storage.read_text(spark, marker_path))


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic with at-least-once delivery. Redelivered messages keep the same key."""

    brokers: str
    topic: str = TRACE_TOPIC
    connector_options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def publish(self, messages: DataFrame, batch_key: str) -> None:
        self.records(messages).write.format("kafka").options(**self.options()).save()

    def options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.brokers,
            "topic": self.topic,
            **self.connector_options,
        }

    @staticmethod
    def records(messages: DataFrame) -> DataFrame:
        def to_bytes(col_name: str) -> Column:
            return col(col_name).cast("string").cast("binary")

        headers = [
            struct(lit(name).alias("key"), to_bytes(name).alias("value"))
            for name in COUNT_COLUMNS
        ]
        return messages.select(
            to_bytes("message_id").alias("key"),
            to_bytes("payload").alias("value"),
            array(*headers).alias("headers"),
        )
