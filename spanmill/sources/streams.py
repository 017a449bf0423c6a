"""Batch and streaming sources backed by a Parquet directory or a Kafka topic."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8, shiftleft

from spanmill import storage

EARLIEST, LATEST = "earliest", "latest"
TRACE_TOPIC = "traces"
INPUT_PARTITIONS = "spark.spanmill.inputPartitions"

_OFFSET_BITS = 48


class Source(Protocol):
    def read(self, spark: SparkSession) -> DataFrame:
        """Read all currently available data as a batch."""

    def stream(self, spark: SparkSession, paced: bool = True) -> DataFrame:
        """Read the source as a stream. Micro-batch rate limits apply only if ``paced`` is true."""


@dataclass(frozen=True)
class FolderSource:
    """Parquet source with an explicit schema. ``nested`` uses recursive file lookup instead of partition discovery.

    Spark cannot split a row group. If the files have fewer row groups than there are cores, set
    ``spark.spanmill.inputPartitions`` to repartition ``costly`` (expensive to decode) sources into that many
    partitions before decoding.
    """

    path: str
    schema: str
    files_per_batch: int | None = None
    costly: bool = False
    nested: bool = False

    def read(self, spark: SparkSession) -> DataFrame:
        return self._spread(
            spark.read.schema(self.schema).parquet(
                self.path, recursiveFileLookup=self.nested
            )
        )

    def stream(self, spark: SparkSession, paced: bool = True) -> DataFrame:
        reader = spark.readStream.schema(self.schema)
        if paced and self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        path = self.path
        if storage.is_file(spark, path):
            # File streams require a directory or a glob, so wrap a single file name in a glob that matches only it.
            parent_dir, _, file_name = storage.qualify_path(spark, path).rpartition("/")
            path = f"{parent_dir}/{{{file_name}}}"
        return self._spread(reader.parquet(path, recursiveFileLookup=self.nested))

    def _spread(self, df: DataFrame) -> DataFrame:
        partitions = df.sparkSession.conf.get(INPUT_PARTITIONS, None)
        # Partitioning by row index distributes rows evenly and deterministically without a sort.
        return (
            df.repartition(int(partitions), "_metadata.row_index")
            if self.costly and partitions
            else df
        )


@dataclass(frozen=True)
class KafkaSource:
    """Kafka source for OTLP JSON messages. Requires Spark's Kafka connector on the classpath.

    ``starting`` is ``latest``, ``earliest`` or a timestamp. A stream uses it only on its first run; restarts
    resume from the checkpoint.
    """

    brokers: str
    topic: str = TRACE_TOPIC
    starting: str | datetime = LATEST
    records_per_batch: int | None = None
    id_column: str = "message_id"
    connector_options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def options(self, streaming: bool = True, paced: bool = True) -> dict[str, str]:
        options = {"kafka.bootstrap.servers": self.brokers, "subscribe": self.topic}
        if isinstance(self.starting, datetime):
            options["startingTimestamp"] = str(int(self.starting.timestamp() * 1000))
            options["startingOffsetsByTimestampStrategy"] = LATEST
        else:
            options["startingOffsets"] = self.starting if streaming else EARLIEST
        if streaming and paced and self.records_per_batch:
            options["maxOffsetsPerTrigger"] = str(self.records_per_batch)
        return {**options, **self.connector_options}

    def read(self, spark: SparkSession) -> DataFrame:
        return self.messages(
            spark.read.format("kafka").options(**self.options(streaming=False)).load()
        )

    def stream(self, spark: SparkSession, paced: bool = True) -> DataFrame:
        return self.messages(
            spark.readStream.format("kafka").options(**self.options(paced=paced)).load()
        )

    def messages(self, records: DataFrame) -> DataFrame:
        """Convert Kafka records to the message schema, deriving the ID from the partition and offset."""
        partition = col("partition").cast("bigint")
        return records.select(
            (shiftleft(partition, _OFFSET_BITS) + col("offset")).alias(self.id_column),
            partition.alias("topic_partition"),
            col("offset").alias("log_offset"),
            col("timestamp").alias("arrival_ts"),
            make_valid_utf8(col("value").cast("string")).alias("payload"),
        )
