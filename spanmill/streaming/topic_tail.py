"""Tail a trace topic, persist its offsets across restarts, and report counts of the consumed records."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    size,
    when,
    zeroifnull,
)

from spanmill.operators.trace_decoding import with_spans
from spanmill.sinks.tables import StateTable
from spanmill.sources.streams import LATEST, FolderSource, KafkaSource
from spanmill.storage import materialize
from spanmill.streaming.runtime import RunMode, StreamRun

_COUNT_COLUMNS = ("message_count", "unreadable_count", "span_count")
_OFFSET_SCHEMA = """
    topic_partition bigint, start_offset bigint, next_offset bigint, message_count bigint, unreadable_count bigint,
    span_count bigint
"""


@dataclass
class TopicTailJob:
    """Consumes a topic from ``starting`` (``latest``, ``earliest`` or a timestamp), which only the first run uses.

    Kafka resolves its own starting offsets. For a folder source they are computed once and persisted. Each
    partition's offset is committed together with its counts, and records before that offset are never reprocessed.
    """

    spark: SparkSession
    source: FolderSource | KafkaSource
    output: str
    starting: str | datetime = LATEST

    def __post_init__(self) -> None:
        self.positions = StateTable(
            self.spark, f"{self.output}/positions", _OFFSET_SCHEMA
        )

    def start(self, run: StreamRun, stop_at: datetime | None = None) -> None:
        """Resume from the saved offsets, stopping each partition before its first arrival at or after ``stop_at``."""
        source = self.source
        if stop_at and (
            isinstance(source, KafkaSource) or run.mode is RunMode.CONTINUOUS
        ):
            raise ValueError(
                "Only a run over a folder that ends by itself can stop at a moment."
            )
        if isinstance(source, KafkaSource):
            records_df = run.read(replace(source, starting=self.starting))
        else:
            if not self.positions.loads():
                self.positions.replace(self._subscription(source.read(self.spark)), 0)
            # Files are not listed in offset order, so each batch reads all pending files.
            records_df = source.stream(self.spark, paced=False)
        # A run that stops partway through its files must not mark them as processed for the next run.
        query_name = f"tail-until-{stop_at.timestamp()}" if stop_at else "tail"
        run.for_each_batch(
            query_name, records_df, lambda batch_df, _: self._consume(batch_df, stop_at)
        )

    def report(self) -> DataFrame:
        """Return each partition's start and next offsets, its counts, and the number of offsets with no record."""
        skipped_offsets = (
            col("next_offset") - col("start_offset") - col("message_count")
        )
        return self.positions.read_latest().withColumn(
            "skipped_offsets", skipped_offsets
        )

    def _subscription(self, records_df: DataFrame) -> DataFrame:
        if isinstance(self.starting, datetime):
            is_before_start = col("arrival_ts") < lit(self.starting)
        else:
            is_before_start = lit(self.starting == LATEST)
        start_offset = coalesce(
            F.max(when(is_before_start, col("log_offset"))) + 1, lit(0)
        )
        return records_df.groupBy("topic_partition").agg(
            start_offset.alias("start_offset"),
            start_offset.alias("next_offset"),
            *(lit(0).alias(name) for name in _COUNT_COLUMNS),
        )

    def _consume(self, records_df: DataFrame, stop_at: datetime | None) -> None:
        offset = col("log_offset")
        committed_df = self.positions.read_latest()
        unread_df = records_df.join(
            committed_df.drop(*_COUNT_COLUMNS), "topic_partition", "left"
        )
        unread_df = unread_df.filter(offset >= zeroifnull("next_offset"))
        if stop_at:
            after_stop_df = records_df.filter(col("arrival_ts") >= lit(stop_at))
            stop_offsets_df = materialize(
                after_stop_df.groupBy("topic_partition").agg(
                    F.min(offset).alias("stop_offset")
                )
            )
            is_before_stop = coalesce(offset < col("stop_offset"), lit(True))
            unread_df = unread_df.join(
                stop_offsets_df, "topic_partition", "left"
            ).filter(is_before_stop)
        default_start_offset = (
            F.min("log_offset") if isinstance(self.source, KafkaSource) else lit(0)
        )
        is_unreadable = col("spans").isNull()
        accepted_count = size(F.filter("spans", lambda span: span["fault"].isNull()))
        batch_stats_df = (
            with_spans(unread_df)
            .groupBy("topic_partition")
            .agg(
                coalesce(F.min("start_offset"), default_start_offset).alias(
                    "start_offset"
                ),
                (F.max("log_offset") + 1).alias("next_offset"),
                count("*").alias("message_count"),
                count_if(is_unreadable).alias("unreadable_count"),
                F.sum(when(is_unreadable, 0).otherwise(accepted_count)).alias(
                    "span_count"
                ),
            )
        )
        merged_df = (
            committed_df.unionByName(batch_stats_df)
            .groupBy("topic_partition")
            .agg(
                F.min("start_offset").alias("start_offset"),
                F.max("next_offset").alias("next_offset"),
                *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
            )
        )
        self.positions.replace(merged_df, self.positions.next_load())
