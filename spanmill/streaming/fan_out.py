"""Fan out a stream of typed spans to two outputs: raw trace messages and span metrics."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, zeroifnull

from spanmill import storage
from spanmill.functions.dimensions import Dimensions
from spanmill.functions.spans import span_kind
from spanmill.operators.span_metrics import FLUSH_SECONDS, aggregate_call_counts
from spanmill.operators.trace_decoding import decode_spans
from spanmill.operators.trace_encoding import SPANS_PER_TASK, encode_bounded_messages
from spanmill.sinks.tables import LoadTable
from spanmill.sinks.topics import Topic
from spanmill.sources.streams import Source
from spanmill.streaming.runtime import StreamRun


@dataclass
class FanOutJob:
    """Writes both outputs from the same source offsets. Each tracks committed batches and skips them on restart."""

    spark: SparkSession
    source: Source
    topic: Topic
    output: str
    dimensions: Dimensions = Dimensions()
    window_seconds: int = FLUSH_SECONDS
    spans_per_task: int = SPANS_PER_TASK

    def __post_init__(self) -> None:
        dimensions_ddl = ", ".join(f"{name} string" for name in self.dimensions.names)
        schema = f"window_start timestamp, {dimensions_ddl}, calls bigint, duration_ns decimal(38,0)"
        self.table = LoadTable(self.spark, f"{self.output}/metrics", schema)

    def start(self, run: StreamRun) -> None:
        run.claim(self.output)

        def write_batch(spans: DataFrame, load: int) -> None:
            marker_path = f"{run.checkpoint}/published/{load}"
            if not storage.exists(self.spark, marker_path):
                messages = encode_bounded_messages(
                    spans, spans_per_task=self.spans_per_task
                )
                self.topic.publish(messages, f"{run.job_id}-{load}")
                storage.touch(self.spark, marker_path)
            self.table.write(
                aggregate_call_counts(spans, self.dimensions, self.window_seconds), load
            )

        run.for_each_batch("fan-out", run.read(self.source), write_batch)

    def metrics(self) -> DataFrame:
        """Sum calls and durations by window and dimensions, since a window can span several batches."""
        return (
            self.table.read_all()
            .groupBy("window_start", *self.dimensions.names)
            .agg(
                F.sum("calls").alias("calls"), F.sum("duration_ns").alias("duration_ns")
            )
        )

    def audit(self, messages: DataFrame) -> DataFrame:
        """Return span counts from the topic's ``messages`` with metric calls and durations, by service and kind."""
        return (
            decode_spans(messages, fields=(), keep_faulty=True)
            .select("service_name", span_kind())
            .unionByName(self.table.read_all(), allowMissingColumns=True)
            .groupBy("service_name", "span_kind")
            .agg(
                count_if(col("calls").isNull()).alias("exported_spans"),
                zeroifnull(F.sum("calls")).alias("metered_calls"),
                zeroifnull(F.sum("duration_ns"))
                .try_cast("bigint")
                .alias("metered_duration_ns"),
            )
        )
