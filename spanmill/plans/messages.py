"""Queries that decode, validate, encode and store trace messages."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, size, try_subtract

from spanmill.functions.spans import span_kind
from spanmill.jobs.quarantine_replay import Quarantine, RequestTotals, replay
from spanmill.jobs.request_metrics import export_traces
from spanmill.jobs.span_table import SpanTable
from spanmill.operators.strict_schema import find_schema_violations
from spanmill.operators.topic_health import profile_topic_partitions
from spanmill.operators.trace_decoding import (
    decode_spans,
    get_rejected_records,
    triage_messages,
)
from spanmill.operators.trace_encoding import COUNT_COLUMNS
from spanmill.plans.replay import drain
from spanmill.sinks.tables import create_table
from spanmill.sinks.topics import FolderTopic
from spanmill.sources.tables import SPANS, TRACE_MESSAGES
from spanmill.storage import new_work_path
from spanmill.streaming.fan_out import FanOutJob
from spanmill.streaming.runtime import StreamRun
from spanmill.streaming.topic_tail import TopicTailJob

SUBSCRIBED_AT = datetime(2024, 1, 2, tzinfo=UTC)


def decode_trace_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid spans, including attributes and events, to a typed table and read back their main fields."""
    spans = create_table(
        decode_spans(TRACE_MESSAGES.read(spark, data_dir)),
        new_work_path(spark, "spans"),
    )
    return spans.select(
        "message_id",
        "span_position",
        "arrival_ts",
        "service_name",
        "trace_id",
        "span_id",
        "parent_span_id",
        "span_name",
        "kind",
        span_kind(),
        "start_ns",
        "end_ns",
        try_subtract("end_ns", "start_ns").alias("duration_ns"),
        "http_status",
        "status_code",
        size("span_events").alias("event_count"),
    )


def trace_quarantine(
    spark: SparkSession, data_dir: str, fail_on_fault: bool = False
) -> DataFrame:
    """Write accepted and rejected records separately, and return each rejected message (position -1) or span."""
    triaged = triage_messages(
        TRACE_MESSAGES.read(spark, data_dir), fail_on_fault=fail_on_fault
    )
    rejected = get_rejected_records(
        create_table(triaged, new_work_path(spark, "triage"), "outcome")
    )
    return rejected.select(
        "message_id",
        explode("span_positions").alias("span_position"),
        "arrival_ts",
        "reason",
    )


def quarantine_replay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store request totals, repair and replay quarantined records, and return the corrected totals."""
    output = new_work_path(spark, "quarantine-replay")
    quarantine = Quarantine(spark, f"{output}/quarantine")
    totals = RequestTotals(spark, f"{output}/totals")
    totals.load(TRACE_MESSAGES.read(spark, data_dir), quarantine, load=0)
    replay(quarantine, totals)
    return totals.read()


def strict_schema_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages that fail strict schema validation, with all of their violations."""
    return find_schema_violations(TRACE_MESSAGES.read(spark, data_dir))


def span_table_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge messages into a span table in 30-minute batches and return the compacted table."""
    table = SpanTable(spark, new_work_path(spark, "span-table"))
    table.merge(TRACE_MESSAGES.read(spark, data_dir), load_seconds=1_800)
    table.compact()
    return table.read()


def topic_tail_from_latest(
    spark: SparkSession, data_dir: str, subscribed_at: datetime = SUBSCRIBED_AT
) -> DataFrame:
    """Consume from ``subscribed_at``, stop and restart after 30 minutes, and report consumption per partition."""
    job = TopicTailJob(
        spark,
        TRACE_MESSAGES.source(data_dir),
        new_work_path(spark, "topic-tail"),
        subscribed_at,
    )
    job.start(
        StreamRun(spark, f"{job.output}/checkpoint"),
        stop_at=subscribed_at + timedelta(minutes=30),
    )
    job.start(drain(spark, job.output))
    return job.report()


def topic_partition_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the load and out-of-order arrivals on each partition of the trace topic."""
    return profile_topic_partitions(TRACE_MESSAGES.read(spark, data_dir))


def trace_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each span export as one trace message and return the topic's records."""
    topic = FolderTopic(new_work_path(spark, "topic"))
    export_traces(SPANS.read(spark, data_dir), topic)
    records = topic.source().read(spark)
    return records.select(
        col("message_id").alias("export_id"), "arrival_ts", *COUNT_COLUMNS, "payload"
    )


def trace_fan_out_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream spans to a topic and to span metrics, and return each output's counts by service and span kind."""
    output = new_work_path(spark, "fan-out")
    topic = FolderTopic(f"{output}/topic")
    job = FanOutJob(spark, SPANS.source(data_dir), topic, output)
    job.start(drain(spark, output))
    return job.audit(topic.source().read(spark))
