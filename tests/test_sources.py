"""Tests for Kafka options and projections (without a broker) and archive streaming. Corrupt records are synthetic."""

from __future__ import annotations

import os

from spanmill.operators.trace_encoding import encode_bounded_messages
from spanmill.sinks.topics import KafkaTopic
from spanmill.sources.archive import ArchiveSource, write_archive
from spanmill.sources.streams import KafkaSource
from spanmill.streaming.red_sliding import SlidingRedJob
from spanmill.streaming.runtime import RunMode, StreamRun
from tests.builders import (
    T0,
    T0_MS,
    create_df,
    json_span,
    message,
    naive_timestamp_at,
    span,
    trace_payload,
)
from tests.support import records, collect_sorted

BROKERS = "broker.invalid:9092"


def test_kafka_offsets_default_to_latest_for_streaming_and_earliest_for_batch():
    source = KafkaSource(
        BROKERS, records_per_batch=500, connector_options={"minPartitions": "64"}
    )
    common_options = {
        "kafka.bootstrap.servers": BROKERS,
        "subscribe": "traces",
        "minPartitions": "64",
    }
    assert source.options() == {
        **common_options,
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "500",
    }
    assert source.options(streaming=False) == {
        **common_options,
        "startingOffsets": "earliest",
    }
    assert KafkaSource(BROKERS, starting=T0).options()["startingTimestamp"] == str(
        T0_MS
    )


def test_converts_kafka_records_to_messages(spark):
    rows = [(0, 7, T0, b"{}"), (1, 7, T0, b"\xff"), (1, 8, T0, None)]
    kafka_df = spark.createDataFrame(
        rows, "partition int, offset bigint, timestamp timestamp, value binary"
    )
    assert collect_sorted(KafkaSource(BROKERS).messages(kafka_df)) == [
        (7, 0, 7, naive_timestamp_at(0), "{}"),
        (2**48 + 7, 1, 7, naive_timestamp_at(0), "�"),
        (2**48 + 8, 1, 8, naive_timestamp_at(0), None),
    ]


def test_converts_messages_to_kafka_records(spark):
    messages_df = encode_bounded_messages(
        create_df(spark, "spans", [span(0, span_name="ü"), span(1)])
    )
    (encoded_message,), (record,) = records(messages_df), records(
        KafkaTopic.records(messages_df)
    )
    assert (record["key"], record["value"]) == (
        str(encoded_message["message_id"]).encode(),
        encoded_message["payload"].encode(),
    )
    assert {"key": "span_count", "value": b"2"} in record["headers"]
    assert KafkaTopic(BROKERS).options() == {
        "kafka.bootstrap.servers": BROKERS,
        "topic": "traces",
    }


def test_archive_source_uses_file_modification_time_as_arrival_time(spark, tmp_path):
    rows = [
        message(0, 0, trace_payload(json_span(), json_span())),
        message(1, 0, "{\n}"),
        message(2, 0, None),
    ]
    write_archive(create_df(spark, "trace_messages", rows), f"{tmp_path}/archive")
    for file in (tmp_path / "archive").iterdir():
        os.utime(file, (0, T0.timestamp() + 70))
    job = SlidingRedJob(
        spark,
        ArchiveSource(f"{tmp_path}/archive"),
        f"{tmp_path}/output",
        window_seconds=60,
    )
    job.start(StreamRun(spark, f"{tmp_path}/checkpoint", RunMode.DRAIN))
    assert collect_sorted(job.windows().select("window_start", "request_count")) == [
        (naive_timestamp_at(60), 2)
    ]
    assert job.rejects().isEmpty()
