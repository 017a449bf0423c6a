"""End-to-end tests that run every CLI command using only command-line arguments."""

from __future__ import annotations

import json

import pyarrow.parquet as pq
import pytest

from spanmill.cli import batch, build_parser, main, streams
from spanmill.cli.arguments import open_sink, open_source
from spanmill.plans.catalog import discover_queries
from spanmill.plans.traces import service_graph_edges
from spanmill.sinks.remote_write import read_delivered
from spanmill.sinks.transports import HttpTransport
from spanmill.sources.decoded import DecodedSpanSource
from spanmill.sources.streams import KafkaSource
from spanmill.sources.tables import METRIC_SAMPLES, SPANS, TRACE_MESSAGES
from tests.builders import (
    T0_MS,
    T0_NS,
    attributes,
    json_span,
    message,
    metric_message,
    sample,
    span,
    trace_payload,
    write_tables,
)
from tests.support import collect_sorted

STREAM_ARGUMENTS = {
    "red-metrics": "--source {data}/trace_messages.parquet --sink {out}/store --clock wall --window-seconds 1",
    "red-event-time": "--source {data}/trace_messages.parquet",
    "red-deduplicated": "--source {data}/trace_messages.parquet",
    "red-sliding": "--source archive:{data}/archive",
    "service-graph": "--source {data}/trace_messages.parquet --start-gap-seconds 5",
    "trace-assembly": "--source {data}/trace_messages.parquet",
    "topic-tail": "--source {data}/trace_messages.parquet --starting 2024-01-01",
    "span-metrics": "--source {data}/spans.parquet --bounds-ms 5 50 --dimensions tier=free --exclude span.name",
    "service-expiry": "--source {data}/trace_messages.parquet --messages",
    "merge-counters": "--source {data}/metric_samples.parquet --store {out}/store --drop zone",
    "fan-out": "--source {data}/spans.parquet --topic {out}/topic",
    "app-metrics": "--source {data}/metric_messages.parquet --sink {out}/store",
    "ingest-samples": "--source {data}/metric_samples.parquet",
    "latest-samples": "--source {data}/metric_samples.parquet",
    "admit-samples": "--source {data}/metric_samples.parquet",
}
STREAM_RESULTS = {
    **dict.fromkeys(["red-metrics", "merge-counters", "app-metrics"], "store"),
    **dict.fromkeys(["red-event-time", "red-deduplicated"], "windows"),
    "red-sliding": "panes",
    "service-graph": "edges",
    "trace-assembly": "fragments",
    "topic-tail": "positions",
    "span-metrics": "flushes",
    "service-expiry": "extents",
    "fan-out": "metrics",
    "ingest-samples": "writers",
    "latest-samples": "current",
    "admit-samples": "tallies",
}
BATCH_ARGUMENTS = {
    "decode-traces": "--source {data}/trace_messages.parquet --output {out} --fail",
    "export-traces": "--source {data}/spans.parquet --topic {out} --max-spans 10",
    "backfill": "--archive {data}/archive --output {out}",
    "count-requests": "--source {data}/trace_messages.parquet --totals {out} --quarantine {out}/rejects --load 0",
    "correct-clocks": "--source {data}/spans.parquet --output {out}",
    "deliver-exemplars": "--source {data}/spans.parquet --sink requests:{out}/sent --output {out} --delivery 0",
    "spans-to-dashboard": "--source {data}/spans.parquet --output {out}",
    "metrics-union": "--source {data}/metric_messages.parquet --spans {data}/spans.parquet --output {out}",
    "merge-spans": "--source {data}/trace_messages.parquet --output {out}",
    "upsert-samples": "--source {data}/metric_samples.parquet --output {out}",
    "deliver-samples": "--source {data}/metric_samples.parquet --sink requests:{out}/sent --output {out} --delivery 3",
    "downsample": "--source {data}/metric_samples.parquet --output {out}",
    "query": "span_call_counts --data {data} --output {out}",
}
SEPARATELY_TESTED_COMMANDS = {
    "connectors",
    "repair-store",
    "replay-quarantine",
    "compact-samples",
    "select",
    "list-queries",
}


def run(command_line: str) -> None:
    main(command_line.split())


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("data")
    (folder / "archive").mkdir()
    payload = trace_payload(
        json_span(3, traceId="t", spanId="c"),
        json_span(traceId="t", spanId="s", parentSpanId="c"),
    )
    # Include a synthetic malformed line to exercise the quarantine.
    (folder / "archive" / "lines.txt").write_text(f"[]\n{json.dumps(payload)}\n")
    gauges = [
        sample(second, 1.0, zone=zone)
        for second in (0, 60, 3_600)
        for zone in ("east", "west")
    ]
    return write_tables(
        folder,
        spans=[span(attributes=attributes(("http.response.status_code", 200)))],
        trace_messages=[message(0, 0, payload)],
        metric_messages=[
            metric_message(
                0,
                {
                    "name": "n",
                    "gauge": {"dataPoints": [{"timeUnixNano": T0_NS, "asInt": 1}]},
                },
            )
        ],
        metric_samples=[*gauges, sample(0, 1.0, "jobs_total", zone="east")],
    )


def test_all_commands_have_test_cases():
    names = {
        command.run.__name__.replace("_", "-")
        for command in (*streams.COMMANDS, *batch.COMMANDS)
    }
    assert names == {*STREAM_ARGUMENTS, *BATCH_ARGUMENTS, *SEPARATELY_TESTED_COMMANDS}


@pytest.mark.parametrize("name", STREAM_ARGUMENTS)
def test_stream_command_writes_rows(data, tmp_path, name):
    args = STREAM_ARGUMENTS[name].format(data=data, out=tmp_path)
    run(
        f"{name} {args} --output {tmp_path} --checkpoint {tmp_path}/checkpoint --mode drain"
    )
    assert sum(
        pq.read_metadata(file).num_rows
        for file in tmp_path.glob(f"{STREAM_RESULTS[name]}/**/*.parquet")
    )


def test_all_writers_share_one_store(spark, data, tmp_path):
    source = f"--source {data}/trace_messages.parquet"
    store = f"--store {tmp_path}/store"
    run(
        f"connectors {source} {store} --output {tmp_path}/a --checkpoint {tmp_path}/checkpoint --mode drain"
    )
    run(
        f"repair-store {source} {store} --start 2024-01-01T23:00:10 --end 2024-01-01T23:00:11 --prefix repaired"
    )
    run(
        f"backfill --archive {data}/archive {store} --output {tmp_path}/b --prefix archived"
    )
    run(
        f"upsert-samples --source {data}/metric_samples.parquet --output {tmp_path}/store"
    )
    run(f"select {store} --output {tmp_path}/result")
    values = {
        key.partition("{")[0]: value
        for key, _, value in collect_sorted(spark.read.parquet(f"{tmp_path}/result"))
    }
    metric_names = [
        "calls_total",
        "traces_service_graph_request_total",
        "repaired_count",
        "archived_count",
        "up",
    ]
    assert [values[name] for name in metric_names] == [1] * len(metric_names)


def test_decode_traces_writes_queryable_span_table(spark, data, tmp_path):
    run(
        f"decode-traces --source {data}/trace_messages.parquet --output {tmp_path}/spans.parquet"
    )
    assert collect_sorted(
        service_graph_edges(spark, str(tmp_path)).select("call_count")
    ) == [(1,)]


def test_replays_quarantined_records(data, tmp_path):
    table_args = f"--totals {tmp_path}/totals --quarantine {tmp_path}/quarantine"
    run(f"count-requests --source archive:{data}/archive {table_args} --load 0")
    run(f"replay-quarantine {table_args}")
    assert list(tmp_path.glob("quarantine/replays/**/*.parquet"))


@pytest.mark.parametrize("name", BATCH_ARGUMENTS)
def test_batch_command_writes_output_tables(data, tmp_path, name):
    run(f"{name} {BATCH_ARGUMENTS[name].format(data=data, out=tmp_path / 'output')}")
    assert list(tmp_path.glob("output/**/*.parquet"))


def test_exported_spans_produce_remote_write_requests(spark, data, tmp_path):
    run(f"export-traces --source {data}/spans.parquet --topic {tmp_path}/topic")
    for _ in range(2):
        run(
            f"red-metrics --source {tmp_path}/topic --sink requests:{tmp_path}/sent --output {tmp_path}/output "
            f"--checkpoint {tmp_path}/checkpoint --mode drain --window-seconds 60 --prefix web"
        )
    labels = '{serviceName="cart",spanKind="SERVER",status="200"}'
    assert collect_sorted(
        read_delivered(spark, f"{tmp_path}/sent").select(
            "series_key", "timestamp_ms", "sample_value"
        )
    ) == [
        (f"web_count{labels}", T0_MS + 60_000, 1.0),
        (f"web_sum{labels}", T0_MS + 60_000, 0.001),
    ]


def test_ingested_samples_can_be_selected(spark, data, tmp_path):
    store = f"{tmp_path}/store"
    run(
        f"ingest-samples --source {data}/metric_samples.parquet --output {store} --checkpoint {store}/at --mode drain"
    )
    run(f"compact-samples --store {store}")
    selector_args = (
        "--metric up --match zone =~ e.* --start 2024-01-01T23:01 --end 2024-01-02"
    )
    run(f"select --store {store} {selector_args} --output {tmp_path}/result")
    assert collect_sorted(spark.read.parquet(f"{tmp_path}/result")) == [
        ('up{zone="east"}', T0_MS + 60_000, 1.0)
    ]


def test_arguments_configure_kafka_source_and_http_sink(spark):
    command_line = """
        red-metrics --source kafka://a.invalid:1,b.invalid:2/spans --kafka-options minPartitions=64
        --sink https://store.invalid/push --headers X-Tenant=blue --lanes 4 --output out --checkpoint state
    """
    args = build_parser().parse_args(command_line.split())
    expected = KafkaSource(
        "a.invalid:1,b.invalid:2", "spans", connector_options={"minPartitions": "64"}
    )
    assert open_source(args, TRACE_MESSAGES) == expected
    sink = open_sink(spark, args)
    assert (sink.transport, sink.lanes) == (
        HttpTransport("https://store.invalid/push", {"X-Tenant": "blue"}),
        4,
    )
    assert open_source(args, SPANS) == DecodedSpanSource(expected)
    with pytest.raises(ValueError, match="cannot hold"):
        open_source(args, METRIC_SAMPLES)


def test_lists_all_queries_with_descriptions(spark, capsys):
    run("list-queries")
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert (
        descriptions.keys() == discover_queries().keys()
        and "None" not in descriptions.values()
    )
