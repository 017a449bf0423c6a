"""Tests that the connector job computes its samples once and reuses them for the store and the sink."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from spanmill.functions.series import label
from spanmill.plans.replay import drain
from spanmill.sinks.remote_write import (
    RemoteWriteSink,
    read_delivered,
    read_delivered_exemplars,
)
from spanmill.sinks.sample_store import SampleStore
from spanmill.sinks.tables import LoadTable
from spanmill.sinks.transports import REQUEST_SUFFIX, FolderTransport
from spanmill.sources.tables import TRACE_MESSAGES
from spanmill.streaming import delivery
from spanmill.streaming.connectors import ConnectorJob
from spanmill.streaming.runtime import RunMode, StreamRun
from tests.builders import (
    MS,
    json_attributes,
    json_span,
    message,
    trace_payload,
    write_tables,
)
from tests.support import physical_plan, collect_sorted

SAMPLE_COLUMNS = ["series_key", "timestamp_ms", "sample_value"]
SAMPLES_PER_TASK = 60


class SingleSampleSink:
    """A user-defined sink that accepts individual samples and does not support sample runs."""

    takes_corrections = False

    def __init__(self, sink: RemoteWriteSink) -> None:
        self.sink = sink

    def write(self, samples, load):
        self.sink.write(
            samples.select("metric_name", "labels", *SAMPLE_COLUMNS, "exemplar"), load
        )


def make_edge_case_messages() -> list[dict]:
    """Build trace messages around midnight, with a duplicate span, missing names and IDs, and payloads without spans."""
    event = {
        "name": "exception",
        "attributes": json_attributes(("exception.type", 'Bad "quote"')),
    }
    caller = trace_payload(
        json_span(kind=3, traceId="t", spanId="a", name="call"), service="web"
    )
    callee = trace_payload(
        json_span(traceId="t", spanId="b", parentSpanId="a", name="GET", events=[event])
    )
    unnamed = trace_payload(
        json_span(traceId="u", duration_ns=900 * MS), json_span(name=""), service=None
    )
    # The malformed payload is synthetic test data.
    payloads = {
        3_400: caller,
        3_401: callee,
        3_420: unnamed,
        3_430: None,
        3_440: "{",
        3_450: {},
        3_650: callee,
    }
    return [
        message(message_id, *entry) for message_id, entry in enumerate(payloads.items())
    ]


def make_remote_write_sink(folder: Path) -> RemoteWriteSink:
    return RemoteWriteSink(FolderTransport(f"{folder}/endpoint"), f"{folder}/receipts")


@pytest.fixture(scope="module")
def delivered(spark, tmp_path_factory) -> tuple[Path, dict[str, str]]:
    """Run the job in drain mode and return its folder and the physical plan used to write each table."""
    folder = tmp_path_factory.mktemp("connectors")
    plans = {}
    original_write = LoadTable.write

    def capture_plan_and_write(table, df, *args, **kwargs):
        plans[table.path.removeprefix(f"{folder}/")] = physical_plan(df)
        original_write(table, df, *args, **kwargs)

    source = TRACE_MESSAGES.source(
        write_tables(folder, trace_messages=make_edge_case_messages())
    )
    store = SampleStore(spark, f"{folder}/store")
    sink = make_remote_write_sink(folder / "runs")
    job = ConnectorJob(spark, source, store, f"{folder}/output", sink)
    job.delivery.sinks.append(
        SingleSampleSink(make_remote_write_sink(folder / "single"))
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(LoadTable, "write", capture_plan_and_write)
        patch.setattr(delivery, "SAMPLES_PER_TASK", SAMPLES_PER_TASK, raising=False)
        job.start(drain(spark, job.output))
    return folder, plans


@pytest.mark.parametrize("table", ["store/writers/default/appended", "runs/receipts"])
def test_sinks_do_not_recompute_samples(delivered, table):
    _, plans = delivered
    assert (plans[table].count("FileScan"), plans[table].count("Exchange")) == (1, 1)
    assert "Aggregate" not in plans[table] and "Join" not in plans[table]


def test_stored_files_are_size_bounded_and_sorted_by_series_key(delivered):
    folder, _ = delivered
    files = (folder / "store").rglob("*.parquet")
    keys_by_file = [
        pq.ParquetFile(file).read()["series_key"].to_pylist() for file in files
    ]
    assert max(map(len, keys_by_file)) <= 2 * SAMPLES_PER_TASK
    assert all(keys == sorted(keys) for keys in keys_by_file)


def test_sample_runs_and_single_samples_produce_identical_requests(delivered):
    folder, _ = delivered
    run_requests, single_sample_requests = (
        {
            file.name: file.read_bytes()
            for file in (folder / sink).rglob(f"*{REQUEST_SUFFIX}")
        }
        for sink in ("runs", "single")
    )
    assert run_requests and run_requests == single_sample_requests


def test_store_and_sink_receive_same_samples_for_edge_case_messages(spark, delivered):
    folder, _ = delivered
    stored_df = SampleStore(spark, f"{folder}/store").read()
    endpoint = f"{folder}/runs/endpoint"
    assert collect_sorted(stored_df.select(*SAMPLE_COLUMNS)) == collect_sorted(
        read_delivered(spark, endpoint).select(*SAMPLE_COLUMNS)
    )
    totals = (
        stored_df.filter("metric_name like '%total'")
        .groupBy("metric_name", label("job"))
        .max("sample_value")
    )
    assert collect_sorted(totals) == [
        ("calls_total", "UNKNOWN", 2),
        ("calls_total", "cart", 2),
        ("calls_total", "web", 1),
        ("events_total", "cart", 2),
        ("traces_service_graph_request_failed_total", "", 0),
        ("traces_service_graph_request_total", "", 2),
    ]
    exemplars = read_delivered_exemplars(spark, endpoint).select(
        label("trace_id"), label("span_id")
    )
    assert collect_sorted(exemplars) == [("t", "a"), ("t", "b"), ("t", "b"), ("u", "")]


def test_empty_step_sends_nothing_and_late_spans_update_only_the_store(spark, tmp_path):
    store = SampleStore(spark, f"{tmp_path}/store")
    sink = make_remote_write_sink(tmp_path)
    for message_id in range(2):
        folder = write_tables(
            tmp_path,
            trace_messages=[message(message_id, 1, trace_payload(json_span()))],
        )
        job = ConnectorJob(
            spark, TRACE_MESSAGES.source(folder), store, f"{tmp_path}/output", sink
        )
        job.start(StreamRun(spark, f"{tmp_path}/checkpoint", RunMode.DRAIN))

    def collect_call_counts(samples):
        return collect_sorted(
            samples.filter("metric_name = 'calls_total'").select("sample_value")
        )

    assert (
        collect_call_counts(store.read())
        == collect_call_counts(job.delivery.withheld.read_all())
        == [(2,)]
    )
    assert collect_call_counts(read_delivered(spark, sink.transport.folder)) == [(1,)]
