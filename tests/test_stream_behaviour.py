"""Tests for streaming behaviour: window finalization, state expiry, idle input, and reporting of rejected or late data.

The corrupted payloads are synthetic test data.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, inline, unix_millis

from spanmill.functions.buckets import LatencyBuckets
from spanmill.functions.dimensions import Dimension, Dimensions
from spanmill.sinks.journal import Journal
from spanmill.sinks.remote_write import (
    RemoteWriteSink,
    read_delivered,
    read_delivered_exemplars,
)
from spanmill.sinks.sample_store import SampleStore
from spanmill.sinks.tables import LoadTable
from spanmill.sinks.topics import FolderTopic
from spanmill.sinks.transports import FolderTransport
from spanmill.sources.tables import (
    METRIC_MESSAGES,
    METRIC_SAMPLES,
    SPANS,
    TRACE_MESSAGES,
)
from spanmill.streaming.app_metrics import AppMetricsJob
from spanmill.streaming.counter_merging import CounterMergingJob
from spanmill.streaming.fan_out import FanOutJob
from spanmill.streaming.red_deduplicated import DeduplicatedRedJob
from spanmill.streaming.red_metrics import RedMetricsJob, WallClockRedJob
from spanmill.streaming.runtime import RunMode, StreamRun
from spanmill.streaming.samples import LatestSampleJob, SampleAdmissionJob
from spanmill.streaming.service_graph import ServiceGraphJob
from spanmill.streaming.span_metrics import SpanMetricsJob
from spanmill.streaming.topic_tail import TopicTailJob
from tests.builders import (
    MS,
    SECOND,
    T0_MS,
    T0_NS,
    timestamp_at,
    exception_event,
    json_span,
    message,
    metric_message,
    sample,
    span,
    trace_payload,
    write_tables,
)
from tests.support import collect_sorted


@pytest.fixture
def run(spark, tmp_path) -> Callable[..., StreamRun]:
    return lambda mode=RunMode.CATCH_UP, **options: StreamRun(
        spark, f"{tmp_path}/checkpoint", mode, **options
    )


def read_stored_samples(store: SampleStore) -> list[tuple]:
    offset_seconds = (col("timestamp_ms") - T0_MS) / 1_000
    return collect_sorted(
        store.read().select(offset_seconds.cast("int"), "series_key", "sample_value")
    )


def make_remote_write_sink(base_dir) -> RemoteWriteSink:
    return RemoteWriteSink(
        FolderTransport(f"{base_dir}/sent"), f"{base_dir}/receipts", lanes=1
    )


def wait_for(condition: Callable[[], object], timeout_seconds: float = 90) -> None:
    deadline = time.monotonic() + timeout_seconds
    while not condition():
        assert time.monotonic() < deadline, "the stream did not get there in time"
        time.sleep(0.2)


def test_request_metrics_match_hand_computed_values(spark, tmp_path, run):
    first_payload = trace_payload(
        json_span(2, 200, 250 * MS),
        json_span(2, 500, 500 * MS),
        json_span(3, 200, 900 * MS),
    )
    batches = [
        [message(1, 1, first_payload), message(5, 2, "{cut off")],
        [
            message(
                2,
                14.999999,
                trace_payload(
                    json_span(2, 200, 750 * MS + 1), json_span(2, None, 100_000)
                ),
            )
        ],
        [message(3, 15, trace_payload(json_span(2, 200, 2 * SECOND), service=None))],
        [
            message(
                4, 46, trace_payload(json_span(2, 200, -2 * MS), json_span("server"))
            )
        ],
    ]
    for batch in batches:
        write_tables(tmp_path, trace_messages=batch)
    store = SampleStore(spark, f"{tmp_path}/store")
    source = replace(TRACE_MESSAGES.source(str(tmp_path)), files_per_batch=1)
    job = RedMetricsJob(spark, source, store, f"{tmp_path}/output", prefix="requests")

    def make_samples(
        window_end: int, labels: str, count: float, sum_seconds: float
    ) -> list[tuple]:
        return [
            (window_end, f"requests_count{{{labels}}}", count),
            (window_end, f"requests_sum{{{labels}}}", sum_seconds),
        ]

    closed_window_samples = [
        *make_samples(15, 'serviceName="cart",spanKind="SERVER"', 1, 0.0001),
        *make_samples(
            15, 'serviceName="cart",spanKind="SERVER",status="200"', 2, 1.000000001
        ),
        *make_samples(15, 'serviceName="cart",spanKind="SERVER",status="500"', 1, 0.5),
    ]
    open_window_samples = [
        *make_samples(
            30, 'serviceName="UNKNOWN",spanKind="SERVER",status="200"', 1, 2.0
        ),
        *make_samples(
            60, 'serviceName="cart",spanKind="SERVER",status="200"', 1, -0.002
        ),
    ]
    job.start(run())
    assert read_stored_samples(store) == sorted(closed_window_samples)
    job.start(run(RunMode.DRAIN))
    assert read_stored_samples(store) == sorted(
        closed_window_samples + open_window_samples
    )
    assert collect_sorted(
        job.rejects().select("message_id", "reason", "span_positions")
    ) == [
        (4, "bad_kind", [1]),
        (5, "bad_json", [-1]),
    ]
    assert job.partials.table.loads() == [0, 1, 2, 3]


def test_continuous_run_emits_window_closed_by_later_input(spark, tmp_path, run):
    write_tables(tmp_path, trace_messages=[message(0, 0, trace_payload(json_span()))])
    store = SampleStore(spark, f"{tmp_path}/store")
    continuous_run = run(RunMode.CONTINUOUS, trigger_seconds=0.2)
    RedMetricsJob(
        spark, TRACE_MESSAGES.source(str(tmp_path)), store, f"{tmp_path}/output"
    ).start(continuous_run)
    try:
        write_tables(
            tmp_path, trace_messages=[message(1, 45, trace_payload(json_span()))]
        )
        wait_for(store.appended.loads)
    finally:
        continuous_run.stop()
    assert [(second, value) for second, _, value in read_stored_samples(store)] == [
        (15, 1),
        (15, 0.001),
    ]


@pytest.mark.parametrize("takes_corrections", [True, False])
def test_late_data_corrects_emitted_window_or_is_reported(
    spark, tmp_path, run, caplog, takes_corrections
):
    sink = (
        SampleStore(spark, f"{tmp_path}/store")
        if takes_corrections
        else make_remote_write_sink(tmp_path)
    )
    job = RedMetricsJob(
        spark, TRACE_MESSAGES.source(str(tmp_path)), sink, f"{tmp_path}/output"
    )
    for arrivals in ([0, 600], [1]):
        write_tables(
            tmp_path,
            trace_messages=[
                message(n, n, trace_payload(json_span())) for n in arrivals
            ],
        )
        job.start(run(disorder_seconds=30))
    corrected_df = (
        sink.read() if takes_corrections else job.delivery.withheld.read_all()
    )
    assert collect_sorted(corrected_df.select("timestamp_ms", "sample_value")) == [
        (T0_MS + 15_000, 0.002),
        (T0_MS + 15_000, 2),
    ]
    assert ("2 samples of load 1 came too late" in caplog.text) != takes_corrections


def calls_of_minute(minute: int) -> list[dict]:
    trace_fields = [{"traceId": f"t{minute}-{i}"} for i in range(5)]
    spans = [json_span(3, spanId="a", **fields) for fields in trace_fields] + [
        json_span(spanId="b", parentSpanId="a", **fields) for fields in trace_fields
    ]
    return [message(minute, 60 * minute, trace_payload(*spans))]


def series_of_minute(minute: int) -> list[dict]:
    return [sample(60 * minute, 1.0, instance=f"{minute}-{i}") for i in range(5)]


@pytest.mark.parametrize(
    ("job_class", "table", "rows_of"),
    [
        (DeduplicatedRedJob, TRACE_MESSAGES, calls_of_minute),
        (ServiceGraphJob, TRACE_MESSAGES, calls_of_minute),
        (LatestSampleJob, METRIC_SAMPLES, series_of_minute),
        (SampleAdmissionJob, METRIC_SAMPLES, series_of_minute),
    ],
)
def test_rows_written_per_batch_stay_constant_as_state_grows(
    spark, tmp_path, run, job_class, table, rows_of
):
    row_counts = []
    for minute in range(10):
        write_tables(tmp_path, **{table.name: rows_of(minute)})
        job_class(spark, table.source(str(tmp_path)), f"{tmp_path}/output").start(run())
        row_counts.append(
            sum(
                pq.read_metadata(file).num_rows
                for file in tmp_path.glob("output/**/*.parquet")
            )
        )
    assert row_counts[0] > 0 and row_counts == [
        row_counts[0] * batch_count for batch_count in range(1, 11)
    ]


def test_old_journal_partitions_are_pruned_on_read_and_deleted_after_retention(
    spark, tmp_path, run, monkeypatch
):
    job = DeduplicatedRedJob(
        spark, TRACE_MESSAGES.source(str(tmp_path)), f"{tmp_path}/output"
    )
    write_tables(tmp_path, trace_messages=calls_of_minute(0))
    job.start(run(retention_seconds=3_600))
    (old_hour,), input_files, original_read = job.requests.hours(), [], Journal.read

    def read_spy(*args, **kwargs):
        df = original_read(*args, **kwargs)
        input_files.extend(df.inputFiles())
        return df

    monkeypatch.setattr(Journal, "read", read_spy)
    for minute in (150, 151):
        write_tables(tmp_path, trace_messages=calls_of_minute(minute))
        job.start(run(retention_seconds=3_600))
    assert input_files and not any(f"slot={old_hour}/" in file for file in input_files)
    assert collect_sorted(job.requests.read().select("message_id").distinct()) == [
        (150,),
        (151,),
    ]
    assert job.windows().count() == 3


def test_drain_respects_batch_size_and_accepts_out_of_order_files(spark, tmp_path, run):
    for second in (900, 0, 450):
        write_tables(tmp_path, spans=[span(second, second)])
    source = replace(SPANS.source(str(tmp_path)), files_per_batch=1)
    sink = make_remote_write_sink(tmp_path)
    job = SpanMetricsJob(spark, source, f"{tmp_path}/output", sink=sink)
    job.start(run(RunMode.DRAIN))
    assert job.gains.table.loads() == [0, 1, 2]
    assert (
        read_delivered(spark, sink.transport.folder)
        .filter("metric_name = 'calls_total'")
        .count()
        == 21 + 21 + 1
    )
    assert read_delivered_exemplars(spark, sink.transport.folder).count() == 3


def test_span_metrics_flush_and_expire_while_input_is_idle(spark, tmp_path, run):
    write_tables(tmp_path, spans=[span()])
    job = SpanMetricsJob(
        spark,
        SPANS.source(str(tmp_path)),
        f"{tmp_path}/output",
        flush_seconds=1,
        expiry_seconds=2,
    )
    continuous_run = run(
        RunMode.CONTINUOUS, trigger_seconds=0.2, disorder_seconds=0, idle_flush=True
    )
    job.start(continuous_run)
    try:
        wait_for(lambda: len(job.flushes.table.loads()) >= 4)
    finally:
        continuous_run.stop()
    assert collect_sorted(
        job.metrics().select((unix_millis("flush_ts") - T0_MS) / 1_000, "calls")
    ) == [(1, 1), (2, 1), (3, 1)]


def test_spans_with_zero_start_time_are_counted_and_report_overflow(
    spark, tmp_path, run
):
    write_tables(tmp_path, spans=[span(i, start_ns=0, end_ns=T0_NS) for i in range(6)])
    job = SpanMetricsJob(spark, SPANS.source(str(tmp_path)), f"{tmp_path}/output")
    job.start(run(RunMode.DRAIN))
    assert collect_sorted(job.metrics().select("calls", "duration_ns")) == [(6, None)]
    assert collect_sorted(job.overflows().select("duration_ns", "reason")) == [
        (6 * T0_NS, "duration_overflow")
    ]


def test_counter_continues_from_previous_sample_regardless_of_age(spark, tmp_path, run):
    target = SampleStore(spark, f"{tmp_path}/store")
    job = CounterMergingJob(
        spark, METRIC_SAMPLES.source(str(tmp_path)), target, f"{tmp_path}/output"
    )
    for second, value in ((0, 5.0), (9_000, 7.0), (4_000, 1.0)):
        write_tables(
            tmp_path, metric_samples=[sample(second, value, "n_total", instance="a")]
        )
        job.start(run())
    assert read_stored_samples(target) == [
        (60, "n_total{}", 0),
        (4_020, "n_total{}", 1),
        (9_060, "n_total{}", 7),
    ]


def test_rejects_new_checkpoint_for_existing_output(spark, tmp_path, run):
    run().claim(f"{tmp_path}/output")
    job = SampleAdmissionJob(
        spark, METRIC_SAMPLES.source(str(tmp_path)), f"{tmp_path}/output"
    )
    with pytest.raises(ValueError, match="another checkpoint"):
        job.start(StreamRun(spark, f"{tmp_path}/other"))


def test_wall_clock_windows_close_once_while_input_is_idle(spark, tmp_path, run):
    write_tables(tmp_path, trace_messages=[])
    store = SampleStore(spark, f"{tmp_path}/store")
    job = WallClockRedJob(
        spark,
        TRACE_MESSAGES.source(str(tmp_path)),
        store,
        f"{tmp_path}/output",
        window_seconds=2,
    )
    for run_number in (1, 2):
        continuous_run = run(RunMode.CONTINUOUS, trigger_seconds=0.5)
        job.start(continuous_run)
        try:
            write_tables(
                tmp_path,
                trace_messages=[
                    message(run_number, 0, trace_payload(json_span(), json_span()))
                ],
            )
            wait_for(
                lambda: len(store.appended.loads()) == run_number
                or any(query.exception() for query in continuous_run.queries)
            )
            assert [query.exception() for query in continuous_run.queries] == [
                None,
                None,
            ]
        finally:
            continuous_run.stop()
    samples = read_stored_samples(store)
    assert [value for _, _, value in samples] == [2, 0.002] * 2
    assert samples[0][0] == samples[1][0] > time.time() - T0_MS / 1_000 - 300


def test_duplicates_refresh_dedup_ttl_and_old_ids_expire(spark, tmp_path, run):
    payload = trace_payload(json_span(traceId="t", spanId="s"))
    job = DeduplicatedRedJob(
        spark, TRACE_MESSAGES.source(str(tmp_path)), f"{tmp_path}/output"
    )
    write_tables(
        tmp_path,
        trace_messages=[
            message(0, 0, payload),
            message(1, 1_200, payload),
            message(2, 2_400, payload),
        ],
    )
    job.start(run())
    write_tables(
        tmp_path,
        trace_messages=[
            message(3, 3_600.000001, payload),
            message(4, 3_601, "{cut off"),
        ],
    )
    job.start(run(RunMode.DRAIN))
    assert [
        row[1:]
        for row in collect_sorted(
            job.windows().select("window_start", "request_count", "repeat_count")
        )
    ] == [
        (1, 0),
        (0, 1),
        (0, 1),
        (1, 0),
    ]
    assert collect_sorted(job.rejects().select("message_id", "reason", "payload")) == [
        (4, "bad_json", "{cut off")
    ]


def test_spans_join_across_batches_within_max_gap(spark, tmp_path, run):
    def make_caller(span_id: str) -> dict:
        return trace_payload(json_span(3, traceId="t", spanId=span_id), service="front")

    def make_callee(parent_span_id: str) -> dict:
        return trace_payload(json_span(2, traceId="t", parentSpanId=parent_span_id))

    job = ServiceGraphJob(
        spark, TRACE_MESSAGES.source(str(tmp_path)), f"{tmp_path}/output"
    )
    first_batch = [
        message(0, 0, make_caller("a")),
        message(1, 0, make_callee("b")),
        message(2, 0, make_callee("c")),
    ]
    write_tables(tmp_path, trace_messages=first_batch)
    job.start(run())
    second_batch = [
        message(3, 300, make_callee("a")),
        message(4, 300, make_caller("b")),
        message(5, 301, make_caller("c")),
    ]
    write_tables(
        tmp_path, trace_messages=[*second_batch, message(6, 1_000, make_caller("d"))]
    )
    job.start(run())
    assert collect_sorted(job.edges().select("caller", "callee", "call_count")) == [
        ("front", "cart", 2)
    ]


def test_span_metrics_side_outputs_expiry_and_samples(spark, tmp_path, run):
    exception_span = span(0, 0, span_events=[exception_event("E", "gone")] * 2)
    rows = [exception_span, span(1, 1, 2 * MS), span(2, 10, 9 * MS), span(3, 60)]
    write_tables(tmp_path, spans=rows)
    store = SampleStore(spark, f"{tmp_path}/store")
    dimensions = Dimensions(
        extra=(Dimension("tier", "free"),),
        excluded=("span.name", "span.kind", "status.code"),
    )
    source = SPANS.source(str(tmp_path))
    job = SpanMetricsJob(
        spark,
        source,
        f"{tmp_path}/output",
        LatencyBuckets((5,)),
        dimensions,
        10,
        20,
        store,
    )
    job.start(run(RunMode.DRAIN))

    flush_offset_seconds = (unix_millis("flush_ts") - T0_MS) / 1_000
    assert sorted(
        collect_sorted(
            job.metrics().select(flush_offset_seconds, "calls", "bucket_0", "bucket_1")
        )
    ) == [
        (10, 2, 2, 0),
        (20, 3, 2, 1),
        (30, 3, 2, 1),
        (40, 3, 2, 1),
        (70, 1, 1, 0),
    ]
    assert collect_sorted(job.events().select(flush_offset_seconds, "event_count")) == [
        (10, 2),
        (20, 2),
        (30, 2),
        (40, 2),
    ]
    assert collect_sorted(job.exemplars().select("span_id", "bucket_index")) == [
        ("s1", 0),
        ("s2", 1),
        ("s3", 0),
    ]
    assert [row[1:] for row in read_stored_samples(store) if row[0] == 20] == [
        ('calls_total{job="cart",tier="free"}', 3),
        ('duration_milliseconds_bucket{job="cart",le="+Inf",tier="free"}', 3),
        ('duration_milliseconds_bucket{job="cart",le="5",tier="free"}', 2),
        ('duration_milliseconds_count{job="cart",tier="free"}', 3),
        ('duration_milliseconds_sum{job="cart",tier="free"}', 12),
        (
            'events_total{exception_message="gone",exception_type="E",job="cart",tier="free"}',
            2,
        ),
    ]


def test_fan_out_publishes_once_after_failure_between_outputs(spark, tmp_path, run):
    published_batch_keys = []

    class CountingTopic(FolderTopic):
        def publish(self, messages, batch_key):
            published_batch_keys.append(batch_key)
            super().publish(messages, batch_key)

    def simulate_crash(*_):
        raise OSError("lost the machine")

    write_tables(tmp_path, spans=[span(0), span(0), span(1, end_ns=None)])
    job = FanOutJob(
        spark,
        SPANS.source(str(tmp_path)),
        CountingTopic(f"{tmp_path}/topic"),
        f"{tmp_path}/output",
    )
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost the machine"
    ):
        patch.setattr(LoadTable, "write", simulate_crash)
        job.start(run())
    job.start(run())
    assert len(published_batch_keys) == 1
    assert collect_sorted(job.audit(job.topic.source().read(spark))) == [
        ("cart", "SERVER", 3, 2, 2 * MS)
    ]
    assert collect_sorted(job.metrics().select("calls")) == [(2,)]


def test_large_batch_is_repartitioned_before_publishing(spark, tmp_path, run):
    write_tables(tmp_path, spans=[span(i, export_id=i // 2) for i in range(4_000)])
    topic = FolderTopic(f"{tmp_path}/topic")
    job = FanOutJob(
        spark,
        SPANS.source(str(tmp_path)),
        topic,
        f"{tmp_path}/output",
        spans_per_task=200,
    )
    job.start(run())
    published_df = topic.source().read(spark)
    assert (
        max(
            row[-1]
            for row in collect_sorted(
                published_df.groupBy("topic_partition").sum("span_count")
            )
        )
        < 300
    )
    assert collect_sorted(job.audit(published_df)) == [
        ("cart", "SERVER", 4_000, 4_000, 4_000 * MS)
    ]


def make_delta_message(request_id: int, *seconds: int) -> dict:
    points = [
        {"timeUnixNano": T0_NS + second * SECOND, "asInt": 1} for second in seconds
    ]
    return metric_message(
        request_id,
        {"name": "n", "sum": {"aggregationTemporality": 1, "dataPoints": points}},
    )


def test_late_point_does_not_emit_out_of_order_samples(spark, tmp_path, run):
    job = AppMetricsJob(
        spark,
        METRIC_MESSAGES.source(str(tmp_path)),
        make_remote_write_sink(tmp_path),
        f"{tmp_path}/output",
    )
    for request in (make_delta_message(1, 0, 100, 200), make_delta_message(2, 50, 300)):
        write_tables(tmp_path, metric_messages=[request])
        job.start(run())
    columns = [(col("timestamp_ms") - T0_MS) / 1_000, "sample_value"]
    assert collect_sorted(
        read_delivered(spark, f"{tmp_path}/sent").select(*columns)
    ) == [(0, 1), (100, 2), (200, 3), (300, 5)]
    assert collect_sorted(job.delivery.withheld.read_all().select(*columns)) == [
        (50, 2),
        (100, 3),
        (200, 4),
    ]


def test_late_point_updates_only_subsequent_totals(spark, tmp_path, run):
    store = SampleStore(spark, f"{tmp_path}/store")
    job = AppMetricsJob(
        spark, METRIC_MESSAGES.source(str(tmp_path)), store, f"{tmp_path}/output"
    )
    unsupported_message = metric_message(2, {"name": "old", "summary": {}})
    write_tables(
        tmp_path,
        metric_messages=[
            make_delta_message(1, 0, 100, 600, 2_000),
            unsupported_message,
        ],
    )
    job.start(run())
    write_tables(tmp_path, metric_messages=[make_delta_message(3, 400)])
    job.start(run())
    assert [(second, total) for second, _, total in read_stored_samples(store)] == [
        (0, 1),
        (100, 2),
        (400, 3),
        (600, 4),
        (2_000, 1),
    ]
    assert store.appended.read_all([1]).count() == 2
    assert collect_sorted(job.rejects().select(inline("faults"))) == [
        ("old", "unsupported_metric")
    ]


def test_rejected_samples_are_stored_with_reason(spark, tmp_path, run):
    rows = [
        sample(10, 1.0),
        sample(10, 1.0),
        sample(5, 2.0) | {"arrival_ts": timestamp_at(20)},
        sample(30, 3.0, name=None),
    ]
    write_tables(tmp_path, metric_samples=rows)
    job = SampleAdmissionJob(
        spark, METRIC_SAMPLES.source(str(tmp_path)), f"{tmp_path}/output"
    )
    job.start(run(RunMode.DRAIN))
    assert collect_sorted(job.admitted().select("series_key", "sample_value")) == [
        ("up{}", 1)
    ]
    rejected_df = job.refused().select("reason", "sample_value")
    assert collect_sorted(rejected_df) == [
        ("duplicate", 1),
        ("no_name", 3),
        ("out_of_order", 2),
    ]


def test_restarted_tail_resumes_from_saved_offsets_instead_of_latest(
    spark, tmp_path, run
):
    payload = trace_payload(json_span())
    job = TopicTailJob(
        spark, TRACE_MESSAGES.source(str(tmp_path)), f"{tmp_path}/output"
    )
    write_tables(
        tmp_path,
        trace_messages=[message(4, 0, payload), message(5, 0, payload, partition=1)],
    )
    job.start(run())
    second_batch = [
        message(7, 1, payload),
        message(8, 1, None),
        message(2, 1, payload, partition=2),
    ]
    write_tables(tmp_path, trace_messages=second_batch)
    job.start(run())
    assert collect_sorted(job.report()) == [
        (0, 5, 9, 2, 1, 1, 2),
        (1, 6, 6, 0, 0, 0, 0),
        (2, 0, 3, 1, 0, 1, 2),
    ]


def test_tail_stopped_mid_file_reads_remaining_messages_once(spark, tmp_path, run):
    arrival_by_offset = {1: 0, 2: 10, 3: 30, 4: 15}
    write_tables(
        tmp_path,
        trace_messages=[
            message(offset, arrival, {})
            for offset, arrival in arrival_by_offset.items()
        ],
    )
    job = TopicTailJob(
        spark,
        TRACE_MESSAGES.source(str(tmp_path)),
        f"{tmp_path}/output",
        starting=timestamp_at(5),
    )
    job.start(run(), stop_at=timestamp_at(20))
    assert collect_sorted(job.report()) == [(0, 2, 3, 1, 0, 0, 0)]
    job.start(run())
    assert collect_sorted(job.report()) == [(0, 2, 5, 3, 0, 0, 0)]
