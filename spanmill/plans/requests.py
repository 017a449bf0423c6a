"""Queries on request rate, errors and duration (RED metrics)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from spanmill.functions.clock import NANOS_PER_MILLI, window_start
from spanmill.functions.spans import SERVER, http_status
from spanmill.jobs.request_metrics import backfill, spans_to_dashboard
from spanmill.operators import latency, objectives, red
from spanmill.operators.spans import filter_timed_spans
from spanmill.operators.trace_decoding import decode_spans
from spanmill.plans.replay import drain
from spanmill.sinks.remote_write import RemoteWriteSink, read_delivered
from spanmill.sinks.sample_store import SampleStore
from spanmill.sinks.tables import create_table
from spanmill.sinks.transports import FolderTransport
from spanmill.sources.archive import write_archive
from spanmill.sources.tables import SPANS, TRACE_MESSAGES
from spanmill.storage import new_work_path
from spanmill.streaming.red_deduplicated import DeduplicatedRedJob
from spanmill.streaming.red_event_time import EventTimeRedJob
from spanmill.streaming.red_metrics import RedMetricsJob, WallClockRedJob
from spanmill.streaming.red_sliding import SlidingRedJob


def red_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream 15-second count and sum samples to a remote-write endpoint and return the delivered samples."""
    output = new_work_path(spark, "red-metrics")
    endpoint = FolderTransport(f"{output}/endpoint")
    job = RedMetricsJob(
        spark,
        TRACE_MESSAGES.source(data_dir),
        RemoteWriteSink(endpoint, f"{output}/receipts"),
        output,
    )
    job.start(drain(spark, output))
    return read_delivered(spark, endpoint.folder).select(*_flat_sample_columns())


def red_wall_clock_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream RED metrics by processing time and sum the emitted samples per service and status."""
    output = new_work_path(spark, "red-wall-clock")
    store = SampleStore(spark, f"{output}/store")
    WallClockRedJob(spark, TRACE_MESSAGES.source(data_dir), store, output).start(
        drain(spark, output)
    )
    is_count = col("metric_name") == f"{red.METRIC_PREFIX}_count"
    value = col("sample_value")
    return (
        store.read()
        .select(*_flat_sample_columns())
        .groupBy("service_name", "status")
        .agg(
            F.sum(when(is_count, value)).cast("bigint").alias("request_count"),
            F.sum(when(~is_count, value)).alias("duration_seconds"),
            count_if(is_count).alias("window_count"),
        )
    )


def red_backfill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive messages as text, backfill RED samples from the archive by event time, and return the samples."""
    output = new_work_path(spark, "red-backfill")
    write_archive(TRACE_MESSAGES.read(spark, data_dir), f"{output}/archive")
    return backfill(spark, f"{output}/archive", output).select(
        "sample_date", *_flat_sample_columns()
    )


def spans_to_dashboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the span-to-store pipeline end to end and return dashboard metrics per service and minute."""
    metrics = spans_to_dashboard(
        SPANS.read(spark, data_dir), new_work_path(spark, "dashboard")
    )
    request_count = col("requests").cast("bigint").alias("request_count")
    return metrics.select(
        "service_name",
        "window_start",
        request_count,
        "request_rate",
        "error_ratio",
        "mean_seconds",
    )


def red_event_time_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream RED metrics by event time, counting late and future-dated requests separately in each window."""
    job = EventTimeRedJob(
        spark, TRACE_MESSAGES.source(data_dir), new_work_path(spark, "red-event-time")
    )
    job.start(drain(spark, job.output))
    return job.report()


def red_deduplicated_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream RED metrics, deduplicating spans re-sent within 20 minutes and counting duplicates separately."""
    job = DeduplicatedRedJob(
        spark, TRACE_MESSAGES.source(data_dir), new_work_path(spark, "red-deduplicated")
    )
    job.start(drain(spark, job.output))
    return job.windows()


def red_sliding_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream each service's rate, error ratio and latency over a 5-minute window that slides every minute."""
    job = SlidingRedJob(
        spark, TRACE_MESSAGES.source(data_dir), new_work_path(spark, "red-sliding")
    )
    job.start(drain(spark, job.output))
    return job.windows()


def red_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rate, error ratio and mean latency from raw messages per service, operation and 5-minute window."""
    group_cols = ["service_name", "span_name", window_start("arrival_ts", 300)]
    return red.aggregate_red_metrics(
        _read_requests(spark, data_dir, "span_name", "http_status"), group_cols, 300
    ).drop("max_seconds")


def red_partials_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store 15-second partial aggregates for all span kinds and roll them up to 1-, 5- and 60-minute windows."""
    spans = filter_timed_spans(SPANS.read(spark, data_dir)).withColumn(
        "http_status", http_status()
    )
    partials = red.aggregate_red_partials(
        spans, window_start("arrival_ts", red.WINDOW_SECONDS)
    )
    stored_partials = create_table(partials, new_work_path(spark, "red-partials"))
    return red.roll_up(
        stored_partials,
        (60, 300, 3_600),
        {"full": red.RED_KEYS, "service": ["service_name"]},
    )


def clock_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each service's 15-second request counts by arrival time with those by event time."""
    return red.compare_clocks(_read_requests(spark, data_dir))


def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile span arrival delays per service."""
    return latency.profile_arrival_delays(SPANS.read(spark, data_dir))


def slowest_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 operations by p95 latency in each 15-minute window."""
    return latency.rank_slowest_operations(
        SPANS.read(spark, data_dir), window_seconds=900, top=10, min_requests=5
    )


def release_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each operation's failures and tail latency across consecutive service versions."""
    return latency.compare_releases(SPANS.read(spark, data_dir))


def error_ratio_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest an alert that fires when the 5-minute error ratio stays above 5% for 3 minutes."""
    return objectives.evaluate_error_ratio_alerts(
        SPANS.read(spark, data_dir), above_percent=5, over_minutes=5, for_minutes=3
    )


def error_budget_burn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each service's burn rate for a 1% error budget, counting requests that fail or exceed 250 ms."""
    return objectives.compute_burn_rates(
        SPANS.read(spark, data_dir),
        budget=0.01,
        slower_than_ns=250 * NANOS_PER_MILLI,
        horizons_minutes=(5, 60),
    )


def _read_requests(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    return decode_spans(TRACE_MESSAGES.read(spark, data_dir), fields).filter(
        col("kind") == SERVER
    )


def _flat_sample_columns() -> list[Column | str]:
    labels = [
        red.red_label("service_name"),
        red.red_label("span_kind"),
        red.red_label("http_status").alias("status"),
    ]
    return ["metric_name", *labels, "timestamp_ms", "sample_value"]
