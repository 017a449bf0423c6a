"""Queries on metrics derived from spans of all kinds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from spanmill.functions.clock import window_start
from spanmill.functions.dimensions import Dimensions
from spanmill.functions.series import label
from spanmill.jobs.exemplar_delivery import deliver_histograms
from spanmill.operators import cardinality, span_metrics
from spanmill.operators.span_series import GRAPH_METRIC
from spanmill.operators.spans import requests
from spanmill.operators.translation import CALLS_METRIC
from spanmill.plans.replay import drain
from spanmill.sinks.remote_write import RemoteWriteSink, read_delivered_exemplars
from spanmill.sinks.sample_store import SampleStore
from spanmill.sinks.transports import FolderTransport
from spanmill.sources.tables import SPANS, TRACE_MESSAGES
from spanmill.storage import new_work_path
from spanmill.streaming.connectors import ConnectorJob
from spanmill.streaming.service_expiry import ServiceExpiryJob
from spanmill.streaming.span_metrics import SpanMetricsJob


def span_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream cumulative call counters and latency histograms, and return the output of every flush."""
    job = SpanMetricsJob(
        spark, SPANS.source(data_dir), new_work_path(spark, "span-metrics")
    )
    job.start(drain(spark, job.output))
    return job.metrics()


def connector_replacement_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream span and service graph metrics from trace messages into one store and return both call counters."""
    output = new_work_path(spark, "connectors")
    store = SampleStore(spark, f"{output}/store")
    sink = RemoteWriteSink(FolderTransport(f"{output}/endpoint"), f"{output}/receipts")
    ConnectorJob(spark, TRACE_MESSAGES.source(data_dir), store, output, sink).start(
        drain(spark, output)
    )
    counters = store.read().filter(
        col("metric_name").isin(f"{CALLS_METRIC}_total", f"{GRAPH_METRIC}_total")
    )
    return counters.select("series_key", "timestamp_ms", "sample_value").dropna()


def exemplar_delivery_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send latency histograms via remote write and return the exemplars delivered with them."""
    output = new_work_path(spark, "exemplar-delivery")
    endpoint = FolderTransport(f"{output}/endpoint")
    deliver_histograms(
        SPANS.read(spark, data_dir),
        RemoteWriteSink(endpoint, f"{output}/receipts"),
        delivery=0,
    )
    return (
        read_delivered_exemplars(spark, endpoint.folder)
        .groupBy(
            "series_key",
            *(label(name).alias(name) for name in ("trace_id", "span_id")),
            "timestamp_ms",
        )
        .agg(count("*").alias("sent_count"), F.max("value").alias("duration_ms"))
    )


def span_metrics_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill every span metrics flush from historical spans in batch mode."""
    return span_metrics.compute_cumulative_histograms(SPANS.read(spark, data_dir))


def service_expiry_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the span stream by service with a 5-minute inactivity timeout."""
    job = ServiceExpiryJob(
        spark, SPANS.source(data_dir), new_work_path(spark, "service-expiry")
    )
    job.start(drain(spark, job.output))
    return job.lives()


def span_call_counts(
    spark: SparkSession, data_dir: str, dimensions: Dimensions = Dimensions()
) -> DataFrame:
    """Count calls by 15-second window and dimensions."""
    return span_metrics.aggregate_call_counts(
        SPANS.read(spark, data_dir), dimensions
    ).drop("duration_ns")


def latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute latency histograms by minute and dimensions, with one row per bucket."""
    group_cols = [window_start("arrival_ts", 60), *Dimensions().columns()]
    return span_metrics.unpivot_buckets(
        span_metrics.aggregate_histograms(SPANS.read(spark, data_dir), group_cols)
    )


def histogram_exemplars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select one exemplar trace per series, latency bucket and 15-second window."""
    return span_metrics.exemplars(SPANS.read(spark, data_dir))


def exception_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count span events by 15-second window, dimensions, exception type and message."""
    return span_metrics.aggregate_event_counts(SPANS.read(spark, data_dir))


def span_histogram_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate request latency percentiles from histograms per service and 5-minute window."""
    percentiles = {"p50_ms": 50, "p90_ms": 90, "p99_ms": 99}
    group_cols = ["service_name", window_start("arrival_ts", 300)]
    histograms = span_metrics.aggregate_histograms(
        requests(SPANS.read(spark, data_dir)), group_cols
    )
    return span_metrics.with_quantiles(histograms, percentiles).select(
        "service_name",
        "window_start",
        col("calls").alias("request_count"),
        *percentiles,
    )


def red_connector_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report discrepancies between RED metrics and span metrics computed from the same spans."""
    return span_metrics.reconcile_with_red(SPANS.read(spark, data_dir))


def resource_identity_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the instances and series that merge when resources are keyed by service name only."""
    return cardinality.measure_resource_merge(SPANS.read(spark, data_dir))


def span_attribute_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the type and cardinality of each attribute key to show which are safe to use as dimensions."""
    return cardinality.profile_attributes(SPANS.read(spark, data_dir))


def event_series_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events with a limit of 10 exception series per service, plus one overflow series for the rest."""
    return cardinality.cap_event_series(
        SPANS.read(spark, data_dir), series_per_service=10
    )
