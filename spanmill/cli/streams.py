"""Commands that run a streaming job."""

from __future__ import annotations

from argparse import Namespace
from collections.abc import Callable
from functools import wraps

from pyspark.sql import SparkSession

from spanmill.cli.arguments import (
    BOUNDS_OPTION,
    DIMENSION_OPTIONS,
    MESSAGES_OPTION,
    OUTPUT_OPTION,
    PREFIX_OPTION,
    REMOTE_WRITE_OPTIONS,
    SINK_OPTIONS,
    SINK_HELP,
    SOURCE_OPTIONS,
    STORE_OPTION,
    TOPIC_OPTION,
    Command,
    Option,
    buckets_from_options,
    dimensions_from_options,
    command,
    open_sink,
    open_source,
    open_store,
    open_topic,
    option,
    position,
    seconds_option,
)
from spanmill.sources.streams import LATEST
from spanmill.sources.tables import (
    METRIC_MESSAGES,
    METRIC_SAMPLES,
    SPANS,
    TRACE_MESSAGES,
)
from spanmill.streaming.app_metrics import AppMetricsJob
from spanmill.streaming.connectors import ConnectorJob
from spanmill.streaming.counter_merging import CounterMergingJob
from spanmill.streaming.fan_out import FanOutJob
from spanmill.streaming.red_deduplicated import DeduplicatedRedJob
from spanmill.streaming.red_event_time import EventTimeRedJob
from spanmill.streaming.red_metrics import RedMetricsJob, WallClockRedJob
from spanmill.streaming.red_sliding import SlidingRedJob
from spanmill.streaming.runtime import RunMode, StreamJob, StreamRun
from spanmill.streaming.samples import (
    LatestSampleJob,
    SampleAdmissionJob,
    SampleIngestJob,
)
from spanmill.streaming.service_expiry import ServiceExpiryJob
from spanmill.streaming.service_graph import ServiceGraphJob
from spanmill.streaming.span_metrics import SpanMetricsJob
from spanmill.streaming.topic_tail import TopicTailJob
from spanmill.streaming.trace_assembly import TraceAssemblyJob

JobBuilder = Callable[[SparkSession, Namespace], StreamJob]

_RUN_OPTIONS = (
    *SOURCE_OPTIONS,
    OUTPUT_OPTION,
    option("--checkpoint", "shared folder for read positions and state", required=True),
    option(
        "--mode",
        "when to stop",
        choices=[mode.value for mode in RunMode],
        default=RunMode.CONTINUOUS.value,
    ),
    option(
        "--starting",
        "where a topic is first read: latest, earliest or an ISO time",
        type=position,
        default=LATEST,
    ),
    option(
        "--max-per-batch",
        "most files or topic records in a micro-batch",
        type=int,
        metavar="N",
    ),
    seconds_option("trigger", "time between micro-batches", StreamRun.trigger_seconds),
    seconds_option(
        "disorder",
        "how long a window stays open after later input has come",
        StreamRun.disorder_seconds,
    ),
    seconds_option(
        "retention",
        "age at which the run removes its own history",
        StreamRun.retention_seconds,
    ),
    option(
        "--idle-flush",
        "let the wall clock close windows while no input comes",
        action="store_true",
    ),
)
_FLUSH_OPTIONS = (
    BOUNDS_OPTION,
    *DIMENSION_OPTIONS,
    seconds_option("flush", "time between flushes", SpanMetricsJob.flush_seconds),
    seconds_option(
        "expiry",
        "silence after which a service is forgotten",
        SpanMetricsJob.expiry_seconds,
    ),
    option("--sink", f"also deliver the flushes as samples: {SINK_HELP}"),
    *REMOTE_WRITE_OPTIONS,
)


def stream_command(*options: Option) -> Callable[[JobBuilder], Command]:
    """Decorate a job builder as a CLI command that starts the streaming job and awaits termination."""

    def decorator(build_job: JobBuilder) -> Command:
        @wraps(build_job)
        def run_job(spark: SparkSession, given: Namespace) -> None:
            timing = (
                given.trigger_seconds,
                given.disorder_seconds,
                given.idle_flush,
                given.retention_seconds,
            )
            run = StreamRun(spark, given.checkpoint, RunMode(given.mode), *timing)
            build_job(spark, given).start(run)
            run.await_termination()

        return command(*_RUN_OPTIONS, *options)(run_job)

    return decorator


@stream_command(
    *SINK_OPTIONS,
    PREFIX_OPTION,
    seconds_option("window", "window length", RedMetricsJob.window_seconds),
    option(
        "--clock",
        "what chooses a request's window",
        choices=["arrival", "wall"],
        default="arrival",
    ),
    option(
        "--kinds",
        "span kinds to count",
        type=int,
        nargs="+",
        default=RedMetricsJob.kinds,
    ),
    option(
        "--status-key",
        "attribute with the HTTP status",
        default=RedMetricsJob.status_key,
    ),
)
def red_metrics(spark: SparkSession, given: Namespace) -> StreamJob:
    """Aggregate trace messages into request-count and latency-sum series and write them to a sink."""
    job_cls = WallClockRedJob if given.clock == "wall" else RedMetricsJob
    source = open_source(given, TRACE_MESSAGES)
    sink = open_sink(spark, given)
    return job_cls(
        spark,
        source,
        sink,
        given.output,
        given.window_seconds,
        given.prefix,
        given.kinds,
        given.status_key,
    )


@stream_command(
    seconds_option("window", "window length", EventTimeRedJob.window_seconds),
    seconds_option(
        "lateness",
        "how long after its window a request may arrive",
        EventTimeRedJob.lateness_seconds,
    ),
    seconds_option(
        "earliness",
        "how long before its window a request may arrive",
        EventTimeRedJob.earliness_seconds,
    ),
)
def red_event_time(spark: SparkSession, given: Namespace) -> StreamJob:
    """Count requests by event time (span end), routing late and future-dated requests to a separate output."""
    limits = (given.window_seconds, given.lateness_seconds, given.earliness_seconds)
    return EventTimeRedJob(
        spark, open_source(given, TRACE_MESSAGES), given.output, *limits
    )


@stream_command(
    seconds_option("window", "window length", DeduplicatedRedJob.window_seconds),
    seconds_option(
        "memory",
        "how long a span's ids mark a repeat",
        DeduplicatedRedJob.memory_seconds,
    ),
)
def red_deduplicated(spark: SparkSession, given: Namespace) -> StreamJob:
    """Count requests after deduplicating redelivered spans."""
    source = open_source(given, TRACE_MESSAGES)
    return DeduplicatedRedJob(
        spark, source, given.output, given.window_seconds, given.memory_seconds
    )


@stream_command(
    seconds_option("window", "window length", SlidingRedJob.window_seconds),
    seconds_option("slide", "time between window starts", SlidingRedJob.slide_seconds),
)
def red_sliding(spark: SparkSession, given: Namespace) -> StreamJob:
    """Compute each service's request rate, error ratio and latency over a sliding window."""
    source = open_source(given, TRACE_MESSAGES)
    return SlidingRedJob(
        spark, source, given.output, given.window_seconds, given.slide_seconds
    )


@stream_command(
    seconds_option(
        "start-gap",
        "most time between the starts of paired spans",
        ServiceGraphJob.start_gap_seconds,
    ),
    seconds_option(
        "arrival-gap",
        "most time between their arrivals",
        ServiceGraphJob.arrival_gap_seconds,
    ),
    seconds_option("window", "window length", ServiceGraphJob.window_seconds),
)
def service_graph(spark: SparkSession, given: Namespace) -> StreamJob:
    """Build caller-to-callee metrics from trace messages."""
    limits = (given.start_gap_seconds, given.arrival_gap_seconds, given.window_seconds)
    return ServiceGraphJob(
        spark, open_source(given, TRACE_MESSAGES), given.output, *limits
    )


@stream_command(
    seconds_option(
        "quiet", "silence that closes a trace", TraceAssemblyJob.quiet_seconds
    )
)
def trace_assembly(spark: SparkSession, given: Namespace) -> StreamJob:
    """Assemble traces from spans spread across multiple messages."""
    return TraceAssemblyJob(
        spark, open_source(given, TRACE_MESSAGES), given.output, given.quiet_seconds
    )


@stream_command()
def topic_tail(spark: SparkSession, given: Namespace) -> StreamJob:
    """Tail a trace topic and record consumption statistics per partition."""
    return TopicTailJob(
        spark, open_source(given, TRACE_MESSAGES), given.output, given.starting
    )


@stream_command(MESSAGES_OPTION, *_FLUSH_OPTIONS)
def span_metrics(spark: SparkSession, given: Namespace) -> StreamJob:
    """Aggregate typed spans into cumulative call counters, latency histograms, exemplars and event counters."""
    return SpanMetricsJob(
        spark,
        open_source(given, SPANS),
        given.output,
        buckets_from_options(given),
        dimensions_from_options(given),
        given.flush_seconds,
        given.expiry_seconds,
        open_sink(spark, given) if given.sink else None,
    )


@stream_command(STORE_OPTION, *_FLUSH_OPTIONS)
def connectors(spark: SparkSession, given: Namespace) -> StreamJob:
    """Turn trace messages into span metrics and service-graph series, in one sample store."""
    source = open_source(given, TRACE_MESSAGES)
    store = open_store(spark, given, given.store)
    settings = (
        buckets_from_options(given),
        dimensions_from_options(given),
        given.flush_seconds,
        given.expiry_seconds,
    )
    return ConnectorJob(
        spark,
        source,
        store,
        given.output,
        open_sink(spark, given) if given.sink else None,
        *settings,
    )


@stream_command(
    MESSAGES_OPTION,
    *DIMENSION_OPTIONS,
    seconds_option("window", "window length", ServiceExpiryJob.window_seconds),
    seconds_option(
        "expiry", "silence that ends a service's life", ServiceExpiryJob.expiry_seconds
    ),
)
def service_expiry(spark: SparkSession, given: Namespace) -> StreamJob:
    """Report when services expire due to inactivity and when they become active again."""
    settings = (
        dimensions_from_options(given),
        given.window_seconds,
        given.expiry_seconds,
    )
    return ServiceExpiryJob(spark, open_source(given, SPANS), given.output, *settings)


@stream_command(
    MESSAGES_OPTION,
    TOPIC_OPTION,
    *DIMENSION_OPTIONS,
    seconds_option("window", "window length", FanOutJob.window_seconds),
)
def fan_out(spark: SparkSession, given: Namespace) -> StreamJob:
    """Publish typed spans to a trace topic and aggregate them into span metrics."""
    source = open_source(given, SPANS)
    topic = open_topic(given)
    return FanOutJob(
        spark,
        source,
        topic,
        given.output,
        dimensions_from_options(given),
        given.window_seconds,
    )


@stream_command(*SINK_OPTIONS)
def app_metrics(spark: SparkSession, given: Namespace) -> StreamJob:
    """Convert application metric exports to cumulative series and write them to a sink."""
    return AppMetricsJob(
        spark,
        open_source(given, METRIC_MESSAGES),
        open_sink(spark, given),
        given.output,
    )


@stream_command()
def ingest_samples(spark: SparkSession, given: Namespace) -> StreamJob:
    """Append pushed samples to a sample store."""
    return SampleIngestJob(spark, open_source(given, METRIC_SAMPLES), given.output)


@stream_command(
    STORE_OPTION,
    option(
        "--drop",
        "labels to merge the series over",
        nargs="+",
        default=CounterMergingJob.dropped_labels,
    ),
    seconds_option(
        "interval", "time between merged samples", CounterMergingJob.interval_seconds
    ),
)
def merge_counters(spark: SparkSession, given: Namespace) -> StreamJob:
    """Aggregate pushed counters across the instances of each service."""
    source = open_source(given, METRIC_SAMPLES)
    store = open_store(spark, given, given.store)
    return CounterMergingJob(
        spark, source, store, given.output, given.drop, given.interval_seconds
    )


@stream_command()
def latest_samples(spark: SparkSession, given: Namespace) -> StreamJob:
    """Maintain a table with the latest value of each series."""
    return LatestSampleJob(spark, open_source(given, METRIC_SAMPLES), given.output)


@stream_command()
def admit_samples(spark: SparkSession, given: Namespace) -> StreamJob:
    """Separate out samples that would be rejected by a store requiring increasing timestamps."""
    return SampleAdmissionJob(spark, open_source(given, METRIC_SAMPLES), given.output)


COMMANDS = (
    red_metrics,
    red_event_time,
    red_deduplicated,
    red_sliding,
    service_graph,
    trace_assembly,
    topic_tail,
    span_metrics,
    connectors,
    service_expiry,
    fan_out,
    app_metrics,
    ingest_samples,
    merge_counters,
    latest_samples,
    admit_samples,
)
