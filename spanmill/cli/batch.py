"""Commands that run a batch job or a predefined query."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from spanmill import schemas
from spanmill.cli.arguments import (
    BOUNDS_OPTION,
    DIMENSION_OPTIONS,
    OUTPUT_OPTION,
    PREFIX_OPTION,
    SINK_OPTIONS,
    SOURCE_OPTIONS,
    STORE_OPTION,
    TOPIC_OPTION,
    buckets_from_options,
    dimensions_from_options,
    command,
    moment,
    open_sink,
    open_source,
    open_store,
    open_topic,
    option,
    seconds_option,
)
from spanmill.functions.clock import MILLIS_PER_SECOND
from spanmill.jobs import request_metrics, sample_delivery
from spanmill.jobs.exemplar_delivery import deliver_histograms
from spanmill.jobs.metrics_union import union_metrics
from spanmill.jobs.quarantine_replay import Quarantine, RequestTotals, replay
from spanmill.jobs.sample_upsert import SampleUpsertTable
from spanmill.jobs.span_table import SpanTable
from spanmill.models.clock_offsets import ClockModel
from spanmill.operators.red import WINDOW_SECONDS
from spanmill.operators.selectors import select_series
from spanmill.operators.trace_decoding import triage_messages, with_record_ids
from spanmill.plans.catalog import discover_queries
from spanmill.sinks.sample_store import Precedence, SampleStore
from spanmill.sinks.tables import create_table
from spanmill.sources.streams import FolderSource
from spanmill.sources.tables import (
    METRIC_MESSAGES,
    METRIC_SAMPLES,
    SPANS,
    TRACE_MESSAGES,
)

_SPANS_OPTION = option(
    "--spans", "Parquet file or folder of typed spans", required=True
)
_EXTRA_STORE_OPTION = option(
    "--store", "folder of a sample store that gets the samples too"
)
_TOTALS_OPTIONS = (
    option("--totals", "folder of the request totals", required=True),
    option("--quarantine", "folder of their quarantine", required=True),
)
_DELIVERY_OPTION = option(
    "--delivery",
    "a rising number; a finished one is not sent again",
    type=int,
    required=True,
)
_RESULT_OPTION = option(
    "--output",
    "new folder for the result as Parquet; without it the first rows are shown",
)


@command(
    *SOURCE_OPTIONS,
    OUTPUT_OPTION,
    option("--fail", "stop at the first fault and name it", action="store_true"),
)
def decode_traces(spark: SparkSession, given: Namespace) -> None:
    """Decode trace messages into a new table of accepted spans and rejected records."""
    messages = open_source(given, TRACE_MESSAGES).read(spark)
    create_table(
        with_record_ids(triage_messages(messages, fail_on_fault=given.fail)),
        given.output,
        "outcome",
    )


@command(
    *SOURCE_OPTIONS,
    TOPIC_OPTION,
    option(
        "--max-spans", "split exports with more rows than this", type=int, metavar="N"
    ),
)
def export_traces(spark: SparkSession, given: Namespace) -> None:
    """Encode typed spans as trace messages and publish them."""
    request_metrics.export_traces(
        open_source(given, SPANS).read(spark), open_topic(given), given.max_spans
    )


@command(
    option(
        "--archive",
        "folder of text files with one trace message per line",
        required=True,
    ),
    OUTPUT_OPTION,
    _EXTRA_STORE_OPTION,
    PREFIX_OPTION,
    seconds_option("window", "window length", WINDOW_SECONDS),
)
def backfill(spark: SparkSession, given: Namespace) -> None:
    """Rebuild the stored request metrics by event time from archived messages."""
    store = given.store and open_store(spark, given, given.store, Precedence.REBUILT)
    request_metrics.backfill(
        spark, given.archive, given.output, given.window_seconds, given.prefix, store
    )


@command(
    *SOURCE_OPTIONS,
    STORE_OPTION,
    option("--start", "ISO time at which the outage began", type=moment, required=True),
    option("--end", "ISO time at which it was over", type=moment, required=True),
    PREFIX_OPTION,
    seconds_option("window", "window length", WINDOW_SECONDS),
)
def repair_store(spark: SparkSession, given: Namespace) -> None:
    """Backfill a gap in a sample store from retained trace messages after a request stream outage."""
    messages = open_source(given, TRACE_MESSAGES).read(spark)
    store = open_store(spark, given, given.store, Precedence.REBUILT)
    request_metrics.repair_store(
        messages, store, given.start, given.end, given.window_seconds, given.prefix
    )


@command(
    *SOURCE_OPTIONS,
    *_TOTALS_OPTIONS,
    option(
        "--load", "a number; a finished one is not added again", type=int, required=True
    ),
)
def count_requests(spark: SparkSession, given: Namespace) -> None:
    """Aggregate trace messages into a request totals table and quarantine rejected records."""
    messages = open_source(given, TRACE_MESSAGES).read(spark)
    RequestTotals(spark, given.totals).load(
        messages, Quarantine(spark, given.quarantine), given.load
    )


@command(*_TOTALS_OPTIONS)
def replay_quarantine(spark: SparkSession, given: Namespace) -> None:
    """Repair quarantined records where possible and add the recovered requests to the totals."""
    replay(Quarantine(spark, given.quarantine), RequestTotals(spark, given.totals))


@command(*SOURCE_OPTIONS, OUTPUT_OPTION)
def correct_clocks(spark: SparkSession, given: Namespace) -> None:
    """Estimate each instance's clock offset from typed spans, then write the offsets and corrected spans."""
    spans = open_source(given, SPANS).read(spark)
    ClockModel(spans).write(spans, given.output)


@command(*SOURCE_OPTIONS, OUTPUT_OPTION)
def spans_to_dashboard(spark: SparkSession, given: Namespace) -> None:
    """Run the end-to-end pipeline from typed spans to stored request samples and preview the dashboard metrics."""
    request_metrics.spans_to_dashboard(
        open_source(given, SPANS).read(spark), given.output
    ).show(truncate=False)


@command(
    *SOURCE_OPTIONS,
    _SPANS_OPTION,
    OUTPUT_OPTION,
    _EXTRA_STORE_OPTION,
    BOUNDS_OPTION,
    *DIMENSION_OPTIONS,
)
def metrics_union(spark: SparkSession, given: Namespace) -> None:
    """Convert application metrics (from --source) and span metrics to samples and union them into one table."""
    messages = open_source(given, METRIC_MESSAGES).read(spark)
    spans = FolderSource(given.spans, schemas.SPANS).read(spark)
    store = given.store and open_store(spark, given, given.store, Precedence.REBUILT)
    union_metrics(
        messages,
        spans,
        given.output,
        dimensions_from_options(given),
        buckets_from_options(given),
        store=store,
    )


@command(
    *SOURCE_OPTIONS, OUTPUT_OPTION, seconds_option("load", "arrivals per load", 1_800)
)
def merge_spans(spark: SparkSession, given: Namespace) -> None:
    """Incrementally merge trace messages into a span table."""
    messages = open_source(given, TRACE_MESSAGES).read(spark)
    SpanTable(spark, given.output).merge(messages, given.load_seconds)


@command(
    *SOURCE_OPTIONS, OUTPUT_OPTION, seconds_option("load", "arrivals per load", 1_200)
)
def upsert_samples(spark: SparkSession, given: Namespace) -> None:
    """Incrementally upsert samples into a sample store."""
    samples = open_source(given, METRIC_SAMPLES).read(spark)
    SampleUpsertTable(spark, given.output).upsert(samples, given.load_seconds)


@command(STORE_OPTION)
def compact_samples(spark: SparkSession, given: Namespace) -> None:
    """Compact a sample store to one value per series and timestamp."""
    SampleStore(spark, given.store).compact()


@command(*SOURCE_OPTIONS, *SINK_OPTIONS, OUTPUT_OPTION, _DELIVERY_OPTION)
def deliver_samples(spark: SparkSession, given: Namespace) -> None:
    """Write pushed samples to a sink, in timestamp order within each series."""
    samples = open_source(given, METRIC_SAMPLES).read(spark)
    sample_delivery.deliver_samples(
        samples, open_sink(spark, given), given.output, given.delivery
    )


@command(
    *SOURCE_OPTIONS,
    *SINK_OPTIONS,
    OUTPUT_OPTION,
    _DELIVERY_OPTION,
    BOUNDS_OPTION,
    *DIMENSION_OPTIONS,
)
def deliver_exemplars(spark: SparkSession, given: Namespace) -> None:
    """Compute latency histograms with exemplars from typed spans and write them to a sink."""
    spans = open_source(given, SPANS).read(spark)
    sink = open_sink(spark, given)
    deliver_histograms(
        spans,
        sink,
        given.delivery,
        dimensions_from_options(given),
        buckets_from_options(given),
    )


@command(*SOURCE_OPTIONS, OUTPUT_OPTION, seconds_option("window", "window length", 300))
def downsample(spark: SparkSession, given: Namespace) -> None:
    """Downsample every series and write the windowed aggregates."""
    samples = open_source(given, METRIC_SAMPLES).read(spark)
    sample_delivery.write_downsampled(samples, given.output, given.window_seconds)


@command(
    STORE_OPTION,
    option("--metric", "metric name; by default any"),
    option(
        "--match",
        "a condition on a label",
        nargs=3,
        action="append",
        metavar=("LABEL", "OPERATOR", "OPERAND"),
    ),
    option("--start", "ISO time of the first sample", type=moment),
    option("--end", "ISO time before which the samples lie", type=moment),
    _RESULT_OPTION,
)
def select(spark: SparkSession, given: Namespace) -> None:
    """Read samples from a sample store by metric name, label matchers (=, !=, =~, !~) and time range."""
    start_ms, end_ms = (
        bound and round(bound.timestamp() * MILLIS_PER_SECOND)
        for bound in (given.start, given.end)
    )
    samples = select_series(
        SampleStore(spark, given.store).read(),
        given.metric,
        given.match or (),
        start_ms,
        end_ms,
    )
    _write_or_show(samples, given.output)


@command(
    option(
        "name",
        "the query; see list-queries",
        choices=list(discover_queries()),
        metavar="NAME",
    ),
    option("--data", "folder that holds the tables", required=True),
    _RESULT_OPTION,
)
def query(spark: SparkSession, given: Namespace) -> None:
    """Run a predefined query."""
    _write_or_show(discover_queries()[given.name](spark, given.data), given.output)


@command()
def list_queries(spark: SparkSession, given: Namespace) -> None:
    """List the predefined queries."""
    for name, query_fn in discover_queries().items():
        print(f"{name}: {query_fn.__doc__}")


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        create_table(df, output_path)
    else:
        df.show(truncate=100)


COMMANDS = (
    decode_traces,
    export_traces,
    backfill,
    repair_store,
    count_requests,
    replay_quarantine,
    correct_clocks,
    spans_to_dashboard,
    metrics_union,
    merge_spans,
    upsert_samples,
    compact_samples,
    deliver_samples,
    deliver_exemplars,
    downsample,
    select,
    query,
    list_queries,
)
