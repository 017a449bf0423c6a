"""Build the service graph from client/server and producer/consumer span pairs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    struct,
    try_subtract,
    when,
)

from spanmill.functions.attributes import attribute_text
from spanmill.functions.buckets import LatencyBuckets
from spanmill.functions.clock import (
    NANOS_PER_SECOND,
    timestamp_from_nanos,
    window_start,
)
from spanmill.functions.spans import (
    CLIENT,
    CONSUMER,
    PRODUCER,
    SERVER,
    decimal_sum,
    is_failed,
    service_name,
    span_kind,
)
from spanmill.operators.lifetimes import accumulate_deltas
from spanmill.operators.quantiles import compute_exact_percentiles
from spanmill.operators.spans import deduplicate_spans
from spanmill.storage import materialize

REQUEST, MESSAGE = "request", "message"
CALLER_KINDS = (CLIENT, PRODUCER)
CALLEE_KINDS = (SERVER, CONSUMER)
MAX_START_GAP_SECONDS = 30
MAX_ARRIVAL_GAP_SECONDS = 300

LINK_KEY = ["link_id", "trace_id", "call_type"]


def call_type() -> Column:
    """Classify a caller or callee span as part of a request or a message."""
    return (
        when(col("kind").isin(CLIENT, SERVER), REQUEST)
        .otherwise(MESSAGE)
        .alias("call_type")
    )


def as_parents(spans: DataFrame, *leading_fields: Column | str) -> DataFrame:
    """Return caller spans as ``parent`` structs that start with ``leading_fields``, keyed by ``LINK_KEY``."""
    return _build_join_side(spans, "parent", CALLER_KINDS, "span_id", *leading_fields)


def as_children(spans: DataFrame, *leading_fields: Column | str) -> DataFrame:
    """Return callee spans as ``child`` structs, keyed by their parent's ``LINK_KEY``."""
    return _build_join_side(
        spans, "child", CALLEE_KINDS, "parent_span_id", *leading_fields
    )


def starts_within(seconds: int) -> Column:
    """Check whether ``parent`` and ``child`` start at most ``seconds`` apart."""
    max_gap_ns = seconds * NANOS_PER_SECOND
    return coalesce(
        try_subtract("child.start_ns", "parent.start_ns").between(
            -max_gap_ns, max_gap_ns
        ),
        lit(False),
    )


def join_span_pairs(spans: DataFrame) -> DataFrame:
    """Join each distinct callee span (``child``) to its caller span (``parent``), including their ``call_type``.

    Spans are deduplicated once for both sides. Each child has one parent, so the join cannot fan out. Both sides
    are shuffled right before the join, which lets Spark split the skewed partition of a parent with many children.
    """
    deduplicated = deduplicate_spans(
        spans, "service_name", "kind", "start_ns", "end_ns", "status_code"
    )
    return as_children(deduplicated).join(
        as_parents(deduplicated).hint("merge"), LINK_KEY
    )


def find_calls(
    spans: DataFrame, max_gap_seconds: int = MAX_START_GAP_SECONDS
) -> DataFrame:
    """Return the span pairs whose start times are at most ``max_gap_seconds`` apart."""
    return join_span_pairs(spans).filter(starts_within(max_gap_seconds))


def aggregate_edge_metrics(
    pairs: DataFrame, window_seconds: int, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate calls, failures and durations per child start-time window, caller, callee and ``by`` columns."""
    window = window_start(timestamp_from_nanos(col("child.start_ns")), window_seconds)
    return pairs.groupBy(window, *_edge_columns(), *by).agg(
        count("*").alias("call_count"),
        count_if(col("parent.failed") | col("child.failed")).alias("failed_count"),
        decimal_sum(_duration("parent")).alias("caller_ns"),
        decimal_sum(_duration("child")).alias("callee_ns"),
        F.max(_duration("child")).alias("callee_max_ns"),
    )


def downcast_edge_durations(edges: DataFrame) -> DataFrame:
    """Cast the decimal sums from ``aggregate_edge_metrics`` to bigint. Sums that overflow become null."""
    return edges.withColumns(
        {name: col(name).try_cast("bigint") for name in ("caller_ns", "callee_ns")}
    )


def aggregate_edge_histograms(
    pairs: DataFrame, by: Sequence[Column | str], buckets: LatencyBuckets
) -> DataFrame:
    """Aggregate ``calls``, ``failures`` and the callee latency histogram, grouped by the ``by`` columns."""
    duration = greatest(_duration("child"), lit(0))
    return (
        pairs.withColumn("bucket_index", buckets.index(duration))
        .groupBy(*by)
        .agg(
            count("*").alias("calls"),
            count_if(col("parent.failed") | col("child.failed")).alias("failures"),
            decimal_sum(duration).alias("duration_ns"),
            *buckets.counts(),
        )
    )


def accumulate_edge_totals(
    pairs: DataFrame, window_seconds: int, buckets: LatencyBuckets = LatencyBuckets()
) -> DataFrame:
    """Return each edge's cumulative ``calls``, ``failures`` and callee latency histogram per window with calls."""
    window = window_start(timestamp_from_nanos(col("child.start_ns")), window_seconds)
    histograms = aggregate_edge_histograms(
        pairs, [window, *_edge_columns(), "call_type"], buckets
    )
    value_columns = ["calls", "failures", "duration_ns", *buckets.columns]
    return accumulate_deltas(
        histograms, ["caller", "callee", "call_type"], value_columns
    )


def build_dependency_edges(spans: DataFrame) -> DataFrame:
    """Materialize the number of ``calls`` per ``caller`` and ``callee``, excluding self-calls and unnamed services."""
    return materialize(
        find_calls(spans)
        .groupBy(*_edge_columns())
        .agg(count("*").alias("calls"))
        .filter(col("caller") != col("callee"))
    )


def compute_transit_times(pairs: DataFrame) -> DataFrame:
    """Compute per-edge percentiles of network or queue time, along with clock skew indicators."""
    edge_keys = ["caller", "callee", "call_type"]
    transit_ns = when(
        col("call_type") == REQUEST, _duration("parent") - _duration("child")
    ).otherwise(col("child.start_ns") - col("parent.end_ns"))
    lead_ns = greatest(col("parent.start_ns") - col("child.start_ns"), lit(0))
    transit_times = materialize(
        pairs.select(
            *_edge_columns(),
            "call_type",
            transit_ns.alias("transit_ns"),
            lead_ns.alias("lead_ns"),
        )
    )
    clock_skew_stats = transit_times.groupBy(*edge_keys).agg(
        count_if(col("lead_ns") > 0).alias("early_count"),
        F.max("lead_ns").alias("max_early_ns"),
    )
    return (
        compute_exact_percentiles(
            transit_times,
            edge_keys,
            "transit_ns",
            {"transit_p50_ns": 50, "transit_p95_ns": 95},
        )
        .withColumnRenamed("value_count", "pair_count")
        .join(clock_skew_stats, edge_keys)
    )


def count_unpaired_spans(
    spans: DataFrame, max_gap_seconds: int = MAX_START_GAP_SECONDS
) -> DataFrame:
    """Count unpaired caller and callee spans per service, kind, peer and reason."""
    peer = coalesce(attribute_text("attributes", "peer.service"), lit("")).alias("peer")
    deduplicated = materialize(
        deduplicate_spans(
            spans, service_name(), "kind", "start_ns", "status_code", peer
        )
    )
    is_caller = col("kind").isin(*CALLER_KINDS)
    parents = deduplicated.select(
        "trace_id",
        col("span_id").alias("parent_span_id"),
        struct("start_ns", when(is_caller, call_type()).alias("call_type")).alias(
            "parent"
        ),
    )
    callee_reason = (
        when(col("parent_span_id").isNull(), "entry")
        .when(col("parent").isNull(), "parent_missing")
        .when(~col("parent.call_type").eqNullSafe(call_type()), "wrong_kind")
        .when(~starts_within(max_gap_seconds), "too_far")
    )
    report_columns = ["service_name", "kind", "peer", "status_code", "reason"]
    callees = materialize(
        deduplicated.filter(col("kind").isin(*CALLEE_KINDS))
        .withColumn("child", struct("start_ns"))
        .join(parents, ["trace_id", "parent_span_id"], "left")
        .withColumn("reason", callee_reason)
        .select("trace_id", "parent_span_id", *report_columns)
    )
    is_paired = col("reason").isNull()
    matched_parents = (
        callees.filter(is_paired | (col("reason") == "too_far"))
        .groupBy("trace_id", col("parent_span_id").alias("span_id"))
        .agg(bool_or(is_paired).alias("in_time"))
    )
    callers = (
        deduplicated.filter(is_caller)
        .join(matched_parents, ["trace_id", "span_id"], "left")
        .withColumn(
            "reason",
            when(col("in_time").isNull(), "no_callee").when(~col("in_time"), "too_far"),
        )
    )
    return (
        callers.select(*report_columns)
        .unionByName(callees.select(*report_columns))
        .filter(~is_paired)
        .groupBy("service_name", span_kind(), "peer", "reason")
        .agg(
            count("*").alias("span_count"), count_if(is_failed()).alias("failed_count")
        )
    )


def _build_join_side(
    spans: DataFrame,
    side: str,
    kinds: Sequence[int],
    link_column: str,
    *leading_fields: Column | str,
) -> DataFrame:
    span = struct(
        *leading_fields,
        "service_name",
        "start_ns",
        "end_ns",
        is_failed().alias("failed"),
    )
    return spans.filter(col("kind").isin(*kinds)).select(
        col(link_column).alias("link_id"), "trace_id", call_type(), span.alias(side)
    )


def _edge_columns() -> list[Column]:
    return [
        col("parent.service_name").alias("caller"),
        col("child.service_name").alias("callee"),
    ]


def _duration(side: str) -> Column:
    return try_subtract(f"{side}.end_ns", f"{side}.start_ns")
