"""Queries on the service graph and per-trace span trees."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spanmill.functions.buckets import LatencyBuckets
from spanmill.functions.clock import NANOS_PER_MILLI, plus_seconds
from spanmill.models.clock_offsets import ClockModel
from spanmill.operators import dependencies, service_graph, trace_trees
from spanmill.operators.spans import fill_missing_service
from spanmill.operators.translation import build_edge_metric_points, translate
from spanmill.plans.replay import drain
from spanmill.sinks.tables import create_table
from spanmill.sources.tables import SPANS, TRACE_MESSAGES
from spanmill.storage import materialize, new_work_path
from spanmill.streaming.service_graph import ServiceGraphJob
from spanmill.streaming.trace_assembly import TraceAssemblyJob


def service_graph_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream calls, failures and latency per 15-second window, caller and callee from the trace messages."""
    job = ServiceGraphJob(
        spark, TRACE_MESSAGES.source(data_dir), new_work_path(spark, "service-graph")
    )
    job.start(drain(spark, job.output))
    return job.edges()


def trace_assembly_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble streamed spans into trace fragments, closing each after 30 seconds of inactivity."""
    job = TraceAssemblyJob(
        spark, TRACE_MESSAGES.source(data_dir), new_work_path(spark, "trace-assembly")
    )
    job.start(drain(spark, job.output))
    return job.fragments()


def service_graph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate calls, failures and latency by minute, caller, callee and call type."""
    calls = service_graph.find_calls(fill_missing_service(SPANS.read(spark, data_dir)))
    return service_graph.downcast_edge_durations(
        service_graph.aggregate_edge_metrics(calls, window_seconds=60, by=["call_type"])
    )


def service_graph_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the service graph to counter and latency histogram series, with a sample for each minute with calls."""
    buckets = LatencyBuckets()
    totals = service_graph.accumulate_edge_totals(
        service_graph.find_calls(fill_missing_service(SPANS.read(spark, data_dir))),
        60,
        buckets,
    )
    points = materialize(
        build_edge_metric_points(totals, buckets, plus_seconds("window_start", 60))
    )
    return translate(points).select("series_key", "timestamp_ms", "sample_value")


def unpaired_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, by reason, the calls missing from the service graph because they have no traced callee or caller."""
    return service_graph.count_unpaired_spans(SPANS.read(spark, data_dir))


def edge_transit_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute network time, queue wait time and clock offsets for each service graph edge."""
    return service_graph.compute_transit_times(
        service_graph.join_span_pairs(fill_missing_service(SPANS.read(spark, data_dir)))
    )


def clock_correction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each instance's clock offset, write the offsets and corrected spans, and report the effect."""
    spans = SPANS.read(spark, data_dir)
    output = new_work_path(spark, "clock-correction")
    model = ClockModel(spans)
    model.write(spans, output)
    return model.report()


def service_blast_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the direct and transitive dependents of each service."""
    return dependencies.find_dependents(_read_dependency_edges(spark, data_dir))


def service_call_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find call cycles (strongly connected components) and the dependency layer of each service."""
    return dependencies.find_strongly_connected_components(
        _read_dependency_edges(spark, data_dir)
    )


def service_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank services by PageRank, weighted by call volume."""
    return dependencies.page_rank(_read_dependency_edges(spark, data_dir))


def trace_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each trace's root span, time range, services, failures and missing parents."""
    return trace_trees.summarise_traces(SPANS.read(spark, data_dir))


def operation_self_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each operation's total time and self time (time not spent waiting for child spans)."""
    return trace_trees.compute_self_times(SPANS.read(spark, data_dir))


def span_depths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the depth of each span in its trace tree."""
    return trace_trees.compute_span_depths(SPANS.read(spark, data_dir))


def trace_critical_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans on each request's critical path."""
    return trace_trees.find_critical_paths(SPANS.read(spark, data_dir))


def failure_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find where failures originated and which service they propagated to."""
    return trace_trees.find_failure_origins(SPANS.read(spark, data_dir))


def endpoint_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the downstream endpoints that each endpoint calls."""
    return trace_trees.find_endpoint_dependencies(SPANS.read(spark, data_dir))


def exemplar_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full trace of the latest request over 250 ms per service and minute, and return the spans."""
    exemplar_spans = trace_trees.find_exemplar_traces(
        SPANS.read(spark, data_dir), 250 * NANOS_PER_MILLI, window_seconds=60
    )
    return create_table(exemplar_spans, new_work_path(spark, "exemplar-traces"))


def _read_dependency_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return service_graph.build_dependency_edges(SPANS.read(spark, data_dir))
