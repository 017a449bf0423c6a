"""Trace tree analyses. Each takes a typed span table and deduplicates re-sent spans."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    least,
    lit,
    min_by,
    struct,
    when,
)

from spanmill.functions.clock import window_start
from spanmill.functions.spans import (
    CONSUMER,
    SERVER,
    clamped_duration_ns,
    duration_ns,
    is_failed,
    service_name,
    span_kind,
)
from spanmill.operators.ancestry import MAX_SPANS_IN_TASK, find_top_ancestors
from spanmill.operators.hot_keys import find_hot_keys
from spanmill.operators.ordering import (
    preceding_frame,
    slice_by_range,
    with_preceding_max,
)
from spanmill.operators.spans import deduplicate_spans
from spanmill.storage import materialize

SPAN_KEY = ["trace_id", "span_id"]

_OPERATION_KEY = ("service_name", "span_name", "span_kind")


def compute_span_depths(spans: DataFrame) -> DataFrame:
    """Return each span's ``tree_state`` (rooted, orphaned or looped), top ancestor and depth below that ancestor."""
    tree_state = (
        when(col("steps").isNull(), "looped")
        .when(col("top.parent_span_id").isNull(), "rooted")
        .otherwise("orphaned")
    )
    return find_top_ancestors(
        deduplicate_spans(spans), ["span_id", "parent_span_id"]
    ).select(
        *SPAN_KEY,
        tree_state.alias("tree_state"),
        col("top.span_id").alias("top_span_id"),
        col("steps").alias("depth"),
    )


def find_critical_paths(spans: DataFrame) -> DataFrame:
    """Return the chain of last-finishing children below each root, with the time each span contributes to it.

    Consumer children are excluded because their parents do not wait for them. A single aggregation selects each
    parent's last-finishing child; the selected children that connect to a root form the critical paths.
    """
    deduped = materialize(
        deduplicate_spans(
            spans, service_name(), "span_name", "kind", "end_ns", clamped_duration_ns()
        )
    )
    is_root = col("parent_span_id").isNull()
    path_columns = ["span_id", "service_name", "span_name", "duration_ns"]
    last_children = materialize(
        deduped.filter(~is_root & (col("kind") != CONSUMER))
        .groupBy("parent_span_id", "trace_id")
        .agg(
            min_by(
                struct(*path_columns), struct(bitwise_not("end_ns"), "span_id")
            ).alias("child")
        )
        .select("trace_id", "parent_span_id", "child.*")
    )
    child_durations = last_children.select(
        "trace_id",
        col("parent_span_id").alias("span_id"),
        col("duration_ns").alias("next_ns"),
    )
    candidates = (
        deduped.filter(is_root)
        .select(*last_children.columns)
        .unionByName(last_children)
        .join(child_durations, SPAN_KEY, "left")
    )
    return (
        find_top_ancestors(candidates, ["span_id", "parent_span_id"])
        .filter(col("steps").isNotNull() & col("top.parent_span_id").isNull())
        .select(
            *SPAN_KEY,
            col("top.span_id").alias("root_span_id"),
            col("steps").alias("path_step"),
            "service_name",
            "span_name",
            "duration_ns",
            greatest(col("duration_ns") - coalesce("next_ns", lit(0)), lit(0)).alias(
                "own_ns"
            ),
        )
    )


def find_failure_origins(spans: DataFrame) -> DataFrame:
    """Return failure counts and propagation depth by originating operation and the service where they surfaced.

    An origin is a failed span with no failed child. It surfaces at the topmost span in its chain of failed parents.
    """
    failed = materialize(
        deduplicate_spans(spans, service_name(), "span_name", "status_code").filter(
            is_failed()
        )
    )
    parents_of_failed = failed.select(
        "trace_id", col("parent_span_id").alias("span_id")
    ).distinct()
    return (
        find_top_ancestors(failed, ["service_name", "parent_span_id"])
        .filter(col("steps").isNotNull())
        .join(parents_of_failed, SPAN_KEY, "left_anti")
        .groupBy(
            col("service_name").alias("origin_service"),
            col("span_name").alias("origin_name"),
            col("top.service_name").alias("surface_service"),
        )
        .agg(
            count("*").alias("origin_count"),
            count_distinct("trace_id").alias("trace_count"),
            F.max("steps").alias("max_steps"),
            count_if(col("top.parent_span_id").isNull()).alias("reached_root_count"),
        )
    )


def find_endpoint_dependencies(spans: DataFrame) -> DataFrame:
    """Aggregate calls between entry (server or consumer) spans. A span's caller is its nearest entry ancestor."""
    is_entry = col("is_entry")
    deduped = deduplicate_spans(
        spans,
        service_name(),
        "span_name",
        "status_code",
        "start_ns",
        "end_ns",
        col("kind").isin(SERVER, CONSUMER).alias("is_entry"),
    )
    return (
        find_top_ancestors(
            deduped,
            ["span_id", "service_name", "span_name", "is_entry"],
            stop_at=is_entry,
        )
        .filter(is_entry & col("top.is_entry") & (col("top.span_id") != col("span_id")))
        .groupBy(
            col("top.service_name").alias("caller_service"),
            col("top.span_name").alias("caller_name"),
            col("service_name").alias("callee_service"),
            col("span_name").alias("callee_name"),
        )
        .agg(
            count("*").alias("call_count"),
            count_if(is_failed()).alias("failed_count"),
            F.sum(duration_ns()).alias("callee_ns"),
            F.max("steps").alias("max_steps"),
        )
    )


def summarise_traces(spans: DataFrame) -> DataFrame:
    """Return each trace's earliest root, time range, and span, service, failure, root and orphan counts."""
    deduped = materialize(
        deduplicate_spans(
            spans, service_name(), "span_name", "status_code", "start_ns", "end_ns"
        )
    )
    is_root = col("parent_span_id").isNull()
    orphan_counts = (
        deduped.filter(~is_root)
        .groupBy("trace_id", col("parent_span_id").alias("span_id"))
        .agg(count("*").alias("children"))
        .join(deduped, SPAN_KEY, "left_anti")
        .groupBy("trace_id")
        .agg(F.sum("children").alias("orphans"))
    )
    return (
        deduped.groupBy("trace_id")
        .agg(
            F.min(
                when(
                    is_root, struct("start_ns", "span_id", "service_name", "span_name")
                )
            ).alias("root"),
            F.min("start_ns").alias("start_ns"),
            F.max("end_ns").alias("end_ns"),
            count("*").alias("span_count"),
            count_distinct("service_name").alias("service_count"),
            count_if(is_failed()).alias("failed_count"),
            count_if(is_root).alias("root_count"),
        )
        .join(orphan_counts, "trace_id", "left")
        .select(
            "trace_id",
            col("root.service_name").alias("root_service"),
            col("root.span_name").alias("root_name"),
            "start_ns",
            duration_ns(),
            "span_count",
            "service_count",
            "failed_count",
            "root_count",
            coalesce("orphans", lit(0)).alias("orphan_count"),
        )
    )


def compute_self_times(
    spans: DataFrame, max_children_in_task: int = MAX_SPANS_IN_TASK
) -> DataFrame:
    """Return each operation's total span duration and self time (the time not covered by any child span)."""
    deduped = materialize(
        deduplicate_spans(
            spans, service_name(), "span_name", span_kind(), "start_ns", "end_ns"
        )
    )
    self_ns = clamped_duration_ns() - coalesce("covered_ns", lit(0))
    return (
        _with_child_coverage(deduped, max_children_in_task)
        .groupBy(*_OPERATION_KEY)
        .agg(
            count("*").alias("span_count"),
            F.sum(clamped_duration_ns()).alias("total_ns"),
            F.sum(self_ns).alias("self_ns"),
            F.max(self_ns).alias("max_self_ns"),
        )
    )


def _with_child_coverage(deduped: DataFrame, max_children_in_task: int) -> DataFrame:
    """Add ``covered_ns``, the time within each span that its children cover, or null if they cover none.

    Each span is keyed by both its own id and its parent's, so one scan and one shuffle co-locate parents and children.
    """
    is_child = col("is_child")
    has_parent = col("parent_span_id") != col("span_id")
    roles = when(has_parent, lit([False, True])).otherwise(lit([False]))
    keyed_spans = deduped.withColumn("is_child", explode(roles)).select(
        "trace_id",
        when(is_child, col("parent_span_id"))
        .otherwise(col("span_id"))
        .alias("span_id"),
        "is_child",
        "start_ns",
        "end_ns",
        *(when(~is_child, col(name)).alias(name) for name in _OPERATION_KEY),
    )
    hot_keys = find_hot_keys(
        keyed_spans.filter(is_child), SPAN_KEY, max_children_in_task
    )
    if hot_keys is None:
        return _compute_coverage_by_parent(keyed_spans)

    regular_df = keyed_spans.join(
        hot_keys.withColumn("is_child", lit(True)), [*SPAN_KEY, "is_child"], "left_anti"
    )
    hot_parents = materialize(
        deduped.select(*SPAN_KEY, "start_ns", "end_ns").join(
            hot_keys, SPAN_KEY, "left_semi"
        )
    )
    return (
        _compute_coverage_by_parent(regular_df)
        .join(
            _compute_coverage_by_slice(keyed_spans.filter(is_child), hot_parents),
            SPAN_KEY,
            "left",
        )
        .withColumn("covered_ns", coalesce("covered_ns", "sliced_ns"))
    )


def _compute_coverage_by_parent(keyed_spans: DataFrame) -> DataFrame:
    """Sort children by start time after their parent, and sum the time each covers beyond all preceding children."""
    is_child = col("is_child")
    parent_window = Window.partitionBy(*SPAN_KEY)
    preceding_rows = preceding_frame(parent_window.orderBy(is_child, "start_ns"))
    bounds = {
        "parent_start": F.max(when(~is_child, col("start_ns"))).over(preceding_rows),
        "parent_end": F.max(when(~is_child, col("end_ns"))).over(preceding_rows),
        "reach": F.max(when(is_child, col("end_ns"))).over(preceding_rows),
    }
    low = greatest("start_ns", "parent_start", "reach")
    high = least("end_ns", "parent_end")
    added_ns = when(col("parent_end").isNotNull() & (low < high), high - low)
    return (
        keyed_spans.withColumns(bounds)
        .withColumn("covered_ns", F.sum(added_ns).over(parent_window))
        .filter(~is_child)
    )


def _compute_coverage_by_slice(children: DataFrame, parents: DataFrame) -> DataFrame:
    """Compute child coverage as ``sliced_ns`` over range slices, for parents with too many children for one task."""
    low, high = col("low"), col("high")
    clipped = (
        children.select(*SPAN_KEY, struct("start_ns", "end_ns").alias("child"))
        .join(parents, SPAN_KEY)
        .withColumns(
            {
                "low": greatest("child.start_ns", "start_ns"),
                "high": least("child.end_ns", "end_ns"),
            }
        )
        .filter(low < high)
        .groupBy(low, *SPAN_KEY)
        .agg(F.max(high).alias("high"))
    )
    sliced = with_preceding_max(
        slice_by_range(clipped, SPAN_KEY, [low]),
        SPAN_KEY,
        [low],
        col("slice"),
        high,
        "reach",
    )
    added_ns = greatest(high - greatest(low, "reach"), lit(0))
    return sliced.groupBy(*SPAN_KEY).agg(F.sum(added_ns).alias("sliced_ns"))


def find_exemplar_traces(
    spans: DataFrame, slower_than_ns: int, window_seconds: int
) -> DataFrame:
    """Return all spans of traces that contain an exemplar: the last slow request per service and window."""
    deduped = materialize(
        deduplicate_spans(
            spans,
            service_name(),
            "span_name",
            "kind",
            "arrival_ts",
            "start_ns",
            "end_ns",
        )
    )
    exemplars = materialize(
        deduped.filter((col("kind") == SERVER) & (duration_ns() > slower_than_ns))
        .groupBy(window_start("arrival_ts", window_seconds), "service_name")
        .agg(F.max(struct("end_ns", *SPAN_KEY)).alias("exemplar"))
        .select("exemplar.trace_id", "exemplar.span_id", lit(True).alias("is_exemplar"))
    )
    return (
        deduped.join(exemplars, "trace_id", "left_semi")
        .join(exemplars, SPAN_KEY, "left")
        .select(
            *SPAN_KEY,
            "parent_span_id",
            "service_name",
            "span_name",
            duration_ns(),
            col("is_exemplar").isNotNull().alias("is_exemplar"),
        )
    )
