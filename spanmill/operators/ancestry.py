"""Resolve span ancestors in traces of any depth or size, with cycle detection.

Both strategies use pointer jumping, which doubles the path length on each iteration, so a depth of d takes log2(d)
iterations. Normal-sized traces are shuffled once and traversed within their partition. The few that are too large
for one task are traversed with iterative joins, which distribute a single trace across the cluster.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count_if, lit, struct, when

from spanmill.operators.hot_keys import find_hot_keys
from spanmill.storage import materialize, materialize_with_metric

MAX_SPANS_IN_TASK = 100_000


def find_top_ancestors(
    spans: DataFrame,
    top_columns: Sequence[str],
    stop_at: Column | None = None,
    max_spans_in_task: int = MAX_SPANS_IN_TASK,
) -> DataFrame:
    """Add ``top``, the ``top_columns`` of each span's topmost ancestor, and ``steps``, the distance to it.

    ``spans`` must be deduplicated. Traversal follows ``parent_span_id`` while the parent is in ``spans``, and stops
    early at the first parent that satisfies ``stop_at``. If it never terminates, because the span is in or descends
    from a cycle, both columns are null.
    """
    spans = materialize(
        spans.withColumn("stops", lit(False) if stop_at is None else stop_at)
    )
    hot_keys = find_hot_keys(spans, ["trace_id"], max_spans_in_task)
    if hot_keys is None:
        return _find_ancestors_in_partitions(spans, top_columns).drop("stops")
    return (
        _find_ancestors_in_partitions(
            spans.join(hot_keys, "trace_id", "left_anti"), top_columns
        )
        .unionByName(
            _find_ancestors_by_joins(
                materialize(spans.join(hot_keys, "trace_id", "left_semi")), top_columns
            )
        )
        .drop("stops")
    )


def _find_ancestors_in_partitions(
    spans: DataFrame, top_columns: Sequence[str]
) -> DataFrame:
    steps = lit(None).cast("int")
    schema = spans.withColumns(
        {"top": when(steps >= 0, struct(*top_columns)), "steps": steps}
    ).schema
    return (
        spans.repartition("trace_id")
        .sortWithinPartitions("trace_id")
        .mapInArrow(partial(_walk_partition, top_columns=list(top_columns)), schema)
    )


def _walk_partition(
    batches: Iterator[pa.RecordBatch], top_columns: list[str]
) -> Iterator[pa.RecordBatch]:
    """Traverse batches sorted by trace, buffering each batch's last trace as it may continue in the next batch."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        trace_ids = batch["trace_id"]
        last_trace_start = pc.index(trace_ids, trace_ids[-1]).as_py()
        if last_trace_start:
            yield _walk_traces(
                pa.concat_batches([*buffer, batch[:last_trace_start]]), top_columns
            )
            buffer = []
        buffer.append(batch[last_trace_start:])
    if buffer:
        yield _walk_traces(pa.concat_batches(buffer), top_columns)


def _walk_traces(spans: pa.RecordBatch, top_columns: list[str]) -> pa.RecordBatch:
    trace_index = spans["trace_id"].dictionary_encode().indices.cast(pa.string())

    def prefix_with_trace(column: str) -> pa.Array:
        return pc.binary_join_element_wise(
            trace_index, spans[column].cast(pa.string()), ":"
        )

    parent = (
        pc.index_in(prefix_with_trace("parent_span_id"), prefix_with_trace("span_id"))
        .fill_null(-1)
        .to_numpy()
    )
    has_parent = parent >= 0
    ancestor = np.where(has_parent, parent, np.arange(len(spans)))
    steps = has_parent.astype(np.int32)
    resolved = ~has_parent | spans["stops"].to_numpy(zero_copy_only=False)[ancestor]
    for _ in range(len(spans).bit_length()):
        pending = np.flatnonzero(~resolved)
        via = ancestor[pending]
        steps[pending], resolved[pending], ancestor[pending] = (
            steps[pending] + steps[via],
            resolved[via],
            ancestor[via],
        )
    top = (
        spans.select(top_columns)
        .to_struct_array()
        .take(pa.array(ancestor, mask=~resolved))
    )
    return spans.append_column("top", top).append_column(
        "steps", pa.array(steps, mask=~resolved)
    )


def _find_ancestors_by_joins(spans: DataFrame, top_columns: Sequence[str]) -> DataFrame:
    """Resolve ancestors with iterative self-joins.

    Shared ancestors skew the join key, but both sides of each join are materialized, so Spark splits skewed keys.
    """
    join_keys = ["trace_id", "reached"]
    has_parent = col("parent_stops").isNotNull()
    parents = spans.select(
        "trace_id",
        col("span_id").alias("parent_span_id"),
        col("stops").alias("parent_stops"),
    )
    paths = spans.join(parents, ["trace_id", "parent_span_id"], "left").select(
        "trace_id",
        "span_id",
        when(has_parent, col("parent_span_id"))
        .otherwise(col("span_id"))
        .alias("reached"),
        has_parent.cast("bigint").alias("steps"),
        coalesce("parent_stops", lit(True)).alias("ended"),
    )
    resolved_paths: list[DataFrame] = []
    previous_pending_count = None
    while True:
        paths, pending_count = materialize_with_metric(paths, count_if(~col("ended")))
        resolved_paths.append(paths.filter("ended"))
        # Each iteration resolves at least one path unless all remaining paths lead into cycles.
        if pending_count in (0, previous_pending_count):
            break
        previous_pending_count = pending_count
        paths = paths.filter("not ended")
        ancestor_paths = reduce(DataFrame.unionByName, resolved_paths, paths).select(
            "trace_id",
            col("span_id").alias("reached"),
            struct("reached", "steps", "ended").alias("via"),
        )
        paths = paths.join(ancestor_paths, join_keys).select(
            "trace_id",
            "span_id",
            "via.reached",
            (col("steps") + col("via.steps")).alias("steps"),
            "via.ended",
        )
    ancestor_lookup = spans.select(
        "trace_id", col("span_id").alias("reached"), struct(*top_columns).alias("top")
    )
    top_ancestors = (
        reduce(DataFrame.unionByName, resolved_paths)
        .join(ancestor_lookup, join_keys)
        .select("trace_id", "span_id", "top", col("steps").cast("int"))
    )
    return spans.join(top_ancestors, ["trace_id", "span_id"], "left")
