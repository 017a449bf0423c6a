"""Convert metric points between delta and cumulative temporality."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    concat_ws,
    lit,
    posexplode,
    transform,
    when,
    zip_with,
)

from spanmill.functions.series import plain_decimal
from spanmill.operators.metric_decoding import HISTOGRAM, deduplicate_points
from spanmill.operators.ordering import (
    preceding_frame,
    repartition_by_slice,
    join_slice_summaries,
    sessionize_slices,
    slice_number,
    running_frame,
    with_previous,
)
from spanmill.operators.samples import SLICE_MS, STALE_AFTER_MS, sample_window
from spanmill.storage import materialize


def with_running_total(
    deltas: DataFrame,
    keys: Sequence[str],
    value_column: str,
    reset_after_ms: int = STALE_AFTER_MS,
) -> DataFrame:
    """Add a ``running_total`` ordered by ``timestamp_ms``, and its start time as ``life_start_ms``.

    The total resets when the gap since the key's previous row exceeds ``reset_after_ms``. Timestamps must be
    unique within a key. Time slices are summed in parallel, and ``deltas`` is read twice.
    """
    timestamp_ms = col("timestamp_ms")
    preceding_slices = preceding_frame(
        Window.partitionBy(*keys, "session_start").orderBy("slice")
    )
    slice_prefix_sums = sessionize_slices(
        deltas,
        keys,
        timestamp_ms,
        reset_after_ms,
        F.sum(value_column).alias("subtotal"),
    ).select(
        *keys,
        "slice",
        col("session_start").alias("life_start_ms"),
        coalesce(F.sum("subtotal").over(preceding_slices), lit(0)).alias("carried"),
    )
    slice_running_total = F.sum(value_column).over(
        running_frame(Window.partitionBy(*keys, "slice").orderBy(timestamp_ms))
    )
    partial_totals = repartition_by_slice(
        deltas, keys, slice_number(timestamp_ms, reset_after_ms)
    ).withColumn("running_total", slice_running_total)
    total = col("carried") + col("running_total")
    return (
        join_slice_summaries(partial_totals, slice_prefix_sums, keys)
        .withColumn("running_total", total)
        .drop("carried")
    )


def merge_histograms(points: DataFrame, window_seconds: int) -> DataFrame:
    """Sum observations across instances and attributes per service, metric, bounds, window and bucket.

    A delta point contributes its full counts. A cumulative point contributes the increase since its source's previous
    point: zero for the first point, and its full counts after a reset (the start time changed or a bucket decreased).
    """
    histogram_keys = ["service_name", "metric_name", "bounds"]
    deduplicated = materialize(
        deduplicate_points(
            points.filter(col("metric_type") == HISTOGRAM),
            *histogram_keys,
            "is_delta",
            "start_ns",
            "bucket_counts",
        )
    )
    counts = col("bucket_counts")
    previous = col("previous")
    bucket_deltas = zip_with(
        counts,
        coalesce(previous["bucket_counts"], counts),
        lambda curr, prev: curr - prev,
    )
    is_reset = ~col("start_ns").eqNullSafe(previous["start_ns"]) | (
        array_min(bucket_deltas) < 0
    )
    cumulative_points = deduplicated.filter("not is_delta")
    converted_deltas = (
        with_previous(
            cumulative_points,
            ["source_id"],
            "timestamp_ms",
            SLICE_MS,
            ["start_ns", "bucket_counts"],
        )
        .withColumn(
            "bucket_counts",
            when(previous.isNotNull() & is_reset, counts).otherwise(bucket_deltas),
        )
        .drop("previous")
    )
    return (
        deduplicated.filter("is_delta")
        .unionByName(converted_deltas)
        .select(
            *histogram_keys,
            sample_window(window_seconds),
            posexplode(counts).alias("bucket_index", "observations"),
        )
        .groupBy(*histogram_keys, "window_start", "bucket_index")
        .agg(F.sum("observations").alias("observation_count"))
        .withColumn("bounds", concat_ws(",", transform("bounds", plain_decimal)))
    )
