"""Approximate aggregations using bounded-size sketches that can be merged across tasks and time windows."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    log,
    percentile_approx,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from spanmill.functions.clock import NANOS_PER_MILLI, plus_seconds, window_start
from spanmill.functions.spans import (
    clamped_duration_ns,
    duration_ns,
    exception_columns,
    is_failed,
    span_kind,
)
from spanmill.operators.ordering import running_frame
from spanmill.operators.samples import with_series_key
from spanmill.operators.spans import (
    requests,
    span_events,
    filter_timed_spans,
    fill_missing_service,
)

RELATIVE_ERROR = 0.01

# 2 ** 14 registers give distinct counts a standard error of 0.8 percent in at most 16 KB.
_HLL_BITS = 14
_BIN_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
_ZERO_BIN = -1


def approx_percentiles(
    spans: DataFrame, percentiles: Mapping[str, int], rank_error: float = 0.001
) -> DataFrame:
    """Compute ``span_count`` and approximate duration percentiles, within ``rank_error``, per operation and kind."""
    duration = duration_ns()
    quantiles = [percentile / 100 for percentile in percentiles.values()]
    # The sketch stores doubles, so rounding can push a very long duration just outside the observed range.
    estimates = [
        least(greatest(col("estimates")[index], "shortest"), "longest").alias(name)
        for index, name in enumerate(percentiles)
    ]
    return (
        filter_timed_spans(spans)
        .groupBy("service_name", "span_name", span_kind())
        .agg(
            count("*").alias("span_count"),
            F.min(duration).alias("shortest"),
            F.max(duration).alias("longest"),
            percentile_approx(duration, quantiles, math.ceil(1 / rank_error)).alias(
                "estimates"
            ),
        )
        .select("service_name", "span_name", "span_kind", "span_count", *estimates)
    )


def build_latency_sketches(spans: DataFrame, window_seconds: int) -> DataFrame:
    """Build a DDSketch of request durations per service and window, stored as counts in logarithmic ``bins``.

    About 2,200 bins cover all 64-bit durations, which bounds the size of a sketch.
    """
    duration = clamped_duration_ns()
    bin_index = (
        when(duration > 0, ceil(log(_BIN_GROWTH_FACTOR, duration)))
        .otherwise(_ZERO_BIN)
        .cast("smallint")
    )
    return (
        requests(spans)
        .groupBy(
            "service_name",
            window_start("arrival_ts", window_seconds),
            bin_index.alias("bin"),
        )
        .agg(count("*").alias("requests"))
        .groupBy("window_start", "service_name")
        .agg(sort_array(collect_list(struct("bin", "requests"))).alias("bins"))
    )


def estimate_sketch_percentiles(
    sketches: DataFrame, window_sizes: Sequence[int], percentiles: Mapping[str, int]
) -> DataFrame:
    """Merge latency sketches into longer windows and estimate percentiles in milliseconds, within ``RELATIVE_ERROR``."""
    group_keys = ["service_name", "window_seconds", "window_start"]
    group_window = Window.partitionBy(*group_keys)

    def estimate_percentile(percentile: int) -> Column:
        bin_index = F.min(
            when(col("reached") * 100 >= col("request_count") * percentile, col("bin"))
        )
        bin_value_ns = (
            2 * F.pow(lit(_BIN_GROWTH_FACTOR), bin_index) / (_BIN_GROWTH_FACTOR + 1)
        )
        return when(bin_index == _ZERO_BIN, 0.0).otherwise(
            bin_value_ns / NANOS_PER_MILLI
        )

    return (
        _explode_window_sizes(sketches, window_sizes)
        .select(*group_keys, inline("bins"))
        .groupBy(*group_keys, "bin")
        .agg(F.sum("requests").alias("requests"))
        .withColumn(
            "reached",
            F.sum("requests").over(running_frame(group_window.orderBy("bin"))),
        )
        .withColumn("request_count", F.sum("requests").over(group_window))
        .groupBy(*group_keys, "request_count")
        .agg(
            *(
                estimate_percentile(percentile).alias(name)
                for name, percentile in percentiles.items()
            )
        )
    )


def build_trace_sketches(spans: DataFrame, window_seconds: int) -> DataFrame:
    """Compute ``span_count`` and HyperLogLog sketches of all traces and failed traces per service and window."""
    return (
        fill_missing_service(spans.filter(col("trace_id") != ""))
        .groupBy(window_start("arrival_ts", window_seconds), "service_name")
        .agg(
            count("*").alias("span_count"),
            hll_sketch_agg("trace_id", _HLL_BITS).alias("traces"),
            hll_sketch_agg(when(is_failed(), col("trace_id")), _HLL_BITS).alias(
                "failed_traces"
            ),
        )
    )


def estimate_distinct_traces(
    sketches: DataFrame, window_sizes: Sequence[int]
) -> DataFrame:
    """Merge trace sketches into windows of the given sizes and estimate distinct trace counts."""
    return (
        _explode_window_sizes(sketches, window_sizes)
        .groupBy("service_name", "window_seconds", "window_start")
        .agg(
            F.sum("span_count").alias("span_count"),
            _distinct_estimate("traces").alias("trace_estimate"),
            _distinct_estimate("failed_traces").alias("failed_trace_estimate"),
        )
    )


def estimate_active_series(
    samples: DataFrame, step_seconds: int, steps_active: int
) -> DataFrame:
    """Per metric and step, count rows and estimate distinct series received in the preceding ``steps_active`` steps."""
    return (
        with_series_key(samples)
        .groupBy(window_start("arrival_ts", step_seconds), "metric_name")
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg(xxhash64("labels"), _HLL_BITS).alias("series"),
        )
        .withColumn("steps_later", explode(sequence(lit(1), lit(steps_active))))
        .groupBy(
            "metric_name",
            plus_seconds("window_start", col("steps_later") * step_seconds).alias(
                "step_ts"
            ),
        )
        .agg(
            F.sum("row_count").alias("row_count"),
            _distinct_estimate("series").alias("series_estimate"),
        )
    )


def find_frequent_exceptions(
    spans: DataFrame, min_share: float, max_items_tracked: int = 10_000
) -> DataFrame:
    """Find exceptions that make up at least ``min_share`` of the total, without grouping all events by free text.

    A frequent-items sketch over fixed-size hashes selects a few candidates, and a second pass counts only those.
    """
    exception_keys = ["exception_type", "exception_message"]
    exception_hash = xxhash64(*exception_keys)
    events = (
        span_events(spans)
        .filter(col("event.name") == "exception")
        .select(*exception_columns(col("event")))
    )
    top_k = call_function(
        "approx_top_k",
        exception_hash,
        lit(math.ceil(2 / min_share)),
        lit(max_items_tracked),
    )
    total_events, candidates = events.agg(count("*"), top_k["item"]).first()
    return (
        events.filter(exception_hash.isin(candidates))
        .groupBy(*exception_keys)
        .agg(
            count("*").alias("count_estimate"),
            lit(total_events).cast("bigint").alias("total_events"),
        )
        .filter(col("count_estimate") / col("total_events") >= min_share)
    )


def _explode_window_sizes(
    sketches: DataFrame, window_sizes: Sequence[int]
) -> DataFrame:
    return sketches.withColumn(
        "window_seconds", explode(lit(list(window_sizes)))
    ).withColumn("window_start", window_start("window_start", col("window_seconds")))


def _distinct_estimate(sketch_column: str) -> Column:
    return hll_sketch_estimate(hll_union_agg(sketch_column))
