"""Dashboard queries over stored metric samples."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    explode,
    lag,
    lead,
    least,
    lit,
    min_by,
    sequence,
    struct,
    try_divide,
    when,
)

from spanmill.functions.buckets import interpolate, reaches_rank
from spanmill.functions.clock import floor_to
from spanmill.functions.series import INFINITE_BOUND, finite_or_null, is_finite, label
from spanmill.functions.spans import is_error_status
from spanmill.operators.ordering import as_of_join, preceding_frame, running_frame
from spanmill.operators.red import METRIC_PREFIX, red_label
from spanmill.operators.samples import (
    STALE_AFTER_MS,
    get_finite_samples,
    with_series_key,
    sample_window,
    with_increase,
    write_order,
)


def _label_column(name: str) -> Column:
    return label(name).alias(name)


def _filter_metrics(samples: DataFrame, *names: str) -> DataFrame:
    return samples.filter(col("metric_name").isin(*names))


def evaluate_gauge_range(
    samples: DataFrame,
    metric_names: Sequence[str],
    step_ms: int,
    lookback_ms: int = STALE_AFTER_MS,
) -> DataFrame:
    """Evaluate gauges at every step, and aggregate the series' current values per metric and job.

    Each series uses its latest sample within the lookback window, and is stale if that sample is not finite.
    Only the last sample at or before each step can be used, so a series is first reduced to one row per step.
    """
    latest = col("latest")
    first_step = col("first_step")
    next_step = lead(first_step).over(
        Window.partitionBy("series_key").orderBy(first_step)
    )
    last_ms = least(next_step, latest["timestamp_ms"] + lookback_ms) - 1
    return (
        with_series_key(_filter_metrics(samples, *metric_names))
        .withColumn(
            "first_step", floor_to(col("timestamp_ms") + (step_ms - 1), step_ms)
        )
        .groupBy(first_step, "series_key", "metric_name", _label_column("job"))
        .agg(F.max(struct("timestamp_ms", "batch_id", "sample_value")).alias("latest"))
        .withColumn("last_ms", last_ms)
        .filter(is_finite(latest["sample_value"]) & (first_step <= col("last_ms")))
        .withColumn(
            "step_ms", explode(sequence(first_step, col("last_ms"), lit(step_ms)))
        )
        .groupBy("metric_name", "job", "step_ms")
        .agg(
            F.count("*").alias("series_count"),
            F.sum(latest["sample_value"]).alias("value_sum"),
            F.max(latest["sample_value"]).alias("value_max"),
        )
    )


def build_red_dashboard(
    samples: DataFrame, window_seconds: int, prefix: str = METRIC_PREFIX
) -> DataFrame:
    """Compute request count, rate, error ratio and mean latency per service and window.

    The inputs are per-window count and sum series. The last-write-wins deduplication also pairs each count with its
    sum, which avoids a join. Unpaired samples are excluded from the mean.
    """

    def get_latest_value(suffix: str) -> Column:
        latest_write = F.max(when(col("metric_name") == prefix + suffix, write_order()))
        return finite_or_null(latest_write["sample_value"])

    count, seconds = col("count"), col("seconds")
    errors = F.sum(
        when(is_error_status(red_label("http_status")), count).otherwise(0.0)
    )
    return (
        with_series_key(_filter_metrics(samples, f"{prefix}_count", f"{prefix}_sum"))
        .groupBy("timestamp_ms", "labels")
        .agg(
            get_latest_value("_count").alias("count"),
            get_latest_value("_sum").alias("seconds"),
        )
        .filter(count.isNotNull())
        .groupBy(red_label("service_name"), sample_window(window_seconds))
        .agg(
            F.sum(count).alias("requests"),
            (F.sum(count) / window_seconds).alias("request_rate"),
            try_divide(errors, F.sum(count)).alias("error_ratio"),
            try_divide(F.sum(seconds), F.sum(when(seconds.isNotNull(), count))).alias(
                "mean_seconds"
            ),
        )
    )


def compute_call_error_ratio(
    samples: DataFrame, window_seconds: int, metric_name: str = "calls_total"
) -> DataFrame:
    """Compute call rate and error ratio per job and window from the cumulative call counters of all its instances."""
    is_error = is_error_status(label("http_status_code")).alias("is_error")
    counters = get_finite_samples(
        _filter_metrics(samples, metric_name), _label_column("job"), is_error
    )
    increase = col("increase")
    calls = col("calls")
    return (
        with_increase(counters)
        .filter(increase.isNotNull())
        .groupBy("job", sample_window(window_seconds))
        .agg(
            count_distinct("series_key").alias("series_count"),
            F.sum(increase).alias("calls"),
            F.sum(when(col("is_error"), increase).otherwise(0.0)).alias("errors"),
        )
        .withColumns(
            {
                "call_rate": calls / window_seconds,
                "error_ratio": try_divide("errors", calls),
            }
        )
    )


def estimate_bucket_quantiles(
    samples: DataFrame,
    window_seconds: int,
    percentiles: Mapping[str, int],
    metric_name: str = "duration_milliseconds_bucket",
) -> DataFrame:
    """Count ``observations`` and estimate latency percentiles per job and window from cumulative bucket series.

    Counter resets and missing samples can leave a bucket's total below that of a lower bucket, so a running maximum
    enforces monotonicity.
    """
    le_label = label("le")
    le = col("le")
    total = col("total")
    upper_bound = when(le_label == INFINITE_BOUND, float("inf")).when(
        le_label.rlike(r"\A[0-9]+(\.[0-9]+)?\z"), le_label.try_cast("double")
    )
    counters = get_finite_samples(
        _filter_metrics(samples, metric_name),
        _label_column("job"),
        upper_bound.alias("le"),
    )
    histogram_window = Window.partitionBy("job", "window_start")
    ordered_window = histogram_window.orderBy(le)
    buckets = (
        with_increase(counters)
        .groupBy("job", sample_window(window_seconds), le)
        .agg(F.sum(when(le > 0, col("increase"))).alias("total"))
        .filter(total.isNotNull())
        .select(
            "job",
            "window_start",
            le,
            lag(le).over(ordered_window).alias("lower"),
            F.max(total).over(running_frame(ordered_window)).alias("reached"),
            F.max(total).over(preceding_frame(ordered_window)).alias("below"),
            F.max(total).over(histogram_window).alias("observations"),
        )
    )

    def estimate_percentile(percentile: int) -> Column:
        observations = col("observations")
        cumulative_count = col("reached")
        lower_bound = col("lower")
        interpolated = interpolate(
            lower_bound, le, col("below"), cumulative_count, observations, percentile
        )
        is_rank_reached = (observations > 0) & reaches_rank(
            cumulative_count, observations, percentile
        )
        return min_by(
            when(is_finite(le), interpolated).otherwise(lower_bound),
            when(is_rank_reached, le),
        )

    return (
        buckets.groupBy("job", "window_start")
        .agg(
            F.max(when(~is_finite(le), col("observations"))).alias("observations"),
            *(
                estimate_percentile(percentile).alias(name)
                for name, percentile in percentiles.items()
            ),
        )
        .filter(col("observations").isNotNull())
    )


def aggregate_gauge_by_version(
    samples: DataFrame,
    metric_name: str,
    info_name: str = "target_info",
    lookback_ms: int = STALE_AFTER_MS,
) -> DataFrame:
    """Compute a gauge's sample count, instance count, mean and maximum per job and service version at sample time."""
    value = col("sample_value")
    is_gauge = col("metric_name") == metric_name
    labels = [_label_column(name) for name in ("job", "instance", "service_version")]
    join_keys = ["job", "instance"]
    finite = get_finite_samples(samples, "metric_name", *labels)
    gauge_stats = (
        finite.filter(is_gauge)
        .groupBy(*join_keys, "timestamp_ms")
        .agg(
            F.count("*").alias("readings"),
            F.sum(value).alias("total"),
            F.max(value).alias("peak"),
        )
    )
    versions = (
        _filter_metrics(finite, info_name)
        .groupBy(*join_keys, "timestamp_ms")
        .agg(F.max("service_version").alias("version"))
    )
    return (
        as_of_join(gauge_stats, versions, join_keys, "timestamp_ms", lookback_ms - 1)
        .groupBy("job", coalesce("match.version", lit("")).alias("service_version"))
        .agg(
            F.sum("readings").alias("sample_count"),
            count_distinct("instance").alias("instance_count"),
            (F.sum("total") / F.sum("readings")).alias("mean_value"),
            F.max("peak").alias("max_value"),
        )
    )
