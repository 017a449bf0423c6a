"""Latency reports built on exact percentiles of a typed span table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    lag,
    row_number,
    unix_micros,
    when,
)

from spanmill.functions.attributes import attribute_text
from spanmill.functions.clock import (
    MICROS_PER_SECOND,
    NANOS_PER_MICRO,
    floor_div,
    window_start,
)
from spanmill.functions.spans import VERSION_KEY, duration_ns, is_failed, service_name
from spanmill.operators.quantiles import compute_exact_percentiles
from spanmill.operators.spans import requests
from spanmill.storage import materialize

OPERATION_KEY = ["service_name", "span_name"]


def profile_arrival_delays(
    spans: DataFrame, thresholds_seconds: Sequence[int] = (10, 60, 300)
) -> DataFrame:
    """Profile the delay from span end to arrival per service, in microseconds, to help tune the allowed lateness."""
    delay = col("delay_us")
    delays = spans.filter(col("end_ns").isNotNull()).select(
        service_name(),
        (unix_micros("arrival_ts") - floor_div(col("end_ns"), NANOS_PER_MICRO)).alias(
            "delay_us"
        ),
    )
    counts = delays.groupBy("service_name").agg(
        count("*").alias("span_count"),
        count_if(delay < 0).alias("early_count"),
        *(
            count_if(delay > seconds * MICROS_PER_SECOND).alias(f"over_{seconds}s")
            for seconds in thresholds_seconds
        ),
    )
    percentiles = compute_exact_percentiles(
        delays,
        ["service_name"],
        "delay_us",
        {"p50_us": 50, "p99_us": 99, "max_us": 100},
    )
    return counts.join(percentiles.drop("value_count"), "service_name")


def rank_slowest_operations(
    spans: DataFrame, window_seconds: int, top: int, min_requests: int
) -> DataFrame:
    """Return the ``top`` slowest operations in each window, ranked by p95 latency."""
    durations = requests(spans).select(
        window_start("arrival_ts", window_seconds), *OPERATION_KEY, duration_ns()
    )
    percentiles = {"p50_ns": 50, "p95_ns": 95, "max_ns": 100}
    rank = row_number().over(
        Window.partitionBy("window_start").orderBy(desc("p95_ns"), *OPERATION_KEY)
    )
    return (
        compute_exact_percentiles(
            durations,
            ["window_start", *OPERATION_KEY],
            "duration_ns",
            percentiles,
            min_requests,
        )
        .select(
            "window_start",
            rank.alias("slow_rank"),
            *OPERATION_KEY,
            col("value_count").alias("request_count"),
            *percentiles,
        )
        .filter(col("slow_rank") <= top)
    )


def compare_releases(spans: DataFrame) -> DataFrame:
    """Compare each operation's failure ratio and p95 latency per service version with the previous version."""
    release_key = [*OPERATION_KEY, "service_version"]
    version = attribute_text("resource_attributes", VERSION_KEY).alias(
        "service_version"
    )
    versioned_requests = materialize(
        requests(spans)
        .select(*OPERATION_KEY, version, "arrival_ts", "status_code", duration_ns())
        .filter(col("service_version").isNotNull())
    )
    release_stats = versioned_requests.groupBy(*release_key).agg(
        F.min("arrival_ts").alias("first_seen"),
        (count_if(is_failed()) / count("*")).alias("failed_ratio"),
    )
    release_window = Window.partitionBy(*OPERATION_KEY).orderBy(
        "first_seen", "service_version"
    )
    previous_p95 = lag("p95_ns").over(release_window)
    return (
        compute_exact_percentiles(
            versioned_requests, release_key, "duration_ns", {"p95_ns": 95}
        )
        .join(release_stats, release_key)
        .select(
            *release_key,
            col("value_count").alias("request_count"),
            "failed_ratio",
            "p95_ns",
            lag("service_version").over(release_window).alias("previous_version"),
            lag("failed_ratio").over(release_window).alias("previous_failed_ratio"),
            when(previous_p95 > 0, col("p95_ns") / previous_p95).alias("p95_ratio"),
        )
    )
