"""Backtest alert rules and compute error budget burn rates over the requests in a typed span table.

Requests are pre-aggregated per service and minute, so each window partition has at most one row per minute.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    row_number,
    sequence,
    timestamp_seconds,
    unix_seconds,
)

from spanmill.functions.clock import floor_div
from spanmill.functions.spans import http_status, is_error_status, decimal_duration_ns
from spanmill.operators.ordering import running_frame
from spanmill.operators.spans import requests


def evaluate_error_ratio_alerts(
    spans: DataFrame, above_percent: int, over_minutes: int, for_minutes: int
) -> DataFrame:
    """Return the pending, firing and resolved timestamps of each alert that would have fired, per service.

    The condition is evaluated every whole minute and is true if errors exceed ``above_percent`` of the requests in
    the preceding ``over_minutes``. An alert fires after ``for_minutes`` consecutive true evaluations.
    """
    step = col("step")
    run_id = step - row_number().over(Window.partitionBy("service_name").orderBy(step))
    return (
        _count_requests_per_minute(spans, is_error_status(http_status()))
        .withColumn(
            "step", explode(sequence(col("minute") + 1, col("minute") + over_minutes))
        )
        .groupBy("service_name", step)
        .agg(
            F.sum("bad_count").alias("errors"), F.sum("request_count").alias("requests")
        )
        .filter(col("errors") * 100 > col("requests") * above_percent)
        .withColumn("run", run_id)
        .groupBy("service_name", "run")
        .agg(
            F.min(step).alias("first"),
            count("*").alias("length"),
            F.max(col("errors") / col("requests")).alias("peak_ratio"),
        )
        .filter(col("length") >= for_minutes)
        .select(
            "service_name",
            _minute_to_timestamp(col("first")).alias("pending_ts"),
            _minute_to_timestamp(col("first") + (for_minutes - 1)).alias("firing_ts"),
            _minute_to_timestamp(col("first") + col("length")).alias("resolved_ts"),
            "peak_ratio",
        )
    )


def compute_burn_rates(
    spans: DataFrame,
    budget: float,
    slower_than_ns: int,
    horizons_minutes: Sequence[int],
) -> DataFrame:
    """Compute the ratio of failed or slow requests as a multiple of ``budget``, per service, minute and horizon."""
    by_minute = Window.partitionBy("service_name").orderBy("minute")

    def compute_burn_rate(frame: WindowSpec) -> Column:
        return (
            F.sum("bad_count").over(frame) / F.sum("request_count").over(frame) / budget
        )

    return _count_requests_per_minute(
        spans, is_error_status(http_status()) | (decimal_duration_ns() > slower_than_ns)
    ).select(
        "service_name",
        _minute_to_timestamp(col("minute")).alias("window_start"),
        "request_count",
        "bad_count",
        *(
            compute_burn_rate(by_minute.rangeBetween(1 - minutes, 0)).alias(
                f"burn_{minutes}m"
            )
            for minutes in horizons_minutes
        ),
        compute_burn_rate(running_frame(by_minute)).alias("burn_total"),
    )


def _count_requests_per_minute(spans: DataFrame, is_bad: Column) -> DataFrame:
    return (
        requests(spans)
        .groupBy(
            "service_name", floor_div(unix_seconds("arrival_ts"), 60).alias("minute")
        )
        .agg(count("*").alias("request_count"), count_if(is_bad).alias("bad_count"))
    )


def _minute_to_timestamp(minute: Column) -> Column:
    return timestamp_seconds(minute * 60)
