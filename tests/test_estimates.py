"""Tests that approximate results are within their stated error bounds of the exact results."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_seconds

from spanmill.operators import sampling, sketches
from spanmill.plans import estimates
from spanmill.sources.tables import SPANS
from tests.builders import T0
from tests.support import query_rows, records, collect_sorted

PERCENTS = (50, 95, 99)


def pair_with_exact_rows(df, folder, statement, num_key_columns):
    """Pair each row with the exact SQL result on the leading key columns, asserting that both have the same keys."""

    def index_by_key(rows):
        return {tuple(row.values())[:num_key_columns]: row for row in rows}

    rows = records(df)
    estimated = index_by_key(rows)
    exact = index_by_key(query_rows(folder, statement))
    assert rows and len(rows) == len(exact) and estimated.keys() == exact.keys()
    return [(estimated[key], exact[key]) for key in exact]


def is_close_count(estimate, exact_count):
    return abs(estimate - exact_count) <= max(0.03 * exact_count, 1)


def test_percentiles_are_within_rank_error(spark, folder):
    statement = """
        -- uses: timed_spans
        SELECT service_name, span_name, span_kind, list(duration::BIGINT ORDER BY duration) AS durations
        FROM timed_spans GROUP BY ALL
    """
    for row, exact in pair_with_exact_rows(
        estimates.approx_latency_percentiles(spark, folder), folder, statement, 3
    ):
        durations = exact["durations"]
        count = row["span_count"]
        assert count == len(durations)
        assert row["p50_ns"] <= row["p95_ns"] <= row["p99_ns"]
        for percent in PERCENTS:
            min_rank = max(math.floor((percent / 100 - 0.002) * count), 1)
            max_rank = min(math.ceil((percent / 100 + 0.002) * count) + 1, count)
            assert (
                durations[min_rank - 1]
                <= row[f"p{percent}_ns"]
                <= durations[max_rank - 1]
            )


def test_merged_sketches_are_within_relative_error(spark, folder):
    statement = """
        -- uses: requests
        SELECT service_name, seconds, time_bucket(to_seconds(seconds), arrival_ts),
            list_sort(list(greatest(duration, 0) / 1e6)) AS durations
        FROM (SELECT *, unnest([600, 3600]) AS seconds FROM requests) GROUP BY ALL
    """
    for row, exact in pair_with_exact_rows(
        estimates.latency_sketch_rollup(spark, folder), folder, statement, 3
    ):
        assert row["request_count"] == len(exact["durations"])
        for percent in PERCENTS:
            duration = exact["durations"][
                math.ceil(percent * row["request_count"] / 100) - 1
            ]
            assert (
                abs(row[f"p{percent}_ms"] - duration)
                <= (sketches.RELATIVE_ERROR + 1e-9) * duration
            )


def test_distinct_trace_counts_are_within_tolerance(spark, folder):
    statement = """
        -- uses: span_rows
        SELECT service_name, seconds, time_bucket(to_seconds(seconds), arrival_ts), count(*) AS spans,
            count(DISTINCT trace_id) AS traces, count(DISTINCT trace_id) FILTER (status_code = 2) AS failed
        FROM (SELECT *, unnest([300, 3600]) AS seconds FROM span_rows WHERE trace_id IS NOT NULL) GROUP BY ALL
    """
    for row, exact in pair_with_exact_rows(
        estimates.approx_distinct_traces(spark, folder), folder, statement, 3
    ):
        assert row["span_count"] == exact["spans"]
        assert is_close_count(row["trace_estimate"], exact["traces"])
        assert is_close_count(row["failed_trace_estimate"], exact["failed"])
        assert (row["failed_trace_estimate"] == 0) == (exact["failed"] == 0)


def test_hourly_rollup_deduplicates_traces_across_windows_at_high_cardinality(spark):
    spans = spark.range(600_000).select(
        timestamp_seconds(lit(T0.timestamp()) + col("id") / 200).alias("arrival_ts"),
        lit(None).cast("string").alias("service_name"),
        F.hex(col("id") % 200_000).alias("trace_id"),
        (col("id") % 4).alias("status_code"),
    )
    (row,) = records(
        sketches.estimate_distinct_traces(
            sketches.build_trace_sketches(spans, 300), [3_600]
        )
    )
    assert is_close_count(row["trace_estimate"], 200_000) and is_close_count(
        row["failed_trace_estimate"], 50_000
    )


def test_active_series_counts_are_within_tolerance(spark, folder):
    statement = """
        -- uses: named_samples
        SELECT metric_name, time_bucket(INTERVAL 5 MINUTE, arrival_ts) + to_minutes(later), count(*) AS written,
            count(DISTINCT series_key) AS series
        FROM (SELECT *, unnest([5, 10, 15, 20]) AS later FROM named_samples) GROUP BY ALL
    """
    for row, exact in pair_with_exact_rows(
        estimates.approx_active_series(spark, folder), folder, statement, 2
    ):
        assert row["row_count"] == exact["written"] and is_close_count(
            row["series_estimate"], exact["series"]
        )


def test_sampled_counts_are_within_five_standard_deviations(spark, folder):
    statement = """
        -- uses: requests
        SELECT service_name, sum(n)::BIGINT AS requests, sum(errors)::BIGINT AS errors,
            sum(if(has_error, 0, 9 * n * n))::BIGINT AS variance
        FROM (
            SELECT service_name, count(*) AS n, count(*) FILTER (is_error) AS errors,
                sum(errors) OVER (PARTITION BY trace_id) > 0 AS has_error
            FROM requests WHERE trace_id IS NOT NULL GROUP BY service_name, trace_id
        )
        GROUP BY ALL
    """
    for row, exact in pair_with_exact_rows(
        estimates.sampled_red_estimates(spark, folder), folder, statement, 1
    ):
        assert row["request_count"] == exact["requests"]
        assert row["error_count"] == row["error_estimate"] == exact["errors"]
        assert abs(row["request_estimate"] - exact["requests"]) <= 5 * math.sqrt(
            exact["variance"]
        )


@pytest.mark.parametrize("one_in", [1, 10])
def test_sampling_keeps_whole_traces_regardless_of_partitioning(spark, folder, one_in):
    spans = SPANS.read(spark, folder)
    span_counts = dict(
        collect_sorted(spans.filter("trace_id != ''").groupBy("trace_id").count())
    )

    def collect_sampled_traces(df):
        return collect_sorted(
            sampling.sample_traces(df, one_in).groupBy("trace_id", "weight").count()
        )

    sample = collect_sampled_traces(spans)
    assert sample == collect_sampled_traces(spans.repartition(3))
    assert all(count == span_counts[trace_id] for trace_id, _, count in sample)
    assert one_in > 1 or len(sample) == len(span_counts)
