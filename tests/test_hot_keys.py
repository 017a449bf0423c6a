"""Tests that operators that split hot keys match brute-force results, including on skew-specific code paths."""

from __future__ import annotations

import math
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql.functions import col, lit

from spanmill.operators.ancestry import find_top_ancestors
from spanmill.operators.ordering import as_of_join, slice_by_range, with_preceding_max
from spanmill.operators.pairing import pair_deliveries
from spanmill.operators.quantiles import compute_exact_percentiles
from spanmill.operators.trace_trees import compute_self_times
from spanmill.sources.tables import SPANS
from tests.builders import SECOND, T0_NS, timestamp_at
from tests.support import assert_matches_sql, collect_sorted

MAX_LONG = 2**63 - 1
DELIVERY_SCHEMA = """
    message_id bigint, span_position int, arrival_ts timestamp, trace_id string, span_id string, parent_span_id string,
    kind int, start_ns bigint, end_ns bigint, service_name string, status_code int
"""


def test_percentiles_are_exact_when_oversized_buckets_are_split(spark):
    rng = Random(1)
    groups = {
        "crowded": [10**12 + rng.randrange(10**9) for _ in range(3_000)],
        "ties": [7] * 500 + [-7] * 499,
        "extremes": [-MAX_LONG - 1, -1, 0, MAX_LONG - 1, MAX_LONG],
        "single": [0],
    }
    df = spark.createDataFrame(
        [(key, value) for key in groups for value in groups[key]],
        "key string, ns bigint",
    )
    percentiles = {"least": 0, "median": 50, "tail": 99, "greatest": 100}

    def brute_force_percentiles(values):
        return [
            sorted(values)[max(math.ceil(percent * len(values) / 100), 1) - 1]
            for percent in percentiles.values()
        ]

    assert collect_sorted(
        compute_exact_percentiles(df, ["key"], "ns", percentiles, max_sorted_values=10)
    ) == sorted(
        (key, len(values), *brute_force_percentiles(values))
        for key, values in groups.items()
    )


@pytest.mark.parametrize("max_spans_in_task", [5, 1_000], ids=["by joins", "in tasks"])
def test_ancestor_search_handles_roots_missing_parents_stop_conditions_and_cycles(
    spark, max_spans_in_task
):
    traces = {
        "deep": {span_id: span_id - 1 if span_id else None for span_id in range(70)},
        "looped": {0: 2, 1: 0, 2: 1, 3: 2, 4: 3, 5: 5, 6: 99, 7: 6, 50: 51, 51: 50},
        "small": {0: None, 1: 0},
    }
    stop_span_id = 50

    def brute_force_top_ancestor(parents, span_id):
        for steps in range(len(parents) + 1):
            if parents[span_id] not in parents or (steps and span_id == stop_span_id):
                return str(span_id), steps
            span_id = parents[span_id]
        return None, None

    rows = [
        (trace_id, span_id, parent)
        for trace_id, parents in traces.items()
        for span_id, parent in parents.items()
    ]
    spans = spark.createDataFrame(
        rows, "trace_id string, span_id string, parent_span_id string"
    )
    ancestors = find_top_ancestors(
        spans, ["span_id"], col("span_id") == str(stop_span_id), max_spans_in_task
    )
    assert collect_sorted(
        ancestors.select(
            "trace_id", "span_id", col("top.span_id").alias("top"), "steps"
        )
    ) == sorted(
        (trace_id, str(span_id), *brute_force_top_ancestor(traces[trace_id], span_id))
        for trace_id, span_id, _ in rows
    )


def test_self_time_matches_sql_when_child_count_exceeds_task_limit(spark, odd_dir):
    assert_matches_sql(
        compute_self_times(SPANS.read(spark, odd_dir), max_children_in_task=1),
        "operation_self_time",
        odd_dir,
    )


def test_range_slicing_splits_hot_key_evenly_and_preserves_order(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    values = [index + Random(index).randrange(300) for index in range(2_000)]
    df = spark.createDataFrame(
        [("hot", *row) for row in enumerate(values)],
        "key string, number int, value int",
    )
    sliced_df = slice_by_range(df.repartition(3), ["key"], ["number"], slice_rows=100)
    assert (
        max(size for _, size in collect_sorted(sliced_df.groupBy("slice").count()))
        == 100
    )
    result_df = with_preceding_max(
        sliced_df, ["key"], ["number"], col("slice"), col("value"), "greatest"
    )
    assert collect_sorted(result_df.select("number", "greatest")) == list(
        enumerate([None, *accumulate(values[:-1], max)])
    )


def test_as_of_join_finds_the_latest_row_within_the_tolerance(spark):
    right_times = Random(2).sample(range(-100, 100), 15)
    left_df = spark.range(-100, 100).select(
        lit("hot").alias("key"), col("id").alias("time")
    )
    joined_df = as_of_join(
        left_df,
        left_df.filter(col("time").isin(right_times)),
        ["key"],
        "time",
        tolerance=7,
    )
    assert collect_sorted(
        joined_df.select("time", col("match.time").alias("matched"))
    ) == [
        (
            time,
            max(
                (right for right in right_times if 0 <= time - right <= 7), default=None
            ),
        )
        for time in range(-100, 100)
    ]


def test_pairs_each_child_delivery_with_earliest_parent_within_arrival_and_start_tolerances(
    spark,
):
    rng = Random(3)
    start_time_generators = {
        "copies": lambda: T0_NS,
        "scattered": lambda: T0_NS + rng.randrange(900 * SECOND),
        "borders": lambda: rng.randrange(-5, 5) * 30 * SECOND + rng.randrange(-1, 2),
        "extremes": lambda: rng.choice(
            [-MAX_LONG - 1, -MAX_LONG, MAX_LONG - 31 * SECOND, MAX_LONG]
        ),
    }

    def generate_deliveries(first_id):
        join_keys = rng.choices(list(start_time_generators), k=200)
        return [
            (
                rng.randrange(20) * 150 + rng.choice([0, 1e-6]),
                first_id + index,
                key,
                start_time_generators[key](),
            )
            for index, key in enumerate(join_keys)
        ]

    def find_first_parent_id(arrival, _, join_key, start_ns):
        candidates = [
            parent
            for parent in parents
            if parent[2] == join_key
            and abs(timestamp_at(parent[0]) - timestamp_at(arrival)).total_seconds()
            <= 300
            if abs(parent[3] - start_ns) <= 30 * SECOND
        ]
        return min(candidates)[1] if candidates else None

    parents = generate_deliveries(0)
    children = generate_deliveries(1_000)
    rows = [
        (
            message_id,
            0,
            timestamp_at(arrival),
            "t",
            join_key,
            join_key,
            kind,
            start_ns,
            start_ns,
            "cart",
            0,
        )
        for kind, deliveries in ((3, parents), (2, children))
        for arrival, message_id, join_key, start_ns in deliveries
    ]
    spans = spark.createDataFrame(rows, DELIVERY_SCHEMA)
    paired_df = pair_deliveries(spans, spans).select(
        "child.message_id", col("parent.message_id").alias("parent")
    )
    expected = [
        (child[1], parent_id)
        for child in children
        if (parent_id := find_first_parent_id(*child)) is not None
    ]
    assert 0 < len(expected) < len(children)
    assert collect_sorted(paired_df) == expected
