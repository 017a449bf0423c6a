"""Physical plan checks for performance at scale: a single parse, few shuffles, pruned scans and no Python UDFs."""

from __future__ import annotations

import re

import pytest

from spanmill.models.failure_chance import build_request_features
from spanmill.operators.metric_decoding import triage_metric_messages
from spanmill.operators.trace_decoding import triage_messages
from spanmill.operators.trace_encoding import encode_bounded_messages, encode_messages
from spanmill.plans import requests, span_metrics, store
from spanmill.sources.streams import INPUT_PARTITIONS
from spanmill.sources.tables import METRIC_MESSAGES, SPANS, TRACE_MESSAGES
from tests.support import physical_plan


@pytest.fixture(autouse=True)
def whole_plans(settings):
    settings(
        {
            "spark.sql.maxMetadataStringLength": "10000",
            "spark.sql.debug.maxToStringFields": "100",
        }
    )


@pytest.mark.parametrize(
    ("table", "triage"),
    [(TRACE_MESSAGES, triage_messages), (METRIC_MESSAGES, triage_metric_messages)],
)
def test_messages_are_parsed_once_and_not_shuffled(spark, odd_dir, table, triage):
    plan = physical_plan(triage(table.read(spark, odd_dir)))
    assert plan.count("from_json(") == 1
    assert not re.search("Exchange|Python|Arrow", plan)


def test_request_summary_parses_only_required_fields(spark, odd_dir):
    plan = physical_plan(requests.red_summary(spark, odd_dir))
    assert (plan.count("from_json("), plan.count("Exchange")) == (1, 1)
    assert "traceId" not in plan and "partial_count" in plan


@pytest.mark.parametrize(
    "query",
    [
        span_metrics.span_call_counts,
        span_metrics.latency_histogram,
        span_metrics.histogram_exemplars,
        span_metrics.red_connector_reconciliation,
    ],
)
def test_span_metrics_partially_aggregate_before_single_shuffle(spark, odd_dir, query):
    plan = physical_plan(query(spark, odd_dir))
    assert plan.count("Exchange") == 1 and "partial_" in plan.partition("Exchange")[2]
    assert "IsNotNull(start_ns)" in plan and "span_events" not in plan


def test_nested_message_encoding_uses_single_shuffle(spark, odd_dir):
    assert (
        physical_plan(encode_messages(SPANS.read(spark, odd_dir))).count("Exchange")
        == 1
    )


def test_bounded_encoding_does_not_aggregate_or_sort_before_single_shuffle(
    spark, odd_dir
):
    plan = physical_plan(encode_bounded_messages(SPANS.read(spark, odd_dir)))
    assert plan.count("Exchange") == 1 and not re.search(
        "Aggregate|Sort", plan.partition("Exchange")[2]
    )


def test_request_features_drop_attributes_before_deduplication_sort(spark, odd_dir):
    post_sort_plan, _, pre_sort_plan = physical_plan(
        build_request_features(SPANS.read(spark, odd_dir))
    ).rpartition("Sort [")
    assert "partial_min_by" in post_sort_plan and "attributes" not in post_sort_plan
    assert "http.route" in pre_sort_plan


def test_dashboard_query_pushes_down_metric_name_filter(spark, odd_dir):
    assert "EqualTo(metric_name,calls_total)" in physical_plan(
        store.stored_error_ratio(spark, odd_dir)
    )


def test_input_is_repartitioned_when_configured(spark, odd_dir):
    spark.conf.set(INPUT_PARTITIONS, 5)
    try:
        assert TRACE_MESSAGES.read(spark, odd_dir).rdd.getNumPartitions() == 5
    finally:
        spark.conf.unset(INPUT_PARTITIONS)


def test_series_are_selected_before_samples_are_shuffled(spark, odd_dir):
    pre_shuffle_plan = physical_plan(store.select_series(spark, odd_dir)).partition(
        "Exchange hashpartitioning"
    )[2]
    assert (
        "Join" in pre_shuffle_plan
        and "GreaterThanOrEqual(timestamp_ms" in pre_shuffle_plan
    )
