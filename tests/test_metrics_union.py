"""The union of application and span metrics is partitioned by date without sorting the labeled samples."""

from __future__ import annotations

from datetime import date

import pytest

from spanmill.jobs import metrics_union
from tests.builders import SECOND, T0_NS, create_df, metric_message, span
from tests.support import physical_plan, collect_sorted

MIDNIGHT = 3_600
FIRST_DAY = date(2024, 1, 1)
SECOND_DAY = date(2024, 1, 2)
APP_CALLS = 'calls_total{instance="i",job="UNKNOWN"}'
SPAN_CALLS = (
    'calls_total{http_method="GET",job="cart",span_kind="SERVER",span_name="GET"}'
)


@pytest.fixture
def messages(spark):
    """Return duplicate metric messages with no service name and delta points before and after midnight."""
    points = [
        {"timeUnixNano": T0_NS + second * SECOND, "asInt": 2}
        for second in (MIDNIGHT - 5, MIDNIGHT + 5)
    ]
    calls = {
        "name": "calls",
        "sum": {"aggregationTemporality": 1, "isMonotonic": True, "dataPoints": points},
    }
    return create_df(
        spark,
        "metric_messages",
        [metric_message(i, calls, service=None) for i in range(2)],
    )


def test_samples_are_not_sorted_by_date_after_label_join(
    spark, messages, tmp_path, monkeypatch
):
    plans = {}
    original_write = metrics_union.replace_partitions

    def capture_plan_and_write(df, path, partition):
        plans[partition] = physical_plan(df.sortWithinPartitions(partition))
        return original_write(df, path, partition)

    monkeypatch.setattr(metrics_union, "replace_partitions", capture_plan_and_write)
    metrics_union.union_metrics(
        messages, create_df(spark, "spans", [span()]), str(tmp_path)
    )
    post_join_plan, join, _ = plans["sample_date"].partition("Join")
    assert join and "Sort [" not in post_join_plan


@pytest.mark.parametrize(
    "undated", [[], [span(9, arrival_ts=None)]], ids=["dated", "undated"]
)
def test_preserves_series_keys_and_totals_across_date_partitions(
    spark, messages, tmp_path, undated
):
    spans_df = create_df(
        spark,
        "spans",
        [
            span(0, 0),
            span(1, MIDNIGHT),
            span(1, MIDNIGHT),
            span(2, end_ns=None),
            *undated,
        ],
    )
    result_df = metrics_union.union_metrics(messages, spans_df, str(tmp_path))
    assert collect_sorted(
        result_df.filter("metric_name = 'calls_total'").select(
            "sample_date", "series_key", "sample_value"
        )
    ) == [
        *[(None, SPAN_CALLS, 1)] * len(undated),
        (FIRST_DAY, SPAN_CALLS, 1 + len(undated)),
        (FIRST_DAY, APP_CALLS, 2),
        (SECOND_DAY, SPAN_CALLS, 3 + len(undated)),
        (SECOND_DAY, APP_CALLS, 4),
    ]
    assert result_df.filter("series_key is null").isEmpty()


def test_empty_input_returns_empty_table(spark, tmp_path):
    result_df = metrics_union.union_metrics(
        create_df(spark, "metric_messages", []),
        create_df(spark, "spans", []),
        str(tmp_path),
    )
    assert result_df.isEmpty()
