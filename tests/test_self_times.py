"""Self time is computed in one pass over deduplicated spans, regardless of trace tree structure."""

from __future__ import annotations

import pytest

from spanmill.operators.trace_trees import compute_self_times
from tests.builders import create_df, span
from tests.support import physical_plan, collect_sorted


def test_self_times_use_single_scan_and_no_join(spark):
    plan = physical_plan(
        compute_self_times(
            create_df(spark, "spans", [span(0), span(1, parent_span_id="s0")])
        )
    )
    assert (plan.count("FileScan"), plan.count("Exchange"), plan.count("Sort [")) == (
        1,
        2,
        1,
    )
    assert "Join" not in plan


@pytest.mark.parametrize(
    "max_children_in_task", [2, 1_000], ids=["in slices", "in one task"]
)
def test_self_times_handle_parent_child_edge_cases(spark, max_children_in_task):
    def make_timed_span(
        record_id, name, start_ns, end_ns, parent_span_id=None, **fields
    ):
        return span(
            record_id,
            span_name=name,
            start_ns=start_ns,
            end_ns=end_ns,
            parent_span_id=parent_span_id,
            **fields,
        )

    child_intervals = [
        (50, 110),
        (120, 140),
        (120, 130),
        (135, 150),
        (170, 160),
        (165, 165),
        (190, 300),
        (250, 260),
    ]
    rows = [
        make_timed_span(0, "root", 100, 200, service_name=None),
        *(
            make_timed_span(i, "child", *interval, "s0")
            for i, interval in enumerate(child_intervals, 1)
        ),
        make_timed_span(10, "grandchild", 60, 70, "s1"),
        make_timed_span(11, "later copy", 100, 200, "s0", span_id="s1"),
        make_timed_span(12, "no span id", 100, 200, "s0", span_id=None),
        make_timed_span(13, "no trace id", 100, 200, "s0", trace_id=None),
        make_timed_span(14, "no end", 100, None, "s0"),
        make_timed_span(15, "other trace", 100, 200, "s0", trace_id="u"),
        make_timed_span(16, "own parent", 0, 7, "s16"),
        make_timed_span(17, "backwards", 9, 3, ""),
        make_timed_span(18, "under backwards", 0, 10, "s17"),
        make_timed_span(19, "endless orphan", -(2**63), 2**63 - 1, "gone"),
    ]
    self_times_df = compute_self_times(
        create_df(spark, "spans", rows + rows[:3]), max_children_in_task
    )
    assert collect_sorted(self_times_df.drop("span_kind")) == [
        ("UNKNOWN", "root", 1, 100, 50, 50),
        ("cart", "backwards", 1, 0, 0, 0),
        ("cart", "child", 8, 225, 215, 110),
        ("cart", "endless orphan", 1, *[2**63 - 1] * 3),
        ("cart", "grandchild", 1, 10, 10, 10),
        ("cart", "other trace", 1, 100, 100, 100),
        ("cart", "own parent", 1, 7, 7, 7),
        ("cart", "under backwards", 1, 10, 10, 10),
    ]


def test_empty_input_returns_empty_result(spark):
    assert compute_self_times(create_df(spark, "spans", [])).isEmpty()
