"""Tests that injected clock offsets are estimated and removed from span timestamps."""

from __future__ import annotations

from random import Random

from spanmill.models.clock_offsets import ClockModel
from spanmill.plans.traces import clock_correction_job
from tests.builders import MS, SECOND, T0_NS, attributes, create_df, span
from tests.support import data_dir, records, collect_sorted

OFFSETS = {
    "a": 0,
    "b": 0,
    "c": 0,
    "ahead": 90 * SECOND,
    "behind": -5 * SECOND,
    "far": 7 * SECOND,
    "alone": 0,
}
CALLS = (
    [("a", "b")] * 9
    + [("b", "c")] * 9
    + [("a", "ahead"), ("behind", "c"), ("ahead", "far")] * 3
)


def append_skewed_span(
    rows: list[dict], instance: str, start_ns: int, duration_ns: int, **fields
) -> None:
    start_ns += OFFSETS[instance]
    fields |= {
        "resource_attributes": attributes(("service.instance.id", instance)),
        "span_events": [{"time_ns": start_ns}],
    }
    rows.append(span(len(rows), 0, duration_ns, start_ns=start_ns, **fields))


def test_estimates_and_corrects_injected_offsets(spark):
    rows = [span(0)]
    append_skewed_span(rows, "alone", T0_NS, MS)
    for caller, callee in CALLS:
        append_skewed_span(rows, caller, T0_NS, 10 * MS, kind=3)
        append_skewed_span(
            rows, callee, T0_NS + MS, 8 * MS, parent_span_id=rows[-1]["span_id"]
        )
    rows += rows[:9]
    Random(1).shuffle(rows)

    spans = create_df(spark, "spans", rows)
    model = ClockModel(spans)
    report = records(model.report())
    assert {row["instance_id"]: row["offset_ns"] for row in report} == OFFSETS
    assert [
        sum(row[name] for row in report)
        for name in ("pair_count", "skewed_before", "skewed_after")
    ] == [54, 18, 0]
    times = collect_sorted(
        model.correct(spans).selectExpr("start_ns", "get(span_events, 0).time_ns")
    )
    assert (len(times), set(times)) == (
        len(rows),
        {(T0_NS, None), (T0_NS, T0_NS), (T0_NS + MS, T0_NS + MS)},
    )


def test_offset_estimation_iterations_do_not_broadcast(spark, loop_plans):
    rows = []
    for caller, callee in CALLS:
        append_skewed_span(rows, caller, T0_NS, 10 * MS, kind=3)
        append_skewed_span(
            rows, callee, T0_NS + MS, 8 * MS, parent_span_id=rows[-1]["span_id"]
        )
    ClockModel(create_df(spark, "spans", rows))
    assert len(loop_plans) > 4 and not any("Broadcast" in plan for plan in loop_plans)


def test_correction_reduces_clock_skew_with_small_offsets_for_most_spans(spark):
    report = clock_correction_job(spark, data_dir("sf0.01")).toArrow().to_pandas()
    assert 0 <= 10 * report.skewed_after.sum() < report.skewed_before.sum()
    assert (
        report.span_count[report.offset_ns.abs() < 50 * MS].sum()
        >= 0.95 * report.span_count.sum()
    )
