"""Tests for decoding, validating and encoding trace messages. The corrupted payloads are synthetic test data."""

from __future__ import annotations

import json
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, spark_partition_id

from spanmill.jobs.request_metrics import export_traces
from spanmill.operators.strict_schema import find_schema_violations
from spanmill.operators.trace_decoding import (
    get_accepted_spans,
    decode_spans,
    get_rejected_records,
    triage_messages,
)
from spanmill.operators.trace_encoding import encode_bounded_messages
from spanmill.plans.messages import trace_export_job
from spanmill.sinks.topics import FolderTopic
from spanmill.sources.tables import SPANS
from tests.builders import (
    T0_NS,
    attributes,
    create_df,
    json_attributes,
    json_span,
    message,
    span,
    trace_payload,
)
from tests.support import records, collect_sorted

STATUS = "http.response.status_code"


def messages(spark, *payloads):
    return create_df(
        spark,
        "trace_messages",
        [message(i, 0, payload) for i, payload in enumerate(payloads)],
    )


def test_malformed_payloads_are_rejected_and_preserved_verbatim(spark):
    valid_json = json.dumps(trace_payload(json_span()))
    payloads = [
        None,
        "",
        "null",
        f"[{valid_json}]",
        valid_json[:-1],
        f"{valid_json} x",
        valid_json * 2,
        valid_json.replace('"', "'"),
    ]
    payloads += [
        '{"resourceSpans": "none"}',
        json.dumps(trace_payload(json_span(events=[{"attributes": {}}]))),
    ]
    payloads += [
        '{}],"x":[1',
        '{}],"items":[{},{}',
        "{},{}]} x",
        f"{valid_json},{valid_json}",
    ]
    triaged_df = triage_messages(messages(spark, *payloads))
    assert get_accepted_spans(triaged_df).isEmpty()
    assert collect_sorted(get_rejected_records(triaged_df).drop("arrival_ts")) == [
        (message_id, "bad_json", [-1], payload)
        for message_id, payload in enumerate(payloads)
    ]


def test_missing_and_empty_lists_are_not_errors(spark):
    payloads = [
        {},
        {"resourceSpans": []},
        {"resourceSpans": [{}, None]},
        {"resourceSpans": [{"scopeSpans": [{}]}]},
    ]
    assert triage_messages(messages(spark, *payloads, trace_payload())).isEmpty()


def test_decoding_applies_defaults_and_uses_first_duplicate_key(spark):
    cases = [
        (trace_payload(json_span(), service=None), ("UNKNOWN", 2, "200")),
        (trace_payload(json_span(), service=7), ("UNKNOWN", 2, "200")),
        (trace_payload(json_span(kind=None)), ("cart", 0, "200")),
        (trace_payload(json_span(kind="9", status="503")), ("cart", 9, "503")),
        (trace_payload(json_span(attributes=None)), ("cart", 2, "")),
        (trace_payload(json_span(status=200.0)), ("cart", 2, "")),
        (
            trace_payload(
                json_span(attributes=json_attributes(("http.status_code", 200)))
            ),
            ("cart", 2, ""),
        ),
        (
            trace_payload(
                json_span(attributes=json_attributes((STATUS, 201), (STATUS, 500)))
            ),
            ("cart", 2, "201"),
        ),
        (
            trace_payload(
                json_span(attributes=json_attributes((STATUS, None), (STATUS, 500)))
            ),
            ("cart", 2, ""),
        ),
    ]
    spans_df = decode_spans(messages(spark, *(payload for payload, _ in cases)))
    decoded_rows = collect_sorted(
        spans_df.select("message_id", "service_name", "kind", "http_status")
    )
    assert [row[1:] for row in decoded_rows] == [expected for _, expected in cases]


def test_invalid_spans_are_rejected_with_positions_and_valid_spans_are_accepted(spark):
    spans = [
        json_span(endTimeUnixNano="x"),
        json_span(),
        json_span("SPAN_KIND_SERVER"),
        json_span("x", start_ns=2**63),
    ]
    payload = {"resourceSpans": trace_payload(*spans)["resourceSpans"] * 2}
    triaged_df = triage_messages(messages(spark, payload))
    assert collect_sorted(
        get_accepted_spans(triaged_df).select("span_position", "start_ns")
    ) == [(1, T0_NS), (5, T0_NS)]
    rejected_df = get_rejected_records(triaged_df).select("reason", "span_positions")
    assert collect_sorted(rejected_df) == [
        ("bad_kind", [2, 6]),
        ("bad_time", [0, 3, 4, 7]),
    ]


def test_fail_on_fault_raises_with_reason_and_location(spark):
    valid_payload = trace_payload(json_span())
    invalid_payload = trace_payload(json_span(), json_span("server"))
    assert (
        triage_messages(messages(spark, valid_payload), fail_on_fault=True).count() == 1
    )
    with pytest.raises(Exception, match="bad_kind in message 1 at span 1"):
        get_accepted_spans(
            triage_messages(
                messages(spark, valid_payload, invalid_payload), fail_on_fault=True
            )
        ).collect()


def test_strict_schema_validation_reports_all_violations(spark):
    bool_attribute_span = json_span(3, attributes=json_attributes(("cached", True)))
    payloads = [
        trace_payload(
            json_span(),
            json_span(3, attributes=None, endTimeUnixNano=None),
            service=None,
        ),
        "{cut",
        {"resourceSpans": [{}]},
        trace_payload(bool_attribute_span, service=7),
        trace_payload(json_span(None), json_span(status="200", endTimeUnixNano=None)),
    ]
    assert collect_sorted(find_schema_violations(messages(spark, *payloads))) == [
        (1, "bad_json"),
        (2, "missing_list"),
        (3, "bad_resource"),
        (3, "foreign_field"),
        (4, "bad_kind"),
        (4, "bad_status"),
        (4, "bad_time"),
    ]


def without_nulls(**fields):
    return {name: value for name, value in fields.items() if value is not None}


def to_optional_string(number):
    return None if number is None else str(number)


def expected_attributes(entries):
    def encode_value(typed_value):
        double_value = typed_value.get("double_value")
        return without_nulls(
            stringValue=typed_value.get("string_value"),
            intValue=to_optional_string(typed_value.get("int_value")),
            doubleValue="NaN" if double_value != double_value else double_value,
            boolValue=typed_value.get("bool_value"),
        )

    valid_entries = entries and [
        entry for entry in entries if entry and entry["key"] is not None
    ]
    return valid_entries and [
        without_nulls(
            key=entry["key"], value=entry["value"] and encode_value(entry["value"])
        )
        for entry in valid_entries
    ]


def expected_entry(row):
    service_attributes = (
        []
        if row["service_name"] is None
        else attributes(("service.name", row["service_name"]))
    )
    events = row["span_events"] and [
        without_nulls(
            name=event["name"], attributes=expected_attributes(event.get("attributes"))
        )
        for event in row["span_events"]
        if event
    ]
    encoded_span = without_nulls(
        traceId=row["trace_id"],
        spanId=row["span_id"],
        parentSpanId=row["parent_span_id"],
        name=row["span_name"],
        kind=row["kind"],
        startTimeUnixNano=to_optional_string(row["start_ns"]),
        endTimeUnixNano=to_optional_string(row["end_ns"]),
        attributes=expected_attributes(row["attributes"]),
        events=events,
        status={"code": row["status_code"]},
    )
    resource = {
        "attributes": expected_attributes(
            [*service_attributes, *(row["resource_attributes"] or ())]
        )
    }
    return resource, without_nulls(name=row["scope_name"]), encoded_span


def test_independent_parser_finds_every_exported_span(spark, odd_rows, odd_dir):
    def serialize(*parts):
        return tuple(json.dumps(part, sort_keys=True) for part in parts)

    rows_by_export_id = defaultdict(list)
    for row in odd_rows["spans"]:
        rows_by_export_id[row["export_id"]].append(row)
    exported_records = trace_export_job(spark, odd_dir).toArrow().to_pylist()
    assert sorted(record["export_id"] for record in exported_records) == sorted(
        rows_by_export_id
    )
    for record in exported_records:
        rows = rows_by_export_id[record["export_id"]]
        expected = Counter(serialize(*expected_entry(row)) for row in rows)
        resources = json.loads(record["payload"])["resourceSpans"]
        scopes = [
            (entry["resource"], scope)
            for entry in resources
            for scope in entry["scopeSpans"]
        ]
        actual = Counter(
            serialize(resource, scope["scope"], parsed_span)
            for resource, scope in scopes
            for parsed_span in scope["spans"]
        )
        assert actual == expected
        assert (
            record["resource_count"]
            == len(resources)
            == len({entry[:1] for entry in expected})
        )
        assert (
            record["scope_count"]
            == len(scopes)
            == len({entry[:2] for entry in expected})
        )
        assert (record["span_count"], record["arrival_ts"]) == (
            len(rows),
            min(row["arrival_ts"] for row in rows),
        )
        assert "\n" not in record["payload"]


def test_encode_decode_round_trip_preserves_spans(spark):
    span_attributes = attributes(
        ("text", 'a "b"\n\\ü🔥'),
        ("text", 2**63 - 1),
        ("flag", False),
        ("load", 0.1),
        ("none", None),
    )
    row = span(
        attributes=span_attributes,
        span_events=[
            {"time_ns": T0_NS + 1, "name": "retry", "attributes": span_attributes}
        ],
    )
    spans_df = create_df(
        spark, "spans", [row, row, span(1, 5, scope_name="app", span_events=[])]
    )
    common_columns = spans_df.drop(
        "record_id", "export_id", "resource_attributes"
    ).columns
    decoded_df = decode_spans(encode_bounded_messages(spans_df))
    assert records(decoded_df.select(*common_columns).orderBy("span_id")) == records(
        spans_df.select(*common_columns).orderBy("span_id")
    )


def test_large_export_of_duplicate_spans_is_split(spark):
    encoded_df = encode_bounded_messages(
        create_df(spark, "spans", [span(0)] * 900 + [span(1, export_id=1)]),
        max_spans=100,
    )
    span_counts = [
        count
        for _, count in collect_sorted(encoded_df.select("message_id", "span_count"))
    ]
    assert sum(span_counts) == 901 and max(span_counts) <= 100


@pytest.mark.parametrize("record_id", [0, None])
def test_export_with_skewed_duplicate_counts_is_split(spark, record_id):
    rows = [span(record_id)] * 250 + [span(1)] * 3 + [span(2)]
    encoded_df = encode_bounded_messages(create_df(spark, "spans", rows), max_spans=100)
    assert collect_sorted(encoded_df.select("span_count")) == [
        (4,),
        (50,),
        (100,),
        (100,),
    ]


def test_split_messages_are_deterministic_and_bounded_in_bytes(spark):
    rows = [span(i // 2, span_name="x" * 20 * (i // 2)) for i in range(100)]
    input_dfs = (
        create_df(spark, "spans", rows),
        create_df(spark, "spans", rows[::-1]).repartition(3),
    )
    first_result, second_result = (
        collect_sorted(encode_bounded_messages(df, max_bytes=10_000))
        for df in input_dfs
    )
    assert first_result == second_result
    assert (
        sum(row[-2] for row in first_result) == 100
        and max(len(row[-1]) for row in first_result) < 10_000 + 1_400
    )


def test_encoding_parallelism_scales_with_span_count(spark):
    spans_df = create_df(
        spark, "spans", [span(i, export_id=i // 2) for i in range(4_000)]
    )
    encoded_df = encode_bounded_messages(spans_df, spans_per_task=200)
    assert (
        max(
            row[-1]
            for row in collect_sorted(
                encoded_df.groupBy(spark_partition_id()).sum("span_count")
            )
        )
        < 300
    )
    assert collect_sorted(encoded_df) == collect_sorted(
        encode_bounded_messages(spans_df)
    )


def test_export_to_topic_is_idempotent(spark, odd_rows, odd_dir, tmp_path):
    topic = FolderTopic(f"{tmp_path}/topic")
    for _ in range(2):
        export_traces(SPANS.read(spark, odd_dir), topic)
    published_df = topic.source().read(spark)
    totals_df = published_df.agg(
        F.sum("span_count"),
        F.count("*") - count_distinct("topic_partition", "log_offset"),
    )
    assert collect_sorted(totals_df) == [(len(odd_rows["spans"]), 0)]
