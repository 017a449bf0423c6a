"""Small random tables with many ties, boundary values, duplicates, cycles and malformed values.

All data, including the corrupted payloads, is synthetic.
"""

from __future__ import annotations

import json
from random import Random

from tests.builders import (
    MS,
    SECOND,
    T0_MS,
    T0_NS,
    timestamp_at,
    attributes,
    exception_event,
    json_attributes,
    json_span,
    message,
    metric_message,
    span,
    trace_payload,
)

SERVICES = ["cart"] * 4 + ["Cart", "pay", "pay ", "zählung", "", "UNKNOWN", None]
STATUSES = [
    200,
    200,
    404,
    499,
    500,
    503,
    "503",
    "0500",
    "5x",
    "",
    "9" * 30,
    500.0,
    True,
    None,
]
DURATIONS = [
    -5,
    0,
    100_000,
    100_001,
    MS,
    3 * MS,
    6 * MS,
    7 * MS,
    40 * MS,
    250 * MS,
    250 * MS + 1,
    9 * SECOND,
]
SPECIAL_CHARACTER_TEXT = 'a "b"\\\n🔥'
BAD_PAYLOADS = [
    None,
    "",
    "null",
    "[]",
    "[{}]",
    "{bad",
    "{} x",
    "{}{}",
    "{'a': 1}",
    "7",
    "{}",
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    return {
        "spans": _generate_spans(rng),
        "trace_messages": _generate_trace_messages(rng),
        "metric_messages": _generate_metric_messages(rng),
        "metric_samples": _generate_metric_samples(rng),
        "series_selectors": _generate_selectors(),
    }


def _random_arrival(rng: Random) -> float:
    """Return a bursty arrival time in seconds. Gaps often equal a job's time limit or miss it by a microsecond."""
    burst_start = rng.choice(
        [0, 300, 615, 1_200, 1_500, 2_400, 3_300, 3_600, 3_900, 5_400, 6_600]
    )
    return (
        burst_start
        + rng.choice([0, 0, 15, 30, 60, 60, 120])
        + rng.choice([0, 0, 0, 1e-6, -1e-6])
    )


def _random_span_ids(rng: Random) -> tuple[int, dict]:
    trace_index = rng.randrange(14)
    span_index = rng.randrange(22)
    parent_index = rng.choice(
        [span_index - 1] * 5 + [span_index // 2, rng.randrange(24)]
    )
    return trace_index, {
        "trace_id": rng.choice([f"t{trace_index}"] * 20 + ["", None]),
        "span_id": rng.choice([f"s{span_index}"] * 20 + ["", None]),
        "parent_span_id": rng.choice(
            [f"s{parent_index}"] * (14 if span_index else 0) + ["", None]
        ),
        "kind": rng.choice(
            [[2, 3, 2, 1, 4, 5, 3][span_index % 7]] * 12 + [0, 2, 3, 9, -1]
        ),
    }


def _random_pairs(rng: Random, values_by_key: dict[str | None, list]) -> list[tuple]:
    """Return a few key-value pairs in random order, possibly with duplicate keys."""
    keys = rng.choices(list(values_by_key), k=rng.randrange(2 * len(values_by_key)))
    return [(key, rng.choice(values_by_key[key])) for key in keys]


def _inject_nulls(rng: Random, items: list) -> list | None:
    return rng.choice([items] * 8 + [[None, *items], None])


def _generate_spans(rng: Random) -> list[dict]:
    span_attribute_values = {
        "http.response.status_code": STATUSES,
        "http.status_code": STATUSES,
        "http.method": ["POST", "", None, 1.5],
        "peer.service": ["db", 7, False, SPECIAL_CHARACTER_TEXT],
        "load": [0.0, -0.0, 0.5, float("nan")],
        None: ["keyless"],
    }
    resource_attribute_values = {
        "service.version": ["1.9", "1.10", 2, None],
        "service.instance.id": ["a", "b", ""],
        "http.method": ["PUT", None],
    }
    rows = []
    for record_id in range(900):
        trace_index, span_ids = _random_span_ids(rng)
        messages = [
            None,
            "",
            "gone",
            "Gone ",
            SPECIAL_CHARACTER_TEXT,
            f"row {rng.randrange(30)}",
        ]
        events = [
            exception_event(rng.choice(["E", "F", None]), rng.choice(messages))
            for _ in range(rng.randrange(3))
        ]
        row = span(
            record_id,
            _random_arrival(rng),
            rng.choice(DURATIONS),
            export_id=rng.randrange(120),
            service_name=rng.choice(
                [*SERVICES, f"own-{span_ids['span_id']}"]
                if trace_index % 2
                else SERVICES[:5]
            ),
            scope_name=rng.choice(["app", "", None]),
            span_name=rng.choice(["GET", "GET", "get", ""]),
            start_ns=T0_NS
            + trace_index * 500 * SECOND
            + rng.choice([0, 0, MS, 2 * MS, 30 * SECOND, 30 * SECOND + 1]),
            status_code=rng.choice([0, 1, 2, 2]),
            attributes=_inject_nulls(
                rng, attributes(*_random_pairs(rng, span_attribute_values))
            ),
            resource_attributes=_inject_nulls(
                rng, attributes(*_random_pairs(rng, resource_attribute_values))
            ),
            span_events=_inject_nulls(
                rng, [*events, *rng.choice([[], [], [{"name": "retry"}]])]
            ),
            **span_ids,
        )
        row |= rng.choice(
            [{}] * 25
            + [{"start_ns": None}, {"end_ns": None}, {"start_ns": -1_001, "end_ns": -1}]
        )
        rows += [row] * rng.choice([1, 1, 1, 1, 2])
    rng.shuffle(rows)
    return rows


def _generate_trace_messages(rng: Random) -> list[dict]:
    span_edge_cases = [
        {"kind": "SPAN_KIND_SERVER"},
        {"kind": None},
        {"kind": "2"},
        {"kind": 2.5},
        {"kind": 2**31},
        {"endTimeUnixNano": None},
        {"endTimeUnixNano": str(2**63), "kind": "x"},
        {"startTimeUnixNano": " 5"},
        {"startTimeUnixNano": -1_001, "endTimeUnixNano": -1},
        {"attributes": None},
        {
            "attributes": [
                None,
                *json_attributes(
                    *(("http.response.status_code", code) for code in (None, 500))
                ),
            ]
        },
        {
            "attributes": [
                {"key": "x", "value": {"stringValue": "y", "boolValue": None}}
            ]
        },
        {"status": {"code": "STATUS_CODE_ERROR"}, "name": None},
        {"events": [None, {"name": "retry"}], "links": 3},
        {"events": {}},
    ]
    resource_edge_cases = [
        {"resource": None},
        {"resource": {"dropped": 1}},
        {"scopeSpans": None},
        {"scopeSpans": [None, {}]},
    ]

    def generate_span(arrival: float) -> dict:
        trace_index, span_ids = _random_span_ids(rng)
        arrival_ns = T0_NS + int(arrival + 0.5) * SECOND
        start_times = [
            T0_NS + trace_index * 500 * SECOND + gap
            for gap in (0, 0, MS, 30 * SECOND, 30 * SECOND + 1)
        ]
        start_times += [arrival_ns + gap * SECOND for gap in (-30, -15, 0, 60, 75)]
        return json_span(
            span_ids["kind"],
            rng.choice(STATUSES),
            rng.choice(DURATIONS),
            rng.choice(start_times),
            traceId=span_ids["trace_id"],
            spanId=span_ids["span_id"],
            parentSpanId=span_ids["parent_span_id"],
            name=rng.choice(["GET", SPECIAL_CHARACTER_TEXT]),
        ) | {
            "status": {"code": rng.choice([0, 2, "2"])},
            **rng.choice([{}] * 130 + span_edge_cases),
        }

    rows = []
    for message_id in rng.sample(range(1_000), 420):
        arrival, resources = _random_arrival(rng), []
        for _ in range(rng.randrange(1, 3)):
            spans = [generate_span(arrival) for _ in range(rng.randrange(7))]
            nullable_spans = _inject_nulls(rng, spans) or ()
            (resource,) = trace_payload(
                *nullable_spans, service=rng.choice([*SERVICES, 7])
            ).values()
            resources.append(resource[0] | rng.choice([{}] * 60 + resource_edge_cases))
        payload = json.dumps(
            {"resourceSpans": resources}, indent=rng.choice([None] * 9 + [1])
        )
        payload = rng.choice(
            [payload] * 200 + [payload[:-3], '{"resourceSpans": "none"}', *BAD_PAYLOADS]
        )
        partition = rng.randrange(4 if arrival > 6_000 else 3)
        rows.append(
            message(message_id, arrival, payload, partition)
            | {"log_offset": int(arrival) + message_id}
        )
    return rows


def _generate_metric_messages(rng: Random) -> list[dict]:
    point_attribute_sets = [
        [],
        [],
        [("a.b", "1"), ("a-b", 2), ("a.b", "3")],
        [("job", "x"), ("le", True), ("e", "")],
        [("q", SPECIAL_CHARACTER_TEXT)],
    ]
    number_edge_cases = [
        {"asInt": None},
        {"asInt": None, "asDouble": "NaN"},
        {"timeUnixNano": "soon"},
        {"asInt": 4},
    ]
    histogram_edge_cases = [
        {"explicitBounds": [2, 1]},
        {"explicitBounds": [1, 1]},
        {"explicitBounds": [1, "Infinity"]},
        {"bucketCounts": ["1", "2"]},
        {"bucketCounts": [1, 2, 0.5]},
        {"explicitBounds": None, "bucketCounts": [4]},
        {"explicitBounds": ["1e-7", 1e9]},
        {"sum": "NaN"},
        {"startTimeUnixNano": None},
    ]

    def generate_point(is_histogram: bool) -> dict:
        time_ms = rng.randrange(9) * 300_000 + rng.choice([0, 0, 1, 100_000])
        common = {
            "attributes": json_attributes(*rng.choice(point_attribute_sets)),
            "startTimeUnixNano": str(T0_NS),
            "timeUnixNano": str(T0_NS + time_ms * MS + rng.randrange(2)),
        }
        if is_histogram:
            counts = [str(time_ms // 100_000 + rng.randrange(3)) for _ in range(3)]
            values = {"sum": 2.5, "explicitBounds": [0.005, 10], "bucketCounts": counts}
        else:
            values = rng.choice(
                [
                    {"asInt": str(rng.randrange(-3, 9))},
                    {"asDouble": rng.randrange(20) / 4},
                ]
            )
        return (
            common
            | values
            | rng.choice(
                [{}] * 30
                + (histogram_edge_cases if is_histogram else number_edge_cases)
            )
        )

    def generate_metric() -> dict:
        kind = rng.choice(
            ["gauge", "sum", "sum", "sum", "histogram", "histogram", "summary"]
        )
        return {
            "name": rng.choice(
                ["a.b", "a.b", "a.b", "a-b", "a_b_count", "größe🔥", "", None]
            ),
            kind: {
                "aggregationTemporality": rng.choice([1, "1", 2, None]),
                "isMonotonic": rng.choice([True, None]),
                "dataPoints": _inject_nulls(
                    rng,
                    [
                        generate_point(kind == "histogram")
                        for _ in range(rng.randrange(8))
                    ],
                ),
            },
        }

    rows = []
    for request_id in range(220):
        service, instance = rng.choice(
            [("cart", "i")] * 4 + [("cart", 7), (None, None), ("", "")]
        )
        row = metric_message(
            request_id,
            None,
            *(generate_metric() for _ in range(3)),
            service=service,
            instance=instance,
        )
        payload = rng.choice(
            [row["payload"]] * 150
            + ['{"resourceMetrics": [{"scopeMetrics": 1}]}', *BAD_PAYLOADS]
        )
        rows.append(
            row | {"arrival_ts": timestamp_at(_random_arrival(rng)), "payload": payload}
        )
    return rows


def _generate_metric_samples(rng: Random) -> list[dict]:
    target_labels = {"job": ["a", "a", "a", ""], "instance": ["1", "1", "2"]}
    request_labels = {
        "serviceName": ["cart", "cart", None],
        "status": ["200", "500", "5x"],
    }
    labels_by_metric = {
        "http_server_requests_seconds_count": request_labels,
        "http_server_requests_seconds_sum": request_labels,
        "calls_total": {**target_labels, "http_status_code": ["200", "503"]},
        "duration_milliseconds_bucket": {
            "job": ["a"] * 9 + ["b"],
            "le": ["1", "1.0", "10", "+Inf", "+Inf", "0", "1e2"],
        },
        "process_memory_bytes": target_labels,
        "queue_depth": {
            "queue": [SPECIAL_CHARACTER_TEXT, "a.b"],
            "": ["nameless"],
            None: ["nameless"],
        },
        "target_info": {**target_labels, "service_version": ["1.9", "1.10", None]},
        "": target_labels,
        None: target_labels,
    }
    minutes = [*range(52, 68), 73, 79, -1_440]
    rows = []
    for _ in range(2_500):
        name = rng.choices(list(labels_by_metric), [3, 3, 3, 6, 3, 1, 1, 0.1, 0.1])[0]
        pairs = [
            (label, rng.choice(values))
            for label, values in labels_by_metric[name].items()
        ]
        labels = [
            {"name": label, "value": value}
            for label, value in [*rng.sample(pairs, len(pairs)), *pairs[:1]]
        ]
        row = {
            "batch_id": rng.randrange(4),
            "arrival_ts": timestamp_at(_random_arrival(rng)),
            "metric_name": name,
            "labels": _inject_nulls(rng, labels),
            "timestamp_ms": T0_MS
            + 60_000 * rng.choice(minutes)
            + rng.choice([0, 0, 0, 1]),
            "sample_value": rng.choice(
                [
                    *map(float, range(20)),
                    None,
                    float("nan"),
                    float("inf"),
                    float("-inf"),
                ]
            ),
        }
        rows += [row] * rng.choice([1, 1, 1, 1, 3])
    return rows


def _generate_selectors() -> list[dict]:
    matcher_lists = [
        None,
        [],
        [None],
        [("job", "=", "a"), ("instance", "!=", "2")],
        [("job", "=", None)],
        [(None, "=", "a")],
        [("queue", "=~", "a.*🔥")],
        [("le", "=~", "1|10")],
        [("le", "!~", "1")],
        [("job", "=~", "A")],
        [("job", "=~", "(")],
        [("job", "!~", "a)(b")],
        [("job", "==", "a")],
        [("job", None, "a")],
    ]
    scopes = [
        (None, None, None),
        (None, T0_MS + 3_300_000, T0_MS + 3_600_000),
        ("calls_total", None, None),
        ("", None, None),
    ]
    selectors = [(matchers, *scope) for matchers in matcher_lists for scope in scopes]
    columns = ("selector_id", "matchers", "metric_name", "start_ms", "end_ms")
    return [
        dict(zip(columns, (index, *selector), strict=True))
        for index, selector in enumerate(selectors)
    ]
