"""Explicit schemas for the inputs and stored samples. Schemas are never inferred from files."""

ATTRIBUTES = (
    "array<struct<key: string, "
    "value: struct<string_value: string, int_value: bigint, double_value: double, bool_value: boolean>>>"
)
LABELS = "array<struct<name: string, value: string>>"

TRACE_MESSAGES = "message_id bigint, topic_partition bigint, log_offset bigint, arrival_ts timestamp, payload string"

REJECTED_TRACES = "message_id bigint, arrival_ts timestamp, reason string, span_positions array<int>, payload string"

TRIAGED_SPANS = f"""
    {REJECTED_TRACES}, span_position int, service_name string, kind int, start_ns bigint, end_ns bigint,
    trace_id string, span_id string
"""
LINKED_SPANS = f"{TRIAGED_SPANS}, parent_span_id string, status_code int"

SPANS = f"""
    record_id bigint, export_id bigint, arrival_ts timestamp, service_name string,
    resource_attributes {ATTRIBUTES}, scope_name string, trace_id string, span_id string, parent_span_id string,
    span_name string, kind int, start_ns bigint, end_ns bigint, status_code int, attributes {ATTRIBUTES},
    span_events array<struct<time_ns: bigint, name: string, attributes: {ATTRIBUTES}>>
"""

METRIC_MESSAGES = "request_id bigint, arrival_ts timestamp, payload string"

METRIC_SAMPLES = f"""
    batch_id bigint, arrival_ts timestamp, metric_name string, labels {LABELS}, timestamp_ms bigint,
    sample_value double
"""

SERIES_SELECTORS = """
    selector_id bigint, metric_name string, matchers array<struct<label: string, op: string, operand: string>>,
    start_ms bigint, end_ms bigint
"""

STORED_SAMPLES = f"""
    sample_date date, metric_name string, labels {LABELS}, series_key string, timestamp_ms bigint,
    sample_value double, batch_id bigint
"""

REFUSED_SAMPLES = f"{METRIC_SAMPLES}, reason string"
