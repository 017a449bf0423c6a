"""Flatten OTLP JSON trace messages into typed spans and quarantine invalid records.

Messages have ``message_id``, ``arrival_ts`` and ``payload`` columns. Decoding supports batch and streaming
DataFrames, parses each payload once and requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    assert_true,
    coalesce,
    col,
    format_string,
    get,
    inline,
    inline_outer,
    lit,
    shiftleft,
    shiftrightunsigned,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from spanmill.functions import otlp
from spanmill.functions.attributes import non_null_elements, first_value, flat_map
from spanmill.functions.otlp import (
    ACCEPTED,
    BAD_JSON,
    REJECTED,
    parse_json_integer,
    typed_attributes,
)
from spanmill.functions.spans import (
    HTTP_STATUS_KEY,
    KIND_NAMES,
    OTHER_KIND_NAME,
    id_or_null,
)

BAD_TIME = "bad_time"
BAD_KIND = "bad_kind"
NO_IDS = "no_ids"

ID_FIELDS = ("trace_id", "span_id")
ALL_FIELDS = (
    *ID_FIELDS,
    "parent_span_id",
    "span_name",
    "http_status",
    "status_code",
    "attributes",
    "span_events",
    "scope_name",
    "resource_attributes",
)

_MESSAGE_COLUMNS = ("message_id", "arrival_ts")
_SPAN_COLUMNS = ("span_position", "service_name", "kind", "start_ns", "end_ns")
_REJECT_COLUMNS = ("reason", "span_positions", "payload")
_POSITION_BITS = 14
_PLAIN_VALUE_SCHEMA = "struct<stringValue: string, intValue: string>"


def build_trace_schema(
    fields: Collection[str] = ALL_FIELDS, value_schema: str = otlp.VALUE_SCHEMA
) -> str:
    """Build the DDL schema of a trace message, pruned to the leaf fields that ``fields`` require.

    Spark cannot prune a JSON schema through lambdas. Arrays and structs are always declared, because their
    structure determines whether a payload can be parsed.
    """

    def struct_ddl(*members: str, **leaves_by_field: str) -> str:
        leaves = [leaf for field, leaf in leaves_by_field.items() if field in fields]
        return f"struct<{', '.join([*members, *leaves])}>"

    def attributes_ddl(field: str, needs_lookup: bool = False) -> str:
        if field not in fields and not needs_lookup:
            return "attributes: array<struct<value: struct<>>>"
        return f"attributes: {otlp.attributes_schema(value_schema if field in fields else _PLAIN_VALUE_SCHEMA)}"

    event = struct_ddl(
        attributes_ddl("span_events"), span_events="timeUnixNano: string, name: string"
    )
    span = struct_ddl(
        "kind: string, startTimeUnixNano: string, endTimeUnixNano: string",
        attributes_ddl("attributes", needs_lookup="http_status" in fields),
        f"status: {struct_ddl(status_code='code: string')}",
        f"events: array<{event}>",
        trace_id="traceId: string",
        span_id="spanId: string",
        parent_span_id="parentSpanId: string",
        span_name="name: string",
    )
    scope = struct_ddl(
        f"scope: {struct_ddl(scope_name='name: string')}", f"spans: array<{span}>"
    )
    resource = struct_ddl(attributes_ddl("resource_attributes", needs_lookup=True))
    return f"struct<resourceSpans: array<struct<resource: {resource}, scopeSpans: array<{scope}>>>>"


def triage_messages(
    messages: DataFrame,
    fields: Sequence[str] = ALL_FIELDS,
    *,
    kinds: Sequence[int] | None = None,
    status_key: str = HTTP_STATUS_KEY,
    require_ids: bool = False,
    named_kinds: bool = False,
    fail_on_fault: bool = False,
) -> DataFrame:
    """Return one row per accepted span and one per message and rejection reason, distinguished by ``outcome``.

    An accepted row has ``message_id``, ``arrival_ts``, ``span_position``, ``service_name``, ``kind``, ``start_ns``,
    ``end_ns`` and the requested ``fields``; ``kinds`` filters these rows by span kind. A rejected row has the
    ``reason``, the affected ``span_positions`` (-1 for the whole message) and the original ``payload``, so the
    payload is not duplicated for each invalid span. With ``fail_on_fault``, the first reject fails the job instead.
    With ``named_kinds``, protobuf enum names such as ``SPAN_KIND_SERVER`` are also accepted as kinds.

    Writing the result partitioned by ``outcome`` populates the span table and the quarantine in a single pass.
    """
    reasons = [BAD_TIME, BAD_KIND, NO_IDS] if require_ids else [BAD_TIME, BAD_KIND]
    spans = col("spans")
    is_reject = col("reason").isNotNull()

    def should_keep(span: Column) -> Column:
        return (
            span["fault"].isNull() & span["kind"].isin(*kinds)
            if kinds
            else span["fault"].isNull()
        )

    def get_rejected_positions(reason: str) -> Column:
        return F.filter(spans, lambda span: span["fault"] == reason)["span_position"]

    def build_reject(reason: str, span_positions: Column) -> Column:
        return struct(
            lit(reason).alias("reason"), span_positions.alias("span_positions")
        )

    rejects = array(
        build_reject(BAD_JSON, when(spans.isNull(), array(lit(-1)))),
        *(build_reject(reason, get_rejected_positions(reason)) for reason in reasons),
    )
    # The appended null is a placeholder group for the message's accepted spans.
    groups = array_append(
        F.filter(rejects, lambda group: size(group["span_positions"]) > 0), None
    )
    triaged = (
        with_spans(messages, fields, require_ids=require_ids, named_kinds=named_kinds)
        .select(*_MESSAGE_COLUMNS, "payload", "spans", inline(groups))
        .withColumns(
            {
                "payload": when(is_reject, col("payload")),
                "spans": when(~is_reject, F.filter(spans, should_keep)),
            }
        )
        .select(*_MESSAGE_COLUMNS, inline_outer("spans"), *_REJECT_COLUMNS)
        .filter(is_reject | col("span_position").isNotNull())
    )
    if fail_on_fault:
        error = format_string(
            "%s in message %s at span %s",
            "reason",
            "message_id",
            get("span_positions", 0),
        )
        triaged = triaged.filter(assert_true(~is_reject, error).isNull())
    outcome = when(is_reject, REJECTED).otherwise(ACCEPTED).alias("outcome")
    return triaged.select(*_span_columns(fields, status_key), *_REJECT_COLUMNS, outcome)


def get_accepted_spans(triaged: DataFrame) -> DataFrame:
    return triaged.filter(col("outcome") == ACCEPTED).drop("outcome", *_REJECT_COLUMNS)


def get_rejected_records(triaged: DataFrame, *extra_columns: str) -> DataFrame:
    return triaged.filter(col("outcome") == REJECTED).select(
        *_MESSAGE_COLUMNS, *_REJECT_COLUMNS, *extra_columns
    )


def aggregate_accepted(
    triaged: DataFrame, keys: Mapping[str, Column], *aggregates: Column
) -> DataFrame:
    """Aggregate the accepted spans by ``keys`` and pass every other row through as its own group.

    This lets a job produce both its partial aggregates and its quarantine with one parse and one write.
    """
    is_accepted = col("outcome") == ACCEPTED
    passthrough_row = when(
        ~is_accepted, struct(*triaged.drop("outcome", *keys).columns)
    ).alias("whole")
    grouped = triaged.groupBy(
        *(key.alias(name) for name, key in keys.items()), "outcome", passthrough_row
    )
    return grouped.agg(*aggregates).select("*", "whole.*").drop("whole")


def with_record_ids(spans: DataFrame) -> DataFrame:
    """Add the span table ids: ``export_id`` (the message id) and a ``record_id`` that increases within a message."""
    base_id = shiftleft(
        shiftrightunsigned(xxhash64("message_id"), _POSITION_BITS + 2), _POSITION_BITS
    )
    return spans.withColumns(
        {"export_id": col("message_id"), "record_id": base_id + col("span_position")}
    )


def decode_spans(
    messages: DataFrame,
    fields: Sequence[str] = ALL_FIELDS,
    *,
    keep_faulty: bool = False,
) -> DataFrame:
    """Decode valid spans with no quarantine. ``keep_faulty`` also keeps the invalid spans of parseable messages."""
    # With a non-outer generator, Spark would add a filter for empty arrays that parses the payload a second time.
    spans = with_spans(messages, fields).select(
        *_MESSAGE_COLUMNS, inline_outer("spans")
    )
    should_keep = col("span_position").isNotNull() & (
        col("fault").isNull() | lit(keep_faulty)
    )
    return spans.filter(should_keep).select(*_span_columns(fields, HTTP_STATUS_KEY))


def with_spans(
    messages: DataFrame,
    fields: Sequence[str] = (),
    *,
    require_ids: bool = False,
    named_kinds: bool = False,
) -> DataFrame:
    """Add a ``spans`` array in document order, with a ``fault`` per span. It is null if the payload is malformed.

    Only the values needed for validation are cast here. The ``fields`` are converted after the array is exploded,
    where Spark can use code generation and skip the spans that were filtered out.
    """

    def parse_resource(entry: Column) -> Column:
        resource = entry["resource"]
        return struct(
            otlp.resource_service(resource).alias("service_name"),
            when(lit("resource_attributes" in fields), resource["attributes"]).alias(
                "attributes"
            ),
            entry["scopeSpans"].alias("scopes"),
        )

    def parse_kind(raw_kind: Column) -> Column:
        kind_code = when(raw_kind.isNull(), 0)
        for value, name in (
            {0: OTHER_KIND_NAME, **KIND_NAMES}.items() if named_kinds else ()
        ):
            kind_code = kind_code.when(raw_kind == f"SPAN_KIND_{name}", value)
        return kind_code.otherwise(parse_json_integer(raw_kind, "int")).alias("kind")

    def parse_span(resource: Column, scope: Column, span: Column) -> Column:
        return struct(
            resource["service_name"].alias("service_name"),
            parse_kind(span["kind"]),
            parse_json_integer(span["startTimeUnixNano"]).alias("start_ns"),
            parse_json_integer(span["endTimeUnixNano"]).alias("end_ns"),
            resource["attributes"].alias("sent_resource"),
            scope["scope"].alias("sent_scope"),
            span.alias("sent"),
        )

    def flatten_scopes(resource: Column) -> Column:
        return flat_map(
            non_null_elements(resource["scopes"]),
            lambda scope: transform(
                non_null_elements(scope["spans"]),
                lambda span: parse_span(resource, scope, span),
            ),
        )

    def validate_span(span: Column, position: Column) -> Column:
        reason = when(span["start_ns"].isNull() | span["end_ns"].isNull(), BAD_TIME)
        reason = reason.when(span["kind"].isNull(), BAD_KIND)
        if require_ids:
            trace_id, span_id = (
                id_or_null(span["sent"][name]) for name in ("traceId", "spanId")
            )
            reason = reason.when(trace_id.isNull() | span_id.isNull(), NO_IDS)
        return span.withField("span_position", position).withField("fault", reason)

    spans = flat_map(
        transform(non_null_elements(col("document.resourceSpans")), parse_resource),
        flatten_scopes,
    )
    return (
        otlp.parse_json_payload(
            messages,
            build_trace_schema([*fields, *ID_FIELDS] if require_ids else fields),
        )
        .withColumn(
            "spans", when(col("document").isNotNull(), transform(spans, validate_span))
        )
        .drop("document")
    )


def _span_columns(fields: Sequence[str], status_key: str) -> list[Column | str]:
    return [
        *_MESSAGE_COLUMNS,
        *_SPAN_COLUMNS,
        *(_parse_field(name, status_key).alias(name) for name in fields),
    ]


def _parse_field(name: str, status_key: str) -> Column:
    match name:
        case "trace_id":
            return id_or_null("sent.traceId")
        case "span_id":
            return id_or_null("sent.spanId")
        case "parent_span_id":
            return id_or_null("sent.parentSpanId")
        case "span_name":
            return coalesce("sent.name", lit(""))
        case "http_status":
            status = first_value(col("sent.attributes"), status_key)
            return coalesce(
                parse_json_integer(status["intValue"]).cast("string"),
                status["stringValue"],
                lit(""),
            )
        case "status_code":
            return coalesce(parse_json_integer(col("sent.status.code"), "int"), lit(0))
        case "attributes":
            return typed_attributes(col("sent.attributes"))
        case "span_events":
            return transform(non_null_elements(col("sent.events")), _parse_event)
        case "scope_name":
            return col("sent_scope.name")
        case "resource_attributes":
            return typed_attributes(col("sent_resource"))
    raise ValueError(f"A span has the fields {ALL_FIELDS}, but not {name!r}.")


def _parse_event(event: Column) -> Column:
    return struct(
        parse_json_integer(event["timeUnixNano"]).alias("time_ns"),
        event["name"].alias("name"),
        typed_attributes(event["attributes"]).alias("attributes"),
    )
