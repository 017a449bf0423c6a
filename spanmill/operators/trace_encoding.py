"""Encode typed spans as OTLP JSON trace messages."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    sequence,
    shiftright,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from spanmill.functions.clock import floor_div
from spanmill.functions.spans import SERVICE_NAME_KEY
from spanmill.operators.ordering import preceding_frame
from spanmill.session import get_shuffle_partitions
from spanmill.storage import materialize

COUNT_COLUMNS = ("resource_count", "scope_count", "span_count")
MAX_SPANS_PER_MESSAGE = 1_500
MAX_BYTES_PER_MESSAGE = 900_000
SPANS_PER_TASK = 100_000

_RECORDS_PER_LANE = 1 << 14
_HOT_BLOCK_COPIES = 32
# Maximum bytes that the JSON keys and brackets around a span's resource and scope add to a message.
_NESTING_OVERHEAD_BYTES = 72


def encode_messages(
    spans: DataFrame, message_key: Sequence[str] = ("export_id",)
) -> DataFrame:
    """Encode all rows of each key as one message, nested by resource and scope.

    Returns the key, the earliest ``arrival_ts``, ``resource_count``, ``scope_count``, ``span_count`` and
    ``payload``. All three nesting levels reuse a single shuffle on the key. Each message is a single value and must
    fit in one task; use ``encode_bounded_messages`` to split larger exports.
    """
    return _assemble_messages(
        _serialize_spans(spans.repartition(*message_key), *message_key), message_key
    )


def encode_bounded_messages(
    spans: DataFrame,
    max_spans: int = MAX_SPANS_PER_MESSAGE,
    max_bytes: int = MAX_BYTES_PER_MESSAGE,
    spans_per_task: int = SPANS_PER_TASK,
) -> DataFrame:
    """Encode spans as size-limited messages with a ``message_id``, preserving each span's arrival time.

    An export's rows are packed in record id order. A message holds at most ``max_spans`` spans and exceeds
    ``max_bytes`` by at most its last span. The output is deterministic regardless of how the rows were read. Tasks
    process bounded ranges of record ids and bounded numbers of duplicates, so exports of any size are supported.
    An initial pass over ``spans`` counts the record ids to limit each task to roughly ``spans_per_task`` spans.
    """
    # Count ids in blocks small enough that only heavy duplication can push a block over max_spans.
    block = shiftright("record_id", (max_spans // _HOT_BLOCK_COPIES).bit_length())
    block_counts = spans.groupBy(block.alias("block")).count()
    span_count, max_block_size = block_counts.agg(
        zeroifnull(F.sum("count")), zeroifnull(F.max("count"))
    ).first()
    hot_blocks = (
        materialize(block_counts.filter(col("count") > max_spans))
        if max_block_size > max_spans
        else None
    )
    keys = ["export_id", "received_ts", "record_range", "copy_range"]
    copy_count = least(col("count") - col("copy_range") * max_spans, lit(max_spans))
    # Message capacity is max_spans * max_bytes units. A span uses the larger of its share by count and by size.
    size = (
        sum(octet_length(name).cast("bigint") for name in ("resource", "scope", "span"))
        + _NESTING_OVERHEAD_BYTES
    )
    preceding_rows = preceding_frame(
        Window.partitionBy(*keys).orderBy("record_id", "span", "resource", "scope")
    )
    used_capacity = zeroifnull(
        F.sum(greatest(size * max_spans, lit(max_bytes))).over(preceding_rows)
    )
    chunked_spans = (
        _serialize_with_counts(spans, block, hot_blocks)
        .withColumn(
            "copy_range",
            explode(sequence(lit(0), floor_div(col("count") - 1, max_spans))),
        )
        .withColumn("record_range", floor_div(col("record_id"), _RECORDS_PER_LANE))
        .withColumn("received_ts", col("arrival_ts"))
        .transform(_repartition_at_least, keys, math.ceil(span_count / spans_per_task))
        .withColumn("copy", explode(sequence(lit(1), copy_count)))
        .withColumn("taken", used_capacity)
        .withColumn("part", floor_div(col("taken"), max_spans * max_bytes))
    )
    message_id = xxhash64(*keys, "part").alias("message_id")
    return _assemble_messages(chunked_spans, [*keys, "part"]).select(
        message_id, "arrival_ts", *COUNT_COLUMNS, "payload"
    )


def _serialize_with_counts(
    spans: DataFrame, block: Column, hot_blocks: DataFrame | None
) -> DataFrame:
    """Serialize spans to JSON, with a ``count`` of the identical input rows that each output row represents.

    Grouping duplicates holds their JSON in memory, so it is done only for record ids in ``hot_blocks``.
    """

    def serialize(df: DataFrame) -> DataFrame:
        return _serialize_spans(df, "export_id", "record_id")

    unit_count = lit(1).cast("bigint").alias("count")
    if hot_blocks is None:
        return serialize(spans).select("*", unit_count)
    join_condition = block.eqNullSafe(col("block"))
    regular_df, hot_df = (
        serialize(spans.join(hot_blocks, join_condition, how))
        for how in ("left_anti", "left_semi")
    )
    return regular_df.select("*", unit_count).unionByName(
        hot_df.groupBy(*hot_df.columns).count()
    )


def _repartition_at_least(
    texts: DataFrame, keys: Sequence[str], tasks: int
) -> DataFrame:
    """Shuffle into at least ``tasks`` partitions. AQE uses compressed sizes, but sorting JSON needs far more memory."""
    if tasks <= 1:
        return texts.repartition(*keys)
    return texts.repartition(
        max(tasks, get_shuffle_partitions(texts.sparkSession)), *keys
    )


def _serialize_spans(spans: DataFrame, *columns: str) -> DataFrame:
    return spans.select(
        *columns,
        "arrival_ts",
        "service_name",
        _to_json(struct(_encode_resource_attributes().alias("attributes"))).alias(
            "resource"
        ),
        _to_json(struct(col("scope_name").alias("name"))).alias("scope"),
        _to_json(_encode_span()).alias("span"),
    )


def _assemble_messages(texts: DataFrame, message_key: Sequence[str]) -> DataFrame:
    earliest_ts = F.min("earliest_ts").alias("earliest_ts")
    return (
        texts.groupBy(*message_key, "service_name", "resource", "scope")
        .agg(
            F.min("arrival_ts").alias("earliest_ts"),
            count("*").alias("span_count"),
            _json_object(
                scope=col("scope"), spans=_collect_json_array(col("span"))
            ).alias("entry"),
        )
        .groupBy(*message_key, "service_name", "resource")
        .agg(
            earliest_ts,
            count("*").alias("scope_count"),
            F.sum("span_count").alias("span_count"),
            _json_object(
                resource=col("resource"), scopeSpans=_collect_json_array(col("entry"))
            ).alias("entry"),
        )
        .groupBy(*message_key)
        .agg(
            F.min("earliest_ts").alias("arrival_ts"),
            count("*").alias("resource_count"),
            F.sum("scope_count").alias("scope_count"),
            F.sum("span_count").alias("span_count"),
            _json_object(resourceSpans=_collect_json_array(col("entry"))).alias(
                "payload"
            ),
        )
    )


def _encode_span() -> Column:
    return struct(
        col("trace_id").alias("traceId"),
        col("span_id").alias("spanId"),
        col("parent_span_id").alias("parentSpanId"),
        col("span_name").alias("name"),
        "kind",
        col("start_ns").cast("string").alias("startTimeUnixNano"),
        col("end_ns").cast("string").alias("endTimeUnixNano"),
        _encode_attributes(col("attributes")).alias("attributes"),
        transform(array_compact("span_events"), _encode_event).alias("events"),
        struct(col("status_code").alias("code")).alias("status"),
    )


def _encode_event(event: Column) -> Column:
    return struct(
        event["time_ns"].cast("string").alias("timeUnixNano"),
        event["name"].alias("name"),
        _encode_attributes(event["attributes"]).alias("attributes"),
    )


def _encode_resource_attributes() -> Column:
    attributes = coalesce(_encode_attributes(col("resource_attributes")), array())
    null = lit(None)
    service_value = _encode_value(col("service_name"), null, null, null)
    service_entry = struct(
        lit(SERVICE_NAME_KEY).alias("key"), service_value.alias("value")
    )
    return when(col("service_name").isNull(), attributes).otherwise(
        concat(array(service_entry), attributes)
    )


def _encode_attributes(attributes: Column) -> Column:
    def encode_entry(entry: Column) -> Column:
        value = _encode_value(
            *(
                entry["value"][f"{name}_value"]
                for name in ("string", "int", "double", "bool")
            )
        )
        return struct(
            entry["key"].alias("key"),
            when(entry["value"].isNotNull(), value).alias("value"),
        )

    return transform(
        F.filter(attributes, lambda entry: entry["key"].isNotNull()), encode_entry
    )


def _encode_value(
    string: Column, integer: Column, double: Column, boolean: Column
) -> Column:
    return struct(
        string.alias("stringValue"),
        integer.cast("string").alias("intValue"),
        double.cast("double").alias("doubleValue"),
        boolean.cast("boolean").alias("boolValue"),
    )


def _to_json(value: Column) -> Column:
    return to_json(value, {"ignoreNullFields": "true"})


def _collect_json_array(texts: Column) -> Column:
    """Aggregate JSON strings into a JSON array. Strings are much cheaper than nested structs to aggregate by level."""
    return concat(lit("["), concat_ws(",", sort_array(collect_list(texts))), lit("]"))


def _json_object(**texts: Column) -> Column:
    members = [
        concat(lit(f'"{name}":'), json_value) for name, json_value in texts.items()
    ]
    return concat(lit("{"), concat_ws(",", *members), lit("}"))
