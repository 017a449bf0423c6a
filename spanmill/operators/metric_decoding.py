"""Flatten OTLP JSON metric exports into typed gauge, sum and histogram points, and quarantine invalid data.

Messages have ``request_id``, ``arrival_ts`` and ``payload``. Decoding parses each payload once and needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    forall,
    inline_outer,
    isnotnull,
    lit,
    max_by,
    nullif,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    unhex,
    when,
)

from spanmill import schemas
from spanmill.functions import otlp
from spanmill.functions.attributes import (
    sorted_attribute_pairs,
    non_null_elements,
    flat_map,
    nested_first_value,
    value_text,
)
from spanmill.functions.clock import NANOS_PER_MILLI, floor_div
from spanmill.functions.otlp import (
    ACCEPTED,
    BAD_JSON,
    REJECTED,
    parse_json_finite_number,
    parse_json_integer,
)
from spanmill.functions.spans import INSTANCE_KEY

GAUGE = "gauge"
SUM = "sum"
HISTOGRAM = "histogram"
METRIC_TYPES = (GAUGE, SUM, HISTOGRAM)
DELTA_TEMPORALITY = 1

# Columns that identify a source. Points with the same source belong to one metric stream.
SOURCE_COLUMNS = (
    "service_name",
    "instance_id",
    "metric_name",
    "metric_type",
    "is_delta",
    "is_monotonic",
    "bounds",
    "attributes",
)
TRIAGED_POINTS_SCHEMA = f"""
    request_id bigint, arrival_ts timestamp, point_position int, service_name string, instance_id string,
    metric_name string, unit string, metric_type string, is_delta boolean, is_monotonic boolean,
    attributes {schemas.LABELS}, start_ns bigint, time_ns bigint, point_value double, bounds array<double>,
    bucket_counts array<bigint>, faults array<struct<metric_name: string, reason: string>>, payload string,
    outcome string
"""

_ATTRIBUTES_SCHEMA = otlp.attributes_schema()
_POINT_FIELDS_DDL = (
    f"attributes: {_ATTRIBUTES_SCHEMA}, startTimeUnixNano: string, timeUnixNano: string"
)
_NUMERIC_FIELDS_DDL = "asInt: string, asDouble: string, sum: string, bucketCounts: array<string>, explicitBounds: array<string>"
_BODY_SCHEMA = f"struct<aggregationTemporality: string, isMonotonic: string, dataPoints: array<struct<{_POINT_FIELDS_DDL}, {_NUMERIC_FIELDS_DDL}>>>"
_METRIC_SCHEMA = f"struct<name: string, unit: string, gauge: {_BODY_SCHEMA}, sum: {_BODY_SCHEMA}, histogram: {_BODY_SCHEMA}>"
_SCOPE_SCHEMA = f"struct<scope: struct<name: string>, metrics: array<{_METRIC_SCHEMA}>>"
_RESOURCE_SCHEMA = f"struct<resource: struct<attributes: {_ATTRIBUTES_SCHEMA}>, scopeMetrics: array<{_SCOPE_SCHEMA}>>"
METRIC_MESSAGE_SCHEMA = f"struct<resourceMetrics: array<{_RESOURCE_SCHEMA}>>"

_MESSAGE_COLUMNS = ("request_id", "arrival_ts")
_METRIC_FIELDS = (
    "service_name",
    "instance_id",
    "metric_name",
    "unit",
    "metric_type",
    "is_delta",
    "is_monotonic",
)


def triage_metric_messages(messages: DataFrame) -> DataFrame:
    """Return one row per accepted point and one per message with validation errors, labeled by ``outcome``.

    The result follows ``TRIAGED_POINTS_SCHEMA``. A histogram's ``point_value`` is its sum. A rejected row has the
    original ``payload`` and a ``faults`` array with one entry per validation error.
    Writing the result partitioned by ``outcome`` populates the point table and the quarantine in one pass.
    """
    metrics = col("metrics")
    points = col("points")

    def build_fault(name: Column, reason: Column | str) -> Column:
        return struct(name.alias("metric_name"), lit(reason).alias("reason"))

    unsupported = F.filter(metrics, lambda metric: metric["metric_type"].isNull())
    invalid_points = F.filter(points, lambda result: result["fault"].isNotNull())
    faults = when(metrics.isNull(), array(build_fault(lit(""), BAD_JSON))).otherwise(
        concat(
            transform(
                unsupported,
                lambda metric: build_fault(metric["metric_name"], "unsupported_metric"),
            ),
            transform(
                invalid_points,
                lambda result: build_fault(
                    result["point"]["metric_name"], result["fault"]
                ),
            ),
        )
    )
    # Use explode to emit rejected rows: a filter on faults would be pushed down and parse the payload again.
    outcomes = when(size("faults") > 0, lit([ACCEPTED, REJECTED])).otherwise(
        lit([ACCEPTED])
    )
    is_rejected = col("outcome") == REJECTED
    return (
        otlp.parse_json_payload(messages, METRIC_MESSAGE_SCHEMA)
        .withColumn(
            "metrics",
            when(col("document").isNotNull(), _extract_metrics(col("document"))),
        )
        .withColumn(
            "points", transform(flat_map(metrics, _parse_points), _validate_point)
        )
        .withColumn("faults", faults)
        .withColumn("outcome", explode(outcomes))
        .select(
            *_MESSAGE_COLUMNS,
            when(
                ~is_rejected, F.filter(points, lambda result: result["fault"].isNull())
            ).alias("points"),
            when(is_rejected, col("faults")).alias("faults"),
            when(is_rejected, col("payload")).alias("payload"),
            "outcome",
        )
        .select(
            *_MESSAGE_COLUMNS, inline_outer("points"), "faults", "payload", "outcome"
        )
        .filter(is_rejected | col("point_position").isNotNull())
        .select(
            *_MESSAGE_COLUMNS,
            "point_position",
            "point.*",
            "faults",
            "payload",
            "outcome",
        )
        .withColumn(
            "attributes", sorted_attribute_pairs(col("attributes"), _non_empty_text)
        )
    )


def get_accepted_points(triaged: DataFrame) -> DataFrame:
    return triaged.filter(col("outcome") == ACCEPTED).drop(
        "faults", "payload", "outcome"
    )


def get_rejected_messages(triaged: DataFrame) -> DataFrame:
    return triaged.filter(col("outcome") == REJECTED).select(
        *_MESSAGE_COLUMNS, "faults", "payload"
    )


def decode_points(messages: DataFrame) -> DataFrame:
    """Return only the accepted points, for reports that do not quarantine rejected messages."""
    return get_accepted_points(triage_metric_messages(messages))


def with_source_id(points: DataFrame) -> DataFrame:
    """Add ``timestamp_ms`` and ``source_id``, a hash of the source columns used as a compact surrogate key."""
    source_json = to_json(struct(*SOURCE_COLUMNS), {"ignoreNullFields": "true"})
    return points.withColumns(
        {
            "source_id": unhex(sha2(source_json, 256)),
            "timestamp_ms": floor_div(col("time_ns"), NANOS_PER_MILLI),
        }
    )


def deduplicate_points(points: DataFrame, *columns: str) -> DataFrame:
    """Return the ``columns`` of the last point sent for each ``source_id`` and ``timestamp_ms``."""
    return (
        with_source_id(points)
        .groupBy("timestamp_ms", "source_id")
        .agg(
            max_by(struct(*columns), struct("request_id", "point_position")).alias(
                "point"
            )
        )
        .select("source_id", "timestamp_ms", "point.*")
    )


def _non_empty_text(value: Column) -> Column:
    return nullif(value_text(otlp.typed_value(value)), lit(""))


def _extract_metrics(document: Column) -> Column:
    """Extract all metrics from a document, each with its service name, instance ID and data points."""

    def parse_resource(entry: Column) -> Column:
        resource = entry["resource"]
        instance_id = _non_empty_text(
            nested_first_value(resource["attributes"], INSTANCE_KEY)
        )
        return struct(
            otlp.resource_service(resource).alias("service_name"),
            coalesce(instance_id, lit("")).alias("instance_id"),
            flat_map(
                non_null_elements(entry["scopeMetrics"]),
                lambda scope: non_null_elements(scope["metrics"]),
            ).alias("metrics"),
        )

    def parse_metric(resource: Column, metric: Column) -> Column:
        metric_type = coalesce(
            *(when(metric[name].isNotNull(), name) for name in METRIC_TYPES)
        )
        body = coalesce(*(metric[name] for name in METRIC_TYPES))
        is_delta = parse_json_integer(body["aggregationTemporality"]).eqNullSafe(
            DELTA_TEMPORALITY
        )
        return struct(
            resource["service_name"].alias("service_name"),
            resource["instance_id"].alias("instance_id"),
            coalesce(metric["name"], lit("")).alias("metric_name"),
            coalesce(metric["unit"], lit("")).alias("unit"),
            metric_type.alias("metric_type"),
            ((metric_type != GAUGE) & is_delta).alias("is_delta"),
            ((metric_type == SUM) & body["isMonotonic"].eqNullSafe("true")).alias(
                "is_monotonic"
            ),
            non_null_elements(body["dataPoints"]).alias("points"),
        )

    resources = transform(
        non_null_elements(document["resourceMetrics"]), parse_resource
    )
    return flat_map(
        resources,
        lambda resource: transform(
            resource["metrics"], lambda metric: parse_metric(resource, metric)
        ),
    )


def _parse_points(metric: Column) -> Column:
    is_histogram = metric["metric_type"] == HISTOGRAM

    def parse_point(point: Column) -> Column:
        number = coalesce(
            parse_json_integer(point["asInt"]).cast("double"),
            parse_json_finite_number(point["asDouble"]),
        )
        # Adding zero normalizes a bound of -0.0 to 0.0.
        bounds = transform(
            non_null_elements(point["explicitBounds"]),
            lambda text: parse_json_finite_number(text) + 0.0,
        )
        counts = transform(
            non_null_elements(point["bucketCounts"]),
            lambda text: parse_json_integer(text),
        )
        return struct(
            *(metric[name].alias(name) for name in _METRIC_FIELDS),
            point["attributes"].alias("attributes"),
            parse_json_integer(point["startTimeUnixNano"]).alias("start_ns"),
            parse_json_integer(point["timeUnixNano"]).alias("time_ns"),
            when(is_histogram, parse_json_finite_number(point["sum"]))
            .otherwise(number)
            .alias("point_value"),
            when(is_histogram, bounds).alias("bounds"),
            when(is_histogram, counts).alias("bucket_counts"),
        )

    return transform(metric["points"], parse_point)


def _validate_point(point: Column, position: Column) -> Column:
    bounds = point["bounds"]
    counts = point["bucket_counts"]
    has_valid_buckets = (
        (size(counts) == size(bounds) + 1)
        & forall(counts, isnotnull)
        & (bounds == sort_array(array_distinct(array_compact(bounds))))
    )
    fault = (
        when(point["metric_name"] == "", "no_name")
        .when(point["time_ns"].isNull(), "bad_time")
        .when(
            point["metric_type"] == HISTOGRAM, when(~has_valid_buckets, "bad_buckets")
        )
        .when(point["point_value"].isNull(), "bad_value")
    )
    return struct(
        position.alias("point_position"), point.alias("point"), fault.alias("fault")
    )
