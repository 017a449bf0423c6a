"""Translate OpenTelemetry metric points into Prometheus series.

A gauge or sum has one component. A histogram has ``_count``, ``_sum`` and one ``_bucket`` per bucket. Values and
names are computed separately and joined on ``source_id`` and ``component``, so names are built once per source and
only narrow rows are shuffled for running totals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    inline,
    lit,
    posexplode,
    struct,
    transform,
    unix_seconds,
    when,
)

from spanmill import schemas
from spanmill.functions.buckets import LatencyBuckets, cumulative_counts, array_sum
from spanmill.functions.clock import NANOS_PER_MILLI, NANOS_PER_SECOND
from spanmill.functions.series import (
    INFINITE_BOUND,
    canonical_labels,
    label_pair,
    plain_decimal,
    series_key,
    sanitize_name,
)
from spanmill.operators.metric_decoding import (
    HISTOGRAM,
    SOURCE_COLUMNS,
    SUM,
    with_source_id,
)
from spanmill.operators.samples import DURATION_METRIC
from spanmill.operators.temporality import with_running_total
from spanmill.session import get_shuffle_partitions
from spanmill.storage import materialize

COMPONENT_KEY = ["source_id", "component"]

# Metrics derived from spans.
CALLS_METRIC = "calls"
EVENTS_METRIC = "events"
EDGE_METRIC = "service_graph_request"


def translated_metric_name() -> Column:
    return concat(
        sanitize_name(col("metric_name")),
        when(col("is_monotonic"), "_total").otherwise(""),
    )


def explode_component_values(points: DataFrame, *columns: str) -> DataFrame:
    """Return one row per point and component, with its reported ``value`` and the given ``columns``."""
    counts = col("bucket_counts")
    histogram = concat(
        array(array_sum(counts), coalesce("point_value", lit(0.0))),
        cumulative_counts(counts),
    )
    values = when(col("metric_type") == HISTOGRAM, histogram).otherwise(
        array("point_value")
    )
    return points.select(
        "source_id",
        "timestamp_ms",
        "is_delta",
        *columns,
        posexplode(values).alias("component", "value"),
    )


def build_component_series(points: DataFrame, *extra_keys: str) -> DataFrame:
    """Return one row per source and component, with its ``job``, ``metric_name``, ``labels`` and ``series_key``.

    Values of attributes whose sanitized keys collide are joined with semicolons. ``job``, ``instance`` and ``le``
    override attributes of the same name. A source's rows are repeated for each of its distinct ``extra_keys`` values.
    """

    def build_component(suffix: str, *labels: Column) -> Column:
        return struct(lit(suffix).alias("suffix"), array(*labels).alias("own_labels"))

    bounds = array_append(transform("bounds", plain_decimal), INFINITE_BOUND)
    histogram = concat(
        array(build_component("_count"), build_component("_sum")),
        transform(bounds, lambda le: build_component("_bucket", label_pair("le", le))),
    )
    components = when(col("metric_type") == HISTOGRAM, histogram).otherwise(
        array(build_component(""))
    )
    sanitized_labels = transform(
        "attributes",
        lambda pair: label_pair(sanitize_name(pair["name"]), pair["value"]),
    )

    def merge_colliding_labels(pair: Column) -> Column:
        matches = F.filter("renamed", lambda other: other["name"] == pair["name"])
        return label_pair(pair["name"], concat_ws(";", matches["value"]))

    target_labels = array(
        label_pair("job", col("service_name")),
        label_pair("instance", col("instance_id")),
    )
    return (
        points.select(*extra_keys, "source_id", *SOURCE_COLUMNS)
        .distinct()
        # Source rows are small but building their names is expensive, so stop AQE from coalescing partitions by size.
        .repartition(get_shuffle_partitions(points.sparkSession), "source_id")
        .withColumn("renamed", sanitized_labels)
        .withColumn(
            "labels",
            concat(target_labels, transform("renamed", merge_colliding_labels)),
        )
        .withColumn("metric_name", translated_metric_name())
        .select("*", posexplode(components).alias("component", "part"))
        .select(
            *extra_keys,
            *COMPONENT_KEY,
            col("service_name").alias("job"),
            concat("metric_name", "part.suffix").alias("metric_name"),
            canonical_labels(concat("part.own_labels", "labels")).alias("labels"),
        )
        .withColumn("series_key", series_key(col("metric_name"), col("labels")))
    )


def with_cumulative_value(values: DataFrame) -> DataFrame:
    """Add ``sample_value`` to component values: the running total for deltas, otherwise the unchanged value."""
    totals = with_running_total(values.filter("is_delta"), COMPONENT_KEY, "value")
    return (
        values.filter("not is_delta")
        .withColumn("sample_value", col("value"))
        .unionByName(
            totals.select(*values.columns, col("running_total").alias("sample_value"))
        )
    )


def translate(
    points: DataFrame, *columns: str, sorted_by: Sequence[str] = ()
) -> DataFrame:
    """Translate deduplicated points into samples with their series identifiers, ``job`` and the given ``columns``.

    Deltas become running totals. Each output partition is sorted by ``sorted_by``, which are additional point
    columns and must be non-null. The sort-merge join sorts the values before names are attached, so a write
    partitioned by those columns does not have to sort the labels.
    """
    series = materialize(build_component_series(points, *sorted_by))
    return (
        with_cumulative_value(explode_component_values(points, *columns, *sorted_by))
        .join(
            series.hint("merge") if sorted_by else series,
            [*sorted_by, *COMPONENT_KEY],
            "left",
        )
        .select(
            *columns,
            "job",
            "metric_name",
            "labels",
            "series_key",
            "timestamp_ms",
            "sample_value",
            *sorted_by,
        )
    )


def build_span_metric_points(
    histograms: DataFrame,
    dimensions: Sequence[str],
    buckets: LatencyBuckets,
    timestamp: Column,
) -> DataFrame:
    """Convert cumulative span histograms to metric points so they can reuse the application metric translation."""
    points = [
        _point(CALLS_METRIC, col("calls")),
        _latency_point(DURATION_METRIC, buckets),
    ]
    return _build_derived_points(histograms, dimensions, timestamp, points)


def build_edge_metric_points(
    totals: DataFrame, buckets: LatencyBuckets, timestamp: Column
) -> DataFrame:
    """Convert service graph edge totals to metric points. Edges have no single job, so the service name is empty."""
    points = [
        _point(EDGE_METRIC, col("calls")),
        _point(f"{EDGE_METRIC}_failed", col("failures")),
        _latency_point(f"{EDGE_METRIC}_milliseconds", buckets),
    ]
    edge_totals = totals.withColumn("service_name", lit(""))
    return _build_derived_points(
        edge_totals, ["caller", "callee", "call_type"], timestamp, points
    )


def _latency_point(name: str, buckets: LatencyBuckets) -> Column:
    bounds = lit([float(bound) for bound in buckets.bounds_ms])
    return _point(
        name, col("duration_ns") / NANOS_PER_MILLI, bounds, array(*buckets.columns)
    )


def _point(
    name: str, value: Column, bounds: Column | None = None, counts: Column | None = None
) -> Column:
    return struct(
        lit(name).alias("metric_name"),
        lit(SUM if bounds is None else HISTOGRAM).alias("metric_type"),
        lit(bounds is None).alias("is_monotonic"),
        value.cast("double").alias("point_value"),
        lit(bounds).cast("array<double>").alias("bounds"),
        lit(counts).cast("array<bigint>").alias("bucket_counts"),
    )


def _build_derived_points(
    df: DataFrame,
    dimensions: Sequence[str],
    timestamp: Column,
    points: Sequence[Column],
) -> DataFrame:
    attributes = [
        label_pair(name, col(name))
        for name in sorted(dimensions)
        if name != "service_name"
    ]
    return with_source_id(
        df.select(
            "service_name",
            lit("").alias("instance_id"),
            lit(False).alias("is_delta"),
            array(*attributes).cast(schemas.LABELS).alias("attributes"),
            (unix_seconds(timestamp) * NANOS_PER_SECOND).alias("time_ns"),
            inline(array(*points)),
        )
    )


def find_name_collisions(points: DataFrame) -> DataFrame:
    """Return each metric name and attribute key with its translated name, usage counts and a collision flag."""

    def build_mapping(kind: str, original: Column, translated: Column) -> Column:
        return struct(
            lit(kind).alias("name_kind"),
            original.alias("original_name"),
            translated.alias("translated_name"),
        )

    mappings = array_append(
        transform("keys", lambda key: build_mapping("label", key, sanitize_name(key))),
        build_mapping("metric", col("metric_name"), translated_metric_name()),
    )
    name_usage = materialize(
        points.groupBy(
            "service_name",
            "metric_name",
            "is_monotonic",
            col("attributes.name").alias("keys"),
        )
        .agg(count("*").alias("point_count"))
        .select("service_name", "point_count", inline(mappings))
        .groupBy("name_kind", "original_name", "translated_name")
        .agg(
            F.sum("point_count").alias("point_count"),
            count_distinct("service_name").alias("service_count"),
        )
    )
    collision_flags = name_usage.groupBy("name_kind", "translated_name").agg(
        (count("*") > 1).alias("collides")
    )
    return name_usage.join(collision_flags, ["name_kind", "translated_name"]).select(
        *name_usage.columns, "collides"
    )
