"""Convert cumulative span-derived metrics to Prometheus series.

Inputs have one row per series and ``flush_ts``, with totals for ``calls``, ``duration_ns`` and each bucket.
Outputs have one row per sample or, with ``group_by_slice``, one row per series and time slice with a ``points`` array.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    get,
    inline,
    lit,
    map_from_entries,
    posexplode,
    struct,
    transform,
    try_element_at,
    unix_millis,
)

from spanmill.functions.buckets import LatencyBuckets
from spanmill.functions.clock import NANOS_PER_MILLI, NANOS_PER_SECOND, floor_div
from spanmill.functions.series import label_pair
from spanmill.operators.samples import DURATION_METRIC, SLICE_MS, with_series_key
from spanmill.operators.translation import CALLS_METRIC, EVENTS_METRIC
from spanmill.session import get_shuffle_partitions

# The series names and the connection type that service-graph dashboards expect.
GRAPH_METRIC = "traces_service_graph_request"
MESSAGING_CONNECTION = "messaging_system"


class _SeriesSpec(NamedTuple):
    """Definition of one output series derived from a row of totals."""

    metric_name: str
    value: Column
    le: str = ""
    bucket_index: int = -1


def build_histogram_samples(
    totals: DataFrame,
    dimensions: Sequence[str],
    buckets: LatencyBuckets,
    exemplars: DataFrame | None = None,
    group_by_slice: bool = False,
) -> DataFrame:
    """Build call counter and latency histogram samples per row. Bucket samples include their ``exemplar``, if any."""
    specs = [
        _SeriesSpec(f"{CALLS_METRIC}_total", col("calls")),
        *_histogram_series_specs(DURATION_METRIC, buckets, NANOS_PER_MILLI),
    ]
    if exemplars is None:
        return _build_samples(totals, _job_labels(dimensions), specs, group_by_slice)

    id_labels = array(
        *(label_pair(name, col(name)) for name in ("span_id", "trace_id"))
    )
    exemplar = struct(
        F.filter(id_labels, lambda pair: pair["value"].isNotNull()).alias("labels"),
        (col("duration_ns") / NANOS_PER_MILLI).alias("value"),
        floor_div(col("end_ns"), NANOS_PER_MILLI).alias("timestamp_ms"),
    )
    exemplars_by_bucket = map_from_entries(
        collect_list(struct("bucket_index", exemplar))
    ).alias("exemplars")
    join_keys = ["flush_ts", *dimensions]
    with_exemplars = totals.join(
        exemplars.groupBy(*join_keys).agg(exemplars_by_bucket), join_keys, "left"
    )
    return _build_samples(
        with_exemplars, _job_labels(dimensions), specs, group_by_slice
    )


def build_event_samples(
    totals: DataFrame, dimensions: Sequence[str], group_by_slice: bool = False
) -> DataFrame:
    """Build an event counter sample for each row."""
    return _build_samples(
        totals,
        _job_labels(dimensions),
        [_SeriesSpec(f"{EVENTS_METRIC}_total", col("calls"))],
        group_by_slice,
    )


def build_edge_samples(
    totals: DataFrame, buckets: LatencyBuckets, group_by_slice: bool = False
) -> DataFrame:
    """Build samples for each edge's request count, ``failures`` and server latency histogram in seconds."""
    specs = [
        _SeriesSpec(f"{GRAPH_METRIC}_total", col("calls")),
        _SeriesSpec(f"{GRAPH_METRIC}_failed_total", col("failures")),
        *_histogram_series_specs(
            f"{GRAPH_METRIC}_server_seconds", buckets, NANOS_PER_SECOND
        ),
    ]
    return _build_samples(
        totals,
        {name: name for name in ("client", "server", "connection_type")},
        specs,
        group_by_slice,
    )


def _job_labels(dimensions: Sequence[str]) -> dict[str, str]:
    return {"job" if name == "service_name" else name: name for name in dimensions}


def _histogram_series_specs(
    name: str, buckets: LatencyBuckets, unit_ns: int
) -> list[Column]:
    cumulative_counts = zip(
        buckets.labels_in(unit_ns), accumulate(map(col, buckets.columns)), strict=True
    )
    return [
        _SeriesSpec(f"{name}_count", col("calls")),
        _SeriesSpec(f"{name}_sum", col("duration_ns").cast("double") / unit_ns),
        *(
            _SeriesSpec(f"{name}_bucket", count, le, index)
            for index, (le, count) in enumerate(cumulative_counts)
        ),
    ]


def _build_samples(
    totals: DataFrame,
    labels: Mapping[str, str],
    specs: Sequence[_SeriesSpec],
    group_by_slice: bool,
) -> DataFrame:
    """Expand totals into samples. Labels and series keys are expensive, so build them once per series and time slice."""
    timestamp_ms = unix_millis("flush_ts").alias("timestamp_ms")
    exemplar_columns = {"exemplars"} & {*totals.columns}
    point = struct(
        timestamp_ms,
        array(*(spec.value.cast("double") for spec in specs)).alias("values"),
        *exemplar_columns,
    )
    series_metadata = array(
        *(
            struct(*map(lit, (spec.metric_name, spec.le, spec.bucket_index)))
            for spec in specs
        )
    )
    series_metadata = series_metadata.cast(
        "array<struct<metric_name: string, le: string, bucket_index: int>>"
    )
    label_pairs = array(
        *(
            label_pair(name, col(column))
            for name, column in {**labels, "le": "part.le"}.items()
        )
    )
    # A spec's bucket bound overrides any dimension named ``le``, so grouping by that dimension would split a series.
    group_keys = ["slice", *(column for name, column in labels.items() if name != "le")]
    series_slices = (
        totals.withColumn("slice", floor_div(timestamp_ms, SLICE_MS))
        # Each group is small but explodes into many samples, so AQE must not coalesce these partitions by size.
        .repartition(get_shuffle_partitions(totals.sparkSession), *group_keys)
        .groupBy(*group_keys)
        .agg(collect_list(point).alias("points"))
        .select("*", posexplode(series_metadata).alias("place", "part"))
        .select(
            "part.metric_name",
            label_pairs.alias("labels"),
            "part.bucket_index",
            "place",
            "points",
        )
    )

    def build_sample_columns(get_field: Callable[[str], Column]) -> list[Column]:
        value = get(get_field("values"), col("place")).alias("sample_value")
        exemplar = [
            try_element_at(get_field(name), "bucket_index").alias("exemplar")
            for name in exemplar_columns
        ]
        return [get_field("timestamp_ms").alias("timestamp_ms"), value, *exemplar]

    keyed_slices = with_series_key(series_slices)
    series_columns = ["metric_name", "labels", "series_key"]
    if group_by_slice:
        points = transform(
            "points", lambda flush: struct(*build_sample_columns(flush.getField))
        )
        return keyed_slices.select(*series_columns, points.alias("points"))
    return keyed_slices.select("*", inline("points")).select(
        *series_columns, *build_sample_columns(col)
    )
