"""Union application metrics with span-derived metrics and translate them into a single sample table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, count_if, lit, unix_millis

from spanmill.functions.buckets import LatencyBuckets
from spanmill.functions.clock import plus_seconds, utc_date, window_start
from spanmill.functions.dimensions import Dimensions
from spanmill.operators.lifetimes import accumulate_deltas
from spanmill.operators.metric_decoding import (
    SOURCE_COLUMNS,
    get_accepted_points,
    deduplicate_points,
    get_rejected_messages,
    triage_metric_messages,
)
from spanmill.operators.samples import with_sample_date
from spanmill.operators.span_metrics import FLUSH_SECONDS, aggregate_histograms
from spanmill.operators.translation import build_span_metric_points, translate
from spanmill.sinks.sample_store import SampleStore
from spanmill.sinks.tables import replace_partitions
from spanmill.storage import intermediate_tables, materialize, materialize_with_metric

APP_ORIGIN, SPAN_ORIGIN = "app", "spans"


def union_metrics(
    metric_messages: DataFrame,
    spans: DataFrame,
    target_path: str,
    dimensions: Dimensions = Dimensions(),
    buckets: LatencyBuckets = LatencyBuckets(),
    window_seconds: int = FLUSH_SECONDS,
    store: SampleStore | None = None,
) -> DataFrame:
    """Write application and span metrics to ``<target_path>/samples`` and return that table.

    Deltas are converted to running totals. Every sample keeps its ``origin`` and ``job``, and output samples are not
    deduplicated. Rejected messages go to ``<target_path>/quarantine``. Both tables are partitioned by date, and a
    rerun overwrites the partitions it covers. If ``store`` is given, the samples are also appended to it.
    """
    point_columns = [*SOURCE_COLUMNS, "point_value", "bucket_counts"]

    def tag_with_origin(points: DataFrame, origin: str) -> DataFrame:
        source_id = concat(lit(origin).cast("binary"), "source_id").alias("source_id")
        return points.select(
            lit(origin).alias("origin"), source_id, "timestamp_ms", *point_columns
        )

    with intermediate_tables(spans.sparkSession):
        triaged = materialize(triage_metric_messages(metric_messages))
        rejects = get_rejected_messages(triaged).withColumn(
            "arrival_date", utc_date(unix_millis("arrival_ts"))
        )
        replace_partitions(rejects, f"{target_path}/quarantine", "arrival_date")

        deltas = aggregate_histograms(
            spans,
            [window_start("arrival_ts", window_seconds), *dimensions.columns()],
            buckets,
        )
        totals = accumulate_deltas(
            deltas, dimensions.names, ["calls", "duration_ns", *buckets.columns]
        )
        window_end = plus_seconds("window_start", window_seconds)
        span_points = build_span_metric_points(
            totals, dimensions.names, buckets, window_end
        )
        app_points = deduplicate_points(get_accepted_points(triaged), *point_columns)
        all_points = tag_with_origin(app_points, APP_ORIGIN).unionByName(
            tag_with_origin(span_points, SPAN_ORIGIN)
        )
        points, null_date_count = materialize_with_metric(
            with_sample_date(all_points), count_if(col("sample_date").isNull())
        )
        # Spans without an arrival time produce points with a null date, which would match no names in a join on date.
        if null_date_count:
            samples = with_sample_date(translate(points, "origin"))
        else:
            samples = translate(points, "origin", sorted_by=["sample_date"])
        if store:
            store.append(samples)
        return replace_partitions(samples, f"{target_path}/samples", "sample_date")
