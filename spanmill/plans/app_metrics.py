"""Queries over metrics exported by applications."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    concat_ws,
    count,
    inline,
    lit,
    transform,
)

from spanmill.functions.buckets import array_sum
from spanmill.jobs.metrics_union import union_metrics
from spanmill.operators.metric_decoding import (
    SUM,
    decode_points,
    deduplicate_points,
    get_rejected_messages,
    triage_metric_messages,
)
from spanmill.operators.temporality import merge_histograms, with_running_total
from spanmill.operators.translation import find_name_collisions
from spanmill.plans.replay import drain
from spanmill.sinks.sample_store import SampleStore
from spanmill.sinks.tables import create_table
from spanmill.sources.tables import METRIC_MESSAGES, SPANS
from spanmill.storage import materialize, new_work_path
from spanmill.streaming.app_metrics import AppMetricsJob


def app_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream metric exports into a sample store as cumulative series and return the stored samples."""
    output_dir = new_work_path(spark, "app-metrics")
    store = SampleStore(spark, f"{output_dir}/store")
    AppMetricsJob(spark, METRIC_MESSAGES.source(data_dir), store, output_dir).start(
        drain(spark, output_dir)
    )
    return store.read().select("series_key", "timestamp_ms", "sample_value")


def metrics_union_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write application and span metrics to one table and summarise its samples by origin, job and metric."""
    samples = union_metrics(
        METRIC_MESSAGES.read(spark, data_dir),
        SPANS.read(spark, data_dir),
        new_work_path(spark, "metrics-union"),
    )
    return samples.groupBy("origin", "job", "metric_name").agg(
        count("*").alias("sample_count"),
        F.min("timestamp_ms").alias("first_ms"),
        F.max("timestamp_ms").alias("last_ms"),
    )


def decode_metric_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the accepted points, including bounds and bucket counts, to a typed table and read them back."""
    points = create_table(_read_points(spark, data_dir), new_work_path(spark, "points"))
    attributes = transform(
        "attributes", lambda pair: concat(pair["name"], lit("="), pair["value"])
    )
    return points.select(
        "request_id",
        "point_position",
        "service_name",
        "instance_id",
        "metric_name",
        "unit",
        "metric_type",
        "is_delta",
        "is_monotonic",
        concat_ws(",", attributes).alias("attribute_text"),
        "start_ns",
        "time_ns",
        "point_value",
        array_size("bucket_counts").alias("bucket_count"),
        array_sum(col("bucket_counts")).alias("observation_count"),
    )


def metric_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write invalid exports to a quarantine table and count the rejects by request, metric and reason."""
    rejects = get_rejected_messages(
        triage_metric_messages(METRIC_MESSAGES.read(spark, data_dir))
    )
    return (
        create_table(rejects, new_work_path(spark, "metric-rejects"))
        .select("request_id", inline("faults"))
        .groupBy("request_id", "metric_name", "reason")
        .agg(count("*").alias("reject_count"))
    )


def metric_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Prometheus translation of each metric name and attribute key, flagging collisions."""
    return find_name_collisions(_read_points(spark, data_dir))


def delta_to_cumulative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delta sum point with its running total, which resets after five minutes of inactivity."""
    point_columns = [
        "request_id",
        "point_position",
        "service_name",
        "instance_id",
        "metric_name",
    ]
    delta_sums = _read_points(spark, data_dir).filter(
        (col("metric_type") == SUM) & col("is_delta")
    )
    deltas = materialize(deduplicate_points(delta_sums, *point_columns, "point_value"))
    return with_running_total(deltas, ["source_id"], "point_value").select(
        *point_columns,
        "timestamp_ms",
        "life_start_ms",
        col("point_value").alias("delta_value"),
        "running_total",
    )


def app_histogram_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge histograms across instances into one per service, metric and five-minute window."""
    return merge_histograms(_read_points(spark, data_dir), window_seconds=300)


def _read_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_points(METRIC_MESSAGES.read(spark, data_dir))
