"""Queries that write to, export from and read the time-series store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, zeroifnull

from spanmill.functions.series import finite_or_null
from spanmill.jobs.sample_delivery import deliver_samples, write_downsampled
from spanmill.jobs.sample_upsert import SampleUpsertTable
from spanmill.operators import dashboards
from spanmill.operators.cardinality import profile_labels
from spanmill.operators.red import METRIC_PREFIX
from spanmill.operators.samples import (
    find_gaps,
    get_finite_samples,
    is_counter,
    with_increase,
)
from spanmill.operators.selectors import evaluate_selectors
from spanmill.operators.temporality import with_running_total
from spanmill.plans.replay import drain
from spanmill.sinks.remote_write import RemoteWriteSink, read_delivered
from spanmill.sinks.sample_store import SampleStore
from spanmill.sinks.transports import FolderTransport
from spanmill.sources.tables import METRIC_SAMPLES, SERIES_SELECTORS
from spanmill.storage import materialize, new_work_path
from spanmill.streaming.counter_merging import CounterMergingJob
from spanmill.streaming.samples import (
    LatestSampleJob,
    SampleAdmissionJob,
    SampleIngestJob,
)

MEMORY_METRIC = "process_memory_bytes"


def remote_write_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send stored samples as remote-write requests and summarise the delivered samples per series."""
    output = new_work_path(spark, "delivery")
    endpoint = FolderTransport(f"{output}/endpoint")
    deliver_samples(
        METRIC_SAMPLES.read(spark, data_dir),
        RemoteWriteSink(endpoint, f"{output}/receipts"),
        output,
        0,
    )
    finite_value = finite_or_null(col("sample_value"))
    return (
        read_delivered(spark, endpoint.folder)
        .groupBy("series_key")
        .agg(
            count("*").alias("sample_count"),
            F.min("timestamp_ms").alias("first_ms"),
            F.max("timestamp_ms").alias("last_ms"),
            count(finite_value).alias("finite_count"),
            zeroifnull(F.sum(finite_value)).alias("finite_sum"),
        )
    )


def sample_store_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream samples into a store, compact it, and return its contents with non-finite values as null."""
    job = SampleIngestJob(
        spark, METRIC_SAMPLES.source(data_dir), new_work_path(spark, "sample-store")
    )
    job.start(drain(spark, job.output))
    job.store.compact()
    finite_value = finite_or_null(col("sample_value")).alias("sample_value")
    return job.store.read().select(
        "sample_date",
        "series_key",
        "timestamp_ms",
        finite_value,
        "batch_id",
        "write_count",
    )


def counter_preaggregation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate streamed instance counters into per-minute service counters, handling resets from restarts."""
    output = new_work_path(spark, "counter-merging")
    job = CounterMergingJob(
        spark,
        METRIC_SAMPLES.source(data_dir),
        SampleStore(spark, f"{output}/store"),
        output,
    )
    job.start(drain(spark, output))
    return job.merged()


def sample_store_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert samples in 20-minute batches and report the changes per batch and date."""
    store = SampleUpsertTable(spark, new_work_path(spark, "sample-upsert"))
    store.upsert(METRIC_SAMPLES.read(spark, data_dir), load_seconds=1_200)
    return store.changes()


def sample_admission_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the streamed samples per series that a store requiring increasing timestamps would accept or reject."""
    job = SampleAdmissionJob(
        spark, METRIC_SAMPLES.source(data_dir), new_work_path(spark, "sample-admission")
    )
    job.start(drain(spark, job.output))
    return job.tallies.read()


def latest_sample_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value per series after draining the stream. A non-finite value marks the series as stale."""
    job = LatestSampleJob(
        spark, METRIC_SAMPLES.source(data_dir), new_work_path(spark, "latest-sample")
    )
    job.start(drain(spark, job.output))
    return job.values()


def sample_downsampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write 5-minute aggregates for each series and return the downsampled table."""
    output = new_work_path(spark, "downsampled")
    return write_downsampled(
        METRIC_SAMPLES.read(spark, data_dir), output, window_seconds=300
    ).drop("sample_date")


def select_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the samples that match each series selector."""
    return evaluate_selectors(
        METRIC_SAMPLES.read(spark, data_dir), SERIES_SELECTORS.read(spark, data_dir)
    )


def counter_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the increase and rate for each finite sample of a cumulative counter."""
    return with_increase(
        get_finite_samples(METRIC_SAMPLES.read(spark, data_dir).filter(is_counter()))
    )


def stored_red_cumulative_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert stored RED series from per-window deltas to the cumulative totals that counter rates require."""
    is_request_series = col("metric_name").isin(
        f"{METRIC_PREFIX}_count", f"{METRIC_PREFIX}_sum"
    )
    delta_samples = materialize(
        get_finite_samples(
            METRIC_SAMPLES.read(spark, data_dir).filter(is_request_series)
        )
    )
    return with_running_total(delta_samples, ["series_key"], "sample_value").select(
        "series_key",
        "timestamp_ms",
        "life_start_ms",
        col("sample_value").alias("window_value"),
        "running_total",
    )


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in stored series. RED series are excluded because they have no samples while a service is idle."""
    non_red_samples = METRIC_SAMPLES.read(spark, data_dir).filter(
        ~col("metric_name").startswith(METRIC_PREFIX)
    )
    return find_gaps(get_finite_samples(non_red_samples))


def dashboard_range_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the memory and queue depth gauges per job at 1-minute steps."""
    return dashboards.evaluate_gauge_range(
        METRIC_SAMPLES.read(spark, data_dir),
        [MEMORY_METRIC, "queue_depth"],
        step_ms=60_000,
    )


def stored_red_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rate, error ratio and mean latency per service and 5-minute window from stored RED series."""
    return dashboards.build_red_dashboard(
        METRIC_SAMPLES.read(spark, data_dir), window_seconds=300
    )


def stored_error_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute call rate and error ratio per job and 5-minute window from stored call counters."""
    return dashboards.compute_call_error_ratio(
        METRIC_SAMPLES.read(spark, data_dir), window_seconds=300
    )


def stored_histogram_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50 and p95 latency per job and 5-minute window from stored histogram buckets."""
    return dashboards.estimate_bucket_quantiles(
        METRIC_SAMPLES.read(spark, data_dir), 300, {"p50_ms": 50, "p95_ms": 95}
    )


def memory_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate memory usage by job and the version each instance was running at sample time."""
    usage = dashboards.aggregate_gauge_by_version(
        METRIC_SAMPLES.read(spark, data_dir), MEMORY_METRIC
    )
    return usage.withColumnsRenamed(
        {"mean_value": "mean_bytes", "max_value": "max_bytes"}
    )


def label_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile label cardinality to show which labels drive each metric's series count."""
    return profile_labels(METRIC_SAMPLES.read(spark, data_dir))
