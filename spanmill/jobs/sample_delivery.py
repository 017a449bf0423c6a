"""Forward pushed samples to a sink, or downsample them into an aggregate table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import unix_millis

from spanmill import schemas
from spanmill.functions.clock import utc_date
from spanmill.operators.samples import (
    downsample,
    get_finite_samples,
    get_unnamed_samples,
    deduplicate_samples,
)
from spanmill.sinks.sample_store import SampleSink
from spanmill.sinks.tables import LoadTable, replace_partitions


def deliver_samples(
    samples: DataFrame, sink: SampleSink, output_path: str, delivery: int
) -> None:
    """Deduplicate samples by series and timestamp, and write them to the sink.

    Rows without a metric name go to ``<output_path>/quarantine``. A ``delivery`` number that has already been
    committed is skipped, so use a new number for each new input.
    """
    LoadTable(
        samples.sparkSession, f"{output_path}/quarantine", schemas.REFUSED_SAMPLES
    ).write(get_unnamed_samples(samples), delivery)
    sink.write(deduplicate_samples(samples, "metric_name", "labels"), delivery)


def write_downsampled(
    samples: DataFrame, target_path: str, window_seconds: int
) -> DataFrame:
    """Downsample the samples, overwrite the date partitions they cover at ``target_path``, and return that table."""
    aggregates = downsample(get_finite_samples(samples), window_seconds)
    aggregates_with_date = aggregates.withColumn(
        "sample_date", utc_date(unix_millis("window_start"))
    )
    return replace_partitions(aggregates_with_date, target_path, "sample_date")
