"""Time-series sample operators: series keys, deduplication, counter rates, downsampling and gap detection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    inline,
    lit,
    max_by,
    struct,
    timestamp_millis,
    when,
)

from spanmill.functions.clock import MILLIS_PER_SECOND, floor_to, utc_date
from spanmill.functions.series import canonical_labels, is_finite, series_key
from spanmill.operators.ordering import with_previous
from spanmill.operators.quantiles import compute_exact_percentiles
from spanmill.storage import materialize

NO_NAME = "no_name"
DURATION_METRIC = "duration_milliseconds"
STALE_AFTER_MS = 300_000
SLICE_MS = 600_000


def has_metric_name() -> Column:
    return col("metric_name").isNotNull() & (col("metric_name") != "")


def is_counter() -> Column:
    """Check whether the metric is cumulative: a ``_total`` counter or part of the span latency histogram."""
    return col("metric_name").endswith("_total") | col("metric_name").startswith(
        f"{DURATION_METRIC}_"
    )


def write_order() -> Column:
    """Return the deduplication sort key: batch, then value (NaN highest, null lowest). The maximum is kept."""
    return struct("batch_id", "sample_value")


def sample_window(seconds: int) -> Column:
    return timestamp_millis(
        floor_to(col("timestamp_ms"), seconds * MILLIS_PER_SECOND)
    ).alias("window_start")


def with_sample_date(samples: DataFrame) -> DataFrame:
    return samples.withColumn("sample_date", utc_date(col("timestamp_ms")))


def with_series_key(samples: DataFrame) -> DataFrame:
    """Drop samples without a metric name, canonicalize ``labels`` and add ``series_key``."""
    return (
        samples.filter(has_metric_name())
        .withColumn("labels", canonical_labels(col("labels")))
        .withColumn("series_key", series_key(col("metric_name"), col("labels")))
    )


def is_packed_in_runs(samples: DataFrame) -> bool:
    """Check whether keyed samples are packed in runs: one ``points`` array per series and ``SLICE_MS`` time slice."""
    return "points" in samples.columns


def unpack_runs(runs: DataFrame) -> DataFrame:
    """Explode packed runs into one row per sample."""
    return runs.select("metric_name", "labels", "series_key", inline("points"))


def get_unnamed_samples(samples: DataFrame) -> DataFrame:
    """Return the rows that ``with_series_key`` drops, with a quarantine ``reason``."""
    return samples.filter(~has_metric_name()).withColumn("reason", lit(NO_NAME))


def deduplicate_samples(samples: DataFrame, *series_columns: Column | str) -> DataFrame:
    """Return the latest write per ``series_key`` and ``timestamp_ms``, with columns derived from its name or labels."""
    return deduplicate_keyed_samples(
        with_series_key(samples).filter(col("timestamp_ms").isNotNull()),
        *series_columns,
    )


def deduplicate_keyed_samples(
    keyed_samples: DataFrame, *series_columns: Column | str
) -> DataFrame:
    """Deduplicate samples that already have a ``series_key``. See ``deduplicate_samples``."""
    writes = keyed_samples.select(
        "timestamp_ms", "series_key", *series_columns, write_order().alias("write")
    )
    keys = writes.columns[:-1]
    return (
        writes.groupBy(*keys)
        .agg(F.max("write").alias("write"))
        .select(*keys, "write.*")
    )


def get_finite_samples(samples: DataFrame, *series_columns: Column | str) -> DataFrame:
    """Deduplicate samples, then keep the finite values. A sample overwritten by NaN is therefore dropped."""
    return (
        deduplicate_samples(samples, *series_columns)
        .filter(is_finite(col("sample_value")))
        .drop("batch_id")
    )


def with_increase(counters: DataFrame) -> DataFrame:
    """Add ``is_reset``, ``increase`` and the per-second ``rate`` to finite samples of cumulative counters.

    A decrease is a counter reset, and the full new value is the increase. A series' first sample has a null increase.
    """
    value = col("sample_value")
    previous = col("previous")
    is_reset = coalesce(value < previous["sample_value"], lit(False))
    increase = when(is_reset, value).otherwise(value - previous["sample_value"])
    elapsed_seconds = (
        col("timestamp_ms") - previous["timestamp_ms"]
    ) / MILLIS_PER_SECOND
    return (
        with_previous(
            counters, ["series_key"], "timestamp_ms", SLICE_MS, ["sample_value"]
        )
        .withColumns(
            {
                "is_reset": is_reset,
                "increase": increase,
                "rate": increase / elapsed_seconds,
            }
        )
        .drop("previous")
    )


def downsample(finite_samples: DataFrame, window_seconds: int) -> DataFrame:
    """Compute the count, minimum, maximum, sum and last value of each series per window."""
    return finite_samples.groupBy("series_key", sample_window(window_seconds)).agg(
        count("*").alias("sample_count"),
        F.min("sample_value").alias("value_min"),
        F.max("sample_value").alias("value_max"),
        F.sum("sample_value").alias("value_sum"),
        F.max("timestamp_ms").alias("last_ms"),
        max_by("sample_value", "timestamp_ms").alias("value_last"),
    )


def find_gaps(
    finite_samples: DataFrame, factor: float = 1.5, expiry_ms: int = STALE_AFTER_MS
) -> DataFrame:
    """Find intervals between samples that exceed ``factor`` times their series' median interval."""
    timestamp = col("timestamp_ms")
    interval = col("interval_ms")
    intervals = materialize(
        with_previous(finite_samples, ["series_key"], "timestamp_ms", SLICE_MS)
        .select(
            "series_key",
            timestamp,
            (timestamp - col("previous.timestamp_ms")).alias("interval_ms"),
        )
        .filter(interval.isNotNull())
    )
    medians = materialize(
        compute_exact_percentiles(
            intervals, ["series_key"], "interval_ms", {"usual_ms": 50}
        )
    )
    return (
        intervals.join(medians, "series_key")
        .filter(interval > factor * col("usual_ms"))
        .select(
            "series_key",
            (timestamp - interval).alias("gap_start_ms"),
            timestamp.alias("gap_end_ms"),
            "usual_ms",
            (interval > expiry_ms).alias("beyond_expiry"),
        )
    )
