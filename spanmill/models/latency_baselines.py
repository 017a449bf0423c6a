"""Compute per-operation latency baselines (median and median absolute deviation) and detect slow outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    greatest,
    lit,
    octet_length,
    spark_partition_id,
)

from spanmill.functions.spans import duration_ns
from spanmill.operators.latency import OPERATION_KEY
from spanmill.operators.lookups import Lookup
from spanmill.operators.quantiles import compute_exact_percentiles
from spanmill.operators.spans import requests
from spanmill.storage import materialize


def learn_baselines(
    spans: DataFrame, min_requests: int = 5, min_spread_ns: int = 1_000
) -> DataFrame:
    """Compute ``median_ns``, ``spread_ns`` (MAD) and ``value_count`` per operation with at least ``min_requests``."""
    durations = requests(spans).select(*OPERATION_KEY, duration_ns())
    medians = compute_exact_percentiles(
        durations, OPERATION_KEY, "duration_ns", {"median_ns": 50}, min_requests
    )
    abs_deviation = F.abs(col("duration_ns") - col("median_ns")).alias("distance")
    deviations = materialize(
        _join_baselines(durations, medians).select(
            *OPERATION_KEY, "median_ns", abs_deviation
        )
    )
    baselines = compute_exact_percentiles(
        deviations, [*OPERATION_KEY, "median_ns"], "distance", {"spread_ns": 50}
    )
    return baselines.withColumn("spread_ns", greatest("spread_ns", lit(min_spread_ns)))


def find_anomalies(
    spans: DataFrame, baselines: DataFrame, min_score: float = 6
) -> DataFrame:
    """Return deduplicated requests whose latency is more than ``min_score`` MADs above their operation's median."""
    return (
        _join_baselines(
            requests(spans).select("record_id", *OPERATION_KEY, "start_ns", "end_ns"),
            baselines,
        )
        .select("record_id", *OPERATION_KEY, duration_ns(), "median_ns", "spread_ns")
        .withColumn("score", (col("duration_ns") - col("median_ns")) / col("spread_ns"))
        .filter(col("score") > min_score)
        .dropDuplicates(["record_id"])
    )


def _join_baselines(df: DataFrame, baselines: DataFrame) -> DataFrame:
    """Join requests to baselines, salting hot operations by input partition id so that duplicates are split up too."""
    row_bytes = 128 + 2 * octet_length(concat(*OPERATION_KEY))
    lookup = Lookup.store(
        baselines, OPERATION_KEY, uses=col("value_count"), row_bytes=row_bytes
    )
    return lookup.join(df.withColumn("task", spark_partition_id()), spread_by=["task"])
