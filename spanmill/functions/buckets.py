"""Explicit latency histogram buckets and quantile estimation from bucket counts."""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    get,
    lit,
    size,
    transform,
    try_add,
    try_divide,
    try_element_at,
    when,
)

from spanmill.functions.clock import NANOS_PER_MILLI
from spanmill.functions.series import INFINITE_BOUND

# Inclusive upper bounds of the default latency histogram, in milliseconds.
DEFAULT_BOUNDS_MS = (0.1, 1, 2, 6, 10, 100, 250)


@dataclass(frozen=True)
class LatencyBuckets:
    """Disjoint buckets with inclusive upper bounds, plus an overflow bucket for values above the last bound."""

    bounds_ms: tuple[float, ...] = DEFAULT_BOUNDS_MS

    def __post_init__(self) -> None:
        if not self.bounds_ms or any(
            low >= high for low, high in pairwise((0, *self.bounds_ms, float("inf")))
        ):
            raise ValueError(
                f"Bucket bounds must be positive, finite and rising, not {self.bounds_ms}."
            )

    @property
    def columns(self) -> list[str]:
        """Names of the per-bucket count columns."""
        return [f"bucket_{index}" for index in range(len(self.bounds_ms) + 1)]

    @property
    def labels(self) -> list[str]:
        """The ``le`` label of each bucket."""
        return self.labels_in(NANOS_PER_MILLI)

    def labels_in(self, unit_ns: int) -> list[str]:
        bounds = (
            Decimal(str(bound)) * NANOS_PER_MILLI / unit_ns for bound in self.bounds_ms
        )
        return [f"{bound.normalize():f}" for bound in bounds] + [INFINITE_BOUND]

    def index(self, duration_ns: Column) -> Column:
        """Return the bucket index for a duration, comparing in integer nanoseconds."""
        bounds_ns = [
            int(Decimal(str(bound)) * NANOS_PER_MILLI) for bound in self.bounds_ms
        ]
        return sum((duration_ns > bound).cast("int") for bound in bounds_ns).alias(
            "bucket_index"
        )

    def counts(self, weight: Column | int = 1) -> list[Column]:
        """Return one aggregate per bucket, summing ``weight`` over the rows with that ``bucket_index``."""
        return [
            F.sum(when(col("bucket_index") == index, weight).otherwise(0)).alias(name)
            for index, name in enumerate(self.columns)
        ]


def array_sum(counts: Column) -> Column:
    return aggregate(counts, lit(0).cast("bigint"), try_add)


def cumulative_counts(counts: Column) -> Column:
    """Convert per-bucket counts to the cumulative counts that the store expects."""
    return transform(counts, lambda _, index: array_sum(F.slice(counts, 1, index + 1)))


def reaches_rank(
    cumulative_count: Column, total_count: Column, percentile: int
) -> Column:
    """Check whether a cumulative count reaches the percentile's rank. Scaling by 100 avoids floating-point error."""
    return cumulative_count * 100 >= total_count * percentile


def interpolate(
    lower: Column,
    upper: Column,
    lower_count: Column,
    upper_count: Column,
    total_count: Column,
    percentile: int,
) -> Column:
    """Linearly interpolate a percentile within a bucket, given the cumulative counts at its lower and upper bounds.

    ``lower`` and ``lower_count`` are null for the first bucket, which starts at 0.
    """
    lower = coalesce(lower, lit(0.0))
    lower_count = coalesce(lower_count, lit(0))
    return lower + (upper - lower) * try_divide(
        total_count * percentile / 100 - lower_count, upper_count - lower_count
    )


def histogram_quantile(bounds: Column, cumulative: Column, percentile: int) -> Column:
    """Estimate a percentile from cumulative counts: one per finite bound in ``bounds``, followed by one for +Inf.

    Returns the highest finite bound if the percentile falls in the overflow bucket, and null for an empty histogram.
    """
    total_count = try_element_at(cumulative, lit(-1))
    index = size(
        F.filter(
            cumulative, lambda count: ~reaches_rank(count, total_count, percentile)
        )
    )
    lower = get(bounds, index - 1)
    upper = get(bounds, index)
    estimate = interpolate(
        lower,
        upper,
        get(cumulative, index - 1),
        get(cumulative, index),
        total_count,
        percentile,
    )
    return when(total_count > 0, coalesce(estimate, lower))
