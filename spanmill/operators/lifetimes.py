"""Cumulative totals that are flushed every window and expire when their resource becomes inactive.

A resource's lifetime starts at a window with activity and ends once it has been idle for the expiry time. Later
activity starts a new lifetime, in which all its series reset to zero. The inputs are pre-aggregated per time window,
so every window function partition below has at most one row per time window, regardless of a resource's traffic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lag,
    lead,
    least,
    lit,
    sequence,
    timestamp_seconds,
    unix_seconds,
    when,
)

from spanmill.functions.clock import plus_seconds
from spanmill.operators.ordering import running_frame
from spanmill.session import get_shuffle_partitions


def accumulate_deltas(
    deltas: DataFrame, series_keys: Sequence[str], value_columns: Sequence[str]
) -> DataFrame:
    """Convert deltas per series and ``window_start`` to running totals that never expire. Idle windows get no row."""
    cumulative_window = running_frame(
        Window.partitionBy(*series_keys).orderBy("window_start")
    )
    totals = {name: F.sum(name).over(cumulative_window) for name in value_columns}
    # Each row is small but expands to many samples, so partitions must not be coalesced by size.
    return deltas.repartition(
        get_shuffle_partitions(deltas.sparkSession), *series_keys
    ).withColumns(totals)


def with_lifetimes(
    activity: DataFrame, resource_keys: Sequence[str], expiry_seconds: int
) -> DataFrame:
    """Sessionize resource activity into lifetimes, filling in ``life_start`` and adding ``last_active``.

    Expects one row per resource and ``window_start``. The input ``life_start`` is null, except on rows that carry
    over the latest activity from a previous batch.
    """
    resource_window = Window.partitionBy(*resource_keys).orderBy("window_start")
    within_expiry = col("window_start") <= plus_seconds(
        lag("window_start").over(resource_window), expiry_seconds
    )
    return (
        activity.withColumn(
            "opening",
            when(within_expiry, None).otherwise(coalesce("life_start", "window_start")),
        )
        .withColumn("life_start", F.max("opening").over(running_frame(resource_window)))
        .withColumn(
            "last_active",
            F.max("window_start").over(
                Window.partitionBy(*resource_keys, "life_start")
            ),
        )
        .drop("opening")
    )


def compute_cumulative_intervals(
    deltas: DataFrame,
    resource_keys: Sequence[str],
    series_keys: Sequence[str],
    value_columns: Sequence[str],
    horizon: Column,
    flush_seconds: int,
    expiry_seconds: int,
    previous: DataFrame | None = None,
) -> DataFrame:
    """Compute running totals of the per-window ``value_columns``, each with its validity interval.

    An interval runs from ``first_window`` through ``last_window``. It ends when the series changes, when its
    resource expires, or at ``horizon``, the latest known window, in which case ``is_open`` is true. To resume
    existing totals, pass the intervals up to the previous horizon as ``previous``. ``series_keys`` must include
    ``resource_keys``.
    """
    window = col("window_start")
    updates = deltas.select(
        *series_keys,
        *value_columns,
        window,
        window.alias("changed"),
        lit(None).cast("timestamp").alias("life_start"),
    )
    if previous is not None:
        state = previous.filter("is_open").withColumnsRenamed(
            {"last_active": "window_start", "last_window": "changed"}
        )
        updates = updates.unionByName(state.select(*updates.columns))
    activity = updates.groupBy(*resource_keys, window).agg(
        F.max("life_start").alias("life_start")
    )

    lifetime_window = Window.partitionBy(*series_keys, "life_start").orderBy("changed")
    lifetime_end = least(
        plus_seconds("last_active", expiry_seconds - expiry_seconds % flush_seconds),
        horizon,
    )
    last_window = coalesce(
        plus_seconds(lead("changed").over(lifetime_window), -flush_seconds),
        lifetime_end,
    )
    # A carried-over total was already flushed for the previous batch's last window, so it resumes one window later.
    first_window = plus_seconds(
        "changed", when(col("life_start").isNull(), 0).otherwise(flush_seconds)
    )
    return (
        updates.withColumn("first_window", first_window)
        .drop("life_start")
        .join(
            with_lifetimes(activity, resource_keys, expiry_seconds),
            [*resource_keys, "window_start"],
            "left",
        )
        # Each interval row is small but expands to many flushes, so partitions must not be coalesced by size.
        .repartition(get_shuffle_partitions(deltas.sparkSession), *series_keys)
        .select(
            *series_keys,
            "life_start",
            "last_active",
            "first_window",
            last_window.alias("last_window"),
            *(
                F.sum(name).over(running_frame(lifetime_window)).alias(name)
                for name in value_columns
            ),
        )
        .filter(col("first_window") <= col("last_window"))
        .withColumn("is_open", col("last_window") == horizon)
    )


def flushes(intervals: DataFrame, flush_seconds: int) -> DataFrame:
    """Explode each interval into one row per window, with the window's end as ``flush_ts``."""
    window_starts = sequence(
        unix_seconds("first_window"), unix_seconds("last_window"), lit(flush_seconds)
    )
    return (
        intervals.withColumn("start_second", explode(window_starts))
        .withColumn("flush_ts", timestamp_seconds(col("start_second") + flush_seconds))
        .drop("start_second", "first_window", "last_window", "last_active", "is_open")
    )
