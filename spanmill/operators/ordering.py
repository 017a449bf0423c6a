"""Skew-resistant, order-dependent operators that avoid processing all rows of a key in one task.

A plain window partitioned by series, trace or service sorts all rows of a hot key in a single task. These
operators partition each key into time slices, process the slices in parallel, and combine the results using
one summary row per slice. They read their input twice, so materialize an input that is expensive to compute.
Times are integers in any unit, and neither keys nor times may be null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    lag,
    last,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from spanmill.functions.clock import floor_div
from spanmill.storage import materialize


def running_frame(window: WindowSpec) -> WindowSpec:
    """Return the window frame from the first row up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def preceding_frame(window: WindowSpec) -> WindowSpec:
    """Return the window frame of all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def slice_number(time_col: Column, slice_length: int | Column) -> Column:
    """Return the slice index of a time. It is non-nullable, so both reads of an input share a plan and a shuffle."""
    return coalesce(floor_div(time_col, slice_length), lit(0)).alias("slice")


def repartition_by_slice(
    df: DataFrame, keys: Sequence[str], time_slice: Column
) -> DataFrame:
    """Add ``slice`` and repartition by key and slice. Spark would otherwise reuse an existing partitioning by key."""
    return df.withColumn("slice", time_slice).repartition(*keys, "slice")


def slice_by_range(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    slice_rows: int = 10_000,
) -> DataFrame:
    """Add a ``slice`` that is non-decreasing along ``order_by``, for data where many rows can share a timestamp.

    The output of a distributed sort is split into slices of at most ``slice_rows``, regardless of skew. Range
    partitioning uses random sampling, so the result is materialized to give every reader the same slices.
    """
    row_id = monotonically_increasing_id().alias("slice")
    numbered = df.orderBy(*keys, *order_by).select("*", row_id)
    return materialize(
        numbered.withColumn("slice", slice_number(col("slice"), slice_rows))
    )


def join_slice_summaries(
    df: DataFrame, summaries: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join each row to the summary of its slice. Summaries grow with the data, so they are never broadcast."""
    return df.join(summaries.hint("merge"), [*keys, "slice"]).drop("slice")


def with_preceding_max(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    time_slice: Column,
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``: the maximum ``value`` among the key's preceding rows, or null for its first row.

    ``time_slice`` must be non-decreasing along ``order_by``.
    """
    sliced = repartition_by_slice(df, keys, time_slice)
    prior_slice_maxima = (
        sliced.groupBy(*keys, "slice")
        .agg(F.max(value).alias("greatest"))
        .select(
            *keys,
            "slice",
            F.max("greatest")
            .over(preceding_frame(_slice_order_window(keys)))
            .alias("carried"),
        )
    )
    max_within_slice = F.max(value).over(
        preceding_frame(Window.partitionBy(*keys, "slice").orderBy(*order_by))
    )
    joined = join_slice_summaries(
        sliced.withColumn(output_col, max_within_slice), prior_slice_maxima, keys
    )
    return joined.withColumn(output_col, greatest(output_col, "carried")).drop(
        "carried"
    )


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    slice_length: int,
    columns: Sequence[str] = (),
) -> DataFrame:
    """Add ``previous``: the time and ``columns`` of the key's previous row, with unbounded lookback.

    Times must be unique within a key, so a slice contains at most ``slice_length`` rows.
    """
    time_slice = slice_number(col(time_col), slice_length)
    return with_preceding_max(
        df, keys, [time_col], time_slice, struct(time_col, *columns), "previous"
    )


def sessionize_slices(
    df: DataFrame, keys: Sequence[str], time_col: Column, gap: int, *aggregates: Column
) -> DataFrame:
    """Return one row per key and ``slice`` (``time_col // gap``) with its ``session_start`` and extra ``aggregates``.

    A session ends when the next row is more than ``gap`` later. Rows within a slice are less than ``gap`` apart,
    so a session can only start at the first row of a slice.
    """
    slice_window = _slice_order_window(keys)
    is_same_session = col("first_time") - lag("last_time").over(slice_window) <= gap
    return (
        df.groupBy(*keys, slice_number(time_col, gap))
        .agg(
            F.min(time_col).alias("first_time"),
            F.max(time_col).alias("last_time"),
            *aggregates,
        )
        .withColumn("opening", when(is_same_session, None).otherwise(col("first_time")))
        .withColumn("session_start", F.max("opening").over(running_frame(slice_window)))
        .drop("opening")
    )


def with_sessions(
    df: DataFrame, keys: Sequence[str], time_col: Column, gap: int
) -> DataFrame:
    """Add ``session_start`` and ``session_end``, the first and last time of the row's session."""
    session_end = (
        F.max("last_time")
        .over(Window.partitionBy(*keys, "session_start"))
        .alias("session_end")
    )
    sessions = sessionize_slices(df, keys, time_col, gap).select(
        *keys, "slice", "session_start", session_end
    )
    return join_slice_summaries(
        df.select("*", slice_number(time_col, gap)), sessions, keys
    )


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tolerance: int,
) -> DataFrame:
    """Add ``match`` to each left row: its key's latest right row that is 0 to ``tolerance`` older, or null.

    Right rows are replicated to their own slice and the next, so one sort per slice finds every match without
    generating candidate pairs. Times must be unique within a key on each side, which bounds the size of a slice.
    """
    time_slice = floor_div(col(time_col), max(tolerance, 1))
    replicated_right = right.select(
        *keys,
        time_col,
        struct(*(name for name in right.columns if name not in keys)).alias("offer"),
        explode(array(time_slice, time_slice + 1)).alias("slice"),
    )
    is_left = col("offer").isNull()
    right_first_window = Window.partitionBy(*keys, "slice").orderBy(time_col, is_left)
    latest = col("latest")
    return (
        left.withColumn("slice", time_slice)
        .unionByName(replicated_right, allowMissingColumns=True)
        .withColumn(
            "latest",
            last("offer", ignorenulls=True).over(running_frame(right_first_window)),
        )
        .filter(is_left)
        .select(
            *left.columns,
            when(col(time_col) - latest[time_col] <= tolerance, latest).alias("match"),
        )
    )


def _slice_order_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy("slice")
