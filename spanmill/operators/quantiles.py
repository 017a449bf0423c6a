"""Exact percentiles per group, without sorting or collecting a group in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    log1p,
    octet_length,
    signum,
    spark_partition_id,
    struct,
    to_json,
    when,
)

from spanmill.functions.clock import floor_div
from spanmill.operators.lookups import Lookup
from spanmill.operators.ordering import running_frame
from spanmill.storage import materialize_with_metric

MAX_SORTED_VALUES = 1_000_000

_CELLS_PER_E_FOLD = 16
_CELLS_PER_SPLIT = 4_096


def compute_exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    min_count: int = 1,
    max_sorted_values: int = MAX_SORTED_VALUES,
) -> DataFrame:
    """Return ``value_count`` and one column per entry of ``percentiles`` for groups of at least ``min_count`` rows.

    Percentile ``p`` of ``n`` integers is the value at ascending rank ``ceil(p * n / 100)`` (nearest-rank method), so
    100 is the maximum. A log-scale histogram locates the cell containing each target rank. Cells with more than
    ``max_sorted_values`` distinct values are split until they are within that limit, and only the values in the
    selected cells are sorted. Keys and values must not be null, and ``df`` is read at least twice.
    """
    value = col("value")
    low = col("low")
    high = col("high")
    df = df.select(*keys, col(value_col).alias("value")).withColumn(
        "magnitude", _log_scale_cell(value)
    )
    histogram = (
        _aggregate_cells(df, [*keys, "magnitude"])
        .withColumn("value_count", F.sum("cell_count").over(Window.partitionBy(*keys)))
        .filter(col("value_count") >= min_count)
        .withColumn("magnitude_count", col("cell_count"))
        .withColumn("percent", explode(lit(sorted(set(percentiles.values())))))
        .withColumn(
            "position",
            greatest(floor_div(col("value_count") * col("percent") + 99, 100), lit(1)),
        )
    )

    def refine_cells(target_cells: DataFrame, cell: Column) -> DataFrame:
        keyed_cells = target_cells.withColumn("magnitude", _log_scale_cell(low))
        row_bytes = 128 + 2 * octet_length(to_json(struct(*keys)))
        lookup = Lookup.store(
            keyed_cells,
            [*keys, "magnitude"],
            uses=col("magnitude_count"),
            row_bytes=row_bytes,
        )
        # Salt hot cells by input partition ID, so that even identical values are spread across tasks.
        candidates = lookup.join(
            df.withColumn("task", spark_partition_id()), spread_by=["task"]
        )
        candidates = candidates.filter(value.between(low, high))
        target_keys = [*keys, "value_count", "magnitude_count", "percent", "position"]
        return _find_percentile_cells(
            _aggregate_cells(candidates, [*target_keys, cell.alias("cell")]).drop(
                "cell"
            ),
            keys,
        )

    cardinality_bound = F.max(least("cell_count", high - low + 1))
    target_cells, max_cardinality = materialize_with_metric(
        _find_percentile_cells(histogram, keys), cardinality_bound
    )
    while (max_cardinality or 0) > max_sorted_values:
        cell = floor_div(value - low, floor_div(high - low, _CELLS_PER_SPLIT) + 1)
        target_cells, max_cardinality = materialize_with_metric(
            refine_cells(target_cells, cell), cardinality_bound
        )
    aggregates = [
        F.max(when(col("percent") == percent, low)).alias(name)
        for name, percent in percentiles.items()
    ]
    return (
        refine_cells(target_cells, value).groupBy(*keys, "value_count").agg(*aggregates)
    )


def _log_scale_cell(value: Column) -> Column:
    """Return a log-scale cell index, non-decreasing in ``value``. About 1,400 cells cover all 64-bit integers."""
    number = value.cast("double")
    return (signum(number) * ceil(log1p(F.abs(number)) * _CELLS_PER_E_FOLD)).cast("int")


def _aggregate_cells(df: DataFrame, group_by: Sequence[Column | str]) -> DataFrame:
    return df.groupBy(*group_by).agg(
        count("*").alias("cell_count"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )


def _find_percentile_cells(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find the cell containing ``position`` per group and percentile, and make ``position`` relative to that cell."""
    cell_window = Window.partitionBy(*keys, "percent").orderBy("low")
    preceding_count = F.sum("cell_count").over(running_frame(cell_window)) - col(
        "cell_count"
    )
    return cells.withColumn("position", col("position") - preceding_count).filter(
        col("position").between(1, col("cell_count"))
    )
