"""Cumulative counters that never reset and accept late updates to any past window."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col
from pyspark.sql.types import StructType

from spanmill.functions.clock import timestamp_from_seconds
from spanmill.operators.ordering import running_frame
from spanmill.session import get_shuffle_partitions
from spanmill.sinks.journal import Journal, MergeOnReadTable, sum_by_keys
from spanmill.sinks.tables import LoadTable


class RunningTotals:
    """Stores per-window deltas and a grand total for each series.

    The running total at any point is the grand total minus all later deltas, so a step only reads from its earliest
    window onward, regardless of the age of the series. The first column in ``values`` must be the window's record
    count, which is zero for an empty window.
    """

    def __init__(
        self, spark: SparkSession, path: str, series: str, values: str
    ) -> None:
        self.series = StructType.fromDDL(series).names
        self.values = StructType.fromDDL(values).names
        self.gains = Journal(
            spark,
            f"{path}/gains",
            f"window_start timestamp, {series}, {values}",
            "window_start",
        )
        table = LoadTable(spark, f"{path}/totals", f"{series}, {values}")
        self.totals = MergeOnReadTable(
            table, lambda df: sum_by_keys(df, self.series, self.values)
        )

    def add(self, deltas: DataFrame, step_number: int) -> None:
        """Record a step's positive or negative deltas per series and ``window_start``."""
        self.gains.append(deltas, step_number)
        self.totals.update(self.gains.read([step_number]), step_number)

    def since(self, start_seconds: int, step_number: int) -> DataFrame:
        """Return the running totals at the end of each window from ``start_seconds`` onward, as of the given step.

        Only windows that are or once were non-empty are included. ``held`` is the window's own record count, and
        ``is_changed`` indicates whether the step updated that window or an earlier one.
        """
        window_start = col("window_start")
        load_id = col("load")
        recent_deltas = self.gains.read(range(step_number + 1), since=start_seconds)
        negated_deltas = recent_deltas.filter(load_id < step_number).withColumns(
            {name: -col(name) for name in self.values}
        )
        opening_totals = self.totals.read(before=step_number).unionByName(
            negated_deltas.drop("window_start", "load")
        )
        window_spec = running_frame(
            Window.partitionBy(*self.series).orderBy(window_start)
        )
        return (
            recent_deltas.unionByName(opening_totals, allowMissingColumns=True)
            .groupBy(*self.series, window_start)
            .agg(
                *(F.sum(name).alias(name) for name in self.values),
                bool_or(load_id.eqNullSafe(step_number)).alias("is_changed"),
            )
            # Pin the partition count so AQE does not coalesce by size: each row is small but expands into many samples.
            .repartition(
                get_shuffle_partitions(recent_deltas.sparkSession), *self.series
            )
            .withColumn("held", col(self.values[0]))
            .withColumns({name: F.sum(name).over(window_spec) for name in self.values})
            .withColumn("is_changed", bool_or("is_changed").over(window_spec))
            .filter(window_start >= timestamp_from_seconds(start_seconds))
        )
