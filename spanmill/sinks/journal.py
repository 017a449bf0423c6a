"""Append-only streaming tables, where the cost of a micro-batch scales with its own row count."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_contains, col, unix_seconds, when

from spanmill import storage
from spanmill.functions.clock import floor_div, timestamp_from_seconds
from spanmill.functions.otlp import ACCEPTED
from spanmill.sinks.tables import LoadTable

PARTITION_SECONDS = 3_600

_HOUR_PARTITION_GLOB = "{-,[0-9]}*"


class Journal:
    """An append-only table of numbered loads, partitioned by the hour of ``time`` so range reads prune partitions.

    Rows whose ``outcome`` is not accepted are partitioned by that outcome instead. A single write therefore commits
    both a job's history and its quarantine, which keeps the two consistent.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, time_col: str
    ) -> None:
        self.table = LoadTable(spark, path, f"{schema}, slot string", "slot")
        self.time = time_col
        self._own_loads: set[int] = set()

    def append(self, df: DataFrame, load: int) -> None:
        """Append a load, skipping it if it is already committed."""
        if self.table.has(load):
            return
        partition = floor_div(unix_seconds(self.time), PARTITION_SECONDS).cast("string")
        if "outcome" in df.columns:
            partition = when(col("outcome") == ACCEPTED, partition).otherwise(
                col("outcome")
            )
        self.table.write(df.withColumn("slot", partition), load)
        self._own_loads.add(load)

    def read(
        self,
        loads: Collection[int] | None = None,
        since: int | None = None,
        until: int | None = None,
    ) -> DataFrame:
        """Read the accepted rows of ``loads`` (default: all) within ``[since, until)``, in epoch seconds."""
        partitions = [_HOUR_PARTITION_GLOB]
        if since is not None:
            hours = (
                hour for hour in self.hours() if hour >= since // PARTITION_SECONDS
            )
            partitions = [
                str(hour)
                for hour in hours
                if until is None or hour * PARTITION_SECONDS < until
            ]
        df = self.table.read_all(loads, partitions).drop("slot")
        if since is not None:
            df = df.filter(col(self.time) >= timestamp_from_seconds(since))
        return (
            df
            if until is None
            else df.filter(col(self.time) < timestamp_from_seconds(until))
        )

    def set_aside(self, *outcomes: str) -> DataFrame:
        """Read the quarantined rows with the given outcomes."""
        return self.table.read_all(partitions=outcomes).withColumnRenamed(
            "slot", "outcome"
        )

    def hours(self) -> list[int]:
        """Return the hourly partitions in ascending order, as hours since the epoch."""
        return sorted(
            int(name) for name in self.table.partitions() if name.lstrip("-").isdigit()
        )

    def forget(self, before: int) -> None:
        """Delete this run's data from hourly partitions that end no later than ``before``, in epoch seconds."""
        for hour in self.hours():
            if (hour + 1) * PARTITION_SECONDS <= before:
                for _, folder in self.table.folders(self._own_loads, str(hour)):
                    storage.delete_path(self.table.spark, folder)


@dataclass
class MergeOnReadTable:
    """A table with one row per key, upserted by each load. ``merge`` reduces its input to one row per key.

    A load writes only a delta, and reads merge the deltas. Every ``period``-th load writes a full snapshot instead,
    which bounds read amplification. The run then deletes any of its own loads that readers no longer need.
    """

    table: LoadTable
    merge: Callable[[DataFrame], DataFrame]
    period: int = 64
    _own_loads: list[int] = field(default_factory=list, init=False, repr=False)

    def update(self, changes_df: DataFrame, load: int) -> None:
        """Upsert a load, skipping it if it is already committed. Load IDs must be consecutive, starting at 0."""
        if self.table.has(load):
            return
        is_snapshot = load % self.period == 0
        base_df = self.read(before=load if is_snapshot else 0)
        self.table.write(
            self.merge(base_df.unionByName(changes_df.select(*base_df.columns))), load
        )
        self._own_loads.append(load)
        while is_snapshot and self._own_loads[0] < load - self.period:
            self.table.discard_own(self._own_loads.pop(0))

    def read(self, before: int | None = None) -> DataFrame:
        """Read the table's state prior to load ``before``, or its current state by default."""
        end_load = self.table.next_load() if before is None else before
        loads = range(max(end_load - 1, 0) // self.period * self.period, end_load)
        df = self.table.read_all(loads).drop("load")
        return self.merge(df) if len(loads) > 1 else df


def sum_by_keys(
    df: DataFrame, key_cols: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    return df.groupBy(*key_cols).agg(*(F.sum(name).alias(name) for name in value_cols))


def compute_deltas(
    current_df: DataFrame, before: DataFrame, value_cols: Sequence[str]
) -> DataFrame:
    """Return the delta rows to append so a table's ``sum_by_keys`` totals change from ``before`` to ``current_df``."""
    negated_df = before.withColumns({name: -col(name) for name in value_cols})
    deltas_df = sum_by_keys(
        current_df.unionByName(negated_df),
        current_df.drop(*value_cols).columns,
        value_cols,
    )
    return deltas_df.filter(
        array_contains(array(*(col(name) != 0 for name in value_cols)), True)
    )
