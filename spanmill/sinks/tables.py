"""Idempotent Parquet writes that can be retried after a failure without losing or duplicating rows."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import StructType

from spanmill import storage

_LOAD_COLUMN = "load"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def create_table(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write a new table and read it back. ``path`` must not already exist."""
    rows.write.partitionBy(*partition_by).parquet(path)
    return _read_back(rows, path)


def replace_partitions(
    rows: DataFrame, path: str, partition_by: str, *more_partition_by: str
) -> DataFrame:
    """Overwrite only the partitions present in ``rows`` and return the full table."""
    _overwrite_partitions(rows, path, [partition_by, *more_partition_by])
    return _read_back(rows, path)


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as empty and prunes from unions and joins."""
    return (
        spark.range(0)
        .select(lit(None).cast(StructType.fromDDL(schema)).alias("row"))
        .select("row.*")
        .limit(0)
    )


def _overwrite_partitions(rows: DataFrame, path: str, partition_by: list[str]) -> None:
    rows.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy(*partition_by).parquet(path)


def _read_back(rows: DataFrame, path: str) -> DataFrame:
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


@dataclass(frozen=True)
class LoadTable:
    """A table written in numbered loads, such as the micro-batches of a stream.

    A load is written to ``<path>/[<partition_by>=<value>/]load=<number>`` and committed by a marker file in
    ``<path>/_loads``. Readers therefore never see a partial load, and rewriting a committed load is a no-op.
    Earlier loads are immutable; ``superseded_folders`` lists what a retention job may expire.
    """

    spark: SparkSession
    path: str
    schema: str
    partition_by: str | None = None

    def loads(self) -> list[int]:
        """Return the committed load IDs in ascending order."""
        return sorted(map(int, storage.names(self.spark, self._marker("*"))))

    def next_load(self) -> int:
        return max(self.loads(), default=-1) + 1

    def has(self, load: int) -> bool:
        return storage.exists(self.spark, self._marker(load))

    def write(
        self,
        rows: DataFrame,
        load: int,
        covers: Iterable[str] = (),
        sort_by: Sequence[str] = (),
    ) -> None:
        """Write and commit a load, skipping it if it is already committed.

        ``covers`` lists partitions to include in the load even if it has no rows for them.
        """
        if self.has(load):
            return
        partition_cols = [self.partition_by] if self.partition_by else []
        cast_exprs = [
            f"cast(`{col.name}` as {col.dataType.simpleString()}) as `{col.name}`"
            for col in self._fields
        ]
        rows = rows.selectExpr(*cast_exprs, f"{load:d} as {_LOAD_COLUMN}")
        if sort_by:
            rows = rows.sortWithinPartitions(*partition_cols, _LOAD_COLUMN, *sort_by)
        _overwrite_partitions(rows, self.path, [*partition_cols, _LOAD_COLUMN])
        for partition in covers if partition_cols else [None]:
            storage.make_folder(self.spark, self._folder(partition, load))
        storage.touch(self.spark, self._marker(load))

    def read_all(
        self, loads: Collection[int] | None = None, partitions: Iterable[str] = ("*",)
    ) -> DataFrame:
        """Read the given loads and partitions (default: all), with the ``load`` column. Use for append-only tables."""
        loads = self.loads() if loads is None else loads
        return self._read(
            [
                folder
                for partition in partitions
                for _, folder in self.folders(loads, partition)
            ]
        )

    def read_latest(self, before: int | None = None) -> DataFrame:
        """Read each partition from the latest load that covers it. Use for tables whose loads overwrite partitions."""
        latest_folders = dict(
            self.folders(
                [load for load in self.loads() if before is None or load < before]
            )
        )
        return self._read(list(latest_folders.values())).drop(_LOAD_COLUMN)

    def superseded_folders(self) -> list[str]:
        """List the folders that ``read_latest`` no longer needs, for either current reads or a latest-load retry."""
        folders = self.folders(self.loads()[:-1])
        retained_folders = dict(folders)
        return [
            folder
            for partition, folder in folders
            if folder != retained_folders[partition]
        ]

    def partitions(self) -> list[str]:
        """List the partition values."""
        return [
            folder.rpartition("=")[2]
            for folder in storage.glob(self.spark, f"{self.path}/{self.partition_by}=*")
        ]

    def partition_name(self) -> Column:
        """Return a row's partition value as a string, mapping null to the Hive default partition."""
        return coalesce(F.col(self.partition_by).cast("string"), lit(_NULL_PARTITION))

    def in_partitions(self, partitions: Collection[str]) -> Column:
        """Build a filter for the given partitions that Spark can use for partition pruning."""
        return self.partition_name().isin(*partitions)

    def covered_by(self, loads: Collection[int]) -> Column:
        """Build a filter for the partitions covered by the given loads."""
        return self.in_partitions(
            {partition.rpartition("=")[2] for partition, _ in self.folders(loads)}
        )

    def folders(
        self, loads: Collection[int], partition: str = "*"
    ) -> list[tuple[str, str]]:
        """Return ``(partition folder, load folder)`` pairs for the given loads, sorted by load ID.

        A single load is looked up directly, which avoids listing the other loads.
        """
        if not loads:
            return []
        load_ids = loads if isinstance(loads, range) else set(loads)
        matches = []
        for folder in storage.glob(
            self.spark,
            self._folder(partition, min(load_ids) if len(load_ids) == 1 else "*"),
        ):
            parent, _, load = folder.rpartition(f"/{_LOAD_COLUMN}=")
            if int(load) in load_ids:
                matches.append((int(load), parent, folder))
        return [(parent, folder) for _, parent, folder in sorted(matches)]

    def discard_own(self, load: int) -> None:
        """Delete a load written by the current run."""
        storage.delete_path(self.spark, self._marker(load))
        for _, folder in self.folders([load]):
            storage.delete_path(self.spark, folder)

    @cached_property
    def _fields(self) -> StructType:
        return StructType.fromDDL(self.schema)

    def _marker(self, load: int | str) -> str:
        return f"{self.path}/_loads/{load}"

    def _folder(self, partition: str | None, load: int | str) -> str:
        parent = (
            f"{self.path}/{self.partition_by}={partition}"
            if self.partition_by
            else self.path
        )
        return f"{parent}/{_LOAD_COLUMN}={load}"

    def _read(self, folders: list[str]) -> DataFrame:
        schema = f"{self.schema}, {_LOAD_COLUMN} bigint"
        if not folders:
            return empty_table(self.spark, schema)
        df = (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*folders)
        )
        return df.selectExpr(
            *(f"`{name}`" for name in self._fields.names), _LOAD_COLUMN
        )


@dataclass(frozen=True)
class StateTable(LoadTable):
    """Streaming state persisted between micro-batches. Each load is a full, unpartitioned snapshot.

    To bound storage in long-running jobs, a run deletes its own snapshots once ``kept`` newer ones exist. Retrying
    a batch requires two snapshots; the rest give in-progress reads time to finish.
    """

    kept: int = 10
    _written: list[int] = field(default_factory=list, init=False, repr=False)

    def replace(self, rows: DataFrame, load: int) -> None:
        """Write ``rows`` as the state snapshot for ``load``, skipping it if that load is already committed."""
        if self.has(load):
            return
        self.write(rows, load)
        self._written.append(load)
        if len(self._written) > self.kept:
            self.discard_own(self._written.pop(0))
