"""A date-partitioned sample table that accepts appends at any time and is compacted periodically."""

from __future__ import annotations

from enum import IntEnum
from functools import reduce
from operator import or_
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    first,
    flatten,
    get,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from spanmill import schemas, storage
from spanmill.operators.samples import with_sample_date
from spanmill.sinks.tables import LoadTable

_WRITE_STRUCT = (
    "struct<precedence: int, batch_id: bigint, sample_value: double, writer: string>"
)
STORE_SCHEMA = f"{schemas.STORED_SAMPLES}, write_count bigint, writer string, precedence int, replaced {_WRITE_STRUCT}"

LoadsByWriter = dict[str, list[int]]


class SampleSink(Protocol):
    takes_corrections: bool
    """Whether a load may contain samples at or before the latest timestamp already written for their series."""

    def write(self, samples: DataFrame, load: int) -> None:
        """Write a load of samples with series keys. Load IDs increase, and writes are idempotent per load."""


class Precedence(IntEnum):
    """Priority for resolving conflicting writes to a series and timestamp. Ties go to the higher ``batch_id``."""

    PUSHED = 0
    STREAMED = 1
    REBUILT = 2


class SampleStore:
    """A merge-on-read store of appended loads and compacted data. Reads always include every committed load.

    Each ``writer`` has its own load ID sequence, so any number of jobs can share a store under different names. Only
    one compaction may run at a time.
    """

    takes_corrections = True

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        writer: str = "default",
        precedence: Precedence = Precedence.PUSHED,
    ) -> None:
        self.spark = spark
        self.path = path
        self.writer = writer
        self.precedence = precedence
        self.appended = self._appended_by(writer)
        self.compacted = LoadTable(
            spark, f"{path}/compacted", STORE_SCHEMA, "sample_date"
        )

    def write(self, samples: DataFrame, load: int) -> None:
        """Append keyed samples without a shuffle. ``batch_id`` defaults to ``load``, giving later loads priority."""
        metadata = {
            "write_count": 1,
            "writer": self.writer,
            "precedence": int(self.precedence),
            "replaced": None,
        }
        if "batch_id" not in samples.columns:
            metadata["batch_id"] = load
        annotated_df = with_sample_date(samples).withColumns(
            {name: lit(value) for name, value in metadata.items()}
        )
        self.appended.write(annotated_df, load)

    def append(self, samples: DataFrame) -> None:
        """Write samples under this writer's next load ID, for jobs that do not assign their own."""
        self.write(samples, self.appended.next_load())

    def compact(self) -> None:
        """Compact the date partitions that have new appends into a few sorted files.

        Files are range-partitioned by series and timestamp, which enables data skipping and splits very large series.
        """
        generation, pending = self._pending()
        if pending:
            # These markers only take effect once their generation is committed.
            for writer, loads in pending.items():
                storage.touch(self.spark, self._mark(generation, writer, loads[-1]))
            sort_cols = ["series_key", "timestamp_ms"]
            merged_df = self._merged(generation, pending).repartitionByRange(
                "sample_date", *sort_cols
            )
            self.compacted.write(merged_df, generation, sort_by=sort_cols)

    def read(self) -> DataFrame:
        """Return the highest-priority write per series and timestamp, with its ``writer`` and total ``write_count``.

        ``replaced`` holds the highest-priority write from any other writer.
        """
        generation, pending = self._pending()
        compacted_df = self.compacted.read_latest(before=generation)
        if not pending:
            return compacted_df
        return compacted_df.filter(~self._on_dates_of(pending)).unionByName(
            self._merged(generation, pending)
        )

    def _writers(self) -> list[str]:
        return storage.names(self.spark, f"{self.path}/writers/*")

    def _appended_by(self, writer: str) -> LoadTable:
        return LoadTable(
            self.spark,
            f"{self.path}/writers/{writer}/appended",
            STORE_SCHEMA,
            "sample_date",
        )

    def _mark(self, generation: int | str, writer: str, last_load: int | str) -> str:
        return (
            f"{self.path}/writers/{writer}/compacted/{generation}_through_{last_load}"
        )

    def _pending(self) -> tuple[int, LoadsByWriter]:
        """Return the next compaction generation and each writer's loads not yet in a committed compaction."""
        generation = self.compacted.next_load()
        pending = {}
        for writer in self._writers():
            markers = [
                name.split("_through_")
                for name in storage.names(self.spark, self._mark("*", writer, "*"))
            ]
            last_compacted_load = max(
                (int(load) for gen, load in markers if int(gen) < generation),
                default=-1,
            )
            if loads := [
                load
                for load in self._appended_by(writer).loads()
                if load > last_compacted_load
            ]:
                pending[writer] = loads
        return generation, pending

    def _on_dates_of(self, pending: LoadsByWriter) -> Column:
        return reduce(
            or_,
            (
                self._appended_by(writer).covered_by(loads)
                for writer, loads in pending.items()
            ),
        )

    def _merged(self, generation: int, pending: LoadsByWriter) -> DataFrame:
        compacted_df = self.compacted.read_latest(before=generation).filter(
            self._on_dates_of(pending)
        )
        appended_dfs = [
            self._appended_by(writer).read_all(loads).drop("load")
            for writer, loads in pending.items()
        ]
        key_cols = ["timestamp_ms", "series_key", "metric_name", "sample_date"]
        common_aggs = [
            first("labels").alias("labels"),
            F.sum("write_count").alias("write_count"),
        ]
        writes = array(
            struct("precedence", "batch_id", "sample_value", "writer"), "replaced"
        )
        deduped_df = (
            reduce(DataFrame.unionByName, appended_dfs, compacted_df)
            .select(
                *key_cols,
                "labels",
                "write_count",
                posexplode(writes).alias("place", "write"),
            )
            .filter(col("write").isNotNull())
            .withColumn("write_count", when(col("place") == 0, col("write_count")))
            .groupBy(*key_cols, "write.writer")
            .agg(*common_aggs, array(F.max("write")).alias("writes"))
        )
        if len(self._writers()) > 1:
            ranked_writes = sort_array(flatten(collect_list("writes")), asc=False)
            deduped_df = deduped_df.groupBy(*key_cols).agg(
                *common_aggs, ranked_writes.alias("writes")
            )
        top_writes = [
            get("writes", 0).alias("write"),
            get("writes", 1).alias("replaced"),
        ]
        return (
            deduped_df.select(*key_cols, "labels", "write_count", *top_writes)
            .select("*", "write.*")
            .drop("write")
        )
