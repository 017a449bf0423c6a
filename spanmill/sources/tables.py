"""Telemetry table definitions for batch reads or streaming replay from a data directory."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from spanmill import schemas
from spanmill.sources.streams import FolderSource


@dataclass(frozen=True)
class Table:
    """A table stored as a Parquet file or directory named ``<name>.parquet``.

    See ``FolderSource`` for ``costly``. For tables of JSON messages, ``message_id`` holds the name of the ID column.
    """

    name: str
    schema: str
    costly: bool = False
    message_id: str | None = None

    def source(self, data_dir: str) -> FolderSource:
        return FolderSource(
            f"{data_dir}/{self.name}.parquet", self.schema, costly=self.costly
        )

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return self.source(data_dir).read(spark)


TRACE_MESSAGES = Table(
    "trace_messages", schemas.TRACE_MESSAGES, costly=True, message_id="message_id"
)
SPANS = Table("spans", schemas.SPANS)
METRIC_MESSAGES = Table(
    "metric_messages", schemas.METRIC_MESSAGES, costly=True, message_id="request_id"
)
METRIC_SAMPLES = Table("metric_samples", schemas.METRIC_SAMPLES, costly=True)
SERIES_SELECTORS = Table("series_selectors", schemas.SERIES_SELECTORS)
