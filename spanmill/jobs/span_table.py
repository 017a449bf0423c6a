"""Maintain a date-partitioned span table in which redelivered spans replace their earlier versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, struct, unix_seconds

from spanmill import storage
from spanmill.functions.clock import NANOS_PER_MILLI, floor_div, utc_date
from spanmill.functions.otlp import ACCEPTED, REJECTED
from spanmill.operators.trace_decoding import (
    get_accepted_spans,
    get_rejected_records,
    triage_messages,
)
from spanmill.sinks.tables import LoadTable

_CONSUMED = "consumed"
_KEY = ["span_id", "trace_id"]
_MESSAGE = ["message_id", "arrival_ts"]
_DELIVERY_ORDER = ("last_arrival_ts", "message_id", "span_position")
_VALUE_COLUMNS = (
    "span_date",
    "service_name",
    "span_name",
    "kind",
    "start_ns",
    "end_ns",
    "status_code",
)
_SPANS_SCHEMA = """
    trace_id string, span_id string, span_date date, service_name string, span_name string, kind int,
    start_ns bigint, end_ns bigint, status_code int, first_arrival_ts timestamp, last_arrival_ts timestamp,
    delivery_count bigint, message_id bigint, span_position int
"""
_LOADS_SCHEMA = f"{_SPANS_SCHEMA}, arrival_ts timestamp, reason string, span_positions array<int>, payload string, outcome string"


class SpanTable:
    """The latest row per trace and span ID, with its delivery count and first and last arrival times.

    Each load appends its spans, rejected records and consumed message IDs in a single write, so a message is processed
    exactly once regardless of when or how often it is submitted. Appended spans are merged on read until compaction
    writes them into the base table.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path
        self.loads = LoadTable(spark, f"{path}/loads", _LOADS_SCHEMA, "outcome")
        self.table = LoadTable(spark, f"{path}/spans", _SPANS_SCHEMA, "span_date")

    def merge(
        self, messages: DataFrame, load_seconds: int, compact_after: int = 24
    ) -> None:
        """Merge new messages as one load per arrival window. Compact once ``compact_after`` loads are pending."""
        new_messages = messages.join(
            self.loads.read_all(partitions=[_CONSUMED]).select(*_MESSAGE),
            _MESSAGE,
            "anti",
        )
        triaged = triage_messages(
            new_messages, [*_KEY, "span_name", "status_code"], require_ids=True
        )
        with storage.intermediate_tables(self.spark):
            windowed = triaged.withColumn(
                "window", floor_div(unix_seconds("arrival_ts"), load_seconds)
            )
            staged = storage.materialize(windowed, partition_by=["window"])
            windows = sorted(
                window for (window,) in staged.select("window").distinct().collect()
            )
            for load, window in enumerate(windows, self.loads.next_load()):
                self.loads.write(
                    _build_load_rows(staged.filter(col("window") == window)), load
                )
        if len(self._pending()) >= compact_after:
            self.compact()

    def compact(self) -> None:
        """Rewrite the date partitions of the appended spans and of their earlier versions, whose dates may differ."""
        if not (pending_loads := self._pending()):
            return
        existing = self.table.read_latest()
        appended = self._appended(pending_loads)
        generation = self.table.next_load()
        previous_versions = existing.join(appended.select(*_KEY).distinct(), _KEY)
        (affected_dates,) = (
            appended.unionByName(previous_versions)
            .agg(collect_set(self.table.partition_name()))
            .first()
        )
        # The marker file only takes effect once its generation is committed.
        storage.touch(
            self.spark,
            f"{self.path}/compacted/{generation}_through_{pending_loads[-1]}",
        )
        merged = _merged(
            existing.filter(self.table.in_partitions(affected_dates)).unionByName(
                appended
            )
        )
        self.table.write(merged, generation, covers=affected_dates)

    def read(self) -> DataFrame:
        spans = self.table.read_latest()
        if pending_loads := self._pending():
            spans = _merged(spans.unionByName(self._appended(pending_loads))).select(
                *spans.columns
            )
        return spans.drop("message_id", "span_position")

    def rejects(self) -> DataFrame:
        """Return malformed messages, invalid spans and spans without IDs, each with its reason and payload."""
        return get_rejected_records(self.loads.read_all(partitions=[REJECTED]))

    def _pending(self) -> list[int]:
        next_generation = self.table.next_load()
        markers = [
            name.split("_through_")
            for name in storage.names(self.spark, f"{self.path}/compacted/*")
        ]
        last_compacted_load = max(
            (
                int(load)
                for generation, load in markers
                if int(generation) < next_generation
            ),
            default=-1,
        )
        return [load for load in self.loads.loads() if load > last_compacted_load]

    def _appended(self, loads: list[int]) -> DataFrame:
        return self.loads.read_all(loads, [ACCEPTED]).select(
            *self.table.read_all([]).drop("load").columns
        )


def _build_load_rows(triaged: DataFrame) -> DataFrame:
    delivery_columns = {
        "span_date": utc_date(floor_div(col("start_ns"), NANOS_PER_MILLI)),
        "first_arrival_ts": col("arrival_ts"),
        "last_arrival_ts": col("arrival_ts"),
        "delivery_count": lit(1),
    }
    spans = _merged(
        get_accepted_spans(triaged).withColumns(delivery_columns)
    ).withColumn("outcome", lit(ACCEPTED))
    consumed = triaged.select(*_MESSAGE, lit(_CONSUMED).alias("outcome")).distinct()
    return spans.unionByName(consumed, True).unionByName(
        get_rejected_records(triaged, "outcome"), True
    )


def _merged(spans: DataFrame) -> DataFrame:
    merged = spans.groupBy(*_KEY).agg(
        F.max(struct(*_DELIVERY_ORDER, *_VALUE_COLUMNS)).alias("last"),
        F.min("first_arrival_ts").alias("first_arrival_ts"),
        F.sum("delivery_count").alias("delivery_count"),
    )
    return merged.select("*", "last.*").drop("last")
