"""Request (RED) metrics, deduplicated so that re-sent spans do not inflate the totals."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, unix_micros

from spanmill import schemas
from spanmill.functions.clock import MICROS_PER_SECOND, window_start
from spanmill.functions.otlp import REJECTED
from spanmill.functions.spans import SERVER, decimal_duration_ns
from spanmill.operators.ordering import sessionize_slices
from spanmill.operators.red import WINDOW_SECONDS
from spanmill.operators.trace_decoding import (
    ID_FIELDS,
    get_rejected_records,
    triage_messages,
)
from spanmill.sinks.journal import Journal, sum_by_keys, compute_deltas
from spanmill.sinks.tables import LoadTable
from spanmill.sources.streams import Source
from spanmill.streaming.runtime import Step, StreamRun

_KEY_COLUMNS = ("window_start", "service_name", "status")
_TOTAL_COLUMNS = ("request_count", "duration_ns", "repeat_count")
_WINDOW_SCHEMA = """
    window_start timestamp, service_name string, status string, request_count bigint, duration_ns decimal(38,0),
    repeat_count bigint
"""


@dataclass
class DeduplicatedRedJob:
    """Computes request metrics, deduplicating requests by trace and span ID.

    A request is a duplicate if any request with the same IDs, including another duplicate, arrived at most
    ``memory_seconds`` earlier. Each step reads only that far around its new requests, so older IDs expire. An
    out-of-order request can turn an already counted one into a duplicate, which is retracted with a negative count.

    ``dropDuplicatesWithinWatermark`` is unsuitable: it keeps an arbitrary copy, does not count dropped rows, and
    does not extend the deduplication window when a duplicate arrives.
    """

    spark: SparkSession
    source: Source
    output: str
    window_seconds: int = WINDOW_SECONDS
    memory_seconds: int = 1_200

    def __post_init__(self) -> None:
        schema = f"{schemas.TRIAGED_SPANS}, http_status string"
        self.requests = Journal(
            self.spark, f"{self.output}/requests", schema, "arrival_ts"
        )
        self.table = LoadTable(self.spark, f"{self.output}/windows", _WINDOW_SCHEMA)

    def start(self, run: StreamRun) -> None:
        run.claim(self.output)
        run.in_steps(self.source, self.requests, self._take, self._settle)

    def windows(self) -> DataFrame:
        """Return the totals per window. Durations that overflow a bigint are returned as null."""
        totals = sum_by_keys(self.table.read_all(), _KEY_COLUMNS, _TOTAL_COLUMNS)
        return totals.withColumn("duration_ns", col("duration_ns").try_cast("bigint"))

    def rejects(self) -> DataFrame:
        return get_rejected_records(self.requests.set_aside(REJECTED))

    def _take(self, messages: DataFrame, load: int) -> None:
        self.requests.append(
            triage_messages(messages, [*ID_FIELDS, "http_status"], kinds=[SERVER]), load
        )

    def _settle(self, step: Step) -> None:
        """Count every new request with IDs as a duplicate, then reclassify the first of each session as original."""
        has_ids = col("trace_id").isNotNull() & col("span_id").isNotNull()
        incoming = self.requests.read(step.new_loads)
        candidates = self.requests.read(
            step.old_loads,
            step.since - self.memory_seconds,
            step.until + self.memory_seconds,
        )
        existing = candidates.join(
            incoming.select(*ID_FIELDS).distinct(), list(ID_FIELDS), "semi"
        )

        initial_counts = self._entries(
            incoming, (~has_ids).cast("int"), has_ids.cast("int")
        )
        updated_counts = initial_counts.unionByName(
            self._originals(existing.unionByName(incoming.filter(has_ids)))
        )
        self.table.write(
            compute_deltas(updated_counts, self._originals(existing), _TOTAL_COLUMNS),
            step.number,
        )

    def _originals(self, requests: DataFrame) -> DataFrame:
        sort_keys = ["arrival_ts", "message_id", "span_position"]
        first_request = F.min(
            struct(*sort_keys, "service_name", "http_status", "start_ns", "end_ns")
        ).alias("first")
        session_gap_us = self.memory_seconds * MICROS_PER_SECOND
        sessionized = sessionize_slices(
            requests,
            ID_FIELDS,
            unix_micros("arrival_ts"),
            session_gap_us,
            first_request,
        )
        originals = sessionized.filter(
            col("session_start") == col("first_time")
        ).select("first.*")
        return self._entries(originals, lit(1), lit(-1))

    def _entries(
        self, requests: DataFrame, request_count: Column, duplicate_count: Column
    ) -> DataFrame:
        window = window_start("arrival_ts", self.window_seconds)
        columns = [
            window,
            "service_name",
            "http_status",
            request_count,
            request_count * decimal_duration_ns(),
            duplicate_count,
        ]
        return requests.select(*columns).toDF(*_KEY_COLUMNS, *_TOTAL_COLUMNS)
