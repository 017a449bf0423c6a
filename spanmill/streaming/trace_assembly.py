"""Assemble traces from spans spread across messages, closing each trace after an inactivity gap."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    timestamp_micros,
    unix_micros,
    unix_seconds,
)

from spanmill import schemas
from spanmill.functions.clock import MICROS_PER_SECOND
from spanmill.functions.otlp import REJECTED
from spanmill.functions.spans import is_failed
from spanmill.operators.ordering import with_sessions
from spanmill.operators.trace_decoding import (
    ID_FIELDS,
    get_rejected_records,
    triage_messages,
)
from spanmill.sinks.journal import Journal, sum_by_keys, compute_deltas
from spanmill.sinks.tables import LoadTable
from spanmill.sources.streams import Source
from spanmill.storage import materialize_with_metric
from spanmill.streaming.runtime import Step, StreamRun

_FRAGMENT_SCHEMA = """
    trace_id string, first_arrival_ts timestamp, last_arrival_ts timestamp, message_count bigint,
    delivery_count bigint, span_count bigint, service_count bigint, has_root boolean, has_failure boolean, sign bigint
"""
_SEARCH_RANGE_MULTIPLIER = 8


@dataclass
class TraceAssemblyJob:
    """Writes one row per fragment: the spans of a trace that arrive at most ``quiet_seconds`` apart.

    Fragments are emitted immediately. If later input extends or merges a fragment, the step retracts it with a
    negative ``sign`` and writes its replacement. Inactive fragments are never reread. A session window could only
    count distinct spans by collecting their IDs in a single state row, which would not scale to very large traces.
    """

    spark: SparkSession
    source: Source
    output: str
    quiet_seconds: int = 30

    def __post_init__(self) -> None:
        self.spans = Journal(
            self.spark, f"{self.output}/spans", schemas.LINKED_SPANS, "arrival_ts"
        )
        self.table = LoadTable(self.spark, f"{self.output}/fragments", _FRAGMENT_SCHEMA)

    def start(self, run: StreamRun) -> None:
        run.claim(self.output)
        run.in_steps(self.source, self.spans, self._take, self._settle)

    def fragments(self) -> DataFrame:
        """Return the fragments that have not been retracted."""
        changelog_df = self.table.read_all().drop("load")
        return (
            sum_by_keys(changelog_df, changelog_df.drop("sign").columns, ["sign"])
            .filter(col("sign") > 0)
            .drop("sign")
        )

    def rejects(self) -> DataFrame:
        return get_rejected_records(self.spans.set_aside(REJECTED))

    def _take(self, messages_df: DataFrame, load_id: int) -> None:
        self.spans.append(
            triage_messages(messages_df, [*ID_FIELDS, "parent_span_id", "status_code"]),
            load_id,
        )

    def _settle(self, step: Step) -> None:
        new_df = self.spans.read(step.new_loads).filter(col("trace_id").isNotNull())
        if step.old_loads:
            existing_df = self._adjoining(step, new_df.select("trace_id").distinct())
            changes_df = compute_deltas(
                self._gathered(existing_df.unionByName(new_df)),
                self._gathered(existing_df),
                ["sign"],
            )
        else:
            changes_df = self._gathered(new_df)
        self.table.write(changes_df, step.number)

    def _adjoining(self, step: Step, trace_ids_df: DataFrame) -> DataFrame:
        """Read these traces' previously loaded spans, widening the step's time range until no fragment is truncated."""
        arrival_seconds = unix_seconds("arrival_ts")
        margin_seconds = self.quiet_seconds + 1
        while True:
            margin_seconds *= _SEARCH_RANGE_MULTIPLIER
            since = step.since - margin_seconds
            until = step.until + margin_seconds
            is_near_boundary = (arrival_seconds < since + self.quiet_seconds) | (
                arrival_seconds >= until - self.quiet_seconds
            )
            in_range_df = self.spans.read(step.old_loads, since, until).join(
                trace_ids_df, "trace_id", "semi"
            )
            spans_df, boundary_count = materialize_with_metric(
                in_range_df, count_if(is_near_boundary)
            )
            if not boundary_count:
                return spans_df

    def _gathered(self, spans_df: DataFrame) -> DataFrame:
        return (
            with_sessions(
                spans_df,
                ["trace_id"],
                unix_micros("arrival_ts"),
                self.quiet_seconds * MICROS_PER_SECOND,
            )
            .groupBy(
                "trace_id",
                timestamp_micros("session_start").alias("first_arrival_ts"),
                timestamp_micros("session_end").alias("last_arrival_ts"),
            )
            .agg(
                count_distinct("message_id").alias("message_count"),
                count("*").alias("delivery_count"),
                count_distinct("span_id").alias("span_count"),
                count_distinct("service_name").alias("service_count"),
                bool_or(col("parent_span_id").isNull()).alias("has_root"),
                bool_or(is_failed()).alias("has_failure"),
            )
            .withColumn("sign", lit(1))
        )
