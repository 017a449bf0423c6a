"""Request (RED) metrics by event time, with late and future-dated requests routed to a side output."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from spanmill import schemas
from spanmill.functions.clock import plus_seconds, window_start
from spanmill.functions.otlp import ACCEPTED, REJECTED
from spanmill.functions.spans import SERVER
from spanmill.operators.red import (
    PARTIAL_VALUES,
    WINDOW_SECONDS,
    event_time,
    partial_sums,
)
from spanmill.operators.trace_decoding import (
    aggregate_accepted,
    get_rejected_records,
    triage_messages,
)
from spanmill.sinks.journal import Journal, sum_by_keys
from spanmill.sources.streams import Source
from spanmill.streaming.runtime import StreamRun

LATE, FUTURE = "late", "future"

_PARTIAL_AGGREGATE_SCHEMA = f"""
    window_start timestamp, service_name string, http_status string, span_count bigint, duration_ns decimal(38,0),
    span_position int, start_ns bigint, end_ns bigint, {schemas.REJECTED_TRACES}
"""


@dataclass
class EventTimeRedJob:
    """Counts each request in the window containing its end time, provided it arrives on time for that window.

    Lateness is based on the request's own arrival time instead of a watermark, so results do not depend on batching
    and one sender's clock skew cannot make other requests late. The job is stateless: each batch writes partial
    aggregates for its windows.
    """

    spark: SparkSession
    source: Source
    output: str
    window_seconds: int = WINDOW_SECONDS
    lateness_seconds: int = 10
    earliness_seconds: int = 60

    def __post_init__(self) -> None:
        self.partials = Journal(
            self.spark,
            f"{self.output}/windows",
            _PARTIAL_AGGREGATE_SCHEMA,
            "window_start",
        )

    def start(self, run: StreamRun) -> None:
        run.claim(self.output)
        run.for_each_batch("windows", run.read(self.source), self._take)

    def windows(self) -> DataFrame:
        """Return the totals per window for on-time requests."""
        return sum_by_keys(
            self.partials.read(),
            ["window_start", "service_name", "http_status"],
            PARTIAL_VALUES,
        )

    def set_aside(self) -> DataFrame:
        """Return the side output: requests whose ``outcome`` is late or future."""
        return self.partials.set_aside(LATE, FUTURE).drop(
            "reason", "span_positions", "payload"
        )

    def rejects(self) -> DataFrame:
        return get_rejected_records(self.partials.set_aside(REJECTED))

    def report(self) -> DataFrame:
        """Return the totals per window with counts of the excluded late and future-dated requests."""
        aggregate_specs = {
            "request_count": ("span_count", ACCEPTED),
            "duration_ns": ("duration_ns", ACCEPTED),
            "late_count": ("span_count", LATE),
            "future_count": ("span_count", FUTURE),
        }
        sums = [
            F.sum(when(col("outcome") == outcome, col(column)).otherwise(0))
            .try_cast("bigint")
            .alias(name)
            for name, (column, outcome) in aggregate_specs.items()
        ]
        on_time = self.partials.read().withColumn("outcome", lit(ACCEPTED))
        all_partials = on_time.unionByName(self.partials.set_aside(LATE, FUTURE))
        return all_partials.groupBy(
            "window_start", "service_name", col("http_status").alias("status")
        ).agg(*sums)

    def _take(self, messages: DataFrame, load: int) -> None:
        arrival_ts = col("arrival_ts")
        window = window_start(event_time(), self.window_seconds)
        outcome = (
            when(
                arrival_ts
                > plus_seconds(window, self.window_seconds + self.lateness_seconds),
                LATE,
            )
            .when(arrival_ts < plus_seconds(window, -self.earliness_seconds), FUTURE)
            .otherwise(col("outcome"))
        )
        triaged = triage_messages(messages, ["http_status"], kinds=[SERVER]).withColumn(
            "outcome", outcome
        )
        keys = {
            "window_start": window,
            "service_name": col("service_name"),
            "http_status": col("http_status"),
        }
        self.partials.append(aggregate_accepted(triaged, keys, *partial_sums()), load)
