"""The main streaming job: aggregates trace messages into request counts and latency sums by service and HTTP status."""

from __future__ import annotations

import time
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, timestamp_millis, unix_seconds

from spanmill import schemas
from spanmill.functions.clock import (
    MILLIS_PER_SECOND,
    timestamp_from_seconds,
    plus_seconds,
    window_start,
)
from spanmill.functions.otlp import REJECTED
from spanmill.functions.spans import HTTP_STATUS_KEY, SERVER, span_kind
from spanmill.operators.red import (
    METRIC_PREFIX,
    PARTIAL_VALUES,
    RED_KEYS,
    WINDOW_SECONDS,
    partial_sums,
    red_samples,
)
from spanmill.operators.samples import with_series_key
from spanmill.operators.trace_decoding import (
    aggregate_accepted,
    get_rejected_records,
    triage_messages,
)
from spanmill.sinks.journal import Journal, sum_by_keys
from spanmill.sinks.sample_store import SampleSink
from spanmill.sources.streams import Source
from spanmill.streaming.delivery import Delivery
from spanmill.streaming.runtime import Step, StreamRun

_KEY_COLUMNS = ["window_start", *RED_KEYS]
_PARTIAL_AGGREGATE_SCHEMA = f"""
    window_start timestamp, service_name string, span_kind string, http_status string, span_count bigint,
    duration_ns decimal(38,0), {schemas.REJECTED_TRACES}
"""


@dataclass
class RedMetricsJob:
    """Aggregates requests into arrival-time windows and emits each window on close, timestamped with the window end.

    Each micro-batch is pre-aggregated to a count and a sum per series and window before it is written. The output is
    deterministic for a given input. Span timestamps are only used to compute durations, and late spans are never
    dropped: a span for a closed window triggers a correction. Rejected records are stored under ``output``.
    """

    spark: SparkSession
    source: Source
    sink: SampleSink
    output: str
    window_seconds: int = WINDOW_SECONDS
    prefix: str = METRIC_PREFIX
    kinds: Sequence[int] = (SERVER,)
    status_key: str = HTTP_STATUS_KEY

    by_wall_clock = False

    def __post_init__(self) -> None:
        self.partials = Journal(
            self.spark,
            f"{self.output}/partials",
            _PARTIAL_AGGREGATE_SCHEMA,
            "window_start",
        )
        self.delivery = Delivery(self.spark, self.output, self.sink)

    def start(self, run: StreamRun) -> None:
        run.claim(self.output)
        window_args = (
            self.window_seconds,
            self.sink.takes_corrections,
            self.by_wall_clock,
        )
        run.in_steps(self.source, self.partials, self._take, self._settle, *window_args)

    def rejects(self) -> DataFrame:
        """Return the quarantined messages with their rejection reason and payload."""
        return get_rejected_records(self.partials.set_aside(REJECTED))

    def _clock(self) -> Column:
        """Return the timestamp used to assign a request to a window."""
        return col("arrival_ts")

    def _stamp(self, step: Step) -> Column:
        return plus_seconds("window_start", self.window_seconds)

    def _take(self, messages: DataFrame, load_id: int) -> None:
        triaged = triage_messages(
            messages, ["http_status"], kinds=self.kinds, status_key=self.status_key
        )
        keys = [
            window_start(self._clock(), self.window_seconds),
            col("service_name"),
            span_kind(),
            col("http_status"),
        ]
        self.partials.append(
            aggregate_accepted(
                triaged, dict(zip(_KEY_COLUMNS, keys, strict=True)), *partial_sums()
            ),
            load_id,
        )

    def _settle(self, step: Step) -> None:
        def build_samples(partials: DataFrame) -> DataFrame:
            return with_series_key(
                red_samples(
                    sum_by_keys(partials, _KEY_COLUMNS, PARTIAL_VALUES),
                    self._stamp(step),
                    self.prefix,
                )
            )

        if (
            min(step.closed_until, step.horizon) <= step.open_since
            and not step.has_late_rows
        ):
            return
        corrections = None
        if step.has_late_rows:
            late_partials = self.partials.read(step.new_loads, until=step.open_since)
            corrections = build_samples(
                self.partials.read(step.all_loads, step.since, step.open_since).join(
                    late_partials, _KEY_COLUMNS, "semi"
                )
            )
        closing_partials = self.partials.read(
            step.all_loads, step.open_since, step.closed_until
        )
        self.delivery.send(build_samples(closing_partials), corrections, step.number)


class WallClockRedJob(RedMetricsJob):
    """Aggregates requests into processing-time windows and timestamps samples with their emission time.

    Windows close on wall-clock time, even while the source is idle. A drain run waits for its last window to end.
    """

    by_wall_clock = True

    def _clock(self) -> Column:
        return timestamp_from_seconds(int(time.time()))

    def _stamp(self, step: Step) -> Column:
        """Return the current time, spacing windows that close together 1 ms apart to keep series timestamps unique."""
        time.sleep(max(step.closed_until - time.time(), 0))
        later_window_count = (
            step.closed_until - unix_seconds(super()._stamp(step))
        ) / self.window_seconds
        return timestamp_millis(
            int(time.time() * MILLIS_PER_SECOND) - later_window_count.cast("bigint")
        )
