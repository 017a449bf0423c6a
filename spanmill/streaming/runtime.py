"""Streaming job lifecycle: startup, triggering and shutdown.

Jobs do not use Spark watermarks, because input is not guaranteed to arrive in order. Each micro-batch only appends its
rows to a journal, pre-aggregated as far as the job allows. A *step* then reads the surrounding time range of the
journal to compute new results and corrections to earlier ones. Late data is therefore more expensive to process, but
is fully counted.
"""

from __future__ import annotations

import json
import logging
import threading
import time
import uuid
from collections.abc import Callable
from dataclasses import asdict, dataclass, field
from enum import Enum
from functools import cached_property
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_seconds
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from spanmill import storage
from spanmill.session import stream_settings
from spanmill.sinks.journal import Journal
from spanmill.sources.streams import Source

DEFAULT_WATERMARK_DELAY_SECONDS = 30

_POLL_SECONDS = 5
_log = logging.getLogger(__name__)


class RunMode(Enum):
    CONTINUOUS = "continuous"
    """Run until stopped, executing a step after every micro-batch."""
    CATCH_UP = "catch-up"
    """Ingest all available input, execute one step, and stop. Open windows carry over to the next run."""
    DRAIN = "drain"
    """Ingest all available input, execute one step that closes every window, and stop."""


class StreamJob(Protocol):
    def start(self, run: StreamRun) -> None:
        """Start the job's queries. Unless the run is continuous, block until they terminate."""


@dataclass(frozen=True)
class Step:
    """A unit of work over new journal loads. It is persisted before execution so that retries are deterministic.

    Times are in epoch seconds. New rows fall in ``[since, until)``, and all rows seen so far are before ``horizon``.
    The step closes the windows in ``[open_since, closed_until)``; earlier windows are already closed.
    """

    number: int
    first_load: int
    next_load: int
    since: int
    until: int
    horizon: int
    open_since: int
    closed_until: int
    has_closed: bool

    @property
    def old_loads(self) -> range:
        return range(self.first_load)

    @property
    def new_loads(self) -> range:
        return range(self.first_load, self.next_load)

    @property
    def all_loads(self) -> range:
        return range(self.next_load)

    @property
    def has_late_rows(self) -> bool:
        """Whether a new row belongs to a window that was already closed."""
        return self.since < min(self.until, self.open_since)


@dataclass
class StreamRun:
    """A single run of a streaming job. Its queries store their offsets under ``checkpoint``.

    A window closes once the latest arrival time is ``disorder_seconds`` past its end. Data that arrives after that
    triggers a correction. If ``disorder_seconds`` is unset and the sink does not support corrections, a catch-up run
    leaves all windows open, while a continuous run defaults to 30 seconds. With ``idle_flush``, a continuous run closes
    windows on wall-clock time while the source is idle. With ``retention_seconds``, history older than the retention
    period is deleted, after which late data for that time range can no longer be reconciled with it.
    """

    spark: SparkSession
    checkpoint: str
    mode: RunMode = RunMode.CATCH_UP
    trigger_seconds: float = 5
    disorder_seconds: int | None = None
    idle_flush: bool = False
    retention_seconds: int | None = None
    queries: list[StreamingQuery] = field(default_factory=list, init=False)

    @cached_property
    def job_id(self) -> str:
        """The ID shared by all runs that use this checkpoint."""
        if not storage.names(self.spark, f"{self.checkpoint}/job-id/*"):
            storage.touch(self.spark, f"{self.checkpoint}/job-id/{uuid.uuid4().hex}")
        return storage.names(self.spark, f"{self.checkpoint}/job-id/*")[0]

    def claim(self, output: str) -> None:
        """Bind an output directory to this checkpoint.

        A different checkpoint would restart batch IDs at 0, so its batches would be treated as already committed.
        """
        if set(storage.names(self.spark, f"{output}/_written-by/*")) - {self.job_id}:
            raise ValueError(
                f"{output} was written from another checkpoint than {self.checkpoint}."
            )
        storage.touch(self.spark, f"{output}/_written-by/{self.job_id}")

    def read(self, source: Source) -> DataFrame:
        return source.stream(self.spark)

    def for_each_batch(
        self,
        name: str,
        stream: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
    ) -> None:
        """Call ``process_batch`` with each micro-batch and its ID. The last batch is replayed after a failure."""

        def process_with_cleanup(batch: DataFrame, batch_id: int) -> None:
            with storage.intermediate_tables(self.spark):
                process_batch(batch, batch_id)

        self.start(name, stream.writeStream.foreachBatch(process_with_cleanup))

    def in_steps(
        self,
        source: Source,
        journal: Journal,
        ingest_batch: Callable[[DataFrame, int], None],
        process_step: Callable[[Step], None],
        window_seconds: int = 1,
        supports_corrections: bool = True,
        by_wall_clock: bool = False,
    ) -> None:
        """Append each micro-batch to the journal with ``ingest_batch``, and process the loads with ``process_step``.

        Windows close based on the journal's timestamps. Set ``by_wall_clock`` if those are processing times, to close
        windows on wall-clock time instead.
        """
        delay_seconds = 0 if by_wall_clock else self.disorder_seconds
        if delay_seconds is None and (
            supports_corrections or self.mode is not RunMode.CATCH_UP
        ):
            delay_seconds = DEFAULT_WATERMARK_DELAY_SECONDS
        if delay_seconds is None:
            _log.warning(
                "The sink takes no corrections and no disorder is given, so windows stay open until a drain."
            )
        planner = _StepPlanner(
            self, journal, process_step, window_seconds, delay_seconds, by_wall_clock
        )
        planner.finish_last()

        if self.mode is not RunMode.CONTINUOUS:
            self.for_each_batch("intake", self.read(source), ingest_batch)
            planner.advance(journal.table.next_load())
            return

        def ingest_and_process(batch: DataFrame, load_id: int) -> None:
            with planner.lock:
                ingest_batch(batch, load_id)
                planner.advance(load_id + 1)

        # A previous run may have stopped after ingesting its batches but before executing their step.
        planner.advance(journal.table.next_load())
        self.for_each_batch("intake", self.read(source), ingest_and_process)
        if self.idle_flush or by_wall_clock:
            # The rate source always has new rows, so it acts as a timer that fails and stops with the other queries.
            heartbeats = (
                self.spark.readStream.format("rate-micro-batch")
                .options(rowsPerBatch=1, numPartitions=1)
                .load()
            )
            self.for_each_batch("timer", heartbeats, lambda *_: planner.tick())

    def expire(self, journal: Journal, step: Step) -> None:
        """Delete journal data written by this run that is older than the retention period."""
        if self.retention_seconds is not None:
            journal.forget(step.open_since - self.retention_seconds)

    def start(self, name: str, writer: DataStreamWriter) -> None:
        """Start one of the job's queries. Unless the run is continuous, block until it terminates."""
        is_continuous = self.mode is RunMode.CONTINUOUS
        trigger = (
            {"processingTime": f"{self.trigger_seconds} seconds"}
            if is_continuous
            else {"availableNow": True}
        )
        with stream_settings(self.spark):
            self.queries.append(
                writer.trigger(**trigger).start(
                    checkpointLocation=f"{self.checkpoint}/{name}"
                )
            )
        if not is_continuous:
            self.await_termination()

    def await_termination(self) -> None:
        """Wait for any query to terminate, stop the others, and propagate its exception if it failed."""
        try:
            while self.queries and not any(
                query.awaitTermination(_POLL_SECONDS) for query in self.queries
            ):
                continue
        finally:
            self.stop()

    def stop(self) -> None:
        while self.queries:
            self.queries.pop().stop()


@dataclass
class _StepPlanner:
    """Plans the steps of a run and records them in its checkpoint."""

    run: StreamRun
    journal: Journal
    settle: Callable[[Step], None]
    window_seconds: int
    disorder_seconds: int | None
    by_wall_clock: bool

    def __post_init__(self) -> None:
        self.spark = self.run.spark
        step_number = max(
            map(int, storage.names(self.spark, self._path("planned", "*"))),
            default=None,
        )
        step_json = (
            None
            if step_number is None
            else storage.read_text(self.spark, self._path("planned", step_number))
        )
        self.last = step_json and Step(**json.loads(step_json))
        self.lock = threading.Lock()
        self._idle_since = time.monotonic()

    def finish_last(self) -> None:
        if self.last and not storage.exists(
            self.spark, self._path("done", self.last.number)
        ):
            with storage.intermediate_tables(self.spark):
                self.settle(self.last)
            storage.touch(self.spark, self._path("done", self.last.number))

    def advance(self, next_load: int) -> None:
        """Plan and execute a step for the unprocessed loads before ``next_load``."""
        load_ids = range(self.last.next_load if self.last else 0, next_load)
        epoch_seconds = unix_seconds(self.journal.time)
        since, until = (
            self.journal.read(load_ids)
            .agg(F.min(epoch_seconds), F.max(epoch_seconds) + 1)
            .first()
        )
        if since is not None:
            self._make(self._plan(load_ids, since, until))
        elif self.last:
            self._make(self._plan(load_ids, self.last.horizon, self.last.horizon))
        self._idle_since = time.monotonic()

    def tick(self) -> None:
        """Close any windows that have become due while the source was idle."""
        with self.lock:
            if last_step := self.last:
                no_loads = range(last_step.next_load, last_step.next_load)
                self._make(
                    self._plan(
                        no_loads,
                        last_step.horizon,
                        last_step.horizon,
                        int(time.monotonic() - self._idle_since),
                    )
                )

    def _plan(
        self, load_ids: range, since: int, until: int, idle_seconds: int = 0
    ) -> Step:
        last_step = self.last
        window_seconds = self.window_seconds
        step_number = 0
        horizon = until
        open_since = since - since % window_seconds
        had_closed = False
        if last_step:
            step_number = last_step.number + 1
            horizon = max(until, last_step.horizon)
            had_closed = last_step.has_closed
            open_since = (
                last_step.closed_until
                if had_closed
                else min(open_since, last_step.closed_until)
            )
        if self.run.mode is RunMode.DRAIN:
            watermark = horizon + window_seconds - 1
        elif self.by_wall_clock:
            watermark = int(time.time())
        else:
            watermark = (
                open_since
                if self.disorder_seconds is None
                else horizon - 1 - self.disorder_seconds + idle_seconds
            )
        closed_until = max(watermark - watermark % window_seconds, open_since)
        has_closed = had_closed or closed_until > open_since
        return Step(
            step_number,
            load_ids.start,
            load_ids.stop,
            since,
            until,
            horizon,
            open_since,
            closed_until,
            has_closed,
        )

    def _make(self, step: Step) -> None:
        if step.since == step.until and step.open_since == step.closed_until:
            return
        storage.write_text(
            self.spark, self._path("planned", step.number), json.dumps(asdict(step))
        )
        self.last = step
        self.finish_last()
        retention = self.run.retention_seconds
        if (
            retention is not None
            and step.has_late_rows
            and step.since < step.open_since - retention
        ):
            _log.error(
                "Step %d has rows older than the retained history; backfill their time.",
                step.number,
            )
        self.run.expire(self.journal, step)

    def _path(self, state: str, step_number: int | str) -> str:
        return f"{self.run.checkpoint}/steps/{state}/{step_number}"
