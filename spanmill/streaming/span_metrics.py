"""Cumulative call counters, latency histograms, exemplars and event counters from a stream of typed spans."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct

from spanmill.functions.buckets import LatencyBuckets
from spanmill.functions.clock import timestamp_from_seconds, plus_seconds, window_start
from spanmill.functions.dimensions import Dimensions
from spanmill.operators.lifetimes import compute_cumulative_intervals, flushes
from spanmill.operators.span_metrics import (
    EXEMPLAR_FIELDS,
    EXPIRY_SECONDS,
    FLUSH_SECONDS,
    aggregate_event_counts,
    exemplars,
    aggregate_histograms,
    downcast_duration,
)
from spanmill.operators.span_series import build_event_samples, build_histogram_samples
from spanmill.sinks.journal import Journal, sum_by_keys
from spanmill.sinks.sample_store import SampleSink
from spanmill.sources.streams import Source
from spanmill.streaming.delivery import Delivery
from spanmill.streaming.runtime import Step, StreamRun

OVERFLOW = "duration_overflow"

_EXCEPTION_COLUMNS = ("exception_type", "exception_message")


@dataclass
class SpanMetricsJob:
    """Flushes the cumulative totals of every active series at the end of each window, even if unchanged.

    Each batch is aggregated into deltas per series and window. A step adds these to the previous flush per series, so
    no task ever holds all series of a service. A service that is inactive for ``expiry_seconds`` is omitted from that
    flush, which expires its state. Late spans for already flushed windows cause their service to be recomputed from
    the preceding flush, and any changed rows are written as revisions. If ``sink`` is set, each flush is also
    delivered as samples, with the exemplars of its window.
    """

    spark: SparkSession
    source: Source
    output: str
    buckets: LatencyBuckets = LatencyBuckets()
    dimensions: Dimensions = Dimensions()
    flush_seconds: int = FLUSH_SECONDS
    expiry_seconds: int = EXPIRY_SECONDS
    sink: SampleSink | None = None

    def __post_init__(self) -> None:
        self._series = [*self.dimensions.names, *_EXCEPTION_COLUMNS, "is_event"]
        self._values = ["calls", "duration_ns", *self.buckets.columns]
        dimension_schema = ", ".join(f"{name} string" for name in self.dimensions.names)
        bucket_schema = ", ".join(f"{name} bigint" for name in self.buckets.columns)
        totals_schema = f"""
            {dimension_schema}, exception_type string, exception_message string, is_event boolean, calls bigint,
            duration_ns decimal(38,0), {bucket_schema}
        """
        exemplar_schema = "bucket_index int, trace_id string, span_id string, end_ns bigint, duration_ns bigint"

        def create_journal(name: str, time_column: str, schema: str) -> Journal:
            return Journal(
                self.spark,
                f"{self.output}/{name}",
                f"{time_column} timestamp, {schema}",
                time_column,
            )

        self.gains = create_journal("gains", "window_start", totals_schema)
        self.candidates = create_journal(
            "exemplars", "window_start", f"{dimension_schema}, {exemplar_schema}"
        )
        self.flushes = create_journal(
            "flushes", "flush_ts", f"life_start timestamp, {totals_schema}"
        )
        self.revisions = create_journal(
            "revisions", "flush_ts", f"life_start timestamp, {totals_schema}"
        )
        self.delivery = Delivery(self.spark, self.output, self.sink)

    def start(self, run: StreamRun) -> None:
        def process_step(step: Step) -> None:
            self.flush(step)
            if self.sink:
                self.delivery.send(*self.samples(step), step.number)

        run.claim(self.output)
        run.in_steps(
            self.source,
            self.gains,
            self.take,
            process_step,
            self.flush_seconds,
            self.delivery.takes_corrections,
        )

    def metrics(self) -> DataFrame:
        """Return all call counter and histogram flushes. Durations exceeding 64 bits are null; see ``overflows``."""
        flushes_df = downcast_duration(self._current().filter("not is_event"))
        return flushes_df.select(
            *self.dimensions.names, "flush_ts", "life_start", *self._values
        )

    def overflows(self) -> DataFrame:
        """Return flushes whose exact ``duration_ns`` overflows 64 bits, e.g. when a producer's spans start at zero."""
        overflow_df = self._current().filter(
            col("duration_ns").try_cast("bigint").isNull()
        )
        return overflow_df.select(
            *self.dimensions.names,
            "flush_ts",
            "duration_ns",
            lit(OVERFLOW).alias("reason"),
        )

    def events(self) -> DataFrame:
        """Return all event counter flushes."""
        columns = [
            *self.dimensions.names,
            *_EXCEPTION_COLUMNS,
            "flush_ts",
            "life_start",
        ]
        return (
            self._current()
            .filter("is_event")
            .select(*columns, col("calls").alias("event_count"))
        )

    def exemplars(self) -> DataFrame:
        """Return one exemplar span per series, window and bucket."""
        return self._best(self.candidates.read())

    def take(self, spans_df: DataFrame, load_id: int) -> None:
        """Write a batch's deltas and exemplars, computed separately so that the counters use hash aggregation."""
        group_keys = [
            window_start("arrival_ts", self.flush_seconds),
            *self.dimensions.columns(),
        ]
        calls_df = aggregate_histograms(spans_df, group_keys, self.buckets).withColumn(
            "is_event", lit(False)
        )
        events_df = aggregate_event_counts(
            spans_df, self.dimensions, self.flush_seconds
        ).withColumnRenamed("event_count", "calls")
        deltas_df = calls_df.unionByName(
            events_df.withColumn("is_event", lit(True)), allowMissingColumns=True
        )
        self.candidates.append(
            exemplars(spans_df, self.dimensions, self.buckets, self.flush_seconds),
            load_id,
        )
        self.gains.append(
            deltas_df.fillna("", _EXCEPTION_COLUMNS).fillna(0, self._values), load_id
        )

    def flush(self, step: Step) -> None:
        """Revise flushes affected by late spans and append flushes for the windows this step closes."""
        if step.has_late_rows:
            resource_keys = self.dimensions.resource_names
            late_resources_df = (
                self.gains.read(step.new_loads, until=step.open_since)
                .select(*resource_keys)
                .distinct()
            )
            recomputed_df = self._totals(
                step, step.since, step.open_since, late_resources_df
            )
            existing_df = self._current(
                step.number, step.since + 1, step.open_since + 1
            ).join(late_resources_df, resource_keys, "semi")
            self.revisions.append(
                recomputed_df.subtract(existing_df.select(*recomputed_df.columns)),
                step.number,
            )
        if step.closed_until > step.open_since:
            self.flushes.append(
                self._totals(step, step.open_since, step.closed_until), step.number
            )

    def samples(
        self, step: Step, in_runs: bool = False
    ) -> tuple[DataFrame, DataFrame | None]:
        """Return samples with series IDs for the step's flushes (optionally as runs) and for any revisions."""
        exemplars_df = self._best(
            self.candidates.read(step.all_loads, step.open_since, step.closed_until)
        )
        exemplars_df = exemplars_df.withColumn(
            "flush_ts", plus_seconds("window_start", self.flush_seconds)
        )
        revised_df = (
            self._as_samples(self.revisions.read([step.number]))
            if step.has_late_rows
            else None
        )
        return (
            self._as_samples(self.flushes.read([step.number]), exemplars_df, in_runs),
            revised_df,
        )

    def _totals(
        self, step: Step, since: int, until: int, resources_df: DataFrame | None = None
    ) -> DataFrame:
        """Compute flushes for the windows from ``since`` up to ``until``, accumulating from the flush at ``since``."""
        resource_keys = self.dimensions.resource_names
        window_seconds = self.flush_seconds

        def filter_resources(df: DataFrame) -> DataFrame:
            return (
                df
                if resources_df is None
                else df.join(resources_df, resource_keys, "semi")
            )

        initial_state_df = None
        if step.number:
            recent_df = self.gains.read(
                step.all_loads, since - self.expiry_seconds - window_seconds, since
            )
            last_active_df = recent_df.groupBy(*resource_keys).agg(
                F.max("window_start").alias("last_active")
            )
            # Revisions only start after ``since``, whereas new flushes must include the current step's revisions.
            previous_df = self._current(
                step.number + (resources_df is None), since, since + 1
            )
            state_columns = {
                "last_window": timestamp_from_seconds(since - window_seconds),
                "is_open": lit(True),
            }
            initial_state_df = (
                filter_resources(previous_df)
                .join(last_active_df, resource_keys)
                .withColumns(state_columns)
            )
        deltas_df = sum_by_keys(
            filter_resources(self.gains.read(step.all_loads, since, until)),
            ["window_start", *self._series],
            self._values,
        )
        intervals_df = compute_cumulative_intervals(
            deltas_df,
            resource_keys,
            self._series,
            self._values,
            timestamp_from_seconds(until - window_seconds),
            window_seconds,
            self.expiry_seconds,
            initial_state_df,
        )
        return flushes(intervals_df, window_seconds)

    def _current(
        self,
        before_step: int | None = None,
        since: int | None = None,
        until: int | None = None,
    ) -> DataFrame:
        """Return the latest row per series and flush time, considering only steps before ``before_step`` if set."""
        steps = None if before_step is None else range(before_step)
        original_df, revised_df = (
            journal.read(steps, since, until)
            for journal in (self.flushes, self.revisions)
        )
        key = struct("flush_ts", *self._series)
        latest_df = revised_df.groupBy(key.alias("key")).agg(
            max_by(struct(*original_df.columns), "load").alias("row")
        )
        return original_df.join(
            latest_df.select("key"), key == col("key"), "anti"
        ).unionByName(latest_df.select("row.*"))

    def _best(self, candidates_df: DataFrame) -> DataFrame:
        keys = ["window_start", *self.dimensions.names, "bucket_index"]
        return (
            candidates_df.groupBy(*keys)
            .agg(F.max(struct(*EXEMPLAR_FIELDS)).alias("best"))
            .select(*keys, "best.*")
        )

    def _as_samples(
        self,
        flushes_df: DataFrame,
        exemplars_df: DataFrame | None = None,
        in_runs: bool = False,
    ) -> DataFrame:
        calls_df = build_histogram_samples(
            flushes_df.filter("not is_event"),
            self.dimensions.names,
            self.buckets,
            exemplars_df,
            in_runs,
        )
        events_df = build_event_samples(
            flushes_df.filter("is_event"),
            [*self.dimensions.names, *_EXCEPTION_COLUMNS],
            in_runs,
        )
        return calls_df.unionByName(events_df, allowMissingColumns=True)
