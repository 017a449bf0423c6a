"""Merge streaming counters across a service's instances to reduce series cardinality in the store."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    lit,
    unix_millis,
    when,
    zeroifnull,
)

from spanmill import schemas
from spanmill.functions.clock import MILLIS_PER_SECOND
from spanmill.functions.otlp import ACCEPTED, REJECTED
from spanmill.functions.series import is_finite, series_key
from spanmill.operators.samples import (
    with_series_key,
    is_counter,
    get_unnamed_samples,
    sample_window,
    deduplicate_keyed_samples,
    with_increase,
)
from spanmill.sinks.journal import Journal, MergeOnReadTable, compute_deltas
from spanmill.sinks.sample_store import SampleStore
from spanmill.sinks.tables import LoadTable
from spanmill.sources.streams import Source
from spanmill.storage import materialize
from spanmill.streaming.running_totals import RunningTotals
from spanmill.streaming.runtime import Step, StreamRun

_SAMPLE_COLUMNS = ["timestamp_ms", "series_key", "metric_name", "labels"]
_SAMPLE_SCHEMA = f"{schemas.REFUSED_SAMPLES}, series_key string, window_start timestamp"
_TIME_RANGE_SCHEMA = "series_key string, first_ms bigint, last_ms bigint"
_SEARCH_RANGE_MULTIPLIER = 16


@dataclass
class CounterMergingJob:
    """Sums the increases of counters that differ only in ``dropped_labels``, per ``interval_seconds`` window.

    Summing increases instead of raw values keeps a merged counter correct when instances restart or terminate. A late
    or corrected sample changes its own increase and that of the next sample, so the merged totals from that point
    onward are rewritten to ``target``.
    """

    spark: SparkSession
    source: Source
    target: SampleStore
    output: str
    dropped_labels: Sequence[str] = ("instance",)
    interval_seconds: int = 60

    def __post_init__(self) -> None:
        series_ddl = f"metric_name string, labels {schemas.LABELS}"
        values_ddl = "source_count bigint, sample_value double"
        self.samples = Journal(
            self.spark, f"{self.output}/samples", _SAMPLE_SCHEMA, "window_start"
        )
        self.extents = MergeOnReadTable(
            LoadTable(self.spark, f"{self.output}/extents", _TIME_RANGE_SCHEMA),
            _merge_time_ranges,
        )
        self.totals = RunningTotals(
            self.spark, f"{self.output}/merged", series_ddl, values_ddl
        )

    def start(self, run: StreamRun) -> None:
        run.claim(self.output)
        run.in_steps(self.source, self.samples, self._take, self._settle)

    def merged(self) -> DataFrame:
        """Return the merged samples from the target with ``source_count``, the number of contributing series."""
        keys = ["series_key", "timestamp_ms"]
        source_counts = (
            self._named(self.totals.gains.read())
            .groupBy(*keys)
            .agg(F.sum("source_count").alias("source_count"))
        )
        return source_counts.filter(col("source_count") > 0).join(
            self.target.read().select(*keys, "sample_value"), keys
        )

    def rejects(self) -> DataFrame:
        """Return the rows rejected for a missing metric name."""
        return self.samples.set_aside(REJECTED).drop("series_key", "window_start")

    def _take(self, samples: DataFrame, load: int) -> None:
        counters = with_series_key(samples.filter(is_counter())).select(
            "*", sample_window(self.interval_seconds)
        )
        rejected = get_unnamed_samples(samples).withColumn("outcome", lit(REJECTED))
        self.samples.append(
            counters.withColumn("outcome", lit(ACCEPTED)).unionByName(rejected, True),
            load,
        )

    def _settle(self, step: Step) -> None:
        incoming = self.samples.read(step.new_loads).select(
            *_SAMPLE_COLUMNS, "batch_id", "sample_value"
        )
        affected_ranges = _merge_time_ranges(
            incoming.withColumns(
                dict.fromkeys(["first_ms", "last_ms"], col("timestamp_ms"))
            )
        )
        if step.old_loads:
            existing = self._neighbours(step, affected_ranges)
            deltas = compute_deltas(
                self._gains(_deduplicate_samples(existing.unionByName(incoming))),
                self._gains(existing),
                self.totals.values,
            )
        else:
            deltas = self._gains(_deduplicate_samples(incoming))
        self.totals.add(deltas, step.number)
        self.extents.update(affected_ranges, step.number)

        changed = self.totals.since(step.since, step.number).filter("is_changed")
        # Overwrite an interval with null if a correction invalidated its only sample.
        updates = changed.withColumn(
            "sample_value", when(col("held") > 0, col("sample_value"))
        )
        self.target.write(self._named(updates), step.number)

    def _neighbours(self, step: Step, affected_ranges: DataFrame) -> DataFrame:
        """Read previously loaded samples of the affected series around the step's time range.

        The search widens until it reaches a finite sample or the end of each series on both sides.
        """
        extents = materialize(
            self.extents.read(before=step.number).join(
                affected_ranges, "series_key", "semi"
            )
        )
        since_ms, until_ms = (
            MILLIS_PER_SECOND * second
            for second in (step.since, step.until + self.interval_seconds)
        )
        margin_seconds = self.interval_seconds
        timestamp_ms = col("timestamp_ms")
        while True:
            margin_seconds *= _SEARCH_RANGE_MULTIPLIER
            candidates = self.samples.read(
                step.old_loads, step.since - margin_seconds, step.until + margin_seconds
            )
            existing = materialize(
                _deduplicate_samples(candidates.join(extents, "series_key", "semi"))
            )
            coverage_aggs = bool_or(timestamp_ms < since_ms).alias(
                "has_before"
            ), bool_or(timestamp_ms >= until_ms).alias("has_after")
            coverage = (
                existing.filter(is_finite(col("sample_value")))
                .groupBy("series_key")
                .agg(*coverage_aggs)
            )
            needs_wider_search = (
                ~col("has_before")
                & (col("first_ms") < (step.since - margin_seconds) * MILLIS_PER_SECOND)
            ) | (
                ~col("has_after")
                & (col("last_ms") >= (step.until + margin_seconds) * MILLIS_PER_SECOND)
            )
            if (
                extents.join(coverage, "series_key", "left")
                .fillna(False)
                .filter(needs_wider_search)
                .isEmpty()
            ):
                return existing

    def _gains(self, samples: DataFrame) -> DataFrame:
        """Count the contributing series and sum their increases per merged series and interval."""
        retained_labels = F.filter(
            "labels", lambda label: ~label["name"].isin(*self.dropped_labels)
        ).alias("labels")
        return (
            with_increase(samples.filter(is_finite(col("sample_value"))))
            .groupBy(
                "series_key",
                "metric_name",
                "labels",
                sample_window(self.interval_seconds),
            )
            .agg(zeroifnull(F.sum("increase")).alias("increase"))
            .groupBy("metric_name", retained_labels, "window_start")
            .agg(
                count("*").alias("source_count"),
                F.sum("increase").alias("sample_value"),
            )
        )

    def _named(self, df: DataFrame) -> DataFrame:
        end_ms = unix_millis("window_start") + self.interval_seconds * MILLIS_PER_SECOND
        return df.withColumns(
            {
                "series_key": series_key(col("metric_name"), col("labels")),
                "timestamp_ms": end_ms,
            }
        )


def _deduplicate_samples(samples: DataFrame) -> DataFrame:
    return deduplicate_keyed_samples(samples, "metric_name", "labels")


def _merge_time_ranges(extents: DataFrame) -> DataFrame:
    return extents.groupBy("series_key").agg(
        F.min("first_ms").alias("first_ms"), F.max("last_ms").alias("last_ms")
    )
