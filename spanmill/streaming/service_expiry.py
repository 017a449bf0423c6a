"""Report when services become inactive, which expires their series, and when they become active again."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    lit,
    max_by,
    sequence,
    struct,
    unix_seconds,
    when,
)

from spanmill.functions.clock import timestamp_from_seconds, plus_seconds, window_start
from spanmill.functions.dimensions import Dimensions
from spanmill.operators.ordering import preceding_frame
from spanmill.operators.span_metrics import EXPIRY_SECONDS, FLUSH_SECONDS
from spanmill.operators.spans import filter_timed_spans
from spanmill.sinks.journal import Journal, MergeOnReadTable
from spanmill.sinks.tables import LoadTable
from spanmill.sources.streams import Source
from spanmill.storage import materialize_with_metric
from spanmill.streaming.runtime import Step, StreamRun

_LIFETIME_COLUMNS = ["service_name", "life_start", "last_active"]
_LIFETIME_SCHEMA = "service_name string, life_start timestamp, last_active timestamp"
_EXPIRY_SCHEMA = f"{_LIFETIME_SCHEMA}, expired_ts timestamp, active_windows bigint, span_count bigint, series_count bigint"
_ACTIVITY_SCHEMA = "window_start timestamp, service_name string, series array<string>, span_count bigint"


@dataclass
class ServiceExpiryJob:
    """Writes a row to ``expiries`` when a service's lifetime ends.

    State between steps holds only the first and last window of each lifetime. Span and series counts are computed from
    the journal on expiry and recomputed only if late data falls within the lifetime, so the run's retention period must
    exceed the longest lifetime.
    """

    spark: SparkSession
    source: Source
    output: str
    dimensions: Dimensions = Dimensions()
    window_seconds: int = FLUSH_SECONDS
    expiry_seconds: int = EXPIRY_SECONDS

    def __post_init__(self) -> None:
        self.activity = Journal(
            self.spark, f"{self.output}/activity", _ACTIVITY_SCHEMA, "window_start"
        )
        self.extents = MergeOnReadTable(
            LoadTable(self.spark, f"{self.output}/extents", _LIFETIME_SCHEMA),
            self._joined,
        )
        self.expiries = LoadTable(self.spark, f"{self.output}/expiries", _EXPIRY_SCHEMA)

    def start(self, run: StreamRun) -> None:
        run.claim(self.output)
        run.in_steps(
            self.source, self.activity, self._take, self._settle, self.window_seconds
        )

    def lives(self) -> DataFrame:
        """Return expired lifetimes with their latest stats, and active lifetimes with a null ``expired_ts``."""
        lifetimes = self.extents.read()
        expiries = self.expiries.read_all()
        latest_stats = max_by(
            struct(*expiries.drop("load", *_LIFETIME_COLUMNS).columns), "load"
        ).alias("figures")
        expired = (
            expiries.join(lifetimes, _LIFETIME_COLUMNS, "semi")
            .groupBy(*_LIFETIME_COLUMNS)
            .agg(latest_stats)
            .select(*_LIFETIME_COLUMNS, "figures.*")
        )
        return expired.unionByName(
            self._counted(lifetimes.join(expiries, _LIFETIME_COLUMNS, "anti")),
            allowMissingColumns=True,
        )

    def _take(self, spans: DataFrame, load_id: int) -> None:
        series = array(*self.dimensions.columns()).alias("series")
        grouped_spans = filter_timed_spans(spans).groupBy(
            window_start("arrival_ts", self.window_seconds), "service_name", series
        )
        self.activity.append(grouped_spans.agg(count("*").alias("span_count")), load_id)

    def _settle(self, step: Step) -> None:
        new_activity = (
            self.activity.read(step.new_loads)
            .select("service_name", "window_start")
            .distinct()
        )
        self.extents.update(
            new_activity.select("service_name", "window_start", "window_start").toDF(
                *_LIFETIME_COLUMNS
            ),
            step.number,
        )

        expired = self.extents.read(before=step.number + 1).filter(
            self._expiry() < timestamp_from_seconds(step.closed_until)
        )
        overlaps_new_data = (
            col("last_active") >= timestamp_from_seconds(step.since)
        ) & (col("life_start") < timestamp_from_seconds(step.until))
        lifetimes_to_emit = expired.filter(
            (self._expiry() >= timestamp_from_seconds(step.open_since))
            | overlaps_new_data
        )
        self.expiries.write(
            self._counted(lifetimes_to_emit).withColumn("expired_ts", self._expiry()),
            step.number,
        )

    def _expiry(self) -> Column:
        return plus_seconds(
            "last_active",
            (self.expiry_seconds // self.window_seconds + 1) * self.window_seconds,
        )

    def _joined(self, intervals: DataFrame) -> DataFrame:
        """Merge each service's activity intervals that overlap or are at most ``expiry_seconds`` apart."""
        window_spec = Window.partitionBy("service_name").orderBy("life_start")
        merge_cutoff = plus_seconds(
            F.max("last_active").over(preceding_frame(window_spec)), self.expiry_seconds
        )
        return (
            intervals.withColumn(
                "opening",
                when(col("life_start") <= merge_cutoff, None).otherwise(
                    col("life_start")
                ),
            )
            .withColumn("opening", F.max("opening").over(window_spec))
            .groupBy("service_name", col("opening").alias("life_start"))
            .agg(F.max("last_active").alias("last_active"))
        )

    def _counted(self, lifetimes: DataFrame) -> DataFrame:
        """Add active window, span and series counts to each lifetime.

        The join key includes the window to avoid skew from high-volume services.
        """
        first_window = unix_seconds("life_start")
        last_window = unix_seconds("last_active")
        lifetimes, (since, until) = materialize_with_metric(
            lifetimes, struct(F.min(first_window), F.max(last_window) + 1)
        )
        windows = lifetimes.withColumn(
            "second",
            explode(sequence(first_window, last_window, lit(self.window_seconds))),
        )
        return (
            self.activity.read(since=since or 0, until=until or 0)
            .withColumn("second", unix_seconds("window_start"))
            .join(windows.hint("merge"), ["service_name", "second"])
            .groupBy(*_LIFETIME_COLUMNS)
            .agg(
                count_distinct("second").alias("active_windows"),
                F.sum("span_count").alias("span_count"),
                count_distinct("series").alias("series_count"),
            )
        )
