"""Convert a stream of application metric exports into cumulative series for a metrics store."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    max_by,
    sha2,
    struct,
    timestamp_millis,
    unhex,
)

from spanmill import schemas
from spanmill.functions.clock import MILLIS_PER_SECOND
from spanmill.operators.metric_decoding import (
    TRIAGED_POINTS_SCHEMA,
    get_accepted_points,
    get_rejected_messages,
    triage_metric_messages,
    with_source_id,
)
from spanmill.operators.samples import STALE_AFTER_MS
from spanmill.operators.translation import (
    COMPONENT_KEY,
    build_component_series,
    explode_component_values,
    with_cumulative_value,
)
from spanmill.sinks.journal import Journal, MergeOnReadTable
from spanmill.sinks.sample_store import SampleSink
from spanmill.sinks.tables import LoadTable
from spanmill.sources.streams import Source
from spanmill.storage import materialize, materialize_with_metric
from spanmill.streaming.delivery import Delivery
from spanmill.streaming.runtime import StreamRun

_SENDER_COLUMNS = ["service_name", "instance_id"]
_LEDGER_ENTRY_COLUMNS = ["timestamp_ms", *COMPONENT_KEY, *_SENDER_COLUMNS, "is_delta"]
_SERIES_NAME_COLUMNS = ["series_key", "metric_name", "labels"]
_SERIES_SCHEMA = f"""
    source_id binary, component int, series_id binary, series_key string, metric_name string, labels {schemas.LABELS}
"""
_LEDGER_SCHEMA = """
    sample_ts timestamp, timestamp_ms bigint, source_id binary, component int, service_name string, instance_id string,
    is_delta boolean, request_id bigint, point_position int, value double, sample_value double, delivered double
"""


@dataclass
class AppMetricsJob:
    """Accumulates points in event-time order, so a late or corrected point updates subsequent running totals.

    The ledger stores each value with its running total; series metadata is stored once in a separate table. Each batch
    recomputes totals from each sender's earliest new point onward and delivers the changed samples. Those that are
    not the latest in their series are corrections. Sources can only map to the same series if they share a sender,
    so recomputing per sender also covers every collision.
    """

    spark: SparkSession
    source: Source
    sink: SampleSink
    output: str

    def __post_init__(self) -> None:
        self.intake = LoadTable(
            self.spark, f"{self.output}/intake", TRIAGED_POINTS_SCHEMA, "outcome"
        )
        self.ledger = Journal(
            self.spark, f"{self.output}/ledger", _LEDGER_SCHEMA, "sample_ts"
        )
        self.series = MergeOnReadTable(
            LoadTable(self.spark, f"{self.output}/series", _SERIES_SCHEMA),
            lambda df: df,
        )
        self.delivery = Delivery(self.spark, self.output, self.sink)

    def start(self, run: StreamRun) -> None:
        run.claim(self.output)
        run.for_each_batch("samples", run.read(self.source), self._process)

    def rejects(self) -> DataFrame:
        """Return the quarantined messages with their validation errors and payloads."""
        return get_rejected_messages(self.intake.read_all())

    def _process(self, messages: DataFrame, load: int) -> None:
        self.intake.write(triage_metric_messages(messages), load)
        points = with_source_id(get_accepted_points(self.intake.read_all([load])))
        new_source_points = points.join(
            self.series.read(before=load).select("source_id"), "source_id", "anti"
        )
        self.series.update(
            build_component_series(new_source_points).withColumn(
                "series_id", unhex(sha2("series_key", 256))
            ),
            load,
        )
        if not self.ledger.table.has(load):
            self.ledger.append(self._revised(points, load), load)
        self._deliver(load)

    def _deliver(self, load: int) -> None:
        """Resolve collisions and deliver changed samples. Series metadata is joined last to keep shuffles small."""
        timestamp_ms = col("timestamp_ms")
        series = self.series.read(before=load + 1)
        entries = self.ledger.read([load]).join(
            series.select(*COMPONENT_KEY, "series_id"), COMPONENT_KEY, "left"
        )
        changed = (
            entries.groupBy("series_id", timestamp_ms)
            .agg(
                F.max("sample_value").alias("sample_value"),
                F.max("delivered").alias("delivered"),
            )
            .filter(~col("sample_value").eqNullSafe(col("delivered")))
        )
        metadata = series.select("series_id", *_SERIES_NAME_COLUMNS).distinct()

        def with_metadata(df: DataFrame) -> DataFrame:
            return df.join(metadata, "series_id", "left").select(
                *_SERIES_NAME_COLUMNS, timestamp_ms, "sample_value"
            )

        if self.delivery.takes_corrections:
            self.delivery.send(with_metadata(changed), None, load)
            return
        last_sent = (
            entries.filter(col("delivered").isNotNull())
            .groupBy("series_id")
            .agg(F.max(timestamp_ms).alias("sent_ms"))
        )
        changed = materialize(changed.join(last_sent, "series_id", "left"))
        is_late = timestamp_ms <= col("sent_ms")
        self.delivery.send(
            with_metadata(changed.filter(~is_late.eqNullSafe(True))),
            with_metadata(changed.filter(is_late)),
            load,
        )

    def _revised(self, points: DataFrame, load: int) -> DataFrame:
        """Return ledger entries affected by the new points, with recomputed and previously ``delivered`` totals."""
        entries = explode_component_values(
            points, *_SENDER_COLUMNS, "request_id", "point_position"
        ).withColumn("is_anchor", lit(False))
        history = self._history(entries, load) if load else self.ledger.read([])
        deduplicated = materialize(
            entries.unionByName(history, allowMissingColumns=True)
            .groupBy(*_LEDGER_ENTRY_COLUMNS, "is_anchor")
            .agg(
                F.max(struct("request_id", "point_position", "value")).alias("sent"),
                max_by("sample_value", "load").alias("delivered"),
            )
            .select(*_LEDGER_ENTRY_COLUMNS, "is_anchor", "sent.*", "delivered")
        )
        totals = with_cumulative_value(deduplicated).filter("not is_anchor")
        return totals.withColumn("sample_ts", timestamp_millis("timestamp_ms"))

    def _history(self, new_entries: DataFrame, load: int) -> DataFrame:
        """Read entries from each sender's earliest new value onward, plus the last preceding totals as anchor rows."""
        timestamp_ms = col("timestamp_ms")
        since_ms = col("since_ms")
        senders, first_ms = materialize_with_metric(
            new_entries.groupBy(*_SENDER_COLUMNS).agg(
                F.min(timestamp_ms).alias("since_ms")
            ),
            F.min(since_ms),
        )
        previous_loads = range(0 if first_ms is None else load)
        recent_entries = (
            self.ledger.read(
                previous_loads,
                since=((first_ms or 0) - STALE_AFTER_MS) // MILLIS_PER_SECOND,
            )
            .join(senders, _SENDER_COLUMNS)
            .filter(timestamp_ms >= since_ms - STALE_AFTER_MS)
            .withColumn("is_anchor", timestamp_ms < since_ms)
        )
        baselines = (
            recent_entries.filter("is_delta and is_anchor")
            .groupBy(*_LEDGER_ENTRY_COLUMNS[1:], "is_anchor")
            .agg(
                F.max(timestamp_ms).alias("timestamp_ms"),
                max_by("sample_value", struct(timestamp_ms, "load")).alias("value"),
            )
        )
        return recent_entries.filter("not is_anchor").unionByName(
            baselines, allowMissingColumns=True
        )
