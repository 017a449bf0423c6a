"""One job in place of a collector's span-metrics and service-graph connectors."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, timestamp_micros, when

from spanmill import schemas
from spanmill.functions.buckets import LatencyBuckets
from spanmill.functions.clock import timestamp_from_seconds, plus_seconds, window_start
from spanmill.functions.dimensions import Dimensions
from spanmill.functions.otlp import REJECTED
from spanmill.operators.service_graph import (
    CALLEE_KINDS,
    CALLER_KINDS,
    MESSAGE,
    aggregate_edge_histograms,
)
from spanmill.operators.span_metrics import EXPIRY_SECONDS, FLUSH_SECONDS
from spanmill.operators.span_series import MESSAGING_CONNECTION, build_edge_samples
from spanmill.operators.trace_decoding import (
    get_accepted_spans,
    get_rejected_records,
    triage_messages,
)
from spanmill.sinks.journal import Journal
from spanmill.sinks.sample_store import SampleSink, SampleStore
from spanmill.sources.streams import Source
from spanmill.storage import materialize
from spanmill.streaming.delivery import Delivery
from spanmill.streaming.running_totals import RunningTotals
from spanmill.streaming.runtime import Step, StreamRun
from spanmill.streaming.service_graph import CallPairing
from spanmill.streaming.span_metrics import SpanMetricsJob

_EDGE_SCHEMA = "client string, server string, connection_type string"


@dataclass
class ConnectorJob:
    """Turns trace messages into cumulative span metrics and service-graph series, in one ``store`` and one ``sink``.

    Each message is parsed once for both. The span metrics are those of ``SpanMetricsJob``. A call counts in the window
    in which the later of its two spans arrives; the graph's series report the windows in which they grow, and never
    start over. If late input moves a window's only call elsewhere, its sample is overwritten with null.
    """

    spark: SparkSession
    source: Source
    store: SampleStore
    output: str
    sink: SampleSink | None = None
    buckets: LatencyBuckets = LatencyBuckets()
    dimensions: Dimensions = Dimensions()
    flush_seconds: int = FLUSH_SECONDS
    expiry_seconds: int = EXPIRY_SECONDS

    def __post_init__(self) -> None:
        settings = (
            self.buckets,
            self.dimensions,
            self.flush_seconds,
            self.expiry_seconds,
        )
        counts_ddl = ", ".join(
            f"{name} bigint" for name in ["calls", "failures", *self.buckets.columns]
        )
        self.span_metrics = SpanMetricsJob(
            self.spark, self.source, f"{self.output}/span-metrics", *settings
        )
        self.pairing = CallPairing(
            Journal(
                self.spark, f"{self.output}/spans", schemas.LINKED_SPANS, "arrival_ts"
            )
        )
        self.edges = RunningTotals(
            self.spark,
            f"{self.output}/edges",
            _EDGE_SCHEMA,
            f"{counts_ddl}, duration_ns decimal(38,0)",
        )
        self.delivery = Delivery(self.spark, self.output, self.store, self.sink)

    def start(self, run: StreamRun) -> None:
        def process_step(step: Step) -> None:
            self._settle(step)
            run.expire(self.pairing.spans, step)

        run.claim(self.output)
        increments = self.span_metrics.gains
        accepts_corrections = self.delivery.takes_corrections
        run.in_steps(
            self.source,
            increments,
            self._take,
            process_step,
            self.flush_seconds,
            accepts_corrections,
        )

    def rejects(self) -> DataFrame:
        """Return the quarantined messages with their rejection reasons and payloads."""
        return get_rejected_records(self.pairing.spans.set_aside(REJECTED))

    def _take(self, messages: DataFrame, load: int) -> None:
        triaged = materialize(triage_messages(messages))
        should_store = (col("outcome") == REJECTED) | col("kind").isin(
            *CALLER_KINDS, *CALLEE_KINDS
        )
        self.pairing.spans.append(triaged.filter(should_store), load)
        self.span_metrics.take(get_accepted_spans(triaged), load)

    def _settle(self, step: Step) -> None:
        self.span_metrics.flush(step)
        self.edges.add(
            self.pairing.changes(step, self._count_calls, self.edges.values),
            step.number,
        )

        window = col("window_start")
        has_calls = col("held") > 0
        totals = self.edges.since(
            step.since if step.has_late_rows else step.open_since, step.number
        )
        totals = totals.withColumn("flush_ts", plus_seconds(window, self.flush_seconds))
        newly_closed = totals.filter(
            has_calls
            & (window >= timestamp_from_seconds(step.open_since))
            & (window < timestamp_from_seconds(step.closed_until))
        )
        # Pack samples into runs so that the store and the sink can share one compact intermediate table.
        pack_in_runs = self.sink is not None
        samples, corrections = self.span_metrics.samples(step, pack_in_runs)
        if corrections is not None:
            revised = totals.filter(
                col("is_changed") & (window < timestamp_from_seconds(step.open_since))
            )
            revised = revised.withColumns(
                {name: when(has_calls, col(name)) for name in self.edges.values}
            )
            corrections = corrections.unionByName(
                build_edge_samples(revised, self.buckets)
            )
        samples = samples.unionByName(
            build_edge_samples(newly_closed, self.buckets, pack_in_runs),
            allowMissingColumns=True,
        )
        self.delivery.send(samples, corrections, step.number)

    def _count_calls(self, span_pairs: DataFrame) -> DataFrame:
        later_arrival = timestamp_micros(
            greatest("parent.arrival_us", "child.arrival_us")
        )
        group_keys = [
            window_start(later_arrival, self.flush_seconds),
            col("parent.service_name").alias("client"),
            col("child.service_name").alias("server"),
            when(col("call_type") == MESSAGE, MESSAGING_CONNECTION)
            .otherwise("")
            .alias("connection_type"),
        ]
        return aggregate_edge_histograms(span_pairs, group_keys, self.buckets)
