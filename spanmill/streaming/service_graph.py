"""Caller-to-callee metrics from a stream of trace messages."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, struct, when

from spanmill import schemas
from spanmill.functions.otlp import REJECTED
from spanmill.operators.pairing import pair_deliveries
from spanmill.operators.red import WINDOW_SECONDS
from spanmill.operators.service_graph import (
    CALLEE_KINDS,
    CALLER_KINDS,
    MAX_ARRIVAL_GAP_SECONDS,
    MAX_START_GAP_SECONDS,
    aggregate_edge_metrics,
    downcast_edge_durations,
)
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

_TOTAL_COLUMNS = ("call_count", "failed_count", "caller_ns", "callee_ns")
_EDGE_SCHEMA = """
    window_start timestamp, caller string, callee string, call_count bigint, failed_count bigint,
    caller_ns decimal(38,0), callee_ns decimal(38,0)
"""


@dataclass(frozen=True)
class CallPairing:
    """Pairs caller and callee spans from a journal. The spans can arrive in separate messages and in any order."""

    spans: Journal
    start_gap_seconds: int = MAX_START_GAP_SECONDS
    arrival_gap_seconds: int = MAX_ARRIVAL_GAP_SECONDS

    def changes(
        self,
        step: Step,
        aggregate: Callable[[DataFrame], DataFrame],
        value_columns: Sequence[str],
    ) -> DataFrame:
        """Return the step's deltas for the ``value_columns`` that ``aggregate`` sums over the span pairs.

        A new caller span can be rematched to callees within one arrival gap, and their previous callers can be one more
        gap away. Spans outside that range, or belonging to other calls, are ignored.
        """
        is_caller = col("kind").isin(*CALLER_KINDS)
        margin_seconds = 2 * self.arrival_gap_seconds
        call_key = struct(
            "trace_id", when(is_caller, col("span_id")).otherwise(col("parent_span_id"))
        )

        def pair_and_aggregate(spans: DataFrame) -> DataFrame:
            return aggregate(
                pair_deliveries(
                    spans, spans, self.start_gap_seconds, self.arrival_gap_seconds
                )
            )

        new_spans = self.spans.read(step.new_loads)
        if step.old_loads:
            candidate_spans = self.spans.read(
                step.old_loads, step.since - margin_seconds, step.until + margin_seconds
            )
            new_call_keys = (
                new_spans.filter(col("trace_id").isNotNull())
                .select(call_key.alias("call"))
                .distinct()
            )
            existing_spans, existing_count = materialize_with_metric(
                candidate_spans.join(new_call_keys, call_key == col("call"), "semi"),
                count("*"),
            )
            if existing_count:
                return compute_deltas(
                    pair_and_aggregate(existing_spans.unionByName(new_spans)),
                    pair_and_aggregate(existing_spans),
                    value_columns,
                )
        return pair_and_aggregate(new_spans)


@dataclass
class ServiceGraphJob:
    """Counts a call once both spans have arrived, and corrects it if an earlier duplicate of its caller is ingested."""

    spark: SparkSession
    source: Source
    output: str
    start_gap_seconds: int = MAX_START_GAP_SECONDS
    arrival_gap_seconds: int = MAX_ARRIVAL_GAP_SECONDS
    window_seconds: int = WINDOW_SECONDS

    def __post_init__(self) -> None:
        self.spans = Journal(
            self.spark, f"{self.output}/spans", schemas.LINKED_SPANS, "arrival_ts"
        )
        self.table = LoadTable(self.spark, f"{self.output}/edges", _EDGE_SCHEMA)

    def start(self, run: StreamRun) -> None:
        run.claim(self.output)
        run.in_steps(self.source, self.spans, self._take, self._settle)

    def edges(self) -> DataFrame:
        """Return the metrics per window and edge. A window's calls can be spread across multiple loads."""
        totals = sum_by_keys(
            self.table.read_all(), ["window_start", "caller", "callee"], _TOTAL_COLUMNS
        )
        return downcast_edge_durations(totals.filter(col("call_count") > 0))

    def rejects(self) -> DataFrame:
        return get_rejected_records(self.spans.set_aside(REJECTED))

    def _take(self, messages: DataFrame, load_id: int) -> None:
        fields = [*ID_FIELDS, "parent_span_id", "status_code"]
        self.spans.append(
            triage_messages(messages, fields, kinds=CALLER_KINDS + CALLEE_KINDS),
            load_id,
        )

    def _settle(self, step: Step) -> None:
        def aggregate_edges(paired_spans: DataFrame) -> DataFrame:
            return aggregate_edge_metrics(paired_spans, self.window_seconds).drop(
                "callee_max_ns"
            )

        pairing = CallPairing(
            self.spans, self.start_gap_seconds, self.arrival_gap_seconds
        )
        self.table.write(
            pairing.changes(step, aggregate_edges, _TOTAL_COLUMNS), step.number
        )
