"""Estimate each instance's clock offset from cross-instance calls and correct span timestamps for clock skew.

A server span is nested in its client span, so every call measures the relative offset of two clocks. The median over
their calls defines an edge in a graph of clocks. Offsets are propagated along the edges from the clock with the most
spans, then refined to the weighted median of the neighbours' estimates, which is robust to outlier edges. Calls only
give relative offsets, so each connected component is centred on its span-weighted median offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    stack,
    struct,
    to_json,
    transform,
    try_add,
    try_subtract,
    when,
    xxhash64,
    zeroifnull,
)

from spanmill.functions.attributes import attribute_text
from spanmill.functions.clock import NANOS_PER_SECOND
from spanmill.functions.spans import CLIENT, INSTANCE_KEY, SERVER, service_name
from spanmill.operators.lookups import Lookup
from spanmill.operators.ordering import running_frame
from spanmill.operators.quantiles import compute_exact_percentiles
from spanmill.operators.spans import deduplicate_spans
from spanmill.sinks.tables import create_table
from spanmill.storage import IterationCheckpointer, materialize

_REFINEMENT_PASSES = 4
# Clamp relative offsets to about two years, so that summing them along a path cannot overflow.
_MAX_LEAD_NS = 2**56


class ClockModel:
    """Clock ``offsets`` estimated from spans. A clock is identified by service name and instance id."""

    def __init__(self, spans: DataFrame) -> None:
        deduped = deduplicate_spans(spans, _clock(), "kind", "start_ns", "end_ns")
        deduped = materialize(deduped.filter(col("clock.instance_id") != ""))
        self.pairs = materialize(_pair_client_server_spans(deduped))
        clocks = materialize(
            deduped.groupBy("clock").agg(count("*").alias("span_count"))
        )
        edges = materialize(_build_clock_edges(self.pairs))
        offsets = _centre_offsets(
            _refine_offsets(_spread(clocks, edges), edges), clocks
        )
        row_bytes = 128 + 2 * octet_length(to_json("clock"))
        self._lookup = Lookup.store(
            offsets, ["clock"], uses=col("span_count"), row_bytes=row_bytes
        )
        self.offsets = self._lookup.table.select(*offsets.columns)

    def correct(self, spans: DataFrame) -> DataFrame:
        """Subtract each span's clock offset from its start, end and event timestamps, keeping all rows."""
        offset = zeroifnull("offset_ns")
        times = {name: try_subtract(name, offset) for name in ("start_ns", "end_ns")}
        times["span_events"] = transform(
            "span_events",
            lambda event: event.withField(
                "time_ns", try_subtract(event["time_ns"], offset)
            ),
        )
        return (
            self._with_offset(spans.select("*", _clock()), "record_id")
            .withColumns(times)
            .select(*spans.columns)
        )

    def write(self, spans: DataFrame, output_dir: str) -> None:
        """Create the ``offsets`` table and the corrected ``spans`` table under ``output_dir``."""
        create_table(
            self.offsets.select("clock.*", "offset_ns"), f"{output_dir}/offsets"
        )
        create_table(self.correct(spans), f"{output_dir}/spans")

    def report(self, skew_threshold_ns: int = NANOS_PER_SECOND) -> DataFrame:
        """Report each clock's span count, cross-clock calls, offset, and skewed calls before and after correction."""
        pairs = self.pairs.withColumn("corrected_gap", col("start_gap"))
        for side, sign in (("caller", 1), ("callee", -1)):
            pairs = self._with_offset(pairs.withColumn("clock", col(side)), "span_id")
            pairs = pairs.withColumn(
                "corrected_gap", col("corrected_gap") + sign * col("offset_ns")
            ).drop("offset_ns")
        counts = (
            pairs.withColumn("clock", explode(array("caller", "callee")))
            .groupBy("clock")
            .agg(
                count("*").alias("pair_count"),
                count_if(F.abs("start_gap") > skew_threshold_ns).alias("skewed_before"),
                count_if(F.abs("corrected_gap") > skew_threshold_ns).alias(
                    "skewed_after"
                ),
            )
        )
        columns = [
            "clock.*",
            "span_count",
            "pair_count",
            "offset_ns",
            "skewed_before",
            "skewed_after",
        ]
        return self.offsets.join(counts, "clock", "left").select(*columns).fillna(0)

    def _with_offset(self, df: DataFrame, salt_column: str) -> DataFrame:
        has_clock = col("clock.instance_id") != ""
        joined = self._lookup.join(df.filter(has_clock), "left", [salt_column]).drop(
            "span_count"
        )
        return joined.unionByName(df.filter(~has_clock), allowMissingColumns=True)


def _clock() -> Column:
    instance_id = coalesce(attribute_text("resource_attributes", INSTANCE_KEY), lit(""))
    return struct(service_name(), instance_id.alias("instance_id")).alias("clock")


def _pair_client_server_spans(spans: DataFrame) -> DataFrame:
    """Join server spans to parent client spans on other clocks, with start and end gaps (server minus client)."""

    def select_spans(kind: int, join_key: str, alias: str) -> DataFrame:
        span = struct("clock", "span_id", "start_ns", "end_ns").alias(alias)
        return spans.filter(col("kind") == kind).select(
            "trace_id", col(join_key).alias("link_id"), span
        )

    def gap(bound: str) -> Column:
        return (
            col(f"child.{bound}_ns").cast("decimal(20,0)") - col(f"parent.{bound}_ns")
        ).alias(f"{bound}_gap")

    clocks = col("parent.clock").alias("caller"), col("child.clock").alias("callee")
    return (
        select_spans(SERVER, "parent_span_id", "child")
        .join(select_spans(CLIENT, "span_id", "parent"), ["link_id", "trace_id"])
        .select(*clocks, "child.span_id", gap("start"), gap("end"))
        .filter(col("caller") != col("callee"))
    )


def _build_clock_edges(pairs: DataFrame) -> DataFrame:
    """Build bidirectional edges weighted by call count. ``lead_ns`` is how far ``neighbour`` is ahead of ``clock``."""
    start_gap = col("start_gap")
    end_gap = col("end_gap")
    # A server span contained in its client span shows no evidence of clock skew.
    lead = when((start_gap >= 0) & (end_gap <= 0), 0).otherwise(
        floor((start_gap + end_gap) / 2)
    )
    clamped = greatest(least(lead, lit(_MAX_LEAD_NS)), lit(-_MAX_LEAD_NS)).cast(
        "bigint"
    )
    medians = compute_exact_percentiles(
        pairs.withColumn("lead", clamped), ["caller", "callee"], "lead", {"lead_ns": 50}
    )
    edges = stack(
        lit(2), "caller", "callee", "lead_ns", "callee", "caller", -col("lead_ns")
    )
    return medians.select(
        edges.alias("clock", "neighbour", "lead_ns"), col("value_count").alias("weight")
    )


def _spread(clocks: DataFrame, edges: DataFrame) -> DataFrame:
    """Propagate offsets along shortest paths from each connected component's ``root``, its clock with most spans."""
    offsets = clocks.select(
        "clock",
        struct("span_count", "clock").alias("root"),
        lit(0).cast("bigint").alias("offset_ns"),
    )
    checkpointer = IterationCheckpointer()
    changed = True
    while changed:
        current = offsets.select(
            "clock",
            "root",
            lit(True).alias("is_own"),
            lit(0).alias("weight"),
            "offset_ns",
        )
        proposed = _propose_offsets(offsets, edges).withColumn("is_own", lit(False))
        best = F.max(struct("root", "is_own", "weight", "offset_ns")).alias("best")
        updated = (
            current.unionByName(proposed)
            .groupBy("clock")
            .agg(best)
            .select("clock", "best.*")
            .drop("weight")
        )
        offsets, changed = checkpointer.checkpoint(updated, count_if(~col("is_own")))
    return offsets.drop("is_own")


def _refine_offsets(offsets: DataFrame, edges: DataFrame) -> DataFrame:
    """Refine each offset to the weighted median of its neighbours' estimates.

    Each pass updates only a subset of the clocks, since adjacent clocks would otherwise oscillate.
    """
    checkpointer = IterationCheckpointer()
    for iteration in range(_REFINEMENT_PASSES):
        is_active = (
            pmod(xxhash64("clock", lit(iteration // 2)), lit(2)) == iteration % 2
        )
        medians = _weighted_median(
            _propose_offsets(offsets, edges).filter(is_active), ["clock"], "weight"
        ).hint("merge")
        updated = offsets.join(medians, "clock", "left").withColumn(
            "offset_ns", coalesce("median_ns", "offset_ns")
        )
        offsets, _ = checkpointer.checkpoint(updated.drop("median_ns"), count("*"))
    return offsets


def _centre_offsets(offsets: DataFrame, clocks: DataFrame) -> DataFrame:
    weighted = offsets.join(clocks.hint("merge"), "clock")
    medians = _weighted_median(weighted, ["root"], "span_count")
    offset = (col("offset_ns") - col("median_ns")).alias("offset_ns")
    return weighted.join(medians, "root").select("clock", "span_count", offset)


def _propose_offsets(offsets: DataFrame, edges: DataFrame) -> DataFrame:
    """Estimate each clock's offset from each of its neighbours.

    Both join sides grow with the fleet, so a sort-merge join avoids a broadcast in every iteration.
    """
    offset = coalesce(try_add("offset_ns", "lead_ns"), "offset_ns").alias("offset_ns")
    return offsets.join(edges.hint("merge"), "clock").select(
        col("neighbour").alias("clock"), "root", "weight", offset
    )


def _weighted_median(df: DataFrame, keys: Sequence[str], weight: str) -> DataFrame:
    window = Window.partitionBy(*keys)
    is_past_half = 2 * F.sum(weight).over(
        running_frame(window.orderBy("offset_ns"))
    ) >= F.sum(weight).over(window)
    return (
        df.groupBy(*keys, "offset_ns")
        .agg(F.sum(weight).alias(weight))
        .withColumn("is_past_half", is_past_half)
        .groupBy(*keys)
        .agg(F.min(when(col("is_past_half"), col("offset_ns"))).alias("median_ns"))
    )
