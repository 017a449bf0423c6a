"""Join callee span deliveries to caller span deliveries, when either side may contain duplicates.

A child matches the earliest delivery of its parent within both the start and arrival time tolerances. Joining all
deliveries would be quadratic in the number of duplicates. Instead, each child is joined only to its parent's first
delivery, which nearly always matches. The rest fall back to an exact range join, implemented with equi-joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count_if,
    explode,
    first,
    greatest,
    least,
    length,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    try_add,
    try_subtract,
    unix_micros,
    when,
)

from spanmill.functions.clock import MICROS_PER_SECOND, NANOS_PER_SECOND, floor_div
from spanmill.operators.ordering import as_of_join
from spanmill.operators.service_graph import (
    LINK_KEY,
    MAX_ARRIVAL_GAP_SECONDS,
    MAX_START_GAP_SECONDS,
    as_children,
    as_parents,
    starts_within,
)
from spanmill.storage import materialize_with_metric


def pair_deliveries(
    callees: DataFrame,
    callers: DataFrame,
    max_start_gap_seconds: int = MAX_START_GAP_SECONDS,
    max_arrival_gap_seconds: int = MAX_ARRIVAL_GAP_SECONDS,
) -> DataFrame:
    """Join each ``child`` in the decoded ``callees`` to the first delivery of its ``parent`` within both gap limits."""
    gap_us = max_arrival_gap_seconds * MICROS_PER_SECOND
    delivery_columns = (
        unix_micros("arrival_ts").alias("arrival_us"),
        "message_id",
        "span_position",
    )
    parents = as_parents(callers, *delivery_columns)
    # Grouping by a struct forces a separate shuffle for the join, so Spark can split partitions skewed by a hot parent.
    first_deliveries = parents.groupBy(struct(*LINK_KEY).alias("link")).agg(
        F.min("parent").alias("parent"),
        F.max("parent.arrival_us").alias("last_arrival_us"),
        F.min("parent.start_ns").alias("lowest_ns"),
        F.max("parent.start_ns").alias("highest_ns"),
    )
    earliest_us = col("child.arrival_us") - gap_us
    latest_us = col("child.arrival_us") + gap_us
    gap_ns = lit(max_start_gap_seconds * NANOS_PER_SECOND).cast("bigint")
    start_range = {
        "from_ns": greatest("lowest_ns", try_subtract("child.start_ns", gap_ns)),
        "to_ns": least("highest_ns", try_add("child.start_ns", gap_ns)),
        "longest_range": least(try_subtract("highest_ns", "lowest_ns"), 2 * gap_ns) + 1,
    }
    candidates, unmatched_count = materialize_with_metric(
        as_children(callees, *delivery_columns)
        .join(first_deliveries.select("link.*", "*").drop("link"), LINK_KEY)
        .filter(
            (col("parent.arrival_us") <= latest_us)
            & (col("last_arrival_us") >= earliest_us)
        )
        .withColumns(start_range)
        .filter(col("from_ns") <= col("to_ns"))
        .withColumn(
            "fits",
            starts_within(max_start_gap_seconds)
            & (col("parent.arrival_us") >= earliest_us),
        ),
        count_if(~col("fits")),
    )
    matched = candidates.filter("fits").select("call_type", "child", "parent")
    if not unmatched_count:
        return matched
    return matched.unionByName(
        _range_join_parents(candidates.filter("not fits"), parents, gap_us)
    )


def _range_join_parents(
    children: DataFrame, parents: DataFrame, gap_us: int
) -> DataFrame:
    """Join each child to the first parent that starts in ``[from_ns, to_ns]`` and arrives within ``gap_us`` of it.

    Start times are binned into aligned cells with power-of-two sizes in nanoseconds. A parent is indexed by its cell
    of each size, and a child's range is covered by the outermost fully contained cells of each size. Within a cell,
    only arrival times need comparing. Duplicates with identical start times need one cell; others need about forty.
    """
    cell_keys = [*LINK_KEY, "size", "cell"]
    size = col("size")
    first_cell = floor_div(col("from_ns"), size) + (pmod("from_ns", size) > 0).cast(
        "int"
    )
    last_cell = floor_div(col("to_ns"), size) - (pmod("to_ns", size) < size - 1).cast(
        "int"
    )
    boundary_cells = when(
        first_cell <= last_cell, array_distinct(array(first_cell, last_cell))
    )
    # Negate arrival times so the backward as-of join finds the first delivery at or after the lower bound.
    probes = (
        children.withColumn("size", _explode_cell_sizes())
        .withColumn("cell", explode(boundary_cells))
        .select(
            *cell_keys, (gap_us - col("child.arrival_us")).alias("reversed_us"), "child"
        )
    )
    deliveries = (
        parents.join(children.select(*LINK_KEY, "longest_range").distinct(), LINK_KEY)
        .withColumn("size", _explode_cell_sizes())
        .withColumn("cell", floor_div(col("parent.start_ns"), size))
        .groupBy(*cell_keys, (-col("parent.arrival_us")).alias("reversed_us"))
        .agg(F.min("parent").alias("parent"))
    )
    matches = as_of_join(
        probes.drop("child").distinct(),
        deliveries,
        cell_keys,
        "reversed_us",
        2 * gap_us,
    )
    return (
        probes.join(
            matches.filter(col("match").isNotNull()), [*cell_keys, "reversed_us"]
        )
        .groupBy("child.message_id", "child.span_position", "call_type")
        .agg(first("child").alias("child"), F.min("match.parent").alias("parent"))
        .select("call_type", "child", "parent")
    )


def _explode_cell_sizes() -> Column:
    """Generate one row for each power of two up to ``longest_range``."""
    exponents = sequence(lit(0), length(F.bin("longest_range")) - 1)
    return explode(
        transform(exponents, lambda exponent: F.pow(lit(2), exponent).cast("bigint"))
    )
