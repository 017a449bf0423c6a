"""Graph algorithms over an edge list of service dependencies: ``caller``, ``callee`` and ``calls``.

Each algorithm iterates a join until convergence. Checkpoints truncate the lineage and collect the convergence metric.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    lit,
    stack,
    struct,
    when,
)

from spanmill.storage import IterationCheckpointer, checkpoint_with_metric

DAMPING = 0.85

_STEPS_PER_CHECKPOINT = 4


def summarise_services(edges: DataFrame) -> DataFrame:
    """Return the total ``calls_in`` and ``calls_out`` for each ``service_name`` in the edge list."""
    zero = lit(0).cast("bigint")
    endpoints = stack(lit(2), "caller", zero, "calls", "callee", "calls", zero)
    return (
        edges.select(endpoints.alias("service_name", "calls_in", "calls_out"))
        .groupBy("service_name")
        .agg(F.sum("calls_in").alias("calls_in"), F.sum("calls_out").alias("calls_out"))
    )


def find_dependents(edges: DataFrame) -> DataFrame:
    """Return every transitive ``dependent_service`` of each ``service_name``, with the shortest distance in ``hops``.

    Runs a breadth-first search from all services at once. Each iteration extends and checkpoints only the frontier.
    """
    path_key = ["service_name", "dependent_service"]
    paths = frontier = edges.select("callee", "caller", lit(1)).toDF(*path_key, "hops")
    has_new_paths = True
    while has_new_paths:
        extended = (
            frontier.join(edges, col("dependent_service") == col("callee"))
            .filter(col("caller") != col("service_name"))
            .select("service_name", "caller", col("hops") + 1)
            .toDF(*paths.columns)
        )
        frontier, has_new_paths = checkpoint_with_metric(
            extended.distinct().join(paths, path_key, "anti"), count("*")
        )
        paths = paths.union(frontier)
    return paths


def find_strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Return each service's strongly connected component, with the component's size and dependency layer.

    A component is labelled with its minimum service name. Components that call no other are in layer 0; the rest are
    one layer above the highest that they call. Intermediate results are linear in the number of services and edges.
    """
    members, _ = checkpoint_with_metric(_label_components(edges), count("*"))
    components = members.groupBy("group_name").agg(count("*").alias("group_size"))
    reversed_edges = (
        edges.join(members.toDF("caller", "target"), "caller")
        .join(members.toDF("callee", "node"), "callee")
        .filter(col("node") != col("target"))
        .select("node", "target")
    )
    max_layer = F.max(col("value") + (col("node") != col("target")).cast("int"))
    layers = _settle(
        components.select("group_name", lit(0)), reversed_edges, max_layer
    ).toDF("group_name", "layer")
    return (
        members.join(components, "group_name")
        .join(layers, "group_name")
        .select("service_name", "group_name", "group_size", "layer")
    )


def _label_components(edges: DataFrame) -> DataFrame:
    """Label each ``service_name`` with the ``group_name`` of its strongly connected component.

    The minimum service name is propagated both forward and backward along the edges. If a service's two labels are
    equal, they identify its component. Members of a component share both labels, so the next iteration keeps only
    the edges between unassigned services with matching labels.
    """

    def node_id(column: str, is_forward: bool) -> Column:
        return struct(
            col(column).alias("service_name"), lit(is_forward).alias("is_reached")
        )

    members = summarise_services(edges).select(
        "service_name", col("service_name").alias("group_name")
    )
    fwd = (node_id("caller", True), node_id("callee", True))
    bwd = (node_id("callee", False), node_id("caller", False))
    checkpointer = IterationCheckpointer()
    has_edges = True
    while has_edges:
        links = edges.select(stack(lit(2), *fwd, *bwd).alias("node", "target"))
        labels = links.select(explode(array("node", "target")).alias("node")).select(
            "node", "node.service_name"
        )
        min_labels = (
            _settle(labels.distinct(), links, F.min("value"))
            .groupBy("node.service_name")
            .agg(F.min("value").alias("lower"), F.max("value").alias("upper"))
        )
        members = members.union(min_labels.filter("lower = upper").drop("upper"))
        unassigned = min_labels.filter("lower < upper")
        edges, has_edges = checkpointer.checkpoint(
            edges.join(unassigned.withColumnRenamed("service_name", "caller"), "caller")
            .join(
                unassigned.withColumnRenamed("service_name", "callee"),
                ["callee", "lower", "upper"],
            )
            .select("caller", "callee"),
            count("*"),
        )
    return members.groupBy("service_name").agg(F.min("group_name").alias("group_name"))


def _settle(initial_values: DataFrame, edges: DataFrame, agg_expr: Column) -> DataFrame:
    """Propagate values along ``edges`` from ``node`` to ``target`` until convergence; return ``node`` and ``value``.

    ``initial_values`` has one row per node. ``agg_expr`` aggregates a node's current value and its incoming values.
    """
    checkpointer = IterationCheckpointer()
    values = initial_values.toDF("node", "value")
    edges, changed = checkpoint_with_metric(
        edges.union(values.select("node", "node")), count("*")
    )
    previous = F.max(when(col("node") == col("target"), col("value")))
    while changed:
        for _ in range(_STEPS_PER_CHECKPOINT):
            values = (
                values.join(edges, "node")
                .groupBy("target")
                .agg(agg_expr, previous)
                .toDF("node", "value", "before")
            )
        values, changed = checkpointer.checkpoint(
            values, count_if(col("value") != col("before"))
        )
    return values.select("node", "value")


def page_rank(
    edges: DataFrame, damping: float = DAMPING, tolerance: float = 1e-10
) -> DataFrame:
    """Return ``summarise_services`` with a call-weighted PageRank ``score`` whose L1 error is at most ``tolerance``.

    Every service starts with a score of one and propagates its latest delta, damped, to its callees. Redistributing
    the score of dangling nodes (services without callees) only scales the result, so it is left to the final
    normalization and an iteration needs no global sum.
    """
    nodes = summarise_services(edges)
    weights = edges.join(
        nodes.withColumnRenamed("service_name", "caller"), "caller"
    ).select("caller", "callee", col("calls") * damping / col("calls_out"))
    # A self-loop on each service carries its total forward, so that an iteration reads the scores only once.
    transitions, _ = checkpoint_with_metric(
        weights.union(nodes.select("service_name", "service_name", lit(0.0))).toDF(
            "service_name", "callee", "share"
        ),
        count("*"),
    )
    scores = nodes.select(
        "service_name", lit(1.0).alias("total"), lit(1.0).alias("fresh")
    )
    delta = F.sum(col("fresh") * col("share"))
    previous_total = F.sum(when(col("service_name") == col("callee"), col("total")))
    checkpointer = IterationCheckpointer()
    while True:
        for _ in range(_STEPS_PER_CHECKPOINT):
            scores = (
                scores.join(transitions, "service_name")
                .groupBy("callee")
                .agg(previous_total + delta, delta)
                .toDF("service_name", "total", "fresh")
            )
        scores, (total, residual) = checkpointer.checkpoint(
            scores, array(F.sum("total"), F.sum("fresh"))
        )
        if not residual or 2 * residual * damping / (1 - damping) <= tolerance * total:
            return nodes.join(
                scores.select("service_name", (col("total") / total).alias("score")),
                "service_name",
            )
