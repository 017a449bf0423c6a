"""Compute the connected components of a graph without collecting its edges to the driver."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, min_by, xxhash64

from spanmill.operators.lookups import Lookup
from spanmill.storage import materialize, materialize_with_metric

_BATCHES_PER_CHUNK = 100


class DisjointSets:
    """Vectorized union-find over the integers 0 to ``size - 1``. The root of each set is its smallest member."""

    def __init__(self, size: int) -> None:
        self._parents = np.arange(size)

    def unite(self, left: np.ndarray, right: np.ndarray) -> None:
        while left.size:
            left, right = self._find(left), self._find(right)
            roots_differ = left != right
            left, right = (
                np.minimum(left, right)[roots_differ],
                np.maximum(left, right)[roots_differ],
            )
            np.minimum.at(self._parents, right, left)

    def roots(self) -> np.ndarray:
        return self._find(np.arange(self._parents.size))

    def _find(self, members: np.ndarray) -> np.ndarray:
        roots = self._parents[members]
        while ((parents := self._parents[roots]) != roots).any():
            self._parents[members] = roots = parents
        return roots


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its component ``label``, given edges as the long columns ``node`` and ``other``.

    Uses local contraction. In each iteration, every task first reduces its edges to star graphs. Each node then merges
    into its neighbour with the lowest pseudo-random priority, leaving only the edges between merged nodes. The number
    of iterations is logarithmic in component size rather than dependent on diameter. Each label is an arbitrary member
    of its component.
    """
    label_lookups = []
    for iteration in count():
        stars = _build_local_stars(edges, iteration)
        label = min_by("other", _priority("other", iteration)).alias("label")
        node_labels = stars.groupBy("node").agg(label, F.sum("degree").alias("degree"))
        label_lookups.append(Lookup.store(node_labels, ["node"], uses=col("degree")))
        edges, n_edges = materialize_with_metric(
            _contract_edges(stars, label_lookups[-1]), F.count("*")
        )
        if not n_edges:
            break

    labels = label_lookups[0].table.select(col("node").alias("member"), "label")
    for label_lookup in label_lookups[1:]:
        joined = label_lookup.join(
            labels.withColumnRenamed("label", "node"), "left", spread_by=["member"]
        )
        labels = joined.select("member", coalesce("label", "node").alias("label"))
    return labels.withColumnRenamed("member", "node")


def _priority(node_column: str, iteration: int) -> Column:
    return xxhash64(lit(iteration), node_column)


def _build_local_stars(edges: DataFrame, iteration: int) -> DataFrame:
    """Reduce each task's edges to one star per local component, preserving connectivity. Centres get a self-loop."""

    def reduce_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
            node, other, *priorities = (
                column.to_numpy() for column in pa.Table.from_batches(chunk).columns
            )
            _, first_indices, ranks = np.unique(
                np.concatenate(priorities), return_index=True, return_inverse=True
            )
            nodes = np.concatenate([node, other])[first_indices]
            union_find = DisjointSets(nodes.size)
            union_find.unite(*np.split(ranks, 2))
            centres = union_find.roots()
            degrees = 1 + np.bincount(centres, minlength=nodes.size)
            yield pa.record_batch(
                {"node": nodes, "other": nodes[centres], "degree": degrees}
            )

    with_priorities = edges.select(
        "node",
        "other",
        _priority("node", iteration).alias("own"),
        _priority("other", iteration).alias("theirs"),
    )
    return materialize(
        with_priorities.mapInArrow(
            reduce_to_stars, "node long, other long, degree long"
        )
    )


def _contract_edges(stars: DataFrame, label_lookup: Lookup) -> DataFrame:
    """Replace both endpoints of each edge with their labels, dropping self-loops and duplicates."""
    edges = stars.select("node", "other")
    for _ in range(2):
        labelled = label_lookup.join(edges, spread_by=["other"])
        edges = labelled.select(col("other").alias("node"), col("label").alias("other"))
    endpoints = greatest("node", "other").alias("node"), least("node", "other").alias(
        "other"
    )
    return edges.filter(col("node") != col("other")).select(*endpoints).distinct()
