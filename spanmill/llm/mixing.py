"""Resample a corpus to target word counts using entropy balancing.

Among all sampling rates that meet the targets, choose those closest in relative entropy to sampling every word once.
They have the form ``min(exp(sum of the document's multipliers), max_copies)``, with one Lagrange multiplier per target
(Hainmueller, 2012). Newton's method solves the convex dual for the multipliers, using one Spark aggregation per step
for the gradient and Hessian. The rates are then rounded to integer copy counts while preserving the targets.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    col,
    exp,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from spanmill.llm.documents import KEY, join_documents, key_columns, unique_column_name
from spanmill.llm.running import with_exclusive_running_totals
from spanmill.llm.text import array_literal, word_count
from spanmill.operators.ordering import slice_by_range
from spanmill.storage import materialize

MAX_GROUPS = 1_000_000

_TOLERANCE = 1e-7
_MAX_STEP = 2.0
_DAMPING = 0.05
_NEGLIGIBLE_RATE = 1e-30
# Floating-point sums vary in their last digits between runs, so round the rates to keep them deterministic.
_RATE_DIGITS = 6

Group = str | None


@dataclass(frozen=True)
class Margin:
    """Target word counts for each value of a column. Values without a target default to zero.

    With zero ``slack`` the targets are hard constraints. Otherwise a total may deviate from its target by a fraction
    equal to ``slack`` times its multiplier, which relaxes the margin where it conflicts with another.
    """

    column: str
    targets: Mapping[Group, float]
    slack: float = 0.0


def measure_documents(documents: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Materialize ``doc_id``, ``text_hash``, ``size`` in words and ``groups``, a struct of the columns to balance."""
    groups = struct(*(col(name).cast("string").alias(name) for name in columns))
    size = word_count(col("text"))
    return materialize(
        documents.select(*key_columns(), size.alias("size"), groups.alias("groups"))
    )


def compute_group_sizes(doc_stats: DataFrame, column: str) -> dict[Group, int]:
    """Return the total word count for each value of a column, in code point order with null last."""
    totals = (
        doc_stats.groupBy(col("groups")[column])
        .agg(F.sum("size"))
        .limit(MAX_GROUPS + 1)
        .collect()
    )
    if len(totals) > MAX_GROUPS:
        raise ValueError(
            f"{column} has more than {MAX_GROUPS} values. Set targets for coarser groups."
        )
    return dict(sorted(totals, key=lambda row: (row[0] is None, row[0] or "")))


def compute_capped_targets(
    sizes: Mapping[Group, int], weights: Mapping[Group, float], max_copies: int
) -> dict[Group, float]:
    """Allocate the total size across groups in proportion to their weights.

    Each group is capped at ``max_copies`` times its own size, and the excess is redistributed to the other groups.
    """
    positive_weights = {
        group: Fraction(weights[group]) for group in sizes if weights.get(group, 0) > 0
    }
    remaining_words = Fraction(sum(sizes.values()))
    remaining_weight = sum(positive_weights.values())
    targets = dict.fromkeys(sizes, 0.0)
    for group in sorted(
        positive_weights, key=lambda group: sizes[group] / positive_weights[group]
    ):
        target = min(
            remaining_words * positive_weights[group] / remaining_weight,
            max_copies * sizes[group],
        )
        remaining_words = remaining_words - target
        remaining_weight = remaining_weight - positive_weights[group]
        targets[group] = float(target)
    return targets


def plan_mix(
    doc_stats: DataFrame,
    margins: Sequence[Margin],
    *,
    max_copies: int = 3,
    seed: int = 0,
    max_steps: int = 200,
) -> DataFrame:
    """Add each document's ``rate`` and integer ``copies``, plus its ``group_size`` and ``target`` in the first margin.

    ``copies`` is the sampling rate rounded down or up. Each group in the first margin deviates from its target by at
    most half the size of its longest document. Targets are capped at ``max_copies`` times the group size. Conflicting
    margins without slack raise a ``ValueError``. The plan depends on the seed, but not on row order or partitioning.

    Null is treated as a regular group. Null and empty texts have size zero and contribute no words. Duplicate rows and
    rows with a null id count as separate documents. Empty input produces an empty plan.
    """
    indexed_docs, sizes, targets, slacks = _index_constraints(doc_stats, margins)
    targets = np.minimum(targets, max_copies * sizes)
    cells = materialize(
        indexed_docs.groupBy("constraints").agg(F.sum("size").alias("words"))
    )
    initial_multipliers = np.log(
        np.maximum(targets / np.maximum(sizes, 1), _NEGLIGIBLE_RATE)
    )
    multipliers = _DualProblem(cells, targets, slacks * targets, max_copies).minimize(
        initial_multipliers, max_steps
    )

    stratum = get("constraints", 0)
    rate = F.round(
        least(exp(_sum_multipliers(multipliers)), lit(max_copies)), _RATE_DIGITS
    )
    doc_rates = indexed_docs.select(
        *doc_stats.columns, stratum.alias("stratum"), rate.alias("rate")
    )
    return _round_rates(doc_rates, targets, seed).select(
        *doc_stats.columns,
        "rate",
        "copies",
        get(_double_array_literal(sizes), col("stratum"))
        .cast("long")
        .alias("group_size"),
        get(_double_array_literal(targets), col("stratum")).alias("target"),
    )


def apply_mix(
    documents: DataFrame, plan: DataFrame, copy_column: str = "copy"
) -> DataFrame:
    """Replicate documents according to the plan, numbering copies from 1 in ``copy_column`` (overwritten if present).

    The plan is joined on id (null-safe) and text. Rows with the same join key all get the rounded mean of their copies.
    """
    copies_col = unique_column_name(documents, "copies")
    copy_counts = (
        plan.groupBy(*KEY)
        .agg(F.round(avg("copies")).cast("int").alias(copies_col))
        .filter(col(copies_col) > 0)
    )
    sampled_docs = join_documents(documents, copy_counts, "inner")
    return sampled_docs.withColumn(
        copy_column, explode(sequence(lit(1), copies_col))
    ).drop(copies_col)


@dataclass(frozen=True)
class _DualEvaluation:
    """The dual evaluated at ``multipliers``. ``rows``, ``columns`` and ``curvature`` hold the sparse (COO) Hessian."""

    multipliers: np.ndarray
    value: float
    gradient: np.ndarray
    rows: np.ndarray
    columns: np.ndarray
    curvature: np.ndarray


@dataclass(frozen=True)
class _DualProblem:
    """The dual problem over ``cells``, which holds the total ``words`` for each combination of ``constraints``."""

    cells: DataFrame
    targets: np.ndarray
    ridge: np.ndarray
    max_rate: float

    def minimize(self, initial_multipliers: np.ndarray, max_steps: int) -> np.ndarray:
        """Minimize the dual with damped Newton steps, halving each step until the objective decreases.

        If the change in the objective is within floating-point error, compare the maximum relative residual instead.
        """
        scale = np.maximum(self.targets, 1)
        roundoff_tolerance = 1e-13 * scale.sum()

        def max_relative_residual(point: _DualEvaluation) -> float:
            return np.abs(point.gradient / scale).max(initial=0)

        point, step = self._evaluate(initial_multipliers), None
        for _ in range(max_steps):
            if max_relative_residual(point) <= _TOLERANCE:
                return point.multipliers
            if step is None:
                step = _newton_step(
                    point,
                    self.ridge
                    + _DAMPING * (np.abs(point.gradient) + _TOLERANCE * scale),
                )
                step *= min(_MAX_STEP / np.abs(step).max(), 1)
            trial = self._evaluate(point.multipliers + step)
            improvement = point.value - trial.value
            is_better = (
                improvement > 0
                if abs(improvement) > roundoff_tolerance
                else max_relative_residual(trial)
                <= max_relative_residual(point) + _TOLERANCE
            )
            point, step = (trial, None) if is_better else (point, step / 2)
        raise ValueError(
            "The margins' targets cannot all be met. Give all but one of them some slack."
        )

    def _evaluate(self, multipliers: np.ndarray) -> _DualEvaluation:
        excess_log_rate = col("tilt") - math.log(self.max_rate)
        expected_words = col("words") * least(exp("tilt"), lit(self.max_rate))
        sums = (
            self.cells.withColumn("tilt", _sum_multipliers(multipliers))
            .withColumn("row", explode("constraints"))
            .withColumn("column", explode("constraints"))
            .groupBy("row", "column")
            .agg(
                F.sum(expected_words),
                F.sum(when(excess_log_rate < 0, expected_words).otherwise(0.0)),
                F.sum(
                    expected_words
                    * (1 + greatest(excess_log_rate, lit(0.0)))
                    / F.size("constraints")
                ),
            )
            .toArrow()
        )
        rows, columns, totals, curvature, potential = (
            column.to_numpy() for column in sums.columns
        )
        is_diagonal = rows == columns
        value = potential[is_diagonal].sum() + multipliers @ (
            self.ridge * multipliers / 2 - self.targets
        )
        gradient = (
            np.bincount(rows[is_diagonal], totals[is_diagonal], multipliers.size)
            + self.ridge * multipliers
            - self.targets
        )
        return _DualEvaluation(multipliers, value, gradient, rows, columns, curvature)


def _newton_step(point: _DualEvaluation, ridge: np.ndarray) -> np.ndarray:
    """Solve ``(Hessian + diag(ridge)) step = -gradient`` by preconditioned conjugate gradients."""
    is_diagonal = point.rows == point.columns
    diagonal = ridge + np.bincount(
        point.rows[is_diagonal], point.curvature[is_diagonal], ridge.size
    )
    step = np.zeros(ridge.size)
    residual = -point.gradient
    direction = residual / diagonal
    initial_error = error = residual @ direction
    for _ in range(2 * ridge.size):
        hessian_product = ridge * direction + np.bincount(
            point.rows, point.curvature * direction[point.columns], ridge.size
        )
        step_size = error / (direction @ hessian_product)
        step = step + step_size * direction
        residual = residual - step_size * hessian_product
        error, prev_error = residual @ (residual / diagonal), error
        if error <= 1e-20 * initial_error:
            break
        direction = residual / diagonal + error / prev_error * direction
    return step


def _index_constraints(
    doc_stats: DataFrame, margins: Sequence[Margin]
) -> tuple[DataFrame, np.ndarray, np.ndarray, np.ndarray]:
    """Add ``constraints``, an array holding the constraint index of the document's group in each margin.

    Also return the size, target and slack of each constraint.
    """
    indexed_docs, constraint_specs = doc_stats, []
    for margin_index, margin in enumerate(margins):
        sizes = compute_group_sizes(doc_stats, margin.column)
        indices = pa.array(
            range(len(constraint_specs), len(constraint_specs) + len(sizes)), pa.int32()
        )
        group_lookup = pa.table(
            {
                "name": pa.array(list(sizes), pa.string()),
                f"number_{margin_index}": indices,
            }
        )
        join_condition = col("groups")[margin.column].eqNullSafe(col("name"))
        indexed_docs = indexed_docs.join(
            broadcast(doc_stats.sparkSession.createDataFrame(group_lookup)),
            join_condition,
        ).drop("name")
        constraint_specs += [
            (size, margin.targets.get(group, 0), margin.slack)
            for group, size in sizes.items()
        ]
    constraints = array(
        *(f"number_{margin_index}" for margin_index in range(len(margins)))
    ).alias("constraints")
    return (
        indexed_docs.select(*doc_stats.columns, constraints),
        *np.array(constraint_specs, float).reshape(-1, 3).T,
    )


def _round_rates(doc_rates: DataFrame, targets: np.ndarray, seed: int) -> DataFrame:
    """Round all rates down, then round up in random order until each stratum reaches its target word count.

    Documents are ranked by Pareto sampling, weighted by the fractional part of their rate. The first pass stops before
    the document that would overshoot the target. The second fills the gap with documents that bring the total closer.
    """
    size, fraction = col("size"), col("rate") % 1
    uniform_draw = (shiftrightunsigned(xxhash64(lit(seed), *KEY), 12) + 0.5) / 2**52
    pareto_key = try_divide(
        uniform_draw * (1 - fraction), (1 - uniform_draw) * fraction
    )
    sort_columns = ["turn", *KEY, "groups"]
    plan = slice_by_range(
        doc_rates.select("*", pareto_key.alias("turn"), floor("rate").alias("copies")),
        ["stratum"],
        sort_columns,
    )

    for min_fit_fraction in (1.0, 0.5):
        totals = plan.groupBy("stratum").agg(F.sum(size * col("copies"))).toArrow()
        deficits = targets - np.bincount(
            totals[0].to_numpy(), totals[1].to_numpy(), targets.size
        )
        remaining_budget = (
            get(_double_array_literal(deficits), col("stratum"))
            - size * min_fit_fraction
        )
        is_candidate = (col("copies") < col("rate")) & (remaining_budget >= 0)
        running_totals = with_exclusive_running_totals(
            plan,
            "stratum",
            sort_columns,
            {"ahead": when(is_candidate, size).otherwise(0)},
        )
        should_round_up = is_candidate & (col("ahead") <= remaining_budget)
        plan = materialize(
            running_totals.withColumn(
                "copies", col("copies") + should_round_up.cast("long")
            ).drop("ahead")
        )
    return plan


def _sum_multipliers(multipliers: np.ndarray) -> Column:
    values = _double_array_literal(multipliers)
    return aggregate(
        "constraints", lit(0.0), lambda acc, index: acc + get(values, index)
    )


def _double_array_literal(values: np.ndarray) -> Column:
    return array_literal(values.tolist(), "array<double>")
