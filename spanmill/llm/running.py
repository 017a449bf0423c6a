"""Running totals over groups that may be too large for one task."""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from spanmill.operators.ordering import preceding_frame


def with_exclusive_running_totals(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    values: Mapping[str, Column],
    aggregate: Callable[[Column], Column] = F.sum,
    combine: Callable[[Column, Column], Column] = operator.add,
) -> DataFrame:
    """Add a column for each of ``values`` with its total over the key's preceding rows (zero for the first row).

    ``df`` must have a bounded ``slice`` column that is non-decreasing along ``order_by``. Slices are processed in
    parallel, and only one summary row per slice is combined across them. ``aggregate`` and ``combine`` must implement
    the same operation, with zero as its identity.
    """
    within_slice = preceding_frame(Window.partitionBy(key, "slice").orderBy(*order_by))
    across_slices = preceding_frame(Window.partitionBy(key).orderBy("slice"))
    zero = lit(0)
    slice_totals = df.groupBy(key, "slice").agg(
        *(aggregate(value).alias(name) for name, value in values.items())
    )
    offsets = struct(
        *(
            coalesce(aggregate(col(name)).over(across_slices), zero).alias(name)
            for name in values
        )
    )
    return (
        df.withColumns(
            {
                name: coalesce(aggregate(value).over(within_slice), zero)
                for name, value in values.items()
            }
        )
        .join(
            slice_totals.select(key, "slice", offsets.alias("carried")).hint("merge"),
            [key, "slice"],
        )
        .withColumns(
            {name: combine(col(name), col("carried")[name]) for name in values}
        )
        .drop("carried")
    )
