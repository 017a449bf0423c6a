"""Detect hot keys, whose groups are too large for one task, so that operators can handle them separately."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from spanmill.storage import materialize_with_metric


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], threshold: int
) -> DataFrame | None:
    """Return the keys with more than ``threshold`` rows and their ``group_size``, or None if there are none.

    The result is materialized, so Spark decides whether to broadcast it based on its actual size.
    """
    sizes = (
        df.groupBy(*keys)
        .agg(count("*").alias("group_size"))
        .filter(col("group_size") > threshold)
    )
    hot_keys, hot_key_count = materialize_with_metric(sizes, count("*"))
    return hot_keys if hot_key_count else None
