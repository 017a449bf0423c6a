"""Evaluate series selectors: query stored samples by metric name, label matchers and time range."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    arrow_udf,
    bool_and,
    coalesce,
    col,
    explode,
    explode_outer,
    get,
    lit,
    struct,
    when,
)

from spanmill import schemas
from spanmill.functions.attributes import non_null_elements
from spanmill.functions.clock import utc_date
from spanmill.functions.series import is_finite, label, label_pair
from spanmill.operators.samples import with_series_key, deduplicate_keyed_samples
from spanmill.storage import materialize_with_metric

EQUAL = "="
UNEQUAL = "!="
MATCHES = "=~"
MISMATCHES = "!~"


def select_series(
    samples: DataFrame,
    metric_name: str | None = None,
    matchers: Sequence[tuple[str, str, str]] = (),
    start_ms: int | None = None,
    end_ms: int | None = None,
) -> DataFrame:
    """Evaluate a single selector, whose ``matchers`` are ``(label, operator, operand)`` tuples.

    Name and time filters are pushed down to the scan, with partition pruning if the table has a ``sample_date``.
    """
    if "sample_date" in samples.columns:
        start_date, end_date = (
            utc_date(lit(bound_ms).cast("bigint")) for bound_ms in (start_ms, end_ms)
        )
        date = col("sample_date")
        samples = samples.filter(
            (start_date.isNull() | (date >= start_date))
            & (end_date.isNull() | (date <= end_date))
        )
    if metric_name is not None:
        samples = samples.filter(col("metric_name") == metric_name)
    samples = samples.filter(_in_range(lit(start_ms), lit(end_ms)))
    selector_rows = [(0, metric_name, list(matchers), start_ms, end_ms)]
    selector = samples.sparkSession.createDataFrame(
        selector_rows, schemas.SERIES_SELECTORS
    )
    return evaluate_selectors(samples, selector).drop("selector_id")


def evaluate_selectors(samples: DataFrame, selectors: DataFrame) -> DataFrame:
    """Return one row per selector and matching sample, after deduplicating and dropping non-finite values.

    Matchers are evaluated once per series, not per sample. Regular expressions use RE2 syntax, as in Prometheus,
    and must match the whole value. A selector with an unknown operator or an invalid expression matches nothing.
    """
    series = with_series_key(
        samples.select("metric_name", "labels").distinct()
    ).distinct()
    time_bounds = [
        F.min(coalesce("start_ms", lit(-(2**63)))).alias("first_ms"),
        F.max(coalesce("end_ms", lit(2**63 - 1))).alias("last_ms"),
    ]
    matched_series, global_bounds = materialize_with_metric(
        _apply_matchers(_find_candidate_series(series, selectors)), struct(*time_bounds)
    )
    series_bounds = matched_series.groupBy("series_key").agg(*time_bounds)
    timestamp = col("timestamp_ms")
    # Push the global time range down to the scan, and filter before deduplicating so only matching writes are sorted.
    writes = with_series_key(samples.filter(timestamp.between(*global_bounds))).join(
        series_bounds, "series_key"
    )
    return (
        deduplicate_keyed_samples(
            writes.filter(timestamp.between(col("first_ms"), col("last_ms")))
        )
        .filter(is_finite(col("sample_value")))
        .join(matched_series, "series_key")
        .filter(_in_range(col("start_ms"), col("end_ms")))
        .select("selector_id", "series_key", "timestamp_ms", "sample_value")
    )


def _in_range(start_ms: Column, end_ms: Column) -> Column:
    timestamp = col("timestamp_ms")
    return (start_ms.isNull() | (timestamp >= start_ms)) & (
        end_ms.isNull() | (timestamp < end_ms)
    )


def _find_candidate_series(series: DataFrame, selectors: DataFrame) -> DataFrame:
    """Find the candidate series for each selector using an equi-join on an inverted index.

    A selector is indexed by its metric name and one required label value; either may be a wildcard. A series
    probes the index with each of its labels and the wildcard label, both with and without its metric name.
    """
    wildcard_label = label_pair("", lit(""))
    index_matcher = get(
        F.filter(
            "matchers",
            lambda matcher: (matcher["op"] == EQUAL) & (matcher["operand"] != ""),
        ),
        0,
    )
    selector_index = selectors.select(
        "selector_id",
        non_null_elements(col("matchers")).alias("matchers"),
        "start_ms",
        "end_ms",
        array_compact(array("metric_name")).alias("name_term"),
        when(index_matcher.isNull(), wildcard_label)
        .otherwise(label_pair(index_matcher["label"], index_matcher["operand"]))
        .alias("label_term"),
    )
    return (
        series.withColumn("name_term", explode(array(array("metric_name"), array())))
        .withColumn("label_term", explode(array_append("labels", wildcard_label)))
        .join(selector_index, ["name_term", "label_term"])
    )


def _apply_matchers(candidates: DataFrame) -> DataFrame:
    """Return the candidates that satisfy all matchers."""
    matcher = col("matcher")
    operator = matcher["op"]
    value = label(matcher["label"])
    operand = coalesce(matcher["operand"], lit(""))
    is_regex = operator.isin(MATCHES, MISMATCHES)
    full_match_udf = arrow_udf(_full_match, "boolean")
    is_satisfied = (
        when(matcher.isNull(), True)
        .when(operator == EQUAL, value == operand)
        .when(operator == UNEQUAL, value != operand)
        .when(is_regex, col("matched") == (operator == MATCHES))
    )
    return (
        candidates.withColumn("matcher", explode_outer("matchers"))
        .withColumn(
            "matched", full_match_udf(when(is_regex, value), when(is_regex, operand))
        )
        .groupBy("selector_id", "series_key", "start_ms", "end_ms")
        .agg(bool_and(coalesce(is_satisfied, lit(False))).alias("holds"))
        .filter("holds")
        .drop("holds")
    )


def _full_match(values: pa.Array, patterns: pa.Array) -> pa.Array:
    """Return whether each pattern matches its whole value, or null for an invalid pattern.

    Spark's regex engine fails the job on an invalid pattern and is vulnerable to catastrophic backtracking (ReDoS).
    """
    matched = np.zeros(len(values), bool)
    is_valid = np.zeros(len(values), bool)
    groups = (
        pa.table({"pattern": patterns, "row": np.arange(len(values))})
        .drop_null()
        .group_by("pattern")
    )
    for group in groups.aggregate([("row", "list")]).to_pylist():
        pattern = group["pattern"]
        row_indices = group["row_list"]
        try:
            pc.match_substring_regex(pa.array([""]), pattern)
            matched[row_indices] = pc.match_substring_regex(
                values.take(row_indices), rf"\A(?s:{pattern})\z"
            )
        except pa.ArrowInvalid:
            continue
        is_valid[row_indices] = True
    return pa.array(matched, mask=~is_valid)
