"""Column expressions for time series names, labels and values."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    regexp_replace,
    replace,
    sort_array,
    struct,
    transform,
    when,
)

from spanmill.functions.attributes import all_non_empty, deduplicate_by_key, first_value

INFINITE_BOUND = "+Inf"
ILLEGAL_NAME_CHARACTER = "[^A-Za-z0-9_]"

_LABEL_ESCAPES = {"\\": "\\\\", '"': '\\"', "\n": "\\n"}
_MAX_FRACTION_DIGITS = 340


def is_finite(value: Column) -> Column:
    """Check whether a value is finite. NaN gives false, as Spark orders it above infinity; null gives null."""
    return F.abs(value) < float("inf")


def finite_or_null(value: Column) -> Column:
    return when(is_finite(value), value)


def label_pair(name: str | Column, value: Column) -> Column:
    return struct(lit(name).alias("name"), value.alias("value"))


def canonical_labels(labels: Column) -> Column:
    """Normalize a series' labels: keep the first entry per name, drop empty names and values, and sort by name."""
    deduplicated = deduplicate_by_key(labels, "name")
    non_empty = F.filter(
        deduplicated, lambda pair: (pair["name"] != "") & (pair["value"] != "")
    )
    return sort_array(
        when(
            all_non_empty(labels["name"]) & all_non_empty(labels["value"]), deduplicated
        ).otherwise(non_empty)
    )


def label(name: str | Column) -> Column:
    """Look up a label in the ``labels`` column, returning an empty string if it is missing."""
    return coalesce(first_value(col("labels"), name, "name"), lit(""))


def series_key(metric_name: Column, labels: Column) -> Column:
    """Build the key ``name{a="x",b="y"}`` from a metric name and its canonical labels, escaping special characters.

    The key is non-nullable, so joining on it does not make Spark infer a not-null filter that would recompute it.
    """

    def format_label(pair: Column) -> Column:
        return concat(pair["name"], lit('="'), pair["value"], lit('"'))

    def format_escaped_label(pair: Column) -> Column:
        value = pair["value"]
        for character, escape in _LABEL_ESCAPES.items():
            value = replace(value, lit(character), lit(escape))
        return format_label(label_pair(pair["name"], value))

    values = concat_ws("", labels["value"])
    needs_escaping = reduce(or_, map(values.contains, _LABEL_ESCAPES))
    formatted_labels = when(
        needs_escaping, transform(labels, format_escaped_label)
    ).otherwise(transform(labels, format_label))
    return concat_ws(
        "", metric_name, lit("{"), concat_ws(",", formatted_labels), lit("}")
    )


def sanitize_name(name: Column) -> Column:
    """Replace each code point that the store disallows in a metric or label name with an underscore."""
    return regexp_replace(name, ILLEGAL_NAME_CHARACTER, "_")


def plain_decimal(number: Column) -> Column:
    """Format a double as its shortest decimal string without an exponent, such as ``0.005`` or ``10``."""
    return call_function(
        "format_number", number, lit("0." + "#" * _MAX_FRACTION_DIGITS)
    )
