"""Attribute array lookups. Arrays are ordered and may contain duplicate keys; the first occurrence takes precedence."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_position,
    coalesce,
    col,
    flatten,
    get,
    size,
    sort_array,
    struct,
    transform,
    when,
)


def non_null_elements(items: Column) -> Column:
    """Return the non-null elements of an array, treating a null array as empty."""
    return coalesce(array_compact(items), array())


def flat_map(items: Column, func: Callable[[Column], Column]) -> Column:
    return flatten(transform(items, func))


def first_value(items: Column, key: str | Column, key_field: str = "key") -> Column:
    """Return the ``value`` of the first entry matching ``key``. Avoids lambdas to stay eligible for codegen."""
    return get(items, array_position(items[key_field], key).cast("int") - 1)["value"]


def nested_first_value(items: Column, key: str) -> Column:
    """Variant of ``first_value`` for use inside lambdas, which run in interpreted mode where a filter is faster."""
    return get(F.filter(items, lambda item: item["key"] == key), 0)["value"]


def all_non_empty(strings: Column) -> Column:
    """Return true if the array has no null or empty strings, otherwise false or null."""
    return ~array_contains(strings, "")


def deduplicate_by_key(items: Column, key_field: str = "key") -> Column:
    """Keep the first entry for each key and drop entries with a null key."""
    keys = items[key_field]
    has_valid_unique_keys = all_non_empty(keys) & (
        size(array_distinct(keys)) == size(items)
    )
    deduplicated = F.filter(
        items, lambda item, index: array_position(keys, item[key_field]) == index + 1
    )
    return when(has_valid_unique_keys, items).otherwise(coalesce(deduplicated, array()))


def value_text(value: Column) -> Column:
    """Coalesce a typed value's integer, string and boolean fields to a string. Other types return null."""
    return coalesce(
        value["int_value"].cast("string"),
        value["string_value"],
        value["bool_value"].cast("string"),
    )


def attribute_text(attributes: Column | str, key: str) -> Column:
    """Return the attribute ``key`` as a string, or null if it is missing or has no string representation."""
    return value_text(
        first_value(col(attributes) if isinstance(attributes, str) else attributes, key)
    )


def sorted_attribute_pairs(
    attributes: Column, to_text: Callable[[Column], Column] = value_text
) -> Column:
    """Return attributes as ``(name, value)`` pairs sorted by name, dropping those where ``to_text`` returns null."""
    pairs = transform(
        deduplicate_by_key(attributes),
        lambda entry: struct(
            entry["key"].alias("name"), to_text(entry["value"]).alias("value")
        ),
    )
    return sort_array(F.filter(pairs, lambda pair: pair["value"].isNotNull()))
