"""Learn route templates from the requests that report them, and apply them to raw URL paths.

A segment is variable if it differs between a route and one of its paths. Masking the variable segments gives a
pattern. Each known mask for the service is applied to a new path and the resulting patterns are looked up with an
equi-join, which avoids comparing every path with every route.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    array_size,
    col,
    concat_ws,
    count,
    get,
    inline,
    lit,
    min_by,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    when,
    zeroifnull,
)

from spanmill.functions.attributes import attribute_text
from spanmill.functions.spans import SERVER, service_name
from spanmill.storage import materialize

# Rule levels, from the most specific to the catch-all fallback.
_TYPED_PATTERN, _PATTERN, _SHAPE, _ANY_PATH = range(4)
_RULE_KEY = ["service_name", "level", "pattern"]


def get_requests_with_path(spans: DataFrame) -> DataFrame:
    """Return the server spans that have a ``url_path``, with their service, arrival time and nullable ``route``."""
    return (
        spans.filter(col("kind") == SERVER)
        .select(
            service_name(),
            "arrival_ts",
            attribute_text("attributes", "url.path").alias("url_path"),
            attribute_text("attributes", "http.route").alias("route"),
        )
        .filter(col("url_path").isNotNull())
    )


def learn_rules(requests: DataFrame) -> DataFrame:
    """Return the most common route per service, rule ``level``, ``pattern`` and ``variable`` segment mask."""
    segments = _split_path("url_path")
    route_segments = _split_path("route")
    variable_mask = transform(
        "segments",
        lambda segment, index: ~segment.eqNullSafe(get("route_segments", index)),
    )
    return (
        requests.filter(col("route").isNotNull())
        .groupBy("service_name", "url_path", "route")
        .agg(count("*").alias("support"))
        .withColumns({"segments": segments, "route_segments": route_segments})
        .withColumn("variable", variable_mask)
        .select(
            "service_name", "route", "support", "variable", inline(_build_patterns())
        )
        .withColumn("variable", when(col("level") <= _PATTERN, col("variable")))
        .groupBy(*_RULE_KEY, "variable", "route")
        .agg(F.sum("support").alias("support"))
        .groupBy(*_RULE_KEY, "variable")
        .agg(
            min_by("route", struct(-col("support"), "route")).alias("route"),
            F.max("support").alias("support"),
        )
    )


def predict_routes(requests: DataFrame, rules: DataFrame) -> DataFrame:
    """Return ``request_count`` and ``predicted_route`` per service and path.

    The prediction is null if the service reported no route. The matching rule with the most fixed segments takes
    precedence, so ``/users/me`` is preferred over ``/users/{name}``.
    """
    path_columns = ["service_name", "url_path", "request_count"]
    masks = materialize(
        rules.filter(col("level") == _PATTERN)
        .select("service_name", size("variable").alias("length"), "variable")
        .distinct()
    )
    fixed_segments = zeroifnull(array_size(array_remove("variable", True)))
    precedence = when(
        col("route").isNotNull(),
        struct(-fixed_segments, "level", -col("support"), "route"),
    )
    return (
        requests.groupBy("service_name", "url_path")
        .agg(count("*").alias("request_count"))
        .withColumn("segments", _split_path("url_path"))
        .withColumn("length", size("segments"))
        .join(masks, ["service_name", "length"], "left")
        .select(*path_columns, inline(_build_patterns()))
        .join(rules, _RULE_KEY, "left")
        .groupBy(*path_columns)
        .agg(min_by("route", precedence).alias("predicted_route"))
    )


def _split_path(column: str) -> Column:
    """Split a path into segments, dropping the query string and trailing slash, which do not affect the route."""
    return split(regexp_replace(column, r"(?s)/?(\?.*)?\z", ""), "/")


def _build_patterns() -> Column:
    """Build one pattern per rule level from ``segments``. ``?`` marks a wildcard, as no segment can contain it."""

    def mask_segments(wildcard: Callable[[Column], Column]) -> Column:
        return transform(
            "segments",
            lambda segment, index: when(
                get("variable", index), wildcard(segment)
            ).otherwise(segment),
        )

    def classify_segment(segment: Column) -> Column:
        return (
            when(segment.rlike(r"\A[0-9]+\z"), "?number")
            .when(segment.rlike("[0-9]"), "?code")
            .otherwise("?word")
        )

    parts_by_level = {
        _TYPED_PATTERN: mask_segments(classify_segment),
        _PATTERN: mask_segments(lambda _: lit("?")),
        _SHAPE: transform("segments", classify_segment),
        _ANY_PATH: lit(""),
    }
    return array(
        *(
            struct(lit(level).alias("level"), concat_ws("/", parts).alias("pattern"))
            for level, parts in parts_by_level.items()
        )
    )
