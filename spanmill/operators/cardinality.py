"""Profile the sources of series cardinality and enforce a cardinality limit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    inline,
    length,
    lit,
    min_by,
    row_number,
    struct,
    transform,
    when,
)

from spanmill.functions.attributes import (
    sorted_attribute_pairs,
    non_null_elements,
    deduplicate_by_key,
    first_value,
)
from spanmill.functions.dimensions import Dimensions
from spanmill.functions.series import canonical_labels
from spanmill.functions.spans import INSTANCE_KEY, exception_columns, service_name
from spanmill.operators.samples import has_metric_name
from spanmill.operators.spans import span_events
from spanmill.storage import materialize

_VALUE_TYPES = ("int", "string", "bool", "double")


def profile_attributes(spans: DataFrame) -> DataFrame:
    """Return entry, distinct value and service counts and the maximum string length per level, key and value type."""

    def tag_level(level: str, attributes: Column) -> Column:
        return struct(lit(level).alias("attribute_level"), attributes.alias("items"))

    attribute_lists = concat(
        array(
            tag_level("resource", col("resource_attributes")),
            tag_level("span", col("attributes")),
        ),
        transform(
            non_null_elements(col("span_events")),
            lambda event: tag_level("event", event["attributes"]),
        ),
    )
    by_type = {name: col(f"value.{name}_value") for name in _VALUE_TYPES}
    value_type = coalesce(
        *(when(value.isNotNull(), name) for name, value in by_type.items()), lit("none")
    )
    # Adding zero normalizes -0.0 to 0.0, so both cast to the same string.
    text = coalesce(
        *(
            value.cast("string")
            for value in {**by_type, "double": by_type["double"] + 0.0}.values()
        )
    )
    group_keys = ["attribute_level", "attribute_key", "value_type"]
    return (
        spans.select(service_name(), inline(attribute_lists))
        .select(
            "service_name", "attribute_level", inline(deduplicate_by_key(col("items")))
        )
        .withColumns(
            {"attribute_key": col("key"), "value_type": value_type, "text": text}
        )
        .groupBy(*group_keys, "service_name", "text")
        .agg(count("*").alias("entry_count"))
        .groupBy(*group_keys)
        .agg(
            F.sum("entry_count").alias("entry_count"),
            count_distinct("text").alias("distinct_values"),
            count_distinct("service_name").alias("service_count"),
            F.max(when(col("value_type") == "string", length("text"))).alias(
                "max_length"
            ),
        )
    )


def measure_resource_merge(
    spans: DataFrame, dimensions: Dimensions = Dimensions()
) -> DataFrame:
    """Count each service's resources and instances, and its series with and without merging those resources."""
    series_key = struct(*dimensions.names)
    resource = col("resource")
    return (
        spans.groupBy(*dimensions.columns(), "resource_attributes")
        .agg(count("*").alias("span_count"))
        .withColumn("resource", sorted_attribute_pairs(col("resource_attributes")))
        .groupBy("service_name")
        .agg(
            F.sum("span_count").alias("span_count"),
            count_distinct(resource).alias("resource_count"),
            count_distinct(first_value(resource, INSTANCE_KEY, "name")).alias(
                "instance_count"
            ),
            count_distinct(series_key).alias("merged_series"),
            count_distinct(series_key, resource).alias("unmerged_series"),
        )
    )


def cap_event_series(spans: DataFrame, series_per_service: int) -> DataFrame:
    """Keep each service's earliest exception series, and aggregate the rest into one overflow series.

    The overflow is computed as the service's total minus the retained series. Only the retained series then need a
    rank, so Spark can apply the window group limit in each task before the shuffle.
    """
    label_columns = ["exception_type", "exception_message"]
    series = materialize(
        span_events(spans, service_name(), "arrival_ts")
        .groupBy("service_name", *exception_columns(col("event")))
        .agg(F.min("arrival_ts").alias("first_seen"), count("*").alias("event_count"))
    )
    rank = row_number().over(
        Window.partitionBy("service_name").orderBy("first_seen", *label_columns)
    )
    retained_series = series.withColumn("rank", rank).filter(
        col("rank") <= series_per_service
    )

    def select_signed_counts(df: DataFrame, sign: int) -> DataFrame:
        return df.select(
            "service_name",
            lit(False).alias("is_overflow"),
            *label_columns,
            lit(sign).cast("bigint").alias("series_count"),
            (sign * col("event_count")).alias("event_count"),
        )

    overflow = (
        select_signed_counts(series, 1)
        .unionByName(select_signed_counts(retained_series, -1))
        .groupBy("service_name")
        .agg(
            F.sum("series_count").alias("series_count"),
            F.sum("event_count").alias("event_count"),
        )
        .filter(col("series_count") > 0)
        .withColumns(
            {"is_overflow": lit(True), **dict.fromkeys(label_columns, lit(""))}
        )
    )
    return select_signed_counts(retained_series, 1).unionByName(overflow)


def profile_labels(samples: DataFrame) -> DataFrame:
    """Return the series count, distinct value count and most common value for each metric and label."""
    series = materialize(
        samples.filter(has_metric_name())
        .select("metric_name", "labels")
        .distinct()
        .withColumn("labels", canonical_labels(col("labels")))
        .distinct()
    )
    metric_stats = series.groupBy("metric_name").agg(count("*").alias("metric_series"))
    label_stats = (
        series.select("metric_name", inline("labels"))
        .groupBy("metric_name", col("name").alias("label_name"), "value")
        .agg(count("*").alias("value_series"))
        .groupBy("metric_name", "label_name")
        .agg(
            F.sum("value_series").alias("labelled_series"),
            count("*").alias("distinct_values"),
            min_by("value", struct(-col("value_series"), "value")).alias("top_value"),
            F.max("value_series").alias("top_value_series"),
        )
    )
    return label_stats.join(metric_stats, "metric_name").select(
        "metric_name",
        "label_name",
        "metric_series",
        "labelled_series",
        "distinct_values",
        "top_value",
        "top_value_series",
    )
