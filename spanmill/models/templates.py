"""Learn templates from free-text exception messages to reduce the cardinality of event counters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_join,
    col,
    collect_list,
    count,
    lit,
    posexplode,
    sha2,
    size,
    split,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from spanmill.functions.attributes import attribute_text
from spanmill.functions.spans import exception_columns
from spanmill.operators.spans import span_events
from spanmill.storage import materialize

PLACEHOLDER = "<*>"


def learn_templates(spans: DataFrame, min_variants: int = 20) -> DataFrame:
    """Return the ``event_count`` and ``template`` for each exception type and message.

    Tokens containing a digit are always masked, which gives the message's normalized form. Any other position is
    masked if at least ``min_variants`` forms of the same exception type differ only at that position.
    """
    tokens = transform(
        split("exception_message", " "),
        lambda token: when(token.rlike("[0-9]"), PLACEHOLDER).otherwise(token),
    )
    messages = materialize(
        span_events(spans)
        .filter(
            attribute_text(col("event.attributes"), "exception.message").isNotNull()
        )
        .groupBy(*exception_columns(col("event")))
        .agg(count("*").alias("event_count"))
        .withColumn("tokens", tokens)
        .withColumn("form_id", sha2(to_json(struct("exception_type", "tokens")), 256))
    )
    normalized_forms = messages.select("form_id", "exception_type", "tokens").distinct()
    variable_positions = materialize(
        _find_variable_positions(normalized_forms, min_variants)
    )
    template = transform(
        "tokens",
        lambda token, position: when(
            array_contains("positions", position), PLACEHOLDER
        ).otherwise(token),
    )
    return messages.join(variable_positions, "form_id", "left").select(
        "exception_type",
        "exception_message",
        "event_count",
        array_join(template, " ").alias("template"),
    )


def _find_variable_positions(
    normalized_forms: DataFrame, min_variants: int
) -> DataFrame:
    """Return the token ``positions`` to mask in each normalized form.

    Forms that differ at only one position share its context: the hash of all their other tokens. It is computed by
    XORing all token hashes and then XORing one back out, so the cost is linear in the message length.
    """

    def hash_token(token: Column, position: Column) -> Column:
        return xxhash64(position, token)

    form_hash = aggregate(
        transform("tokens", hash_token),
        lit(0).cast("bigint"),
        lambda a, b: a.bitwiseXOR(b),
    )
    context_key = ["exception_type", "length", "position", "context"]
    token_contexts = (
        normalized_forms.withColumns({"whole": form_hash, "length": size("tokens")})
        .select(
            "form_id",
            "exception_type",
            "whole",
            "length",
            posexplode("tokens").alias("position", "token"),
        )
        .withColumn(
            "context",
            col("whole").bitwiseXOR(hash_token(col("token"), col("position"))),
        )
    )
    frequent_contexts = materialize(
        token_contexts.groupBy(*context_key)
        .count()
        .filter(col("count") >= min_variants)
    )
    positions = collect_list("position").alias("positions")
    return (
        token_contexts.join(frequent_contexts, context_key, "left_semi")
        .groupBy("form_id")
        .agg(positions)
    )
