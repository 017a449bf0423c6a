"""Deduplicate logged conversations and render the complete ones as training text.

A service that logs every request stores a new snapshot of the chat after each turn. A rolling hash over the turns
identifies every prefix of a conversation. A conversation whose full hash matches a prefix of another is a snapshot, and
an anti-join removes it before rendering. Only built-in Spark expressions are used, and the texts are shuffled once,
except for conversations too long for a single task.

The input has one row per turn: ``conv_id``, ``turn`` (any integer sort key), ``role`` and ``text``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    length,
    lit,
    lower,
    nullif,
    rank,
    replace,
    row_number,
    sha2,
    sort_array,
    struct,
    trim,
    unhex,
    when,
    xxhash64,
)

from spanmill.llm.running import with_exclusive_running_totals
from spanmill.operators.lookups import Lookup
from spanmill.operators.ordering import preceding_frame, slice_by_range, slice_number
from spanmill.storage import materialize

TURNS_PER_PART = 10_000

_TURN_ORDER = ("turn", "role", "digest")
# Two independent 64-bit hashes keep the collision probability negligible, even with trillions of prefixes.
_HASH_COLUMNS = ("low", "high")


@dataclass(frozen=True)
class ChatTemplate:
    """Format for rendering chat turns. Defaults to ChatML.

    Each turn is rendered as ``opening``, the role, ``after_role``, the text, ``closing`` and ``separator``. The
    training targets are the text and closing marker of turns whose role is in ``trained_roles``.
    """

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>"
    separator: str = "\n"
    trained_roles: tuple[str, ...] = ("assistant",)

    def defused(self, text: Column) -> Column:
        """Escape template markers in the text by inserting a space, so that it cannot inject a turn."""
        for marker in (self.opening, self.closing):
            if len(marker) > 1:
                text = replace(text, lit(marker), lit(f"{marker[0]} {marker[1:]}"))
        return text


def deduplicate_conversations(
    turns: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Return ``conv_id``, ``n_turns``, ``n_copies`` and ``parts`` for conversations that are not a prefix of another.

    Conversations are compared by the roles and texts of their turns, in order. Of duplicates, the smallest id is kept.
    """
    return _drop_duplicates_and_prefixes(_assign_parts(turns, turns_per_part))


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render deduplicated conversations as ``text``, with ``conv_id``, ``part``, ``n_turns`` and ``n_copies``.

    Conversations are selected as in ``deduplicate_conversations``. ``trained_spans`` holds end-exclusive code point
    offsets into the text. Each conversation produces one row, part 0, unless it has more than ``turns_per_part`` turns.
    Longer ones are split into parts that concatenate in order to the full text, so no task holds the entire
    conversation, regardless of how its turns are numbered.

    Roles are trimmed and lowercased, and null or empty roles become ``unknown``. Null text is treated as empty, and
    long texts are not truncated. Null turn numbers sort first, and ties are broken by role and then by text digest.
    Duplicate rows count once, and rows with a null ``conv_id`` are dropped. Empty input produces no rows.
    """
    parts = _assign_parts(turns, turns_per_part)
    retained_parts = _drop_duplicates_and_prefixes(parts).select(
        "conv_id", "n_copies", explode("parts").alias("slice")
    )
    turn_window = Window.partitionBy("conv_id", "slice").orderBy(*_TURN_ORDER)
    header = concat(
        lit(template.opening), template.defused(col("role")), lit(template.after_role)
    )
    rendered = concat(
        header,
        template.defused(col("text")),
        lit(template.closing + template.separator),
    )

    offset = col("offset")
    end = offset + length("rendered") - len(template.separator)
    span = struct((offset + length(header)).alias("start"), end.alias("end"))
    return (
        parts.join(retained_parts.hint("merge"), ["conv_id", "slice"])
        .withColumn(
            "is_first_copy", rank().over(turn_window) == row_number().over(turn_window)
        )
        .filter("is_first_copy")
        .withColumn("rendered", rendered)
        .withColumn(
            "offset",
            coalesce(
                F.sum(length("rendered")).over(preceding_frame(turn_window)), lit(0)
            ),
        )
        .groupBy("conv_id", col("slice").alias("part"))
        .agg(
            count("*").alias("n_turns"),
            F.max("n_copies").alias("n_copies"),
            array_join(
                sort_array(collect_list(struct("offset", "rendered")))["rendered"], ""
            ).alias("text"),
            sort_array(
                collect_list(when(col("role").isin(*template.trained_roles), span))
            ).alias("trained_spans"),
        )
    )


def _drop_duplicates_and_prefixes(parts: DataFrame) -> DataFrame:
    distinct_turns = parts.drop("text").repartition("conv_id", "slice").distinct()
    numbered = with_exclusive_running_totals(
        distinct_turns, "conv_id", _TURN_ORDER, {"position": lit(1)}
    )
    turn_hash = struct(
        *(
            xxhash64(lit(name), "position", "role", "digest").alias(name)
            for name in _HASH_COLUMNS
        )
    )
    hashed = materialize(
        numbered.select("conv_id", "slice", "position", turn_hash.alias("own"))
    )
    hash_terms = {name: col("own")[name] for name in _HASH_COLUMNS}
    rolling_hashes = with_exclusive_running_totals(
        hashed,
        "conv_id",
        ["position"],
        hash_terms,
        bit_xor,
        lambda a, b: a.bitwiseXOR(b),
    )

    prefix_hashes = (
        rolling_hashes.filter("position > 0")
        .select(col("position").alias("n_turns"), *_HASH_COLUMNS)
        .distinct()
    )
    conversation_hashes = hashed.groupBy("conv_id").agg(
        count("*").alias("n_turns"),
        *(bit_xor(term).alias(name) for name, term in hash_terms.items()),
        collect_set("slice").alias("parts"),
    )
    return (
        conversation_hashes.groupBy("n_turns", *_HASH_COLUMNS)
        .agg(
            F.min(struct("conv_id", "parts")).alias("first"),
            count("*").alias("n_copies"),
        )
        .join(prefix_hashes, ["n_turns", *_HASH_COLUMNS], "anti")
        .select("first.conv_id", "n_turns", "n_copies", "first.parts")
    )


def _assign_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Normalize the turns and add their part number as ``slice``. Only oversized conversations are sorted."""
    normalized = _normalize_turns(turns)
    oversized = (
        normalized.groupBy("conv_id").count().filter(col("count") > turns_per_part)
    )
    with_counts = Lookup.store(oversized, ["conv_id"], uses=col("count")).join(
        normalized, "left", spread_by=_TURN_ORDER
    )
    is_single_part = col("count").isNull()
    range_sliced = slice_by_range(
        with_counts.filter(~is_single_part).distinct(), ["conv_id"], _TURN_ORDER
    )
    numbered = with_exclusive_running_totals(
        range_sliced, "conv_id", _TURN_ORDER, {"position": lit(1)}
    )
    all_turns = with_counts.filter(is_single_part).unionByName(
        numbered, allowMissingColumns=True
    )
    return all_turns.select(
        *normalized.columns, slice_number(col("position"), turns_per_part)
    )


def _normalize_turns(turns: DataFrame) -> DataFrame:
    text = coalesce("text", lit(""))
    return turns.filter(col("conv_id").isNotNull()).select(
        "conv_id",
        col("turn").cast("long"),
        coalesce(nullif(lower(trim("role")), lit("")), lit("unknown")).alias("role"),
        text.alias("text"),
        unhex(sha2(text, 256)).alias("digest"),
    )
