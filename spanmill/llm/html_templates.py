"""Infer each host's page template from token equivalence classes (Arasu and Garcia-Molina, 2003).

Tokens emitted by the same part of a template occur equally often on every page, so they share an occurrence vector.
Frequent classes of such tokens are validated against all pages: a valid class has a consistent token order and is
nested between two adjacent tokens of a single parent class. The hierarchy of valid classes forms the template.

Vectors are built with map-side partial aggregation, so no task has to hold all of a host's pages.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_size,
    bit_xor,
    coalesce,
    col,
    collect_list,
    flatten,
    inline,
    lit,
    octet_length,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from spanmill.llm.html_slots import extract_prose_blocks
from spanmill.llm.html_tokens import Page
from spanmill.operators.lookups import Lookup
from spanmill.storage import materialize

_LONG_LIST_TYPE = pa.list_(pa.int64())
_TOKEN_USAGE_TYPE = pa.struct(
    [(name, pa.int64()) for name in ("token", "element", "times", "n_chars")]
)
_SEQUENCES_SCHEMA = pa.schema(
    {
        "host": pa.string(),
        "prose": _LONG_LIST_TYPE,
        "tokens": _LONG_LIST_TYPE,
        "uses": pa.list_(_TOKEN_USAGE_TYPE),
    }
)
_PLACEMENTS_SCHEMA = pa.schema(
    {
        "host": pa.string(),
        "class_id": pa.int64(),
        "parent_id": pa.int64(),
        "tokens": _LONG_LIST_TYPE,
        "times": pa.int64(),
    }
)


def infer_templates(
    pages: DataFrame,
    *,
    min_pages: int = 3,
    min_share: float = 0.1,
    min_agreement: float = 0.9,
) -> DataFrame:
    """Infer templates from pages with ``host`` and ``html`` columns, returning one row per host and valid class.

    Each row has a ``class_id``, the enclosing class's ``parent_id``, the ordered ``tokens``, whether the class
    ``repeats`` within a page, and ``slot_sizes``, the mean prose length of each element. Pages are deduplicated by
    their prose. A class must appear on at least ``min_pages`` pages and ``min_share`` of its host's pages, which bounds
    the template size by the host's mean page size divided by ``min_share``. At least ``min_agreement`` of its
    occurrences must have the same token order and parent.
    """
    sequences = materialize(
        pages.where(col("host") != "")
        .select("host", "html")
        .mapInArrow(_tokenize, from_arrow_schema(_SEQUENCES_SCHEMA))
        .groupBy("host", xxhash64("prose").alias("page"))
        .agg(F.min(struct("tokens", "uses")).alias("first"))
        .select("host", "page", "first.*")
    )
    classes = materialize(_find_equivalence_classes(sequences, min_pages, min_share))

    candidate_lookup = build_host_lookup(
        classes.select("host", "class_id", col("members.token").alias("tokens")),
        sequences,
    )
    placements = (
        candidate_lookup.join(
            sequences.select("host", "page", "tokens"), spread_by=["page"]
        )
        .where(col("classes").isNotNull())
        .mapInArrow(_count_class_placements, from_arrow_schema(_PLACEMENTS_SCHEMA))
        .groupBy("host", "class_id", "parent_id", "tokens")
        .agg(F.sum("times").alias("times"))
    )
    valid_classes = (
        placements.groupBy("host", "class_id")
        .agg(
            F.max(struct("times", "tokens", "parent_id")).alias("usual"),
            F.sum("times").alias("times"),
        )
        .where(
            col("usual.tokens").isNotNull()
            & (col("usual.times") >= min_agreement * col("times"))
        )
    )
    slot_sizes = F.filter("members", lambda member: member["n_chars"] > 0).alias(
        "slot_sizes"
    )
    return valid_classes.join(classes, ["host", "class_id"]).select(
        "host", "class_id", "usual.parent_id", "usual.tokens", "repeats", slot_sizes
    )


def build_host_lookup(classes: DataFrame, pages: DataFrame) -> Lookup:
    """Build a lookup of ``classes`` for each host in ``pages``. Hosts with none are included, as they may be hot keys."""
    class_struct = struct(*(name for name in classes.columns if name != "host"))
    classes_by_host = classes.groupBy("host").agg(
        collect_list(class_struct).alias("classes")
    )
    n_tokens = coalesce(array_size(flatten("classes.tokens")), lit(0))
    hosts = pages.groupBy("host").count().join(classes_by_host, "host", "left")
    return Lookup.store(
        hosts,
        ["host"],
        uses=col("count"),
        row_bytes=128 + octet_length("host") + 96 * n_tokens,
    )


def iter_class_occurrences(
    tokens: Sequence[int], class_by_token: Mapping[int, tuple[int, int]]
) -> Iterator[tuple[int, int | None, tuple[int, ...] | None]]:
    """Yield the class id, parent class id and ordered tokens of each class occurrence on a page.

    ``class_by_token`` maps a token to its class id and class size. The ordered tokens are None if the occurrence has a
    duplicate token, is incomplete, or is interrupted by a token of an enclosing class.
    """
    open_occurrences: dict[int, list[int]] = {}
    for token in tokens:
        if token not in class_by_token:
            continue
        class_id, size = class_by_token[token]
        seen = open_occurrences.setdefault(class_id, [])
        while next(reversed(open_occurrences)) != class_id:
            yield open_occurrences.popitem()[0], None, None
        seen.append(token)
        if len(seen) == size:
            del open_occurrences[class_id]
            yield class_id, next(reversed(open_occurrences), None), (
                tuple(seen) if len(set(seen)) == size else None
            )
    for class_id in open_occurrences:
        yield class_id, None, None


def _find_equivalence_classes(
    sequences: DataFrame, min_pages: int, min_share: float
) -> DataFrame:
    """Group frequent tokens by the hash of their occurrence vector, computed as the XOR of its entries' hashes."""
    vectors = (
        sequences.select("host", "page", inline("uses"))
        .groupBy("host", "token", "element")
        .agg(
            bit_xor(xxhash64("page", "times")).alias("class_id"),
            F.count("*").alias("n_pages"),
            F.max("times").alias("most_times"),
            (F.sum("n_chars") / F.count("*")).alias("n_chars"),
        )
        .where(col("n_pages") >= min_pages)
    )
    page_counts = sequences.groupBy("host").agg(F.count("*").alias("host_pages"))
    host_lookup = Lookup.store(
        page_counts,
        ["host"],
        uses=col("host_pages"),
        row_bytes=64 + 2 * octet_length("host"),
    )
    # Articles can share a paragraph, so a text token is part of the template only if its element always contains it.
    members = F.filter(
        "members", lambda member: array_contains("tokens", member["element"])
    )
    return (
        host_lookup.join(vectors, spread_by=["token"])
        .where(col("n_pages") >= min_share * col("host_pages"))
        .groupBy("host", "class_id")
        .agg(
            collect_list(struct("token", "element", "n_chars")).alias("members"),
            collect_list("token").alias("tokens"),
            (F.max("most_times") > 1).alias("repeats"),
        )
        .select("host", "class_id", "repeats", members.alias("members"))
        .where(F.size("members") > 0)
    )


def _tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in pa.table(batch).to_batches(max_chunksize=500):
            yield pa.RecordBatch.from_pylist(
                [_tokenize_page(**page) for page in chunk.to_pylist()],
                _SEQUENCES_SCHEMA,
            )


def _tokenize_page(host: str, html: str) -> dict:
    page = Page(html)
    element_by_token, n_chars = {}, Counter()
    for block in page.blocks:
        element_by_token[block.token] = block.element.role
        n_chars[block.element.role] += block.n_prose_chars
    token_usage = [
        (token, element_by_token.get(token, token), count, n_chars[token])
        for token, count in Counter(page.tokens).items()
    ]
    return {
        "host": host,
        "prose": [block.token for block in extract_prose_blocks(page)],
        "tokens": page.tokens,
        "uses": token_usage,
    }


def _count_class_placements(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        placement_counts, token_classes_by_host = Counter(), {}
        for host, tokens, classes in zip(
            batch["host"].to_pylist(), batch["tokens"], batch["classes"], strict=True
        ):
            if host not in token_classes_by_host:
                token_classes_by_host[host] = {
                    token: (token_class["class_id"], len(token_class["tokens"]))
                    for token_class in classes.as_py()
                    for token in token_class["tokens"]
                }
            placement_counts.update(
                (host, *occurrence)
                for occurrence in iter_class_occurrences(
                    tokens.values.to_numpy().tolist(), token_classes_by_host[host]
                )
            )
        rows = [
            dict(zip(_PLACEMENTS_SCHEMA.names, (*placement, count), strict=True))
            for placement, count in placement_counts.items()
        ]
        yield pa.RecordBatch.from_pylist(rows, _PLACEMENTS_SCHEMA)
