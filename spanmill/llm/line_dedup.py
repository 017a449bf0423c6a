"""Deduplicate lines across documents, such as menus, notices and quoted passages.

Each line is normalized and hashed with SHA-256 on the map side. A pair of Bloom filters (seen once and seen twice)
prunes lines that are definitely unique. Only candidate duplicates are shuffled, to confirm them by full digest and find
the first document containing each. Texts with lines to drop are shuffled once, to join them with those line numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    get,
    length,
    lit,
    posexplode,
    sequence,
    sha2,
    size,
    split,
    transform,
    unhex,
    when,
    xxhash64,
)

from spanmill.llm.bloom import DuplicateBloomFilter
from spanmill.llm.documents import (
    KEY,
    join_documents_prefiltered,
    key_columns,
    unique_column_name,
)
from spanmill.llm.text import WHITESPACE, ascii_lower
from spanmill.operators.lookups import Lookup
from spanmill.storage import materialize, materialize_with_metric


def find_duplicate_lines(
    documents: DataFrame, *, min_length: int = 10, max_filter_bytes: int = 64 << 20
) -> DataFrame:
    """Return the ``doc_id``, ``text_hash``, zero-based ``line_number`` and ``first_doc_id`` of each line to remove.

    A line's deduplication key is the line with ASCII whitespace trimmed and ASCII letters lowercased. A key of at least
    ``min_length`` code points is kept only in ``first_doc_id``, the lowest-id document containing it, which retains all
    its occurrences. ``text_hash`` distinguishes different texts with the same id. The Bloom filters use 12 bits per
    line, up to ``max_filter_bytes``; beyond that the false positive rate rises, but the result is unchanged.
    """
    trimmed_line = btrim("line", lit(WHITESPACE))
    digests = (
        documents.filter(col("doc_id").isNotNull())
        .select(*key_columns(), "text")
        .select(*KEY, posexplode(_split_lines()).alias("line_number", "line"))
        .filter(length(trimmed_line) >= min_length)
        .select(
            *KEY,
            "line_number",
            unhex(sha2(ascii_lower(trimmed_line), 256)).alias("digest"),
        )
    )
    digests, n_lines = materialize_with_metric(digests, count("*"))

    line_hash = xxhash64("digest")
    bloom_filter = DuplicateBloomFilter.build(
        digests.select(line_hash.alias("hash")), n_lines, max_bytes=max_filter_bytes
    )
    candidates = materialize(digests.filter(bloom_filter.may_repeat(line_hash)))

    duplicate_digests = (
        candidates.groupBy("digest")
        .agg(
            F.min("doc_id").alias("first_doc_id"),
            F.max("doc_id").alias("last_doc_id"),
            count("*").alias("n_lines"),
        )
        .filter(col("first_doc_id") < col("last_doc_id"))
    )
    return (
        Lookup.store(duplicate_digests, ["digest"], uses=col("n_lines"), row_bytes=160)
        .join(candidates, spread_by=["doc_id", "line_number"])
        .filter(col("doc_id") != col("first_doc_id"))
        .select(*KEY, "line_number", "first_doc_id")
    )


def drop_duplicate_lines(
    documents: DataFrame,
    *,
    min_length: int = 10,
    max_filter_bytes: int = 64 << 20,
    with_counts: bool = False,
) -> DataFrame:
    """Remove the lines reported by ``find_duplicate_lines`` from each ``text``, leaving other columns unchanged.

    ``with_counts`` sets the columns ``n_lines`` (before dropping) and ``n_dropped``. Every row is kept, even if all its
    lines are dropped. Null or empty text counts as one empty line and is returned unchanged. Duplicate rows count as
    one document and get the same result. Rows with a null id are excluded from deduplication and keep all their lines.
    Long texts are not truncated. Empty input produces an empty DataFrame.
    """
    dropped_col, lines_col = (
        unique_column_name(documents, name) for name in ("lost", "lines")
    )
    lines_to_drop = (
        find_duplicate_lines(
            documents, min_length=min_length, max_filter_bytes=max_filter_bytes
        )
        .groupBy(*KEY)
        .agg(collect_set("line_number").alias(dropped_col))
    )
    joined = join_documents_prefiltered(documents, lines_to_drop, "left").withColumn(
        lines_col, _split_lines()
    )

    retained_indices = array_except(sequence(lit(0), size(lines_col) - 1), dropped_col)
    deduplicated_text = array_join(
        transform(retained_indices, lambda index: get(lines_col, index)), "\n"
    )
    column_updates = {
        "text": when(col(dropped_col).isNull(), col("text")).otherwise(
            deduplicated_text
        )
    }
    if with_counts:
        column_updates["n_lines"] = size(lines_col).cast("long")
        column_updates["n_dropped"] = coalesce(array_size(dropped_col), lit(0)).cast(
            "long"
        )
    return joined.withColumns(column_updates).drop(dropped_col, lines_col)


def _split_lines() -> Column:
    return split(coalesce("text", lit("")), "\n")
