"""Join per-document decisions to a table of documents while preserving the caller's other columns.

Ids may be null or duplicated, so documents are identified by the composite ``KEY``: the id and a hash of the text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    lit,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from spanmill.storage import materialize_with_metric

KEY = ("doc_id", "text_hash")

# The Bloom filter of ids with a decision is a table of 64-bit words, and each id sets four bits in one word. At four
# ids per word, the false positive rate is 1 in 200. The table is capped at about 40 MB, and at 16 ids per word the
# rate is 1 in 6.
_PROBES = 4
_IDS_PER_WORD = 4
_MAX_WORDS = 1 << 20
MAX_FILTERED_DECISIONS = 16 * _MAX_WORDS


def key_columns() -> tuple[Column, Column]:
    """Return the expressions that derive ``KEY`` from ``doc_id`` and ``text``."""
    return col("doc_id"), xxhash64("text").alias("text_hash")


def join_documents(documents: DataFrame, decisions: DataFrame, how: str) -> DataFrame:
    """Join ``decisions`` on ``KEY``, adding their non-key columns. They grow with the corpus and are never broadcast."""
    # Joining on a struct lets null ids match. The key is computed before the shuffle so that the text can be pruned.
    document_key, decision_key = (
        unique_column_name(documents, name) for name in ("own_key", "decided_key")
    )
    keyed_documents = documents.withColumn(document_key, struct(*key_columns()))
    keyed_decisions = (
        decisions.withColumn(decision_key, struct(*KEY)).drop(*KEY).hint("merge")
    )
    return keyed_documents.join(
        keyed_decisions, col(document_key) == col(decision_key), how
    ).drop(document_key, decision_key)


def join_documents_prefiltered(
    documents: DataFrame,
    decisions: DataFrame,
    how: str,
    max_filtered: int = MAX_FILTERED_DECISIONS,
) -> DataFrame:
    """Run a ``left`` or ``anti`` ``join_documents``, prefiltering to avoid shuffling documents that have no decision.

    A Bloom filter of the ids in ``decisions`` rules out documents at scan time, using only built-in expressions, at the
    cost of a second scan. More than ``max_filtered`` decisions would saturate the filter, so in that case all documents
    are joined. The result is the same either way.
    """
    if how not in ("left", "anti"):
        raise ValueError(
            "Only a left or an anti join keeps the documents without a decision."
        )
    decisions, n_decisions = materialize_with_metric(decisions, count("*"))
    if n_decisions > max_filtered:
        return join_documents(documents, decisions, how)
    candidates, unmatched = _split_by_ids(documents, decisions, n_decisions)
    joined = join_documents(candidates, decisions, how)
    null_columns = (lit(None) for _ in joined.columns[len(documents.columns) :])
    return joined.union(unmatched.select("*", *null_columns))


def exclude_documents(documents: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Return the documents whose ``KEY`` is not in ``exclusions``, with their columns unchanged."""
    return join_documents_prefiltered(
        documents, exclusions.select(*KEY).distinct(), "anti"
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def _split_by_ids(
    documents: DataFrame, decisions: DataFrame, n_decisions: int
) -> tuple[DataFrame, DataFrame]:
    """Split documents into possible matches and definite non-matches with a Bloom filter of ids, including null."""
    id_hash = xxhash64("doc_id")
    one = lit(1).cast("long")
    word_index = shiftrightunsigned(id_hash, 6 * _PROBES) % min(
        n_decisions // _IDS_PER_WORD + 1, _MAX_WORDS
    )
    bit_positions = (
        shiftright(id_hash, 6 * probe).bitwiseAND(63).cast("int")
        for probe in range(_PROBES)
    )
    bit_mask = reduce(
        lambda a, b: a.bitwiseOR(b),
        (call_function("shiftleft", one, position) for position in bit_positions),
    )

    word_column, bits_column = (
        unique_column_name(documents, name) for name in ("filter_word", "filter_bits")
    )
    bloom_filter = broadcast(
        decisions.groupBy(word_index.alias(word_column)).agg(
            bit_or(bit_mask).alias(bits_column)
        )
    )
    might_match = (col(word_column) == word_index) & (
        col(bits_column).bitwiseAND(bit_mask) == bit_mask
    )
    return documents.join(bloom_filter, might_match, "semi"), documents.join(
        bloom_filter, might_match, "anti"
    )
