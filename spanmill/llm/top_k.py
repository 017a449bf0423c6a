"""Exact top-k inner product search using Fagin's threshold algorithm.

The corpus is partitioned into shards and the queries into blocks, both of bounded size. Each task searches one shard
for one block. It sorts the shard along every dimension and scans each list from the top for positive query components
and from the bottom for negative ones. The values at the scan position bound the score of every unseen row, so a query
stops once its kth result exceeds that bound. Per-shard results are then merged. Nothing is broadcast or collected.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from spanmill.storage import materialize_with_metric

_MATCHES_SCHEMA = "query_id long, vec_id long, score long"
_SCORES_PER_BATCH = 1 << 21
_INT64_INFO = np.iinfo(np.int64)


def quantize(vector: Column, scale: int) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if any component is null, NaN or infinite."""
    components = vector.cast("array<double>")
    is_finite = forall(components, lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    return when(is_finite, transform(components, lambda x: floor(x * scale)))


def top_k_search(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    *,
    exclude_self: bool = True,
    block_values: int = 1 << 19,
) -> DataFrame:
    """Return the top ``k`` corpus rows per query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and an integer array ``vector`` (see ``quantize``). Ties go to the smaller id.
    ``exclude_self`` skips matches with the query's own id. A shard or block holds about ``block_values`` components.

    Rows with a null id, vector or component are ignored. Rows are deduplicated by id, keeping the greatest vector.
    Short and empty vectors are zero-padded. Scores are clamped to the signed 64-bit range.
    If either input is empty, the result is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    queries, (n_queries, query_dims) = _prepare_vectors(queries)
    corpus, (n_rows, corpus_dims) = _prepare_vectors(corpus)
    n_dims = max(query_dims or 0, corpus_dims or 0, 1)
    n_blocks, n_shards = (
        max(math.ceil(n * n_dims / block_values), 1) for n in (n_queries, n_rows)
    )

    def search_cell(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard, k, n_dims, exclude_self)

    query_blocks = _replicate_across_grid(
        queries, "block", n_blocks, "shard", n_shards
    ).groupBy("block", "shard")
    corpus_shards = _replicate_across_grid(
        corpus, "shard", n_shards, "block", n_blocks
    ).groupBy("block", "shard")
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return (
        query_blocks.cogroup(corpus_shards)
        .applyInArrow(search_cell, _MATCHES_SCHEMA)
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(col("rank") <= k)
    )


def threshold_search(
    queries: np.ndarray, corpus: np.ndarray, k: int, excluded_rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run the threshold algorithm for a block of queries, sharing one scan of the sorted lists.

    Return each query's top ``k`` rank keys and the number of rows it scored, omitting its ``excluded_rows`` match.
    A rank key is ``score * n + (n - 1 - row)``, so ties go to the earlier row. Unfilled slots are negative infinity.
    """
    n_rows, n_dims = corpus.shape
    ascending = np.argsort(corpus, axis=0)
    descending = ascending[::-1]
    dimensions = np.arange(n_dims)
    pos_weights = np.maximum(queries, 0)
    neg_weights = np.minimum(queries, 0)
    top_keys = np.full((len(queries), k), -math.inf, corpus.dtype)
    n_scored = np.zeros(len(queries), np.int64)
    seen = np.zeros(n_rows, bool)
    active, depth = np.arange(len(queries)), 0

    while active.size and not seen.all():
        step = slice(depth, depth := min(depth + 1 + depth // 2, n_rows))
        from_top = (pos_weights[active] > 0).any(axis=0)
        from_bottom = (neg_weights[active] < 0).any(axis=0)
        # An all-zero query selects no list, but it must scan one from the start to visit every row.
        from_top[0] |= (queries[active] == 0).all(axis=1).any()
        candidates = np.union1d(
            descending[step, from_top], ascending[step, from_bottom]
        )
        new_rows = candidates[~seen[candidates]]
        seen[new_rows] = True
        n_scored[active] += new_rows.size

        for chunk in np.array_split(
            new_rows, 1 + new_rows.size * active.size // _SCORES_PER_BATCH
        ):
            rank_keys = queries[active] @ corpus[chunk].T * n_rows + (
                n_rows - 1 - chunk
            ).astype(corpus.dtype)
            rank_keys[excluded_rows[active, None] == chunk] = -math.inf
            top_keys[active] = np.partition(
                np.hstack([top_keys[active], rank_keys]), -k, axis=1
            )[:, -k:]

        highest = corpus[descending[depth - 1], dimensions]
        lowest = corpus[ascending[depth - 1], dimensions]
        upper_bound = pos_weights[active] @ highest + neg_weights[active] @ lowest
        # An unseen row that only equals the kth score could still win the tie.
        active = active[top_keys[active].min(axis=1) < (upper_bound + 1) * n_rows]
    return top_keys, n_scored


def _prepare_vectors(df: DataFrame) -> tuple[DataFrame, tuple[int, int | None]]:
    typed = df.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    valid = typed.filter(
        col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    )
    deduplicated = valid.groupBy("vec_id").agg(F.max("vector").alias("vector"))
    return materialize_with_metric(
        deduplicated, struct(count("*"), F.max(size("vector")))
    )


def _replicate_across_grid(
    df: DataFrame, hash_axis: str, n_buckets: int, copy_axis: str, n_copies: int
) -> DataFrame:
    """Hash-partition rows along ``hash_axis`` and replicate them to every position on ``copy_axis``."""
    return df.select(
        pmod(xxhash64("vec_id"), lit(n_buckets)).cast("int").alias(hash_axis),
        explode(sequence(lit(0), lit(n_copies - 1))).alias(copy_axis),
        "vec_id",
        "vector",
    )


def _search_shard(
    block: pa.Table, shard: pa.Table, k: int, n_dims: int, exclude_self: bool
) -> pa.Table:
    column_names = ["query_id", "vec_id", "score"]
    if not (block.num_rows and shard.num_rows):
        return pa.table([pa.array([], pa.int64())] * 3, column_names)
    shard = shard.sort_by("vec_id")
    queries = _to_matrix(block["vector"], n_dims)
    corpus = _to_matrix(shard["vector"], n_dims)

    # Doubles multiply quickly and represent integers exactly up to 2**53. Fall back to Python integers beyond that.
    max_score = np.abs(queries.astype(float)).max(axis=0) @ np.abs(
        corpus.astype(float)
    ).max(axis=0)
    dtype = float if (max_score + 2) * len(corpus) < 2**52 else object
    self_rows = pc.index_in(block["vec_id"], shard["vec_id"]).fill_null(-1).to_numpy()
    top_keys, _ = threshold_search(
        queries.astype(dtype),
        corpus.astype(dtype),
        k,
        np.where(exclude_self, self_rows, -1),
    )

    query_indices, slots = np.nonzero(top_keys > -math.inf)
    top_keys = top_keys[query_indices, slots]
    match_indices = len(corpus) - 1 - (top_keys % len(corpus)).astype(np.int64)
    scores = np.clip(top_keys // len(corpus), _INT64_INFO.min, _INT64_INFO.max).astype(
        np.int64
    )
    return pa.table(
        [
            block["vec_id"].take(query_indices),
            shard["vec_id"].take(match_indices),
            scores,
        ],
        column_names,
    )


def _to_matrix(vectors: pa.ChunkedArray, n_dims: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), n_dims), np.int64)
    matrix[np.arange(n_dims) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix
