"""Near-duplicate detection using SimHash and covering locality-sensitive hashing (LSH).

A covering family (Pagh, 2016) is a set of bit masks such that, for any ``r`` bits, at least one mask clears them all.
Two fingerprints within Hamming distance ``r`` therefore collide under some mask, so there are no false negatives.
Fingerprints are deduplicated first, so exact duplicates cost one row. Oversized buckets are split recursively on the
bits their mask cleared, which preserves the guarantee. Tasks emit only spanning edges rather than all matching pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import count, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    element_at,
    explode,
    lit,
    when,
)

from spanmill.llm.components import DisjointSets, connected_components
from spanmill.llm.documents import KEY, key_columns, exclude_documents
from spanmill.llm.text import array_literal, sanitize_text
from spanmill.operators.lookups import Lookup
from spanmill.storage import materialize, materialize_with_metric

_BITS = 64
_SEED = 42
_MAX_RADIUS = 7
_SHINGLES_PER_BATCH = 1 << 15


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash fingerprint of a text as a signed long.

    Text is split on ASCII whitespace, with A to Z lowercased. A bit is set if it is set in more than half of the
    shingles' XXH64 hashes. A text shorter than a shingle counts as one shingle, and a text with no words yields zero.
    """

    @arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_fingerprint(text.as_py() or b"", shingle_words) for text in texts],
            pa.int64(),
        )

    return compute_fingerprints(text.cast("binary"))


def find_near_duplicate_groups(
    documents: DataFrame,
    *,
    shingle_words: int = 3,
    radius: int = 3,
    max_bucket: int = 1024,
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``fingerprint`` and ``component_id`` for each row.

    Fingerprints within Hamming distance ``radius`` are connected, and each connected component is identified by its
    smallest document id. ``max_bucket`` limits the bucket size a task compares and does not affect the result.

    Null, empty and blank texts have fingerprint zero and are matched normally. Long texts are not truncated. Duplicate
    rows produce duplicate results. Rows with a null id are matched normally but never supply the ``component_id``,
    which is null if every id in the component is null. Empty input produces an empty result.
    """
    fingerprint = simhash(sanitize_text("text"), shingle_words).alias("fingerprint")
    fingerprinted = materialize(documents.select(*key_columns(), fingerprint))
    distinct = materialize(
        fingerprinted.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first_id"), F.count("*").alias("n_rows")
        )
    )

    labels = connected_components(
        find_spanning_edges(distinct.select("fingerprint"), radius, max_bucket)
    )
    matched = materialize(
        distinct.join(
            labels.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        .filter(col("label").isNotNull() | (col("n_rows") > 1))
        .withColumn("label", coalesce("label", "fingerprint"))
    )
    groups = matched.groupBy("label").agg(
        F.min("first_id").alias("component_id"), F.count("*").alias("n_fingerprints")
    )
    assigned = Lookup.store(groups, ["label"], uses=col("n_fingerprints")).join(
        matched, spread_by=["fingerprint"]
    )
    return (
        Lookup.store(
            assigned.select("fingerprint", "component_id", "n_rows"),
            ["fingerprint"],
            uses=col("n_rows"),
        )
        .join(fingerprinted, "left", spread_by=KEY)
        .select(
            *KEY,
            "fingerprint",
            coalesce("component_id", "doc_id").alias("component_id"),
        )
    )


def drop_near_duplicates(
    documents: DataFrame, *, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Return the rows with the smallest id in each group from ``find_near_duplicate_groups``, unchanged.

    Different texts with the same id are evaluated separately. Null ids are kept only if all ids in the group are null.
    """
    groups = find_near_duplicate_groups(
        documents, shingle_words=shingle_words, radius=radius
    )
    return exclude_documents(
        documents, groups.filter(~col("doc_id").eqNullSafe(col("component_id")))
    )


def build_covering_masks(radius: int, fixed_mask: int = 0) -> list[int]:
    """Build ``2 ** (radius + 1) - 1`` masks extending ``fixed_mask``, such that one clears any ``radius`` free bits.

    Each free bit is assigned a nonzero binary vector of length ``radius + 1``. The mask for a vector ``v`` keeps the
    bits whose dot product with ``v`` is odd. For any ``radius`` vectors, some nonzero ``v`` is orthogonal to them all.
    Unit vectors are assigned first, so every mask keeps a new bit as long as more than ``radius`` bits are free.
    """
    vectors = sorted(range(1, 2 << radius), key=int.bit_count)
    free_bits = [bit for bit in range(_BITS) if not fixed_mask >> bit & 1]
    assignments = [
        (1 << bit, vectors[i % len(vectors)]) for i, bit in enumerate(free_bits)
    ]
    return [
        fixed_mask
        | sum(bit for bit, bit_vec in assignments if (bit_vec & v).bit_count() & 1)
        for v in vectors
    ]


def find_spanning_edges(
    fingerprints: DataFrame, radius: int, max_bucket: int
) -> DataFrame:
    """Return edges (``node``, ``other``) that connect distinct fingerprints as all pairs within ``radius`` would."""
    if not 0 <= radius <= _MAX_RADIUS:
        raise ValueError(
            f"The number of tables doubles with each bit, so the radius must be 0 to {_MAX_RADIUS}."
        )
    # A bucket with more than 2 ** radius members has more than radius free bits, so refining its mask splits it.
    is_oversized = col("count") > max(max_bucket, 2**radius)
    members = fingerprints.withColumn("mask", lit(0).cast("long"))
    masks = [0]
    levels = []
    while masks:
        entries = _assign_buckets(members, masks, radius)
        sizes = entries.groupBy("mask", "bucket").count().filter(col("count") > 1)
        matched = Lookup.store(sizes, ["mask", "bucket"], uses=col("count")).join(
            entries, spread_by=["fingerprint"]
        )
        matched, masks = materialize_with_metric(
            matched, collect_set(when(is_oversized, col("mask")))
        )
        levels.append(matched.filter(~is_oversized))
        members = matched.filter(is_oversized).select("fingerprint", "mask")

    def generate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _link_buckets(batch["members"], radius)

    buckets = (
        reduce(DataFrame.union, levels)
        .groupBy("mask", "bucket")
        .agg(collect_list("fingerprint").alias("members"))
    )
    return (
        buckets.select("members")
        .mapInArrow(generate_edges, "node long, other long")
        .distinct()
    )


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(words[start:] for start in range(width)), strict=False)
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, hashes.size, _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > hashes.size).view("<i8")[0])


def _assign_buckets(members: DataFrame, masks: list[int], radius: int) -> DataFrame:
    """Assign each member one bucket per refinement of its mask. A mask's refinements depend only on the radius."""
    refined = np.array(
        [build_covering_masks(radius, mask % 2**_BITS) for mask in masks], np.uint64
    ).view(np.int64)
    mask_index = array_position(array_literal(masks, "array<long>"), col("mask")).cast(
        "int"
    )
    entries = members.withColumn(
        "mask",
        explode(
            element_at(
                array_literal(refined.tolist(), "array<array<long>>"), mask_index
            )
        ),
    )
    if np.unique(refined).size < refined.size:
        entries = entries.distinct()
    return entries.withColumn("bucket", col("fingerprint").bitwiseAND(col("mask")))


def _link_buckets(buckets: pa.ListArray, radius: int) -> pa.RecordBatch:
    """Check Hamming distances within each bucket and link each non-root fingerprint to its union-find root."""
    members = buckets.flatten().to_numpy()
    sizes = buckets.value_lengths().to_numpy()
    bucket_ends = np.repeat(np.cumsum(sizes), sizes)
    nodes, node_ids = np.unique(members, return_inverse=True)
    union_find = DisjointSets(nodes.size)
    indices = np.arange(members.size)
    for offset in count(1):
        indices = indices[indices + offset < bucket_ends[indices]]
        if not indices.size:
            break
        matches = indices[
            np.bitwise_count(
                (members[indices] ^ members[indices + offset]).view(np.uint64)
            )
            <= radius
        ]
        union_find.unite(node_ids[matches], node_ids[matches + offset])
    roots = nodes[union_find.roots()]
    return pa.record_batch(
        {"node": nodes[nodes != roots], "other": roots[nodes != roots]}
    )
