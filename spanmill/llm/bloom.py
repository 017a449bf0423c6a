"""Size-bounded Bloom filters built in parallel on the executors.

An undersized filter produces more false positives but never false negatives. Callers verify every match, so the filter
size affects performance but not results.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    lit,
    pmod,
    struct,
    transform,
    xxhash64,
)

_WORDS_PER_BLOCK = 8
_SEGMENT_BYTES = 1 << 14
_DUPLICATE_FILTER_PROBES = 3


@dataclass(frozen=True)
class BlockedBloomFilter:
    """A Bloom filter where each key maps to one 512-bit block (a cache line) and sets one bit in each of its 8 words."""

    blocks: Broadcast

    @classmethod
    def build(
        cls,
        keys: DataFrame,
        n_keys: int,
        bits_per_key: int = 16,
        max_bytes: int = 64 << 20,
    ) -> BlockedBloomFilter:
        """Build a filter from the ``key`` column, using an aggregation that yields one row per block."""
        n_blocks = max(
            min(n_keys * bits_per_key // 8, max_bytes) // (8 * _WORDS_PER_BLOCK), 1
        )
        hashed = keys.select(_block_hashes(col("key")).alias("hashes")).select(
            "hashes.*"
        )
        word_aggs = (
            expr(f"bit_or(shiftleft(1L, int(shiftright(bits, {6 * word}) & 63)))")
            for word in range(_WORDS_PER_BLOCK)
        )
        populated_blocks = (
            hashed.groupBy(pmod("block", lit(n_blocks))).agg(*word_aggs).toArrow()
        )

        blocks = np.zeros((n_blocks, _WORDS_PER_BLOCK), np.int64)
        blocks[populated_blocks[0].to_numpy()] = np.column_stack(
            [word.to_numpy() for word in populated_blocks.columns[1:]]
        )
        return cls(keys.sparkSession.sparkContext.broadcast(blocks))

    def possible_hits(self, keys: Column) -> Column:
        """Filter an array of string keys to those that the Bloom filter might contain."""
        broadcast_blocks = self.blocks

        @arrow_udf("array<string>")
        def filter_keys(keys: pa.Array, hashes: pa.Array) -> pa.Array:
            block_hashes, bit_hashes = (
                field.to_numpy() for field in hashes.flatten().flatten()
            )
            positions = (bit_hashes[:, None] >> (6 * np.arange(_WORDS_PER_BLOCK))) & 63
            is_hit = (
                (
                    broadcast_blocks.value[block_hashes % len(broadcast_blocks.value)]
                    >> positions
                )
                & 1
            ).all(axis=1)
            offsets = keys.offsets.to_numpy()
            cumulative_hits = np.concatenate([[0], np.cumsum(is_hit)]).astype(np.int32)
            return pa.ListArray.from_arrays(
                cumulative_hits[offsets - offsets[0]], keys.flatten().filter(is_hit)
            )

        return filter_keys(keys, transform(keys, _block_hashes))


@dataclass(frozen=True)
class DuplicateBloomFilter:
    """A Bloom filter that detects 64-bit hashes that may have occurred more than once.

    Each task builds two bitmaps: bits set at least once and bits set at least twice. These pairs are mergeable, because
    a bit is set twice if it is set twice in either pair or once in both. The pairs are merged per segment on the
    executors, and only the final seen-twice bitmap is collected and broadcast.
    """

    twice: Broadcast

    @classmethod
    def build(
        cls,
        hashes: DataFrame,
        n_hashes: int,
        bits_per_hash: int = 12,
        max_bytes: int = 64 << 20,
    ) -> DuplicateBloomFilter:
        """Build a filter from the ``hash`` column."""
        n_segments = max(
            min(n_hashes * bits_per_hash // 8, max_bytes) // _SEGMENT_BYTES, 1
        )

        def build_segments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            pair = _FilterPair(n_segments)
            for batch in batches:
                pair.add(batch["hash"].to_numpy())
            yield pair.segments()

        def merge_segments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            pair = _FilterPair(n_segments)
            for batch in batches:
                for row in batch.to_pylist():
                    pair.merge(**row)
            yield pair.segments()

        schema = "segment long, once binary, twice binary"
        merged = (
            hashes.select("hash")
            .mapInArrow(build_segments, schema)
            .repartition("segment")
            .mapInArrow(merge_segments, schema)
        )
        twice = np.zeros((n_segments, _SEGMENT_BYTES), np.uint8)
        for segment, bits in merged.select("segment", "twice").collect():
            twice[segment] = np.frombuffer(bits, np.uint8)
        return cls(hashes.sparkSession.sparkContext.broadcast(twice.ravel()))

    def may_repeat(self, hash_column: Column) -> Column:
        """Check whether a hash may be a duplicate. False positives are possible, but false negatives are not."""
        broadcast_bitmap = self.twice

        @arrow_udf("boolean")
        def is_possible_duplicate(hashes: pa.Array) -> pa.Array:
            positions = _bit_positions(hashes.to_numpy(), broadcast_bitmap.value.size)
            return pa.array(
                ((broadcast_bitmap.value[positions >> 3] >> (positions & 7)) & 1).all(
                    axis=1
                )
            )

        return is_possible_duplicate(hash_column)


class _FilterPair:
    """The seen-once and seen-twice bitmaps of a single task."""

    def __init__(self, n_segments: int) -> None:
        self.once, self.twice = np.zeros((2, n_segments, _SEGMENT_BYTES), np.uint8)

    def add(self, hashes: np.ndarray) -> None:
        once = self.once.reshape(-1)
        twice = self.twice.reshape(-1)
        positions, counts = np.unique(
            _bit_positions(hashes, once.size), return_counts=True
        )
        byte_indices = positions >> 3
        bit_masks = (1 << (positions & 7)).astype(np.uint8)
        np.bitwise_or.at(
            twice,
            byte_indices,
            np.where(counts > 1, bit_masks, once[byte_indices] & bit_masks),
        )
        np.bitwise_or.at(once, byte_indices, bit_masks)

    def merge(self, segment: int, once: bytes, twice: bytes) -> None:
        other_once = np.frombuffer(once, np.uint8)
        other_twice = np.frombuffer(twice, np.uint8)
        self.twice[segment] |= other_twice | (other_once & self.once[segment])
        self.once[segment] |= other_once

    def segments(self) -> pa.RecordBatch:
        populated_segments = np.flatnonzero(self.once.any(axis=1))
        bitmap_columns = (
            pa.array(
                [bitmap[segment].tobytes() for segment in populated_segments],
                pa.binary(),
            )
            for bitmap in (self.once, self.twice)
        )
        return pa.record_batch(
            [pa.array(populated_segments), *bitmap_columns],
            ["segment", "once", "twice"],
        )


def _block_hashes(key: Column) -> Column:
    return struct(
        xxhash64(lit("block"), key).alias("block"),
        xxhash64(lit("bits"), key).alias("bits"),
    )


def _bit_positions(hashes: np.ndarray, n_bytes: int) -> np.ndarray:
    """Return one row of bit positions per hash, using double hashing on its two 32-bit halves."""
    start = hashes & 0xFFFFFFFF
    stride = (hashes >> 32) | 1
    return (start[:, None] + stride[:, None] * np.arange(_DUPLICATE_FILTER_PROBES)) % (
        8 * n_bytes
    )
