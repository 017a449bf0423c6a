"""Vectorized word tokenization and feature hashing for batches of texts."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spanmill.llm.crf import SequenceBatch

# Byte lengths of the stems used as features alongside the full word, so that unseen inflections are recognized.
_STEM_BYTES = (4, 5, 6, 7)
_NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7F\p{L}\p{M}\p{N}]"
_IS_WORD_BYTE = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))
_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_PADDING = b" " * 8


@dataclass(frozen=True)
class TokenizedTexts(SequenceBatch):
    """Lowercased alphanumeric tokens for a batch of texts. Offsets index into ``data``, the concatenated texts."""

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        # Both steps map code points one-to-one, so code point offsets still match the original text.
        normalized = pc.utf8_lower(
            pc.replace_substring_regex(texts, _NON_ASCII_SEPARATOR_PATTERN, " ")
        )
        buffer = b" ".join(
            [_PADDING, *normalized.cast(pa.large_binary()).to_pylist(), _PADDING]
        )
        text_starts = np.cumsum(
            np.concatenate([[len(_PADDING)], pc.binary_length(normalized).to_numpy()])
            + 1
        )
        in_word = np.frombuffer(buffer.translate(_IS_WORD_BYTE), bool)
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        features = _hash_word_features(buffer, starts, ends)
        return cls(
            features,
            np.searchsorted(starts, text_starts),
            np.frombuffer(buffer, np.uint8),
            text_starts,
            starts,
            ends,
        )

    def code_points(self, offsets: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
        """Convert byte offsets in ``data`` to code point offsets within the texts at ``text_indices``."""
        continuations = np.flatnonzero((self.data & 0xC0) == 0x80)
        origins = self.text_starts[text_indices]
        return (
            offsets
            - origins
            - (
                np.searchsorted(continuations, offsets)
                - np.searchsorted(continuations, origins)
            )
        )


def split_batch(texts: pa.Array, n_bytes: int = 1 << 18) -> Iterator[slice]:
    """Split a batch at text boundaries into chunks of about ``n_bytes``, to keep intermediate arrays small."""
    chunk_ids = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // n_bytes
    boundaries = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(texts)]
    return map(slice, boundaries, boundaries[1:])


def _hash_word_features(
    data: bytes, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return a row of word hashes (of the length and the first and last eight bytes), plus a row per stem length."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    lengths = ends - starts
    head = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    tail = uint64_view[ends - 8] * (lengths > 8)
    word_hashes = _mix_hash(_mix_hash(tail + lengths.view(np.uint64)) ^ head)
    stems = (
        (head & _LOW_BYTE_MASKS[n_bytes]) | np.uint64(n_bytes << 56)
        for n_bytes in _STEM_BYTES
    )
    return np.stack([word_hashes, *stems]) * _GOLDEN_RATIO


def _mix_hash(values: np.ndarray) -> np.ndarray:
    mixed = values * _GOLDEN_RATIO
    return mixed ^ (mixed >> np.uint64(32))
