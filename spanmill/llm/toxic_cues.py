"""Derive token-level labels from document-level labels.

A cue is a word or stem that is far more frequent in toxic documents. Many rare words qualify by chance or because a
toxic document has many near duplicates, so a candidate must also cover documents that stronger cues do not.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from spanmill.llm.crf import SequenceBatch
from spanmill.llm.word_features import TokenizedTexts, split_batch

# Minimum ratio of a candidate's mention rate in toxic documents to its rate in clean documents.
_MIN_RATE_RATIO = 20
_MIN_TEXTS = 2
_MIN_MENTIONS = 4
# Repeated mentions of a word or stem in one document count as evidence up to these caps.
_MENTIONS_PER_WORD = 2
_MENTIONS_PER_TEXT = 6
# Pseudocount added to clean mentions so that candidates with more evidence rank first.
_PRIOR_MENTIONS = 10
# A candidate is redundant if a single cue already covers this fraction of its documents.
_REDUNDANCY_THRESHOLD = 0.9
# Maximum probability that all of a feature's documents are toxic by chance, for it to qualify on frequency alone.
_SIGNIFICANCE = 1e-5


def find_cue_candidates(
    labeled: DataFrame, toxic_batches: Sequence[SequenceBatch], toxic_rate: float
) -> pa.Table:
    """Return each ``feature`` typical of toxic texts, strongest first, with total ``toxic`` and ``clean`` mentions.

    Cues only tag the sampled ``toxic_batches``, so only their features are counted. This bounds the result size.
    """
    vocabulary = np.unique(
        np.concatenate([np.unique(batch.features) for batch in toxic_batches]).view(
            np.int64
        )
    )
    toxic, clean = col("toxic"), col("clean")
    candidates = (
        labeled.select("text", "toxic")
        .mapInArrow(
            partial(_count_mentions, vocabulary), "feature long, toxic long, clean long"
        )
        .groupBy("feature")
        .agg(F.sum(toxic).alias("toxic"), F.sum(clean).alias("clean"))
        .filter(
            (toxic >= _MIN_MENTIONS)
            & (toxic * (1 - toxic_rate) >= _MIN_RATE_RATIO * clean * toxic_rate)
        )
        .withColumn("strength", toxic / (clean + _PRIOR_MENTIONS))
    )
    return candidates.toArrow().sort_by(
        [("strength", "descending"), ("feature", "ascending")]
    )


def select_cues(
    candidates: pa.Table,
    toxic_batches: Sequence[SequenceBatch],
    toxic_rate: float,
    sample_fraction: float,
) -> np.ndarray:
    """Greedily select candidates, strongest first, that cover new texts or are statistically significant.

    ``toxic_batches`` holds ``sample_fraction`` of all toxic texts. Clean mentions are counted over all rows, so they
    are scaled by that fraction to make the toxic and clean counts comparable.
    """
    features = candidates["feature"].to_numpy().view(np.uint64)
    clean_mentions = candidates["clean"].to_numpy() * sample_fraction
    min_significant_texts = (
        math.log(_SIGNIFICANCE) / math.log(toxic_rate)
        if 0 < toxic_rate < 1
        else math.inf
    )
    cues_by_text: dict[int, list[int]] = defaultdict(list)
    inverted_index = _build_inverted_index(features, toxic_batches)
    selected = []

    def compute_strength(candidate: int) -> float:
        mentions = sum(
            min(count, _MENTIONS_PER_TEXT)
            for count in inverted_index[candidate].values()
        )
        return mentions / (clean_mentions[candidate] + _PRIOR_MENTIONS)

    for candidate in sorted(sorted(inverted_index), key=compute_strength, reverse=True):
        texts = inverted_index[candidate]
        n_uncovered = sum(not cues_by_text[text] for text in texts)
        max_overlap = np.bincount(
            [cue for text in texts for cue in cues_by_text[text]], minlength=1
        ).max()
        min_support = min_significant_texts + clean_mentions[candidate]
        adds_coverage = n_uncovered >= min(max(_MIN_TEXTS, len(texts) / 2), min_support)
        if adds_coverage or (
            len(texts) >= min_support
            and max_overlap < _REDUNDANCY_THRESHOLD * len(texts)
        ):
            for text in texts:
                cues_by_text[text].append(len(selected))
            selected.append(candidate)
    return features[selected]


def _count_mentions(
    wanted: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield partial toxic and clean mention counts for the ``wanted`` features, which must be sorted."""
    for batch in batches:
        for chunk in split_batch(batch["text"], 1 << 20):
            tokens = TokenizedTexts.of(batch["text"][chunk])
            text_indices = tokens.owners()
            _, first_indices, counts = np.unique(
                tokens.features[0] + text_indices.view(np.uint64),
                return_index=True,
                return_counts=True,
            )
            is_toxic = batch["toxic"][chunk].to_numpy(zero_copy_only=False)[
                text_indices[first_indices]
            ]
            features = pc.dictionary_encode(
                tokens.features[:, first_indices].ravel().view(np.int64)
            )
            totals = {"feature": features.dictionary}
            for label, label_mask in (("toxic", is_toxic), ("clean", ~is_toxic)):
                mentions = np.tile(
                    label_mask * counts.clip(max=_MENTIONS_PER_WORD),
                    len(tokens.features),
                )
                totals[label] = np.bincount(
                    features.indices.to_numpy(), mentions
                ).astype(np.int64)
            seen = features.dictionary.to_numpy()
            yield pa.record_batch(totals).filter(
                wanted.searchsorted(seen, "right") > wanted.searchsorted(seen)
            )


def _build_inverted_index(
    candidates: np.ndarray, batches: Sequence[SequenceBatch]
) -> dict[int, Counter[int]]:
    """Count each candidate's mentions per text. Texts are keyed by bigram MinHash, merging most near duplicates."""
    candidate_array = pa.array(candidates)
    inverted_index = defaultdict(Counter)
    for batch in batches:
        word_hashes = batch.features[0].view(np.int64)
        text_indices = batch.owners()
        signatures = np.full(batch.bounds.size - 1, np.iinfo(np.int64).max)
        np.minimum.at(
            signatures,
            text_indices,
            word_hashes * (np.roll(word_hashes, 1) * batch.follows()[:-1] | 1),
        )
        indices = (
            pc.index_in(batch.features.ravel(), candidate_array)
            .fill_null(-1)
            .to_numpy()
        )
        text_keys = np.tile(signatures[text_indices], len(batch.features))
        for candidate, text_key in zip(
            indices[indices >= 0].tolist(),
            text_keys[indices >= 0].tolist(),
            strict=True,
        ):
            inverted_index[candidate][text_key] += 1
    return inverted_index
