"""Tag toxic spans and score documents with a linear-chain conditional random field (CRF).

The CRF is trained on a bounded sample of labeled tokens. Labels come from annotated spans or are derived from document
labels by ``toxic_cues``. Scoring needs no shuffle: each task runs forward-backward over complete texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    col,
    count,
    count_if,
    lit,
    octet_length,
    xxhash64,
)

from spanmill.llm.crf import ChainCrf, SequenceBatch
from spanmill.llm.text import sanitize_text
from spanmill.llm.toxic_cues import select_cues, find_cue_candidates
from spanmill.llm.word_features import TokenizedTexts, split_batch
from spanmill.storage import materialize_with_metric

THRESHOLD = 0.5

_PREDICTION_SCHEMA = (
    "struct<score: double, spans: array<struct<start: long, end: long, score: double>>>"
)
_TRAINING_BATCH_BYTES = 1 << 16
_PASSAGE_WORDS = 150
# Candidate midpoints tried during fitting: the expected toxic word count in a passage at which a text scores 0.5.
_SCORE_MIDPOINTS = np.array([0.5, 0.75, 1.25, 1.5, 2.5, 3.5, 4.5])
# Probabilities are summed as fixed-point integers so that a text's score does not depend on its position in a batch.
_PROBABILITY_SCALE = 1 << 24


@dataclass(frozen=True)
class TrainingLimits:
    """Limits on the training data collected to the driver. They do not apply to counting or scoring.

    For each class (toxic and clean), distinct texts are sampled in hash order, up to ``max_texts`` texts and
    ``max_bytes`` in total. Every feature of the sampled toxic texts is considered as a cue.
    """

    max_texts: int = 4_000
    max_bytes: int = 6_000_000
    epochs: int = 3


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted CRF (``field``) and the expected toxic word count per passage that scores 0.5 (``tipping_point``).

    The weights have a fixed size of 4 MB, and scores depend only on the text.
    """

    field: ChainCrf
    tipping_point: float

    @classmethod
    def from_document_labels(
        cls, labeled: DataFrame, limits: TrainingLimits = TrainingLimits()
    ) -> ToxicityModel:
        """Train on ``text`` and a boolean or 0/1 ``toxic`` label. Only cue tokens in toxic texts are tagged as toxic.

        Rows with a null label are ignored, and null texts are treated as empty. With no toxic rows, the model detects
        nothing. Duplicate texts count once as evidence for or against a cue.
        """
        table, toxic_rate = _build_training_table(
            labeled.select(sanitize_text("text").alias("text"), "toxic")
        )
        sample = _sample_training_data(table, limits)
        toxic_texts = sample.filter(sample["toxic"])["text"].combine_chunks()
        toxic_batches = [
            _to_sequence_batch(toxic_texts[chunk]) for chunk in split_batch(toxic_texts)
        ]
        n_toxic, n_texts = table.agg(count_if("toxic"), count("*")).first()
        distinct_toxic_rate = n_toxic / max(n_texts, 1)
        candidates = find_cue_candidates(table, toxic_batches, distinct_toxic_rate)
        cues = select_cues(
            candidates,
            toxic_batches,
            distinct_toxic_rate,
            len(toxic_texts) / max(n_toxic, 1),
        )

        batches = []
        for chunk in split_batch(sample["text"], _TRAINING_BATCH_BYTES):
            batch = _to_sequence_batch(sample["text"][chunk].combine_chunks())
            is_cue = pc.is_in(batch.features.ravel(), pa.array(cues)).to_numpy(
                zero_copy_only=False
            )
            in_toxic_text = sample["toxic"][chunk].to_numpy()[batch.owners()]
            batches.append(
                (
                    batch,
                    is_cue.reshape(batch.features.shape).any(axis=0) & in_toxic_text,
                )
            )
        return _fit(batches, sample["toxic"].to_numpy(), toxic_rate, limits.epochs)

    @classmethod
    def from_spans(
        cls, annotated: DataFrame, limits: TrainingLimits = TrainingLimits()
    ) -> ToxicityModel:
        """Train on ``text`` and its toxic ``spans``, given as code point offsets (``start``, ``end``).

        Rows with null ``spans`` are treated as unannotated and ignored.
        """
        is_toxic = (array_size("spans") > 0).alias("toxic")
        table, toxic_rate = _build_training_table(
            annotated.select(sanitize_text("text").alias("text"), is_toxic, "spans")
        )
        sample = _sample_training_data(table, limits)

        batches = []
        for chunk in split_batch(sample["text"], _TRAINING_BATCH_BYTES):
            tokens = TokenizedTexts.of(sample["text"][chunk].combine_chunks())
            starts, ends = (
                tokens.code_points(offsets, tokens.owners())
                for offsets in (tokens.starts, tokens.ends)
            )
            tags = np.zeros(starts.size, bool)
            for text_index, spans in enumerate(sample["spans"][chunk].to_pylist()):
                token_range = slice(
                    tokens.bounds[text_index], tokens.bounds[text_index + 1]
                )
                for span in spans:
                    tags[token_range] |= (starts[token_range] < span["end"]) & (
                        ends[token_range] > span["start"]
                    )
            batches.append((tokens, tags))
        return _fit(batches, sample["toxic"].to_numpy(), toxic_rate, limits.epochs)

    def assess(self, text_column: str = "text") -> Column:
        """Return a struct column with a ``score`` from 0 to 1 and the toxic ``spans``.

        The score increases with the maximum sum of word toxicity probabilities over a 150-word sliding window, so text
        length neither dilutes a toxic passage nor accumulates isolated words. Long texts are not truncated. A span is
        a run of words with probability of at least 0.5, given as end-exclusive code point offsets. Null texts and
        texts with no words score zero.
        """
        crf, midpoint = self.field, self.tipping_point

        @arrow_udf(_PREDICTION_SCHEMA)
        def tag_spans(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    _predict_toxicity(crf, midpoint, TokenizedTexts.of(texts[chunk]))
                    for chunk in split_batch(texts)
                ]
            )

        return tag_spans(sanitize_text(text_column))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return one row of ``doc_id``, ``score`` and ``spans`` per input row, including duplicates and null ids."""
    return documents.select("doc_id", model.assess().alias("assessment")).select(
        "doc_id", "assessment.*"
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    return documents.filter(model.assess()["score"] < threshold)


def _build_training_table(df: DataFrame) -> tuple[DataFrame, float]:
    """Return the distinct labeled rows and the fraction of toxic rows before deduplication."""
    labeled = df.withColumn("toxic", col("toxic").cast("boolean")).withColumn(
        "draw", xxhash64(*df.columns)
    )
    deduplicated = labeled.dropna(subset="toxic").groupBy(*labeled.columns).count()
    toxic_rate_expr = F.sum(col("toxic").cast("int") * col("count")) / F.sum("count")
    table, toxic_rate = materialize_with_metric(deduplicated, toxic_rate_expr)
    return table.drop("count"), toxic_rate or 0.0


def _sample_training_data(table: DataFrame, limits: TrainingLimits) -> pa.Table:
    """Collect a shuffled sample of both classes. Text sizes are checked first to stay within ``limits``."""
    is_sampled = lit(False)
    for toxic in (True, False):
        is_eligible = (col("toxic") == toxic) & (
            octet_length("text") <= limits.max_bytes
        )
        sizes = table.filter(is_eligible).select("draw", octet_length("text"))
        hashes, n_bytes = (
            column.to_numpy()
            for column in sizes.orderBy("draw")
            .limit(limits.max_texts)
            .toArrow()
            .columns
        )
        if hashes.size:
            is_sampled |= is_eligible & (
                col("draw") <= int(hashes[np.cumsum(n_bytes) <= limits.max_bytes].max())
            )
    sample = table.filter(is_sampled).withColumn("draw", xxhash64("draw"))
    return sample.toArrow().sort_by("draw")


def _to_sequence_batch(texts: pa.Array) -> SequenceBatch:
    tokens = TokenizedTexts.of(texts)
    return SequenceBatch(tokens.features, tokens.bounds)


def _fit(
    batches: list[tuple[SequenceBatch, np.ndarray]],
    is_toxic: np.ndarray,
    toxic_rate: float,
    epochs: int,
) -> ToxicityModel:
    """Fit the CRF to the token tags.

    Then select the lowest score midpoint that minimizes classification error, weighted by the true class proportions.
    """
    crf = ChainCrf.fit(batches, epochs)
    max_toxicity = np.concatenate(
        [
            _max_passage_toxicity(_token_probabilities(crf, batch), batch)
            for batch, _ in batches
        ]
    )
    weights = np.where(
        is_toxic,
        toxic_rate / max(is_toxic.sum(), 1),
        (1 - toxic_rate) / max((~is_toxic).sum(), 1),
    )
    errors = ((max_toxicity >= _SCORE_MIDPOINTS[:, None]) != is_toxic) @ weights
    return ToxicityModel(crf, float(_SCORE_MIDPOINTS[errors.round(12).argmin()]))


def _token_probabilities(crf: ChainCrf, batch: SequenceBatch) -> np.ndarray:
    return (crf.marginals(batch)[0] * _PROBABILITY_SCALE).astype(np.int64)


def _max_passage_toxicity(scaled_probs: np.ndarray, batch: SequenceBatch) -> np.ndarray:
    """Return each text's maximum expected toxic word count over a sliding window of ``_PASSAGE_WORDS`` words."""
    prefix_sums = np.concatenate([[0], np.cumsum(scaled_probs)])
    text_indices = batch.owners()
    window_ends = np.minimum(
        np.arange(scaled_probs.size) + _PASSAGE_WORDS, batch.bounds[text_indices + 1]
    )
    max_sums = np.zeros(batch.bounds.size - 1, np.int64)
    np.maximum.at(max_sums, text_indices, prefix_sums[window_ends] - prefix_sums[:-1])
    return max_sums / _PROBABILITY_SCALE


def _predict_toxicity(
    crf: ChainCrf, midpoint: float, tokens: TokenizedTexts
) -> pa.StructArray:
    scaled_probs = _token_probabilities(crf, tokens)
    odds = (_max_passage_toxicity(scaled_probs, tokens) / midpoint) ** 2
    scores = odds / (1 + odds)
    probs = scaled_probs / _PROBABILITY_SCALE
    text_indices = tokens.owners()

    toxic_indices = np.flatnonzero(probs >= THRESHOLD)
    is_span_start = (np.diff(toxic_indices, prepend=-2) > 1) | ~tokens.follows()[
        toxic_indices
    ]
    first = toxic_indices[is_span_start]
    last = toxic_indices[np.roll(is_span_start, -1)]
    span_offsets = tokens.code_points(
        np.stack([tokens.starts[first], tokens.ends[last]]), text_indices[first]
    )
    span_scores = np.maximum.reduceat(
        probs[toxic_indices], np.flatnonzero(is_span_start)
    )
    spans = pa.StructArray.from_arrays(
        [*span_offsets, span_scores], ["start", "end", "score"]
    )
    spans_by_text = pa.ListArray.from_arrays(
        np.searchsorted(first, tokens.bounds).astype(np.int32), spans
    )
    return pa.StructArray.from_arrays([scores, spans_by_text], ["score", "spans"])
