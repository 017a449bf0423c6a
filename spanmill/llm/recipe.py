"""Corpus table loading and preprocessing settings shared by the queries and the pipeline."""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, crc32, size

from spanmill.llm.bloom import BlockedBloomFilter
from spanmill.llm.mixing import (
    Margin,
    compute_capped_targets,
    compute_group_sizes,
    measure_documents,
    plan_mix,
)
from spanmill.llm.toxicity import ToxicityModel

SHINGLE_WORDS = 3
SIMHASH_RADIUS = 3
MIN_LINE_LENGTH = 10
SOURCE_WEIGHTS = (1, 2, 3)
MAX_COPIES = 3
LANGUAGE_SLACK = 0.25
N_FOLDS = 5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the held-out fold, whose labels must not be used for training."""
    return crc32(doc_id.cast("string")) % N_FOLDS == 0


def fit_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on the labeled documents in ``data_dir``, excluding the held-out fold."""
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(~is_held_out(col("doc_id")))
        .select("doc_id", "toxic")
    )
    # Most documents are unlabeled. A size-bounded Bloom filter keeps their text out of the shuffle.
    key = col("doc_id").cast("string").alias("key")
    bloom_filter = BlockedBloomFilter.build(labels.select(key), labels.count())
    documents = read_table(spark, data_dir, "documents").filter(
        size(bloom_filter.possible_hits(array(key))) > 0
    )
    return ToxicityModel.from_document_labels(
        documents.select("doc_id", "text").join(labels.hint("merge"), "doc_id")
    )


def plan_source_mix(documents: DataFrame) -> DataFrame:
    """Plan a mix the same size as the corpus, assigning ``SOURCE_WEIGHTS`` to sources round-robin.

    Weighting sources would also shift the language distribution, so sampling rates are adjusted toward the original
    language proportions as far as the source targets allow.
    """
    document_sizes = measure_documents(documents, ["source", "lang"])
    source_sizes = compute_group_sizes(document_sizes, "source")
    targets = compute_capped_targets(
        source_sizes, dict(zip(source_sizes, cycle(SOURCE_WEIGHTS))), MAX_COPIES
    )
    margins = [
        Margin("source", targets),
        Margin("lang", compute_group_sizes(document_sizes, "lang"), LANGUAGE_SLACK),
    ]
    return plan_mix(document_sizes, margins, max_copies=MAX_COPIES)
