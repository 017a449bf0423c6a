"""Predefined queries over a directory of corpus tables. Each applies one operator to a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    count,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    struct,
    to_json,
)

from spanmill.llm import recipe
from spanmill.llm.chat import format_chats
from spanmill.llm.decontamination import find_leaks
from spanmill.llm.documents import KEY, join_documents
from spanmill.llm.html_extraction import extract_main_text
from spanmill.llm.licenses import distinct_labels, scan_licenses
from spanmill.llm.line_dedup import drop_duplicate_lines
from spanmill.llm.recipe import read_table
from spanmill.llm.simhash import find_near_duplicate_groups
from spanmill.llm.top_k import quantize, top_k_search
from spanmill.llm.toxicity import THRESHOLD, score_toxicity
from spanmill.llm.url_filter import ALLOW, BLOCK, classify_urls, build_prefix_rules

URL_RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)
# License notice phrases whose occurrences are counted in the license report.
BASE_PHRASES = ("cc by", "general public license", "all rights reserved")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbors by inner product for every 50th embedding, quantized in steps of 1/256."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(col("embedding"), 256).alias("vector")
    )
    return top_k_search(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page and its length in code points."""
    return extract_main_text(read_table(spark, data_dir, "pages")).withColumn(
        "n_chars", length("text").cast("long")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked using ``URL_RULES``. Unmatched URLs are allowed."""
    classified = classify_urls(
        read_table(spark, data_dir, "pages"), build_prefix_rules(spark, URL_RULES)
    )
    return classified.select("page_id", "host", "path", "rule", "verdict")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the weighted source mix."""
    return recipe.plan_source_mix(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "size",
        col("group_size").alias("source_size"),
        "target",
        (col("size") * col("copies")).alias("taken"),
        "groups.source",
        "rate",
        "copies",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark item count and highest-coverage item."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    worst_leak = F.max(
        struct("coverage", "matched_tokens", "changed_slots", "item_id")
    ).alias("worst")
    leaks = find_leaks(documents, read_table(spark, data_dir, "benchmark"))
    leak_stats = (
        leaks.groupBy(*KEY)
        .agg(count("*").alias("n_items"), worst_leak)
        .select("*", "worst.*")
    )
    return (
        join_documents(documents, leak_stats, "left")
        .withColumn("contaminated", col("n_items").isNotNull())
        .fillna(0, ["n_items", "coverage", "matched_tokens", "changed_slots"])
        .select(
            "doc_id",
            "contaminated",
            "n_items",
            "item_id",
            "coverage",
            "matched_tokens",
            "changed_slots",
        )
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans, using a model trained without the held-out fold."""
    scored = score_toxicity(
        read_table(spark, data_dir, "documents"),
        recipe.fit_toxicity_model(spark, data_dir),
    )
    return scored.select(
        "doc_id",
        recipe.is_held_out(col("doc_id")).alias("held_out"),
        "score",
        (col("score") >= THRESHOLD).cast("int").alias("predicted"),
        to_json("spans").alias("spans"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines and return each document's line counts and the SHA-256 of its remaining text."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    deduplicated = drop_duplicate_lines(
        documents, min_length=recipe.MIN_LINE_LENGTH, with_counts=True
    )
    digest = sha2(coalesce("text", lit("")), 256)
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256")
    )


def training_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations as ChatML with training spans, excluding any that are a prefix of another."""
    chats = format_chats(read_table(spark, data_dir, "conversations"))
    return chats.withColumn("trained_spans", to_json("trained_spans"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the smallest id in its near-duplicate group."""
    documents = read_table(spark, data_dir, "documents")
    groups = find_near_duplicate_groups(
        documents, shingle_words=recipe.SHINGLE_WORDS, radius=recipe.SIMHASH_RADIUS
    )
    return groups.select(
        "doc_id",
        lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's declared licenses, restrictiveness score and ``BASE_PHRASES`` match positions."""
    base_findings = F.filter(
        "findings", lambda finding: finding["phrase"].isin(*BASE_PHRASES)
    )
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size(base_findings).cast("long").alias("n_base"),
        array_min(base_findings["word"]).alias("first_word"),
        array_max(base_findings["word"]).alias("last_word"),
        array_join(distinct_labels(base_findings), ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        "score",
    )
