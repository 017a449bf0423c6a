"""Build a training mix: toxicity filtering, line and near-duplicate deduplication, decontamination, source mixing.

Each stage is a function of ``(spark, docs, sf_dir)`` that processes the full output of the previous stage. ``sf_dir``
is the directory containing the ``documents``, ``labels`` and ``benchmark`` tables.

Every stage drops columns outside the ``documents`` schema, processes text without truncation, treats null text as
empty, handles duplicate rows identically, and returns an empty result for empty input. Different texts that share a
``doc_id`` are evaluated independently. A row with a null id is exempt from line deduplication and is dropped in favor
of any near duplicate that has an id.

Run as a script to call ``build_corpus``: ``spark-submit corpus_pipeline.py --data FOLDER --output FOLDER``.
"""

from __future__ import annotations

import argparse
import json
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, length, lit, octet_length

from spanmill import storage
from spanmill.llm import recipe
from spanmill.llm.decontamination import drop_contaminated
from spanmill.llm.line_dedup import drop_duplicate_lines
from spanmill.llm.mixing import apply_mix
from spanmill.llm.simhash import drop_near_duplicates
from spanmill.llm.toxicity import drop_toxic
from spanmill.session import build_session

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def remove_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a toxic span. The tagger is trained on the labelled documents in ``sf_dir``."""
    return drop_toxic(
        docs.select(*DOCUMENT_COLUMNS), recipe.fit_toxicity_model(spark, sf_dir)
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep each duplicate line only in its first document and recompute ``n_chars``. No documents are dropped."""
    deduplicated = drop_duplicate_lines(
        docs.select(*DOCUMENT_COLUMNS), min_length=recipe.MIN_LINE_LENGTH
    )
    return deduplicated.withColumn("n_chars", length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each SimHash cluster. Documents with no words form a single cluster."""
    documents = docs.select(*DOCUMENT_COLUMNS)
    return drop_near_duplicates(
        documents, shingle_words=recipe.SHINGLE_WORDS, radius=recipe.SIMHASH_RADIUS
    )


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, either verbatim or with different numbers, names and units."""
    return drop_contaminated(
        docs.select(*DOCUMENT_COLUMNS), recipe.read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of words. ``copy`` indexes a document's copies."""
    documents = docs.select(*DOCUMENT_COLUMNS)
    return apply_mix(documents, recipe.plan_source_mix(documents))


STAGES = [
    ("toxicity", remove_toxic_documents),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the training mix.

    Each stage is written as Parquet under ``spark.checkpoint.dir`` and read back, so losing an executor only reruns
    its tasks. A stage's intermediate tables and checkpointed input are deleted once its result is written.
    """
    docs = recipe.read_table(spark, sf_dir, "documents")
    previous_path = None
    for name, stage in STAGES:
        path = storage.new_work_path(spark, name)
        with storage.intermediate_tables(spark):
            result = stage(spark, docs, sf_dir)
            result.write.parquet(path)
        if previous_path:
            storage.delete_path(spark, previous_path)
        docs = spark.read.schema(result.schema).parquet(path)
        previous_path = path
    return docs


@dataclass(frozen=True)
class StageResult:
    """A stage's input and output paths, with the document count and text size in bytes of its output."""

    name: str
    read_from: str
    path: str
    n_documents: int
    n_bytes: int


def build_corpus(spark: SparkSession, sf_dir: str, output: str) -> list[StageResult]:
    """Like ``run``, but keep every stage's table under ``output``. The final table is the training mix.

    A stage is complete once its manifest ``<output>/<name>.json`` exists, so a rerun after a failure resumes at the
    first stage without one. Each attempt writes to a new path, and nothing under ``output`` is ever deleted. Raises
    ``ValueError`` if the existing output was built from a different data directory.
    """
    input_path = storage.qualify_path(spark, f"{sf_dir}/documents.parquet")
    results = []
    for name, stage in STAGES:
        manifest = f"{output}/{name}.json"
        if not storage.exists(spark, manifest):
            path = storage.qualify_path(spark, f"{output}/{name}-{uuid.uuid4().hex}")
            with storage.intermediate_tables(spark):
                metrics = _write_with_metrics(
                    stage(spark, spark.read.parquet(input_path), sf_dir), path
                )
            storage.write_text(
                spark,
                manifest,
                json.dumps(asdict(StageResult(name, input_path, path, **metrics))),
            )
        results.append(StageResult(**json.loads(storage.read_text(spark, manifest))))
        if results[-1].read_from != input_path:
            raise ValueError(
                f"{manifest} was made from {results[-1].read_from}. Choose another output for {input_path}."
            )
        input_path = results[-1].path
    return results


def _write_with_metrics(docs: DataFrame, path: str) -> dict[str, int]:
    observation = Observation()
    n_bytes = coalesce(F.sum(octet_length("text")), lit(0))
    docs.observe(
        observation, count("*").alias("n_documents"), n_bytes.alias("n_bytes")
    ).write.parquet(path)
    return observation.get


def main(arguments: Sequence[str] | None = None) -> None:
    """Build a training mix, or resume a partial build, and print one JSON line per stage."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data", required=True, help="the folder with documents, labels and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="the folder for the stages' tables and records"
    )
    options = parser.parse_args(arguments)
    spark = SparkSession.getActiveSession() or build_session("corpus pipeline")
    for result in build_corpus(spark, options.data, options.output):
        print(json.dumps(asdict(result)))


if __name__ == "__main__":
    main()
