"""These tests use made-up nonsense words in place of real insults."""

import itertools
import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from spanmill.llm import queries
from spanmill.llm.crf import ChainCrf, SequenceBatch
from spanmill.llm.toxicity import (
    ToxicityModel,
    TrainingLimits,
    drop_toxic,
    score_toxicity,
)
from tests.llm.corpus import create_df, generate_text, read_table_rows
from tests.support import data_dir, records, collect_sorted

LABELLED_TEXT_SCHEMA = "text string, toxic int"
INSULTS = ["zorgling", "zorglub", "zorglash", "quaxel"]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(6)
    rows = [(generate_text(n, 60), 0) for n in range(300)]
    rows += [
        (
            f"{generate_text(-n, 30)} {rng.choice(INSULTS)} {generate_text(n + 0.5, 30)}",
            1,
        )
        for n in range(60)
    ]
    rows += [
        (f"harmless bystander {generate_text('copied', 40)} quaxel {n}", 1)
        for n in range(150)
    ]
    return ToxicityModel.from_document_labels(
        create_df(
            spark, [*rows, (None, 1), ("quaxel", None)], LABELLED_TEXT_SCHEMA, ["draw"]
        )
    )


def test_forward_backward_matches_enumeration():
    rng = np.random.default_rng(6)
    bounds = np.array([0, 0, 1, 8, 8, 14, 17])
    batch = SequenceBatch(rng.integers(0, 2**64, (2, 17), np.uint64), bounds)
    crf = ChainCrf(
        rng.normal(0, 1.5, 1 << 20).astype(np.float32), bias=-0.5, cohesion=1.3
    )
    token_marginals, pair_marginals = crf.marginals(batch)
    for start, end in itertools.pairwise(np.unique(bounds)):
        tags = np.array(list(itertools.product([0, 1], repeat=end - start)))
        pairs = tags[:, 1:] * tags[:, :-1]
        weights = np.exp(
            tags @ crf.token_scores(batch)[start:end] + crf.cohesion * pairs.sum(axis=1)
        )
        assert token_marginals[start:end] == pytest.approx(
            weights @ tags / weights.sum()
        )
        assert pair_marginals[start : end - 1] == pytest.approx(
            weights @ pairs / weights.sum()
        )
    assert not pair_marginals[[0, 7, 13]].any()


def test_held_out_precision_and_recall(spark):
    labels = {row["doc_id"]: row["toxic"] for row in read_table_rows("labels", "sf0.1")}
    rows = records(queries.toxicity_scores(spark, data_dir("sf0.1")))
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        for row in rows
    )
    outcomes = [
        (labels[row["doc_id"]], row["predicted"])
        for row in rows
        if row["held_out"] and row["doc_id"] in labels
    ]
    true_positives, false_negatives, false_positives = (
        outcomes.count(outcome) for outcome in [(1, 1), (1, 0), (0, 1)]
    )
    # 5% of toxic labels are on junk texts with no toxic words left, so recall cannot exceed 0.95.
    assert true_positives / (true_positives + false_negatives) >= 0.9
    assert true_positives / (true_positives + false_positives) >= 0.97


def test_held_out_labels_and_metadata_do_not_leak_into_scores(spark, tmp_path):
    def flip_held_out_label(row: dict) -> dict:
        return (
            row | {"toxic": 1 - row["toxic"]}
            if zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0
            else row
        )

    texts = [
        {"doc_id": row["doc_id"], "text": row["text"]}
        for row in reversed(read_table_rows("documents"))
    ]
    pq.write_table(pa.Table.from_pylist(texts), tmp_path / "documents.parquet")
    pq.write_table(
        pa.Table.from_pylist(list(map(flip_held_out_label, read_table_rows("labels")))),
        tmp_path / "labels.parquet",
    )
    assert collect_sorted(
        queries.toxicity_scores(spark, str(tmp_path))
    ) == collect_sorted(queries.toxicity_scores(spark, data_dir("sf0.01")))


def test_spans_cover_insults_but_not_context_from_duplicated_training_texts(
    spark, model
):
    texts = [
        "İé 😀 “QUAXEL”, ba zorglish!",
        "harmless bystander " + generate_text("copied", 40),
    ]
    toxic_doc_spans, clean_doc_spans = (
        row["spans"]
        for row in records(
            score_toxicity(create_df(spark, enumerate(texts)), model).sort("doc_id")
        )
    )
    assert [texts[0][span["start"] : span["end"]] for span in toxic_doc_spans] == [
        "QUAXEL",
        "zorglish",
    ]
    assert clean_doc_spans == []


def test_training_on_span_annotations_learns_multi_token_spans(spark):
    phrase = "vile quaxel spawn"
    rows = [
        (f"é {phrase} {generate_text(n, 20)}", [{"start": 2, "end": 2 + len(phrase)}])
        for n in range(40)
    ]
    rows += [(generate_text(-n, 20), []) for n in range(40)] + [(phrase, None)]
    annotated = create_df(
        spark, rows, "text string, spans array<struct<start: long, end: long>>"
    )
    trained_model = ToxicityModel.from_spans(
        annotated, TrainingLimits(max_texts=30, epochs=10)
    )
    (span,) = (
        score_toxicity(create_df(spark, [(1, f"ba de {phrase} fi")]), trained_model)
        .first()
        .spans
    )
    assert (span.start, span.end) == (6, 6 + len(phrase))
    assert trained_model.field.cohesion > 0


def test_edge_case_rows(spark, model):
    long_text = generate_text("long", 200_000)
    clean_rows = [
        (None, "ba de"),
        (1, None),
        (2, ""),
        (3, "?!"),
        (3, "?!"),
        (4, long_text),
    ]
    documents = create_df(
        spark,
        [*clean_rows, (5, long_text + " quaxel"), (None, "quaxel")],
        clashing=["score", "assessment"],
    )
    filtered_df = drop_toxic(documents, model)
    assert filtered_df.columns == documents.columns
    assert collect_sorted(filtered_df.select("doc_id", "text")) == clean_rows
    assert collect_sorted(score_toxicity(documents.filter("doc_id < 4"), model)) == [
        (n, 0.0, []) for n in (1, 2, 3, 3)
    ]


def test_empty_inputs(spark, model):
    assert score_toxicity(create_df(spark, []), model).collect() == []
    untrained_model = ToxicityModel.from_document_labels(
        create_df(spark, [], LABELLED_TEXT_SCHEMA)
    )
    assert drop_toxic(create_df(spark, [(1, "quaxel")]), untrained_model).count() == 1


def test_toxic_terms_and_recall_are_preserved_with_one_percent_training_sample(spark):
    # "zorgling" usually co-occurs with a more predictive term and also appears in 1% of clean texts.
    insults = ["quaxel"] * 10 + ["quaxel ba zorgling"] * 7 + ["zorgling"] * 3

    def build_text(seed: int, word: str) -> str:
        return f"{generate_text(seed, 15)} {word} {generate_text(seed + 0.5, 15)}"

    rows = [(build_text(n, insults[n % 20]), 1) for n in range(4_000)]
    rows += [
        (build_text(n, "" if n % 100 else "zorgling"), 0) for n in range(4_000, 20_000)
    ]
    trained_model = ToxicityModel.from_document_labels(
        create_df(spark, rows, LABELLED_TEXT_SCHEMA),
        TrainingLimits(max_texts=200, epochs=10),
    )
    eval_rows = [
        (n, build_text(-n - 1, insults[n % 20] if n < 100 else "")) for n in range(200)
    ]
    retained_ids = [
        row.doc_id
        for row in drop_toxic(create_df(spark, eval_rows), trained_model).collect()
    ]
    assert (
        sum(n < 100 for n in retained_ids),
        sum(n >= 100 for n in retained_ids),
    ) == (0, 100)


def test_heavily_duplicated_long_text_does_not_displace_toxic_terms(spark):
    rng = random.Random(4)
    rare_words = " ".join("".join(rng.choices("cjmnrstxy", k=9)) for _ in range(20_000))
    rows = [(rare_words, 1)] * 100
    rows += [
        (f"{generate_text(n, 15)} quaxel {generate_text(n + 0.5, 15)}", 1)
        for n in range(100)
    ]
    rows += [
        (generate_text(n, 30) + ("" if n % 200 else " quaxel"), 0)
        for n in range(100, 1_100)
    ]
    trained_model = ToxicityModel.from_document_labels(
        create_df(spark, rows, LABELLED_TEXT_SCHEMA)
    )
    eval_rows = [
        (
            n,
            f"{generate_text(-n - 1, 15)} {'quaxel' * (n < 20)} {generate_text(-n - 0.5, 15)}",
        )
        for n in range(40)
    ]
    retained_ids = [
        row.doc_id
        for row in drop_toxic(create_df(spark, eval_rows), trained_model).collect()
    ]
    assert (sum(n < 20 for n in retained_ids), sum(n >= 20 for n in retained_ids)) == (
        0,
        20,
    )
