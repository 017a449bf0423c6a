import json

import pytest

import corpus_pipeline
from tests.llm.corpus import create_df, generate_text, read_table_rows
from tests.support import data_dir, records

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def make_document(
    doc_id: int | None, text: str | None, source: str | None = "a"
) -> tuple:
    return doc_id, text, source and "en", source, text and len(text) or None


def test_each_stage_handles_target_and_edge_case_rows(spark):
    shared_text = generate_text("shared", 60)
    original_text = generate_text("original", 200)
    toxic_doc_id = next(
        row["doc_id"] for row in read_table_rows("labels", "sf0.1") if row["toxic"]
    )
    rows = [
        make_document(
            1,
            next(
                row["text"]
                for row in read_table_rows("documents", "sf0.1")
                if row["doc_id"] == toxic_doc_id
            ),
        ),
        make_document(2, f"{generate_text(2, 50)}\n{shared_text}"),
        make_document(3, f"{shared_text}\n{generate_text(3, 50)}", None),
        make_document(4, original_text),
        make_document(5, original_text.replace(" ", "  ")),
        make_document(
            6,
            f"{generate_text(6, 40)} {read_table_rows('benchmark', 'sf0.1')[0]['text']}",
        ),
        make_document(7, generate_text(7, 50_000)),
        make_document(8, None),
        make_document(9, ""),
        *[make_document(10, generate_text(10, 20), "b")] * 2,
        make_document(None, shared_text),
    ]
    ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES:
        documents_df = create_df(
            spark,
            rows,
            DOCUMENT_SCHEMA,
            clashing=["score", "lines", "fingerprint", "words", "size", "copies"],
        )
        result = records(stage(spark, documents_df, data_dir("sf0.1")).sort("doc_id"))
        ids_by_stage.append([row["doc_id"] for row in result])
        rows = [tuple(row.values()) for row in result]

    assert ids_by_stage[0] == ids_by_stage[1] == [None, 2, 3, 4, 5, 6, 7, 8, 9, 10, 10]
    assert ids_by_stage[2] == [None, 2, 3, 4, 6, 7, 8, 10, 10]
    assert ids_by_stage[3] == [None, 2, 3, 4, 7, 8, 10, 10]
    assert (
        ids_by_stage[4].count(7),
        ids_by_stage[4].count(10),
        ids_by_stage[4].count(None),
    ) == (1, 6, 1)
    assert [row for row in rows if row[0] == 3] == [
        (*make_document(3, generate_text(3, 50), None), copy) for copy in (1, 2, 3)
    ]


def test_pipeline_removes_duplicates_and_benchmark_items(spark):
    output_rows = records(corpus_pipeline.run(spark, data_dir("sf0.01")))
    texts = [row["text"] for row in output_rows if row["copy"] == 1]
    assert 500 < len(texts) == len(set(texts)) < len(output_rows)
    assert not any(
        item["text"] in text for item in read_table_rows("benchmark") for text in texts
    )
    assert all(row["n_chars"] == len(row["text"]) for row in output_rows)


def test_build_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch, capsys):
    def make_filter_stage(condition: str):
        return lambda spark, docs, sf_dir: docs.filter(condition)

    failing_stage = make_filter_stage("assert_true(doc_id < 0, 'made to fail') is null")
    args = ["--data", data_dir("sf0.001"), "--output", str(tmp_path)]
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", make_filter_stage("doc_id < 20")), ("second", failing_stage)],
    )
    with pytest.raises(Exception, match="made to fail"):
        corpus_pipeline.main(args)

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", failing_stage), ("second", make_filter_stage("doc_id >= 15"))],
    )
    corpus_pipeline.main(args)
    first_report, second_report = map(json.loads, capsys.readouterr().out.splitlines())
    expected_texts = [
        row["text"]
        for row in read_table_rows("documents", "sf0.001")
        if 15 <= row["doc_id"] < 20
    ]
    assert second_report["read_from"] == first_report["path"]
    assert (second_report["n_documents"], second_report["n_bytes"]) == (
        5,
        len("".join(expected_texts).encode()),
    )
    assert sorted(
        row.text for row in spark.read.parquet(second_report["path"]).collect()
    ) == sorted(expected_texts)

    with pytest.raises(ValueError, match="another output"):
        corpus_pipeline.build_corpus(spark, data_dir("sf0.01"), str(tmp_path))


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_handles_empty_input(spark, name):
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, create_df(spark, [], DOCUMENT_SCHEMA), data_dir("sf0.001")
    )
    assert result_df.collect() == []
    assert tuple(result_df.columns[:5]) == corpus_pipeline.DOCUMENT_COLUMNS
