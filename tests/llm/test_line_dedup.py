import random

from spanmill.llm import queries, statements
from spanmill.llm.line_dedup import drop_duplicate_lines
from tests.llm.corpus import assert_matches_statement, create_df
from tests.support import data_dir, collect_sorted


def brute_force_deduplicate(rows: list[tuple[int, str]]) -> list[tuple[int, str]]:
    first_doc_by_key: dict[str, int] = {}

    def should_keep(doc_id: int, line: str) -> bool:
        key = line.encode().strip().lower().decode()
        return len(key) < 10 or first_doc_by_key.setdefault(key, doc_id) == doc_id

    return [
        (
            doc_id,
            "\n".join(line for line in text.split("\n") if should_keep(doc_id, line)),
        )
        for doc_id, text in sorted(rows)
    ]


def test_query_matches_reference_sql(spark):
    result = queries.deduplicated_lines(spark, data_dir("sf0.01"))
    assert_matches_statement(result, statements.DEDUPLICATED_LINES_SQL, "documents")


def test_result_is_exact_with_saturated_bloom_filters_and_hot_key(spark, no_broadcasts):
    rng = random.Random(7)

    def generate_line() -> str:
        return (
            "the same in all"
            if rng.random() < 0.33
            else f"line number {rng.randrange(200_000)}"
        )

    rows = [
        (n, "\n".join(generate_line() for _ in range(150))) for n in range(-50, 450)
    ]
    assert collect_sorted(
        drop_duplicate_lines(create_df(spark, rows), max_filter_bytes=1)
    ) == brute_force_deduplicate(rows)


def test_keys_normalize_only_ascii_and_measure_length_in_code_points(spark):
    lines = ["ten chars.", "nine char", "😀" * 9, "École normale", " not stripped"]
    variants = [
        " \tTEN Chars.\r\x0b\x0c",
        "NINE CHAR ",
        "😀" * 9,
        "école normale",
        "not stripped",
        "ÉCOLE NORMALE",
    ]
    rows = [(1, "\n".join(lines * 2)), (2, "\n".join(variants) + "\n")]
    assert collect_sorted(drop_duplicate_lines(create_df(spark, rows))) == [
        rows[0],
        (2, "\n".join(variants[1:5]) + "\n"),
    ]


def test_edge_case_rows(spark):
    shared_line = "a line that many have"
    rows = [
        (None, shared_line),
        (1, None),
        (2, ""),
        (3, shared_line),
        (3, shared_line),
        (4, shared_line),
        (4, "another text"),
    ]
    rows.append((5, f"{shared_line}\n" * 100_000 + "end"))
    documents = create_df(
        spark,
        rows,
        clashing=["lines", "lost", "text_hash", "line", "digest", "n_lines", "a.b"],
    )
    result = drop_duplicate_lines(documents, with_counts=True)
    assert result.columns == [*documents.columns, "n_dropped"]
    passthrough_intact_df = result.filter("lines = lost and lost = text_hash")
    assert collect_sorted(
        passthrough_intact_df.select("doc_id", "text", "n_lines", "n_dropped")
    ) == [
        (None, shared_line, 1, 0),
        (1, None, 1, 0),
        (2, "", 1, 0),
        (3, shared_line, 1, 0),
        (3, shared_line, 1, 0),
        (4, "", 1, 1),
        (4, "another text", 1, 0),
        (5, "end", 100_001, 100_000),
    ]


def test_empty_input(spark):
    assert drop_duplicate_lines(create_df(spark, [])).collect() == []
