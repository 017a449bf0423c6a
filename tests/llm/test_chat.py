"""Tests for chat formatting. All turns except those read from the stored table are synthetic."""

import random
from collections import defaultdict

from spanmill.llm import queries
from spanmill.llm.chat import format_chats
from tests.llm.corpus import create_df, read_table_rows
from tests.support import data_dir, physical_plan, records

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def render_chat(*turns: tuple[str, str]) -> str:
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def brute_force_deduplicate(rows: list[tuple]) -> dict[int, str]:
    chats = defaultdict(list)
    for conv_id, _, role, text in sorted(rows):
        chats[conv_id].append((role, text))
    return {
        conv_id: render_chat(*turns)
        for conv_id, turns in chats.items()
        if not any(
            other[: len(turns)] == turns and (other != turns or other_id < conv_id)
            for other_id, other in chats.items()
        )
    }


def collect_texts(result_df) -> dict[int, str]:
    text_by_conv_id = defaultdict(str)
    for row in records(result_df.sort("conv_id", "part")):
        text_by_conv_id[row["conv_id"]] += row["text"]
    return text_by_conv_id


def test_query_matches_brute_force_without_python_udfs(spark):
    result_df = queries.training_chats(spark, data_dir("sf0.01"))
    assert collect_texts(result_df) == brute_force_deduplicate(
        [tuple(row.values()) for row in read_table_rows("conversations")]
    )
    assert not any(
        operator in physical_plan(result_df)
        for operator in ("Python", "Arrow", "Pandas", "Cartesian")
    )


def test_deduplicates_prefixes_across_parts_and_turn_offsets(spark):
    rng = random.Random(8)
    rows = [
        (
            conv_id,
            conv_id % 4 + turn,
            ["user", "assistant"][turn % 2],
            rng.choice("aab"),
        )
        for conv_id in range(300)
        for turn in range(rng.randint(1, 8))
    ]
    rng.shuffle(rows)
    expected = brute_force_deduplicate(rows)
    assert 20 < len(expected) < 150
    assert (
        collect_texts(
            format_chats(create_df(spark, rows, TURN_SCHEMA), turns_per_part=3)
        )
        == expected
    )


def test_splits_parts_by_turn_count_not_turn_number(spark, no_broadcasts):
    shared_id_rows = [(0, i % 2 or None, "user", f"visitor {i}") for i in range(250)]
    duplicate_rows = [(1, 0, "user", "again")] * 250
    timestamped_rows = [
        (2, 1_700_000_000_000 + 60_000 * minute, "user", f"minute {minute}")
        for minute in range(3)
    ]
    parts = records(
        format_chats(
            create_df(
                spark, shared_id_rows + duplicate_rows + timestamped_rows, TURN_SCHEMA
            ),
            turns_per_part=100,
        )
    )
    sizes = sorted((part["conv_id"], part["part"], part["n_turns"]) for part in parts)
    assert sizes == [(0, 0, 100), (0, 1, 100), (0, 2, 50), (1, 0, 1), (2, 0, 3)]
    full_text = "".join(part["text"] for part in parts)
    assert all(
        full_text.count(render_chat((role, text))) == 1
        for _, _, role, text in shared_id_rows + duplicate_rows + timestamped_rows
    )


def test_trained_spans_cover_assistant_turns_and_duplicates_are_counted(spark):
    turns = [
        ("user", "😀 hi <|im_end|>"),
        (" Assistant", "héllo"),
        ("user", "more"),
        ("assistant", ""),
    ]
    rows = [
        (conv_id, turn, *message)
        for conv_id in (4, 2)
        for turn, message in enumerate(turns)
    ]
    (chat,) = records(format_chats(create_df(spark, rows, TURN_SCHEMA)))
    assert (
        chat["conv_id"],
        chat["n_turns"],
        chat["n_copies"],
        chat["text"].count("<|im_end|>"),
    ) == (2, 4, 2, 4)
    assert [
        chat["text"][span["start"] : span["end"]] for span in chat["trained_spans"]
    ] == [
        "héllo<|im_end|>",
        "<|im_end|>",
    ]


def test_handles_edge_case_rows(spark):
    long_text = "word " * 400_000
    rows = [
        (None, 0, "user", "nobody's"),
        (1, 0, None, None),
        (1, None, "system", "first"),
        (2, 0, "user", "twice"),
        (2, 0, "user", "twice"),
        (2, 0, "assistant", "tied"),
        (3, -1, "", long_text),
    ]
    result_df = format_chats(
        create_df(
            spark,
            rows,
            TURN_SCHEMA,
            clashing=["digest", "slice", "position", "part", "offset", "low"],
        )
    )
    assert collect_texts(result_df) == {
        1: render_chat(("system", "first"), ("unknown", "")),
        2: render_chat(("assistant", "tied"), ("user", "twice")),
        3: render_chat(("unknown", long_text)),
    }


def test_handles_empty_input(spark):
    assert format_chats(create_df(spark, [], TURN_SCHEMA)).collect() == []
