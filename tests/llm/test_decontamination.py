"""Tests for benchmark decontamination. The questions defined here are synthetic."""

import re

from spanmill.llm import queries
from spanmill.llm.decontamination import (
    LeakRules,
    drop_contaminated,
    find_leaks,
    skipped_items,
)
from tests.llm.corpus import create_df, generate_text, read_table_rows
from tests.support import data_dir, records, collect_sorted

ITEM_SCHEMA = "item_id long, text string"
QUESTION_TEMPLATE = "{0} walks {2} {3} to see {1} and then {0} rides {4} {3} with {1} to the lake. What distance did {5} cover?"
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format("Tom", "Ann", 3, "miles", "1,200.5", "Tom")
SCORES = "Oslo 12 Lima 7 Kyiv 31 Rome 4 Bern 9 Doha 16 Baku 2 Suva 5"


def make_document_with_passage(doc_id: int, passage: str) -> tuple[int, str]:
    return doc_id, f"{generate_text(doc_id, 30)} {passage} {generate_text(-doc_id, 30)}"


def test_query_flags_exactly_the_documents_containing_benchmark_items(spark):
    def normalize(text: str) -> str:
        return " ".join(re.findall(r"\w+", text.lower()))

    items = [normalize(row["text"]) for row in read_table_rows("benchmark")]
    expected = {
        row["doc_id"]: sum(item in normalize(row["text"]) for item in items)
        for row in read_table_rows("documents")
    }
    rows = records(queries.benchmark_leaks(spark, data_dir("sf0.01")))
    assert any(expected.values())
    assert {row["doc_id"]: row["n_items"] for row in rows} == expected
    assert all(row["contaminated"] == (row["coverage"] == 1) for row in rows)


def test_question_variants_match_only_with_consistent_slots(spark, no_broadcasts):
    passages = {
        1: ORIGINAL_QUESTION,
        2: QUESTION_TEMPLATE.format("Zoë", "Raj", "seven", "km", 40, "Zoë"),
        3: ORIGINAL_QUESTION.lower().replace(" ", " \n "),
        4: ORIGINAL_QUESTION.upper(),
        5: ORIGINAL_QUESTION.title(),
        6: ORIGINAL_QUESTION.replace("rides", "slowly rides"),
        7: SCORES,
        8: "Zoë walks 7 km to see Raj and then Eve rides 4 hours with Kim to the lake. What distance did Bob cover?",
        9: QUESTION_TEMPLATE.format("Raj", "Raj", 7, "km", 7, "Raj"),
        10: "Kiel 1 Graz 2 Nice 3 Pisa 4 Cork 5 Metz 6 Linz 7 Bonn 8",
        11: ORIGINAL_QUESTION[:45],
    }
    documents_df = create_df(
        spark, [make_document_with_passage(*case) for case in passages.items()]
    )
    leaks_df = find_leaks(
        documents_df,
        create_df(spark, [(1, ORIGINAL_QUESTION), (2, SCORES)], ITEM_SCHEMA),
        max_broadcast_keys=30,
    )
    assert collect_sorted(
        leaks_df.select("doc_id", "item_id", "coverage", "changed_slots", "first_token")
    ) == [
        (doc_id, 1 + (doc_id == 7), 1.0, 9 if doc_id == 2 else 0, 30)
        for doc_id in range(1, 8)
    ]


def test_handles_edge_case_rows(spark):
    short_question = "name the longest river on earth"
    items = [
        (1, ORIGINAL_QUESTION),
        (1, ORIGINAL_QUESTION),
        (None, short_question),
        (3, "to the lake"),
        (4, None),
        (5, ""),
    ]
    clean_rows = [
        (None, "no id"),
        (1, None),
        (2, ""),
        *[make_document_with_passage(3, "to the lake")] * 2,
        (5, "a leak's id"),
    ]
    contaminated_rows = [
        (4, generate_text(4, 100_000) + " " + ORIGINAL_QUESTION),
        (5, short_question),
        (5, short_question),
        (6, (ORIGINAL_QUESTION + " ") * 500),
    ]
    contaminated_rows.append((None, ORIGINAL_QUESTION))
    documents_df = create_df(
        spark,
        clean_rows + contaminated_rows,
        clashing=["words", "template", "start", "window", "key", "item_id"],
    )
    clean_df = drop_contaminated(
        documents_df,
        create_df(spark, items, ITEM_SCHEMA, clashing=["doc_id", "width", "slots"]),
    )
    assert clean_df.columns == documents_df.columns
    assert collect_sorted(clean_df.select("doc_id", "text")) == clean_rows


def test_partial_matches_are_not_merged_across_texts_with_same_id(spark):
    words = generate_text("item", 40).split()
    fragments = [(1, " ".join(words[:10])), (1, " ".join(words[20:30]))]
    documents_df = create_df(
        spark, [*fragments, (2, " ".join(text for _, text in fragments))]
    )
    leaks_df = find_leaks(
        documents_df, create_df(spark, [(1, " ".join(words))], ITEM_SCHEMA)
    )
    assert collect_sorted(leaks_df.select("doc_id", "matched_tokens")) == [(2, 20)]


def test_handles_empty_inputs(spark):
    assert (
        find_leaks(
            create_df(spark, []),
            create_df(spark, [(1, ORIGINAL_QUESTION)], ITEM_SCHEMA),
        ).collect()
        == []
    )
    assert (
        drop_contaminated(
            create_df(spark, [(1, ORIGINAL_QUESTION)]),
            create_df(spark, [], ITEM_SCHEMA),
        ).count()
        == 1
    )


def test_slots_match_compound_numbers_ordinals_and_prefix_or_suffix_currencies(spark):
    # These synthetic questions are short enough that every window includes a changed slot.
    items = [
        (1, "Tom buys 12 pens and sells 7 of them to his neighbour"),
        (2, "A ticket costs $5 and a drink costs $2.50 at the old fair"),
        (3, "The baker earns 30 euros for bread and 12 euros for each cake"),
        (4, "Ann came 3rd in the race and 21st in the long jump"),
    ]
    rows = [
        (1, "Ida buys twenty-five pens and sells Forty Seven of them to his neighbour"),
        (2, "A ticket costs 7 euros and a drink costs 3 euros at the old fair"),
        (3, "The baker earns £45 for bread and £9 for each cake"),
        (4, "Joe came 5th in the race and 2nd in the long jump"),
        (
            5,
            "Ida buys plenty five pens and sells twenty onerous of them to his neighbour",
        ),
    ]
    leaks_df = find_leaks(
        create_df(spark, rows),
        spark.createDataFrame(items, "item_id long, text string"),
    )
    assert collect_sorted(leaks_df.select("doc_id", "item_id", "coverage")) == [
        (n, n, 1.0) for n in (1, 2, 3, 4)
    ]


def test_detects_slot_heavy_questions_with_substituted_names_and_numbers(spark):
    race_template = (
        "{0} drives {2} {4} in {3} hours. {1} drives 90 {4} in 3 hours. Who is faster?"
    )
    weights_template = (
        "{0} has {2} {4} and {1} has {3} {4}. How many {4} do {0} and {1} have?"
    )
    list_template = "add up the loads: {0} {2} {4}, {1} {3} {4}, Kim 11 {4}, Eve 13 {4}, Bob 17 {4}, Joe 19 {4}"
    templates = [
        race_template,
        weights_template,
        list_template,
        "What is {2} % of {3} {4}?",
    ]
    items = [
        (n, template.format("Tom", "Ann", 60, 2, "miles"))
        for n, template in enumerate(templates)
    ]
    rows = [
        make_document_with_passage(n, template.format("Zoë", "Raj", 75, 4, "km"))
        for n, template in enumerate(templates)
    ]
    rows += [
        make_document_with_passage(
            4, "Zoë has 7 km and Raj has 4 cups. How many days do Eve and Kim have?"
        ),
        make_document_with_passage(
            5, "Zoë 1 km, Raj 2 km, Ida 3 km, Max 4 km, Liv 5 km, Ben 6 km"
        ),
        make_document_with_passage(6, generate_text("heading", 40).title()),
    ]
    leaks_df = find_leaks(create_df(spark, rows), create_df(spark, items, ITEM_SCHEMA))
    assert collect_sorted(leaks_df.select("doc_id", "item_id", "coverage")) == [
        (n, n, 1.0) for n in range(4)
    ]


def test_detects_questions_in_scripts_without_spaces(spark):
    items = [
        (
            1,
            "小明有12个苹果，他把其中的5个送给了同班的好朋友，请问他现在还剩下多少个苹果？",
        ),
        (
            2,
            "コンピューターの記憶装置について述べた文として、次のうち正しいものはどれですか。",
        ),
        (3, "แม่น้ำสายใดยาวที่สุดในทวีปเอเชีย"),
    ]
    rows = [(n, f"今天的练习{text}答案在下一页") for n, text in items]
    rows += [
        (4, items[0][1].replace("12", "30")),
        (5, "料理の話です。次のうち正しいものはどれですか。"),
    ]
    leaks_df = find_leaks(create_df(spark, rows), create_df(spark, items, ITEM_SCHEMA))
    assert collect_sorted(leaks_df.select("doc_id", "item_id", "coverage")) == [
        (1, 1, 1.0),
        (2, 2, 1.0),
        (3, 3, 1.0),
        (4, 1, 1.0),
    ]


def test_short_items_are_reported_as_skipped_or_matched_in_full(spark, caplog):
    benchmark_df = create_df(
        spark,
        [
            (1, ORIGINAL_QUESTION),
            (2, "Define entropy"),
            (3, "12 + 7"),
            (4, "?!"),
            (5, None),
        ],
        ITEM_SCHEMA,
    )
    documents_df = create_df(
        spark,
        [
            make_document_with_passage(*case)
            for case in enumerate(["define entropy", "Raj entropy", "12+7", "3+4"])
        ],
    )
    assert find_leaks(documents_df, benchmark_df).collect() == []
    assert "3 benchmark items" in caplog.text
    assert collect_sorted(
        skipped_items(benchmark_df).select("item_id", "item_tokens")
    ) == [(2, 2), (3, 2), (4, 0)]
    leaks_df = find_leaks(documents_df, benchmark_df, LeakRules(shortest_item=1))
    assert collect_sorted(leaks_df.select("doc_id", "item_id")) == [(0, 2), (2, 3)]
