import math
import random
from collections import Counter

import pytest

from spanmill.llm import queries, recipe
from spanmill.llm.mixing import (
    Margin,
    apply_mix,
    compute_capped_targets,
    measure_documents,
    plan_mix,
)
from tests.llm.corpus import create_df, read_table_rows
from tests.support import data_dir, records, collect_sorted

DOCUMENT_SCHEMA = "doc_id long, text string, source string, lang string"


def totals(rows: list[dict], group_col: str, weight_col: str) -> Counter:
    sums = Counter()
    for row in rows:
        sums[row["groups"][group_col]] += row["size"] * row[weight_col]
    return sums


def test_query_meets_all_targets_and_is_deterministic(spark, settings):
    result = queries.source_mixture(spark, data_dir("sf0.01"))
    rows = records(result)
    sizes = {
        row["doc_id"]: len(row["text"].encode().split())
        for row in read_table_rows("documents")
    }
    assert {row["doc_id"]: row["size"] for row in rows} == sizes

    sources = sorted({row["source"] for row in rows})
    size_per_weight = sum(sizes.values()) / sum(
        index % 3 + 1 for index in range(len(sources))
    )
    for index, source in enumerate(sources):
        source_rows = [row for row in rows if row["source"] == source]
        assert {row["source_size"] for row in source_rows} == {
            sum(row["size"] for row in source_rows)
        }
        assert source_rows[0]["target"] == pytest.approx(
            size_per_weight * (index % 3 + 1)
        )
        assert sum(row["taken"] for row in source_rows) == pytest.approx(
            source_rows[0]["target"], rel=0.04
        )
    assert all(
        math.floor(row["rate"]) <= row["copies"] <= math.ceil(row["rate"]) <= 3
        for row in rows
    )

    settings(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    assert collect_sorted(
        queries.source_mixture(spark, data_dir("sf0.01"))
    ) == collect_sorted(result)


def test_excess_from_capped_targets_is_redistributed():
    sizes = {"a": 1, "b": 14, "c": 85, "d": 0, "e": 0}
    assert compute_capped_targets(sizes, {"a": 3, "b": 2, "c": 1, "d": 1}, 3) == {
        "a": 3,
        "b": 42,
        "c": 55,
        "d": 0,
        "e": 0,
    }


def test_sampling_rates_satisfy_two_margins_and_factorize(spark):
    rng = random.Random(4)
    rows = [
        (n, "w " * rng.randint(1, 30), rng.choice("aab"), rng.choice("xyy"))
        for n in range(900)
    ]
    targets_by_column = {
        "source": {"a": 6_000, "b": 8_000},
        "lang": {"x": 7_000, "y": 7_000},
    }
    measured = measure_documents(
        create_df(spark, rows, DOCUMENT_SCHEMA), list(targets_by_column)
    )
    plan = records(
        plan_mix(measured, [Margin(*margin) for margin in targets_by_column.items()])
    )

    for column, targets in targets_by_column.items():
        assert totals(plan, column, "rate") == pytest.approx(targets, rel=1e-5)
    assert totals(plan, "source", "copies") == pytest.approx(
        targets_by_column["source"], abs=15
    )
    rates = {"".join(row["groups"].values()): row["rate"] for row in plan}
    assert rates["ax"] * rates["by"] == pytest.approx(
        rates["ay"] * rates["bx"], rel=1e-4
    )


def test_conflicting_margins_require_slack(spark):
    rows = [(n, "w w", *(("a", "x") if n % 2 else ("b", "y"))) for n in range(100)]
    measured = measure_documents(
        create_df(spark, rows, DOCUMENT_SCHEMA), ["source", "lang"]
    )
    source_margin = Margin("source", {"a": 170, "b": 30})
    lang_targets = {"x": 100, "y": 100}
    plan = records(
        plan_mix(measured, [source_margin, Margin("lang", lang_targets, slack=0.25)])
    )
    assert totals(plan, "source", "copies") == source_margin.targets
    with pytest.raises(ValueError, match="slack"):
        plan_mix(measured, [source_margin, Margin("lang", lang_targets)], max_steps=6)


def test_edge_case_rows(spark):
    rows = [
        (1, "w\t" * 200_000, "long", "x"),
        (2, "a b c", None, None),
        (3, None, "empty", "x"),
        (4, " \n", "empty", None),
        (5, "w", "twice", "y"),
        (5, "w", "twice", "y"),
        (None, "w w w", "twice", "x"),
    ]
    documents = create_df(
        spark,
        rows,
        DOCUMENT_SCHEMA,
        clashing=["size", "groups", "rate", "copies", "copy", "target"],
    )
    plan = recipe.plan_source_mix(documents)
    assert collect_sorted(
        plan.select("doc_id", "size", "group_size", "target", "copies")
    ) == [
        (None, 3, 5, 15.0, 3),
        (1, 200_000, 200_000, 199_986.0, 1),
        (2, 2, 2, 6.0, 3),
        (3, 0, 0, 0.0, 0),
        (4, 0, 0, 0.0, 0),
        (5, 1, 5, 15.0, 3),
        (5, 1, 5, 15.0, 3),
    ]
    mixed = apply_mix(documents, plan)
    assert mixed.columns == documents.columns
    assert Counter(
        row.doc_id for row in mixed.filter("copies like 'the%'").collect()
    ) == {None: 3, 1: 1, 2: 3, 5: 6}


def test_different_texts_with_same_id_are_sampled_separately(spark):
    documents = create_df(
        spark, [(1, "wanted", "a", "x"), (1, "unwanted", "b", "x")], DOCUMENT_SCHEMA
    )
    plan = plan_mix(
        measure_documents(documents, ["source"]), [Margin("source", {"a": 2})]
    )
    assert collect_sorted(apply_mix(documents, plan).select("text", "copy")) == [
        ("wanted", 1),
        ("wanted", 2),
    ]


def test_empty_input(spark):
    assert recipe.plan_source_mix(create_df(spark, [], DOCUMENT_SCHEMA)).collect() == []
