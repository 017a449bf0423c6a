import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from spanmill.llm import documents as joins
from spanmill.llm.documents import (
    MAX_FILTERED_DECISIONS,
    join_documents_prefiltered,
    key_columns,
    exclude_documents,
)
from tests.llm.corpus import create_df
from tests.support import physical_plan, collect_sorted


@pytest.mark.parametrize("max_filtered", [0, MAX_FILTERED_DECISIONS])
def test_join_results_match_with_and_without_prefilter(spark, max_filtered):
    rows = [
        (None, "bad"),
        (None, "good"),
        (1, None),
        (2, ""),
        (3, "bad"),
        (3, "bad"),
        (3, "good"),
        (4, "good"),
    ]
    documents_df = create_df(
        spark, rows, clashing=["filter_word", "FILTER_BITS", "own_key", "a.b"]
    )
    flagged_df = documents_df.filter("text = 'bad' or text is null")
    decisions_df = flagged_df.select(*key_columns(), lit(7).alias("mark")).distinct()

    joined_df = join_documents_prefiltered(
        documents_df, decisions_df, "left", max_filtered
    )
    assert joined_df.columns == [*documents_df.columns, "mark"]
    assert collect_sorted(joined_df.select("doc_id", "text", "mark")) == [
        (doc_id, text, 7 if text in ("bad", None) else None) for doc_id, text in rows
    ]
    unmatched_df = join_documents_prefiltered(
        documents_df, decisions_df, "anti", max_filtered
    )
    assert unmatched_df.columns == documents_df.columns
    assert collect_sorted(unmatched_df.select("doc_id", "text")) == [
        row for row in rows if row[1] in ("good", "")
    ]


def test_prefilter_skips_join_for_most_unmatched_documents(spark, monkeypatch):
    join_inputs = []
    original_join = joins.join_documents
    monkeypatch.setattr(
        joins,
        "join_documents",
        lambda df, *args: join_inputs.append(df) or original_join(df, *args),
    )
    documents_df = spark.range(50_000).select(
        col("id").alias("doc_id"), F.hex("id").alias("text")
    )
    remaining_df = exclude_documents(
        documents_df, documents_df.filter("doc_id % 10 = 0").select(*key_columns())
    )
    assert tuple(remaining_df.agg(count("*"), F.min(col("doc_id") % 10)).first()) == (
        45_000,
        1,
    )
    assert 5_000 <= join_inputs[0].count() < 5_450
    assert "Python" not in physical_plan(
        remaining_df
    ) and "NestedLoop" not in physical_plan(remaining_df)


def test_rejects_join_type_that_drops_unmatched_documents(spark):
    with pytest.raises(ValueError, match="left or an anti"):
        join_documents_prefiltered(create_df(spark, []), create_df(spark, []), "inner")
