import math
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql.functions import col

from spanmill.llm import queries, statements
from spanmill.llm.top_k import quantize, threshold_search, top_k_search
from tests.llm.corpus import assert_matches_statement, create_df
from tests.support import data_dir, collect_sorted

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(query_vectors: dict, candidates: dict, k: int) -> list[tuple]:
    results = []
    for query_id, query in query_vectors.items():
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates.items()
        ]
        top_scores = sorted(score for score in scores if score[1] != query_id)[:k]
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_scores, 1)
        ]
    return sorted(results)


def test_query_matches_reference_sql(spark):
    result = queries.nearest_embeddings(spark, data_dir("sf0.1"))
    assert_matches_statement(
        result, statements.NEAREST_EMBEDDINGS_SQL, "embeddings", "sf0.1"
    )


@settings(deadline=None, max_examples=200)
@given(st.data(), st.integers(1, 4), st.integers(1, 40), st.integers(1, 6))
def test_early_termination_matches_exhaustive_search(data, n_dims, n_rows, k):
    candidates, query_vectors = (
        data.draw(arrays(float, (n, n_dims), elements=st.integers(-3, 3)))
        for n in (n_rows, 3)
    )
    rank_keys, _ = threshold_search(query_vectors, candidates, k, np.full(3, -1))
    all_rank_keys = query_vectors @ candidates.T * n_rows + np.arange(n_rows)[::-1]
    assert (
        np.sort(rank_keys)[:, -min(k, n_rows) :] == np.sort(all_rank_keys)[:, -k:]
    ).all()


def test_zero_query_scores_all_candidates_after_other_queries_terminate():
    candidates = np.array([[3.0], [2.0], [1.0], [-5.0], [0.0], [-1.0], [-2.0]])
    rank_keys, n_scored = threshold_search(
        np.array([[0.0], [-1.0]]), candidates, 1, np.full(2, -1)
    )
    assert (rank_keys[0, 0], n_scored[0]) == (len(candidates) - 1, len(candidates))


def test_score_bound_prunes_most_candidates_in_low_dimensions():
    rng = np.random.default_rng(1)
    candidates = rng.normal(0, 100, (20_000, 3)).round()
    _, n_scored = threshold_search(
        np.array([[5.0, -2.0, 1.0]]), candidates, 5, np.array([-1])
    )
    assert n_scored[0] < 2_000


def test_search_across_shards_and_blocks_is_exact_with_ties_and_duplicates(spark):
    rng = random.Random(2)
    vectors = {
        n: [1, 1, 1] if n % 3 == 0 else [rng.randint(-2, 2) for _ in range(3)]
        for n in range(-20, 130)
    }
    query_vectors = {n: vector for n, vector in vectors.items() if n % 2}
    result = top_k_search(
        create_df(spark, query_vectors.items(), VECTOR_SCHEMA),
        create_df(spark, vectors.items(), VECTOR_SCHEMA),
        4,
        block_values=90,
    )
    assert collect_sorted(result) == brute_force_top_k(query_vectors, vectors, 4)


def test_edge_case_rows(spark):
    valid_vectors = {
        1: [],
        2: [0, 0],
        3: [3],
        4: [2**30, 1, 7],
        5: [2**30 + 1, -1] + [1] * 5_000,
    }
    rows = [
        *valid_vectors.items(),
        (3, [3]),
        (3, [1]),
        (None, [9, 9]),
        (6, None),
        (7, [1, None]),
    ]
    df = create_df(
        spark,
        rows,
        VECTOR_SCHEMA,
        clashing=["score", "rank", "block", "shard", "query_id"],
    )
    assert collect_sorted(top_k_search(df, df, 9)) == brute_force_top_k(
        valid_vectors, valid_vectors, 9
    )


def test_self_matches_can_be_included_and_scores_saturate(spark):
    df = create_df(spark, [(1, [2**62]), (2, [-(2**62)])], VECTOR_SCHEMA)
    result = top_k_search(df.filter("vec_id = 1"), df, 2, exclude_self=False)
    assert collect_sorted(result) == [(1, 1, 1, 2**63 - 1), (1, 2, 2, -(2**63))]


def test_quantize_floors_values_and_returns_null_for_non_finite_vectors(spark):
    rows = [
        (1, [0.5, -0.001]),
        (2, [math.nan]),
        (3, [-math.inf]),
        (4, [None]),
        (5, None),
        (6, []),
    ]
    result = create_df(spark, rows, "id long, x array<float>").select(
        "id", quantize(col("x"), 256)
    )
    assert collect_sorted(result) == [
        (1, [128, -1]),
        (2, None),
        (3, None),
        (4, None),
        (5, None),
        (6, []),
    ]


@pytest.mark.parametrize(("asked", "offered"), [([], [(1, [1])]), ([(1, [1])], [])])
def test_empty_inputs(spark, asked, offered):
    assert (
        top_k_search(
            create_df(spark, asked, VECTOR_SCHEMA),
            create_df(spark, offered, VECTOR_SCHEMA),
            3,
        ).count()
        == 0
    )
