import math
import random

import pytest
from pyspark.sql.functions import col

from riskloom.llm.search import quantize, top_k
from riskloom.session import create_small_df
from tests.llm.corpora import with_extra_columns

SCHEMA = "vec_id bigint, embedding array<bigint>"
MAX_BIGINT = 2**63 - 1


def brute_force_top_k(queries, candidates, k):
    for query_id, query in queries:
        dot_products = [
            (sum(a * b for a, b in zip(query, vec)), vec_id)
            for vec_id, vec in candidates
            if vec_id != query_id
        ]
        negated_scores = [
            (-max(-MAX_BIGINT, min(score, MAX_BIGINT)), vec_id)
            for score, vec_id in dot_products
        ]
        for rank, (negated_score, vec_id) in enumerate(
            sorted(negated_scores)[:k], start=1
        ):
            yield query_id, rank, vec_id, -negated_score


@pytest.mark.parametrize(
    ("lists", "size"),
    [(2, 2), (3, 100), (9, 300_000_000)],
    ids=["ties", "signed", "huge"],
)
def test_top_k_matches_brute_force(spark, as_if_large, lists, size):
    rng = random.Random(lists)
    vectors = [[rng.randint(-size, size) for _ in range(7)] for _ in range(200)]
    candidates = list(
        enumerate([*vectors, *[vectors[0]] * 100, [0] * 7, [], [1], [-1] * 12])
    )
    queries = candidates[::20] + candidates[-3:]
    input_dfs = [create_small_df(spark, rows, SCHEMA) for rows in (queries, candidates)]
    actual = top_k(*input_dfs, k=5, lists=lists, block_components=200).collect()
    assert sorted(map(tuple, actual)) == list(brute_force_top_k(queries, candidates, 5))


def test_top_k_ignores_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (1, [0.5, -0.001]),
        (2, [-1.0, 0.0]),
        (3, [-0.5, 0.25]),
        (8, [1e30]),
        (9, [2.0**45, 1.0]),
    ]
    invalid_rows = [
        (4, None),
        (5, [1.0, None]),
        (6, [math.nan, 1.0]),
        (7, [math.inf, 1.0]),
        (None, [1.0, 1.0]),
    ]
    raw_df = create_small_df(
        spark, valid_rows * 2 + invalid_rows, "vec_id bigint, embedding array<float>"
    )
    df = with_extra_columns(
        raw_df.withColumn("embedding", quantize(col("embedding"), 256)),
        "id",
        "score",
        "rank",
    )
    quantized = [
        (1, [128, -1]),
        (2, [-256, 0]),
        (3, [-128, 64]),
        (8, [MAX_BIGINT]),
        (9, [2**53, 256]),
    ]
    assert sorted(map(tuple, top_k(df, df, k=5).collect())) == list(
        brute_force_top_k(quantized, quantized, 5)
    )


def test_empty_queries_or_candidates_return_no_rows(spark):
    vectors_df = create_small_df(spark, [(1, [1])], SCHEMA)
    empty_df = create_small_df(spark, [], SCHEMA)
    assert (
        top_k(empty_df, vectors_df, k=1).collect()
        == top_k(vectors_df, empty_df, k=1).collect()
        == []
    )
