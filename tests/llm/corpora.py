"""Small corpora and brute-force reference results. All texts, URLs and vectors in these tests are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from riskloom.session import create_small_df


def words(
    seed: int, count: int, letters: Sequence[str] = "abcdefghijklmnopqrstuvwxyzéß"
) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(count)]


def generate_text(seed: int, count: int, **options) -> str:
    return " ".join(words(seed, count, **options))


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_small_df(spark, rows, "doc_id bigint, text string")


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add literal columns set to their own names, to test for collisions with an operator's internal columns."""
    return df.selectExpr("*", *[f"'{name}' AS `{name}`" for name in names])


def least_reachable(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}
