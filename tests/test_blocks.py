"""Tests for block-based training, which replaces MLlib's caching on large datasets."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from riskloom.models import blocks
from riskloom.models.preparation import encode_tree_features
from riskloom.session import create_small_df
from riskloom.sources.schemas import KEY
from riskloom.sources.scratch import ScratchTables
from tests.builders import OCTOBER, feed
from tests.settings import settings

BLOCK_MODE_SETTINGS = {blocks.CACHED_ROWS_SETTING: "10"}
FEATURES = ["credit_score", "lvr", "region"]
CATEGORIES = {"region": list("abcde")}


@pytest.fixture(scope="module")
def loans(spark):
    """Generate synthetic loans whose default flag and RAROC depend on three low-cardinality features plus noise."""
    rng, rows = np.random.default_rng(0), []
    for account_id in range(1_500):
        score = int(rng.integers(20))
        lvr = float(rng.integers(10)) / 10
        region = "abcde"[rng.integers(5)]
        raroc = 8 * (region in "bd") + 10 * lvr - score + float(rng.normal())
        rows.append(
            (
                OCTOBER,
                account_id,
                account_id // 2,
                True,
                score,
                lvr,
                region,
                raroc,
                int(raroc > 4),
            )
        )
    schema = """run_timestamp string, account_id bigint, customer_id bigint, is_loan boolean,
        credit_score int, lvr double, region string, raroc double, default_12m int"""
    return create_small_df(spark, rows, schema).coalesce(2)


@pytest.fixture
def three_senders(spark, loans, monkeypatch):
    """Force one input split per file, and fail any task that receives more than three partial sums for a measure."""
    original_map_in_arrow = type(loans).mapInArrow

    def patched_map_in_arrow(df, func, schema):
        def apply_with_fan_in_check(batches):
            batches = list(batches)
            measure_ids = [
                measure_id
                for batch in batches
                for measure_id in batch["number"].to_pylist()
            ]
            if any(measure_ids.count(measure_id) > 3 for measure_id in measure_ids):
                raise OverflowError(f"One task was sent the sums {measure_ids}")
            return func(iter(batches))

        return original_map_in_arrow(
            df, apply_with_fan_in_check if "number" in df.columns else func, schema
        )

    monkeypatch.setattr(type(loans), "mapInArrow", patched_map_in_arrow)
    monkeypatch.setattr(blocks, "_MAX_SENDERS", 3, raising=False)
    with settings(
        spark, BLOCK_MODE_SETTINGS | {"spark.sql.files.minPartitionNum": "1000"}
    ):
        yield


def make_training_examples(loans_df, label_col):
    return encode_tree_features(
        loans_df.withColumnRenamed(label_col, "label"),
        FEATURES,
        CATEGORIES,
        [*KEY, "label"],
    )


def collect_column_by_account(df, column):
    return np.array(
        [row[0] for row in df.orderBy("account_id").select(column).collect()]
    )


def test_large_input_is_packed_without_checkpointing_and_counts_each_row_once(
    spark, loans, monkeypatch
):
    monkeypatch.setattr(type(loans), "checkpoint", None)
    monkeypatch.setattr(blocks, "_BLOCK_BYTES", 3_000)
    monkeypatch.setattr(blocks, "_HELD_BYTES", 9_000)
    small_batch_settings = {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}
    with settings(spark, BLOCK_MODE_SETTINGS | small_batch_settings), ScratchTables(
        spark
    ) as scratch:
        packed = blocks.BlockTable.pack(
            scratch,
            make_training_examples(loans, "raroc"),
            np.array,
            [lit(1), col("account_id")],
        )
        assert packed.table.count() >= 15
        assert packed.sums([lambda block: block[1].sum(axis=1)])[0].tolist() == [
            1_500,
            sum(range(1_500)),
        ]


@pytest.mark.parametrize("measures", [1, 6])
def test_partial_sum_aggregation_limits_fan_in_per_task(
    spark, loans, three_senders, measures
):
    factors = range(1, measures + 1)
    measure_funcs = [
        lambda block, factor=factor: factor * block[1].sum(axis=1) for factor in factors
    ]
    examples_df = make_training_examples(loans.repartition(11), "raroc")
    with ScratchTables(spark) as scratch:
        packed = blocks.BlockTable.pack(
            scratch, examples_df, np.array, [lit(1), col("account_id")]
        )
        assert packed.table.rdd.getNumPartitions() == 11
        actual = packed.sums(measure_funcs, then=[np.ndarray.tolist] * measures)
    assert actual == [
        [factor * 1_500, factor * sum(range(1_500))] for factor in factors
    ]
