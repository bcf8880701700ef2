import random
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id, when

from riskloom.operators import skew
from riskloom.operators.ordering import (
    exact_quantile,
    number_rows,
    with_preceding_aggregates,
)
from riskloom.operators.peers import RankSpec, with_peer_measures
from riskloom.operators.skew import HotKeys, SkewedRows, lookup_join, adaptive_skew_join
from riskloom.session import create_small_df
from tests.compare import assert_same_rows, records
from tests.settings import settings

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which about half the rows have key 0 and most values are tied or null."""
    rng = random.Random(0)
    rows = [
        (i, rng.choice([0, i % 50]), rng.choice([None, 0.0, -0.0, 1.5, rng.random()]))
        for i in range(400)
    ]
    return create_small_df(spark, rows, "id bigint, key bigint, value double")


def test_detects_hot_keys_above_row_threshold(skewed):
    hot_keys = HotKeys.find(skewed, ["key"], max_rows=100)
    assert {row.key for row in skewed.filter(hot_keys.matches()).collect()} == {0}
    assert not HotKeys.find(skewed, ["key"], max_rows=400)


def test_salted_join_distributes_hot_key_and_preserves_rows(spark, skewed, tiny_groups):
    lookup_df = skewed.filter("key < 40").groupBy("key").count()
    with settings(spark, NO_BROADCAST):
        joined_df = HotKeys.find(skewed, ["key"], max_rows=100).salted_join(
            skewed, lookup_df, spread_by="id"
        )
        rows = records(joined_df.withColumn("task", spark_partition_id()))
    assert len({row["task"] for row in rows if row["key"] == 0}) == 4
    assert_same_rows(joined_df, skewed.join(lookup_df, "key", "left"))


def test_aqe_splits_skewed_join_with_aggregate(spark):
    df = spark.range(40_000, numPartitions=8).select(
        "id", when(col("id") % 10 > 0, 0).otherwise(col("id")).alias("key")
    )
    small_partition_settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(spark, NO_BROADCAST | small_partition_settings):
        joined_df = adaptive_skew_join(df, df.groupBy("key").count(), ["key"], "left")
        assert len(joined_df.collect()) == 40_000
        assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(("dense", "nulls_first"), [(False, True), (True, False)])
def test_peer_measures_for_hot_keys_match_window_results(
    skewed, tiny_groups, dense, nulls_first
):
    def compute_measures(hot_keys):
        rank_spec = RankSpec("place", "value", dense, nulls_first)
        return with_peer_measures(
            SkewedRows(skewed, hot_keys),
            ["key"],
            "id",
            {"total": (F.sum, "value"), "size": (count, "id")},
            rank_spec,
        )

    assert_same_rows(
        compute_measures(HotKeys.find(skewed, ["key"])),
        compute_measures(HotKeys(("key",))),
    )


def test_salting_still_applies_when_max_hot_keys_is_exceeded(
    spark, skewed, tiny_groups, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 2)
    hot_keys = HotKeys.find(skewed, ["key"], max_rows=3)
    lookup_df = skewed.filter("key < 40").groupBy("key").count()
    assert (
        skewed.groupBy("key", hot_keys.salt("id"))
        .count()
        .agg(F.max("count"))
        .first()[0]
        <= 3
    )
    assert_same_rows(
        hot_keys.salted_join(skewed, lookup_df, spread_by="id"),
        skewed.join(lookup_df, "key", "left"),
    )
    actual_df, expected_df = (
        with_peer_measures(
            SkewedRows(skewed, keys),
            ["key"],
            "id",
            {"size": (count, "id")},
            RankSpec("place", "value"),
        )
        for keys in (hot_keys, HotKeys(("key",)))
    )
    assert_same_rows(actual_df, expected_df)


@pytest.mark.parametrize(
    ("limit", "join"), [("100000", "BroadcastHashJoin"), ("100", "SortMergeJoin")]
)
def test_lookup_join_broadcasts_only_below_size_threshold(
    spark, skewed, capsys, limit, join
):
    with settings(spark, {skew.BROADCAST_SETTING: limit}):
        lookup_join(skewed, skewed.select("id"), ["id"]).explain()
    assert join in capsys.readouterr().out


def test_running_totals_continue_across_partitions(skewed, tiny_groups):
    result_df = with_preceding_aggregates(
        skewed, ["key"], ["id"], sums={"total": col("id")}, maxima={"last": col("id")}
    )
    rows = result_df.filter("key = 0").orderBy("id").collect()
    ids = [row.id for row in rows]
    assert [row.total for row in rows] == list(accumulate(ids, initial=0))[:-1]
    assert [row.last for row in rows] == [None, *ids[:-1]]


def test_rows_are_numbered_without_gaps(skewed, tiny_groups):
    numbered_df, row_count = number_rows(skewed, ["key", "id"], "position")
    assert row_count == 400
    assert [row.position for row in numbered_df.orderBy("key", "id").collect()] == list(
        range(1, 401)
    )


@pytest.mark.parametrize("share", [0.0, 0.5, 0.99, 1.0])
def test_exact_quantile_interpolates_like_numpy(skewed, tiny_groups, share):
    df = skewed.withColumn("nothing", lit(None).cast("double"))
    values = [row.value for row in df.collect() if row.value is not None]
    assert exact_quantile(df, ["value", "id", "nothing"], share) == {
        "value": pytest.approx(np.quantile(values, share)),
        "id": pytest.approx(399 * share),
        "nothing": None,
    }
