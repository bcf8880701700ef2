"""Tests that the models' task count scales with input size, keeping rows per task bounded."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name
from riskloom.session import PARTITION_ROWS_SETTING, get_session_for_row_count
from tests.builders import feed
from tests.settings import settings

PARTITIONS = "spark.sql.shuffle.partitions"
INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
SMALL_TASK_SETTINGS = {
    PARTITION_ROWS_SETTING: "50",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def max_rows_per_task(df):
    """Return the maximum rows written by any task, counted per file because each task writes its own file."""
    return df.groupBy(input_file_name()).count().agg(F.max("count")).first()[0]


def test_session_for_row_count_only_increases_partition_counts(spark):
    with settings(
        spark,
        SMALL_TASK_SETTINGS
        | {"spark.sql.session.timeZone": "Australia/Sydney", INITIAL_PARTITIONS: "6"},
    ):
        original_conf = spark.conf.getAll
        assert (
            get_session_for_row_count(spark, 0) is spark
            and get_session_for_row_count(spark, 200) is spark
        )
        assert get_session_for_row_count(spark, 201).conf.getAll == original_conf | {
            PARTITIONS: "5"
        }
        assert get_session_for_row_count(spark, 5_000).conf.getAll == original_conf | {
            PARTITIONS: "100",
            INITIAL_PARTITIONS: "100",
        }
        assert spark.conf.getAll == original_conf
