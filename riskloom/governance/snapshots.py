"""Compare a workspace's latest file snapshot with its approved baseline."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, regexp_extract, when
from pyspark.sql.functions import col

from riskloom.functions.labels import first_match
from riskloom.operators.skew import adaptive_skew_join

_MODEL_PATH_PATTERN = r"\Amodels/(?:staging|mart)/([^/]*)\.sql\z"
COMPARISON_KEYS = ["workspace_id", "run_id", "baseline_run_id"]


def is_model_file() -> Column:
    # The prefix filter is redundant, but unlike the regex it can be pushed down to the Parquet scan.
    return col("file_path").startswith("models/") & col("file_path").rlike(
        _MODEL_PATH_PATTERN
    )


def model_name() -> Column:
    return regexp_extract("file_path", _MODEL_PATH_PATTERN, 1)


def get_comparison_runs(runs_df: DataFrame, artifact: str) -> DataFrame:
    """Select each workspace's current and baseline run IDs from the output of ``get_workspace_runs``."""
    return runs_df.select(
        "workspace_id", "run_id", col(f"{artifact}_baseline").alias("baseline_run_id")
    )


def select_compared_snapshots(
    snapshots_df: DataFrame, comparison_runs_df: DataFrame
) -> DataFrame:
    """Return the snapshot rows of the current and baseline runs, with an ``is_current`` flag."""
    snapshot_keys_df = comparison_runs_df.withColumn(
        "is_current", explode(lit([True, False]))
    ).withColumn(
        "snapshot",
        when(col("is_current"), col("run_id")).otherwise(col("baseline_run_id")),
    )
    return adaptive_skew_join(
        snapshots_df.withColumnRenamed("run_id", "snapshot"),
        snapshot_keys_df,
        ["workspace_id", "snapshot"],
    )


def current_and_baseline_hashes() -> list[Column]:
    return [
        F.max(when(col("is_current"), col("hash"))).alias("current_hash"),
        F.max(when(~col("is_current"), col("hash"))).alias("baseline_hash"),
    ]


def compare_hashes(hashes_df: DataFrame, item_keys: Sequence[str]) -> DataFrame:
    """Return one row per workspace and item with its current hash, baseline hash and ``change`` type."""
    current = col("current_hash")
    baseline = col("baseline_hash")
    change_rules = [
        (baseline.isNull(), "added"),
        (current.isNull(), "deleted"),
        (current != baseline, "modified"),
    ]
    hash_pairs_df = hashes_df.groupBy(
        "workspace_id", *item_keys, "run_id", "baseline_run_id"
    ).agg(*current_and_baseline_hashes())
    return hash_pairs_df.withColumn("change", first_match(change_rules, "unchanged"))
