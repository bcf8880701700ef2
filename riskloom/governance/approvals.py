"""Current baselines and approval history, derived from the ledger of review decisions."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count, explode, lit, struct, when
from pyspark.sql.functions import col

from riskloom.functions.labels import first_match
from riskloom.functions.numeric import fill_null
from riskloom.operators.ordering import with_preceding_aggregates
from riskloom.operators.skew import HotKeys, adaptive_skew_join
from riskloom.sources.tables import InputTables, union_by_name

APPROVED = "APPROVED"
ARTIFACTS = ("code", "data", "docs")
# Order by approval time first, so an older run that is approved later takes precedence.
_APPROVAL_ORDER = ["approved_at", "run_id", "artifact_hash", "approved_by"]


@dataclass(frozen=True)
class SignOff:
    """The approver and timestamp of an approval."""

    approved_by: str
    approved_at: datetime = field(default_factory=lambda: datetime.now(UTC))

    def columns(self) -> dict[str, Column]:
        return {
            "status": lit(APPROVED),
            "approved_at": lit(self.approved_at),
            "approved_by": lit(self.approved_by),
        }


# Default sign-off when the caller provides none. The fixed timestamp keeps results reproducible.
RELEASE_DESK = SignOff("release_desk", datetime(2025, 3, 1, tzinfo=UTC))


def get_granted_approvals(tables: InputTables) -> DataFrame:
    """Return the decisions with status ``APPROVED``. A later rejection does not revoke an approval."""
    return tables.read("approvals").filter(col("status") == APPROVED).drop("status")


def get_workspace_runs(tables: InputTables) -> DataFrame:
    """Return one row per workspace with its latest ``run_id`` and two columns per artifact.

    ``<artifact>_baseline`` is the most recently approved prior run, and ``<artifact>_approved`` indicates
    whether the latest run is already approved.
    """
    latest_runs = (
        tables.read("workspace_files")
        .groupBy("workspace_id")
        .agg(F.max("run_id").alias("newest_run"))
    )
    approvals = adaptive_skew_join(
        get_granted_approvals(tables), latest_runs, ["workspace_id"]
    )
    agg_exprs = []
    for artifact in ARTIFACTS:
        matches_artifact = col("artifact") == artifact
        prior_approval = when(
            matches_artifact & (col("run_id") < col("newest_run")),
            struct("approved_at", "run_id"),
        )
        is_approved = bool_or(matches_artifact & (col("run_id") == col("newest_run")))
        agg_exprs += [
            F.max(prior_approval)["run_id"].alias(f"{artifact}_baseline"),
            fill_null(is_approved, False).alias(f"{artifact}_approved"),
        ]
    # Use a union to keep workspaces with no approvals; Spark could not split the skewed side of an outer join.
    workspaces = (
        union_by_name([approvals, latest_runs])
        .groupBy("workspace_id", "newest_run")
        .agg(*agg_exprs)
    )
    return workspaces.withColumnRenamed("newest_run", "run_id")


def latest_approved_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current baseline and approval count for each workspace and artifact type."""
    latest = (
        get_granted_approvals(InputTables(spark, data_dir))
        .distinct()
        .groupBy("workspace_id", "artifact")
        .agg(
            F.max(struct(_APPROVAL_ORDER)).alias("latest"),
            count("*").alias("approval_count"),
        )
    )
    approval_cols = [
        f"latest.{name}"
        for name in ("run_id", "artifact_hash", "approved_at", "approved_by")
    ]
    return latest.select("workspace_id", "artifact", *approval_cols, "approval_count")


def audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each approval with the baseline it replaced and the documentation version published at the time."""
    approvals = get_granted_approvals(InputTables(spark, data_dir))
    hot_keys = HotKeys.find(approvals, ["workspace_id"])

    # A docs approval also emits a publication event, which sorts before all approvals with the same timestamp.
    approval_flags = when(col("artifact") == "docs", lit([False, True])).otherwise(
        lit([True])
    )
    timeline = with_preceding_aggregates(
        approvals.distinct().withColumn("is_approval", explode(approval_flags)),
        ["workspace_id"],
        ["approved_at", "is_approval", *_APPROVAL_ORDER[1:]],
        maxima={
            "published": when(~col("is_approval"), struct("approved_at", "run_id"))
        },
        hot=hot_keys,
    )
    numbered_approvals = with_preceding_aggregates(
        timeline.filter("is_approval"),
        ["workspace_id", "artifact"],
        _APPROVAL_ORDER,
        sums={"earlier": lit(1)},
        maxima={"baseline": struct(_APPROVAL_ORDER)},
        hot=hot_keys,
    )
    same_hash = col("artifact_hash") == col("baseline.artifact_hash")
    drift = first_match(
        [
            (col("earlier") == 0, "bootstrap"),
            (same_hash, "unchanged"),
            (~same_hash, "changed"),
        ],
        "unknown",
    )
    return numbered_approvals.select(
        "workspace_id",
        "artifact",
        (col("earlier") + 1).alias("seq"),
        "run_id",
        "approved_at",
        "approved_by",
        col("artifact_hash").alias("approved_hash"),
        col("baseline.run_id").alias("baseline_run_id"),
        col("baseline.artifact_hash").alias("baseline_hash"),
        drift.alias("drift_status"),
        col("published.run_id").alias("published_docs_run_id"),
    )
