"""Tests for the physical plan properties that determine whether a job scales to a large cluster."""

import re

import pytest

from riskloom.plans.enrichment import portfolio_enrichment
from riskloom.plans.master import master_accounts
from riskloom.quality.history import account_changes
from riskloom.reports.book import stage_migration
from riskloom.reports.capital import capital_scenarios
from riskloom.reports.customers import customer_totals
from riskloom.reports.loans import loan_ecl, loan_raroc
from riskloom.session import DEFAULT_SPARK_SETTINGS
from riskloom.sources.load import parse_lines
from riskloom.sources.schemas import TREASURY_FEED
from riskloom.sources.tables import InputTables
from tests.builders import OCTOBER
from tests.settings import SMALL_GROUP_SETTINGS, settings


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df, mode="simple"):
        df.explain(mode=mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        (loan_ecl, 2),
        (loan_raroc, 4),
        (master_accounts, 6),
        (capital_scenarios, 3),
        (stage_migration, 3),
    ],
)
def test_each_input_is_shuffled_once_and_no_feed_is_broadcast(
    spark, small_dir, plan_of, job, shuffles
):
    plan = plan_of(job(spark, small_dir))
    assert plan.count("Exchange") == plan.count("Exchange hashpartitioning") == shuffles
    assert not re.search("Cartesian|NestedLoop|Python", plan)


def test_partial_deduplication_runs_before_shuffle(spark, small_dir, plan_of):
    assert (
        len(
            re.findall(
                r"Exchange.*\n.*WindowGroupLimit.*Partial",
                plan_of(master_accounts(spark, small_dir)),
            )
        )
        == 5
    )


def test_scans_prune_unused_columns(spark, small_dir, plan_of):
    schemas = re.findall(
        r"ReadSchema: (.*)", plan_of(loan_ecl(spark, small_dir), "formatted")
    )
    assert (
        "struct<account_id:bigint,run_timestamp:string,collateral_pct:double>"
        in schemas
    )
    assert len(schemas) == 3 and "full_name" not in "".join(schemas)


def test_run_filter_is_pushed_down_to_every_scan(spark, small_dir, plan_of):
    plan = plan_of(
        InputTables(spark, small_dir, runs=[OCTOBER]).accounts(TREASURY_FEED),
        "formatted",
    )
    assert plan.count(f"EqualTo(run_timestamp,{OCTOBER})") == 5


def test_parse_lines_joins_headers_without_shuffle(spark, small_dir, plan_of):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Exchange hash" not in plan_of(
            parse_lines(InputTables(spark, small_dir).read("baseline_lines"))
        )


def test_account_changes_shuffles_once(spark, small_dir, plan_of):
    assert plan_of(account_changes(spark, small_dir)).count("Exchange hash") == 1


def test_customer_totals_filters_account_scans_to_hot_keys(spark, small_dir, plan_of):
    with settings(spark, SMALL_GROUP_SETTINGS):
        plan = plan_of(customer_totals(spark, small_dir))
    scan_parents = re.findall(r"(.*)\n.*FileScan parquet \[[^\]]*customer_id", plan)
    assert (
        sorted("Filter" in parent and "xxhash64" in parent for parent in scan_parents)
        == [False] * 4 + [True] * 4
    )


def test_job_does_not_modify_session_config(spark, small_dir):
    session = spark.newSession()
    for key in filter(session.conf.isModifiable, DEFAULT_SPARK_SETTINGS):
        session.conf.unset(key)
    original_conf = session.conf.getAll
    loan_ecl(session, small_dir).collect()
    assert session.conf.getAll == original_conf


def test_enrichment_uses_four_projections_within_jit_limit_regardless_of_config(
    spark, awkward_dir, plan_of
):
    with settings(
        spark,
        {
            "spark.sql.codegen.hugeMethodLimit": "65535",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        enriched_df = portfolio_enrichment(spark, awkward_dir)
        plan = plan_of(enriched_df)
        generated_code = plan_of(enriched_df, "codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code))) <= 8_000
    )
    assert plan.partition("Window")[0].count("Project") == 4
    assert (
        "lvr monthly_rate monthly_repayment interest_accrued lgd exposure_at_default"
        in " ".join(enriched_df.columns)
    )
