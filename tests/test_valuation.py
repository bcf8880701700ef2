"""Tests for valuation formulas against hand-calculated values, and for capital report options."""

import pyarrow as pa
import pytest

from riskloom.plans.enrichment import portfolio_enrichment
from riskloom.plans.master import master_accounts
from riskloom.reports.capital import Scenario, capital_position, rwa_breakdown
from riskloom.session import create_small_df
from riskloom.statements import load_statement
from tests.builders import deposit, feed, loan
from tests.compare import assert_same_rows, run_query, records


@pytest.fixture
def two_accounts(inputs):
    """Create a deposit and a 100,000 loan at 6% on a 200,000 home, settled a year ago with a year to maturity."""
    return inputs.add(
        retail_loans=[loan(1, arrears_days=75, arrears_amount=2_000.0, currency="USD")],
        retail_deposits=[deposit(2, customer_id=1)],
        simulated_parameters=[feed(1, collateral_pct=0.5, advance_pct=0.01)],
        ftp_inputs=[feed(1, base_rate=3.0, addon_rate=1.0, liquidity_rate=0.3)],
        stress_inputs=[feed(1, stress_score=0.8, macro_volatility_index=0.6)],
        fees_costs=[
            feed(1, fees_charged=100.0, funding_cost=1_000.0, operational_cost=None)
        ],
    ).path


def assert_values(row, **expected):
    assert {name: row[name] for name in expected} == pytest.approx(expected)


def test_warehouse_formulas(spark, two_accounts):
    loan_row, deposit_row = records(
        master_accounts(spark, two_accounts).orderBy("account_id")
    )
    assert len(loan_row) == 158
    assert_values(
        loan_row,
        term=12,
        monthly_repayment=8_606.64297,
        interest_accrued=6_000,
        exposure_at_default=6_000,
    )
    assert_values(
        loan_row,
        pd=0.2,
        lgd=0.237,
        expected_credit_loss=284.4,
        stage3_ecl=284.4,
        impaired_flag="Y",
    )
    assert_values(
        loan_row,
        risk_weight=0.75,
        total_rwa=83_997,
        capital_charge=6_719.76,
        basel_expected_loss=240,
    )
    assert_values(
        loan_row,
        stress_loss_estimate=0.37 * 0.337 * 6_000,
        fx_shock_impact=600,
        stress_scenario_flag="Severe",
    )
    assert_values(
        loan_row,
        raroc=None,
        credit_exposure_amount=None,
        total_customer_exposure=100_000,
        cross_sell_flag="N",
    )
    assert_values(
        deposit_row,
        interest_accrued=-60,
        exposure_at_default=0,
        lgd=0.16,
        total_rwa=None,
        liquidity_bucket="Long",
    )


def test_snapshot_formulas_fill_missing_values(spark, two_accounts):
    loan_row, deposit_row = records(
        portfolio_enrichment(spark, two_accounts).orderBy("account_id")
    )
    assert_values(
        loan_row,
        monthly_rate=1.06 ** (1 / 12) - 1,
        raroc=(6_100 - 1_284.4) / 6_719.76,
        credit_exposure_amount=0,
    )
    assert_values(
        loan_row,
        stress_adjusted_pd=0.27,
        stress_adjusted_lgd=0.317,
        stress_loss_estimate=0.37 * 0.337 * 6_000,
    )
    assert_values(
        loan_row,
        impaired_flag="N",
        customer_risk_segment="Medium",
        vintage=2023,
        on_balance_exposure_amt=56_000,
    )
    assert_values(
        loan_row,
        total_group_exposure=202_000,
        cross_sell_flag="Y",
        term_liquidity_premium=0.01,
    )
    assert_values(
        deposit_row,
        interest_accrued=0,
        lvr_band=None,
        exposure_class="N/A",
        counterparty_class="Deposit",
        raroc=None,
    )


def test_supplied_rating_overrides_score_based_grade(spark, inputs):
    inputs.add(retail_loans=[loan(1)], retail_deposits=[deposit(2)])
    inputs.reshape(
        "retail_loans",
        lambda table: table.append_column(
            "rating", pa.array([15] * len(table), pa.int32())
        ),
    )
    graded_df = portfolio_enrichment(spark, inputs.path).select(
        "account_id", "risk_grade", "risk_class"
    )
    assert sorted(map(tuple, graded_df.collect())) == [(1, 15, "High"), (2, 6, "Low")]


def test_enrichment_matches_standalone_jobs_using_same_formulas(spark, awkward_dir):
    enriched_rows = records(portfolio_enrichment(spark, awkward_dir))
    loan_rows = [row for row in enriched_rows if row["type_of_account"] == "Loan"]
    job_names = [
        "portfolio_build",
        "customer_relationships",
        "next_balance_projection",
        "withdrawal_risk_flags",
    ]
    for name, rows in {
        **dict.fromkeys(job_names, enriched_rows),
        "loan_affordability": loan_rows,
    }.items():
        expected = run_query(
            awkward_dir,
            f"select columns(lambda name: name <> 'is_valid') from ({load_statement(name)})",
        )
        assert_same_rows(
            [{column: row[column] for column in expected[0]} for row in rows], expected
        )


def test_capital_reports_accept_scenarios_and_use_defaults_for_invalid_inputs(spark):
    rows = [
        ("r", "100", "1.0", "QLD"),
        ("r", "200", "n/a", None),
        ("r", "lots", "1.0", None),
        ("r", "-5", None, None),
    ]
    accounts_df = create_small_df(
        spark,
        rows,
        "run_timestamp string, exposure_at_default string, risk_weight string, geographic_region string",
    )
    severe_scenario = Scenario(
        "Severe",
        cet1=30,
        additional_tier1=10,
        tier2=20,
        systemic_buffer=0.01,
        stress_add_on=0.5,
    )
    (position,) = records(capital_position(accounts_df, [severe_scenario]))
    assert_values(
        position,
        total_rwa=300,
        required_ratio=0.115,
        required_capital=34.5,
        cet1_ratio=0.1,
        leverage_ratio=None,
    )
    breakdown_df = (
        rwa_breakdown(accounts_df)
        .orderBy("rwa_rank")
        .select("dimension", "group_value", "rwa_total")
    )
    assert list(map(tuple, breakdown_df.collect())) == [
        ("geographic_region", "QLD", 100),
        ("geographic_region", None, 100),
    ]
