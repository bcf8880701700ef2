from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from riskloom.plans.marts import mart_account_summary
from riskloom.plans.snapshot import portfolio_build
from riskloom.plans.warehouse import WarehouseTable, warehouse_build
from riskloom.quality.validation import portfolio_validation
from riskloom.sources.schemas import SchemaError
from riskloom.sources.sinks import RunPartitionedTable
from tests.builders import (
    DECEMBER,
    NOVEMBER,
    OCTOBER,
    make_account,
    deposit,
    feed,
    loan,
)
from tests.compare import assert_matches_statement


def list_data_files(directory, pattern):
    return set(Path(directory).glob(f"{pattern}/*.parquet"))


def test_only_new_runs_and_runs_with_late_rows_are_rebuilt(spark, inputs, output_dir):
    inputs.add(retail_loans=[loan(1), loan(1, NOVEMBER)], retail_deposits=[deposit(2)])
    warehouse_build(spark, inputs.path, output_dir)
    october_files = list_data_files(output_dir, f"**/*={OCTOBER}")

    inputs.add(
        retail_loans=[loan(1, DECEMBER)],
        simulated_parameters=[feed(1, NOVEMBER, collateral_pct=0.5)],
    )
    assert_matches_statement(
        warehouse_build(spark, inputs.path, output_dir), "warehouse_build", inputs.path
    )
    assert_matches_statement(
        WarehouseTable(spark, output_dir, "master_accounts").read(),
        "master_accounts",
        inputs.path,
    )
    assert list_data_files(output_dir, f"**/*={OCTOBER}") == october_files != set()

    all_files = list_data_files(output_dir, "**")
    warehouse_build(spark, inputs.path, output_dir)
    assert list_data_files(output_dir, "**") == all_files


def test_build_resumes_after_interrupted_write(spark, inputs, output_dir, monkeypatch):
    inputs.add(retail_loans=[loan(1), loan(2)])
    original_write = RunPartitionedTable.write

    def interrupt_master_accounts_write(table, df, *args, **kwargs):
        if table.path.endswith("master_accounts"):
            original_write(table, df.limit(1))
            raise InterruptedError
        original_write(table, df, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(RunPartitionedTable, "write", interrupt_master_accounts_write)
        warehouse_build(spark, inputs.path, output_dir)
    assert WarehouseTable(spark, output_dir, "master_accounts").read().isEmpty()

    staging_files = list_data_files(output_dir, "staging/**")
    assert_matches_statement(
        warehouse_build(spark, inputs.path, output_dir), "warehouse_build", inputs.path
    )
    assert list_data_files(output_dir, "staging/**") == staging_files


def test_select_builds_upstream_dependencies(spark, inputs, output_dir):
    inputs.add(retail_loans=[loan(1), loan(1, NOVEMBER)])
    totals_df = warehouse_build(
        spark, inputs.path, output_dir, select=["mart_capital_summary"], runs=[NOVEMBER]
    )
    assert {(row.table_name, row.run_timestamp) for row in totals_df.collect()} == {
        (name, NOVEMBER)
        for name in ("stg_retail_loans", "master_accounts", "mart_capital_summary")
    }
    with pytest.raises(ValueError, match="mart_unknown"):
        warehouse_build(spark, inputs.path, output_dir, select=["mart_unknown"])


def test_sources_are_checked_against_their_declared_types(spark, inputs, output_dir):
    inputs.reshape(
        "fees_costs",
        lambda table: table.set_column(
            3, "fees_charged", table["fees_charged"].cast(pa.string())
        ),
    )
    with pytest.raises(SchemaError, match="fees_charged is string"):
        warehouse_build(spark, inputs.path, output_dir)


@pytest.mark.parametrize(
    "job", [warehouse_build, portfolio_build, portfolio_validation]
)
def test_missing_column_raises_schema_error_before_writing(
    spark, inputs, output_dir, job
):
    inputs.reshape("business_loans", lambda table: table.drop_columns("market_value"))
    with pytest.raises(
        SchemaError, match="business_loans lacks required columns: market_value"
    ):
        job(spark, inputs.path, output_dir)
    assert not Path(output_dir).exists()


def test_mart_refresh_overwrites_only_selected_runs(spark, inputs, output_dir):
    mart_account_summary(
        spark, inputs.add(retail_loans=[loan(1), loan(1, NOVEMBER)]).path, output_dir
    )
    inputs.add(retail_loans=[loan(2), loan(2, NOVEMBER)])
    mart_df = mart_account_summary(spark, inputs.path, output_dir, runs=[NOVEMBER])
    keys = sorted((row.run_timestamp, row.account_id) for row in mart_df.collect())
    assert keys == [(OCTOBER, 1), (NOVEMBER, 1), (NOVEMBER, 2)]


def test_snapshot_options_and_quarantine(spark, inputs, output_dir):
    high_lvr_loan = make_account(
        "business_loans", 2, market_value=50_000.0, arrears_days=5
    )
    inputs.add(retail_loans=[loan(1)], business_loans=[high_lvr_loan])

    def read_account_ids(table_name):
        return sorted(
            row.account_id
            for row in spark.read.parquet(f"{output_dir}/{table_name}").collect()
        )

    uncapped_df = portfolio_build(
        spark, inputs.path, output_dir, loss_mode="past_due", cap_business_lvr=False
    )
    lvr_and_has_loss = [
        (row.lvr, row.expected_credit_loss > 0)
        for row in uncapped_df.orderBy("account_id").collect()
    ]
    assert lvr_and_has_loss == [(0.5, False), (2.0, True)]
    assert (read_account_ids("snapshot"), read_account_ids("quarantine")) == ([1], [2])
    report = spark.read.json(f"{output_dir}/build_report").collect()
    counts = {row.account_type: (row.records, row.quarantined) for row in report}
    assert counts == {"Retail Loan": (1, 0), "Business Loan": (1, 1)}
    assert {row.account_type: row.fields for row in report} == {
        "Retail Loan": 37,
        "Business Loan": 34,
    }

    portfolio_build(spark, inputs.path, output_dir)
    assert (read_account_ids("snapshot"), read_account_ids("quarantine")) == (
        [1, 2],
        [],
    )


def test_snapshot_preserves_source_provided_column(spark, inputs):
    inputs.add(
        retail_loans=[loan(1)], business_loans=[make_account("business_loans", 2)]
    )
    inputs.reshape(
        "retail_loans",
        lambda table: table.append_column(
            "pd", pa.array([0.5] * len(table), pa.float64())
        ),
    )
    supplied, computed = (
        portfolio_build(spark, inputs.path).orderBy("account_id").collect()
    )
    assert (supplied.pd, supplied.expected_credit_loss) == pytest.approx(
        (0.5, 0.5 * 0.235 * 6_000)
    )
    assert computed.pd == pytest.approx(0.2)


def test_validation_reports_one_violation_per_account_and_rule(
    spark, inputs, output_dir
):
    inputs.add(
        business_loans=[
            make_account("business_loans", i, market_value=value)
            for i, value in enumerate([125e3, 100e3, 50e3])
        ]
    )

    def read_violations():
        return sorted(
            (row.account_id, row.rule_name)
            for row in spark.read.parquet(f"{output_dir}/violations").collect()
        )

    portfolio_validation(spark, inputs.path, output_dir)
    assert read_violations() == [
        (1, "business_lvr_gt_80"),
        (2, "business_lvr_gt_80"),
        (2, "lvr_out_of_bounds"),
    ]
    portfolio_validation(spark, inputs.path, output_dir, allow_high_business_lvr=True)
    assert read_violations() == [(2, "lvr_out_of_bounds")]


def test_tables_use_zstd_and_totals_are_not_shuffled_by_customer(
    spark, inputs, output_dir, capsys
):
    totals_df = warehouse_build(
        spark,
        inputs.add(retail_loans=[loan(1), loan(2, customer_id=1)]).path,
        output_dir,
    )
    footers = [pq.read_metadata(file) for file in list_data_files(output_dir, "**")]
    assert len(footers) >= 5 and {
        footer.row_group(0).column(0).compression for footer in footers
    } == {"ZSTD"}
    totals_df.explain()
    plan = capsys.readouterr().out.splitlines()
    customer_aggs = [
        line
        for line in plan
        if "Aggregate" in line and "customer_id" in line.split("functions=")[0]
    ]
    assert customer_aggs and all("functions=[]" in line for line in customer_aggs)
    assert_matches_statement(totals_df, "warehouse_build", inputs.path)
