import json

import pytest

from riskloom.cli import EXIT_BAD_INPUT, EXIT_CHECK_FAILED, build_parser, main
from tests.builders import make_account, snapshot


def test_failed_check_sets_exit_code_and_prints_results(
    spark, inputs, output_dir, capsys
):
    inputs.add(
        business_loans=[make_account("business_loans", 1, market_value=110_000.0)]
    )
    command = ["portfolio_validation", inputs.path, "--output-dir", output_dir]
    assert main(command) == EXIT_CHECK_FAILED
    assert "business_lvr_gt_80" in capsys.readouterr().out
    assert main([*command, "--allow-high-business-lvr"]) == 0
    inputs.reshape("business_loans", lambda table: table.drop_columns("credit_score"))
    assert main(command) == EXIT_BAD_INPUT


def test_code_approval_requires_approve_flag(spark, inputs, tmp_path):
    inputs.add(workspace_files=snapshot(1, "r1", {"models/mart/m.sql": "select 1"}))
    command = [
        "code_approval",
        inputs.path,
        "--output-dir",
        str(tmp_path),
        "--approver",
        "desk",
    ]
    assert main(command) == 0 and not (tmp_path / "code_baselines").exists()
    assert main([*command, "--approve"]) == 0
    assert (
        spark.read.parquet(str(tmp_path / "code_baselines")).first().approved_by
        == "desk"
    )


def test_loads_scenario_file_and_saves_results(spark, small_dir, tmp_path, output_dir):
    scenario_file = tmp_path / "scenarios.json"
    scenario_file.write_text(json.dumps([{"name": "Severe", "stress_add_on": 0.4}]))
    assert (
        main(
            [
                "capital_scenarios",
                small_dir,
                "--scenario-file",
                str(scenario_file),
                "--save",
                output_dir,
            ]
        )
        == 0
    )
    assert {row.scenario for row in spark.read.parquet(output_dir).collect()} == {
        "Severe"
    }


def test_jobs_that_write_require_output_dir():
    parser = build_parser()
    assert "warehouse_build" in parser.format_help()
    with pytest.raises(SystemExit):
        parser.parse_args(["warehouse_build", "inputs"])
