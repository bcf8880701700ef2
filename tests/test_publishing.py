"""Tests that mart releases and documentation archiving are atomic, idempotent and recover from failures."""

from pathlib import Path

import pytest

from riskloom.governance.archive import docs_archive
from riskloom.governance.release import run_release
from riskloom.plans.marts import MARTS
from riskloom.sources import files
from riskloom.sources.sinks import AppendOnlyTable
from riskloom.statements import load_statement
from tests.builders import (
    DECEMBER,
    NOVEMBER,
    OCTOBER,
    RERUN,
    make_approval,
    feed,
    loan,
    snapshot,
)
from tests.compare import assert_matches_statement, assert_same_rows, run_query


def add_loan_inputs(inputs, run, num_loans):
    parameters = [
        feed(account_id, run, collateral_pct=0.5) for account_id in range(num_loans)
    ]
    inputs.add(
        retail_loans=[loan(account_id, run) for account_id in range(num_loans)],
        simulated_parameters=parameters,
    )


def collect_decisions(release_df):
    return [tuple(row)[:6] for row in release_df.orderBy("run_timestamp").collect()]


def test_runs_are_released_sequentially_and_held_run_requires_approval(
    spark, inputs, output_dir, monkeypatch
):
    add_loan_inputs(inputs, OCTOBER, 10)
    original_move = files.move
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            files,
            "move",
            lambda *args: (
                1 / 0 if "mart=mart_customer" in args[2] else original_move(*args)
            ),
        )
        run_release(spark, inputs.path, output_dir)
    assert not list(Path(output_dir).glob("released/run_timestamp=*"))
    assert run_release(
        spark, inputs.path, output_dir
    ).first().total_ecl == pytest.approx(2_820)
    first_release_files = set(
        Path(output_dir).glob("released/run_timestamp=*/*/*.parquet")
    )

    for run, num_loans in ((NOVEMBER, 12), (RERUN, 5), (DECEMBER, 13)):
        add_loan_inputs(inputs, run, num_loans)
    assert collect_decisions(run_release(spark, inputs.path, output_dir)) == [
        (OCTOBER, None, [], True, False, 10),
        (NOVEMBER, OCTOBER, [], True, False, 12),
        (RERUN, NOVEMBER, ["retail_loans"], False, False, 0),
        (DECEMBER, NOVEMBER, [], True, True, 13),
    ]
    assert first_release_files < set(
        Path(output_dir).glob("released/run_timestamp=*/*/*.parquet")
    )
    for name in MARTS:
        mart_df = spark.read.load(
            f"{output_dir}/released/run*/mart={name}", basePath=f"{output_dir}/released"
        )
        expected = run_query(
            inputs.path,
            f"from ({load_statement(name)}) where run_timestamp <> '{RERUN}'",
        )
        assert_same_rows(mart_df.drop("mart"), expected)

    assert collect_decisions(
        run_release(spark, inputs.path, output_dir, [RERUN], reviewer="desk")
    )[2:] == [
        (RERUN, NOVEMBER, ["retail_loans"], True, True, 5),
        (DECEMBER, RERUN, ["retail_loans"], False, False, 0),
    ]
    ledger_rows = spark.read.json(f"{output_dir}/release_ledger").collect()
    assert len(ledger_rows) == 6 and [
        row.run_timestamp for row in ledger_rows if row.approved_by == "desk"
    ] == [RERUN]
    assert spark.read.json(f"{output_dir}/release_requests").count() == 2


def test_archive_preserves_file_names_and_bytes_and_verifies_integrity(
    spark, inputs, output_dir, monkeypatch
):
    expected_files = {
        "catalog.json": '{"cut": ',
        "_empty": "",
        "a b/ü%20.json.gz": "é\r\n\n",
    }
    ignored_files = dict.fromkeys(
        ["target/../x", "target//x", "target/x/", "target/./x", "Target/x", "target/"],
        "no",
    )
    generated_files = {
        f"target/{name}": content for name, content in expected_files.items()
    } | ignored_files
    approvals = [
        make_approval(1, "docs", run_id, hour)
        for hour, run_id in enumerate(["r2", "r1", "r1", "gone"])
    ]
    snapshots = [
        row
        for run_id in ("r1", "r2", "r3")
        for row in snapshot(1, run_id, generated_files)
    ]
    inputs.add(workspace_files=snapshots, approvals=approvals)

    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(AppendOnlyTable, "append")
        docs_archive(spark, inputs.path, output_dir)
    version_dir = Path(output_dir, "docs_archive/workspace_id=1/run_id=r1")
    (version_dir / "catalog.json").write_text("{")
    archived_df = docs_archive(spark, inputs.path, output_dir)
    assert_matches_statement(archived_df, "docs_archive", inputs.path)
    assert {(row.run_id, row.is_latest) for row in archived_df.collect()} == {
        ("r1", True),
        ("r2", False),
        ("gone", False),
    }
    written_files = filter(Path.is_file, version_dir.rglob("*"))
    assert {
        str(path.relative_to(version_dir)): path.read_bytes().decode()
        for path in written_files
    } == expected_files

    (version_dir / "catalog.json").write_text("tampered with")
    docs_archive(spark, inputs.path, output_dir)
    problems = spark.read.json(
        f"{output_dir}/archive_problems/batch=000000000001_*"
    ).collect()
    assert {(row.run_id, row.file_name, row.problem) for row in problems} == {
        ("gone", None, "no_files"),
        ("r1", "catalog.json", "differs"),
    }
