from collections import defaultdict

from riskloom.governance.approvals import RELEASE_DESK
from riskloom.governance.data import attest_data, data_drift_check
from riskloom.quality.profiles import build_manifests
from riskloom.session import create_small_df
from riskloom.sources.schemas import ACCOUNT_TABLES, SCHEMAS
from riskloom.sources.tables import InputTables
from tests.builders import NOVEMBER, OCTOBER, make_account, make_csv_lines, loan
from tests.compare import run_query
from tests.test_extracts import split_baselines


def baseline(file_id, table, num_rows):
    return make_csv_lines(
        file_id,
        table,
        ",".join(SCHEMAS[table]),
        *[",".join("x" * len(SCHEMAS[table]))] * num_rows,
        "cut",
    )


def test_drift_check_returns_expected_verdict_per_drift_type(spark, inputs, output_dir):
    offset_fields = {
        "offset_flag": "N",
        "linked_deposit_account": "",
        "linked_deposit_balance": 0.0,
    }
    inputs.add(
        retail_loans=[
            loan(0, age=None),
            *[loan(i, NOVEMBER, **offset_fields) for i in range(21)],
        ],
        business_loans=[make_account("business_loans", 30, NOVEMBER, age=None)],
        business_deposits=[make_account("business_deposits", 40, NOVEMBER)] * 6,
        baseline_lines=baseline(1, "retail_loans", 20)
        + baseline(2, "business_loans", 1)
        + baseline(3, "business_deposits", 5),
    )
    checks = data_drift_check(spark, inputs.path, output_dir).collect()
    assert {
        row.table_name: (row.row_variance, row.nulls_introduced, row.verdict)
        for row in checks
    } == {
        "retail_loans": (0.05, [], "stable"),
        "business_loans": (0.0, ["AGE"], "alert"),
        "business_deposits": (0.2, [], "alert"),
        "retail_deposits": (0.0, [], "block"),
    }
    assert all(row.run_blocked for row in checks)
    report = spark.read.json(f"{output_dir}/data_drift").collect()
    assert [row.table_name for row in report if "no_baseline" in row.issues] == [
        "retail_deposits"
    ]
    assert len({row.manifest_hash for row in report}) == 1
    assert all(len(row.content_hash) == 64 and row.fields for row in report)


def test_drift_check_matches_python_reference(spark, medium_dir):
    baselines = defaultdict(list)
    for line, fields in split_baselines(medium_dir):
        baselines[line["table_name"]] += [fields] if fields else []
    checks = {
        row.table_name: row for row in data_drift_check(spark, medium_dir).collect()
    }
    for table in ACCOUNT_TABLES:
        rows = run_query(
            medium_dir,
            f"from {table} qualify run_timestamp = max(run_timestamp) over ()",
        )
        current_cols = {name.replace("_", "").upper(): name for name in rows[0]}
        baseline_cols = {name for fields in baselines[table] for name in fields}
        non_null_cols = {
            name
            for name in baseline_cols & set(current_cols)
            if all(fields.get(name) for fields in baselines[table])
        }
        check = checks[table]
        assert (check.baseline_rows, check.current_rows) == (
            len(baselines[table]),
            len(rows),
        )
        assert (check.fields_added, check.fields_removed) == (
            sorted(set(current_cols) - baseline_cols),
            sorted(baseline_cols - set(current_cols)),
        )
        assert check.nulls_introduced == sorted(
            name
            for name in non_null_cols
            if any(row[current_cols[name]] is None for row in rows)
        )


def test_content_hash_detects_changes_and_ignores_row_order(spark):
    first, second = ("a", None), ("b", "c")
    variants = {
        "original": [first, second],
        "reordered": [second, first],
        "empty for null": [("a", ""), second],
        "swapped in a row": [first, ("c", "b")],
        "swapped between rows": [("b", None), ("a", "c")],
        "moved boundary": [first, ("bc", "")],
        "dropped": [first],
        "twice": [first, second, second],
        "three times": [first, second, second, second],
    }
    tables = {
        name: create_small_df(spark, rows, "x string, y string").repartition(len(name))
        for name, rows in variants.items()
    }
    hashes = {
        row.table_name: row.content_hash
        for row in build_manifests(tables, per_run=False, hashed=True).collect()
    }
    assert hashes.pop("reordered") == hashes["original"]
    assert len(set(hashes.values())) == len(hashes)


def test_only_approved_and_changed_data_is_attested(
    spark, inputs, output_dir, tmp_path
):
    tables = InputTables(
        spark, inputs.add(retail_loans=[loan(1, full_name=""), loan(1, NOVEMBER)]).path
    )
    fingerprints = attest_data(tables, output_dir, RELEASE_DESK).collect()
    assert [
        (row.row_count, row.field_count, row.null_count) for row in fingerprints
    ] == [(1, 26, 3)] * 2
    assert len({row.manifest_hash for row in fingerprints}) == 2
    assert not (tmp_path / "outputs" / "data_attestations").exists()

    attest_data(tables, output_dir, RELEASE_DESK, approve=True)
    inputs.add(retail_loans=[loan(1, NOVEMBER)])
    attest_data(tables, output_dir, RELEASE_DESK, approve=True)
    attestations_df = spark.read.parquet(f"{output_dir}/data_attestations")
    assert sorted(row.run_timestamp for row in attestations_df.collect()) == [
        OCTOBER,
        NOVEMBER,
        NOVEMBER,
    ]
    assert spark.read.json(f"{output_dir}/manifests").count() == 2
