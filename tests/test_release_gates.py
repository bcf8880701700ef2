import hashlib
import json
from pathlib import Path

import pytest

from riskloom.governance import catalog, code, gates
from riskloom.governance.approvals import RELEASE_DESK, SignOff
from riskloom.governance.docs import (
    DOCUMENT_PATHS,
    approve_docs,
    docs_drift_check,
    docs_entry_changes,
)
from riskloom.sources.schemas import ACCOUNT_TABLES, SCHEMAS
from riskloom.sources.sinks import UpsertTable
from riskloom.sources.tables import InputTables
from riskloom.statements import load_statement
from tests.builders import (
    NOVEMBER,
    OCTOBER,
    make_account,
    make_csv_lines,
    make_approval,
    loan,
    snapshot,
)
from tests.compare import assert_same_rows, run_query, records

MODEL = "models/mart/m.sql"


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def make_documented_model_files(sql, **descriptions):
    nodes = {
        name: {"name": name, "description": text, "stats": sql}
        for name, text in descriptions.items()
    }
    return {
        MODEL: sql,
        "target/catalog.json": json.dumps({"nodes": nodes}),
        "target/semantic_manifest.json": "{}",
    }


@pytest.fixture
def workspaces(inputs):
    """Create workspaces 1-6, one per r2 scenario: suppressed, unreadable, bootstrap, drift, stable and no models."""
    r1_files = make_documented_model_files(
        "select 1", kept="same", edited="old", gone="old"
    )
    r2_files = make_documented_model_files(
        "select 2", kept="same", edited="new", fresh="new"
    )
    r2_by_workspace = {
        1: r2_files | {MODEL: "select 1"},
        2: r2_files | {"target/catalog.json": '{"nodes": {'},
        3: r2_files,
        4: r2_files,
        5: make_documented_model_files(
            "select 2", gone="old", edited="old", kept="same"
        ),
    }
    file_rows = [
        row
        for workspace_id, files in r2_by_workspace.items()
        for row in snapshot(workspace_id, "r1", r1_files)
        + snapshot(workspace_id, "r2", files)
    ]
    approvals = [
        make_approval(workspace_id, artifact, "r1")
        for workspace_id in (1, 2, 4, 5)
        for artifact in ("code", "docs")
    ]
    return inputs.add(
        workspace_files=file_rows + snapshot(6, "r2", {"notes.md": ""}),
        approvals=approvals * 2,
    )


def test_hashes_use_canonical_json():
    columns = {
        "z": {"description": " "},
        "y": {},
        "b": {"description": "é\n📈/", "type": "TEXT"},
        "a": {"description": "  "},
    }
    catalog_json = json.dumps(
        {"metadata": 1, "sources": {"id": {"columns": columns, "name": "n"}}},
        ensure_ascii=False,
        indent=2,
    )
    canonical_entry = (
        r'{"columns":{"a":{"description":"  ","name":"a"},"b":{"description":"\u00e9\n\ud83d\udcc8/","name":"b"}},'
        '"description":null,"name":"n"}'
    )
    assert catalog.entry_hashes(catalog_json) == [
        {"section": "sources", "entry_id": "id", "hash": sha256(canonical_entry)}
    ]
    assert catalog.documentation_hash(
        catalog_json, '{"metrics": [{"b": 1, "a": null}], "other": 2}'
    ) == sha256(
        f'{{"catalog":{{"nodes":{{}},"sources":{{"id":{canonical_entry}}}}},'
        '"semantic":{"dimensions":{},"entities":{},"measures":{},"metrics":[{"a":null,"b":1}]}}'
    )


# Deliberately malformed catalog files.
@pytest.mark.parametrize(
    "text",
    [
        None,
        "",
        "[]",
        '{"nodes": []}',
        '{"nodes": {"a": 1}}',
        '{"nodes": {"a": {"columns": []}}}',
        '{"x": NaN}',
    ],
)
def test_malformed_catalog_has_no_hash(text):
    assert (catalog.documentation_hash(text, "{}"), catalog.entry_hashes(text)) == (
        None,
        [],
    )


def test_docs_statuses(spark, workspaces, output_dir):
    rows = (
        docs_drift_check(spark, workspaces.path, output_dir)
        .orderBy("workspace_id")
        .collect()
    )
    assert [(row.status, row.has_drift, row.baseline_run_id) for row in rows] == [
        ("suppressed", False, "r1"),
        ("unreadable", True, "r1"),
        ("bootstrap", True, None),
        ("drift", True, "r1"),
        ("stable", False, "r1"),
        ("suppressed", False, None),
    ]
    assert None is not rows[0].current_hash != rows[0].baseline_hash
    assert {
        row.run_id
        for row in spark.read.parquet(f"{output_dir}/latest_docs_check").collect()
    } == {"r2"}


def test_entry_changes(spark, workspaces):
    changes = {}
    for row in docs_entry_changes(spark, workspaces.path).collect():
        changes.setdefault(row.workspace_id, {})[row.entry_id] = row.change
    assert changes == {
        **dict.fromkeys(
            [1, 4], {"edited": "modified", "gone": "deleted", "fresh": "added"}
        ),
        2: dict.fromkeys(["kept", "edited", "gone"], "deleted"),
        3: dict.fromkeys(["kept", "edited", "fresh"], "added"),
    }


def test_docs_checks_match_python_reference_implementation(spark, medium_dir):
    files = {
        tuple(row.values())[:3]: row["file_content"]
        for row in run_query(medium_dir, "from workspace_files")
    }
    approvals = run_query(
        medium_dir,
        "from approvals where artifact = 'docs' and status = 'APPROVED' order by approved_at, run_id",
    )
    code_changes = run_query(
        medium_dir,
        f"from ({load_statement('code_drift_check')}) where change <> 'unchanged'",
    )
    expected_checks, expected_changes = [], []
    for latest_run in run_query(
        medium_dir,
        "select workspace_id, max(run_id) as run_id from workspace_files group by all",
    ):
        workspace_id, run_id = latest_run.values()
        prior_run_ids = [
            row["run_id"]
            for row in approvals
            if row["workspace_id"] == workspace_id and row["run_id"] < run_id
        ]
        latest_run["baseline_run_id"] = prior_run_ids[-1] if prior_run_ids else None
        doc_versions = [
            [
                files.get((workspace_id, doc_run_id, path))
                for path in DOCUMENT_PATHS.values()
            ]
            for doc_run_id in list(latest_run.values())[1:]
        ]
        current, baseline = (
            catalog.documentation_hash(*texts) for texts in doc_versions
        )
        status = (
            "unreadable"
            if not current
            else (
                "bootstrap"
                if not baseline
                else "drift" if current != baseline else "stable"
            )
        )
        status = (
            status
            if any(row["workspace_id"] == workspace_id for row in code_changes)
            else "suppressed"
        )
        has_drift = status not in ("suppressed", "stable")
        expected_checks.append(
            latest_run
            | {
                "current_hash": current,
                "baseline_hash": baseline,
                "status": status,
                "has_drift": has_drift,
            }
        )

        current, baseline = (
            {
                (e["section"], e["entry_id"]): e["hash"]
                for e in catalog.entry_hashes(texts[0])
            }
            for texts in doc_versions
        )
        for key in dict(current.items() ^ baseline.items()):
            change = (
                "added"
                if key not in baseline
                else "deleted" if key not in current else "modified"
            )
            hashes = {
                "current_hash": current.get(key),
                "baseline_hash": baseline.get(key),
            }
            expected_changes.append(
                latest_run
                | {"section": key[0], "entry_id": key[1], "change": change}
                | hashes
            )
    assert_same_rows(docs_drift_check(spark, medium_dir), expected_checks)
    assert_same_rows(docs_entry_changes(spark, medium_dir), expected_changes)


def test_docs_are_published_exactly_once_after_failure(
    spark, workspaces, output_dir, monkeypatch
):
    tables = InputTables(spark, workspaces.path)
    preview = records(approve_docs(tables, output_dir, RELEASE_DESK))
    assert not Path(output_dir).exists()
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(UpsertTable, "upsert")
        approve_docs(tables, output_dir, RELEASE_DESK, approve=True)

    index_df = approve_docs(tables, output_dir, RELEASE_DESK, approve=True)
    assert_same_rows(index_df, preview)
    assert {
        row.workspace_id: (
            row.published_run_id,
            row.newly_approved,
            bool(row.docs_hash),
            row.versions,
        )
        for row in index_df.collect()
    } == {
        **dict.fromkeys([1, 2, 5], ("r1", False, False, 1)),
        3: ("r2", True, True, 1),
        4: ("r2", True, True, 2),
    }
    assert sorted(
        row.workspace_id
        for row in spark.read.parquet(f"{output_dir}/docs_baselines").collect()
    ) == [3, 4]
    published_dir = Path(output_dir, "published_docs/workspace_id=4/run_id=r2")
    source_files = make_documented_model_files(
        "select 2", kept="same", edited="new", fresh="new"
    )
    assert {
        f"target/{file.name}": file.read_text() for file in published_dir.iterdir()
    } | {MODEL: "select 2"} == source_files


def test_code_drift_results_cover_all_workspaces_and_paginate_changes(
    spark, workspaces, output_dir, monkeypatch
):
    workspaces.add(
        workspace_files=snapshot(
            7, "r2", {f"models/mart/m{i}.sql": "" for i in range(40)}
        )
    )
    monkeypatch.setattr(code, "CHANGES_PER_PART", 10)
    code.code_drift_check(spark, workspaces.path, output_dir)
    results = spark.read.json(f"{output_dir}/code_drift").collect()
    assert [row.workspace_id for row in results if row.lacks_model_files] == [6]
    assert sorted(row.workspace_id for row in results) == [1, 2, 3, 4, 5, 6, 7, 7, 7, 7]
    assert sum(len(row.changes) for row in results if row.workspace_id == 7) == 40


def test_code_baseline_append_requires_approval_and_is_idempotent(
    spark, workspaces, output_dir
):
    tables = InputTables(spark, workspaces.path)
    assert {
        row.status
        for row in code.approve_code(tables, output_dir, RELEASE_DESK).collect()
    } == {"PENDING"}
    assert not Path(output_dir).exists()
    initial_approvals = records(
        code.approve_code(tables, output_dir, RELEASE_DESK, approve=True)
    )
    assert_same_rows(
        code.approve_code(tables, output_dir, SignOff("someone_else"), approve=True),
        initial_approvals,
    )
    older_run_df = code.approve_code(
        tables, output_dir, RELEASE_DESK, run_ids=["r1"], approve=True
    )
    assert [(row.workspace_id, row.run_id) for row in older_run_df.collect()] == [
        (3, "r1")
    ]
    assert spark.read.parquet(f"{output_dir}/code_baselines").count() == 6


def test_gates_block_and_resume_after_approval(spark, workspaces, output_dir):
    def run_gates():
        rows = (
            gates.governance_run(spark, workspaces.path, output_dir)
            .orderBy("gate_no")
            .collect()
        )
        return [
            " ".join(row.state for row in rows if row.workspace_id == workspace_id)
            for workspace_id in (1, 3, 4)
        ]

    def count_versions(check_name):
        return len(list(Path(output_dir, check_name).iterdir()))

    # The account tables have no baselines, which blocks the data gate of every workspace.
    assert run_gates() == ["passed waiting not_reached"] * 2 + [
        "waiting not_reached not_reached"
    ]
    workspaces.add(
        approvals=[
            make_approval(workspace_id, gate, "r2")
            for workspace_id in range(1, 7)
            for gate in ("code", "data")
        ]
    )
    assert (
        run_gates()
        == run_gates()
        == ["passed passed passed"] + ["passed passed waiting"] * 2
    )
    assert (
        count_versions("code_drift"),
        count_versions("data_drift"),
        count_versions("docs_drift"),
    ) == (2, 2, 3)

    audit_df = (
        spark.read.parquet(f"{output_dir}/gate_audit")
        .filter("workspace_id = 1")
        .orderBy("pass_no", "gate_no")
    )
    assert [(row.pass_no, row.gate) for row in audit_df.collect()] == [
        (1, "code"),
        (1, "data"),
        (1, "docs"),
        (2, "data"),
        (2, "docs"),
    ]
    requests_df = spark.read.json(f"{output_dir}/review_requests").filter(
        "workspace_id = 4"
    )
    assert sorted(row.gate for row in requests_df.collect()) == ["code", "docs"]


def test_passed_data_gate_is_reevaluated_for_new_data(spark, inputs, output_dir):
    def evaluate_data_gates():
        rows = (
            gates.governance_run(spark, inputs.path, output_dir)
            .filter("gate = 'data'")
            .collect()
        )
        return [(row.needs_review, row.state) for row in rows]

    for i, table in enumerate(ACCOUNT_TABLES):
        baseline = make_csv_lines(
            i, table, ",".join(SCHEMAS[table]), "," * (len(SCHEMAS[table]) - 1)
        )
        inputs.add(
            baseline_lines=baseline, **{table: [make_account(table, i, OCTOBER)]}
        )
    inputs.add(
        workspace_files=snapshot(1, "r1", make_documented_model_files("select 1"))
    )
    assert evaluate_data_gates() == [(False, "passed")]
    inputs.add(
        retail_loans=[loan(9, NOVEMBER)],
        workspace_files=snapshot(2, "r1", make_documented_model_files("select 1")),
    )
    assert evaluate_data_gates() == [(True, "waiting")] * 2
