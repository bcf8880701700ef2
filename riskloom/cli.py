"""Command-line interface: ``python -m riskloom JOB DATA_DIR [options]``. Options map to a job's keyword parameters."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from dataclasses import fields
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from riskloom.governance.approvals import SignOff
from riskloom.governance.code import approve_code
from riskloom.governance.data import attest_data
from riskloom.governance.docs import approve_docs
from riskloom.jobs import Job, discover_jobs
from riskloom.models.early_warning import score_month
from riskloom.models.training import Training
from riskloom.reports import capital
from riskloom.session import create_session
from riskloom.sources.schemas import SchemaError
from riskloom.sources.tables import InputTables

log = logging.getLogger("riskloom")

EXIT_CHECK_FAILED = 1
EXIT_BAD_INPUT = 2

# A check exits with EXIT_CHECK_FAILED if any row of its result matches the condition.
FAILURE_CONDITIONS = {
    "portfolio_validation": "NOT passed",
    "data_drift_check": "run_blocked",
    "code_drift_check": "is_blocking",
    "governance_run": "state = 'waiting'",
}

_OPTION_TYPES = {
    "str": {},
    "int": {"type": int},
    "float": {"type": float},
    "bool": {"action": argparse.BooleanOptionalAction},
    "Sequence[str]": {"nargs": "+"},
}


def code_approval(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    approver: str,
    run_ids: Sequence[str] | None = None,
    approve: bool = False,
) -> DataFrame:
    """Show the SQL files pending approval; with --approve, append them to the code baseline ledger."""
    return approve_code(
        InputTables(spark, data_dir), output_dir, SignOff(approver), run_ids, approve
    )


def data_attestation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    approver: str,
    runs: Sequence[str] | None = None,
    approve: bool = False,
) -> DataFrame:
    """Fingerprint each run's account tables; with --approve, append the fingerprints to the attestation ledger."""
    return attest_data(
        InputTables(spark, data_dir, runs), output_dir, SignOff(approver), approve
    )


def docs_approval(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    approver: str,
    approve: bool = False,
) -> DataFrame:
    """Show the documentation pending approval; with --approve, publish it and update the index."""
    return approve_docs(
        InputTables(spark, data_dir), output_dir, SignOff(approver), approve
    )


def capital_scenarios(
    spark: SparkSession, data_dir: str, scenario_file: str | None = None
) -> DataFrame:
    """Compute capital ratios per run under the standard scenarios, or under a JSON list of Scenario objects."""
    if scenario_file is None:
        return capital.capital_scenarios(spark, data_dir)
    scenarios = [
        capital.Scenario(**params)
        for params in json.loads(Path(scenario_file).read_text(encoding="utf-8"))
    ]
    return capital.capital_scenarios(spark, data_dir, scenarios)


def early_warning_month(
    spark: SparkSession, data_dir: str, output_dir: str, month: str
) -> DataFrame:
    """Score loans for one month (YYYY-MM) with the model that early_warning_scores saved in the output directory."""
    return score_month(
        InputTables(spark, data_dir), output_dir, date.fromisoformat(f"{month}-01")
    )


def _get_commands() -> dict[str, Job]:
    cli_jobs = (
        code_approval,
        data_attestation,
        docs_approval,
        capital_scenarios,
        early_warning_month,
    )
    return discover_jobs() | {job.__name__: job for job in cli_jobs}


def _get_job_options(job: Job) -> list[inspect.Parameter]:
    """Return a job's parameters after the first two, expanding ``training`` into the fields of ``Training``."""
    parameters = dict(inspect.signature(job).parameters)
    if parameters.pop("training", None):
        parameters |= inspect.signature(Training).parameters
    return list(parameters.values())[2:]


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "riskloom", description="Risk analytics and governance of a bank's accounts."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in _get_commands().items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
        )
        subparser.add_argument("data_dir", help="the folder of the input tables")
        for parameter in _get_job_options(job):
            # Require output_dir, because the default scratch directory is removed when the application exits.
            required = (
                parameter.default is parameter.empty or parameter.name == "output_dir"
            )
            type_kwargs = _OPTION_TYPES[parameter.annotation.removesuffix(" | None")]
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                required=required,
                default=parameter.default,
                **type_kwargs,
            )
        subparser.add_argument(
            "--save",
            metavar="DIR",
            help="write the result as Parquet to this new folder",
        )
        subparser.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=20,
            help="rows of the result to print",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    options = vars(build_parser().parse_args(argv))
    job_name = options.pop("job")
    save_dir = options.pop("save")
    show_rows = options.pop("show")
    if "training" in inspect.signature(_get_commands()[job_name]).parameters:
        options["training"] = Training(
            **{field.name: options.pop(field.name) for field in fields(Training)}
        )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or create_session()
    try:
        result = _get_commands()[job_name](spark, **options)
    except SchemaError as error:
        log.error("%s", error)
        return EXIT_BAD_INPUT
    if save_dir:
        result.write.parquet(save_dir)
        result = spark.read.schema(result.schema).parquet(save_dir)
    result.show(show_rows, truncate=60)
    if (
        job_name in FAILURE_CONDITIONS
        and not result.filter(FAILURE_CONDITIONS[job_name]).isEmpty()
    ):
        log.error(
            "%s failed: there are rows with %s", job_name, FAILURE_CONDITIONS[job_name]
        )
        return EXIT_CHECK_FAILED
    return 0
