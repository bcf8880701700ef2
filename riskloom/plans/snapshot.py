"""The validated risk snapshot. Uses only the account tables, as supplementary feeds may not have arrived yet."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if
from pyspark.sql.functions import col

from riskloom.functions.labels import translate
from riskloom.functions.numeric import fill_null
from riskloom.plans import formulas, tolerant
from riskloom.sources.schemas import (
    ACCOUNT_TABLES,
    KEY,
    LOAN_TABLES,
    RUN,
    SCHEMAS,
    require_columns,
)
from riskloom.sources.scratch import materialize, create_scratch_dir
from riskloom.sources.sinks import RunPartitionedTable, write_report
from riskloom.sources.tables import (
    InputTables,
    source_table,
    union_by_name,
    union_accounts,
    deduplicate_accounts,
)

log = logging.getLogger(__name__)

LOSS_MODES = ("all", "past_due")

_REQUIRED_COLUMNS = [
    *KEY,
    *"date_of_portfolio account_type account_source customer_id account_balance interest_rate credit_score".split(),
]
_REQUIRED_LOAN_COLUMNS = [
    *_REQUIRED_COLUMNS,
    *"market_value amortization_type date_of_settlement date_of_maturity arrears_amount arrears_days".split(),
]
_OUTPUT_COLUMNS = """
    account_type lvr monthly_rate monthly_repayment interest_accrued exposure_at_default
    pd lgd stage_of_ecl expected_credit_loss past_due_ecl is_valid
""".split()


def read_validated_tables(
    tables: InputTables, table_names: Sequence[str] = ACCOUNT_TABLES
) -> dict[str, DataFrame]:
    """Read account tables with all their stored columns. Raises ``SchemaError`` if a required column is missing."""
    raw_tables = tables.as_stored(table_names)
    for name, df in raw_tables.items():
        require_columns(
            df,
            _REQUIRED_LOAN_COLUMNS if name in LOAN_TABLES else _REQUIRED_COLUMNS,
            name,
        )
    return raw_tables


def _union_by_extra_columns(raw_tables: Mapping[str, DataFrame]) -> list[DataFrame]:
    """Union and deduplicate each group of account tables that share the same extra columns.

    Groups stay separate because a column supplied by one group must still be computed for the others.
    """
    groups: dict[frozenset, dict[str, DataFrame]] = {}
    for name, df in raw_tables.items():
        groups.setdefault(frozenset(df.columns).difference(SCHEMAS[name]), {})[
            name
        ] = df
    return [deduplicate_accounts(union_accounts(group)) for group in groups.values()]


def portfolio_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    runs: Sequence[str] | None = None,
    loss_mode: str = "all",
    cap_business_lvr: bool = True,
) -> DataFrame:
    """Value every account; write valid rows to ``snapshot`` and invalid rows to ``quarantine``, partitioned by run.

    ``loss_mode`` is 'all' to compute expected credit loss for every account, or 'past_due' for accounts in
    arrears only. ``build_report`` counts records, fields and quarantined rows per account type. Returns the
    main result columns for all accounts.
    """
    tables, output_dir = InputTables(
        spark, data_dir, runs
    ), output_dir or create_scratch_dir(spark, "snapshot")
    if loss_mode not in LOSS_MODES:
        raise ValueError(f"loss_mode must be one of {LOSS_MODES}, not {loss_mode!r}")
    raw_tables = read_validated_tables(tables)
    valued_df = union_by_name(
        tolerant.with_credit_loss(
            tolerant.with_instalments(accounts, cap_business_lvr),
            loss_mode == "past_due",
        )
        for accounts in _union_by_extra_columns(raw_tables)
    )
    is_valid = fill_null(col("lvr").between(0, formulas.MAX_LVR), True)
    flagged_df = materialize(
        tolerant.add_missing_columns(valued_df, {"is_valid": is_valid}),
        partition_by=["is_valid"],
    )

    # Count each account type's source and derived columns, excluding columns found only in other tables.
    derived_columns = (
        set(flagged_df.columns)
        .difference(union_accounts(raw_tables).columns)
        .union(_OUTPUT_COLUMNS)
    )
    field_counts = {
        name: len(derived_columns.union(df.columns)) for name, df in raw_tables.items()
    }
    counts_df = flagged_df.groupBy(RUN, "account_type").agg(
        count("*").alias("records"),
        F.max(translate(source_table(), field_counts)).alias("fields"),
        count_if(~col("is_valid")).alias("quarantined"),
    )
    report_df = write_report(counts_df, f"{output_dir}/build_report")
    run_totals = (
        report_df.groupBy(RUN).agg(F.sum("records"), F.sum("quarantined")).collect()
    )
    for run, total, quarantined in run_totals:
        log.info("Run %s: %d accounts, %d of them quarantined", run, total, quarantined)

    snapshot, quarantine = (
        RunPartitionedTable(spark, f"{output_dir}/{name}")
        for name in ("snapshot", "quarantine")
    )
    snapshot.write(
        flagged_df.filter("is_valid"),
        [run for run, total, quarantined in run_totals if quarantined == total],
    )
    quarantine.write(
        flagged_df.filter("NOT is_valid"),
        [run for run, _, quarantined in run_totals if not quarantined],
    )
    return flagged_df.select(*KEY, *_OUTPUT_COLUMNS)
