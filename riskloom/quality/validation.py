"""Business rules that a run must pass before release, and sanity checks on its accounts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bool_and,
    concat,
    count,
    count_if,
    date_sub,
    explode,
    inline,
    least,
    lit,
    struct,
    when,
)
from pyspark.sql.functions import col

from riskloom.functions.labels import first_match, matching_condition_names
from riskloom.functions.numeric import clip_lower
from riskloom.plans import formulas
from riskloom.plans.snapshot import read_validated_tables
from riskloom.sources.schemas import KEY, LOAN_TABLES, RUN
from riskloom.sources.scratch import create_scratch_dir
from riskloom.sources.sinks import RunPartitionedTable, write_report
from riskloom.sources.tables import InputTables, union_accounts, deduplicate_accounts

MIN_BORROWER_AGE = 18
MIN_DEPOSITOR_AGE = 12
MAX_LOAN_YEARS = 30


def _lvr_rules(allow_high_business_lvr: bool) -> dict[str, tuple[Column, Column]]:
    """Map each LVR rule name to its (scope, violation) conditions."""
    rules = {
        "lvr_out_of_bounds": (col("is_loan"), ~col("lvr").between(0, formulas.MAX_LVR))
    }
    if not allow_high_business_lvr:
        rules["business_lvr_gt_80"] = (
            col("is_business"),
            col("lvr") > formulas.HIGH_LVR,
        )
    return rules


def portfolio_validation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    runs: Sequence[str] | None = None,
    allow_high_business_lvr: bool = False,
) -> DataFrame:
    """Validate each run against the loan-to-value rules and write the failing loans to ``violations``.

    Raises ``SchemaError`` before evaluating the rules if a required column is missing.
    """
    tables = InputTables(spark, data_dir, runs)
    output_dir = output_dir or create_scratch_dir(spark, "validation")
    rules = _lvr_rules(allow_high_business_lvr)
    detail_columns = [
        *KEY,
        "account_type",
        "customer_id",
        "account_balance",
        "market_value",
        "lvr",
    ]
    loans = deduplicate_accounts(
        union_accounts(read_validated_tables(tables, LOAN_TABLES))
    )
    loans = loans.withColumn("lvr", formulas.loan_to_value())

    rule_counts = [
        struct(
            lit(name).alias("rule_name"),
            count_if(in_scope).alias("loans"),
            count_if(in_scope & col("lvr").isNull()).alias("unknown"),
            count_if(in_scope & violated).alias("violations"),
        )
        for name, (in_scope, violated) in rules.items()
    ]
    counts_df = (
        loans.groupBy(RUN)
        .agg(array(*rule_counts).alias("outcomes"))
        .select(RUN, inline("outcomes"))
    )
    summary_df = write_report(
        counts_df.withColumn("passed", col("violations") == 0),
        f"{output_dir}/validation_summary",
    )

    failed_rules = matching_condition_names(
        {name: in_scope & violated for name, (in_scope, violated) in rules.items()}
    )
    passed_runs = [
        run
        for run, passed in summary_df.groupBy(RUN).agg(bool_and("passed")).collect()
        if passed
    ]
    violations_df = loans.select(
        *detail_columns, explode(failed_rules).alias("rule_name")
    )
    RunPartitionedTable(spark, f"{output_dir}/violations").write(
        violations_df, passed_runs
    )
    return summary_df


def origination_date_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each origination date against the range allowed by the account holder's age, using 365-day years."""
    age = col("age")
    portfolio_date = col("date_of_portfolio")
    origination_date = col("date_of_origination")
    years = formulas.by_product_type(
        least(age - MIN_BORROWER_AGE, lit(MAX_LOAN_YEARS)), age - MIN_DEPOSITOR_AGE
    )
    allowed_days = when(age.between(0, 150), years * 365)
    earliest_date = date_sub(portfolio_date, allowed_days)
    status_rules = [
        (allowed_days.isNull() | origination_date.isNull(), "unknown"),
        (origination_date > portfolio_date, "future"),
        (origination_date < earliest_date, "too_early"),
    ]
    return (
        InputTables(spark, data_dir)
        .accounts()
        .select(
            *KEY,
            earliest_date.alias("earliest_date"),
            clip_lower(allowed_days, 1).alias("allowed_days"),
            first_match(status_rules, "ok").alias("date_status"),
        )
    )


def portfolio_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accounts by run and type, along with source code, account number and balance sign mismatches."""
    account_type = col("account_type")
    balance = col("account_balance")
    expected_source = col("expected_source")
    is_deposit = account_type.contains("Deposit")
    accounts = (
        InputTables(spark, data_dir)
        .accounts()
        .withColumns(
            {
                "type_of_account": when(is_deposit, "Deposit").otherwise("Loan"),
                "expected_source": when(
                    account_type.contains("Business"), "BBK"
                ).otherwise("RTE"),
            }
        )
    )
    return accounts.groupBy(
        RUN, "account_type", "type_of_account", "expected_source"
    ).agg(
        count("*").alias("accounts"),
        count_if(col("account_source") != expected_source).alias("wrong_source"),
        count_if(
            col("number_id")
            != concat(col("account_id").cast("string"), expected_source)
        ).alias("wrong_number"),
        count_if(when(is_deposit, balance > 0).otherwise(balance < 0)).alias(
            "wrong_sign"
        ),
    )
