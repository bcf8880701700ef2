"""Reports across each customer's accounts. Data can be skewed, as one customer may hold much of the portfolio."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_if,
    desc,
    explode,
    first,
    lit,
    row_number,
    struct,
    when,
)
from pyspark.sql.functions import col

from riskloom.functions.labels import first_match
from riskloom.functions.numeric import fill_null, safe_divide
from riskloom.operators.skew import adaptive_skew_join
from riskloom.plans import formulas, tolerant, valuation
from riskloom.reports.accounts import select_account_columns
from riskloom.sources.schemas import (
    DEPOSIT_TABLES,
    FEES_FEED,
    KEY,
    PARAMETERS_FEED,
    RUN,
    TREASURY_FEED,
)
from riskloom.sources.tables import InputTables, deduplicate_accounts


def customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account with its customer's total balance, average rates and tier within the product."""
    accounts = InputTables(spark, data_dir).by_customer(
        lambda tables: tables.accounts(TREASURY_FEED)
    )
    return select_account_columns(
        valuation.with_customer_measures(accounts),
        """customer_id total_customer_exposure average_interest_rate average_base_rate average_addon_rate
        average_basis_cost customer_tier""",
    )


def customer_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account with its customer's relationship measures across all four products."""
    accounts = InputTables(spark, data_dir).by_customer(
        lambda tables: tables.accounts(PARAMETERS_FEED)
    )
    return select_account_columns(
        tolerant.with_relationship_measures(accounts),
        """customer_id total_account_exposure customer_accounts cross_sell_flag total_group_exposure
        average_interest_rate exposure_dense_rank relationship_years""",
    )


def customer_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute income, capital, return and funding rates per customer using the snapshot formulas."""
    accounts = InputTables(spark, data_dir).accounts(TREASURY_FEED, FEES_FEED)
    classified = accounts.withColumn(
        "exposure_group", valuation.collateral()["exposure_group"]
    )
    exposures = tolerant.with_credit_loss(
        tolerant.with_instalments(classified)
    ).withColumns(tolerant.capital_inputs())
    valued = valuation.derive(
        exposures, valuation.transfer_pricing, valuation.risk_weight, valuation.capital
    )

    def weighted_funding_rate(condition: Column) -> Column:
        rate = formulas.funding_cost_rate()
        weight = when(condition & rate.isNotNull(), F.abs("account_balance"))
        return safe_divide(F.sum(rate * weight), F.sum(weight))

    is_loan = col("is_loan")
    income = F.sum(tolerant.risk_adjusted_income())
    capital = F.sum("capital_charge")
    return valued.groupBy(RUN, "customer_id").agg(
        count_if(is_loan).alias("loans"),
        count_if(~is_loan).alias("deposits"),
        income.alias("risk_adjusted_income"),
        capital.alias("capital_charge"),
        count_if(is_loan & col("capital_charge").isNull()).alias(
            "loans_without_charge"
        ),
        safe_divide(income, capital).alias("raroc"),
        weighted_funding_rate(is_loan).alias("loan_funding_rate"),
        weighted_funding_rate(~is_loan).alias("deposit_funding_rate"),
    )


def top_customer_rwa(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    """Return the top borrowers by risk-weighted assets in each run, with their share of the portfolio total."""
    loans = valuation.derive(
        InputTables(spark, data_dir).loans(PARAMETERS_FEED, TREASURY_FEED),
        *valuation.CAPITAL,
    )
    # Compute the portfolio total in the same pass, as a row with a null customer_id that sorts first.
    totals = loans.groupingSets([[RUN, "customer_id"], [RUN]], RUN, "customer_id").agg(
        count("*").alias("loans"), F.sum("total_rwa").alias("total_rwa")
    )
    rank_window = Window.partitionBy(RUN).orderBy(
        col("customer_id").isNotNull(), desc("total_rwa"), "customer_id"
    )
    # Spark applies the rank limit in each task before the shuffle, so no single task receives an entire run.
    ranked = totals.filter(col("total_rwa").isNotNull()).withColumn(
        "place", row_number().over(rank_window)
    )
    top_ranked = ranked.filter(col("place") <= top_n + 1).select(
        RUN,
        (col("place") - 1).alias("rwa_rank"),
        "customer_id",
        "loans",
        "total_rwa",
        safe_divide("total_rwa", first("total_rwa").over(rank_window)).alias(
            "rwa_share"
        ),
    )
    return top_ranked.filter(col("rwa_rank") > 0)


def _read_offset_loans(tables: InputTables) -> DataFrame:
    return deduplicate_accounts(
        tables.read("retail_loans").filter(col("offset_flag") == "Y")
    )


def offset_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each deposit to its customer's largest offset loan, breaking ties by lowest account ID."""
    tables = InputTables(spark, data_dir)
    balance = col("account_balance")
    sort_key = struct(balance.isNull(), -balance, "account_id", "number_id", balance)
    # Aggregate loans to one row per customer and run first to avoid join fan-out.
    loans = (
        _read_offset_loans(tables)
        .groupBy("customer_id", RUN)
        .agg(F.min(sort_key).alias("loan"), count("*").alias("n"))
    )
    joined = tables.hot_customers(DEPOSIT_TABLES).salted_join(
        tables.deposits(), loans, spread_by="account_id"
    )
    return joined.select(
        *KEY,
        "customer_id",
        col("n").isNotNull().alias("has_offset_loan"),
        fill_null("n", 0).alias("offset_loans"),
        col("loan.account_id").alias("loan_account_id"),
        col("loan.number_id").alias("loan_number_id"),
        col("loan.account_balance").alias("loan_balance"),
    )


def offset_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate that each offset loan's linked deposit exists, belongs to the borrower and has the recorded balance.

    Each link is expanded into three increasingly strict match keys: deposit number, then customer, then balance.
    These are joined to the deduplicated deposit keys, avoiding a many-to-many join on shared deposit numbers.
    """

    def explode_match_keys(
        df: DataFrame, number_column: str, balance_column: str
    ) -> DataFrame:
        match_level = col("strictness")
        match_key = struct(
            match_level,
            when(match_level >= 2, col("customer_id")).alias("holder"),
            when(match_level >= 3, col(balance_column)).alias("balance"),
        )
        exploded = df.withColumn("strictness", explode(lit([1, 2, 3])))
        return exploded.withColumns({"deposit": col(number_column), "claim": match_key})

    tables = InputTables(spark, data_dir)
    join_keys = ["deposit", RUN, "claim"]
    loans = _read_offset_loans(tables)
    linked_numbers = loans.select(
        RUN, col("linked_deposit_account").alias("number_id")
    ).distinct()
    deposits = adaptive_skew_join(
        tables.account_rows(DEPOSIT_TABLES),
        linked_numbers,
        ["number_id", RUN],
        "left_semi",
    )
    deposit_keys = (
        explode_match_keys(deposits, "number_id", "account_balance")
        .select(join_keys)
        .distinct()
        .withColumn("holds", lit(True))
    )
    joined = adaptive_skew_join(
        explode_match_keys(loans, "linked_deposit_account", "linked_deposit_balance"),
        deposit_keys,
        join_keys,
        "left",
    )
    max_match_level = F.max(when(col("holds"), col("strictness")))
    status = first_match(
        [
            (col("linked_deposit_account").isNull(), "missing"),
            (max_match_level == 1, "other_customer"),
            (max_match_level == 2, "balance_differs"),
            (max_match_level == 3, "ok"),
        ],
        "unknown",
    )
    return joined.groupBy(*KEY, "customer_id", "linked_deposit_account").agg(
        status.alias("link_status")
    )
