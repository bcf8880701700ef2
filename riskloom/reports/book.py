"""Portfolio-level summaries: provisions, stress, liquidity, stage migration and formula reconciliation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    arrays_zip,
    avg,
    coalesce,
    count,
    count_if,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    struct,
    trunc,
    when,
)
from pyspark.sql.functions import col

from riskloom.functions.labels import first_match
from riskloom.functions.numeric import fill_null, safe_divide
from riskloom.plans import formulas, tolerant, valuation
from riskloom.plans.valuation import derive
from riskloom.sources.schemas import (
    LOAN_TABLES,
    PARAMETERS_FEED,
    RUN,
    STRESS_FEED,
    TREASURY_FEED,
)
from riskloom.sources.tables import InputTables

# Fields defined by both the warehouse and snapshot formula sets.
RECONCILED_FIELDS = """
    lvr monthly_rate monthly_repayment interest_accrued exposure_at_default pd lgd expected_credit_loss stage_of_ecl
""".split()


def ecl_stage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the provisioning report: exposure, expected loss and coverage by run, exposure group and stage."""
    loans = derive(
        InputTables(spark, data_dir).loans(PARAMETERS_FEED), *valuation.CREDIT_LOSS
    )
    totals = loans.groupBy(RUN, "exposure_group", "stage_of_ecl").agg(
        count("*").alias("loans"),
        count_if(col("expected_credit_loss").isNull()).alias("loans_without_ecl"),
        F.sum("account_balance").alias("total_balance"),
        F.sum("exposure_at_default").alias("total_ead"),
        F.sum("expected_credit_loss").alias("total_ecl"),
        avg("pd").alias("average_pd"),
        avg("lgd").alias("average_lgd"),
    )
    return totals.withColumn("coverage", safe_divide("total_ecl", "total_ead"))


def stress_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate base loss, scored and flat stress losses, and market shocks by run, portfolio segment and severity."""
    loans = derive(
        InputTables(spark, data_dir).loans(PARAMETERS_FEED, STRESS_FEED),
        *valuation.STRESSED,
        valuation.segments,
    )
    flat_pd, flat_lgd = formulas.flat_stress_pd_lgd()
    return loans.groupBy(RUN, "portfolio_segment", "stress_scenario_flag").agg(
        count("*").alias("loans"),
        F.sum("expected_credit_loss").alias("base_loss"),
        F.sum("stress_loss_estimate").alias("scored_stress_loss"),
        F.sum(flat_pd * flat_lgd * col("exposure_at_default")).alias(
            "flat_stress_loss"
        ),
        F.sum("fx_shock_impact").alias("fx_shock"),
        F.sum("credit_spread_shock_impact").alias("credit_spread_shock"),
        F.sum("interest_rate_shock_impact").alias("interest_rate_shock"),
    )


def liquidity_ladder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate loan principal, straight-line run-off and liquidity cost by asset class, funding source and maturity."""
    loans = derive(
        InputTables(spark, data_dir).loans(TREASURY_FEED), valuation.terms
    ).withColumns(formulas.run_off_columns())
    return loans.groupBy(
        RUN,
        "asset_class",
        formulas.funding_source().alias("funding_source"),
        "liquidity_bucket",
    ).agg(
        count("*").alias("loans"),
        F.sum(F.abs("account_balance")).alias("principal"),
        F.sum("straight_line_repayment").alias("monthly_run_off"),
        avg("term_liquidity_premium").alias("average_liquidity_premium"),
        avg("liquidity_charge").alias("average_liquidity_charge"),
        avg("term_irr").alias("average_irr"),
    )


def _build_monthly_movements(
    loans: DataFrame, *state_columns: Column | str
) -> DataFrame:
    """Return ``opening`` (prior month) and ``closing`` structs of ``state_columns`` per loan and ``month_start``.

    Each loan's monthly state comes from its latest run, so a partial rerun overrides only the loans it contains.
    Each row is exploded into its own month's closing state and the next month's opening state, so a single
    aggregation can pair them.
    """
    month = trunc("date_of_portfolio", "month")
    exploded = loans.select(
        "account_id",
        struct(RUN, *state_columns).alias("state"),
        posexplode(array(month, add_months(month, 1))).alias(
            "months_ago", "month_start"
        ),
    )
    return exploded.groupBy("account_id", "month_start").agg(
        F.max(when(col("months_ago") == 1, col("state"))).alias("opening"),
        F.max(when(col("months_ago") == 0, col("state"))).alias("closing"),
    )


def _aggregate_by_month(
    movements: DataFrame, group_columns: Sequence[Column], *measures: Column
) -> DataFrame:
    """Aggregate movements by month and low-cardinality ``group_columns``.

    A month is included only if both it and the previous month have loans.
    """
    states = ("opening", "closing")
    totals = movements.groupBy("month_start", *group_columns).agg(
        *measures, *[count(state).alias(state) for state in states]
    )
    min_loan_count = least(
        *[F.sum(state).over(Window.partitionBy("month_start")) for state in states]
    )
    return (
        totals.withColumn("comparable", min_loan_count > 0)
        .filter("comparable")
        .drop("comparable", *states)
    )


def stage_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate loan counts and balances by impairment stage transition between consecutive calendar months."""
    loans = InputTables(spark, data_dir).account_rows(LOAN_TABLES)
    from_stage = fill_null("opening.stage", "new")
    to_stage = fill_null("closing.stage", "closed")
    return _aggregate_by_month(
        _build_monthly_movements(
            loans,
            formulas.impairment_stage().cast("string").alias("stage"),
            "account_balance",
        ),
        [from_stage.alias("from_stage"), to_stage.alias("to_stage")],
        count("*").alias("loans"),
        F.sum("opening.account_balance").alias("opening_balance"),
        F.sum("closing.account_balance").alias("closing_balance"),
    )


def ecl_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the monthly change in expected credit loss (ECL) into additive effects by exposure group.

    If a loan is new, closed or has a null ECL in either month, its entire change is attributed to that category.
    Otherwise, the change is attributed sequentially to exposure, then PD, then LGD.
    """
    loans = derive(
        InputTables(spark, data_dir).loans(PARAMETERS_FEED), *valuation.CREDIT_LOSS
    )
    amounts = col("exposure_at_default").alias("exposure"), col(
        "expected_credit_loss"
    ).alias("loss")
    prev, curr = col("opening"), col("closing")
    opening_ecl = fill_null(prev.loss, 0.0)
    closing_ecl = fill_null(curr.loss, 0.0)
    category_conditions = {
        "new": prev.isNull(),
        "closed": curr.isNull(),
        "unknown": (curr.loss - prev.loss).isNull(),
    }
    category = first_match(
        (condition, name) for name, condition in category_conditions.items()
    )
    contributions = {
        "exposure": (curr.exposure - prev.exposure) * prev.pd * prev.lgd,
        "pd": curr.exposure * (curr.pd - prev.pd) * prev.lgd,
        "lgd": curr.exposure * curr.pd * (curr.lgd - prev.lgd),
    }
    effects = {
        name: when(category == name, closing_ecl - opening_ecl)
        for name in category_conditions
    }
    effects |= {
        name: when(category.isNull(), contribution)
        for name, contribution in contributions.items()
    }
    return _aggregate_by_month(
        _build_monthly_movements(loans, "exposure_group", "pd", "lgd", *amounts),
        [coalesce(curr.exposure_group, prev.exposure_group).alias("exposure_group")],
        count("*").alias("loans"),
        F.sum(opening_ecl).alias("opening_ecl"),
        *[
            F.sum(effect.otherwise(0.0)).alias(f"{name}_effect")
            for name, effect in effects.items()
        ],
        F.sum(closing_ecl).alias("closing_ecl"),
    )


def formula_reconciliation(
    spark: SparkSession, data_dir: str, tolerance: float = 1e-6
) -> DataFrame:
    """Compare the warehouse and snapshot formula sets field by field to detect silent discrepancies.

    Both are evaluated on the same row, so no join is needed.
    """
    accounts = InputTables(spark, data_dir).accounts(PARAMETERS_FEED)
    values = array(*[col(name).cast("double") for name in RECONCILED_FIELDS])
    warehouse = derive(accounts, *valuation.CREDIT_LOSS, valuation.repayments)
    combined = tolerant.with_credit_loss(
        tolerant.with_instalments(
            warehouse.select(*accounts.columns, values.alias("a"))
        )
    )
    field_arrays = combined.withColumns(
        {"field_name": lit(RECONCILED_FIELDS), "b": values}
    )
    pairs = field_arrays.select(
        RUN, "account_type", "account_id", inline(arrays_zip("field_name", "a", "b"))
    )

    a, b = col("a"), col("b")
    exceeds_tolerance = F.abs(a - b) > tolerance * greatest(
        F.abs(a), F.abs(b), lit(1.0)
    )
    return pairs.groupBy(RUN, "account_type", "field_name").agg(
        count_if(a.isNull() & b.isNull()).alias("both_null"),
        count_if(a.isNull() != b.isNull()).alias("one_null"),
        count_if(~exceeds_tolerance).alias("agreeing"),
        count_if(exceeds_tolerance).alias("differing"),
        F.max(when(exceeds_tolerance, F.abs(a - b))).alias("max_difference"),
        F.min(when(exceeds_tolerance, col("account_id"))).alias("example_account_id"),
    )
