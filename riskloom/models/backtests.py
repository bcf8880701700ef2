"""Formula backtests: probability of default (PD) against impairment, and projected against actual balances."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import add_months, count, lit, max_by, trunc
from pyspark.sql.functions import col

from riskloom.functions.labels import binary_flag
from riskloom.models import metrics
from riskloom.models.splits import is_train, with_time_split
from riskloom.plans import formulas
from riskloom.reports.accounts import projected_balances
from riskloom.sources.schemas import ACCOUNT_TABLES, KEY, RUN
from riskloom.sources.tables import InputTables


def _select_scored_loans(accounts: DataFrame) -> DataFrame:
    scored = accounts.withColumns(
        {
            "score": formulas.default_probability(),
            "label": binary_flag(formulas.is_impaired()),
        }
    )
    return scored.filter(col("is_loan") & col("score").isNotNull())


def pd_discrimination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well PD discriminates impaired loans in each run, using AUC metrics and the Brier score."""
    curve = metrics.compute_threshold_curve(
        _select_scored_loans(InputTables(spark, data_dir).loans()), [RUN]
    )
    run_metrics = metrics.compute_discrimination_metrics(
        curve, [RUN]
    ).withColumnRenamed("scored_rows", "loans")
    return run_metrics.withColumn(
        "class_weight", metrics.positive_class_weight(col("positives") / col("loans"))
    )


def pd_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall for impairment at every PD threshold, by run."""
    curve = metrics.compute_threshold_curve(
        _select_scored_loans(InputTables(spark, data_dir).loans()), [RUN]
    )
    return metrics.precision_recall_curve(curve, [RUN])


def pd_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare PD with the observed impairment rate in ten bins, by run."""
    bins = metrics.reliability(
        _select_scored_loans(InputTables(spark, data_dir).loans()), [RUN]
    )
    return bins.withColumnsRenamed({"scored_rows": "loans", "mean_score": "mean_pd"})


def pd_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate PD to the impairment observed in the training split (the earliest rows), preserving rank order."""
    tables = InputTables(spark, data_dir)
    loans = _select_scored_loans(
        with_time_split(tables.accounts(), tables.count(ACCOUNT_TABLES))
    )
    calibrated = metrics.calibrate(
        loans,
        metrics.fit_calibration(loans.filter(is_train())),
        lit(None).cast("double"),
    )
    return calibrated.select(
        *KEY,
        "split_name",
        col("score").alias("pd"),
        "label",
        col("calibrated").alias("calibrated_pd"),
    )


def with_next_balance(accounts: DataFrame, history: DataFrame) -> DataFrame:
    """Add the balance from the next calendar month's latest run as ``actual``, dropping accounts without one."""
    month = trunc("date_of_portfolio", "month")
    next_balances = history.groupBy(
        "account_id", add_months(month, -1).alias("month")
    ).agg(max_by("account_balance", RUN).alias("actual"))
    return accounts.withColumn("month", month).join(
        next_balances.dropna(), ["account_id", "month"]
    )


def balance_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the formula projection of next month's balance against actuals, by run and account type."""
    tables = InputTables(spark, data_dir)
    projected = projected_balances(tables).withColumnRenamed(
        "balance_next_month", "predicted"
    )
    with_actuals = with_next_balance(
        projected.filter(col("predicted").isNotNull()), tables.account_rows()
    )
    return with_actuals.groupBy(RUN, "account_type").agg(
        count("*").alias("accounts"), *metrics.regression_metrics()
    )
