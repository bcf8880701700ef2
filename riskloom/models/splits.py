"""Portfolio sampling and train/test splits.

Sampling uses a hash of the row key and the seed. Unlike ``rand()``, this is deterministic across
file layouts and task retries.
"""

from __future__ import annotations

import heapq
import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    expr,
    lit,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.functions import col

from riskloom.functions.labels import binary_flag, translate
from riskloom.operators.ordering import number_rows
from riskloom.plans import formulas
from riskloom.session import create_small_df
from riskloom.sources.schemas import ACCOUNT_TABLES, JOIN_KEY, KEY, RUN
from riskloom.sources.scratch import materialize
from riskloom.sources.tables import InputTables

TRAIN = "train"
TRAIN_PERCENT = 80
NUM_FOLDS = 5
TIME_ORDER = ["date_of_portfolio", RUN, "account_id"]

_SPLIT_BUCKETS = 1 << 16
_FOLD_BUCKETS = 4_096


def sampling_hash(seed: int) -> Column:
    """Return a uniformly distributed 64-bit hash of the seed, run and account."""
    return xxhash64(lit(seed), *JOIN_KEY)


def is_train() -> Column:
    return col("split_name") == TRAIN


def sense_check_sample(
    spark: SparkSession, data_dir: str, size: int = 5, seed: int = 0
) -> DataFrame:
    """Sample up to ``size`` accounts per run and account type for spot checks."""
    accounts = InputTables(spark, data_dir).accounts()
    group_cols = [RUN, "account_type"]
    # Spark applies the top-N limit in each task before the shuffle, so no task receives an entire group.
    sample_no = row_number().over(
        Window.partitionBy(group_cols).orderBy(sampling_hash(seed), "account_id")
    )
    sampled = accounts.withColumn("sample_no", sample_no).filter(
        col("sample_no") <= size
    )
    group_counts = accounts.groupBy(group_cols).agg(count("*").alias("type_accounts"))
    return sampled.join(group_counts, group_cols).select(
        *group_cols,
        "sample_no",
        "type_accounts",
        "account_id",
        "customer_id",
        "account_balance",
        "interest_rate",
    )


def capped_sample(
    spark: SparkSession,
    data_dir: str,
    percent: int = 15,
    cap: int = 200_000,
    seed: int = 0,
) -> DataFrame:
    """Sample exactly ``percent`` of the portfolio, up to ``cap`` rows. Return all rows if the sample would be empty."""
    accounts = InputTables(spark, data_dir).accounts()
    population = accounts.select(
        *KEY, "account_type", "customer_id", "account_balance", "credit_score"
    )
    total_rows = population.count()
    sample_size = min(total_rows * percent // 100, cap)
    if sample_size == 0:
        return population
    # The lowest ``sample_size`` hashes fall in this fraction of the range, with a margin of ten standard deviations.
    # The filter runs during the scan, so only about ``sample_size`` rows are shuffled.
    fraction = (sample_size + 10 * math.sqrt(sample_size) + 100) / total_rows
    candidates = population.filter(sampling_hash(seed) / 2.0**64 + 0.5 <= fraction)
    return candidates.orderBy(sampling_hash(seed), *JOIN_KEY).limit(sample_size)


def _number_rows_by_time(df: DataFrame, expected_rows: int) -> tuple[DataFrame, int]:
    """Return the keys of ``df`` numbered chronologically, and the position of the last training row."""
    numbered, total_rows = number_rows(
        df.select(TIME_ORDER), TIME_ORDER, "row_position", expected_rows
    )
    return numbered, total_rows * TRAIN_PERCENT // 100


def with_time_split(df: DataFrame, expected_rows: int | None = None) -> DataFrame:
    """Add ``split_name``: 'train' for the earliest rows and 'validation' for the rest. Only the keys are sorted.

    ``expected_rows`` only affects the number of sort partitions. If omitted, the rows are counted first.
    """
    numbered, last_train_position = _number_rows_by_time(
        df, df.count() if expected_rows is None else expected_rows
    )
    cutoff = (
        numbered.filter(col("row_position") == last_train_position)
        .select(TIME_ORDER)
        .collect()
    )
    in_train_split = lit(False)
    if cutoff:
        in_train_split = struct(TIME_ORDER) <= struct(
            *[lit(cutoff[0][name]).alias(name) for name in TIME_ORDER]
        )
    return df.withColumn(
        "split_name", when(in_train_split, TRAIN).otherwise("validation")
    )


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the portfolio chronologically, so that no training row is later than a validation row."""
    tables = InputTables(spark, data_dir)
    numbered, last_train_position = _number_rows_by_time(
        tables.accounts(), tables.count(ACCOUNT_TABLES)
    )
    split_name = when(col("row_position") <= last_train_position, TRAIN).otherwise(
        "validation"
    )
    return numbered.select(
        *KEY, "date_of_portfolio", "row_position", split_name.alias("split_name")
    )


def with_impairment_split(df: DataFrame, seed: int = 0) -> DataFrame:
    """Add the impairment ``label`` and a stratified random ``split_name`` that holds out 20% of each class as 'test'.

    Rows are hashed into buckets, and a fixed-size histogram of those buckets determines each class's cutoff.
    """
    labelled = df.withColumn("label", binary_flag(formulas.is_impaired()))
    bucket = pmod(sampling_hash(seed), lit(_SPLIT_BUCKETS))
    bucket_counts = labelled.groupBy("label", bucket.alias("lot")).count()
    label_window = Window.partitionBy("label")
    midpoint = (
        F.sum("count").over(label_window.orderBy("lot")) - col("count") / 2
    ) / F.sum("count").over(label_window)
    train_buckets = bucket_counts.withColumn("midpoint", midpoint).filter(
        col("midpoint") <= TRAIN_PERCENT / 100
    )
    cutoff_by_label = {0: -1, 1: -1} | dict(
        train_buckets.groupBy("label").agg(F.max("lot")).collect()
    )
    return labelled.withColumn(
        "split_name",
        when(bucket <= translate(col("label"), cutoff_by_label), TRAIN).otherwise(
            "test"
        ),
    )


def stratified_split(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Split the portfolio at random, keeping the same proportion of impaired accounts in both splits."""
    return with_impairment_split(InputTables(spark, data_dir).accounts(), seed).select(
        *KEY, "label", "split_name"
    )


def _count_rows_per_customer(df: DataFrame) -> DataFrame:
    return materialize(df.groupBy("customer_id").agg(count("*").alias("customer_rows")))


def assign_folds(df: DataFrame, num_folds: int = NUM_FOLDS) -> DataFrame:
    """Return one row per customer with its ``customer_rows`` and ``fold``, roughly balancing folds by row count."""
    customers = _count_rows_per_customer(df)
    return customers.withColumn("fold", _build_fold_column(customers, num_folds))


def with_folds(df: DataFrame, num_folds: int = NUM_FOLDS) -> DataFrame:
    """Add the ``fold`` that ``assign_folds`` gives each row's customer, without shuffling ``df``."""
    return df.withColumn(
        "fold", _build_fold_column(_count_rows_per_customer(df), num_folds)
    )


def _build_fold_column(customers: DataFrame, num_folds: int) -> Column:
    """Build an expression that maps ``customer_id`` to a fold.

    A customer with over 0.1% of the rows gets a dedicated bucket; all others are hashed into a fixed number of
    buckets. Buckets are then assigned greedily, largest first, to the fold with the fewest rows.
    """
    total_rows = customers.agg(F.sum("customer_rows")).first()[0] or 0
    is_large = col("customer_rows") * 1_000 > total_rows
    bucket = when(is_large, col("customer_id")).otherwise(
        pmod(xxhash64("customer_id"), lit(_FOLD_BUCKETS))
    )
    bucketed = customers.withColumns({"is_large": is_large, "lot": bucket})

    fold_heap = [(0, fold) for fold in range(num_folds)]
    assignments = {False: {}, True: {}}
    bucket_sizes = bucketed.groupBy("is_large", "lot").agg(
        F.sum("customer_rows").alias("size")
    )
    for bucket_size, is_dedicated, bucket_id in sorted(
        bucket_sizes.select("size", "is_large", "lot").collect(), reverse=True
    ):
        fold_size, fold = fold_heap[0]
        heapq.heapreplace(fold_heap, (fold_size + bucket_size, fold))
        assignments[is_dedicated][bucket_id] = fold
    bucket_folds_sql = ", ".join(
        str(assignments[False].get(bucket_id, 0)) for bucket_id in range(_FOLD_BUCKETS)
    )
    hash_bucket_fold = expr(
        f"array({bucket_folds_sql})[int(pmod(xxhash64(customer_id), {_FOLD_BUCKETS}))]"
    )
    large_customers_by_fold = {
        fold: [
            customer_id
            for customer_id, assigned_fold in assignments[True].items()
            if assigned_fold == fold
        ]
        for fold in range(num_folds)
    }
    # isin() never matches null, so a null customer_id is handled separately.
    null_id_fold = when(
        col("customer_id").isNull(), lit(assignments[True].get(None)).cast("int")
    )
    return coalesce(
        *[
            when(col("customer_id").isin(ids), fold)
            for fold, ids in large_customers_by_fold.items()
        ],
        null_id_fold,
        hash_bucket_fold,
    )


def customer_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign customers to five balanced cross-validation folds, keeping each customer's rows in the same fold."""
    return assign_folds(InputTables(spark, data_dir).accounts())
