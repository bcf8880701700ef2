"""Input table readers. All jobs read accounts through this module so that duplicates are counted once."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from riskloom.functions.labels import first_match
from riskloom.operators.skew import HotKeys, SkewedRows
from riskloom.session import run_concurrently, get_session_for_row_count
from riskloom.sources import files
from riskloom.sources.schemas import (
    ACCOUNT_TABLES,
    BUSINESS_TABLES,
    DEPOSIT_TABLES,
    JOIN_KEY,
    LOAN_TABLES,
    RUN,
    SCHEMAS,
    to_ddl,
    get_feed_column_aliases,
)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_accounts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union account tables, adding ``is_loan`` and ``is_business`` flags to identify each row's source table.

    Loan-only columns are null for deposits, so the same formulas apply to both.
    """
    accounts_df = union_by_name(
        df.selectExpr(
            "*",
            f"{name in LOAN_TABLES} AS is_loan",
            f"{name in BUSINESS_TABLES} AS is_business",
        )
        for name, df in tables.items()
    )
    missing = {
        name: data_type
        for name, data_type in SCHEMAS["business_loans"].items()
        if name not in accounts_df.columns
    }
    return accounts_df.withColumns(
        {name: lit(None).cast(data_type) for name, data_type in missing.items()}
    )


def deduplicate_accounts(df: DataFrame) -> DataFrame:
    """Keep one row per run and account. Rows with the same key are identical, so the choice is arbitrary.

    Spark applies the window group limit in each task before the shuffle, so duplicates cannot overload a
    task. Unlike ``dropDuplicates``, this passes rows through intact and leaves them sorted for downstream joins.
    """
    row_number = F.row_number().over(Window.partitionBy(JOIN_KEY).orderBy("account_id"))
    return df.withColumn("_copy_no", row_number).filter("_copy_no = 1").drop("_copy_no")


def join_feed(accounts_df: DataFrame, feed_df: DataFrame) -> DataFrame:
    """Deduplicate and left-join a feed. The join reuses the deduplication shuffle, so each input is shuffled once.

    A feed grows with the accounts and is already co-partitioned with them, so it is never broadcast.
    """
    return accounts_df.join(
        deduplicate_accounts(feed_df).hint("merge"), JOIN_KEY, "left"
    )


def is_from_table(table_name: str) -> Column:
    is_loan = table_name in LOAN_TABLES
    is_business = table_name in BUSINESS_TABLES
    return (col("is_loan") == is_loan) & (col("is_business") == is_business)


def source_table() -> Column:
    return first_match((is_from_table(name), name) for name in ACCOUNT_TABLES)


@dataclass(frozen=True)
class InputTables:
    """Reader for a directory with one Parquet file or subdirectory per table, optionally filtered by run and customer."""

    spark: SparkSession
    folder: str
    runs: Sequence[str] | None = None
    customers: HotKeys | None = None

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema, including duplicates."""
        return self._narrowed(
            self.spark.read.schema(to_ddl(SCHEMAS[name])).parquet(self.path(name))
        )

    def count(self, names: Sequence[str]) -> int:
        """Return the total row count of the given tables, including duplicates."""
        return union_by_name(self.read(name).select() for name in names).count()

    def sized_for(self, names: Sequence[str]) -> InputTables:
        """Return a copy whose session has enough shuffle partitions to join the given tables."""
        return replace(
            self, spark=get_session_for_row_count(self.spark, self.count(names))
        )

    def as_stored(self, names: Sequence[str]) -> dict[str, DataFrame]:
        """Read tables with the schemas stored in their files, for validation and profiling jobs."""
        dfs = run_concurrently(
            self.spark,
            [partial(self.spark.read.parquet, self.path(name)) for name in names],
        )
        return {name: self._narrowed(df) for name, df in zip(names, dfs)}

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a file stream."""
        reader = self.spark.readStream.schema(to_ddl(SCHEMAS[name]))
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # By default Spark ignores a late file that is a week older than the newest one.
        reader = reader.option("maxFileAge", "36500d")
        # The file source accepts a directory or a glob pattern, but not the path of a single file.
        path = self.path(name)
        return reader.parquet(
            path
            if files.is_directory(self.spark, path)
            else f"{self.folder}/{{{name}.parquet}}"
        )

    def account_rows(self, names: Sequence[str] = ACCOUNT_TABLES) -> DataFrame:
        """Return the union of the given account tables, including duplicates."""
        return union_accounts({name: self.read(name) for name in names})

    def accounts(self, *feeds: str, names: Sequence[str] = ACCOUNT_TABLES) -> DataFrame:
        """Return one row per run and account, enriched with the given feeds."""
        return self.attach(deduplicate_accounts(self.account_rows(names)), *feeds)

    def loans(self, *feeds: str) -> DataFrame:
        return self.accounts(*feeds, names=LOAN_TABLES)

    def deposits(self, *feeds: str) -> DataFrame:
        return self.accounts(*feeds, names=DEPOSIT_TABLES)

    def feed(self, name: str) -> DataFrame:
        """Read a feed's join key and value columns, including duplicate rows."""
        value_exprs = [
            f"{column} AS {alias}"
            for column, alias in get_feed_column_aliases(name).items()
        ]
        return self.read(name).selectExpr(*JOIN_KEY, *value_exprs)

    def attach(self, accounts_df: DataFrame, *feeds: str) -> DataFrame:
        """Left-join each feed on account and run. Feed columns are null for unmatched accounts."""
        for feed in feeds:
            accounts_df = join_feed(accounts_df, self.feed(feed))
        return accounts_df

    def hot_customers(self, names: Sequence[str] = ACCOUNT_TABLES) -> HotKeys:
        """Find customers, such as nominee companies, with too many accounts in a run for a single task."""
        keys = ["customer_id", RUN]
        return HotKeys.find(
            union_by_name(self.read(name).select(keys) for name in names), keys
        )

    def by_customer(
        self,
        build_fn: Callable[[InputTables], DataFrame],
        names: Sequence[str] = ACCOUNT_TABLES,
    ) -> SkewedRows:
        """Apply ``build_fn`` to these tables and, if there are hot customers, separately to their rows only."""
        hot_keys = self.hot_customers(names)
        return SkewedRows(
            build_fn(self),
            hot_keys,
            build_fn(replace(self, customers=hot_keys)) if hot_keys else None,
        )

    def _narrowed(self, df: DataFrame) -> DataFrame:
        if self.runs is not None and RUN in df.columns:
            df = df.filter(col(RUN).isin(list(self.runs)))
        if self.customers is not None and "customer_id" in df.columns:
            df = df.filter(self.customers.matches())
        return df
