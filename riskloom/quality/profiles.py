"""Raw table profiling: field manifests, content hashes, cardinalities, quantiles and feed coverage."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    conv,
    count,
    count_if,
    floor,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    least,
    lit,
    percentile_approx,
    sha2,
    struct,
    substring,
    to_json,
)
from pyspark.sql.functions import col

from riskloom.functions.labels import first_match
from riskloom.plans import formulas
from riskloom.session import create_small_df
from riskloom.sources.schemas import (
    ACCOUNT_TABLES,
    FEEDS,
    JOIN_KEY,
    LOAN_TABLES,
    RAW_TABLES,
    RUN,
)
from riskloom.sources.tables import InputTables, union_by_name, deduplicate_accounts

# 15 hex digits fit in a signed 64-bit integer, and the sum of 10^19 such values fits in 38 decimal digits.
_HEX_DIGITS = 15


def _content_hash() -> Column:
    """Aggregate all ``_row_hash`` values into a single hash.

    Exact sums are independent of row order and partitioning. Unlike with XOR, duplicate rows do not cancel out.
    """
    chunks = [
        conv(substring("_row_hash", 1 + i * _HEX_DIGITS, _HEX_DIGITS), 16, 10)
        for i in range(4)
    ]
    sums = [
        F.sum(chunk.cast("bigint").cast("decimal(28,0)")).cast("string")
        for chunk in chunks
    ]
    return sha2(concat_ws(":", count("*").cast("string"), *sums), 256)


def build_manifests(
    tables: Mapping[str, DataFrame], per_run: bool = True, hashed: bool = False
) -> DataFrame:
    """Profile each table in a single aggregation, returning one row per table (and per run if ``per_run``).

    Each row has ``row_count``, ``field_count``, ``fields`` (names, types and null counts) and,
    if ``hashed``, ``content_hash``. Duplicate rows are included.
    """

    def profile_table(table_name: str, df: DataFrame) -> DataFrame:
        field_exprs = [
            f"struct('{name}' AS field_name, '{data_type}' AS field_type, count(*) - count(`{name}`) AS null_count)"
            for name, data_type in df.dtypes
        ]
        measures = {
            "table_name": lit(table_name),
            "row_count": count("*"),
            "field_count": lit(len(field_exprs)),
            "fields": F.expr(f"array({', '.join(field_exprs)})"),
        }
        if hashed:
            # JSON includes field names and distinguishes nulls from empty strings.
            df = df.withColumn(
                "_row_hash", sha2(to_json(struct(*sorted(df.columns))), 256)
            )
            measures["content_hash"] = _content_hash()
        return df.groupBy([RUN] if per_run else []).agg(
            *[expr.alias(name) for name, expr in measures.items()]
        )

    return union_by_name(profile_table(name, df) for name, df in tables.items())


def fields_with_nulls() -> Column:
    """Return the names of the manifest fields that contain at least one null."""
    return F.filter("fields", lambda field: field["null_count"] > 0)["field_name"]


def table_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type, row count and null count of every raw table field, per run."""
    manifests_df = build_manifests(InputTables(spark, data_dir).as_stored(RAW_TABLES))
    return manifests_df.select("*", inline("fields")).select(
        "table_name",
        RUN,
        "field_name",
        "field_type",
        "field_count",
        "row_count",
        "null_count",
    )


def _fits_int(value: Column) -> Column:
    return value.between(-(2**31), 2**31 - 1)


def column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of every account column and suggest a more compact storage type."""
    fields, value_dfs = [], []
    for table_name, df in (
        InputTables(spark, data_dir).as_stored(ACCOUNT_TABLES).items()
    ):
        # Keep bigints as is. Hash the rest so one HLL sketch can count all types, including empty strings.
        value_exprs = [
            (
                f"`{name}`"
                if data_type == "bigint"
                else f"if(`{name}` IS NULL, NULL, xxhash64(`{name}`))"
            )
            for name, data_type in df.dtypes
        ]
        exploded_df = df.selectExpr(
            f"posexplode(array({', '.join(value_exprs)})) AS (position, value)"
        )
        value_dfs.append(
            exploded_df.select(
                (col("position") + len(fields)).alias("field_no"), "value"
            )
        )
        fields += [
            (field_no, table_name, *field)
            for field_no, field in enumerate(df.dtypes, start=len(fields))
        ]

    stats_df = (
        union_by_name(value_dfs)
        .groupBy("field_no")
        .agg(
            count("*").alias("row_count"),
            count("value").alias("non_null_count"),
            hll_sketch_estimate(hll_sketch_agg("value", 14)).alias("estimate"),
            (count_if(~_fits_int(col("value"))) == 0).alias("fits_int"),
        )
    )
    fields_df = create_small_df(
        spark,
        fields,
        "field_no int, table_name string, field_name string, field_type string",
    )
    field_type = col("field_type")
    distinct_count = least("estimate", "non_null_count")
    is_low_cardinality = (field_type == "string") & (
        distinct_count < greatest(lit(256), floor(col("row_count") / 100))
    )
    type_rules = [
        (field_type == "double", "float"),
        ((field_type == "bigint") & col("fits_int"), "int"),
        (is_low_cardinality, "dictionary"),
    ]
    return (
        fields_df.join(stats_df, "field_no", "left")
        .fillna(0)
        .fillna(True)
        .select(
            "table_name",
            "field_name",
            "row_count",
            "non_null_count",
            distinct_count.alias("distinct_count"),
            first_match(type_rules, field_type).alias("suggested_type"),
        )
    )


def with_compact_types(df: DataFrame) -> DataFrame:
    """Downcast double columns to float, and bigint columns to int where all values fit.

    Floats have about seven significant digits: enough for model inputs, but not for reconciling amounts to the cent.
    """
    bigint_columns = [name for name, data_type in df.dtypes if data_type == "bigint"]
    casts = {
        name: col(name).cast("float")
        for name, data_type in df.dtypes
        if data_type == "double"
    }
    if bigint_columns:
        fits_int_flags = df.agg(
            *[count_if(~_fits_int(col(name))) == 0 for name in bigint_columns]
        ).first()
        casts |= {
            name: col(name).cast("int")
            for name, fits_int in zip(bigint_columns, fits_int_flags)
            if fits_int
        }
    return df.withColumns(casts)


def compact_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts for all runs with downcast numeric types, for tools that load the portfolio into memory."""
    return deduplicate_accounts(
        with_compact_types(InputTables(spark, data_dir).account_rows())
    ).drop("is_loan", "is_business")


def risk_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and 99th percentile of the main risk inputs by run and account type (rank error <= 0.1%)."""
    inputs = {
        "account_principal": F.abs("account_balance"),
        "interest_rate": col("interest_rate"),
        "credit_score": col("credit_score").cast("double"),
        "lvr": formulas.loan_to_value(),
    }
    accounts = InputTables(spark, data_dir).accounts().withColumns(inputs)
    long_df = accounts.unpivot(
        [RUN, "account_type"], list(inputs), "measure", "value"
    ).filter(col("value").isNotNull())
    quantiles = percentile_approx("value", [0.5, 0.99], 5_000)
    return long_df.groupBy(RUN, "account_type", "measure").agg(
        count("*").alias("value_count"),
        quantiles[0].alias("median"),
        quantiles[1].alias("p99"),
    )


def input_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matched and missing accounts, orphan keys and duplicate rows per run and feed.

    Keys from all eight tables are counted in a single aggregation to avoid four outer joins.
    """
    tables = InputTables(spark, data_dir)

    def count_rows_from(*table_names: str) -> Column:
        return count_if(
            col("table_no").isin([RAW_TABLES.index(name) for name in table_names])
        )

    keys_df = union_by_name(
        tables.read(name).select(*JOIN_KEY, lit(i).alias("table_no"))
        for i, name in enumerate(RAW_TABLES)
    )
    key_counts_df = keys_df.groupBy(JOIN_KEY).agg(
        (count_rows_from(*ACCOUNT_TABLES) > 0).alias("is_account"),
        (count_rows_from(*LOAN_TABLES) > 0).alias("is_loan"),
        *[count_rows_from(feed).alias(feed) for feed in FEEDS],
    )
    is_account = col("is_account")
    is_in_feed = col("feed_rows") > 0
    return (
        key_counts_df.unpivot(
            [RUN, "is_account", "is_loan"], list(FEEDS), "feed", "feed_rows"
        )
        .groupBy(RUN, "feed")
        .agg(
            count_if(is_account).alias("accounts"),
            count_if(is_account & is_in_feed).alias("matched"),
            count_if(is_account & ~is_in_feed).alias("missing"),
            count_if(col("is_loan") & ~is_in_feed).alias("missing_loans"),
            count_if(~is_account & is_in_feed).alias("orphans"),
            (F.sum("feed_rows") - count_if(is_in_feed)).alias("repeated_rows"),
        )
    )
