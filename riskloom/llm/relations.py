"""DataFrame helpers for resolving caller-supplied column names and for skew-resistant row selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    forall,
    lit,
    make_valid_utf8,
    pmod,
    row_number,
    xxhash64,
)

# Duplicate keys are hashed into this many buckets, which bounds the broadcast size regardless of key count.
HASH_FILTER_SIZE = 1 << 20


def first_row_per_key(
    df: DataFrame, keys: Sequence[Column | str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key. Each task deduplicates its own rows before the shuffle."""
    row_number_column = "_" + max(df.columns, key=len)
    ranked = df.withColumn(
        row_number_column,
        row_number().over(Window.partitionBy(*keys).orderBy(*order_by)),
    )
    return ranked.filter(named(row_number_column) == 1).drop(row_number_column)


def split_possible_duplicates(
    df: DataFrame, key: str, duplicate_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose ``key`` is definitely not in ``duplicate_keys`` and the rest."""
    bucket = pmod(xxhash64(key), lit(HASH_FILTER_SIZE))
    hash_filter = broadcast(
        duplicate_keys.select(bucket.alias("repeat_mark")).distinct()
    )
    join_condition = bucket == col("repeat_mark")
    return df.join(hash_filter, join_condition, "left_anti"), df.join(
        hash_filter, join_condition, "left_semi"
    )


def named(name: str) -> Column:
    """Return the column with exactly this name, quoted so that dots are treated literally."""
    return col(f"`{name.replace('`', '``')}`")


def sanitize_text(text: Column | str) -> Column:
    """Make text safe to decode by replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def select_id_and_text(
    documents: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Select only the ``id`` and sanitized ``text`` of each row."""
    text = sanitize_text(named(text_column))
    return documents.select(
        named(id_column).cast("bigint").alias("id"), text.alias("text")
    )


def is_finite_vector(vector: Column) -> Column:
    """Return whether the vector is non-null and all its components are finite numbers."""
    return coalesce(
        forall(vector, lambda component: F.abs(component) < float("inf")), lit(False)
    )
