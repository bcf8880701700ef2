"""Add group aggregates and within-group ranks to every row, for groups of any size."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    collect_set,
    count,
    dense_rank,
    desc_nulls_first,
    desc_nulls_last,
    explode,
    lit,
    struct,
    when,
)
from pyspark.sql.functions import col

from riskloom.operators.ordering import with_preceding_aggregates
from riskloom.operators.skew import SkewedRows
from riskloom.sources.scratch import materialize

# Maps each output column to an aggregate function and its input column.
Measures = Mapping[str, tuple[Callable[[str], Column], str]]


@dataclass(frozen=True)
class RankSpec:
    """Defines a ranking by descending ``value``, where ties get the same rank."""

    name: str
    value: str
    dense: bool = False
    nulls_first: bool = False

    def order(self) -> Column:
        return (
            desc_nulls_first(self.value)
            if self.nulls_first
            else desc_nulls_last(self.value)
        )


def with_peer_measures(
    skewed: SkewedRows,
    group_cols: Sequence[str],
    spread_by: str,
    measures: Measures,
    rank: RankSpec | None = None,
) -> DataFrame:
    """Add group-level ``measures`` and an optional ``rank`` to each row, shuffling the full-width rows only once.

    Small groups use a window function. Hot groups are salted by ``spread_by`` so that no task receives an entire
    group, and their results are computed separately from only the required columns.
    ``group_cols`` must not contain nulls. They must be the hot key columns plus at most a few flags, which bounds
    the broadcast size.
    """
    df, hot_keys = skewed.rows, skewed.hot
    if not hot_keys:
        return _with_window_measures(df, group_cols, measures, rank)

    salted_df, hot_df = (
        source_df.withColumn("_salt", hot_keys.salt(spread_by))
        for source_df in (df, skewed.only_hot())
    )
    salted_keys = [*group_cols, "_salt"]
    if rank:
        hot_df = materialize(
            hot_df.select(
                *salted_keys,
                *{rank.value, *(input_col for _, input_col in measures.values())},
            )
        )
        # Add each precomputed rank as a helper row to every salt bucket with that value, for the window to propagate.
        salted_df = salted_df.unionByName(
            _rank_distinct_values(hot_df, group_cols, rank), allowMissingColumns=True
        )
    windowed = _with_window_measures(salted_df, salted_keys, measures, rank)

    totals = struct(
        *[
            agg_func(input_col).alias(name)
            for name, (agg_func, input_col) in measures.items()
        ]
    )
    group_totals = hot_df.groupBy(*group_cols).agg(totals.alias("_totals"))
    if hot_keys.is_complete:
        joined = windowed.join(broadcast(group_totals), list(group_cols), "left")
    else:
        joined = windowed.join(
            group_totals.join(hot_df.select(salted_keys).distinct(), list(group_cols)),
            salted_keys,
            "left",
        )
    final_measures = {
        name: when(col("_totals").isNull(), col(name)).otherwise(col("_totals")[name])
        for name in measures
    }
    return joined.withColumns(final_measures).select(windowed.columns).drop("_salt")


def _with_window_measures(
    df: DataFrame, group_cols: Sequence[str], measures: Measures, rank: RankSpec | None
) -> DataFrame:
    # Reuse the rank's sort order so that all measures are computed in the same pass.
    group_window = (
        Window.partitionBy(*group_cols).orderBy(rank.order())
        if rank
        else Window.partitionBy(*group_cols)
    )
    unbounded_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    measure_exprs = {
        name: agg_func(input_col).over(unbounded_window)
        for name, (agg_func, input_col) in measures.items()
    }
    if not rank:
        return df.withColumns(measure_exprs)
    rank_expr = (dense_rank() if rank.dense else F.rank()).over(group_window)
    if "_place" not in df.columns:
        return df.withColumns(measure_exprs | {rank.name: rank_expr})
    ranked = df.withColumns(
        measure_exprs
        | {rank.name: coalesce(F.max("_place").over(group_window), rank_expr)}
    )
    return ranked.filter(col("_place").isNull()).drop("_place")


def _rank_distinct_values(
    hot_df: DataFrame, group_cols: Sequence[str], rank: RankSpec
) -> DataFrame:
    """Return each distinct value's rank (``_place``) within its group, with one row per salt containing the value."""
    value_counts = hot_df.groupBy(*group_cols, rank.value).agg(
        count("*").alias("size"), collect_set("_salt").alias("salts")
    )
    preceding_counts = with_preceding_aggregates(
        value_counts,
        group_cols,
        [rank.order()],
        sums={"ahead": lit(1) if rank.dense else col("size")},
    )
    return preceding_counts.select(
        *group_cols,
        rank.value,
        explode("salts").alias("_salt"),
        (col("ahead") + 1).cast("int").alias("_place"),
    )
