"""Row numbers, running totals and exact quantiles over groups of any size.

A window function processes an entire group in one task. These operators instead range-partition the rows evenly,
process each partition independently, and combine the result with aggregates of the preceding partitions.
The partitions are materialized because range boundaries are sampled and would change on recomputation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    floor,
    greatest,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from riskloom.functions.numeric import fill_null
from riskloom.operators.skew import HotKeys
from riskloom.session import min_shuffle_partitions, create_small_df
from riskloom.sources.scratch import materialize

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_ROW_BITS = 33


def number_rows(
    rows: DataFrame, order_cols: Sequence[str], output_col: str, expected_rows: int = 0
) -> tuple[DataFrame, int]:
    """Add a global 1-based row number and return the DataFrame with its row count.

    ``order_cols`` must define a total order. More partitions are used if ``expected_rows`` is too large for the
    session's shuffle partitions.
    """
    min_partitions = min_shuffle_partitions(rows.sparkSession, expected_rows)
    partition_args = (
        [min_partitions]
        if min_partitions
        > int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        else []
    )
    sorted_df = rows.repartitionByRange(
        *partition_args, *order_cols
    ).sortWithinPartitions(*order_cols)
    local_row_number = monotonically_increasing_id() % (1 << _ROW_BITS) + 1
    partitioned = materialize(
        sorted_df.withColumns(
            {"_slice": spark_partition_id(), output_col: local_row_number}
        )
    )

    partition_sizes = dict(sorted(partitioned.groupBy("_slice").count().collect()))
    offsets = zip(partition_sizes, accumulate(partition_sizes.values(), initial=0))
    offsets_df = create_small_df(
        rows.sparkSession, offsets, "_slice int, _start bigint"
    )
    numbered = partitioned.join(broadcast(offsets_df), "_slice").withColumn(
        output_col, col(output_col) + col("_start")
    )
    return numbered.drop("_slice", "_start"), sum(partition_sizes.values())


def _preceding_window(
    group_cols: Sequence[str], order_cols: Sequence[Column | str]
) -> WindowSpec:
    return (
        Window.partitionBy(*group_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def with_preceding_aggregates(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    *,
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add sums and maxima over the preceding rows in each group. The first row gets 0 and null, respectively.

    ``group_cols`` must not contain nulls. If ``hot`` is provided, only the hot groups are range-partitioned.
    """
    sums, maxima = sums or {}, maxima or {}

    def aggregate_with_window(
        df: DataFrame, keys: Sequence[str] = group_cols
    ) -> DataFrame:
        window = _preceding_window(keys, order_cols)
        running_sums = {
            name: fill_null(F.sum(value).over(window), 0)
            for name, value in sums.items()
        }
        return df.withColumns(
            running_sums
            | {name: F.max(value).over(window) for name, value in maxima.items()}
        )

    def aggregate_across_partitions(df: DataFrame) -> DataFrame:
        keys = ["_slice", *group_cols]
        partitioned = materialize(
            df.repartitionByRange(*group_cols, *order_cols).withColumn(
                "_slice", spark_partition_id()
            )
        )
        agg_funcs = dict.fromkeys(sums, F.sum) | dict.fromkeys(maxima, F.max)
        input_exprs = {**sums, **maxima}
        partition_aggs = partitioned.groupBy(keys).agg(
            *[
                agg_func(input_exprs[name]).alias(name)
                for name, agg_func in agg_funcs.items()
            ]
        )
        preceding_partitions = _preceding_window(group_cols, ["_slice"])
        preceding_aggs = struct(
            *[
                agg_func(name).over(preceding_partitions).alias(name)
                for name, agg_func in agg_funcs.items()
            ]
        )
        joined = aggregate_with_window(partitioned, keys).join(
            partition_aggs.select(*keys, preceding_aggs.alias("_carried")), keys
        )
        running_sums = {
            name: col(name) + fill_null(col("_carried")[name], 0) for name in sums
        }
        running_maxima = {
            name: greatest(name, col("_carried")[name]) for name in maxima
        }
        return joined.withColumns(running_sums | running_maxima).drop(
            "_slice", "_carried"
        )

    return (
        aggregate_across_partitions(rows)
        if hot is None
        else hot.route(rows, aggregate_with_window, aggregate_across_partitions)
    )


def exact_quantile(
    rows: DataFrame, columns: Sequence[str], share: float
) -> dict[str, float | None]:
    """Compute the linearly interpolated quantile of each column's non-null values.

    Unlike Spark's ``percentile``, this avoids collecting all distinct values of a column in one task.
    """
    values = rows.select([col(name).cast("double") for name in columns]).unpivot(
        [], list(columns), "name", "value"
    )
    value_counts = materialize(values.dropna().groupBy("name", "value").count())
    target_ranks = value_counts.groupBy("name").agg(
        ((F.sum("count") - 1) * share).alias("target")
    )
    ranked = with_preceding_aggregates(
        value_counts,
        ["name"],
        ["value"],
        sums={"below": col("count")},
        hot=HotKeys.find(value_counts, ["name"]),
    )
    is_neighbour = (col("below") <= ceil("target")) & (
        col("below") + col("count") > floor("target")
    )
    neighbours = ranked.join(broadcast(target_ranks), "name").filter(is_neighbour)
    low, high = F.min("value"), F.max("value")
    quantiles = neighbours.groupBy("name").agg(
        low + (high - low) * (F.max("target") % 1)
    )
    return dict.fromkeys(columns) | dict(quantiles.collect())
