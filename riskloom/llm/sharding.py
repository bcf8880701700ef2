"""Shuffle records into training shards with a two-pass external shuffle, using only built-in Spark functions.

The first pass assigns records to small buckets by a seeded hash. The second shuffles each bucket with
Fisher-Yates and writes it. Concatenating the buckets gives a uniformly random permutation of all records
(Rao, 1961; Sandelius, 1962), and the shards are equal-sized contiguous ranges of that permutation.

A bucket's permutation depends only on the seed and its row count, so permutations are computed from the ids
alone, and the full records are shuffled across the network only once.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    collect_list,
    concat,
    count,
    element_at,
    expr,
    flatten,
    lit,
    octet_length,
    pmod,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
    transform,
    xxhash64,
)
from pyspark.sql.functions import col

from riskloom.llm.relations import named, split_possible_duplicates
from riskloom.operators.ordering import with_preceding_aggregates
from riskloom.sources.scratch import ScratchTables

# Approximate maximum rows per bucket, kept small because every swap copies the bucket's permutation array.
BUCKET_ROWS = 512
_SHARD_COLUMNS = ("shard", "slot")


def write_shards(
    records: DataFrame,
    path: str,
    shards: int,
    seed: int = 0,
    id_column: str = "doc_id",
    bucket_bytes: int = 32 << 20,
) -> DataFrame:
    """Write all records in random order to ``path/shard=N``, and return the written data.

    Adds ``shard`` and ``slot`` (the consecutive, zero-based position within the shard), replacing any existing
    columns with those names. Shard row counts differ by at most one, and each file is sorted by slot. The order
    depends on the seed and the records, not on the input partitioning. Every row is written exactly once, even if
    its id is null or duplicated.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard")
    spark = records.sparkSession
    columns = [name for name in records.columns if name.lower() not in _SHARD_COLUMNS]
    keyed = records.select(
        xxhash64(named(id_column)).alias("key"),
        struct(*map(named, columns)).alias("record"),
    )
    n_rows, n_bytes = records.agg(
        count("*"), F.sum(_estimate_row_bytes(records))
    ).first()
    n_buckets = max(
        math.ceil(n_rows / BUCKET_ROWS), math.ceil((n_bytes or 0) / bucket_bytes), 1
    )
    # Partition by groups of consecutive buckets ("pile"), so each task writes long contiguous ranges to few shards.
    n_groups = max(
        math.ceil((n_bytes or 0) / bucket_bytes),
        4 * int(spark.conf.get("spark.sql.shuffle.partitions")),
    )

    with ScratchTables(spark) as scratch:
        seeded_hash = xxhash64(lit(seed), "key", "copy")
        bucketed = _with_duplicate_index(keyed, scratch).withColumn(
            "bucket", pmod(seeded_hash, lit(n_buckets))
        )
        bucketed = bucketed.withColumn(
            "pile", expr(f"bucket DIV {math.ceil(n_buckets / n_groups)}")
        )
        row_number = F.row_number().over(
            Window.partitionBy("pile").orderBy("bucket", "key", "copy")
        )
        positions = scratch.table(_assign_global_positions(bucketed, seed))
        shuffled = bucketed.withColumn("arrival", row_number).join(
            positions.hint("merge"), "pile"
        )

        positioned = shuffled.select(
            "record", element_at("positions", col("arrival")).alias("position")
        )
        sharded = positioned.withColumn(
            "shard", expr(f"int(position * {shards} DIV {max(n_rows, 1)})")
        )
        slot = expr(f"position - (shard * {n_rows}L + {shards - 1}) DIV {shards}")
        output = sharded.select(
            "record.*", slot.alias("slot"), "shard"
        ).sortWithinPartitions(*_SHARD_COLUMNS)
        output.write.partitionBy("shard").parquet(path, compression="zstd")
    return spark.read.schema(output.schema).parquet(path)


def fisher_yates(size: Column, seed: Column) -> Column:
    """Return a uniformly random permutation of 0 to ``size`` - 1, using the inside-out Fisher-Yates shuffle."""

    def append_and_swap(permutation: Column, value: Column) -> Column:
        swap_idx = pmod(xxhash64(seed, value), value + 1).cast("int")
        before = F.slice(permutation, 1, swap_idx)
        after = F.slice(permutation, swap_idx + 2, value)
        return concat(
            before, array(value), after, F.slice(permutation, swap_idx + 1, 1)
        )

    return aggregate(
        sequence(lit(0), size.cast("int") - 1),
        array().cast("array<int>"),
        append_and_swap,
    )


def _assign_global_positions(bucketed: DataFrame, seed: int) -> DataFrame:
    """For each bucket group (``pile``), return its records' global positions, ordered by row number in the group."""
    bucket_counts = bucketed.groupBy("pile", "bucket").count().withColumn("all", lit(0))
    bucket_offsets = with_preceding_aggregates(
        bucket_counts, ["all"], ["bucket"], sums={"first": col("count")}
    )
    permutation = fisher_yates(col("count"), xxhash64(lit(seed), "bucket"))
    positions = transform(permutation, lambda local_idx: col("first") + local_idx)
    shuffled = bucket_offsets.repartition("pile").withColumn("positions", positions)
    sorted_buckets = sort_array(collect_list(struct("bucket", "positions")))
    return shuffled.groupBy("pile").agg(
        flatten(sorted_buckets["positions"]).alias("positions")
    )


def _with_duplicate_index(df: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Add a ``copy`` index within each key, so that even heavily duplicated keys spread evenly across buckets."""
    duplicate_keys = scratch.table(df.groupBy("key").count().filter("count > 1"))
    if duplicate_keys.isEmpty():
        return df.withColumn("copy", lit(0).cast("bigint"))
    unique, possible_duplicates = split_possible_duplicates(df, "key", duplicate_keys)
    # Identical records are interchangeable; the source partition id is only a salt to spread them across tasks.
    salted = possible_duplicates.withColumns(
        {"content": xxhash64(to_json("record")), "origin": spark_partition_id()}
    )
    indexed = with_preceding_aggregates(
        salted, ["key"], ["content", "origin"], sums={"copy": lit(1)}
    )
    return unique.withColumn("copy", lit(0).cast("bigint")).unionByName(
        indexed.select("key", "record", "copy")
    )


def _estimate_row_bytes(records: DataFrame) -> Column:
    column_sizes = [
        coalesce(octet_length(named(name).cast("string")), lit(0))
        for name in records.columns
    ]
    return sum(column_sizes, lit(0).cast("bigint"))
