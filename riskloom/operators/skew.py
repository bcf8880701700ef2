"""Hot key detection and skew-aware joins."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

GROUP_ROWS_SETTING = "spark.riskloom.maxGroupRows"
DEFAULT_GROUP_ROWS = 50_000
BROADCAST_SETTING = "spark.riskloom.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 16 << 20
# Caps the hot key data that is collected and broadcast. If the cap is reached, every key is treated as hot.
MAX_HOT_KEYS = 20_000
NUM_SALTS = 2_048
# The sampling fraction is chosen so that a key at the row limit appears about this many times in the sample.
_HOT_KEY_SAMPLE_HITS = 1_000


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per key that a single task should process."""
    return int(spark.conf.get(GROUP_ROWS_SETTING, str(DEFAULT_GROUP_ROWS)))


@dataclass(frozen=True)
class HotKeys:
    """The values of ``keys`` that have too many rows for one task, stored as 64-bit hashes.

    Hash collisions are harmless: marking a key as hot changes how its rows are processed, but not the result.
    """

    keys: tuple[str, ...]
    hashes: tuple[int, ...] = ()

    @classmethod
    def find(
        cls, df: DataFrame, keys: Sequence[str], max_rows: int | None = None
    ) -> HotKeys:
        """Detect hot keys by sampling the key columns in one pass. Estimated counts are accurate to a few percent."""
        row_limit = max_group_rows(df.sparkSession) if max_rows is None else max_rows
        fraction = min(1.0, _HOT_KEY_SAMPLE_HITS / row_limit)
        sampled = df.select(*keys).sample(fraction, seed=0)
        hot_key_counts = (
            sampled.groupBy(xxhash64(*keys).alias("hash"))
            .count()
            .filter(col("count") > row_limit * fraction)
        )
        top_keys = hot_key_counts.orderBy(desc("count")).limit(MAX_HOT_KEYS).collect()
        return cls(tuple(keys), tuple(row.hash for row in top_keys))

    def __bool__(self) -> bool:
        return bool(self.hashes)

    @property
    def is_complete(self) -> bool:
        """Whether every key above the row limit is listed. If not, all keys are treated as hot."""
        return len(self.hashes) < MAX_HOT_KEYS

    def matches(self) -> Column:
        if not self or not self.is_complete:
            return lit(bool(self))
        hash_literals = ", ".join(f"{value}L" for value in self.hashes)
        return expr(f"xxhash64({', '.join(self.keys)}) IN ({hash_literals})")

    def route(
        self,
        df: DataFrame,
        default: Callable[[DataFrame], DataFrame],
        hot: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Apply ``hot`` to rows with hot keys and ``default`` to the rest, then union the results."""
        if not self:
            return default(df)
        is_hot = self.matches()
        return default(df.filter(~is_hot)).unionByName(hot(df.filter(is_hot)))

    def salt(self, spread_by: str) -> Column:
        """Return a salt derived from the hash of ``spread_by`` for hot keys, and 0 for all other keys."""
        return when(self.matches(), pmod(F.hash(spread_by), lit(NUM_SALTS))).otherwise(
            0
        )

    def salted_join(
        self, df: DataFrame, lookup_df: DataFrame, spread_by: str, how: str = "left"
    ) -> DataFrame:
        """Join ``df`` many-to-one to ``lookup_df``, salting hot keys to distribute them across tasks."""
        if not self:
            return df.join(lookup_df, list(self.keys), how)
        salted_df = df.withColumn("_salt", self.salt(spread_by))
        if self.is_complete:
            salts = sequence(lit(0), when(self.matches(), NUM_SALTS - 1).otherwise(0))
            replicated_lookup = lookup_df.withColumn("_salt", explode(salts))
        else:
            replicated_lookup = lookup_df.join(
                salted_df.select(*self.keys, "_salt").distinct(), list(self.keys)
            )
        return salted_df.join(replicated_lookup, [*self.keys, "_salt"], how).drop(
            "_salt"
        )


@dataclass(frozen=True)
class SkewedRows:
    """A DataFrame paired with its ``hot`` keys.

    ``hot_rows`` contains at least all rows with those keys. It is built from scans that filter out other keys,
    so hot key computations avoid a second shuffle of the full dataset.
    """

    rows: DataFrame
    hot: HotKeys
    hot_rows: DataFrame | None = None

    def transform(self, step: Callable[[DataFrame], DataFrame]) -> SkewedRows:
        return SkewedRows(
            step(self.rows),
            self.hot,
            None if self.hot_rows is None else step(self.hot_rows),
        )

    def only_hot(self) -> DataFrame:
        return (self.rows if self.hot_rows is None else self.hot_rows).filter(
            self.hot.matches()
        )


def repartition_for_compute(
    df: DataFrame, *keys: str, min_partitions: int = 1
) -> DataFrame:
    """Repartition for compute-heavy work, which adaptive query execution would coalesce into too few partitions."""
    spark = df.sparkSession
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
        min_partitions,
    )
    return df.repartition(num_partitions, *keys)


def adaptive_skew_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that Spark can broadcast ``lookup_df`` if it is small, or split skewed partitions otherwise.

    Adaptive query execution (AQE) only splits a skewed join when both sides read directly from a shuffle. A lookup
    just aggregated by ``join_keys`` would keep its partitioning and prevent this. Adding a hash of
    the keys to the join condition forces a separate shuffle.
    """
    left, right = (
        side.withColumn("_key_hash", xxhash64(*join_keys)) for side in (df, lookup_df)
    )
    return left.join(right, ["_key_hash", *join_keys], how).drop("_key_hash")


def max_broadcast_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    extra_bytes: Column | int = 0,
) -> DataFrame:
    """Join ``df`` to a materialized ``lookup_df``, broadcasting the lookup only if it fits the broadcast limit.

    Row size is estimated as eight bytes per column, plus ``extra_bytes`` for variable-width values. Larger lookups
    use a sort-merge join, where adaptive query execution splits skewed partitions.
    """
    estimated_bytes = (
        lookup_df.agg(
            F.sum(lit(8 * (len(lookup_df.columns) + 1)) + extra_bytes)
        ).first()[0]
        or 0
    )
    can_broadcast = estimated_bytes <= max_broadcast_bytes(df.sparkSession)
    return df.join(
        lookup_df.hint("broadcast" if can_broadcast else "merge"), list(join_keys), how
    )
