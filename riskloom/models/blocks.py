"""Training data stored as a table of compact blocks, which Spark aggregates over at each fitting step.

MLlib caches a wide copy of its input for every fit, which spills to executor disks on large datasets.
Blocks are written once, can be shared by any number of models in one pass, and are read in splits of bounded size.
"""

from __future__ import annotations

import math
import pickle
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, spark_partition_id

from riskloom.sources.scratch import ScratchTables

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CACHED_ROWS_SETTING = "spark.riskloom.maxCachedRows"
DEFAULT_CACHED_ROWS = 200_000

_BLOCK_BYTES = 6 << 20
# A task buffers this many bytes of blocks at a time and emits one partial sum per statistic for them.
_HELD_BYTES = 128 << 20
# Maximum fan-in of the tree aggregation: a task combines partial sums from at most this many upstream tasks.
_MAX_SENDERS = 32
# Write each block as its own row group, so neither writers nor readers buffer many blocks.
_PARQUET_OPTIONS = {
    "parquet.block.size": str(1 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
}

# Matrices with one column per training row: encoded features, then other numeric values such as labels and weights.
Block = tuple[np.ndarray, ...]


def is_cacheable(df: DataFrame) -> bool:
    """Return whether the data is small enough for MLlib to cache, which is faster than packing it into blocks."""
    return df.count() <= int(
        df.sparkSession.conf.get(CACHED_ROWS_SETTING, str(DEFAULT_CACHED_ROWS))
    )


def to_transposed_matrix(lists: pa.ListArray) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1).T


def _group_blocks(blocks: Iterable[Block], target_bytes: int) -> Iterator[list[Block]]:
    group, group_bytes = [], 0
    for block in blocks:
        group.append(block)
        group_bytes += sum(matrix.nbytes for matrix in block)
        if group_bytes >= target_bytes:
            yield group
            group.clear()
            group_bytes = 0
    if group:
        yield group


def _serialize_row(value: object, **others: int) -> pa.RecordBatch:
    return pa.record_batch(
        {
            name: [cell]
            for name, cell in {"value": pickle.dumps(value, 5), **others}.items()
        }
    )


def _deserialize_values(batches: Iterable[pa.RecordBatch]) -> Iterator:
    return (
        pickle.loads(cell.as_buffer()) for batch in batches for cell in batch["value"]
    )


@dataclass(frozen=True)
class BlockTable:
    """A table with one ``Block`` per row, valid for the lifetime of its ``scratch``."""

    table: DataFrame
    scratch: ScratchTables

    @classmethod
    def pack(
        cls,
        scratch: ScratchTables,
        df: DataFrame,
        encode: Callable[[np.ndarray], np.ndarray],
        numeric_columns: Sequence[Column],
    ) -> BlockTable:
        """Pack ``df`` into blocks of ``slots`` transformed by ``encode``, plus ``numeric_columns`` (must be finite)."""

        def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            chunks = (
                (encode(to_transposed_matrix(batch[0])), to_transposed_matrix(batch[1]))
                for batch in batches
                if len(batch)
            )
            for group in _group_blocks(chunks, _BLOCK_BYTES):
                block = tuple(
                    np.ascontiguousarray(np.hstack(matrices))
                    for matrices in zip(*group)
                )
                if not np.isfinite(block[1]).all():
                    raise ValueError("Labels and weights must be finite")
                yield _serialize_row(block)

        projected = df.select(
            "slots",
            array(*[column.cast("double") for column in numeric_columns]).alias(
                "numbers"
            ),
        )
        return cls(
            scratch.table(
                projected.mapInArrow(to_blocks, "value binary"), **_PARQUET_OPTIONS
            ),
            scratch,
        )

    def rewritten(self, change: Callable[[Block], Block]) -> BlockTable:
        transformed = self.table.mapInArrow(
            lambda batches: map(
                _serialize_row, map(change, _deserialize_values(batches))
            ),
            "value binary",
        )
        return BlockTable(
            self.scratch.table(transformed, **_PARQUET_OPTIONS), self.scratch
        )

    @cached_property
    def _splits(self) -> int:
        return self.table.rdd.getNumPartitions()

    def sums(
        self,
        stat_fns: Sequence[Callable[[Block], np.ndarray]],
        then: Sequence[Callable] = (),
    ) -> list:
        """Sum each statistic over all blocks in one pass. ``then`` reduces each sum before the driver collects it.

        Partial sums are combined by tree aggregation, so a larger table adds levels without increasing per-task input.
        """

        def compute_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for group in _group_blocks(_deserialize_values(batches), _HELD_BYTES):
                for index, stat_fn in enumerate(stat_fns):
                    yield _serialize_row(
                        reduce(np.add, map(stat_fn, group)), number=index
                    )

        def merge_sums(
            batches: Iterator[pa.RecordBatch], then: Sequence[Callable] = ()
        ) -> Iterator[pa.RecordBatch]:
            totals = {}
            for batch in batches:
                for index, partial_sum in zip(
                    batch["number"].to_pylist(), _deserialize_values([batch])
                ):
                    totals[index] = totals.get(index, 0) + partial_sum
            for index, total in totals.items():
                yield _serialize_row(
                    then[index](total) if then else total, number=index
                )

        if not stat_fns:
            return []
        schema = "value binary, number bigint"
        num_tasks = min(
            len(stat_fns), self.table.sparkSession.sparkContext.defaultParallelism
        )
        partial_sums = self.table.mapInArrow(compute_partial_sums, schema)
        task_id = (col("number") % num_tasks).cast("int")
        num_senders = self._splits
        sender_id = spark_partition_id()
        while num_senders > _MAX_SENDERS:
            # At the next level, a sender is ``num_tasks`` consecutive partitions with the statistics split among them.
            num_senders = math.ceil(num_senders / _MAX_SENDERS)
            routed = partial_sums.withColumn(
                "receiver", sender_id % num_senders * num_tasks + task_id
            )
            partial_sums = routed.repartitionById(
                num_senders * num_tasks, "receiver"
            ).mapInArrow(merge_sums, schema)
            sender_id = (spark_partition_id() / num_tasks).cast("int")
        results = partial_sums.repartitionById(num_tasks, task_id).mapInArrow(
            partial(merge_sums, then=then), schema
        )
        return [
            pickle.loads(row.value)
            for row in sorted(results.collect(), key=lambda row: row.number)
        ]
