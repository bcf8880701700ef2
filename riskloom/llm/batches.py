"""Working on Arrow batches inside tasks, a bounded piece at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from riskloom.operators.skew import repartition_for_compute

GroupFunction = Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch]


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive ranges of items whose sizes add up to at most ``limit``. A larger item has a range to itself."""
    bounds, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1, int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def split_text_batches(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """The rows of a task in batches of at most ``max_bytes`` of ``text``, or of one longer text."""
    for batch in batches:
        for part in slice_by_size(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy(), max_bytes
        ):
            yield batch[part]
        # A worker outlives its task, and Arrow's allocator would hold on to the peak of every job that it has served.
        pa.default_memory_pool().release_unused()


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where each of consecutive items starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all lists end to end, and the bounds of the lists among them. A null list is empty."""
    return lists.flatten().to_numpy(), sizes_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def unflatten_lists(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """The reverse of ``flat``."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_list_array(rows: Sequence[np.ndarray] | np.ndarray) -> pa.ListArray:
    """One list for each of one or more arrays, or for each row of a matrix."""
    return unflatten_lists(
        np.concatenate(rows), sizes_to_offsets([len(row) for row in rows])
    )


def to_matrix(lists: pa.ListArray) -> np.ndarray:
    """One or more lists of equal length as the rows of a matrix."""
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    function: GroupFunction,
    schema: StructType | str,
) -> DataFrame:
    """Call ``function(batch, bounds)`` on batches of whole groups, each sorted by ``order``.

    Unlike ``applyInArrow`` this hands over thousands of small groups at a time. The ``keys`` must not be null,
    and the caller must have bounded the size of a group.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unfinished = []
        for arrived in batches:
            batch = pa.concat_batches([*unfinished, arrived])
            columns = [batch[key].to_numpy(zero_copy_only=False) for key in keys]
            starts = (
                np.flatnonzero(
                    np.any([column[1:] != column[:-1] for column in columns], axis=0)
                )
                + 1
            )
            bounds = np.concatenate([[0], starts])
            if len(starts):
                yield function(batch[: bounds[-1]], bounds)
            unfinished = [batch[bounds[-1] :]]
        for batch in unfinished:
            yield function(batch, np.array([0, len(batch)]))

    return (
        repartition_for_compute(rows, *keys)
        .sortWithinPartitions(*keys, *order)
        .mapInArrow(run, schema)
    )
