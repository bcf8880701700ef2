"""Helpers for processing file streams in micro-batches.

Duplicates and join matches can arrive arbitrarily late, so no watermark could safely evict rows from a
state store. The jobs therefore keep state in tables partitioned by run: an old run is not scanned
until one of its rows arrives, and a batch shuffles only the stored rows for its own accounts.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from riskloom.operators.skew import max_broadcast_bytes
from riskloom.sources.schemas import JOIN_KEY, RUN
from riskloom.sources.sinks import AppendOnlyTable
from riskloom.sources.tables import InputTables, union_accounts

# Size of one join key (account ID and run) in Spark's internal row format.
_KEY_BYTES = 48


def read_account_stream(
    tables: InputTables, names: Sequence[str], files_per_batch: int | None
) -> DataFrame:
    return union_accounts(
        {name: tables.stream(name, files_per_batch) for name in names}
    )


def process_available(
    stream_df: DataFrame,
    handle_batch: Callable[[DataFrame, int], None],
    table_path: str,
) -> None:
    """Process the files that have arrived since the last call, then stop. The checkpoint is stored next to the table."""
    writer = stream_df.writeStream.foreachBatch(handle_batch).option(
        "checkpointLocation", f"{table_path}_progress"
    )
    writer.trigger(availableNow=True).start().awaitTermination()


class BatchKeys:
    """The account and run keys of a micro-batch, used to filter stored tables to the rows it needs."""

    def __init__(self, batch_df: DataFrame):
        counts_by_run = dict(batch_df.groupBy(RUN).count().collect())
        can_broadcast = sum(counts_by_run.values()) * _KEY_BYTES <= max_broadcast_bytes(
            batch_df.sparkSession
        )
        self._runs = list(counts_by_run)
        self._keys = broadcast(batch_df.select(JOIN_KEY)) if can_broadcast else None

    def narrow(self, df: DataFrame) -> DataFrame:
        """Prune the scan to this batch's runs, then semi-join on its keys if they are small enough to broadcast."""
        pruned_df = df.filter(col(RUN).isin(self._runs))
        return (
            pruned_df
            if self._keys is None
            else pruned_df.join(self._keys, JOIN_KEY, "left_semi")
        )

    def earlier_rows(self, table: AppendOnlyTable, batch_no: int) -> DataFrame:
        """Read the rows stored for these keys before ``batch_no``. A replayed batch sees the same rows."""
        return self.narrow(table.read(range(batch_no)))
