"""Output table types: run-partitioned, append-only and upsert.

All are plain partitioned directories, and each assumes a single writer. None ever deletes data:
anything a bank has reported must be retained until the data owner decides otherwise.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct, substring_index
from pyspark.sql.types import StructType

from riskloom.operators.skew import adaptive_skew_join
from riskloom.session import create_small_df
from riskloom.sources import files
from riskloom.sources.schemas import RUN

_COMMITTED = "_COMMITTED"

# RFC 4180 quoting: backslashes and surrounding whitespace are literal, and a quoted field may span lines.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # Multiline CSV files are not splittable across tasks, so limit their size.
    "maxRecordsPerFile": "1000000",
}
_FORMAT_OPTIONS = {
    "parquet": {},
    "json": {"ignoreNullFields": "false"},
    "csv": _CSV_OPTIONS,
}


@dataclass(frozen=True)
class RunPartitionedTable:
    """A table partitioned by run, where writing a run overwrites only that partition.

    New partitions are staged and then moved into place. Replaced partitions are archived in ``_superseded``,
    which Spark does not read as part of the table. During the swap they are backed up in ``_replacing``,
    and reads fall back to the backup while the new partition is missing, including after a crash.
    """

    spark: SparkSession
    path: str
    file_format: str = "parquet"
    run_column: str = RUN
    compression: str | None = None

    def write(
        self, df: DataFrame, empty_runs: Iterable[str] = (), within: Sequence[str] = ()
    ) -> None:
        """Overwrite the runs present in ``df``, and replace ``empty_runs`` with empty partitions.

        ``within`` lists parent partition columns that split the rows into sibling tables, each partitioned by run.
        """
        spark = self.spark
        partition_columns = [*within, self.run_column]
        staging_dir = files.TempDirectory(spark, self.path, "_incoming")
        staging_path = f"{staging_dir.path}/rows"
        options = _FORMAT_OPTIONS[self.file_format]
        codec_options = {"compression": self.compression} if self.compression else {}
        df.write.partitionBy(partition_columns).save(
            staging_path, self.file_format, **options, **codec_options
        )
        for run in empty_runs:
            empty_df = df.drop(self.run_column).limit(0)
            empty_df.write.save(
                f"{staging_path}/{self.run_column}={quote(run, safe=' ')}",
                self.file_format,
                **options,
            )

        version_id = uuid.uuid4().hex
        for partition in files.glob_paths(
            spark, staging_path, "/".join(f"{column}=*" for column in partition_columns)
        ):
            self._swap_in(
                f"{staging_path}/{partition}",
                *f"{self.path}/{partition}".rsplit("/", 1),
                version_id,
            )
        staging_dir.release()

    def read(self, schema: StructType | str) -> DataFrame:
        struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        if not files.is_directory(self.spark, self.path):
            return create_small_df(self.spark, [], struct_type)
        reader = self.spark.read.options(**_FORMAT_OPTIONS[self.file_format])
        df = reader.load(self.path, self.file_format, struct_type)

        backup_dir = f"{self.path}/_replacing"
        pattern = f"{self.run_column}=*"
        for partition in set(
            files.glob_paths(self.spark, backup_dir, pattern)
        ).difference(files.glob_paths(self.spark, self.path, pattern)):
            df = df.unionByName(
                reader.load(
                    f"{backup_dir}/{partition}",
                    self.file_format,
                    struct_type,
                    basePath=backup_dir,
                )
            )
        return df.select(struct_type.names)

    def _swap_in(
        self, staged_path: str, table_path: str, partition: str, version_id: str
    ) -> None:
        spark = self.spark
        target_path = f"{table_path}/{partition}"
        backup_path = f"{table_path}/_replacing/{partition}"
        if files.is_directory(spark, target_path):
            if files.is_directory(spark, backup_path):
                # Archive the backup left by an earlier swap that was interrupted before its last step.
                files.move(
                    spark,
                    backup_path,
                    f"{table_path}/_superseded/{uuid.uuid4().hex}/{partition}",
                )
            files.move(spark, target_path, backup_path)
        files.move(spark, staged_path, target_path)
        if files.is_directory(spark, backup_path):
            files.move(
                spark, backup_path, f"{table_path}/_superseded/{version_id}/{partition}"
            )


@dataclass(frozen=True)
class AppendOnlyTable:
    """An append-only table with atomic batch commits.

    Each batch attempt writes to its own directory and then adds a commit marker. Readers skip uncommitted
    directories, so an interrupted job needs no recovery, and nothing is ever overwritten.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: Sequence[str] = ()
    file_format: str = "parquet"
    # Cache of committed directories. Commits are final, so their markers never need rechecking.
    _marked: set[str] = field(
        default_factory=set, init=False, repr=False, compare=False
    )

    def batches(self) -> dict[int, str]:
        """Map each committed batch number to its directory, oldest first."""
        attempt_dirs = set(files.glob_paths(self.spark, self.path, "batch=*"))
        for batch_dir in attempt_dirs - self._marked:
            if files.is_file(self.spark, f"{self.path}/{batch_dir}/{_COMMITTED}"):
                self._marked.add(batch_dir)
        return {
            int(batch_dir.removeprefix("batch=").split("_")[0]): batch_dir
            for batch_dir in sorted(attempt_dirs & self._marked)
        }

    def append(self, df: DataFrame, batch_no: int | None = None) -> int:
        """Append a batch and return its number. This is a no-op if ``batch_no`` is already committed."""
        committed = self.batches()
        if batch_no is None:
            batch_no = max(committed, default=-1) + 1
        if batch_no not in committed:
            batch_dir = f"{self.path}/batch={batch_no:012d}_{uuid.uuid4().hex}"
            writer = df.select(self.schema.names).write.partitionBy(*self.partition_by)
            writer.save(
                batch_dir, self.file_format, **_FORMAT_OPTIONS[self.file_format]
            )
            files.write_text(self.spark, f"{batch_dir}/{_COMMITTED}", "")
        return batch_no

    def append_new(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Append only the rows whose ``keys`` are not yet in the table, making retries idempotent."""
        if self.batches():
            df = adaptive_skew_join(
                df, self.read().select(*keys).distinct(), keys, "left_anti"
            )
        self.append(df)

    def read(
        self, batch_nos: Iterable[int] | None = None, numbered_as: str | None = None
    ) -> DataFrame:
        """Read all committed batches, or only ``batch_nos``. ``numbered_as`` names an optional batch number column."""
        committed = self.batches()
        selected = (
            committed
            if batch_nos is None
            else [batch_no for batch_no in batch_nos if batch_no in committed]
        )
        paths = [f"{self.path}/{committed[batch_no]}" for batch_no in selected]
        if paths:
            reader = self.spark.read.options(
                basePath=self.path, **_FORMAT_OPTIONS[self.file_format]
            )
            df = reader.load(paths, self.file_format, self.schema)
        else:
            df = create_small_df(self.spark, [], self.schema).withColumn(
                "batch", lit("0")
            )
        extra_columns = (
            [substring_index("batch", "_", 1).cast("bigint").alias(numbered_as)]
            if numbered_as
            else []
        )
        return df.select(*self.schema.names, *extra_columns)


class UpsertTable:
    """A merge-on-read table with one row per key and atomic upserts.

    An upsert appends to a changelog, so its cost is proportional to its size. Readers merge the changes into the
    latest snapshot. Changes are compacted into a new snapshot once they reach half the previous one's row count,
    which limits write amplification. ``merge_fn`` takes rows with a ``change_no`` and returns one per key; it
    must give the same result when reapplied to its own output. By default the latest row for each key is kept.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        merge_fn: Callable[[DataFrame], DataFrame] | None = None,
    ):
        self._keys, self._combine = keys, merge_fn or self._latest
        self._changes = AppendOnlyTable(spark, path, schema)
        self._snapshots = AppendOnlyTable(spark, f"{path}_snapshots", schema)

    def read(
        self,
        before_batch: int | None = None,
        key_filter: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Read the table, optionally as it was prior to ``before_batch``. ``key_filter`` runs before any shuffle."""
        return self._combined(*self._parts(before_batch), key_filter)

    def upsert(self, df: DataFrame, batch_no: int | None = None) -> None:
        """Upsert ``df``, which must have one row per key. Replaying a committed ``batch_no`` changes nothing."""
        batch_no = self._changes.append(df, batch_no)
        base_df, changes_df = self._parts(batch_no + 1)
        if changes_df is not None and 2 * changes_df.count() >= base_df.count():
            self._snapshots.append(self._combined(base_df, changes_df), batch_no)

    def _parts(self, before_batch: int | None) -> tuple[DataFrame, DataFrame | None]:
        """Return the latest snapshot (or the first batch if there is none) and any later changes."""
        batch_nos, snapshot_nos = (
            [
                batch_no
                for batch_no in table.batches()
                if before_batch is None or batch_no < before_batch
            ]
            for table in (self._changes, self._snapshots)
        )
        table, base_nos = (
            (self._snapshots, snapshot_nos[-1:])
            if snapshot_nos
            else (self._changes, batch_nos[:1])
        )
        change_nos = [batch_no for batch_no in batch_nos if batch_no > base_nos[0]]
        return table.read(base_nos), (
            self._changes.read(change_nos, numbered_as="change_no")
            if change_nos
            else None
        )

    def _combined(
        self,
        base_df: DataFrame,
        changes_df: DataFrame | None,
        key_filter: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        if changes_df is None:
            return key_filter(base_df) if key_filter else base_df
        df = base_df.withColumn("change_no", lit(-1)).unionByName(changes_df)
        return self._combine(key_filter(df) if key_filter else df).select(
            base_df.columns
        )

    def _latest(self, df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*self._keys)
            .agg(max_by(struct("*"), "change_no").alias("latest"))
            .select("latest.*")
        )


def write_report(df: DataFrame, path: str, file_format: str = "json") -> DataFrame:
    """Append a new version of a report and read it back. Earlier versions are retained for auditing."""
    report_table = AppendOnlyTable(
        df.sparkSession, path, df.schema, file_format=file_format
    )
    return report_table.read([report_table.append(df)])
