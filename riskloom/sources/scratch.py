"""Intermediate tables stored in the cluster's shared checkpoint directory, so they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Sequence
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from riskloom.sources import files

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, setting it if needed. Only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir() or ""
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_SETTING, None) or current_dir
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = files.TempDirectory(
            spark, tempfile.gettempdir(), "riskloom"
        ).path
    if not current_dir or urlparse(checkpoint_dir).path not in current_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create an empty directory for this application under the shared checkpoint directory."""
    return files.TempDirectory(spark, get_checkpoint_dir(spark), purpose).path


def checkpoint(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and truncate its lineage. Use this when consumers need all columns."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize(
    df: DataFrame, partition_by: Sequence[str] = (), spark: SparkSession | None = None
) -> DataFrame:
    """Write ``df`` to Parquet and read it back, enabling column pruning and accurate size statistics.

    The result is bound to ``spark``, which defaults to the session of ``df``.
    """
    spark = spark or df.sparkSession
    return _write_and_read(
        spark, df, f"{create_scratch_dir(spark, 'table')}/rows", partition_by
    )


class ScratchTables:
    """Context manager for intermediate tables. DataFrames used after the block exits must not depend on them."""

    def __init__(self, spark: SparkSession) -> None:
        self._folder = files.TempDirectory(spark, get_checkpoint_dir(spark), "scratch")

    def __enter__(self) -> ScratchTables:
        return self

    def __exit__(self, *_: object) -> None:
        self._folder.release()

    def table(self, df: DataFrame, **options: str) -> DataFrame:
        """Materialize ``df`` for the duration of the block. ``options`` are passed to the Parquet writer."""
        return _write_and_read(
            df.sparkSession, df, f"{self._folder.path}/{uuid.uuid4().hex}", **options
        )


def _write_and_read(
    spark: SparkSession,
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    **options: str,
) -> DataFrame:
    df.write.options(**options).partitionBy(*partition_by).parquet(path)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    return materialized_df.select(df.columns) if partition_by else materialized_df
