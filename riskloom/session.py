"""SparkSession defaults tuned for the riskloom jobs, and general session utilities."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

# These settings affect performance and timestamp display, not results.
DEFAULT_SPARK_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A single valuation generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "3000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # The JVM does not JIT-compile methods above this size, which whole-stage codegen can exceed on wide projections.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Apply AQE skew join optimization even if it introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

PARTITION_ROWS_SETTING = "spark.riskloom.rowsPerPartition"
DEFAULT_PARTITION_ROWS = 1_000_000
_PARTITION_SETTINGS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
)


def create_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("riskloom").config(
        map={**DEFAULT_SPARK_SETTINGS, **(overrides or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def min_shuffle_partitions(spark: SparkSession, row_count: int) -> int:
    """Return the minimum number of shuffle partitions for ``row_count`` rows."""
    return math.ceil(
        row_count
        / int(spark.conf.get(PARTITION_ROWS_SETTING, str(DEFAULT_PARTITION_ROWS)))
    )


def get_session_for_row_count(spark: SparkSession, row_count: int) -> SparkSession:
    """Return ``spark`` if it has enough shuffle partitions for ``row_count`` rows, otherwise a copy that does.

    Unlike ``repartition``, this preserves map-side reduction before the shuffle. The original session is
    not modified.
    """
    min_partitions = min_shuffle_partitions(spark, row_count)
    overrides = {
        name: str(min_partitions)
        for name in _PARTITION_SETTINGS
        if int(spark.conf.get(name) or min_partitions) < min_partitions
    }
    if not overrides:
        return spark
    session = spark.newSession()
    for name, value in (
        spark.conf.getAll | overrides
    ).items() - session.conf.getAll.items():
        # Spark rejects changes to application-level configs, which both sessions already share.
        with suppress(AnalysisException):
            session.conf.set(name, value)
    return session


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame of parameters or summary rows, with exact size statistics for the optimizer."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently to use otherwise idle cores."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
