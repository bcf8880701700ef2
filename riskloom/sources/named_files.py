"""Write and inspect files with exact names and byte content, which Spark's built-in writers cannot produce.

Tasks access the files through Arrow filesystems, so the directory must be mounted on all executors, or be on HDFS,
S3 or GCS. Writes are idempotent, so task retries are safe.
"""

from __future__ import annotations

import hashlib
import posixpath
import re
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.skew import repartition_for_compute
from riskloom.sources import files

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def write_files(df: DataFrame, root: str) -> None:
    """Write each row's ``content`` as UTF-8 to ``root/folder/file_name``, rejecting path traversal."""
    uri = to_arrow_uri(df.sparkSession, root)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = fs.FileSystem.from_uri(uri)
        for batch in batches:
            for row in batch.to_pylist():
                relative_path = f"{row['folder']}/{row['file_name']}"
                if {"", ".", ".."} & set(relative_path.split("/")):
                    raise ValueError(f"{relative_path} is not a plain relative path")
                filesystem.create_dir(posixpath.dirname(f"{base_path}/{relative_path}"))
                with filesystem.open_output_stream(
                    f"{base_path}/{relative_path}", compression=None
                ) as stream:
                    stream.write(row["content"].encode())
            yield batch.select(["folder"])

    files_df = df.select("folder", "file_name", "content")
    repartition_for_compute(files_df, "folder", "file_name").mapInArrow(
        write_partition, "folder string"
    ).count()


def describe_files(folders_df: DataFrame, root: str) -> DataFrame:
    """Expand each row to one per file under ``root/folder``, adding ``file_name``, ``byte_count`` and SHA-256 ``file_hash``."""
    uri = to_arrow_uri(folders_df.sparkSession, root)

    def describe_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = fs.FileSystem.from_uri(uri)
        for batch in batches:
            row_indices, file_metadata = [], []
            for row_index, folder in enumerate(batch["folder"].to_pylist()):
                selector = fs.FileSelector(
                    f"{base_path}/{folder}", allow_not_found=True, recursive=True
                )
                for file_info in (
                    entry
                    for entry in filesystem.get_file_info(selector)
                    if entry.is_file
                ):
                    with filesystem.open_input_stream(
                        file_info.path, compression=None
                    ) as stream:
                        content = stream.read()
                    row_indices.append(row_index)
                    file_name = posixpath.relpath(file_info.path, selector.base_dir)
                    file_metadata.append(
                        (file_name, len(content), hashlib.sha256(content).hexdigest())
                    )
            if row_indices:
                columns = [
                    *batch.take(row_indices).columns,
                    *map(pa.array, zip(*file_metadata)),
                ]
                yield pa.record_batch(
                    columns,
                    [*batch.column_names, "file_name", "byte_count", "file_hash"],
                )

    schema = f"{folders_df.schema.toDDL()}, file_name string, byte_count bigint, file_hash string"
    return repartition_for_compute(folders_df, "folder").mapInArrow(
        describe_partition, schema
    )


def to_arrow_uri(spark: SparkSession, path: str) -> str:
    """Convert a Spark path to a fully qualified URI that Arrow can resolve."""
    return re.sub("^s3[an]:", "s3:", files.qualify_path(spark, path))
