"""Import and export standard ``.warc`` and ``.warc.gz`` files for the content-addressed archive.

Tasks stream the files through Arrow filesystems, so a file is never fully loaded into memory.
"""

from __future__ import annotations

import gzip
import io
import posixpath
import re
from collections.abc import Iterator
from itertools import chain
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import substring_index

from riskloom.operators.skew import repartition_for_compute
from riskloom.sources import files
from riskloom.sources.named_files import to_arrow_uri

_BATCH_BYTES = 8 << 20
_MAX_HEADER_BYTES = 1 << 20


def read_warc_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the exact bytes of each ``record`` from the WARC files in a directory. A truncated file fails the job."""
    uri = to_arrow_uri(spark, input_dir)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = fs.FileSystem.from_uri(uri)
        buffer, buffered_bytes = [], 0
        for file_name in chain.from_iterable(
            batch["file_name"].to_pylist() for batch in batches
        ):
            with io.BufferedReader(
                filesystem.open_input_stream(posixpath.join(base_path, file_name))
            ) as stream:
                for record in _iter_records(stream, file_name):
                    buffer.append(record)
                    buffered_bytes += len(record)
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.record_batch({"record": buffer})
                        buffer, buffered_bytes = [], 0
        yield pa.record_batch({"record": pa.array(buffer, pa.binary())})

    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(input_dir)
    )
    file_names = listing.select(substring_index("path", "/", -1).alias("file_name"))
    return repartition_for_compute(file_names, "file_name").mapInArrow(
        read_partition, "record binary"
    )


def write_warc_files(records: DataFrame, output_dir: str) -> None:
    """Write each partition of the ``record`` column as a ``.warc.gz`` file with one gzip member per record.

    Files are staged, and the new ``output_dir`` appears only once all are complete. Null records are skipped.
    """
    spark = records.sparkSession
    temp_dir = files.TempDirectory(
        spark, posixpath.dirname(output_dir.rstrip("/")) or ".", "_incoming"
    )
    staging_path = files.TempDirectory(spark, temp_dir.path, "files").path
    uri = to_arrow_uri(spark, staging_path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (filesystem, base_path), task = fs.FileSystem.from_uri(uri), TaskContext.get()
        # Each task attempt writes to its own file, so a lost executor leaves no partial file in the output.
        attempt_path = posixpath.join(
            posixpath.dirname(base_path), f"attempt-{task.taskAttemptId()}"
        )
        num_written = 0
        with filesystem.open_output_stream(attempt_path, compression=None) as stream:
            for record in chain.from_iterable(batch["record"] for batch in batches):
                stream.write(gzip.compress(record.as_py(), compresslevel=6, mtime=0))
                num_written += 1
        if num_written:
            filesystem.move(
                attempt_path,
                posixpath.join(base_path, f"part-{task.partitionId():05d}.warc.gz"),
            )
        yield pa.record_batch({"written": [num_written]})

    records.select("record").dropna().mapInArrow(
        write_partition, "written bigint"
    ).count()
    files.move(spark, staging_path, output_dir)
    temp_dir.release()


def _iter_records(stream: BinaryIO, file_name: str) -> Iterator[bytes]:
    while header := stream.readline(_MAX_HEADER_BYTES):
        while not header.endswith(b"\r\n\r\n") and (
            line := stream.readline(_MAX_HEADER_BYTES - len(header))
        ):
            header += line
        length_match = re.match(rb"(?is)WARC/.*?\r\ncontent-length:[ \t]*(\d+)", header)
        body = stream.read(int(length_match[1]) + 4) if length_match else b""
        if not length_match or body[int(length_match[1]) :] != b"\r\n\r\n":
            raise ValueError(
                f"{file_name} holds a malformed record that starts with {header[:80]!r}"
            )
        yield header + body
