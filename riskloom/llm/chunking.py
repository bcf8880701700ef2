"""Passage-level deduplication using content-defined chunking.

A rolling gear hash is computed over the bytes of each text, and chunk boundaries are placed at its local minima
(the local-extremum rule of Bjørner, Blass and Gurevich, 2010). Each boundary depends only on nearby bytes, so an
insertion does not shift other boundaries and a passage produces the same chunks at any position. Chunks are
deduplicated by digest: the first occurrence is kept, and later ones are removed if they form a long enough run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    collect_list,
    count_if,
    lag,
    lit,
    rank,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.functions import col

from riskloom.llm.batches import sizes_to_offsets, split_text_batches
from riskloom.llm.relations import named
from riskloom.operators.skew import lookup_join
from riskloom.sources.scratch import materialize

_SLICE_BYTES = 2 << 20
# Rolling window size. It equals the hash width in bits, because the hash shifts by one bit per byte.
_WINDOW_BYTES = 16
_NO_BOUNDARY = 0xFFFF
_DOCUMENT_KEYS = ["id", "version"]
_CHUNKS_SCHEMA = "digest bigint, id bigint, version int, start int, size int, words int, is_repeat boolean"


@dataclass(frozen=True)
class Chunker:
    """Content-defined chunker for UTF-8 text.

    Chunks are longer than ``radius`` bytes, except at either end of a text, and average about twice that size.
    """

    radius: int = 16
    max_bytes: int = 56
    seed: int = 1

    def __post_init__(self) -> None:
        if not 0 < self.radius <= self.max_bytes - 4:
            raise ValueError(
                "max_bytes must exceed a positive radius by a character of four bytes at least"
            )

    def gear_hashes(self, data: np.ndarray) -> np.ndarray:
        """Compute ``hash = (hash << 1) + gear[byte]`` at every byte, vectorized by repeatedly doubling the window."""
        hashes = np.random.default_rng(self.seed).integers(
            0, 1 << _WINDOW_BYTES, 256, np.uint16
        )[data]
        for width in (1, 2, 4, 8):
            hashes[width:] += hashes[:-width] << width
        return hashes

    def split(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
        """Split UTF-8 texts into chunks and return each chunk's text index, offset within that text and bytes."""
        # Zero padding keeps hash windows and local-minimum windows from spanning two texts.
        padding = max(_WINDOW_BYTES, self.radius)
        joined = bytes(padding).join([b"", *texts, b""])
        sizes = np.array([len(text) for text in texts], np.int64)
        starts = sizes_to_offsets(sizes + padding)[:-1] + padding
        ranks = self._cut_ranks(np.frombuffer(joined, np.uint8))
        ranks[np.append(0, starts + sizes)[:, None] + np.arange(padding)] = _NO_BOUNDARY

        minima = _sliding_minimum(ranks, self.radius)
        inner = slice(self.radius, len(ranks) - self.radius)
        is_boundary = np.zeros(len(ranks), bool)
        is_boundary[inner] = (ranks[inner] < minima[: -self.radius - 1]) & (
            ranks[inner] <= minima[self.radius + 1 :]
        )
        is_boundary[starts] = is_boundary[starts + sizes] = True
        self._cut_long_chunks(is_boundary, ranks)

        bounds = np.flatnonzero(is_boundary)
        text_indices = np.searchsorted(starts, bounds[:-1], "right") - 1
        offsets = bounds[:-1] - starts[text_indices]
        in_text = offsets < sizes[text_indices]
        chunks = [
            joined[start:stop]
            for start, stop in zip(
                bounds[:-1][in_text].tolist(), bounds[1:][in_text].tolist()
            )
        ]
        return text_indices[in_text], offsets[in_text], chunks

    def _cut_ranks(self, data: np.ndarray) -> np.ndarray:
        """Rank the boundary before each byte (lower is better), preferring word starts and never splitting a character."""
        ranks = np.full(len(data), _NO_BOUNDARY, np.uint16)
        inside_word = (data[:-1] > 0x20) | (data[1:] <= 0x20)
        ranks[1:] = (self.gear_hashes(data)[:-1] >> 2) | (
            inside_word.astype(np.uint16) << 14
        )
        ranks[(data & 0xC0) == 0x80] = _NO_BOUNDARY
        return ranks

    def _cut_long_chunks(self, is_boundary: np.ndarray, ranks: np.ndarray) -> None:
        """Split chunks longer than ``max_bytes`` (e.g. in periodic text) at the last best-ranked position."""
        bounds = np.flatnonzero(is_boundary)
        for chunk_index in np.flatnonzero(np.diff(bounds) > self.max_bytes):
            start, stop = bounds[chunk_index : chunk_index + 2]
            while stop - start > self.max_bytes:
                start += (
                    self.max_bytes
                    - ranks[start + self.max_bytes : start + self.radius : -1].argmin()
                )
                is_boundary[start] = True


def remove_repeated_passages(
    documents: DataFrame,
    min_bytes: int = 128,
    min_words: int = 20,
    chunker: Chunker = Chunker(),
    id_column: str = "doc_id",
    text_column: str = "text",
    spans_column: str | None = None,
) -> DataFrame:
    """Return every row of ``documents`` with duplicate passages removed from its text.

    A chunk is a duplicate if its digest appears in a document with a smaller id or earlier in the same document.
    A run of duplicate chunks is removed if it reaches ``min_bytes`` or, for short words, ``min_words``; shorter
    runs are treated as common phrases and kept. About 30 bytes at each end of a duplicate passage are also kept,
    because their chunks overlap the surrounding text. If ``spans_column`` is given, that column is set to the
    (``start``, ``stop``) byte ranges removed from the original text.

    Null texts, empty texts and rows with a null id pass through unchanged. A fully duplicated text becomes empty.
    Rows with the same id and text count as one document and get the same result; different texts that share an id
    are ordered by their hash.
    """
    rows = documents.select(
        named(id_column).cast("bigint").alias("id"),
        F.hash(named(text_column)).alias("version"),
        named(text_column).cast("binary").alias("text"),
        struct(
            *[named(name) for name in documents.columns if name != text_column]
        ).alias("others"),
    )
    chunks = _split_into_chunks(rows.select(*_DOCUMENT_KEYS, "text").dropna(), chunker)
    duplicate_spans = materialize(
        _merge_duplicate_spans(_find_duplicate_chunks(chunks), min_bytes, min_words)
    )
    with_spans = lookup_join(
        rows, duplicate_spans, _DOCUMENT_KEYS, "left", extra_bytes=32 * size("spans")
    )

    # Only send texts with spans to remove to the Python UDF.
    deduplicated_text = arrow_udf(_remove_spans, "binary")(
        when(col("spans").isNotNull(), col("text")), "spans"
    )
    columns = {name: col("others")[name] for name in documents.columns}
    columns[text_column] = coalesce(deduplicated_text, "text").cast("string")
    if spans_column:
        columns[spans_column] = coalesce("spans", array())
    return with_spans.select([column.alias(name) for name, column in columns.items()])


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _count_words(chunks: list[bytes], sizes: np.ndarray) -> np.ndarray:
    """Count the words followed by whitespace within each chunk."""
    is_space = np.frombuffer(b"".join([*chunks, b" "]), np.uint8) <= 0x20
    bounds = sizes_to_offsets(sizes)
    is_word_end = ~is_space[:-1] & is_space[1:]
    is_word_end[bounds[1:] - 1] = False
    return np.add.reduceat(is_word_end, bounds[:-1], dtype=np.int32)


def _split_into_chunks(texts: DataFrame, chunker: Chunker) -> DataFrame:
    """Return one row per chunk, with ``is_repeat`` set if it occurs earlier in the same batch (a few megabytes)."""

    def build_chunk_records(batch: pa.RecordBatch) -> pa.RecordBatch:
        text_indices, offsets, chunks = chunker.split(batch["text"].to_pylist())
        sizes = np.fromiter(map(len, chunks), np.int32, len(chunks))
        columns = {
            "digest": np.fromiter(
                map(xxhash.xxh3_64_intdigest, chunks), np.uint64, len(chunks)
            ).view(np.int64),
            "id": batch["id"].to_numpy()[text_indices],
            "version": batch["version"].to_numpy()[text_indices],
            "start": offsets.astype(np.int32),
            "size": sizes,
            "words": _count_words(chunks, sizes),
        }
        _, first_indices, inverse = np.unique(
            columns["digest"], return_index=True, return_inverse=True
        )
        differs_from_first = [
            columns[name] != columns[name][first_indices[inverse]]
            for name in (*_DOCUMENT_KEYS, "start")
        ]
        return pa.record_batch(
            columns | {"is_repeat": np.any(differs_from_first, axis=0)}
        )

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, _SLICE_BYTES):
            keys = np.column_stack([batch[name] for name in _DOCUMENT_KEYS])
            yield build_chunk_records(
                batch.take(np.unique(keys, axis=0, return_index=True)[1])
            )

    return texts.mapInArrow(chunk_partition, _CHUNKS_SCHEMA)


def _find_duplicate_chunks(chunks: DataFrame) -> DataFrame:
    """Return every occurrence of each digest except the first.

    Chunks already flagged as duplicates need no comparison and are salted to avoid skew, so a digest that appears
    in every document sends only one row per batch to its unsalted partition.
    """
    salted = chunks.withColumn("salt", when(col("is_repeat"), F.hash("id", "start")))
    occurrence_rank = rank().over(
        Window.partitionBy("digest", "salt").orderBy(*_DOCUMENT_KEYS, "start")
    )
    duplicates = salted.withColumn("place", occurrence_rank).filter(
        "is_repeat OR place > 1"
    )
    return duplicates.select(
        *_DOCUMENT_KEYS, "start", (col("start") + col("size")).alias("stop"), "words"
    )


def _merge_duplicate_spans(
    duplicates: DataFrame, min_bytes: int, min_words: int
) -> DataFrame:
    """Merge adjacent duplicate chunks and return, per document, the sorted ``spans`` long enough to remove."""
    document_window = Window.partitionBy(*_DOCUMENT_KEYS).orderBy("start")
    is_run_start = coalesce(col("start") > lag("stop").over(document_window), lit(True))
    flagged = duplicates.withColumns(
        {"opens": is_run_start, "last_start": lag("start").over(document_window)}
    )
    runs = flagged.withColumn("run", count_if("opens").over(document_window))
    # Duplicate rows in different batches emit the same chunk, so count its words only once.
    word_count = F.sum(
        when(~col("start").eqNullSafe(col("last_start")), col("words"))
    ).alias("words")
    spans = runs.groupBy(*_DOCUMENT_KEYS, "run").agg(
        F.min("start").alias("start"), F.max("stop").alias("stop"), word_count
    )
    long_spans = spans.filter(
        (col("stop") - col("start") >= min_bytes) | (col("words") >= min_words)
    )
    return long_spans.groupBy(*_DOCUMENT_KEYS).agg(
        sort_array(collect_list(struct("start", "stop"))).alias("spans")
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def remove_ranges(text: bytes, ranges: list[dict[str, int]]) -> bytes:
        bounds = [{"stop": 0}, *ranges, {"start": len(text)}]
        return b"".join(
            text[before["stop"] : after["start"]] for before, after in pairwise(bounds)
        )

    cleaned = [
        remove_ranges(text.as_py(), ranges.as_py()) if text.is_valid else None
        for text, ranges in zip(texts, spans)
    ]
    return pa.array(cleaned, pa.binary())
