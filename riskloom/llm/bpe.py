"""BPE encoding by tree concatenation (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023).

A long text is recursively split in half, ignoring word boundaries, and the leaves are encoded in parallel. Adjacent
encodings are concatenated by re-encoding a window of tokens around their boundary. If the first and last tokens of
the window are unchanged, no merge extends beyond it and the result is identical to encoding the whole text.
Otherwise the window size doubles.

The tree is used at two levels: the leaves of a long text are distributed across tasks, and within a task oversized
words are split further, because merging takes one iteration per distinct pair in the longest word.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, concat_ws, explode, lit, octet_length, sha2
from pyspark.sql.functions import col

from riskloom.llm.batches import (
    sizes_to_offsets,
    flatten_lists,
    to_list_array,
    map_groups,
    unflatten_lists,
    slice_by_size,
    split_text_batches,
)
from riskloom.llm.relations import select_id_and_text
from riskloom.llm.vocabulary import Vocabulary

# Longer texts are split into leaves of at most this many bytes and distributed across tasks.
LEAF_BYTES = 32_768
MAX_WORD_LENGTH = 128
_INITIAL_WINDOW_SIZE = 2
SLICE_BYTES = 4 << 20
_SLICE_SYMBOLS = 1 << 17


def encode(
    documents_df: DataFrame,
    vocabulary: Vocabulary,
    id_column: str = "doc_id",
    text_column: str = "text",
    leaf_bytes: int = LEAF_BYTES,
) -> DataFrame:
    """Return each row's ID and the token ``ids`` of its full text, without adding special tokens.

    Null text is treated as empty and produces no tokens. Rows with null or duplicate IDs are encoded
    independently, like any other row. Other columns are ignored.
    """

    def encode_short_texts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, SLICE_BYTES):
            yield pa.record_batch(
                {"id": batch["id"], "ids": encode_texts(vocabulary, batch["text"])}
            )

    texts_df = select_id_and_text(documents_df, id_column, text_column)
    is_long = octet_length("text") > leaf_bytes
    short_encoded_df = texts_df.filter(~is_long).mapInArrow(
        encode_short_texts, "id bigint, ids array<int>"
    )
    long_encoded_df = _encode_distributed(
        texts_df.filter(is_long), vocabulary, leaf_bytes
    )
    return short_encoded_df.unionByName(long_encoded_df).withColumnRenamed(
        "id", id_column
    )


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode token ``ids`` to text, including special tokens. Null input decodes to an empty string."""

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        chunks = slice_by_size(
            id_lists.value_lengths().fill_null(0).to_numpy(), _SLICE_SYMBOLS
        )
        return pa.concat_arrays(
            [vocabulary.decode(id_lists[chunk]) for chunk in chunks]
        )

    return arrow_udf(decode_batch, "string")(ids)


def encode_texts(vocabulary: Vocabulary, texts: pa.Array) -> pa.ListArray:
    """Encode texts to token IDs within the current task. Each unique whitespace-delimited segment is encoded once."""
    unique_segments, segment_indices = _split_unique_segments(vocabulary, texts)
    tokens, offsets = flatten_lists(
        _encode_runs(vocabulary, vocabulary.spell(unique_segments))
    )
    return _assemble_segments(unflatten_lists(tokens >> 1, offsets), segment_indices)


def split_into_leaves(symbols: np.ndarray, max_length: int) -> list[np.ndarray]:
    """Split ``symbols`` in half repeatedly until no leaf exceeds ``max_length`` symbols."""
    return np.array_split(
        symbols, 1 << (max(len(symbols) - 1, 0) // max_length).bit_length()
    )


def merge_encoded_leaves(
    vocabulary: Vocabulary, trees: list[list[np.ndarray]]
) -> list[np.ndarray]:
    """Merge each tree's encoded leaves pairwise into one token sequence. The leaf count must be a power of two."""
    while pairs := [pair for nodes in trees for pair in zip(nodes[::2], nodes[1::2])]:
        merged = iter(_merge_encoded_pairs(vocabulary, pairs))
        trees = [list(islice(merged, len(nodes) // 2)) or nodes for nodes in trees]
    return [nodes[0] for nodes in trees]


def _merge_encoded_pairs(
    vocabulary: Vocabulary, pairs: list[tuple[np.ndarray, np.ndarray]]
) -> list[np.ndarray]:
    """Return the encoding of each concatenated pair by re-encoding an expanding window around its boundary."""
    merged, pending, window_size = {}, dict(enumerate(pairs)), _INITIAL_WINDOW_SIZE
    while pending:
        windows = to_list_array(
            [
                np.concatenate([left[-window_size:], right[:window_size]])
                for left, right in pending.values()
            ]
        )
        reencoded = _to_numpy_arrays(vocabulary.merge(vocabulary.unmerge(windows)))
        for (index, (left, right)), window in zip(list(pending.items()), reencoded):
            is_left_stable = window_size >= len(left) or window[0] == left[-window_size]
            is_right_stable = (
                window_size >= len(right) or window[-1] == right[window_size - 1]
            )
            if is_left_stable and is_right_stable:
                merged[index] = np.concatenate(
                    [left[:-window_size], window, right[window_size:]]
                )
                del pending[index]
        window_size *= 2
    return [merged[index] for index in range(len(pairs))]


def _encode_runs(vocabulary: Vocabulary, sequences: pa.ListArray) -> pa.ListArray:
    """Apply BPE merges to symbol sequences. A sequence with an oversized word is encoded as a tree of short leaves."""
    encoded = [sequences[:0]]
    for chunk in slice_by_size(sequences.value_lengths().to_numpy(), _SLICE_SYMBOLS):
        symbols, offsets = flatten_lists(sequences[chunk])
        word_offsets = np.sort(
            np.concatenate([np.flatnonzero(symbols & 1) + 1, offsets])
        )
        long_word_starts = word_offsets[:-1][np.diff(word_offsets) > MAX_WORD_LENGTH]
        has_long_word = np.isin(
            np.arange(len(offsets) - 1),
            np.searchsorted(offsets, long_word_starts, "right") - 1,
        )
        merged = vocabulary.merge(sequences[chunk].filter(~has_long_word))
        if has_long_word.any():
            trees = [
                split_into_leaves(sequence, MAX_WORD_LENGTH)
                for sequence in _to_numpy_arrays(sequences[chunk].filter(has_long_word))
            ]
            leaves = iter(
                _to_numpy_arrays(
                    _encode_runs(
                        vocabulary,
                        to_list_array([leaf for tree in trees for leaf in tree]),
                    )
                )
            )
            roots = to_list_array(
                merge_encoded_leaves(
                    vocabulary, [list(islice(leaves, len(tree))) for tree in trees]
                )
            )
            merged = pa.concat_arrays([merged, roots]).take(
                np.argsort(np.argsort(has_long_word, stable=True))
            )
        encoded.append(merged)
    return pa.concat_arrays(encoded)


def _encode_distributed(
    texts_df: DataFrame, vocabulary: Vocabulary, leaf_bytes: int
) -> DataFrame:
    """Split texts into leaves, shuffle the leaves across tasks for encoding, then regroup and merge them by text."""

    def split_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, SLICE_BYTES):
            unique_segments, segment_indices = _split_unique_segments(
                vocabulary, batch["text"]
            )
            trees = [
                split_into_leaves(sequence, leaf_bytes)
                for sequence in _to_numpy_arrays(
                    _assemble_segments(
                        vocabulary.spell(unique_segments), segment_indices
                    )
                )
            ]
            rows = batch.drop_columns("text").take(
                [row_index for row_index, tree in enumerate(trees) for _ in tree]
            )
            leaf_indices = pa.array(
                [index for tree in trees for index in range(len(tree))], pa.int32()
            )
            symbols = to_list_array([leaf for tree in trees for leaf in tree])
            yield rows.append_column("leaf", leaf_indices).append_column(
                "symbols", symbols
            )

    def encode_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.drop_columns("symbols").append_column(
                "tokens", _encode_runs(vocabulary, batch["symbols"])
            )

    def merge_leaf_groups(batch: pa.RecordBatch, offsets: np.ndarray) -> pa.RecordBatch:
        leaves = _to_numpy_arrays(batch["tokens"])
        roots = merge_encoded_leaves(
            vocabulary, [leaves[start:stop] for start, stop in pairwise(offsets)]
        )
        rows = batch.select(["id", "count"]).take(offsets[:-1])
        return rows.append_column(
            "ids", to_list_array([tokens >> 1 for tokens in roots])
        )

    keyed_df = texts_df.withColumn("tree", concat_ws(":", "id", sha2("text", 256)))
    leaves_df = keyed_df.mapInArrow(
        split_texts, "id bigint, tree string, leaf int, symbols array<int>"
    )
    # Count duplicate rows and encode them once, so a group never contains more than one text.
    deduplicated_df = leaves_df.groupBy(leaves_df.columns).count()
    encoded_df = deduplicated_df.mapInArrow(
        encode_leaves,
        "id bigint, tree string, leaf int, count bigint, tokens array<int>",
    )
    merged_df = map_groups(
        encoded_df,
        ["tree"],
        ["leaf"],
        merge_leaf_groups,
        "id bigint, count bigint, ids array<int>",
    )
    return merged_df.withColumn(
        "copy", explode(F.sequence(lit(1), col("count")))
    ).select("id", "ids")


def _split_unique_segments(
    vocabulary: Vocabulary, texts: pa.Array
) -> tuple[pa.Array, pa.ListArray]:
    """Return the unique segments that can be tokenized independently, and each text as a list of segment indices."""
    texts = texts.cast(pa.string())
    unsplit = unflatten_lists(texts, np.arange(len(texts) + 1))
    segments = (
        pc.ascii_split_whitespace(texts) if vocabulary.splits_at_spaces else unsplit
    )
    dict_encoded = segments.flatten().dictionary_encode()
    return dict_encoded.dictionary, unflatten_lists(
        dict_encoded.indices, sizes_to_offsets(segments.value_lengths().to_numpy())
    )


def _assemble_segments(
    segments: pa.ListArray, segment_indices: pa.ListArray
) -> pa.ListArray:
    flat_indices, text_offsets = flatten_lists(segment_indices)
    values, offsets = flatten_lists(segments.take(flat_indices))
    return unflatten_lists(values, offsets[text_offsets])


def _to_numpy_arrays(lists: pa.ListArray) -> list[np.ndarray]:
    values, offsets = flatten_lists(lists)
    return [values[start:stop] for start, stop in pairwise(offsets.tolist())]
