"""Pack tokenized documents into training sequences without truncating any that would fit.

Only the length histogram is collected to the driver. The packing plan built from it (see ``configurations``) has
one slot per piece, and the n-th piece of a given length is assigned to the n-th slot of that length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Mapping, Sequence
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    collect_list,
    expr,
    flatten,
    least,
    lit,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.functions import col

from riskloom.llm.batches import (
    sizes_to_offsets,
    flatten_lists,
    unflatten_lists,
    split_text_batches,
)
from riskloom.llm.bpe import SLICE_BYTES, encode_texts
from riskloom.llm.configurations import PackingPlan, plan_packing
from riskloom.llm.relations import select_id_and_text, named
from riskloom.llm.vocabulary import Vocabulary
from riskloom.operators.ordering import number_rows
from riskloom.session import create_small_df
from riskloom.sources.scratch import materialize

_PLACEMENTS_SCHEMA = "length bigint, first_rank bigint, end_rank bigint, pieces bigint, first_sequence bigint, first_offset bigint"


def tokenize_and_split(
    documents: DataFrame,
    vocabulary: Vocabulary,
    capacity: int,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
    keep_ids: bool = True,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split the tokens into pieces of at most ``capacity``.

    Returns one row per piece: the document id, ``piece``, ``start``, ``length``, ``ids_crc32`` and ``ids``. The
    checksum covers the token ids as little-endian 32-bit integers. If ``keep_ids`` is false, ``ids`` is omitted.

    Only documents longer than ``capacity`` tokens are split, and all pieces but the last are full. A null or empty
    text yields just the end token. Rows with a null or duplicate id are processed like any other.
    """

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, SLICE_BYTES):
            tokens, offsets = flatten_lists(encode_texts(vocabulary, batch["text"]))
            doc_lengths, ids = np.diff(offsets) + 1, np.insert(
                tokens, offsets[1:], end_id
            ).astype("<i4")
            doc_idx = np.repeat(
                np.arange(len(doc_lengths)), -(-doc_lengths // capacity)
            )
            piece_idx = np.arange(len(doc_idx)) - np.searchsorted(doc_idx, doc_idx)
            lengths = np.minimum(doc_lengths[doc_idx] - piece_idx * capacity, capacity)
            columns = {
                "id": batch["id"].take(doc_idx),
                "piece": piece_idx.astype(np.int32),
                "start": piece_idx * capacity,
                "length": lengths,
                "ids_crc32": [
                    zlib.crc32(ids[start:stop])
                    for start, stop in pairwise(sizes_to_offsets(lengths))
                ],
            }
            yield pa.record_batch(
                columns | {"ids": unflatten_lists(ids, sizes_to_offsets(lengths))}
                if keep_ids
                else columns
            )

    schema = "id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
    texts = select_id_and_text(documents, id_column, text_column)
    return texts.mapInArrow(
        tokenize_partition, f"{schema}, ids array<int>" if keep_ids else schema
    ).withColumnRenamed("id", id_column)


def pack(
    pieces: DataFrame, capacity: int, keys: Sequence[str] = ("doc_id", "piece")
) -> DataFrame:
    """Bin-pack rows by ``length`` into sequences of ``capacity`` tokens, setting ``sequence_id`` and ``offset``.

    Aims to minimize the number of sequences. Pieces in a sequence are contiguous from offset 0. Pieces of equal
    length are assigned in hash order of ``keys``; rows with null or duplicate keys each get their own slot. A piece
    with a null or non-positive length gets nulls in both columns. A piece longer than ``capacity`` raises an error.
    """
    spark = pieces.sparkSession
    staged = materialize(
        pieces.select(
            when(col("length") > 0, col("length").cast("bigint")).alias("length"),
            xxhash64(*map(named, keys)).alias("order"),
            spark_partition_id().alias("origin"),
            struct("*").alias("piece"),
        )
    )
    non_empty = staged.filter(col("length").isNotNull())
    histogram = dict(
        non_empty.groupBy(least("length", lit(capacity + 1))).count().collect()
    )
    # Safe to broadcast: the number of placement rows depends on the capacity, not on the number of pieces.
    placements = broadcast(
        create_small_df(
            spark,
            _generate_placements(plan_packing(histogram, capacity), histogram),
            _PLACEMENTS_SCHEMA,
        )
    )
    # The source partition id is only a salt that lets Spark spread the rows of a skewed key across tasks.
    ranked, _ = number_rows(non_empty, ["length", "order", "origin"], "rank")
    relative_rank = col("rank") - col("first_rank")
    assigned = ranked.join(placements, "length").filter(
        (relative_rank >= 0) & (col("rank") < col("end_rank"))
    )
    packed = assigned.select(
        "piece",
        expr("first_sequence + (rank - first_rank) DIV pieces").alias("sequence_id"),
        (col("first_offset") + relative_rank % col("pieces") * col("length")).alias(
            "offset"
        ),
    )
    all_pieces = packed.unionByName(
        staged.filter(col("length").isNull()).select("piece"), allowMissingColumns=True
    )
    passthrough = [
        col("piece")[name].alias(name)
        for name in pieces.columns
        if name.lower() not in ("sequence_id", "offset")
    ]
    return all_pieces.select(*passthrough, "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per sequence: its ``ids`` and the ``offsets`` where attention resets."""
    assigned = packed.filter(col("sequence_id").isNotNull()).repartition("sequence_id")
    grouped = assigned.groupBy("sequence_id").agg(
        sort_array(collect_list(struct("offset", "ids"))).alias("parts")
    )
    return grouped.select(
        "sequence_id",
        flatten("parts.ids").alias("ids"),
        col("parts.offset").alias("offsets"),
    )


def _generate_placements(
    plan: PackingPlan, histogram: Mapping[int, int]
) -> Iterator[tuple[int, ...]]:
    """Yield a ``_PLACEMENTS_SCHEMA`` row per configuration and length, with the range of piece ranks it covers."""
    lengths, sequence_id = sorted(histogram), 0
    next_rank = dict(
        zip(lengths, accumulate((histogram[length] for length in lengths), initial=1))
    )
    for configuration, n_sequences in plan.uses.items():
        offset = 0
        for length, n_pieces in configuration:
            yield length, next_rank[length], next_rank[
                length
            ] + n_sequences * n_pieces, n_pieces, sequence_id, offset
            next_rank[length] += n_sequences * n_pieces
            offset += length * n_pieces
        sequence_id += n_sequences
