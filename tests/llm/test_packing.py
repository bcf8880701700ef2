import random
import struct
import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm.configurations import plan_packing
from riskloom.llm.packing import assemble_sequences, tokenize_and_split, pack
from riskloom.llm.queries import packed_pieces, read_table
from riskloom.session import create_small_df
from tests.llm.corpora import documents, generate_text, with_extra_columns


def best_fit_decreasing(histogram, capacity):
    remaining_capacities = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        best_fit = min(
            (remaining for remaining in remaining_capacities if remaining >= length),
            default=capacity,
        )
        if best_fit < capacity:
            remaining_capacities.remove(best_fit)
        remaining_capacities.append(best_fit - length)
    return len(remaining_capacities)


def assert_gapless(pieces, capacity):
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity


@settings(max_examples=40, deadline=None)
@given(
    st.dictionaries(
        st.integers(1, 40), st.integers(1, 5) | st.integers(1, 10**12), max_size=12
    )
)
def test_plan_allocates_exactly_one_slot_per_piece(histogram):
    plan = plan_packing(histogram, 40)
    slot_counts = Counter()
    for configuration, num_sequences in plan.uses.items():
        assert 0 < sum(length * count for length, count in configuration) <= 40
        slot_counts.update(
            {length: count * num_sequences for length, count in configuration}
        )
    assert slot_counts == histogram
    assert plan.lower_bound <= plan.sequences <= plan.lower_bound * 1.02 + 2


@pytest.mark.parametrize(
    ("histogram", "optimum"),
    [
        ({51: 60, 27: 60, 26: 60, 23: 120}, 90),
        ({40: 100, 30: 200}, 100),
        ({44: 90, 28: 180}, 90),
    ],
)
def test_planner_finds_optima_that_greedy_packing_misses(histogram, optimum):
    assert (
        plan_packing(histogram, 100).sequences
        == optimum
        < best_fit_decreasing(histogram, 100)
    )


def test_planner_beats_greedy_packing_on_lengths_near_a_third_of_capacity():
    rng = random.Random(0)
    histogram = Counter(rng.randint(64, 128) for _ in range(3_000))
    plan = plan_packing(histogram, 256)
    assert (
        plan.sequences <= plan.lower_bound * 1.01
        and plan.sequences < 0.95 * best_fit_decreasing(histogram, 256)
    )


def test_documents_round_trip_through_packed_sequences(
    spark, as_if_large, vocabulary, tokenizer
):
    rows = [(doc_id, generate_text(doc_id, doc_id % 20)) for doc_id in range(60)] + [
        (None, "no id"),
        (60, None),
    ]
    rows += [
        (61, generate_text(61, 3_000)),
        (62, "a " * 31),
        (63, "a " * 32),
        *[(64, "the same row")] * 30,
    ]
    pieces_df = tokenize_and_split(
        with_extra_columns(documents(spark, rows), "length", "id"),
        vocabulary,
        32,
        end_id=0,
    )
    packed_df = pack(with_extra_columns(pieces_df, "rank", "lane", "offset"), 32)
    pieces = packed_df.collect()
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }

    expected = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected += [
            (doc_id, start // 32, start, ids[start : start + 32])
            for start in range(0, len(ids), 32)
        ]
    actual = [
        (
            row.doc_id,
            row.piece,
            row.start,
            sequences[row.sequence_id].ids[row.offset :][: row.length],
        )
        for row in pieces
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)
    assert all(
        row.offset in sequences[row.sequence_id].offsets and row.rank == "rank"
        for row in pieces
    )
    assert_gapless(pieces, 32)


def test_pack_leaves_null_and_zero_lengths_unassigned_and_rejects_oversized_pieces(
    spark,
):
    pieces_df = create_small_df(
        spark,
        [(1, 0, None), (2, 0, 0), (3, 0, 9)],
        "doc_id bigint, piece int, length int",
    )
    assert {row.doc_id: row.offset for row in pack(pieces_df, 9).collect()} == {
        1: None,
        2: None,
        3: 0,
    }
    with pytest.raises(ValueError, match="between 1 and 8"):
        pack(pieces_df, 8)


def test_empty_input_produces_no_sequences(spark, vocabulary):
    assert (
        pack(
            tokenize_and_split(documents(spark, []), vocabulary, 8, end_id=0), 8
        ).collect()
        == []
    )


def test_manifest_matches_reference_checksums_and_uses_minimum_sequences(
    spark, small_dir, tokenizer
):
    texts = dict(
        read_table(spark, small_dir, "documents").select("doc_id", "text").collect()
    )
    ids = {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        for doc_id, text in texts.items()
    }
    pieces = packed_pieces(spark, small_dir).collect()
    total_tokens = sum(map(len, ids.values()))
    assert sum(piece.length for piece in pieces) == total_tokens
    for piece in pieces:
        expected_ids = ids[piece.doc_id][piece.start :][:2_048]
        assert piece.ids_crc32 == zlib.crc32(
            struct.pack(f"<{piece.length}I", *expected_ids)
        )
    assert_gapless(pieces, 2_048)
    assert len({piece.sequence_id for piece in pieces}) == -(-total_tokens // 2_048)
