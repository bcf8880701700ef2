import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from riskloom.llm.minhash import (
    MinHash,
    drop_near_duplicates,
    cluster_near_duplicates,
    compute_shingle_sets,
)
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    documents,
    least_reachable,
    generate_text,
    with_extra_columns,
    words,
)


def shingles(text, size):
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[start : start + size])
        for start in range(max(len(tokens) - size + 1, min(len(tokens), 1)))
    }


def edited(base_words, num_edits, seed):
    edited_words = list(base_words)
    for index in random.Random(seed).sample(range(len(base_words)), num_edits):
        edited_words[index] = f"edit{seed}"
    return " ".join(edited_words)


def test_shingling_splits_on_ascii_whitespace_and_lowercases_only_ascii():
    texts = [
        "",
        " \t\r\n",
        "One",
        "a b",
        "A\x0bb\x0c",
        "É x",
        "é x",
        "a\xa0b",
        "a b c a b c a b c",
        "a b c d",
        "\x00",
    ]
    shingle_sets = compute_shingle_sets(pa.array(texts), 3)
    assert [len(shingle_set) for shingle_set in shingle_sets] == [
        len(shingles(text, 3)) for text in texts
    ]
    for (a, set_a), (b, set_b) in combinations(zip(texts, shingle_sets), 2):
        assert len(np.intersect1d(set_a, set_b)) == len(shingles(a, 3) & shingles(b, 3))


@pytest.mark.parametrize("bits", [1, 2, 4, 8])
@pytest.mark.parametrize("similarity", [0.0, 0.5, 0.8])
def test_corrected_jaccard_estimate_is_unbiased(bits, similarity):
    minhash = MinHash(bits=bits)
    unions = np.random.default_rng(0).integers(0, 1 << 64, (300, 200), np.uint64)
    num_exclusive = round(200 * (1 - similarity) / 2)
    (_, left), (_, right) = minhash.sketch(
        list(unions[:, num_exclusive:])
    ), minhash.sketch(list(unions[:, : 200 - num_exclusive]))
    assert left.shape[1] == -(-minhash.hashes * bits // 64)
    assert minhash.estimate(left, right).mean() == pytest.approx(similarity, abs=0.015)


def test_pairs_at_threshold_share_a_band_and_pass_estimate_filter():
    minhash = MinHash()
    unions = np.random.default_rng(1).integers(0, 1 << 64, (5_000, 10), np.uint64)
    (left_keys, left), (right_keys, right) = minhash.sketch(
        list(unions[:, 1:])
    ), minhash.sketch(list(unions[:, :-1]))
    assert (left_keys == right_keys).any(axis=1).all()
    assert (left_keys == right_keys).mean() == pytest.approx(
        0.8**minhash.band_rows, abs=0.01
    )
    assert (minhash.estimate(left, right) >= minhash.least_estimate()).all()


def test_components_match_brute_force_with_skewed_buckets(spark, as_if_large):
    tight_base = words(1, 200)
    loose_base = words(2, 150)
    chain = words(3, 200)
    passage = generate_text(4, 60)
    texts = [
        *[edited(tight_base, 1, seed) for seed in range(60)],
        *[edited(loose_base, 1 + seed % 5, seed) for seed in range(50)],
        *[" ".join(chain[start : start + 100]) for start in range(0, 100, 8)],
        *[f"{passage} {generate_text(seed, seed % 15)}" for seed in range(100, 140)],
        *[generate_text(5, 30)] * 40,
        *[
            "a b c d e f g h",
            "a b c d e f g",
            "p q r s t u v",
            "p q r s t u",
            "Two Words",
            "two  words",
            "two",
        ],
        *[None, "", "  ", None, generate_text(6, 60_000), generate_text(6, 59_000)],
    ]
    random.Random(0).shuffle(texts)
    shingle_sets = [shingles(text, 4) for text in texts]
    edges = [
        (a, b)
        for (a, set_a), (b, set_b) in combinations(enumerate(shingle_sets), 2)
        if set_a and 9 * len(set_a & set_b) >= 4 * (len(set_a) + len(set_b))
    ]
    expected = [
        {
            "doc_id": doc_id,
            "n_shingles": len(shingle_sets[doc_id]),
            "component_id": root,
            "kept": doc_id == root,
            "n_rows": 1,
        }
        for doc_id, root in least_reachable(range(len(texts)), edges).items()
    ]
    minhash = MinHash(shingle_words=4, block_rows=16)
    assert_same_rows(
        cluster_near_duplicates(documents(spark, enumerate(texts)), minhash), expected
    )


def test_keeps_one_row_per_component_with_duplicate_and_null_ids(spark):
    text_a = generate_text(1, 40)
    text_b = generate_text(2, 40)
    rows = [
        (5, text_a),
        (5, text_a),
        (9, text_a),
        (None, text_a),
        (None, text_a),
        (7, text_b),
        (7, "other"),
        (8, None),
    ]
    input_df = with_extra_columns(
        documents(spark, rows), "id", "kept", "n_rows", "version", "a.b"
    )
    deduped_df = drop_near_duplicates(input_df)
    assert deduped_df.columns == input_df.columns
    assert sorted((row.doc_id or 0, row.kept) for row in deduped_df.collect()) == [
        (n, "kept") for n in (0, 0, 5, 7, 8)
    ]


def test_empty_input_returns_no_components(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []
