import math

import numpy as np

from riskloom.llm.hyperplanes import HyperplaneLSH, find_near_duplicate_vectors
from riskloom.session import create_small_df
from tests.compare import assert_same_rows
from tests.llm.corpora import least_reachable, with_extra_columns

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def test_lsh_shape_bounds_miss_rate_and_bucket_size_at_any_scale():
    for num_vectors in (10, 10**6, 10**10):
        tables, bits = HyperplaneLSH().shape(num_vectors)
        assert (
            1 - (1 - math.acos(0.93) / math.pi) ** bits
        ) ** tables <= 1e-4 and num_vectors / 2**bits <= 256


def test_edge_counts_and_components_match_brute_force(spark, as_if_large):
    rng = np.random.default_rng(0)
    tight_center, loose_center, x_axis, y_axis = np.linalg.qr(rng.normal(size=(16, 4)))[
        0
    ].T
    vectors = rng.permutation(
        [
            *(tight_center + rng.normal(0, 0.02, (90, 16))),
            *(loose_center + rng.normal(0, 0.07, (70, 16))),
            *[
                math.cos(angle) * x_axis + math.sin(angle) * y_axis
                for angle in np.arange(0, 3, 0.35)
            ],
            *[loose_center] * 20,
            loose_center * 1e200,
            *rng.normal(size=(80, 16)),
        ]
    )
    labels = np.arange(len(vectors)) % 5 // 4
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    unit_vectors = scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    expected = [
        {
            "vec_id": vec_id,
            "n_links": int(adjacency[vec_id].sum()) - 1,
            "component_id": root,
            "kept": vec_id == root,
        }
        for vec_id, root in least_reachable(
            range(len(vectors)), np.argwhere(adjacency).tolist()
        ).items()
    ]
    input_df = create_small_df(
        spark, zip(range(len(vectors)), vectors.tolist(), labels.tolist()), SCHEMA
    )
    lsh = HyperplaneLSH(block_rows=16, miss_rate=1e-6)
    assert_same_rows(
        find_near_duplicate_vectors(input_df, lsh, label_column="label"), expected
    )


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(invalid_vectors)]
    rows += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (22, [1.0, 2.0, 0.0], 0),
        (23, [1.0, 2.0], 1),
    ]
    rows += [
        (None, [1.0, 2.0], 0),
        (30, [1.0, 2.0], 0),
        (30, [1.0, 2.0], 0),
        (31, [2.0, 4.1], 0),
    ]
    input_df = with_extra_columns(
        create_small_df(spark, rows, SCHEMA), "id", "scope", "n_links"
    )
    actual = find_near_duplicate_vectors(input_df, label_column="label").collect()
    singletons = [
        (vec_id, 0, vec_id, True) for vec_id in (*range(12), 20, 21, 22, 23, None)
    ]
    assert sorted(map(tuple, actual), key=str) == sorted(
        [*singletons, (30, 1, 30, True), (31, 1, 30, False)], key=str
    )


def test_empty_input_returns_no_components(spark):
    assert (
        find_near_duplicate_vectors(create_small_df(spark, [], SCHEMA)).collect() == []
    )
