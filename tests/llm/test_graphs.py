import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

from riskloom.llm.components import LINKS_SCHEMA, connected_components
from riskloom.llm.tiles import NO_COHORT, replicate_to_tiles
from riskloom.session import create_small_df
from riskloom.sources.scratch import ScratchTables
from tests.llm.corpora import least_reachable


def test_connected_components_handles_chains_stars_and_cycles(spark, as_if_large):
    chain = random.Random(0).sample(range(-20, 20), 40)
    edges = [
        *pairwise(chain),
        *[(500, leaf) for leaf in range(100, 300)],
        (7, 7),
        (900, 900),
        (600, 601),
        (601, 600),
    ]
    with ScratchTables(spark) as scratch:
        actual = connected_components(
            create_small_df(spark, edges, LINKS_SCHEMA), scratch
        ).collect()
    expected = least_reachable({node for edge in edges for node in edge}, edges)
    assert sorted(map(tuple, actual)) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_tiles_cover_each_candidate_pair_once_with_linear_cohort_cost(spark):
    cohorts = {
        row_id: NO_COHORT if row_id < 12 else 0 if row_id < 400 else 1
        for row_id in range(405)
    }
    rows = [(1, row_id, cohort, 1) for row_id, cohort in cohorts.items()]
    members_df = create_small_df(
        spark, rows, "group int, id bigint, cohort int, load int"
    )
    with ScratchTables(spark) as scratch:
        replicated_rows = replicate_to_tiles(
            members_df, ["group"], 10, scratch
        ).collect()

    tiles = defaultdict(list)
    for row in sorted(replicated_rows):
        tiles[row.low, row.high].append(row)
    pair_counts = Counter(
        (a.id, b.id)
        for (low, high), tile in tiles.items()
        for a, b in combinations(tile, 2)
        if low == high or a.block != b.block
    )
    expected_pairs = [
        (a, b)
        for a, b in combinations(cohorts, 2)
        if cohorts[a] == NO_COHORT or cohorts[a] != cohorts[b]
    ]
    assert pair_counts == Counter(expected_pairs)
    assert max(map(len, tiles.values())) <= 40 and len(replicated_rows) < 5 * len(rows)
