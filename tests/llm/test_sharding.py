from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from riskloom.llm.queries import read_table, shuffled_shards
from riskloom.llm.sharding import fisher_yates, write_shards
from tests.llm.corpora import documents, generate_text, with_extra_columns


def validate_and_sort_shards(sharded_df, num_shards):
    """Assert that shards are balanced with contiguous slots, and return the rows sorted by shard and slot."""
    rows = sorted(sharded_df.collect(), key=lambda row: (row.shard, row.slot))
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    sizes = [len(slots_by_shard[shard]) for shard in range(num_shards)]
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())
    return rows


def test_every_permutation_is_equally_likely(spark):
    counts = Counter(
        tuple(row[0])
        for row in spark.range(12_000).select(fisher_yates(lit(4), col("id"))).collect()
    )
    assert len(counts) == 24 and all(
        sorted(permutation) == [0, 1, 2, 3] for permutation in counts
    )
    # Chi-squared critical value at the 99.9% level with 23 degrees of freedom.
    assert sum((count - 500) ** 2 / 500 for count in counts.values()) < 49.7


def test_shuffle_order_is_random_and_depends_only_on_seed(spark, output_dir):
    def shuffle_ids(name, num_partitions, seed):
        df = spark.range(3_001, numPartitions=num_partitions).withColumnRenamed(
            "id", "doc_id"
        )
        return [
            row.doc_id
            for row in validate_and_sort_shards(
                write_shards(df, f"{output_dir}/{name}", 7, seed), 7
            )
        ]

    first_order = shuffle_ids("first", 2, seed=1)
    assert sorted(first_order) == list(range(3_001)) and first_order == shuffle_ids(
        "again", 5, seed=1
    )
    other_orders = [
        range(3_001),
        np.roll(first_order, 1),
        shuffle_ids("other", 2, seed=2),
    ]
    assert np.abs(np.corrcoef([first_order, *other_orders])[0, 1:]).max() < 0.07
    for file in Path(output_dir, "first").glob("shard=*/*.parquet"):
        assert (np.diff(pq.read_table(file)["slot"]) > 0).all()


def test_duplicate_and_null_ids_are_preserved_and_distributed_across_shards(
    spark, as_if_large, output_dir
):
    rows = [(doc_id, "text") for doc_id in range(1, 1_200)] + [(0, "copy")] * 600
    rows += [(None, None), (None, None), (None, ""), (5, generate_text(0, 50_000))]
    input_df = with_extra_columns(
        documents(spark, rows), "shard", "key", "bucket", "position", "a.b"
    )
    actual = validate_and_sort_shards(
        write_shards(input_df, output_dir, 4, bucket_bytes=20_000), 4
    )
    assert Counter(row[:2] for row in actual) == Counter(rows)
    assert {(row.key, row.position, row["a.b"]) for row in actual} == {
        ("key", "position", "a.b")
    }
    assert all(
        110 < count < 190
        for count in Counter(row.shard for row in actual if row.doc_id == 0).values()
    )


@pytest.mark.parametrize("size", [0, 3])
def test_fewer_records_than_shards(spark, output_dir, size):
    assert (
        len(
            validate_and_sort_shards(
                write_shards(
                    documents(spark, [(n, "text") for n in range(size)]), output_dir, 8
                ),
                8,
            )
        )
        == size
    )


def test_shard_report_includes_every_document(spark, small_dir):
    sizes = {
        row.doc_id: len(row.text.encode()) + 1
        for row in read_table(spark, small_dir, "documents").collect()
    }
    rows = validate_and_sort_shards(shuffled_shards(spark, small_dir), 8)
    assert sorted((row.doc_id, row.size) for row in rows) == sorted(sizes.items())
