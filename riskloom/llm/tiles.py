"""Pairwise comparison within groups of any size, without materializing pairs or loading a whole group in one task.

A members table has the group key columns, an ``id``, a ``load`` weight (1 for a typical row, more for a large one)
and any columns the comparison needs. An oversized group is hash-partitioned into blocks of bounded load, and each
pair of blocks is compared in a tile. Members whose relationships are already known form a cohort, whose blocks are
never compared with each other. The cost of a near-duplicate cluster is therefore linear rather than quadratic.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.functions import col

from riskloom.llm.batches import map_groups
from riskloom.operators.skew import lookup_join
from riskloom.sources.scratch import ScratchTables

NO_COHORT = -1

# Takes a batch and its block offsets. Returns, for each row, the first row of its connected component in the block.
Connector = Callable[[pa.RecordBatch, np.ndarray], np.ndarray]


def replicate_to_tiles(
    members: DataFrame, keys: Sequence[str], block_load: int, scratch: ScratchTables
) -> DataFrame:
    """Assign each member a ``block`` and replicate it to every tile (``low``, ``high``) that includes that block.

    Any two members of a group are paired in exactly one tile, or in at most one if they share a ``cohort``.
    """
    group_window = Window.partitionBy(*keys)
    cohort_loads = members.groupBy(*keys, "cohort").agg(F.sum("load").alias("load"))
    layout = cohort_loads.withColumn(
        "blocks", ceil(col("load") / block_load)
    ).withColumns(
        {
            "end": F.sum("blocks").over(group_window.orderBy("cohort")),
            "all_blocks": F.sum("blocks").over(group_window),
            "load": F.sum("load").over(group_window),
        }
    )
    oversized = scratch.table(layout.filter(col("load") > block_load).drop("load"))
    joined = lookup_join(members, oversized, [*keys, "cohort"], "left")

    # Enumerate partner blocks from the end of the cohort's range and wrap around, so its own blocks come last.
    num_partners = coalesce(
        col("all_blocks")
        - when(col("cohort") == NO_COHORT, 0).otherwise(col("blocks")),
        lit(1),
    )
    partner_block = coalesce((col("end") + col("turn")) % col("all_blocks"), lit(0))
    block = coalesce(col("end") - 1 - pmod(xxhash64("id"), col("blocks")), lit(0))
    replicated = joined.filter(num_partners > 0).withColumn(
        "turn", explode(sequence(lit(0), num_partners - 1))
    )
    return replicated.select(
        *members.columns,
        block.alias("block"),
        least(block, partner_block).alias("low"),
        greatest(block, partner_block).alias("high"),
    )


def find_spanning_links(
    members: DataFrame, connector: Connector, block_load: int, scratch: ScratchTables
) -> DataFrame:
    """Return links (``id``, ``root``) with the same connected components as an all-pairs comparison per ``group``.

    ``members`` must be materialized. The first pass finds components within each block, with one pivot member
    replicated to every block of an oversized group. Members connected to the pivot form a cohort, and a second,
    tiled pass compares the remaining members against the whole group.
    """

    def find_links_within(df: DataFrame, keys: Sequence[str]) -> DataFrame:
        def link_batch(batch: pa.RecordBatch, offsets: np.ndarray) -> pa.RecordBatch:
            roots = connector(batch, offsets)
            ids = batch["id"].to_numpy()
            linked_to_pivot = np.isin(
                roots, roots[batch["is_pivot"].to_numpy(zero_copy_only=False)]
            )
            links = pa.record_batch(
                {
                    "group": batch["group"],
                    "id": ids,
                    "root": ids[roots],
                    "at_pivot": linked_to_pivot,
                }
            )
            return links.filter(linked_to_pivot | (ids[roots] != ids))

        projected = df.select(*members.columns, *keys, "is_pivot")
        schema = "group bigint, id bigint, root bigint, at_pivot boolean"
        return map_groups(projected, ["group", *keys], ["id"], link_batch, schema)

    # Small blocks are enough to find the pivot's cluster in the first pass, and cost less per member.
    group_stats = members.groupBy("group").agg(
        least(ceil(F.sum("load") * 4 / block_load), count("*")).alias("parts"),
        min_by("id", xxhash64("id", "group")).alias("pivot"),
    )
    oversized = scratch.table(group_stats.filter("parts > 1"))
    joined = lookup_join(members, oversized, ["group"], "left").withColumn(
        "is_pivot", col("id").eqNullSafe(col("pivot"))
    )
    hashed_part = array(pmod(xxhash64("id"), coalesce("parts", lit(1))))
    part_ids = when(col("is_pivot"), sequence(lit(0), col("parts") - 1)).otherwise(
        hashed_part
    )
    links = find_links_within(joined.withColumn("part", explode(part_ids)), ["part"])
    if oversized.isEmpty():
        return links.select("id", "root")

    links = scratch.table(links)
    pivot_cohorts = (
        links.filter("at_pivot")
        .select("group", "id", lit(0).alias("cohort"))
        .distinct()
    )
    with_cohorts = (
        joined.filter("parts > 1")
        .join(pivot_cohorts, ["group", "id"], "left")
        .fillna({"cohort": NO_COHORT})
    )
    tiles = replicate_to_tiles(with_cohorts, ["group"], block_load, scratch)
    return links.unionByName(find_links_within(tiles, ["low", "high"])).select(
        "id", "root"
    )
