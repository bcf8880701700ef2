"""Exact top-k inner-product search with the three-phase uniform threshold (TPUT) algorithm (Cao and Wang, PODC 2004).

The dimensions are split into ``m`` ranges. For a query, each range gives a list of partial scores, and a
candidate's score is the sum of its ``m`` entries. Each partition of the candidates holds a slice of every list.

1. Take the top ``k`` entries of each slice. The k-th best total among them is a cutoff that every result must meet.
2. Broadcast the cutoffs. A total can meet the cutoff only if some entry is at least ``cutoff / m``, so each list
   yields only the entries that meet this uniform threshold. This also holds for negative scores.
3. Look up the remaining entries of candidates whose upper bound still meets the cutoff, and rank them.

Vectors are stored whole, so lookups are task-local: each task shuffles only ``k`` rows per query in either pass.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    desc,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    size,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.functions import col

from riskloom.llm.batches import flatten_lists
from riskloom.llm.relations import first_row_per_key, is_finite_vector, named
from riskloom.operators.skew import repartition_for_compute
from riskloom.sources.scratch import ScratchTables, create_scratch_dir

# Target number of vector components in each broadcast block of queries.
BLOCK_COMPONENTS = 2_000_000
# Tasks score this many queries against this many candidates at a time.
_TILE_QUERIES, _TILE_CANDIDATES = 128, 4_096
_LOOKUP_COMPONENTS = 1 << 20
_MAX_SCORE = (1 << 63) - 1
_NO_CUTOFF = -_MAX_SCORE
_RESULT_SCHEMA = "query_id bigint, rank int, id bigint, score bigint"


@dataclass(frozen=True)
class _Tile:
    """A batch of queries with their cutoffs and a batch of candidates, padded to the same dimension."""

    query_ids: np.ndarray
    queries: np.ndarray
    cutoffs: np.ndarray
    ids: np.ndarray
    vectors: np.ndarray

    @cached_property
    def bound(self) -> int:
        """A strict upper bound on the absolute value of any partial or full inner product."""
        max_abs = [
            max(int(matrix.max(initial=0)), -int(matrix.min(initial=0)))
            for matrix in (self.queries, self.vectors)
        ]
        return math.prod(max_abs) * self.queries.shape[1] + 1

    @property
    def integers(self) -> type:
        return np.int64 if self.bound < 1 << 61 else object

    def score_lists(self, lists: int) -> Iterator[np.ndarray]:
        """Yield a query-by-candidate matrix of partial scores for each range of dimensions."""
        # float64 matrix multiplication is much faster, and is exact as long as no sum can exceed 2^53.
        dtype = np.float64 if self.bound < 1 << 53 else self.integers
        for dimensions in np.array_split(np.arange(self.queries.shape[1]), lists):
            scores = (
                self.queries[:, dimensions].astype(dtype)
                @ self.vectors[:, dimensions].astype(dtype).T
            )
            yield scores.astype(self.integers)

    def resolve(self, pairs: np.ndarray) -> np.ndarray:
        """Phase 3: return (query index, candidate id, exact score) rows for the pairs that meet the cutoff.

        ``pairs`` holds flat indices into the query-by-candidate matrix. Self-matches are excluded.
        """
        query_idx, row_idx = np.divmod(pairs, len(self.ids))
        scores = np.empty(len(pairs), np.int64)
        chunk_size = _LOOKUP_COMPONENTS // (self.queries.shape[1] + 1) + 1
        for chunk in (
            slice(start, start + chunk_size)
            for start in range(0, len(pairs), chunk_size)
        ):
            exact = np.einsum(
                "ij,ij->i",
                self.queries[query_idx[chunk]],
                self.vectors[row_idx[chunk]],
                dtype=self.integers,
            )
            scores[chunk] = exact.clip(-_MAX_SCORE, _MAX_SCORE)
        is_eligible = (scores >= self.cutoffs[query_idx]) & (
            self.query_ids[query_idx] != self.ids[row_idx]
        )
        return np.column_stack([query_idx, self.ids[row_idx], scores])[is_eligible]


def quantize(vector: Column, scale: int) -> Column:
    """Map each component to ``floor(scale * x)``; return null if the vector is null or has a null or non-finite value."""
    return when(
        is_finite_vector(vector),
        transform(vector, lambda component: floor(component.cast("double") * scale)),
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    lists: int = 2,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return each query's top ``k`` integer inner products: ``query_id``, ``rank``, the candidate id and ``score``.

    Ties are broken by the smaller id, and a candidate with the query's own id is skipped. A query with fewer than
    ``k`` candidates gets all of them. Queries run against all candidates in blocks of about ``block_components``.

    Shorter vectors are zero-padded. Rows with a null id, vector or vector component are dropped. Scores that
    overflow 64 bits are clamped. Rows that share an id are deduplicated to the lexicographically smallest vector.
    Other columns are ignored.
    """
    if k < 1 or lists < 1:
        raise ValueError("k and lists must be positive")
    spark = candidates.sparkSession
    output_dir = create_scratch_dir(spark, "neighbours")
    with ScratchTables(spark) as scratch:
        valid_queries = scratch.table(
            _select_valid_vectors(queries, id_column, vector_column)
        )
        valid_candidates = scratch.table(
            repartition_for_compute(
                _select_valid_vectors(candidates, id_column, vector_column), "id"
            )
        )
        n_queries, n_dims = valid_queries.agg(
            count("*"), coalesce(F.max(size("vector")), lit(0))
        ).first()
        n_blocks = math.ceil(n_queries * (n_dims + k) / block_components)
        for block_idx in range(n_blocks):
            block = (
                valid_queries.filter(pmod(xxhash64("id"), lit(n_blocks)) == block_idx)
                .toArrow()
                .sort_by("id")
            )
            ids, vectors = block["id"].to_numpy(), _pad_vectors(
                block["vector"].combine_chunks(), n_dims
            )
            _search_block(
                valid_candidates, ids, vectors, k, lists, f"{output_dir}/{block_idx}"
            )
    results = (
        spark.read.schema(_RESULT_SCHEMA)
        .option("recursiveFileLookup", True)
        .parquet(output_dir)
    )
    return results.withColumnRenamed("id", id_column)


def _search_block(
    candidates: DataFrame,
    query_ids: np.ndarray,
    queries: np.ndarray,
    k: int,
    lists: int,
    path: str,
) -> None:
    """Run the three phases for one block of queries, which must be sorted by id, and write the results to ``path``."""
    sc = candidates.sparkSession.sparkContext
    query_block = sc.broadcast((query_ids, queries))
    no_cutoffs = sc.broadcast(np.full(len(query_ids), _NO_CUTOFF))
    initial_top_k = _rank_candidates(
        candidates,
        query_block,
        no_cutoffs,
        k,
        partial(_select_top_per_list, lists=lists, k=k),
    )
    kth_best = initial_top_k.filter(col("rank") == k).toArrow()

    cutoff_scores = np.full(len(query_ids), _NO_CUTOFF)
    cutoff_scores[np.searchsorted(query_ids, kth_best["query_id"])] = kth_best["score"]
    cutoffs = sc.broadcast(cutoff_scores)
    _rank_candidates(
        candidates,
        query_block,
        cutoffs,
        k,
        partial(_select_above_threshold, lists=lists),
    ).write.parquet(path)
    for broadcast_var in (query_block, no_cutoffs, cutoffs):
        broadcast_var.destroy()


def _select_top_per_list(tile: _Tile, lists: int, k: int) -> np.ndarray:
    """Phase 1: select each query's top ``k + 1`` pairs from every list. The extra one allows for a self-match."""
    depth = min(k + 1, len(tile.ids))
    row_offsets = np.arange(len(tile.queries))[:, None] * len(tile.ids)
    return np.unique(
        [
            row_offsets + np.argpartition(scores, -depth)[:, -depth:]
            for scores in tile.score_lists(lists)
        ]
    )


def _select_above_threshold(tile: _Tile, lists: int) -> np.ndarray:
    """Phase 2: select pairs that meet the threshold in at least one list and whose upper bound meets the cutoff.

    The upper bound assumes that the pair scores just below the threshold in all remaining lists.
    """
    cutoffs = tile.cutoffs.astype(tile.integers).clip(-tile.bound, tile.bound)
    cutoffs[tile.cutoffs == _NO_CUTOFF] = -tile.bound
    thresholds = -(-cutoffs // lists)
    hits, margins = [], []
    for scores in tile.score_lists(lists):
        entries = np.flatnonzero(scores >= thresholds[:, None])
        hits.append(entries)
        margins.append(
            scores.ravel()[entries] - (thresholds[entries // len(tile.ids)] - 1)
        )
    pairs, pair_idx = np.unique(np.concatenate(hits), return_inverse=True)
    query_idx = pairs // len(tile.ids)
    upper_bounds = lists * (thresholds[query_idx] - 1)
    np.add.at(upper_bounds, pair_idx, np.concatenate(margins))
    return pairs[upper_bounds >= cutoffs[query_idx]]


def _rank_candidates(
    candidates: DataFrame,
    query_block: Broadcast,
    cutoffs: Broadcast,
    k: int,
    select_pairs: Callable[[_Tile], np.ndarray],
) -> DataFrame:
    """Scan the candidates once and return each query's top ``k`` pairs from ``select_pairs``, ranked by exact score."""

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, queries = query_block.value
        query_chunks = [
            slice(start, start + _TILE_QUERIES)
            for start in range(0, len(queries), _TILE_QUERIES)
        ]
        top_matches = [np.empty((0, 3), np.int64) for _ in query_chunks]
        for batch in batches:
            for start in range(0, len(batch), _TILE_CANDIDATES):
                rows = batch[start : start + _TILE_CANDIDATES]
                ids = rows["id"].to_numpy()
                vectors = _pad_vectors(rows["vector"], queries.shape[1])
                for i, chunk in enumerate(query_chunks):
                    tile = _Tile(
                        query_ids[chunk],
                        queries[chunk],
                        cutoffs.value[chunk],
                        ids,
                        vectors,
                    )
                    top_matches[i] = _top_k_per_query(
                        np.vstack([top_matches[i], tile.resolve(select_pairs(tile))]), k
                    )
        for chunk, (query_idx, ids, scores) in zip(
            query_chunks, map(np.transpose, top_matches)
        ):
            yield pa.record_batch(
                {"query_id": query_ids[chunk][query_idx], "id": ids, "score": scores}
            )

    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    scored = candidates.mapInArrow(
        score_partition, "query_id bigint, id bigint, score bigint"
    )
    return scored.select("query_id", rank.alias("rank"), "id", "score").filter(
        col("rank") <= k
    )


def _top_k_per_query(scored: np.ndarray, k: int) -> np.ndarray:
    query_idx, ids, scores = scored.T
    ordered = scored[np.lexsort([ids, -scores, query_idx])]
    return ordered[
        np.arange(len(ordered)) - np.searchsorted(ordered[:, 0], ordered[:, 0]) < k
    ]


def _select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    typed = df.select(
        named(id_column).cast("bigint").alias("id"),
        named(vector_column).cast("array<bigint>").alias("vector"),
    )
    is_valid = col("id").isNotNull() & forall(
        "vector", lambda component: component.isNotNull()
    )
    return first_row_per_key(typed.filter(is_valid), ["id"], ["vector"])


def _pad_vectors(vectors: pa.ListArray, n_dims: int) -> np.ndarray:
    """Zero-pad or truncate the vectors into a matrix with ``n_dims`` columns.

    Truncation is safe because the extra components would only be multiplied by a query's zero padding.
    """
    values, offsets = flatten_lists(vectors)
    is_present = np.arange(n_dims) < np.diff(offsets)[:, None]
    padded = np.zeros(is_present.shape, np.int64)
    padded[is_present] = values[(offsets[:-1, None] + np.arange(n_dims))[is_present]]
    return padded
