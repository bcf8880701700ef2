"""Near-duplicate embedding detection with random-hyperplane LSH (Charikar, "Similarity Estimation Techniques", 2002).

Each hash table buckets vectors by the signs of a few random projections, and a pair is counted only in the first
table where it collides. Candidate generation shuffles only the sign bits. A full vector is sent only to buckets
where another vector has nearly the same signs, and those pairs are verified by exact cosine similarity. Tasks
return each vector's link count and a spanning forest, never the pairs themselves.

Two exact optimizations keep large clusters cheap. Identical vectors are deduplicated into one weighted vector.
Vectors within half the threshold angle of a common centre form a cohort. They are all linked to each other, so
their links are counted without pairwise comparison.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    coalesce,
    count,
    exists,
    lit,
    posexplode,
    size,
    when,
    xxhash64,
)
from pyspark.sql.functions import col

from riskloom.llm.batches import to_list_array, map_groups, to_matrix
from riskloom.llm.chances import binomial_lower_bound
from riskloom.llm.components import connected_components, union_components
from riskloom.llm.relations import first_row_per_key, is_finite_vector, named
from riskloom.llm.tiles import NO_COHORT, replicate_to_tiles
from riskloom.sources.scratch import ScratchTables, materialize

# Sample size for finding cluster centres, and the minimum number of sampled vectors near each centre.
CENTRE_SAMPLE_SIZE = 2_048
MIN_CENTRE_SUPPORT = 8
# Number of sign bits used to prefilter pairs, and the probability of rejecting a pair at the threshold.
SCREENING_BITS = 256
SCREENING_FALSE_NEGATIVE_RATE = 1e-7

_BUCKET_KEYS = ["scope", "table", "key"]
_TILE_KEYS = [*_BUCKET_KEYS, "low", "high"]
_TILE_MEMBER_KEYS = [*_TILE_KEYS, "block", "id"]

# Maps each scope (a hash of label and vector dimension) to its (cohort id, unit centre vector) pairs.
Centres = dict[int, list[tuple[int, np.ndarray]]]


@dataclass(frozen=True)
class HyperplaneLSH:
    """The cosine similarity threshold for linking vectors, and the LSH search parameters."""

    threshold: float = 0.93
    # Probability that a pair exactly at the threshold collides in no table. It is far lower for closer pairs.
    miss_rate: float = 1e-4
    min_bits: int = 6
    # Target number of unrelated vectors per bucket, which determines the number of bits per key.
    bucket_rows: int = 256
    block_rows: int = 1_024
    seed: int = 1

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.miss_rate < 1):
            raise ValueError("The threshold and the miss rate must lie between 0 and 1")

    @property
    def same_sign(self) -> float:
        """The probability that a pair at the threshold falls on the same side of a random hyperplane."""
        return 1 - math.acos(self.threshold) / math.pi

    def shape(self, num_vectors: int) -> tuple[int, int]:
        """Return the number of tables and bits per table needed to meet ``miss_rate`` for ``num_vectors`` vectors."""
        num_bits = max(self.min_bits, (num_vectors // self.bucket_rows).bit_length())
        return (
            math.ceil(
                math.log(self.miss_rate) / math.log1p(-(self.same_sign**num_bits))
            ),
            num_bits,
        )


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    method: HyperplaneLSH = HyperplaneLSH(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = None,
) -> DataFrame:
    """Group near-duplicate vectors into connected components.

    Returns one row per vector with its id, ``n_links`` (the number of links to other vectors), ``component_id``
    (the smallest id in its component) and ``kept``.

    Vectors are compared only if they have the same dimension and, with ``label_column``, the same non-null label.
    Null vectors, zero vectors and vectors with a null or non-finite element have no links. Rows that share an id
    are deduplicated to the one with the smallest hash. A row with a null id has no links and is kept, with a null
    ``component_id``. Other columns are ignored.
    """
    vector = named(vector_column)
    label = named(label_column) if label_column else lit(0)
    is_valid = (
        label.isNotNull() & is_finite_vector(vector) & exists(vector, lambda x: x != 0)
    )
    rows = embeddings.select(
        named(id_column).cast("bigint").alias("id"),
        xxhash64(label, size(vector)).alias("scope"),
        when(
            is_valid, array(xxhash64(label, vector), xxhash64(lit(1), vector, label))
        ).alias("digest"),
        vector.alias("vector"),
    )
    with ScratchTables(embeddings.sparkSession) as scratch:
        vectors = scratch.table(
            first_row_per_key(
                rows.filter(col("id").isNotNull()), ["id"], [asc_nulls_last("digest")]
            )
        )
        vector_groups = vectors.filter(col("digest").isNotNull()).groupBy(
            "digest", "scope", "vector"
        )
        unique_vectors = scratch.table(
            vector_groups.agg(F.min("id").alias("id"), count("*").alias("weight"))
        )
        num_tables, num_bits = method.shape(
            unique_vectors.groupBy("scope").count().agg(F.max("count")).first()[0] or 0
        )
        hashed = scratch.table(
            _with_lsh_hashes(unique_vectors, method, num_tables, num_bits)
        )

        candidates = _find_candidates(hashed, method, num_bits, scratch).join(
            hashed.drop("scope", "keys"), "id"
        )
        links = scratch.table(
            _verify_candidates(candidates, method.threshold, num_bits).unionByName(
                _link_within_cohorts(hashed)
            )
        )
        components = connected_components(links, scratch)
        link_counts = links.groupBy("id").agg(F.sum("links").alias("links"))
        with_components = unique_vectors.join(link_counts, "id", "left").join(
            components, "id", "left"
        )
        by_digest = with_components.select(
            "digest",
            (coalesce("links", lit(0)) + col("weight") - 1).alias("links"),
            coalesce("root", "id").alias("root"),
        )
        all_vectors = vectors.select("id", "digest").unionByName(
            rows.filter(col("id").isNull()).select("id"), True
        )
        component_id = coalesce("root", "id")
        return materialize(
            all_vectors.join(by_digest, "digest", "left").select(
                col("id").alias(id_column),
                coalesce("links", lit(0)).alias("n_links"),
                component_id.alias("component_id"),
                col("id").eqNullSafe(component_id).alias("kept"),
            )
        )


def _normalize_vectors(vectors: pa.ListArray) -> np.ndarray:
    values = to_matrix(vectors).astype(np.float64)
    # Scaling by a power of two is lossless and prevents overflow or underflow when squaring.
    values = np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _keys(signs: np.ndarray, num_tables: int, num_bits: int) -> np.ndarray:
    return signs[:, : num_tables * num_bits].reshape(
        len(signs), num_tables, num_bits
    ) @ (1 << np.arange(num_bits))


def _unpack_sign_bits(batch: pa.RecordBatch) -> np.ndarray:
    return np.unpackbits(
        np.frombuffer(b"".join(batch["signs"].to_pylist()), np.uint8)
    ).reshape(len(batch), -1)


def _group_by_scope(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    sorted_batch = batch.sort_by("scope")
    scopes, starts = np.unique(sorted_batch["scope"].to_numpy(), return_index=True)
    for scope, (start, stop) in zip(scopes.tolist(), pairwise([*starts, len(batch)])):
        yield scope, sorted_batch[start:stop]


def _find_cluster_centres(unique_vectors: DataFrame, threshold: float) -> Centres:
    """Find the centres of large clusters in a bounded sample. Centres save comparisons and never add false links."""
    sample = (
        unique_vectors.orderBy(xxhash64("id"))
        .limit(CENTRE_SAMPLE_SIZE)
        .select("scope", "vector")
        .toArrow()
    )
    centres, cohort = {}, 0
    for batch in sample.combine_chunks().to_batches():
        for scope, rows in _group_by_scope(batch):
            unit_vectors = _normalize_vectors(rows["vector"])
            is_similar = unit_vectors @ unit_vectors.T >= threshold
            while (support := is_similar.sum(axis=1)).max() >= MIN_CENTRE_SUPPORT:
                in_cluster = is_similar[support.argmax()].copy()
                centre = unit_vectors[in_cluster].sum(axis=0)
                centres.setdefault(scope, []).append(
                    (cohort, centre / np.linalg.norm(centre))
                )
                is_similar[:, in_cluster] = False
                cohort += 1
    return centres


def _with_lsh_hashes(
    unique_vectors: DataFrame, method: HyperplaneLSH, num_tables: int, num_bits: int
) -> DataFrame:
    """Add each vector's bit-packed ``signs``, its bucket ``keys`` (one per table) and its ``cohort``."""
    centres = _find_cluster_centres(unique_vectors, method.threshold)
    # The epsilon keeps rounding errors from admitting a vector just outside half the threshold angle.
    half_angle_cosine = math.sqrt((1 + method.threshold) / 2) + 1e-9

    def hash_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes = np.empty((0, max(num_tables * num_bits, SCREENING_BITS)))
        for scope, rows in (
            group for batch in batches for group in _group_by_scope(batch)
        ):
            unit_vectors = _normalize_vectors(rows["vector"])
            if len(planes) != unit_vectors.shape[1]:
                planes = np.random.default_rng(method.seed).standard_normal(
                    (unit_vectors.shape[1], planes.shape[1])
                )
            signs = unit_vectors @ planes >= 0
            cohorts = np.full(len(rows), NO_COHORT)
            for cohort, centre in reversed(centres.get(scope, [])):
                cohorts[unit_vectors @ centre >= half_angle_cosine] = cohort
            yield (
                rows.append_column(
                    "signs",
                    pa.array(map(bytes, np.packbits(signs, axis=1)), pa.binary()),
                )
                .append_column(
                    "keys", to_list_array(_keys(signs, num_tables, num_bits))
                )
                .append_column("cohort", pa.array(cohorts))
            )

    rows = unique_vectors.drop("digest")
    return rows.mapInArrow(
        hash_vectors,
        f"{rows.schema.toDDL()}, signs binary, keys array<bigint>, cohort bigint",
    )


def _link_within_cohorts(hashed: DataFrame) -> DataFrame:
    members = hashed.filter(col("cohort") != NO_COHORT)
    # Safe to broadcast: there are at most CENTRE_SAMPLE_SIZE / MIN_CENTRE_SUPPORT cohorts.
    cohorts = broadcast(
        members.groupBy("cohort").agg(
            F.min("id").alias("root"), F.sum("weight").alias("total")
        )
    )
    return members.join(cohorts, "cohort").select(
        "id", "root", (col("total") - col("weight")).alias("links")
    )


def _find_candidates(
    hashed: DataFrame, method: HyperplaneLSH, num_bits: int, scratch: ScratchTables
) -> DataFrame:
    """Return one row per tile and vector that has at least one new pair passing the sign-bit prefilter."""
    min_dot_product = (
        2
        * binomial_lower_bound(
            SCREENING_BITS, method.same_sign, SCREENING_FALSE_NEGATIVE_RATE
        )
        - SCREENING_BITS
    )

    def get_sign_vectors(tile: pa.RecordBatch) -> np.ndarray:
        return _unpack_sign_bits(tile)[:, :SCREENING_BITS] * np.float32(2) - 1

    def screen_batch(batch: pa.RecordBatch, bounds: np.ndarray) -> pa.RecordBatch:
        is_candidate = np.zeros(len(batch), bool)
        for left, right in _find_new_pairs(
            batch, bounds, get_sign_vectors, min_dot_product, num_bits
        ):
            is_candidate[left] = is_candidate[right] = True
        return batch.select(_TILE_MEMBER_KEYS).filter(is_candidate)

    members = hashed.select(
        "scope", "id", "cohort", "signs", posexplode("keys").alias("table", "key")
    )
    tiles = replicate_to_tiles(
        members.withColumn("load", lit(1)), _BUCKET_KEYS, method.block_rows, scratch
    ).drop("load")
    return map_groups(
        tiles, _TILE_KEYS, ["id"], screen_batch, tiles.select(_TILE_MEMBER_KEYS).schema
    )


def _verify_candidates(
    candidates: DataFrame, threshold: float, num_bits: int
) -> DataFrame:
    """Verify candidates by exact cosine similarity, returning each linked vector's link count and ``root`` per tile."""

    def verify_batch(batch: pa.RecordBatch, bounds: np.ndarray) -> pa.RecordBatch:
        ids = batch["id"].to_numpy()
        weights = batch["weight"].to_numpy()
        roots = np.arange(len(batch))
        link_counts = np.zeros(len(batch), np.int64)
        for left, right in _find_new_pairs(
            batch,
            bounds,
            lambda tile: _normalize_vectors(tile["vector"]),
            threshold,
            num_bits,
        ):
            np.add.at(link_counts, left, weights[right])
            np.add.at(link_counts, right, weights[left])
            union_components(roots, left, right)
        return pa.record_batch(
            {"id": ids, "root": ids[roots], "links": link_counts}
        ).filter(link_counts > 0)

    return map_groups(
        candidates,
        _TILE_KEYS,
        ["id"],
        verify_batch,
        "id bigint, root bigint, links bigint",
    )


def _find_new_pairs(
    batch: pa.RecordBatch,
    bounds: np.ndarray,
    get_vectors: Callable[[pa.RecordBatch], np.ndarray],
    min_dot_product: float,
    num_bits: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each tile's pairs that reach ``min_dot_product``, skipping those counted by a cohort or earlier table."""
    for start, stop in pairwise(bounds):
        if stop - start < 2:
            continue
        tile = batch[start:stop]
        vectors = get_vectors(tile)
        blocks = tile["block"].to_numpy()
        cohorts = tile["cohort"].to_numpy()
        table, low, high = (tile[name][0].as_py() for name in ("table", "low", "high"))
        rows = np.flatnonzero(blocks == low)
        columns = np.flatnonzero(blocks == high)
        is_similar = vectors[rows] @ vectors[columns].T >= min_dot_product
        left, right = np.nonzero(np.triu(is_similar, 1) if low == high else is_similar)
        left, right = rows[left], columns[right]

        is_new = (cohorts[left] == NO_COHORT) | (cohorts[left] != cohorts[right])
        if is_new.any():
            for earlier_keys in _keys(_unpack_sign_bits(tile), table, num_bits).T:
                left, right = left[is_new], right[is_new]
                is_new = earlier_keys[left] != earlier_keys[right]
            yield start + left[is_new], start + right[is_new]
