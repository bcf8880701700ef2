"""Near-duplicate document detection with b-bit MinHash (Li and König, "b-Bit Minwise Hashing", 2010).

1. Sketch every text in one pass: LSH band keys from its min-hashes, and a packed signature of their low bits.
2. Deduplicate documents with identical shingle sets, so that exact copies never reach the later steps.
3. Treat documents that share a band key as candidates. Estimate their similarity from matching signature fields,
   corrected for random collisions, and cluster the candidates that could meet the threshold.
4. Re-read the texts of clustered documents only, and verify links against their full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    explode,
    lit,
    size,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.functions import col

from riskloom.llm.batches import (
    sizes_to_offsets,
    flatten_lists,
    to_list_array,
    to_matrix,
    split_text_batches,
)
from riskloom.llm.chances import binomial_lower_bound
from riskloom.llm.components import connected_components, union_components
from riskloom.llm.relations import first_row_per_key, named, sanitize_text
from riskloom.llm.tiles import find_spanning_links
from riskloom.operators.skew import lookup_join
from riskloom.sources.scratch import ScratchTables, materialize

_SLICE_BYTES = 1 << 20
_SHINGLE_BATCH_SIZE = 1_024
# An odd 64-bit multiplier: 2^64 divided by the golden ratio.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_SKETCHES_SCHEMA = "id bigint, version bigint, n_shingles bigint, digest binary, bands array<bigint>, signature array<bigint>"


@dataclass(frozen=True)
class MinHash:
    """Similarity criteria and LSH parameters for near-duplicate detection.

    With the defaults, the false negative rate is about 4e-6 for a pair exactly at the threshold, and below 1e-8
    for a pair with a similarity of 0.85. Pairs below the threshold are never linked.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_rows: int = 5
    bits: int = 4
    # Maximum probability that the signature estimate rejects a pair at the threshold.
    estimate_risk: float = 1e-6
    # Number of typical-length documents per block when splitting an oversized bucket or cluster.
    block_rows: int = 512
    seed: int = 1

    def __post_init__(self) -> None:
        if (
            self.bits not in (1, 2, 4, 8)
            or not 0 < self.threshold <= 1
            or self.shingle_words < 1
        ):
            raise ValueError(
                "Expected 1, 2, 4 or 8 bits, a threshold in (0, 1] and at least one word a shingle"
            )

    @property
    def hashes(self) -> int:
        return self.bands * self.band_rows

    def sketch(self, shingle_sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Return the band keys and packed signature of each shingle set."""
        scale, shift = np.random.default_rng(self.seed).integers(
            0, 1 << 32, (2, self.hashes, 1), np.uint32
        )
        scale |= 1
        min_hashes = np.full((len(shingle_sets), self.hashes), 0xFFFFFFFF, np.uint32)
        for doc_min_hashes, shingles in zip(min_hashes, shingle_sets):
            for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
                permuted = scale * (
                    shingles[start : start + _SHINGLE_BATCH_SIZE] >> 32
                ).astype(np.uint32)
                permuted += shift
                np.minimum(doc_min_hashes, permuted.min(axis=1), out=doc_min_hashes)

        band_keys = _mix_hash(np.arange(1, self.bands + 1, dtype=np.uint64))
        for row in range(self.band_rows):
            band_keys = _mix_hash(band_keys + min_hashes[:, row :: self.band_rows])
        per_word = 64 // self.bits
        fields = np.pad(
            min_hashes % (1 << self.bits), [(0, 0), (0, -self.hashes % per_word)]
        ).astype(np.uint64)
        packed = (
            fields.reshape(len(shingle_sets), -1, per_word)
            << np.arange(0, 64, self.bits, np.uint64)
        ).sum(axis=2)
        return band_keys.view(np.int64), packed.view(np.int64)

    def estimate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate the Jaccard similarity for each pair of packed signatures."""
        mismatches = (left ^ right).view(np.uint64)
        for step in range(self.bits.bit_length() - 1):
            mismatches |= mismatches >> (1 << step)
        low_bit_mask = np.uint64(sum(1 << offset for offset in range(0, 64, self.bits)))
        return self._corrected(
            self.hashes
            - np.bitwise_count(mismatches & low_bit_mask).sum(axis=-1, dtype=np.int64)
        )

    def least_estimate(self) -> float:
        """Return the estimate cutoff that rejects a pair at the threshold with probability <= ``estimate_risk``."""
        match_probability = self.threshold + (1 - self.threshold) / 2**self.bits
        return self._corrected(
            binomial_lower_bound(self.hashes, match_probability, self.estimate_risk)
        )

    def _corrected(self, match_count: np.ndarray | int) -> np.ndarray | float:
        collision_probability = 1 / 2**self.bits
        return (match_count / self.hashes - collision_probability) / (
            1 - collision_probability
        )

    def connect_by_estimate(
        self, batch: pa.RecordBatch, block_offsets: np.ndarray
    ) -> np.ndarray:
        """Link rows within each block by estimated similarity, and return each row's component root.

        Rows are compared at increasing distances (1, 2, ...), vectorized across all blocks.
        """
        signatures = to_matrix(batch["signature"])
        cutoff = self.least_estimate()
        block_end = np.repeat(block_offsets[1:], np.diff(block_offsets))
        roots = np.arange(len(batch))
        rows = np.arange(len(batch))
        for distance in range(1, np.diff(block_offsets).max()):
            rows = rows[rows + distance < block_end[rows]]
            unlinked = rows[roots[rows] != roots[rows + distance]]
            if len(unlinked):
                matched = unlinked[
                    self.estimate(signatures[unlinked], signatures[unlinked + distance])
                    >= cutoff
                ]
                union_components(roots, matched, matched + distance)
        return roots

    def connect_exactly(
        self, batch: pa.RecordBatch, block_offsets: np.ndarray
    ) -> np.ndarray:
        """Link rows within each block whose exact Jaccard similarity meets the threshold, using integer arithmetic."""
        shingles, set_offsets = flatten_lists(batch["shingles"])
        threshold = Fraction(self.threshold).limit_denominator(10_000)
        roots = np.arange(len(batch))
        for start, stop in pairwise(block_offsets):
            sizes = np.diff(set_offsets[start : stop + 1])
            intersection = _intersection_sizes(
                shingles[set_offsets[start] : set_offsets[stop]], sizes
            )
            union = sizes[:, None] + sizes - intersection
            left, right = np.nonzero(
                np.triu(
                    intersection * threshold.denominator >= union * threshold.numerator,
                    1,
                )
            )
            block_roots = np.arange(stop - start)
            union_components(block_roots, left, right)
            roots[start:stop] = start + block_roots
        return roots


def cluster_near_duplicates(
    documents: DataFrame,
    minhash: MinHash = MinHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Cluster near duplicates, returning each document's id, ``n_shingles``, ``component_id``, ``kept`` and ``n_rows``.

    Documents are linked if the Jaccard similarity of their shingle sets meets the threshold. ``component_id`` is
    the smallest id in the connected component, and the document with that id is marked ``kept``.

    A null or blank text has no shingles and is never linked. Rows that share an id are treated as one document and
    counted in ``n_rows``; if their texts differ, the one with the smallest hash is used. A row with a null id is
    never compared: it is kept, with a null ``component_id``. Other columns are ignored.
    """
    texts = documents.select(
        named(id_column).cast("bigint").alias("id"),
        xxhash64(named(text_column)).alias("version"),
        sanitize_text(named(text_column)).alias("text"),
    )
    with ScratchTables(documents.sparkSession) as scratch:
        sketches = scratch.table(_compute_sketches(texts, minhash))
        with_id = sketches.filter(col("id").isNotNull())
        non_empty = first_row_per_key(with_id, ["id"], ["version"]).filter(
            "n_shingles > 0"
        )
        deduped = scratch.table(first_row_per_key(non_empty, ["digest"], ["id"]))

        clusters = connected_components(
            _find_candidate_links(deduped, minhash, scratch), scratch
        )
        components = connected_components(
            _verify_links(texts, deduped, clusters, minhash, scratch), scratch
        )

        digest_roots = deduped.join(components, "id", "left").select(
            "digest", coalesce("root", "id").alias("root")
        )
        canonical = F.min(struct("version", "n_shingles", "digest")).alias("chosen")
        per_id = (
            with_id.groupBy("id")
            .agg(canonical, F.count("*").alias("n_rows"))
            .select("id", "chosen.*", "n_rows")
        )
        without_id = sketches.filter(col("id").isNull()).select(
            "id", "n_shingles", lit(1).alias("n_rows")
        )
        assignments = per_id.join(digest_roots, "digest", "left").unionByName(
            without_id, allowMissingColumns=True
        )
        component_id = coalesce("root", "id")
        return materialize(
            assignments.select(
                col("id").alias(id_column),
                "n_shingles",
                component_id.alias("component_id"),
                col("id").eqNullSafe(component_id).alias("kept"),
                "n_rows",
            )
        )


def drop_near_duplicates(
    documents: DataFrame,
    minhash: MinHash = MinHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row, with all its columns, for each document that ``cluster_near_duplicates`` marks ``kept``."""
    clusters = cluster_near_duplicates(documents, minhash, id_column, text_column)

    def filter_documents(condition: str, how: str) -> DataFrame:
        ids = clusters.filter(condition).select(named(id_column))
        return lookup_join(documents, ids, [id_column], how).select(
            *map(named, documents.columns)
        )

    unique = filter_documents("NOT kept OR n_rows > 1", "left_anti")
    if clusters.filter("kept AND n_rows > 1").isEmpty():
        return unique
    order_by = [xxhash64(named(text_column)), xxhash64(to_json(struct("*")))]
    return unique.union(
        first_row_per_key(
            filter_documents("kept AND n_rows > 1", "left_semi"),
            [named(id_column)],
            order_by,
        )
    )


def compute_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's shingles of ``shingle_words`` words.

    A text with fewer words yields a single shingle, or none if it is blank. Words are split on ASCII whitespace,
    and only A to Z are lowercased.
    """
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.not_equal(tokens.flatten(), "")
    encoded = tokens.flatten().filter(is_word).cast(pa.binary()).dictionary_encode()
    word_hashes = np.fromiter(
        map(
            xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)
        ),
        np.uint64,
    )
    doc_idx = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
    word_counts = np.bincount(doc_idx, minlength=len(texts))

    # Zero-pad after each text so that a short one still forms a full shingle.
    padded = np.zeros(len(doc_idx) + (len(texts) + 1) * shingle_words, np.uint64)
    padded[np.arange(len(doc_idx)) + doc_idx * shingle_words] = word_hashes[
        encoded.indices.to_numpy()
    ]
    shingle_hashes = np.zeros(len(padded) - shingle_words, np.uint64)
    for offset in range(shingle_words):
        shingle_hashes = _mix_hash(
            shingle_hashes + padded[offset : offset + len(shingle_hashes)]
        )

    shingle_sets = []
    for start, count in zip(
        sizes_to_offsets(word_counts + shingle_words).tolist(), word_counts.tolist()
    ):
        ordered = np.sort(
            shingle_hashes[
                start : start + max(count - shingle_words + 1, min(count, 1))
            ]
        )
        shingle_sets.append(
            np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])
        )
    return shingle_sets


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = values * _GOLDEN_RATIO_64
    return values ^ (values >> 29)


def _shingle_batches(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    for batch in split_text_batches(batches, _SLICE_BYTES):
        yield batch.drop_columns("text"), compute_shingle_sets(
            batch["text"], shingle_words
        )


def _compute_sketches(texts: DataFrame, minhash: MinHash) -> DataFrame:
    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, shingle_sets in _shingle_batches(batches, minhash.shingle_words):
            band_keys, signatures = minhash.sketch(shingle_sets)
            yield (
                batch.append_column(
                    "n_shingles", pa.array(map(len, shingle_sets), pa.int64())
                )
                .append_column(
                    "digest",
                    pa.array(map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()),
                )
                .append_column("bands", to_list_array(band_keys))
                .append_column("signature", to_list_array(signatures))
            )

    return texts.mapInArrow(sketch_partition, _SKETCHES_SCHEMA)


def _find_candidate_links(
    sketches: DataFrame, minhash: MinHash, scratch: ScratchTables
) -> DataFrame:
    """Link documents that share a band key and whose signatures indicate they could meet the threshold."""
    band_keys = sketches.select("id", explode("bands").alias("group"))
    shared_keys = scratch.table(
        band_keys.groupBy("group").count().filter("count > 1").select("group")
    )
    # Most buckets hold a single document, so filter those out before joining the signatures.
    candidates = lookup_join(band_keys, shared_keys, ["group"], "left_semi").join(
        sketches.select("id", "signature"), "id"
    )
    members = scratch.table(candidates).withColumn("load", lit(1))
    return find_spanning_links(
        members, minhash.connect_by_estimate, minhash.block_rows, scratch
    )


def _verify_links(
    texts: DataFrame,
    sketches: DataFrame,
    clusters: DataFrame,
    minhash: MinHash,
    scratch: ScratchTables,
) -> DataFrame:
    """Link documents within each candidate cluster by the exact similarity of their full shingle sets."""

    def shingle_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, shingle_sets in _shingle_batches(batches, minhash.shingle_words):
            yield batch.append_column(
                "shingles",
                to_list_array([shingles.view(np.int64) for shingles in shingle_sets]),
            )

    clustered = clusters.select(
        explode(array("id", "root")).alias("id"), col("root").alias("group")
    ).distinct()
    candidates = scratch.table(clustered.join(sketches.select("id", "version"), "id"))
    matched = first_row_per_key(
        lookup_join(texts, candidates, ["id", "version"]), ["id"], ["version"]
    ).select("group", "id", "text")
    shingled = matched.mapInArrow(
        shingle_partition, "group bigint, id bigint, shingles array<bigint>"
    )
    members = scratch.table(
        shingled.withColumn("load", ceil(size("shingles") / _SHINGLE_BATCH_SIZE))
    )
    return find_spanning_links(
        members, minhash.connect_exactly, minhash.block_rows, scratch
    )


def _intersection_sizes(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying the sets' incidence matrix by its transpose."""
    order = np.argsort(shingles)
    set_idx = np.repeat(np.arange(len(sizes)), sizes)[order]
    is_duplicate = np.diff(shingles[order]) == 0
    equals_prev = np.append(False, is_duplicate)
    equals_next = np.append(is_duplicate, False)
    set_idx = set_idx[equals_prev | equals_next]
    column_idx = np.cumsum(~equals_prev[equals_prev | equals_next]) - 1

    intersections = np.zeros((len(sizes), len(sizes)), np.int64)
    for start in range(0, column_idx.max(initial=-1) + 1, _SHINGLE_BATCH_SIZE):
        chunk = slice(
            *np.searchsorted(column_idx, [start, start + _SHINGLE_BATCH_SIZE])
        )
        incidence = np.zeros((len(sizes), _SHINGLE_BATCH_SIZE), np.float32)
        incidence[set_idx[chunk], column_idx[chunk] - start] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections
