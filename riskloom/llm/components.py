"""Distributed connected components for graphs too large for a single task.

Implements the alternating algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
small-star step is extended to a union-find over all links buffered in a task, which eliminates most iterations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, count, posexplode

from riskloom.operators.skew import adaptive_skew_join
from riskloom.sources.scratch import ScratchTables

LINKS_SCHEMA = "id bigint, root bigint"
# Number of links a task buffers before contracting them.
CONTRACTION_BATCH_SIZE = 1_000_000


def connected_components(links: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Return each node ``id`` with the smallest node in its connected component as ``root``.

    ``links`` is an edge list of (``id``, ``root``) pairs and may contain duplicates, reversed edges and self-loops.
    The smallest node of each component has no output row. The number of links never grows between iterations, and
    each iteration is written to shared scratch storage.
    """
    while True:
        links = scratch.table(
            links.select("id", "root")
            .hint("rebalance", "id")
            .mapInArrow(_contract_links, LINKS_SCHEMA)
        )
        if _is_star_forest(links):
            return links
        parents = (
            links.groupBy("id")
            .agg(F.min("root").alias("above"))
            .withColumnRenamed("id", "root")
        )
        links = adaptive_skew_join(links, parents, ["root"], "left").withColumn(
            "root", coalesce("above", "root")
        )


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each (``left``, ``right``) pair in place. ``roots`` maps each index to the smallest in its component."""
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every non-root node appears in exactly one link."""
    endpoints = links.select(posexplode(array("root", "id")).alias("has_root", "node"))
    nodes = endpoints.groupBy("node").agg(
        F.max("has_root").alias("has_root"), count("*").alias("links")
    )
    return nodes.filter("has_root = 1 AND links > 1").isEmpty()


def _contract_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += len(batch)
        if buffered_rows >= CONTRACTION_BATCH_SIZE:
            yield _to_star_forest(pa.concat_batches(buffer))
            buffer, buffered_rows = [], 0
    if buffer:
        yield _to_star_forest(pa.concat_batches(buffer))


def _to_star_forest(links: pa.RecordBatch) -> pa.RecordBatch:
    nodes, endpoint_indices = np.unique(
        np.concatenate([links["id"], links["root"]]), return_inverse=True
    )
    roots = np.arange(len(nodes))
    union_components(roots, *np.split(endpoint_indices, 2))
    is_child = nodes[roots] != nodes
    return pa.record_batch({"id": nodes[is_child], "root": nodes[roots[is_child]]})
