"""Connected components by alternating star contractions.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014): the number of
edges never grows and a path of any length converges in a logarithmic number of iterations.
The small-star step is extended to merge all nodes connected within a bounded chunk of edges.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
)

from formulary.scaling.skew import size_aware_join
from formulary.scaling.staging import stage, stage_with_metrics

EDGES_PER_CHUNK = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its component, as ``(node, component)``.

    ``edges`` must have two non-null columns of the same type. The smallest node of a component has no
    output row, so callers should fall back to the node itself, which also covers isolated nodes.
    """
    # Sort so a retried task produces the same chunks: mixing stars from different chunkings can lose connectivity.
    links = edges.toDF("node", "component").sortWithinPartitions("node", "component")
    while True:
        # Also contract before the shuffle, which reduces a high-degree node to one edge per chunk.
        stars = stage(_contracted(_contracted(links).repartition("node")))
        parents = (
            stars.groupBy("node")
            .agg(F.min("component"))
            .toDF("component", "grandparent")
        )
        with_grandparents = size_aware_join(
            stars, parents, "component", keep_unmatched=True
        )
        relabeled = with_grandparents.groupBy("node").agg(
            collect_set(coalesce("grandparent", "component")).alias("components"),
            count("grandparent").alias("n_hops"),
        )
        n_unconverged = count_if((col("n_hops") > 0) | (array_size("components") > 1))
        relabeled, metrics = stage_with_metrics(relabeled, n_unsettled=n_unconverged)
        links = relabeled.select("node", explode("components").alias("component"))
        if not metrics["n_unsettled"]:
            return links


def local_connected_components(
    n_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest reachable node for each node ``0 .. n_nodes - 1`` of an in-memory graph."""
    labels = np.arange(n_nodes)
    while len(src):
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(labels, compressed := labels[labels]):
            labels = compressed
        src, dst = labels[src], labels[dst]
        src, dst = src[src != dst], dst[src != dst]
    return labels


def _contracted(links: DataFrame) -> DataFrame:
    chunk_size = EDGES_PER_CHUNK

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk = []
        for batch in batches:
            chunk.append(batch)
            if sum(map(len, chunk)) >= chunk_size:
                yield _contract_to_stars(pa.concat_batches(chunk))
                chunk = []
        if chunk:
            yield _contract_to_stars(pa.concat_batches(chunk))

    return links.mapInArrow(contract_partition, links.schema)


def _contract_to_stars(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Replace a chunk of edges with one edge from each node to the smallest node in its local component."""
    nodes = pa.concat_arrays(edges.columns).unique().sort()
    src, dst = (
        pc.index_in(column, nodes).to_numpy().astype(np.int64)
        for column in edges.columns
    )
    labels = local_connected_components(len(nodes), src, dst)
    non_roots = np.flatnonzero(labels != np.arange(len(nodes)))
    return pa.record_batch(
        [nodes.take(non_roots), nodes.take(labels[non_roots])], schema=edges.schema
    )
