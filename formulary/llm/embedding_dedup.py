"""Near-duplicate detection for embeddings, using a similarity join on spherical-cap filters.

Identical vectors are deduplicated into one weighted point. An inverted index maps each filter to the ids
of its matching points, and vectors are joined in only for filters with multiple points. These are then
compared in tiles of bounded size, which emit counts and a spanning forest instead of pairs.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    forall,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sign,
    struct,
    xxhash64,
)

from formulary.llm.arrays import lengths_to_offsets, run_offsets
from formulary.llm.cap_filters import CapFilters, normalize_rows
from formulary.scaling.components import (
    connected_components,
    local_connected_components,
)
from formulary.scaling.skew import (
    repartition_fixed,
    lookup_join,
    get_shuffle_partitions,
)
from formulary.scaling.staging import stage, stage_with_metrics, staged_result

POINTS_PER_LANE = 1024
POINTS_PER_BATCH = 16_384


@staged_result
def near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.95,
    recall: float = 0.999,
    seed: int = 0,
) -> DataFrame:
    """Link ``(vec_id, embedding)`` rows whose double-precision cosine similarity is at least ``min_cosine``.

    Returns one row per input row: ``vec_id``, ``n_links`` (number of other rows linked directly),
    ``component_id`` (smallest id in the connected component) and ``kept`` (whether the two ids are equal).
    Pairs below the threshold are never linked. A pair exactly at the threshold is found with probability
    ``recall``, more similar pairs with higher probability, and identical vectors always.

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked,
    and neither are vectors of different lengths. Repeated rows count as duplicates. Rows with null ids can be
    linked, but ``component_id`` is null only if the component has no other id. Empty input returns no rows.
    """
    if not (0 < min_cosine <= 1 and 0 < recall < 1):
        raise ValueError(
            "min_cosine must be above 0 and at most 1, and recall between 0 and 1"
        )
    vectors = embeddings.select("vec_id", "embedding")
    valid_vectors = vectors.filter(_is_finite_nonzero("embedding"))
    points = valid_vectors.groupBy("embedding").agg(
        count("*").alias("weight"), F.min("vec_id").alias("first_id")
    )
    points, metrics = stage_with_metrics(
        points.withColumn("point", monotonically_increasing_id()),
        n_points=count("*"),
        dimension=coalesce(F.max(array_size("embedding")), lit(1)),
    )
    filters = CapFilters.designed(
        metrics["n_points"], metrics["dimension"], min_cosine, recall, seed
    )
    matches = _verified(points, stage(_build_postings(points, filters)), min_cosine)

    components = connected_components(
        matches.filter("point != root").select("point", "root")
    ).toDF("point", "label")
    link_counts = matches.groupBy("point").agg(F.sum("n_links").alias("n_others"))
    points = points.join(link_counts, "point", "left").join(components, "point", "left")
    n_links = coalesce("n_others", lit(0)) + col("weight") - 1
    points = stage(
        points.withColumns(
            {"label": coalesce("label", "point"), "n_links": n_links}
        ).filter(n_links > 0)
    )
    component_ids = points.groupBy("label").agg(
        F.min("first_id").alias("name"), count("*").alias("n_points")
    )
    points = lookup_join(points, component_ids, "label", "n_points", spread_by="point")

    joined = lookup_join(
        valid_vectors, points, "embedding", "weight", spread_by="vec_id", how="left"
    )
    all_vectors = joined.unionByName(
        vectors.filter(~_is_finite_nonzero("embedding")), allowMissingColumns=True
    )
    component_id = coalesce("name", "vec_id")
    return all_vectors.select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _is_finite_nonzero(vector_col: str) -> Column:
    # Spark orders NaN above infinity, so one comparison rules out both.
    is_finite = forall(vector_col, lambda value: F.abs(value) < math.inf)
    return coalesce(
        is_finite & exists(vector_col, lambda value: value != 0), lit(False)
    )


def _to_unit_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert vectors to a matrix of L2-normalised rows, zero-padding the shorter ones."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), lengths.max()))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return normalize_rows(matrix)


def _build_postings(points: DataFrame, filters: CapFilters) -> DataFrame:
    """Return one ``(point, filter)`` row per match. Each vector length has its own set of filter keys."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, filter_ids = filters.passed(_to_unit_matrix(batch["embedding"]))
            lengths = pc.list_value_length(batch["embedding"])
            yield pa.record_batch(
                {
                    "point": batch["point"].take(rows),
                    "length": lengths.take(rows),
                    "number": filter_ids,
                }
            )

    postings = points.select("point", "embedding").mapInArrow(
        decode, "point long, length int, number long"
    )
    return postings.select("point", xxhash64("length", "number").alias("filter"))


@staged_result
def _verified(points: DataFrame, postings: DataFrame, min_cosine: float) -> DataFrame:
    """Verify the candidate pairs in each filter bucket, returning ``(point, n_links, root)`` rows per tile."""
    buckets = postings.groupBy("filter").agg(
        count("*").alias("size"), bit_xor(xxhash64("point")).alias("digest")
    )
    # Near-duplicates match many of the same filters, so deduplicate buckets with identical members.
    buckets = (
        buckets.filter("size > 1")
        .groupBy("size", "digest")
        .agg(F.min("filter").alias("filter"))
    )
    buckets, metrics = stage_with_metrics(
        buckets.select(
            "filter", "size", ceil(col("size") / POINTS_PER_LANE).alias("n_lanes")
        ),
        n_rows=coalesce(F.sum(col("size") * col("n_lanes")), lit(0)),
    )
    candidates = lookup_join(postings, buckets, "filter", "size", spread_by="point")
    candidates = candidates.groupBy("point").agg(
        collect_list(struct("filter", "n_lanes")).alias("buckets")
    )

    # To limit skew, split large buckets into sub-buckets (lanes) and compare each pair of lanes as one tile.
    assignments = candidates.join(points, "point").select("*", inline("buckets"))
    assignments = assignments.withColumns(
        {
            "earlier": F.filter(
                "buckets.filter", lambda filter_id: filter_id < col("filter")
            ),
            "lane": pmod(xxhash64("point"), "n_lanes"),
        }
    ).withColumn("other_lane", explode(sequence(lit(0), col("n_lanes") - 1)))
    tile_id = xxhash64(
        "filter", least("lane", "other_lane"), greatest("lane", "other_lane")
    )
    n_batches = max(
        math.ceil(metrics["n_rows"] / POINTS_PER_BATCH),
        4 * get_shuffle_partitions(points),
    )
    tiles = assignments.select(
        pmod(tile_id, lit(n_batches)).alias("batch"),
        tile_id.alias("tile"),
        sign(col("lane") - col("other_lane")).alias("side"),
        "point",
        "weight",
        "embedding",
        "earlier",
    )

    def verify_batch(batch: pa.Table) -> pa.Table:
        return _count_links_in_tiles(
            batch.sort_by([("tile", "ascending"), ("side", "ascending")]), min_cosine
        )

    batches = repartition_fixed(tiles, "batch").groupBy("batch")
    return batches.applyInArrow(verify_batch, "point long, n_links long, root long")


def _count_links_in_tiles(tiles: pa.Table, min_cosine: float) -> pa.Table:
    """Count each point's links. To avoid double counting, a pair is counted only in its first shared filter."""
    points, weights, sides = (
        tiles[name].to_numpy() for name in ("point", "weight", "side")
    )
    unit_vectors = _to_unit_matrix(tiles["embedding"])
    prior_filters = pc.list_flatten(tiles["earlier"]).to_numpy()
    n_prior = pc.list_value_length(tiles["earlier"]).to_numpy()
    prior_offsets = lengths_to_offsets(n_prior)
    n_links = np.zeros(len(tiles), np.int64)
    roots = points.copy()
    for start, stop in pairwise(run_offsets(tiles["tile"].to_numpy())):
        left = np.flatnonzero(sides[start:stop] <= 0)
        right = np.flatnonzero(sides[start:stop] >= 0)
        is_link = (
            unit_vectors[start + left] @ unit_vectors[start + right].T >= min_cosine
        ) & (left[:, None] < right)
        if not is_link.any():
            continue
        filter_ids, columns = np.unique(
            prior_filters[prior_offsets[start] : prior_offsets[stop]],
            return_inverse=True,
        )
        membership = np.zeros((stop - start, len(filter_ids)), np.float32)
        membership[np.repeat(np.arange(stop - start), n_prior[start:stop]), columns] = 1
        is_link &= membership[left] @ membership[right].T == 0
        n_links[start + left] += is_link @ weights[start + right]
        n_links[start + right] += weights[start + left] @ is_link
        src, dst = np.nonzero(is_link)
        roots[start:stop] = points[
            start + local_connected_components(stop - start, left[src], right[dst])
        ]
    return pa.table({"point": points, "n_links": n_links, "root": roots}).filter(
        n_links > 0
    )
