"""Clustering and dimensionality reduction for the product formulas in the catalog."""

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_position,
    arrays_zip,
    col,
    count_if,
    desc,
    get,
    greatest,
    lit,
    pmod,
    posexplode,
    sequence,
    transform,
    xxhash64,
)

from formulary.functions.vectors import squared_norm
from formulary.learning.matrices import (
    stage_parameters,
    aggregate_by_term,
    gram_matrix,
    sums,
    multiply_by_matrix,
    with_dot_products,
)
from formulary.scaling.staging import stage, stage_with_metrics, staged_result

# Clustering stops when at most this fraction of products is closer to another centroid by more than the margin.
MAX_UNCONVERGED_FRACTION = 0.02
CONVERGENCE_MARGIN = 0.001
# Extra components computed beyond those requested, to speed up convergence.
N_OVERSAMPLES = 16
# Subspace iteration has converged when the relative gain in captured energy falls below this threshold.
MIN_CAPTURED_GAIN = 0.02


@staged_result
def latent_formula_vectors(vectors: DataFrame, n_dimensions: int = 16) -> DataFrame:
    """Project each product onto the leading singular vectors of the weight matrix.

    Uses randomized subspace iteration over all ingredients, with a deterministic pseudorandom
    initialization (Halko, Martinsson and Tropp, SIAM Review 2011).
    """
    vectors = vectors.select("product_id", "terms", "weights")
    width = n_dimensions + N_OVERSAMPLES
    random_init = transform(
        sequence(lit(1), lit(width)), lambda dim: xxhash64("product_id", dim) / 2.0**63
    )
    embeddings_df = vectors.withColumn("coordinates", random_init)
    energy = 0.0
    while True:
        directions = stage_parameters(
            aggregate_by_term(
                embeddings_df, width, directions="weight * coordinates[{i}]"
            )
        )
        projected_df = stage(
            with_dot_products(vectors, directions, "directions", width)
        )
        rotation, eigenvalues = _principal_axes(
            gram_matrix(directions.table, "directions", width),
            gram_matrix(projected_df, "dots", width),
        )
        embeddings_df = projected_df.withColumn(
            "coordinates", multiply_by_matrix("dots", rotation)
        )
        prev_energy = energy
        energy = eigenvalues[:n_dimensions].sum()
        if energy - prev_energy <= MIN_CAPTURED_GAIN * energy:
            exploded_df = embeddings_df.select(
                "product_id", posexplode(F.slice("coordinates", 1, n_dimensions))
            )
            return exploded_df.selectExpr(
                "product_id", "pos + 1 AS dimension", "round(col, 12) AS coordinate"
            )


def _principal_axes(
    direction_gram: np.ndarray, projection_gram: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the transform from the directions to orthonormal principal axes, and their eigenvalues, largest first.

    The arguments are the Gram matrices of the directions and of the products' dot products with them.
    Columns beyond the rank of the directions are zero.
    """
    gram_eigenvalues, gram_eigenvectors = np.linalg.eigh(direction_gram)
    is_independent = gram_eigenvalues > 1e-10 * gram_eigenvalues[-1]
    whitening = gram_eigenvectors[:, is_independent] / np.sqrt(
        gram_eigenvalues[is_independent]
    )
    eigenvalues, eigenvectors = np.linalg.eigh(
        whitening.T @ projection_gram @ whitening
    )
    rotation = np.pad(
        whitening @ eigenvectors[:, ::-1],
        ((0, 0), (0, len(gram_eigenvalues) - len(eigenvalues))),
    )
    # Eigenvector signs are arbitrary; make the largest-magnitude entry positive for reproducibility.
    return (
        rotation * np.where(rotation.max(axis=0) >= -rotation.min(axis=0), 1, -1),
        eigenvalues[::-1],
    )


@staged_result
def formula_clusters(vectors: DataFrame, n_clusters: int = 10) -> DataFrame:
    """Return each product's k-means cluster and its squared distance to the centroid over all ingredients.

    Runs Lloyd's algorithm to convergence. Termination is guaranteed because every non-final iteration
    reduces the total squared distance by at least a fixed amount per product.
    """
    assignments_df = _init_clusters(
        vectors.select("product_id", "terms", "weights"), n_clusters
    )
    sizes = assignments_df.agg(sums("int(cluster_id = {i})", n_clusters)).first()[0]
    while True:
        totals = aggregate_by_term(
            assignments_df, n_clusters, totals="if(cluster_id = {i}, weight, 0)"
        )
        totals = stage_parameters(
            totals, norms=sums("totals[{i}] * totals[{i}]", n_clusters)
        )
        # Squared distance to each centroid, minus the product's own squared norm.
        distances = array(
            *(
                (
                    norm / size**2 - 2 * col("dots")[cluster] / size
                    if size
                    else lit(math.inf)
                )
                for cluster, (norm, size) in enumerate(
                    zip(totals.measured["norms"], sizes)
                )
            )
        )
        distances_df = with_dot_products(
            assignments_df, totals, "totals", n_clusters
        ).withColumn("distances", distances)
        assigned_distance = get("distances", "cluster_id")
        min_distance = array_min("distances")
        distances_df, metrics = stage_with_metrics(
            distances_df.withColumn(
                "nearest", array_position("distances", min_distance).cast("int") - 1
            ),
            n_unsettled=count_if(assigned_distance - min_distance > CONVERGENCE_MARGIN),
            sizes=sums("int(nearest = {i})", n_clusters),
        )
        if metrics["n_unsettled"] <= MAX_UNCONVERGED_FRACTION * sum(sizes):
            size = get(lit(sizes), "cluster_id").cast("long").alias("cluster_size")
            distance = greatest(
                assigned_distance + squared_norm("weights"), lit(0.0)
            ).alias("distance")
            return distances_df.select("product_id", "cluster_id", size, distance)
        assignments_df = distances_df.select(
            "product_id", "terms", "weights", col("nearest").alias("cluster_id")
        )
        sizes = metrics["sizes"]


def _init_clusters(vectors: DataFrame, n_clusters: int) -> DataFrame:
    """Assign initial clusters by each product's highest-weight ingredient.

    The top ``n_clusters - 1`` dominant ingredients each seed a cluster, and the remaining products share
    the last one. Sparse unit vectors are nearly equidistant, so using random products as centroids would
    mostly produce singleton clusters.
    """
    top_entry = array_max(arrays_zip("weights", "terms"))
    energy_df = vectors.groupBy(top_entry["terms"].alias("term")).agg(
        F.round(F.sum(top_entry["weights"] ** 2), 9).alias("energy")
    )
    seeds = [
        row.term
        for row in energy_df.orderBy(desc("energy"), "term").take(n_clusters - 1)
    ]
    seed_position = array_position(lit(seeds).cast("array<long>"), top_entry["terms"])
    return vectors.withColumn(
        "cluster_id", pmod(seed_position - 1, n_clusters).cast("int")
    )
