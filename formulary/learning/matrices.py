"""Multiply the sparse product-by-ingredient matrix, or its transpose, by a tall-and-skinny dense matrix.

Models have parameters for every ingredient, so these are stored in a table keyed by ``term``, with one
short array per row. Both multiplications are a join followed by a sum. ``vectors`` has the columns
``product_id``, ``terms`` and ``weights``.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, count, explode, expr, lit, pmod, xxhash64

from formulary.functions.vectors import explode_weights
from formulary.scaling.skew import CountedLookup
from formulary.scaling.staging import stage

BLOCK_WEIGHTS = 2_000_000


def sums(expression: str, width: int) -> Column:
    """Build an aggregate that returns an array with the sum of a SQL expression for each ``{i}`` in ``range(width)``."""
    return expr(
        f"array({', '.join(f'coalesce(sum({expression.format(i=i)}), 0D)' for i in range(width))})"
    )


def aggregate_by_term(vectors: DataFrame, width: int, **expressions: str) -> DataFrame:
    """Group by ``term`` and compute ``n_uses`` and the `sums` of each expression.

    Expressions may reference ``weight`` and any product column.
    """
    aggregates = (
        sums(expression, width).alias(name) for name, expression in expressions.items()
    )
    return (
        vectors.select("*", explode_weights())
        .groupBy("term")
        .agg(count("*").alias("n_uses"), *aggregates)
    )


def stage_parameters(df: DataFrame, **metrics: Column) -> CountedLookup:
    """Stage the output of `aggregate_by_term` as a lookup table that can be joined with all products."""
    return CountedLookup.staged(df, ["term"], "n_uses", **metrics)


def with_dot_products(
    vectors: DataFrame, parameters: CountedLookup, column: str, width: int
) -> DataFrame:
    """Add ``dots``: each vector's dot products with the ``width`` directions in an array column of the parameters."""
    entries_df = parameters.join(
        vectors.select("product_id", explode_weights()), spread_by="product_id"
    )
    dots_df = entries_df.groupBy("product_id").agg(
        sums(f"weight * {column}[{{i}}]", width).alias("dots")
    )
    return vectors.join(dots_df.hint("merge"), "product_id")


@dataclass(frozen=True)
class ProductBlocks:
    """Product vectors persisted in blocks, so each iteration shuffles the parameters instead of the products.

    ``routes`` is a routing table with one row per ``term`` and ``block`` that uses it.
    """

    products: DataFrame
    routes: DataFrame
    n_blocks: int

    def images(self, parameters: DataFrame, column: str, width: int) -> DataFrame:
        """Compute ``X.T @ (factors * (X @ directions))``, with one row per ``term``.

        ``X`` is the product-by-term weight matrix, and the directions are read from ``parameters[column]``.
        """

        def multiply_block(products: pa.Table, terms: pa.Table) -> pa.Table:
            def flatten(lists: pa.ChunkedArray) -> np.ndarray:
                return pc.list_flatten(lists).to_numpy()

            row_idx = np.repeat(
                np.arange(len(products)),
                pc.list_value_length(products["terms"]).to_numpy(),
            )
            col_idx = (
                pc.index_in(pc.list_flatten(products["terms"]), terms["term"])
                .to_numpy()
                .astype(np.intp)
            )
            weights = flatten(products["weights"])
            factors = flatten(products["factors"]).reshape(-1, width)
            directions = flatten(terms[column]).reshape(-1, width)
            result = np.zeros((len(terms), width))
            for i in range(width):
                dots = (
                    np.bincount(
                        row_idx, weights * directions[:, i][col_idx], len(products)
                    )
                    * factors[:, i]
                )
                result[:, i] = np.bincount(col_idx, weights * dots[row_idx], len(terms))
            result_array = pa.ListArray.from_arrays(
                np.arange(len(terms) + 1) * width, result.ravel()
            )
            return pa.table({"term": terms["term"], "images": result_array})

        routed_df = parameters.select("term", column).join(
            self.routes.hint("merge"), "term"
        )
        cogrouped = self.products.groupBy("block").cogroup(
            routed_df.repartition(self.n_blocks, "block").groupBy("block")
        )
        partial_sums_df = cogrouped.applyInArrow(
            multiply_block, "term long, images array<double>"
        )
        return partial_sums_df.groupBy("term").agg(
            sums("images[{i}]", width).alias("images")
        )


@contextmanager
def product_blocks(
    vectors: DataFrame, factors: Column, n_weights: int
) -> Iterator[ProductBlocks]:
    """Hash-partition vectors into blocks of bounded size and persist them until the context exits.

    ``factors`` is an array with one element per direction.
    """
    n_blocks = max(
        vectors.sparkSession.sparkContext.defaultParallelism,
        n_weights // BLOCK_WEIGHTS + 1,
    )
    block = pmod(xxhash64("product_id"), lit(n_blocks)).alias("block")
    partitioned_df = vectors.select(
        block, "terms", "weights", factors.alias("factors")
    ).repartition(n_blocks, "block")
    products_df = partitioned_df.sortWithinPartitions("block").persist(
        StorageLevel.DISK_ONLY
    )
    try:
        routes_df = stage(
            products_df.select("block", explode("terms").alias("term")).distinct()
        )
        yield ProductBlocks(products_df, routes_df, n_blocks)
    finally:
        products_df.unpersist()


def gram_matrix(df: DataFrame, column: str, width: int) -> np.ndarray:
    """Compute the Gram matrix of an array column: the sum of each row's outer product with itself."""

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        matrices = (
            batch[column].flatten().to_numpy().reshape(-1, width) for batch in batches
        )
        total = sum(
            (matrix.T @ matrix for matrix in matrices), np.zeros((width, width))
        )
        yield pa.record_batch(
            {"cell": np.arange(width * width), "value": total.ravel()}
        )

    cells_df = (
        df.select(column)
        .mapInArrow(compute_partial_gram, "cell long, value double")
        .groupBy("cell")
        .agg(F.sum("value"))
    )
    gram = np.zeros(width * width)
    for cell, value in cells_df.collect():
        gram[cell] = value
    return gram.reshape(width, width)


def multiply_by_matrix(column: str, matrix: np.ndarray) -> Column:
    """Multiply an array column, treated as a row vector, by a small matrix."""

    @arrow_udf("array<double>")
    def multiply(rows: pa.Array) -> pa.Array:
        values = rows.flatten().to_numpy().reshape(-1, len(matrix)) @ matrix
        return pa.ListArray.from_arrays(
            np.arange(len(rows) + 1) * matrix.shape[1], values.ravel()
        )

    return multiply(column)
