"""Tests that shuffle volume, task size and data collected to the driver scale in proportion to the catalog size."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, spark_partition_id
from formulary.matching import long_vectors, panel_kernel, search, tiles
from formulary.operators import spellings
from formulary.scaling import skew, staging
from formulary.schemas import SILVER
from tests.support import assert_same_rows, create_dataframe, records, write_data_dir

N_PRODUCTS = 240


@pytest.fixture(scope="module")
def crowded_rows() -> list[dict]:
    """Generate a synthetic catalog where brands are unique and any two products share several ingredients."""
    rng = random.Random(0)
    return [
        {
            "product_id": f"P{i:03}",
            "source": "budget" if i % 2 else "premium",
            "brand": f"Brand {i}",
        }
        | {
            "price_eur": 1.0 + i % 7,
            "ingredient": f"NAME {ingredient_id}",
            "position": position,
        }
        for i in range(N_PRODUCTS)
        for position, ingredient_id in enumerate(rng.sample(range(120), 30), 1)
    ]


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory, crowded_rows) -> str:
    return write_data_dir(
        tmp_path_factory.mktemp("crowded"), ingredient_rows=crowded_rows
    )


@pytest.fixture
def summed_pairs(monkeypatch) -> list[int]:
    """Record the number of long-vector pairs produced by each join on term."""
    counts, original = [], long_vectors._summed
    monkeypatch.setattr(
        long_vectors,
        "_summed",
        lambda *args: counts.append(original(*args).count()) or original(*args),
    )
    return counts


@pytest.fixture
def shipped_copies(spark, monkeypatch) -> list[float]:
    """Record each search's mean vector replication factor, with tile capacity reduced to simulate a large catalog."""
    replication_factors = []
    df_class = type(spark.range(0))
    original_map_in_arrow = df_class.mapInArrow

    def map_in_arrow_spy(df, *args):
        if "is_right" in df.columns:
            replication_factors.append(
                df.groupBy("is_right", "id").count().agg(avg("count")).first()[0] or 0
            )
        return original_map_in_arrow(df, *args)

    monkeypatch.setattr(tiles, "BLOCK_LOAD", 600)
    monkeypatch.setattr(df_class, "mapInArrow", map_in_arrow_spy)
    return replication_factors


def get_max_partition_size(df) -> int:
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("leeway", [0, 0.65, 0.99])
def test_panel_ranking_matches_dense_matrix_product(monkeypatch, leeway):
    monkeypatch.setattr(panel_kernel, "BLOCK_WEIGHTS", 500)
    monkeypatch.setattr(panel_kernel, "MAX_CELLS", 2000)
    rng = np.random.default_rng(0)
    base_vectors = rng.random((300, 60)) * (
        rng.random((300, 60)) < 0.8 / np.arange(60, 0, -1)
    )
    matrix = (
        base_vectors / (np.linalg.norm(base_vectors, axis=1, keepdims=True) + 1e-10)
    )[rng.integers(300, size=900)]
    brands = rng.choice(np.array(["A", "B", "C", None]), 900)
    prices = rng.random(900)
    rows = [
        {
            "is_right": i >= 200,
            "id": i,
            "brand": brands[i],
            "price": prices[i],
            "floor": 0.0,
        }
        | {"terms": np.flatnonzero(vector), "weights": vector[vector > 0]}
        for i, vector in enumerate(matrix)
    ]
    scores, expected = matrix @ matrix.T, []
    for left in range(200):
        is_eligible = (
            (brands != brands[left])
            & (prices < prices[left])
            & (scores[left] > 0)
            & (scores[left] < 0.9999)
        )
        ranked = sorted(
            (-round(scores[left, right], 9), right)
            for right in range(200, 900)
            if is_eligible[right]
        )
        expected += [
            (left, right, scores[left, right].item()) for _, right in ranked[:3]
        ]
    result_batches = panel_kernel.best_of_panel(
        iter(pa.Table.from_pylist(rows).to_batches(37)), 3, 0.9999, leeway
    )
    assert_same_rows(pa.Table.from_batches(result_batches), expected)


def test_apply_synonym_dictionary_bounds_partition_size(
    spark, crowded_rows, monkeypatch
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 600)
    synonyms_df = spark.createDataFrame(
        [("NAME 1", "OTHER")], "spelling string, preferred string"
    )
    result_df = spellings.apply_synonym_dictionary(
        create_dataframe(spark, SILVER, crowded_rows), synonyms_df
    )
    assert (
        result_df.count() == len(crowded_rows)
        and get_max_partition_size(result_df) <= 1200
    )


def test_lookups_above_size_limit_are_not_broadcast(spark):
    lookup_df = spark.range(1000)
    with staging.broadcast_limit(spark, 1000):
        assert not staging.stage_with_size_check(lookup_df)[1]["is_small"]
        assert staging.stage_with_size_check(lookup_df.filter("id < 5"))[1]["is_small"]
    assert staging.stage_with_size_check(lookup_df)[1]["is_small"]
