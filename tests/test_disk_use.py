"""Tests that shuffle, spill and disk usage scale in proportion to the catalog size."""

import random
from collections import Counter, defaultdict
from itertools import pairwise, permutations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id
from formulary.matching import panel_kernel, panels
from formulary.operators import matches
from formulary.scaling import staging
from formulary.schemas import SILVER
from tests.support import create_arrow_table, write_data_dir

N_PRODUCTS = 240


@pytest.fixture(scope="module")
def catalog_rows() -> list[dict]:
    """Generate a synthetic catalog with some duplicate URLs and null positions."""
    rng = random.Random(1)
    return [
        {
            "product_id": f"P{i:03}",
            "source": "budget" if i % 2 else "premium",
            "brand": f"Brand {i}",
        }
        | {
            "product_name": f"Cream {i}",
            "price_eur": 1.0 + i % 7,
            "url": f"/p/{i % 220}",
        }
        | {
            "ingredient": f"NAME {ingredient_id}",
            "position": position if position % 11 else None,
        }
        for i in range(N_PRODUCTS)
        for position, ingredient_id in enumerate(rng.sample(range(120), 30), 1)
    ]


@pytest.fixture(scope="module")
def catalog_dir(tmp_path_factory, catalog_rows) -> str:
    return write_data_dir(
        tmp_path_factory.mktemp("catalog"), ingredient_rows=catalog_rows
    )


@pytest.fixture(scope="module")
def split_dir(tmp_path_factory, catalog_rows) -> str:
    """Write the catalog as two Parquet files with many row groups each."""
    directory = tmp_path_factory.mktemp("split")
    table = create_arrow_table(SILVER, catalog_rows)
    pq.write_to_dataset(
        table,
        directory / "ingredient_rows.parquet",
        max_rows_per_file=len(table) // 2,
        row_group_size=300,
    )
    return str(directory)


@pytest.fixture
def gathered_rows(spark, monkeypatch) -> list[int]:
    """Record the max rows per task each time silver is grouped by product, using splits of about one row group."""
    sizes = []
    pending_dfs = []
    df_class = type(spark.range(0))
    original_group_by = df_class.groupBy
    original_stage_at = staging._stage_at

    def group_by_spy(df, *keys):
        if (
            "product_id" in map(str, keys)
            and "position" in df.columns
            and "weight" not in df.columns
        ):
            pending_dfs.append(df)
        return original_group_by(df, *keys)

    def stage_at_spy(*args):
        while pending_dfs:
            sizes.append(
                pending_dfs.pop()
                .groupBy(spark_partition_id())
                .count()
                .agg(F.max("count"))
                .first()[0]
            )
        return original_stage_at(*args)

    monkeypatch.setattr(staging, "SHORT_SPLIT_BYTES", 2048)
    monkeypatch.setattr(staging, "_stage_at", stage_at_spy)
    monkeypatch.setattr(df_class, "groupBy", group_by_spy)
    return sizes


@pytest.fixture
def dealt_rows(spark, monkeypatch) -> Counter:
    """Count shuffled queries (False) and candidates (True), using as many panels as a large catalog would."""
    counts, df_class = Counter(), type(spark.range(0))
    original_repartition = df_class.repartitionById

    def repartition_spy(df, *args):
        counts.update(dict(df.groupBy("is_right").count().collect()))
        return original_repartition(df, *args)

    monkeypatch.setattr(panels, "HELD_LOAD", 1200)
    monkeypatch.setattr(panels, "STREAMED_LOAD", 1500)
    monkeypatch.setattr(df_class, "repartitionById", repartition_spy)
    return counts


@pytest.fixture
def staged_paths(monkeypatch) -> list[str]:
    """Record every staging path, including those that are later deleted."""
    paths, original = [], staging.new_scratch_folder
    monkeypatch.setattr(
        staging,
        "new_scratch_folder",
        lambda spark: paths.append(original(spark)) or paths[-1],
    )
    return paths


def compute_dense_substitutes(rows: list[dict]) -> list[tuple]:
    ingredients_by_product = defaultdict(list)
    cooccurrences = Counter()
    for row in rows:
        ingredients_by_product[row["product_id"]].append(
            (row["position"] or 999, row["ingredient"])
        )
    for ingredients in ingredients_by_product.values():
        cooccurrences.update(
            (name, f"place {position.bit_length()}") for position, name in ingredients
        )
        for (_, first), (_, second) in pairwise(sorted(ingredients)):
            cooccurrences.update(
                [(first, f"before {second}"), (second, f"after {first}")]
            )
    names, contexts = (sorted(set(values)) for values in zip(*cooccurrences))
    counts = np.array(
        [[cooccurrences[name, context] for context in contexts] for name in names]
    )
    expected_counts = np.outer(counts.sum(axis=1) / counts.sum(), counts.sum(axis=0))
    profiles = np.log((counts + 1) / (expected_counts + 1)).round(9).clip(0)
    profiles /= np.linalg.norm(profiles, axis=1, keepdims=True)
    return [
        (name, rank, names[neighbor], scores[neighbor].item())
        for name, scores in zip(names, profiles @ profiles.T)
        for rank, neighbor in enumerate(np.argsort(-scores)[1:6], 1)
    ]


def test_each_stored_panel_runs_in_a_separate_task(spark, monkeypatch):
    monkeypatch.setattr(panels, "PANELS_PER_CORE", 1)
    vectors_df = spark.range(40).selectExpr(
        "id", "0D AS floor", "array(1L) AS terms", "array(1D) AS weights"
    )
    left_df, right_df = (
        vectors_df.selectExpr("*", f"'{price}' AS brand", f"{price}D AS price")
        for price in (2, 1)
    )
    pairs_df = panels.PartitionGrid(2, 4, is_stored=True).best_pairs(
        left_df, right_df, 1, 2.0, leeway=0
    )
    assert pairs_df.count() == 40 * 4
    assert pairs_df.selectExpr("input_file_name()").distinct().count() == 2 * 4


def make_identical_vector_batches(
    *members: tuple[bool, object]
) -> list[pa.RecordBatch]:
    """Build one single-row batch per (is_right, id) pair, all with the same vector."""
    vector = {"floor": 0.0, "terms": [1], "weights": [1.0]}
    rows = [
        vector | {"is_right": side, "id": row_id, "brand": side, "price": 2.0 - side}
        for side, row_id in members
    ]
    return pa.Table.from_pylist(rows).to_batches(1)


@pytest.mark.parametrize(
    "ids",
    [
        ["B10", "B2", "a", "z", "é"],
        [
            {"url": url, "week": week}
            for url, week in [(None, 2), ("/a", None), ("/a", 1), ("/a", 3), ("/b", 0)]
        ],
    ],
)
def test_panel_breaks_ties_by_id_regardless_of_input_order(monkeypatch, ids):
    monkeypatch.setattr(panel_kernel, "BLOCK_WEIGHTS", 2)
    for permuted_ids in permutations(ids):
        batches = make_identical_vector_batches(
            (False, ids[0]), *((True, right_id) for right_id in permuted_ids)
        )
        actual = pa.Table.from_batches(
            panel_kernel.best_of_panel(iter(batches), 3, 2.0, leeway=0)
        )
        assert actual["right_id"].to_pylist() == ids[:3]


def test_panel_rejects_queries_that_arrive_after_candidates():
    with pytest.raises(ValueError, match="before its candidates"):
        next(
            panel_kernel.best_of_panel(
                iter(make_identical_vector_batches((True, 1), (False, 2), (True, 3))),
                1,
                2.0,
                leeway=0,
            )
        )
