"""Tests that similarity search avoids unnecessary shuffling and replication of vectors."""

import random

import numpy as np
import pyarrow as pa
import pytest

from formulary.functions.vectors import with_suffix_norms
from formulary.matching import panel_kernel, panels, search
from formulary.operators import matches
from formulary.scaling import staging
from tests.support import assert_same_rows, records


def make_product_rows(
    product_id: str, brand: str | None, ingredients: list
) -> list[dict]:
    """Build silver rows for a synthetic product. IDs that start with L are premium."""
    fields = {
        "product_id": product_id,
        "source": "premium" if product_id.startswith("L") else "budget",
        "brand": brand,
    }
    return [
        fields | {"ingredient": f"NAME {item}", "position": position}
        for position, item in enumerate(ingredients, 1)
    ]


def make_catalog_rows(n_premium: int, n_budget: int, n_ingredients: int) -> list[dict]:
    rng = random.Random(3)
    names = [f"L{i:03}" for i in range(n_premium)] + [
        f"R{i:03}" for i in range(n_budget)
    ]
    return [
        row
        for name in names
        for row in make_product_rows(name, name, rng.sample(range(n_ingredients), 6))
    ]


def test_multi_block_panel_ranks_in_both_directions(monkeypatch):
    monkeypatch.setattr(panel_kernel, "BLOCK_WEIGHTS", 30)
    monkeypatch.setattr(panel_kernel, "MAX_CELLS", 40)
    matrix = np.random.default_rng(0).random((60, 5))
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    ids = np.arange(60)
    is_right, is_candidate = ids >= 25, ids % 20 >= 8
    columns = {
        "is_right": is_right,
        "id": ids,
        "brand": ids,
        "price": np.where(is_candidate, 0, np.inf),
    }
    panel = pa.table(
        columns
        | {"floor": np.zeros(60), "terms": [[*range(5)]] * 60, "weights": [*matrix]}
    )
    actual = pa.Table.from_batches(
        panel_kernel.best_both_ways(iter(panel.to_batches(3)), 1, 2.0, search.LEEWAY)
    )
    scores = matrix @ matrix.T * (is_right[:, None] != is_right) * is_candidate
    assert_same_rows(
        actual,
        zip(
            *(
                column.tolist()
                for column in (ids, scores.argmax(1), scores.max(1), is_right)
            )
        ),
    )


def test_large_stored_panel_grid_does_not_fall_back_to_per_term_replication(
    spark, monkeypatch
):
    monkeypatch.setattr(panels, "HELD_LOAD", 10)
    monkeypatch.setattr(panels, "STREAMED_LOAD", 10)
    monkeypatch.setattr(
        search.CandidateIndex, "_contenders_in_panels", lambda *_: "panels"
    )
    monkeypatch.setattr(
        search.CandidateIndex, "_contenders_in_cells", lambda *_: "cells"
    )
    vectors_df = spark.range(200).selectExpr(
        "id", "sequence(id, id + 3) AS terms", "array_repeat(0.5D, 4) AS weights"
    )
    assert (
        search.CandidateIndex(vectors_df, 1, 2.0)._contenders(
            with_suffix_norms(vectors_df)
        )
        == "panels"
    )


@pytest.mark.parametrize("key", ["id", "string(id)", "struct(id, string(id) AS name)"])
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch, key
):
    monkeypatch.setattr(staging, "MAX_BROADCAST_BYTES", 1000)
    df = spark.range(5000).selectExpr("id", f"{key} AS key")
    keys_df = spark.range(100).selectExpr("int(id) AS id").selectExpr(f"{key} AS key")
    filtered_ids = [
        row["id"] for row in records(staging.apply_bloom_filter(df, keys_df, "key"))
    ]
    assert sorted(filtered_ids)[:100] == [*range(100)] and len(filtered_ids) < 400
