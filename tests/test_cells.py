"""Test that cell splitting and thresholds from exact scores prune most candidate pairs without changing results."""

import random
from functools import partial

import numpy as np
import pytest
from pyspark.sql.functions import lit

from formulary.functions.vectors import suffix_norms
from formulary.matching import cells, kernel, search, tiles
from formulary.scaling.staging import stage
from formulary.schemas import DOUBLE, INT
from tests.support import assert_same_rows


@pytest.fixture
def split_depths(monkeypatch) -> list[int]:
    """Make small inputs trigger up to two levels of cell splitting, and record the depth of each split."""
    depths = []
    split = cells._split
    is_crowded = cells._is_crowded
    monkeypatch.setattr(
        cells,
        "_split",
        lambda postings, depth: depths.append(depth) or split(postings, depth),
    )
    monkeypatch.setattr(
        cells, "_is_crowded", lambda depth: is_crowded(depth) & (depth < 2)
    )
    for name in "POSTING_COST", "TILE_COST", "SPLIT_COST", "MIN_CROWDED_SHARE":
        monkeypatch.setattr(cells, name, 0)
    monkeypatch.setattr(search, "MAX_MET_UNTRIED", 0)
    return depths


def verify_join_and_count_pairs(spark, matrix: np.ndarray, floor: float) -> int:
    """Join even rows to odd rows, verify against the dense matrix product, and count the candidate pairs in tiles."""
    matrix = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    sparse_rows = [
        (row_id, np.flatnonzero(row).tolist(), row[row > 0].tolist())
        for row_id, row in enumerate(matrix)
    ]
    vectors = spark.createDataFrame(
        sparse_rows, "id long, terms array<long>, weights array<double>"
    )
    vectors = stage(
        vectors.withColumns(
            {
                "reaches": suffix_norms("weights"),
                "floor": lit(floor - cells.SCORE_TOLERANCE),
            }
        )
    )
    n_candidates = spark.sparkContext.accumulator(0)
    select_pairs = partial(kernel.pairs_above, floor=floor)

    def count_and_select_pairs(tile):
        n_candidates.add(tile.left.size * tile.right.size)
        return select_pairs(tile)

    sides = vectors.filter("id % 2 = 0"), vectors.filter("id % 2 = 1")
    scores = matrix @ matrix.T
    n_shared = (matrix > 0).astype(int) @ (matrix > 0).T
    pairs = [
        (a, b)
        for a, b in np.argwhere(scores >= floor).tolist()
        if (a % 2, b % 2) == (0, 1)
    ]
    expected = [(*pair, scores[pair].item(), n_shared[pair].item()) for pair in pairs]
    assert len(expected) > 100
    assert_same_rows(
        tiles.score_cross_pairs(
            *sides, count_and_select_pairs, score=DOUBLE, n_shared=INT
        ),
        expected,
    )
    return n_candidates.value


def test_splitting_prunes_most_candidates_and_emits_each_match_once(
    spark, split_depths, monkeypatch
):
    rng = np.random.default_rng(0)
    weights = np.pad(rng.random((2000, 4)) + 0.2, [(0, 0), (0, 26)])
    # Give some vectors a dominant weight, so that one shared term is enough to make them similar.
    weights[:100, 0] = 9
    matrix = rng.permuted(weights, axis=1)
    n_pairs_with_splits = verify_join_and_count_pairs(spark, matrix, 0.9)
    assert split_depths == [0, 1]
    monkeypatch.setattr(cells, "SPLIT_COST", 1e9)
    assert n_pairs_with_splits < verify_join_and_count_pairs(spark, matrix, 0.9) / 4


def test_near_duplicate_vectors_do_not_inflate_candidate_count(spark, split_depths):
    near_duplicates = np.random.default_rng(0).random((60, 8)) + [20, *[1] * 7]
    assert verify_join_and_count_pairs(spark, near_duplicates, 0.8) == 30 * 30
