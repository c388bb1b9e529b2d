"""Test list decoding against exhaustive filter scoring, and near-duplicate links against all-pairs comparison."""

import math
from itertools import product

import numpy as np
from pyspark.sql.types import ArrayType

from formulary.llm.cap_filters import CapFilters, normalize_rows
from formulary.llm.embedding_dedup import near_duplicate_vectors
from formulary.schemas import DOUBLE, LONG, make_schema
from tests.llm.corpus import expected_component_ids, with_clashing_columns
from tests.support import assert_same_rows, create_dataframe, records

EMBEDDINGS = make_schema(vec_id=LONG, embedding=ArrayType(DOUBLE))


def make_embeddings_df(spark, rows):
    return with_clashing_columns(
        create_dataframe(
            spark,
            EMBEDDINGS,
            [{"vec_id": vec_id, "embedding": vector} for vec_id, vector in rows],
        )
    )


def rotate_vectors(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    noise = rng.standard_normal(vectors.shape)
    orthogonal = normalize_rows(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_list_decoding_finds_exactly_the_filters_above_cap_height():
    filters = CapFilters(
        n_blocks=3,
        block_width=16,
        block_directions=7,
        cap_height=0.3,
        n_codes=2,
        seed=1,
    )
    vectors = normalize_rows(np.random.default_rng(0).standard_normal((200, 40)))
    rotation, codes = filters.frames
    expected = set()
    for code_index, (coordinates, directions) in enumerate(codes):
        centres = np.array([np.concatenate(choice) for choice in product(*directions)])
        row_indices, filter_indices = np.nonzero(
            (vectors @ rotation[:40])[:, coordinates.ravel()] @ centres.T >= 0.3
        )
        expected |= set(zip(row_indices, 2 * filter_indices + code_index))
    assert len(expected) > 500 and sorted(zip(*filters.passed(vectors))) == sorted(
        expected
    )


def test_filters_stay_selective_when_sized_for_billions_of_vectors():
    rng = np.random.default_rng(0)
    filters = CapFilters.designed(10**10, 64, 0.95, recall=0.95, seed=0)
    vectors = normalize_rows(rng.standard_normal((400, 64)))
    filter_hits = set(zip(*filters.passed(vectors)))
    matched_rows = {
        row
        for row, _ in filter_hits
        & set(zip(*filters.passed(rotate_vectors(vectors, 0.95, rng))))
    }
    assert len(filter_hits) < 200 * len(vectors) and len(matched_rows) >= 0.9 * len(
        vectors
    )


def test_high_recall_at_threshold_and_no_false_positives(spark):
    rng = np.random.default_rng(1)
    vectors = normalize_rows(rng.standard_normal((1000, 64)))
    neighbours = np.vstack(
        [
            rotate_vectors(vectors[:500], 0.950001, rng),
            rotate_vectors(vectors[500:], 0.949999, rng),
        ]
    )
    result = near_duplicate_vectors(
        make_embeddings_df(spark, enumerate(np.vstack([vectors, neighbours]).tolist()))
    )
    n_links = np.array(
        [row["n_links"] for row in records(result.orderBy("vec_id"))]
    ).reshape(2, 2, 500)
    assert (
        n_links[:, 0].mean() >= 0.99 and n_links.max() == 1 and not n_links[:, 1].any()
    )


def test_clusters_chains_and_duplicates_match_brute_force(spark, as_if_huge):
    rng = np.random.default_rng(2)
    base_vectors = normalize_rows(rng.standard_normal((30, 24)))
    cluster = rotate_vectors(np.repeat(base_vectors[:1], 60, axis=0), 0.995, rng)
    chain = np.outer(np.cos(np.arange(9) / 5), np.eye(24)[0]) + np.outer(
        np.sin(np.arange(9) / 5), np.eye(24)[1]
    )
    vectors = rng.permutation(
        np.vstack(
            [
                base_vectors,
                cluster,
                cluster[:5],
                chain,
                3 * chain[:2],
                *[base_vectors[1:2]] * 20,
            ]
        )
    )
    adjacency = (normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.95) & ~np.eye(
        len(vectors), dtype=bool
    )
    component_ids = expected_component_ids(range(len(vectors)), np.argwhere(adjacency))
    expected = [
        (row, int(adjacency[row].sum()), min_id, row == min_id)
        for row, min_id in enumerate(component_ids)
    ]
    assert_same_rows(
        near_duplicate_vectors(make_embeddings_df(spark, enumerate(vectors.tolist()))),
        expected,
    )


def test_handles_edge_case_vectors_and_ids(spark):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [-math.inf, 1.0],
    ] * 2
    duplicates = [
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (None, [1e300, 1e298]),
        (21, [1e-320, 0.0]),
    ]
    singletons = [(22, [1.0, 0.0, 0.0]), (23, [-1.0, 0.0]), (None, [0.0, 1.0])]
    expected = [
        (vec_id, 0, vec_id, True) for vec_id, _ in [*enumerate(invalid), *singletons]
    ]
    expected += [(vec_id, 3, 20, vec_id == 20) for vec_id, _ in duplicates]
    assert_same_rows(
        near_duplicate_vectors(
            make_embeddings_df(spark, [*enumerate(invalid), *duplicates, *singletons])
        ),
        expected,
    )
