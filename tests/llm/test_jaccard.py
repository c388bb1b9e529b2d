"""Test the grouped prefix join against brute-force comparison of all shingle set pairs."""

import random
from itertools import combinations

import pytest

from formulary.llm import jaccard
from formulary.llm.jaccard import (
    SimilarityConfig,
    near_duplicate_groups,
    find_similar_pairs,
)
from tests.llm.corpus import (
    make_documents_df,
    make_document_rows,
    edge_case_documents,
    generate_text,
    expected_component_ids,
    words,
)
from tests.support import assert_same_rows, records


def shingles(text: str | None, width: int) -> frozenset:
    tokens = words(text)
    return frozenset(
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    )


def brute_force_similar_pairs(
    shingle_sets: list[frozenset], min_percent: int
) -> dict[tuple[int, int], float]:
    return {
        (i, j): len(a & b) / len(a | b)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= min_percent * len(a | b)
    }


def apply_random_edits(
    text: str, n_edits: int, rng: random.Random, n_choices: int
) -> str:
    tokens = text.split()
    for _ in range(n_edits):
        tokens[rng.randrange(len(tokens))] = f"edit{rng.randrange(n_choices)}"
    return " ".join(tokens)


def near_duplicate_texts() -> list[str]:
    """Generate near-threshold variants, an overlapping chain, shared boilerplate, and pairs at and just below 0.8."""
    rng = random.Random(0)
    tokens = [f"w{i}" for i in range(200)]
    variants = [
        apply_random_edits(generate_text(i % 3, 60), rng.randrange(4), rng, 1)
        for i in range(120)
    ]
    chain = [" ".join(tokens[start : start + 54]) for start in range(0, 140, 5)]
    with_boilerplate = [
        f"{generate_text('notice', 40)} {generate_text(i, i)}" for i in range(25)
    ]
    boundary_cases = [
        " ".join(f"{prefix}{n}" for n in range(length))
        for prefix, length in zip("aabb", [24, 20, 25, 20])
    ]
    return variants + chain + with_boilerplate + boundary_cases


def assert_groups_match_brute_force(
    spark, rows: list[dict], config: SimilarityConfig
) -> None:
    shingle_sets = [shingles(row["text"], config.shingle_words) for row in rows]
    ids = [row["doc_id"] for row in rows]
    edges = brute_force_similar_pairs(shingle_sets, config.min_percent)
    result = near_duplicate_groups(make_documents_df(spark, rows), config)
    assert_same_rows(
        result.drop("kept", "row_key"),
        zip(ids, map(len, shingle_sets), expected_component_ids(ids, edges)),
    )
    representatives = records(result.filter("kept"))
    assert len(representatives) == len(
        set(expected_component_ids(range(len(rows)), edges))
    )
    assert all(row["doc_id"] == row["component_id"] for row in representatives)


def test_groups_match_brute_force_on_near_duplicates_and_edge_cases(spark, as_if_huge):
    assert_groups_match_brute_force(
        spark,
        make_document_rows(near_duplicate_texts()) + edge_case_documents(),
        SimilarityConfig(),
    )


@pytest.fixture(scope="module")
def tangled_rows() -> list[dict]:
    """Generate short documents from a small vocabulary, so the top candidates are often false positives."""
    rng = random.Random(1)
    return make_document_rows(
        " ".join(rng.sample("abcdefghijklmnopqr", rng.randint(4, 9)))
        for _ in range(250)
    )


def test_finds_matches_beyond_top_candidates(spark, tangled_rows):
    assert_groups_match_brute_force(spark, tangled_rows, SimilarityConfig(1, 70))


def test_returns_all_similar_pairs_of_distinct_sets(spark, tangled_rows):
    rows = make_document_rows(
        [row["text"] for row in tangled_rows + tangled_rows[:5]] + [""]
    )
    shingle_sets = [shingles(row["text"], 1) for row in rows]
    set_ids = [shingle_sets.index(shingle_set) for shingle_set in shingle_sets]
    edges = brute_force_similar_pairs(shingle_sets, 60)
    pairs, members = find_similar_pairs(
        make_documents_df(spark, rows), SimilarityConfig(1, 60)
    )
    assert_same_rows(
        pairs,
        [(*pair, score) for pair, score in edges.items() if set(pair) <= set(set_ids)],
    )
    assert_same_rows(members, enumerate(set_ids))


def test_near_duplicate_cluster_avoids_all_pairs_verification(spark, monkeypatch):
    row_counts = []
    original_verified = jaccard._verified
    original_tiles = jaccard._tiles
    rng = random.Random(0)

    def track_row_count(df):
        row_counts.append(df.count())
        return df

    monkeypatch.setattr(jaccard, "LANE_LOAD", 4000)
    monkeypatch.setattr(
        jaccard,
        "_verified",
        lambda pairs, *args: original_verified(track_row_count(pairs), *args),
    )
    monkeypatch.setattr(
        jaccard, "_tiles", lambda members: track_row_count(original_tiles(members))
    )
    cluster = [
        apply_random_edits(generate_text("crowd", 150), 1, rng, 10**6) + f" no{i} end"
        for i in range(400)
    ]
    near_miss = " ".join(generate_text("crowd", 150).split()[:122])
    result = records(
        near_duplicate_groups(
            make_documents_df(spark, make_document_rows([*cluster, near_miss]))
        )
    )
    assert {row["component_id"] for row in result} == {0, 400}
    assert sum(row_counts) < 10 * len(cluster)
