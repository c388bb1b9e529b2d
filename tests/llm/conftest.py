"""Fixtures for the corpus operators."""

import pytest

from formulary.llm import (
    blocks,
    embedding_dedup,
    exact_dedup,
    jaccard,
    quality,
    shards,
    suffix_dedup,
    suffix_sample,
    url_filter,
)


@pytest.fixture
def as_if_huge(as_if_large, monkeypatch):
    """Extend `as_if_large` with lower block, shard and partition limits so small inputs split like a large corpus."""
    for module, name, value in [
        (blocks, "BLOCK_BYTES", 400),
        (shards, "TEXT_BYTES_PER_SHARD", 8000),
        (exact_dedup, "FINGERPRINTS_PER_FILTER", 10),
        (jaccard, "LANE_LOAD", 2000),
        (quality, "NGRAMS_PER_SHARD", 2000),
        (embedding_dedup, "POINTS_PER_LANE", 16),
        (url_filter, "EDGES_PER_LANE", 4),
        (suffix_sample, "SUFFIXES_PER_BATCH", 4000),
        (suffix_dedup, "SUFFIXES_PER_PART", 40),
        (suffix_dedup, "SAMPLE_ONE_IN", 2),
        (suffix_dedup, "MAX_RANGES", 5),
    ]:
        monkeypatch.setattr(module, name, value)


@pytest.fixture(params=["small", "huge"])
def at_any_size(request):
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")
