"""Test quotient filters against a Counter, and exact deduplication against in-memory grouping."""

import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from formulary.llm.exact_dedup import drop_exact_duplicates, exact_copies
from formulary.llm.quotient_filter import CountingQuotientFilter
from tests.llm.corpus import (
    make_documents_df,
    ascii_lower,
    make_document_rows,
    edge_case_documents,
    generate_text,
)
from tests.support import assert_same_rows, records

# Values at both ends of the range collide on home slots, forcing runs to shift and overflow the last slot.
FINGERPRINTS = st.one_of(
    st.integers(0, 9), st.integers(2**64 - 9, 2**64 - 1), st.integers(0, 2**64 - 1)
)
ROWS = (
    make_document_rows(
        [generate_text(i % 25, 20) for i in range(40)] + ["Hot text", "HOT TEXT"] * 20
    )
    + edge_case_documents()
)


def filter_of(counts: dict[int, int]) -> CountingQuotientFilter:
    sorted_keys = sorted(counts)
    return CountingQuotientFilter.of(
        np.array(sorted_keys, np.uint64),
        np.array([counts[key] for key in sorted_keys], np.int64),
    )


@settings(deadline=None)
@given(
    st.lists(
        st.dictionaries(FINGERPRINTS, st.sampled_from([1, 1, 2, 10**10])),
        min_size=1,
        max_size=4,
    )
)
def test_merge_preserves_fingerprints_and_counts(partial_counts):
    fingerprints, counts = CountingQuotientFilter.merged(
        map(filter_of, partial_counts)
    ).entries()
    assert [*zip(fingerprints.tolist(), counts.tolist())] == sorted(
        sum(map(Counter, partial_counts), Counter()).items()
    )


def ids_by_text() -> dict[str, list]:
    groups = defaultdict(list)
    for row in ROWS:
        groups[ascii_lower(row["text"])].append(row["doc_id"])
    return groups


def max_id(ids: list) -> int | None:
    return max((doc_id for doc_id in ids if doc_id is not None), default=None)


@pytest.mark.parametrize("fingerprint_bits", [64, 3])
def test_groups_are_exact_even_if_fingerprints_collide(
    spark, at_any_size, fingerprint_bits
):
    expected = [
        (
            doc_id,
            max_id(ids),
            len(ids),
            doc_id == max_id(ids),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in ids_by_text().items()
        for doc_id in ids
    ]
    assert_same_rows(
        exact_copies(make_documents_df(spark, ROWS), fingerprint_bits).drop("row_key"),
        expected,
    )


def test_keeps_one_complete_row_per_text(spark):
    df = make_documents_df(spark, ROWS)
    deduplicated_df = drop_exact_duplicates(df)
    assert deduplicated_df.columns == df.columns
    result = [
        (ascii_lower(row["text"]), row["doc_id"]) for row in records(deduplicated_df)
    ]
    assert_same_rows(
        result, [(text, max_id(ids)) for text, ids in ids_by_text().items()]
    )
