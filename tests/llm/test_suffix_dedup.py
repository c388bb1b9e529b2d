"""Test the loser-tree merge against a plain sort, and substring deduplication against brute-force window counts."""

import os
import random
import re
from collections import Counter
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from formulary.llm import suffix_runs
from formulary.llm.suffix_dedup import remove_duplicate_substrings
from tests.llm.corpus import (
    make_documents_df,
    make_document_rows,
    edge_case_documents,
    generate_text,
)
from tests.support import assert_same_rows

STRINGS = st.lists(st.sampled_from([0, 1, 255]), max_size=6).map(bytes)


def common_prefixes(strings: list[bytes]) -> list[int]:
    return [len(os.path.commonprefix(pair)) for pair in pairwise([b"", *strings])]


def merged(runs: list[list[bytes]]) -> tuple[list[bytes], list[int]]:
    strings = sum(runs, [])
    run_lcps = sum(map(common_prefixes, runs), [])
    order, merged_lcps = suffix_runs.merge_runs(strings, run_lcps, [*map(len, runs)])
    return [strings[index] for index in order], merged_lcps.tolist()


@settings(deadline=None, max_examples=300)
@given(st.lists(st.lists(STRINGS, min_size=1).map(sorted), max_size=11))
def test_merge_returns_sorted_order_and_lcp_array(runs):
    sorted_strings = sorted(sum(runs, []))
    assert merged(runs) == (sorted_strings, common_prefixes(sorted_strings))


def test_merge_does_not_recompare_known_prefixes(monkeypatch):
    compared_lengths = []
    original_common_prefix = suffix_runs._common_prefix

    def common_prefix_spy(first: bytes, second: bytes, known_length: int) -> int:
        compared_lengths.append(
            original_common_prefix(first, second, known_length) - known_length
        )
        return compared_lengths[-1] + known_length

    monkeypatch.setattr(suffix_runs, "_common_prefix", common_prefix_spy)
    runs = [
        sorted(
            b"p" * 1000 + generate_text((run, position), 2).encode()
            for position in range(50)
        )
        for run in range(8)
    ]
    _, merged_lcps = merged(runs)
    assert sum(compared_lengths) <= sum(merged_lcps) - sum(
        sum(common_prefixes(run)) for run in runs
    )


def brute_force_dedup(rows: list[dict], window: int) -> list[tuple]:
    texts = [(row["text"] or "").encode() for row in rows]
    counts = Counter(
        text[start : start + window]
        for text in texts
        for start in range(len(text) - window + 1)
    )
    expected = []
    for row, text in zip(rows, texts):
        mask = bytearray(len(text))
        for start in range(len(text) - window + 1):
            if counts[text[start : start + window]] > 1:
                mask[start : start + window] = b"x" * window
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"x+", mask)
        ]
        expected.append(
            (
                row["doc_id"],
                len(text),
                spans,
                bytes(byte for byte, masked in zip(text, mask) if not masked),
            )
        )
    return expected


def texts_with_duplicate_spans() -> list[str]:
    def pad_passage(passage: str, seed: object) -> str:
        return f"{generate_text((seed, 0), 30)}{seed}{passage}{seed}{generate_text((seed, 1), 30)}"

    near_limit = [
        pad_passage(generate_text(n, 60)[:n], delimiter)
        for n in (199, 200, 201)
        for delimiter in (chr(n - 150), chr(n - 130))
    ]
    frequent = [pad_passage(generate_text("notice", 50)[i % 9 :], i) for i in range(60)]
    frequent_but_short = [
        pad_passage(generate_text("line", 40)[:150], -i) for i in range(60)
    ]
    repeated = generate_text("twice", 45)
    full_text = generate_text("whole", 80)[:300]
    edge_cases = [
        f"{repeated} and {repeated}",
        "ab" * 100,
        "ab" * 101,
        "é語" * 90,
        full_text,
        full_text[:150],
        full_text[150:],
        "\0" * 201,
    ]
    return (
        near_limit
        + frequent
        + frequent_but_short
        + edge_cases
        + [generate_text("copy", 90)] * 30
    )


def test_removes_duplicate_substrings_of_at_least_200_bytes(spark, at_any_size):
    rows = make_document_rows(texts_with_duplicate_spans()) + edge_case_documents()
    assert_same_rows(
        remove_duplicate_substrings(make_documents_df(spark, rows)),
        brute_force_dedup(rows, 200),
    )


@pytest.mark.parametrize("window", [16, 25])
def test_binary_alphabet_near_duplicates_match_brute_force(spark, as_if_huge, window):
    rng = random.Random(window)
    rows = make_document_rows(
        "".join(rng.choices("a\0", [5, 1], k=rng.randrange(150))) for _ in range(60)
    )
    assert_same_rows(
        remove_duplicate_substrings(make_documents_df(spark, rows), window),
        brute_force_dedup(rows, window),
    )
