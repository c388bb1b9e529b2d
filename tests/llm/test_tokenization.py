"""Test the prefix-table encoder against naive BPE merging, and full-text tokenization against sentencepiece."""

import os
import random
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from formulary.llm import prefix_table, tokenization
from formulary.llm.piece_model import PieceModel
from formulary.llm.prefix_table import PrefixTableEncoder
from formulary.llm.queries import PIECE_MODEL_FILE
from tests.llm.corpus import make_documents_df, make_document_rows, edge_case_documents
from tests.support import assert_same_rows, read_records


@pytest.fixture(scope="module")
def model_path() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)


@pytest.fixture(scope="module")
def model(model_path) -> PieceModel:
    return PieceModel.read(model_path)


@pytest.fixture(scope="module")
def library(model_path) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=str(model_path))


def reference_bpe_tokenize(text: str, scores: dict[str, int]) -> list[str]:
    pieces = list(text)
    while merges := [
        (-scores[a + b], pos)
        for pos, (a, b) in enumerate(zip(pieces, pieces[1:]))
        if a + b in scores
    ]:
        pos = min(merges)[1]
        pieces[pos : pos + 2] = [pieces[pos] + pieces[pos + 1]]
    return pieces


@settings(deadline=None, max_examples=500)
@given(
    st.text("ab", max_size=30),
    st.dictionaries(st.text("ab", min_size=2, max_size=4), st.integers(0, 3)),
)
def test_encoder_matches_reference_bpe_with_tied_scores(text, scores):
    assert PrefixTableEncoder(scores).tokens(text) == reference_bpe_tokenize(
        text, scores
    )


def test_encode_and_round_trip_match_sentencepiece(
    spark, data_dir, model, library, monkeypatch
):
    monkeypatch.setattr(tokenization, "MAX_KNOWN_BYTES", 20_000)
    monkeypatch.setattr(prefix_table, "MAX_KNOWN_PAIRS", 20_000)
    # Synthetic inputs: randomly concatenated pieces, runs of spaces and punctuation, and special strings.
    rng, pieces = random.Random(0), [*model.ids]
    special = [
        *" \n\t\r▁\0\ufffd\U0010ffff=-.a",
        "  ",
        "<s>",
        "</s>",
        "<unk>",
        "<0x41>",
        "e\u0301",
        "𐍈",
    ]
    texts = [
        "".join(rng.choices(choices, k=rng.randrange(30)))
        for choices in (pieces, special)
        for _ in range(500)
    ]
    texts += [
        char * length + suffix
        for char in " =-"
        for length in range(70)
        for suffix in ("", "a")
    ]
    rows = (
        make_document_rows(texts)
        + edge_case_documents()
        + read_records(data_dir, "documents")[:100]
    )
    expected_ids = [
        (row["doc_id"], library.encode(row["text"] or "", add_bos=True, add_eos=True))
        for row in rows
    ]
    assert_same_rows(
        tokenization.encode(make_documents_df(spark, rows), model), expected_ids
    )
    expected_round_trip = [
        (doc_id, np.array(ids, "<u4").tobytes(), library.decode(ids))
        for doc_id, ids in expected_ids
    ]
    assert_same_rows(
        tokenization.round_trip(make_documents_df(spark, rows), model),
        expected_round_trip,
    )


def test_decode_matches_sentencepiece_for_arbitrary_ids(spark, model, library):
    rng = random.Random(0)
    choices = [
        0,
        1,
        2,
        *(model.byte_ids[byte] for byte in " é語".encode()),
        *map(model.ids.get, [" ", "  ", " a", "b"]),
    ]
    sequences = [rng.choices(choices, k=rng.randrange(7)) for _ in range(2000)]
    encoded = spark.createDataFrame(
        [*enumerate(sequences), (None, None), (-1, [None])],
        "doc_id long, ids array<int>",
    )
    expected = [
        (doc_id, library.decode(ids) if ids else "")
        for doc_id, ids in enumerate(sequences)
    ]
    assert_same_rows(
        tokenization.decode(encoded, model), [*expected, (None, ""), (-1, "")]
    )


def test_rejects_non_bpe_model(tmp_path):
    (tmp_path / "unigram.model").write_bytes(b"")
    with pytest.raises(ValueError, match="not a BPE model"):
        PieceModel.read(tmp_path / "unigram.model")
