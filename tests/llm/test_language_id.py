"""Test forward-backward against brute-force enumeration, and language identification on held-out data."""

from itertools import pairwise, product

import numpy as np
import pandas as pd
import pytest

from formulary.llm import queries
from formulary.llm.crf import forward_backward
from formulary.llm.language_id import (
    fit_language_model,
    identify_languages,
    filter_by_language_score,
)
from tests.llm.corpus import (
    make_documents_df,
    make_document_rows,
    edge_case_documents,
    generate_text,
)
from tests.support import assert_same_rows, records, read_records

# Syllables for three synthetic languages, all of which share "de".
SYLLABLES = {"aa": "ka lo mi ra de", "bb": "sch ung eit ö de", "cc": "да но ми ро de"}


@pytest.fixture(scope="module")
def model(spark):
    texts = {
        lang: [generate_text((lang, i), 200, syllables) for i in range(10)]
        for lang, syllables in SYLLABLES.items()
    }
    texts |= {None: ["unlabelled"], "digits": ["123", None]}
    return fit_language_model(
        make_documents_df(
            spark,
            [
                row
                for lang in texts
                for row in make_document_rows(texts[lang], lang=lang)
            ],
        )
    )


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    offsets = np.array([0, 7, 7, 8, 14])
    potentials = rng.random((14, 3))
    transitions = rng.random((3, 3)) + 5 * np.eye(3)
    expected = np.zeros_like(potentials)
    for start, stop in pairwise(offsets):
        for labels in map(list, product(range(3), repeat=stop - start)):
            positions = np.arange(start, stop)
            expected[positions, labels] += (
                potentials[positions, labels].prod()
                * transitions[labels[:-1], labels[1:]].prod()
            )
    expected /= expected.sum(axis=1, keepdims=True)
    np.testing.assert_allclose(
        forward_backward(potentials, transitions, offsets)[0], expected, rtol=1e-5
    )


def test_evidence_propagates_through_long_slow_mixing_chain():
    potentials = np.vstack([[1.0, 0.0], np.ones((999, 2))])
    marginals = forward_backward(
        potentials, np.array([[0.999, 0.001], [0.001, 0.999]]), np.array([0, 1000])
    )[0]
    np.testing.assert_allclose(
        marginals[:, 0], (1 + 0.998 ** np.arange(1000)) / 2, rtol=1e-5
    )


def test_model_learns_to_prefer_self_transitions(model):
    transitions = model.labeller.transitions
    assert model.languages == ("aa", "bb", "cc")
    assert transitions.diagonal().min() > transitions[~np.eye(3, dtype=bool)].max() + 1


def test_code_switched_text_is_split_at_language_boundaries(spark, model):
    segments = {
        "aa": "Kalo mira de loka rami, kami lora!",
        "cc": "Дано роми de ноно мида",
        "bb": "Schung öeit ungsch",
    }
    text = " 12 ".join(segments.values())
    (result,) = records(
        identify_languages(make_documents_df(spark, make_document_rows([text])), model)
    )
    assert [
        (span["lang"], text.encode()[span["start"] : span["end"]].decode())
        for span in result["spans"]
    ] == [*segments.items()]
    assert result["lang_pred"] == "aa" and result["score"] == pytest.approx(
        7 / 15, abs=0.03
    )


def test_handles_edge_case_documents(spark, model):
    result = records(
        identify_languages(make_documents_df(spark, edge_case_documents()), model)
    )
    has_letter = [
        (row["doc_id"], any(map(str.isalpha, row["text"] or "")))
        for row in edge_case_documents()
    ]
    assert_same_rows(
        [(row["doc_id"], row["lang_pred"] in SYLLABLES) for row in result], has_letter
    )
    assert all(
        0 <= row["score"] <= 1 and (row["score"] == 0) == (row["lang_pred"] == "und")
        for row in result
    )


def test_keeps_only_documents_with_a_dominant_language(spark, model):
    rows = (
        make_document_rows(
            [
                "kalo mira",
                "kalo mira loka дано роми мида schung öeit ungsch",
                "1 2",
                None,
            ]
        )
        * 2
    )
    df = make_documents_df(spark, rows)
    assert_same_rows(filter_by_language_score(df, model), df.filter("doc_id = 0"))


def test_predicts_undetermined_without_training_labels(spark):
    df = make_documents_df(spark, make_document_rows(["some text"]))
    assert_same_rows(
        identify_languages(df, fit_language_model(df)).drop("row_key"),
        [(0, "und", 0.0, [])],
    )


def test_held_out_accuracy(spark, data_dir):
    predictions = pd.DataFrame(records(queries.document_languages(spark, data_dir)))
    held_out = predictions.merge(
        pd.DataFrame(read_records(data_dir, "documents"))
    ).query("held_out")
    assert 0.25 < len(held_out) / len(predictions) < 0.4
    assert (held_out.lang_pred == held_out.lang).mean() >= 0.98
