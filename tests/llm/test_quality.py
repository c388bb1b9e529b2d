"""Test perplexities against a recursive Kneser-Ney reference, and the quality filter against labels."""

import math
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from formulary.llm import quality, queries
from formulary.llm.arrays import mix64
from formulary.llm.kneser_ney import fit_ngram_model
from formulary.llm.quality import judge_quality, perplexities
from tests.llm.corpus import (
    make_documents_df,
    make_document_rows,
    edge_case_documents,
    generate_text,
    words,
)
from tests.support import records, rows, read_records

REFERENCE_DOCUMENTS = make_document_rows(
    [generate_text(i % 50, 30 + i, "ka lo mi ra") for i in range(70)] + ["", None]
)


class ReferenceModel:
    def __init__(self, texts: list[str], order: int):
        self.order = order
        counts = Counter(
            ngram for text in texts if words(text) for ngram in self.grams(text)
        )
        self.followers = defaultdict(dict)
        self.discounts = {}
        for length in range(order, 0, -1):
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            self.discounts[length] = self.estimate(Counter(counts.values()))
            counts = Counter(ngram[1:] for ngram in counts)

    @staticmethod
    def estimate(n: Counter) -> list[float]:
        if all(n[count] for count in range(1, 5)):
            discounts = [
                k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                for k in (1, 2, 3)
            ]
            if min(discounts) > 0:
                return [0, *discounts]
        return [0, 0.5, 1, 1.5]

    def grams(self, text: str) -> list[tuple]:
        tokens = [" begin"] * (self.order - 1) + words(text) + [" end"]
        return [*zip(*(tokens[offset:] for offset in range(self.order)))]

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(self.followers[()]) + 1)
        counts = self.followers[ngram[:-1]]
        discounts = self.discounts[len(ngram)]
        lower_order_prob = self.probability(ngram[1:])
        if not counts:
            return lower_order_prob
        count = counts.get(ngram[-1], 0)
        discounted_mass = sum(discounts[min(freq, 3)] for freq in counts.values())
        return (
            count - discounts[min(count, 3)] + discounted_mass * lower_order_prob
        ) / sum(counts.values())

    def perplexity(self, text: str | None) -> float | None:
        ngram_counts = Counter(self.grams(text))
        log_probability = sum(
            n * math.log(self.probability(ngram)) for ngram, n in ngram_counts.items()
        )
        return (
            math.exp(-log_probability / ngram_counts.total()) if words(text) else None
        )


def test_reference_model_probabilities_sum_to_one():
    model = ReferenceModel([row["text"] for row in REFERENCE_DOCUMENTS], 3)
    assert model.discounts[3] != [0, 0.5, 1, 1.5]
    for context in ("ka", "lo"), (" begin", " begin"), ("unknown", "mi"):
        total = sum(
            model.probability((*context, word))
            for word in [*model.followers[()], "unknown"]
        )
        assert total == pytest.approx(1)


def assert_perplexities_match_reference(spark, order: int) -> None:
    corpus = (
        REFERENCE_DOCUMENTS[:9]
        + make_document_rows(generate_text(-i, 40, "ka lo mi ra su") for i in range(40))
        + edge_case_documents()
    )
    reference = ReferenceModel([row["text"] for row in REFERENCE_DOCUMENTS], order)
    expected = [
        (row["doc_id"], len(words(row["text"])), reference.perplexity(row["text"]))
        for row in corpus
    ]
    actual = perplexities(
        make_documents_df(spark, corpus),
        fit_ngram_model(make_documents_df(spark, REFERENCE_DOCUMENTS), order, None),
    )
    expected_approx = [
        (*row, value and pytest.approx(value, rel=1e-5))
        for *row, value in rows(expected)
    ]
    assert rows(actual.drop("lang")) == expected_approx


def test_sharded_trigram_scores_match_reference(spark, as_if_huge):
    assert_perplexities_match_reference(spark, 3)


def test_unigram_scores_match_reference(spark):
    assert_perplexities_match_reference(spark, 1)


def test_fit_uses_every_training_document(spark):
    # Synthetic data: each document contains one unique word.
    texts = [f"common own{i}" for i in range(6000)]
    training_df = make_documents_df(spark, make_document_rows(texts))
    reference = ReferenceModel(texts, 1)
    actual = [
        row["perplexity"]
        for row in records(
            perplexities(training_df, fit_ngram_model(training_df, order=1))
        )
    ]
    assert actual == pytest.approx(
        [reference.perplexity(texts[0])] * len(texts), rel=1e-5
    )


def test_scores_with_multiple_bloom_filters_match_reference(spark, monkeypatch):
    monkeypatch.setattr(quality, "NGRAMS_PER_FILTER", 2048)
    monkeypatch.setattr(quality, "BLOOM_WORDS_PER_PIECE", 64)
    assert_perplexities_match_reference(spark, 3)


@pytest.mark.parametrize("n_keys", [0, 1 << 10, 1 << 21])
def test_full_bloom_filter_has_few_false_positives_and_no_false_negatives(
    spark, n_keys
):
    known, unknown = np.split(
        mix64(np.arange(n_keys + 50_000)).view(np.int64), [n_keys]
    )
    bloom = quality._build_bloom_filter(
        spark.createDataFrame(pa.table({"key": known})), max(n_keys, 1)
    )
    assert quality._might_contain(bloom, known).all()
    assert quality._might_contain(bloom, unknown).mean() < 0.05


def test_threshold_is_per_language_and_keeps_ties(spark):
    model = fit_ngram_model(
        make_documents_df(spark, make_document_rows(["a a a b"])), order=1
    )
    texts = {
        "near": ["a", "a", "a", "b"],
        "far": ["b", "b x", "x x x", "x x x x"],
        None: ["x", " ", None],
    }
    corpus = [
        row
        for lang, lang_texts in texts.items()
        for row in make_document_rows(lang_texts, lang=lang)
    ]
    scored = records(
        judge_quality(make_documents_df(spark, corpus), model, keep_quantile=0.5)
    )
    kept_ids = {
        lang: sorted(
            row["doc_id"] for row in scored if row["kept"] and row["lang"] == lang
        )
        for lang in texts
    }
    assert len(scored) == 11 and kept_ids == {
        "near": [0, 1, 2],
        "far": [0, 1],
        None: [0],
    }


def test_drops_low_quality_text_and_keeps_unseen_high_quality_text(spark, data_dir):
    scored = pd.DataFrame(records(queries.perplexity_filter(spark, data_dir)))
    labelled = scored.merge(pd.DataFrame(read_records(data_dir, "labels")))
    # High-quality but toxic documents are excluded from training, so they act as a held-out set.
    assert labelled.query("quality == 1 and toxic == 1").kept.mean() >= 0.9
    assert labelled.query("quality == 1 and toxic == 0").kept.mean() >= 0.98
    assert labelled.query("quality == 0").kept.mean() <= 0.4
