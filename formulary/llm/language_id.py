"""Word-level language identification with support for code-switched text.

Training needs only one label per document: runs of words from documents in different languages are
concatenated into synthetic code-switched sequences, from which a conditional random field learns both
the spelling patterns of each language and the probability of switching languages.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    length,
    lit,
    sequence,
    substring,
    xxhash64,
)

from formulary.llm.arrays import lengths_to_offsets, concat_ranges, run_offsets
from formulary.llm.blocks import map_texts
from formulary.llm.crf import WordLabeller, Words
from formulary.llm.rows import select_keyed_texts, replicate_rows
from formulary.scaling.staging import stage_lookup_with_metrics

UNDETERMINED = "und"
EXCERPT_CHARACTERS = 400
TRAINING_STEPS = 100
RUNS_PER_CHAIN = 160
MEAN_RUN_WORDS = 12

_PREDICTIONS_SCHEMA = "lang_pred string, score double, spans array<struct<lang: string, start: long, end: long>>"


@dataclass(frozen=True)
class LanguageModel:
    """The learned languages and a labeller that predicts their indices. Empty if there was no training text."""

    languages: tuple[str, ...]
    labeller: WordLabeller | None


def fit_language_model(
    labelled: DataFrame, max_excerpts: int = 8000, seed: int = 0
) -> LanguageModel:
    """Fit a language identification model on rows ``(text, lang)`` where both columns are non-null.

    The model is fitted on a sample of at most ``max_excerpts`` distinct excerpts of
    `EXCERPT_CHARACTERS` characters. Excerpts are sampled by hash from anywhere in the texts and roughly
    balanced across languages. Only this sample is collected to the driver.
    """
    excerpts = _sample_excerpts(labelled, max_excerpts, seed).toArrow()
    words = Words.of(excerpts["excerpt"].combine_chunks())
    n_words = np.diff(words.offsets)
    if not n_words.any():
        return LanguageModel((), None)
    languages, language_indices = np.unique(
        excerpts["lang"].to_numpy()[n_words > 0], return_inverse=True
    )
    labels = np.repeat(language_indices, n_words[n_words > 0])
    return LanguageModel(
        tuple(languages),
        WordLabeller.fitted(
            words, labels, _generate_code_switched_chains(labels, seed)
        ),
    )


def identify_languages(texts: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of every word in the documents ``(doc_id, text)`` and aggregate per document.

    Returns one row per input row: ``doc_id``, ``row_key``, ``lang_pred`` (the language with the highest
    expected word count; ties go to the first by code point), ``score`` (its fraction of the words) and ``spans``
    (contiguous runs of one language, with ``start`` and ``end`` as UTF-8 byte offsets).

    A text that is null or has no letters gets ``und`` with score 0, as does every text if the model has no
    languages. Ids are passed through unchanged, so they may be null or duplicated.
    """
    languages = model.languages
    broadcast_params = texts.sparkSession.sparkContext.broadcast(
        model.labeller and vars(model.labeller)
    )

    def predict(block: pa.Array) -> list:
        if not languages:
            return [
                [UNDETERMINED] * len(block),
                np.zeros(len(block)),
                [[]] * len(block),
            ]
        words = Words.of(block)
        return _build_predictions(
            words, WordLabeller(**broadcast_params.value).marginals(words), languages
        )

    # A block's arrays have one column per language, so use smaller blocks when there are many languages.
    return map_texts(
        select_keyed_texts(texts),
        predict,
        _PREDICTIONS_SCHEMA,
        scale=4 / max(len(languages), 4),
    )


def filter_by_language_score(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the full rows of documents where one learned language accounts for at least ``min_score`` of the words."""
    is_accepted = (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    return replicate_rows(
        documents, identify_languages(documents, model), count_if(is_accepted)
    )


def _sample_excerpts(labelled: DataFrame, max_excerpts: int, seed: int) -> DataFrame:
    texts = labelled.select("lang", "text").filter(
        isnotnull("lang") & (col("text") != "")
    )
    n_excerpts = F.sum(ceil(length("text") / EXCERPT_CHARACTERS)).alias("n_excerpts")
    excerpt_counts, metrics = stage_lookup_with_metrics(
        texts.groupBy("lang").agg(n_excerpts), n_languages=count("*")
    )
    language_quota = max_excerpts / max(metrics["n_languages"], 1)

    starts = sequence(lit(1), length("text"), lit(EXCERPT_CHARACTERS))
    candidates = (
        texts.join(excerpt_counts, "lang")
        .withColumn("digest", xxhash64("text"))
        .withColumn("start", explode(starts))
    )
    candidates = candidates.withColumn(
        "draw", xxhash64("digest", "start", lit(seed)) / 2.0**64 + 0.5
    )
    sampled = candidates.withColumn("turn", col("draw") * col("n_excerpts")).filter(
        col("turn") <= language_quota
    )
    excerpts = sampled.select(
        "turn",
        "lang",
        substring("text", col("start"), EXCERPT_CHARACTERS).alias("excerpt"),
    )
    return excerpts.distinct().orderBy("turn", "lang").limit(max_excerpts)


def _generate_code_switched_chains(
    labels: np.ndarray, seed: int
) -> Iterator[np.ndarray]:
    """Yield training sequences of word indices, built from runs of consecutive words in randomly chosen languages."""
    rng = np.random.default_rng(seed)
    indices_by_language = np.argsort(labels, kind="stable")
    word_counts = np.bincount(labels)
    for _ in range(TRAINING_STEPS):
        run_languages = rng.integers(len(word_counts), size=RUNS_PER_CHAIN)
        run_lengths = rng.geometric(1 / MEAN_RUN_WORDS, RUNS_PER_CHAIN)
        positions = concat_ranges(rng.integers(word_counts[run_languages]), run_lengths)
        languages = np.repeat(run_languages, run_lengths)
        yield indices_by_language[
            lengths_to_offsets(word_counts)[languages]
            + positions % word_counts[languages]
        ]


def _build_predictions(
    words: Words, marginals: np.ndarray, languages: tuple[str, ...]
) -> list:
    language_names = pa.array([*languages, UNDETERMINED])
    n_words = np.diff(words.offsets)
    text_indices = np.repeat(np.arange(len(n_words)), n_words)
    expected_counts = np.column_stack(
        [np.bincount(text_indices, column, len(n_words)) for column in marginals.T]
    )
    text_labels = np.where(n_words > 0, expected_counts.argmax(axis=1), len(languages))
    scores = np.minimum(expected_counts.max(axis=1) / np.maximum(n_words, 1), 1).round(
        4
    )

    word_labels = marginals.argmax(axis=1)
    span_offsets = run_offsets(text_indices * len(languages) + word_labels)
    fields = [
        language_names.take(word_labels[span_offsets[:-1]]),
        words.bounds[span_offsets[:-1], 0],
        words.bounds[span_offsets[1:] - 1, 1],
    ]
    spans = pa.StructArray.from_arrays(fields, ["lang", "start", "end"])
    return [
        language_names.take(text_labels),
        scores,
        pa.ListArray.from_arrays(np.searchsorted(span_offsets, words.offsets), spans),
    ]
