"""Corpus pipeline: language identification, exact and near deduplication, source mixing and tokenization.

Every stage takes ``(spark, docs, sf_dir)``. All but the last return rows of ``docs`` with all input
columns preserved, including extra ones. Every stage returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from formulary.llm.exact_dedup import drop_exact_duplicates
from formulary.llm.jaccard import drop_near_duplicates
from formulary.llm.language_id import fit_language_model, filter_by_language_score
from formulary.llm.mixing import cyclic_weights, mix_documents
from formulary.llm.queries import SOURCE_WEIGHTS, token_digests
from formulary.scaling.staging import stage
from formulary.sources.tables import read_repartitioned


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents where one of the languages in ``lang`` accounts for at least half of the words.

    The filter ignores a document's own label, so it may be null. Texts that are null or contain no letters
    are dropped. If there are no labeled documents to train on, all documents are dropped.
    """
    return filter_by_language_score(docs, fit_language_model(docs))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping one row with the largest id. Null is treated as empty."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest id per near-duplicate group. Texts without words are always kept."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, emitting each up to three times.

    Null counts as a separate source. Texts without words are dropped.
    """
    return mix_documents(docs, cyclic_weights(docs, SOURCE_WEIGHTS))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's packed token ids, token count, and digests of the ids and the decoded text.

    Null text is treated as empty.
    """
    return token_digests(docs)


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("mix_sources", mix_sources),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_repartitioned(spark, sf_dir, "documents", "doc_id")
    for _, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return docs
