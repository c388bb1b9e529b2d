"""Corpus operators with their production settings, exposed as ``(spark, data_dir) -> DataFrame`` functions.

``data_dir`` contains the Parquet tables ``documents (doc_id, text, lang, source)``,
``labels (doc_id, quality, toxic)``, ``pages (page_id, url, html)`` and ``embeddings (vec_id, embedding)``.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    col,
    crc32,
    expr,
    length,
    octet_length,
    sha2,
)

from formulary.llm.embedding_dedup import near_duplicate_vectors
from formulary.llm.exact_dedup import exact_copies
from formulary.llm.jaccard import near_duplicate_groups
from formulary.llm.kneser_ney import fit_ngram_model
from formulary.llm.language_id import fit_language_model, identify_languages
from formulary.llm.main_text import extract_main_text
from formulary.llm.mixing import cyclic_weights, plan_mix
from formulary.llm.piece_model import PieceModel
from formulary.llm.quality import judge_quality
from formulary.llm.suffix_dedup import remove_duplicate_substrings
from formulary.llm.tokenization import round_trip
from formulary.llm.url_filter import ALLOW, BLOCK, Rule, judge_urls
from formulary.scaling.staging import apply_bloom_filter, stage_lookup_with_metrics
from formulary.sources.tables import read_repartitioned

PIECE_MODEL_FILE = "piece_bpe_32k.model"
SOURCE_WEIGHTS = (5, 2, 1)
URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)


def perplexity_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity and keep decision, using a model trained on documents labelled good."""
    documents = read_repartitioned(spark, data_dir, "documents", "doc_id")
    is_good = (col("quality") == 1) & ~col("toxic").eqNullSafe(1)
    good_ids = (
        read_repartitioned(spark, data_dir, "labels", "doc_id")
        .filter(is_good)
        .select("doc_id")
        .distinct()
    )
    good_ids, metrics = stage_lookup_with_metrics(good_ids)
    training_docs = (
        documents
        if metrics["is_small"]
        else apply_bloom_filter(documents, good_ids, "doc_id")
    ).join(good_ids, "doc_id", "semi")
    return judge_quality(documents, fit_ngram_model(training_docs))


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using five-word shingles and a Jaccard similarity threshold of 0.8."""
    return near_duplicate_groups(
        read_repartitioned(spark, data_dir, "documents", "doc_id")
    ).drop("row_key")


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate links and group, using a cosine similarity threshold of 0.95."""
    return near_duplicate_vectors(
        read_repartitioned(spark, data_dir, "embeddings", "vec_id")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    documents = read_repartitioned(spark, data_dir, "documents", "doc_id")
    predictions = identify_languages(
        documents, fit_language_model(documents.filter(~_is_held_out()))
    )
    n_spans = array_size("spans").cast("long").alias("n_spans")
    return predictions.select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score", n_spans
    )


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    texts = extract_main_text(read_repartitioned(spark, data_dir, "pages", "page_id"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates and identify the document to keep from each group."""
    return exact_copies(
        read_repartitioned(spark, data_dir, "documents", "doc_id")
    ).drop("row_key")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked, based on a URL rule or its host's position in the link graph."""
    return judge_urls(
        read_repartitioned(spark, data_dir, "pages", "page_id"), URL_RULES
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a data mix the same size as the corpus."""
    documents = read_repartitioned(spark, data_dir, "documents", "doc_id")
    plan = plan_mix(documents, cyclic_weights(documents, SOURCE_WEIGHTS))
    n_sampled_words = (col("size") * array_size("offsets")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", n_sampled_words, "source"
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token IDs and decoded text."""
    return token_digests(
        read_repartitioned(spark, data_dir, "documents", "doc_id")
    ).drop("packed_ids")


def token_digests(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode with the model in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``), and hash the results."""
    model = PieceModel.read(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)
    )
    return round_trip(documents, model).select(
        "doc_id",
        expr("octet_length(packed_ids) div 4").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "packed_ids",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all duplicate 200-byte substrings and return removal statistics for each document."""
    return remove_duplicate_substrings(
        read_repartitioned(spark, data_dir, "documents", "doc_id")
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        array_size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
