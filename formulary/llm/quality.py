"""Quality filtering by perplexity under a model of trusted text.

The model stays a table, cut into shards by key, and the n-grams of the corpus are joined with it
there. Two summaries keep that join small and even: the weights of the model's frequent n-grams, which
would be its hot keys, and Bloom filters that grow with the model and hold back n-grams it cannot know.
A large model is applied slice by slice, so that only one slice and its join are on disk at a time.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    exp,
    explode,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
)

from formulary.llm import shards
from formulary.llm.arrays import HashSums
from formulary.llm.blocks import (
    SHUFFLE_SCALE,
    flatten_texts,
    flat_map_blocks,
    map_texts,
    word_bounds,
)
from formulary.llm.kneser_ney import (
    EMPTY_KEY,
    WEIGHT_UNIT,
    NgramModel,
    ngram_keys,
    unpack_weights,
)
from formulary.scaling.ranking import number_rows
from formulary.scaling.skew import lookup_join
from formulary.scaling.staging import stage, stage_with_metrics, staged_result

NGRAMS_PER_SHARD = 1 << 17
MAX_FREQUENT_NGRAMS = 1 << 21
MIN_FREQUENT_COUNT = 4
# A full filter takes 64 MB.
NGRAMS_PER_FILTER = 1 << 26
BLOOM_WORDS_PER_PIECE = 1 << 17
_KEYS_PER_BLOOM_WORD = 8
# Packed n-grams are read so fast that a task with fewer would mostly be starting up.
_NGRAMS_PER_TASK = 1 << 21
# The bits of a key below this one choose its word, so they must not also choose its filter.
_PART_SHIFT = 24
_BLOOM_SHIFTS = (40, 46, 52)


@staged_result
def judge_quality(
    documents: DataFrame, model: NgramModel, keep_quantile: float = 0.9
) -> DataFrame:
    """Keep the documents ``(doc_id, text, lang)`` that are not among the most perplexing of their language.

    Returns the columns of `perplexities`, ``threshold`` and ``kept``. The threshold is the exact
    ``keep_quantile`` of the language's perplexities, and documents tied with it are kept. Null is a
    language of its own. A document without a perplexity is not kept and does not move the threshold.
    """
    if not 0 < keep_quantile <= 1:
        raise ValueError("keep_quantile must be above 0 and at most 1")
    scored = perplexities(documents, model).withColumn("language", struct("lang"))
    known = scored.filter(col("perplexity").isNotNull()).select(
        "language", "perplexity", "doc_id"
    )
    ranked = number_rows(
        known, ["language"], ["perplexity", "doc_id"], "place", "n_documents"
    )
    thresholds = ranked.filter(
        col("place") == ceil(col("n_documents") * keep_quantile)
    ).select("language", col("perplexity").alias("threshold"), "n_documents")
    judged = lookup_join(
        scored, thresholds, "language", "n_documents", spread_by="doc_id", how="left"
    )
    kept = coalesce(col("perplexity") <= col("threshold"), lit(False))
    return judged.drop("language", "n_documents").withColumn("kept", kept)


@staged_result
def perplexities(documents: DataFrame, model: NgramModel) -> DataFrame:
    """Score the whole text of every document, as ``(doc_id, lang, n_words, perplexity)``.

    The end of a text is predicted like a word. A text that is null or has no words has a null
    perplexity. Ids may be null or repeated, and every input row gives one row.
    """
    texts = documents.select(
        "doc_id", "lang", "text", xxhash64("doc_id", "text").alias("owner")
    )
    slices = model.packed_slices()
    n_shards = math.ceil(shards.estimate_shard_count(texts) / len(slices))
    sums = [
        _sums(texts, weights, model.order, number, len(slices), n_shards)
        for number, weights in enumerate(slices)
    ]
    summed = F.sum("total").alias("total"), F.sum("word_constant").alias(
        "word_constant"
    )
    totals = reduce(DataFrame.union, sums).groupBy("owner").agg(*summed)

    scored = stage(
        map_texts(
            texts,
            lambda block: [np.diff(word_bounds(*flatten_texts(block))[2])],
            "n_words long",
        )
    )
    # Repeated rows have one owner, whose total holds the sum of each of them.
    totals = (
        scored.groupBy("owner").agg(count("*").alias("n_rows")).join(totals, "owner")
    )
    scored = lookup_join(
        scored, totals, "owner", "n_rows", spread_by="doc_id", how="left"
    )

    weights = col("total") / col("n_rows")
    log_probability = (
        weights / (col("n_words") + 1) + col("word_constant")
    ) * WEIGHT_UNIT
    perplexity = when(col("n_words") > 0, exp(-log_probability))
    return scored.select("doc_id", "lang", "n_words", perplexity.alias("perplexity"))


@staged_result
def _sums(
    texts: DataFrame,
    weights: DataFrame,
    order: int,
    number: int,
    n_slices: int,
    n_shards: int,
) -> DataFrame:
    """What one slice of a model adds to the texts of every owner and to each word, as ``total`` and ``word_constant``.

    Frequent n-grams are added up where the text is read, and the others are joined with the slice's shards.
    Their keys are dealt into parts that each have their own Bloom filter. The texts are read once for
    each part, so a worker holds one filter at a time and none fills up, however large the model is.
    Where the corpus outgrows the model, documents are dealt into lanes that each have a copy of the shards.
    """
    texts, context = texts.select("owner", "text"), texts.sparkSession.sparkContext
    weights, measured = stage_with_metrics(
        weights, n_ngrams=F.sum("n_ngrams"), n_seen=F.sum("all_seen")
    )
    n_ngrams = measured["n_ngrams"] or 0
    n_seen = measured["n_seen"] or 0
    weights = weights.coalesce(n_ngrams // _NGRAMS_PER_TASK + 1)
    frequent_count = max(MIN_FREQUENT_COUNT, n_seen / MAX_FREQUENT_NGRAMS)
    frequent = _frequent_weights(weights, frequent_count)
    word_constant = int(frequent[np.array([EMPTY_KEY], np.uint64)][0])
    frequent = context.broadcast(frequent)

    n_parts = math.ceil((n_ngrams + 1) / NGRAMS_PER_FILTER)
    n_keys = math.ceil((n_ngrams + 1) / n_parts)
    n_model_shards = math.ceil(n_keys / NGRAMS_PER_SHARD)
    n_lanes = math.ceil(n_shards / (n_parts * n_model_shards))

    def ask(part: int, bloom: Broadcast, block: pa.RecordBatch) -> Iterator[list]:
        owners = block["owner"].to_numpy()
        sums = np.zeros(len(block), np.int64)
        rare = []
        for keys, text_of in ngram_keys(block["text"], order, number, n_slices):
            places = np.flatnonzero(
                _might_contain(bloom.value, keys.view(np.int64))
                & _in_partition(keys, part, n_parts)
            )
            keys, text_of = keys[places], text_of[places]
            found = frequent.value[keys]
            sums += np.bincount(text_of, found, len(block)).astype(np.int64)
            places = np.flatnonzero(found == 0)
            rare.append((keys[places].view(np.int64), owners[text_of[places]]))
        # These sums need no answer. They pass the join in place of keys, in shards with negative numbers.
        numbers, *packed = shards.pack_by_shard(owners % n_shards, sums, owners)
        yield [~numbers.to_numpy(), *packed]
        keys, owners = map(np.concatenate, zip(*rare))
        yield shards.pack_by_shard(
            owners % n_lanes * n_model_shards + keys % n_model_shards, keys, owners
        )

    def offer(part: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, amounts, n_seen in map(unpack_weights, batches):
            own = (n_seen < frequent_count) & _in_partition(keys, part, n_parts)
            packed = shards.pack_by_shard(
                keys[own] % n_model_shards, keys[own], amounts[own]
            )
            yield pa.record_batch(packed, names=["shard", "keys", "weights"])

    def answer(shard: tuple[pa.Scalar], asked: pa.Table, known: pa.Table) -> pa.Table:
        if shard[0].as_py() < 0:
            amounts = shards.unpack(asked["keys"], np.int64)
        else:
            table = HashSums(
                shards.unpack(known["keys"], np.uint64),
                shards.unpack(known["weights"], np.int32),
            )
            amounts = table[shards.unpack(asked["keys"], np.uint64)]
        return shards.partial_sums(
            shards.unpack(asked["owners"], np.int64), amounts, n_lanes * n_model_shards
        )

    lanes = sequence(
        "shard",
        col("shard") + (n_lanes - 1) * n_model_shards,
        lit(n_model_shards).cast("long"),
    )
    totals = []
    for part in range(n_parts):
        bloom = context.broadcast(
            _build_bloom_filter(
                weights.select(col("keys").alias("key")), n_keys, part, n_parts
            )
        )
        known = weights.mapInArrow(
            partial(offer, part), "shard long, keys binary, weights binary"
        )
        known = known.select(explode(lanes).alias("shard"), "keys", "weights").groupBy(
            "shard"
        )
        asked = flat_map_blocks(
            texts,
            partial(ask, part, bloom),
            shards.POSTINGS_SCHEMA,
            scale=SHUFFLE_SCALE,
        )
        answers = (
            asked.groupBy("shard")
            .cogroup(known)
            .applyInArrow(answer, shards.PARTIAL_SUMS_SCHEMA)
        )
        totals.append(stage(shards.total_by_owner(answers)))
        bloom.destroy()
    frequent.destroy()
    totals = (
        reduce(DataFrame.union, totals)
        .groupBy("owner")
        .agg(F.sum("total").alias("total"))
    )
    return totals.withColumn("word_constant", lit(word_constant))


def _frequent_weights(weights: DataFrame, frequent_count: float) -> HashSums:
    """The weights of a slice's frequent n-grams, and the constant for each word if the slice has it."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, amounts, n_seen in map(unpack_weights, batches):
            is_frequent = (n_seen >= frequent_count) | (keys == EMPTY_KEY)
            yield pa.record_batch(
                {"key": keys[is_frequent], "weight": amounts[is_frequent]}
            )

    frequent = weights.mapInArrow(choose, "key long, weight int").toArrow()
    return HashSums(
        frequent["key"].to_numpy().view(np.uint64), frequent["weight"].to_numpy()
    )


def _in_partition(keys: np.ndarray, part: int, n_parts: int) -> np.ndarray:
    return (
        (keys.view(np.int64) >> _PART_SHIFT) % n_parts == part
        if n_parts > 1
        else np.ones(len(keys), bool)
    )


def _build_bloom_filter(
    weights: DataFrame, n_keys: int, part: int = 0, n_parts: int = 1
) -> np.ndarray:
    """A filter with room for ``n_keys``, in which each key of a part sets a few bits of one 64-bit word.

    The column ``key`` holds a key in each row, or many that are packed.
    """
    n_words = 1 << (math.ceil(n_keys / _KEYS_PER_BLOOM_WORD) - 1).bit_length()
    piece_words = min(n_words, BLOOM_WORDS_PER_PIECE)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["key"]
            keys = (
                keys.to_numpy()
                if keys.type == pa.int64()
                else flatten_texts(keys)[0].view(np.int64)
            )
            keys = keys[_in_partition(keys, part, n_parts)]
            yield pa.record_batch(
                shards.pack_by_shard(keys % n_words // piece_words, keys),
                names=["piece", "keys"],
            )

    def fill(rows: pa.Table) -> pa.Table:
        keys = shards.unpack(rows["keys"], np.int64)
        words = np.zeros(piece_words, np.int64)
        np.bitwise_or.at(words, keys % piece_words, _bloom_bits(keys))
        return pa.table({"piece": rows["piece"][:1], "words": [words.tobytes()]})

    dealt = weights.select("key").mapInArrow(deal, "piece long, keys binary")
    pieces = (
        dealt.groupBy("piece").applyInArrow(fill, "piece long, words binary").toArrow()
    )
    bloom = np.zeros((n_words // piece_words, piece_words), np.int64)
    bloom[pieces["piece"].to_numpy()] = shards.unpack(
        pieces["words"], np.int64
    ).reshape(-1, piece_words)
    return bloom.ravel()


def _bloom_bits(keys: np.ndarray) -> np.ndarray:
    return reduce(np.bitwise_or, (1 << (keys >> shift & 63) for shift in _BLOOM_SHIFTS))


def _might_contain(bloom: np.ndarray, keys: np.ndarray) -> np.ndarray:
    bits = _bloom_bits(keys)
    return bloom.take(keys & len(bloom) - 1) & bits == bits
