"""Mix data sources to target weights using weighted fair queueing.

Each source is a queue of documents, reshuffled every epoch. A document's virtual finish time is its
queue's cumulative word count, including that document, divided by the source's weight. When documents
are sorted by finish time, every prefix contains the sources in proportion to their weights, and the mix
is the prefix that fits the budget. An exhausted source's share is redistributed to the others. Both
running totals are computed over range partitions, so no source has to fit in a single task.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    get,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from formulary.llm.blocks import flatten_texts, map_texts, word_bounds
from formulary.llm.rows import select_keyed_texts, replicate_rows
from formulary.scaling.ranking import number_rows, running_total
from formulary.scaling.skew import lookup_join
from formulary.scaling.staging import stage, stage_with_metrics, staged_result


@dataclass(frozen=True)
class MixBudget:
    """The mix size, as a multiple of the corpus word count, and the maximum number of epochs per document."""

    share: float = 1.0
    max_epochs: int = 3

    def __post_init__(self) -> None:
        if self.share < 0 or self.max_epochs < 1:
            raise ValueError(
                "the share must not be negative, and max_epochs must be at least 1"
            )


def cyclic_weights(documents: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Return ``(source, weight)`` by cycling ``pattern`` over the sources, sorted by code point with nulls last."""
    sources = number_rows(
        documents.select("source").distinct(),
        [],
        [asc_nulls_last("source")],
        "place",
        "n",
    )
    weights = lit([float(weight) for weight in pattern])
    return sources.select(
        "source",
        get(weights, ((col("place") - 1) % len(pattern)).cast("int")).alias("weight"),
    )


@staged_result
def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    budget: MixBudget = MixBudget(),
    seed: int = 0,
) -> DataFrame:
    """Compute the positions of documents ``(doc_id, text, source)`` in a mix weighted by ``(source, weight)``.

    Returns one row per input row: ``doc_id``, ``source``, ``size`` (word count, split on ASCII
    whitespace), ``source_size``, ``target`` (the source's target word count), ``offsets`` (the word offset
    of each selected copy in the mix) and ``row_key``. Targets are proportional to the weights but capped
    at ``max_epochs`` times the source size, with the excess redistributed to the other sources. The
    result is deterministic for a given input and seed.

    Null is treated as a regular source. A source without a positive weight has a target of 0. Its
    documents are never selected, nor are documents with no words. IDs may be null or duplicated, and
    duplicate rows count as separate documents.
    """
    doc_sizes = map_texts(
        select_keyed_texts(documents, "source"), _count_words, "size long"
    )
    doc_sizes, metrics = stage_with_metrics(
        doc_sizes.withColumns(
            {"queue": struct("source"), "serial": monotonically_increasing_id()}
        ),
        n_words=coalesce(F.sum("size"), lit(0)),
    )
    word_budget = budget.share * metrics["n_words"]
    sources = doc_sizes.groupBy("queue").agg(
        F.sum("size").alias("source_size"), count("*").alias("n_documents")
    )
    weights = weights.groupBy(struct("source").alias("queue")).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = _with_targets(
        stage(sources.join(weights.filter("weight > 0"), "queue", "left")),
        word_budget,
        budget,
    )
    doc_sizes = lookup_join(
        doc_sizes, sources, "queue", "n_documents", spread_by="serial"
    )

    epochs = explode(sequence(lit(1), lit(budget.max_epochs)))
    candidates = doc_sizes.filter("size > 0 AND weight > 0").withColumn("epoch", epochs)
    random_sort_key = xxhash64("row_key", "epoch", lit(seed)).alias("draw")
    candidates = candidates.select(
        "serial", "queue", "weight", "size", "epoch", random_sort_key
    )
    queue_totals = running_total(
        candidates,
        ["queue"],
        ["epoch", "draw", "serial"],
        "size",
        "queued",
        "queue_size",
    )
    finish_times = stage(
        queue_totals.select(
            "serial", "size", "draw", (col("queued") / col("weight")).alias("finish")
        )
    )
    mix_totals = running_total(
        finish_times, [], ["finish", "draw", "serial"], "size", "end", "mix_size"
    )
    offsets = sort_array(collect_list(col("end") - col("size")))
    selected_docs = (
        mix_totals.filter(col("end") <= word_budget)
        .groupBy("serial")
        .agg(offsets.alias("offsets"))
    )

    offsets = coalesce("offsets", array().cast("array<long>")).alias("offsets")
    plan = doc_sizes.join(selected_docs, "serial", "left")
    return plan.select(
        "doc_id", "source", "size", "source_size", "target", offsets, "row_key"
    )


def mix_documents(
    documents: DataFrame,
    weights: DataFrame,
    budget: MixBudget = MixBudget(),
    seed: int = 0,
) -> DataFrame:
    """Return the full document rows, with one copy for each time `plan_mix` selects the document."""
    plan = plan_mix(documents, weights, budget, seed)
    return replicate_rows(documents, plan, F.sum(array_size("offsets")), "source")


def _count_words(texts: pa.Array) -> list[np.ndarray]:
    return [np.diff(word_bounds(*flatten_texts(texts))[2])]


def _with_targets(
    sources: DataFrame, word_budget: float, budget: MixBudget
) -> DataFrame:
    """Add ``target``: the words each source has contributed by the virtual time at which the budget is exhausted."""
    sources = sources.withColumn("supply", col("source_size") * budget.max_epochs)
    active = sources.filter("weight > 0").withColumn(
        "runs_out", col("supply") / col("weight")
    )
    active = running_total(
        active, [], ["runs_out", "queue"], "supply", "supply_so_far", "all_supply"
    )
    active = running_total(
        active,
        [],
        [desc("runs_out"), desc("queue")],
        "weight",
        "weight_left",
        "all_weight",
    )
    # For each source, compute when the budget is used up, assuming only the preceding sources are exhausted.
    # An incorrect assumption always underestimates this time, so the maximum is the actual end time.
    candidate_end_time = (
        lit(float(word_budget)) - col("supply_so_far") + col("supply")
    ) / col("weight_left")
    end_time = active.agg(F.max(candidate_end_time)).first()[0] or 0.0
    return sources.withColumn(
        "target", least(coalesce("weight", lit(0.0)) * end_time, "supply")
    )
