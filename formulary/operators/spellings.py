"""Detect ingredient spelling variants and normalize them with a synonym dictionary."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    floor,
    least,
    left,
    length,
    lit,
    md5,
    row_number,
    sequence,
    struct,
    substr,
    unhex,
    when,
)

from formulary.operators.weights import (
    distinct_ingredient_positions,
    effective_position,
    ingredient_frequencies,
)
from formulary.scaling.ranking import first_per_group
from formulary.scaling.skew import (
    repartition_fixed,
    size_aware_join,
    repartition_by_row_count,
)
from formulary.scaling.staging import stage, stage_with_metrics


def ingredient_spelling_variants(silver: DataFrame, min_ratio: int = 5) -> DataFrame:
    """For each name, suggest the most frequent name at edit distance 1, if at least ``min_ratio`` times as frequent.

    Two names are one edit apart if and only if they match before and after a gap of at most one
    character. Keeping only the most frequent name per gap pattern avoids pairwise comparison.
    """
    if min_ratio <= 1:
        raise ValueError(
            "min_ratio must be above 1, or a name could be suggested for itself"
        )
    names = stage(
        repartition_fixed(ingredient_frequencies(silver).drop("n_first"), "ingredient")
    )
    patterns = names.withColumn(
        "cut", explode(sequence(lit(0), 2 * length("ingredient")))
    ).select(
        *names.columns,
        _gap_pattern_hash(col("ingredient"), col("cut")).alias("pattern")
    )
    suggestion_cols = ["suggestion", "suggestion_freq"]
    order = [-col("suggestion_freq"), "suggestion"]
    frequent = patterns.filter(col("doc_freq") >= min_ratio).toDF(
        *suggestion_cols, "pattern"
    )
    candidates = patterns.join(
        first_per_group(frequent, ["pattern"], order, suggestion_cols).hint("merge"),
        "pattern",
    )
    eligible = candidates.filter(col("suggestion_freq") >= min_ratio * col("doc_freq"))
    return first_per_group(eligible, names.columns, order, suggestion_cols)


def _gap_pattern_hash(name: Column, gap_index: Column) -> Column:
    """Hash the prefix and suffix around a gap. Even indices fall between characters; odd indices skip one."""
    prefix_len = floor(gap_index / 2)
    gap_end = ceil(gap_index / 2)
    return unhex(
        md5(
            concat_ws(
                ":", prefix_len, left(name, prefix_len), substr(name, gap_end + 1)
            )
        )
    )


def resolve_synonyms(dictionary: DataFrame) -> DataFrame:
    """Resolve each ``spelling`` transitively to its final ``preferred`` name.

    A chain that enters a cycle resolves to the smallest name in the cycle. Pointer jumping doubles
    the path length on every iteration, so long chains converge in few iterations.
    """
    paths = dictionary.select(
        "spelling",
        col("preferred").alias("ahead"),
        col("preferred").alias("least"),
        lit(False).alias("is_done"),
    )
    while True:
        paths, metrics = stage_with_metrics(
            _pointer_jump(paths), n_open=count_if(~col("is_done"))
        )
        if not metrics["n_open"]:
            return paths.select("spelling", col("ahead").alias("preferred"))


def _pointer_jump(paths: DataFrame) -> DataFrame:
    """Extend each unresolved path with the path that starts at its endpoint."""
    successors = paths.select(
        col("spelling").alias("ahead"),
        struct("ahead", "least", "is_done").alias("next"),
    )
    is_terminal = col("is_done") | col("next").isNull()
    # Consecutive paths can only share their smallest name if they have traversed a full cycle.
    has_cycle = col("least") == col("next.least")
    return size_aware_join(paths, successors, "ahead", keep_unmatched=True).select(
        "spelling",
        when(is_terminal, col("ahead"))
        .when(has_cycle & ~col("next.is_done"), col("least"))
        .otherwise(col("next.ahead"))
        .alias("ahead"),
        least("least", "next.least").alias("least"),
        (is_terminal | has_cycle | col("next.is_done")).alias("is_done"),
    )


def apply_synonym_dictionary(silver: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Map each product's ingredients to their preferred names, merge duplicates and renumber positions from 1."""
    silver = repartition_by_row_count(silver, silver.count(), "product_id")
    spellings = distinct_ingredient_positions(silver).withColumnRenamed(
        "ingredient", "spelling"
    )
    resolved = size_aware_join(
        spellings, resolve_synonyms(dictionary), "spelling", keep_unmatched=True
    )
    merged = resolved.groupBy(
        "product_id", coalesce("preferred", "spelling").alias("ingredient")
    ).agg(
        F.min(effective_position()).alias("position"),
        count("*").cast("int").alias("n_spellings"),
    )
    position_window = Window.partitionBy("product_id").orderBy("position", "ingredient")
    return merged.withColumn("position", row_number().over(position_window))
