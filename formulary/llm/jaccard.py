"""Exact Jaccard similarity self-join on word shingles, using grouped prefix filtering.

When each set's shingles are sorted by ascending frequency, two similar sets must share a shingle in
their prefixes. Sets with the same size and prefix get the same result from every filter, so they are
filtered once as a group; only the group pairs that pass are expanded and their members verified
(Bouros, Ge and Mamoulis, "Spatio-Textual Similarity Joins", VLDB 2012). Shingles unique to one set
sort first and can never match, so they count toward the set size but are not stored.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    sequence,
    sign,
    sort_array,
    struct,
    when,
    xxhash64,
)

from formulary.llm.rows import replicate_rows
from formulary.llm.shingles import shingle_sets
from formulary.matching.kernel import Block, dot_products
from formulary.scaling.components import (
    connected_components,
    local_connected_components,
)
from formulary.scaling.skew import (
    salted_join,
    repartition_fixed,
    lookup_join,
    shuffled_lookup_join,
)
from formulary.scaling.staging import stage, stage_with_count, staged_result

# Target number of shingles per lane (one side of a tile), including an overhead of SET_LOAD per set.
LANE_LOAD = 250_000
SET_LOAD = 250
_LINKS_SCHEMA = "a long, b long, jaccard double"


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking documents whose shingle sets have a Jaccard similarity of at least ``min_percent``.

    Text is split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``shingle_words`` words
    forms a single shingle. A text that is null or has no words has an empty set and is never linked.
    """

    shingle_words: int = 5
    min_percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "a shingle needs a word, and min_percent must be from 1 to 100"
            )


@staged_result
def near_duplicate_groups(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group documents ``(doc_id, text)`` into connected components of near-duplicates.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in
    the component), ``kept`` (true for one row per group, which has that id) and ``row_key``.

    Already connected pairs are never generated, so cost is linear in the size of a near-duplicate
    cluster: each set is first verified against a few likely candidates, and the full join then
    runs only across the resulting components.

    Repeated rows count as duplicates. Rows with null ids can be linked, but ``component_id`` is null
    only if the group has no other id. Empty input returns no rows.
    """
    percent = similarity.min_percent
    rows = shingle_sets(documents, similarity.shingle_words, percent)
    members, sets = _deduplicate_sets(rows, percent)
    components = connected_components(
        _verified(_generate_candidate_pairs(sets, percent), sets, percent)
    )
    missed_links, n_missed = stage_with_count(
        _find_cross_component_links(
            _with_component_labels(sets, components), percent, only_spanning=True
        )
    )
    if n_missed:
        components = connected_components(
            components.union(missed_links.select("a", "b"))
        )

    members = stage(_with_component_labels(members, components))
    sort_key = struct(
        isnull("doc_id").alias("is_unnamed"), "doc_id", "row_key", "serial"
    )
    groups = members.groupBy("label").agg(
        F.min(sort_key).alias("first"), count("*").alias("n_members")
    )
    grouped = lookup_join(members, groups, "label", "n_members", spread_by="serial")
    grouped = grouped.select(
        "doc_id",
        "size",
        "first.doc_id",
        col("serial") == col("first.serial"),
        "row_key",
    )
    singletons = rows.filter(isnull("digest")).select(
        "doc_id", "size", "doc_id", lit(True), "row_key"
    )
    output_columns = ["doc_id", "n_shingles", "component_id", "kept", "row_key"]
    return grouped.toDF(*output_columns).union(singletons.toDF(*output_columns))


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one full row with the smallest ``doc_id`` from each group found by `near_duplicate_groups`."""
    return replicate_rows(
        documents, near_duplicate_groups(documents, similarity), count_if("kept")
    )


def find_similar_pairs(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and a mapping from documents to sets.

    Each set is represented by its smallest document id. The first table is ``(left_id, right_id, jaccard)``,
    with the smaller id on the left. The second is ``(doc_id, representative_id)``, one row per input row.
    """
    percent = similarity.min_percent
    rows = shingle_sets(documents, similarity.shingle_words, percent)
    members, sets = _deduplicate_sets(rows, percent)
    links = stage(
        _find_cross_component_links(
            sets.withColumn("label", col("set_id")), percent, only_spanning=False
        )
    )

    representatives = stage(
        members.groupBy("set_id").agg(
            F.min("doc_id").alias("name"), count("*").alias("n_members")
        )
    )
    for side in "a", "b":
        links = salted_join(
            links,
            representatives.selectExpr(f"set_id AS {side}", f"name AS name_{side}"),
            side,
        )
    pairs = links.select(
        least("name_a", "name_b"), greatest("name_a", "name_b"), "jaccard"
    )
    id_mapping = lookup_join(
        members, representatives, "set_id", "n_members", spread_by="serial"
    ).select("doc_id", "name")
    singletons = rows.filter(isnull("digest")).select(
        "doc_id", col("doc_id").alias("name")
    )
    return pairs.toDF("left_id", "right_id", "jaccard"), id_mapping.union(
        singletons
    ).toDF("doc_id", "representative_id")


def _deduplicate_sets(rows: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Return linkable rows tagged with ``set_id``, and distinct sets with a non-empty prefix tagged with ``group``."""
    linkable = rows.filter(isnotnull("digest"))
    set_ids = linkable.groupBy("digest").agg(
        F.min("serial").alias("set_id"), count("*").alias("n_rows")
    )
    members = lookup_join(linkable, set_ids, "digest", "n_rows", spread_by="serial")

    postings = members.filter("serial = set_id").select(
        "set_id", "size", explode("shingles").alias("shingle")
    )
    frequencies = (
        postings.groupBy("shingle")
        .agg(count("*").alias("frequency"))
        .filter("frequency > 1")
    )
    shingles_by_frequency = sort_array(collect_list(struct("frequency", "shingle")))[
        "shingle"
    ]
    sets = shuffled_lookup_join(
        postings, frequencies, "shingle", "frequency", spread_by="set_id"
    )
    # Partial aggregation does not reduce the size of collected lists, so repartition first.
    sets = (
        sets.repartition("set_id")
        .groupBy("set_id", "size")
        .agg(shingles_by_frequency.alias("shared"))
    )

    prefix_length = (array_size("shared") - _min_overlap(percent) + 1).cast("int")
    sets = sets.filter(prefix_length > 0).withColumn(
        "prefix", F.slice("shared", 1, prefix_length)
    )
    return members.drop("shingles", "digest"), stage(
        sets.withColumn("group", xxhash64("size", "prefix"))
    )


def _min_overlap(percent: int) -> Column:
    """Return the minimum number of shingles that a set of ``size`` must share with any match."""
    return expr(f"(size * {percent} + 99) div 100")


def _build_prefix_postings(groups: DataFrame, percent: int) -> DataFrame:
    """Build an inverted index with one row per group and prefix shingle.

    ``reach`` is the size of the largest set that can still meet the threshold if this is the first
    shingle the two share. Comparing sizes against it applies both the length and positional filters.
    """
    n_shared = array_size("prefix") + _min_overlap(percent) - 1
    postings = groups.withColumn("n_left", n_shared).select(
        "*", posexplode("prefix").alias("position", "shingle")
    )
    max_match_size = expr(
        f"((n_left - position) * {100 + percent}) div {percent} - size"
    )
    return postings.withColumn("reach", max_match_size).drop(
        "prefix", "n_left", "position"
    )


def _passes_positional_filter(other_size_col: str, other_reach_col: str) -> Column:
    return (col(other_size_col) <= col("reach")) & (col("size") <= col(other_reach_col))


def _generate_candidate_pairs(sets: DataFrame, percent: int) -> DataFrame:
    """Pair each set with its group leader, and each leader with the one with the highest reach/size per shingle."""
    groups = sets.groupBy("group", "size", "prefix").agg(
        F.min("set_id").alias("leader"), count("*").alias("n_sets")
    )
    groups = stage(groups)
    postings = _build_prefix_postings(
        groups.select("leader", "size", "prefix"), percent
    )
    anchor_rank = struct(
        (col("reach") / col("size")).alias("room"), "leader", "size", "reach"
    )
    anchors = postings.groupBy("shingle").agg(
        F.max(anchor_rank).alias("anchor"), count("*").alias("n_groups")
    )
    with_anchors = lookup_join(
        postings,
        anchors.filter("n_groups > 1"),
        "shingle",
        "n_groups",
        spread_by="leader",
    )
    cross_group_pairs = with_anchors.filter(
        _passes_positional_filter("anchor.size", "anchor.reach")
    ).select("leader", "anchor.leader")

    multi_set_groups = groups.filter("n_sets > 1").select("group", "leader", "n_sets")
    within_group_pairs = lookup_join(
        sets, multi_set_groups, "group", "n_sets", spread_by="set_id"
    ).select("set_id", "leader")
    pairs = (
        within_group_pairs.toDF("a", "b")
        .union(cross_group_pairs.toDF("a", "b"))
        .filter("a != b")
    )
    return pairs.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


@staged_result
def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return the candidate pairs ``(a, b)`` that meet the similarity threshold."""
    pairs = stage(pairs)
    for side in "a", "b":
        side_sets = sets.selectExpr(
            f"set_id AS {side}", f"size AS size_{side}", f"shared AS shared_{side}"
        )
        pairs = salted_join(pairs, side_sets.hint("merge"), side)
    overlap = array_size(array_intersect("shared_a", "shared_b")).cast("long")
    return pairs.filter(
        (100 + percent) * overlap >= percent * expr("size_a + size_b")
    ).select("a", "b")


def _with_component_labels(table: DataFrame, components: DataFrame) -> DataFrame:
    """Add the connected component of each ``set_id`` as ``label``."""
    joined = table.join(components.toDF("set_id", "label"), "set_id", "left")
    return joined.withColumn("label", coalesce("label", "set_id"))


def _find_cross_component_links(
    sets: DataFrame, percent: int, only_spanning: bool
) -> DataFrame:
    """Run the full similarity join across labels, returning all links or only enough to preserve connectivity.

    Groups that could match on a shingle are assigned to a *canopy*, a block keyed by their smallest group id. Similar
    groups get the same canopy for most shingles, so a set is replicated to a few canopies rather than once per shingle.
    """
    sets = stage(sets)
    groups = sets.groupBy("group", "size", "prefix").agg(
        F.min("label").alias("first"), F.max("label").alias("last")
    )
    postings = _build_prefix_postings(groups, percent)
    shingle_stats = postings.groupBy("shingle").agg(
        F.min("group").alias("canopy"),
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
        count("*").alias("n_groups"),
        # The smaller set of a pair must have reach >= size, which holds only early in its prefix.
        ((F.min("first") < F.max("last")) & bool_or(col("reach") >= col("size"))).alias(
            "is_contested"
        ),
    )
    candidates = lookup_join(
        postings,
        shingle_stats.filter("is_contested"),
        "shingle",
        "n_groups",
        spread_by="group",
    )
    assignments = (
        candidates.filter(_passes_positional_filter("least_size", "most_reach"))
        .select("group", "canopy")
        .distinct()
    )
    assignments, n_assignments = stage_with_count(assignments)
    if not n_assignments:
        return sets.sparkSession.createDataFrame([], _LINKS_SCHEMA)

    def join_tile(tile: pa.Table) -> pa.Table:
        return _find_links_in_tile(tile, percent, only_spanning)

    tiles = repartition_fixed(
        _tiles(stage(salted_join(sets, assignments, "group"))), "tile"
    )
    return tiles.groupBy("tile").applyInArrow(join_tile, _LINKS_SCHEMA).distinct()


def _tiles(members: DataFrame) -> DataFrame:
    """Hash each canopy into buckets (lanes) of bounded load, and assign a ``tile`` to each pair of lanes to compare.

    The canopy's largest label gets dedicated lanes, which are never compared with each other.
    """
    load = F.sum(array_size("shared") + SET_LOAD).alias("load")
    label_stats = members.groupBy("canopy", "label").agg(
        load, count("*").alias("n_sets")
    )
    canopy_stats = label_stats.groupBy("canopy").agg(
        max_by("label", "load").alias("main_label"),
        ceil(F.max("load") / LANE_LOAD).alias("n_main_lanes"),
        ceil((F.sum("load") - F.max("load")) / LANE_LOAD).alias("n_mixed_lanes"),
        F.sum("n_sets").alias("n_sets"),
    )
    members = lookup_join(
        members,
        canopy_stats.filter("n_mixed_lanes > 0"),
        "canopy",
        "n_sets",
        spread_by="set_id",
    )
    is_main = col("label") == col("main_label")
    set_hash = xxhash64("set_id")
    n_main = col("n_main_lanes")
    n_mixed = col("n_mixed_lanes")
    lane = when(is_main, n_mixed + pmod(set_hash, n_main)).otherwise(
        pmod(set_hash, n_mixed)
    )
    other_lanes = sequence(lit(0), n_mixed - 1 + when(is_main, 0).otherwise(n_main))
    return members.withColumn("other_lane", explode(other_lanes)).select(
        xxhash64(
            "canopy", least(lane, "other_lane"), greatest(lane, "other_lane")
        ).alias("tile"),
        sign(lane - col("other_lane")).alias("side"),
        *("set_id", "label", "group", "size", "prefix", "shared"),
    )


def _find_links_in_tile(tile: pa.Table, percent: int, only_spanning: bool) -> pa.Table:
    """Filter the group pairs in a tile, expand those that pass, and verify their members."""
    set_ids, labels, groups, sizes, sides = (
        tile[name].to_numpy() for name in ("set_id", "label", "group", "size", "side")
    )
    _, leaders, group_indices = np.unique(
        groups, return_index=True, return_inverse=True
    )
    is_large_enough = 100 * sizes[leaders, None] >= percent * sizes[leaders]
    passes_filters = (
        is_large_enough
        & is_large_enough.T
        & (_count_overlaps(tile["prefix"], leaders, leaders) > 0)
    )

    left = np.flatnonzero(sides <= 0)
    right = np.flatnonzero(sides >= 0)
    is_candidate = passes_filters[np.ix_(group_indices[left], group_indices[right])] & (
        labels[left, None] != labels[right]
    )
    left = left[is_candidate.any(axis=1)]
    right = right[is_candidate.any(axis=0)]
    overlaps = (
        _count_overlaps(tile["shared"], left, right) if len(left) else np.zeros((0, 0))
    )
    union_sizes = sizes[left, None] + sizes[right] - overlaps
    i, j = np.nonzero(
        (100 * overlaps >= percent * union_sizes)
        & (labels[left, None] != labels[right])
    )
    src = left[i]
    dst = right[j]
    scores = overlaps[i, j] / union_sizes[i, j]
    if only_spanning:
        roots = local_connected_components(len(tile), src, dst)
        src = np.flatnonzero(roots != np.arange(len(tile)))
        dst = roots[src]
        scores = pa.nulls(len(src), pa.float64())
    src, dst = set_ids[src], set_ids[dst]
    return pa.table(
        {"a": np.minimum(src, dst), "b": np.maximum(src, dst), "jaccard": scores}
    )


def _count_overlaps(
    shingle_lists: pa.ChunkedArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the matrix of shared shingle counts between the ``left`` and ``right`` rows."""

    def build_block(rows: np.ndarray) -> Block:
        selected = shingle_lists.take(rows).combine_chunks()
        shingles = selected.flatten().to_numpy()
        return Block(
            len(rows),
            pc.list_parent_indices(selected).to_numpy(),
            shingles,
            np.ones(len(shingles)),
            {},
        )

    return dot_products(build_block(left), build_block(right))
