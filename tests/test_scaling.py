"""Tests that skew-safe operators match their standard equivalents and distribute hot keys across partitions."""

import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    desc,
    lit,
    repeat,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from formulary.operators.assignment import exclusive_match_assignment
from formulary.operators.spellings import resolve_synonyms
from formulary.scaling import components, staging
from formulary.scaling.components import connected_components
from formulary.scaling.ranking import (
    number_rows,
    running_total,
    top_per_group,
    with_sort_key,
)
from formulary.scaling.skew import (
    salted_join,
    lookup_join,
    size_aware_join,
    number_duplicates,
)
from formulary.schemas import GOLD, INGREDIENT_SYNONYMS
from formulary.session import overridden
from tests.awkward_data import gold_rows
from tests.support import assert_same_rows, create_dataframe, get_physical_plan


@pytest.fixture
def skewed(spark):
    """Return 300 rows, half of which have a null group key."""
    row_id = col("id")
    return spark.range(300).select(
        when(row_id >= 150, row_id % 7).alias("group"),
        (row_id * 37 % 301).alias("value"),
    )


def get_max_partition_fraction(df) -> float:
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("group", [["group"], []])
def test_number_rows(skewed, as_if_large, group):
    window = Window.partitionBy(*group)
    expected_df = skewed.select(
        "*", row_number().over(window.orderBy(desc("value"))), count("*").over(window)
    )
    assert_same_rows(
        number_rows(skewed, group, [desc("value")], "number", "size"), expected_df
    )


def test_running_total(skewed, as_if_large):
    window = Window.partitionBy("group")
    expected_df = skewed.select(
        "*", F.sum("value").over(window.orderBy("value")), F.sum("value").over(window)
    )
    assert_same_rows(
        running_total(skewed, ["group"], ["value"], "value", "running", "total"),
        expected_df,
    )


def test_sort_key_preserves_ordering(skewed, as_if_large):
    sort_cols = [asc_nulls_last("group"), "value"]
    keyed_df = with_sort_key(skewed, sort_cols, "key")
    assert (
        keyed_df.orderBy("key").drop("key").collect()
        == skewed.orderBy(*sort_cols).collect()
    )


def test_top_per_group_limits_before_the_shuffle(skewed):
    assert "row_number(), 3, Partial" in get_physical_plan(
        top_per_group(skewed, ["group"], ["value"], 3)
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join(spark, as_if_large, how):
    left_keys = (
        ["both"] * 40 + ["left"] * 20 + ["alone"] * 20 + ["right", "plain", "lonely"]
    )
    right_keys = ["both"] * 30 + ["right"] * 4 + ["left", "plain"] + ["orphan"] * 20
    left_df = spark.createDataFrame(
        [(key, "copy") for key in left_keys], "key string, mine string"
    )
    right_df = spark.createDataFrame(
        [(key, None) for key in right_keys], "key string, theirs string"
    )
    joined_df = salted_join(left_df, right_df, "key", keep_unmatched=how == "left")
    assert_same_rows(joined_df, left_df.join(right_df, "key", how))
    assert get_max_partition_fraction(joined_df) < 0.5


@pytest.mark.parametrize("how", ["inner", "left"])
def test_large_lookup_join_splits_hot_key_without_aqe_skew_join(
    spark, as_if_large, how
):
    fact_df = spark.range(600).withColumn(
        "key", when(col("id") < 500, 0).otherwise(col("id") % 50)
    )
    lookup_df = fact_df.filter("key != 7").groupBy("key").count()
    with overridden(spark, {"spark.sql.adaptive.skewJoin.enabled": "false"}):
        joined_df = lookup_join(
            fact_df, lookup_df, "key", "count", spread_by="id", how=how
        )
        assert_same_rows(joined_df, fact_df.join(lookup_df, "key", how))
        assert get_max_partition_fraction(joined_df) < 0.5


@pytest.mark.parametrize("how, missing_key", [("inner", 7), ("left", 7), ("left", 0)])
def test_size_aware_join_detects_hot_key_without_aqe_skew_join(
    spark, as_if_large, how, missing_key
):
    fact_df = spark.range(600).withColumn(
        "key", when(col("id") < 500, 0).otherwise(col("id") % 50)
    )
    lookup_df = (
        spark.range(50)
        .selectExpr("id AS key", "-id AS value")
        .filter(col("key") != missing_key)
    )
    with overridden(spark, {"spark.sql.adaptive.skewJoin.enabled": "false"}):
        joined_df = size_aware_join(
            fact_df, lookup_df, "key", keep_unmatched=how == "left"
        )
        assert_same_rows(joined_df, fact_df.join(lookup_df, "key", how))
        assert get_max_partition_fraction(joined_df) < 0.5


def test_number_duplicates(spark, as_if_large):
    values = ["hot"] * 100 + [None] * 3 + ["once"]
    numbered_df = number_duplicates(
        spark.createDataFrame([(value,) for value in values], "value string"), "copy"
    )
    assert_same_rows(
        numbered_df,
        [(value, i + 1) for value, n in Counter(values).items() for i in range(n)],
    )
    assert get_max_partition_fraction(numbered_df) < 0.6


def test_lookup_is_broadcast_only_within_size_limit(spark, monkeypatch):
    lookup_df = spark.range(100).select(
        "id", array(struct(repeat(lit("x"), 1000).alias("text"))).alias("nested")
    )
    assert "BroadcastHashJoin" in get_physical_plan(
        spark.range(10).join(staging.stage_lookup(lookup_df), "id")
    )
    monkeypatch.setattr(staging, "MAX_BROADCAST_BYTES", 100_000)
    assert "Broadcast" not in get_physical_plan(
        spark.range(10).join(staging.stage_lookup(lookup_df), "id")
    )


def test_connected_components(spark, as_if_large):
    chain = [f"c{i}" for i in random.Random(0).sample(range(120), 120)]
    spokes = [f"ä{i}" for i in range(60)]
    edges = [
        *zip(chain, chain[1:]),
        *((spoke, "ö hub") for spoke in spokes),
        ("loop", "loop"),
        ("b", "a"),
        ("a", "b"),
    ]
    groups = chain, [*spokes, "ö hub"], ["a", "b"]
    expected = [
        (node, min(group)) for group in groups for node in group if node != min(group)
    ]
    assert_same_rows(
        connected_components(spark.createDataFrame(edges, "a string, b string")),
        expected,
    )


def test_partition_contraction_does_not_depend_on_edge_order(
    spark, as_if_large, monkeypatch
):
    contractions = []
    original_contracted = components._contracted

    def contracted_spy(edges_df):
        contractions.append(original_contracted(edges_df))
        return contractions[-1]

    def get_first_contraction(edges):
        contractions.clear()
        connected_components(spark.createDataFrame(edges, "a long, b long").coalesce(1))
        return contractions[0]

    monkeypatch.setattr(components, "_contracted", contracted_spy)
    star_edges = [
        (3 * star + leaf, 3 * star + 2) for star in range(20) for leaf in (0, 1)
    ]
    assert_same_rows(
        get_first_contraction(star_edges),
        get_first_contraction(star_edges[::2] + star_edges[1::2]),
    )


def test_resolve_synonyms_matches_sequential_traversal(spark):
    rng = random.Random(0)
    names = [f"n{i}" for i in range(900)]
    cycle = rng.sample(names[600:], 257)
    synonyms = {
        names[i]: rng.choice(names[max(i - 9, 0) : i + 9]) for i in range(600) if i % 40
    }
    synonyms |= dict(zip(cycle, cycle[1:] + cycle[:1]))

    def find_canonical_name(name: str) -> str:
        path = []
        while name in synonyms and name not in path:
            path.append(name)
            name = synonyms[name]
        return min(path[path.index(name) :]) if name in path else name

    resolved_df = resolve_synonyms(
        spark.createDataFrame([*synonyms.items()], INGREDIENT_SYNONYMS)
    )
    assert_same_rows(
        resolved_df, [(name, find_canonical_name(name)) for name in synonyms]
    )


def compute_greedy_assignment(matches: list[dict]) -> list[tuple]:
    ranked = sorted(
        (-row["cosine_similarity"], row["left_id"], row["right_id"], row["rank"])
        for row in matches
    )
    assignments = []
    for negated_score, left_id, right_id, rank in ranked:
        if negated_score < 0 and not any(
            left_id == row[0] or right_id == row[1] for row in assignments
        ):
            assignments.append((left_id, right_id, rank, -negated_score))
    return assignments


def test_exclusive_assignment_handles_hot_key_and_long_chain(spark, as_if_large):
    chain = [
        {
            "left_id": f"x{step // 2}",
            "right_id": f"x{(step + 1) // 2}",
            "rank": step % 2 + 1,
        }
        | {"cosine_similarity": 1 - step / 1000}
        for step in range(150)
    ]
    gold = gold_rows(random.Random(0)) + chain
    assert_same_rows(
        exclusive_match_assignment(create_dataframe(spark, GOLD, gold)),
        compute_greedy_assignment(gold),
    )
