"""Track catalog changes across weekly data drops.

An *offer* is keyed by source and trimmed URL. Its *snapshot* in a drop is its latest record there, since
corrections have higher record ids. Records are reduced to snapshots before they are shuffled, so an
offer's window partition holds one row per week, however often its URL was delivered.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_intersect,
    array_join,
    array_size,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    inline,
    lag,
    last,
    lead,
    lit,
    percentile_approx,
    row_number,
    struct,
    trim,
    when,
)

from formulary.functions.ingredients import ingredient_names
from formulary.functions.prices import parse_price, extract_price_text
from formulary.operators.catalog import explode_ingredients, trim_to_null
from formulary.operators.matches import MatchRules, top_matches, with_similarity
from formulary.operators.weights import formula_vectors
from formulary.scaling.ranking import last_per_group
from formulary.scaling.skew import repartition_fixed
from formulary.scaling.staging import stage

OFFER_KEY = ("source", "url")
OFFER_FIELDS = ("brand", "product_name", "price", "ingredients")
CHANGE_FLAGS = ("brand_changed", "name_changed", "price_changed", "ingredients_changed")
# Wide enough for any listed price, with headroom to multiply without losing precision.
PRICE_DECIMAL_TYPE = "decimal(33,16)"


def _offer_history_window() -> WindowSpec:
    return Window.partitionBy(*OFFER_KEY).orderBy("drop_date")


def offer_records(drops: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Select the key columns and the given fields from records with a non-empty URL."""
    keyed = drops.select(
        "source", trim("product_url").alias("url"), "drop_date", "record_id", *fields
    )
    return keyed.filter(col("url") != "")


def latest_records(records: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Deduplicate to the latest record per offer and drop. Can be reapplied to its own output."""
    return last_per_group(
        records, [*OFFER_KEY, "drop_date"], ["record_id"], ["record_id", *fields]
    )


def offer_snapshots(drops: DataFrame, *fields: str) -> DataFrame:
    """Return one snapshot of the given fields per offer and drop."""
    return latest_records(offer_records(drops, fields), fields)


def snapshot_changes(drops: DataFrame) -> DataFrame:
    """Return the offers that were added, removed or changed between a shop's consecutive drops."""
    drop_date = col("drop_date")
    source_window = Window.partitionBy("source").orderBy(drop_date)
    calendar = (
        drops.select("source", drop_date)
        .distinct()
        .withColumns(
            {
                "drop_before": lag(drop_date).over(source_window),
                "drop_after": lead(drop_date).over(source_window),
            }
        )
    )
    diffs = offer_snapshots(drops, *OFFER_FIELDS).select(
        *OFFER_KEY,
        drop_date,
        lag(drop_date).over(_offer_history_window()).alias("seen_before"),
        lead(drop_date).over(_offer_history_window()).alias("seen_after"),
        *(
            (~col(name).eqNullSafe(lag(name).over(_offer_history_window()))).alias(flag)
            for name, flag in zip(OFFER_FIELDS, CHANGE_FLAGS)
        ),
    )

    def build_event(change_type: str, event_date: Column, condition: Column) -> Column:
        flags = (
            (col(flag) & lit(change_type == "changed")).alias(flag)
            for flag in CHANGE_FLAGS
        )
        return when(
            condition,
            struct(
                event_date.alias("drop_date"), lit(change_type).alias("change"), *flags
            ),
        )

    def is_absent_from(drop_column: str, seen_column: str) -> Column:
        return col(drop_column).isNotNull() & ~col(drop_column).eqNullSafe(
            col(seen_column)
        )

    events = array(
        build_event("added", drop_date, is_absent_from("drop_before", "seen_before")),
        build_event(
            "changed",
            drop_date,
            (col("drop_before") == col("seen_before")) & greatest(*CHANGE_FLAGS),
        ),
        build_event(
            "removed", col("drop_after"), is_absent_from("drop_after", "seen_after")
        ),
    )
    # The calendar is small enough to broadcast: at most one row per shop and day.
    with_calendar = diffs.join(broadcast(calendar), ["source", "drop_date"])
    return with_calendar.select(*OFFER_KEY, inline(array_compact(events)))


def price_history(drops: DataFrame) -> DataFrame:
    """Build each offer's SCD Type 2 price history; ``valid_to`` is exclusive and null for the latest period."""
    priced = (
        offer_snapshots(drops, "price")
        .withColumn("price_eur", parse_price("price"))
        .filter("price_eur > 0")
    )
    period_starts = priced.withColumns(
        {
            "price_before": lag("price_eur").over(_offer_history_window()),
            "week_no": row_number().over(_offer_history_window()),
            "n_weeks": count("*").over(Window.partitionBy(*OFFER_KEY)),
        }
    ).filter(~col("price_eur").eqNullSafe(col("price_before")))
    next_start = coalesce(
        lead("week_no").over(_offer_history_window()), col("n_weeks") + 1
    )
    return period_starts.select(
        *OFFER_KEY,
        col("drop_date").alias("valid_from"),
        lead("drop_date").over(_offer_history_window()).alias("valid_to"),
        "price_eur",
        (next_start - col("week_no")).cast("int").alias("n_drops"),
    )


def price_drops(snapshots: DataFrame, min_percent: int = 10) -> DataFrame:
    """Return the snapshots whose ``price`` is at least ``min_percent`` percent below the offer's previous price."""
    price_text = extract_price_text("price")
    priced = snapshots.withColumns(
        {
            "new_price": price_text.try_cast("double"),
            "exact": price_text.try_cast(PRICE_DECIMAL_TYPE),
        }
    )
    with_previous = priced.filter(col("new_price") > 0).withColumns(
        {
            "previous_drop": lag("drop_date").over(_offer_history_window()),
            "old_price": lag("new_price").over(_offer_history_window()),
            "exact_before": lag("exact").over(_offer_history_window()),
        }
    )
    reductions = with_previous.filter(
        col("exact") * 100 <= col("exact_before") * (100 - min_percent)
    )
    drop_percent = 100 * (1 - col("new_price") / col("old_price"))
    return reductions.select(
        *OFFER_KEY,
        "drop_date",
        "previous_drop",
        "old_price",
        "new_price",
        drop_percent.alias("drop_percent"),
    )


def price_quantiles(
    drops: DataFrame, percentiles: Sequence[int] = (10, 25, 50, 75, 90)
) -> DataFrame:
    """Compute approximate price percentiles per shop and drop, using mergeable sketches."""
    records = drops.select(
        "record_id", "source", "drop_date", parse_price("price").alias("price")
    ).distinct()
    quantiles = (
        records.filter(col("price") > 0)
        .groupBy("source", "drop_date")
        .agg(
            count("*").alias("n_priced"),
            percentile_approx(
                "price", [percentile / 100 for percentile in percentiles]
            ).alias("prices"),
        )
    )
    percentile_prices = inline(arrays_zip(lit([*percentiles]), "prices")).alias(
        "percentile", "price_eur"
    )
    return quantiles.select("*", percentile_prices).select(
        "source", "drop_date", "percentile", "n_priced", "price_eur"
    )


def reformulation_events(drops: DataFrame) -> DataFrame:
    """Return an event for each drop in which an offer's cleaned ingredient list differs from its last known one."""
    snapshots = repartition_fixed(offer_snapshots(drops, "ingredients"), *OFFER_KEY)
    ingredient_lists = snapshots.select(
        *OFFER_KEY, "drop_date", ingredient_names("ingredients").alias("names")
    )
    new_names = col("names")
    # Skip empty lists in the window rather than with an earlier filter, so each text is tokenized only once.
    non_empty_snapshot = when(array_size(new_names) > 0, struct("drop_date", new_names))
    preceding_window = _offer_history_window().rowsBetween(
        Window.unboundedPreceding, -1
    )
    with_previous = ingredient_lists.withColumn(
        "before", last(non_empty_snapshot, ignorenulls=True).over(preceding_window)
    )
    old_names = col("before.names")
    return with_previous.filter(non_empty_snapshot["names"] != old_names).select(
        *OFFER_KEY,
        "drop_date",
        col("before.drop_date").alias("previous_drop"),
        array_join(array_except(new_names, old_names), "|").alias("added"),
        array_join(array_except(old_names, new_names), "|").alias("removed"),
        (
            array_intersect(new_names, old_names)
            != array_intersect(old_names, new_names)
        ).alias("reordered"),
    )


def match_churn(drops: DataFrame) -> DataFrame:
    """Return each premium offer's best match per drop, flagging changes from its previous match.

    All weeks are matched in one search. Term ids are scoped by drop, so matches never cross weeks.
    """
    products = repartition_fixed(
        offer_snapshots(drops, "brand", "ingredients"), "record_id"
    ).select(
        col("record_id").alias("product_id"),
        *OFFER_KEY,
        "drop_date",
        trim_to_null("brand").alias("brand"),
        "ingredients",
    )
    silver = stage(explode_ingredients(products, "ingredients"))
    vectors = formula_vectors(silver, [*OFFER_KEY, "brand"], scope=["drop_date"])
    ranked = top_matches(
        vectors, MatchRules(n=1), id=struct("url", "drop_date"), scope=col("drop_date")
    )
    best_matches = with_similarity(ranked).select(
        col("left_id.url").alias("left_url"),
        "left_id.drop_date",
        col("right_id.url").alias("right_url"),
        "cosine_similarity",
    )
    previous_match = lag("right_url").over(
        Window.partitionBy("left_url").orderBy("drop_date")
    )
    has_changed = coalesce(col("previous_right_url") != col("right_url"), lit(False))
    return best_matches.withColumn("previous_right_url", previous_match).withColumn(
        "changed", has_changed
    )
