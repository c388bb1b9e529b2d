"""Streaming jobs that process crawled pages as they are stored."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    concat_ws,
    explode,
    floor,
    lit,
    trim,
    unix_micros,
    unix_seconds,
    when,
)

from formulary.operators.crawl_reports import crawl_health, is_successful_detail
from formulary.operators.extraction import (
    DETAIL_FIELDS,
    PAGE_KEY,
    extract_combined_details,
    extract_ingredient_pages,
    extract_listing_cards,
)
from formulary.scaling.ranking import last_per_group
from formulary.scaling.skew import salted_join
from formulary.scaling.staging import stage_lookup, stage_with_metrics
from formulary.schemas import INT, LONG, SHOP_PAGES, TEXT, make_schema
from formulary.streaming.job import StreamJob, first_arrivals


class DetailUpsert(StreamJob):
    """Upserts the latest successful detail record per URL. Failed or older pages never overwrite a record."""

    input_schema = SHOP_PAGES
    key = ("source", "url")
    fields = (*PAGE_KEY, *DETAIL_FIELDS)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return (
            extract_combined_details(stream_df)
            .filter(is_successful_detail())
            .select(*self.key, *self.fields)
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        details = self.keyed_table("details", self.key)
        details.merge(
            self._latest(batch_df),
            lambda existing, updates: self._latest(existing.unionByName(updates)),
        )

    def result(self) -> DataFrame:
        return self.keyed_table("details", self.key).read()

    def _latest(self, details: DataFrame) -> DataFrame:
        return last_per_group(details, self.key, ["fetched_at", "page_id"], self.fields)


class CrawlHealth(StreamJob):
    """Counts product pages by hour and outcome to monitor fetch errors and blocked requests in real time."""

    input_schema = SHOP_PAGES
    output_mode = "update"
    key = ("source", "hour_start")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return crawl_health(
            first_arrivals(extract_combined_details(stream_df), "page_id")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.keyed_table("hours", self.key).upsert(batch_df)

    def result(self) -> DataFrame:
        return self.keyed_table("hours", self.key).read()


class ListingDetailJoin(StreamJob):
    """Joins premium listing cards to their detail pages, regardless of arrival order.

    Without a watermark, a stream-stream join would keep every record in the state store
    indefinitely, with all records for a URL in one partition. Instead, the state store is used
    only for deduplication. Records are buffered in a table partitioned by time period, and each
    micro-batch reads its own and adjacent periods to append the matches involving its records.
    """

    input_schema = SHOP_PAGES
    max_delay = timedelta(hours=48)
    pair_schema = make_schema(
        listing_page_id=LONG,
        card_no=INT,
        detail_page_id=LONG,
        **dict.fromkeys(["url", "brand", "series", "price", "ingredients"], TEXT),
    )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        cards = extract_listing_cards(stream_df).select(
            *PAGE_KEY, "url", "card_no", "brand", "series", "price"
        )
        details = (
            extract_ingredient_pages(stream_df)
            .select(*PAGE_KEY, "url", "ingredients")
            .dropna()
        )
        records = cards.unionByName(details, allowMissingColumns=True).withColumn(
            "url", trim("url")
        )
        return first_arrivals(records, "page_id", "card_no")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        record_log = self.log("records")
        incoming, metrics = stage_with_metrics(
            batch_df, periods=collect_set(self._period())
        )
        record_log.append(incoming, self._period(), batch_id)
        periods_to_read = {
            period + offset for period in metrics["periods"] for offset in (-1, 0, 1)
        }
        urls = stage_lookup(incoming.select("url").distinct())
        buffered = record_log.read(periods_to_read, before=batch_id).join(
            urls, "url", "left_semi"
        )
        records = incoming.withColumn("is_new", lit(True)).unionByName(
            buffered.withColumn("is_new", lit(False))
        )
        self.table("pairs", self.pair_schema).write(self._new_pairs(records), batch_id)

    def result(self) -> DataFrame:
        return self.table("pairs", self.pair_schema).read_all()

    def _period(self) -> Column:
        return floor(unix_seconds("fetched_at") / self.max_delay.total_seconds())

    def _new_pairs(self, records: DataFrame) -> DataFrame:
        """Return matches with at least one new record. A matching page is in its card's period or the next."""
        max_delay_micros = self.max_delay // timedelta(microseconds=1)
        fetched_at_micros = unix_micros("fetched_at")
        period = self._period()

        def build_join_key(page_period: Column, page_is_new: Column) -> Column:
            return concat_ws(" ", page_period, page_is_new, "url").alias("meeting")

        card_fields = ["card_no", "url", "brand", "series", "price"]
        join_keys = [
            build_join_key(period + offset, lit(is_new))
            for is_new in (True, False)
            for offset in (0, 1)
        ]
        cards = records.filter(col("card_no").isNotNull()).select(
            col("page_id").alias("listing_page_id"),
            *card_fields,
            fetched_at_micros.alias("listed"),
            explode(
                when(col("is_new"), array(*join_keys)).otherwise(array(*join_keys[:2]))
            ).alias("meeting"),
        )
        details = records.filter(col("card_no").isNull()).select(
            col("page_id").alias("detail_page_id"),
            "ingredients",
            fetched_at_micros.alias("fetched"),
            build_join_key(period, col("is_new")),
        )
        return salted_join(cards, details, "meeting").filter(
            (col("fetched") - col("listed")).between(0, max_delay_micros)
        )
