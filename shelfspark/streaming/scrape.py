"""Build shop records incrementally while a crawl is still running."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, floor, inline, lit, struct, when
from pyspark.sql.streaming import DataStreamWriter

from shelfspark.functions.fetches import fetch_succeeded
from shelfspark.functions.text import UNKNOWN
from shelfspark.functions.times import epoch_seconds, timestamp_literal
from shelfspark.operators.frames import semi_join, union_all
from shelfspark.operators.ordered import SlicedWindow, max_preceding
from shelfspark.operators.pages import parse_details, parse_listings, explode_products
from shelfspark.session import SMALL_ARROW_BATCH_SETTINGS
from shelfspark.sources.tables import Store
from shelfspark.streaming.runner import foreach_batch

MAX_WAIT = timedelta(hours=1)

_PRODUCT_SCHEMA = "STRUCT<fetch_id: BIGINT, item_pos: INT, title: STRING, price: DOUBLE, detail_url: STRING>"
_DETAIL_SCHEMA = "STRUCT<detail_fetch_id: BIGINT, category: STRING>"
_PAGE_EVENT_SCHEMA = f"crawl_id BIGINT, url STRING, fetched_at TIMESTAMP_NTZ, product {_PRODUCT_SCHEMA}, detail {_DETAIL_SCHEMA}, batch STRING"


class PageStream:
    """Joins each listed product to the last successful fetch of its detail page within `max_wait` after the listing.

    A watermarked stream-stream join would drop late pages and delay products until their interval ends. Instead, each
    product is written immediately and updated when a detail page matches, whichever side arrives first. Parsed pages
    are stored in a table that is sorted by time on compaction, so a batch reads only the time range it can join with.
    """

    def __init__(self, store: Store, max_wait: timedelta = MAX_WAIT):
        self.store, self.max_wait = store, max_wait
        self._arrivals = store.folded_table(
            "parsed_pages", _PAGE_EVENT_SCHEMA, lambda pages: pages.sort("fetched_at")
        )
        self._pairs = store.folded_table(
            "scraped_records",
            f"product {_PRODUCT_SCHEMA}, detail {_DETAIL_SCHEMA}",
            _latest_detail_per_product,
        )

    def writer(
        self, listing_fetches: DataFrame, detail_fetches: DataFrame
    ) -> DataStreamWriter:
        products = explode_products(
            parse_listings(listing_fetches.filter(fetch_succeeded()))
        ).select(
            "crawl_id",
            col("detail_url").alias("url"),
            "fetched_at",
            struct("fetch_id", "item_pos", "title", "price", "detail_url").alias(
                "product"
            ),
        )
        details = parse_details(detail_fetches.filter(fetch_succeeded())).select(
            "crawl_id",
            "url",
            "fetched_at",
            struct(col("fetch_id").alias("detail_fetch_id"), "category").alias(
                "detail"
            ),
        )
        return foreach_batch(
            union_all([products, details]),
            self.store,
            self.apply,
            SMALL_ARROW_BATCH_SETTINGS,
        )

    def apply(self, events: DataFrame, label: str) -> None:
        self._arrivals.append(events.withColumn("batch", lit(label)), label)
        earliest, latest = events.agg(F.min("fetched_at"), F.max("fetched_at")).first()
        max_wait = lit(self.max_wait)
        in_time_range = col("fetched_at").between(
            timestamp_literal(earliest) - max_wait, timestamp_literal(latest) + max_wait
        )
        joined = self._pair(
            semi_join(
                self._arrivals.read_unfolded().filter(in_time_range),
                events,
                ["crawl_id", "url"],
            )
        )
        updates = joined.filter((col("batch") == label) | (col("found.batch") == label))
        self._pairs.append(
            _latest_detail_per_product(updates.select("product", "found.detail")), label
        )

    def records(self) -> DataFrame:
        return (
            self._pairs.read()
            .select("product.*", "detail.*")
            .fillna(UNKNOWN, "category")
        )

    def _pair(self, events: DataFrame) -> DataFrame:
        """Return two rows per product, one of which holds the matching detail page, if any, in `found`.

        Time is split into buckets of `max_wait`. A product's join interval spans the end of one bucket and the start of
        the next, so two running maxima, one backward and one forward, cover exactly the fetches within it. Unlike a
        range join, this stays linear when the same URL is listed and fetched many times.
        """
        wait_seconds = lit(self.max_wait).cast("decimal(18, 6)")
        is_product = col("product").isNotNull()
        event_time = epoch_seconds(col("fetched_at"))
        end_time = when(is_product, event_time + wait_seconds).otherwise(event_time)
        scan_keys = array(
            struct(
                lit("backwards").alias("sweep"),
                floor(event_time / wait_seconds).alias("period"),
                (-event_time).alias("at"),
            ),
            struct(
                lit("forwards").alias("sweep"),
                floor(end_time / wait_seconds).alias("period"),
                end_time.alias("at"),
            ),
        )
        bucketed = events.select(
            "*",
            inline(scan_keys),
            is_product.alias("is_product"),
            coalesce("product.fetch_id", "detail.detail_fetch_id").alias("fetch_id"),
        )
        window = SlicedWindow(
            bucketed,
            ["crawl_id", "url", "sweep", "period"],
            ["at", "is_product", "fetch_id"],
        )
        detail_fetch = when(~is_product, struct("detail", "batch"))
        return window.scan(bucketed, found=max_preceding(detail_fetch)).filter(
            is_product
        )


def _latest_detail_per_product(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("product").agg(F.max("detail").alias("detail"))
