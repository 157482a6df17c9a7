"""Crawl-level operators: find where pagination stops, extract records and compare consecutive crawls."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    exp,
    inline,
    lit,
    log,
    max_by,
    min_by,
    size,
    struct,
    when,
)

from shelfspark.feeds import SHOP
from shelfspark.functions.books import (
    has_valid_price,
    valid_price,
    star_rating,
    stock_status,
)
from shelfspark.functions.fetches import fetch_failure_reason, page_url
from shelfspark.functions.text import (
    UNKNOWN,
    WHITESPACE,
    empty_to_null,
    trim_to_null,
    trim_text,
)
from shelfspark.operators.frames import (
    skew_join,
    materialize,
    top_n_per_group,
    union_all,
)
from shelfspark.operators.ordered import SlicedWindow, lead, lag
from shelfspark.operators.pages import (
    get_latest_categories,
    get_latest_details,
    parse_latest_listings,
    listing_order,
    explode_products,
)

RECORD_ORDER_COLUMNS = ("crawl_id", "page_num", "item_pos")

# Stop reasons for crawls that covered the whole shop, and for failures that a retry may fix.
NORMAL_STOP_REASONS = ("not_found", "empty")
RETRYABLE_STOP_REASONS = ("missing", "no_connection", "http_error")


class CrawlTraversal:
    """Traversal of each crawl's pages, from page 1 to the first that is missing, failed, empty or past `max_pages`.

    Listing pages are parsed once in the constructor and reused by every method.
    """

    def __init__(self, crawls: DataFrame, listing_fetches: DataFrame):
        self.crawls = crawls
        self.pages = parse_latest_listings(listing_fetches.filter(col("page_num") >= 1))
        self.stops = materialize(_find_stop_pages(crawls, self.pages))

    def outcomes(self) -> DataFrame:
        """Return each crawl's stop page, stop reason, and retained page and product counts."""
        product_counts = (
            self._kept_pages()
            .groupBy("crawl_id")
            .agg(F.sum(size("products")).alias("products"))
        )
        return (
            self.stops.drop("base_url")
            .join(product_counts, "crawl_id", "left")
            .fillna(0, "products")
        )

    def lost(self) -> DataFrame:
        """Return the crawls that are discarded entirely because of an HTTP error other than 404."""
        return self.stops.filter(col("stop_reason") == "http_error").drop(
            "stop_reason", "pages_kept"
        )

    def records(self, detail_fetches: DataFrame) -> DataFrame:
        """Return unnormalized shop records from the retained pages, enriched with their detail page's category."""
        categories = get_latest_categories(detail_fetches).select(
            "crawl_id", col("url").alias("detail_url"), "category"
        )
        return (
            skew_join(
                explode_products(self._kept_pages()),
                categories,
                ["crawl_id", "detail_url"],
            )
            .fillna(UNKNOWN, "category")
            .select(*RECORD_ORDER_COLUMNS, *SHOP.fields, "detail_url")
        )

    def repaired_records(self, detail_fetches: DataFrame) -> DataFrame:
        """Reconcile shop records with their detail pages. `price_check` holds the result of the price comparison.

        A positive detail page price always takes precedence. The detail page's title and availability are only used
        to fill missing values.
        """
        products = skew_join(
            explode_products(self._kept_pages()),
            get_latest_details(detail_fetches),
            ["crawl_id", "detail_url"],
        )
        # An unlinked product points to its listing page, whose first heading and price may belong to another product.
        detail = when(col("detail_url") != col("url"), col("detail"))
        listed_price = col("price")
        detail_price = when(detail["price"] > 0, detail["price"])
        price_check = (
            when(detail_price.isNull(), "unchecked")
            .when(listed_price == 0, "filled")
            .when(listed_price == detail_price, "confirmed")
        )

        def fill_from_detail(field: str, is_placeholder: Column = lit(False)) -> Column:
            valid_value = when(
                (trim_text(field, WHITESPACE) != "") & ~is_placeholder, col(field)
            )
            return coalesce(valid_value, empty_to_null(detail[field]), field).alias(
                field
            )

        return products.select(
            *RECORD_ORDER_COLUMNS,
            fill_from_detail("title"),
            coalesce(detail_price, listed_price).alias("price"),
            fill_from_detail("availability", col("availability") == UNKNOWN),
            "rating",
            coalesce("detail.category", lit(UNKNOWN)).alias("category"),
            listed_price.alias("listed_price"),
            price_check.otherwise("corrected").alias("price_check"),
        )

    def refetch_list(self, detail_fetches: DataFrame) -> DataFrame:
        """Return the URLs to retry because their failure ended a crawl early or left products without a category."""
        listings = self.stops.select(
            "crawl_id",
            lit("listing").alias("kind"),
            col("stop_url").alias("url"),
            col("stop_reason").alias("reason"),
            lit(0).cast("bigint").alias("products"),
        )
        expected_urls = (
            explode_products(self._kept_pages())
            .groupBy("crawl_id", col("detail_url").alias("url"))
            .count()
        )
        latest_fetches = detail_fetches.groupBy("crawl_id", "url").agg(
            max_by("status", "fetch_id").alias("status"), lit(True).alias("fetched")
        )
        details = expected_urls.join(
            latest_fetches, ["crawl_id", "url"], "left"
        ).select(
            "crawl_id",
            lit("detail").alias("kind"),
            "url",
            when(col("fetched"), fetch_failure_reason())
            .otherwise("missing")
            .alias("reason"),
            col("count").alias("products"),
        )
        return listings.unionByName(details).filter(
            col("reason").isin(*RETRYABLE_STOP_REASONS)
        )

    def differences(self) -> DataFrame:
        """Return the products added, removed or repriced between consecutive complete crawls of a shop."""
        complete_crawls = self._finished()
        crawl_id = col("crawl_id")
        adjacent_crawls = SlicedWindow(self.crawls, ["base_url"], ["crawl_id"]).scan(
            complete_crawls, before=lag(crawl_id), after=lead(crawl_id)
        )
        products = explode_products(
            self._kept_pages(adjacent_crawls.drop("base_url"))
        ).filter(col("detail_url") != col("url"))
        # Each product is compared twice: as new against the previous crawl, and as old against the next.
        comparisons = array(
            struct(crawl_id.alias("newer"), col("before").alias("older")),
            struct(col("after").alias("newer"), crawl_id.alias("older")),
        )
        product_pairs = (
            products.select("*", inline(comparisons))
            .dropna(subset=["newer", "older"])
            .groupBy("newer", "detail_url", "older")
            .agg(
                min_by(
                    struct("title", "price"),
                    when(crawl_id == col("older"), listing_order()),
                ).alias("old"),
                min_by(
                    struct("title", "price"),
                    when(crawl_id == col("newer"), listing_order()),
                ).alias("new"),
            )
        )
        old, new = col("old"), col("new")
        is_repriced = (
            (old["price"] > 0) & (new["price"] > 0) & (old["price"] != new["price"])
        )
        return product_pairs.select(
            col("newer").alias("crawl_id"),
            "detail_url",
            col("older").alias("previous_crawl_id"),
            when(old.isNull(), "added")
            .when(new.isNull(), "removed")
            .when(is_repriced, "repriced")
            .alias("change_type"),
            coalesce(new, old)["title"].alias("title"),
            old["price"].alias("old_price"),
            new["price"].alias("new_price"),
        ).dropna(subset="change_type")

    def price_levels(self) -> DataFrame:
        """Return the product count, in-stock share, and price and rating statistics for each complete crawl.

        Products are deduplicated by detail URL, keeping the first listing. Those without their own link are all kept.
        """
        products = explode_products(self._kept_pages(self._finished()))
        unlinked_key = when(col("detail_url") == col("url"), listing_order())
        deduplicated = (
            products.groupBy("base_url", "crawl_id", "detail_url", unlinked_key)
            .agg(
                min_by(
                    struct("price", "availability", "rating"), listing_order()
                ).alias("first")
            )
            .select("base_url", "crawl_id", "first.*")
        )
        return deduplicated.groupBy("base_url", "crawl_id").agg(
            count("*").alias("products"),
            avg((stock_status(col("availability")) == "in").cast("double")).alias(
                "in_stock_share"
            ),
            count_if(~has_valid_price()).alias("unpriced"),
            exp(avg(log(valid_price()))).alias("typical_price"),
            avg(star_rating()).alias("avg_rating"),
        )

    def current_offers(self) -> DataFrame:
        """Return the products from each shop's latest complete crawl, keeping the first listing per detail URL.

        Products that lack their own link, a title or a parseable price are excluded.
        """
        latest_crawls = (
            self._finished()
            .groupBy("base_url")
            .agg(F.max(struct("crawl_id", "pages_kept")).alias("crawl"))
        )
        return (
            explode_products(
                self._kept_pages(latest_crawls.select("base_url", "crawl.*"))
            )
            .filter(col("detail_url") != col("url"))
            .groupBy("base_url", "crawl_id", "detail_url")
            .agg(
                F.min(
                    struct("page_num", "item_pos", "title", "price", "availability")
                ).alias("first")
            )
            .select("base_url", "crawl_id", "detail_url", "first.*")
            .withColumn("title", trim_to_null("title"))
            .filter(col("title").isNotNull() & (col("price") != 0))
        )

    def _finished(self) -> DataFrame:
        is_complete = col("stop_reason").isin(*NORMAL_STOP_REASONS) & (
            col("pages_kept") > 0
        )
        return self.stops.filter(is_complete).select(
            "base_url", "crawl_id", "pages_kept"
        )

    def _kept_pages(self, stops: DataFrame | None = None) -> DataFrame:
        stops = self.stops.select("crawl_id", "pages_kept") if stops is None else stops
        return skew_join(self.pages, stops, "crawl_id", "inner").filter(
            col("page_num") <= col("pages_kept")
        )


def find_title_collisions(products: DataFrame) -> DataFrame:
    """Find titles shared by different products within a crawl, and the product that would overwrite the others."""
    per_product = (
        products.withColumn("title", trim_to_null("title"))
        .dropna(subset="title")
        .groupBy("crawl_id", "title", "detail_url")
        .agg(
            count("*").alias("listings"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            F.max(listing_order()).alias("last_place"),
            max_by("price", listing_order()).alias("last_price"),
        )
    )
    per_title = per_product.groupBy("crawl_id", "title").agg(
        count("*").alias("products"),
        F.sum("listings").alias("listings"),
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
        max_by("detail_url", "last_place").alias("surviving_url"),
        max_by("last_price", "last_place").alias("surviving_price"),
    )
    return per_title.filter(col("products") > 1)


def cheapest_offers(offers: DataFrame) -> DataFrame:
    """Return each title's price range, cheapest in-stock offer, and lowest in-stock price at any other shop.

    Ties go to the offer that was crawled first. Offers are aggregated to one row per title and shop, and each task
    emits only a title's two cheapest shops, so a placeholder title listed by every shop cannot cause skew.
    """
    in_stock = stock_status(col("availability")) == "in"
    per_shop = materialize(
        offers.groupBy("title", "base_url").agg(
            count("*").alias("offers"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            F.min(
                when(
                    in_stock,
                    struct("price", *RECORD_ORDER_COLUMNS, "base_url", "detail_url"),
                )
            ).alias("best"),
        )
    )
    per_title = per_shop.groupBy("title").agg(
        F.sum("offers").alias("offers"),
        count("*").alias("shops"),
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
        F.min("best")["base_url"].alias("best_shop"),
        F.min("best")["detail_url"].alias("best_url"),
        F.min("best")["price"].alias("best_price"),
    )
    in_stock_prices = per_shop.select(
        "title", col("best.price").alias("rival_price")
    ).dropna()
    second_cheapest = (
        top_n_per_group(in_stock_prices, ["title"], ["rival_price"], 2)
        .filter(col("place") == 2)
        .drop("place")
    )
    return per_title.join(second_cheapest, "title", "left")


def _find_stop_pages(crawls: DataFrame, pages: DataFrame) -> DataFrame:
    """Find each crawl's stop page using aggregations, so that no task has to hold a whole crawl.

    The first missing page is either page 1 or directly follows a stored page. These candidates are unioned with the
    stored pages, and the stop page is the lowest-numbered one that is missing, failed or empty.
    """
    page = col("page_num").cast("bigint")
    failure_reason = coalesce(
        fetch_failure_reason(), when(size("products") == 0, "empty")
    )
    candidates = union_all(
        [
            pages.select(
                "crawl_id",
                page.alias("page"),
                failure_reason.alias("fault"),
                lit(True).alias("stored"),
            ),
            pages.select("crawl_id", (page + 1).alias("page")),
            crawls.select("crawl_id", lit(1).alias("page")),
        ]
    )
    first_failures = (
        candidates.groupBy("crawl_id", "page")
        .agg(
            when(count("stored") > 0, F.max("fault"))
            .otherwise("missing")
            .alias("fault")
        )
        .dropna(subset="fault")
        .groupBy("crawl_id")
        .agg(F.min("page").alias("page"), min_by("fault", "page").alias("fault"))
    )
    exceeds_max_pages = (col("max_pages") > 0) & (col("page") > col("max_pages"))
    stop_page = (
        when(exceeds_max_pages, col("max_pages") + 1).otherwise(col("page")).cast("int")
    )
    stop_reason = when(exceeds_max_pages, "max_pages").otherwise(col("fault"))
    return crawls.join(first_failures, "crawl_id").select(
        "crawl_id",
        "base_url",
        stop_page.alias("stop_page"),
        stop_reason.alias("stop_reason"),
        page_url(col("base_url"), stop_page).alias("stop_url"),
        when(stop_reason == "http_error", 0)
        .otherwise(stop_page - 1)
        .alias("pages_kept"),
    )
