"""Jobs that extract records from stored search responses and shop pages."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from shelfspark.functions.times import within
from shelfspark.operators import crawls, pages, search_responses
from shelfspark.operators.crawls import CrawlTraversal
from shelfspark.operators.frames import cached, ensure_min_partitions
from shelfspark.operators.search_responses import DOCS_PER_RESPONSE
from shelfspark.session import SMALL_ARROW_BATCH_SETTINGS, session_settings
from shelfspark.sources.inputs import read_input
from shelfspark.sources.tables import Store

SEARCH_RECORDS = "search_records"
SCRAPED_RECORDS = "scraped_records"

_PAGE_TABLES = ("listing_pages", "detail_pages")


def extract_search_records(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    subjects: Sequence[str] | None = None,
    limit: int = DOCS_PER_RESPONSE,
    since: datetime | None = None,
    before: datetime | None = None,
) -> DataFrame:
    """Write an API record for each of the first `limit` hits per stored search response, skipping untitled hits.

    If `subjects` is omitted, the five default subjects are used; '*' selects all. `since` and `before` filter on fetch
    time. Failed requests and unparsable bodies are written to `unusable_responses` with the failure reason.
    """
    responses = search_responses.filter_by_subjects(
        read_input(spark, data_dir, "search_responses"), subjects
    )
    responses = responses.filter(within("fetched_at", since, before))
    with cached(
        search_responses.parse_responses(ensure_min_partitions(responses), limit)
    ) as parsed:
        tables = {
            SEARCH_RECORDS: search_responses.flatten_search_hits(parsed),
            "unusable_responses": search_responses.get_failed_responses(parsed),
        }
        return Store(spark, out_dir).save_all(tables)[SEARCH_RECORDS]


def unusable_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return search responses with a failed request or an invalid body, along with the failure reason."""
    parsed = search_responses.parse_responses(
        ensure_min_partitions(read_input(spark, data_dir, "search_responses"))
    )
    return search_responses.get_failed_responses(parsed)


def search_subject_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct, exclusive and first-seen works per searched subject, to help decide which subjects to keep."""
    responses = read_input(spark, data_dir, "search_responses")
    records = search_responses.flatten_search_hits(
        search_responses.parse_responses(ensure_min_partitions(responses))
    )
    return search_responses.subject_yield(responses, records)


def scrape_catalog(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    since: datetime | None = None,
    before: datetime | None = None,
) -> DataFrame:
    """Write one shop record per product on each crawl's retained pages, with the category from its detail page.

    `since` and `before` filter on crawl start time; all pages of a selected crawl are read. Crawls invalidated by an
    HTTP error are written to `lost_crawls` and counted in the report.
    """
    crawls_df, page_filter = read_input(spark, data_dir, "crawls").filter(
        within("started_at", since, before)
    ), lit(True)
    if since or before:
        # An id range predicate is pushed down to the scan, whereas a join would shuffle the page bodies.
        # The traversal drops any unselected crawls that fall within the range.
        page_filter = col("crawl_id").between(
            *crawls_df.agg(F.min("crawl_id"), F.max("crawl_id")).first()
        )
    listings, details = (
        ensure_min_partitions(read_input(spark, data_dir, table).filter(page_filter))
        for table in _PAGE_TABLES
    )
    store = Store(spark, out_dir)
    traversal = CrawlTraversal(crawls_df, listings)
    records = traversal.records(details)
    with session_settings(spark, SMALL_ARROW_BATCH_SETTINGS):
        saved_tables = store.save_all(
            {SCRAPED_RECORDS: records, "lost_crawls": traversal.lost()}
        )
    store.report("scrape_catalog", {"lost_crawls": saved_tables["lost_crawls"].count()})
    return saved_tables[SCRAPED_RECORDS]


def repair_from_detail_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write shop records, using detail pages to validate prices and backfill missing titles and stock status."""
    repaired = _build_crawl_walk(spark, data_dir).repaired_records(
        ensure_min_partitions(read_input(spark, data_dir, "detail_pages"))
    )
    with session_settings(spark, SMALL_ARROW_BATCH_SETTINGS):
        return Store(spark, out_dir).save("repaired_records", repaired)


def listing_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each product's title, link, price, availability and rating from the latest fetch of each listing page."""
    listings = pages.parse_latest_listings(
        ensure_min_partitions(read_input(spark, data_dir, "listing_pages"))
    )
    return pages.explode_products(listings).drop("url", "status")


def detail_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the breadcrumb category from each detail page's latest fetch, or 'unknown' if it failed or has none."""
    return pages.materialize_parsed_pages(
        pages.get_latest_categories(
            ensure_min_partitions(read_input(spark, data_dir, "detail_pages"))
        )
    )


def extract_by_selector(
    spark: SparkSession, data_dir: str, selector: str = "nav li a"
) -> DataFrame:
    """Extract the text and resolved URL of every element matching a CSS selector, from pages of any site."""
    return pages.extract_links(
        ensure_min_partitions(read_input(spark, data_dir, "pages")), selector
    )


def crawl_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where and why each crawl's pagination stopped, with its retained page and product counts."""
    return _build_crawl_walk(spark, data_dir).outcomes()


def crawl_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products added, removed or repriced between consecutive completed crawls of each shop."""
    return _build_crawl_walk(spark, data_dir).differences()


def shop_price_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each shop's product range, stock and geometric mean price per completed crawl.

    Reads the crawls because the collection does not distinguish between shops.
    """
    return _build_crawl_walk(spark, data_dir).price_levels()


def cheapest_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each book's current prices across shops and find the cheapest in-stock offer.

    Reads the crawls because the upsert retains only one offer per book.
    """
    return crawls.cheapest_offers(_build_crawl_walk(spark, data_dir).current_offers())


def refetch_list(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the listing and detail URLs the fetcher should retry to repair crawls and resolve unknown categories."""
    urls = _build_crawl_walk(spark, data_dir).refetch_list(
        read_input(spark, data_dir, "detail_pages")
    )
    return Store(spark, out_dir).save("refetch_list", urls)


def title_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct products within a crawl that share a title and would therefore be merged by the upsert."""
    return crawls.find_title_collisions(listing_products(spark, data_dir))


def _build_crawl_walk(spark: SparkSession, data_dir: str) -> CrawlTraversal:
    return CrawlTraversal(
        read_input(spark, data_dir, "crawls"),
        ensure_min_partitions(read_input(spark, data_dir, "listing_pages")),
    )
