"""Extract products, categories and links from stored HTML pages.

Pages are parsed map-side and reduced to a few fields, so HTML bodies are never shuffled.
Python only locates elements; prices and ratings are parsed with column expressions.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, posexplode, struct, when

from shelfspark.functions.fetches import fetch_succeeded
from shelfspark.functions.markup import HtmlPage, Selector, parse_selector
from shelfspark.functions.numbers import parse_price, rating_from_words
from shelfspark.functions.text import UNKNOWN, WHITESPACE
from shelfspark.functions.urls import is_absolute, resolve_url
from shelfspark.operators.frames import last_row_per_group, map_rows, materialize
from shelfspark.session import SMALL_ARROW_BATCH_SETTINGS, session_settings

# CSS selectors for each field in the shop's HTML.
PRODUCT_SELECTOR = parse_selector("article.product_pod")
LINK_SELECTOR = parse_selector("h3 a")
PRICE_SELECTOR = parse_selector("p.price_color")
AVAILABILITY_SELECTOR = parse_selector("p.availability")
RATING_SELECTOR = parse_selector("p.star-rating")
HEADING_SELECTOR = parse_selector("h1")
BREADCRUMB_LINK_SELECTOR = parse_selector("ul.breadcrumb li a")
CATEGORY_LINK_NUMBER = 3

_PRODUCTS_SCHEMA = """products ARRAY<STRUCT<
    title: STRING, detail_url: STRING, price: STRING, availability: STRING, rating: ARRAY<STRING>
>>"""


def materialize_parsed_pages(parsed: DataFrame) -> DataFrame:
    """Materialize parsed pages using small Arrow batches, so each Python worker holds only a few pages at a time.

    Spark reads the Arrow batch size from the session at execution time, so the setting would not apply to a lazy result.
    """
    with session_settings(parsed.sparkSession, SMALL_ARROW_BATCH_SETTINGS):
        return materialize(parsed)


def parse_listings(fetches: DataFrame) -> DataFrame:
    """Parse each listing fetch, replacing its body with raw `products`. Failed fetches have no products."""
    passthrough_columns = [
        "fetch_id",
        "crawl_id",
        "page_num",
        "url",
        "fetched_at",
        "status",
    ]
    return map_rows(
        _nullify_failed_bodies(fetches),
        _parse_products,
        ["url", "body"],
        passthrough_columns,
        _PRODUCTS_SCHEMA,
    )


def parse_latest_listings(fetches: DataFrame) -> DataFrame:
    """Return the latest fetch per crawl and page, even if it failed, with its raw `products`. Evaluated eagerly."""
    fields = ["url", "status", "products"]
    return materialize_parsed_pages(
        last_row_per_group(
            parse_listings(fetches), ["crawl_id", "page_num"], "fetch_id", fields
        )
    )


def explode_products(listings: DataFrame) -> DataFrame:
    """Explode parsed listings to one row per product. Products with missing fields are kept, with default values."""
    page_columns = listings.drop("products").columns
    return listings.select(
        *page_columns, posexplode("products").alias("index", "product")
    ).select(
        *page_columns,
        (col("index") + 1).alias("item_pos"),
        "product.title",
        "product.detail_url",
        parse_price("product.price").alias("price"),
        coalesce("product.availability", lit(UNKNOWN)).alias("availability"),
        rating_from_words("product.rating").alias("rating"),
    )


def parse_details(fetches: DataFrame) -> DataFrame:
    """Parse each detail fetch, replacing its body with the `category` from its breadcrumb."""
    passthrough_columns = ["fetch_id", "crawl_id", "url", "fetched_at"]
    return map_rows(
        _nullify_failed_bodies(fetches),
        _parse_category,
        ["body"],
        passthrough_columns,
        "category STRING",
    )


def get_latest_categories(fetches: DataFrame) -> DataFrame:
    """Return the category from the latest fetch per crawl and detail URL, even if that fetch failed."""
    return (
        parse_details(fetches)
        .groupBy("crawl_id", "url")
        .agg(
            F.max("fetch_id").alias("fetch_id"),
            max_by("category", "fetch_id").alias("category"),
        )
    )


def get_latest_details(fetches: DataFrame) -> DataFrame:
    """Return the product fields from the latest fetch per crawl and `detail_url`, as a `detail` struct."""
    schema = "detail STRUCT<title: STRING, price: STRING, availability: STRING, category: STRING>"
    parsed = map_rows(
        _nullify_failed_bodies(fetches),
        _parse_detail_page,
        ["body"],
        ["fetch_id", "crawl_id", "url"],
        schema,
    )
    detail = col("detail").withField("price", parse_price("detail.price"))
    latest_detail = max_by(detail, "fetch_id").alias("detail")
    return parsed.groupBy("crawl_id", col("url").alias("detail_url")).agg(latest_detail)


def extract_links(pages: DataFrame, css: str) -> DataFrame:
    """Extract the text and link of each element matching a CSS selector in any site's `html`. Evaluated eagerly."""
    schema = "links ARRAY<STRUCT<link_text: STRING, href: STRING, link_url: STRING>>"
    parsed = materialize_parsed_pages(
        map_rows(
            pages,
            partial(_parse_links, parse_selector(css)),
            ["url", "html"],
            ["page_id"],
            schema,
        )
    )
    links = parsed.select("page_id", posexplode("links").alias("index", "link"))
    return links.select("page_id", (col("index") + 1).alias("match_pos"), "link.*")


def listing_order() -> Column:
    """Return the sort key that orders products within a crawl."""
    return struct("page_num", "item_pos")


def _nullify_failed_bodies(fetches: DataFrame) -> DataFrame:
    return fetches.withColumn("body", when(fetch_succeeded(), col("body")))


def _parse_products(url: str, body: str | None) -> list[tuple]:
    page = HtmlPage(body or "")
    matches = [
        page.select(selector)
        for selector in (
            LINK_SELECTOR,
            PRICE_SELECTOR,
            AVAILABILITY_SELECTOR,
            RATING_SELECTOR,
        )
    ]
    products = []
    for product in page.select(PRODUCT_SELECTOR):
        link, price, availability, rating = (
            page.first_within(product, elements) for elements in matches
        )
        products.append(
            (
                page.attribute(link, "title"),
                resolve_url(url, page.attribute(link, "href")),
                page.text(price, WHITESPACE),
                page.text(availability, WHITESPACE),
                page.classes(rating),
            )
        )
    return products


def _parse_detail_page(body: str | None) -> tuple:
    page = HtmlPage(body or "")
    elements = (
        next(iter(page.select(selector)), None)
        for selector in (HEADING_SELECTOR, PRICE_SELECTOR, AVAILABILITY_SELECTOR)
    )
    return *(page.text(element, WHITESPACE) for element in elements), _extract_category(
        page
    )


def _parse_category(body: str | None) -> str:
    return _extract_category(HtmlPage(body or ""))


def _extract_category(page: HtmlPage) -> str:
    links = page.select(BREADCRUMB_LINK_SELECTOR)[CATEGORY_LINK_NUMBER - 1 :]
    return page.text(links[0], WHITESPACE) if links else UNKNOWN


def _parse_links(steps: Selector, url: str | None, html: str | None) -> list[tuple]:
    page = HtmlPage(html or "")
    has_base_url = is_absolute(url)
    links = []
    for element in page.select(steps):
        href = page.attribute(element, "href")
        links.append(
            (
                page.text(element, WHITESPACE),
                href,
                resolve_url(url, href) if has_base_url else None,
            )
        )
    return links
