"""Test that Python worker memory stays bounded when processing stored pages."""

from datetime import datetime

import pytest
from pyspark.sql.functions import col, lit, repeat, when

from shelfspark.operators.frames import map_rows
from shelfspark.plans import extraction, streams
from tests.support import collect_sorted_tuples, write_tables

PAGE_COUNT = 400
PAGE_BYTES = 50_000
SHOP_URL = "https://shop.example/"


@pytest.fixture(scope="module")
def bulky_dir(spark, tmp_path_factory) -> str:
    """Write two synthetic crawls of large, single-product pages. The first product's price doubles between crawls."""
    padding = f"<!--{'x' * PAGE_BYTES}-->"
    listings = []
    details = []
    breadcrumbs = '<ul class="breadcrumb"><li><a>Home</a></li><li><a>Books</a></li><li><a>Art</a></li></ul>'
    for n in range(PAGE_COUNT):
        link = f"{SHOP_URL}{n // 2}"
        price = f'<p class="price_color">{8 if n == 1 else 4}.00</p>'
        product = f'<article class="product_pod"><h3><a title="Book" href="{link}"></a></h3>{price}</article>'
        fetch = dict(
            fetch_id=n, crawl_id=n % 2, fetched_at=datetime(2026, 6, 1), status=200
        )
        listings.append(
            fetch | dict(page_num=n // 2 + 1, url=SHOP_URL, body=padding + product)
        )
        details.append(fetch | dict(url=link, body=padding + breadcrumbs))
    end_pages = [
        dict(
            fetch_id=PAGE_COUNT + n,
            crawl_id=n,
            page_num=PAGE_COUNT // 2 + 1,
            url=SHOP_URL,
            status=404,
        )
        for n in (0, 1)
    ]
    crawls = [dict(crawl_id=n, base_url=SHOP_URL) for n in (0, 1)]
    data_dir = tmp_path_factory.mktemp("bulky")
    return write_tables(
        data_dir,
        crawls=crawls,
        listing_pages=listings + end_pages,
        detail_pages=details,
    )


@pytest.fixture
def large_batches_fail(monkeypatch):
    def enforce_batch_size_limit(batches):
        for batch in batches:
            if batch.nbytes > 4 * 2**20:
                raise MemoryError(f"a worker was sent {batch.nbytes} bytes at once")
            yield batch

    def map_rows_with_size_check(df, *args):
        return map_rows(df.mapInArrow(enforce_batch_size_limit, df.schema), *args)

    monkeypatch.setattr("shelfspark.operators.pages.map_rows", map_rows_with_size_check)


def test_map_rows_does_not_materialize_full_batch_as_python_objects(spark):
    class TrackedInt(int):
        alive = 0

        def __del__(self):
            type(self).alive -= 1

    def count_live_results(body: str | None) -> int:
        TrackedInt.alive += 1
        return TrackedInt(TrackedInt.alive)

    body = when(col("id") % 7 > 0, repeat(lit("x"), PAGE_BYTES))
    pages_df = spark.range(PAGE_COUNT, numPartitions=1).withColumn("body", body)
    rows = map_rows(
        pages_df, count_live_results, ["body"], ["id"], "held BIGINT"
    ).collect()
    assert [row.id for row in rows] == list(range(PAGE_COUNT))
    assert max(row.held for row in rows) < 20


def test_scrape_catalog_uses_small_batches(spark, bulky_dir, large_batches_fail):
    original_conf = spark.conf.getAll
    assert (
        collect_sorted_tuples(
            extraction.scrape_catalog(spark, bulky_dir).select("category")
        )
        == [("Art",)] * PAGE_COUNT
    )
    assert spark.conf.getAll == original_conf


def test_shop_price_levels_counts_all_pages_in_small_batches(
    spark, bulky_dir, large_batches_fail
):
    levels_df = extraction.shop_price_levels(spark, bulky_dir)
    assert collect_sorted_tuples(levels_df.select("crawl_id", "products")) == [
        (0, PAGE_COUNT // 2),
        (1, PAGE_COUNT // 2),
    ]


def test_crawl_diff_uses_small_batches(spark, bulky_dir, large_batches_fail):
    assert collect_sorted_tuples(extraction.crawl_diff(spark, bulky_dir)) == [
        (1, f"{SHOP_URL}0", 0, "repriced", "Book", 4.0, 8.0)
    ]


def test_listing_products_uses_small_batches(spark, bulky_dir, large_batches_fail):
    original_conf = spark.conf.getAll
    products_df = extraction.listing_products(spark, bulky_dir)
    assert spark.conf.getAll == original_conf
    assert collect_sorted_tuples(products_df.select("price")) == [(4.0,)] * (
        PAGE_COUNT - 1
    ) + [(8.0,)]


def test_title_collisions_uses_small_batches(spark, bulky_dir, large_batches_fail):
    collisions_df = extraction.title_collisions(spark, bulky_dir).select(
        "crawl_id", "title", "products"
    )
    assert collect_sorted_tuples(collisions_df) == [
        (0, "Book", PAGE_COUNT // 2),
        (1, "Book", PAGE_COUNT // 2),
    ]


def test_detail_categories_uses_small_batches(spark, bulky_dir, large_batches_fail):
    categories_df = extraction.detail_categories(spark, bulky_dir)
    assert collect_sorted_tuples(categories_df.select("fetch_id", "category")) == [
        (n, "Art") for n in range(PAGE_COUNT)
    ]


def test_extract_by_selector_uses_small_batches(spark, tmp_path, large_batches_fail):
    # A large synthetic page.
    html = f'<!--{"x" * PAGE_BYTES}--><nav><li><a href="art">Art</a></li></nav>'
    data_dir = write_tables(
        tmp_path,
        pages=[dict(page_id=n, url=SHOP_URL, html=html) for n in range(PAGE_COUNT)],
    )
    links_df = extraction.extract_by_selector(spark, data_dir)
    assert collect_sorted_tuples(links_df.select("page_id", "link_url")) == [
        (n, f"{SHOP_URL}art") for n in range(PAGE_COUNT)
    ]


def test_stream_scrape_pages_uses_small_batches(spark, bulky_dir, large_batches_fail):
    records_df = streams.stream_scrape_pages(spark, bulky_dir).select(
        "fetch_id", "detail_fetch_id", "category"
    )
    assert collect_sorted_tuples(records_df) == [
        (n, n, "Art") for n in range(PAGE_COUNT)
    ]
