"""Datasets for the dashboard charts. Window functions here only run over the few rows that a chart displays.

Where a chart accepts a `weight`, each row represents that many books, so the chart can also be built from the output
of `aggregate_book_counts`.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    floor,
    get,
    least,
    lit,
    posexplode,
    row_number,
)

from shelfspark.functions.numbers import finite_or_null
from shelfspark.operators.catalog import ALL_CATEGORIES
from shelfspark.operators.metrics import (
    MEASURES,
    TOP_N,
    measure_value,
    row_count_subquery,
    summarize_shop,
    get_top_books,
)

HISTOGRAM_BINS = 30


def aggregate_book_counts(shop: DataFrame) -> DataFrame:
    """Count books by category, rating and price."""
    return shop.groupBy("category", "rating", "price").agg(count("*").alias("books"))


def price_histogram(
    shop: DataFrame, bins: int = HISTOGRAM_BINS, weight: Column | int = 1
) -> DataFrame:
    """Count books in equal-width bins between the minimum and maximum finite price, including empty bins."""
    prices = shop.withColumn("price", finite_or_null("price")).dropna(subset="price")
    min_price, max_price = prices.agg(F.min("price"), F.max("price")).first()
    all_bins = shop.sparkSession.range(
        1, 1 if min_price is None else bins + 1, numPartitions=1
    )
    min_price, span = (
        (0.0, 0.0) if min_price is None else (min_price, max_price - min_price)
    )

    price_bin = (
        least(floor(bins * (col("price") - min_price) / span), lit(bins - 1)) + 1
        if span
        else lit(1)
    )
    counts = prices.groupBy(price_bin.alias("id")).agg(_book_count(weight))
    return all_bins.join(counts, "id", "left").select(
        col("id").cast("int").alias("bin"),
        (min_price + (col("id") - 1) * span / bins).alias("bin_start"),
        (min_price + col("id") * span / bins).alias("bin_end"),
        coalesce("books", lit(0)).alias("books"),
    )


def category_frequency(shop: DataFrame, weight: Column | int = 1) -> DataFrame:
    """Count books per category and add each category's position in the bar chart and in the filter options.

    Unlike the snapshot, the chart excludes null categories and keeps the empty category separate from 'unknown'.
    """
    counts = shop.dropna(subset="category").groupBy("category").agg(_book_count(weight))
    return counts.withColumns(
        {
            "bar_pos": _row_number(desc("books"), "category"),
            "option_pos": _row_number("category"),
        }
    )


def rating_shares(shop: DataFrame, weight: Column | int = 1) -> DataFrame:
    """Return the count and share of each observed rating, including 0 and other values outside the star range."""
    counts = shop.dropna(subset="rating").groupBy("rating").agg(_book_count(weight))
    return counts.withColumn(
        "share", col("books") / F.sum("books").over(Window.partitionBy())
    )


def top_series(shop: DataFrame, measure: str, limit: int = TOP_N) -> DataFrame:
    """Return the top books by price or rating, with bar positions in ascending order of that measure."""
    amount = measure_value(measure)
    return get_top_books(shop, measure, limit).select(
        lit(measure).alias("measure"),
        _row_number(amount, "doc_id").alias("bar_pos"),
        "doc_id",
        "title",
        "category",
        amount.alias("amount"),
    )


def get_panel_builders(
    api: DataFrame, shop: DataFrame, book_counts: DataFrame
) -> dict[str, Callable[[], DataFrame]]:
    """Map each panel name to a builder that returns the common chart schema: `slot`, `label` and `amount`.

    Only the top-N panels read `shop` directly. The others use `book_counts`, the output of `aggregate_book_counts`.
    """
    books = col("books")
    category = col("category")
    rating = col("rating")
    categories = category_frequency(book_counts, books)
    return {
        "kpi": lambda: _kpi_panel(api, summarize_shop(book_counts, books)),
        "price_histogram": lambda: as_panel(
            price_histogram(book_counts, weight=books), col("bin"), None, books
        ),
        "categories": lambda: as_panel(categories, col("bar_pos"), category, books),
        "ratings": lambda: as_panel(
            rating_shares(book_counts, books), _row_number(rating), rating, books
        ),
        **{
            f"top_{measure}": partial(_top_panel, shop, measure) for measure in MEASURES
        },
        "category_options": partial(_options_panel, categories),
    }


def as_panel(
    df: DataFrame, slot: Column | int, label: Column | None, amount: Column | None
) -> DataFrame:
    return df.select(
        lit(slot).cast("int").alias("slot"),
        lit(label).cast("string").alias("label"),
        lit(amount).cast("double").alias("amount"),
    )


def _row_number(*order_by: Column | str) -> Column:
    return row_number().over(Window.orderBy(*order_by))


def _book_count(weight: Column | int) -> Column:
    return F.sum(lit(weight)).alias("books")


def _kpi_panel(api: DataFrame, summary: DataFrame) -> DataFrame:
    labels = ["books_api", "books_scraped", "avg_price", "max_price"]
    kpis = summary.select(
        row_count_subquery(api).alias("books_api"),
        col("books").alias("books_scraped"),
        "price_stats.*",
    )
    amounts = kpis.select(posexplode(array(*labels)).alias("index", "amount"))
    return as_panel(amounts, col("index") + 1, get(lit(labels), "index"), col("amount"))


def _options_panel(categories: DataFrame) -> DataFrame:
    all_option = as_panel(
        categories.sparkSession.range(1, numPartitions=1), 1, lit(ALL_CATEGORIES), None
    )
    return all_option.union(
        as_panel(categories, col("option_pos") + 1, col("category"), None)
    )


def _top_panel(shop: DataFrame, measure: str) -> DataFrame:
    return as_panel(
        top_series(shop, measure), col("bar_pos"), col("title"), col("amount")
    )
