"""Build the metrics snapshot, a single nested document that summarizes both collections."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    inline,
    lit,
    map_entries,
    map_from_arrays,
    map_from_entries,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from shelfspark.functions.books import STAR_RATINGS
from shelfspark.functions.numbers import finite_or_null, money_label, to_pence
from shelfspark.functions.text import fill_unknown
from shelfspark.functions.times import format_utc_timestamp

TOP_N = 10
MEASURES = ("price", "rating")
TOP_LISTS = {"top_10_most_expensive": "price", "top_10_best_rated": "rating"}

_BOOK_SCHEMA = "STRUCT<title: STRING, price: DOUBLE, rating: INT, category: STRING>"


def measure_value(measure: str) -> Column:
    """Return a book's price or rating as a double for ranking, or null if it is missing or not finite."""
    return finite_or_null(col(measure).cast("double"))


def ranking_key(measure: str, position: str) -> Column:
    """Return a sort key that orders books by `measure` descending, breaking ties by `position`."""
    return struct(-measure_value(measure), position)


def get_top_books(
    shop: DataFrame, measure: str, limit: int = TOP_N, position: str = "doc_id"
) -> DataFrame:
    """Return the top books by `measure`, breaking ties by lowest `position`. Each task keeps only `limit` rows."""
    return (
        shop.filter(measure_value(measure).isNotNull())
        .orderBy(desc(measure), position)
        .limit(limit)
    )


def row_count_subquery(df: DataFrame) -> Column:
    """Return the row count as a scalar subquery."""
    return df.agg(count("*")).scalar()


def summarize_shop(shop: DataFrame, weight: Column | int = 1) -> DataFrame:
    """Aggregate `books`, `price_stats`, `ratings_distribution` and `category_counts` into one row in a single pass.

    Each input row counts as `weight` books. Zero prices are included. An empty collection yields zeros, not nulls.
    """
    price, weight = finite_or_null("price"), lit(weight)
    per_category = shop.groupBy(fill_unknown("category").alias("category")).agg(
        F.sum(weight).alias("books"),
        F.sum(when(price.isNotNull(), weight)).alias("prices"),
        F.sum(price * weight).alias("price_sum"),
        F.max(price).alias("max_price"),
        F.min(price).alias("min_price"),
        *(
            F.sum(when(col("rating") == stars, weight)).alias(f"rated_{stars}")
            for stars in STAR_RATINGS
        ),
    )

    def sum_or_zero(column: str) -> Column:
        return coalesce(F.sum(column), lit(0))

    return per_category.agg(
        sum_or_zero("books").alias("books"),
        struct(
            coalesce(
                to_pence(try_divide(F.sum("price_sum"), F.sum("prices"))), lit(0.0)
            ).alias("avg_price"),
            coalesce(F.max("max_price"), lit(0.0)).alias("max_price"),
            coalesce(F.min("min_price"), lit(0.0)).alias("min_price"),
            sum_or_zero("prices").alias("count"),
        ).alias("price_stats"),
        map_from_arrays(
            lit([str(stars) for stars in STAR_RATINGS]),
            array(*(sum_or_zero(f"rated_{stars}") for stars in STAR_RATINGS)),
        ).alias("ratings_distribution"),
        map_from_entries(sort_array(collect_list(struct("category", "books")))).alias(
            "category_counts"
        ),
    )


def build_snapshot(
    api: DataFrame, shop: DataFrame, generated_at: datetime | None = None
) -> DataFrame:
    """Build the snapshot as one row of `schemas.SNAPSHOT_SCHEMA`. `generated_at` defaults to the current time."""
    candidates = dict.fromkeys(MEASURES, shop)
    return assemble_snapshot(
        row_count_subquery(api), summarize_shop(shop), candidates, generated_at
    )


def assemble_snapshot(
    api_book_count: Column,
    summary: DataFrame,
    candidates: Mapping[str, DataFrame],
    generated_at: datetime | None = None,
    position: str = "doc_id",
) -> DataFrame:
    """Assemble the snapshot from a `summarize_shop` result and the top-N candidates for each measure."""
    return summary.select(
        lit(format_utc_timestamp(generated_at)).alias("generated_at"),
        struct(
            api_book_count.alias("books_api"), col("books").alias("books_scraped")
        ).alias("totals"),
        "price_stats",
        "ratings_distribution",
        "category_counts",
        *(
            _top_list_subquery(candidates[measure], measure, position).alias(name)
            for name, measure in TOP_LISTS.items()
        ),
    )


def flatten_snapshot(snapshot: DataFrame) -> DataFrame:
    """Flatten to one row per section and entry. Metrics populate `amount`; top-N entries populate the book fields."""

    def build_row(
        section: str,
        entry: Column,
        amount: Column | None = None,
        book: Column | None = None,
    ) -> Column:
        return struct(
            lit(section).alias("section"),
            entry.cast("string").alias("entry"),
            lit(amount).cast("double").alias("amount"),
            lit(book).cast(_BOOK_SCHEMA).alias("book"),
        )

    def flatten_struct(section: str) -> Column:
        names = snapshot.schema[section].dataType.names
        return array(
            *(build_row(section, lit(name), col(section)[name]) for name in names)
        )

    def flatten_map(section: str) -> Column:
        return transform(
            map_entries(section),
            lambda item: build_row(section, item["key"], item["value"]),
        )

    def flatten_top_list(section: str) -> Column:
        return transform(
            section, lambda book, index: build_row(section, index + 1, book=book)
        )

    rows = concat(
        flatten_struct("totals"),
        flatten_struct("price_stats"),
        flatten_map("ratings_distribution"),
        flatten_map("category_counts"),
        *map(flatten_top_list, TOP_LISTS),
    )
    return snapshot.select(inline(rows)).select("section", "entry", "amount", "book.*")


def headline_figures(api: DataFrame, shop: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Return live document counts with a stored snapshot's price statistics, which default to 0 without a snapshot."""
    avg_price, max_price = (
        coalesce(F.max(f"price_stats.{name}"), lit(0.0))
        for name in ("avg_price", "max_price")
    )
    stats = snapshot.agg(
        avg_price.alias("avg_price"),
        max_price.alias("max_price"),
        money_label(avg_price).alias("avg_label"),
        money_label(max_price).alias("max_label"),
        F.max("generated_at").alias("generated_at"),
    )
    return stats.select(
        row_count_subquery(api).alias("api_books"),
        row_count_subquery(shop).alias("scraped_books"),
        "*",
    )


def _top_list_subquery(shop: DataFrame, measure: str, position: str) -> Column:
    book = struct("title", "price", "rating", "category").alias("book")
    sorted_entries = sort_array(
        collect_list(struct(ranking_key(measure, position), book))
    )
    return (
        get_top_books(shop, measure, position=position)
        .agg(sorted_entries["book"])
        .scalar()
    )
