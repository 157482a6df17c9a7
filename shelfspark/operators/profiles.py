"""Price and rating statistics for the shop collection by category, decade and author."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    grouping_id,
    inline,
    lit,
    nullif,
    pmod,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from shelfspark.functions.books import (
    author_names,
    has_valid_price,
    valid_price,
    star_rating,
    stock_status,
)
from shelfspark.functions.text import UNKNOWN, fill_unknown
from shelfspark.operators.catalog import work_by_title
from shelfspark.operators.frames import (
    skew_join,
    materialize,
    top_n_per_group,
    union_all,
)
from shelfspark.operators.metrics import MEASURES, TOP_N, measure_value
from shelfspark.operators.ordered import SlicedWindow, sum_preceding

OUTLIER_FACTOR = 10.0
QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
SUBTOTAL_LABEL = "(all)"


def category_price_profile(shop: DataFrame) -> DataFrame:
    """Compute book counts, price statistics (range, exact quartiles, mean, stddev) and mean rating per category."""
    books = _fill_missing_category(shop)
    price = valid_price()
    summary = books.groupBy("category").agg(
        count("*").alias("books"),
        count(price).alias("priced"),
        F.min(price).alias("min_price"),
        F.max(price).alias("max_price"),
        stddev_samp(price).alias("sd_price"),
        *_mean_aggregates(),
    )

    def quantile(probability: float) -> Column:
        rank = probability * (col("priced") - 1)
        lower = _price_at_rank(floor(rank))
        upper = _price_at_rank(ceil(rank))
        return lower + (upper - lower) * F.max(rank - floor(rank))

    quartiles = (
        _rank_prices(books)
        .groupBy("category")
        .agg(*(quantile(q).alias(n) for n, q in QUARTILES.items()))
    )
    return summary.join(quartiles, "category", "left").select(
        "category",
        "books",
        "priced",
        "min_price",
        *QUARTILES,
        "max_price",
        "avg_price",
        "sd_price",
        "avg_rating",
    )


def price_outliers(shop: DataFrame, factor: float = OUTLIER_FACTOR) -> DataFrame:
    """Return books priced more than `factor` times above or below the exact lower median of their category."""
    books = _fill_missing_category(shop).filter(has_valid_price())
    median = _price_at_rank(floor((col("priced") - 1) / 2)).alias("median_price")
    ratio = col("price") / col("median_price")
    direction = (
        when(ratio > factor, "high").when(ratio < 1 / factor, "low").alias("direction")
    )
    return (
        skew_join(
            books,
            materialize(_rank_prices(books).groupBy("category").agg(median)),
            "category",
        )
        .select(
            "doc_id",
            "title",
            "category",
            "price",
            "median_price",
            ratio.alias("ratio"),
            direction,
        )
        .dropna(subset="direction")
    )


def top_books_per_category(shop: DataFrame, limit: int = TOP_N) -> DataFrame:
    """Return each category's top books by price and by rating, breaking ties by lowest `doc_id`."""
    measures = array(
        *(
            struct(lit(m).alias("measure"), measure_value(m).alias("amount"))
            for m in MEASURES
        )
    )
    unpivoted = (
        _fill_missing_category(shop)
        .select("*", inline(measures))
        .dropna(subset="amount")
    )
    top_books = top_n_per_group(
        unpivoted, ["category", "measure"], [desc("amount"), "doc_id"], limit
    )
    return top_books.select(
        "category", "measure", "place", "doc_id", "title", "price", "rating"
    )


def category_rating_cube(shop: DataFrame) -> DataFrame:
    """Build a cube of book counts and price statistics by category, star rating and stock status.

    Pre-aggregates to the finest grain first, so the book rows are not replicated across all eight grouping sets.
    """
    dimensions = {
        "category": fill_unknown("category"),
        "stars": coalesce(star_rating().cast("string"), lit("none")),
        "stock": stock_status(col("availability")),
    }
    pre_aggregated = shop.groupBy(
        *(column.alias(name) for name, column in dimensions.items())
    ).agg(
        *_sum_count_aggregates(),
        F.min(valid_price()).alias("min_price"),
        F.max(valid_price()).alias("max_price"),
    )
    cube = pre_aggregated.cube(*dimensions).agg(
        grouping_id().cast("int").alias("rolled_up"),
        F.sum("books").alias("books"),
        _mean_from_sums("price"),
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
    )
    return cube.fillna(SUBTOTAL_LABEL).select(
        "rolled_up", *dimensions, "books", "avg_price", "min_price", "max_price"
    )


def decade_price_profile(shop: DataFrame, api: DataFrame) -> DataFrame:
    """Compute shop book count, mean price and mean rating per first-publication decade, joining the API on title."""
    year = nullif("year", lit(0)).cast("bigint")
    decade = coalesce((year - pmod(year, lit(10))).cast("string"), lit(UNKNOWN))
    return (
        _aggregate_by_title(shop)
        .join(work_by_title(api, ["year"]), "title", "left")
        .groupBy(decade.alias("decade"))
        .agg(
            F.sum("books").alias("books"),
            _mean_from_sums("price"),
            _mean_from_sums("rating"),
        )
    )


def author_leaderboard(shop: DataFrame, api: DataFrame) -> DataFrame:
    """Rank individual authors by their number of books in the shop. Ties share a rank."""
    shop_titles = _aggregate_by_title(shop).join(
        work_by_title(api, ["author"]), "title"
    )
    author_credits = union_all(
        [shop_titles, api.select("author", lit(True).alias("is_work"))]
    )
    authors = materialize(
        author_credits.withColumn("author", explode(author_names()))
        .groupBy("author")
        .agg(
            count("is_work").alias("works"),
            coalesce(F.sum("books"), lit(0)).alias("shop_books"),
            _mean_from_sums("price"),
            _mean_from_sums("rating"),
        )
    )
    # Rank the distinct counts to avoid sorting all authors in one task: n credits yield at most about sqrt(2n) counts.
    higher_counts_window = Window.orderBy(desc("shop_books")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    rank = coalesce(F.sum("count").over(higher_counts_window), lit(0)) + 1
    ranks = (
        authors.groupBy("shop_books").count().select("shop_books", rank.alias("place"))
    )
    return authors.join(broadcast(ranks), "shop_books").select(
        *authors.columns, "place"
    )


def _fill_missing_category(shop: DataFrame) -> DataFrame:
    return shop.withColumn("category", fill_unknown("category"))


def _mean_aggregates() -> list[Column]:
    return [
        avg(valid_price()).alias("avg_price"),
        avg(star_rating()).alias("avg_rating"),
    ]


def _sum_count_aggregates() -> list[Column]:
    """Return partial sums and counts from which `_mean_from_sums` can compute means at any coarser grain."""
    return [
        count("*").alias("books"),
        F.sum(valid_price()).alias("price_sum"),
        count(valid_price()).alias("price_count"),
        F.sum(star_rating()).alias("rating_sum"),
        count(star_rating()).alias("rating_count"),
    ]


def _mean_from_sums(measure: str) -> Column:
    return try_divide(F.sum(f"{measure}_sum"), F.sum(f"{measure}_count")).alias(
        f"avg_{measure}"
    )


def _aggregate_by_title(shop: DataFrame) -> DataFrame:
    """Pre-aggregate to one row per title, so a join on title has no hot keys and needs no extra shuffle."""
    return shop.groupBy("title").agg(*_sum_count_aggregates())


def _rank_prices(books: DataFrame) -> DataFrame:
    """For each category and distinct price, count the `cheaper` books and the category's total `priced` books.

    Avoids Spark's exact `percentile`, which would buffer an entire category in one task's memory.
    """
    prices = books.filter(has_valid_price()).select("category", "price")
    price_counts = prices.groupBy("category", "price").count()
    ranked = SlicedWindow(prices, ["category"], ["price"]).scan(
        price_counts, cheaper=sum_preceding(col("count"))
    )
    return skew_join(
        ranked,
        price_counts.groupBy("category").agg(F.sum("count").alias("priced")),
        "category",
    )


def _price_at_rank(rank: Column) -> Column:
    """Return an aggregate over `_rank_prices` output that selects the price at a zero-based ascending rank."""
    return F.max(when(col("cheaper") <= rank, col("price")))
