"""Analytics queries over the current state of the API and shop collections."""

from pyspark.sql import DataFrame, SparkSession

from shelfspark.feeds import API, SHOP
from shelfspark.operators import (
    catalog,
    fuzzy_titles,
    graphs,
    profiles,
    similarity,
    subjects,
)
from shelfspark.operators.metrics import TOP_N
from shelfspark.sources.collections import read_collection, read_collections
from shelfspark.sources.inputs import read_records
from shelfspark.sources.tables import Store


def category_price_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price statistics, including exact quartiles, and the mean rating for each category."""
    return profiles.category_price_profile(read_collection(spark, data_dir, SHOP))


def price_outliers(
    spark: SparkSession, data_dir: str, factor: float = profiles.OUTLIER_FACTOR
) -> DataFrame:
    """Find price outliers relative to the category median, such as prices scraped without their decimal comma."""
    return profiles.price_outliers(read_collection(spark, data_dir, SHOP), factor)


def top_books_per_category(
    spark: SparkSession, data_dir: str, limit: int = TOP_N
) -> DataFrame:
    """Return the top books by price and by rating within each category."""
    return profiles.top_books_per_category(
        read_collection(spark, data_dir, SHOP), limit
    )


def category_rating_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate counts and prices by category, rating and stock status, with all subtotals for drill-down."""
    return profiles.category_rating_cube(read_collection(spark, data_dir, SHOP))


def decade_price_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate shop prices and ratings by decade of first publication."""
    api, shop = read_collections(spark, data_dir)
    return profiles.decade_price_profile(shop, api)


def author_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank individual authors by their number of shop books, with mean price and rating."""
    api, shop = read_collections(spark, data_dir)
    return profiles.author_leaderboard(shop, api)


def unified_catalog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a merged catalog showing whether each title is in the shop collection, the API collection or both."""
    api, shop = read_collections(spark, data_dir)
    return Store(spark, out_dir).save("unified_catalog", catalog.unified(shop, api))


def fuzzy_author_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up API authors for shop books by title, tolerating differences in case, punctuation or one letter."""
    api, shop = read_collections(spark, data_dir)
    return fuzzy_titles.fuzzy_authors(shop, api)


def subject_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each API subject: work count, number listed in the shop, price and most common shop category."""
    return subjects.subject_profile(*read_collections(spark, data_dir))


def subject_pairs(
    spark: SparkSession, data_dir: str, min_works: int = subjects.MIN_SHARED_WORKS
) -> DataFrame:
    """Find co-occurring subject pairs and their lift, to suggest related subjects to fetch or browse."""
    return subjects.subject_pairs(read_collection(spark, data_dir, API), min_works)


def similar_works(
    spark: SparkSession,
    data_dir: str,
    neighbours: int = similarity.NEIGHBOURS,
    min_similarity: float = similarity.MIN_SIMILARITY,
) -> DataFrame:
    """Find each work's nearest neighbours by subject similarity."""
    return similarity.similar_works(
        read_collection(spark, data_dir, API), neighbours, min_similarity
    )


def work_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster API records linked transitively by id or title, exposing duplicates that the upsert does not merge."""
    return graphs.resolve_entities(read_records(spark, data_dir, API))


def spread_categories_by_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate shop categories through shared authors to works that the shop doesn't sell."""
    return graphs.propagate_categories(*read_collections(spark, data_dir))
