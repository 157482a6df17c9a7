"""Jobs that build the metrics snapshot and the dashboard panels.

As with any job that reads the collections, `data_dir` can be the output directory of a load or a daily run.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from shelfspark.feeds import API, FEEDS, SHOP
from shelfspark.operators import catalog, charts, metrics, upsert
from shelfspark.operators.frames import cached, union_all
from shelfspark.session import run_concurrently
from shelfspark.sources.collections import (
    read_current_collection,
    load_collection,
    read_collection,
    read_collections,
    snapshot_table,
)
from shelfspark.sources.inputs import read_input, read_records
from shelfspark.sources.tables import Store


def metrics_snapshot(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    generated_at: datetime | None = None,
) -> DataFrame:
    """Overwrite the stored snapshot of totals, prices, ratings, categories and top-N lists, and return it flattened."""
    snapshot = metrics.build_snapshot(*read_collections(spark, data_dir), generated_at)
    return metrics.flatten_snapshot(
        snapshot_table(Store(spark, out_dir)).replace(snapshot).read()
    )


def dashboard_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one table per dashboard panel plus the full catalog, all from the same version of the collections."""
    store = Store(spark, out_dir).below("dashboard")
    api, shop = read_collections(spark, data_dir)

    def refresh_table(name: str) -> DataFrame:
        table = store.published(name)
        if name == "catalog":
            panel_df = charts.as_panel(
                table.replace(catalog.with_authors(shop, api)).read(),
                1,
                None,
                count("*"),
            )
        else:
            panel_df = table.replace(panel_builders[name]()).read()
        return panel_df.select(lit(name).alias("panel"), "*")

    with cached(charts.aggregate_book_counts(shop)) as book_counts:
        panel_builders = charts.get_panel_builders(api, shop, book_counts)
        return union_all(
            run_concurrently(spark, refresh_table, [*panel_builders, "catalog"])
        )


def dashboard_kpis(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    generated_at: datetime | None = None,
) -> DataFrame:
    """Write a snapshot, load both feeds, and return KPIs that combine post-load counts with the snapshot's prices."""
    store = Store(spark, out_dir)
    baseline = {feed: read_current_collection(store, data_dir, feed) for feed in FEEDS}
    snapshot_table(store).replace(
        metrics.build_snapshot(baseline[API], baseline[SHOP], generated_at)
    )
    records = {feed: read_records(spark, data_dir, feed) for feed in FEEDS}
    run_concurrently(
        spark,
        lambda feed: load_collection(store, feed, baseline[feed], records[feed]),
        FEEDS,
    )
    return headline_figures(spark, store.path)


def headline_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current document counts with the stored snapshot's prices. Prices are 0 if there is no snapshot."""
    return metrics.headline_figures(
        *read_collections(spark, data_dir),
        snapshot_table(Store(spark, data_dir)).read()
    )


def most_expensive_books(
    spark: SparkSession, data_dir: str, limit: int = metrics.TOP_N
) -> DataFrame:
    """Return the most expensive books based on each book's latest shop feed record, without running a load."""
    latest = upsert.latest_change_per_key(
        upsert.to_changes(read_records(spark, data_dir, SHOP)), SHOP
    )
    return metrics.get_top_books(latest, "price", limit, position="first_seq").select(
        *SHOP.fields, "first_seq", "records"
    )


def price_histogram(
    spark: SparkSession, data_dir: str, bins: int = charts.HISTOGRAM_BINS
) -> DataFrame:
    """Count shop books in equal-width price bins."""
    return charts.price_histogram(read_collection(spark, data_dir, SHOP), bins)


def category_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count books per category, with each category's sort position in the bar chart and in the filter options."""
    return charts.category_frequency(read_collection(spark, data_dir, SHOP))


def rating_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and share of each observed rating for the pie chart."""
    return charts.rating_shares(read_collection(spark, data_dir, SHOP))


def top_chart_series(
    spark: SparkSession, data_dir: str, limit: int = metrics.TOP_N
) -> DataFrame:
    """Return the most expensive and the highest-rated books in chart display order."""
    shop = read_collection(spark, data_dir, SHOP)
    return union_all(
        charts.top_series(shop, measure, limit) for measure in metrics.MEASURES
    )


def catalog_with_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join shop books to API authors on title, using a dash when no author is found."""
    api, shop = read_collections(spark, data_dir)
    return catalog.with_authors(shop, api)


def catalog_search(
    spark: SparkSession,
    data_dir: str,
    title_pattern: str = "",
    author_pattern: str = "",
    category: str = "",
) -> DataFrame:
    """Return catalog rows that match all of the title, author and category filters. Empty filters are ignored."""
    return catalog.search(
        catalog_with_authors(spark, data_dir), title_pattern, author_pattern, category
    )


def saved_search_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each saved dashboard search against the full catalog, flagging searches with an invalid pattern."""
    searches = read_input(spark, data_dir, "saved_searches")
    return catalog.evaluate_searches(catalog_with_authors(spark, data_dir), searches)
