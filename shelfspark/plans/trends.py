"""Jobs that analyze the observation history, which the collections do not retain."""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfspark.feeds import API, SHOP
from shelfspark.operators import history, sketches
from shelfspark.sources.inputs import read_records
from shelfspark.sources.tables import Store


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each book's price changes in observation order."""
    return history.price_changes(read_records(spark, data_dir, SHOP))


def book_versions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    after_seq: int | None = None,
) -> DataFrame:
    """Write each shop book's history as versions with validity periods (SCD Type 2).

    If the existing history covers the feed up to `after_seq`, only books with later records are recomputed.
    """
    table = Store(spark, out_dir).table("book_versions")
    records = read_records(spark, data_dir, SHOP)
    if after_seq is None:
        return table.replace(history.book_versions(records)).read()
    return table.replace(
        history.update_version_history(
            table.read(), records, records.filter(col("seq") > after_seq)
        )
    ).read()


def stockout_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each book's out-of-stock periods and the time taken to restock."""
    return history.stockout_spells(read_records(spark, data_dir, SHOP))


def stale_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find books where a late-arriving record overwrites a newer observation during the upsert."""
    return history.stale_overwrites(read_records(spark, data_dir, SHOP))


def catalog_as_of(
    spark: SparkSession, data_dir: str, moment: datetime | None = None
) -> DataFrame:
    """Return the point-in-time catalog with authors as of `moment`, which defaults to now."""
    moment = moment or datetime.now(UTC)
    return history.catalog_as_of(
        read_records(spark, data_dir, SHOP), read_records(spark, data_dir, API), moment
    )


def category_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a daily like-for-like price index per category, unaffected by books being added or removed."""
    return history.category_price_index(read_records(spark, data_dir, SHOP))


def daily_metrics_backfill(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill the snapshot's count and price metrics for every feed date, since each run overwrites the snapshot."""
    daily_metrics = history.daily_metrics(read_records(spark, data_dir, SHOP))
    return (
        Store(spark, out_dir)
        .table("daily_metrics")
        .replace_matching(daily_metrics, "seen_date")
        .read()
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile price per category over all observations."""
    return sketches.estimate_price_quantiles(read_records(spark, data_dir, SHOP))


def approx_distinct_titles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store a compact title sketch per date and use them to estimate daily, weekly and cumulative distinct counts."""
    table = Store(spark, out_dir).table("title_sketches")
    records = read_records(spark, data_dir, SHOP)
    build_sketches = (
        partial(sketches.extend_sketches, table.read())
        if table.exists()
        else sketches.daily_title_sketches
    )
    return sketches.estimate_distinct_titles(
        table.replace(build_sketches(records)).read()
    )


def approx_frequent_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent subjects in the API feed, with estimated counts."""
    return sketches.estimate_frequent_subjects(read_records(spark, data_dir, API))
