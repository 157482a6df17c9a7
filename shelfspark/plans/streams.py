"""Streaming jobs that read the files in a data folder.

Each job reads unprocessed files in place, in roughly `batches` micro-batches of whole files, then stops and returns
its output table. Rerunning with the same `out_dir` resumes with the files added since the last run. To run
continuously or consume from a broker, use the classes in `shelfspark.streaming` directly.
"""

from pyspark.sql import DataFrame, SparkSession

from shelfspark.feeds import API, SHOP, Feed
from shelfspark.operators.metrics import flatten_snapshot
from shelfspark.sources.collections import (
    LIVE_METRICS,
    read_collection,
    upsert_stream_store,
)
from shelfspark.sources.inputs import stream_input
from shelfspark.sources.tables import Store
from shelfspark.sources.topics import stream_messages
from shelfspark.streaming.alerts import ALERT_PRICE_RATIO, PriceDropAlerts
from shelfspark.streaming.collections import CollectionStream
from shelfspark.streaming.enrich import AuthorEnrichment
from shelfspark.streaming.runner import StreamingJob, run_until_drained
from shelfspark.streaming.scrape import PageStream
from shelfspark.streaming.snapshot import SnapshotStream
from shelfspark.streaming.traffic import PublishBursts, TopicRates

BATCHES = 3


def stream_upsert_scraped(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Upsert each micro-batch of the shop topic into a copy of the shop collection."""
    return _run_upsert_stream(Store(spark, out_dir), data_dir, SHOP, batches)


def stream_upsert_api(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Upsert each micro-batch of the API topic into a copy of the API collection."""
    return _run_upsert_stream(Store(spark, out_dir), data_dir, API, batches)


def stream_metrics_snapshot(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Keep the metrics snapshot up to date while loading both topics into initially empty collections."""
    job = SnapshotStream(Store(spark, out_dir).below(LIVE_METRICS))
    _consume_topics(job, data_dir, batches)
    if not job.snapshot.exists():
        job.refresh()
    return flatten_snapshot(job.snapshot.read())


def stream_author_enrich(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Enrich incoming shop records with the author and publication year from the API collection."""
    job = AuthorEnrichment(
        Store(spark, out_dir).below("author_enrichment"),
        read_collection(spark, data_dir, API),
    )
    _consume_topics(job, data_dir, batches)
    return job.records.read()


def stream_topic_rates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Count messages, rejects and bytes per topic in one-hour windows that slide every 15 minutes."""
    job = TopicRates(Store(spark, out_dir).below("rates"))
    _consume_topics(job, data_dir, batches)
    return job.windows.read()


def stream_publish_bursts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Sessionize each topic's traffic into bursts, using the drain idle timeout as the session gap."""
    job = PublishBursts(Store(spark, out_dir).below("bursts"))
    _consume_topics(job, data_dir, batches)
    return job.bursts()


def stream_price_drop_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = BATCHES,
    below: float = ALERT_PRICE_RATIO,
) -> DataFrame:
    """Emit an alert for each incoming shop record priced at less than `below` times the book's last known price."""
    job = PriceDropAlerts(Store(spark, out_dir).below("alerts"), below)
    run_until_drained(
        job.writer(stream_input(spark, data_dir, SHOP.raw_table, batches))
    )
    return job.alerts.read()


def stream_scrape_pages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Extract shop records from incoming listing pages, joining each to its detail page from the following hour."""
    job = PageStream(Store(spark, out_dir).below("live_scrape"))
    pages = (
        stream_input(spark, data_dir, table, batches)
        for table in ("listing_pages", "detail_pages")
    )
    run_until_drained(job.writer(*pages))
    return job.records()


def _run_upsert_stream(
    store: Store, data_dir: str, feed: Feed, batches: int
) -> DataFrame:
    job = CollectionStream(upsert_stream_store(store, feed), feed)
    job.start_from(feed, read_collection(store.spark, data_dir, feed))
    _consume_topics(job, data_dir, batches)
    return job.with_origin(feed)


def _consume_topics(job: StreamingJob, data_dir: str, batches: int) -> None:
    run_until_drained(job.writer(stream_messages(job.store.spark, data_dir, batches)))
