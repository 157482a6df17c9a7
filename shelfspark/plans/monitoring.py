"""Jobs that monitor input data quality."""

from pyspark.sql import DataFrame, SparkSession

from shelfspark.feeds import FEEDS
from shelfspark.operators import audits
from shelfspark.operators.frames import union_all
from shelfspark.sources.inputs import read_input
from shelfspark.sources.topics import read_messages

_REQUEST_TABLES = {
    "search": "search_responses",
    "listing": "listing_pages",
    "detail": "detail_pages",
}


def feed_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the missing and anomalous raw values that normalization would hide, per feed, date and field."""
    return union_all(
        audits.audit_feed_quality(read_input(spark, data_dir, feed.raw_table), feed)
        for feed in FEEDS
    )


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report message fields, their JSON types and when they first appeared, including fields normalization drops."""
    return audits.audit_schema_drift(read_messages(spark, data_dir))


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lost, redelivered and late messages per topic partition, as a check before a replay."""
    return audits.audit_offsets(read_messages(spark, data_dir))


def fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily volume and failure rate of search, listing and detail requests."""
    return audits.fetch_health(
        {
            kind: read_input(spark, data_dir, table)
            for kind, table in _REQUEST_TABLES.items()
        }
    )
