"""Message topics backed by files of any format or by Kafka."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct

from shelfspark import schemas
from shelfspark.feeds import FEEDS, Feed
from shelfspark.functions.json_values import encode_json
from shelfspark.functions.times import as_utc
from shelfspark.operators.frames import skew_join, union_all
from shelfspark.operators.messages import encode_messages, json_safe_fields
from shelfspark.operators.ordered import SortKeyEncoder
from shelfspark.sources.endpoints import Endpoint
from shelfspark.sources.inputs import (
    build_stream_reader,
    read_input,
    stream_files,
    stream_input,
)
from shelfspark.sources.tables import Store, Table

MAX_MESSAGES_PER_BATCH = 500_000_000
MAX_KAFKA_PARTITIONS = 2**16

# Wait for all replicas, retry three times, and batch messages for 10 ms before sending.
PRODUCER_OPTIONS = {"kafka.acks": "all", "kafka.retries": "3", "kafka.linger.ms": "10"}


class Topics:
    """File-backed topics in a dedicated store. Each is an append-only message table with a single partition."""

    FOLDER = "topics"

    def __init__(self, store: Store, file_format: str = "parquet"):
        self.store, self.file_format = store, file_format

    @classmethod
    def within(cls, store: Store) -> "Topics":
        """Open the topics at their default location in an output directory."""
        return cls(store.below(cls.FOLDER))

    def table(self, feed: Feed, beside: str = "") -> Table:
        """Return the feed's message table. `beside` is the DDL for extra columns that `publish` stored."""
        return self.store.table(
            feed.topic,
            ", ".join(filter(None, [schemas.MESSAGE_SCHEMA, beside])),
            self.file_format,
        )

    def exist(self) -> bool:
        return any(self.table(feed).exists() for feed in FEEDS)

    def publish(
        self,
        feed: Feed,
        records: DataFrame,
        order_by: Sequence[str],
        label: str,
        after_offset: int = -1,
    ) -> int:
        """Append one message per raw record, at most once per label, and return the message count for that label.

        Offsets follow the `order_by` columns, which are stored alongside the payload. They are greater than
        `after_offset` and all existing offsets.
        """
        table = self.table(feed)
        max_offset = (
            table.read().agg(F.max("msg_offset")).first()[0] if table.exists() else None
        )
        start_offset = (
            max(after_offset, after_offset if max_offset is None else max_offset) + 1
        )
        with_offsets = SortKeyEncoder(records, order_by).add(
            records, "msg_offset", start_offset
        )
        return (
            table.append(encode_messages(with_offsets, feed, order_by), label)
            .read_labelled(label)
            .count()
        )

    def read(self, beside: str = "") -> DataFrame:
        return union_all(self.table(feed, beside).read() for feed in FEEDS)

    def stream(self, num_batches: int = 1) -> DataFrame:
        """Stream both topics from the beginning. Partial output of a failed publish appears as redelivered messages."""
        path = f"{self.store.path}/{{{','.join(feed.topic for feed in FEEDS)}}}/*"
        return stream_files(
            self.store.spark,
            path,
            schemas.MESSAGE_SCHEMA,
            num_batches,
            self.file_format,
        )

    @staticmethod
    def seq() -> Column:
        """Return a message's sequence number within its topic."""
        return col("msg_offset")


class KafkaTopics:
    """Kafka-backed topics. Requires Spark's Kafka package, and the bootstrap servers in the endpoint options."""

    def __init__(self, spark: SparkSession, endpoint: Endpoint):
        self.spark, self.endpoint = spark, endpoint

    def publish(
        self,
        feed: Feed,
        records: DataFrame,
        order_by: Sequence[str],
        label: str,
        after_offset: int = -1,
    ) -> int:
        """Send raw records and return their count. The broker assigns the offsets, and `label` is ignored.

        This is not idempotent: a retry after a failure resends the records, which duplicates those without a key.
        """
        sent_count = 0
        for batch in build_kafka_batches(records, feed, order_by):
            observation = Observation()
            writer = batch.observe(
                observation, count("*").alias("messages")
            ).write.format(self.endpoint.format)
            writer.options(**PRODUCER_OPTIONS | self.endpoint.options).save(
                mode="append"
            )
            sent_count += observation.get["messages"]
        return sent_count

    def stream(self) -> DataFrame:
        """Stream both topics from their earliest offsets."""
        defaults = {
            "subscribe": ",".join(feed.topic for feed in FEEDS),
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": MAX_MESSAGES_PER_BATCH,
        }
        reader = self.spark.readStream.format(self.endpoint.format)
        return from_kafka(reader.options(**defaults | self.endpoint.options).load())

    @staticmethod
    def seq() -> Column:
        return col("msg_offset") * MAX_KAFKA_PARTITIONS + col("msg_partition")


def open_topics(spark: SparkSession, endpoint: Endpoint) -> Topics | KafkaTopics:
    return (
        Topics(Store(spark, endpoint.path), endpoint.format)
        if endpoint.path
        else KafkaTopics(spark, endpoint)
    )


def stream_endpoint(spark: SparkSession, endpoint: Endpoint) -> DataFrame:
    """Stream messages from Kafka, file-backed topics, or plain files matching `schemas.MESSAGE_SCHEMA`."""
    topics = open_topics(spark, endpoint)
    if endpoint.path and not topics.exist():
        return (
            build_stream_reader(spark, schemas.MESSAGE_SCHEMA)
            .format(endpoint.format)
            .options(**endpoint.options)
            .load()
        )
    return topics.stream()


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the messages published under `data_dir`, falling back to its input table of retained messages."""
    topics = Topics.within(Store(spark, data_dir))
    return (
        topics.read()
        if topics.exist()
        else read_input(spark, data_dir, "topic_messages")
    )


def stream_messages(
    spark: SparkSession, data_dir: str, num_batches: int = 1
) -> DataFrame:
    topics = Topics.within(Store(spark, data_dir))
    return (
        topics.stream(num_batches)
        if topics.exist()
        else stream_input(spark, data_dir, "topic_messages", num_batches)
    )


def from_kafka(df: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to `schemas.MESSAGE_SCHEMA`."""
    return df.select(
        "topic",
        col("partition").alias("msg_partition"),
        col("offset").alias("msg_offset"),
        as_utc(col("timestamp")).alias("published_at"),
        col("value").alias("payload"),
    )


def build_kafka_batches(
    records: DataFrame, feed: Feed, order_by: Sequence[str]
) -> list[DataFrame]:
    """Encode raw records as two batches for Spark's Kafka sink: superseded records first, then the rest.

    A book's messages share a key and hence a partition, where its latest record must arrive last. Two batches guarantee
    this without sending all records of a hot key through one task.
    """
    value = encode_json(*json_safe_fields(feed)).alias("value")
    encoded = records.select(struct(*order_by).alias("place"), value, *feed.fields)
    keyed = feed.normalize(encoded).select(
        lit(feed.topic).alias("topic"), feed.key().alias("key"), "value", "place"
    )
    joined = skew_join(
        keyed, keyed.groupBy("key").agg(F.max("place").alias("last")), "key"
    )
    is_superseded = coalesce(col("place") < col("last"), lit(False))
    return [
        joined.filter(condition).select("topic", "key", "value")
        for condition in (is_superseded, ~is_superseded)
    ]
