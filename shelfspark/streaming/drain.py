"""Consume the topics and split their messages into normalized records and rejects."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count_if, inline, lit, struct, when
from pyspark.sql.streaming import DataStreamWriter

from shelfspark import schemas
from shelfspark.feeds import FEEDS, Feed
from shelfspark.operators.messages import (
    decode_messages,
    filter_by_feeds,
    rejected_payload,
)
from shelfspark.sources import folders
from shelfspark.sources.tables import Store
from shelfspark.streaming.runner import foreach_deduplicated_batch

_REJECTED = "rejected"


class MessageRouter:
    """Applies each topic's normalizer and routes the messages to one directory per feed and one for rejects.

    The three directories are partitions of a single write, so each message is decoded once and each batch is committed
    atomically. Readers can skip earlier batches by passing a zero-based `first_batch`.
    """

    def __init__(self, store: Store, feeds: Sequence[Feed] = FEEDS):
        self.store, self.feeds = store, feeds
        self._table = store.table("drained")

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        return foreach_deduplicated_batch(
            filter_by_feeds(messages, self.feeds).drop("published_at"),
            self.store,
            self.apply,
        )

    def apply(self, messages: DataFrame, label: str) -> None:
        output = when(col("reason").isNull(), col("topic")).otherwise(_REJECTED)
        routed = decode_messages(messages, self.feeds).withColumns(
            {"output": output, "payload": rejected_payload()}
        )
        self._table.append(routed, label, partition_by=["output"])

    def batches(self) -> int:
        return len(self._table.current_parts())

    def loaded_batches(self) -> int:
        """Return the number of batches that the downstream consumer has marked as loaded."""
        return (self.store.last_report("loaded") or {"batches": 0})["batches"]

    def mark_loaded(self, num_batches: int) -> None:
        self.store.report("loaded", {"batches": num_batches})

    def records(self, feed: Feed, first_batch: int = 0) -> DataFrame:
        """Return the feed's normalized records written so far, with their topic partition and offset."""
        schema = (
            f"msg_partition INT, msg_offset BIGINT, {feed.record_schema}, source STRING"
        )
        return self._read([feed.topic], schema, first_batch)

    def rejects(self) -> DataFrame:
        return self._read([_REJECTED], schemas.REJECTED_MESSAGE_SCHEMA, 0)

    def counts(self, first_batch: int = 0) -> DataFrame:
        """Count the total, accepted, rejected and untitled messages per topic in the written output."""
        topics = [feed.topic for feed in self.feeds]
        written = self._read(
            [*topics, _REJECTED],
            "topic STRING, reason STRING, title STRING",
            first_batch,
        )

        def build_topic_counts(topic: str) -> Column:
            matches_topic = col("topic") == topic
            is_accepted = col("reason").isNull()
            return struct(
                lit(topic).alias("topic"),
                count_if(matches_topic).alias("messages"),
                count_if(matches_topic & is_accepted).alias("accepted"),
                count_if(matches_topic & ~is_accepted).alias("rejected"),
                count_if(matches_topic & is_accepted & col("title").isNull()).alias(
                    "untitled"
                ),
            )

        return written.agg(
            array(*map(build_topic_counts, topics)).alias("topics")
        ).select(inline("topics"))

    def _read(self, outputs: Sequence[str], schema: str, first_batch: int) -> DataFrame:
        spark = self.store.spark
        parts = self._table.current_parts()[first_batch:]
        paths = [f"{part}/output={output}" for part in parts for output in outputs]
        return spark.read.schema(schema).parquet(
            *(path for path in paths if folders.exists(spark, path))
        )
