"""Streaming upserts from the topics into the collections.

Keys never expire, so state lives in the collection itself rather than a state store. Each document tracks its first and
last message, so redelivered, replayed and out-of-order messages need no special handling.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.streaming import DataStreamWriter

from shelfspark import schemas
from shelfspark.feeds import Feed
from shelfspark.operators import upsert
from shelfspark.operators.messages import (
    get_accepted_records,
    decode_messages,
    message_seq,
    get_rejected_messages,
    rejected_payload,
)
from shelfspark.session import run_concurrently
from shelfspark.sources.collections import streamed_table
from shelfspark.sources.tables import Store
from shelfspark.streaming.runner import foreach_batch


class CollectionStream:
    """Upserts each feed's messages into its collection and writes rejected messages to a dead-letter table."""

    def __init__(self, store: Store, *feeds: Feed):
        self.store = store
        self._rejects = store.table(
            "rejected_messages", schemas.REJECTED_MESSAGE_SCHEMA
        )
        self._tables = {feed: streamed_table(store, feed) for feed in feeds}

    def start_from(self, feed: Feed, documents: DataFrame) -> "CollectionStream":
        """Seed the feed's collection with a copy of `documents`, unless it already exists."""
        if not self._tables[feed].exists():
            null_seq = lit(None).cast(schemas.MESSAGE_SEQ_SCHEMA)
            self._tables[feed].replace(
                documents.withColumns({"first_seq": null_seq, "last_seq": null_seq})
            )
        return self

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        decoded = decode_messages(messages, list(self._tables)).withColumn(
            "payload", rejected_payload()
        )
        return foreach_batch(decoded, self.store, self.apply)

    def apply(self, decoded: DataFrame, label: str) -> None:
        writes = [
            (table, _net_changes(decoded, feed)) for feed, table in self._tables.items()
        ]
        writes.append((self._rejects, get_rejected_messages(decoded)))
        run_concurrently(
            self.store.spark, lambda write: write[0].append(write[1], label), writes
        )

    def documents(self, feed: Feed) -> DataFrame:
        """Return the current collection. Inserted documents have no `doc_id`; `first_seq` identifies and orders them."""
        return self._tables[feed].read()

    def with_origin(self, feed: Feed) -> DataFrame:
        """Return documents identified by origin: 'stored' with their id, or 'topic' with their first message."""
        return self.documents(feed).select(
            when(col("doc_id").isNull(), "topic").otherwise("stored").alias("origin"),
            coalesce("first_seq.msg_partition", lit(-1)).alias("origin_partition"),
            coalesce("doc_id", "first_seq.msg_offset").alias("origin_id"),
            *feed.fields,
        )

    def rejects(self) -> DataFrame:
        return self._rejects.read().distinct()


def messages_to_changes(decoded: DataFrame, feed: Feed) -> DataFrame:
    """Convert a feed's accepted messages to change records for its collection."""
    records = get_accepted_records(decoded, feed).withColumn("seq", message_seq())
    return upsert.to_changes(records).select("first_seq", "last_seq", *feed.fields)


def _net_changes(decoded: DataFrame, feed: Feed) -> DataFrame:
    latest_changes = upsert.latest_change_per_key(
        messages_to_changes(decoded, feed), feed
    )
    return latest_changes.select(
        lit(None).cast("bigint").alias("doc_id"), "first_seq", "last_seq", *feed.fields
    )
