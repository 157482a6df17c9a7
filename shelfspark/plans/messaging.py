"""Jobs that normalize records, publish them to topics and consume them from topics."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, json_object_keys, size

from shelfspark.feeds import API, FEEDS, SHOP, Feed
from shelfspark.operators import messages, recovery
from shelfspark.operators.frames import (
    cached,
    materialize,
    ensure_min_partitions,
    union_all,
)
from shelfspark.operators.record_transform import (
    STOCK_LEVEL_SCHEMA,
    RecordFunction,
    read_stock_level,
    transform_records,
)
from shelfspark.schemas import MESSAGE_COLUMNS, MESSAGE_ID_COLUMNS
from shelfspark.session import run_concurrently
from shelfspark.sources.inputs import read_input, read_records
from shelfspark.sources.tables import Store, Table
from shelfspark.sources.topics import Topics, read_messages, stream_messages
from shelfspark.streaming.drain import MessageRouter
from shelfspark.streaming.runner import run_until_drained


def normalize_api_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize API records: trim title and author, fill missing values with defaults and add the source tag."""
    return read_records(spark, data_dir, API).drop("seen_at")


def normalize_scraped_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize shop records: trim text, fill in defaults, lowercase the category and add the source tag."""
    return read_records(spark, data_dir, SHOP).drop("seen_at")


def custom_record_transform(
    spark: SparkSession,
    data_dir: str,
    function: RecordFunction = read_stock_level,
    schema: str = STOCK_LEVEL_SCHEMA,
) -> DataFrame:
    """Apply a Python function to every raw shop record. Records that fail are kept, along with the error."""
    return transform_records(
        ensure_min_partitions(read_input(spark, data_dir, SHOP.raw_table)),
        function,
        schema,
        keep=["seq"],
    )


def publish_feeds(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Append both raw feeds to their topics as JSON and return the full contents of the topics.

    Offsets continue from the existing ones regardless of `seq`. Calls with the same `run_id` are idempotent.
    """
    store = Store(spark, out_dir)
    publish_id = run_id or uuid.uuid4().hex
    topics = Topics.within(store)
    records = {
        feed: ensure_min_partitions(read_input(spark, data_dir, feed.raw_table))
        for feed in FEEDS
    }
    published_counts = run_concurrently(
        spark,
        lambda feed: topics.publish(feed, records[feed], ["seq"], publish_id),
        FEEDS,
    )
    store.report(
        "publish_feeds",
        {feed.topic: count for feed, count in zip(FEEDS, published_counts)},
    )

    message = col("payload").cast("string")
    return topics.read(beside="seq BIGINT").select(
        "topic",
        "seq",
        message.alias("message"),
        from_json(message, "title STRING")["title"].alias("title"),
        size(json_object_keys(message)).alias("field_count"),
    )


def drain_topics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Drain both topics into normalized records and rejected messages, and return the written row counts.

    A new `out_dir` replays the topics from the beginning; an existing one resumes the previous run.
    """
    return _drain(spark, data_dir, out_dir, *FEEDS).counts()


def drain_api_topic(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Consume all available messages from the API topic and return the normalized records."""
    return _drain(spark, data_dir, out_dir, API).records(API)


def drain_scraped_topic(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Consume all available messages from the shop topic and return the normalized records."""
    return _drain(spark, data_dir, out_dir, SHOP).records(SHOP)


def rejected_messages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write messages that cannot be normalized to a quarantine table, with the rejection reason and raw payload."""
    decoded = messages.decode_messages(
        ensure_min_partitions(read_messages(spark, data_dir))
    )
    return Store(spark, out_dir).save(
        "rejected_messages", messages.get_rejected_messages(decoded).distinct()
    )


def recover_rejected_messages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Repair messages rejected only for their encoding or envelope, and republish those not yet superseded.

    They are published to the topics in `out_dir`, which are seeded from the data folder. Each one stores its original
    partition and offset alongside the payload, so later calls don't republish it. Unrecoverable messages are written
    to `quarantine`.
    """
    store = Store(spark, out_dir)
    topics = Topics.within(store)
    source_messages = read_messages(spark, data_dir)
    outcomes = materialize(
        recovery.recover_messages(ensure_min_partitions(source_messages))
    )
    store.save(
        "quarantine",
        messages.get_rejected_messages(outcomes.filter(col("outcome") == "rejected")),
    )

    def republish(feed: Feed) -> int:
        topic = topics.table(feed, "old_offset BIGINT, old_partition INT")
        origin_columns = ["old_offset", "old_partition"]
        if store.path != data_dir.rstrip("/") or not topic.exists():
            _copy_topic_once(messages.filter_by_feeds(source_messages, [feed]), topic)
        recovered = messages.filter_by_feeds(outcomes, [feed]).filter(
            col("outcome") == "republished"
        )
        records = recovered.select("msg_offset", "msg_partition", *feed.fields).toDF(
            *origin_columns, *feed.fields
        )
        return topics.publish(
            feed,
            records.join(topic.read(), origin_columns, "left_anti"),
            origin_columns,
            uuid.uuid4().hex,
        )

    store.report(
        "republished",
        dict(
            zip(
                (feed.topic for feed in FEEDS),
                run_concurrently(spark, republish, FEEDS),
            )
        ),
    )
    return outcomes.drop("payload")


def compact_topics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write compacted topics with only the latest message per book, for a cheaper replay with the same final state."""
    source_messages = read_messages(spark, data_dir)
    with cached(
        messages.latest_message_per_key(
            source_messages, carry=["published_at", "payload"]
        )
    ) as latest:
        compacted = latest.filter(col("reason").isNull()).select(
            *MESSAGE_COLUMNS, (col("records") - 1).alias("superseded")
        )
        tables = {
            f"{Topics.FOLDER}/{feed.topic}": messages.filter_by_feeds(compacted, [feed])
            for feed in FEEDS
        }
        saved = Store(spark, out_dir).save_all(
            {**tables, "rejected_messages": messages.get_rejected_messages(latest)}
        )
    return union_all(saved[name] for name in tables)


def _copy_topic_once(source_messages: DataFrame, topic: Table) -> None:
    """Copy a topic once. The copy assigns its own offsets, so later source messages cannot be appended to it."""
    if not topic.exists():
        topic.append(source_messages)
    elif not source_messages.join(
        topic.read().filter(col("old_offset").isNull()),
        list(MESSAGE_ID_COLUMNS),
        "left_anti",
    ).isEmpty():
        raise ValueError(
            f"{topic.path} lacks messages of the data folder; recover into a new folder, or in place"
        )


def _drain(
    spark: SparkSession, data_dir: str, out_dir: str | None, *feeds: Feed
) -> MessageRouter:
    router = MessageRouter(
        Store(spark, out_dir).below(
            "_".join(["drain", *(feed.name for feed in feeds)])
        ),
        feeds,
    )
    run_until_drained(router.writer(stream_messages(spark, data_dir)))
    return router
