"""Jobs that load and maintain the API and shop collections.

A job that modifies a collection starts from the copy in `out_dir` if it exists, otherwise from the one in `data_dir`,
which is never modified. The previous version stays readable until the new one is fully written.

A load rejects a feed whose `seq` values overlap the range already loaded, unless the records are only a replay. Set
`old_seq` to 'restart' if the feed's sequence was reset, or to 'late' for late-arriving records.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from shelfspark.feeds import ALL_FIELDS, API, FEEDS, SHOP, Feed
from shelfspark.operators import messages, upkeep, upsert
from shelfspark.operators.frames import cached, union_all
from shelfspark.operators.metrics import build_snapshot
from shelfspark.operators.serial_upsert import serial_upsert
from shelfspark.session import run_concurrently
from shelfspark.sources.collections import (
    collection_table,
    read_current_collection,
    load_collection,
    read_collection,
)
from shelfspark.sources.document_store import (
    SNAPSHOT_COLLECTION,
    DocumentStore,
    open_document_store,
)
from shelfspark.sources.endpoints import Endpoint
from shelfspark.sources.inputs import read_input, read_records
from shelfspark.sources.tables import Store
from shelfspark.sources.topics import read_messages, stream_endpoint, stream_messages
from shelfspark.streaming.drain import MessageRouter
from shelfspark.streaming.runner import run_until_drained


def load_api_collection(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    old_seq: str = "refuse",
) -> DataFrame:
    """Upsert the API feed by work id, falling back to title and author, and return the updated collection."""
    return _load(Store(spark, out_dir), data_dir, API, API.fields, old_seq)


def load_scraped_collection(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    old_seq: str = "refuse",
) -> DataFrame:
    """Upsert the shop feed by title, keeping the latest record per title, and return the updated collection."""
    return _load(Store(spark, out_dir), data_dir, SHOP, SHOP.fields, old_seq)


def partial_field_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    fields: Sequence[str] = ("price",),
    old_seq: str = "refuse",
) -> DataFrame:
    """Upsert only the given `fields` from the shop feed, leaving other stored values unchanged."""
    return _load(
        Store(spark, out_dir),
        data_dir,
        SHOP,
        list(dict.fromkeys(["title", *fields])),
        old_seq,
    )


def load_api_serial_matching(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the API feed with row-by-row semantics: a record without an id may overwrite a document that has one."""
    store = Store(spark, out_dir)
    documents = read_current_collection(store, data_dir, API)
    records = read_records(spark, data_dir, API)
    max_doc_id = documents.agg(F.max("doc_id")).first()[0]
    upserted = upsert.with_new_ids(
        serial_upsert(documents, records), upsert.to_changes(records), max_doc_id
    )
    return upsert.with_origin(
        collection_table(store, API).replace(upserted).read(), API.fields
    )


def sync_document_store(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    topic_format: str = "parquet",
    topic_options: Sequence[str] = (),
    store_format: str = "parquet",
    store_options: Sequence[str] = (),
    replays: int = 0,
) -> DataFrame:
    """Sync both topics to a shared document store, overwrite its snapshot, and return its contents.

    Each endpoint is configured with a format and its name=value options: files (path=FOLDER), Kafka or MongoDB. By
    default, messages are read from `data_dir` and the store is `documents` under `out_dir`. Checkpoints and rejected
    messages are also kept in `out_dir`. After new messages are applied, the full history is replayed `replays` times.
    Replaying reverts external edits and is otherwise a no-op.
    """
    output = Store(spark, out_dir)
    source = Endpoint.parse(topic_format, topic_options, data_dir)
    store = open_document_store(
        spark,
        Endpoint.parse(store_format, store_options, f"{output.path}/documents"),
        data_dir,
    )
    router = MessageRouter(output.below(f"sync/{source.digest(output.path)}"))
    stream = (
        stream_endpoint(spark, source)
        if topic_options
        else stream_messages(spark, data_dir)
    )
    run_until_drained(router.writer(stream))

    for first_batch in (router.loaded_batches(), *[0] * replays):
        records = {feed: router.records(feed, first_batch) for feed in FEEDS}
        counts = run_concurrently(
            spark, lambda load_args: store.load(*load_args), records.items()
        )
        store.replace_snapshot(build_snapshot(*map(store.read, FEEDS)))
        router.mark_loaded(router.batches())
        output.report(
            "sync_document_store",
            dict(zip((feed.collection for feed in FEEDS), counts)),
        )
    return _read_store_contents(store)


def upsert_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run both loads and count the documents each would match, modify and insert."""
    return union_all(
        _join_feed_changes(spark, data_dir, feed).agg(
            lit(feed.collection).alias("collection"), *upsert.load_count_aggregates()
        )
        for feed in FEEDS
    )


def upsert_change_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a change feed of the shop load's inserts and updates, with old and new values, for downstream consumers."""
    return Store(spark, out_dir).save(
        "shop_changes",
        upsert.build_change_feed(_join_feed_changes(spark, data_dir, SHOP), ["title"]),
    )


def rebuild_from_topics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild both collections from scratch by replaying all retained messages."""
    retained = read_messages(spark, data_dir)
    with cached(
        messages.latest_message_per_key(
            retained, carry=[*ALL_FIELDS, messages.rejected_payload()]
        )
    ) as latest:
        tables = {
            feed.collection: messages.to_documents(latest, feed) for feed in FEEDS
        }
        saved = Store(spark, out_dir).save_all(
            {**tables, "rejected_messages": messages.get_rejected_messages(latest)}
        )
    return union_all(saved[name] for name in tables).drop(
        "doc_id", "first_seq", "last_seq"
    )


def shadowed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that duplicate an earlier document's key. Loads never update them, but all metrics count them."""
    return union_all(
        upkeep.find_shadowed_duplicates(read_collection(spark, data_dir, feed), feed)
        for feed in FEEDS
    )


def api_id_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer missing API work ids from documents with the same title and author, where the match is unambiguous."""
    return upkeep.find_work_id_candidates(read_collection(spark, data_dir, API))


def retire_unseen_books(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    hours: int = upkeep.RETIRE_AFTER_HOURS,
) -> DataFrame:
    """Archive books not seen in the shop for `hours`, and report whether each document was kept or archived."""
    store = Store(spark, out_dir)
    schema = f"{SHOP.collection_schema}, last_seen_at TIMESTAMP_NTZ"
    collection = store.table(SHOP.collection, schema)
    archive = store.table("retired_books", schema)
    records = read_records(spark, data_dir, SHOP)
    with cached(
        upkeep.with_last_seen(
            read_current_collection(store, data_dir, SHOP), records, hours
        )
    ) as documents:
        # Append to the archive first, skipping already archived documents, so a failure between writes loses no data.
        retired = documents.filter("retired").drop("retired")
        archive.append(upkeep.exclude_documents(retired, archive.read()))
        collection.replace(documents.filter(~col("retired")).drop("retired"))
    return union_all(
        table.read().select(
            "doc_id", "title", "last_seen_at", lit(outcome).alias("outcome")
        )
        for outcome, table in (("kept", collection), ("archived", archive))
    )


def export_collections(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export both collections as JSON Lines without internal ids, overwriting any prior export, and read them back."""
    store = Store(spark, out_dir).below("export")

    def export_collection(feed: Feed) -> DataFrame:
        documents = read_collection(spark, data_dir, feed).select(
            *messages.json_safe_fields(feed)
        )
        export_table = store.published(
            feed.collection, feed.record_schema, "json"
        ).replace(documents)
        return export_table.read().select(lit(feed.collection).alias("collection"), "*")

    return union_all(run_concurrently(spark, export_collection, FEEDS))


def _read_store_contents(store: DocumentStore) -> DataFrame:
    """Return all books plus one row of snapshot KPIs. `kept_id` is set only for books not inserted by a message."""
    kept_id = when(col("first_seq").isNull(), col("doc_id")).alias("kept_id")
    books = (
        store.read(f).select(
            lit(f.collection).alias("collection"), "doc_id", kept_id, *f.fields
        )
        for f in FEEDS
    )
    snapshot_kpis = store.read_snapshot().select(
        lit(SNAPSHOT_COLLECTION).alias("collection"),
        col("totals.books_api").alias("api_books"),
        col("totals.books_scraped").alias("scraped_books"),
        "price_stats.avg_price",
        "price_stats.max_price",
    )
    return union_all([*books, snapshot_kpis])


def _load(
    store: Store, data_dir: str, feed: Feed, fields: Sequence[str], old_seq: str
) -> DataFrame:
    records = feed.normalize(
        read_input(store.spark, data_dir, feed.raw_table).select("seq", *fields)
    )
    documents = read_current_collection(store, data_dir, feed)
    store.report(
        f"load_{feed.name}", load_collection(store, feed, documents, records, old_seq)
    )
    return upsert.with_origin(collection_table(store, feed).read(), feed.fields)


def _join_feed_changes(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    changes = upsert.to_changes(read_records(spark, data_dir, feed))
    return upsert.join_changes(read_collection(spark, data_dir, feed), changes, feed)
