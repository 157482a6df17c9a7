"""Store tables for the two keyed book collections and the metrics snapshot."""

from functools import partial

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from shelfspark import schemas
from shelfspark.feeds import API, FEEDS, SHOP, Feed
from shelfspark.operators import upsert
from shelfspark.operators.ordered import SortKeyEncoder
from shelfspark.sources import folders
from shelfspark.sources.inputs import read_input
from shelfspark.sources.tables import FoldedTable, PublishedTable, Store, Table

LIVE_METRICS = "live_metrics"
# Policies for records whose seq is at or below the collection's high-water mark.
OLD_SEQ_CHOICES = ("refuse", "late", "restart")
# Staging writes the batch to avoid shuffling the collection, which pays off below roughly this ratio of row counts.
STAGING_THRESHOLD = 0.1


def collection_table(store: Store, feed: Feed) -> Table:
    return store.table(feed.collection, feed.collection_schema)


def upsert_stream_store(store: Store, feed: Feed) -> Store:
    """Return the store for a feed's streaming upsert, in a subfolder of the output folder."""
    return store.below(f"upsert_{feed.name}")


def streamed_table(store: Store, feed: Feed) -> FoldedTable:
    """Return the streaming collection table. Inserted documents have no `doc_id` and are identified by `first_seq`."""
    return store.folded_table(
        f"streamed_{feed.collection}", feed.streamed_schema, partial(upsert.fold, feed)
    )


def snapshot_table(store: Store) -> PublishedTable:
    """Return the single-row table holding the latest snapshot. It is empty until the first write."""
    return store.published("metrics_snapshot", schemas.SNAPSHOT_SCHEMA)


def read_collection(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read a collection, preferring batch output, then streaming output, then the input table of stored documents.

    Returns an empty collection if none of these exist but jobs have written the other collection to the folder.
    """
    store = Store(spark, data_dir)
    if table := _find_collection_table(store, feed):
        return (
            _to_batch_collection(table.read())
            if isinstance(table, FoldedTable)
            else table.read()
        )
    has_input = folders.exists(spark, f"{data_dir}/{feed.stored_table}.parquet")
    if not has_input and any(
        _find_collection_table(store, other_feed) for other_feed in FEEDS
    ):
        return collection_table(store, feed).read()
    return read_input(spark, data_dir, feed.stored_table)


def read_collections(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the API collection and the shop collection."""
    return read_collection(spark, data_dir, API), read_collection(spark, data_dir, SHOP)


def read_current_collection(store: Store, data_dir: str, feed: Feed) -> DataFrame:
    """Read the collection to update from the store, falling back to the data folder on the first run."""
    table = collection_table(store, feed)
    return (
        table.read() if table.exists() else read_collection(store.spark, data_dir, feed)
    )


def collection_extent(documents: DataFrame) -> Row:
    """Compute the maximum `doc_id`, the maximum `last_seq` and the number of `documents` in a single pass."""
    max_aggregates = (F.max(name).alias(name) for name in ("doc_id", "last_seq"))
    return documents.agg(*max_aggregates, count("*").alias("documents")).first()


def load_collection(
    store: Store,
    feed: Feed,
    documents: DataFrame,
    records: DataFrame,
    old_seq: str = "refuse",
    extent: Row | None = None,
    record_count: int | None = None,
) -> dict[str, int]:
    """Upsert normalized records into `documents` and save the result as the store's collection.

    Returns the `upsert.load_count_aggregates` metrics observed during the write. An existing collection is not
    rewritten if there are no records. See `apply_old_seq_policy` for `old_seq`.

    Pass `extent` (from `collection_extent`) or `record_count` if already known, to avoid an extra scan.
    """
    table = collection_table(store, feed)
    observation = Observation()
    max_id, max_seq, document_count = extent or collection_extent(documents)
    changes = upsert.to_changes(
        apply_old_seq_policy(documents, records, feed, max_seq, old_seq)
    )
    record_count = records.count() if record_count is None else record_count
    joined = upsert.join_changes(
        documents,
        changes,
        feed,
        staged=0 < record_count < STAGING_THRESHOLD * document_count,
    )
    if table.exists() and not record_count:
        return joined.limit(0).agg(*upsert.load_count_aggregates()).first().asDict() | {
            "documents": document_count
        }
    merged = upsert.to_merged_collection(
        joined.observe(observation, *upsert.load_count_aggregates())
    )
    table.replace(upsert.with_new_ids(merged, changes, max_id))
    return observation.get


def apply_old_seq_policy(
    documents: DataFrame,
    records: DataFrame,
    feed: Feed,
    max_seq: int | None,
    old_seq: str,
) -> DataFrame:
    """Validate or renumber records against `max_seq`, the highest seq already applied to the documents.

    Records at or below `max_seq` may be a replay, a late batch, or a feed whose sequence was reset, and the last two
    cannot be told apart from the data. The default, `refuse`, raises an error unless they only repeat what is already
    stored. `late` accepts them unchanged, and `restart` renumbers all records above `max_seq`.
    """
    if old_seq not in OLD_SEQ_CHOICES:
        raise ValueError(f"old_seq must be one of {', '.join(OLD_SEQ_CHOICES)}")
    if max_seq is None or old_seq == "late":
        return records
    if old_seq == "restart":
        return SortKeyEncoder(records, ["seq"]).add(records, "seq", max_seq + 1)
    old_changes = upsert.to_changes(records.filter(col("seq") <= max_seq))
    if (
        not old_changes.isEmpty()
        and not upsert.join_changes(documents, old_changes, feed)
        .filter("is_news")
        .isEmpty()
    ):
        raise ValueError(
            f"{feed.collection} has taken other records with seq up to {max_seq}; pass old_seq='restart' if this "
            "feed counts from the start again, or old_seq='late' if its records belong among the earlier ones"
        )
    return records


def _find_collection_table(store: Store, feed: Feed) -> Table | None:
    if (batch_table := collection_table(store, feed)).exists():
        return batch_table
    candidate_stores = (
        store,
        upsert_stream_store(store, feed),
        store.below(LIVE_METRICS),
    )
    return next(
        (
            table
            for candidate in candidate_stores
            if (table := streamed_table(candidate, feed)).exists()
        ),
        None,
    )


def _to_batch_collection(streamed_documents: DataFrame) -> DataFrame:
    null_seq = lit(None).cast("bigint")
    return upsert.with_message_ids(streamed_documents).withColumns(
        {"first_seq": null_seq, "last_seq": null_seq}
    )
