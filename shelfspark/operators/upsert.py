"""Upsert records into a keyed collection. A key's latest record sets its values, and its first sets its position.

Each document tracks the record that inserted it (`first_seq`) and the record that last wrote it (`last_seq`). This
makes loads idempotent and independent of batch boundaries and batch order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    greatest,
    least,
    lit,
    max_by,
    struct,
    when,
    xxhash64,
)

from shelfspark.feeds import Feed
from shelfspark.operators.frames import materialize, union_all
from shelfspark.operators.ordered import SortKeyEncoder


def to_changes(records: DataFrame) -> DataFrame:
    """Convert records to changes by setting `first_seq` and `last_seq` to `seq`, which can be any sortable type."""
    return records.withColumns({"first_seq": col("seq"), "last_seq": col("seq")})


def document_key(key: Column, fallback_seq: Column) -> Column:
    """Build a document's merge key from `key`, falling back to the record's sequence number if it is null."""
    return coalesce(
        concat(key, lit("k")), concat(fallback_seq.cast("string"), lit("s"))
    )


def latest_change_per_key(changes: DataFrame, feed: Feed) -> DataFrame:
    """Deduplicate changes by `identity`, keeping the latest field values and a count of the merged `records`.

    Uses an aggregation instead of a window, so a hot key is reduced to one row per task before the shuffle.
    """
    fields = [field for field in feed.fields if field in changes.columns]
    return (
        changes.groupBy(document_key(feed.key(), col("first_seq")).alias("identity"))
        .agg(
            F.min("first_seq").alias("first_seq"),
            F.max("last_seq").alias("last_seq"),
            count("*").alias("records"),
            max_by(struct(*fields), "last_seq").alias("last"),
        )
        .select("identity", "first_seq", "last_seq", "records", "last.*")
    )


def join_changes(
    documents: DataFrame,
    changes: DataFrame,
    feed: Feed,
    passthrough_columns: Sequence[str] = (),
    staged: bool = False,
) -> DataFrame:
    """Return one row per resulting document, with its fields `before` (null for inserts) and `after` the upsert.

    Each change targets the document with the lowest `doc_id` for its key. Fields present in the change are overwritten,
    even with nulls, and the rest are preserved. `records` is null for documents with no incoming record, and `doc_id`
    is null for inserts. `is_news` flags changes that are not a replay of the document's current version. Document
    columns listed in `passthrough_columns` are preserved in the `others` struct.

    If `staged` is set, the changes are matched eagerly and materialized to shared storage. Spark then has accurate size
    statistics and can broadcast a small batch, so only the collection's keys are shuffled, not its full rows.
    """
    targets = (
        documents.select(
            document_key(feed.key(), col("first_seq")).alias("identity"), "doc_id"
        )
        .groupBy("identity")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    latest = latest_change_per_key(changes, feed)
    # Join on doc_id to avoid skew from hot keys. Inserts all have a null doc_id, so `scatter` salts them.
    incoming = latest.join(targets, "identity", "left").select(
        "doc_id",
        when(col("doc_id").isNull(), xxhash64("identity"))
        .otherwise(xxhash64("doc_id"))
        .alias("scatter"),
        struct(*latest.drop("identity").columns).alias("new"),
    )
    stored_columns = {"before": struct(*feed.fields)} | (
        {"others": struct(*passthrough_columns)} if passthrough_columns else {}
    )
    stored = documents.withColumns(stored_columns).select(
        "doc_id",
        xxhash64("doc_id").alias("scatter"),
        "first_seq",
        "last_seq",
        *stored_columns,
    )

    if staged:
        incoming = materialize(incoming.drop("scatter"))
        is_matched = col("doc_id").isNotNull()
        joined = union_all(
            [
                stored.join(incoming.filter(is_matched), "doc_id", "left"),
                incoming.filter(~is_matched),
            ]
        )
    else:
        joined = stored.join(incoming, ["scatter", "doc_id"], "full")

    should_apply = col("new").isNotNull() & (
        col("last_seq").isNull() | (col("new.last_seq") >= col("last_seq"))
    )
    was_inserted = col("before").isNull() | col("first_seq").isNotNull()

    def merge_field(field: str) -> Column:
        old_value = col("before")[field]
        return (
            when(should_apply, col("new")[field]).otherwise(old_value)
            if field in latest.columns
            else old_value
        ).alias(field)

    merged_fields = struct(*map(merge_field, feed.fields))
    is_replay = col("new.last_seq").eqNullSafe(
        col("last_seq")
    ) & merged_fields.eqNullSafe(col("before"))
    return joined.select(
        "doc_id",
        when(was_inserted, least("first_seq", "new.first_seq")).alias("first_seq"),
        greatest("last_seq", "new.last_seq").alias("last_seq"),
        "new.records",
        *stored_columns,
        merged_fields.alias("after"),
        (col("new").isNotNull() & ~is_replay).alias("is_news"),
    )


def to_merged_collection(joined: DataFrame) -> DataFrame:
    """Flatten the output of `join_changes` into the updated collection."""
    fields = (f"{name}.*" for name in ("after", "others") if name in joined.columns)
    return joined.select("doc_id", "first_seq", "last_seq", *fields)


def fold(feed: Feed, rows: DataFrame) -> DataFrame:
    """Merge a mix of stored documents and changes (rows with a null `doc_id`) into one collection.

    A document inserted by a change has a unique key, so it can be treated as another change.
    """
    is_stored = col("doc_id").isNotNull()
    return to_merged_collection(
        join_changes(rows.filter(is_stored), rows.filter(~is_stored), feed)
    )


def with_new_ids(
    collection: DataFrame,
    changes: DataFrame,
    max_id: int | None,
    order_by: Sequence[str] = ("first_seq",),
) -> DataFrame:
    """Assign ids above `max_id` to the documents inserted by `changes`, ordered by their first record."""
    encoder = SortKeyEncoder(changes, order_by)
    start_id = (max_id or 0) + 1
    is_new = col("doc_id").isNull()
    if not encoder.needs_sort:
        return collection.withColumn(
            "doc_id", coalesce("doc_id", encoder.number() + start_id)
        )
    collection = materialize(collection)
    return collection.filter(~is_new).unionByName(
        encoder.add(collection.filter(is_new), "doc_id", start_id)
    )


def with_message_ids(collection: DataFrame) -> DataFrame:
    """Assign ids to new documents in a collection whose `first_seq` holds a message offset and partition."""
    max_id = collection.agg(F.max("doc_id")).first()[0]
    order_by = ["first_seq.msg_offset", "first_seq.msg_partition"]
    return with_new_ids(
        collection, collection.filter(col("doc_id").isNull()), max_id, order_by
    )


def with_origin(collection: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Identify each document by its origin: 'stored' with its `doc_id`, or 'feed' with its `first_seq`."""
    return collection.select(
        when(col("first_seq").isNull(), "stored").otherwise("feed").alias("origin"),
        coalesce("first_seq", "doc_id").alias("origin_id"),
        *fields,
    )


def load_count_aggregates() -> list[Column]:
    """Return load metrics to aggregate over `join_changes` output. A document counts once however many records match."""
    return [
        coalesce(F.sum("records"), lit(0)).alias("records"),
        count_if(~_is_inserted() & col("records").isNotNull()).alias("matched"),
        count_if(_is_modified()).alias("modified"),
        count_if(_is_inserted()).alias("inserted"),
        count_if(is_affected()).alias("affected"),
        count("*").alias("documents"),
    ]


def build_change_feed(joined: DataFrame, key_fields: Sequence[str]) -> DataFrame:
    """Return one row per inserted or modified document, with the old and new value of each non-key field."""
    value_fields = [
        field
        for field in joined.schema["after"].dataType.names
        if field not in key_fields
    ]
    return joined.filter(is_affected()).select(
        when(_is_inserted(), "insert").otherwise("update").alias("change_type"),
        coalesce("doc_id", "first_seq").alias("origin_id"),
        *(f"after.{field}" for field in key_fields),
        *(
            col(side)[field].alias(f"{prefix}_{field}")
            for field in value_fields
            for prefix, side in (("old", "before"), ("new", "after"))
        ),
    )


def is_affected() -> Column:
    return _is_inserted() | _is_modified()


def _is_inserted() -> Column:
    return col("before").isNull()


def _is_modified() -> Column:
    return col("before").isNotNull() & ~col("before").eqNullSafe(col("after"))
