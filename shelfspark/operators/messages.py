"""Encode records as JSON messages and decode messages into normalized records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    from_json,
    get_json_object,
    length,
    lit,
    max_by,
    schema_of_variant,
    struct,
    when,
)

from shelfspark.feeds import API, FEEDS, SHOP, Feed
from shelfspark.functions import json_values
from shelfspark.functions.json_values import LooseValue
from shelfspark.functions.numbers import finite_or_null
from shelfspark.functions.text import default_then_trim, lower_case, trim_to_null
from shelfspark.functions.times import format_utc_timestamp
from shelfspark.operators.frames import evaluate_once, with_parsed_json
from shelfspark.operators.normalize import API_SOURCE, SHOP_SOURCE
from shelfspark.operators.upsert import document_key
from shelfspark.schemas import MESSAGE_COLUMNS, MESSAGE_ID_COLUMNS

# Values that may not round-trip through VARIANT: arrays and objects (keys get sorted) and whole numbers such as 1.0.
_NEEDS_RAW_JSON_PATTERN = r"^(-?[0-9]+$|[\[{])"


def json_safe_fields(feed: Feed) -> list[Column]:
    """Return the feed's columns, replacing NaN and infinite prices with null because JSON cannot represent them."""
    return [
        finite_or_null(field).alias(field) if field == "price" else col(field)
        for field in feed.fields
    ]


def encode_messages(
    records: DataFrame, feed: Feed, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Encode each record as a JSON message at its `msg_offset`, passing `extra_columns` through."""
    return records.select(
        lit(feed.topic).alias("topic"),
        lit(0).alias("msg_partition"),
        "msg_offset",
        lit(format_utc_timestamp()).cast("timestamp_ntz").alias("published_at"),
        json_values.encode_json(*json_safe_fields(feed)).alias("payload"),
        *extra_columns,
    )


def message_key() -> Column:
    """Return the upsert key of a decoded message, or null if the message is rejected or has no key."""
    keys = (
        when((col("topic") == feed.topic) & col("reason").isNull(), feed.key())
        for feed in FEEDS
    )
    return coalesce(*keys).alias("key")


def message_seq() -> Column:
    """Return the sort key that orders messages within a topic."""
    return struct("msg_offset", "msg_partition")


def filter_by_feeds(messages: DataFrame, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    return messages.filter(col("topic").isin([feed.topic for feed in feeds]))


def with_parsed_payload(messages: DataFrame, schema: str) -> DataFrame:
    return with_parsed_json(messages, json_values.decode_utf8(col("payload")), schema)


def decode_messages(messages: DataFrame, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Decode the feeds' messages and apply each topic's normalizer, in a single pass without Python UDFs.

    Adds the feeds' fields, `source`, and `reason`, which holds the rejection reason or null for an accepted message.
    Malformed payloads never fail the job.
    """
    fields = list(dict.fromkeys(field for feed in feeds for field in feed.fields))
    schema = f"STRUCT<{', '.join(f'{field}: VARIANT' for field in fields)}>"
    packed = {field: LooseValue.pack(col("parsed")[field]) for field in fields}
    values = {field: LooseValue.unpack(col(field)) for field in fields}

    # Each output column gets one expression per topic that defines it, which is null for messages from other topics.
    column_exprs: dict[str, list[Column]] = {"reason": [_payload_rejection_reason()]}
    for feed in feeds:
        for name, column in _NORMALIZERS[feed](values).items():
            column_exprs.setdefault(name, []).append(
                when(col("topic") == feed.topic, column)
            )
    parsed = with_parsed_payload(filter_by_feeds(messages, feeds), schema).withColumns(
        packed
    )
    decoded = parsed.select(
        *messages.columns,
        *(coalesce(*exprs).alias(name) for name, exprs in column_exprs.items()),
    )
    return evaluate_once(decoded, reason=col("reason"))


def get_accepted_records(decoded: DataFrame, feed: Feed) -> DataFrame:
    """Return the feed's accepted, normalized records with their partition and offset."""
    records = decoded.filter((col("topic") == feed.topic) & col("reason").isNull())
    return records.select("msg_partition", "msg_offset", *feed.fields, "source")


def get_rejected_messages(decoded: DataFrame) -> DataFrame:
    """Return the messages that cannot be normalized, with their rejection reason and raw payload."""
    return decoded.filter(col("reason").isNotNull()).select(
        *MESSAGE_ID_COLUMNS, "reason", "payload"
    )


def rejected_payload() -> Column:
    """Return the payload of rejected messages only, since accepted ones are fully described by their decoded fields."""
    return when(col("reason").isNotNull(), col("payload")).alias("payload")


def latest_message_per_key(
    messages: DataFrame, carry: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate both topics to the latest message per key, keeping the decoded columns in `carry`.

    Each keyless or rejected message forms its own group. Adds `first_seq`, the offset and partition of the key's first
    message, and `records`, the key's distinct message count.
    """
    decoded = decode_messages(
        filter_by_feeds(messages).select(*MESSAGE_COLUMNS).distinct()
    )
    return (
        decoded.groupBy(
            document_key(message_key(), message_seq()).alias("identity"), "topic"
        )
        .agg(
            F.min(message_seq()).alias("first_seq"),
            count("*").alias("records"),
            max_by(
                struct("msg_partition", "msg_offset", "reason", *carry), message_seq()
            ).alias("last"),
        )
        .select("topic", "first_seq", "records", "last.*")
    )


def to_documents(latest_messages: DataFrame, feed: Feed) -> DataFrame:
    """Build a feed's collection from `latest_message_per_key` output, with IDs ordered by each key's first message."""
    accepted = filter_by_feeds(latest_messages, [feed]).filter(col("reason").isNull())
    partition = col("first_seq.msg_partition")
    offset = col("first_seq.msg_offset")
    extent_agg = struct(
        F.min(offset).alias("offset"),
        F.min(partition).alias("partition"),
        (F.max(partition).cast("bigint") - F.min(partition) + 1).alias("partitions"),
    )
    extent = col("extent")
    doc_id = (
        (offset - extent["offset"]) * extent["partitions"]
        + partition
        - extent["partition"]
        + 1
    )
    # In a single-partition topic the offset is the sequence number, so a later load can recognize these records.
    is_single_partition = extent["partitions"] == 1
    return accepted.withColumn("extent", accepted.agg(extent_agg).scalar()).select(
        doc_id.alias("doc_id"),
        when(is_single_partition, offset).alias("first_seq"),
        when(is_single_partition, col("msg_offset")).alias("last_seq"),
        "topic",
        partition.alias("first_partition"),
        offset.alias("first_offset"),
        "records",
        *feed.fields,
    )


def _payload_rejection_reason() -> Column:
    payload = col("payload")
    parse_failure_reason = (
        when(payload.isNull() | (length(payload) == 0), "no_payload")
        .when(json_values.decode_utf8(payload).isNull(), "bad_encoding")
        .otherwise("bad_json")
    )
    return when(~col("is_json"), parse_failure_reason).when(
        col("parsed").isNull(), "not_object"
    )


def _normalize_api_message(values: dict[str, LooseValue]) -> dict[str, Column]:
    title, author, year, ol_id = (
        values[name] for name in ("title", "author", "year", "ol_id")
    )
    needs_raw_json = ~ol_id.quoted & ol_id.text.rlike(_NEEDS_RAW_JSON_PATTERN)
    return {
        "reason": when(title.is_not_text(), "bad_title")
        .when(author.is_not_text(), "bad_author")
        .when(~year.is_void() & year.as_integer().isNull(), "bad_year"),
        "title": trim_to_null(title.as_text()),
        "author": trim_to_null(author.as_text()),
        "year": when(~year.is_void(), year.as_integer()),
        "subjects": _parse_subjects(),
        "ol_id": when(needs_raw_json, _extract_raw_json("ol_id")).otherwise(ol_id.text),
        "source": lit(API_SOURCE),
    }


def _normalize_shop_message(values: dict[str, LooseValue]) -> dict[str, Column]:
    title, price, availability, rating, category = (
        values[name] for name in SHOP.fields
    )
    return {
        "reason": when(title.is_not_text(), "bad_title")
        .when(availability.is_not_text(), "bad_availability")
        .when(category.is_not_text(), "bad_category"),
        "title": trim_to_null(title.as_text()),
        "price": coalesce(finite_or_null(price.as_double()), lit(0.0)),
        "availability": default_then_trim(availability.as_text()),
        "rating": coalesce(rating.as_integer(), lit(0)),
        "category": lower_case(default_then_trim(category.as_text())),
        "source": lit(SHOP_SOURCE),
    }


def _parse_subjects() -> Column:
    """Parse the `subjects` field as an array of strings. Non-array values become an empty array."""
    subjects = col("parsed.subjects")
    variant_type = schema_of_variant(subjects)
    return (
        when(
            variant_type.isin("ARRAY<STRING>", "ARRAY<VOID>"),
            subjects.try_cast("array<string>"),
        )
        .when(
            variant_type.startswith("ARRAY"),
            from_json(_extract_raw_json("subjects"), "array<string>"),
        )
        .otherwise(array())
    )


def _extract_raw_json(field: str) -> Column:
    """Re-parse the payload to extract a field as compact JSON. Only needed for values of an unexpected type."""
    return get_json_object(col("payload").cast("string"), f"$.{field}")


_NORMALIZERS = {API: _normalize_api_message, SHOP: _normalize_shop_message}
