"""Data quality audits for load inputs: raw feeds, message topics and HTTP requests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    coalesce,
    col,
    count_if,
    explode,
    inline,
    lit,
    octet_length,
    size,
    struct,
    year,
)

from shelfspark.feeds import FEEDS, Feed
from shelfspark.functions import json_values
from shelfspark.functions.books import star_rating
from shelfspark.functions.fetches import fetch_succeeded
from shelfspark.functions.numbers import finite_or_null
from shelfspark.functions.text import UNKNOWN, trim_text
from shelfspark.functions.times import utc_date
from shelfspark.operators.frames import union_all
from shelfspark.operators.messages import with_parsed_payload
from shelfspark.operators.ordered import SlicedWindow, max_preceding
from shelfspark.schemas import MESSAGE_COLUMNS, MESSAGE_ID_COLUMNS


def audit_feed_quality(records: DataFrame, feed: Feed) -> DataFrame:
    """Count null, placeholder, suspect and clean values per date and field of a raw feed.

    All fields are counted in a single aggregation, and only the aggregated result is unpivoted.
    """

    def build_field_counts(field: str) -> Column:
        is_placeholder = _is_placeholder(field)
        is_suspect = _is_suspect(field)
        return struct(
            lit(field).alias("field"),
            F.count("*").alias("records"),
            count_if(col(field).isNull()).alias("null_values"),
            count_if(is_placeholder).alias("placeholders"),
            count_if(~is_placeholder & is_suspect).alias("suspect"),
        )

    field_counts = array(*map(build_field_counts, feed.fields)).alias("all")
    daily_counts = records.groupBy(utc_date("seen_at").alias("seen_date")).agg(
        field_counts
    )
    clean_count = (
        col("records") - col("null_values") - col("placeholders") - col("suspect")
    )
    return daily_counts.select(
        lit(feed.name).alias("feed"), "seen_date", inline("all")
    ).withColumn("clean", clean_count)


def audit_schema_drift(messages: DataFrame) -> DataFrame:
    """Report message counts and first and last seen times per topic, top-level field and JSON type.

    `known` indicates whether a normalizer reads the field.
    """
    parsed = with_parsed_payload(
        messages.select(*MESSAGE_COLUMNS).distinct(), "MAP<STRING, VARIANT>"
    )
    is_known = lit(False)
    for feed in FEEDS:
        is_known |= (col("topic") == feed.topic) & col("field").isin(feed.fields)
    return (
        parsed.select(
            "topic", "published_at", explode("parsed").alias("field", "value")
        )
        .groupBy(
            "topic", "field", json_values.json_type(col("value")).alias("json_type")
        )
        .agg(
            F.count("*").alias("messages"),
            F.min("published_at").alias("first_seen"),
            F.max("published_at").alias("last_seen"),
        )
        .withColumn("known", is_known)
    )


def audit_offsets(messages: DataFrame) -> DataFrame:
    """Report the offset range and the redelivered, missing and late message counts per topic partition."""
    partition_keys = ["topic", "msg_partition"]
    offset = col("msg_offset")
    deduplicated = messages.groupBy(*MESSAGE_ID_COLUMNS, "published_at").agg(
        F.count("*").alias("deliveries")
    )
    with_preceding = SlicedWindow(messages, partition_keys, ["msg_offset"]).scan(
        deduplicated,
        offset_before=max_preceding(offset),
        latest_before=max_preceding(col("published_at")),
    )
    gap_size = offset - col("offset_before") - 1
    return with_preceding.groupBy(*partition_keys).agg(
        F.count("*").alias("messages"),
        F.sum(col("deliveries") - 1).alias("redelivered"),
        F.min(offset).alias("first_offset"),
        F.max(offset).alias("last_offset"),
        coalesce(F.sum(gap_size), lit(0)).alias("missing"),
        count_if(gap_size > 0).alias("gaps"),
        count_if(col("published_at") < col("latest_before")).alias("late"),
    )


def fetch_health(fetches_by_kind: dict[str, DataFrame]) -> DataFrame:
    """Count request outcomes per kind and date. A 404 is not a failure, since every normal crawl ends with one."""
    requests = union_all(
        df.select(
            lit(kind).alias("kind"),
            utc_date("fetched_at").alias("fetch_date"),
            "status",
            "body",
        )
        for kind, df in fetches_by_kind.items()
    )
    status = col("status")
    failure_counts = {
        "client_errors": count_if(status.between(400, 499) & (status != 404)),
        "server_errors": count_if(status >= 500),
        "no_connection": count_if(status.isNull()),
    }
    return requests.groupBy("kind", "fetch_date").agg(
        F.count("*").alias("requests"),
        count_if(fetch_succeeded()).alias("ok"),
        count_if(status == 404).alias("not_found"),
        *(count.alias(name) for name, count in failure_counts.items()),
        (sum(failure_counts.values()) / F.count("*")).alias("failure_rate"),
        coalesce(F.sum(octet_length("body")), lit(0)).alias("body_bytes"),
    )


def _is_placeholder(field: str) -> Column:
    value = col(field)
    match field:
        case "price" | "rating" | "year":
            return value == 0
        case "subjects":
            return array_size(value) == 0
        case "availability" | "category":
            return (trim_text(value) == "") | (value == UNKNOWN)
        case _:
            return trim_text(value) == ""


def _is_suspect(field: str) -> Column:
    value = col(field)
    match field:
        case "price":
            return (value < 0) | finite_or_null(value).isNull()
        case "rating":
            return star_rating().isNull()
        case "year":
            return (value < 0) | (value > year("seen_at"))
        case "subjects":
            return size(array_distinct(array_compact(value))) < size(value)
        case _:
            return trim_text(value) != value
