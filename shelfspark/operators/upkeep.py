"""Collection maintenance for the stale books, duplicate keys and missing work ids that upserts leave behind."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, min_by, struct, when

from shelfspark.feeds import Feed
from shelfspark.functions.books import work_id
from shelfspark.operators.frames import skew_join

RETIRE_AFTER_HOURS = 168


def find_work_id_candidates(api: DataFrame) -> DataFrame:
    """Count candidate work ids by title and author for each API document missing one, and return the id if unique."""
    work_id_lookup = (
        api.select("title", "author", work_id().alias("work"))
        .dropna()
        .distinct()
        .groupBy("title", "author")
        .agg(count("*").alias("candidates"), F.min("work").alias("work"))
    )
    candidate_count = coalesce("candidates", lit(0))
    return skew_join(
        api.filter(work_id().isNull()), work_id_lookup, ["title", "author"]
    ).select(
        "doc_id",
        "title",
        "author",
        candidate_count.alias("candidates"),
        when(candidate_count == 0, "no_match")
        .when(candidate_count == 1, "filled")
        .otherwise("ambiguous")
        .alias("outcome"),
        when(candidate_count == 1, col("work")).alias("ol_id"),
    )


def find_shadowed_duplicates(documents: DataFrame, feed: Feed) -> DataFrame:
    """Find documents that duplicate the key of an earlier document.

    `live_doc_id` is the document that receives the key's updates, and `differs` flags duplicates whose fields differ
    from it.
    """
    keyed = documents.select(
        "doc_id", "title", feed.key().alias("key"), struct(*feed.fields).alias("fields")
    )
    duplicate_keys = (
        keyed.groupBy("key")
        .agg(
            F.min("doc_id").alias("live_doc_id"),
            min_by("fields", "doc_id").alias("live"),
            count("*").alias("copies"),
        )
        .filter(col("copies") > 1)
    )
    duplicates = skew_join(keyed, duplicate_keys, "key", "inner").filter(
        col("doc_id") > col("live_doc_id")
    )
    differs = ~col("fields").eqNullSafe(col("live"))
    return duplicates.select(
        lit(feed.collection).alias("collection"),
        "doc_id",
        "title",
        "live_doc_id",
        differs.alias("differs"),
    )


def with_last_seen(
    shop: DataFrame, records: DataFrame, retire_after_hours: int = RETIRE_AFTER_HOURS
) -> DataFrame:
    """Add `last_seen_at` for each document's title and a `retired` flag for stale documents.

    The cutoff is relative to the feed's latest event time, so a pause in scraping does not retire any documents.
    """
    last_seen = records.groupBy("title").agg(F.max("seen_at").alias("last_seen_at"))
    cutoff = records.agg(
        F.max("seen_at") - lit(timedelta(hours=retire_after_hours))
    ).scalar()
    is_retired = coalesce(col("last_seen_at") < cutoff, cutoff.isNotNull())
    return skew_join(shop, last_seen, "title").withColumn("retired", is_retired)


def exclude_documents(documents: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return documents not in `excluded`. Retired ids can be reused, so the join key also includes `first_seq`."""
    join_condition = (documents["doc_id"] == excluded["doc_id"]) & documents[
        "first_seq"
    ].eqNullSafe(excluded["first_seq"])
    return documents.join(excluded, join_condition, "left_anti")
