"""Approximate aggregates over the full observation history, using fixed-size mergeable sketches."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    unix_date,
    xxhash64,
)

from shelfspark.functions.books import normalized_subjects
from shelfspark.functions.times import utc_date
from shelfspark.operators.frames import skew_join, materialize

PRICE_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The rank error of a quantile is at most about 1 / accuracy of the category's observation count.
QUANTILE_ACCURACY = 2000
# 2**14 registers give an 8 KB sketch with a standard error of 0.8 percent.
TITLE_SKETCH_BITS = 14
# Tracking this many subjects bounds the error of each count to 0.025 percent of all mentions.
TRACKED_SUBJECTS = 10_000
MIN_SUBJECT_SHARE = 0.0015


def estimate_price_quantiles(records: DataFrame) -> DataFrame:
    """Estimate median and tail prices per category from normalized shop records. Each estimate is an observed price."""
    estimates = percentile_approx(
        "price", list(PRICE_QUANTILES.values()), QUANTILE_ACCURACY
    )
    quantiles = (estimates[i].alias(name) for i, name in enumerate(PRICE_QUANTILES))
    return (
        records.filter(col("price") > 0)
        .groupBy("category")
        .agg(count("*").alias("observations"), *quantiles)
    )


def daily_title_sketches(records: DataFrame) -> DataFrame:
    """Build daily HyperLogLog title sketches from normalized shop records, with seq range, row count and checksum."""
    return records.groupBy(utc_date("seen_at").alias("seen_date")).agg(
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        *_checksum_aggregates(),
        hll_sketch_agg("title", TITLE_SKETCH_BITS).alias("titles"),
    )


def extend_sketches(stored: DataFrame, records: DataFrame) -> DataFrame:
    """Add a new batch's sketches to the stored ones. Late-arriving records count towards their observation date.

    A stored sketch is replaced if the batch has exactly the same records for its date and seq range, so replayed
    batches and reloads of an appended feed are not double-counted.
    """
    range_columns = ["seen_date", "first_seq", "last_seq"]
    dated_records = records.withColumn("seen_date", utc_date("seen_at"))
    overlapping = skew_join(
        dated_records, stored.select(range_columns).distinct(), "seen_date"
    ).filter("seq BETWEEN first_seq AND last_seq")
    checksums = overlapping.groupBy(range_columns).agg(*_checksum_aggregates())
    return stored.join(checksums, checksums.columns, "left_anti").unionByName(
        daily_title_sketches(records)
    )


def estimate_distinct_titles(sketches: DataFrame) -> DataFrame:
    """Estimate daily, rolling 7-day and cumulative distinct title counts using only the sketches."""
    aggregates = F.sum("records").alias("records"), hll_union_agg("titles").alias(
        "titles"
    )
    daily_sketches = sketches.groupBy("seen_date").agg(*aggregates)
    date_window = Window.orderBy(unix_date("seen_date"))
    frame_starts = {
        "titles_day": 0,
        "titles_week": -6,
        "titles_total": Window.unboundedPreceding,
    }
    estimates = (
        hll_sketch_estimate(
            hll_union_agg("titles").over(date_window.rangeBetween(start, 0))
        ).alias(name)
        for name, start in frame_starts.items()
    )
    return daily_sketches.select("seen_date", "records", *estimates)


def estimate_frequent_subjects(
    records: DataFrame, min_share: float = MIN_SUBJECT_SHARE
) -> DataFrame:
    """Return subjects estimated to make up at least `min_share` of all mentions, without shuffling the long tail.

    Each input partition builds a fixed-size top-k sketch, and the counts are then summed by subject in parallel. The
    combined error stays within the error bound of a single sketch over the full dataset.
    """
    mentions = records.select(
        spark_partition_id().alias("task"),
        explode(normalized_subjects()).alias("subject"),
    )
    top_subjects = call_function(
        "approx_top_k", col("subject"), lit(TRACKED_SUBJECTS), lit(TRACKED_SUBJECTS)
    )
    sketches = materialize(
        mentions.groupBy("task").agg(
            top_subjects.alias("leaders"), count("*").alias("mentions")
        )
    )
    return (
        sketches.select(inline("leaders").alias("subject", "count"))
        .groupBy("subject")
        .agg(F.sum("count").alias("estimate"))
        .withColumn("mentions", sketches.agg(F.sum("mentions")).scalar())
        .filter(col("estimate") >= min_share * col("mentions"))
    )


def _checksum_aggregates() -> list[Column]:
    return [
        count("*").alias("records"),
        bit_xor(xxhash64("seq", "seen_at", "title")).alias("checksum"),
    ]
