"""Summary statistics and co-occurrence analysis for the API's free-form subjects."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    count,
    explode,
    min_by,
    posexplode,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from shelfspark.functions.books import known_category, valid_price, normalized_subjects
from shelfspark.functions.text import fingerprint
from shelfspark.operators.catalog import offer_by_title
from shelfspark.operators.frames import skew_join, materialize

MIN_SHARED_WORKS = 3
# Subject lists up to this size produce few enough pairs to count without repartitioning.
MAX_SHORT_LIST_SIZE = 16


def subject_profile(api: DataFrame, shop: DataFrame) -> DataFrame:
    """Return each subject's work count, number of works offered by the shop, average price and top category."""
    works = skew_join(
        api.select("title", "subjects"),
        offer_by_title(shop, ["price", "category"]),
        "title",
    )
    per_category = (
        works.withColumn("subject", explode(normalized_subjects()))
        .groupBy("subject", known_category().alias("category"))
        .agg(
            count("*").alias("works"),
            count("shop_docs").alias("offered"),
            F.sum(valid_price()).alias("price_sum"),
            count(valid_price()).alias("prices"),
        )
    )
    has_category = col("category").isNotNull()
    return per_category.groupBy("subject").agg(
        F.sum("works").alias("works"),
        F.sum("offered").alias("offered"),
        try_divide(F.sum("price_sum"), F.sum("prices")).alias("avg_price"),
        min_by("category", when(has_category, struct(-col("works"), "category"))).alias(
            "top_category"
        ),
        F.max(when(has_category, col("works")).otherwise(0)).alias(
            "top_category_works"
        ),
    )


def subject_pairs(api: DataFrame, min_works: int = MIN_SHARED_WORKS) -> DataFrame:
    """Return subject pairs that co-occur in at least `min_works` works, with their lift.

    Pairs are generated within each work's subject list rather than by a self-join, and identical lists are deduplicated
    and weighted. Long lists are first pruned of subjects below `min_works`, then split by the first subject of each
    pair and repartitioned to avoid skew.
    """
    subject_lists = api.groupBy(
        array_sort(normalized_subjects()).alias("subjects")
    ).agg(count("*").alias("weight"))
    subject_lists = materialize(subject_lists).filter(size("subjects") > 0)
    subject_counts = materialize(
        subject_lists.select(explode("subjects").alias("subject"), "weight")
        .groupBy("subject")
        .agg(F.sum("weight").alias("works"))
        .filter(col("works") >= min_works)
    )

    is_short = size("subjects") <= MAX_SHORT_LIST_SIZE
    long_lists = _filter_frequent_subjects(
        subject_lists.filter(~is_short), subject_counts
    )
    exploded = _explode_with_later_subjects(subject_lists.filter(is_short)).union(
        _explode_with_later_subjects(long_lists).repartition("subject_a", "later")
    )
    pairs = (
        exploded.select("subject_a", explode("later").alias("subject_b"), "weight")
        .groupBy("subject_a", "subject_b")
        .agg(F.sum("weight").alias("together"))
        .filter(col("together") >= min_works)
    )
    for side in "ab":
        pairs = skew_join(
            pairs,
            subject_counts.toDF(f"subject_{side}", f"works_{side}"),
            f"subject_{side}",
        )
    total_works = subject_lists.agg(F.sum("weight")).scalar().cast("double")
    lift = (
        col("together") * total_works / (col("works_a").cast("double") * col("works_b"))
    )
    return pairs.select(
        "subject_a", "subject_b", "together", "works_a", "works_b", lift.alias("lift")
    )


def _filter_frequent_subjects(
    subject_lists: DataFrame, subject_counts: DataFrame
) -> DataFrame:
    mentions = subject_lists.select(
        fingerprint("subjects").alias("list_id"),
        "weight",
        explode("subjects").alias("subject"),
    )
    frequent = skew_join(mentions, subject_counts, "subject", "left_semi")
    return frequent.groupBy("list_id", "weight").agg(
        sort_array(collect_list("subject")).alias("subjects")
    )


def _explode_with_later_subjects(subject_lists: DataFrame) -> DataFrame:
    """Explode each sorted list into one row per subject, with the subjects that follow it in `later`."""
    later_subjects = F.slice("subjects", col("index") + 2, size("subjects")).alias(
        "later"
    )
    return subject_lists.select(
        "*", posexplode("subjects").alias("index", "subject_a")
    ).select("subject_a", later_subjects, "weight")
