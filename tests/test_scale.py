"""Tests for the physical plan properties that let jobs scale to large inputs."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id, when, xxhash64

from shelfspark.cli import discover_jobs
from shelfspark.feeds import SHOP
from shelfspark.operators import history, messages, upsert
from shelfspark.operators.frames import skew_join
from shelfspark.operators.ordered import ROWS_PER_SLICE_SETTING
from shelfspark.session import session_settings
from shelfspark.sources.inputs import read_input
from tests.support import write_tables

ROW_COUNT = 300_000


@pytest.fixture
def as_if_large(spark):
    """Configure Spark to plan small tables as if they were large."""
    settings = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        ROWS_PER_SLICE_SETTING: "2000",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def skewed(spark, as_if_large):
    """Return skewed shop records: a third share one title and a third have a null title."""
    bucket = col("id") % 3
    return spark.range(ROW_COUNT, numPartitions=16).select(
        col("id").alias("seq"),
        lit("2026-06-01").cast("timestamp_ntz").alias("seen_at"),
        when(bucket == 0, "Untitled")
        .when(bucket == 1, (col("id") % 5000).cast("string"))
        .alias("title"),
        (col("id") + 1.0).alias("price"),
        lit("In stock").alias("availability"),
        lit(3).alias("rating"),
        lit("art").alias("category"),
    )


def get_max_partition_share(df: DataFrame) -> float:
    tagged_df = df.select(
        spark_partition_id().alias("task"), xxhash64("*").alias("all")
    )
    counts = [
        row["count"]
        for row in tagged_df.groupBy("task")
        .agg(count("*").alias("count"), F.max("all"))
        .collect()
    ]
    return max(counts) / sum(counts)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_skew_join_with_aggregated_table_splits_hot_and_null_keys(skewed):
    grouped_df = skewed.groupBy("title").agg(F.max("seq").alias("last"))
    assert get_max_partition_share(skewed.join(grouped_df, "title", "left")) > 0.3
    assert get_max_partition_share(skew_join(skewed, grouped_df, "title")) < 0.1


@pytest.mark.parametrize("operator", [history.price_changes, history.book_versions])
def test_hot_title_history_is_distributed_across_partitions(skewed, operator):
    result_df = operator(skewed)
    assert get_max_partition_share(result_df) < 0.1
    assert "from_json" not in get_executed_plan(
        result_df
    ), "the cuts must be a constant, not parsed for every row"


def add_document_metadata(df: DataFrame) -> DataFrame:
    null_seq = lit(None).cast("bigint")
    return df.withColumns(
        {"doc_id": col("seq"), "first_seq": null_seq, "last_seq": null_seq}
    )


def test_upsert_avoids_skew_from_hot_and_null_keys(skewed):
    assert (
        get_max_partition_share(
            upsert.join_changes(
                add_document_metadata(skewed), upsert.to_changes(skewed), SHOP
            )
        )
        < 0.05
    )


def test_staged_upsert_avoids_skew_from_hot_and_null_keys(spark, skewed):
    with session_settings(spark, {"spark.sql.files.minPartitionNum": "32"}):
        joined_df = upsert.join_changes(
            add_document_metadata(skewed), upsert.to_changes(skewed), SHOP, staged=True
        )
        assert get_max_partition_share(joined_df) < 0.05


def test_small_staged_batch_is_applied_without_shuffling_documents(spark, skewed):
    batch_df = upsert.to_changes(skewed.where("seq < 30").withColumn("rating", lit(5)))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1m"}):
        joined_df = upsert.join_changes(
            add_document_metadata(skewed), batch_df, SHOP, staged=True
        )
        assert "hashpartitioning" not in get_executed_plan(joined_df)
        assert tuple(joined_df.agg(*upsert.load_count_aggregates()).first()) == (
            30,
            11,
            11,
            10,
            21,
            ROW_COUNT + 10,
        )


def test_origin_lookup_distributes_stored_documents_across_partitions(spark, tmp_path):
    stored = [dict(doc_id=n, title=f"Book {n}") for n in range(2000)]
    data_dir = write_tables(tmp_path, stored_api=stored, stored_scraped=stored)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, settings):
        assert (
            get_max_partition_share(
                discover_jobs()["daily_run_next_day"](spark, data_dir)
            )
            < 0.2
        )


@pytest.mark.parametrize(
    "name",
    [
        "catalog_search",
        "category_price_index",
        "category_rating_cube",
        "feed_quality_profile",
        "message_schema_drift",
        "normalize_scraped_feed",
        "saved_search_results",
        "search_subject_yield",
        "stockout_spells",
        "subject_profile",
        "upsert_counts",
    ],
)
def test_plan_has_no_python_udfs_nested_loop_joins_or_forced_broadcasts(
    spark, tiny_dir, as_if_large, name
):
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|Broadcast",
        get_executed_plan(discover_jobs()[name](spark, tiny_dir)),
    )


def test_filters_do_not_reparse_json_payload(spark, tiny_dir):
    records_df = messages.get_accepted_records(
        messages.decode_messages(read_input(spark, tiny_dir, "topic_messages")), SHOP
    )
    filters = [
        line
        for line in get_executed_plan(records_df.where("price > 5")).splitlines()
        if re.search(r"[-)] Filter", line)
    ]
    assert filters and not any("parseJson" in line for line in filters)


def test_scans_use_predicate_pushdown_and_column_pruning(spark, tiny_dir):
    assert "EqualTo(category,poetry)" in get_executed_plan(
        discover_jobs()["catalog_search"](spark, tiny_dir, category="poetry")
    )
    assert "LessThanOrEqual(seen_at" in get_executed_plan(
        discover_jobs()["catalog_as_of"](spark, tiny_dir)
    )
    assert "ReadSchema: struct<rating:int>" in get_executed_plan(
        discover_jobs()["rating_shares"](spark, tiny_dir)
    )
    assert "payload" not in get_executed_plan(
        discover_jobs()["topic_offset_audit"](spark, tiny_dir)
    )


def test_top_n_limits_are_applied_before_shuffle(spark, tiny_dir):
    assert "TakeOrderedAndProject" in get_executed_plan(
        discover_jobs()["top_chart_series"](spark, tiny_dir)
    )
    for name in ("top_books_per_category", "cheapest_offers"):
        assert re.search(
            r"WindowGroupLimit .* Partial",
            get_executed_plan(discover_jobs()[name](spark, tiny_dir)),
        )


@pytest.mark.parametrize("name", ["similar_works", "fuzzy_author_lookup"])
def test_exploded_keys_are_not_broadcast_even_when_source_is_small(
    spark, tiny_dir, name
):
    joins = re.findall(
        r"(\w+Join) \[[^]]*high#",
        get_executed_plan(discover_jobs()[name](spark, tiny_dir)),
    )
    assert set(joins) == {"SortMergeJoin"}
