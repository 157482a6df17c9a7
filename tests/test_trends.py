"""Tests for incremental updates and reruns of history tables, and for the error bounds of approximate aggregates."""

from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import datetime

from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, floor, lit, rand

from shelfspark.operators import sketches
from shelfspark.plans import trends
from shelfspark.plans.sql import equivalent_sql
from tests.brute_force import group_rows, normalize_subjects
from tests.support import (
    assert_same_rows,
    collect_dicts,
    read_rows,
    query_rows,
    write_tables,
)


def query_shop_records(data_dir):
    return query_rows(data_dir, equivalent_sql("normalized_shop_records"))


def test_incremental_versions_with_late_records_match_full_rebuild(
    spark, tiny_dir, tmp_path
):
    records = sorted(
        read_rows(tiny_dir, "scraped_feed"), key=lambda record: record["seq"]
    )[:900]
    out_dir = str(tmp_path / "out")
    trends.book_versions(spark, write_tables(tmp_path, scraped_feed=records), out_dir)
    incremental_df = trends.book_versions(
        spark, tiny_dir, out_dir, after_seq=records[-1]["seq"]
    )
    assert_same_rows(
        incremental_df, query_rows(tiny_dir, equivalent_sql("book_versions"))
    )


def test_backfill_rerun_overwrites_matching_dates(spark, tiny_dir, tmp_path):
    out_dir = str(tmp_path / "out")
    trends.daily_metrics_backfill(
        spark,
        write_tables(tmp_path, scraped_feed=read_rows(tiny_dir, "scraped_feed")[:99]),
        out_dir,
    )
    rerun_df = trends.daily_metrics_backfill(spark, tiny_dir, out_dir)
    assert_same_rows(
        rerun_df, query_rows(tiny_dir, equivalent_sql("daily_metrics_backfill"))
    )


def test_price_quantiles_are_observed_prices_within_rank_tolerance(spark, data_dir):
    by_category = group_rows(
        [record for record in query_shop_records(data_dir) if record["price"] > 0],
        "category",
    )
    estimates = collect_dicts(trends.approx_price_quantiles(spark, data_dir))
    assert sorted((row["category"],) for row in estimates) == sorted(by_category)
    for row in estimates:
        prices = sorted(record["price"] for record in by_category[(row["category"],)])
        assert row["observations"] == len(prices)
        for column, quantile in sketches.PRICE_QUANTILES.items():
            min_rank = bisect_left(prices, row[column]) + 1
            max_rank = bisect_right(prices, row[column])
            tolerance = 0.005 * len(prices) + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(prices)
                <= max_rank + tolerance
            )


def test_distinct_title_estimates_are_within_five_percent(spark, data_dir):
    by_date = group_rows(
        [
            record | {"date": record["seen_at"].date()}
            for record in query_shop_records(data_dir)
        ],
        "date",
    )
    estimates = collect_dicts(trends.approx_distinct_titles(spark, data_dir))
    record_counts = {(row["seen_date"],): row["records"] for row in estimates}
    assert record_counts == {date: len(rows) for date, rows in by_date.items()}
    for row in estimates:
        for column, days in (
            ("titles_day", 1),
            ("titles_week", 7),
            ("titles_total", 9999),
        ):
            window_groups = [
                rows
                for (date,), rows in by_date.items()
                if 0 <= (row["seen_date"] - date).days < days
            ]
            exact_count = len(
                {record["title"] for rows in window_groups for record in rows} - {None}
            )
            assert abs(row[column] - exact_count) <= max(2, 0.05 * exact_count)


def test_multi_day_estimates_use_stored_sketches(spark, tiny_dir, empty_dir, tmp_path):
    initial_estimates = collect_dicts(
        trends.approx_distinct_titles(spark, tiny_dir, str(tmp_path))
    )
    assert_same_rows(
        trends.approx_distinct_titles(spark, empty_dir, str(tmp_path)),
        initial_estimates,
    )


def test_stored_daily_counts_include_late_rows_and_ignore_duplicates(spark, tmp_path):
    records = [
        dict(seq=seq, seen_at=datetime(2026, 6, 1), title=str(seq))
        for seq in range(101)
    ]
    for run_index, (batch, expected_count) in enumerate(
        [
            (records[:100], 100),
            (records[100:], 101),
            (records[100:], 101),
            (records, 101),
        ]
    ):
        data_dir = write_tables(tmp_path / str(run_index), scraped_feed=batch)
        (row,) = trends.approx_distinct_titles(
            spark, data_dir, f"{tmp_path}/out"
        ).collect()
        assert row[1:] == (expected_count,) * 4


def assert_frequency_estimates(estimates_df, exact_counts: Counter):
    total = exact_counts.total()
    estimates = {row.subject: row for row in estimates_df.collect()}
    assert all(
        subject in estimates
        for subject, count in exact_counts.items()
        if count >= 0.002 * total
    )
    for subject, row in estimates.items():
        assert row.mentions == total and exact_counts[subject] >= 0.001 * total
        assert abs(row.estimate - exact_counts[subject]) <= 0.001 * total


def test_frequent_subjects(spark, data_dir):
    exact_counts = Counter(
        subject
        for record in read_rows(data_dir, "api_feed")
        for subject in normalize_subjects(record)
    )
    assert_frequency_estimates(
        trends.approx_frequent_subjects(spark, data_dir), exact_counts
    )


def test_frequent_subjects_when_cardinality_far_exceeds_sketch_capacity(spark):
    subject = floor(F.pow(lit(10_000_000), rand(1))).cast("string")
    records_df = spark.range(400_000, numPartitions=7).select(
        array(subject).alias("subjects")
    )
    exact_counts = Counter(
        dict(records_df.groupBy(col("subjects")[0]).count().collect())
    )
    assert len(exact_counts) > 10 * sketches.TRACKED_SUBJECTS
    assert_frequency_estimates(
        sketches.estimate_frequent_subjects(records_df), exact_counts
    )
