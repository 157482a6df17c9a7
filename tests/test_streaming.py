"""Streaming results don't depend on batch boundaries, arrival order, redelivery or crashes."""

import json
import os
import random
import time
from datetime import datetime
from itertools import zip_longest

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shelfspark import schemas
from shelfspark.cli import discover_jobs
from shelfspark.feeds import API, SHOP
from shelfspark.operators.metrics import flatten_snapshot
from shelfspark.plans import dashboard, streams
from shelfspark.plans.sql import equivalent_sql
from shelfspark.session import session_settings, run_concurrently
from shelfspark.sources.collections import read_collection
from shelfspark.sources.inputs import stream_files
from shelfspark.sources.tables import MAX_PARTS_SETTING, Store
from shelfspark.streaming.alerts import PriceDropAlerts
from shelfspark.streaming.collections import CollectionStream
from shelfspark.streaming.drain import MessageRouter
from shelfspark.streaming.enrich import AuthorEnrichment
from shelfspark.streaming.runner import run_until_drained
from shelfspark.streaming.scrape import PageStream
from shelfspark.streaming.snapshot import SnapshotStream
from shelfspark.streaming.traffic import PublishBursts, TopicRates
from tests.brute_force import ExpectedResults, snapshot_rows, upsert
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    collect_dicts,
    create_df,
    read_rows,
    query_rows,
    collect_sorted_tuples,
    write_tables,
)

STREAMING_SOURCES = ("topic_messages", "scraped_feed", "listing_pages", "detail_pages")


@pytest.fixture
def store(spark, tmp_path):
    """A store with a low part limit, so that compaction is triggered mid-stream."""
    with session_settings(spark, {MAX_PARTS_SETTING: "3"}):
        yield Store(spark, str(tmp_path / "job"))


@pytest.fixture
def expected(awkward_dir):
    return ExpectedResults(awkward_dir)


@pytest.fixture
def shuffled(awkward_dir):
    def make_shuffled_batches(table: str) -> list[list[dict]]:
        rows = read_rows(awkward_dir, table)
        random.Random(5).shuffle(rows)
        return [rows[start::3] for start in range(3)]

    return make_shuffled_batches


@pytest.fixture
def messages(shuffled):
    """Topic messages in three shuffled batches, followed by a redelivery of the first batch."""
    batches = shuffled("topic_messages")
    return [*batches, batches[0]]


@pytest.fixture
def deliver(spark, tmp_path):
    """Run a job batch by batch, injecting one crash between the second batch's writes and its checkpoint commit."""

    def run_batches(job, **batches_by_table):
        input_dirs = {table: tmp_path / table for table in batches_by_table}
        for batch_index, batches in enumerate(
            zip_longest(*batches_by_table.values(), fillvalue=[])
        ):
            for (table, input_dir), batch in zip(input_dirs.items(), batches):
                input_dir.mkdir(exist_ok=True)
                pq.write_table(
                    create_arrow_table(schemas.INPUT_SCHEMAS[table], batch),
                    input_dir / f"{batch_index}.parquet",
                )
            sources = [
                stream_files(spark, str(input_dir), schemas.INPUT_SCHEMAS[table])
                for table, input_dir in input_dirs.items()
            ]
            if batch_index == 1:
                with pytest.MonkeyPatch.context() as patch, pytest.raises(
                    StreamingQueryException, match="crash"
                ):
                    patch.setattr(job, "apply", crash_after(job.apply))
                    run_until_drained(job.writer(*sources))
            run_until_drained(job.writer(*sources))
        return job

    return run_batches


def crash_after(func):
    def wrapper(*args):
        func(*args)
        raise RuntimeError("crash")

    return wrapper


def test_message_routing(store, deliver, messages, expected):
    router = deliver(MessageRouter(store), topic_messages=messages)
    assert_same_rows(router.records(API), expected.drain_api_topic())
    assert_same_rows(router.records(SHOP), expected.drain_scraped_topic())
    assert_same_rows(router.rejects(), expected.rejected_messages())


def test_upserts(spark, awkward_dir, store, deliver, messages, expected):
    job = CollectionStream(store, API, SHOP)
    for feed in (API, SHOP):
        job.start_from(feed, read_collection(spark, awkward_dir, feed))
    deliver(job, topic_messages=messages)
    assert_same_rows(job.with_origin(API), expected.stream_upsert_api())
    assert_same_rows(job.with_origin(SHOP), expected.stream_upsert_scraped())
    assert_same_rows(job.rejects(), expected.rejected_messages())


@pytest.mark.parametrize("reserve", [12, 1000])
def test_metrics_snapshot(store, deliver, messages, expected, reserve):
    job = deliver(SnapshotStream(store, reserve), topic_messages=messages)
    assert_same_rows(
        flatten_snapshot(job.snapshot.read()), expected.stream_metrics_snapshot()
    )


def test_snapshot_retracts_overwritten_values(store, deliver):
    def make_batch(first_offset, books):
        metadata = dict(
            topic=SHOP.topic, msg_partition=0, published_at=datetime(2026, 6, 1)
        )
        return [
            metadata | dict(msg_offset=n, payload=json.dumps(book).encode())
            for n, book in enumerate(books, first_offset)
        ]

    initial_books = [
        dict(title=str(n), price=100 - n, category="dear" if n < 15 else "cheap")
        for n in range(30)
    ]
    discounted_books = [
        book | dict(price=1, category="cheap") for book in initial_books[:15]
    ]
    job = deliver(
        SnapshotStream(store, reserve=12),
        topic_messages=[make_batch(0, initial_books), make_batch(30, discounted_books)],
    )
    (snapshot,) = collect_dicts(job.snapshot.read())
    assert snapshot["price_stats"] == dict(
        avg_price=39.5, max_price=85, min_price=1, count=30
    )
    assert snapshot["category_counts"] == {"cheap": 30}
    assert [book["price"] for book in snapshot["top_10_most_expensive"]] == list(
        range(85, 75, -1)
    )


def test_author_enrichment(spark, awkward_dir, store, deliver, messages, expected):
    job = deliver(
        AuthorEnrichment(store, read_collection(spark, awkward_dir, API)),
        topic_messages=messages,
    )
    assert_same_rows(job.records.read(), expected.stream_author_enrich())


def test_topic_rates(store, deliver, messages, expected):
    assert_same_rows(
        deliver(TopicRates(store), topic_messages=messages).windows.read(),
        expected.stream_topic_rates(),
    )


def test_publish_bursts(awkward_dir, store, deliver, messages):
    """Partial bursts are merged when the messages that fill the gaps between them arrive last."""
    rows = [row for batch in messages for row in batch]
    batches = [
        [row for row in rows if row["published_at"].second in seconds]
        for seconds in ([30, 59], [0, 45], [15, 0])
    ]
    job = deliver(PublishBursts(store), topic_messages=batches)
    assert_same_rows(
        job.bursts(), query_rows(awkward_dir, equivalent_sql("stream_publish_bursts"))
    )


def test_price_drop_alerts(awkward_dir, store, deliver):
    records = sorted(
        read_rows(awkward_dir, "scraped_feed"), key=lambda record: record["seq"]
    )
    job = deliver(
        PriceDropAlerts(store),
        scraped_feed=[records[start : start + 90] for start in range(0, 400, 90)],
    )
    assert_same_rows(
        job.alerts.read(),
        query_rows(awkward_dir, equivalent_sql("stream_price_drop_alerts")),
    )


def apply_price_batch(
    job: PriceDropAlerts, label: str, prices: list[tuple], seen_at=datetime(2026, 6, 1)
) -> None:
    schema = "title STRING, seq BIGINT, price DOUBLE, seen_at TIMESTAMP_NTZ"
    job.apply(
        create_df(job.store.spark, schema, [(*price, seen_at) for price in prices]),
        label,
    )


def test_large_late_price_batch_uses_one_shuffle_and_no_join(store, monkeypatch):
    job, plans = PriceDropAlerts(store), []
    apply_price_batch(
        job, "early", [("A", 1, 10.0), ("A", 5, 5.0), ("B", 2, 10.0), ("B", 4, 1.0)]
    )
    original_replace = job.alerts.replace

    def capture_plan_and_replace(df, label):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_replace(df, label)

    monkeypatch.setattr(job.alerts, "replace", capture_plan_and_replace)
    apply_price_batch(job, "late", [("A", 3, 5.0)])
    apply_price_batch(job, "next", [("A", 6, 1.0)])
    assert collect_sorted_tuples(job.alerts.read().select("seq")) == [(3,), (4,), (6,)]
    (plan,) = plans
    assert plan.count("Exchange") == 1 and "Join" not in plan


@pytest.mark.parametrize("steady_prices", [0, 100])
def test_late_prices_with_duplicates_and_nulls(store, steady_prices):
    job = PriceDropAlerts(store)
    early_prices = [("twice", 1, 10.0), ("twice", 9, 5.0)] * 2 + [
        ("other", 2, 10.0),
        ("other", 5, 1.0),
    ]
    early_prices += [("steady", 100 + n, 3.0) for n in range(steady_prices)]
    apply_price_batch(
        job, "early", [*early_prices, ("no seq", None, 10.0), ("within", 6, 1.0)]
    )
    apply_price_batch(job, "undated", [("undated", 10, 1.0)], seen_at=None)
    apply_price_batch(
        job,
        "late",
        [
            ("twice", 3, 20.0),
            ("within", 4, 2.0),
            ("no seq", 7, 1.0),
            ("undated", 8, 9.0),
        ],
    )
    assert collect_sorted_tuples(job.alerts.read().select("seq", "old_price")) == [
        (5, 10.0),
        (6, 2.0),
        (7, 10.0),
        (9, 20.0),
    ]


@pytest.mark.parametrize("late_side", ["listing_pages", "detail_pages"])
def test_joins_listing_and_detail_pages(store, deliver, shuffled, expected, late_side):
    batches = {table: shuffled(table) for table in ("listing_pages", "detail_pages")}
    batches[late_side].insert(0, [])
    assert_same_rows(
        deliver(PageStream(store), **batches).records(), expected.stream_scrape_pages()
    )


def test_long_running_query_processes_successive_batches(
    spark, store, messages, expected, tmp_path
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    job = TopicRates(store)
    query = (
        job.writer(stream_files(spark, str(input_dir), schemas.MESSAGE_SCHEMA))
        .trigger(processingTime="1 second")
        .start()
    )
    try:
        for batch_index, batch in enumerate(messages):
            pq.write_table(
                create_arrow_table(schemas.MESSAGE_SCHEMA, batch), tmp_path / "draft"
            )
            (tmp_path / "draft").rename(input_dir / f"{batch_index}.parquet")
            query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(job.windows.read(), expected.stream_topic_rates())


def test_all_jobs_ingest_new_files_regardless_of_mtime_without_copying(
    spark, awkward_dir, expected, tmp_path
):
    stored_tables = {
        feed.stored_table: expected.table(feed.stored_table) for feed in (API, SHOP)
    }
    data_dir = write_tables(tmp_path / "data", **stored_tables)
    out_dir = str(tmp_path / "out")
    job_names = [name for name in discover_jobs() if name.startswith("stream_")] + [
        "drain_topics"
    ]
    source_tables = {
        table: read_rows(awkward_dir, table) for table in STREAMING_SOURCES
    }

    def write_source_files(name: str, row_slice: slice, days_old: int = 0) -> None:
        for table, rows in source_tables.items():
            file = tmp_path / "data" / f"{table}.parquet" / f"{name}.parquet"
            pq.write_table(
                create_arrow_table(schemas.INPUT_SCHEMAS[table], rows[row_slice]), file
            )
            os.utime(file, (time.time() - days_old * 86_400,) * 2)

    def run_all_jobs() -> list:
        return run_concurrently(
            spark,
            lambda name: discover_jobs()[name](spark.newSession(), data_dir, out_dir),
            job_names,
        )

    for table in STREAMING_SOURCES:
        (tmp_path / "data" / f"{table}.parquet").unlink()
        (tmp_path / "data" / f"{table}.parquet").mkdir()
    write_source_files("a", slice(0, None, 3))
    write_source_files("b", slice(1, None, 3))
    run_all_jobs()
    assert (
        len(list((tmp_path / "out" / "rates" / "progress" / "commits").glob("[0-9]*")))
        == 2
    )
    write_source_files("c", slice(2, None, 3), days_old=400)
    for name, result in zip(job_names, run_all_jobs()):
        assert_same_rows(
            result,
            getattr(
                expected, name, lambda: query_rows(awkward_dir, equivalent_sql(name))
            )(),
        )
    assert not any(
        "body" in pq.read_schema(file).names
        for file in (tmp_path / "out").rglob("*.parquet")
    )


def test_dashboard_jobs_read_streamed_collections(
    spark, awkward_dir, expected, tmp_path
):
    streams.stream_upsert_scraped(spark, awkward_dir, str(tmp_path))
    shop_documents = upsert(
        expected.table(SHOP.stored_table), expected.records(SHOP.topic), SHOP.fields
    )
    assert_same_rows(
        dashboard.metrics_snapshot(spark, str(tmp_path)),
        snapshot_rows([], shop_documents),
    )
    assert dashboard.catalog_search(spark, str(tmp_path)).select(
        "doc_id"
    ).dropna().distinct().count() == len(shop_documents)
