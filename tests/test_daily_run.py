"""Tests for the daily run: resuming, failure recovery and incremental loads across days."""

import json
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from shelfspark.feeds import API, FEEDS, SHOP
from shelfspark.plans import daily, dashboard, extraction, loading
from shelfspark.plans.daily import STAGES, DailyRun
from shelfspark.sources.endpoints import Endpoint
from shelfspark.sources.tables import Store
from tests.brute_force import ExpectedResults
from tests.support import assert_same_rows, collect_sorted_tuples, write_tables


def assert_daily_run_results(run: DailyRun) -> None:
    for feed, documents in zip(
        (API, SHOP), ExpectedResults(run.data_dir).after_daily_run()
    ):
        actual_df = run.collections.read(feed).select(*feed.fields)
        assert_same_rows(actual_df, [document["fields"] for document in documents])


def test_resume_skips_completed_stages(spark, awkward_dir, tmp_path):
    for stage in STAGES:
        # Only the first invocation passes a run ID; later ones identify the run by its input.
        run = DailyRun(
            spark,
            awkward_dir,
            str(tmp_path),
            run_id="day1" if stage == STAGES[0] else None,
        ).run(stage)
        assert [name for name in STAGES if run.workspace.last_report(name) is not None][
            -1
        ] == stage
    files = set(tmp_path.rglob("*"))
    assert_daily_run_results(run.run())
    assert set(tmp_path.rglob("*")) == files
    assert not list(tmp_path.rglob("00000002-*"))
    assert_same_rows(
        run.stage_counts(), ExpectedResults(awkward_dir).run_stage_counts()
    )


def test_retry_after_crash_between_write_and_report_is_idempotent(
    spark, awkward_dir, tmp_path, monkeypatch
):
    original_report = Store.report
    stages_to_crash = {
        "publish_api",
        "publish_scraped",
        "drain",
        "load_api",
        "load_scraped",
    }

    def crash_once(store, name, metrics):
        if name in stages_to_crash:
            stages_to_crash.remove(name)
            raise OSError("crash")
        original_report(store, name, metrics)

    monkeypatch.setattr(Store, "report", crash_once)
    run = DailyRun(spark, awkward_dir, str(tmp_path))
    while stages_to_crash:
        with pytest.raises(OSError, match="crash"):
            run.run()
    assert_daily_run_results(run.run())
    assert (
        run.stage_counts()
        .filter("extracted != published OR published != consumed")
        .count()
        == 0
    )


@pytest.mark.parametrize("topics_kept", [True, False])
def test_next_day_run_preserves_previous_state(
    spark, awkward_dir, empty_dir, tmp_path, topics_kept
):
    out_dir = str(tmp_path / "out")
    first_run = DailyRun(spark, awkward_dir, out_dir, "day1").run()
    topics = (
        None if topics_kept else Endpoint("parquet", {"path": str(tmp_path / "new")})
    )
    second_run = DailyRun(
        spark, empty_dir, out_dir, "day2", replay=True, topics=topics
    ).run()
    assert_daily_run_results(first_run)
    assert collect_sorted_tuples(
        second_run.stage_counts().select("published", "loaded")
    ) == [(0, 0)] * len(FEEDS)
    assert_same_rows(
        dashboard.metrics_snapshot(spark, out_dir),
        ExpectedResults(awkward_dir).daily_catalog_run(),
    )


def test_loads_new_same_day_input_without_duplicating_history(spark, tmp_path):
    def write_search_responses(title: str) -> str:
        body = json.dumps({"docs": [{"title": title}, {"title": "beyond the limit"}]})
        responses = [
            (n, datetime(2026, 6, 1), subject, 200, body)
            for n, subject in enumerate(["sea", "war"])
        ]
        return write_tables(tmp_path / "data", search_responses=responses)

    out_dir = tmp_path / "out"
    for expected_count, title in enumerate(["One", "Second", "The third"], 1):
        snapshot = daily.daily_catalog_run(
            spark,
            write_search_responses(title),
            str(out_dir),
            subjects=["sea"],
            limit=1,
        )
        assert snapshot.filter("entry = 'books_api'").first().amount == expected_count
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in out_dir.glob("**/drained/**/*.parquet")
        )
        == 3
    )
    assert (
        len(list((out_dir / SHOP.collection).iterdir())) == 1
    ), "a run without shop records rewrites no collection"


def test_consecutive_runs_compute_extents_once_each_without_copying_collections(
    spark, awkward_dir, tmp_path, monkeypatch
):
    extent_calls = []
    original_extent = daily.collection_extent

    def spy_collection_extent(documents):
        extent_calls.append(documents)
        return original_extent(documents)

    monkeypatch.setattr(daily, "collection_extent", spy_collection_extent)
    monkeypatch.setattr(
        "shelfspark.sources.collections.collection_extent", spy_collection_extent
    )
    # Both runs are already complete on the second call, which must still see the state as of the first run.
    for _ in range(2):
        result = daily.daily_run_next_day(
            spark, awkward_dir, str(tmp_path), cut=datetime(2026, 6, 15)
        )
        assert_same_rows(result, ExpectedResults(awkward_dir).daily_run_next_day())
    assert len(extent_calls) == 2 * len(FEEDS)
    assert not [
        path for feed in FEEDS for path in tmp_path.glob(f"runs/*/{feed.collection}")
    ]


def test_rejects_run_id_reused_with_different_input(
    spark, awkward_dir, empty_dir, tmp_path
):
    DailyRun(spark, awkward_dir, str(tmp_path), "day1")
    with pytest.raises(ValueError, match="other input"):
        DailyRun(spark, empty_dir, str(tmp_path), "day1")


def test_extraction_applies_subject_filter_and_limit(spark, awkward_dir):
    all_records = ExpectedResults(awkward_dir).extract_search_records()
    default_df = extraction.extract_search_records(spark, awkward_dir)
    assert_same_rows(
        default_df, [row for row in all_records if row["subject"] == "fiction"]
    )
    filtered_df = extraction.extract_search_records(
        spark, awkward_dir, subjects=["sea", "war"], limit=2
    )
    assert_same_rows(
        filtered_df,
        [
            row
            for row in all_records
            if row["subject"] in ("sea", "war") and row["doc_pos"] <= 2
        ],
    )


def test_reports_failed_crawls(spark, awkward_dir, tmp_path):
    extraction.scrape_catalog(spark, awkward_dir, str(tmp_path))
    failed_crawls = [
        (crawl["crawl_id"],)
        for crawl in ExpectedResults(awkward_dir).walks()
        if crawl["stop_reason"] == "http_error"
    ]
    store = Store(spark, str(tmp_path))
    assert (
        failed_crawls
        and collect_sorted_tuples(store.table("lost_crawls").read().select("crawl_id"))
        == failed_crawls
    )
    assert store.last_report("scrape_catalog") == {"lost_crawls": len(failed_crawls)}


def test_next_run_does_not_reload_records_rebuilt_from_topics(
    spark, awkward_dir, empty_dir, tmp_path
):
    out_dir = str(tmp_path)
    DailyRun(spark, awkward_dir, out_dir, run_id="day1").run(
        stop_after="publish_scraped"
    )
    rebuilt_df = loading.rebuild_from_topics(spark, out_dir, out_dir)
    assert rebuilt_df.filter("title IS NULL").count() > 0
    counts = DailyRun(spark, empty_dir, out_dir, run_id="day2").run().stage_counts()
    assert counts.filter("consumed > 0 AND loaded = 0").count() == len(FEEDS)
