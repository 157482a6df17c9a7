"""Tests for invariants that must hold across repeated loads of a collection."""

import json
import math
import random

import pytest

from shelfspark.feeds import API, SHOP
from shelfspark.operators import upsert
from shelfspark.operators.serial_upsert import serial_upsert
from shelfspark.plans import dashboard, loading
from shelfspark.plans.sql import equivalent_sql
from shelfspark.sources.collections import read_collection
from shelfspark.sources.tables import Store
from tests import brute_force
from tests.support import (
    assert_same_rows,
    collect_dicts,
    create_df,
    read_rows,
    query_rows,
    collect_sorted_tuples,
    write_tables,
)

LOADER_CASES = [
    pytest.param(API, loading.load_api_collection, id="api"),
    pytest.param(SHOP, loading.load_scraped_collection, id="shop"),
    pytest.param(SHOP, loading.partial_field_upsert, id="prices"),
]


def test_feed_with_reset_seq_requires_restart_option(spark, tmp_path):
    def write_feed(name: str, *records: tuple) -> str:
        rows = [dict(zip(("seq", "title", "price"), record)) for record in records]
        return write_tables(tmp_path / name, scraped_feed=rows)

    out_dir = str(tmp_path / "out")
    restarted_dir = write_feed("second", (1, None, 3.0), (2, "Salt", 4.0))
    loading.load_scraped_collection(
        spark, write_feed("first", (1, None, 1.0), (9, "Salt", 2.0)), out_dir
    )
    with pytest.raises(ValueError, match="old_seq='restart'"):
        loading.load_scraped_collection(spark, restarted_dir, out_dir)
    loaded_df = loading.load_scraped_collection(
        spark, restarted_dir, out_dir, old_seq="restart"
    )
    assert collect_sorted_tuples(loaded_df.select("title", "price")) == [
        (None, 1.0),
        (None, 3.0),
        ("Salt", 4.0),
    ]


def test_load_handles_large_ids(spark, tmp_path):
    records = [dict(seq=-5 * 10**18, title="early"), dict(seq=5 * 10**18, title="late")]
    data_dir = write_tables(
        tmp_path,
        stored_scraped=[dict(doc_id=5 * 10**18, title="stored")],
        scraped_feed=records,
    )
    loading.load_scraped_collection(spark, data_dir, f"{tmp_path}/out")
    actual = collect_sorted_tuples(
        read_collection(spark, f"{tmp_path}/out", SHOP).select("doc_id", "title")
    )
    assert actual == list(enumerate(["stored", "early", "late"], 5 * 10**18))


def test_load_reports_counts_and_preserves_insertion_order(spark, tmp_path):
    def make_book(title, price):
        return dict(
            title=title, price=price, availability="In stock", rating=1, category="art"
        )

    stored = [
        dict(doc_id=7, **make_book("same", 1.0)),
        dict(doc_id=8, **make_book("changed", 1.0)),
    ]
    incoming = [
        make_book("A", 5.0),
        make_book("B", 9.0),
        make_book("A", 9.0),
        make_book("same", 1.0),
        make_book("changed", 2.0),
    ]
    feed = [dict(seq=seq, **record) for seq, record in enumerate(incoming)]
    out_dir = str(tmp_path / "out")
    loading.load_scraped_collection(
        spark, write_tables(tmp_path, stored_scraped=stored, scraped_feed=feed), out_dir
    )

    expected_counts = dict(
        records=5, matched=2, modified=1, inserted=2, affected=3, documents=4
    )
    assert Store(spark, out_dir).last_report("load_scraped") == expected_counts
    top_price_df = dashboard.top_chart_series(spark, out_dir, limit=1).filter(
        "measure = 'price'"
    )
    assert collect_sorted_tuples(top_price_df.select("title", "amount")) == [("A", 9.0)]


def test_ol_id_and_title_author_keys_do_not_collide(spark, tmp_path):
    incoming = [
        ("ab", "c", "id"),
        ("ab", "c", None),
        ("a", "bc", ""),
        ("x", "y", "t2:abc"),
        ("ab", None, "id"),
    ]
    feed = [
        dict(seq=seq, title=title, author=author, ol_id=ol_id)
        for seq, (title, author, ol_id) in enumerate(incoming)
    ]
    loaded_df = loading.load_api_collection(
        spark, write_tables(tmp_path, api_feed=feed)
    )
    assert collect_sorted_tuples(loaded_df.select("origin_id", "author")) == [
        (0, None),
        (1, "c"),
        (2, "bc"),
        (3, "y"),
    ]


@pytest.mark.parametrize("hot", [False, True])
def test_serial_upsert_matches_row_by_row_reference(request, spark, hot):
    """Load hundreds of small independent scenarios at once, each with few keys to force frequent collisions."""
    if hot:
        request.getfixturevalue("thin_slices")
    rng, stored, records = random.Random(hot), [], []
    for scenario in range(150 if hot else 1500):
        num_ids = rng.randint(1, 4)
        num_titles = rng.randint(1, 4)
        for target, count in (
            (stored, rng.randint(0, 7)),
            (records, rng.randint(0, 16)),
        ):
            for _ in range(count):
                ol_id = rng.choice(
                    [None, "", *[f"{scenario}/{rng.randrange(num_ids)}"] * 4]
                )
                author = rng.choice([None, *[str(scenario)] * 9])
                title = str(rng.randrange(num_titles))
                target.append(
                    dict(
                        world=scenario,
                        title=title,
                        author=author,
                        year=len(target),
                        subjects=[],
                        ol_id=ol_id,
                    )
                )
    stored = [dict(doc_id=doc_id, **row) for doc_id, row in enumerate(stored)]
    records = [dict(seq=seq, **row) for seq, row in enumerate(records, -50)]

    loaded_df = serial_upsert(
        create_df(spark, API.collection_schema, stored),
        create_df(spark, f"seq BIGINT, {API.record_schema}", records),
    )
    stored_groups, record_groups = (
        brute_force.group_rows(rows, "world") for rows in (stored, records)
    )
    expected_groups = (
        brute_force.upsert_serially(stored_groups[key], record_groups[key])
        for key in {*stored_groups, *record_groups}
    )
    assert_same_rows(
        upsert.with_origin(loaded_df, API.fields),
        [document for group in expected_groups for document in group],
    )


def test_rebuild_discards_existing_collections_and_preserves_message_order(
    spark, awkward_dir, tmp_path
):
    loading.load_scraped_collection(spark, awkward_dir, str(tmp_path))
    loading.rebuild_from_topics(spark, awkward_dir, str(tmp_path))
    expected = brute_force.ExpectedResults(awkward_dir).stream_metrics_snapshot()
    assert_same_rows(dashboard.metrics_snapshot(spark, str(tmp_path)), expected)


def test_retire_unseen_books_is_idempotent_and_archives_full_documents(
    spark, tiny_dir, tmp_path
):
    first_run = collect_dicts(
        loading.retire_unseen_books(spark, tiny_dir, str(tmp_path))
    )
    assert {row["outcome"] for row in first_run} == {"kept", "archived"}
    assert_same_rows(
        loading.retire_unseen_books(spark, tiny_dir, str(tmp_path)), first_run
    )
    store = Store(spark, str(tmp_path))
    combined_df = (
        store.table("retired_books").read().union(store.table(SHOP.collection).read())
    )
    assert_same_rows(
        combined_df.select("doc_id", *SHOP.fields),
        read_rows(tiny_dir, SHOP.stored_table),
    )


def test_export_overwrites_previous_output_with_plain_json_lines(
    spark, awkward_dir, tiny_dir, tmp_path
):
    loading.export_collections(spark, tiny_dir, str(tmp_path))
    exported_df = loading.export_collections(spark, awkward_dir, str(tmp_path))
    assert_same_rows(
        exported_df, query_rows(awkward_dir, equivalent_sql("export_collections"))
    )
    export_dir = tmp_path / "export" / SHOP.collection
    lines = [
        line
        for file in export_dir.glob("*.json")
        for line in file.read_bytes().splitlines()
    ]
    assert len(lines) == len(read_rows(awkward_dir, SHOP.stored_table)) and not list(
        export_dir.glob("*/")
    )
    assert {tuple(json.loads(line)) for line in lines} == {tuple(SHOP.fields)}
