"""Tests for message publishing, topic compaction and per-record transforms."""

import math
import re
from operator import itemgetter

from pyspark.sql.functions import col, length

from shelfspark.feeds import FEEDS, SHOP
from shelfspark.operators.record_transform import transform_records
from shelfspark.plans import loading, messaging
from shelfspark.sources.tables import Store
from tests import brute_force
from tests.support import (
    assert_same_rows,
    collect_dicts,
    create_df,
    read_rows,
    collect_sorted_tuples,
    write_tables,
)


def test_published_messages_round_trip_to_source_records(spark, data_dir, tmp_path):
    messages = {
        (row.topic, row.seq): row
        for row in messaging.publish_feeds(spark, data_dir, str(tmp_path)).collect()
    }
    expected_counts = {}
    for feed in FEEDS:
        records = read_rows(data_dir, feed.raw_table)
        expected_counts[feed.topic] = len(records)
        for record in records:
            message = messages.pop((feed.topic, record["seq"]))
            fields = brute_force.select_fields(record, *feed.fields)
            if not math.isfinite(fields.get("price") or 0):
                fields["price"] = None
            assert brute_force.parse_strict_json(message.message) == fields
            assert (message.title, message.field_count) == (record["title"], 5)
    assert not messages
    assert Store(spark, str(tmp_path)).last_report("publish_feeds") == expected_counts


def test_publishing_appends_once_per_run(spark, tiny_dir, tmp_path):
    counts = [
        messaging.publish_feeds(spark, tiny_dir, str(tmp_path), run_id).count()
        for run_id in ("a", "a", "b")
    ]
    assert counts == [counts[0], counts[0], 2 * counts[0]]


def test_drained_records_match_normalized_feed(spark, awkward_dir, tmp_path):
    messaging.publish_feeds(spark, awkward_dir, str(tmp_path))
    drained_df = messaging.drain_scraped_topic(spark, str(tmp_path)).orderBy(
        "msg_offset"
    )
    normalized_df = messaging.normalize_scraped_feed(spark, awkward_dir).orderBy("seq")
    assert (
        drained_df.drop("msg_partition", "msg_offset").collect()
        == normalized_df.drop("seq").collect()
    )


def test_compaction_preserves_replayed_documents_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    compacted = collect_dicts(messaging.compact_topics(spark, awkward_dir))
    compacted_dir = write_tables(tmp_path, topic_messages=compacted)
    for feed in FEEDS:
        original_docs, compacted_docs = (
            brute_force.ExpectedResults(path).rebuilt(feed.topic)
            for path in (awkward_dir, compacted_dir)
        )
        assert sorted(repr(doc["fields"]) for doc in original_docs) == sorted(
            repr(doc["fields"]) for doc in compacted_docs
        )
    assert_same_rows(
        messaging.compact_topics(spark, compacted_dir),
        [row | {"superseded": 0} for row in compacted],
    )


def test_custom_record_transform_parses_stock_levels(spark, data_dir):
    def build_expected_row(record):
        stock_by_label = {
            "In stock": (True, True, None),
            "Out of stock": (True, False, 0),
        }
        if units_match := re.fullmatch(
            r"In stock \((\d{1,9}) available\)", record["availability"] or "", re.ASCII
        ):
            stock_by_label[units_match[0]] = (True, True, int(units_match[1]))
        ok, in_stock, units = stock_by_label.get(
            record["availability"], (False, None, None)
        )
        return dict(
            seq=record["seq"],
            ok=ok,
            in_stock=in_stock,
            units=units,
            error=None if ok else True,
        )

    result_df = messaging.custom_record_transform(spark, data_dir).withColumn(
        "error", length("error") > 0
    )
    assert_same_rows(
        result_df, map(build_expected_row, read_rows(data_dir, SHOP.raw_table))
    )


def test_schema_mismatch_fails_only_the_affected_record(spark):
    outputs = [{"size": 1}, {"size": "large"}, {"size": 2**40}, None, {}]
    records_df = create_df(
        spark, "number INT", [(number,) for number in range(6)]
    ).coalesce(1)
    result_df = transform_records(
        records_df,
        lambda record: outputs[record["number"]],
        "size INT",
        keep=["number"],
    )
    assert collect_sorted_tuples(result_df.select("number", "size").filter("ok")) == [
        (0, 1),
        (4, None),
    ]
    assert collect_sorted_tuples(
        result_df.select("number", "size").filter("error != ''")
    ) == [(1, None), (2, None), (3, None), (5, None)]


def test_feeds_with_overlapping_seq_are_fully_drained(spark, tmp_path):
    for name in "ab":
        records = [
            dict(seq=seq, title=f"{name}{index}")
            for index, seq in enumerate((-(2**63), 1, 2**63 - 1))
        ]
        messaging.publish_feeds(
            spark,
            write_tables(tmp_path / name, scraped_feed=records),
            f"{tmp_path}/out",
        )
    drained_df = messaging.drain_scraped_topic(spark, f"{tmp_path}/out").orderBy(
        "msg_offset"
    )
    assert [row.title for row in drained_df.collect()] == [
        "a0",
        "a1",
        "a2",
        "b0",
        "b1",
        "b2",
    ]


def test_recovered_messages_are_published_once_and_do_not_overwrite_newer_records(
    spark, awkward_dir, tmp_path
):
    for _ in range(2):
        result_df = messaging.recover_rejected_messages(
            spark, awkward_dir, str(tmp_path)
        )
    outcomes = brute_force.group_rows(collect_dicts(result_df), "outcome")
    expected = brute_force.ExpectedResults(awkward_dir)
    recovered = [
        row
        for row in outcomes["republished",] + outcomes["superseded",]
        if row["topic"] == SHOP.topic
    ]
    ordered_records = sorted(
        expected.records(SHOP.topic) + recovered,
        key=itemgetter("msg_offset", "msg_partition"),
    )
    rebuilt_df = (
        loading.rebuild_from_topics(spark, str(tmp_path))
        .filter(col("topic") == SHOP.topic)
        .select(SHOP.fields)
    )
    assert_same_rows(
        rebuilt_df,
        [
            document["fields"]
            for document in brute_force.upsert([], ordered_records, SHOP.fields)
        ],
    )
    assert len(outcomes) == 3 and all(outcomes.values())
    assert Store(spark, str(tmp_path)).table("quarantine").read().count() == len(
        outcomes["rejected",]
    )
