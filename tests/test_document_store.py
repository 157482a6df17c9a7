"""Tests for topics and collections in external systems. Files in other formats stand in for the services."""

import json
from datetime import UTC, datetime

import pytest

from shelfspark.feeds import API, SHOP
from shelfspark.operators import upsert
from shelfspark.plans import daily, loading
from shelfspark.schemas import MESSAGE_COLUMNS
from shelfspark.sources import topics
from shelfspark.sources.document_store import (
    MongoStore,
    open_document_store,
    updates_by_key,
)
from shelfspark.sources.endpoints import Endpoint
from shelfspark.sources.inputs import read_input
from tests import brute_force
from tests.support import (
    assert_same_rows,
    collect_dicts,
    create_df,
    collect_sorted_tuples,
    write_tables,
)


def read_json_lines(directory) -> list[dict]:
    return [
        json.loads(line)
        for file in directory.rglob("*.json")
        for line in file.read_bytes().splitlines()
    ]


def test_replayed_sync_matches_upserting_each_message_once(spark, awkward_dir):
    synced_df = loading.sync_document_store(spark, awkward_dir, replays=1)
    expected = brute_force.ExpectedResults(awkward_dir)
    collections = [
        brute_force.upsert(
            expected.table(feed.stored_table), expected.records(feed.topic), feed.fields
        )
        for feed in (API, SHOP)
    ]
    for feed, documents in zip((API, SHOP), collections):
        books_df = synced_df.filter(synced_df.collection == feed.collection)
        expected_rows = [
            {"kept_id": document["doc_id"]} | document["fields"]
            for document in documents
        ]
        assert_same_rows(books_df.select("kept_id", *feed.fields), expected_rows)
        assert books_df.select("doc_id").dropna().distinct().count() == len(documents)
    expected_metrics = [
        row["amount"] for row in brute_force.snapshot_rows(*collections)[:4]
    ]
    assert [
        list(row[-4:])
        for row in synced_df.filter("collection = 'books_metricas'").collect()
    ] == [expected_metrics]


def test_external_store_preserves_ids_and_extra_fields_and_exposes_only_current_documents(
    spark, tmp_path
):
    existing_docs = [
        dict(doc_id="a7", title="Salt", price=1.0, note="signed"),
        dict(doc_id="b2", title="Tide", note="rare"),
    ]
    collection_dir = tmp_path / "store" / SHOP.collection
    collection_dir.mkdir(parents=True)
    (collection_dir / "books.json").write_text(
        "\n".join(map(json.dumps, existing_docs))
    )
    endpoint_options = dict(
        topic_format="orc", topic_options=[f"path={tmp_path}/log"], store_format="json"
    )

    def sync(*payloads: tuple[int, str]) -> list[dict]:
        messages = [
            (SHOP.topic, 0, offset, datetime(2026, 6, 1), payload.encode())
            for offset, payload in payloads
        ]
        data_dir = write_tables(tmp_path / "data", topic_messages=messages)
        read_input(spark, data_dir, "topic_messages").write.orc(
            f"{tmp_path}/log", mode="append"
        )
        store_options = [f"path={tmp_path}/store"]
        loading.sync_document_store(
            spark,
            data_dir,
            f"{tmp_path}/work",
            **endpoint_options,
            store_options=store_options,
        )
        return sorted(
            read_json_lines(collection_dir), key=lambda book: book["title"] or ""
        )

    keyless_doc, salt_doc, tide_doc = sync(
        (1, '{"title": "Salt", "price": 2}'), (2, '{"price": 3}'), (3, "broken")
    )
    assert (
        salt_doc.items() >= dict(doc_id="a7", price=2, note="signed").items()
        and tide_doc.items() >= existing_docs[1].items()
    )
    resynced = sync((2, '{"price": 3}'), (4, '{"title": "Tide", "price": 9}'))
    assert resynced[:2] == [keyless_doc, salt_doc] and [
        (book["doc_id"], book["price"]) for book in resynced[2:]
    ] == [("b2", 9)]
    (snapshot,) = read_json_lines(tmp_path / "store" / "books_metricas")
    assert snapshot["price_stats"]["max_price"] == 9


def test_daily_run_supports_alternative_storage_formats(spark, awkward_dir, tmp_path):
    snapshot = daily.daily_catalog_run(
        spark,
        awkward_dir,
        topic_format="orc",
        topic_options=[f"path={tmp_path}/log"],
        store_format="json",
        store_options=[f"path={tmp_path}/store"],
    )
    expected = brute_force.ExpectedResults(awkward_dir)
    assert_same_rows(snapshot, expected.daily_catalog_run())
    assert list((tmp_path / "log").rglob("*.orc"))
    assert len(read_json_lines(tmp_path / "store" / API.collection)) == len(
        expected.after_daily_run()[0]
    )


def test_endpoint_without_path_resolves_to_service_and_repr_omits_options(spark):
    broker = Endpoint.parse("kafka", ["kafka.bootstrap.servers=broker:9092"], "unused")
    database = Endpoint.parse(
        "mongodb",
        ["connection.uri=mongodb://db.example/?a=b", "database=books"],
        "unused",
    )
    assert isinstance(topics.open_topics(spark, broker), topics.KafkaTopics)
    assert isinstance(open_document_store(spark, database, "unused"), MongoStore)
    assert database.options["connection.uri"].endswith(
        "?a=b"
    ) and "example" not in repr(database)
    with pytest.raises(ValueError, match="name=value"):
        Endpoint.parse("json", ["folder"], "unused")


def test_database_updates_contain_only_changed_documents_grouped_by_natural_key(spark):
    unchanged = dict(title="Same", author="A", subjects=[], ol_id="w0")
    incoming = [
        unchanged,
        dict(title="By id", ol_id="w1"),
        dict(title="By pair", author="A"),
        dict(title="No key"),
    ]
    records_df = create_df(
        spark,
        f"seq BIGINT, {API.record_schema}",
        [row | {"seq": n} for n, row in enumerate(incoming)],
    )
    existing_df = create_df(spark, API.collection_schema, [unchanged | {"doc_id": 1}])
    joined_df = upsert.join_changes(existing_df, upsert.to_changes(records_df), API)
    updates = {
        key: collect_sorted_tuples(df.select("title"))
        for key, df in updates_by_key(joined_df, API).items()
    }
    assert updates == {
        ("ol_id",): [("By id",)],
        ("title", "author"): [("By pair",)],
        ("first_seq",): [("No key",)],
    }


def test_converts_kafka_rows_to_messages(spark):
    schema = (
        "topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, value BINARY"
    )
    timestamp = datetime(2026, 10, 4, 2, 15, 0, 123456)
    messages = topics.from_kafka(
        create_df(spark, schema, [("t", 1, 2, timestamp.replace(tzinfo=UTC), b"{}")])
    )
    assert collect_dicts(messages) == [
        dict(zip(MESSAGE_COLUMNS, ("t", 1, 2, timestamp, b"{}")))
    ]


def test_kafka_batches_use_one_key_per_book_and_send_latest_record_last(spark):
    records = [
        dict(seq=seq, title=" Salt" if seq % 2 else "Salt", price=float(seq))
        for seq in (3, 1, 2, 0)
    ]
    records_df = create_df(
        spark, f"seq BIGINT, {SHOP.record_schema}", [*records, dict(seq=-1, price=9.0)]
    )
    batches = [
        sorted(
            (brute_force.parse_strict_json(row.value)["price"], row.key)
            for row in batch.collect()
        )
        for batch in topics.build_kafka_batches(records_df, SHOP, ["seq"])
    ]
    assert batches == [
        [(0, "Salt"), (1, "Salt"), (2, "Salt")],
        [(3, "Salt"), (9, None)],
    ]
