"""Tests for output tables, reports and the shared folder."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error

from shelfspark.sources import folders
from shelfspark.sources.tables import FoldedTable, Store
from tests.support import create_df, collect_sorted_tuples

SCHEMA = "key STRING, value BIGINT"


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path))


def test_unwritten_table_reads_as_empty_only_with_schema(store):
    assert store.table("t", SCHEMA).read().dtypes == [
        ("key", "string"),
        ("value", "bigint"),
    ]
    assert store.table("t", SCHEMA).read().count() == 0
    with pytest.raises(FileNotFoundError):
        store.table("t").read()


def test_replace_overwrites_table_without_affecting_existing_readers(spark, store):
    table = (
        store.table("t", SCHEMA)
        .append(create_df(spark, SCHEMA, [("a", 1)]))
        .append(create_df(spark, SCHEMA, [("b", 2)]))
    )
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("value", col("value") * 10)).append(
        create_df(spark, SCHEMA, [("c", 3)])
    )
    assert collect_sorted_tuples(table.read()) == [("a", 10), ("b", 20), ("c", 3)]
    assert collect_sorted_tuples(snapshot_df) == [("a", 1), ("b", 2)]


def test_failed_write_raises_and_leaves_table_unchanged(spark, store):
    table = store.table("t", SCHEMA).replace(create_df(spark, SCHEMA, [("a", 1)]))
    with pytest.raises(PySparkException):
        table.replace(
            table.read().withColumn("key", raise_error("disk full").cast("string")),
            "second",
        )
    assert collect_sorted_tuples(table.read()) == [("a", 1)]
    assert collect_sorted_tuples(
        table.replace(create_df(spark, SCHEMA, [("b", 2)]), "second").read()
    ) == [("b", 2)]


def test_published_table_recovers_from_failed_write_and_interrupted_swap(
    spark, store, monkeypatch
):
    table = store.published("t", SCHEMA).replace(create_df(spark, SCHEMA, [("a", 1)]))
    original_move = folders.move
    with pytest.raises(PySparkException):
        table.replace(
            table.read().withColumn("key", raise_error("disk full").cast("string"))
        )
    assert collect_sorted_tuples(spark.read.parquet(table.path)) == [("a", 1)]

    def move_then_fail(*args):
        original_move(*args)
        raise OSError("stop")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stop"):
        patch.setattr(folders, "move", move_then_fail)
        table.replace(create_df(spark, SCHEMA, [("b", 2)]))
    assert (
        collect_sorted_tuples(table.read())
        == collect_sorted_tuples(spark.read.parquet(table.path))
        == [("b", 2)]
    )


def test_labelled_write_is_idempotent(spark, store):
    table = store.table("t", SCHEMA)
    df = create_df(spark, SCHEMA, [("a", 1)])
    assert (
        table.append(df, "batch1")
        .append(df, "batch1")
        .append(df, "batch10")
        .read()
        .count()
        == 2
    )
    with pytest.raises(ValueError):
        table.append(df, "../elsewhere")


def test_replace_matching_keeps_other_keys(spark, store):
    table = store.table("t").replace_matching(
        create_df(spark, SCHEMA, [("a", 1), ("b", 2)]), "key"
    )
    table.replace_matching(create_df(spark, SCHEMA, [("b", None), ("c", 3)]), "key")
    assert collect_sorted_tuples(table.read()) == [("a", 1), ("b", None), ("c", 3)]


def test_folded_table_appends_stay_idempotent_after_compaction(spark, tmp_path):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("value").alias("value"))

    table = FoldedTable(spark, str(tmp_path), SCHEMA, fold=sum_by_key, max_parts=3)
    for batch_id in (0, 1, 2, 2, 3, 1):
        table.append(create_df(spark, SCHEMA, [("a", 1)]), f"batch{batch_id}")
        assert len(table.current_parts()) < 3
    assert collect_sorted_tuples(table.read()) == [("a", 4)]


def test_last_report_returns_most_recent(store):
    assert store.last_report("load") is None
    store.report("load", {"inserted": 1})
    store.report("load", {"inserted": 2})
    assert store.last_report("load") == {"inserted": 2}


def test_output_path_defaults_to_shared_folder(spark):
    assert Path(Store(spark).path).is_relative_to(
        spark.conf.get("spark.checkpoint.dir")
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_shared_folder(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        folders.get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
