"""Tests for the metrics snapshot, summary metrics and catalog search filters."""

from datetime import datetime

import pytest

from shelfspark.operators import metrics
from shelfspark.plans import dashboard
from shelfspark.sources.collections import read_collections, snapshot_table
from shelfspark.sources.tables import Store
from tests.brute_force import ExpectedResults
from tests.support import collect_dicts, collect_sorted_tuples, write_tables


@pytest.fixture
def shop_dir(spark, tmp_path):
    books = [
        ("Élena", 0.0, 0, None),
        ("Helena", 10.0, 5, ""),
        (None, 20.0, 5, "art"),
        ("Élena", None, 9, "art"),
    ]
    shop_rows = [
        dict(zip(("title", "price", "rating", "category"), book), doc_id=i)
        for i, book in enumerate(books)
    ]
    api_rows = [
        dict(doc_id=1, title="Élena", author="X"),
        dict(doc_id=2, title="Élena"),
        dict(doc_id=3, title="Helena", author="Y"),
    ]
    return write_tables(tmp_path, stored_scraped=shop_rows, stored_api=api_rows)


def test_snapshot_is_stored_as_single_nested_document(spark, shop_dir, tmp_path):
    out_dir = str(tmp_path / "out")
    dashboard.metrics_snapshot(spark, shop_dir, out_dir)
    dashboard.metrics_snapshot(
        spark, shop_dir, out_dir, generated_at=datetime(2026, 6, 2)
    )
    (snapshot,) = collect_dicts(
        spark.read.parquet(f"{out_dir}/metrics_snapshot", recursiveFileLookup=True)
    )
    assert [book["price"] for book in snapshot.pop("top_10_most_expensive")] == [
        20.0,
        10.0,
        0.0,
    ]
    assert [book["price"] for book in snapshot.pop("top_10_best_rated")] == [
        None,
        10.0,
        20.0,
        0.0,
    ]
    assert snapshot == {
        "generated_at": "2026-06-02T00:00:00.000000",
        "totals": {"books_api": 3, "books_scraped": 4},
        "price_stats": {
            "avg_price": 10.0,
            "max_price": 20.0,
            "min_price": 0.0,
            "count": 3,
        },
        "ratings_distribution": {"1": 0, "2": 0, "3": 0, "4": 0, "5": 2},
        "category_counts": {"unknown": 2, "art": 2},
    }


def test_summary_metrics_without_snapshot(spark, shop_dir):
    summary_df = metrics.headline_figures(
        *read_collections(spark, shop_dir), snapshot_table(Store(spark)).read()
    )
    assert collect_sorted_tuples(summary_df) == [
        (3, 4, 0.0, 0.0, "£0.00", "£0.00", None)
    ]


@pytest.mark.parametrize(
    ("filters", "found"),
    [
        (("", "", "(todas)"), [0, 1, 2, 3]),
        (("^é.e", "", ""), [0, 3]),
        ((".*", "", ""), [0, 1, 3]),
        (("", "y", ""), [1]),
        ((r"^\w+$", "^-$", "art"), [3]),
        (("", "", "Art"), []),
    ],
)
def test_catalog_search_filters(spark, shop_dir, filters, found):
    assert (
        sorted(
            row.doc_id
            for row in dashboard.catalog_search(spark, shop_dir, *filters).collect()
        )
        == found
    )


def test_invalid_search_pattern_raises_even_on_empty_catalog(spark, empty_dir):
    with pytest.raises(ValueError, match="invalid search pattern"):
        dashboard.catalog_search(spark, empty_dir, author_pattern="[a-")


def test_equal_prices_fall_in_the_first_bin(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, stored_scraped=[dict(doc_id=1, price=4.0), dict(doc_id=2, price=4.0)]
    )
    assert collect_sorted_tuples(
        dashboard.price_histogram(spark, data_dir, bins=2)
    ) == [(1, 4.0, 4.0, 2), (2, 4.0, 4.0, 0)]
