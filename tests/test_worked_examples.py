"""Check job outputs against hand-computed results for small input tables."""

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import pytest

from shelfspark.cli import discover_jobs
from shelfspark.feeds import API, SHOP
from shelfspark.operators.frames import materialize
from tests.support import assert_same_rows, write_tables

IN, OUT = "In stock", "Out of stock"


def june_datetime(day: int, hour: int = 0) -> datetime:
    return datetime(2026, 6, day, hour)


def make_stored_documents(fields, *rows) -> list[dict]:
    return [dict(zip(["doc_id", *fields], row, strict=True)) for row in rows]


INPUT_TABLES = {
    "stored_scraped": make_stored_documents(
        SHOP.fields,
        (1, "Salt", 10.0, IN, 4, "art"),
        (2, "Tide", 20.0, OUT, 2, "art"),
        (3, "Salt", 300.0, IN, 0, "art"),
        (4, "Moss", 0.0, "Pre-order", 4, ""),
    ),
    "stored_api": make_stored_documents(
        API.fields,
        (1, "Salt", "Ann, Bo", 1987, ["Sea", "maps"], "w1"),
        (2, "Salt", "Ann, Bo", 1991, ["sea", "maps "], None),
        (3, "Tide", "Bo", 1999, ["sea", "maps", "sea"], "w2"),
        (4, "Fern", "Cy", None, ["sea"], ""),
    ),
    "api_feed": [
        (1, june_datetime(1), " Tide ", "Bo", 1999, ["sea", "maps", "sea"], "w2"),
        (2, june_datetime(1), "", " ", 0, None, ""),
    ],
    "scraped_feed": [
        (1, june_datetime(1), "Salt", 10.0, OUT, 4, "Art"),
        (2, june_datetime(3), "Salt", 5.0, IN, 4, "Art"),
        (3, june_datetime(2, 12), "Salt ", 20.0, OUT, 4, "Art"),
        (4, june_datetime(3), "Reed", 7.0, OUT, 9, None),
    ],
    "topic_messages": [
        ("t", 0, offset, june_datetime(day), None)
        for offset, day in ((5, 2), (5, 2), (6, 1), (9, 3), (11, 3))
    ],
    "search_responses": [
        (n, june_datetime(1), "sea", status, "é")
        for n, status in enumerate([200, 404, 429, 503, None])
    ],
}

# Job name -> (SQL filter applied to the job's output, expected rows).
EXAMPLES = {
    "normalize_api_feed": (
        "true",
        [
            (1, "Tide", "Bo", 1999, ["sea", "maps", "sea"], "w2", API.source),
            (2, None, None, None, [], "", API.source),
        ],
    ),
    "upsert_counts": (
        "true",
        [("books_api", 2, 1, 0, 1, 1, 5), ("books_scraped", 4, 1, 1, 1, 2, 5)],
    ),
    "upsert_change_feed": (
        "true",
        [
            ("update", 1, "Salt", 10.0, 20.0, IN, OUT, 4, 4, "art", "art"),
            ("insert", 4, "Reed", None, 7.0, None, OUT, None, 9, None, "unknown"),
        ],
    ),
    "shadowed_documents": ("true", [("books_scraped", 3, "Salt", 1, True)]),
    "api_id_backfill": (
        "true",
        [
            (2, "Salt", "Ann, Bo", 1, "filled", "w1"),
            (4, "Fern", "Cy", 0, "no_match", None),
        ],
    ),
    "dashboard_refresh": (
        "slot = 1 OR panel = 'kpi' OR panel = 'price_histogram' AND amount > 0",
        [
            *[("kpi", 1, "books_api", 4.0), ("kpi", 2, "books_scraped", 4.0)],
            *[("kpi", 3, "avg_price", 82.5), ("kpi", 4, "max_price", 300.0)],
            *[("price_histogram", slot, None, 1.0) for slot in (1, 2, 3, 30)],
            *[
                ("categories", 1, "art", 3.0),
                ("ratings", 1, "0", 1.0),
                ("catalog", 1, None, 4.0),
            ],
            *[
                ("top_price", 1, "Moss", 0.0),
                ("top_rating", 1, "Salt", 0.0),
                ("category_options", 1, "(todas)", None),
            ],
        ],
    ),
    "dashboard_kpis": (
        "true",
        [(5, 5, 82.5, 300.0, "£82.50", "£300.00", "2026-06-09T00:00:00.000000")],
    ),
    "most_expensive_books": (
        "true",
        [("Salt", 20.0, OUT, 4, "art", 1, 3), ("Reed", 7.0, OUT, 9, "unknown", 4, 1)],
    ),
    "category_frequency": ("true", [("art", 3, 1, 2), ("", 1, 2, 1)]),
    "rating_shares": ("true", [(0, 1, 0.25), (2, 1, 0.25), (4, 2, 0.5)]),
    "category_price_profile": (
        "true",
        [
            (
                "art",
                3,
                3,
                10.0,
                15.0,
                20.0,
                160.0,
                300.0,
                110.0,
                math.sqrt((100**2 + 90**2 + 190**2) / 2),
                3.0,
            ),
            ("unknown", 1, 0, *[None] * 7, 4.0),
        ],
    ),
    "price_outliers": ("true", [(3, "Salt", "art", 300.0, 20.0, 15.0, "high")]),
    "top_books_per_category": (
        "place = 1",
        [
            *[
                ("art", "price", 1, 3, "Salt", 300.0, 0),
                ("art", "rating", 1, 1, "Salt", 10.0, 4),
            ],
            *[
                ("unknown", measure, 1, 4, "Moss", 0.0, 4)
                for measure in ("price", "rating")
            ],
        ],
    ),
    "category_rating_cube": (
        "rolled_up >= 6 OR rolled_up = 0 AND stars = 'none'",
        [
            (7, "(all)", "(all)", "(all)", 4, 110.0, 10.0, 300.0),
            (6, "(all)", "(all)", "in", 2, 155.0, 10.0, 300.0),
            (6, "(all)", "(all)", "out", 1, 20.0, 20.0, 20.0),
            (6, "(all)", "(all)", "other", 1, None, None, None),
            (0, "art", "none", "in", 1, 300.0, 300.0, 300.0),
        ],
    ),
    "decade_price_profile": (
        "true",
        [("1990", 3, 110.0, 3.0), ("unknown", 1, None, 4.0)],
    ),
    "author_leaderboard": (
        "true",
        [
            ("Bo", 3, 3, 110.0, 3.0, 1),
            ("Ann", 2, 2, 155.0, 4.0, 2),
            ("Cy", 1, 0, None, None, 3),
        ],
    ),
    "unified_catalog": (
        "title != 'Tide'",
        [
            (
                "both",
                2,
                2,
                "Salt",
                "Ann, Bo",
                1991,
                ["sea", "maps "],
                None,
                10.0,
                IN,
                4,
                "art",
            ),
            (
                "shop_only",
                1,
                0,
                "Moss",
                None,
                None,
                None,
                None,
                0.0,
                "Pre-order",
                4,
                "",
            ),
            ("api_only", 0, 1, "Fern", "Cy", None, ["sea"], "", None, None, None, None),
        ],
    ),
    "subject_profile": (
        "true",
        [("sea", 4, 3, 40 / 3, "art", 3), ("maps", 3, 3, 40 / 3, "art", 3)],
    ),
    "subject_pairs": ("true", [("maps", "sea", 3, 3, 4, 1.0)]),
    "price_changes": (
        "true",
        [
            (3, "Salt", june_datetime(2, 12), june_datetime(1), 10.0, 20.0, 2.0),
            (2, "Salt", june_datetime(3), june_datetime(2, 12), 20.0, 5.0, 0.25),
        ],
    ),
    "stockout_spells": (
        "true",
        [
            ("Salt", 1, june_datetime(1), 2, june_datetime(3), 48.0),
            ("Reed", 4, june_datetime(3), 1, None, None),
        ],
    ),
    "stale_overwrites": (
        "true",
        [("Salt", 3, june_datetime(2, 12), 20.0, 2, june_datetime(3), 5.0, True)],
    ),
    "category_price_index": (
        "true",
        [
            ("art", date(2026, 6, 2), 1, 2.0, 200.0),
            ("art", date(2026, 6, 3), 1, 0.25, 50.0),
        ],
    ),
    "feed_quality_profile": (
        "clean < records",
        [
            ("api", date(2026, 6, 1), "title", 2, 0, 1, 1, 0),
            *[
                ("api", date(2026, 6, 1), field, 2, 0, 1, 0, 1)
                for field in ("author", "year", "ol_id")
            ],
            ("api", date(2026, 6, 1), "subjects", 2, 1, 0, 1, 0),
            ("scraped", date(2026, 6, 2), "title", 1, 0, 0, 1, 0),
            ("scraped", date(2026, 6, 3), "rating", 2, 0, 0, 1, 1),
            ("scraped", date(2026, 6, 3), "category", 2, 1, 0, 0, 1),
        ],
    ),
    "topic_offset_audit": ("true", [("t", 0, 4, 1, 5, 11, 3, 2, 1)]),
    "fetch_health": ("true", [("search", date(2026, 6, 1), 5, 1, 1, 1, 1, 1, 0.6, 10)]),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    data_dir = write_tables(tmp_path_factory.mktemp("worked"), **INPUT_TABLES)

    def run_job(name: str):
        kwargs = {"generated_at": june_datetime(9)} if name == "dashboard_kpis" else {}
        return materialize(
            discover_jobs()[name](spark.newSession(), data_dir, **kwargs)
        )

    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {name: pool.submit(run_job, name) for name in job_names}


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_matches_hand_computed_result(results, name):
    (condition, expected_rows), result_df = EXAMPLES[name], results[name].result()
    assert_same_rows(
        result_df.filter(condition),
        [dict(zip(result_df.columns, row, strict=True)) for row in expected_rows],
    )
