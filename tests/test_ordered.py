"""Test that sliced windows produce the same results as native Spark windows."""

import random
from itertools import groupby

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lag, lead, lit, struct

from shelfspark.operators import ordered
from shelfspark.operators.ordered import ROWS_PER_SLICE_SETTING, SlicedWindow
from shelfspark.session import session_settings
from tests.support import assert_same_rows, collect_dicts, create_df


@pytest.fixture(params=["1", "7", "100000"])
def rows(request, spark):
    rng = random.Random(3)
    records = [
        (
            rng.choice(["hot"] * 6 + list("abcdefg")),
            rng.randrange(9),
            seq,
            rng.choice([1, 1, 1, 2, None]),
        )
        for seq in range(400)
    ]
    with session_settings(spark, {ROWS_PER_SLICE_SETTING: request.param}):
        yield create_df(
            spark,
            "key STRING, day INT, seq INT, value INT",
            [*records, ("alone", 0, 0, 1)],
        ).repartition(3)


@pytest.mark.parametrize("keys", [["key"], []])
def test_scan_matches_native_window_functions(rows, keys):
    value = col("value")
    order_cols = ["day", "seq"] if keys else ["day", "seq", "key"]
    scanned_df = SlicedWindow(rows, keys, order_cols).scan(
        rows,
        before=ordered.lag(struct(value)),
        after=ordered.lead(col("seq")),
        index=ordered.count_preceding(),
        total=ordered.sum_preceding(value),
        most=ordered.max_preceding(value * col("seq")),
        least=ordered.min_preceding(value * col("seq")),
    )
    window = Window.partitionBy(*keys).orderBy(*order_cols)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_cols = {
        "before": lag(struct(value)).over(window),
        "after": lead("seq").over(window),
        "index": count("*").over(preceding_window),
        "total": coalesce(F.sum(value).over(preceding_window), lit(0)),
        "most": F.max(value * col("seq")).over(preceding_window),
        "least": F.min(value * col("seq")).over(preceding_window),
    }
    assert_same_rows(scanned_df, collect_dicts(rows.withColumns(expected_cols)))


def test_run_length_encode(rows):
    expected = []
    for _, key_rows in groupby(
        collect_dicts(rows.orderBy("key", "day", "seq")), lambda row: row["key"]
    ):
        runs = [list(run) for _, run in groupby(key_rows, lambda row: row["value"])]
        starts = [{"day": run[0]["day"], "seq": run[0]["seq"]} for run in runs] + [None]
        expected += [
            run[0] | dict(run_number=n, run_length=len(run), next_run=starts[n])
            for n, run in enumerate(runs, 1)
        ]
    assert_same_rows(
        ordered.run_length_encode(rows, ["key"], ["day", "seq"], ["value"]), expected
    )


def test_slices_stay_balanced_when_key_exceeds_max_cuts(
    spark, thin_slices, monkeypatch
):
    monkeypatch.setattr(ordered, "MAX_CUTS", 63)
    df = spark.range(5000)
    sizes = [
        row["count"]
        for row in SlicedWindow(df, [], ["id"])
        ._sliced(df)
        .groupBy("_slice")
        .count()
        .collect()
    ]
    assert len(sizes) <= 64 and max(sizes) < 2.5 * 5000 / len(sizes)
