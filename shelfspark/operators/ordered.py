"""Skew-resistant window functions.

A standard window sorts all rows of a key in one task. This module detects hot keys by sampling and range-partitions
each into slices. The window runs within each slice, and a second, small window over per-slice aggregates carries values
across slice boundaries (cut points). The result is identical to a standard window for any choice of cut points.
"""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    from_json,
    get,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    row_number,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from shelfspark.operators.frames import materialize

ROWS_PER_SLICE_SETTING = "spark.shelfspark.rowsPerSlice"
DEFAULT_ROWS_PER_SLICE = 250_000
# Caps the data collected and broadcast. If more cut points would be needed, the slice size increases for all keys.
MAX_CUTS = 2**16 - 1
# Maximum range, including gaps, that one sort key encoding may use. About half a million such ranges fit in a bigint.
MAX_NUMBER_SPAN = 2**44

_SAMPLES_PER_SLICE = 8
_SLICE_COLUMN = "_slice"


class SlicedWindowFunction(NamedTuple):
    """A window function that can be computed slice by slice."""

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    slice_total: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def lag(value: Column) -> SlicedWindowFunction:
    """Return `value` from the previous row, or null on a key's first row. `value` must not be null."""
    return SlicedWindowFunction(
        value, lambda column, window: F.lag(column).over(window), max_by, coalesce
    )


def lead(value: Column) -> SlicedWindowFunction:
    """Return `value` from the next row, or null on a key's last row. `value` must not be null."""
    return SlicedWindowFunction(
        value, lambda column, window: F.lead(column).over(window), min_by, coalesce
    )


def sum_preceding(value: Column) -> SlicedWindowFunction:
    """Return the sum of `value` over all preceding rows, or 0 if there are none."""
    return _before(
        value,
        F.sum,
        lambda local, carried: coalesce(local, lit(0)) + coalesce(carried, lit(0)),
    )


def count_preceding() -> SlicedWindowFunction:
    return sum_preceding(lit(1))


def max_preceding(value: Column) -> SlicedWindowFunction:
    return _before(value, F.max, greatest)


def min_preceding(value: Column) -> SlicedWindowFunction:
    return _before(value, F.min, least)


def _before(
    value: Column,
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
) -> SlicedWindowFunction:
    return SlicedWindowFunction(
        value,
        lambda column, window: aggregate(column).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        lambda column, _order: aggregate(column),
        combine,
    )


class SlicedWindow:
    """A window partitioned by `keys` and sorted by `order`. Keys must not be null; no keys means a global window.

    Cut points are sampled from `like`, which can be any cheap DataFrame with a key distribution similar to the input's.
    """

    def __init__(self, like: DataFrame, keys: Sequence[str], order: Sequence[str]):
        self.keys, self.order = list(keys), list(order)
        self._key_hash = xxhash64(lit(0), *keys)
        self._place = struct(self._key_hash.alias("key_hash"), *order)
        rows_per_slice = int(
            like.sparkSession.conf.get(
                ROWS_PER_SLICE_SETTING, str(DEFAULT_ROWS_PER_SLICE)
            )
        )
        self._cut_count, self._is_cut, self._cuts = self._find_cuts(
            like, rows_per_slice
        )

    @property
    def has_cuts(self) -> bool:
        return self._cut_count > 0

    def scan(self, df: DataFrame, **funcs: SlicedWindowFunction) -> DataFrame:
        """Add one column per window function, named after its keyword argument."""
        if not self.has_cuts:
            window = Window.partitionBy(*self.keys).orderBy(*self.order)
            return df.withColumns(
                {
                    name: fn.combine(fn.over(fn.value, window), lit(None))
                    for name, fn in funcs.items()
                }
            )

        slice_keys = [*self.keys, _SLICE_COLUMN]
        across_slices = Window.partitionBy(*self.keys).orderBy(_SLICE_COLUMN)
        carried = (
            self._sliced(df.filter(self._is_cut))
            .groupBy(*slice_keys)
            .agg(
                *(
                    fn.slice_total(fn.value, struct(*self.order)).alias(name)
                    for name, fn in funcs.items()
                )
            )
            .select(
                *slice_keys,
                struct(
                    *(
                        fn.over(col(n), across_slices).alias(n)
                        for n, fn in funcs.items()
                    )
                ).alias("_carried"),
            )
        )
        within_slice = Window.partitionBy(*slice_keys).orderBy(*self.order)
        # Safe to broadcast: `carried` only contains keys with a cut point, so it has at most 2 * MAX_CUTS rows.
        return (
            self._sliced(df)
            .withColumns(
                {name: fn.over(fn.value, within_slice) for name, fn in funcs.items()}
            )
            .join(broadcast(carried), slice_keys, "left")
            .withColumns(
                {
                    name: fn.combine(col(name), col("_carried")[name])
                    for name, fn in funcs.items()
                }
            )
            .select(*dict.fromkeys([*df.columns, *funcs]))
        )

    def _find_cuts(
        self, df: DataFrame, rows_per_slice: int
    ) -> tuple[int, Column, Column]:
        """Return the cut point count, a predicate matching hot keys, and the cut points as a constant sorted array."""
        samples_per_slice = min(_SAMPLES_PER_SLICE, rows_per_slice)
        cut_points = (
            df.sample(samples_per_slice / rows_per_slice, seed=0)
            .select(self._place.alias("place"))
            .withColumn(
                "rank",
                row_number().over(
                    Window.partitionBy("place.key_hash").orderBy("place")
                ),
            )
            .filter(col("rank") % samples_per_slice == 0)
            .limit(MAX_CUTS + 1)
        )
        aggregates = (
            F.count("*"),
            collect_set("place.key_hash"),
            to_json(collect_list("place")),
        )
        count, key_hashes, cut_points_json = cut_points.agg(*aggregates).first()
        if count > MAX_CUTS:
            return self._find_cuts(df, 4 * rows_per_slice)
        cut_points_array = from_json(
            lit(cut_points_json), ArrayType(cut_points.schema["place"].dataType)
        )
        return count, self._key_hash.isin(key_hashes), sort_array(cut_points_array)

    def _sliced(self, df: DataFrame) -> DataFrame:
        """Add the slice ID by binary search: the number of cut points at or before the row, or 0 for unsliced keys."""

        def advance(index: Column, step: Column) -> Column:
            return when(
                get(self._cuts, index + step - 1) <= col("_place"), index + step
            ).otherwise(index)

        steps = lit(
            [2**power for power in reversed(range(self._cut_count.bit_length()))]
        )
        slice_id = when(col("_place").isNotNull(), F.aggregate(steps, lit(0), advance))
        with_sort_key = df.withColumn("_place", when(self._is_cut, self._place))
        return with_sort_key.withColumn(_SLICE_COLUMN, coalesce(slice_id, lit(0))).drop(
            "_place"
        )


class SortKeyEncoder:
    """Encode integer sort columns as one order-preserving number. Values must lie within the ranges found in `like`.

    Gaps are allowed, so the columns are packed as the digits of a mixed-radix number, which avoids a sort. Falls back
    to sequential row numbering only when the encoded range would exceed `MAX_NUMBER_SPAN`.
    """

    def __init__(self, like: DataFrame, order: Sequence[str]):
        bounds = like.agg(
            *(array(F.min(column), F.max(column)) for column in order)
        ).first()
        self._digits = {
            column: (low or 0, (high or 0) - (low or 0) + 1)
            for column, (low, high) in zip(order, bounds)
        }
        self.needs_sort = (
            math.prod(radix for _, radix in self._digits.values()) > MAX_NUMBER_SPAN
        )

    def add(self, df: DataFrame, name: str, first: int) -> DataFrame:
        """Add the encoded sort key as column `name`, offset so that every value is at least `first`."""
        if self.needs_sort:
            numbered = SlicedWindow(df, [], list(self._digits)).scan(
                df, _number=count_preceding()
            )
            return numbered.withColumn(name, col("_number") + first).drop("_number")
        return df.withColumn(name, self.number() + first)

    def number(self) -> Column:
        """Return the zero-based encoded sort key. Only valid when `needs_sort` is false."""
        encoded = lit(0).cast("bigint")
        for column, (min_value, radix) in self._digits.items():
            encoded = encoded * radix + (col(column).cast("bigint") - min_value)
        return encoded


def run_length_encode(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Collapse each run of consecutive rows with equal `values` into its first row.

    Adds a one-based `run_number`, `run_length`, and `next_run`: the `order` columns of the row after the run, if any.
    """
    window = SlicedWindow(df, keys, order)
    state = struct(*values)
    indexed = window.scan(
        df, _before=lag(state), _after=lead(lit(True)), _index=count_preceding()
    )
    is_run_start = ~state.eqNullSafe(col("_before"))
    is_last_row = col("_after").isNull()
    # Keep each key's last row for now, because it is needed to compute the length of the final run.
    boundaries = indexed.withColumn("_starts", is_run_start).filter(
        col("_starts") | is_last_row
    )
    # Materialize to avoid recomputation: `scan` reads its input twice when any key is sliced.
    boundaries = materialize(boundaries) if window.has_cuts else boundaries
    boundary = struct("_starts", "_index", struct(*order).alias("place"))
    with_next_boundary = window.scan(
        boundaries, _runs_before=count_preceding(), _next=lead(boundary)
    )
    end = when(col("_next._starts"), col("_next._index")).otherwise(
        coalesce("_next._index", "_index") + 1
    )
    return with_next_boundary.filter("_starts").select(
        *df.columns,
        (col("_runs_before") + 1).alias("run_number"),
        (end - col("_index")).alias("run_length"),
        when(col("_next._starts"), col("_next.place")).alias("next_run"),
    )
