"""General-purpose DataFrame utilities shared by the other operators."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count_if,
    inline,
    lit,
    max_by,
    struct,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import StructType

from shelfspark.sources.folders import new_scratch_path

# Approximate number of input bytes that `map_rows` converts to Python objects at a time.
SLICE_BYTES = 2**19


def skew_join(
    rows: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join rows with potentially skewed join keys to a lookup table that has few rows per key.

    Adaptive query execution (AQE) splits a hot key across tasks, but only if both sides of the join come directly from
    a shuffle. A table that was just grouped by the join key does not, which would silently disable skew handling. Also
    joining on the key's hash forces a separate shuffle. Spark still broadcasts the lookup table if it is small enough.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    rows, lookup = (
        df.withColumn("_key_hash", xxhash64(*join_keys)) for df in (rows, lookup)
    )
    return rows.join(lookup, ["_key_hash", *join_keys], how).drop("_key_hash")


def prevent_broadcast(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join for exploded rows, which Spark might otherwise broadcast based on their source's size."""
    return rows.hint("merge")


def semi_join(rows: DataFrame, batch: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Return the rows whose join key appears in `batch`. If the batch is small, `rows` is scanned without a shuffle."""
    join_keys = [on] if isinstance(on, str) else list(on)
    return skew_join(rows, batch.select(join_keys).distinct(), join_keys, "left_semi")


def last_row_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Column | str, fields: Sequence[str]
) -> DataFrame:
    """Return `fields` from each group's last row, including nulls. Partial aggregation reduces the shuffle size."""
    return (
        rows.groupBy(*keys)
        .agg(max_by(struct(*fields), order_by).alias("_last"))
        .select(*keys, "_last.*")
    )


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first `limit` rows of each group, with their row number in `place`.

    Spark applies the limit before the shuffle, so large groups do not cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("place", row_number).where(col("place") <= limit)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def evaluate_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like `withColumns`, using a generator to stop predicate pushdown from evaluating them again."""
    other_columns = [name for name in rows.columns if name not in columns]
    return rows.withColumns(columns).select(
        *other_columns, inline(array(struct(*columns)))
    )


def with_parsed_json(rows: DataFrame, text: Column, schema: str) -> DataFrame:
    """Parse `text` as JSON, adding `is_json` and `parsed` columns.

    `is_json` is true if the text is exactly one JSON value with no duplicate keys. `parsed` holds that value cast to
    `schema`, and is null wherever the value does not match it.

    Spark's parser ignores anything after the first value. To detect trailing content, the text is parsed as the first
    element of an array, followed by its own hash as a sentinel. The sentinel is only read back as the second element if
    there is no trailing content. The steps are separate projections because one expression would parse the text twice.
    """
    wrapped_json = concat(
        lit("["), "_text", lit(","), col("_seal").cast("string"), lit("]")
    )
    validated = (
        rows.withColumn("_text", text)
        .withColumn("_seal", xxhash64("_text"))
        .withColumn("_sealed", try_parse_json(wrapped_json))
        .withColumn(
            "is_json",
            try_variant_get("_sealed", "$[1]", "bigint").eqNullSafe(col("_seal")),
        )
    )
    parsed = when(col("is_json"), try_variant_get("_sealed", "$[0]", schema))
    return evaluate_once(validated, is_json=col("is_json"), parsed=parsed).drop(
        "_text", "_seal", "_sealed"
    )


def create_local_df(
    spark: SparkSession, schema_ddl: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from local rows via Arrow, so reading it needs no Python worker and Spark knows its size."""
    schema = StructType.fromDDL(schema_ddl)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )
    return spark.createDataFrame(table, schema)


def ensure_min_partitions(rows: DataFrame) -> DataFrame:
    """Repartition a table that is stored in too few files to use every core. Large tables are returned unchanged."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    is_small = rows.rdd.getNumPartitions() <= parallelism
    return (
        rows.repartition(parallelism)
        if is_small and len(rows.inputFiles()) < parallelism
        else rows
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once by writing it to Parquet in the shared scratch directory and reading it back.

    This truncates lineage and survives executor loss. Unlike a checkpoint, it also provides accurate size statistics,
    which Spark uses to decide whether the result is safe to broadcast.
    """
    path = new_scratch_path(rows.sparkSession)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_and_count(rows: DataFrame, counted: Column) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and, in the same pass, count the rows that match the `counted` predicate."""
    observation = Observation()
    return (
        materialize(rows.observe(observation, count_if(counted).alias("rows"))),
        observation.get["rows"],
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse across actions in a `with` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def map_rows(
    rows: DataFrame,
    func: Callable,
    input_cols: Sequence[str],
    keep_cols: Sequence[str],
    output_ddl: str,
) -> DataFrame:
    """Apply `func` to each row's `input_cols`, returning `keep_cols` plus the result column defined by `output_ddl`.

    Rows are sent to Python in Arrow batches, and inputs not in `keep_cols` are not sent back to the JVM. Unlike a
    scalar UDF, the call cannot be inlined into a filter and evaluated twice. Inputs must be string or binary columns.
    Inputs and results take several times more memory as Python objects, so each batch is processed in slices of about
    `SLICE_BYTES`, split at row boundaries.
    """
    (output_field,) = StructType.fromDDL(output_ddl)
    arrow_type = to_arrow_type(output_field.dataType)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            end_offsets = np.cumsum(
                sum(
                    pc.binary_length(batch.column(name)).fill_null(0).to_numpy()
                    for name in input_cols
                )
            )
            for start, end in pairwise(
                [
                    0,
                    *np.flatnonzero(np.diff(end_offsets // SLICE_BYTES)) + 1,
                    len(batch),
                ]
            ):
                batch_slice = batch[start:end]
                results = map(
                    func, *(batch_slice.column(name).to_pylist() for name in input_cols)
                )
                yield batch_slice.select(list(keep_cols)).append_column(
                    output_field.name, pa.array(list(results), arrow_type)
                )

    schema = StructType([*(rows.schema[name] for name in keep_cols), output_field])
    return rows.select(*dict.fromkeys([*keep_cols, *input_cols])).mapInArrow(
        process_batches, schema
    )
