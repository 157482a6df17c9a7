"""Helpers for building small test tables and comparing results."""

import math
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfspark import schemas


def create_arrow_table(schema: str, rows: Iterable[Mapping | Sequence]) -> pa.Table:
    """Build an Arrow table from dicts (missing fields become null) or tuples in schema order."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables as Parquet and return the directory. Tables not provided are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in schemas.INPUT_SCHEMAS.items():
        table = create_arrow_table(schema, tables.get(name, []))
        source_columns = [
            column
            for column in table.column_names
            if column not in ("first_seq", "last_seq")
        ]
        pq.write_table(table.select(source_columns), data_dir / f"{name}.parquet")
    return str(data_dir)


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def query_rows(data_dir: str, query: str) -> list[dict]:
    connection = duckdb.connect()
    for table in schemas.INPUT_SCHEMAS:
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
        )
    result = connection.sql(query)
    return [dict(zip(result.columns, row)) for row in result.fetchall()]


def collect_dicts(df: DataFrame) -> list[dict]:
    return [row.asDict(recursive=True) for row in df.collect()]


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls first."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def assert_same_rows(df: DataFrame, expected: Iterable[Mapping]) -> None:
    """Assert that the rows match, ignoring order and allowing a small floating-point tolerance."""
    columns, expected = df.columns, list(expected)
    assert all(
        set(row) == set(columns) for row in expected
    ), f"{columns} are not {list(expected[0])}"

    def sort_rows(rows: Iterable[Mapping]) -> list[list]:
        def sort_key(values: list) -> tuple:
            non_floats = [value for value in values if not isinstance(value, float)]
            return repr(non_floats), [
                f"{value + 0.0:.6e}" for value in values if isinstance(value, float)
            ]

        return sorted(
            ([row[column] for column in columns] for row in rows), key=sort_key
        )

    actual_rows = sort_rows(collect_dicts(df))
    expected_rows = sort_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{columns}: got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _values_match(ours, theirs) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(ours) and math.isnan(theirs)
        )
    return ours == theirs and type(ours) is type(theirs)
