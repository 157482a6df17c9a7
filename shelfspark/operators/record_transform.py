"""Apply a user-defined Python function to each record."""

import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

RecordFunction = Callable[[dict[str, Any]], Mapping[str, Any]]

STOCK_LEVEL_SCHEMA = "in_stock BOOLEAN, units INT"
_IN_STOCK_PATTERN = re.compile(r"In stock(?: \(([0-9]{1,9}) available\))?")


def transform_records(
    records: DataFrame, function: RecordFunction, schema: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Apply `function` to each record. It receives the record as a dict and returns a dict matching `schema`.

    The output has the `keep` columns, `ok`, the schema fields and `error`. If the function raises or its result doesn't
    match the schema, the record is kept with null fields and the error. Other records are unaffected. Prefer
    `DataFrame.transform` for logic that can be written as column expressions, as it is much faster.
    """
    result_schema = StructType.fromDDL(schema).toNullable()
    arrow_type = to_arrow_type(result_schema)

    def try_call(fn: Callable, value: Any) -> tuple[Any, str | None]:
        try:
            return fn(value), None
        except Exception as error:
            return None, ascii(error)

    def validate_schema(result: dict) -> dict:
        pa.array([result], arrow_type)
        return result

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            outcomes = [
                try_call(lambda record: dict(function(record)), record)
                for record in batch.to_pylist()
            ]
            results, schema_error = try_call(
                lambda rows: pa.array([result for result, _ in rows], arrow_type),
                outcomes,
            )
            if schema_error:
                outcomes = [
                    (None, error) if error else try_call(validate_schema, result)
                    for result, error in outcomes
                ]
                results = pa.array([result for result, _ in outcomes], arrow_type)
            errors = pa.array([error for _, error in outcomes], pa.string())
            columns = [
                *batch.select(list(keep)).columns,
                errors.is_null(),
                *results.flatten(),
                errors,
            ]
            yield pa.RecordBatch.from_arrays(columns, output_schema.names)

    passthrough_fields = [records.schema[name] for name in keep]
    output_schema = StructType(
        [
            *passthrough_fields,
            StructField("ok", BooleanType()),
            *result_schema,
            StructField("error", StringType()),
        ]
    )
    return records.mapInArrow(transform_batches, output_schema)


def read_stock_level(record: Mapping[str, Any]) -> dict[str, Any]:
    """Parse a record's availability into `STOCK_LEVEL_SCHEMA` fields. Raise unless it exactly matches a shop format."""
    availability = record["availability"]
    if availability == "Out of stock":
        return {"in_stock": False, "units": 0}
    match = _IN_STOCK_PATTERN.fullmatch(availability or "")
    if not match:
        raise ValueError(f"unrecognized availability: {availability!r}")
    return {"in_stock": True, "units": int(match[1]) if match[1] else None}
