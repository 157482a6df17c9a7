"""Column helpers shared by the corpus operators."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    inline,
    lit,
    make_valid_utf8,
    struct,
    transform,
    translate,
)


def whole_text(text: Column | str) -> Column:
    """Sanitize text for the operators: replace invalid UTF-8 and convert null to an empty string."""
    return coalesce(make_valid_utf8(text), lit(""))


def ascii_lower(text: Column | str) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Spark would otherwise re-evaluate it per element in a lambda."""
    return transform(array(value), lambda x: body(x))[0]


def make_struct(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))


def total(values: Column, zero: int | float = 0) -> Column:
    """Sum an array column. Its elements must have the same type as `zero`."""
    return aggregate(values, lit(zero), lambda acc, x: acc + x)


def with_struct_fields(df: DataFrame, fields: Column) -> DataFrame:
    """Add a struct's fields as columns, replacing existing columns with the same names.

    The struct is expanded with a generator, so it is evaluated once no matter how many fields and filters use it.
    """
    expanded_df = df.select("*", inline(array(fields)))
    new_names = {name.lower() for name in expanded_df.columns[len(df.columns) :]}
    return expanded_df.drop(
        *(df[name] for name in df.columns if name.lower() in new_names)
    )


def flatten_struct(df: DataFrame, struct_col: str, **extra_cols: Column) -> DataFrame:
    """Select the fields of `struct_col` plus `extra_cols`, which replace any fields with the same names.

    Nesting the caller's columns in one struct avoids name collisions with an operator's internal columns.
    """
    names = (
        name
        for name in df.schema[struct_col].dataType.names
        if name.lower() not in extra_cols
    )
    return df.select(
        *(col(struct_col)[name].alias(name) for name in names),
        *(v.alias(k) for k, v in extra_cols.items())
    )
