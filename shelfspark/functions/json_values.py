"""Helpers for loosely typed JSON. Coercion depends on the JSON type: as a rating, 4.5 becomes 4 but "4.5" is null."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    btrim,
    coalesce,
    is_variant_null,
    lit,
    lower,
    schema_of_variant,
    struct,
    substring_index,
    to_json,
    try_validate_utf8,
    when,
)

from shelfspark.functions.numbers import parse_decimal, parse_integer

# Schema type for fields that must be JSON strings: any value converts to STRING, but only strings convert to BINARY.
STRING_ONLY = "BINARY"

# Serialized forms of false, zero and empty containers.
_FALSY_JSON_LITERALS = ("false", "0", "0.0", "-0.0", "[]", "{}")


def encode_json(*fields: Column | str) -> Column:
    """Serialize the fields as a UTF-8 JSON object, including null fields."""
    return to_json(struct(*fields), {"ignoreNullFields": "false"}).cast("binary")


def decode_utf8(payload: Column) -> Column:
    """Decode bytes as UTF-8, returning null if they are invalid."""
    return try_validate_utf8(payload.cast("string"))


def filter_strings(elements: Column) -> Column:
    """Return the strings of an array parsed as `ARRAY<STRING_ONLY>`, in order. Null input gives an empty array."""
    return coalesce(array_compact(elements).cast("array<string>"), array())


def json_type(value: Column) -> Column:
    """Return a variant's JSON type: 'null', 'boolean', 'number', 'string', 'array' or 'object'."""
    type_name = substring_index(schema_of_variant(value), "<", 1)
    return (
        when(type_name == "VOID", "null")
        .when(type_name.isin("BOOLEAN", "STRING", "ARRAY", "OBJECT"), lower(type_name))
        .when(type_name.isNotNull(), "number")
    )


class LooseValue(NamedTuple):
    """A JSON value of any type, stored as its text and a flag for whether it was a string."""

    text: Column
    quoted: Column

    @staticmethod
    def pack(value: Column) -> Column:
        """Convert a variant to a struct of `text` and `quoted`."""
        is_string = schema_of_variant(value) == "STRING"
        # `to_json` is much faster than casting. The only difference is that it quotes infinite numbers.
        serialized = btrim(to_json(value), lit('"'))
        text = when(is_string, value.cast("string")).when(
            ~is_variant_null(value), serialized
        )
        return struct(text.alias("text"), is_string.alias("quoted"))

    @classmethod
    def unpack(cls, packed: Column) -> "LooseValue":
        return cls(packed["text"], packed["quoted"])

    def is_void(self) -> Column:
        """Check whether the value is missing or falsy: null, false, zero, "", [] or {}."""
        return self.text.isNull() | when(self.quoted, self.text == "").otherwise(
            self.text.isin(*_FALSY_JSON_LITERALS)
        )

    def is_not_text(self) -> Column:
        """Check for a non-string value in a text field. Falsy values count as missing, not as a type mismatch."""
        return ~self.is_void() & ~self.quoted

    def as_text(self) -> Column:
        return when(self.quoted, self.text)

    def as_double(self) -> Column:
        """Coerce a number, true (as 1) or a decimal string to a double. Anything else gives null."""
        return when(self.quoted, parse_decimal(self.text)).otherwise(self._number())

    def as_integer(self) -> Column:
        """Coerce a number (truncated), true (as 1) or an integer string to a 32-bit int; null if invalid or too big."""
        return when(self.quoted, parse_integer(self.text)).otherwise(
            self._number().try_cast("int")
        )

    def _number(self) -> Column:
        return when(self.text == "true", 1.0).otherwise(self.text.try_cast("double"))
