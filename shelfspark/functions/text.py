"""Text cleaning and normalization."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    btrim,
    coalesce,
    col,
    collate,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    struct,
    substring,
    when,
    xxhash64,
)

# The characters with the Unicode White_Space property.
_WHITESPACE_CODE_POINTS = (
    *range(9, 14),
    32,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITESPACE = "".join(map(chr, _WHITESPACE_CODE_POINTS))
# Characters trimmed from record fields: whitespace and the four ASCII separator control characters.
TRIM_CHARS = WHITESPACE + "\x1c\x1d\x1e\x1f"

UNKNOWN = "unknown"
# Field names of the fingerprint struct.
FINGERPRINT_FIELDS = ("high", "low")


def as_column(column: Column | str) -> Column:
    return col(column) if isinstance(column, str) else column


def trim_text(text: Column | str, trim_chars: str = TRIM_CHARS) -> Column:
    """Strip `trim_chars` from both ends of the text. By default, Spark's `trim` only removes ASCII spaces."""
    text = as_column(text)
    # Trimming by a character set is slow, so skip it for text that starts and ends with visible ASCII.
    last_byte = substring(text.cast("binary"), -1, 1)
    is_trimmed = text.between("!", "~") & last_byte.between(b"!", b"~")
    return when(is_trimmed, text).otherwise(btrim(text, lit(trim_chars)))


def empty_to_null(text: Column | str) -> Column:
    return nullif(text, lit(""))


def trim_to_null(text: Column | str) -> Column:
    return empty_to_null(trim_text(text))


def fill_unknown(text: Column | str) -> Column:
    """Replace null or empty text with 'unknown'."""
    text = as_column(text)
    return when(text != "", text).otherwise(UNKNOWN)


def default_then_trim(text: Column | str) -> Column:
    """Replace null or empty text with 'unknown', then trim. Whitespace-only text becomes empty, not 'unknown'."""
    return when(as_column(text) != "", trim_text(text)).otherwise(UNKNOWN)


def lower_case(text: Column | str) -> Column:
    """Lowercase text using the Unicode root locale. Plain `lower` depends on the executor's JVM locale."""
    return lower(collate(text, "UNICODE")).cast("string")


def words(text: Column | str) -> Column:
    """Tokenize text into distinct lowercase words, preserving order. Null input gives an empty array."""
    lowercased = lower_case(coalesce(text, lit("")))
    return array_distinct(
        regexp_extract_all(lowercased, lit(r"[\p{L}\p{M}\p{Nd}]+"), 0)
    )


def case_insensitive_pattern(pattern: str) -> str:
    """Make a Java regular expression case-insensitive, including for non-ASCII characters."""
    return f"(?iU){pattern}"


def fingerprint(*values: Column | str) -> Column:
    """Hash long join keys to 128 bits, enough to make collisions negligible for trillions of keys. Skips nulls."""
    return struct(
        *(
            xxhash64(lit(seed), *values).alias(field)
            for seed, field in enumerate(FINGERPRINT_FIELDS)
        )
    )
