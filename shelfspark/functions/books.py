"""Column expressions for book records. Each function references its input columns by their record field names."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    coalesce,
    col,
    concat,
    lit,
    octet_length,
    split,
    transform,
    when,
)

from shelfspark.functions.numbers import finite_or_null
from shelfspark.functions.text import (
    UNKNOWN,
    WHITESPACE,
    empty_to_null,
    lower_case,
    trim_text,
)

AUTHOR_SEPARATOR = ", "
AUTHOR_PLACEHOLDER = "-"
STAR_RATINGS = (1, 2, 3, 4, 5)


def work_id() -> Column:
    """Return the API work id, or null if it is missing or empty."""
    return empty_to_null("ol_id")


def title_author_key() -> Column:
    """Build a composite key from title and author, null if either is null. The length prefix prevents collisions."""
    return concat(octet_length("title").cast("string"), lit(":"), "title", "author")


def author_names() -> Column:
    """Split the delimited author string into distinct names."""
    return array_distinct(array_remove(split("author", AUTHOR_SEPARATOR), ""))


def author_or_placeholder() -> Column:
    return coalesce("author", lit(AUTHOR_PLACEHOLDER))


def normalized_subjects() -> Column:
    """Return the distinct non-empty subjects, trimmed and lowercased."""
    cleaned = transform(
        coalesce("subjects", array()),
        lambda subject: lower_case(trim_text(subject, WHITESPACE)),
    )
    return array_distinct(F.filter(cleaned, lambda subject: subject != ""))


def has_valid_price() -> Column:
    """Check that the price is positive and finite; 0 is the sentinel for an unparseable price."""
    return (col("price") > 0) & finite_or_null("price").isNotNull()


def valid_price() -> Column:
    return when(has_valid_price(), col("price"))


def star_rating() -> Column:
    """Return the rating if it is between 1 and 5, otherwise null."""
    return when(col("rating").between(STAR_RATINGS[0], STAR_RATINGS[-1]), col("rating"))


def known_category() -> Column:
    """Return the category, or null if it is missing or a placeholder."""
    return when(~col("category").isin("", UNKNOWN), col("category"))


def stock_status(availability: Column) -> Column:
    """Map availability text to 'in', 'out' or 'other' by its prefix, ignoring ASCII case."""
    return (
        when(availability.rlike("(?i)^in stock"), "in")
        .when(availability.rlike("(?i)^out of stock"), "out")
        .otherwise("other")
    )
