"""Normalize typed records for storage in the collections. Other columns pass through unchanged."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, lit, nullif

from shelfspark.functions.numbers import finite_or_null
from shelfspark.functions.text import default_then_trim, lower_case, trim_to_null

# Values of the `source` column for the two feeds.
API_SOURCE = "openlibrary"
SHOP_SOURCE = "books_to_scrape"


def normalize_api(records: DataFrame) -> DataFrame:
    """Trim title and author, replace year 0 with null, default subjects to an empty array, and tag the source."""
    return records.withColumns(
        {
            "title": trim_to_null("title"),
            "author": trim_to_null("author"),
            "year": nullif("year", lit(0)),
            "subjects": coalesce("subjects", array()),
            "source": lit(API_SOURCE),
        }
    )


def normalize_shop(records: DataFrame) -> DataFrame:
    """Trim strings, fill missing values with defaults, lowercase the category, and tag the source.

    Fields that are absent from the input schema are not added.
    """
    rules: dict[str, Column] = {
        "title": trim_to_null("title"),
        "price": coalesce(finite_or_null("price"), lit(0.0)),
        "availability": default_then_trim("availability"),
        "rating": coalesce("rating", lit(0)),
        "category": lower_case(default_then_trim("category")),
    }
    applicable_rules = {
        name: rule for name, rule in rules.items() if name in records.columns
    }
    return records.withColumns({**applicable_rules, "source": lit(SHOP_SOURCE)})
