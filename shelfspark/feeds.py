"""Per-feed configuration for the API and shop feeds."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit

from shelfspark import schemas
from shelfspark.functions.books import title_author_key, work_id
from shelfspark.operators.normalize import (
    API_SOURCE,
    SHOP_SOURCE,
    normalize_api,
    normalize_shop,
)


@dataclass(frozen=True)
class Feed:
    """Configuration for ingesting one type of book record from a raw table, through a topic, into a collection."""

    name: str
    raw_table: str
    topic: str
    stored_table: str
    collection: str
    record_schema: str
    source: str
    normalize: Callable[[DataFrame], DataFrame]
    key: Callable[[], Column]
    key_fields: Callable[[], dict[tuple[str, ...], Column]]
    """Candidate key field sets in priority order, each mapped to a condition that checks whether a row has that key."""

    @property
    def fields(self) -> list[str]:
        return [field.split()[0] for field in self.record_schema.split(", ")]

    @property
    def collection_schema(self) -> str:
        return schemas.INPUT_SCHEMAS[self.stored_table]

    @property
    def streamed_schema(self) -> str:
        return f"{schemas.MESSAGE_METADATA_SCHEMA}, {self.record_schema}"


def api_key() -> Column:
    """Return the record key: the work id, else title and author, else null. Prefixes keep the key types distinct."""
    return coalesce(concat(lit("i"), work_id()), concat(lit("t"), title_author_key()))


def shop_key() -> Column:
    """Return the title as the record key. A record without a title has a null key."""
    return col("title")


API = Feed(
    name="api",
    raw_table="api_feed",
    topic="books_api",
    stored_table="stored_api",
    collection="books_api",
    record_schema=schemas.API_RECORD_SCHEMA,
    source=API_SOURCE,
    normalize=normalize_api,
    key=api_key,
    key_fields=lambda: {
        ("ol_id",): work_id().isNotNull(),
        ("title", "author"): title_author_key().isNotNull(),
    },
)

SHOP = Feed(
    name="scraped",
    raw_table="scraped_feed",
    topic="books_scraping",
    stored_table="stored_scraped",
    collection="books_scraped",
    record_schema=schemas.SHOP_RECORD_SCHEMA,
    source=SHOP_SOURCE,
    normalize=normalize_shop,
    key=shop_key,
    key_fields=lambda: {("title",): shop_key().isNotNull()},
)

FEEDS = (API, SHOP)
ALL_FIELDS = list(dict.fromkeys(API.fields + SHOP.fields))
