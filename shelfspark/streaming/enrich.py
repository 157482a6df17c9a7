"""Streaming enrichment of shop records with data from the API collection."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from shelfspark.feeds import SHOP
from shelfspark.functions.books import author_or_placeholder
from shelfspark.operators.catalog import work_by_title
from shelfspark.operators.frames import cached, skew_join, semi_join
from shelfspark.operators.messages import (
    get_accepted_records,
    decode_messages,
    filter_by_feeds,
)
from shelfspark.sources.tables import Store
from shelfspark.streaming.runner import foreach_deduplicated_batch

_ENRICHED_SCHEMA = """
    msg_partition INT, msg_offset BIGINT, title STRING, price DOUBLE, category STRING,
    matched BOOLEAN, author STRING, year INT
"""


class AuthorEnrichment:
    """Looks up the author and year of each shop record by title and appends the result to the `records` table.

    The lookup table, one row per title, is built from the API collection on the first start and is never refreshed.
    """

    def __init__(self, store: Store, api_documents: DataFrame):
        self.store = store
        self.records = store.table("enriched_records", _ENRICHED_SCHEMA)
        self._works = store.table("works_by_title").replace(
            work_by_title(api_documents, ["author", "year"]), label="start"
        )

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        return foreach_deduplicated_batch(
            filter_by_feeds(messages, [SHOP]), self.store, self.apply
        )

    def apply(self, messages: DataFrame, label: str) -> None:
        decoded = get_accepted_records(decode_messages(messages, [SHOP]), SHOP).drop(
            "availability", "rating", "source"
        )
        lookup_columns = (
            col("api_docs").isNotNull().alias("matched"),
            author_or_placeholder().alias("author"),
            "year",
        )
        with cached(decoded) as records:
            enriched = skew_join(
                records, semi_join(self._works.read(), records, "title"), "title"
            )
            self.records.append(
                enriched.select(*records.columns, *lookup_columns), label
            )
