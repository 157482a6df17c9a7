"""Maintain the metrics snapshot incrementally, without re-aggregating the collections for every batch.

Each batch looks up the affected books, retracts their old values and adds their new ones:

* `tallies` counts books per category, rating and price. Counts can be retracted exactly, and the minimum, maximum and
  mean price are derived from the prices with a nonzero count.
* `leaders` buffers, for each top-N list, all books down to a cutoff rank. The collection is rescanned only when updates
  have evicted so many books from the buffer that the list cannot be filled.
"""

from functools import partial
from operator import call

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, stack, struct, when

from shelfspark.feeds import API, FEEDS, SHOP, Feed
from shelfspark.operators import metrics, upsert
from shelfspark.operators.frames import semi_join, union_all
from shelfspark.schemas import MESSAGE_SEQ_SCHEMA
from shelfspark.session import run_concurrently
from shelfspark.sources.collections import snapshot_table
from shelfspark.sources.tables import Store
from shelfspark.streaming.collections import CollectionStream, messages_to_changes

TOP_N_BUFFER_SIZE = 1000

_COUNT_KEY_COLUMNS = ("collection", "category", "rating", "price")
_COUNTS_SCHEMA = (
    "collection STRING, category STRING, rating INT, price DOUBLE, books BIGINT"
)
_TOP_CANDIDATE_SCHEMA = f"identity STRING, first_seq {MESSAGE_SEQ_SCHEMA}, title STRING, price DOUBLE, rating INT, category STRING"


class SnapshotStream(CollectionStream):
    """Builds both collections from scratch and overwrites the `snapshot` table after every batch."""

    def __init__(self, store: Store, reserve: int = TOP_N_BUFFER_SIZE):
        super().__init__(store, *FEEDS)
        self.reserve = max(reserve, metrics.TOP_N)
        self.snapshot = snapshot_table(store)
        self._tallies = store.folded_table("tallies", _COUNTS_SCHEMA, _merge_counts)
        self._leaders = {
            measure: store.table(f"leaders_by_{measure}", _TOP_CANDIDATE_SCHEMA)
            for measure in metrics.MEASURES
        }

    def apply(self, decoded: DataFrame, label: str) -> None:
        # Write the changelog first, so that a retry doesn't look up old values that are already overwritten.
        batch_changelog = union_all(self._revisions(decoded, feed) for feed in FEEDS)
        changelog = (
            self.store.table("last_revisions").replace(batch_changelog, label).read()
        )
        updated_books = changelog.filter(
            (col("collection") == SHOP.collection) & (col("books") > 0)
        )
        tasks = [
            partial(super().apply, decoded, label),
            partial(self._tallies.append, _merge_counts(changelog), label),
            *(
                partial(self._rerank, measure, updated_books, label)
                for measure in metrics.MEASURES
            ),
        ]
        run_concurrently(self.store.spark, call, tasks)
        self.refresh()

    def refresh(self) -> None:
        counts = self._tallies.read()
        api_counts, shop_counts = (
            counts.filter(col("collection") == feed.collection) for feed in (API, SHOP)
        )
        snapshot = metrics.assemble_snapshot(
            api_counts.agg(coalesce(F.sum("books"), lit(0))).scalar(),
            metrics.summarize_shop(shop_counts, weight=col("books")),
            {measure: table.read() for measure, table in self._leaders.items()},
            position="first_seq",
        )
        self.snapshot.replace(snapshot)

    def _revisions(self, decoded: DataFrame, feed: Feed) -> DataFrame:
        """Return a changelog with each affected book's before image (`books` = -1) and after image (`books` = 1)."""
        document_key = upsert.document_key(feed.key(), col("first_seq"))
        changes = messages_to_changes(decoded, feed).withColumn(
            "identity", document_key
        )
        stored = (
            self._tables[feed]
            .read_unfolded()
            .withColumns({"identity": document_key, "stored": lit(True)})
        )
        book = struct(
            *(field for field in ("title", *_COUNT_KEY_COLUMNS) if field in feed.fields)
        )
        versions = stack(lit(2), lit(-1), "before", lit(1), "after").alias(
            "books", "book"
        )
        return (
            union_all([changes, semi_join(stored, changes, "identity")])
            .groupBy("identity")
            .agg(
                F.min("first_seq").alias("first_seq"),
                max_by(book, when(col("stored"), col("last_seq"))).alias("before"),
                max_by(book, "last_seq").alias("after"),
            )
            .select("identity", "first_seq", versions)
            .dropna(subset="book")
            .select(
                lit(feed.collection).alias("collection"),
                "identity",
                "first_seq",
                "books",
                "book.*",
            )
        )

    def _rerank(self, measure: str, updated_books: DataFrame, label: str) -> None:
        table = self._leaders[measure]
        top_books = table.read()
        # No book outside the buffer outranks its last entry, so only updated books can have entered it.
        ranking_key = metrics.ranking_key(measure, "first_seq")
        candidates = _upsert_books(top_books, updated_books).filter(
            ranking_key <= top_books.agg(F.max(ranking_key)).scalar()
        )
        if candidates.count() < metrics.TOP_N:
            candidates = _upsert_books(
                upsert.latest_change_per_key(self._tables[SHOP].read_unfolded(), SHOP),
                updated_books,
            )
        table.replace(
            metrics.get_top_books(
                candidates, measure, self.reserve, "first_seq"
            ).select(top_books.columns),
            label,
        )


def _upsert_books(books: DataFrame, updated_books: DataFrame) -> DataFrame:
    return union_all(
        [books.join(updated_books, "identity", "left_anti"), updated_books]
    )


def _merge_counts(tallies: DataFrame) -> DataFrame:
    return (
        tallies.groupBy(*_COUNT_KEY_COLUMNS)
        .agg(F.sum("books").alias("books"))
        .filter(col("books") != 0)
    )
