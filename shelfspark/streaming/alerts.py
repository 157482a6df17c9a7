"""Streaming price drop alerts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by
from pyspark.sql.streaming import DataStreamWriter

from shelfspark.operators.frames import semi_join, union_all
from shelfspark.operators.history import filter_with_price
from shelfspark.operators.normalize import normalize_shop
from shelfspark.operators.ordered import SlicedWindow, lag
from shelfspark.sources.tables import Store
from shelfspark.streaming.runner import foreach_batch

ALERT_PRICE_RATIO = 0.8
# A batch is large if its row count is at least this fraction of the stored price history.
LARGE_BATCH_SHARE = 0.1

_ALERT_SCHEMA = "seq BIGINT, title STRING, seen_at TIMESTAMP_NTZ, old_price DOUBLE, new_price DOUBLE"


class PriceDropAlerts:
    """Appends to `alerts` when a price falls below a fraction of the book's previous price, ordered by `seq`.

    Each title's latest price is stored in a table, because per-key state in Python would send all records of a hot key
    through one task. The price history is stored too, but read only if a batch has an out-of-order record. Such a record
    can trigger or invalidate the next record's alert, so the alerts for that batch's titles are then recomputed.

    Filtering the history to a large batch's titles would shuffle it once for the filter and again for the comparison.
    If such a batch overlaps the history, all titles are recomputed in one pass, at a cost proportional to the batch.
    """

    def __init__(self, store: Store, threshold_ratio: float = ALERT_PRICE_RATIO):
        self.store, self.below = store, threshold_ratio
        self.alerts = store.table("price_drop_alerts", _ALERT_SCHEMA)
        self._prices = store.table(
            "prices", "title STRING, seq BIGINT, price DOUBLE, seen_at TIMESTAMP_NTZ"
        )
        self._last_prices = store.folded_table(
            "last_prices",
            "title STRING, seq BIGINT, price DOUBLE",
            _latest_price_per_title,
        )

    def writer(self, records: DataFrame) -> DataStreamWriter:
        prices = filter_with_price(normalize_shop(records)).select(
            "title", "seq", "price", "seen_at"
        )
        return foreach_batch(prices, self.store, self.apply)

    def apply(self, prices: DataFrame, label: str) -> None:
        batch_size, min_seq = prices.agg(count("*"), F.min("seq")).first()
        last_prices = self._last_prices.read_unfolded()
        newer_prices = last_prices.filter(col("seq") >= min_seq)
        overlaps_history = not newer_prices.isEmpty()
        min_seq_by_title = prices.groupBy("title").agg(F.min("seq").alias("first_seq"))
        # Write alerts first, so that a retry never computes them from stored prices that include its own batch.
        if (
            overlaps_history
            and batch_size >= LARGE_BATCH_SHARE * self._prices.read().count()
        ):
            history = union_all([prices, self._prices.read()])
            self.alerts.replace(self._drops(history, like=history), label)
        elif (
            overlaps_history
            and not newer_prices.join(min_seq_by_title, "title")
            .filter("seq >= first_seq")
            .isEmpty()
        ):
            history = union_all(
                [prices, semi_join(self._prices.read(), prices, "title")]
            )
            unaffected_alerts = self.alerts.read().join(
                min_seq_by_title, "title", "left_anti"
            )
            self.alerts.replace(
                union_all([self._drops(history, like=history), unaffected_alerts]),
                label,
            )
        else:
            previous_prices = semi_join(last_prices, prices, "title")
            self.alerts.append(
                self._drops(union_all([prices, previous_prices]), like=prices), label
            )
        self._prices.append(prices, label)
        self._last_prices.append(_latest_price_per_title(prices), label)

    def _drops(self, prices: DataFrame, like: DataFrame) -> DataFrame:
        """Detect price drops. Rows without `seen_at` only supply the previous price and never alert again."""
        with_old_price = SlicedWindow(like, ["title"], ["seq"]).scan(
            prices, old_price=lag(col("price"))
        )
        drops = with_old_price.filter(
            col("seen_at").isNotNull() & (col("price") < self.below * col("old_price"))
        )
        return drops.select(
            "seq", "title", "seen_at", "old_price", col("price").alias("new_price")
        )


def _latest_price_per_title(prices: DataFrame) -> DataFrame:
    return prices.groupBy("title").agg(
        F.max("seq").alias("seq"), max_by("price", "seq").alias("price")
    )
