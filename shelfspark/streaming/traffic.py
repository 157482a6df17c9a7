"""Streaming topic traffic metrics, aggregated by publish time. Late-arriving messages are always counted."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    floor,
    lit,
    posexplode,
    size,
    when,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from shelfspark.functions.times import epoch_seconds, seconds_between
from shelfspark.operators.frames import union_all
from shelfspark.operators.messages import decode_messages, filter_by_feeds
from shelfspark.sources.tables import Store
from shelfspark.streaming.runner import foreach_deduplicated_batch

# Idle timeout after which a consumer considers its topic drained.
IDLE_SECONDS = 15

_WINDOW_SCHEMA = """
    topic STRING, window_start TIMESTAMP_NTZ, window_end TIMESTAMP_NTZ,
    messages BIGINT, rejected BIGINT, payload_bytes BIGINT
"""
_BURST_SCHEMA = "topic STRING, started_at TIMESTAMP_NTZ, ended_at TIMESTAMP_NTZ, messages BIGINT, partitions ARRAY<INT>"


class TopicRates:
    """Maintains the `windows` table: message, rejection and byte counts per topic and sliding window.

    Each micro-batch appends its partial counts, so late messages are handled without keeping window state in memory.
    """

    def __init__(self, store: Store, length: str = "1 hour", slide: str = "15 minutes"):
        self.store = store
        self.length = length
        self.slide = slide
        self.windows = store.folded_table(
            "topic_rates", _WINDOW_SCHEMA, _merge_window_counts
        )

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        return foreach_deduplicated_batch(
            filter_by_feeds(messages), self.store, self.apply
        )

    def apply(self, messages: DataFrame, batch_label: str) -> None:
        metrics = decode_messages(messages).select(
            "topic",
            "published_at",
            lit(1).alias("messages"),
            col("reason").isNotNull().cast("int").alias("rejected"),
            coalesce(F.length("payload"), lit(0)).alias("payload_bytes"),
        )
        windowed = metrics.withColumn(
            "window", window("published_at", self.length, self.slide)
        )
        window_bounds = {
            "window_start": col("window.start"),
            "window_end": col("window.end"),
        }
        self.windows.append(
            _merge_window_counts(windowed.withColumns(window_bounds)), batch_label
        )


class PublishBursts:
    """Maintains a table of bursts per topic: sessions of consecutive messages at most `idle_seconds` apart.

    A session window would shuffle all of a topic's messages to a single task. Instead, messages are pre-aggregated in
    parallel into time buckets of `idle_seconds`, which are too short to contain a session gap. Only these buckets,
    whose count is bounded by elapsed time, are merged with the existing bursts.
    """

    def __init__(self, store: Store, idle_seconds: int = IDLE_SECONDS):
        self.store = store
        self.idle_seconds = idle_seconds
        self._table = store.table("publish_bursts", _BURST_SCHEMA)

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        return foreach_deduplicated_batch(
            messages.drop("payload"), self.store, self.apply
        )

    def apply(self, messages: DataFrame, batch_label: str) -> None:
        time_bucket = floor(
            epoch_seconds(col("published_at")) / self.idle_seconds
        ).alias("cell")
        buckets = messages.groupBy("topic", time_bucket).agg(
            F.min("published_at").alias("started_at"),
            F.max("published_at").alias("ended_at"),
            count("*").alias("messages"),
            collect_set("msg_partition").alias("partitions"),
        )
        self._table.replace(
            self._merge(union_all([buckets.drop("cell"), self._table.read()])),
            batch_label,
        )

    def bursts(self) -> DataFrame:
        return (
            self._table.read()
            .withColumn("partition_count", size("partitions").cast("bigint"))
            .drop("partitions")
        )

    def _merge(self, intervals: DataFrame) -> DataFrame:
        topic_window = Window.partitionBy("topic").orderBy("started_at")
        max_prev_end = F.max("ended_at").over(
            topic_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            intervals.withColumn(
                "after_gap",
                seconds_between(max_prev_end, col("started_at")) > self.idle_seconds,
            )
            .withColumn("burst", count_if("after_gap").over(topic_window))
            .select("*", posexplode("partitions").alias("index", "msg_partition"))
            .groupBy("topic", "burst")
            .agg(
                F.min("started_at").alias("started_at"),
                F.max("ended_at").alias("ended_at"),
                F.sum(when(col("index") == 0, col("messages"))).alias("messages"),
                collect_set("msg_partition").alias("partitions"),
            )
            .drop("burst")
        )


def _merge_window_counts(counts: DataFrame) -> DataFrame:
    totals = (
        F.sum(name).alias(name) for name in ("messages", "rejected", "payload_bytes")
    )
    return counts.groupBy("topic", "window_start", "window_end").agg(*totals)
