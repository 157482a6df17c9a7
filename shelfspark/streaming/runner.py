"""Shared utilities for streaming jobs.

Each job returns a `DataStreamWriter` with its checkpoint location set. Start it with any trigger to consume a live
source, or pass it to `run_until_drained`.
"""

from collections.abc import Callable, Mapping
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, col, expr, lit, shiftright
from pyspark.sql.streaming import DataStreamWriter

from shelfspark.operators.frames import cached, semi_join
from shelfspark.schemas import MESSAGE_ID_COLUMNS
from shelfspark.session import session_settings, get_shuffle_partitions
from shelfspark.sources.tables import FoldedTable, Store

BatchHandler = Callable[[DataFrame, str], None]

# Delivered offsets are tracked in a bitmap: one bit per offset, 64 consecutive offsets per word.
_BITMAP_KEY_COLUMNS = ["topic", "msg_partition", "word"]
_DELIVERY_BITMAP_SCHEMA = (
    "topic STRING, msg_partition INT, word BIGINT, bits BIGINT, deliveries BIGINT"
)


class StreamingJob(Protocol):
    store: Store

    def writer(self, *streams: DataFrame) -> DataStreamWriter: ...


def foreach_batch(
    stream: DataFrame,
    store: Store,
    handler: BatchHandler,
    settings: Mapping[str, str] | None = None,
) -> DataStreamWriter:
    """Call `handler(batch, label)` for every non-empty micro-batch. Writes that use the label are idempotent on retry.

    The batch is computed with `settings` applied, regardless of who starts the stream.
    """

    def process_batch(batch: DataFrame, label: str) -> None:
        with session_settings(batch.sparkSession, settings or {}), cached(batch):
            if batch.count():
                handler(batch, label)

    return _build_checkpointed_writer(stream, store, process_batch)


def foreach_deduplicated_batch(
    messages: DataFrame, store: Store, handler: BatchHandler
) -> DataStreamWriter:
    """Like `foreach_batch`, but drop redelivered messages, no matter how late the duplicates arrive."""
    delivered_offsets = store.folded_table(
        "delivered_offsets", _DELIVERY_BITMAP_SCHEMA, _merge_bitmaps
    )
    return _build_checkpointed_writer(
        messages,
        store,
        lambda batch, label: handler(
            _deduplicate_messages(batch, delivered_offsets, label), label
        ),
    )


def run_until_drained(writer: DataStreamWriter) -> None:
    """Resume from the checkpoint, process all currently available data, and stop."""
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _build_checkpointed_writer(
    stream: DataFrame, store: Store, handler: BatchHandler
) -> DataStreamWriter:
    writer = stream.writeStream.option("checkpointLocation", f"{store.path}/progress")
    return writer.foreachBatch(
        lambda batch, batch_id: handler(batch, f"batch{batch_id}")
    )


def _deduplicate_messages(
    messages: DataFrame, delivered_offsets: FoldedTable, label: str
) -> DataFrame:
    """Keep only first deliveries. Their offsets are recorded under `label`, so a retry returns the same messages.

    In the common case of a batch without duplicates, the messages are returned unchanged and are never shuffled.
    """
    with_word_index = messages.withColumn("word", shiftright("msg_offset", 6))
    bit_mask = expr("shiftleft(1L, CAST(msg_offset & 63 AS INT))")
    words = _merge_bitmaps(
        with_word_index.withColumns({"bits": bit_mask, "deliveries": lit(1)})
    )
    if delivered_offsets.exists():
        existing_words = _merge_bitmaps(
            semi_join(delivered_offsets.read_unfolded(), words, _BITMAP_KEY_COLUMNS)
        ).select(*_BITMAP_KEY_COLUMNS, col("bits").alias("known"))
        new_bits = expr("bits & ~coalesce(known, 0)")
        words = (
            words.join(existing_words, _BITMAP_KEY_COLUMNS, "left")
            .withColumn("bits", new_bits)
            .drop("known")
        )
    new_words = delivered_offsets.append(words, label).read_labelled(label)
    if new_words.filter(bit_count("bits") < col("deliveries")).isEmpty():
        return messages
    new_messages = with_word_index.join(new_words, _BITMAP_KEY_COLUMNS).filter(
        col("bits").bitwiseAND(bit_mask) != 0
    )
    # Downstream decoding costs far more than the data size suggests, so these partitions must not be coalesced.
    repartitioned = new_messages.repartition(
        get_shuffle_partitions(messages.sparkSession), *_BITMAP_KEY_COLUMNS
    )
    return repartitioned.dropDuplicates([*MESSAGE_ID_COLUMNS, "word"]).select(
        messages.columns
    )


def _merge_bitmaps(words: DataFrame) -> DataFrame:
    return words.groupBy(_BITMAP_KEY_COLUMNS).agg(
        bit_or("bits").alias("bits"), F.sum("deliveries").alias("deliveries")
    )
