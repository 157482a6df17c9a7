"""Best-fit packing of documents into training sequences using the minimum bin slack heuristic.

Chunks of equal length are interchangeable, so packing is planned from a histogram of chunk lengths. The histogram has
at most `capacity` rows regardless of corpus size, and every sequence can use any chunk. Each chunk is then ranked
among chunks of the same length and joined to the slot that the plan assigns to that rank.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    inline,
    lit,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from shelfspark.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    to_list_array,
    batched_udf,
    to_struct_array,
)
from shelfspark.llm.columns import flatten_struct, whole_text
from shelfspark.llm.inputs import broadcast_vocabulary
from shelfspark.llm.subwords import SubwordEncoder
from shelfspark.operators.frames import materialize, create_local_df
from shelfspark.session import get_shuffle_partitions

MAX_SEQUENCE_LENGTH = 2048

# Larger batches have a lower proportion of distinct words to encode.
_BATCH_BYTES = 8 * 2**20
_GROUPS_PER_PARTITION = 32
_CHUNKS_SCHEMA = "ARRAY<STRUCT<piece: INT, start: BIGINT, length: BIGINT, ids: BINARY>>"
_SLOTS_SCHEMA = "length BIGINT, first_rank BIGINT, end_rank BIGINT, copies BIGINT, first_sequence BIGINT, first_offset BIGINT"


def tokenize_and_chunk(
    docs_df: DataFrame,
    tokenizer_path: str,
    capacity: int = MAX_SEQUENCE_LENGTH,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each `text`, append `eos_id`, and split only the documents that exceed `capacity` tokens.

    Returns `doc_id`, `piece` (zero-based chunk index), `start` (token offset in the document), `length`, and `ids` as
    little-endian 32-bit integers. Only a document's first chunk can be shorter than `capacity`. Null or empty text
    yields one chunk containing just `eos_id`. Duplicate rows yield duplicate chunks.
    """
    get_encoder = broadcast_vocabulary(
        docs_df.sparkSession, tokenizer_path, SubwordEncoder
    )
    chunk_udf = batched_udf(
        _CHUNKS_SCHEMA,
        lambda texts: _chunk_tokens(*get_encoder().ids(texts), capacity, eos_id),
        _BATCH_BYTES,
    )
    return docs_df.select(
        "doc_id", chunk_udf(whole_text("text")).alias("pieces")
    ).select("doc_id", inline("pieces"))


def pack_chunks(chunks_df: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH) -> DataFrame:
    """Assign each chunk a `sequence_id` and an `offset` within it. Sequences are filled contiguously from 0.

    Requires `doc_id`, `piece` and `length` columns, and raises ValueError unless every length is between 1 and
    `capacity`. The ids are only used as tiebreakers, so they may be null or duplicated.
    """
    spark = chunks_df.sparkSession
    tiebreaker = xxhash64("doc_id", "piece").alias("tie")
    materialized_df = materialize(
        chunks_df.select("length", tiebreaker, struct("*").alias("row"))
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    counts = dict(materialized_df.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(
            f"{counts[None]} pieces have no length between 1 and {capacity}"
        )

    # Safe to broadcast: the plan's size depends on the capacity, and at most logarithmically on the number of chunks.
    slots_df = broadcast(
        create_local_df(spark, _SLOTS_SCHEMA, _plan_slots(counts, capacity))
    )
    assigned_df = (
        _rank_within_length(materialized_df, counts)
        .join(slots_df, "length")
        .filter("first_rank <= rank AND rank < end_rank")
    )
    sequence_id = expr("first_sequence + (rank - first_rank) DIV copies")
    offset = expr("first_offset + (rank - first_rank) % copies * length")
    return flatten_struct(assigned_df, "row", sequence_id=sequence_id, offset=offset)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated `ids` and the chunk start `offsets` for attention masks."""
    sorted_chunks = array_sort(collect_list(struct("offset", "ids"))).alias("pieces")
    ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    sequences_df = packed_df.groupBy("sequence_id").agg(sorted_chunks)
    return sequences_df.select(
        "sequence_id", ids.alias("ids"), col("pieces.offset").alias("offsets")
    )


def plan_bins(
    counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Bin-pack a length histogram. Yield each packing pattern (chunk count per length) and how many bins use it.

    Each pattern is the fullest combination containing the longest remaining chunk (Fleszar and Hindi, "New heuristics
    for one-dimensional bin-packing", 2002). It stays the fullest while enough chunks remain, so it repeats until then.
    """
    remaining = dict(sorted(counts.items(), reverse=True))
    while remaining:
        longest = next(iter(remaining))
        pattern = solve_subset_sum(
            {**remaining, longest: remaining[longest] - 1}, capacity - longest
        ) + Counter([longest])
        num_bins = min(
            remaining[length] // copies for length, copies in pattern.items()
        )
        yield pattern, num_bins
        for length, copies in pattern.items():
            remaining[length] -= copies * num_bins
            if not remaining[length]:
                del remaining[length]


def solve_subset_sum(counts: Mapping[int, int], max_sum: int) -> Counter:
    """Return the chunk counts per length that give the largest total not exceeding `max_sum`.

    Bit s of `reachable` is set if a subset of the chunks tried so far sums to s. Lengths are tried in input order and
    the search stops at an exact fit, so listing long chunks first saves the short ones for the gaps that need them.
    """
    reachable, mask, steps = 1, (2 << max_sum) - 1, []
    for length, count in counts.items():
        for _ in range(min(count, max_sum // length)):
            steps.append((length, reachable))
            reachable = (reachable | reachable << length) & mask
        if reachable >> max_sum:
            break
    selected = Counter()
    remainder = reachable.bit_length() - 1
    for length, prev_reachable in reversed(steps):
        if not prev_reachable >> remainder & 1:
            selected[length] += 1
            remainder -= length
    return selected


def _plan_slots(counts: Mapping[int, int], capacity: int) -> Iterator[tuple]:
    """Yield one slot row per packing pattern and chunk length, with the range of chunk ranks assigned to it."""
    next_rank, sequence_id = Counter(), 0
    for pattern, num_bins in plan_bins(counts, capacity):
        offset = 0
        for length, copies in sorted(pattern.items(), reverse=True):
            yield length, next_rank[length], next_rank[
                length
            ] + copies * num_bins, copies, sequence_id, offset
            next_rank[length] += copies * num_bins
            offset += copies * length
        sequence_id += num_bins


def _rank_within_length(chunks_df: DataFrame, counts: Mapping[int, int]) -> DataFrame:
    """Add a zero-based `rank` within each length. Lengths are salted in proportion to their counts to avoid skew."""
    spark = chunks_df.sparkSession
    group_size = sum(counts.values()) / (
        _GROUPS_PER_PARTITION * get_shuffle_partitions(spark)
    )
    salts_df = create_local_df(
        spark,
        "length BIGINT, salts BIGINT",
        ((n, ceil(c / group_size)) for n, c in counts.items()),
    )
    salted_df = chunks_df.join(broadcast(salts_df), "length").withColumn(
        "salt", pmod("tie", "salts")
    )
    # Safe to collect: there is at most one group per length, plus a fixed number per shuffle partition.
    running_counts, offsets = Counter(), []
    for length, salt, size in sorted(
        salted_df.groupBy("length", "salt").count().collect()
    ):
        offsets.append((length, salt, running_counts[length]))
        running_counts[length] += size
    offsets_df = create_local_df(
        spark, "length BIGINT, salt BIGINT, earlier BIGINT", offsets
    )
    numbered_df = salted_df.withColumn(
        "number", row_number().over(Window.partitionBy("length", "salt").orderBy("tie"))
    )
    return numbered_df.join(broadcast(offsets_df), ["length", "salt"]).withColumn(
        "rank", expr("earlier + number - 1")
    )


def _chunk_tokens(
    tokens: np.ndarray, bounds: np.ndarray, capacity: int, eos_id: int
) -> pa.Array:
    ids = np.insert(tokens, bounds[1:], eos_id)
    doc_lengths = np.diff(bounds) + 1
    chunk_counts = -(-doc_lengths // capacity)
    chunk_bounds = sizes_to_offsets(chunk_counts)
    chunk_idx = np.arange(chunk_bounds[-1]) - np.repeat(chunk_bounds[:-1], chunk_counts)
    end = (
        np.repeat((doc_lengths - 1) % capacity + 1, chunk_counts) + chunk_idx * capacity
    )
    length = np.minimum(end, capacity)
    binary_ids = to_binary_array(ids, sizes_to_offsets(length))
    return to_list_array(
        chunk_bounds,
        to_struct_array(
            piece=chunk_idx.astype(np.int32),
            start=end - length,
            length=length,
            ids=binary_ids,
        ),
    )
