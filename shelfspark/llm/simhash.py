"""Near-duplicate detection with SimHash, using exact tiled comparison of fingerprints.

Fingerprints are deduplicated first, so only distinct ones are compared. A tile holds fingerprints with the same
popcount. The popcount difference is a lower bound on Hamming distance, so tile pairs whose popcounts differ by more
than the radius are pruned. All other pairs are compared exhaustively with XOR and popcount.

That alone is quadratic, so tiles are built within buckets (the `scope` column) of a few thousand fingerprints that
agree on a subset of bits. The subsets guarantee that every near-duplicate pair shares a bucket, so no edge is missed.
A bucket is shuffled as one block and tiled in the task that compares it. Only buckets skewed by many near duplicates
are split into several blocks, whose pairs are distributed across tasks.
"""

import re
from collections.abc import Iterator
from itertools import combinations, repeat
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from shelfspark.llm.batches import batched_udf
from shelfspark.llm.columns import whole_text
from shelfspark.llm.components import build_star_edges, with_component_ids
from shelfspark.operators.frames import skew_join, materialize, materialize_and_count
from shelfspark.session import get_shuffle_partitions

SHINGLE_WORDS = 3
HAMMING_RADIUS = 3
SEED = 42
BUCKET_SIZE = 4096
BLOCK_SIZE = 16_384

_HASH_BITS = 64
_WHITESPACE_RE = re.compile(rb"\s")
_CHUNK_BYTES = 2**18
_PAIRS_PER_BATCH = 2**16
_EMPTY_EDGES = np.empty((2, 0), np.int64)

_BUCKET_KEYS = ["mask", "scope"]
_BLOCK_PAIR_KEYS = [*_BUCKET_KEYS, "low", "high"]

Tiles = dict[int, np.ndarray]


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of a text as a signed 64-bit integer.

    Text is ASCII-lowercased and split on ASCII whitespace. A bit is set if it is set in the XXH64 of more than half of
    the shingles, including duplicates. A text with fewer than `shingle_words` words is treated as a single shingle.
    Null or blank text has fingerprint 0.
    """

    def hash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _simhash(data, shingle_words)
                for data in texts.cast(pa.binary()).to_pylist()
            ],
            pa.int64(),
        )

    return batched_udf("BIGINT", hash_batch)(whole_text(text))


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` (the connected component's minimum ID) for each input row.

    Fingerprints are connected if they differ in at most `radius` bits. Null and blank texts form one ordinary group.
    Null IDs are ignored when labelling a group, so `component_id` is null only if every member has a null ID.
    """
    fingerprints = materialize(
        docs.select("doc_id", fingerprint("text", shingle_words).alias("node"))
    )
    groups = skew_join(
        fingerprints,
        _cluster_fingerprints(fingerprints.withColumnRenamed("doc_id", "id"), radius),
        "node",
    )
    return groups.select("doc_id", col("node").alias("fingerprint"), "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, with all its columns: the lowest `doc_id`, nulls last.

    Ties on ID are broken by a hash of the text. If both ID and text are equal, an arbitrary row is kept.
    """
    row_key = struct(
        docs["doc_id"].isNull(),
        coalesce(docs["doc_id"], lit(0)),
        xxhash64(docs["text"]),
    )
    fingerprints = materialize(
        docs.select(
            row_key.alias("id"), fingerprint("text", shingle_words).alias("node")
        )
    )
    canonical_keys = (
        _cluster_fingerprints(fingerprints, radius)
        .filter("least_id = component_id")
        .select(col("least_id").alias("id"))
    )
    is_duplicate = col("count") > 1
    key_counts, num_duplicate_keys = materialize_and_count(
        fingerprints.groupBy("id").count().join(canonical_keys, "id"), is_duplicate
    )

    def filter_docs(keys: DataFrame) -> DataFrame:
        return docs.join(keys, row_key == keys["id"], "left_semi")

    unique_docs = filter_docs(key_counts.filter(~is_duplicate))
    return (
        unique_docs.union(
            filter_docs(key_counts.filter(is_duplicate)).dropDuplicates(
                ["doc_id", "text"]
            )
        )
        if num_duplicate_keys
        else unique_docs
    )


def find_near_duplicate_edges(
    nodes: DataFrame,
    num_nodes: int,
    radius: int = HAMMING_RADIUS,
    block_size: int = BLOCK_SIZE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return a sparse edge list with the same connected components as the full set of near-duplicate pairs.

    `nodes` holds `num_nodes` distinct fingerprints in its `node` column.
    """

    def compare_blocks(pair: pa.Table) -> pa.Table:
        blocks = [_tile_by_popcount(block.values.to_numpy()) for block in pair["nodes"]]
        edges = [
            _compare_tiles(left, right, radius)
            for left, right in _candidate_tile_pairs(blocks[0], blocks[-1], radius)
        ]
        return pa.table(
            list(build_star_edges(*np.hstack([_EMPTY_EDGES, *edges]))),
            ["node", "other"],
        )

    # Block pairs are compute-heavy for their size, so these partitions must not be coalesced.
    block_pairs = build_block_pairs(
        nodes, build_bucket_masks(num_nodes, radius, bucket_size), block_size
    )
    repartitioned = block_pairs.repartition(
        get_shuffle_partitions(nodes.sparkSession), *_BLOCK_PAIR_KEYS
    )
    return repartitioned.groupBy(_BLOCK_PAIR_KEYS).applyInArrow(
        compare_blocks, "node BIGINT, other BIGINT"
    )


def build_block_pairs(nodes: DataFrame, masks: list[int], block_size: int) -> DataFrame:
    """Replicate each block's `nodes` once for every block pair (`low`, `high`) it belongs to within its bucket.

    Buckets are hash-partitioned into blocks of at most roughly `block_size` nodes, regardless of skew.
    """
    exploded = nodes.select("node", explode(lit(masks)).alias("mask"))
    bucketed = exploded.withColumn("scope", col("node").bitwiseAND(col("mask")))
    block_counts = bucketed.groupBy(_BUCKET_KEYS).agg(
        ceil(count("*") / block_size).alias("blocks")
    )
    blocks = (
        skew_join(
            bucketed, materialize(block_counts.filter("blocks > 1")), _BUCKET_KEYS
        )
        .fillna(1, "blocks")
        .groupBy(*_BUCKET_KEYS, "blocks", pmod(xxhash64("node"), "blocks").alias("own"))
        .agg(collect_list("node").alias("nodes"))
        .withColumn("partner", explode(sequence(lit(0), col("blocks") - 1)))
    )
    pair_cols = least("own", "partner").alias("low"), greatest("own", "partner").alias(
        "high"
    )
    return blocks.select(*_BUCKET_KEYS, *pair_cols, "nodes")


def build_bucket_masks(num_nodes: int, radius: int, bucket_size: int) -> list[int]:
    """Build bitmasks for buckets of about `bucket_size` nodes, such that any pair within the radius shares a bucket.

    If a set of bits is split into `radius + k` bands, at least k bands match exactly (pigeonhole principle). The
    smallest k that provides enough bits is used. If bucketing would save no comparisons, the only mask is 0, which
    puts all fingerprints in one bucket.
    """
    target_bits = (num_nodes // bucket_size).bit_length() - 1
    for matching_bands in range(1, target_bits + 1):
        num_bands, width = radius + matching_bands, -(-target_bits // matching_bands)
        if (
            num_bands * width < _HASH_BITS
            and comb(num_bands, matching_bands) < 2**target_bits
        ):
            band_masks = [(2**width - 1) << (band * width) for band in range(num_bands)]
            return [sum(subset) for subset in combinations(band_masks, matching_bands)]
    return [0]


def _cluster_fingerprints(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Cluster rows of `id` and fingerprint `node`. Return each distinct node with its `least_id` and `component_id`."""
    nodes, num_nodes = materialize_and_count(
        fingerprints.groupBy("node").agg(F.min("id").alias("least_id")), lit(True)
    )
    return with_component_ids(
        nodes, find_near_duplicate_edges(nodes, num_nodes, radius)
    )


def _tile_by_popcount(block: np.ndarray) -> Tiles:
    """Group a block's fingerprints by popcount."""
    popcounts = np.bitwise_count(block.view(np.uint64))
    return {
        popcount: block[popcounts == popcount]
        for popcount in np.unique(popcounts).tolist()
    }


def _candidate_tile_pairs(
    left: Tiles, right: Tiles, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield tile pairs whose popcounts differ by at most `radius`, skipping symmetric duplicates within a block."""
    for popcount, tile in left.items():
        candidate_popcounts = range(
            popcount if left is right else popcount - radius, popcount + radius + 1
        )
        yield from (
            (tile, right[other]) for other in candidate_popcounts if other in right
        )


def _compare_tiles(
    left: np.ndarray, right: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compare two tiles exhaustively in batches that fit the CPU cache. Return star edges over the matching pairs."""
    batch_rows = max(1, _PAIRS_PER_BATCH // len(right))
    matches = []
    for start in range(0, len(left), batch_rows):
        diff_bits = (left[start : start + batch_rows, None] ^ right).view(np.uint64)
        matches.append(
            np.flatnonzero(np.bitwise_count(diff_bits) <= radius) + start * len(right)
        )
    row, column = np.divmod(np.concatenate(matches), len(right))
    return build_star_edges(left[row], right[column])


def _simhash(text: bytes, shingle_words: int) -> int:
    bit_counts = np.zeros(_HASH_BITS, np.int64)
    num_shingles = 0
    for shingles in _iter_shingles(text.lower(), shingle_words):
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, _HASH_BITS)
            .sum(0, dtype=np.int32)
        )
        num_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles), "little", signed=True
    )


def _iter_shingles(text: bytes, size: int) -> Iterator[Iterator[bytes]]:
    """Yield a text's shingles in chunks, to avoid holding all words of a very long text in memory."""
    words, start, is_short = [], 0, True
    while start < len(text):
        whitespace = _WHITESPACE_RE.search(text, start + _CHUNK_BYTES)
        end = whitespace.end() if whitespace else len(text)
        words = words[max(0, len(words) - size + 1) :] + text[start:end].split()
        is_short = is_short and len(words) < size
        start = end
        yield map(b" ".join, zip(*(words[offset:] for offset in range(size))))
    if is_short and words:
        yield iter([b" ".join(words)])
