"""Find each work's nearest neighbours by Jaccard similarity of subjects, without an all-pairs comparison.

Similar works share a large subset of their subjects, so works are added to an inverted index keyed by their large
subsets. Each posting list keeps only the few works with the smallest subject sets, since no other work can score higher
through that subset. The cost per work is therefore the same whether two works or millions share a subset.

This is exact, but the number of subsets grows exponentially with the number of subjects. Long profiles, with more than
`MAX_ENUMERATED_SUBJECTS` shared subjects, use MinHash LSH instead and are compared with every profile that shares a
band. The probability of missing a neighbour is at most `FALSE_NEGATIVE_RATE` regardless of bucket size, and similarity
scores are still exact.
"""

from collections.abc import Iterator
from itertools import pairwise
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    bit_count,
    call_function,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    get,
    getbit,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from shelfspark.functions.books import normalized_subjects
from shelfspark.functions.text import FINGERPRINT_FIELDS, fingerprint
from shelfspark.operators.frames import (
    evaluate_once,
    skew_join,
    materialize,
    materialize_and_count,
    prevent_broadcast,
    ensure_min_partitions,
    top_n_per_group,
)
from shelfspark.session import get_shuffle_partitions

NEIGHBOURS = 5
MIN_SIMILARITY = 0.6
MAX_ENUMERATED_SUBJECTS = 7
# Maximum probability that a pair at the similarity threshold shares no band. Sets the number of two-hash bands.
FALSE_NEGATIVE_RATE = 1e-5
BUCKET_SIZE = 256

_SUBJECT_BATCH_SIZE = 4096

# Parallel arrays with one entry per subject occurrence in a block: profile index within the block, and subject hash.
Mentions = tuple[np.ndarray, np.ndarray]


def similar_works(
    api: DataFrame,
    num_neighbours: int = NEIGHBOURS,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Return up to `num_neighbours` other documents per document, ranked by descending similarity."""
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1")
    # Keep one extra candidate because each document also matches itself.
    keep = num_neighbours + 1
    works = materialize(
        _find_shared_subjects(api).filter(
            F.size("shared") / col("size") >= min_similarity
        )
    )
    is_long = F.size("shared") > MAX_ENUMERATED_SUBJECTS
    # Works with the same profile (set size and shared subjects) are interchangeable, so keep a few representatives.
    profiles, long_profile_count = materialize_and_count(
        top_n_per_group(works, ["profile"], ["doc_id"], keep)
        .groupBy("profile", "size", "shared")
        .agg(collect_list("doc_id").alias("members")),
        counted=is_long,
    )

    candidates = _candidates_from_subsets(
        profiles.filter(~is_long), keep, min_similarity
    )
    if long_profile_count:
        candidates = candidates.unionByName(
            _candidates_from_bands(profiles, is_long, keep, min_similarity)
        )
    order = [desc("similarity"), "similar_doc_id"]
    deduplicated = candidates.groupBy("profile", "similar_doc_id").agg(
        F.max("similarity").alias("similarity")
    )
    top_matches = (
        top_n_per_group(deduplicated, ["profile"], order, keep)
        .groupBy("profile")
        .agg(
            sort_array(
                collect_list(struct("place", "similar_doc_id", "similarity"))
            ).alias("best")
        )
    )
    neighbours = F.slice(
        F.filter(
            "best", lambda candidate: candidate["similar_doc_id"] != col("doc_id")
        ),
        1,
        num_neighbours,
    )
    return (
        skew_join(works.select("doc_id", "profile"), top_matches, "profile", "inner")
        .select("doc_id", posexplode(neighbours).alias("index", "other"))
        .select(
            "doc_id",
            "other.similar_doc_id",
            "other.similarity",
            (col("index") + 1).alias("place"),
        )
    )


def _find_shared_subjects(api: DataFrame) -> DataFrame:
    """Return each work's subject set `size` and the subjects `shared` with any other work, rarest first."""
    subject_sets = evaluate_once(
        api.select("doc_id", "subjects"), members=normalized_subjects()
    )
    mentions = subject_sets.select(
        "doc_id", F.size("members").alias("size"), explode("members").alias("subject")
    )
    shared_subjects = mentions.groupBy("subject").count().filter(col("count") > 1)
    return (
        skew_join(mentions, shared_subjects, "subject", "inner")
        .groupBy("doc_id", "size")
        .agg(
            sort_array(collect_list(struct("count", "subject")))["subject"].alias(
                "shared"
            )
        )
        .withColumn("profile", fingerprint("size", "shared"))
    )


def _jaccard(intersection_size: Column, size: Column, other_size: Column) -> Column:
    return (intersection_size / (size + other_size - intersection_size)).alias(
        "similarity"
    )


def _candidates_from_subsets(
    profiles: DataFrame, keep: int, min_similarity: float
) -> DataFrame:
    """Generate candidates from shared subsets. Each similarity is a lower bound, and is exact for the top matches."""
    all_masks = sequence(
        lit(1), call_function("shiftleft", lit(1), F.size("shared")) - 1
    )
    selected_subjects = (
        when(getbit("mask", lit(i)) == 1, get("shared", i))
        for i in range(MAX_ENUMERATED_SUBJECTS)
    )
    postings = (
        ensure_min_partitions(profiles)
        .withColumn("mask", explode(all_masks))
        .withColumn("common", bit_count("mask"))
        .filter(col("common") / col("size") >= min_similarity)
        .withColumn("subset", fingerprint(*selected_subjects))
        .select("profile", "size", "members", "common", "subset.*")
    )
    doc_postings = postings.select(
        *FINGERPRINT_FIELDS,
        col("size").alias("other_size"),
        explode("members").alias("similar_doc_id")
    )
    top_postings = top_n_per_group(
        doc_postings, FINGERPRINT_FIELDS, ["other_size", "similar_doc_id"], keep
    )
    is_shared_subset = count("*").over(Window.partitionBy(*FINGERPRINT_FIELDS)) > 1
    return (
        skew_join(
            postings,
            prevent_broadcast(
                top_postings.withColumn("useful", is_shared_subset).filter("useful")
            ),
            FINGERPRINT_FIELDS,
            "inner",
        )
        .select(
            "profile",
            "similar_doc_id",
            _jaccard(col("common"), col("size"), col("other_size")),
        )
        .filter(col("similarity") >= min_similarity)
    )


def band_buckets(
    profiles: DataFrame, is_long: Column, min_similarity: float
) -> DataFrame:
    """Return block pairs (`bucket`, `others`) that share an LSH band, with up to about `BUCKET_SIZE` profiles per block.

    Each block of long profiles is paired with every block in its band, in both orders. This spreads the quadratic cost
    of a skewed band across tasks without dropping pairs. Pairs of short-profile blocks are skipped because the subset
    index already matches those profiles exactly.
    """

    def min_hash(seed: Column) -> Column:
        return array_min(
            transform("hashes", lambda subject_hash: xxhash64(seed, subject_hash))
        )

    seeds = sequence(
        lit(1),
        lit(
            ceil(
                log(FALSE_NEGATIVE_RATE)
                / log(max(1 - min_similarity**2, FALSE_NEGATIVE_RATE))
            )
        ),
    )
    bands = transform(seeds, lambda seed: xxhash64(min_hash(seed), min_hash(-seed)))
    hashed = evaluate_once(
        ensure_min_partitions(profiles),
        hashes=transform("shared", lambda subject: xxhash64(subject)),
    )
    banded = hashed.withColumn("is_long", is_long).withColumn("band", explode(bands))
    band_counts = (
        banded.groupBy("band")
        .agg(
            F.ceil(count_if("is_long") / BUCKET_SIZE).alias("long_blocks"),
            F.ceil(count_if(~col("is_long")) / BUCKET_SIZE).alias("short_blocks"),
            F.sum(F.size("members")).alias("works"),
        )
        .filter("long_blocks > 0 AND works > 1")
    )
    # Long-profile blocks are numbered from 0 upwards, and short-profile blocks from -1 downwards.
    salt = xxhash64("band", "profile")
    block_id = when(col("is_long"), pmod(salt, "long_blocks")).otherwise(
        -1 - pmod(salt, "short_blocks")
    )
    first_partner_id = when(col("block") >= 0, -col("short_blocks")).otherwise(0)
    entry = struct(sort_array("members").alias("members"), "profile", "size", "hashes")
    blocks = materialize(
        skew_join(
            prevent_broadcast(banded), prevent_broadcast(band_counts), "band", "inner"
        )
        .groupBy("band", "long_blocks", "short_blocks", block_id.alias("block"))
        .agg(sort_array(collect_list(entry)).alias("bucket"))
    )
    replicated = ensure_min_partitions(blocks).withColumn(
        "partner", explode(sequence(first_partner_id, col("long_blocks") - 1))
    )
    join_keys = ["band", "block", "partner"]
    sides = replicated.select(*join_keys, "bucket"), replicated.select(
        "band", "partner", "block", "bucket"
    ).toDF(*join_keys, "others")
    # Block pairs are expensive to compare relative to their data size, so these partitions must not be coalesced.
    left, right = (
        side.repartition(get_shuffle_partitions(profiles.sparkSession), *join_keys)
        for side in sides
    )
    return left.join(prevent_broadcast(right), join_keys)


def _candidates_from_bands(
    profiles: DataFrame, is_long: Column, keep: int, min_similarity: float
) -> DataFrame:
    """Return each profile's top matches per paired block, skipping profiles too short to match a long one."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _top_matches_in_blocks(batch, keep, min_similarity)
            for batch in batches
            if batch.num_rows
        )

    eligible_profiles = profiles.filter(
        F.size("shared") / (MAX_ENUMERATED_SUBJECTS + 1) >= min_similarity
    )
    return (
        band_buckets(eligible_profiles, is_long, min_similarity)
        .select("bucket", "others")
        .mapInArrow(
            score_batches,
            profiles.select("profile", "members", lit(0.0).alias("similarity")).schema,
        )
        .select("profile", explode("members").alias("similar_doc_id"), "similarity")
    )


def _top_matches_in_blocks(
    block_pairs: pa.RecordBatch, keep: int, min_similarity: float
) -> pa.RecordBatch:
    """Find the top matches in each block pair by brute force. Blocks are sorted by `members`, so the lowest id wins ties."""
    matches = []
    for (left_start, left_sizes, left_mentions), (
        right_start,
        right_sizes,
        right_mentions,
    ) in zip(*map(_unpack_blocks, block_pairs.columns)):
        intersection_sizes = _count_shared_subjects(
            left_mentions, right_mentions, (len(left_sizes), len(right_sizes))
        )
        similarities = intersection_sizes / (
            left_sizes[:, None] + right_sizes - intersection_sizes
        )
        top_indices = np.argsort(-similarities, axis=1, kind="stable")[:, :keep]
        top_scores = np.take_along_axis(similarities, top_indices, axis=1)
        is_match = top_scores >= min_similarity
        matches.append(
            (
                left_start + is_match.nonzero()[0],
                right_start + top_indices[is_match],
                top_scores[is_match],
            )
        )
    left_indices, right_indices, scores = map(np.concatenate, zip(*matches))
    profiles = block_pairs["bucket"].flatten().field("profile")
    members = block_pairs["others"].flatten().field("members")
    return pa.record_batch(
        [profiles.take(left_indices), members.take(right_indices), scores],
        ["profile", "members", "similarity"],
    )


def _unpack_blocks(blocks: pa.ListArray) -> Iterator[tuple[int, np.ndarray, Mentions]]:
    """Yield each block's offset in the flattened profile array, its subject set sizes and its subject occurrences."""
    profiles = blocks.flatten()
    sizes = profiles.field("size").to_numpy()
    hashes = profiles.field("hashes")
    subjects = hashes.flatten().to_numpy()
    lengths = hashes.value_lengths().to_numpy()
    offsets = np.append(0, lengths.cumsum())
    for start, end in pairwise(
        np.append(0, blocks.value_lengths().to_numpy().cumsum())
    ):
        profile_indices = np.arange(end - start).repeat(lengths[start:end])
        yield start, sizes[start:end], (
            profile_indices,
            subjects[offsets[start] : offsets[end]],
        )


def _count_shared_subjects(
    mentions: Mentions, other: Mentions, shape: tuple[int, int]
) -> np.ndarray:
    """Count the shared subjects of every profile pair across two blocks by multiplying their incidence matrices."""
    profile_indices = np.concatenate([mentions[0], shape[0] + other[0]])
    subjects, subject_indices = np.unique(
        np.concatenate([mentions[1], other[1]]), return_inverse=True
    )
    intersection_sizes = np.zeros(shape)
    for start in range(0, len(subjects), _SUBJECT_BATCH_SIZE):
        end = min(start + _SUBJECT_BATCH_SIZE, len(subjects))
        incidence = np.zeros((sum(shape), end - start), np.float32)
        in_batch = (subject_indices >= start) & (subject_indices < end)
        incidence[profile_indices[in_batch], subject_indices[in_batch] - start] = 1
        intersection_sizes += incidence[: shape[0]] @ incidence[shape[0] :].T
    return intersection_sizes
