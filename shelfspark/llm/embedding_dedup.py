"""Find near-duplicate vectors with multi-pass, sorted locality-sensitive hashing (LSH).

Each pass hashes every vector to the signs of random projections and sorts by the hash, which places vectors with a
small angle between them close together. A vector's window is its block of the sort order plus a margin on either side.
If a run of vectors with the same hash prefix overflows a window, the rest of the run is also compared block by block,
so the window size loses no matches in dense regions. Two vectors are a candidate pair if they share a window and their
hashes are within a small Hamming distance. Exact cosine similarity then decides whether they are linked.

The passes shuffle only hashes. A vector is joined in only for windows where it has a new candidate pair, so its
dimension has little effect on cost. This also merges the passes without materializing pairs: a task emits one count
and one edge per vector. Identical vectors are deduplicated up front and add no cost; n distinct vectors that are all
similar to each other take n x n multiplications, distributed across many tasks.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import accumulate
from math import acos, ceil, comb, log, pi

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    exists,
    explode,
    expr,
    first,
    forall,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from shelfspark.llm.batches import sizes_to_offsets, to_list_array
from shelfspark.llm.components import build_star_edges, with_component_ids
from shelfspark.operators.frames import skew_join, materialize, create_local_df

SIMILARITY_THRESHOLD = 0.98

_HASH_BITS = 62
# Minimum probability that a true match passes the Hamming distance filter. Extra passes compensate for the misses.
_HAMMING_FILTER_RECALL = 0.99
# Spark stores the row number within a partition in the low bits of `monotonically_increasing_id`.
_ROW_BITS = 33

_GROUP_KEYS = ["label", "dimension"]
# A window is identified by its low and high blocks, and a run by the rank of its first vector.
_WINDOW_KEYS = ["pass", *_GROUP_KEYS, "low", "high"]
_POSITION_COLUMNS = ["rank", "run", "hash"]


@dataclass(frozen=True)
class SearchConfig:
    """LSH settings. `recall`, the minimum probability of finding a pair at the threshold, sets the number of passes."""

    threshold: float = SIMILARITY_THRESHOLD
    recall: float = 0.999
    block: int = 1024
    margin: int = 64
    seed: int = 0

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1
            and 0 < self.recall < 1
            and self.block > 0
            and self.margin > 0
        ):
            raise ValueError(
                "threshold must lie in (0, 1] and recall in (0, 1); block and margin must be positive"
            )

    def flip_chance(self) -> float:
        """Return the probability that a random projection gives different signs to a pair exactly at the threshold."""
        return acos(self.threshold) / pi

    def hash_radius(self) -> int:
        """Return the maximum Hamming distance between the hashes of a candidate pair."""
        p_flip = self.flip_chance()
        pmf = (
            comb(_HASH_BITS, n) * p_flip**n * (1 - p_flip) ** (_HASH_BITS - n)
            for n in range(_HASH_BITS + 1)
        )
        return sum(cdf < _HAMMING_FILTER_RECALL for cdf in accumulate(pmf))

    def run_bits(self, max_group_size: int) -> int:
        """Return the hash prefix length at which fewer than `margin` vectors are expected to collide by chance."""
        return (max_group_size // self.margin).bit_length()

    def passes(self, max_group_size: int) -> int:
        recall_per_pass = _HAMMING_FILTER_RECALL * (
            1 - self.flip_chance()
        ) ** self.run_bits(max_group_size)
        return ceil(log(1 - self.recall) / log(1 - recall_per_pass))


def find_near_duplicate_vectors(
    vectors_df: DataFrame, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id` and `kept` for each input row of `vec_id`, `embedding` and `label`.

    Vectors are linked if they share a label and dimension and their float64 cosine similarity meets the threshold.
    `n_links` counts the other directly linked rows, including identical vectors and duplicate rows. `component_id` is
    the minimum id in the connected component, and rows with that id are `kept`. A row has no links if its label or
    vector is null, or if the vector is empty, all zeros or contains a null or non-finite value.
    """
    vector = col("embedding")
    is_finite = forall(
        vector, lambda value: coalesce(F.abs(value) < float("inf"), lit(False))
    )
    is_valid = (
        col("label").isNotNull() & is_finite & exists(vector, lambda value: value != 0)
    )
    digest = when(
        is_valid, struct(*(xxhash64(lit(salt), "label", vector) for salt in range(2)))
    )
    keyed_df = vectors_df.select("vec_id", "label", "embedding", digest.alias("digest"))
    valid_df = keyed_df.dropna(subset="digest")

    max_group_size = (
        vectors_df.dropna(subset="label")
        .groupBy("label")
        .count()
        .agg(F.max("count"))
        .first()[0]
        or 0
    )
    nodes_df = materialize(
        valid_df.withColumn(
            "hashes",
            _compute_lsh_hashes(vector, search.passes(max_group_size), search.seed),
        )
        .groupBy("digest", "label", F.size(vector).alias("dimension"))
        .agg(
            count("*").alias("copies"),
            F.min("vec_id").alias("least_id"),
            first("hashes").alias("hashes"),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    members_df = _filter_new_candidates(
        _assign_windows(nodes_df, search, search.run_bits(max_group_size)), search
    )

    nodes_df = nodes_df.select("node", "digest", "copies", "least_id")
    embeddings_df = skew_join(
        valid_df, nodes_df.join(members_df, "node", "left_semi"), "digest", "inner"
    )
    embeddings_df = embeddings_df.select("node", "copies", "embedding").dropDuplicates(
        ["node"]
    )
    by_window = skew_join(members_df, embeddings_df, "node", "inner").groupBy(
        _WINDOW_KEYS
    )
    edges_df = materialize(
        by_window.applyInArrow(
            lambda group: _verify_pairs(group, search),
            "node LONG, links LONG, other LONG",
        )
    )
    link_counts_df = edges_df.groupBy("node").agg(F.sum("links").alias("links"))
    components_df = with_component_ids(
        nodes_df.join(link_counts_df, "node"), edges_df.select("node", "other")
    )
    components_df = nodes_df.join(
        components_df.select("node", "links", "component_id"), "node", "left"
    ).fillna(0, "links")

    component_id = coalesce("component_id", "least_id", "vec_id")
    return skew_join(
        keyed_df.select("vec_id", "digest"),
        components_df.filter("links + copies > 1"),
        "digest",
    ).select(
        "vec_id",
        coalesce(expr("links + copies - 1"), lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _compute_lsh_hashes(vector: Column, num_passes: int, seed: int) -> Column:
    def hash_batch(vectors: pa.Array) -> pa.Array:
        dims = pc.list_value_length(vectors).to_numpy()
        hashes = np.zeros((len(dims), num_passes), np.int64)
        for dim in np.unique(dims):
            unit_vectors = _l2_normalize(vectors.filter(dims == dim))
            for pass_idx in range(num_passes):
                planes = np.random.default_rng([seed, pass_idx]).standard_normal(
                    (dim, _HASH_BITS)
                )
                hashes[dims == dim, pass_idx] = (unit_vectors @ planes > 0) @ (
                    1 << np.arange(_HASH_BITS)
                )
        return to_list_array(np.arange(len(dims) + 1) * num_passes, hashes.ravel())

    return arrow_udf(hash_batch, "ARRAY<BIGINT>").asNondeterministic()(vector)


def _with_global_rank(df: DataFrame, sort_keys: list[str]) -> DataFrame:
    """Add a global `rank` using a range-partitioned sort. Only one count per partition is collected to the driver."""
    sorted_df = materialize(
        df.orderBy(sort_keys).withColumn("row", monotonically_increasing_id())
    )
    sorted_df = sorted_df.withColumn("part", shiftright("row", _ROW_BITS))
    partition_sizes = sorted(sorted_df.groupBy("part").count().collect())
    offsets = zip(
        (part for part, _ in partition_sizes),
        sizes_to_offsets([size for _, size in partition_sizes]).tolist(),
    )
    joined_df = sorted_df.join(
        broadcast(
            create_local_df(df.sparkSession, "part BIGINT, earlier BIGINT", offsets)
        ),
        "part",
    )
    return joined_df.select(
        *df.columns, (col("earlier") + col("row") % 2**_ROW_BITS).alias("rank")
    )


def _assign_windows(
    nodes_df: DataFrame, search: SearchConfig, run_bits: int
) -> DataFrame:
    """Return one row per `node` and window it belongs to, with its position. A window spans at most two blocks."""
    hashes_df = nodes_df.select(
        "node", *_GROUP_KEYS, posexplode("hashes").alias("pass", "hash")
    )
    ranked_df = _with_global_rank(hashes_df, ["pass", *_GROUP_KEYS, "hash", "node"])
    ranked_df = ranked_df.withColumn(
        "leading", shiftright("hash", _HASH_BITS - run_bits)
    )
    run_keys = ["pass", *_GROUP_KEYS, "leading"]
    runs_df = ranked_df.groupBy(run_keys).agg(
        F.min("rank").alias("run"), F.max("rank").alias("run_end")
    )

    rank_bounds = (
        f"greatest(0, least(run, rank - {search.margin}))",
        f"greatest(run_end, rank + {search.margin})",
    )
    node_block, first_block, last_block = (
        expr(f"{rank} DIV {search.block}") for rank in ("rank", *rank_bounds)
    )
    return (
        skew_join(ranked_df, runs_df, run_keys)
        .withColumn("partner", explode(sequence(first_block, last_block)))
        .withColumns(
            {
                "low": least(node_block, "partner"),
                "high": greatest(node_block, "partner"),
            }
        )
        .select(*_WINDOW_KEYS, "node", *_POSITION_COLUMNS)
    )


def _filter_new_candidates(windows_df: DataFrame, search: SearchConfig) -> DataFrame:
    """Keep window rows that belong to a new candidate pair, adding the node's positions in prior passes as `earlier`.

    A node carries positions only for passes where it had a candidate, since no other pass can have produced its pairs.
    """

    def filter_paired_rows(members: DataFrame, find_pairs: Callable) -> DataFrame:
        def filter_window(group: pa.Table) -> pa.Table:
            return group.filter(
                np.bincount(
                    np.concatenate(find_pairs(group, search)), minlength=len(group)
                )
                > 0
            )

        return materialize(
            members.groupBy(_WINDOW_KEYS).applyInArrow(filter_window, members.schema)
        )

    candidates_df = filter_paired_rows(windows_df, _pairs)
    positions_df = candidates_df.groupBy("node").agg(
        collect_set(struct("pass", *_POSITION_COLUMNS)).alias("earlier")
    )
    prior_positions = F.filter(
        "earlier", lambda position: position["pass"] < col("pass")
    )
    return filter_paired_rows(
        skew_join(candidates_df, positions_df, "node").withColumn(
            "earlier", prior_positions
        ),
        _find_new_pairs,
    )


def _is_candidate_pair(
    positions: pa.Table, a: np.ndarray, b: np.ndarray, search: SearchConfig
) -> np.ndarray:
    """Check whether each pair of positions from the same pass shares a window and is within the Hamming radius."""
    rank, run, hashes = (positions[name].to_numpy() for name in _POSITION_COLUMNS)
    block = rank // search.block
    shares_window = (
        (block[a] == block[b])
        | (run[a] == run[b])
        | (np.abs(rank[a] - rank[b]) <= search.margin)
    )
    return shares_window & (
        np.bitwise_count(hashes[a] ^ hashes[b]) <= search.hash_radius()
    )


def _pairs(members: pa.Table, search: SearchConfig) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of candidate pairs within a window's single block, or across its two blocks."""
    rank, hashes = (members[name].to_numpy() for name in ("rank", "hash"))
    low, high = (
        np.flatnonzero(rank // search.block == members[side][0].as_py())
        for side in ("low", "high")
    )
    within_radius = (
        np.bitwise_count(hashes[low, None] ^ hashes[high]) <= search.hash_radius()
    )
    a, b = np.nonzero(within_radius & (rank[low, None] < rank[high]))
    is_candidate = _is_candidate_pair(members, low[a], high[b], search)
    return low[a[is_candidate]], high[b[is_candidate]]


def _find_new_pairs(
    members: pa.Table, search: SearchConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return a window's candidate pairs, excluding those already seen in an earlier pass."""
    a, b = _pairs(members, search)
    history = members["earlier"].combine_chunks()
    positions = pa.Table.from_struct_array(history.flatten())
    parent_rows = history.value_parent_indices().to_numpy()
    passes = positions["pass"].to_numpy()
    for pass_idx in np.unique(passes):
        pos_idx = np.full(len(members), -1)
        pos_idx[parent_rows[passes == pass_idx]] = np.flatnonzero(passes == pass_idx)
        seen = (
            (pos_idx[a] >= 0)
            & (pos_idx[b] >= 0)
            & _is_candidate_pair(positions, pos_idx[a], pos_idx[b], search)
        )
        a, b = a[~seen], b[~seen]
    return a, b


def _verify_pairs(members: pa.Table, search: SearchConfig) -> pa.Table:
    """Verify new pairs by cosine similarity. Return each linked `node`, its new `links` and its local root, `other`."""
    node, copies = (members[name].to_numpy() for name in ("node", "copies"))
    (a, b), unit_vectors = _find_new_pairs(members, search), _l2_normalize(
        members["embedding"]
    )
    is_match = (unit_vectors @ unit_vectors.T)[a, b] >= search.threshold
    a, b = a[is_match], b[is_match]

    link_counts = (
        np.bincount(a, copies[b], len(node)) + np.bincount(b, copies[a], len(node))
    ).astype(np.int64)
    leaves, roots = build_star_edges(a, b)
    root_node = node.copy()
    root_node[leaves] = node[roots]
    return pa.table({"node": node, "links": link_counts, "other": root_node}).filter(
        link_counts > 0
    )


def _l2_normalize(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    values = (
        pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1).astype(np.float64)
    )
    values /= np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)
