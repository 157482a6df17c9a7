import zlib
from collections import Counter, defaultdict
from itertools import accumulate, product
from math import ceil

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from shelfspark.llm import jobs, packing
from tests.llm.corpus import (
    assert_rows_equal_unordered,
    documents,
    edge_case_documents,
    edge_case_rows,
    with_conflicting_columns,
)
from tests.support import create_df, read_rows

HISTOGRAMS = st.dictionaries(st.integers(1, 30), st.integers(1, 4), max_size=5)


def expected_pieces(tokenizer, rows, capacity):
    for doc_id, text in rows:
        token_ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        ends = list(range(len(token_ids), 0, -capacity))[::-1]
        for chunk_index, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc_id, chunk_index, start, end - start, np.array(
                token_ids[start:end], "<u4"
            ).tobytes()


def sequence_lengths(rows, capacity) -> list[int]:
    """Return the length of each sequence, asserting that its chunks are contiguous and fit within capacity."""
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    packed_lengths = []
    for chunks in sequences.values():
        offsets, lengths = zip(*sorted(chunks))
        assert offsets == (0, *accumulate(lengths))[:-1] and sum(lengths) <= capacity
        packed_lengths.append(sum(lengths))
    return packed_lengths


@given(HISTOGRAMS, st.integers(0, 70))
def test_subset_sum_maximizes_total_within_capacity(counts, capacity):
    sums = (
        sum(map(int.__mul__, counts, copies))
        for copies in product(*(range(n + 1) for n in counts.values()))
    )
    subset = packing.solve_subset_sum(counts, capacity)
    assert subset <= Counter(counts)
    assert sum(subset.elements()) == max(total for total in sums if total <= capacity)


@given(HISTOGRAMS, st.sampled_from([1, 10**12]))
def test_plan_bins_assigns_each_chunk_once_at_any_scale(counts, factor):
    counts, assigned = {
        length: count * factor for length, count in counts.items()
    }, Counter()
    for pattern, repeats in packing.plan_bins(counts, 30):
        assert sum(pattern.elements()) <= 30
        assigned.update(
            {length: copies * repeats for length, copies in pattern.items()}
        )
    assert assigned == counts


def test_minimum_slack_uses_fewer_bins_than_first_fit_decreasing():
    assert (
        sum(repeats for _, repeats in packing.plan_bins({4: 600, 3: 1200}, 10)) == 600
    )


def test_sample_packing_is_near_optimal(spark, sample_dir, tokenizer):
    rows = jobs.pack_documents(spark, sample_dir).collect()
    texts = [(row["doc_id"], row["text"]) for row in read_rows(sample_dir, "documents")]
    expected = [
        (*chunk[:4], zlib.crc32(chunk[4]))
        for chunk in expected_pieces(tokenizer, texts, 2048)
    ]
    assert_rows_equal_unordered((row[:5] for row in rows), expected)
    packed_lengths = sequence_lengths(rows, 2048)
    assert len(packed_lengths) <= 1.005 * ceil(sum(packed_lengths) / 2048)


def test_packing_and_assembly_preserve_edge_case_documents(
    spark, tokenizer, tokenizer_path
):
    chunks_df = packing.tokenize_and_chunk(
        edge_case_documents(spark), tokenizer_path, capacity=401
    )
    packed_df = packing.pack_chunks(
        with_conflicting_columns(chunks_df).withColumn("OFFSET", lit("extra")),
        capacity=401,
    )
    rows = packed_df.collect()
    assert_rows_equal_unordered(
        (row[:5] for row in rows), expected_pieces(tokenizer, edge_case_rows(), 401)
    )
    assert {(row["rank"], row["a.b"]) for row in rows} == {("extra", "extra")}
    sequences = {
        row.sequence_id: row for row in packing.assemble_sequences(packed_df).collect()
    }
    assert sorted(len(row.ids) // 4 for row in sequences.values()) == sorted(
        sequence_lengths(rows, 401)
    )
    assert all(
        sequences[row.sequence_id].ids[4 * row.offset :].startswith(row.ids)
        for row in rows
    )


def test_chunks_with_skewed_lengths_are_numbered_without_gaps(spark):
    chunks_df = spark.range(9000).selectExpr(
        "id AS doc_id", "0 AS piece", "IF(id % 3 = 0, 4L, 3L) AS length"
    )
    assert (
        sequence_lengths(packing.pack_chunks(chunks_df, 10).collect(), 10)
        == [10] * 3000
    )


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="no length between"):
        packing.pack_chunks(
            create_df(
                spark, "doc_id BIGINT, piece INT, length BIGINT", [(1, 0, length)]
            ),
            10,
        )


def test_empty_input_produces_no_chunks(spark, tokenizer_path):
    assert (
        packing.pack_chunks(
            packing.tokenize_and_chunk(documents(spark, []), tokenizer_path)
        ).collect()
        == []
    )
