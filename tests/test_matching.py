"""Test subject similarity, fuzzy title matching and connected components against brute-force results."""

import random
from itertools import pairwise

import pytest

from shelfspark.operators import similarity
from shelfspark.operators.frames import materialize
from shelfspark.operators.graphs import connected_components
from shelfspark.plans import analytics
from tests.brute_force import ExpectedResults, group_rows, normalize_subjects
from tests.support import (
    assert_same_rows,
    collect_dicts,
    create_df,
    read_rows,
    write_tables,
)


def assert_matches_exact_neighbours(
    result_df, data_dir, neighbours=5, min_similarity=0.6
):
    subject_sets = {
        row["doc_id"]: normalize_subjects(row)
        for row in read_rows(data_dir, "stored_api")
    }
    rows_by_doc = group_rows(collect_dicts(result_df.orderBy("place")), "doc_id")
    for doc_id, subjects in subject_sets.items():
        exact_jaccard = {
            other_id: len(subjects & other_subjects) / len(subjects | other_subjects)
            for other_id, other_subjects in subject_sets.items()
            if other_id != doc_id and subjects & other_subjects
        }
        rows = rows_by_doc[(doc_id,)]
        top_scores = sorted(
            (score for score in exact_jaccard.values() if score >= min_similarity),
            reverse=True,
        )[:neighbours]
        assert (
            [row["similarity"] for row in rows]
            == [exact_jaccard[row["similar_doc_id"]] for row in rows]
            == top_scores
        )
        assert [row["place"] for row in rows] == list(range(1, len(rows) + 1))
        assert all(
            (-a["similarity"], a["similar_doc_id"])
            < (-b["similarity"], b["similar_doc_id"])
            for a, b in pairwise(rows)
        )


def test_similar_works_returns_exact_nearest_neighbours(spark, data_dir):
    assert_matches_exact_neighbours(analytics.similar_works(spark, data_dir), data_dir)


@pytest.mark.parametrize(("neighbours", "min_similarity"), [(5, 0.6), (2, 0.35)])
def test_similar_works_handles_dense_sets_of_varying_size(
    spark, tmp_path, neighbours, min_similarity
):
    rng = random.Random(2)
    subject_lists = [
        rng.sample("abcdefghijklmnopqr", rng.randint(1, 15)) + [f"own {n}"] * (n % 2)
        for n in range(400)
    ]
    works = [
        dict(doc_id=doc_id, subjects=subjects)
        for doc_id, subjects in enumerate(subject_lists + [["a", "b"]] * 200)
    ]
    data_dir = write_tables(tmp_path, stored_api=works)
    result_df = analytics.similar_works(spark, data_dir, neighbours, min_similarity)
    assert_matches_exact_neighbours(result_df, data_dir, neighbours, min_similarity)


def test_large_overlapping_sets_use_bounded_buckets_and_retain_close_neighbours(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(similarity, "BUCKET_SIZE", 16)
    rng = random.Random(3)
    bucket_dfs = []
    band_buckets = similarity.band_buckets
    monkeypatch.setattr(
        similarity,
        "band_buckets",
        lambda *args: bucket_dfs.append(band_buckets(*args)) or bucket_dfs[-1],
    )
    subject_sets = [
        {*"abcdefgh", *map(str, rng.sample(range(40), 6))} for _ in range(2000)
    ]
    works = [
        dict(doc_id=doc_id, subjects=list(subjects))
        for doc_id, subjects in enumerate(subject_sets)
    ]
    actual = (
        analytics.similar_works(spark, write_tables(tmp_path, stored_api=works))
        .filter("doc_id < 200")
        .collect()
    )
    top_scores = [
        sorted(len(left & right) / len(left | right) for right in subject_sets)[-6:-1]
        for left in subject_sets[:200]
    ]
    assert sum(row.similarity for row in actual) > 0.9 * sum(map(sum, top_scores))
    assert bucket_dfs[0].selectExpr("max(size(bucket))").first()[0] < 3 * 16


def test_similar_works_finds_pairs_when_all_subjects_are_frequent(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(similarity, "BUCKET_SIZE", 2)
    rng = random.Random(7)
    hot_subjects = [f"hot {n}" for n in range(40)]
    # Every subject is frequent, so all band buckets are large, though two works share only one or two subjects on average.
    base_lists = [rng.sample(hot_subjects, 8) for _ in range(1000)]
    near_duplicates = [
        subjects[:6] + rng.sample(sorted(set(hot_subjects) - set(subjects)), 2)
        for subjects in base_lists[:100]
    ]
    subsets = [subjects[:5] for subjects in base_lists[100:200]]
    works = [
        dict(doc_id=n, subjects=subjects)
        for n, subjects in enumerate(base_lists + near_duplicates + subsets)
    ]
    data_dir = write_tables(tmp_path, stored_api=works)
    result_df = materialize(analytics.similar_works(spark, data_dir))
    assert result_df.filter("abs(doc_id - similar_doc_id) = 1000").count() == 400
    assert_matches_exact_neighbours(result_df, data_dir)


def test_category_propagation_writes_only_reached_author_lists(spark, tmp_path):
    works = [dict(doc_id=n, title=f"T{n}", author=f"A{n}, A{n + 1}") for n in range(5)]
    works += [
        dict(doc_id=100 + n, title="unsold", author=f"loner {n}") for n in range(50)
    ]
    data_dir = write_tables(
        tmp_path,
        stored_api=works,
        stored_scraped=[dict(doc_id=1, title="T0", category="art")],
    )
    result_df = analytics.spread_categories_by_author(spark, data_dir)
    assert_same_rows(result_df, ExpectedResults(data_dir).spread_categories_by_author())
    assert (
        spark.read.parquet(
            *(file for file in result_df.inputFiles() if "/assigned/" in file)
        ).count()
        == 4
    )


def test_fuzzy_lookup_matches_edits_at_any_position_with_null_empty_and_duplicate_rows(
    spark, tmp_path
):
    originals = ["a", "bc", "def", "ghijk", "lmnopqrsé𝐚uvw"]
    edited = [
        title[:position] + letter + title[position + num_deleted :]
        for title in originals
        for position in range(len(title) + 1)
        for letter, num_deleted in (("z", 0), ("z", 1), ("", 1))
    ]
    shop_rows = [
        dict(doc_id=n, title=title) for n, title in enumerate([*edited, None, "", "?!"])
    ]
    api_rows = [
        dict(doc_id=n, title=title, author=str(n))
        for n, title in enumerate([*originals * 2, None, ""])
    ]
    data_dir = write_tables(tmp_path, stored_scraped=shop_rows * 2, stored_api=api_rows)
    assert_same_rows(
        analytics.fuzzy_author_lookup(spark, data_dir),
        ExpectedResults(data_dir).fuzzy_author_lookup(),
    )


def test_fuzzy_lookup_compares_long_titles_without_truncation(spark, tmp_path):
    title = "".join(random.Random(5).choices("abcé", k=60_000))
    variants = [
        title[:-1],
        title[:30_000] + "x" + title[30_000:],
        title[:-2] + "xx",
        "x" + title + "x",
    ]
    books = [
        dict(doc_id=doc_id, title=variant) for doc_id, variant in enumerate(variants)
    ]
    data_dir = write_tables(
        tmp_path, stored_scraped=books, stored_api=[dict(doc_id=9, title=title)]
    )
    actual = analytics.fuzzy_author_lookup(spark, data_dir).orderBy("doc_id").collect()
    assert [row.distance for row in actual] == [1, 1, None, None]


def test_connected_components_handles_long_chains_and_star_graph(spark):
    shuffled = random.Random(6).sample(range(1000, 1300), 300)
    edges = [
        *pairwise(range(300)),
        *pairwise(shuffled),
        *((2999, leaf) for leaf in range(2000, 2300)),
        (5000, 5000),
    ]
    roots_df = connected_components(create_df(spark, "a BIGINT, b BIGINT", edges))
    nodes = {node for edge in edges for node in edge}
    assert_same_rows(
        roots_df,
        [dict(node=node, root=node // 1000 * 1000) for node in nodes if node % 1000],
    )
