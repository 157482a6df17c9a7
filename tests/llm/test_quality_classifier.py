import zlib
from itertools import batched, pairwise

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from shelfspark.llm import jobs, quality_classifier
from shelfspark.llm.inputs import SCHEMAS
from shelfspark.llm.style_features import FEATURES, style_features
from tests.llm.corpus import (
    documents,
    edge_case_documents,
    edge_case_rows,
    generate_prose,
)
from tests.support import create_arrow_table, create_df, read_rows


def create_trusted_ids_df(spark, ids):
    return create_df(spark, "doc_id BIGINT", [(doc_id,) for doc_id in ids])


def generate_corrupted_text(seed: int) -> str:
    """Generate deliberately corrupted synthetic text."""
    text = generate_prose(120, seed)
    repetitive_text = " ".join(word for word in text.split() for _ in range(5))
    return [text.upper(), text.replace(" ", " $$ "), repetitive_text][seed % 3]


def test_word_features_match_python_reference(spark):
    texts = [text for _, text in edge_case_rows()] + [
        generate_corrupted_text(2),
        " la la  di la\t",
    ]
    feature_indices = [
        FEATURES.index(name)
        for name in ("echoed_words", "reused_words", "repeated_phrases", "is_blank")
    ]
    for text, features in (
        documents(spark, enumerate(texts))
        .select("text", style_features("text"))
        .collect()
    ):
        words = (text or "").encode().split()
        trigrams = list(zip(words, words[1:], words[2:]))
        adjacent_repeats = sum(word == next_word for word, next_word in pairwise(words))
        chunk_repeats = sum(
            len(chunk) - len(set(chunk)) for chunk in batched(words, 50)
        )
        ratios = np.array(
            [
                adjacent_repeats,
                chunk_repeats,
                len(trigrams) - len(set(trigrams)),
                not words,
            ]
        ) / max(len(words), 1)
        assert np.square(features)[feature_indices] == pytest.approx(ratios, rel=1e-5)


@pytest.mark.parametrize("good", [300, 480, 600])
def test_positive_unlabeled_training_estimates_prior_and_rejects_corrupted_text(
    spark, good
):
    docs = documents(
        spark,
        [
            (i, generate_prose(120, i) if i < good else generate_corrupted_text(i))
            for i in range(600)
        ],
    )
    features_df = quality_classifier.build_feature_table(
        docs, create_trusted_ids_df(spark, range(0, good, 3))
    )
    model = quality_classifier.fit_quality_model(features_df)
    assert good / 600 - 0.08 < model.prior <= good / 600
    assert sorted(
        row.doc_id for row in quality_classifier.drop_rejected(docs, model).collect()
    ) == list(range(good))


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    rows = {row.doc_id: row for row in jobs.score_quality(spark, sample_dir).collect()}
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in rows.items()
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in rows.values()
    )
    labels = read_rows(sample_dir, "labels")
    held_out = [label for label in labels if rows[label["doc_id"]].held_out]
    for quality in (0, 1):
        assert (
            np.mean(
                [
                    rows[x["doc_id"]].predicted == quality
                    for x in held_out
                    if x["quality"] == quality
                ]
            )
            >= 0.9
        )

    for label in held_out:
        label["quality"] = 1 - label["quality"]
    relabelled = [
        {**row, "lang": None, "source": "other"}
        for row in read_rows(sample_dir, "documents")
    ]
    for name, table in (("labels", labels), ("documents", relabelled)):
        pq.write_table(
            create_arrow_table(SCHEMAS[name], table), tmp_path / f"{name}.parquet"
        )
    rescored = jobs.score_quality(spark, str(tmp_path)).collect()
    assert {row.doc_id: row.score for row in rescored} == pytest.approx(
        {i: row.score for i, row in rows.items()}
    )


def test_scores_every_edge_case_row(spark):
    features_df = quality_classifier.build_feature_table(
        edge_case_documents(spark),
        create_trusted_ids_df(spark, [13, 13, 15, 16, None, 404]),
    )
    model = quality_classifier.fit_quality_model(features_df)
    scores = [
        score for (score,) in features_df.select(model.score(col("features"))).collect()
    ]
    assert len(scores) == len(edge_case_rows()) and all(
        0 <= score <= 1 for score in scores
    )


@pytest.mark.parametrize(
    "rows, kept",
    [
        ([], []),
        ([(1, None), (2, "text"), (3, " "), (4, generate_corrupted_text(1))], [2, 4]),
    ],
)
def test_without_trusted_documents_only_blank_texts_are_rejected(spark, rows, kept):
    docs = documents(spark, rows)
    model = quality_classifier.fit_quality_model(
        quality_classifier.build_feature_table(docs, create_trusted_ids_df(spark, []))
    )
    assert (
        sorted(
            row.doc_id
            for row in quality_classifier.drop_rejected(docs, model).collect()
        )
        == kept
    )
