import math
import re
from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import explode, lit

from shelfspark.llm import jobs, quality_rules
from tests.llm.corpus import (
    assert_rows_equal_unordered,
    documents,
    edge_case_rows,
    physical_plan,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import read_rows

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]

# Deliberately corrupted synthetic text. None of it is short or repetitive.
LOW_QUALITY_TEXTS = {
    "symbols": generate_prose(300, 1).replace(" ", "### "),
    "shouting": generate_prose(300, 2).upper(),
    "keywords": " ".join(
        word for word in generate_prose(600, 3).split() if len(word) > 5
    ),
    "menu": " | ".join(
        word for word in generate_prose(200, 4).split() if len(word) > 5
    ),
    "figures": " ".join(str(number**3) for number in range(200)),
}


def expected_base_counts(doc_id, text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [
        line
        for line in (text or "").split("\n")
        if re.search(r"[^\x20\x09-\x0D]", line)
    ]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def clean_corpus(spark):
    english, german = (
        documents(spark, [(i, generate_prose(300, i, lang)) for i in range(40)], lang)
        for lang in ("en", "de")
    )
    return english.union(german)


@pytest.fixture(scope="module")
def references(spark):
    return quality_rules.fit_language_profiles(clean_corpus(spark))


def test_base_counts_for_edge_case_and_repetitive_texts(spark, references):
    rng = Random(0)
    rows = edge_case_rows() + [
        (100 + n, " ".join(rng.choices("ab", k=n))) for n in range(7, 70)
    ]
    result = quality_rules.evaluate_quality(
        with_conflicting_columns(documents(spark, rows, lang=None)), references
    )
    assert_rows_equal_unordered(
        result.select(*BASE_COLUMNS, "row").collect(),
        [(*expected_base_counts(*row), "extra") for row in rows],
    )
    assert result.where("kept IS NULL OR kept AND base_failed").isEmpty()


def test_rejects_non_prose_and_keeps_prose_regardless_of_language_label(
    spark, references
):
    low_quality_rows = quality_rules.evaluate_quality(
        documents(spark, enumerate(LOW_QUALITY_TEXTS.values())), references
    ).collect()
    assert [(row.base_failed, row.kept) for row in low_quality_rows] == [
        (False, False)
    ] * len(LOW_QUALITY_TEXTS)
    german = [
        (n_words, generate_prose(n_words, 100 + n_words, "de"))
        for n_words in (*range(20, 80), 500, 20_000)
    ]
    mislabelled_df = quality_rules.evaluate_quality(
        documents(spark, german, "en").union(documents(spark, german, None)), references
    )
    assert all(
        row.kept and (row.doc_id < 500 or row.nearest_lang == "de")
        for row in mislabelled_df.collect()
    )


def test_only_base_rules_apply_without_language_profiles(spark):
    rows = [(1, LOW_QUALITY_TEXTS["shouting"]), (2, "too short")]
    for lang in ("fi", None):
        assert [
            row.doc_id
            for row in quality_rules.drop_rejected(
                documents(spark, rows, lang), []
            ).collect()
        ] == [1]


def test_rejects_low_quality_text_with_unknown_or_nonstandard_language_labels(
    spark, references
):
    labels = ["fi", "it", "EN", "en-US", "und", ""]
    rows = enumerate(
        [
            generate_prose(300, 77),
            LOW_QUALITY_TEXTS["symbols"],
            LOW_QUALITY_TEXTS["shouting"],
            "too short",
        ]
    )
    docs = documents(spark, rows).withColumn("lang", explode(lit(labels)))
    accepted_rows = (
        quality_rules.drop_rejected(docs, references).select("doc_id", "lang").collect()
    )
    assert len(accepted_rows) == len(labels)
    assert_rows_equal_unordered(accepted_rows, [(0, label) for label in labels])


def test_fits_profile_for_language_without_word_list(spark):
    # Synthetic data: a language with far fewer spaces than those with word lists, and a label with only low-quality text.
    compound_rows = [
        (i, re.sub("(?<=[^o]) ", "", generate_prose(900, i))) for i in range(40)
    ]
    unlisted_lang_df = documents(
        spark,
        [
            *compound_rows,
            (40, LOW_QUALITY_TEXTS["symbols"]),
            (41, LOW_QUALITY_TEXTS["shouting"]),
        ],
        "fi",
    )
    uppercase_df = documents(
        spark, [(100 + i, generate_prose(300, i).upper()) for i in range(40)], "xx"
    )
    docs = unlisted_lang_df.union(uppercase_df).union(
        documents(spark, [(200, LOW_QUALITY_TEXTS["keywords"])], "en-US")
    )
    profiles = quality_rules.fit_language_profiles(clean_corpus(spark).union(docs))
    assert [(profile.lang, bool(profile.words)) for profile in profiles] == [
        ("de", True),
        ("en", True),
        ("fi", False),
    ]
    accepted_df = (
        quality_rules.evaluate_quality(docs, profiles)
        .where("kept")
        .select("doc_id", "nearest_lang", "word_distance")
    )
    assert_rows_equal_unordered(
        accepted_df.collect(), [(i, "fi", None) for i in range(40)]
    )


def test_duplicate_documents_do_not_skew_language_profiles(spark, references):
    with_duplicates_df = clean_corpus(spark).union(
        documents(spark, [(0, LOW_QUALITY_TEXTS["symbols"])] * 200)
    )
    for before, after in zip(
        references, quality_rules.fit_language_profiles(with_duplicates_df), strict=True
    ):
        assert after.word_shares == pytest.approx(before.word_shares, abs=0.02)
        assert after.class_shares == pytest.approx(before.class_shares, abs=0.02)


def test_jensen_shannon_distance_matches_definition(spark):
    def entropy(probabilities):
        return -sum(prob * math.log2(prob) for prob in probabilities if prob)

    p, q = [0.5, 0.3, 0.2, 0.0], [0.1, 0.0, 0.6, 0.3]
    expected = math.sqrt(
        entropy([(a + b) / 2 for a, b in zip(p, q)]) - (entropy(p) + entropy(q)) / 2
    )
    pairs = [(p, q), (p, p), ([1.0, 0.0], [0.0, 1.0])]
    result = spark.range(1).select(
        *(quality_rules.jensen_shannon_distance(lit(a), lit(b)) for a, b in pairs)
    )
    assert list(result.first()) == pytest.approx([expected, 0, 1], abs=1e-7)


def test_job_keeps_high_quality_sample_documents_without_python_udfs_or_shuffle(
    spark, sample_dir
):
    result = jobs.judge_quality_rules(spark, sample_dir)
    assert not re.search("Python|Pandas|Arrow|Exchange", physical_plan(result))
    rows = {row.doc_id: row for row in result.collect()}
    input_rows = read_rows(sample_dir, "documents")
    assert_rows_equal_unordered(
        (row[: len(BASE_COLUMNS)] for row in rows.values()),
        [expected_base_counts(r["doc_id"], r["text"]) for r in input_rows],
    )
    labelled = [
        (label["quality"], rows[label["doc_id"]])
        for label in read_rows(sample_dir, "labels")
    ]
    confusion_matrix = Counter(
        (quality, row.kept) for quality, row in labelled if not row.base_failed
    )
    assert (
        confusion_matrix[1, False] == 0
        and confusion_matrix[0, False] >= 4 * confusion_matrix[0, True]
    )


def test_empty_input_produces_no_profiles_or_rows(spark):
    assert quality_rules.fit_language_profiles(documents(spark, [])) == []
    assert quality_rules.evaluate_quality(documents(spark, []), []).collect() == []
