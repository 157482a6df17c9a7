"""Turn raw documents into packed training sequences: filter, remove near duplicates, redact secrets and pack.

Every stage takes the session, the previous stage's output and the data directory. All stages except the last preserve
the input columns. Every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from shelfspark.llm import (
    packing,
    quality_classifier,
    quality_rules,
    secret_scan,
    simhash,
)
from shelfspark.llm.inputs import (
    TOKENIZER,
    read_table,
    read_trusted_ids,
    vocabulary_path,
)
from shelfspark.operators.frames import materialize


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short (including null text), too repetitive, or unlike prose in any language."""
    return quality_rules.drop_rejected(docs, quality_rules.fit_language_profiles(docs))


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a classifier to recognize trusted documents and drop low-scoring rows. Keep all if none is trusted."""
    features_df = quality_classifier.build_feature_table(
        docs, read_trusted_ids(spark, sf_dir)
    )
    return quality_classifier.drop_rejected(
        docs, quality_classifier.fit_quality_model(features_df)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate group, and deduplicate identical rows."""
    return simhash.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets in every text and recompute `n_chars`. No documents are dropped."""
    redacted_df = secret_scan.redact_secrets(docs, secret_scan.fit_tagger(docs))
    return redacted_df.withColumn("n_chars", length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids, their checksum and its position in a training sequence."""
    chunks_df = packing.tokenize_and_chunk(docs, vocabulary_path(TOKENIZER))
    return packing.pack_chunks(chunks_df).select(
        "doc_id",
        "piece",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("near_duplicates", remove_near_duplicates),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output to the shared directory."""
    df = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        df = materialize(stage(spark, df, sf_dir))
    return df
