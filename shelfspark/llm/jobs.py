"""Jobs that run each corpus operator on a full table in a data directory. Outputs are reports and digests, not text."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_remove, col, crc32, lower, lpad, sha2, size

from shelfspark.llm import (
    byte_bpe,
    embedding_dedup,
    packing,
    pseudonyms,
    quality_classifier,
    quality_rules,
    secret_scan,
    simhash,
    token_counts,
    url_filter,
)
from shelfspark.llm.inputs import (
    RANKS,
    TOKENIZER,
    is_held_out,
    read_table,
    read_trusted_ids,
    vocabulary_path,
)
from shelfspark.operators.frames import create_local_df

PSEUDONYM_KEY_SETTING = "spark.shelfspark.pseudonymSecret"


def pack_documents(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str = TOKENIZER,
    capacity: int = packing.MAX_SEQUENCE_LENGTH,
) -> DataFrame:
    """Pack documents into sequences of `capacity` tokens. Return each chunk's position and token id checksum."""
    chunks_df = packing.tokenize_and_chunk(
        read_table(spark, data_dir, "documents"), vocabulary_path(tokenizer), capacity
    )
    return packing.pack_chunks(
        chunks_df.withColumn("ids_crc32", crc32("ids")).drop("ids"), capacity
    )


def judge_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition counts, distance to the nearest language profile, and whether it is kept."""
    docs_df = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    return quality_rules.evaluate_quality(
        docs_df, quality_rules.fit_language_profiles(docs_df)
    ).drop("text", "lang")


def pseudonymize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document with pseudonyms and count the values of each kind.

    The key is read from spark.shelfspark.pseudonymSecret. If unset, a key is derived from the corpus, so pseudonyms
    are not consistent across corpora.
    """
    docs_df = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return pseudonyms.pseudonymize(
        docs_df,
        spark.conf.get(PSEUDONYM_KEY_SETTING, None)
        or pseudonyms.derive_corpus_key(docs_df),
    )


def encode_and_decode(
    spark: SparkSession, data_dir: str, ranks: str = RANKS
) -> DataFrame:
    """Round-trip each document through BPE. Return its token count and digests of the token ids and decoded bytes."""
    path = vocabulary_path(ranks)
    encoded_df = byte_bpe.encode(read_table(spark, data_dir, "documents"), path)
    return byte_bpe.decode(encoded_df, path).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def scan_for_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets. Return counts by kind, a digest of the pattern-matched spans, and all spans."""
    docs_df = read_table(spark, data_dir, "documents")
    kinds = col("secrets.kind")
    *pattern_counts, tagger_count = (
        (size(kinds) - size(array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
        for kind in (*secret_scan.PATTERNS, secret_scan.TAGGED_KIND)
    )
    pattern_spans = F.filter(
        "secrets", lambda span: span["kind"] != secret_scan.TAGGED_KIND
    )
    return secret_scan.find_secrets(docs_df, secret_scan.fit_tagger(docs_df)).select(
        "doc_id",
        *pattern_counts,
        sha2(secret_scan.format_spans(pattern_spans), 256).alias("base_sha256"),
        secret_scan.format_spans(col("secrets")).alias("spans"),
        tagger_count,
    )


def group_near_duplicates(
    spark: SparkSession,
    data_dir: str,
    shingle_words: int = simhash.SHINGLE_WORDS,
    radius: int = simhash.HAMMING_RADIUS,
) -> DataFrame:
    """Return each document's hex-encoded SimHash and the minimum id in its near-duplicate group."""
    groups_df = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words, radius
    )
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def count_section_tokens(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str = TOKENIZER,
    rule: str = "majority",
) -> DataFrame:
    """Count the tokens in each document's heading and in each of its paragraphs."""
    docs_df = read_table(spark, data_dir, "documents")
    return token_counts.count_tokens(
        docs_df, vocabulary_path(tokenizer), token_counts.line_sections("text"), rule
    )


def score_quality(
    spark: SparkSession,
    data_dir: str,
    threshold: float = quality_classifier.QUALITY_THRESHOLD,
) -> DataFrame:
    """Predict each document's probability of being high quality, training on positives outside the 20% holdout."""
    docs_df = read_table(spark, data_dir, "documents")
    features_df = quality_classifier.build_feature_table(
        docs_df, read_trusted_ids(spark, data_dir)
    )
    score = quality_classifier.fit_quality_model(features_df).score(col("features"))
    scored_df = features_df.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def filter_urls(
    spark: SparkSession,
    data_dir: str,
    allow: Sequence[str] = ("example.net/en/", "org/fr/"),
    block: Sequence[str] = ("net/", "example.com/de/"),
    block_patterns: Sequence[str] = url_filter.JUNK_PATTERNS,
) -> DataFrame:
    """Return each page's verdict from the site rules (host and path), falling back to junk URL patterns."""
    site_rules = [
        (verdict, site)
        for verdict, sites in (("allow", allow), ("block", block))
        for site in sites
    ]
    pattern_rules = [("block", pattern) for pattern in block_patterns]
    rules_df = url_filter.compile_site_rules(
        create_local_df(spark, url_filter.SITE_RULE_SCHEMA, site_rules)
    ).union(
        url_filter.compile_pattern_rules(
            create_local_df(spark, url_filter.PATTERN_RULE_SCHEMA, pattern_rules)
        )
    )
    return url_filter.apply_url_rules(
        read_table(spark, data_dir, "pages").select("page_id", "url"), rules_df
    ).drop("url")


def group_near_vectors(
    spark: SparkSession,
    data_dir: str,
    threshold: float = embedding_dedup.SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Return each embedding's near-duplicate count within its label, its component id, and whether it is kept."""
    vectors_df = read_table(spark, data_dir, "embeddings")
    return embedding_dedup.find_near_duplicate_vectors(
        vectors_df, embedding_dedup.SearchConfig(threshold)
    )
