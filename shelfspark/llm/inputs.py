"""Readers for corpus tables and vocabulary files."""

import os
from collections.abc import Callable
from pathlib import Path
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit

Built = TypeVar("Built")

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "pages": "page_id BIGINT, url STRING, html STRING",
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT",
}

TOKENIZER = "byte_bpe_50k.json"
RANKS = "byte_bpe_50k.tiktoken"
MAX_VOCABULARY_BYTES = 64 * 2**20


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table]).parquet(f"{data_dir}/{table}.parquet")


def is_held_out() -> Column:
    """Check whether `doc_id` is in the deterministic 20% evaluation holdout. Null ids are never held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))


def read_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ids of documents labeled high quality, excluding the holdout set."""
    return (
        read_table(spark, data_dir, "labels")
        .filter((col("quality") == 1) & ~is_held_out())
        .select("doc_id")
    )


def vocabulary_path(name: str) -> str:
    """Resolve `name` relative to the TOKENIZER_DIR environment variable. Absolute paths are returned unchanged."""
    return (
        name if os.path.isabs(name) else os.path.join(os.environ["TOKENIZER_DIR"], name)
    )


def broadcast_vocabulary(
    spark: SparkSession, path: str, build: Callable[[str], Built]
) -> Callable[[], Built]:
    """Broadcast a local vocabulary file so executors don't need their own copy.

    Returns a function that tasks call to get `build(text)`. A Python worker retains a broadcast while its tasks use
    it, so the result is cached in the broadcast value and built once per worker instead of once per task.
    """
    if Path(path).stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is too large to be a vocabulary")
    broadcast = spark.sparkContext.broadcast(
        {"text": Path(path).read_text(encoding="utf-8")}
    )

    def get_or_build() -> Built:
        if "built" not in broadcast.value:
            broadcast.value["built"] = build(broadcast.value["text"])
        return broadcast.value["built"]

    return get_or_build
