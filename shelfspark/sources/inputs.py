"""Readers for the input tables, each a Parquet file or folder named `<table>.parquet` in the data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from shelfspark import schemas
from shelfspark.feeds import Feed
from shelfspark.sources import folders

# Maximum input size per micro-batch when processing a backlog.
MAX_BYTES_PER_BATCH = 256 * 2**30
# By default Spark silently skips new files that are over a week older than the newest file.
_UNLIMITED_FILE_AGE = "100000d"


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.schema(schemas.INPUT_SCHEMAS[table]).parquet(
        f"{data_dir}/{table}.parquet"
    )


def read_records(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read and normalize a feed's records, keeping `seq` and `seen_at`."""
    return feed.normalize(read_input(spark, data_dir, feed.raw_table))


def stream_input(
    spark: SparkSession, data_dir: str, table: str, batches: int = 1
) -> DataFrame:
    """Read an input table as a stream. The path is a glob because the file source rejects a single-file path."""
    return stream_files(
        spark, f"{data_dir}/{{{table}.parquet}}", schemas.INPUT_SCHEMAS[table], batches
    )


def stream_files(
    spark: SparkSession,
    path: str,
    schema: str,
    batches: int = 1,
    file_format: str = "parquet",
) -> DataFrame:
    """Stream files in place. Existing files are split into at least `batches` micro-batches, given enough files."""
    batch_bytes = folders.size(spark, path) // batches if batches > 1 else 0
    return build_stream_reader(
        spark, schema, min(batch_bytes, MAX_BYTES_PER_BATCH)
    ).load(path, file_format)


def build_stream_reader(
    spark: SparkSession, schema: str, batch_bytes: int = 0
) -> DataStreamReader:
    limits = dict(
        maxBytesPerTrigger=batch_bytes or MAX_BYTES_PER_BATCH,
        maxFileAge=_UNLIMITED_FILE_AGE,
    )
    return spark.readStream.schema(schema).options(**limits)
