"""Collections owned and read by external systems: folders in any file format, or a MongoDB database."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, sha2, to_json
from pyspark.sql.types import IntegralType, StructType

from shelfspark import schemas
from shelfspark.feeds import FEEDS, Feed
from shelfspark.operators import upsert
from shelfspark.operators.frames import materialize
from shelfspark.operators.messages import message_seq
from shelfspark.sources import folders
from shelfspark.sources.endpoints import Endpoint
from shelfspark.sources.inputs import read_input
from shelfspark.sources.tables import PublishedTable

SNAPSHOT_COLLECTION = "books_metricas"


class DocumentStore(ABC):
    """An external store with upserts by natural key. Existing ids and fields that records don't supply are preserved.

    Documents gain `first_seq` and `last_seq`, the offset and partition of their first and last message, which make
    replays idempotent. Load each store from only one pair of topics.
    """

    def __init__(self, spark: SparkSession, endpoint: Endpoint):
        self.spark, self.endpoint = spark, endpoint

    @abstractmethod
    def read(self, feed: Feed) -> DataFrame:
        """Read the collection, exposing the store's native id as `doc_id`."""

    @abstractmethod
    def read_snapshot(self) -> DataFrame: ...

    @abstractmethod
    def replace_snapshot(self, snapshot: DataFrame) -> None: ...

    def last_offset(self, feed: Feed) -> int:
        """Return the highest offset applied to any document, or -1 if there is none."""
        return (
            self.read(feed)
            .agg(coalesce(F.max("last_seq.msg_offset"), lit(-1)))
            .first()[0]
        )

    def load(self, feed: Feed, records: DataFrame) -> dict[str, int]:
        """Upsert normalized records by offset and partition order. Returns `upsert.load_count_aggregates` metrics."""
        documents = self.read(feed)
        observation = Observation()
        extra_columns = documents.drop(
            "doc_id", "first_seq", "last_seq", *feed.fields
        ).columns
        joined = upsert.join_changes(
            documents,
            upsert.to_changes(records.withColumn("seq", message_seq())),
            feed,
            extra_columns,
        )
        joined = materialize(
            joined.observe(observation, *upsert.load_count_aggregates())
        )
        if observation.get["records"]:
            self._write(feed, joined)
        return observation.get

    @abstractmethod
    def _write(self, feed: Feed, joined: DataFrame) -> None: ...


class FileStore(DocumentStore):
    """A file-backed store with one folder per collection, holding only current documents, identified by `doc_id`."""

    def start_from(self, data_dir: str) -> "FileStore":
        """Seed any missing collections from a data folder."""
        for feed in FEEDS:
            if not self.has(feed) and folders.exists(
                self.spark, f"{data_dir}/{feed.stored_table}.parquet"
            ):
                documents = read_input(self.spark, data_dir, feed.stored_table)
                self._table(feed.collection).replace(
                    documents.select("doc_id", *feed.fields)
                )
        return self

    def has(self, feed: Feed) -> bool:
        return self._table(feed.collection).exists()

    def read(self, feed: Feed) -> DataFrame:
        existing_schema = (
            self._table(feed.collection).read().schema if self.has(feed) else []
        )
        declared_schema = StructType.fromDDL(feed.streamed_schema)
        fields = {
            field.name: field
            for field in (
                declared_schema["doc_id"],
                *existing_schema,
                *declared_schema[1:],
            )
        }
        return self._table(feed.collection, StructType(list(fields.values()))).read()

    def read_snapshot(self) -> DataFrame:
        return self._table(SNAPSHOT_COLLECTION, schemas.SNAPSHOT_SCHEMA).read()

    def replace_snapshot(self, snapshot: DataFrame) -> None:
        self._table(SNAPSHOT_COLLECTION).replace(snapshot)

    def _write(self, feed: Feed, joined: DataFrame) -> None:
        collection = upsert.to_merged_collection(joined)
        if isinstance(collection.schema["doc_id"].dataType, IntegralType):
            with_ids = upsert.with_message_ids(collection)
        else:
            with_ids = collection.withColumn(
                "doc_id", coalesce("doc_id", sha2(to_json("first_seq"), 224))
            )
        self._table(feed.collection).replace(with_ids)

    def _table(
        self, name: str, schema: StructType | str | None = None
    ) -> PublishedTable:
        options = {
            option: value
            for option, value in self.endpoint.options.items()
            if option != "path"
        }
        return PublishedTable(
            self.spark,
            f"{self.endpoint.path}/{name}",
            schema,
            self.endpoint.format,
            options,
        )


class MongoStore(DocumentStore):
    """Needs Spark's MongoDB package, and the options `connection.uri` and `database`.

    Only inserted and modified documents are sent, as updates by natural key, so the database keeps and assigns `_id`.
    """

    def read(self, feed: Feed) -> DataFrame:
        schema = feed.streamed_schema.replace("doc_id BIGINT", "_id STRING")
        return self._read(feed.collection, schema).withColumnRenamed("_id", "doc_id")

    def read_snapshot(self) -> DataFrame:
        return self._read(SNAPSHOT_COLLECTION, schemas.SNAPSHOT_SCHEMA)

    def replace_snapshot(self, snapshot: DataFrame) -> None:
        # A null in the filter also matches a missing field, so this matches snapshots from other writers too.
        current = snapshot.withColumn("superseded_by", lit(None).cast("string"))
        self._send(SNAPSHOT_COLLECTION, current, ["superseded_by"])

    def _write(self, feed: Feed, joined: DataFrame) -> None:
        for key_fields, documents in updates_by_key(joined, feed).items():
            self._send(feed.collection, documents, key_fields)

    def _read(self, name: str, schema: str) -> DataFrame:
        reader = self.spark.read.format(self.endpoint.format).options(
            **self.endpoint.options
        )
        return reader.load(schema=schema, collection=name)

    def _send(self, name: str, documents: DataFrame, key_fields: Sequence[str]) -> None:
        upsert_options = dict(
            operationType="update",
            upsertDocument="true",
            idFieldList=",".join(key_fields),
        )
        writer = documents.write.format(self.endpoint.format).options(
            **self.endpoint.options | upsert_options
        )
        writer.save(mode="append", collection=name)


def open_document_store(
    spark: SparkSession, endpoint: Endpoint, data_dir: str
) -> DocumentStore:
    """Open a file store seeded from the data folder if the endpoint has a path, otherwise a MongoDB store as is."""
    return (
        FileStore(spark, endpoint).start_from(data_dir)
        if endpoint.path
        else MongoStore(spark, endpoint)
    )


def updates_by_key(joined: DataFrame, feed: Feed) -> dict[tuple[str, ...], DataFrame]:
    """Split inserted and modified documents by their upsert key fields, using `first_seq` if no key is complete."""
    remaining = (
        upsert.to_merged_collection(joined.filter(upsert.is_affected()))
        .drop("doc_id")
        .withColumn("source", lit(feed.source))
    )
    updates = {}
    for key_fields, is_complete in feed.key_fields().items():
        updates[key_fields], remaining = remaining.filter(
            is_complete
        ), remaining.filter(~is_complete)
    return updates | {("first_seq",): remaining}
