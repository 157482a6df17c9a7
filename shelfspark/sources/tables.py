"""File-based output tables.

A job cannot safely overwrite the directory it reads, and a failed overwrite loses the existing data. Every write
therefore goes to a new numbered directory (a part), which is committed once Spark writes its `_SUCCESS` marker. Tables
for external consumers are then moved to a fixed path.
"""

import json
import logging
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, struct
from pyspark.sql.types import StructType

from shelfspark.session import run_concurrently
from shelfspark.sources import folders

logger = logging.getLogger(__name__)

MAX_PARTS_SETTING = "spark.shelfspark.maxTableParts"
DEFAULT_MAX_PARTS = 16

_LABEL_PATTERN = r"[\w.-]*"
_PART_PATTERN = re.compile(
    rf"(?P<number>\d{{8}})-(?P<kind>full|added)-?(?P<label>{_LABEL_PATTERN})"
)
_WRITE_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    "ignoreNullFields": "false",
}


@dataclass
class Table:
    """A single-writer table made up of the last committed `replace` and all committed `append`s after it.

    A write may have a label, such as a run or batch id, as its idempotency key: repeating the write is a no-op.
    """

    spark: SparkSession
    path: str
    schema: StructType | str | None = None
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def exists(self) -> bool:
        return bool(self.current_parts())

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame if the table has a schema but was never written."""
        return self._read(self.current_parts())

    def replace(self, df: DataFrame, label: str = "") -> "Table":
        self._write(df, "full", label)
        return self

    def append(
        self, df: DataFrame, label: str = "", partition_by: Sequence[str] = ()
    ) -> "Table":
        self._write(df, "added", label, partition_by)
        return self

    def replace_matching(self, df: DataFrame, key: str) -> "Table":
        """Upsert `df`, which must have one row per key. Rows with other keys are unchanged."""
        if not self.exists():
            return self.replace(df)
        existing, updates = (
            side.select(key, struct(*df.columns).alias("row"))
            for side in (self.read(), df)
        )
        merged = existing.join(updates, key, "full").select(
            coalesce(updates["row"], existing["row"]).alias("row")
        )
        return self.replace(merged.select("row.*"))

    def read_labelled(self, label: str) -> DataFrame:
        """Return the rows written under `label`."""
        return self._read(self._labelled(self._parts(), label))

    def current_parts(self) -> list[str]:
        """Return the paths of the parts that hold the current rows, oldest first."""
        paths = []
        for part in filter(self._is_finished, reversed(self._parts())):
            paths.append(f"{self.path}/{part.string}")
            if part["kind"] == "full":
                break
        return paths[::-1]

    def _read(self, paths: list[str]) -> DataFrame:
        if paths:
            return self.spark.read.load(
                paths, format=self.file_format, schema=self.schema, **self.options
            )
        if self.schema is None:
            raise FileNotFoundError(f"no table has been written at {self.path}")
        schema = (
            StructType.fromDDL(self.schema)
            if isinstance(self.schema, str)
            else self.schema
        )
        return (
            self.spark.range(0)
            .select(*(lit(None).cast(f.dataType).alias(f.name) for f in schema))
            .limit(0)
        )

    def _write(
        self, df: DataFrame, kind: str, label: str, partition_by: Sequence[str] = ()
    ) -> None:
        if not re.fullmatch(_LABEL_PATTERN, label):
            raise ValueError(
                f"a label may only hold letters, digits, dots, dashes and underscores: {label!r}"
            )
        self.schema = self.schema or df.schema
        parts = self._parts()
        if label and self._labelled(parts, label):
            return
        part_number = int(parts[-1]["number"]) + 1 if parts else 1
        part_name = (
            f"{part_number:08d}-{kind}-{label}"
            if label
            else f"{part_number:08d}-{kind}"
        )
        writer = df.write.format(self.file_format).options(
            **_WRITE_OPTIONS | self.options
        )
        writer.save(
            f"{self.path}/{part_name}",
            mode="errorifexists",
            partitionBy=list(partition_by) or None,
        )

    def _parts(self) -> list[re.Match]:
        return [
            part
            for name in folders.list_folder(self.spark, self.path)
            if (part := _PART_PATTERN.fullmatch(name))
        ]

    def _labelled(self, parts: list[re.Match], label: str) -> list[str]:
        return [
            f"{self.path}/{part.string}"
            for part in parts
            if part["label"] == label and self._is_finished(part)
        ]

    def _is_finished(self, part: re.Match) -> bool:
        return folders.exists(self.spark, f"{self.path}/{part.string}/_SUCCESS")


@dataclass
class FoldedTable(Table):
    """A keyed merge-on-read table whose update cost scales with the micro-batch size, not the table size.

    Each batch appends only its changes, and `fold` merges the parts into one row per key at read time.
    Once there are `max_parts` parts, they are compacted into a new full part.
    """

    fold: Callable[[DataFrame], DataFrame] = field(kw_only=True)
    max_parts: int = field(default=DEFAULT_MAX_PARTS, kw_only=True)

    def read(self) -> DataFrame:
        parts = self.current_parts()
        return self.fold(self._read(parts)) if len(parts) > 1 else self._read(parts)

    def read_unfolded(self) -> DataFrame:
        """Return both current and superseded rows, so that callers can filter before merging."""
        return super().read()

    def append(self, df: DataFrame, label: str = "") -> "FoldedTable":
        """Append changes, which must have one row per key."""
        super().append(df, label)
        if len(self.current_parts()) >= self.max_parts:
            self.replace(self.read())
        return self


class PublishedTable(Table):
    """A table readable without this library: its path holds exactly the current rows as plain files.

    A new version is fully staged and then moved into place. The previous version is archived in `_history`. If a job
    stops between the two moves, the swap is completed the next time the table is opened.
    """

    def current_parts(self) -> list[str]:
        if not folders.exists(self.spark, self.path):
            if not (staged_parts := self._drafts().current_parts()):
                return []
            folders.move(self.spark, staged_parts[-1], self.path)
        return [self.path]

    def _write(
        self, df: DataFrame, kind: str, label: str, partition_by: Sequence[str] = ()
    ) -> None:
        if kind != "full":
            raise ValueError("a published table can only be replaced as a whole")
        self.schema = self.schema or df.schema
        staging_table = self._drafts().replace(df)
        if folders.exists(self.spark, self.path):
            folders.move(
                self.spark, self.path, f"{staging_table.path}/until-{_utc_timestamp()}"
            )
        folders.move(self.spark, staging_table.current_parts()[-1], self.path)

    def _drafts(self) -> Table:
        parent, _, name = self.path.rpartition("/")
        return Table(
            self.spark,
            f"{parent}/_history/{name}",
            self.schema,
            self.file_format,
            self.options,
        )


class Store:
    """The root directory of a job's tables and reports. Defaults to a new scratch directory on shared storage."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = (path or folders.new_scratch_path(spark)).rstrip("/")

    def below(self, name: str) -> "Store":
        return Store(self.spark, f"{self.path}/{name}")

    def table(
        self, name: str, schema: str | None = None, file_format: str = "parquet"
    ) -> Table:
        return Table(self.spark, f"{self.path}/{name}", schema, file_format)

    def published(
        self, name: str, schema: str | None = None, file_format: str = "parquet"
    ) -> PublishedTable:
        return PublishedTable(self.spark, f"{self.path}/{name}", schema, file_format)

    def folded_table(
        self, name: str, schema: str, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> FoldedTable:
        max_parts = int(self.spark.conf.get(MAX_PARTS_SETTING, str(DEFAULT_MAX_PARTS)))
        return FoldedTable(
            self.spark,
            f"{self.path}/{name}",
            schema,
            fold=merge_fn,
            max_parts=max_parts,
        )

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and read it back."""
        return self.table(name).replace(df).read()

    def save_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        return dict(
            zip(
                tables,
                run_concurrently(
                    self.spark, lambda name: self.save(name, tables[name]), tables
                ),
            )
        )

    def report(self, name: str, metrics: Mapping) -> None:
        """Log job metrics and save them as a small JSON file."""
        text = json.dumps(metrics)
        logger.info("%s: %s", name, text)
        folders.write_text(
            self.spark, f"{self.path}/reports/{name}/{_utc_timestamp()}.json", text
        )

    def last_report(self, name: str) -> dict | None:
        report_dir = f"{self.path}/reports/{name}"
        filenames = [
            file
            for file in folders.list_folder(self.spark, report_dir)
            if file.endswith(".json")
        ]
        return (
            json.loads(folders.read_text(self.spark, f"{report_dir}/{filenames[-1]}"))
            if filenames
            else None
        )


def _utc_timestamp() -> str:
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
