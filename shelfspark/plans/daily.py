"""Daily pipeline: extract stored responses and pages, publish to topics, load both collections and snapshot metrics."""

import hashlib
import logging
from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import array, coalesce, col, lit, struct, zeroifnull

from shelfspark.feeds import API, FEEDS, SHOP, Feed
from shelfspark.operators import crawls, search_responses
from shelfspark.operators.frames import union_all
from shelfspark.operators.metrics import build_snapshot, flatten_snapshot
from shelfspark.operators.search_responses import ALL_SUBJECTS, DOCS_PER_RESPONSE
from shelfspark.plans import extraction
from shelfspark.session import run_concurrently
from shelfspark.sources import folders
from shelfspark.sources.collections import (
    collection_extent,
    collection_table,
    read_current_collection,
    load_collection,
    snapshot_table,
)
from shelfspark.sources.document_store import open_document_store
from shelfspark.sources.endpoints import Endpoint
from shelfspark.sources.tables import Store
from shelfspark.sources.topics import Topics, open_topics
from shelfspark.streaming.drain import MessageRouter
from shelfspark.streaming.runner import run_until_drained

logger = logging.getLogger(__name__)

# Stages within a group are independent and can run concurrently.
STAGE_GROUPS = (
    ("extract_api", "extract_scraped"),
    ("publish_api", "publish_scraped"),
    ("drain",),
    ("load_api", "load_scraped"),
    ("metrics",),
)
STAGES = tuple(stage for group in STAGE_GROUPS for stage in group)

_FETCHED_TABLES = ("search_responses", "crawls", "listing_pages", "detail_pages")
# Maps each feed to its extraction output table and sort columns.
_EXTRACTION_OUTPUTS = {
    API: (extraction.SEARCH_RECORDS, search_responses.RECORD_ORDER),
    SHOP: (extraction.SCRAPED_RECORDS, crawls.RECORD_ORDER_COLUMNS),
}


@dataclass(frozen=True)
class InputFilter:
    """Filters a run's input: stored responses by subject and fetch time, and crawls by start time."""

    subjects: Sequence[str] | None = ALL_SUBJECTS
    limit: int = DOCS_PER_RESPONSE
    since: datetime | None = None
    before: datetime | None = None


class DailyRun:
    """A resumable pipeline run over a fixed input. Unless `run_id` is given, identical input maps to the same run.

    Each stage writes its output, then a report of its counts that serves as a completion marker. A rerun skips
    completed stages, and an interrupted stage is safe to retry. New input starts a new run, which builds on the
    previous run's collections. Reusing a `run_id` with different input raises an error.

    All runs share one topic consumer, so each message is decoded and stored once. A run loads all pending batches,
    including those left by an abandoned run. With `replay`, it loads every batch ever consumed.

    Topics and collections are stored in `out_dir` unless `topics` or `documents` specifies another endpoint.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        out_dir: str | None = None,
        run_id: str | None = None,
        intake: InputFilter = InputFilter(),
        replay: bool = False,
        topics: Endpoint | None = None,
        documents: Endpoint | None = None,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.intake = intake
        self.replay = replay
        self.store = Store(spark, out_dir)
        self.run_id = self._claim(run_id)
        self.workspace = self.store.below(f"runs/{self.run_id}")
        topics = topics or Endpoint(
            "parquet", {"path": Topics.within(self.store).store.path}
        )
        self.topics = open_topics(spark, topics)
        self.drain = MessageRouter(
            self.store.below(f"drains/{topics.digest(self.store.path)}")
        )
        self.collections = (
            open_document_store(spark, documents, data_dir)
            if documents
            else _OutputCollections(self.store, data_dir, self.topics.seq())
        )

    def run(self, stop_after: str = STAGES[-1]) -> "DailyRun":
        if stop_after not in STAGES:
            raise ValueError(f"stop_after must be one of {', '.join(STAGES)}")
        selected_stages = STAGES[: STAGES.index(stop_after) + 1]
        for group in STAGE_GROUPS:
            run_concurrently(
                self.spark,
                self._run_stage,
                [stage for stage in group if stage in selected_stages],
            )
        return self

    def stage_counts(self) -> DataFrame:
        """Return the record counts reported by each stage of a completed run, one row per feed."""
        read_report = self.workspace.last_report

        def build_counts_struct(feed: Feed):
            counts = {
                "extracted": read_report(f"extract_{feed.name}")["records"],
                "published": read_report(f"publish_{feed.name}")["messages"],
                "consumed": read_report("drain")[feed.topic]["accepted"],
                "loaded": read_report(f"load_{feed.name}")["affected"],
            }
            count_columns = (
                lit(count).cast("bigint").alias(name) for name, count in counts.items()
            )
            return struct(lit(feed.name).alias("feed"), *count_columns)

        return self.spark.tvf.inline(array(*map(build_counts_struct, FEEDS)))

    def _claim(self, run_id: str | None) -> str:
        """Resolve the run id and permanently bind it to a digest of the input files and the input filter."""
        files = folders.fingerprint_files(
            self.spark,
            [f"{self.data_dir}/{table}.parquet" for table in _FETCHED_TABLES],
        )
        input_filter = replace(self.intake, subjects=sorted(self.intake.subjects or ()))
        digest = hashlib.sha256(f"{files} {input_filter}".encode()).hexdigest()[:16]
        default_run = self.store.last_report(f"runs/{digest}") or {
            "run_id": f"{datetime.now(UTC):%Y-%m-%d}-{digest}"
        }
        run_id = run_id or default_run["run_id"]
        workspace = self.store.below(f"runs/{run_id}")
        if (input_report := workspace.last_report("input")) is None:
            self.store.report(f"runs/{digest}", {"run_id": run_id})
            workspace.report("input", {"digest": digest})
        elif input_report["digest"] != digest:
            raise ValueError(
                f"run {run_id} began with other input; leave run_id out or choose a new one"
            )
        return run_id

    def _run_stage(self, stage: str) -> None:
        if self.workspace.last_report(stage) is not None:
            logger.info("run %s: %s is already finished", self.run_id, stage)
            return
        handlers = {"drain": self._drain, "metrics": self._take_snapshot}
        for feed in FEEDS:
            for name, handler in (
                ("extract", self._extract),
                ("publish", self._publish),
                ("load", self._load),
            ):
                handlers[f"{name}_{feed.name}"] = partial(handler, feed)
        self.workspace.report(stage, handlers[stage]())

    def _extract(self, feed: Feed) -> dict:
        extract_api = partial(
            extraction.extract_search_records,
            subjects=self.intake.subjects,
            limit=self.intake.limit,
        )
        extract = extract_api if feed is API else extraction.scrape_catalog
        time_range = dict(since=self.intake.since, before=self.intake.before)
        return {
            "records": extract(
                self.spark, self.data_dir, self.workspace.path, **time_range
            ).count()
        }

    def _publish(self, feed: Feed) -> dict:
        """Publish extracted records at offsets above the collection's high-water mark, even if the topic is new."""
        table, sort_columns = _EXTRACTION_OUTPUTS[feed]
        records = self.workspace.table(table).read()
        last_offset = self.collections.last_offset(feed)
        return {
            "messages": self.topics.publish(
                feed, records, sort_columns, self.run_id, last_offset
            )
        }

    def _drain(self) -> dict:
        run_until_drained(self.drain.writer(self.topics.stream()))
        batches = dict(
            first=0 if self.replay else self.drain.loaded_batches(),
            end=self.drain.batches(),
        )
        return {"batches": batches} | {
            row.topic: row.asDict()
            for row in self.drain.counts(batches["first"]).collect()
        }

    def _load(self, feed: Feed) -> dict:
        drain_report = self.workspace.last_report("drain")
        records = self.drain.records(feed, drain_report["batches"]["first"])
        # The reported count is only valid if no other run has consumed more batches since.
        if (
            isinstance(self.collections, _OutputCollections)
            and drain_report["batches"]["end"] == self.drain.batches()
        ):
            return self.collections.load(
                feed, records, arriving=drain_report[feed.topic]["accepted"]
            )
        return self.collections.load(feed, records)

    def _take_snapshot(self) -> dict:
        self.drain.mark_loaded(self._batches()["end"])
        self.collections.replace_snapshot(
            build_snapshot(*map(self.collections.read, FEEDS))
        )
        return {}

    def _batches(self) -> dict[str, int]:
        return self.workspace.last_report("drain")["batches"]


@dataclass
class _OutputCollections:
    """Adapter that exposes an output directory's collections and snapshot through the `DocumentStore` interface."""

    store: Store
    data_dir: str
    seq: Column
    _extents: dict[tuple[str, ...], Row] = field(default_factory=dict, init=False)

    def read(self, feed: Feed) -> DataFrame:
        return read_current_collection(self.store, self.data_dir, feed)

    def last_offset(self, feed: Feed) -> int:
        last_seq = self._extent(feed).last_seq
        return -1 if last_seq is None else last_seq

    def load(
        self, feed: Feed, records: DataFrame, arriving: int | None = None
    ) -> dict[str, int]:
        documents = self.read(feed)
        records = records.withColumn("seq", self.seq)
        return load_collection(
            self.store, feed, documents, records, "late", self._extent(feed), arriving
        )

    def read_snapshot(self) -> DataFrame:
        return snapshot_table(self.store).read()

    def replace_snapshot(self, snapshot: DataFrame) -> None:
        snapshot_table(self.store).replace(snapshot)

    def _extent(self, feed: Feed) -> Row:
        """Return the collection extent, cached per collection version because both publishing and loading need it."""
        cache_key = (feed.name, *collection_table(self.store, feed).current_parts())
        if cache_key not in self._extents:
            self._extents[cache_key] = collection_extent(self.read(feed))
        return self._extents[cache_key]


def daily_catalog_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_id: str | None = None,
    subjects: Sequence[str] | None = ALL_SUBJECTS,
    limit: int = DOCS_PER_RESPONSE,
    since: datetime | None = None,
    before: datetime | None = None,
    replay: bool = False,
    topic_format: str = "parquet",
    topic_options: Sequence[str] = (),
    store_format: str | None = None,
    store_options: Sequence[str] = (),
) -> DataFrame:
    """Run or resume the daily pipeline (extract, publish, drain, load, metrics) and return the metrics snapshot.

    To store topics or collections outside `out_dir`, pass a format and its name=value options. Supported backends are
    files (path=FOLDER), Kafka and MongoDB.
    """
    store = Store(spark, out_dir)
    topics = Endpoint.parse(
        topic_format, topic_options, Topics.within(store).store.path
    )
    documents = (
        Endpoint.parse(store_format, store_options, f"{store.path}/documents")
        if store_format
        else None
    )
    input_filter = InputFilter(subjects, limit, since, before)
    run = DailyRun(
        spark, data_dir, store.path, run_id, input_filter, replay, topics, documents
    ).run()
    return flatten_snapshot(run.collections.read_snapshot())


def daily_run_restart(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    stop_after: str = "load_api",
) -> DataFrame:
    """Test recovery by stopping the daily run after a stage and resuming it, then return both final collections."""
    stopped_run = DailyRun(spark, data_dir, out_dir).run(stop_after)
    resumed_run = DailyRun(spark, data_dir, stopped_run.store.path).run()
    return union_all(
        resumed_run.collections.read(feed).select(
            lit(feed.collection).alias("collection"), *feed.fields
        )
        for feed in FEEDS
    )


def daily_run_next_day(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cut: datetime | None = None,
    subjects: Sequence[str] | None = ALL_SUBJECTS,
    limit: int = DOCS_PER_RESPONSE,
) -> DataFrame:
    """Split the input at `cut` into two consecutive runs and flag the documents changed by the second.

    `cut` defaults to the start of today (UTC). The second run replays the first run's messages along with its own. Each
    document includes its lineage: the run that inserted it and the source response or page of its first record.
    """
    cut = cut or datetime.combine(datetime.now(UTC), datetime.min.time())
    first_run = DailyRun(
        spark, data_dir, out_dir, intake=InputFilter(subjects, limit, before=cut)
    ).run()
    baseline_by_feed = {
        feed: _read_collection_after_run(first_run, feed) for feed in FEEDS
    }
    second_run = DailyRun(
        spark,
        data_dir,
        first_run.store.path,
        intake=InputFilter(subjects, limit, since=cut),
        replay=True,
    ).run()

    def read_with_lineage(feed: Feed) -> DataFrame:
        lineage = union_all(
            [
                _get_record_lineage(first_run, feed, 1),
                _get_record_lineage(second_run, feed, 2),
            ]
        )
        documents = second_run.collections.read(feed).join(
            baseline_by_feed[feed], "doc_id", "left"
        )
        is_changed = ~struct(*feed.fields).eqNullSafe(col("content"))
        # Pre-existing documents have a null `first_seq`. The extra `scatter` join key avoids skew from those nulls.
        documents = documents.withColumns(
            {"changed": is_changed, "scatter": coalesce("first_seq", "doc_id")}
        )
        documents = documents.join(
            lineage.withColumn("scatter", col("first_seq")),
            ["scatter", "first_seq"],
            "left",
        )
        return documents.withColumn(
            "origin_id", coalesce("origin_id", "doc_id")
        ).select(
            lit(feed.collection).alias("collection"),
            *(
                zeroifnull(name).alias(name)
                for name in ("added_run", "origin_id", "origin_page", "origin_pos")
            ),
            "changed",
            *feed.fields,
        )

    return union_all(map(read_with_lineage, FEEDS))


def run_stage_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Write each feed's extracted, published, consumed and loaded record counts, completing the run first if needed."""
    run = DailyRun(spark, data_dir, out_dir, run_id).run()
    return run.workspace.save("run_report", run.stage_counts())


def _read_collection_after_run(run: DailyRun, feed: Feed) -> DataFrame:
    """Read a collection as of the end of a run.

    Uses the run's own copy if it exists, otherwise the table parts recorded on the first call. Later runs write new
    parts and never modify the recorded ones.
    """
    if (run_copy := run.workspace.table(feed.collection)).exists():
        return run_copy.read()
    table = collection_table(run.store, feed)
    report_name = f"parts_{feed.name}"
    if run.workspace.last_report(report_name) is None:
        run.workspace.report(
            report_name,
            {"parts": [part.rpartition("/")[2] for part in table.current_parts()]},
        )
    paths = (
        f"{table.path}/{name}"
        for name in run.workspace.last_report(report_name)["parts"]
    )
    return (
        run.spark.read.schema(table.schema)
        .parquet(*paths)
        .select("doc_id", struct(*feed.fields).alias("content"))
    )


def _get_record_lineage(run: DailyRun, feed: Feed, run_number: int) -> DataFrame:
    """Return the source id, page and position of each record a run published. The page is 0 for search responses."""
    source_col, *page_cols, position_col = _EXTRACTION_OUTPUTS[feed][1]
    lineage_schema = ", ".join(
        [
            f"{source_col} BIGINT",
            *(f"{name} INT" for name in (*page_cols, position_col)),
        ]
    )
    messages = run.topics.table(feed, lineage_schema).read_labelled(run.run_id)
    lineage = messages.select(
        "msg_offset",
        lit(run_number),
        source_col,
        *(page_cols or [lit(0)]),
        position_col,
    )
    return lineage.toDF(
        "first_seq", "added_run", "origin_id", "origin_page", "origin_pos"
    )
