"""Upsert API records with the semantics of a document store that applies them one at a time.

In such a store, a record without a work id matches the first document with the same title and author, even if that
document has a work id, and clears the id. Later records for that work then no longer match the document. Each upsert
depends on the previous ones, but the result can be computed without a sequential replay:

* A *claim* is a stored document or record with a work id. It assigns a document to a title-author key (`pair`) until
  the next record for that work updates the document.
* A *probe* is a record with a title and author but no work id. The document it matches is left without a work id, so
  it keeps that key permanently and becomes a *shield*: it stops probes from matching later documents with that key.
* A claim can therefore be *lost* (have its work id cleared) only to the first probe after it, and only if its document
  precedes every shield.

Given the lost claims, running sums determine each claim's document. Given the documents, running minimums determine
the lost claims. Both steps depend only on earlier events, so alternating them converges to the serial result. The
number of iterations is roughly the length of the longest cascade of cleared ids. Only works that a probe can match
are included in the iteration.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    least,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from shelfspark.feeds import API
from shelfspark.functions.books import title_author_key, work_id
from shelfspark.operators.frames import (
    last_row_per_group,
    skew_join,
    semi_join,
    materialize,
    materialize_and_count,
    union_all,
)
from shelfspark.operators.ordered import (
    SlicedWindow,
    lead,
    min_preceding,
    sum_preceding,
)
from shelfspark.operators.upsert import to_changes, document_key
from shelfspark.sources.tables import Store


def serial_upsert(documents: DataFrame, records: DataFrame) -> DataFrame:
    """Upsert normalized records into the API collection in `seq` order. Inserted documents have no `doc_id` yet."""
    # `event` identifies a stored document or a record. For a record, it also identifies the document it would insert.
    entries = union_all(
        [
            documents.withColumn("event", _build_event(False, "doc_id")),
            to_changes(records).withColumn("event", _build_event(True, "seq")),
        ]
    )
    events = entries.select(
        "event", work_id().alias("work"), title_author_key().alias("pair")
    )
    claims = events.filter(col("work").isNotNull())
    shields = events.filter(col("work").isNull() & col("pair").isNotNull())
    work_window = SlicedWindow(claims, ["work"], ["event"])

    lost_claims = _find_lost_claims(
        _find_contested_claims(claims, shields), work_window
    )
    claims = claims.join(lost_claims.select("event", "lost"), "event", "left").fillna(
        False, "lost"
    )
    targets = union_all(
        [
            _assign_documents(claims, work_window),
            _resolve_probe_targets(shields, lost_claims),
        ]
    ).select("event", "document")
    return (
        entries.join(targets, "event", "left")
        .groupBy(coalesce("document", "event"))
        .agg(
            min_by(struct("doc_id", "first_seq"), "event").alias("first"),
            max_by(struct("last_seq", *API.fields), "event").alias("last"),
        )
        .select("first.*", "last.*")
    )


def _build_event(is_record: bool, order_column: str) -> Column:
    return struct(lit(is_record).alias("is_record"), col(order_column).alias("number"))


def _record_seq() -> Column:
    return when(col("event.is_record"), col("event.number"))


def _find_contested_claims(claims: DataFrame, shields: DataFrame) -> DataFrame:
    """Return all claims of works that may lose an id, with the next `probe` and first `shield` for their `pair`."""
    first_shields = shields.groupBy("pair").agg(
        F.min("event").alias("shield"), F.max(_record_seq()).alias("last_probe")
    )
    probed_events = skew_join(
        claims.unionByName(shields),
        first_shields.dropna(subset="last_probe"),
        "pair",
        "inner",
    )
    reverse_sort_key = struct(~col("event.is_record"), bitwise_not("event.number"))
    probed_events = materialize(probed_events.withColumn("backwards", reverse_sort_key))
    conflicts = (
        SlicedWindow(probed_events, ["pair"], ["backwards"])
        .scan(
            probed_events,
            probe=min_preceding(when(col("work").isNull(), _record_seq())),
        )
        .dropna(subset=["work", "probe"])
    )
    contested_claims = skew_join(
        claims, conflicts.select("work").distinct(), "work", "left_semi"
    )
    return contested_claims.join(
        conflicts.select("event", "probe", "shield"), "event", "left"
    ).select(
        "event",
        "work",
        # A claim with no later probe cannot conflict, so exclude it from its title-author group.
        when(col("probe").isNotNull(), col("pair")).alias("pair"),
        "probe",
        "shield",
        col("event").alias("document"),
        lit(False).alias("lost"),
    )


def _find_lost_claims(
    contested_claims: DataFrame, work_window: SlicedWindow
) -> DataFrame:
    """Return the claims whose document is overwritten by a probe, with that `document` and `probe`.

    After the first iteration, documents are reassigned only for works where a `lost` flag changed, and only claims in
    the same `rivals` groups are re-evaluated. Each iteration appends just those claims; the rest are read but never
    shuffled.
    """
    grouped = contested_claims.withColumn(
        "rivals", document_key(col("pair"), col("event"))
    )
    pending, pending_count = materialize_and_count(grouped, lit(True))
    if not pending_count:
        return pending
    pair_window = SlicedWindow(pending, ["rivals"], ["probe", "document"])
    versions = Store(contested_claims.sparkSession).table("claims")
    fields = [*pending.drop("event").columns, "until"]

    def get_latest_versions(df: DataFrame) -> DataFrame:
        return last_row_per_group(df, ["event"], "version", fields)

    for version in count():
        claims = _assign_documents(pending, work_window).select(
            "event", *fields, lit(version).alias("version")
        )
        if version:
            claims = get_latest_versions(
                union_all([claims, semi_join(versions.read(), pending, "rivals")])
            )
        is_active_at_probe = col("probe").isNotNull() & (
            col("until").isNull() | (col("probe") < col("until"))
        )
        ranked = pair_window.scan(
            claims, rival=min_preceding(when(is_active_at_probe, col("document")))
        )
        is_lost = is_active_at_probe & (col("document") < least("shield", "rival"))
        evaluated = ranked.withColumns(
            {
                "changed": is_lost != col("lost"),
                "lost": is_lost,
                "version": lit(version),
            }
        )
        changes = (
            versions.append(evaluated, f"pass{version}")
            .read_labelled(f"pass{version}")
            .filter("changed")
        )
        if changes.isEmpty():
            return get_latest_versions(versions.read()).filter("lost")
        pending = materialize(
            get_latest_versions(semi_join(versions.read(), changes, "work"))
        )


def _assign_documents(claims: DataFrame, work_window: SlicedWindow) -> DataFrame:
    """Add each claim's target `document` and `until`, the seq at which the claim expires unless it is lost first.

    A work's records update the same document until its work id is cleared, then move on to the next. Stored documents
    are used first, in order, skipping any whose id was already cleared, followed by documents the records insert.
    """
    is_record = col("event.is_record")
    is_lost = col("lost")
    numbered = work_window.scan(
        claims,
        record_turn=sum_preceding((is_record & is_lost).cast("int")),
        stored_turn=sum_preceding((~is_record & ~is_lost).cast("int")),
        next_event=lead(col("event")),
    ).withColumn(
        "turn", when(is_record, col("record_turn")).otherwise(col("stored_turn"))
    )
    targets = numbered.groupBy("work", "turn").agg(
        F.min(when(is_record | ~is_lost, col("event"))).alias("holder"),
        F.min(_record_seq()).alias("first_record"),
    )
    return skew_join(numbered, targets, ["work", "turn"]).withColumns(
        {
            "document": when(is_record, col("holder")).otherwise(col("event")),
            "until": when(is_record, col("next_event.number")).otherwise(
                col("first_record")
            ),
        }
    )


def _resolve_probe_targets(shields: DataFrame, lost_claims: DataFrame) -> DataFrame:
    """Resolve each probe's target `document`: the first with its title-author key and no work id as of that probe."""
    without_id = union_all(
        [
            shields.select(
                "event",
                "pair",
                _record_seq().alias("probe"),
                col("event").alias("document"),
            ),
            lost_claims.select("pair", "probe", "document"),
        ]
    )
    pair_window = SlicedWindow(without_id, ["pair"], ["probe", "document"])
    scanned = pair_window.scan(without_id, earlier=min_preceding(col("document")))
    return scanned.filter("event.is_record").withColumn(
        "document", least("document", "earlier")
    )
