"""Batch and streaming operators for the `recent_edits` change feed, which may have duplicates."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placekin.functions.users import user_key
from placekin.operators.joins import KeySet, lookup_join

# Deduplication key: events that match on all of these columns are the same edit.
EDIT_COLUMNS = ("rid", "rpageid", "rpagens", "saved_at", "runm", "ruid", "ruip")


def get_edit_events(feed: DataFrame, page_ids: KeySet) -> DataFrame:
    """Return the edit events for the given pages, without their arrival timestamps.

    Batch output is fully deduplicated. Streaming output is only partially deduplicated, so the
    remaining duplicates must be removed downstream.
    """
    deduplicate = thin_copies if feed.isStreaming else lambda rows: rows.distinct()
    return page_ids.keep(feed.select(*EDIT_COLUMNS), deduplicate)


def thin_copies(rows: DataFrame) -> DataFrame:
    """Drop duplicates within each Arrow batch, without a shuffle.

    Streaming deduplication only happens after the shuffle, so a burst of redeliveries of one edit
    would otherwise all go to a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return rows.mapInArrow(deduplicate_batches, rows.schema)


def exclude_known_edits(edits: DataFrame, revisions: DataFrame) -> DataFrame:
    """Anti-join `edits` to `revisions` on `rid`, pre-filtering the revisions before any shuffle."""
    known_ids = KeySet(edits, "rid").keep(
        revisions.select("rid"), lambda ids: ids.distinct()
    )
    return lookup_join(edits, known_ids, "rid", "left_anti")


def aggregate_daily_activity(events: DataFrame) -> DataFrame:
    """Return (rpageid, day_start, edits, users) for each page and UTC day with a saved edit.

    Each event expands to two facts: the edit itself, and its user's activity on that page and day.
    Deduplicating and counting these keeps every state row small, even for heavily edited pages.
    """
    edit_exprs = (
        f"if(is_edit, {name}, null) as {name}"
        for name in EDIT_COLUMNS
        if name != "rpageid"
    )
    facts = events.select(
        "*",
        F.window("saved_at", "1 day").start.alias("day_start"),
        user_key(),
        F.expr("explode(array(true, false)) as is_edit"),
    ).selectExpr("rpageid", "day_start", "user_key", "is_edit", *edit_exprs)
    return (
        thin_copies(facts)
        .dropDuplicates()
        .groupBy("rpageid", "day_start")
        .agg(
            F.expr("count_if(is_edit) as edits"),
            F.expr("count_if(not is_edit) as users"),
        )
    )
