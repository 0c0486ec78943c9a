"""Tables maintained incrementally from the live change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placekin.functions.users import user_key
from placekin.operators import feed, sessions
from placekin.operators.history import geotagged_ids
from placekin.operators.staging import stage
from placekin.sinks.keyed_table import KeyedTable
from placekin.sinks.versions import Output
from placekin.sources.tables import read_table, stream_table
from placekin.streaming.runner import append_rows, apply_updates, upsert_rows


def stream_prune_edits(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Maintain a deduplicated log of edits to geotagged pages."""
    edits_df = _stream_deliveries(spark, folder).dropDuplicates()
    edit_log_df = edits_df.select("rid", "rpageid", user_key(), "saved_at")
    return append_rows(edit_log_df, Output(spark, output) / "edit_log")


def stream_edit_counts(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Maintain the feed's edit count and latest edit time per page and user."""
    counts_df = (
        _stream_deliveries(spark, folder)
        .dropDuplicates()
        .groupBy("rpageid", user_key())
        .agg(F.expr("count(*) as edits"), F.expr("max(saved_at) as last_saved_at"))
    )
    return upsert_rows(
        counts_df, Output(spark, output) / "live_edit_counts", ["rpageid", "user_key"]
    )


def stream_page_activity(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Count edits and distinct users per page and day, to identify lists that are going stale."""
    activity_df = feed.aggregate_daily_activity(_stream_deliveries(spark, folder))
    return upsert_rows(
        activity_df, Output(spark, output) / "page_activity", ["rpageid", "day_start"]
    )


def stream_edit_sessions(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Sessionize each user's edits. A late-arriving edit may extend or merge existing sessions."""
    target = Output(spark, output) / "edit_sessions"
    visits_table = KeyedTable(
        target / "visits",
        "user_key string, slot timestamp, rpageid string, "
        "edits bigint, first_at timestamp, last_at timestamp",
        ["user_key", "slot", "rpageid"],
        order="slot",
    )
    sessions_table = KeyedTable(
        target,
        "user_key string, started_at timestamp, ended_at timestamp, "
        "edits bigint, page_count bigint",
        ["user_key", "started_at"],
        order="ended_at",
    )

    def update_sessions(changed_visits_df: DataFrame) -> None:
        changed_visits_df = stage(changed_visits_df)
        visits_table.merge(changed_visits_df)
        if not sessions_table.exists():
            sessions_table.merge(sessions.build_sessions(visits_table.read()))
            return
        stale_df, affected_df = sessions.find_affected_sessions(
            changed_visits_df, visits_table.read(), sessions_table.read()
        )
        rebuilt_df = sessions.build_sessions(stage(affected_df))
        changes_df = rebuilt_df.join(
            stale_df.select(*sessions_table.key), sessions_table.key, "full"
        )
        sessions_table.merge(changes_df, delete_where="edits is null")

    edits_df = _stream_deliveries(spark, folder).dropDuplicates()
    apply_updates(sessions.aggregate_visits(edits_df), target, update_sessions)
    return sessions_table.read()


def _stream_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    page_ids = geotagged_ids(read_table(spark, folder, "coords"))
    return feed.get_edit_events(stream_table(spark, folder, "recent_edits"), page_ids)
