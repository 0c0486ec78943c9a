"""Sittings: a user's edits up to the next gap of more than half an hour.

Edits are first summed into *visits*, per user, page and half-hour slot. No gap fits inside a slot,
so sittings are found among slots, of which even a bot has no more than 48 a day.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placekin.functions.users import user_key
from placekin.operators.joins import lookup_join
from placekin.operators.staging import stage

GAP_SECONDS = 30 * 60


def aggregate_visits(edits: DataFrame) -> DataFrame:
    """(user_key, slot, rpageid, edits, first_at, last_at); edits without a time are left out."""
    slot = F.window("saved_at", f"{GAP_SECONDS} seconds").start.alias("slot")
    return (
        edits.select(user_key(), slot, "rpageid", "saved_at")
        .groupBy("user_key", "slot", "rpageid")
        .agg(
            F.expr("count(*) as edits"),
            F.expr("min(saved_at) as first_at"),
            F.expr("max(saved_at) as last_at"),
        )
    )


def build_sessions(stored_visits: DataFrame) -> DataFrame:
    """(user_key, started_at, ended_at, edits, page_count)"""
    in_time = "over (partition by user_key order by slot)"
    opening = f"if({_within_gap_sql(f'lag(last_at) {in_time}', 'first_at')}, null, first_at) as opening"
    slots = (
        stored_visits.groupBy("user_key", "slot")
        .agg(F.expr("min(first_at) as first_at"), F.expr("max(last_at) as last_at"))
        .selectExpr("user_key", "slot", opening)
        .selectExpr("user_key", "slot", f"max(opening) {in_time} as started_at")
    )
    return (
        lookup_join(stored_visits, slots, ["user_key", "slot"])
        .groupBy("user_key", "started_at")
        .agg(
            F.expr("max(last_at) as ended_at"),
            F.expr("sum(edits) as edits"),
            F.expr("count(distinct rpageid) as page_count"),
        )
    )


def find_affected_sessions(
    changed_visits: DataFrame, stored_visits: DataFrame, stored_sittings: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """The sittings that changed visits may extend or join, and the visits to form them anew.

    Both stored tables are filtered by a constant time first, so their earlier files are not read.
    """
    earliest = changed_visits.groupBy("user_key").agg(F.expr("min(first_at) as since"))
    recent = stored_sittings.filter(_lookback_filter_sql("ended_at", earliest))
    stale = stage(
        lookup_join(recent, earliest, "user_key").filter(
            _within_gap_sql("ended_at", "since")
        )
    )
    starts = earliest.union(stale.select("user_key", "started_at"))
    horizons = starts.groupBy("user_key").agg(F.expr("min(since) as since"))
    recent = stored_visits.filter(_lookback_filter_sql("slot", starts))
    return stale, lookup_join(recent, horizons, "user_key").filter("first_at >= since")


def _lookback_filter_sql(column: str, times: DataFrame) -> str:
    """SQL for a time that is at most one gap before the earliest `since`."""
    least = times.selectExpr(
        f"unix_micros(min(since)) - {GAP_SECONDS * 1_000_000}"
    ).first()[0]
    return "false" if least is None else f"{column} >= timestamp_micros({least})"


def _within_gap_sql(earlier: str, later: str) -> str:
    # On the time line, not the wall clock, so that the session's time zone plays no role.
    return f"unix_micros({later}) - unix_micros({earlier}) <= {GAP_SECONDS * 1_000_000}"
