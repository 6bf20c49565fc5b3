"""Sessionization: group each zone's pickups into sessions separated by an inactivity gap.

A session has ``pulocationid``, ``spell_start``, ``spell_end`` and ``n_pickups``. Pickups are first
aggregated into time buckets sized to the maximum gap, so all pickups in a bucket share a session.
This limits each zone's window partition to one row per bucket, however busy the zone is.
"""

from pyspark.sql import DataFrame

from curbline.distributed.lookups import join_lookup
from curbline.functions import clock
from curbline.functions.sql import column_map, aliased_columns
from curbline.schemas import PICKUP

MAX_GAP_SECONDS = 600
SESSION_KEY = ("pulocationid", "spell_start", "spell_end")

# Sessions are partitioned by day, with a sentinel partition for the few that cross midnight. A zone
# has at most one of those per day, and they may be of any length.
_OVERNIGHT_PARTITION = -(2**31)
_START_DAY = clock.day_number("spell_start")
_END_DAY = clock.day_number("spell_end")
SESSION_DAY = f"if({_START_DAY} = {_END_DAY}, {_START_DAY}, {_OVERNIGHT_PARTITION})"


def build_partial_sessions(
    clean: DataFrame, max_gap_seconds: int = MAX_GAP_SECONDS
) -> DataFrame:
    """Build one partial session per zone and time bucket. Requires the pickup timestamp."""
    time_bucket = clock.time_slot(clock.to_seconds(PICKUP), max_gap_seconds + 1)
    return (
        clean.filter("pulocationid IS NOT NULL")
        .groupBy("pulocationid", *aliased_columns(slot=time_bucket))
        .agg(
            *aliased_columns(
                spell_start=f"min({PICKUP})",
                spell_end=f"max({PICKUP})",
                n_pickups="count(*)",
            )
        )
        .drop("slot")
    )


def zone_busy_spells(
    clean: DataFrame, max_gap_seconds: int = MAX_GAP_SECONDS
) -> DataFrame:
    """Return each zone's sessions. A gap longer than ``max_gap_seconds`` starts a new session."""
    return (
        _assign_sessions(
            build_partial_sessions(clean, max_gap_seconds), max_gap_seconds
        )
        .groupBy("pulocationid", *aliased_columns(spell_start="whole_start"))
        .agg(*aliased_columns(spell_end="max(spell_end)", n_pickups="sum(n_pickups)"))
    )


def get_affected_days(
    pieces: DataFrame, max_gap_seconds: int = MAX_GAP_SECONDS
) -> DataFrame:
    """Return each zone and ``day`` partition that the partial sessions in ``pieces`` may affect."""
    gap_interval = f"INTERVAL '{max_gap_seconds:d}' SECOND"
    first_day, last_day = map(
        clock.day_number,
        [f"spell_start - {gap_interval}", f"spell_end + {gap_interval}"],
    )
    days = f"explode(array_append(sequence({first_day}, {last_day}), {_OVERNIGHT_PARTITION}L)) AS day"
    return pieces.selectExpr("pulocationid", days).distinct()


def compute_session_changes(
    existing_sessions: DataFrame,
    pieces: DataFrame,
    max_gap_seconds: int = MAX_GAP_SECONDS,
) -> DataFrame:
    """Compute the changes from merging new partial sessions into ``existing_sessions``.

    ``pieces`` comes from :func:`build_partial_sessions` and may include arbitrarily late trips.
    Returns new or updated sessions, plus a tombstone (``n_pickups`` = 0) for each one they replace.
    """
    sessions_with_day = existing_sessions.withColumns(column_map(day=SESSION_DAY))
    candidates = join_lookup(
        sessions_with_day,
        get_affected_days(pieces, max_gap_seconds),
        ["pulocationid", "day"],
    )
    candidates = candidates.selectExpr(*pieces.columns, "false AS is_new")
    merged_end = "max(spell_end) OVER (PARTITION BY pulocationid, whole_start)"

    merged_bounds = "whole_start AS spell_start, whole_end AS spell_end"
    upsert = f"struct({merged_bounds}, n_pickups, is_new AS changed)"
    tombstone = "struct(spell_start, spell_end, 0L AS n_pickups, true AS changed)"
    n_changes = (
        "if(is_new OR (spell_start = whole_start AND spell_end = whole_end), 1, 2)"
    )
    change_rows = f"inline(slice(array({upsert}, {tombstone}), 1, {n_changes}))"
    return (
        _assign_sessions(
            candidates.unionByName(pieces.selectExpr("*", "true AS is_new")),
            max_gap_seconds,
        )
        .withColumns(column_map(whole_end=merged_end))
        .selectExpr("pulocationid", change_rows)
        .groupBy(*SESSION_KEY)
        .agg(*aliased_columns(n_pickups="sum(n_pickups)", changed="bool_or(changed)"))
        .filter("changed")
        .drop("changed")
    )


def _assign_sessions(pieces: DataFrame, max_gap_seconds: int) -> DataFrame:
    """Add ``whole_start``, the start of the merged session that each partial session belongs to."""
    window_prefix = "PARTITION BY pulocationid ORDER BY spell_start ROWS BETWEEN UNBOUNDED PRECEDING AND"
    gap_seconds = clock.seconds_between("busy_until", "spell_start")
    new_session_start = f"if({gap_seconds} <= {max_gap_seconds:d}, NULL, spell_start)"
    return pieces.withColumns(
        column_map(busy_until=f"max(spell_end) OVER ({window_prefix} 1 PRECEDING)")
    ).withColumns(
        column_map(
            whole_start=f"max({new_session_start}) OVER ({window_prefix} CURRENT ROW)"
        )
    )
