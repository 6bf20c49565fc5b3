"""Streaming jobs that update report tables. Open the tables with ``KeyedTable(spark, table_dir)``.

The table is the only state. Each micro-batch is aggregated separately and merged into the affected
partitions, so its cost does not grow with the table's history, even for late-arriving trips.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from curbline.distributed.scratch import checkpoint
from curbline.functions import clock, money
from curbline.operators import deliveries, spells, trends
from curbline.schemas import PICKUP
from curbline.settings import Rules, Selection
from curbline.sources.codes import CodeLists
from curbline.sources.keyed_table import KeyedTable
from curbline.streaming import sinks


def stream_income_report(
    clean: DataFrame,
    table_dir: str,
    selection: Selection = Selection(),
    every: str | None = None,
) -> StreamingQuery:
    """Aggregate orders and income per vendor and month from a stream of clean trips."""
    keys = ["vendor", "pu_year", "pu_month"]
    return sinks.aggregate_incrementally(
        clean.select(*keys, "payment", "passenger_count", "total_amount"),
        lambda trips: trends.vendor_monthly_income(trips, selection),
        keys,
        {**_sum_exprs("n_trips", "num_orders"), "income": money.sum_dollars("income")},
        table_dir,
        every=every,
    )


def stream_zone_demand_windows(
    clean: DataFrame, table_dir: str, every: str | None = None
) -> StreamingQuery:
    """Count pickups and passengers per zone and one-hour sliding window from enriched trips."""
    return sinks.aggregate_incrementally(
        clean.select("pulocationid", PICKUP, "passenger_count"),
        trends.zone_demand_windows,
        ["pulocationid", "window_start"],
        _sum_exprs("n_pickups", "n_passengers"),
        table_dir,
        part_by=clock.day_number("window_start"),
        every=every,
    )


def stream_quality_counts(
    raw: DataFrame,
    codes: CodeLists,
    table_dir: str,
    rules: Rules = Rules(),
    every: str | None = None,
) -> StreamingQuery:
    """Count valid and rejected rows per delivery, vendor and rule from a stream of raw trips."""
    return sinks.aggregate_incrementally(
        raw,
        lambda trips: deliveries.quality_counts(trips, codes, rules),
        ["file_month", "vendorid", "outcome"],
        _sum_exprs("n_rows"),
        table_dir,
        every=every,
    )


def stream_zone_busy_spells(
    clean: DataFrame,
    table_dir: str,
    max_pause: int = spells.MAX_GAP_SECONDS,
    every: str | None = None,
) -> StreamingQuery:
    """Sessionise each zone's pickups from a stream of enriched trips.

    Spark's session windows emit a session only after the watermark has finalised it. Each batch is
    merged into the table instead, so a late-arriving trip can still bridge two existing sessions.
    """
    template_df = spells.build_partial_sessions(clean, max_pause)
    table = KeyedTable.open_or_create(
        table_dir, template_df, spells.SESSION_KEY, spells.SESSION_DAY
    )

    def compute_changes(batch_df: DataFrame, _batch_id: int) -> DataFrame:
        partial_sessions = checkpoint(
            spells.build_partial_sessions(batch_df, max_pause)
        )
        days = (
            spells.get_affected_days(partial_sessions, max_pause)
            .select("day")
            .distinct()
        )
        return spells.compute_session_changes(
            table.read(day for (day,) in days.collect()), partial_sessions, max_pause
        )

    pickups = clean.select("pulocationid", PICKUP)
    return sinks.upsert_batches(pickups, table, compute_changes, "n_pickups = 0", every)


def _sum_exprs(*metrics: str) -> dict[str, str]:
    return {name: f"sum({name})" for name in metrics}
