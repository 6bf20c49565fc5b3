"""Demand and income over time: subtotals, daily trends, peaks and sampled estimates."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import window

from curbline.distributed.sampling import sample_per_group
from curbline.functions import clock, money
from curbline.functions.sql import inline_records, column_map, aliased_columns
from curbline.operators.panels import slice_trips
from curbline.schemas import DROPOFF, PICKUP
from curbline.settings import DateRange, Rules, Selection


def vendor_monthly_income(
    clean: DataFrame, selection: Selection = Selection()
) -> DataFrame:
    """Aggregate the selection's trips, priced orders and income per vendor and calendar month."""
    aggregates = aliased_columns(
        n_trips="count(*)",
        num_orders=money.count_valid_amounts("total_amount"),
        income=money.sum_dollars("total_amount"),
    )
    return (
        slice_trips(clean, selection)
        .groupBy("vendor", "pu_year", "pu_month")
        .agg(*aggregates)
    )


def slice_cube(clean: DataFrame) -> DataFrame:
    """Build a cube of orders and income by vendor, payment, passenger count and month.

    A null dimension means "all". Trips are pre-aggregated at the finest grain, so the sixteen
    grouping sets expand the aggregated rows rather than every trip.
    """
    dimensions = ("vendor", "payment", "passenger_count")
    base_totals = clean.groupBy(*dimensions, "pu_year", "pu_month").agg(
        *aliased_columns(
            n="count(*)",
            n_priced=money.count_valid_amounts("total_amount"),
            cents=money.sum_cents("total_amount"),
        )
    )
    aggregates = aliased_columns(
        n_trips="sum(n)",
        num_orders="sum(n_priced)",
        income=money.cents_to_dollars("sum(cents)"),
    )
    period_totals = base_totals.withColumns(
        column_map(pu_period=clock.month_label("pu_year", "pu_month"))
    )
    return period_totals.cube(*dimensions, "pu_period").agg(*aggregates)


def daily_demand_trend(
    clean: DataFrame, selection: Selection = Selection(), dates: DateRange = DateRange()
) -> DataFrame:
    """Compute daily trips and income, with a seven-day moving average of trips and running income.

    The window functions process one row for each day in ``dates``, regardless of trip volume.
    """
    daily_totals = (
        slice_trips(clean, selection)
        .groupBy("pu_date")
        .agg(*aliased_columns(n="count(*)", cents=money.sum_cents("total_amount")))
        .withColumns(column_map(pu_date="date(pu_date)"))
    )
    date_spine = clean.sparkSession.sql(
        f"SELECT {clock.explode_date_range(dates.start, dates.end)} AS pu_date"
    )
    return date_spine.join(daily_totals, "pu_date", "left").select(
        "pu_date",
        *aliased_columns(
            n_trips="coalesce(n, 0)",
            income=money.cents_to_dollars("cents"),
            avg_7d="avg(coalesce(n, 0)) OVER (ORDER BY pu_date ROWS 6 PRECEDING)",
            running_income=money.cents_to_dollars("sum(cents) OVER (ORDER BY pu_date)"),
        ),
    )


def peak_trips_in_progress(clean: DataFrame, year: int = Rules.year) -> DataFrame:
    """Return peak concurrent trips for each day of ``year`` and when the peak was first reached.

    Requires both timestamps. A trip is active from pickup (inclusive) to drop-off (exclusive).
    Starts and ends are netted per second and cumulatively summed within each day. Daily net totals
    carry active trips across midnight, so a multi-day trip costs no more to process than any other.
    """
    year_start_seconds = clock.to_seconds(clock.year_start(year))
    n_days = (date(year + 1, 1, 1) - date(year, 1, 1)).days
    deltas = clean.selectExpr(
        inline_records(
            {
                "second": f"greatest({clock.to_seconds(timestamp_col)} - {year_start_seconds}, 0)",
                "change": delta,
            }
            for timestamp_col, delta in ((PICKUP, 1), (DROPOFF, -1))
        )
    ).filter(f"second < {n_days * clock.DAY_SECONDS}")
    day_starts = clean.sparkSession.range(0, n_days, numPartitions=1).selectExpr(
        f"id * {clock.DAY_SECONDS} AS second", "0 AS change"
    )
    daily_stats = (
        deltas.unionByName(day_starts)
        .groupBy("second")
        .agg(*aliased_columns(change="sum(change)"))
        .withColumns(column_map(day=f"second div {clock.DAY_SECONDS}"))
        .withColumns(
            column_map(gain="sum(change) OVER (PARTITION BY day ORDER BY second)")
        )
        .groupBy("day")
        .agg(
            *aliased_columns(
                net="sum(change)", peak="max(struct(gain, -second AS earliness))"
            )
        )
    )
    peak_at = clock.from_seconds(f"{year_start_seconds} - peak.earliness")
    return daily_stats.select(
        *aliased_columns(
            trip_date=f"date({peak_at})",
            peak_trips="sum(net) OVER (ORDER BY day) - net + peak.gain",
            peak_at=peak_at,
        )
    )


def zone_demand_windows(
    clean: DataFrame, length: str = "1 hour", slide: str = "30 minutes"
) -> DataFrame:
    """Count pickups and passengers per zone in sliding windows. Requires the pickup timestamp."""
    return (
        clean.filter("pulocationid IS NOT NULL")
        .groupBy("pulocationid", window(PICKUP, length, slide))
        .agg(
            *aliased_columns(n_pickups="count(*)", n_passengers="sum(passenger_count)")
        )
        .selectExpr(
            "pulocationid", "window.start AS window_start", "n_pickups", "n_passengers"
        )
    )


def sample_priced_trips(
    clean: DataFrame,
    selection: Selection = Selection(),
    n_per_month: int = 1000,
    seed: int = 0,
) -> DataFrame:
    """Reproducibly sample each month's selected trips that have a total. Requires ``trip_id``."""
    priced_trips = slice_trips(clean, selection).dropna(subset="total_amount")
    return sample_per_group(priced_trips, "pu_month", n_per_month, seed, key="trip_id")


def estimate_monthly_income(sample: DataFrame) -> DataFrame:
    """Estimate monthly income from the output of :func:`sample_priced_trips`."""
    return sample.groupBy("pu_month").agg(
        *aliased_columns(
            num_orders="max(group_size)",
            n_sampled="count(*)",
            income_estimate=f"max(weight) * {money.sum_dollars('total_amount')}",
        )
    )
