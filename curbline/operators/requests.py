"""Compute panels for a log of dashboard requests in a single batch.

Requests are never joined to individual trips. Trips are pre-aggregated per cell, a combination of
vendor, payment and passenger count. Requests are deduplicated into distinct selections of cells,
whose number is bounded by the code lists, and each selection's panel is computed once.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode_outer

from curbline.distributed.lookups import join_lookup
from curbline.distributed.scratch import checkpoint
from curbline.functions import clock, money
from curbline.functions.sql import column_map, case_when, aliased_columns
from curbline.operators import panels
from curbline.settings import DateRange

_CELL_KEY = ("vendor", "payment", "passenger_count")
# Approximate number of values in a result row: a selection's labels plus one panel row.
_RESULT_WIDTH = 60


def request_monthly_panels(clean: DataFrame, requests: DataFrame) -> DataFrame:
    """Aggregate trips, priced orders and income per request and pickup month, ignoring dates."""
    cell_totals = _aggregate_by_cell(
        clean,
        ["pu_month"],
        n="count(*)",
        n_priced=money.count_valid_amounts("total_amount"),
        cents=money.sum_cents("total_amount"),
    )
    requests = _add_selection(requests, cell_totals).select("request_id", "selection")
    aggregates = aliased_columns(
        order_per_month="sum(n)",
        num_orders="sum(n_priced)",
        income=money.cents_to_dollars("sum(cents)"),
    )
    monthly_panels = (
        _join_selection_totals(requests, cell_totals)
        .groupBy("selection", "pu_month")
        .agg(*aggregates)
    )
    return join_lookup(
        requests, monthly_panels, ["selection"], "inner", _RESULT_WIDTH
    ).drop("selection")


def request_heatmaps(clean: DataFrame, requests: DataFrame) -> DataFrame:
    """Return hourly pickups for all seven days per request, even with no matches. Ignores dates."""
    cell_totals = _aggregate_by_cell(clean, ["pu_day", "pu_hour"], pu_count="count(*)")
    requests = _add_selection(requests, cell_totals)
    heatmaps = panels.pivot_day_hour(
        _join_selection_totals(requests, cell_totals), ["selection"]
    )
    return (
        requests.selectExpr("request_id", "selection", panels.WEEKDAY_ROWS)
        .transform(
            join_lookup, heatmaps, ["selection", "pu_day"], "left", _RESULT_WIDTH
        )
        .selectExpr("request_id", "day_index", "pu_day", *panels.HOUR_COLUMNS)
    )


def request_date_ranges(
    clean: DataFrame, requests: DataFrame, allowed_range: DateRange = DateRange()
) -> DataFrame:
    """Return each request's ``status`` and, if its date range is valid, its trip count and income.

    A null date defaults to the corresponding bound of ``allowed_range``. Dates make most requests
    unique, so each is computed separately, as the difference of two running totals per cell.
    """
    cell_totals = _aggregate_by_cell(
        clean, ["pu_date"], n="count(*)", cents=money.sum_cents("total_amount")
    )
    day_offsets = column_map(
        first_day=f"coalesce({_day_number('start_date', allowed_range)}, 0)",
        last_day=f"coalesce({_day_number('end_date', allowed_range)}, {allowed_range.n_days - 1})",
    )
    out_of_bounds = f"least(first_day, last_day) < 0 OR greatest(first_day, last_day) >= {allowed_range.n_days}"
    too_short = f"last_day - first_day < {allowed_range.min_days:d}"
    status = case_when(
        [(out_of_bounds, "'out_of_bounds'"), (too_short, "'too_short'")], "'ok'"
    )

    def range_total_expr(metric: str) -> str:
        per_cell = (
            f"get(before, last_day + 1).{metric} - get(before, first_day).{metric}"
        )
        return f"if(status = 'ok', coalesce(sum({per_cell}), 0), NULL)"

    return (
        _add_selection(
            requests.withColumns(day_offsets).withColumns(column_map(status=status)),
            cell_totals,
        )
        .transform(_explode_cells)
        .transform(
            join_lookup,
            _running_totals(cell_totals, allowed_range),
            _CELL_KEY,
            "left",
            4 * allowed_range.n_days,
        )
        .groupBy("request_id", "status")
        .agg(
            *aliased_columns(
                n_trips=range_total_expr("n"),
                income=f"{range_total_expr('cents')} / 100",
            )
        )
    )


def _aggregate_by_cell(
    clean: DataFrame, extra_keys: list[str], **aggregates: str
) -> DataFrame:
    return checkpoint(
        clean.groupBy(*_CELL_KEY, *extra_keys).agg(*aliased_columns(**aggregates))
    )


def _add_selection(requests: DataFrame, cell_totals: DataFrame) -> DataFrame:
    """Add ``selection``: the request's filters, restricted to values present in the trip data.

    A null payment list matches any payment; any other null filter matches nothing.
    """
    observed_values = """struct(
        sort_array(collect_set(vendor)) AS vendors,
        sort_array(collect_set(payment)) AS payments,
        min(passenger_count) AS fewest,
        max(passenger_count) AS most)"""
    lower_bound = "greatest(min_passengers, in_use.fewest)"
    upper_bound = "least(max_passengers, in_use.most)"
    selection = f"""struct(
        array_intersect(in_use.vendors, vendor_list) AS vendors,
        array_intersect(in_use.payments, coalesce(payment_list, in_use.payments)) AS payments,
        if(min_passengers <= max_passengers AND {lower_bound} <= {upper_bound} AND in_use.most IS NOT NULL,
            sequence({lower_bound}, {upper_bound}), NULL) AS passenger_counts)"""
    return (
        requests.withColumn("in_use", cell_totals.selectExpr(observed_values).scalar())
        .withColumns(column_map(selection=selection))
        .drop("in_use")
    )


def _explode_cells(selections: DataFrame) -> DataFrame:
    """Explode selections into one row per cell. Empty selections are preserved with a null key."""
    for dimension in _CELL_KEY:
        selections = selections.withColumn(
            dimension, explode_outer(f"selection.{dimension}s")
        )
    return selections


def _join_selection_totals(requests: DataFrame, cell_totals: DataFrame) -> DataFrame:
    """Join each distinct selection to its matching rows in ``cell_totals``."""
    return _explode_cells(requests.select("selection").distinct()).join(
        cell_totals, list(_CELL_KEY)
    )


def _day_number(date_expr: str, dates: DateRange) -> str:
    return f"datediff({date_expr}, {clock.date_literal(dates.start)})"


def _running_totals(cell_totals: DataFrame, dates: DateRange) -> DataFrame:
    """Build a prefix-sum array per cell, where ``before[d]`` totals the days before day ``d``."""
    day_offsets = f"explode(sequence(-1, {dates.n_days - 1})) AS day"
    date_spine = (
        cell_totals.select(*_CELL_KEY)
        .distinct()
        .selectExpr("*", day_offsets, "0L AS n", "0D AS cents")
    )
    # A day's spine row and totals row tie in the window order, so collect_set deduplicates them.
    cumulative_window = f"OVER (PARTITION BY {', '.join(_CELL_KEY)} ORDER BY day)"
    return (
        panels.slice_pickup_dates(cell_totals, dates)
        .selectExpr(
            *_CELL_KEY, f"{_day_number('date(pu_date)', dates)} AS day", "n", "cents"
        )
        .unionByName(date_spine)
        .withColumns(
            column_map(
                n=f"sum(n) {cumulative_window}", cents=f"sum(cents) {cumulative_window}"
            )
        )
        .groupBy(*_CELL_KEY)
        .agg(*aliased_columns(before="sort_array(collect_set(struct(day, n, cents)))"))
    )
