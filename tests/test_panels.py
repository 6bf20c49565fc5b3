"""Tests for dashboard filters, panel ordering and shape, and sampling."""

import math
from collections import Counter
from datetime import date, datetime

import pytest

from curbline.functions import money
from curbline.functions.clock import WEEKDAYS
from curbline.operators import panels
from curbline.operators.cleaning import enrich_valid_trips
from curbline.queries import dashboard, shared
from curbline.settings import DateRange, Selection
from curbline.sources.codes import STANDARD_LABELS
from tests.support import (
    assert_same_rows,
    collect_sorted,
    make_df,
    collect_dict,
    trip,
    make_trips_df,
)


@pytest.fixture(scope="module")
def clean(spark, codes):
    records = [
        trip(vendorid=1),
        trip(payment_type=2, passenger_count=2),
        trip(payment_type=4),
        trip(passenger_count=4),
        trip(datetime(2019, 12, 31, 23, 55), total_amount=10.0),
        trip(datetime(2020, 12, 5), total_amount=0.1),
        trip(datetime(2020, 2, 2), total_amount=None),
        trip(datetime(2020, 2, 3), total_amount=math.nan),
    ]
    return enrich_valid_trips(make_trips_df(spark, records), codes)


@pytest.mark.parametrize(
    ("selection", "expected"),
    [
        (Selection(), [1, 2, 5, 6, 7, 8]),
        (Selection(payments=None), [1, 2, 3, 5, 6, 7, 8]),
        (Selection(payments=[]), []),
        (Selection(vendors=[STANDARD_LABELS["vendor"][1]]), [1]),
        (Selection(vendors=["nobody' OR true --"]), []),
        (Selection(passengers=(4, 4)), [4]),
        (Selection(dates=DateRange(start=date(2020, 6, 15))), [1, 2, 6]),
    ],
)
def test_selection_filters_trips(clean, selection, expected):
    assert collect_sorted(panels.slice_trips(clean, selection), "trip_id") == expected


def test_selection_rejects_string_in_place_of_label_list():
    with pytest.raises(TypeError):
        Selection(payments="Cash")


def test_date_range_is_inclusive_and_enforces_minimum_length(clean):
    dates = DateRange(date(2020, 2, 3), date(2020, 6, 15))
    assert collect_sorted(panels.slice_pickup_dates(clean, dates), "trip_id") == [
        1,
        2,
        3,
        4,
        8,
    ]
    with pytest.raises(ValueError, match="shorter than 30 days"):
        DateRange(date(2020, 1, 1), date(2020, 1, 30))


def test_monthly_panels_are_sorted_and_skip_missing_totals(clean):
    assert panels.income_report(clean).collect() == [
        (2, 0, 0.0),
        (6, 2, 28.6),
        (12, 2, 10.1),
    ]
    assert panels.orders_report(clean).collect() == [(2, 2), (6, 2), (12, 2)]
    assert panels.orders_report(clean, by_year=True).first() == (2019, 12, 1)


def test_monthly_orders_excludes_null_months(spark):
    assert panels.monthly_orders(make_df(spark, pu_month=[3, None])).collect() == [
        (3, 1)
    ]


def test_heatmap_always_includes_all_weekdays_in_order(clean):
    rows = panels.demand_heatmap(clean).collect()
    assert [(row.day_index, row.pu_day) for row in rows] == list(
        enumerate(WEEKDAYS, start=1)
    )
    assert (rows[0].h10, rows[0].h11) == (2, None)

    empty_selection_rows = panels.demand_heatmap(
        clean, Selection(payments=[])
    ).collect()
    assert [row[1:] for row in empty_selection_rows] == [
        (day, *[None] * 24) for day in WEEKDAYS
    ]


def test_payment_mix_is_sorted_by_label(clean):
    payment_mix_df = panels.sort_payment_counts(panels.payment_counts(clean))
    assert payment_mix_df.collect() == [
        ("Dispute", 1, 1),
        ("Credit card", 5, 2),
        ("Cash", 1, 3),
    ]


def test_sum_dollars_is_exact_and_preserves_sub_cent_precision(spark):
    ten_cent_df = spark.range(0, 100_000, numPartitions=7).selectExpr("0.1D AS amount")
    assert ten_cent_df.selectExpr(money.sum_dollars("amount")).first()[0] == 10_000
    sub_cent_df = make_df(spark, amount=[0.004, 0.003])
    assert sub_cent_df.selectExpr(money.sum_dollars("amount")).first()[
        0
    ] == pytest.approx(0.007)


def test_sampling_returns_all_rows_for_small_tables(spark, awkward_dir):
    selected_df = dashboard.slice_trips(spark, awkward_dir).select(
        "trip_id", *panels.POINT_COLUMNS
    )
    assert_same_rows(
        dashboard.distance_duration_points(spark, awkward_dir), selected_df
    )
    all_trip_ids = collect_sorted(shared.clean(spark, awkward_dir), "trip_id")
    assert (
        collect_sorted(dashboard.sample_at_most(spark, awkward_dir), "trip_id")
        == all_trip_ids
    )


def test_sampled_points_are_representative_of_selection(spark, sample_dir):
    clean_df = shared.clean(spark, sample_dir)
    month_by_trip_id = collect_dict(panels.slice_trips(clean_df), "trip_id", "pu_month")
    sampled_ids = collect_sorted(
        panels.distance_duration_points(clean_df, size=8000), "trip_id"
    )
    assert len(set(sampled_ids)) == len(sampled_ids) == 8000
    sample_counts = Counter(month_by_trip_id[trip_id] for trip_id in sampled_ids)
    for month, n_trips in Counter(month_by_trip_id.values()).items():
        assert sample_counts[month] / 8000 == pytest.approx(
            n_trips / len(month_by_trip_id), abs=0.015
        )


def test_income_estimate_is_within_sampling_error(spark, sample_dir):
    priced_df = dashboard.slice_trips(spark, sample_dir).dropna(subset="total_amount")
    amounts_by_month = (
        priced_df.select("pu_month", "total_amount")
        .toPandas()
        .groupby("pu_month")
        .total_amount
    )
    estimates = dashboard.sampled_income_estimate(spark, sample_dir).collect()
    assert len(estimates) == amounts_by_month.ngroups
    for month, n_orders, n_sampled, estimate in estimates:
        population = amounts_by_month.get_group(month)
        assert (n_orders, n_sampled) == (len(population), min(len(population), 1000))
        tolerance = (
            4 * n_orders * population.std() / math.sqrt(1000)
            if n_orders > 1000
            else 0.001
        )
        assert estimate == pytest.approx(population.sum(), abs=tolerance)
