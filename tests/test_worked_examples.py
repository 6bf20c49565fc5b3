"""Small test cases with hand-computed results. All trips and CSV lines are synthetic."""

from datetime import date, datetime

import pytest

from curbline.operators import csv_lines, deliveries, repairs, requests, speeds, trends
from curbline.operators.cleaning import enrich_valid_trips
from curbline.operators.revisions import restate_monthly_income
from curbline.plans.settlement import reconcile_clean_trips
from curbline.schemas import CLEAN_COLUMNS, TABLE_SCHEMAS
from tests.support import (
    BASE_PICKUP_TIME,
    make_df,
    after_pickup,
    collect_dict,
    make_revision,
    make_revisions_df,
    trip,
    make_trips_df,
)

SECONDS_PER_HOUR = 3600
JULY = date(2020, 7, 1)


@pytest.fixture
def clean(spark, codes):
    return lambda *records: enrich_valid_trips(make_trips_df(spark, records), codes)


def test_peak_counts_trips_from_pickup_until_dropoff(clean):
    consecutive_trips = [trip(after_pickup(0), 600), trip(after_pickup(600), 600)]
    peaks_df = trends.peak_trips_in_progress(
        clean(*consecutive_trips, trip(after_pickup(900), 48 * SECONDS_PER_HOUR))
    )
    assert peaks_df.count() == 366
    assert sorted(peaks_df.filter("peak_trips > 0").collect()) == [
        (date(2020, 6, 15), 2, after_pickup(900)),
        (date(2020, 6, 16), 1, datetime(2020, 6, 16)),
        (date(2020, 6, 17), 1, datetime(2020, 6, 17)),
    ]


def test_feed_gap_exceeds_four_hours_and_excludes_endpoints(spark, codes):
    vendor_trips = [
        trip(after_pickup(seconds))
        for seconds in (0, 4 * SECONDS_PER_HOUR, 8 * SECONDS_PER_HOUR + 1)
    ]
    null_vendor_trips = [
        trip(after_pickup(hours * SECONDS_PER_HOUR), vendorid=None)
        for hours in (1, 4, 5, 5, 8, 9)
    ]
    raw_df = make_trips_df(
        spark,
        [
            *vendor_trips,
            *null_vendor_trips,
            trip(after_pickup(6 * SECONDS_PER_HOUR), vendorid=1),
        ],
    )
    gaps_df = deliveries.vendor_feed_gaps(raw_df, codes.vendor).drop("vendor")
    assert gaps_df.collect() == [
        (
            after_pickup(4 * SECONDS_PER_HOUR),
            after_pickup(8 * SECONDS_PER_HOUR + 1),
            4 * SECONDS_PER_HOUR + 1,
            3,
        )
    ]


def test_drift_is_kolmogorov_smirnov_statistic(clean):
    june_trips = [trip(trip_distance=miles) for miles in (1.0, 2.0, 3.0, 4.0)]
    july_trips = [
        trip(trip_distance=miles, fare_amount=20.0, file_month=JULY)
        for miles in (3.0, 5.0)
    ]
    drift_df = deliveries.monthly_distribution_drift(clean(*june_trips, *july_trips))
    expected = {"trip_distance": 0.5, "fare_amount": 1, "trip_dur_minute": 0}
    assert collect_dict(drift_df, "measure", "drift") == expected
    assert set(drift_df.drop("measure", "drift").collect()) == {
        (JULY, date(2020, 6, 1), 2, 4)
    }


def test_requests_aggregate_trips_matching_their_filters(spark, clean):
    trips_df = clean(
        trip(total_amount=10.0),
        trip(total_amount=None),
        trip(datetime(2020, 8, 4, 23), total_amount=20.0, payment_type=2),
        trip(passenger_count=3),
    )
    vendors = [trips_df.first().vendor]
    request_rows = [
        (1, BASE_PICKUP_TIME, vendors, None, 1, 2, None, None),
        (
            2,
            BASE_PICKUP_TIME,
            vendors,
            ["Cash", "Cash", "cash"],
            1,
            4,
            date(2020, 7, 5),
            date(2020, 8, 4),
        ),
        (3, BASE_PICKUP_TIME, vendors, [], 1, 4, date(2020, 7, 6), date(2020, 8, 4)),
        (4, BASE_PICKUP_TIME, None, None, 1, 4, date(2019, 12, 30), None),
    ]
    requests_df = spark.createDataFrame(request_rows, TABLE_SCHEMAS["slice_requests"])

    monthly_rows = sorted(
        requests.request_monthly_panels(trips_df, requests_df).collect()
    )
    assert monthly_rows == [(1, 6, 2, 1, 10), (1, 8, 1, 1, 20), (2, 8, 1, 1, 20)]
    assert sorted(requests.request_date_ranges(trips_df, requests_df).collect()) == [
        (1, "ok", 3, 30),
        (2, "ok", 1, 20),
        (3, "too_short", None, None),
        (4, "out_of_bounds", None, None),
    ]
    heatmap_rows = requests.request_heatmaps(trips_df, requests_df).collect()
    cells = {
        (row.request_id, row.pu_day, hour): n
        for row in heatmap_rows
        for hour, n in enumerate(row[3:])
        if n
    }
    assert len(heatmap_rows) == 4 * 7
    assert cells == {(1, "Mon", 10): 2, (1, "Tue", 23): 1, (2, "Tue", 23): 1}


def test_duration_is_outlier_only_beyond_three_interquartile_ranges(clean):
    # Q1 and Q3 fall at indices 2.5 and 7.5 of 0-10: 1005 and 1055, giving fences of 855 and 1205.
    durations = [854, 855, 1000, 1010, 1020, 1030, 1040, 1050, 1060, 1205, 1206]
    sparse_route_trips = [
        trip(seconds=seconds, dolocationid=30) for seconds in [900] * 8 + [9000]
    ]
    outliers_df = speeds.route_duration_outliers(
        clean(*(trip(seconds=s) for s in durations), *sparse_route_trips)
    )
    actual = sorted(outliers_df.select("trip_dur_second", "q1", "q3").collect())
    assert actual == [(854, 1005, 1055), (1206, 1005, 1055)]


def test_imputes_distance_with_route_median_given_at_least_five_trips(spark, codes):
    reverse_route = {"pulocationid": 20, "dolocationid": 10}
    missing_distance_trips = [
        trip(trip_distance=0.0),
        trip(trip_distance=None, **reverse_route),
    ]
    donors = [trip(trip_distance=float(miles)) for miles in range(1, 7)]
    raw_df = make_trips_df(
        spark,
        [
            *missing_distance_trips,
            *donors,
            *[trip(trip_distance=9.0, **reverse_route)] * 4,
        ],
    )
    imputed_df = repairs.impute_trip_distance(raw_df, enrich_valid_trips(raw_df, codes))
    actual = sorted(
        imputed_df.select("trip_id", "imputed_distance", "basis", "n_donors").collect()
    )
    assert actual == [(1, 3.5, "route", 6), (2, 5.5, "overall", 10)]


def test_restatement_applies_updates_inserts_and_deletes(spark, codes):
    raw_df = make_trips_df(
        spark, [trip(total_amount=total) for total in (10.0, 20.0, 40.0, 80.0)]
    )
    revisions = [
        make_revision(1, 1, 2, trip(datetime(2020, 7, 4), total_amount=11.0)),
        make_revision(2, 1, 1, trip(total_amount=99.0)),
        make_revision(3, 2, 1),
        make_revision(4, 3, 1, trip(passenger_count=3)),
        make_revision(5, 7, 1, trip(total_amount=5.0)),
    ]
    restated_df = restate_monthly_income(
        raw_df, make_revisions_df(spark, revisions * 2), codes
    )
    assert sorted(restated_df.collect()) == [
        (2020, 6, 4, 2, 150, 85),
        (2020, 7, 0, 1, 0, 11),
    ]


def test_single_value_widens_inferred_type(spark):
    lines = [
        "small,big,real,time,text,none",
        "2147483647,2147483648,1,2020-02-29 10:00:00,1",
        "-1,1,.5,,2020-02-30 10:00:00,",
    ]
    lines_df = make_df(
        spark, file_name=["a.csv"] * 3, line_no=[1, 2, 3], line_text=lines
    )
    assert sorted(csv_lines.infer_schema(lines_df).drop("n_files").collect()) == [
        ("big", "bigint", 0, 2, 0, 0, 0),
        ("none", "string", 2, 0, 0, 0, 0),
        ("real", "double", 0, 1, 1, 0, 0),
        ("small", "int", 0, 2, 0, 0, 0),
        ("text", "string", 0, 1, 0, 0, 1),
        ("time", "timestamp", 1, 0, 0, 1, 0),
    ]


def test_reconciliation_assigns_first_matching_outcome_to_each_trip(
    spark, codes, tmp_path
):
    reversal = {"fare_amount": -12.0, "total_amount": -14.3}
    records = [
        *[trip(file_month=JULY), trip(), trip(**reversal), trip(after_pickup(30))],
        *[trip(after_pickup(SECONDS_PER_HOUR + 50 * n)) for n in range(3)],
        *[
            trip(after_pickup(2 * SECONDS_PER_HOUR), **reversal),
            trip(after_pickup(2 * SECONDS_PER_HOUR), passenger_count=0),
        ],
    ]
    summary_df = reconcile_clean_trips(
        make_trips_df(spark, records), codes, str(tmp_path)
    )

    retained_df, removed_df = (
        spark.read.parquet(f"{tmp_path}/{name}") for name in ("kept", "removed")
    )
    expected_outcomes = {
        1: "copy",
        2: "cancelled",
        3: "cancelled",
        6: "echo",
        7: "echo",
    }
    assert collect_dict(removed_df, "trip_id", "fate") == expected_outcomes
    assert retained_df.columns == ["trip_id", *CLEAN_COLUMNS]
    assert collect_dict(retained_df, "trip_id", "total_amount") == {
        4: 14.3,
        5: 14.3,
        8: 14.3,
    }
    expected_income = {"kept": 42.9, "copy": 14.3, "cancelled": 28.6, "echo": 28.6}
    assert collect_dict(summary_df, "fate", "income") == expected_income
