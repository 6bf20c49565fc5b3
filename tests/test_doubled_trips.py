"""Tests that duplicate trips are grouped in one shuffle regardless of fare, using synthetic data."""

import math

from curbline.distributed import aggregation
from curbline.operators.duplicates import RIDE_COLUMNS, doubled_trip_groups
from tests.support import final_plan, after_pickup, trip, make_trips_df


def test_grouping_uses_sort_aggregate_with_one_shuffle(spark, tables, monkeypatch):
    monkeypatch.setattr(aggregation, "checkpoint", final_plan)
    post_shuffle, pre_shuffle = doubled_trip_groups(tables.raw).split("Exchange")
    assert "SortAggregate" in post_shuffle and "SortAggregate" in pre_shuffle
    assert spark.conf.get(aggregation.OBJECT_HASH_SETTING, None) is None


def test_preserves_session_object_hash_aggregate_setting(spark):
    session = spark.newSession()
    session.conf.set(aggregation.OBJECT_HASH_SETTING, "true")
    assert doubled_trip_groups(make_trips_df(session, [trip()] * 2)).count() == 1
    assert session.conf.get(aggregation.OBJECT_HASH_SETTING, None) == "true"


def test_handles_edge_case_fares_null_keys_and_duplicate_ids(spark):
    fare_groups = [
        [None, None],
        [math.nan] * 3,
        [math.nan, 5.0, -5.0, 5.0, None],
        [-0.0, 0.0],
        [7.0],
    ]
    records = [
        trip(after_pickup(n), trip_id=n, fare_amount=f)
        for n, fares in enumerate(fare_groups)
        for f in fares
    ]
    null_key_trip = trip(
        trip_id=9, vendorid=None, fare_amount=-0.0, **dict.fromkeys(RIDE_COLUMNS)
    )
    groups_df = doubled_trip_groups(
        make_trips_df(spark, [*records, null_key_trip, null_key_trip]).repartition(3)
    )

    # Compare as strings so that NaN equals NaN and -0.0 differs from 0.0.
    assert [
        str(tuple(row)) for row in sorted(groups_df.drop(*RIDE_COLUMNS).collect())
    ] == [
        "(0, 2, 0, 0, None, None)",
        "(1, 3, 0, 1, nan, nan)",
        "(2, 5, 0, 3, -5.0, nan)",
        "(3, 2, 0, 1, 0.0, 0.0)",
        "(9, 2, 2, 1, 0.0, 0.0)",
    ]


def test_empty_input_returns_no_groups(spark):
    assert doubled_trip_groups(make_trips_df(spark, [])).isEmpty()
