"""Tests that reconciliation limits trip scans and classifies edge cases as a full-table check would.

The trips defined here are synthetic test data.
"""

import pytest
from pyspark.sql.functions import udf

from curbline.distributed import lookups
from curbline.operators.cleaning import clean_trips, filter_valid_trips
from curbline.operators.near_duplicates import suspected_repeats
from curbline.plans.settlement import reconcile_clean_trips, find_redundant_records
from curbline.queries import duplicates
from curbline.queries.catalog import load_reference_sql
from tests.support import (
    assert_same_rows,
    collect_sorted,
    after_pickup,
    run_sql,
    trip,
    make_trips_df,
)

SECONDS_PER_HOUR = 3600
REVERSAL = {"fare_amount": -12.0, "total_amount": -14.3}


def test_reconciliation_scans_trips_at_most_three_times(
    spark, tables, awkward_dir, tmp_path
):
    rows_read = spark.sparkContext.accumulator(0)
    count_rows_udf = udf(
        lambda _: rows_read.add(1) is None, "boolean"
    ).asNondeterministic()

    summary_df = reconcile_clean_trips(
        tables.raw.filter(count_rows_udf("trip_id")), tables.codes, str(tmp_path)
    )
    assert_same_rows(
        summary_df,
        run_sql(awkward_dir, load_reference_sql(duplicates.settle_clean_trips)),
    )
    assert 0 < rows_read.value <= 3 * tables.raw.count()


def test_duplicate_candidates_include_all_one_minute_pairs_and_no_isolated_trips(spark):
    paired_trips = [
        trip(after_pickup(n + gap), dolocationid=n)
        for n in range(1300)
        for gap in (0, 60)
    ]
    isolated_trips = [
        trip(after_pickup(n + SECONDS_PER_HOUR), dolocationid=n) for n in range(1300)
    ]
    candidates_df = suspected_repeats(
        make_trips_df(spark, paired_trips + isolated_trips)
    )
    assert collect_sorted(candidates_df, "trip_id") == list(
        range(1, len(paired_trips) + 1)
    )


@pytest.mark.parametrize("limit", [lookups.MAX_BROADCAST_VALUES, -1])
def test_reconciliation_matches_full_table_check_for_nulls_and_duplicate_ids(
    spark, codes, tmp_path, monkeypatch, limit
):
    records = [
        *[
            trip(pulocationid=None),
            trip(pulocationid=None),
            trip(pulocationid=None, **REVERSAL),
        ],
        *[trip(after_pickup(SECONDS_PER_HOUR), trip_id=10)] * 2,
        *[trip(after_pickup(2 * SECONDS_PER_HOUR), trip_id=None)] * 2,
        # An exact duplicate and a near-duplicate whose IDs are reused by trips in other hours.
        *[trip(after_pickup(3 * SECONDS_PER_HOUR), trip_id=n) for n in (20, 21)],
        *[trip(after_pickup(4 * SECONDS_PER_HOUR + n), trip_id=n) for n in (30, 31)],
        *[
            trip(after_pickup(n * SECONDS_PER_HOUR), trip_id=n, total_amount=None)
            for n in (21, 31)
        ],
    ]
    raw_df = make_trips_df(spark, records)
    redundant_df = find_redundant_records(filter_valid_trips(raw_df, codes))
    classified_df = clean_trips(raw_df, codes, keep=["trip_id"]).join(
        redundant_df, "trip_id", "left"
    )

    monkeypatch.setattr(lookups, "MAX_BROADCAST_VALUES", limit)
    reconcile_clean_trips(raw_df, codes, str(tmp_path))
    retained_df, removed_df = (
        spark.read.parquet(f"{tmp_path}/{name}") for name in ("kept", "removed")
    )
    assert collect_sorted(removed_df, "trip_id") == [1, 2, 3, 31, 31]
    assert_same_rows(removed_df, classified_df.filter("fate IS NOT NULL"))
    assert_same_rows(retained_df, classified_df.filter("fate IS NULL").drop("fate"))


def test_duplicated_output_rows_fail_row_count_check(spark, codes, tmp_path):
    raw_df = make_trips_df(spark, [trip(trip_id=n) for n in (1, 2, 2)])
    with pytest.raises(
        RuntimeError, match="5 kept and removed trips do not make 3 clean ones"
    ):
        reconcile_clean_trips(raw_df, codes, str(tmp_path))


@pytest.mark.parametrize("records", [[], [trip(passenger_count=0)]])
def test_summary_is_empty_without_clean_trips(spark, codes, tmp_path, records):
    assert reconcile_clean_trips(
        make_trips_df(spark, records), codes, str(tmp_path)
    ).isEmpty()
