"""Tests for physical plan properties that affect cluster performance but not query results."""

from datetime import date

import pytest
from pyspark.sql.functions import udf

from curbline.distributed import lookups
from curbline.operators import duplicates, near_duplicates, panels, trends
from curbline.queries import cleaning, shared
from curbline.queries.catalog import all_queries, load_reference_sql
from curbline.schemas import DROPOFF
from curbline.settings import DateRange
from curbline.sources.tables import Tables
from tests.support import assert_same_rows, final_plan, run_sql


@pytest.fixture(scope="module")
def session(spark):
    verbose_session = spark.newSession()
    verbose_session.conf.set("spark.sql.maxMetadataStringLength", "5000")
    return verbose_session


def find_trip_scans(plan):
    return [
        line for line in plan.splitlines() if "FileScan" in line and "raw_trips" in line
    ]


def test_cleaning_uses_one_scan_and_three_broadcast_joins(session, awkward_dir):
    plan = final_plan(shared.clean(session, awkward_dir))
    assert len(find_trip_scans(plan)) == 1
    assert plan.count("BroadcastHashJoin") == 3
    assert "ShuffleQueryStage" not in plan and "Python" not in plan


def test_scan_uses_predicate_pushdown_and_column_pruning(session, awkward_dir):
    (scan,) = find_trip_scans(
        final_plan(all_queries()["income_report"](session, awkward_dir))
    )
    pushed_filters, read_schema = scan.split("PushedFilters")[1].split("ReadSchema")
    assert f"GreaterThanOrEqual({DROPOFF},2020-01-01" in pushed_filters
    assert "LessThanOrEqual(passenger_count,2)" in pushed_filters
    assert "tip_amount" not in read_schema and "pulocationid" not in read_schema


def test_cube_aggregates_trips_before_expand(session, awkward_dir):
    plan = final_plan(trends.slice_cube(shared.clean(session, awkward_dir)))
    assert len(find_trip_scans(plan)) == 1
    assert "HashAggregate" in plan.split("Expand")[1]


@pytest.mark.parametrize(
    "name",
    [
        "audit_counts",
        "cleaning_funnel",
        "threshold_sensitivity",
        "stage_summaries",
        "approx_distinct_profile",
        "demand_heatmap",
        "peak_trips_in_progress",
        "restate_monthly_income",
        "zone_demand_layer",
    ],
)
def test_trips_are_scanned_once_and_never_cross_joined(session, awkward_dir, name):
    plan = final_plan(all_queries()[name](session, awkward_dir))
    assert len(find_trip_scans(plan)) == 1
    assert "Cartesian" not in plan and "NestedLoop" not in plan


@pytest.mark.parametrize(
    "name", ["stage_csv_files", "request_heatmaps", "near_duplicate_clusters"]
)
def test_results_are_unchanged_when_lookups_exceed_broadcast_limit(
    spark, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_VALUES", 0)
    query = all_queries()[name]
    assert_same_rows(
        query(spark, awkward_dir), run_sql(awkward_dir, load_reference_sql(query))
    )


@pytest.mark.parametrize(
    ("operator", "most_scans"),
    [
        (duplicates.doubled_trip_groups, 1),
        (duplicates.match_reversals, 2),
        (near_duplicates.near_duplicate_clusters, 2),
    ],
)
def test_duplicate_detection_scans_trips_at_most_twice(
    spark, awkward_dir, monkeypatch, operator, most_scans
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(lookups, "MAX_BROADCAST_VALUES", 0)
    raw_df = Tables(session, awkward_dir).raw
    rows_read = spark.sparkContext.accumulator(0)
    count_rows_udf = udf(
        lambda _: rows_read.add(1) is None, "boolean"
    ).asNondeterministic()

    actual = operator(raw_df.filter(count_rows_udf("trip_id"))).toArrow()
    assert_same_rows(
        actual,
        run_sql(awkward_dir, load_reference_sql(all_queries()[operator.__name__])),
    )
    assert 0 < rows_read.value <= most_scans * raw_df.count()


def test_date_filter_prunes_month_partitions(session, awkward_dir):
    stored_df = cleaning.write_clean(session, awkward_dir)
    july_df = panels.slice_pickup_dates(
        stored_df, DateRange(date(2020, 7, 1), date(2020, 7, 31))
    )
    assert (
        "202007"
        in final_plan(july_df).split("PartitionFilters")[1].split("PushedFilters")[0]
    )
    assert_same_rows(july_df, stored_df.filter("pu_date LIKE '2020-07-%'"))
