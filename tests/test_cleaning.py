"""Boundary-value tests for cleaning rules, features and audits."""

from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql.functions import col, desc, expr, lit

from curbline.operators import (
    audits,
    cleaning,
    decoding,
    duplicates,
    features,
    filters,
    profiling,
    repairs,
    rule_impact,
)
from curbline.schemas import DROPOFF, PICKUP
from curbline.settings import Rules
from curbline.sources.codes import CodeLists
from tests.awkward_data import EDGE_TRIPS
from tests.support import (
    BASE_PICKUP_TIME,
    assert_same_rows,
    collect_sorted,
    collect_dict,
    trip,
    make_trips_df,
)


@pytest.fixture(scope="module")
def edge_trips(spark):
    return make_trips_df(spark, [record for _, record in EDGE_TRIPS])


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_each_trip_is_kept_or_rejected_by_the_expected_rule(spark, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    raw_df = make_trips_df(session, [r for _, r in EDGE_TRIPS])
    codes = CodeLists.standard(session)
    expected = {n: rule for n, (rule, _) in enumerate(EDGE_TRIPS, start=1)}

    assert (
        collect_dict(cleaning.add_failed_rule(raw_df, codes), "trip_id", "rule_name")
        == expected
    )
    valid_ids = collect_sorted(cleaning.enrich_valid_trips(raw_df, codes), "trip_id")
    assert valid_ids == [n for n, rule in expected.items() if rule is None]


def test_chained_transforms_match_clean_trips(edge_trips, codes):
    chained_df = (
        edge_trips.transform(filters.drop_null_vendor)
        .transform(filters.keep_dropoff_year)
        .transform(features.parse_timestamps)
        .transform(features.repair_negative_amounts)
        .transform(filters.keep_min_fare)
        .transform(features.project_stage, "fare")
        .transform(filters.keep_positive_distance)
        .transform(filters.drop_under_metered)
        .transform(filters.keep_passenger_range)
        .transform(features.add_calendar_parts)
        .transform(features.add_date_labels)
        .transform(features.add_duration_seconds)
        .transform(features.add_duration_minutes)
        .transform(filters.keep_min_duration)
        .transform(features.project_stage, "features")
        .transform(features.add_avg_velocity)
        .transform(features.flag_doubtful)
        .transform(decoding.decode_vendor, codes.vendor)
        .transform(decoding.decode_payment, codes.payment)
        .transform(decoding.decode_trip_type, codes.trip)
        .transform(features.project_stage, "clean", ["avg_velocity", "doubtful"])
    )
    clean_df = cleaning.clean_trips(
        edge_trips, codes, keep=["avg_velocity", "doubtful"]
    )
    assert_same_rows(chained_df, clean_df)


def test_under_metered_filter_matches_anti_join(edge_trips):
    anti_joined_df = filters.drop_under_metered(
        edge_trips, audits.audit_under_metered(edge_trips)
    )
    assert anti_joined_df.count() == len(EDGE_TRIPS) - 1
    assert_same_rows(filters.drop_under_metered(edge_trips), anti_joined_df)


def test_minutes_round_half_away_from_zero(spark):
    expected = {
        -90: -2,
        -89: -1,
        -30: -1,
        -29: 0,
        0: 0,
        29: 0,
        30: 1,
        89: 1,
        90: 2,
        150: 3,
    }
    trips_df = features.add_all_features(
        make_trips_df(spark, [trip(seconds=s) for s in expected])
    )
    assert collect_dict(trips_df, "trip_dur_second", "trip_dur_minute") == expected


def test_speeds_at_thresholds_are_not_flagged(spark):
    records = [
        trip(seconds=3600, trip_distance=miles) for miles in (2.99, 3.0, 100.0, 100.01)
    ]
    flagged_df = features.flag_doubtful(
        make_trips_df(spark, [*records, trip(seconds=0)])
    )
    assert collect_dict(flagged_df, "trip_id", "doubtful") == {
        1: 1,
        2: 0,
        3: 0,
        4: 1,
        5: 0,
    }


def test_duration_ignores_dst_unless_time_zone_is_given(spark):
    trips_df = make_trips_df(spark, [trip(datetime(2020, 3, 8, 1, 55), 4200)])
    assert collect_sorted(
        features.add_duration_seconds(trips_df), "trip_dur_second"
    ) == [4200]
    tz_aware_df = features.add_duration_seconds(trips_df, "America/New_York")
    assert collect_sorted(
        features.add_duration_minutes(tz_aware_df), "trip_dur_minute"
    ) == [10]


def test_accepts_string_timestamps_and_uppercase_column_names(spark, codes):
    string_times_df = make_trips_df(spark, [trip(), trip()]).withColumns(
        {
            PICKUP: expr(f"if(trip_id = 1, string({PICKUP}), 'garbage')"),
            DROPOFF: col(DROPOFF).cast("string"),
        }
    )
    uppercase_df = string_times_df.toDF(
        *(name.upper() for name in string_times_df.columns)
    )
    clean_df = cleaning.clean_trips(uppercase_df, codes)
    assert collect_dict(clean_df, "pu_day", "trip_dur_minute") == {"Mon": 15}
    assert collect_sorted(cleaning.enrich_valid_trips(uppercase_df, codes), PICKUP) == [
        BASE_PICKUP_TIME
    ]


def test_thresholds_are_configurable(spark, codes):
    record = trip(
        datetime(2021, 1, 4), 10, fare_amount=1.0, passenger_count=6, trip_distance=50.0
    )
    raw_df = make_trips_df(spark, [record])
    overrides = dict(
        year=2021, min_fare=1, max_passengers=6, min_minutes=0, meter_miles=50
    )
    assert cleaning.clean_trips(raw_df, codes, Rules(**overrides)).count() == 1
    for omitted in overrides:
        rules = Rules(
            **{name: value for name, value in overrides.items() if name != omitted}
        )
        assert cleaning.clean_trips(raw_df, codes, rules).isEmpty(), omitted


def test_audits_exclude_rows_rejected_by_earlier_rules(edge_trips):
    assert collect_dict(audits.audit_counts(edge_trips), "audit", "n_rows") == {
        "null_vendor": 2,
        "dropoff_before": 1,
        "dropoff_after": 1,
        "year_straddlers": 2,
        "negative_amounts": 1,
        "nonpositive_distance": 1,
        "under_metered": 2,
        "passenger_count": 2,
        "short_duration": 2,
        "overspeed": 1,
    }


def test_reports_return_all_rows_for_empty_input(spark, codes):
    empty_df = make_trips_df(spark, [])
    assert collect_sorted(audits.audit_counts(empty_df), "n_rows") == [0] * 10
    assert (
        collect_sorted(rule_impact.cleaning_funnel(empty_df, codes), "n_in") == [0] * 10
    )
    assert (
        collect_sorted(rule_impact.threshold_sensitivity(empty_df, codes), "income")
        == [0] * 54
    )
    assert collect_sorted(profiling.stage_summaries(empty_df), "n_values") == [0] * 15
    assert collect_sorted(profiling.summary_stats(empty_df), "n_values") == [0] * 21
    assert collect_sorted(profiling.null_profile(empty_df), "all_null") == [False] * 21


def test_repairs_and_deduplication_are_idempotent(tables):
    repaired_df = repairs.repair_all_charges(tables.raw)
    repaired_twice_df = repairs.repair_all_charges(repaired_df)
    assert_same_rows(repaired_twice_df, repaired_df.withColumn("n_flipped", lit(0)))

    deduped_df = duplicates.dedupe_trips(tables.raw).drop("n_copies")
    assert_same_rows(duplicates.dedupe_trips(deduped_df).drop("n_copies"), deduped_df)


@pytest.mark.parametrize(
    "operator",
    [duplicates.dedupe_trips, duplicates.match_reversals, rule_impact.metered_fare_gap],
)
def test_results_are_independent_of_partitioning(tables, operator):
    repartitioned_df = tables.raw.repartition(5).sortWithinPartitions(desc("trip_id"))
    assert Counter(operator(repartitioned_df).collect()) == Counter(
        operator(tables.raw).collect()
    )


def test_unknown_stage_raises_value_error(edge_trips):
    with pytest.raises(ValueError, match="stage must be one of"):
        features.project_stage(edge_trips, "final")
