"""Tests for models on held-out trips and on sparse or degenerate training data."""

import math
from collections import Counter
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from curbline.models.anomalies import trip_anomaly_scores
from curbline.models.duration import predict_trip_duration
from curbline.models.forecast import forecast_zone_demand
from curbline.models.payment import impute_payment_type
from curbline.models.tariff import fit_tariff
from curbline.models.zone_kinds import cluster_zone_profiles
from curbline.operators.cleaning import enrich_valid_trips
from curbline.queries import models, shared
from curbline.schemas import PICKUP
from tests.support import (
    BASE_PICKUP_TIME,
    assert_same_rows,
    collect_sorted,
    make_df,
    after_pickup,
    trip,
    make_trips_df,
)


@pytest.fixture(scope="module")
def trips(spark, sample_dir):
    return shared.clean(spark, sample_dir).toArrow().to_pandas()


def test_tariff_matches_least_squares_fit(spark, sample_dir, trips):
    groups = trips[trips.doubtful == 0].groupby(["vendor", "trip"])
    fits = models.fit_tariff(spark, sample_dir).collect()
    assert len(fits) == (groups.size() >= 30).sum()
    for vendor, trip_type, n_trips, *fit_stats in fits:
        group_pdf = groups.get_group((vendor, trip_type))
        design_matrix = np.c_[
            np.ones(len(group_pdf)), group_pdf.trip_distance, group_pdf.trip_dur_minute
        ]
        coefficients, (rss,), *_ = np.linalg.lstsq(
            design_matrix, group_pdf.fare_amount, rcond=None
        )
        assert n_trips == len(group_pdf)
        assert fit_stats == pytest.approx(
            [*coefficients, math.sqrt(rss / n_trips)], abs=1e-9
        )


def test_tariff_is_null_when_distance_and_duration_are_collinear(spark, codes):
    scales = range(4, 44)
    records = [
        *(
            trip(
                BASE_PICKUP_TIME,
                600 + n % 3 * 60,
                trip_distance=n / 4,
                fare_amount=2.0 + n,
            )
            for n in scales
        ),
        *(trip(seconds=60 * n, trip_distance=0.3 * n, trip_type=2) for n in scales),
        *(trip(seconds=60 * n, trip_distance=2.1, vendorid=1) for n in scales),
    ]
    fits = (
        fit_tariff(enrich_valid_trips(make_trips_df(spark, records), codes))
        .orderBy("rmse")
        .collect()
    )
    assert [fit[3:] for fit in fits] == [
        (None,) * 4,
        (None,) * 4,
        pytest.approx((2, 4, 0, 0)),
    ]


def test_predicted_durations_beat_median_baseline(spark, sample_dir, trips):
    in_train_period = trips[PICKUP] < "2020-11-01"
    median = trips[in_train_period & (trips.doubtful == 0)].trip_dur_second.median()
    predictions_pdf = models.predict_trip_duration(spark, sample_dir).toPandas()

    assert sorted(predictions_pdf.trip_id) == sorted(trips[~in_train_period].trip_id)
    assert predictions_pdf.expected_seconds.between(1, 86_400).all()
    unflagged_pdf = predictions_pdf[predictions_pdf.doubtful == 0]
    mae = (unflagged_pdf.expected_seconds - unflagged_pdf.trip_dur_second).abs().mean()
    assert mae < 0.4 * (median - unflagged_pdf.trip_dur_second).abs().mean()


def test_card_probabilities_beat_base_rate(spark, sample_dir):
    raw_pdf = shared.raw(spark, sample_dir).toArrow().to_pandas()
    is_labelled = raw_pdf.payment_type.isin([1, 2])
    in_train_period = raw_pdf.file_month < date(2020, 11, 1)
    base_rate = (raw_pdf[is_labelled & in_train_period].payment_type == 1).mean()
    imputed_pdf = models.impute_payment_type(spark, sample_dir).toPandas()

    expected_pdf = raw_pdf[
        raw_pdf.payment_type.isna() | (is_labelled & ~in_train_period)
    ]
    assert sorted(imputed_pdf.trip_id) == sorted(expected_pdf.trip_id)
    assert imputed_pdf.p_card.between(0, 1).all()
    holdout_pdf = imputed_pdf.dropna().astype(float)
    brier_score = ((holdout_pdf.p_card - holdout_pdf.paid_by_card) ** 2).mean()
    assert brier_score < 0.55 * ((base_rate - holdout_pdf.paid_by_card) ** 2).mean()


@pytest.mark.parametrize(
    ("last_day", "most_error"),
    [
        ("2020-03-31", 1),
        ("2020-06-30", 0.75),
        ("2020-09-30", 0.75),
        ("2020-11-30", 0.75),
    ],
)
def test_forecast_beats_seasonal_naive_baseline(
    spark, sample_dir, trips, last_day, most_error
):
    counts = Counter(zip(trips.pulocationid, map(date.fromisoformat, trips.pu_date)))
    zones = trips[trips.pu_date.between("2020-01-01", last_day)].pulocationid
    last_day = date.fromisoformat(last_day)
    rows = forecast_zone_demand(
        shared.clean(spark, sample_dir), last_day=last_day
    ).collect()

    assert len(rows) == 14 * zones.nunique()
    model_sse = naive_sse = 0
    for zone, day, n_pickups, forecast in rows:
        assert n_pickups == counts[zone, day] and forecast >= 0
        model_sse += (forecast - n_pickups) ** 2
        same_weekday = last_day - timedelta((last_day - day).days % 7)
        naive_sse += (counts[zone, same_weekday] - n_pickups) ** 2
    assert model_sse < most_error * naive_sse


def test_forecast_does_not_leak_future_data(spark, awkward_dir):
    clean_df = shared.clean(spark, awkward_dir)
    train_only_forecast_df = forecast_zone_demand(
        clean_df.where("pu_date <= '2020-11-30'")
    )
    full_data_forecast_df = models.forecast_zone_demand(spark, awkward_dir)
    assert_same_rows(
        full_data_forecast_df.drop("n_pickups"),
        train_only_forecast_df.drop("n_pickups"),
    )


def test_zones_are_assigned_to_nearest_centroid(spark, sample_dir, trips):
    counts = pd.crosstab(trips.pulocationid, trips.pu_hour)
    counts = counts[counts.sum(axis=1) >= 30]
    profiles = counts.div(counts.sum(axis=1), axis=0).to_numpy()
    clusters_pdf = (
        models.cluster_zone_profiles(spark, sample_dir)
        .orderBy("pulocationid")
        .toPandas()
    )

    assert list(clusters_pdf.n_pickups) == list(counts.sum(axis=1))
    assert set(clusters_pdf.cluster) == {0, 1, 2, 3}
    centroids = np.array(
        [profiles[clusters_pdf.cluster == k].mean(axis=0) for k in range(4)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert list(distances.argmin(axis=1)) == list(clusters_pdf.cluster)
    assert list(clusters_pdf.centre_distance) == pytest.approx(distances.min(axis=1))
    assert (clusters_pdf.centre_distance**2).sum() < 0.75 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()


@pytest.mark.parametrize("hours", [[8, 8], [8, 8, 8, 8, 9, 10, 11]])
def test_cluster_count_matches_distinct_profile_count(spark, codes, hours):
    records = [
        trip(after_pickup(3600 * hour), pulocationid=zone)
        for zone, hour in enumerate(hours)
    ]
    clusters_df = cluster_zone_profiles(
        enrich_valid_trips(make_trips_df(spark, records * 30), codes)
    )
    assert len(set(collect_sorted(clusters_df, "cluster"))) == len(set(hours))
    assert collect_sorted(clusters_df, "centre_distance") == [0] * len(hours)


def test_four_distinct_profiles_form_four_clusters_even_when_similar(spark):
    pickups = [(zone, 10) for zone in range(20)] * 30 + [(20, 15)] * 30
    pickups += [(21, 10)] * 99 + [(21, 11)] + [(22, 10)] * 9999 + [(22, 12)]
    zones, hours = zip(*pickups)
    clusters_df = cluster_zone_profiles(
        make_df(spark, pulocationid=zones, pu_hour=hours)
    )
    assert sorted(Counter(collect_sorted(clusters_df, "cluster")).values()) == [
        1,
        1,
        1,
        20,
    ]
    assert collect_sorted(clusters_df, "centre_distance") == [0] * 23
    assert cluster_zone_profiles(
        make_df(spark, pulocationid=[1], pu_hour=[1])
    ).isEmpty()


def test_injected_anomalies_rank_highest_with_correct_attribution(spark, codes):
    def make_normal_trip(noise):
        miles, seconds, fare, surcharge = np.exp(noise) * (3, 900, 12, 1.2)
        amounts = {"fare_amount": fare, "total_amount": fare * surcharge}
        return trip(seconds=int(seconds), trip_distance=miles, **amounts)

    anomalies = {
        "duration": trip(seconds=9000),
        "fare": trip(fare_amount=60.0, total_amount=72.0),
        "total": trip(total_amount=140.0),
    }
    normal_trips = map(
        make_normal_trip, np.random.default_rng(3).normal(0, 0.1, (2000, 4))
    )
    raw_df = make_trips_df(
        spark, [*anomalies.values(), trip(total_amount=None), *normal_trips]
    )

    scores = trip_anomaly_scores(enrich_valid_trips(raw_df, codes)).collect()
    assert len(scores) == 2004 and all(
        math.isfinite(row.anomaly_score) for row in scores
    )
    top_ranked = sorted(scores, key=lambda row: -row.anomaly_score)[:3]
    assert [row.anomaly_rank for row in top_ranked] == [1, 2, 3]
    assert {row.trip_id: row.oddest_aspect for row in top_ranked} == dict(
        enumerate(anomalies, start=1)
    )


def test_models_handle_empty_training_data(spark, codes):
    december_trip = trip(
        datetime(2020, 12, 2), pulocationid=None, file_month=date(2020, 12, 1)
    )
    raw_df = make_trips_df(spark, [december_trip, {"file_month": date(2020, 1, 1)}])
    clean_df = enrich_valid_trips(raw_df, codes)

    assert collect_sorted(
        predict_trip_duration(clean_df), "expected_seconds"
    ) == pytest.approx([600])
    assert collect_sorted(impute_payment_type(raw_df, codes.payment), "p_card") == [
        0.5,
        0.5,
    ]
    assert forecast_zone_demand(clean_df).isEmpty()
    assert cluster_zone_profiles(clean_df).isEmpty()
