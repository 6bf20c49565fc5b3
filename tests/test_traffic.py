"""Check iterative and approximate queries against brute-force results on edge-case data."""

import bisect
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from curbline.operators import profiling
from curbline.operators.near_duplicates import near_duplicate_clusters
from curbline.queries import profiles, shared, traffic
from curbline.schemas import PICKUP, ROUTE, SOURCE_COLUMNS
from tests import brute_force
from tests.support import after_pickup, approx_values, trip, make_trips_df


@pytest.fixture(scope="module")
def trips(spark, awkward_dir):
    return shared.clean(spark, awkward_dir).toArrow().to_pandas()


def test_clipped_speed_bounds(spark, awkward_dir, trips):
    expected = trips.groupby("pu_hour").avg_velocity.apply(brute_force.sigma_clip)
    bounds = traffic.clipped_speed_bounds(spark, awkward_dir).collect()
    assert len(bounds) == len(expected)
    for hour, *stats in bounds:
        assert stats == pytest.approx(expected[hour], abs=1e-9)


def test_zone_flow_rank(spark, awkward_dir, trips):
    trips_with_route = trips.dropna(subset=list(ROUTE))
    edges = [
        (src, dst, n)
        for (src, dst), n in trips_with_route.groupby(list(ROUTE)).size().items()
    ]
    ranks = traffic.zone_flow_rank(spark, awkward_dir).collect()

    scores = {row.locationid: row.score for row in ranks}
    assert scores == pytest.approx(brute_force.page_rank(edges, 0.85), abs=1e-12)
    n_out = Counter(trips_with_route.pulocationid)
    n_in = Counter(trips_with_route.dolocationid)
    assert all(
        (r.n_out, r.n_in) == (n_out[r.locationid], n_in[r.locationid]) for r in ranks
    )


def test_zone_travel_times(spark, awkward_dir, trips):
    route_durations = (
        trips[trips.pulocationid != trips.dolocationid]
        .groupby(list(ROUTE))
        .trip_dur_second
    )
    edge_weights = route_durations.median()[route_durations.size() >= 3].to_dict()
    shortest_times = brute_force.shortest_paths(
        [(src, dst, seconds) for (src, dst), seconds in edge_weights.items()]
    )

    actual = traffic.zone_travel_times(spark, awkward_dir).collect()
    assert len(actual) == len(shortest_times) > len(edge_weights)
    assert {row[:2]: row[2:] for row in actual} == {
        p: (shortest_times[p], edge_weights.get(p)) for p in shortest_times
    }


def test_duration_percentiles_are_observed_values_within_rank_error(
    spark, awkward_dir, trips
):
    period_trips = pd.concat(
        [trips.assign(period=trips.pu_date.str[:7]), trips.assign(period="all")]
    )
    durations = (
        period_trips.groupby(["pulocationid", "period"])
        .trip_dur_second.apply(sorted)
        .to_dict()
    )

    estimates = traffic.approx_duration_percentiles(spark, awkward_dir).collect()
    assert len(estimates) == len(durations)
    for zone, period, n, *percentiles in estimates:
        values = durations[zone, period]
        assert n == len(values)
        for quantile, value in zip((0.5, 0.9, 0.99), percentiles):
            min_rank = values.index(value) + 1
            max_rank = bisect.bisect_right(values, value)
            assert (
                min_rank - (0.01 * n + 1) <= quantile * n <= max_rank + (0.01 * n + 1)
            )


def test_distinct_estimates_are_within_five_percent(spark, awkward_dir, tables):
    raw_pdf = tables.raw.toArrow().to_pandas()
    trips_by_period = {"all": raw_pdf} | {
        f"{month:%Y-%m}": rows for month, rows in raw_pdf.groupby("file_month")
    }

    estimates = profiles.approx_distinct_profile(spark, awkward_dir).collect()
    assert len(estimates) == len(trips_by_period) * len(SOURCE_COLUMNS)
    for period, column, n_values, estimate in estimates:
        assert n_values == trips_by_period[period][column].count()
        assert estimate == pytest.approx(
            trips_by_period[period][column].nunique(), rel=0.05
        )


def test_approximate_summary_stats_are_close_to_exact(tables):
    df = tables.raw.select("fare_amount", "passenger_count", "ehail_fee", PICKUP)
    exact_rows, approx_rows = (
        profiling.summary_stats(df, exact).orderBy("column_name").collect()
        for exact in (True, False)
    )
    for expected, actual in zip(exact_rows, approx_rows, strict=True):
        assert list(actual) == approx_values(expected, rel=0.02)


@pytest.mark.parametrize("tolerance", [0, 7, 60])
def test_near_duplicate_clusters_match_brute_force_on_dense_data(spark, tolerance):
    rng = np.random.default_rng(tolerance)
    points = rng.integers(0, [100 * (tolerance + 1), 8 * (tolerance + 1)], (600, 2))
    records = [
        trip(after_pickup(x), 900 + y - x, vendorid=None) for x, y in points.tolist()
    ]
    adjacency = np.abs(points[:, None] - points[None]).max(axis=2) <= tolerance
    labels = brute_force.components(
        (a + 1, b + 1) for a, b in np.argwhere(adjacency) if a != b
    )
    cluster_sizes = Counter(labels.values())

    actual = near_duplicate_clusters(make_trips_df(spark, records), tolerance).collect()
    assert sorted(actual) == sorted(
        (trip_id, label, cluster_sizes[label]) for trip_id, label in labels.items()
    )
