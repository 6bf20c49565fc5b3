"""Origin-destination analysis: borough flows, top routes and zone graph metrics."""

from pyspark.sql import DataFrame

from curbline.distributed import graphs, quantiles
from curbline.distributed.scratch import checkpoint
from curbline.functions import money
from curbline.functions.sql import inline_records, column_map, aliased_columns
from curbline.operators.decoding import add_zone_names
from curbline.schemas import ROUTE


def borough_flow_matrix(clean: DataFrame, zone_lookup: DataFrame) -> DataFrame:
    """Compute trip count, income, median minutes and share of origin trips per borough pair.

    A missing pickup or drop-off borough is labelled ``Unknown``.
    """
    borough_keys = ["pu_borough", "do_borough"]
    histogram = checkpoint(
        add_zone_names(clean, zone_lookup)
        .fillna("Unknown", borough_keys)
        .groupBy(*borough_keys, *aliased_columns(value="trip_dur_minute"))
        .agg(*aliased_columns(n="count(*)", cents=money.sum_cents("total_amount")))
    )
    metrics = aliased_columns(
        n_trips="sum(n)",
        income=money.cents_to_dollars("sum(cents)"),
        median_minutes=quantiles.interpolated_quantile(0.5),
    )
    flows = (
        quantiles.add_cumulative_counts(histogram, borough_keys)
        .groupBy(*borough_keys)
        .agg(*metrics)
    )
    return flows.withColumns(
        column_map(origin_share="n_trips / sum(n_trips) OVER (PARTITION BY pu_borough)")
    )


def aggregate_by_route(clean: DataFrame) -> DataFrame:
    """Compute ``n_trips`` and ``income`` per route, excluding trips where either zone is null."""
    metrics = aliased_columns(
        n_trips="count(*)", income=money.sum_dollars("total_amount")
    )
    return clean.dropna(subset=list(ROUTE)).groupBy(*ROUTE).agg(*metrics)


def top_routes_per_zone(clean: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each pickup zone's most frequent destinations, breaking ties by lowest zone id."""
    origin_window = "PARTITION BY pulocationid"
    ranked = aggregate_by_route(clean).selectExpr(
        "pulocationid",
        f"row_number() OVER ({origin_window} ORDER BY n_trips DESC, dolocationid) AS route_rank",
        "dolocationid",
        "n_trips",
        "income",
        f"n_trips / sum(n_trips) OVER ({origin_window}) AS origin_share",
    )
    return ranked.filter(f"route_rank <= {top_n:d}")


def zone_flow_rank(clean: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each zone's outbound and inbound trip counts and its PageRank ``score``.

    The score is the steady-state share of cabs in the zone, assuming each cab starts its next trip
    in its last drop-off zone or, with probability ``1 - damping``, relocates to a random zone.
    """
    edges = checkpoint(
        aggregate_by_route(clean).drop("income").toDF("source", "target", "weight")
    )
    endpoint_rows = inline_records(
        [
            {"node": "source", "n_out": "weight", "n_in": "0L"},
            {"node": "target", "n_out": "0L", "n_in": "weight"},
        ]
    )
    return (
        edges.selectExpr(endpoint_rows)
        .groupBy("node")
        .agg(*aliased_columns(n_out="sum(n_out)", n_in="sum(n_in)"))
        .join(graphs.page_rank(edges, damping), "node")
        .withColumnRenamed("node", "locationid")
    )


def zone_travel_times(clean: DataFrame, min_trips: int = 3) -> DataFrame:
    """Compute the shortest-path travel time between all pairs of connected zones.

    Requires ``trip_dur_second``. Each route with at least ``min_trips`` trips is an edge weighted
    by its median duration, which is also returned as ``direct_seconds``.
    """
    interzone_trips = clean.filter("pulocationid <> dolocationid")
    histogram = quantiles.histogram(interzone_trips, ROUTE, "trip_dur_second")
    edges = checkpoint(
        quantiles.quantiles(histogram, ROUTE, weight=0.5)
        .filter(f"n_values >= {min_trips:d}")
        .selectExpr("pulocationid AS source", "dolocationid AS target", "weight")
    )
    join_keys = ["from_zone", "to_zone"]
    shortest_times = graphs.shortest_paths(edges).toDF(*join_keys, "best_seconds")
    return shortest_times.join(
        edges.toDF(*join_keys, "direct_seconds"), join_keys, "left"
    )
