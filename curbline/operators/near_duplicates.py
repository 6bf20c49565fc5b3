"""Detect near duplicates: records of the same trip with slightly different timestamps.

To avoid a pairwise self-join, records are bucketed on a grid of pickup time ``x`` and drop-off time
``y``, with square cells small enough that all points in a cell match. Only neighbouring cells are
compared, and the connected components of the resulting cell graph are the clusters.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from curbline.distributed.components import connected_components
from curbline.distributed.lookups import join_lookup
from curbline.distributed.repeats import (
    find_duplicate_candidates_by_key_or_id,
    find_duplicate_candidates,
)
from curbline.distributed.scratch import checkpoint, spill
from curbline.functions import clock
from curbline.functions.sql import inline_records, column_map, aliased_columns
from curbline.operators.duplicates import RIDE_COLUMNS
from curbline.schemas import DROPOFF, PICKUP, ROUTE

TOLERANCE_SECONDS = 60

_BLOCKING_KEY = ("no_vendor", "vendorid", *ROUTE, "trip_distance")
_CELL_KEY = ("i", "j", *_BLOCKING_KEY)


def near_duplicate_clusters(
    raw: DataFrame, tolerance: int = TOLERANCE_SECONDS
) -> DataFrame:
    """Return the ``cluster_id`` and ``cluster_size`` of each near-duplicate record.

    Two records match if they share vendor, route and distance, and both their pickups and their
    drop-offs are at most ``tolerance`` seconds apart. A cluster is a connected component of
    matches, identified by its lowest ``trip_id``. Unmatched records are excluded.
    """
    cell_size = tolerance + 1
    cell_indices = column_map(
        i=clock.time_slot("x", cell_size), j=clock.time_slot("y", cell_size)
    )
    points = spill(
        _filter_candidates(_prepare_match_points(raw), tolerance).withColumns(
            cell_indices
        )
    )
    cells = checkpoint(_summarise_cells(points))
    components = connected_components(_build_cell_edges(cells, tolerance))
    labelled_cells = checkpoint(
        cells.join(components, "node", "left")
        .filter("component IS NOT NULL OR n > 1")
        .selectExpr(*_CELL_KEY, "n", "coalesce(component, node) AS cluster_id")
    )
    cluster_sizes = labelled_cells.groupBy("cluster_id").agg(
        *aliased_columns(cluster_size="sum(n)")
    )
    cell_clusters = join_lookup(labelled_cells.drop("n"), cluster_sizes, ["cluster_id"])
    return join_lookup(points, cell_clusters, _CELL_KEY).select(
        "trip_id", "cluster_id", "cluster_size"
    )


def suspected_repeats(raw: DataFrame, tolerance: int = TOLERANCE_SECONDS) -> DataFrame:
    """Return full rows for duplicate candidates, including records that share a ``trip_id``.

    The result includes every record that matches another on vendor, route and distance (null-safe)
    with pickups at most ``tolerance`` seconds apart. This covers all exact duplicates,
    charge-reversal pairs and near duplicates.
    """
    blocking_key = ("vendorid", *ROUTE, "trip_distance")
    bucket_key, adjacent_keys = _time_bucket_keys(
        blocking_key, clock.to_seconds(PICKUP), tolerance
    )
    return find_duplicate_candidates_by_key_or_id(
        raw, "trip_id", bucket_key, adjacent_keys
    )


def _prepare_match_points(raw: DataFrame) -> DataFrame:
    """Project matchable records to points, dropping or filling null keys to allow equi-joins."""
    return raw.dropna(subset=list(RIDE_COLUMNS)).selectExpr(
        "trip_id",
        "vendorid IS NULL AS no_vendor",
        "coalesce(vendorid, 0) AS vendorid",
        *ROUTE,
        "trip_distance",
        f"{clock.to_seconds(PICKUP)} AS x",
        f"{clock.to_seconds(DROPOFF)} AS y",
    )


def _filter_candidates(points: DataFrame, tolerance: int) -> DataFrame:
    """Prune points whose blocking key is unique in their time bucket, which removes most rows."""
    return find_duplicate_candidates(
        points, *_time_bucket_keys(_BLOCKING_KEY, "x", tolerance)
    )


def _time_bucket_keys(
    key_columns: Sequence[str], seconds: str, tolerance: int
) -> tuple[str, list[str]]:
    """Build expressions that hash the key columns with a record's own and adjacent time buckets.

    Buckets are much wider than ``tolerance``. An adjacent bucket's key is null unless the record
    is within ``tolerance`` seconds of that bucket.
    """
    bucket, lower_bucket, upper_bucket = (
        clock.time_slot(f"{seconds} + {offset:d}", 20 * (tolerance + 1))
        for offset in (0, -tolerance, tolerance)
    )
    key_sql = ", ".join(key_columns)
    adjacent_keys = [
        f"if({b} = {bucket}, NULL, xxhash64({key_sql}, {b}))"
        for b in (lower_bucket, upper_bucket)
    ]
    return f"xxhash64({key_sql}, {bucket})", adjacent_keys


def _summarise_cells(points: DataFrame) -> DataFrame:
    """Compute each cell's lowest id (``node``), row count and drop-off range per pickup second.

    The length of ``spans`` is bounded by the cell width, regardless of the number of records.
    """
    return (
        points.groupBy(*_CELL_KEY, "x")
        .agg(
            *aliased_columns(
                first_id="min(trip_id)", n="count(*)", low="min(y)", high="max(y)"
            )
        )
        .groupBy(*_CELL_KEY)
        .agg(
            *aliased_columns(
                node="min(first_id)",
                n="sum(n)",
                spans="collect_list(struct(x, low, high))",
            )
        )
    )


def _build_cell_edges(cells: DataFrame, tolerance: int) -> DataFrame:
    """Build an edge for each pair of neighbouring cells that contain matching points."""
    # Edges are undirected, so checking four of the eight neighbours covers every pair.
    neighbours = inline_records(
        {"i": f"i + {di}", "j": f"j + {dj}"}
        for di, dj in ((0, 1), (1, -1), (1, 0), (1, 1))
    )
    probes = cells.selectExpr(
        *_BLOCKING_KEY, "node AS source", "spans AS own_spans", neighbours
    )
    gap = "greatest(abs(a.x - b.x), a.low - b.high, b.low - a.high)"
    locality_key = f"shiftleft(bigint(hash({', '.join(_BLOCKING_KEY)})), 31) + i"
    return (
        probes.join(cells, list(_CELL_KEY))
        .filter(f"exists(own_spans, a -> exists(spans, b -> {gap} <= {tolerance:d}))")
        .selectExpr("source", "node AS target", f"{locality_key} AS place")
    )
