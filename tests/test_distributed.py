"""Tests for the skew-safe distributed primitives against brute-force implementations."""

import itertools
import time
from collections import Counter, defaultdict
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from curbline.distributed import clustering, graphs, lookups, quantiles
from curbline.distributed.clipping import sigma_clip
from curbline.distributed.components import connected_components
from curbline.distributed.concurrency import map_concurrently
from curbline.distributed.lookups import (
    broadcast_if_small,
    materialize_lookup,
    join_lookup,
)
from curbline.distributed.running import rank_within_groups
from curbline.distributed.sampling import sample_at_most, sample_per_group
from curbline.distributed.scratch import new_scratch_path, get_scratch_dir
from tests import brute_force
from tests.support import (
    assert_same_rows,
    collect_sorted,
    final_plan,
    make_df,
    collect_dict,
)


@pytest.fixture
def rng():
    return np.random.default_rng(7)


def test_quantiles_and_moments_match_numpy(spark, rng):
    groups = {
        "hot": np.r_[np.full(3000, 2.5), rng.normal(0, 50, 2000).round(2)],
        "wide": rng.choice([-1, 1], 500) * np.exp(rng.uniform(-30, 30, 500)),
        "offset": 1e9 + rng.integers(0, 5, 101),
        "constant": np.full(7, 0.1),
        None: np.array([-0.0, 0.0, 1.0, 4.0]),
    }
    keys = [key for key, values in groups.items() for _ in values]
    df = make_df(
        spark, key=[*keys, "hot"], x=[*np.concatenate(list(groups.values())), None]
    )

    summaries = quantiles.describe(
        quantiles.histogram(df, ["key"], "x"), ["key"]
    ).collect()
    assert len(summaries) == len(groups)
    for key, *stats in summaries:
        x = groups[key]
        expected = [
            len(x),
            x.mean(),
            x.std(ddof=1),
            *np.quantile(x, [0, 0.25, 0.5, 0.75, 1]),
        ]
        assert stats == pytest.approx(expected, rel=1e-9, abs=1e-12)


def test_ranks_are_contiguous_across_partitions_of_a_skewed_group(spark, rng):
    keys = [(None, "rare", *["hot"] * 8)[n] for n in rng.integers(0, 10, 3000)]
    ids = rng.integers(-(2**62), 2**62, 3000).tolist()
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")

    ranked_df = rank_within_groups(
        make_df(session, key=keys, id=ids), ["key"], ["id"], "place"
    )
    counters = defaultdict(lambda: itertools.count(1))
    expected = {row_id: next(counters[key]) for row_id, key in sorted(zip(ids, keys))}
    assert collect_dict(ranked_df, "id", "place") == expected


@pytest.mark.parametrize("places", ["along the chain", "useless"])
def test_connected_components_merge_across_partitions(spark, rng, places):
    chain = rng.permutation(400).tolist()
    edges = [
        *zip(chain, chain[1:]),
        *((1000, n) for n in range(900, 1100)),
        (-5, -6),
        (-6, -5),
    ]
    source, target = zip(*edges)
    locality_keys = (
        range(len(edges)) if places == "along the chain" else [0] * len(edges)
    )

    components_df = connected_components(
        make_df(spark, source=source, target=target, place=locality_keys), 150
    )
    assert collect_dict(components_df, "node", "component") == brute_force.components(
        edges
    )


def test_connected_components_handles_empty_input(spark):
    edges_df = make_df(spark, source=[1], target=[2], place=[0]).filter("source > 1")
    assert connected_components(edges_df).collect() == []


def test_graph_algorithms_handle_hubs_cycles_dangling_nodes_and_multi_hop_paths(
    spark, rng
):
    edges = [
        (1, 2, 5),
        (2, 3, 1),
        (1, 3, 9),
        (3, 1, 2),
        (3, 4, 1),
        (2, 2, 3),
        (8, 9, 1),
    ]
    edges += [(n, n + 1, 1) for n in range(10, 18)] + [
        (n, 10, 50) for n in range(11, 60)
    ]
    edges += [(10, n, int(rng.integers(20, 99))) for n in range(12, 200)]
    source, target, weight = zip(*edges)
    edges_df = make_df(
        spark, source=np.int32(source), target=np.int32(target), weight=weight
    )

    paths = graphs.shortest_paths(edges_df).collect()
    assert {(a, b): length for a, b, length in paths} == brute_force.shortest_paths(
        edges
    )
    scores = collect_dict(graphs.page_rank(edges_df, tolerance=1e-7), "node", "score")
    assert scores == pytest.approx(brute_force.page_rank(edges, 0.85), abs=1e-6)
    assert graphs.page_rank(edges_df.limit(0)).isEmpty()
    assert graphs.shortest_paths(edges_df.limit(0)).isEmpty()


def test_page_rank_stops_on_convergence(spark, monkeypatch):
    checkpoint_spy = Mock(wraps=graphs.measured_checkpoint)
    monkeypatch.setattr(graphs, "measured_checkpoint", checkpoint_spy)
    cycle_df = make_df(spark, source=[0, 1, 2, 3], target=[1, 2, 3, 0], weight=[1] * 4)
    assert collect_sorted(graphs.page_rank(cycle_df), "score") == pytest.approx(
        [0.25] * 4
    )
    assert checkpoint_spy.call_count == 3


@pytest.mark.parametrize("second_seed", [-50.0, 180.0])
def test_k_means_reinitializes_empty_clusters(spark, monkeypatch, second_seed):
    monkeypatch.setattr(
        clustering, "_seeds", lambda *_: [[[0.0], [second_seed], [-90.0]]]
    )
    points_df = make_df(spark, id=range(5), x=[[0.0], [2.0], [40.0], [42.0], [100.0]])
    clustered_df = clustering.k_means(points_df, "x", n_clusters=3, n_starts=1)
    assert collect_dict(clustered_df, "id", "centre_distance") == {
        0: 1,
        1: 1,
        2: 1,
        3: 1,
        4: 0,
    }


@pytest.mark.parametrize("resolution", [2, 65_536])
def test_sigma_clipping_is_exact_at_any_resolution(spark, rng, resolution):
    groups = [
        np.r_[rng.normal(12, 3, 2000).round(1), [90, 900, 1e7]],
        np.full(5, 0.1),
        np.r_[np.full(9, 1.0), 11.0],
        np.r_[np.full(10, 1.0), 11.0],
    ]
    keys = np.repeat(range(len(groups)), [len(group) for group in groups])
    histogram_df = quantiles.histogram(
        make_df(spark, key=keys, x=np.concatenate(groups)), ["key"], "x"
    )

    clipped_rows = sigma_clip(histogram_df, "key", resolution=resolution).collect()
    assert len(clipped_rows) == len(groups)
    for key, *stats in clipped_rows:
        assert stats == pytest.approx(brute_force.sigma_clip(groups[key]), abs=1e-9)


def test_keyed_sample_has_exact_size_and_is_independent_of_partitioning(spark):
    df = spark.range(20_000)
    sampled_ids = collect_sorted(sample_at_most(df, 100, seed=1, key="id"), "id")
    assert len(set(sampled_ids)) == 100
    assert (
        collect_sorted(sample_at_most(df.repartition(5), 100, seed=1, key="id"), "id")
        == sampled_ids
    )
    assert (
        collect_sorted(sample_at_most(df, 100, seed=2, key="id"), "id") != sampled_ids
    )
    assert len(set(collect_sorted(sample_at_most(df, 100), "id"))) == 100


def test_stratified_sample_weights_sum_to_group_sizes(spark):
    df = spark.range(5003).selectExpr("id", "if(id < 3, NULL, 'hot') AS kind")
    sample_df = sample_per_group(df, "kind", 50, key="id").select("kind", "weight")
    assert Counter(map(tuple, sample_df.collect())) == {
        ("hot", 100.0): 50,
        (None, 1.0): 3,
    }


def test_lookups_are_broadcast_only_within_size_limits(spark, monkeypatch):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    facts_df = session.range(1000)
    lookup_df = session.range(100)

    for right_df in (broadcast_if_small(lookup_df), materialize_lookup(lookup_df)):
        assert "BroadcastHashJoin" in final_plan(facts_df.join(right_df, "id"))
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", 10)
    monkeypatch.setattr(lookups, "MAX_BROADCAST_VALUES", 99)
    for right_df in (broadcast_if_small(lookup_df), materialize_lookup(lookup_df)):
        assert "Broadcast" not in final_plan(facts_df.join(right_df, "id"))
        assert facts_df.join(right_df, "id").count() == 100


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_join_avoids_skew_when_lookup_is_too_large_to_broadcast(
    spark, monkeypatch, how
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    key_expr = "CASE id % 3 WHEN 0 THEN 6 WHEN 1 THEN NULL ELSE id END AS key"
    facts_df = session.range(0, 90_000, numPartitions=16).selectExpr(key_expr, "id")
    lookup_df = session.range(0, 90_000, 2).selectExpr(
        "int(id) AS key", "-id AS answer"
    )

    monkeypatch.setattr(lookups, "MAX_BROADCAST_VALUES", 10)
    joined_df = join_lookup(facts_df, lookup_df, ["key"], how)
    assert_same_rows(joined_df, facts_df.join(lookup_df, "key", how))
    assert (
        max(collect_sorted(joined_df.groupBy(spark_partition_id()).count(), "count"))
        < 30_000
    )


def test_scratch_dir_falls_back_to_temp_dir_in_local_mode(monkeypatch, tmp_path):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    session = Mock()
    session.sparkContext.master = "local[2]"
    session.sparkContext.getCheckpointDir.return_value = (
        session.conf.get.return_value
    ) = None

    scratch_dir = get_scratch_dir(session)
    assert Path(scratch_dir).parent == tmp_path
    session.sparkContext.setCheckpointDir.assert_called_once_with(scratch_dir)


def test_map_concurrently_preserves_order_and_local_properties(spark):
    def run_job(index):
        time.sleep(0.05 * (3 - index))
        return index, spark.sparkContext.getLocalProperty("team")

    spark.sparkContext.setLocalProperty("team", "reports")
    assert map_concurrently(spark, run_job, range(3)) == [
        (n, "reports") for n in range(3)
    ]


def test_scratch_path_requires_shared_checkpoint_dir_on_a_cluster():
    session = Mock()
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None

    session.conf.get.return_value = "hdfs:///shared/"
    assert new_scratch_path(session, "clean").startswith("hdfs:///shared/clean-")
    session.conf.get.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(session, "clean")
