"""Simulate executor loss by removing shuffle output from running jobs."""

from concurrent.futures import ThreadPoolExecutor, wait

import pytest

from tests.support import assert_same_rows

_MAX_ATTEMPTS = 5


def assert_recovers_from_executor_loss(spark, query, data_dir):
    """Assert that the query returns the same rows when Spark has to retry some of its stages."""
    expected = query(spark, data_dir).toArrow()
    for _ in range(_MAX_ATTEMPTS):
        actual, n_retried_stages = _run_with_shuffle_loss(spark, query, data_dir)
        assert_same_rows(actual, expected)
        if n_retried_stages:
            return
    pytest.skip("every stage finished before its input could be taken away")


def _run_with_shuffle_loss(spark, query, data_dir):
    """Run a query with simulated shuffle loss and return its rows and the number of retried stages.

    All shuffle output is removed once per stage, when some tasks have finished and others are still
    pending. The result therefore combines original and recomputed shuffle output.
    """
    sc = spark.sparkContext
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 5 * sc.defaultParallelism)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    status_tracker = sc.statusTracker()
    spark_env = sc._jsc.sc().env()

    faulted_stage_ids = set()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(lambda: query(session, data_dir).toArrow())
        while wait([future], timeout=0.002).not_done:
            candidate_stage_ids = (
                set(status_tracker.getActiveStageIds()) - faulted_stage_ids
            )
            for stage in filter(
                None, map(status_tracker.getStageInfo, candidate_stage_ids)
            ):
                if 0 < stage.numCompletedTasks < stage.numTasks - stage.numActiveTasks:
                    spark_env.mapOutputTracker().removeOutputsOnExecutor(
                        spark_env.executorId()
                    )
                    faulted_stage_ids.add(stage.stageId)
    stages = filter(None, map(status_tracker.getStageInfo, faulted_stage_ids))
    return future.result(), sum(stage.currentAttemptId > 0 for stage in stages)
