"""Check that tasks writing a partitioned table do not buffer their rows for sorting."""

import pyarrow.parquet as pq
import pytest

from curbline.distributed.concurrency import map_concurrently
from curbline.functions.sql import column_map
from curbline.operators.cleaning import clean_trips
from curbline.plans.monthly_load import MonthlyLoad
from curbline.plans.revisions import read_current_trips, stage_trips
from curbline.schemas import PICKUP
from curbline.sources import parquet
from tests.support import (
    assert_same_rows,
    measure_peak_write_memory,
    make_year_of_trips,
)


def test_monthly_load_memory_is_independent_of_row_count(spark, codes, tmp_path):
    def measure_peak(n_trips):
        load = MonthlyLoad(
            make_year_of_trips(spark, n_trips, 2), codes, f"{tmp_path}/{n_trips}"
        )
        peak_memory = measure_peak_write_memory(spark, load.run)
        assert load.read().count() == n_trips
        return peak_memory

    assert measure_peak(30_000) == measure_peak(100)


def test_revision_staging_memory_is_independent_of_row_count(spark, tmp_path):
    def measure_peak(n_trips):
        args = make_year_of_trips(spark, n_trips), f"{tmp_path}/{n_trips}", 10_000
        peak_memory = measure_peak_write_memory(spark, lambda: stage_trips(*args))
        assert read_current_trips(stage_trips(*args)).count() == n_trips
        return peak_memory

    assert measure_peak(30_000) == measure_peak(100)


def test_clean_table_write_memory_is_independent_of_row_count(spark, codes, tmp_path):
    def measure_peak(n_trips):
        clean_df = clean_trips(make_year_of_trips(spark, n_trips), codes)
        path = f"{tmp_path}/{n_trips}"
        partition_cols = ["pu_year", "pu_month"]
        peak_memory = measure_peak_write_memory(
            spark, lambda: parquet.write_clean(clean_df, path, partition_cols)
        )
        assert spark.read.parquet(path).count() == n_trips
        return peak_memory

    assert measure_peak(30_000) == measure_peak(100)


@pytest.mark.parametrize("job", ["clean table", "monthly load", "staging"])
def test_outlier_partition_values_do_not_trigger_full_sort(spark, codes, tmp_path, job):
    def write(raw_df, path):
        if job == "staging":
            stage_trips(raw_df, path)
        elif job == "monthly load":
            MonthlyLoad(raw_df, codes, path).run()
        else:
            parquet.write_clean(
                clean_trips(raw_df, codes), path, ["pu_year", "pu_month"]
            )

    def measure_peak(n_trips):
        offset_expr = f"if(trip_id < {parquet.MAX_OPEN_FILES}, trip_id, 0)"
        path = f"{tmp_path}/{n_trips}"
        overrides = {PICKUP: f"{PICKUP} - make_ym_interval({offset_expr})"}
        overrides["trip_id"] = f"trip_id + {offset_expr} * {2**30}"
        raw_df = make_year_of_trips(spark, n_trips).withColumns(column_map(**overrides))
        peak_memory = measure_peak_write_memory(spark, lambda: write(raw_df, path))
        files = tmp_path.glob(f"{n_trips}/**/part-*.parquet")
        assert sum(pq.read_metadata(file).num_rows for file in files) == n_trips
        return peak_memory

    assert measure_peak(30_000) == measure_peak(100)


def test_shuffles_only_small_partitions_when_open_file_limit_is_exceeded(spark):
    n_partitions = parquet.MAX_OPEN_FILES + 5
    df = spark.range(n_partitions * 10, numPartitions=2)
    sorted_df = df.selectExpr("id", "id DIV 10 AS part")
    assert parquet.repartition_for_write(sorted_df, ["part"]) is sorted_df

    skewed_df = df.selectExpr(
        "id", f"if(id % 2 = 0, NULL, id % {n_partitions}) AS part"
    )
    repartitioned_df = parquet.repartition_for_write(skewed_df, ["part"])
    assert_same_rows(repartitioned_df, skewed_df)
    unshuffled_keys = {
        row.part
        for row in repartitioned_df.filter("spark_partition_id() < 2").collect()
    }
    assert (
        None in unshuffled_keys and len(unshuffled_keys) == parquet.MAX_OPEN_FILES - 1
    )


def test_preserves_all_rows_when_partitions_exceed_open_file_limit(spark, tmp_path):
    n_partitions = parquet.MAX_OPEN_FILES + 5
    df = spark.range(500, numPartitions=1).selectExpr(
        "id", f"nullif(id % {n_partitions}, 0) AS part"
    )
    assert_same_rows(parquet.publish(df, f"{tmp_path}/table", ["part"]), df)
    assert len([*tmp_path.glob("table/*/*.parquet")]) == n_partitions


@pytest.mark.parametrize("own_limit", [None, "0", "5"])
def test_writes_restore_session_config(spark, tmp_path, own_limit):
    session = spark.newSession()
    if own_limit:
        session.conf.set(parquet.OPEN_FILES_SETTING, own_limit)
    source_df = session.range(90, numPartitions=1).selectExpr("id", "id % 3 AS part")

    def write(name, df=source_df):
        return parquet.publish(df, f"{tmp_path}/{name}", ["part"]).count()

    assert map_concurrently(session, write, range(6), max_jobs=3) == [90] * 6
    with pytest.raises(Exception, match="stopped on purpose"):
        write(
            "failing",
            source_df.filter("assert_true(id < 50, 'stopped on purpose') IS NULL"),
        )
    assert session.conf.get(parquet.OPEN_FILES_SETTING, None) == own_limit
