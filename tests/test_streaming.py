"""Streaming results match the batch SQL under out-of-order data, restarts and replayed batches."""

import shutil
from datetime import date
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from curbline.distributed.concurrency import map_concurrently
from curbline.operators import spells, trends
from curbline.operators.cleaning import enrich_valid_trips
from curbline.queries import streams
from curbline.queries.catalog import load_reference_sql
from curbline.schemas import PICKUP
from curbline.sources.codes import CodeLists
from curbline.sources.keyed_table import KeyedTable
from curbline.sources.tables import Tables
from curbline.streaming import ingest, reports
from tests.support import (
    BASE_PICKUP_TIME,
    assert_same_rows,
    collect_sorted,
    after_pickup,
    run_sql,
    trip,
    make_trips_df,
    make_trip_table,
)

N_DELIVERIES = 3
SECONDS_PER_DAY = 86_400


def delete_last_commit(table_dir):
    """Delete the last checkpoint commit to simulate a crash after the batch was written."""
    (commits_dir,) = Path(table_dir).rglob("_checkpoint/commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.fixture
def deliver(spark, awkward_dir, tmp_path):
    """Stream a table in shuffled batches, restarting the job for each; return the output path."""

    def run(table_name, start_query):
        source_table = pq.read_table(f"{awkward_dir}/{table_name}.parquet")
        shuffled_indices = np.random.default_rng(5).permutation(source_table.num_rows)
        input_dir = tmp_path / f"{table_name}.parquet"
        table_dir = str(tmp_path / "table")
        input_dir.mkdir()
        for batch_index, indices in enumerate(
            np.array_split(shuffled_indices, N_DELIVERIES)
        ):
            pq.write_table(
                source_table.take(indices),
                input_dir / f"delivery-{batch_index}.parquet",
            )
            start_query(
                Tables(spark, tmp_path).stream(table_name), table_dir
            ).awaitTermination()
            if batch_index == 1:
                delete_last_commit(table_dir)
        return table_dir

    return run


@pytest.fixture
def arrive(spark, tmp_path):
    """Write a file of trips to the input directory and return a stream over that directory."""
    input_dir = tmp_path / "raw_trips.parquet"

    def append_trips(*records):
        input_dir.mkdir(exist_ok=True)
        n_files = len(list(input_dir.iterdir()))
        pq.write_table(
            make_trip_table(records, first_id=100 * n_files),
            input_dir / f"{n_files}.parquet",
        )
        return Tables(spark, tmp_path).stream("raw_trips")

    return append_trips


@pytest.mark.parametrize(
    "name",
    ["stream_income_report", "stream_zone_demand_windows", "stream_zone_busy_spells"],
)
def test_streaming_reports_match_batch_sql(spark, tables, awkward_dir, deliver, name):
    def start_query(raw_df, table_dir):
        return getattr(reports, name)(
            enrich_valid_trips(raw_df, tables.codes), table_dir
        )

    table = KeyedTable(spark, deliver("raw_trips", start_query))
    assert table.version == N_DELIVERIES
    assert_same_rows(
        table.read(), run_sql(awkward_dir, load_reference_sql(getattr(streams, name)))
    )


def test_quality_counts_match_batch_sql(spark, tables, awkward_dir, deliver):
    def start_query(raw_df, table_dir):
        return reports.stream_quality_counts(raw_df, tables.codes, table_dir)

    expected = run_sql(awkward_dir, load_reference_sql(streams.stream_quality_counts))
    assert_same_rows(
        KeyedTable(spark, deliver("raw_trips", start_query)).read(), expected
    )


def test_running_stream_processes_new_files_and_is_stateless(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2000")
    input_dir = tmp_path / "raw_trips.parquet"
    table_dir = str(tmp_path / "table")
    input_dir.mkdir()
    raw_df = Tables(session, tmp_path).stream("raw_trips")
    codes = CodeLists.standard(session)

    query = reports.stream_quality_counts(
        raw_df, codes, table_dir, every="100 milliseconds"
    )
    try:
        for n_files in (1, 2):
            pq.write_table(make_trip_table([trip()], n_files), tmp_path / "upload")
            (tmp_path / "upload").rename(input_dir / f"{n_files}.parquet")
            # The first call may return based on a directory listing taken before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
            assert collect_sorted(KeyedTable(spark, table_dir).read(), "n_rows") == [
                n_files
            ]
        assert not query.lastProgress.stateOperators
    finally:
        query.stop()
    assert session.conf.get("spark.sql.shuffle.partitions") == "2000"


def test_upsert_between_runs_does_not_lose_batches(spark, codes, arrive, tmp_path):
    table_dir = str(tmp_path / "table")
    reports.stream_quality_counts(arrive(trip()), codes, table_dir).awaitTermination()
    table = KeyedTable(spark, table_dir)
    table.upsert(
        table.read().selectExpr("file_month", "vendorid", "outcome", "100 AS n_rows")
    )
    table.compact()
    delete_last_commit(table_dir)
    reports.stream_quality_counts(
        arrive(trip(), trip()), codes, table_dir
    ).awaitTermination()
    assert collect_sorted(table.read(), "n_rows") == [102]


def test_rejects_mismatched_checkpoint(spark, codes, arrive, tmp_path):
    table_dir = tmp_path / "table"
    reports.stream_quality_counts(
        arrive(trip()), codes, str(table_dir)
    ).awaitTermination()
    shutil.copytree(
        table_dir, tmp_path / "copy", ignore=shutil.ignore_patterns("_checkpoint")
    )
    with pytest.raises(RuntimeError, match="another checkpoint"):
        reports.stream_quality_counts(arrive(trip()), codes, str(tmp_path / "copy"))


def test_concurrent_streams_read_partitioned_source(spark, tables, tmp_path):
    unpartitioned_dir = tmp_path / "plain"
    partitioned_dir = tmp_path / "partitioned"
    late_trip = trip(after_pickup(60), file_month=date(2020, 7, 1))
    raw_df = make_trips_df(spark, [trip(), late_trip, trip(vendorid=4)])
    raw_df.write.parquet(f"{unpartitioned_dir}/raw_trips.parquet")
    raw_df.write.parquet(
        f"{partitioned_dir}/raw_trips.parquet", partitionBy=["file_month", "vendorid"]
    )
    for name in ("vendor_codes", "payment_codes", "trip_codes"):
        shutil.copy(tables.path(name), unpartitioned_dir)
        shutil.copy(tables.path(name), partitioned_dir)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "200")
    original_conf = session.conf.getAll

    def assert_results_match(name):
        query = getattr(streams, f"stream_{name}")
        expected = query(session, str(unpartitioned_dir)).toArrow()
        assert expected.num_rows > 0
        assert_same_rows(query(session, str(partitioned_dir)), expected)

    query_names = (
        "clean_trips dedupe_trips quality_counts income_report zone_demand_windows"
    )
    map_concurrently(
        session, assert_results_match, [*query_names.split(), "zone_busy_spells"]
    )
    assert session.conf.getAll == original_conf


@pytest.mark.parametrize("name", ["dedupe", "zone_demand_windows", "zone_busy_spells"])
def test_batch_reads_only_affected_day_partitions(spark, codes, arrive, tmp_path, name):
    table_dir = tmp_path / "table"

    def run_batch(*pickup_offsets):
        raw_df = arrive(*(trip(after_pickup(s)) for s in pickup_offsets))
        if name == "dedupe":
            return ingest.stream_dedupe_trips(raw_df, str(table_dir)).awaitTermination()
        start_query = getattr(reports, f"stream_{name}")
        return start_query(
            enrich_valid_trips(raw_df, codes), str(table_dir)
        ).awaitTermination()

    run_batch(0, 10 * SECONDS_PER_DAY)
    run_batch(20 * SECONDS_PER_DAY, 10 * SECONDS_PER_DAY + 5)
    first_partition = f"_part={(BASE_PICKUP_TIME.date() - date(1970, 1, 1)).days}"
    other_files = {
        f: f.read_bytes()
        for f in table_dir.rglob("*.parquet")
        if f.parent.name != first_partition
    }
    # These files are corrupted on purpose, so that the batch fails if it reads any of them.
    for file in other_files:
        file.write_bytes(b"unreadable")
    run_batch(0, 300, 30 * SECONDS_PER_DAY)
    for file, content in other_files.items():
        file.write_bytes(content)

    assert len(other_files) >= 3
    if name == "dedupe":
        deduplicated_ids = collect_sorted(
            ingest.read_distinct_trips(spark, str(table_dir)), "trip_id"
        )
        assert deduplicated_ids == [0, 1, 100, 101, 201, 202]
    else:
        batch_operator = getattr(spells if name == "zone_busy_spells" else trends, name)
        all_trips_df = enrich_valid_trips(Tables(spark, tmp_path).raw, codes)
        assert_same_rows(
            KeyedTable(spark, str(table_dir)).read(), batch_operator(all_trips_df)
        )


def test_pickups_on_any_day_merge_into_multi_day_session(
    spark, codes, arrive, tmp_path
):
    table_dir = str(tmp_path / "table")
    end_offset = 3 * SECONDS_PER_DAY
    for pickup_offsets in (
        range(0, end_offset, 600),
        [SECONDS_PER_DAY + 1],
        [end_offset],
    ):
        raw_df = arrive(*(trip(after_pickup(s)) for s in pickup_offsets))
        reports.stream_zone_busy_spells(
            enrich_valid_trips(raw_df, codes), table_dir
        ).awaitTermination()
    assert KeyedTable(spark, table_dir).read().collect() == [
        (10, after_pickup(0), after_pickup(end_offset), 434)
    ]


def test_deduplication_emits_each_record_once_with_a_source_id(
    spark, tables, awkward_dir, deliver
):
    incremental_df = ingest.read_distinct_trips(
        spark, deliver("raw_trips", ingest.stream_dedupe_trips)
    )
    raw_df = tables.raw.drop("file_month")
    for deduplicated_df in (
        incremental_df.select(raw_df.columns),
        streams.stream_dedupe_trips(spark, awkward_dir),
    ):
        assert_same_rows(
            deduplicated_df.drop("trip_id"), raw_df.drop("trip_id").distinct()
        )
        assert deduplicated_df.exceptAll(raw_df).isEmpty()


def test_late_pickup_merges_two_sessions(spark, codes):
    def make_pickups_df(*pickup_offsets):
        return enrich_valid_trips(
            make_trips_df(spark, [trip(after_pickup(s)) for s in pickup_offsets]), codes
        )

    sessions_df = spells.zone_busy_spells(make_pickups_df(0, 1200, 1801))
    assert sessions_df.count() == 3
    assert sorted(
        spells.compute_session_changes(
            sessions_df, spells.build_partial_sessions(make_pickups_df(600))
        ).collect()
    ) == [
        (10, after_pickup(0), after_pickup(0), 0),
        (10, after_pickup(0), after_pickup(1200), 3),
        (10, after_pickup(1200), after_pickup(1200), 0),
    ]


def test_each_csv_file_is_staged_once(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    table_dir = str(tmp_path / "staged")
    landing_dir.mkdir()

    def stage_new_files():
        landing_stream = ingest.watch_landing_folder(
            spark, str(landing_dir), "*2020*.csv"
        )
        ingest.stream_csv_staging(landing_stream, table_dir).awaitTermination()
        return sorted(ingest.summarise_staged_files(spark, table_dir).collect())

    # The files and their malformed rows are synthetic test data.
    assert stage_new_files() == []
    (landing_dir / "a_2020.csv").write_text(
        f"total_amount,{PICKUP}\n-1.5,{BASE_PICKUP_TIME}\n\n2,never\n"
    )
    (landing_dir / "b_2020.csv.tmp").write_text("total_amount\n9\n")
    first_summary = ("a_2020.csv", 2, 1, BASE_PICKUP_TIME, BASE_PICKUP_TIME, 3.5)
    assert stage_new_files() == [first_summary]

    delete_last_commit(table_dir)
    (landing_dir / "b_2020.csv").write_text("VendorID,Total_Amount\n1,4\n1,4\n")
    (landing_dir / "c_2020.csv").write_text("total_amount\n")
    assert stage_new_files() == [first_summary, ("b_2020.csv", 2, 2, None, None, 8.0)]
