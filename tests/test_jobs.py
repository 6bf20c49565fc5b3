"""Tests for batch job outputs, failure recovery and reruns."""

from datetime import date, datetime
from pathlib import Path
from unittest.mock import Mock

import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from curbline.distributed.scratch import checkpoint
from curbline.operators import audits, panels, zones
from curbline.operators.cleaning import clean_trips
from curbline.plans import backfill
from curbline.plans.cleaning import quarantine_rejected_trips, run_cleaning_job
from curbline.plans.dashboard import refresh_dashboard
from curbline.plans.monthly_load import MonthlyLoad, describe_partitions
from curbline.plans.revisions import read_current_trips, merge_revisions, stage_trips
from curbline.plans.staging import run_feature_job
from curbline.schemas import PICKUP
from curbline.settings import Selection
from curbline.sources.keyed_table import KeyedTable
from curbline.sources.parquet import publish, stage_parquet, write_clean
from curbline.sources.storage import Folder
from tests.support import (
    assert_same_rows,
    collect_sorted,
    final_plan,
    make_df,
    collect_dict,
    make_revision,
    make_revisions_df,
    ring,
    make_shapes_df,
    trip,
    make_trips_df,
)

JUNE, JULY = date(2020, 6, 1), date(2020, 7, 1)


def inject_failure(df, condition):
    """Return a DataFrame that raises when total_amount is evaluated for a row matching the condition."""
    failure_expr = f"if({condition}, raise_error('stopped on purpose'), total_amount)"
    return checkpoint(df).withColumn("total_amount", expr(failure_expr))


def list_parquet_files(directory):
    return set(directory.rglob("*.parquet"))


def test_failed_report_preserves_existing_clean_table(
    spark, tables, tmp_path, monkeypatch
):
    lines_df = tables.read("trip_csv_lines")
    output_dirs = (f"{tmp_path}/staged", f"{tmp_path}/clean")
    publish(spark.range(1), output_dirs[1])
    monkeypatch.setattr(audits, "preview_suspects", Mock(side_effect=InterruptedError))
    with pytest.raises(InterruptedError):
        run_cleaning_job(lines_df, tables.codes, "*2019*.csv", 2019, *output_dirs)
    assert spark.read.parquet(output_dirs[1]).collect() == [(0,)]


def test_feature_job_logs_input_schema(tables, caplog):
    with caplog.at_level("INFO", logger="curbline"):
        run_feature_job(tables.read("trip_csv_lines"), "*2020*.csv", 2020)
    assert f"{PICKUP}: timestamp_ntz" in caplog.text


def test_publish_replaces_all_partitions_even_in_dynamic_overwrite_mode(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    first_df = make_df(session, part=[1], value=[1])
    for df in (first_df.limit(0), first_df):
        publish(df, f"{tmp_path}/table", ["part"])
    second_df = publish(
        make_df(session, part=[2], value=[2]), f"{tmp_path}/table", ["part"]
    )
    assert second_df.collect() == [(2, 2)]


@pytest.mark.parametrize(
    ("target", "file"),
    [
        ("[home]/notes.txt", "notes.txt"),
        *(
            ("[home]", file)
            for file in ("notes.txt", "a=b.txt", "a=b/c.txt", "part-1.txt", ".env")
        ),
    ],
)
def test_publish_refuses_to_overwrite_non_table_paths(spark, tmp_path, target, file):
    existing_file = tmp_path / "[home]" / file
    existing_file.parent.mkdir(parents=True)
    existing_file.write_text("keep")
    with pytest.raises(FileExistsError):
        publish(spark.range(1), str(tmp_path / target))
    assert existing_file.read_text() == "keep"


def test_failed_write_or_swap_preserves_existing_table(spark, tmp_path, monkeypatch):
    raw_df = make_trips_df(spark, [trip(), trip()])
    path = f"{tmp_path}/staged"
    stage_parquet(raw_df.filter("trip_id = 1"), path)
    with pytest.raises(Exception, match="stopped on purpose"):
        stage_parquet(inject_failure(raw_df, "trip_id = 2"), path)
    assert collect_sorted(spark.read.parquet(path), "trip_id") == [1]

    def fail_on_draft_move(folder, target, original_move=Folder.move_to):
        if folder.path.endswith("-draft"):
            raise OSError("stopped on purpose")
        original_move(folder, target)

    monkeypatch.setattr(Folder, "move_to", fail_on_draft_move)
    with pytest.raises(OSError, match="stopped on purpose"):
        stage_parquet(raw_df, path)
    assert collect_sorted(spark.read.parquet(path), "trip_id") == [1]


def test_table_can_be_overwritten_from_its_own_data(spark, tmp_path):
    staged_df = stage_parquet(spark.range(5), f"{tmp_path}/staged")
    assert collect_sorted(
        stage_parquet(staged_df.filter("id > 2"), f"{tmp_path}/staged"), "id"
    ) == [3, 4]
    (previous_version_dir,) = (tmp_path / ".staged.history").iterdir()
    assert spark.read.parquet(str(previous_version_dir)).count() == 5


def test_quarantine_preserves_source_columns_and_partitions_by_rule(
    spark, codes, tmp_path
):
    raw_df = make_trips_df(spark, [trip(), trip(fare_amount=-1.0), trip(trip_type=3)])
    rejected_df = quarantine_rejected_trips(raw_df, codes, f"{tmp_path}/rejected")
    assert_same_rows(
        rejected_df.drop("rule_no", "rule_name"), raw_df.filter("trip_id > 1")
    )
    partition_dirs = {path.parent.name for path in list_parquet_files(tmp_path)}
    assert partition_dirs == {"rule_name=min_fare", "rule_name=trip_code"}


def test_late_rows_land_in_pickup_partition_and_reload_replaces_batch(
    spark, codes, tmp_path
):
    june_trip = trip()
    late_trip = trip(file_month=JULY)
    july_trip = trip(datetime(2020, 7, 4), file_month=JULY)
    loader = MonthlyLoad(
        make_trips_df(spark, [june_trip, july_trip, late_trip]), codes, str(tmp_path)
    )
    assert loader.read().isEmpty()
    for month in (JULY, JUNE, JULY):
        loader.load(month)
    assert loader.pending() == []
    assert sorted(describe_partitions(loader.read()).collect()) == [
        (2020, 6, 2, 2, 1, 28.6),
        (2020, 7, 1, 1, 0, 14.3),
    ]

    MonthlyLoad(
        make_trips_df(spark, [june_trip, july_trip]), codes, str(tmp_path)
    ).load(JULY)
    assert collect_sorted(spark.read.parquet(str(tmp_path)), "trip_id") == [1, 2]


@pytest.mark.parametrize("layout", [[], ["file_month"]])
def test_batches_load_in_order_from_file_month_partitions(
    spark, codes, tmp_path, monkeypatch, layout
):
    raw_df = publish(
        make_trips_df(spark, [trip(file_month=JULY), trip()]), f"{tmp_path}/raw", layout
    )
    loader = MonthlyLoad(raw_df, codes, f"{tmp_path}/clean")
    monkeypatch.setattr(loader, "_load", Mock(wraps=loader._load))
    assert collect_sorted(loader.run(), "trip_id") == [1, 2]

    (first_month, source_df), (second_month, _) = (
        call.args for call in loader._load.call_args_list
    )
    assert (first_month, second_month) == (JUNE, JULY)
    assert all("/file_month=" in file for file in source_df.inputFiles())
    assert (set(source_df.inputFiles()) == set(raw_df.inputFiles())) == bool(layout)


def test_monthly_load_resumes_after_failure(spark, codes, tmp_path, monkeypatch):
    def fail_on_july_move(folder, target, original_move=Folder.move_to):
        if target.endswith(str(JULY)):
            raise OSError("stopped on purpose")
        original_move(folder, target)

    raw_df = make_trips_df(spark, [trip(), trip(file_month=JULY)])
    with pytest.raises(Exception, match="stopped on purpose"):
        MonthlyLoad(inject_failure(raw_df, "trip_id = 2"), codes, str(tmp_path)).load(
            JULY
        )
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="stopped on purpose"
    ):
        patch.setattr(Folder, "move_to", fail_on_july_move)
        MonthlyLoad(raw_df, codes, str(tmp_path)).run()
    committed_files = list_parquet_files(tmp_path / "pu_year=2020")

    loader = MonthlyLoad(raw_df, codes, str(tmp_path))
    assert loader.pending() == [JULY]
    assert collect_sorted(loader.run(), "trip_id") == [1, 2]
    assert committed_files and committed_files < list_parquet_files(tmp_path)


def test_backfill_skips_completed_years_unless_rerun_is_requested(
    spark, tables, tmp_path, monkeypatch
):
    def run_backfill(years, **options):
        lines_df = tables.read("trip_csv_lines")
        return backfill.backfill_years(
            lines_df, tables.codes, years, str(tmp_path), **options
        )

    run_backfill([2019])
    initial_2019_files = list_parquet_files(tmp_path / "2019")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(backfill, "publish", Mock(side_effect=InterruptedError))
        run_backfill([2019, 2021])
    totals = sorted(run_backfill([2019, 2021]).collect())
    assert [row.run_year for row in totals] == [2019, 2021]
    assert list_parquet_files(tmp_path / "2019") == initial_2019_files
    for year, _, n_staged, n_clean, _ in totals:
        report_paths = {
            p.name: str(p) for p in (tmp_path / str(year) / "clean/_reports").iterdir()
        }
        row_counts = collect_dict(
            spark.read.parquet(report_paths["shapes"]), "stage", "n_rows"
        )
        assert row_counts == {"staged": n_staged, "clean": n_clean}
        assert [
            spark.read.parquet(report_paths[name]).count()
            for name in ("summary", "audits")
        ] == [19, 10]

    initial_2021_files = list_parquet_files(tmp_path / "2021")
    assert run_backfill([2019], rerun=True).collect() == totals[:1]
    assert list_parquet_files(tmp_path / "2019").isdisjoint(initial_2019_files)
    assert list_parquet_files(tmp_path / "2021") == initial_2021_files


def test_backfill_reports_zero_totals_for_year_without_files(tables, tmp_path):
    lines_df = tables.read("trip_csv_lines")
    totals_df = backfill.backfill_years(lines_df, tables.codes, [1999], str(tmp_path))
    assert totals_df.collect() == [(1999, 0, 0, 0, 0)]


def test_merges_are_atomic_idempotent_and_order_independent(spark, tmp_path):
    table = stage_trips(
        make_trips_df(spark, [trip(), trip(), trip()]), str(tmp_path), 2
    )
    newer_batch = [
        make_revision(5, 1, 9, trip()),
        make_revision(6, 2, 9),
        make_revision(7, 4, 9, trip()),
    ]
    older_batch = [
        make_revision(8, 1, 1),
        make_revision(4, 2, 9, trip()),
        make_revision(9, 99, 1),
    ]

    with pytest.raises(Exception, match="stopped on purpose"):
        merge_revisions(
            table, inject_failure(make_revisions_df(spark, newer_batch), "trip_id = 4")
        )
    assert collect_dict(read_current_trips(table), "trip_id", "revision_id") == {
        1: None,
        2: None,
        3: None,
    }

    for batch in (newer_batch, older_batch, newer_batch):
        merge_revisions(table, make_revisions_df(spark, batch))
        table.compact()
        assert collect_dict(read_current_trips(table), "trip_id", "revision_id") == {
            1: 5,
            3: None,
            4: 7,
        }


def test_keyed_table_reads_only_committed_versions(spark, tmp_path):
    initial_df = make_df(spark, k=[1, 2, None], v=[10, 20, 30])
    table = KeyedTable.open_or_create(str(tmp_path), initial_df, ["k"])
    table.upsert(make_df(spark, k=[None, 2, 3], v=[31, 0, 40]), delete_if="v = 0")
    table.upsert(make_df(spark, k=[3, 2], v=[0, 21]), delete_if="v = 0")
    make_df(spark, k=[1], v=[-1]).write.parquet(f"{tmp_path}/changes-3")

    reopened = KeyedTable(spark, str(tmp_path))
    assert collect_dict(reopened.read(), "k", "v") == {1: 10, 2: 21, None: 31}
    reopened.compact()
    reopened.upsert(make_df(spark, k=[4], v=[50]))
    assert collect_dict(reopened.read(), "k", "v") == {1: 10, 2: 21, None: 31, 4: 50}
    assert collect_dict(reopened.read(version=1), "k", "v") == {1: 10, 3: 40, None: 31}
    assert reopened.version == 4


def test_concurrent_writers_cannot_commit_same_version(spark, tmp_path, monkeypatch):
    table = KeyedTable.open_or_create(str(tmp_path), make_df(spark, k=[0]), ["k"])
    table.upsert(make_df(spark, k=[1]))
    with monkeypatch.context() as patch, pytest.raises(FileExistsError):
        patch.setattr(KeyedTable, "version", 0)
        table.upsert(make_df(spark, k=[2]))
    assert collect_sorted(table.read(), "k") == [0, 1]


def test_merge_and_compaction_skip_unchanged_partitions(spark, tmp_path):
    table = KeyedTable.open_or_create(
        str(tmp_path), spark.range(30), ["id"], "id DIV 10"
    )
    unchanged_files = set(table.read([0]).inputFiles())
    table.upsert(spark.range(19, 31), delete_if="id < 30")
    assert "Join" not in final_plan(table.read([0])) and "Join" in final_plan(
        table.read([1])
    )

    table.compact()
    assert collect_sorted(table.read(), "id") == [*range(19), 30]
    assert {
        file for file in table.read().inputFiles() if "snapshot-0" in file
    } == unchanged_files


@pytest.mark.parametrize(
    ("n_changes", "join"), [(9, "BroadcastHash"), (4_000_001, "SortMerge")]
)
def test_change_set_broadcast_depends_on_row_count_not_file_size(
    spark, tmp_path, n_changes, join
):
    session = spark.newSession()
    session.conf.set("parquet.writer.version", "v2")
    table = KeyedTable.open_or_create(str(tmp_path), session.range(-3, 3), ["id"])
    table.upsert(session.range(n_changes), delete_if="true")
    assert (
        sum(file.stat().st_size for file in list_parquet_files(tmp_path)) < 2 * 1024**2
    )
    result_df = table.read()
    assert f"{join}Join" in final_plan(result_df) and sorted(result_df.collect()) == [
        (-3,),
        (-2,),
        (-1,),
    ]


def test_upsert_casts_changes_to_table_schema(spark, tmp_path):
    int32_df = make_df(spark, k=pa.array([1], pa.int32()))
    table = KeyedTable.open_or_create(str(tmp_path), int32_df, ["k"])
    table.upsert(make_df(spark, k=pa.array([2], pa.int64())))
    assert collect_sorted(table.read(), "k") == [1, 2]


def test_change_sets_are_periodically_compacted_into_snapshot(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("curbline.sources.keyed_table.CHANGE_SETS_PER_SNAPSHOT", 2)
    table = KeyedTable.open_or_create(str(tmp_path), make_df(spark, k=[0]), ["k"])
    for key in (1, 2, 3):
        table.upsert(make_df(spark, k=[key]))
    assert collect_sorted(table.read(), "k") == [0, 1, 2, 3]
    version_dirs = {
        Path(file).parents[1].name.rpartition("-")[0]
        for file in table.read().inputFiles()
    }
    assert version_dirs == {"snapshot-3", "changes-4"}


def test_table_exists_only_after_first_write_commits(spark, tmp_path):
    raw_df = make_trips_df(spark, [trip(), trip()])
    with pytest.raises(Exception, match="stopped on purpose"):
        stage_trips(inject_failure(raw_df, "trip_id = 2"), str(tmp_path))
    with pytest.raises(FileNotFoundError):
        KeyedTable(spark, str(tmp_path))

    assert collect_sorted(stage_trips(raw_df, str(tmp_path)).read(), "trip_id") == [
        1,
        2,
    ]
    with pytest.raises(ValueError, match="other columns or keys"):
        KeyedTable.open_or_create(str(tmp_path), raw_df, ["trip_id"])


def test_dashboard_overwrites_panels_and_validates_input_schema(
    spark, tables, tmp_path
):
    clean_dir = f"{tmp_path}/clean"
    panel_dir = f"{tmp_path}/panels"
    shapes_df = tables.read("zone_shapes")
    clean_df = clean_trips(tables.raw, tables.codes)
    write_clean(clean_df, clean_dir)

    refresh_dashboard(spark, clean_dir, shapes_df, panel_dir)
    expected_panels = {
        "heatmap": panels.demand_heatmap(clean_df),
        "income": panels.income_report(clean_df),
        "orders": panels.orders_report(clean_df),
        "points": panels.distance_duration_points(clean_df),
        "zones": zones.zone_area_layer(shapes_df),
    }
    for name, expected_df in expected_panels.items():
        assert_same_rows(spark.read.parquet(f"{panel_dir}/{name}"), expected_df)

    empty_selection_summary_df = refresh_dashboard(
        spark, clean_dir, shapes_df, panel_dir, Selection(payments=[])
    )
    expected_counts = {
        "heatmap": 7,
        "income": 0,
        "orders": 0,
        "points": 0,
        "zones": shapes_df.count(),
    }
    assert (
        collect_dict(empty_selection_summary_df, "panel", "n_rows") == expected_counts
    )

    publish(clean_df.drop("trip_dur_minute"), clean_dir)
    with pytest.raises(ValueError, match="lacks the columns trip_dur_minute"):
        refresh_dashboard(spark, clean_dir, shapes_df, panel_dir)


def test_dashboard_simplifies_outlines_for_zoom_level(spark, codes, tmp_path):
    write_clean(clean_trips(make_trips_df(spark, [trip()]), codes), f"{tmp_path}/clean")
    # A 5 km square with a 40 m protrusion: 1/6 of a pixel at zoom 9 and 5 pixels at zoom 14.
    vertices = [(0, 0), (2500, -40), (5000, 0), (5000, 5000), (0, 5000), (0, 0)]
    shapes_df = make_shapes_df(spark, [[[ring(*vertices)]]]).drop("objectid")
    [[[full_ring]]] = collect_sorted(zones.zone_area_layer(shapes_df), "geometry")
    for zoom, expected in ((9, full_ring[:1] + full_ring[2:]), (14, full_ring)):
        refresh_dashboard(
            spark, f"{tmp_path}/clean", shapes_df, f"{tmp_path}/panels", zoom=zoom
        )
        assert collect_sorted(
            spark.read.parquet(f"{tmp_path}/panels/zones"), "geometry"
        ) == [[[expected]]]
