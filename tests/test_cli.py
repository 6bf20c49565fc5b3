"""End-to-end CLI tests, from CSV ingestion to dashboard panels."""

import json

import pandas as pd
import pytest

from curbline.cli import main
from curbline.operators.cleaning import enrich_valid_trips
from curbline.sources.keyed_table import KeyedTable
from tests.support import assert_same_rows, collect_sorted, trip


def run(*args):
    main([str(arg) for arg in args])


@pytest.fixture
def csv_dir(tmp_path):
    input_dir = tmp_path / "csv"
    input_dir.mkdir()
    records = [trip(), trip(fare_amount=-12.0, total_amount=-14.3), trip(vendorid=4)]
    pd.DataFrame(records).to_csv(input_dir / "trips_2020-06.csv", index=False)
    return input_dir


def test_list_describes_every_query(capsys):
    run("list")
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) > 100 and all(line.endswith(".") for line in lines)


def test_builds_dashboard_panels_from_csv_files(spark, tables, csv_dir, tmp_path):
    clean_dir = tmp_path / "clean"
    panels_dir = tmp_path / "panels"
    run(
        "clean-csv",
        "--csv",
        csv_dir,
        "--staging",
        tmp_path / "staged",
        "--output",
        clean_dir,
    )
    run(
        "dashboard",
        "--clean",
        clean_dir,
        "--zones",
        tables.path("zone_shapes"),
        "--output",
        panels_dir,
    )
    assert spark.read.parquet(f"{panels_dir}/income").collect() == [(6, 2, 28.6)]

    polygon = {"type": "Polygon", "coordinates": [[[-75, 35]]]}
    (tmp_path / "zones.geojson").write_text(json.dumps({"geometry": polygon}))
    zone_args = ["--zones", tmp_path / "zones.geojson", "--projection", "degrees"]
    run(
        "dashboard",
        "--clean",
        clean_dir,
        *zone_args,
        "--output",
        panels_dir,
        "--payments",
        "Cash",
    )
    assert spark.read.parquet(f"{panels_dir}/income").isEmpty()
    assert collect_sorted(spark.read.parquet(f"{panels_dir}/zones"), "geometry") == [
        [[[(-75, 35)]]]
    ]


@pytest.mark.parametrize(
    ("command", "table", "n_rows"),
    [
        (["features"], "", 3),
        (["stage-csv"], "", 3),
        (["watch-csv"], "", 3),
        (["backfill", "--years", 2020], "2020/clean", 2),
    ],
)
def test_csv_commands_write_expected_row_counts(
    spark, csv_dir, tmp_path, command, table, n_rows
):
    run(*command, "--csv", csv_dir, "--output", tmp_path / "out")
    assert spark.read.parquet(f"{tmp_path}/out/{table}").count() == n_rows


def test_unmatched_glob_raises_and_preserves_existing_output(spark, csv_dir, tmp_path):
    base_args = [
        "features",
        "--csv",
        csv_dir,
        "--output",
        tmp_path / "out",
        "--pattern",
    ]
    run(*base_args, "trips_202[01]-{06,07}.csv")
    with pytest.raises(FileNotFoundError):
        run(*base_args, "*.tsv")
    assert spark.read.parquet(f"{tmp_path}/out").count() == 3


def test_batch_and_streaming_outputs_match(spark, awkward_dir, tmp_path):
    run(
        "save",
        "--query",
        "clean_trips",
        "--data",
        awkward_dir,
        "--output",
        tmp_path / "saved",
    )
    run(
        "stream",
        "--job",
        "clean",
        "--data",
        awkward_dir,
        "--output",
        tmp_path / "streamed",
    )
    assert_same_rows(
        *(spark.read.parquet(f"{tmp_path}/{name}") for name in ("saved", "streamed"))
    )


def test_thresholds_apply_to_clean_and_rejected_trips(
    spark, tables, awkward_dir, tmp_path
):
    output_args = ["--output", tmp_path / "clean", "--rejected", tmp_path / "rejected"]
    run("clean", "--data", awkward_dir, *output_args, "--max-passengers", 1)
    clean_df, rejected_df = (
        spark.read.parquet(f"{tmp_path}/{name}") for name in ("clean", "rejected")
    )
    assert set(collect_sorted(clean_df, "passenger_count")) == {1}
    assert clean_df.count() + rejected_df.count() == tables.raw.count()


def test_table_maintenance_commands(spark, tables, awkward_dir, tmp_path):
    run(
        "load-months",
        "--data",
        awkward_dir,
        "--output",
        tmp_path / "a",
        "--reload",
        "2020-06-01",
    )
    n_clean = enrich_valid_trips(tables.raw, tables.codes).count()
    assert spark.read.parquet(f"{tmp_path}/a").count() == n_clean

    run("merge", "--data", awkward_dir, "--output", tmp_path / "b")
    assert KeyedTable(spark, f"{tmp_path}/b").version == 1
