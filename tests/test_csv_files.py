"""Tests for CSV file ingestion. All file contents are synthetic."""

from collections import Counter

import pytest

from curbline.operators import features
from curbline.operators.csv_lines import file_name_matches, parse_trips, year_pattern
from curbline.operators.profiling import profile_columns
from curbline.plans.staging import stage_inferred_csv
from curbline.schemas import PICKUP, SOURCE_TYPES
from curbline.sources.csv_files import MIN_SPLITS_SETTING, read_csv_lines, scan_csv
from tests.support import BASE_PICKUP_TIME, collect_sorted, make_df, collect_dict


def test_scan_csv_infers_types_and_skips_other_years(spark, tmp_path):
    header = "VendorID,lpep_pickup_datetime,fare_amount\n"
    (tmp_path / "trips_2020-03.csv").write_text(header + "1,2020-03-08 02:30:00,5\n")
    (tmp_path / "trips_2020-04.csv").write_text(header + ",2020-04-01 10:00:00,7.5\n")
    (tmp_path / "trips_2019-12.csv").write_text(header + "2,2019-12-01 10:00:00,9\n")

    trips_df = scan_csv(spark, f"{tmp_path}/*2020*.csv")
    assert [dtype for _, dtype in trips_df.dtypes] == ["int", "timestamp_ntz", "double"]
    assert collect_sorted(
        trips_df.selectExpr(f"string({PICKUP}) AS pickup"), "pickup"
    ) == [
        "2020-03-08 02:30:00",
        "2020-04-01 10:00:00",
    ]
    explicit_schema_df = scan_csv(
        spark, f"{tmp_path}/*2020*.csv", "vendor long, pickup string, fare string"
    )
    assert collect_sorted(explicit_schema_df, "fare") == ["5", "7.5"]


@pytest.mark.parametrize("schema", [None, "vendor int, fare double"])
@pytest.mark.parametrize(
    "header", ["fare_amount,vendorid", "vendorid,tolls,fare_amount"]
)
def test_scan_csv_raises_on_mismatched_headers(spark, tmp_path, schema, header):
    (tmp_path / "a.csv").write_text("vendorid,fare_amount\n" + "1,7.5\n" * 9)
    (tmp_path / "b.csv").write_text(f"{header}\n9,2\n")
    with pytest.raises(Exception, match="CSV header"):
        scan_csv(spark, str(tmp_path), schema).collect()


def test_stage_inferred_csv_preserves_all_columns_and_values(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        f"ID,Fare,file_name,at\n1,7,x,{BASE_PICKUP_TIME}\n2,n/a\n"
    )
    (tmp_path / "b.csv").write_text(
        "tolls_amount, fare ,id,a.b `c`\n.5,8,3000000000,\n-6,,4,1\n"
    )
    lines_df = read_csv_lines(spark, str(tmp_path), "*.csv")
    staged_df = stage_inferred_csv(lines_df, "*", f"{tmp_path}/staged")
    assert staged_df.dtypes == [
        ("_file_name", "string"),
        ("a.b `c`", "int"),
        ("at", "timestamp_ntz"),
        ("fare", "string"),
        ("file_name", "string"),
        ("id", "bigint"),
        ("tolls_amount", "double"),
    ]
    assert staged_df.orderBy("id").collect() == [
        ("a.csv", None, BASE_PICKUP_TIME, "7", "x", 1, None),
        ("a.csv", None, None, "n/a", None, 2, None),
        ("b.csv", 1, None, None, None, 4, -6),
        ("b.csv", None, None, "8", None, 3_000_000_000, 0.5),
    ]
    empty_df = stage_inferred_csv(lines_df, "*.tsv", f"{tmp_path}/staged")
    assert profile_columns(empty_df, "file_name").collect() == []


def test_conform_types_casts_columns_inferred_as_strings(spark, tmp_path):
    (tmp_path / "trips.csv").write_text(
        "VendorID,Fare_Amount,tolls\n1,7.5,0\n2,n/a,6\n"
    )
    trips_df = features.conform_types(scan_csv(spark, str(tmp_path)))
    assert dict(trips_df.dtypes) == {**SOURCE_TYPES, "tolls": "int"}
    assert collect_dict(trips_df, "vendorid", "fare_amount") == {1: 7.5, 2: None}


def test_scan_csv_reads_zoned_timestamps_as_strings(spark, tmp_path):
    (tmp_path / "trips.csv").write_text(
        "local,zoned\n2020-06-15T10:00:00,2020-06-15T10:00:00Z\n"
    )
    assert scan_csv(spark, str(tmp_path)).collect() == [
        (BASE_PICKUP_TIME, "2020-06-15T10:00:00Z")
    ]


@pytest.mark.parametrize("fixed_splits", [True, False])
def test_line_numbers_are_contiguous_across_file_splits(spark, tmp_path, fixed_splits):
    file_names = ["a b+c%.csv", "plain.csv"]
    for name in file_names:
        (tmp_path / name).write_text("".join(f"line {n}\n" for n in range(1, 2001)))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    session.conf.set("spark.sql.files.openCostInBytes", "0")
    if fixed_splits:
        session.conf.set(MIN_SPLITS_SETTING, "4")

    lines_df = read_csv_lines(session, str(tmp_path))
    assert lines_df.rdd.getNumPartitions() > 10
    rows = lines_df.collect()
    assert len({row.line_id for row in rows}) == len(rows) == 4000
    assert {row.file_name for row in rows} == set(file_names)
    assert all(row.line_text == f"line {row.line_no}" for row in rows)


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    (tmp_path / "a_2020.csv").write_text("VendorID,fare_amount\n1,.72\n\nx,1e3\n")
    (tmp_path / "b_2020.csv").write_bytes(
        b"\xef\xbb\xbfFARE_AMOUNT,tolls,vendorid\r\n 12 ,3,2\r\n"
    )
    (tmp_path / "c_2020.csv.tmp").write_text("vendorid\n9\n")

    trips_df = parse_trips(read_csv_lines(spark, str(tmp_path)), year_pattern(2020))
    assert Counter(
        map(tuple, trips_df.select("file_name", "vendorid", "fare_amount").collect())
    ) == {
        ("a_2020.csv", 1, 0.72): 1,
        ("a_2020.csv", None, None): 1,
        ("b_2020.csv", 2, 12.0): 1,
    }


@pytest.mark.parametrize(
    ("pattern", "expected"),
    [
        ("a_c", ["a_c"]),
        ("a?c", ["a%c", "a'c", "a_c", "abc"]),
        ("*%*", ["a%c"]),
        ("a'*", ["a'c"]),
    ],
)
def test_glob_matches_non_wildcard_characters_literally(spark, pattern, expected):
    files_df = make_df(spark, file_name=["abc", "a_c", "a%c", "a'c", "ABC"])
    assert (
        collect_sorted(files_df.filter(file_name_matches(pattern)), "file_name")
        == expected
    )
