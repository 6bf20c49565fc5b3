"""Edge-case rows for the input tables. All of them, including the malformed text, are synthetic."""

from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from curbline.schemas import TABLE_SCHEMAS
from tests.support import (
    BASE_PICKUP_TIME,
    after_pickup,
    make_revision,
    ring,
    trip,
    make_trip_table,
)

_FIRST_ID = 5_000_000_000

# Boundary cases for every threshold, each paired with the first rule it violates (None if valid).
EDGE_TRIPS = [
    (None, trip()),
    (None, trip()),
    ("null_vendor", trip(vendorid=None)),
    ("null_vendor", {"file_month": date(2020, 6, 1)}),
    ("dropoff_year", trip(datetime(2009, 1, 1))),
    (None, trip(datetime(2019, 12, 31, 20), 84_000)),
    (None, trip(datetime(2019, 12, 31, 23, 55), 300)),
    (None, trip(datetime(2020, 12, 31, 23, 55), 299)),
    ("dropoff_year", trip(datetime(2020, 12, 31, 23, 55), 300)),
    ("dropoff_year", trip(lpep_dropoff_datetime=None)),
    (None, trip(lpep_pickup_datetime=datetime(1969, 12, 31, 23, 59, 1))),
    (None, trip(datetime(2020, 3, 8, 2, 30), 3600)),
    (None, trip(datetime(2020, 11, 1, 1, 30), 3600)),
    (None, trip(fare_amount=-12.0, total_amount=-14.3, payment_type=4)),
    (None, trip(fare_amount=-2.5, total_amount=3.3)),
    ("min_fare", trip(fare_amount=2.49)),
    ("min_fare", trip(fare_amount=None)),
    ("distance", trip(trip_distance=0.0)),
    ("distance", trip(trip_distance=None)),
    ("under_metered", trip(seconds=3600, trip_distance=41.0, fare_amount=52.0)),
    (None, trip(seconds=3600, trip_distance=41.0, fare_amount=52.0, total_amount=None)),
    (None, trip(seconds=3600, trip_distance=40.0, fare_amount=52.0)),
    (None, trip(seconds=3600, trip_distance=40.4, fare_amount=103.0)),
    ("passengers", trip(passenger_count=0)),
    ("passengers", trip(passenger_count=5)),
    ("passengers", trip(passenger_count=-1)),
    ("passengers", trip(passenger_count=None)),
    (None, trip(passenger_count=4)),
    ("duration", trip(seconds=29)),
    (None, trip(seconds=30)),
    ("duration", trip(seconds=-120)),
    ("duration", trip(lpep_pickup_datetime=None)),
    (None, trip(seconds=3600)),
    (None, trip(trip_distance=25.0, fare_amount=65.0)),
    (None, trip(pulocationid=None, dolocationid=None, ratecodeid=None)),
    (None, trip(pulocationid=-7, dolocationid=2**40)),
    ("vendor_code", trip(vendorid=4)),
    ("payment_code", trip(payment_type=None)),
    ("trip_code", trip(trip_type=3)),
]

_DUPLICATE_TRIPS = [
    *[
        trip(after_pickup(7200), file_month=date(2020, 9 - n % 3, 1))
        for n in range(300)
    ],
    *[trip(after_pickup(7200), fare_amount=-12.0, total_amount=-14.3)] * 40,
    *[trip(after_pickup(9000), vendorid=None, fare_amount=-5.0, total_amount=-6.0)] * 3,
    *[trip(after_pickup(9000), vendorid=None, fare_amount=5.0, total_amount=6.0)] * 2,
    trip(after_pickup(9000), vendorid=0),
    *[trip(after_pickup(45_000 + 60 * n), trip_distance=1.11) for n in range(150)],
    *[trip(after_pickup(11_000), tip_amount=zero) for zero in (0.0, -0.0)] * 6,
    trip(store_and_fwd_flag="n"),
    trip(store_and_fwd_flag="N "),
    trip(store_and_fwd_flag=""),
    trip(
        datetime(2019, 11, 30),
        40 * 86_400,
        total_amount=None,
        file_month=date(2021, 3, 1),
    ),
]

_CSV_FILES = {
    "odd 2020 order.csv": [
        " Total_Amount ,VENDORID,,vendorid,passenger_count,lpep_pickup_datetime,Gebühr,big,huge",
        "1.5,2,x,9,1,2020-03-08 02:30:00,7,3000000000,99999999999999999999",
        "  .72 , 007 ,,, -3 , 2020-01-01 00:00:00 ,,1,1",
        "12.,-0,,,2147483647,2020-02-29 23:59:59,,,",
        "1e3,+1,,,2147483648,2020-02-30 10:00:00,,,",
        "NaN,1.0,,,٣,2020-01-01 24:00:00,,,",
        "-.,9223372036854775808,,,1\t,2020-1-1 10:00:00,,,",
        "1.2.3,-,,,,2020-01-01T10:00:00,,,",
        "12d,1 2,,,,2020-01-01 10:00:60,,,",
        "9" * 400 + ",1,,,,0000-01-01 00:00:00,,,",
        "5",
        "5",
        ",,,,,,,,",
        "1,2,3,4,5,,,,,surplus,",
        "",
        "   ",
        "\t",
    ],
    "2020_blank_header.csv": ["", "1,2"],
    "2020_header_only.csv": ["vendorid,only_here"],
    "upper_2020.CSV": ["vendorid", "1"],
}

_SQUARE = ring((0, 0), (10, 0), (10, 10), (0, 10), (0, 0))
EDGE_CASE_GEOMETRIES = [
    None,
    [],
    [None, []],
    [[None, _SQUARE, [], ring((2, 2), (2, 4), (4, 4), (4, 2))]],
    [[ring((0, 0), None, (10, 0), (None, 99), (10, 10), (7, None))]],
    [[ring((5, 5))]],
]


def _make_revisions():
    updated_id, withdrawn_id, restored_id, invalid_id = range(_FIRST_ID, _FIRST_ID + 4)
    events = [
        (1, updated_id, 9, trip(fare_amount=20.0)),
        (2, updated_id, 9, trip(datetime(2020, 1, 5), total_amount=None)),
        (2, updated_id, 9, trip(datetime(2020, 1, 5), total_amount=None)),
        (3, updated_id, 1, None),
        (4, withdrawn_id, 2, None),
        (5, withdrawn_id, 1, trip()),
        (6, restored_id, 1, None),
        (7, restored_id, 2, trip()),
        (8, invalid_id, 1, trip(trip_distance=0.0)),
        (9, -1, 1, None),
        (10, -2, 1, trip(datetime(2018, 5, 5), 700 * 86_400)),
    ]
    return [make_revision(_FIRST_ID + offset, *event) for offset, *event in events]


def _make_requests(vendors):
    defaults = {
        "requested_at": BASE_PICKUP_TIME,
        "vendor_list": vendors,
        "min_passengers": 1,
        "max_passengers": 4,
    }
    cases = [
        {},
        {"vendor_list": None},
        {"vendor_list": []},
        {"vendor_list": [None, vendors[0], vendors[0], vendors[1] + "."]},
        {"payment_list": []},
        {"payment_list": [None]},
        {"payment_list": ["cash", "Cash", "Cash"]},
        {"min_passengers": None},
        {"min_passengers": 3, "max_passengers": 2},
        {"min_passengers": -(2**31), "max_passengers": 2**31 - 1},
        {"start_date": date(2020, 6, 15), "end_date": date(2020, 7, 15)},
        {"start_date": date(2020, 5, 16), "end_date": date(2020, 6, 15)},
        {"start_date": date(2020, 6, 15), "end_date": date(2020, 7, 14)},
        {"start_date": date(2020, 9, 1), "end_date": date(2020, 2, 1)},
        {"start_date": date(2021, 1, 1)},
        {"end_date": date(2019, 12, 30)},
    ]
    return [
        {"request_id": n, **defaults, **case} for n, case in enumerate(cases, _FIRST_ID)
    ]


def _make_csv_lines():
    lines = [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, texts in _CSV_FILES.items()
        for line_no, text in enumerate(texts, start=1)
    ]
    lines.append({"file_name": "2020_no_header.csv", "line_no": 2, "line_text": "1,2"})
    return [{"line_id": n, **line} for n, line in enumerate(lines, _FIRST_ID)]


def write_edge_case_tables(source: Path, target: Path) -> None:
    """Copy a data directory, appending the edge-case rows to its tables."""
    vendors = pq.read_table(source / "vendor_codes.parquet")["vendor"].to_pylist()
    trips = [*(record for _, record in EDGE_TRIPS), *_DUPLICATE_TRIPS]
    extra_rows = {
        "raw_trips": make_trip_table(trips, _FIRST_ID).to_pylist(),
        "trip_csv_lines": _make_csv_lines(),
        "trip_revisions": _make_revisions(),
        "slice_requests": _make_requests(vendors),
        "zone_shapes": [
            {
                "objectid": n,
                "locationid": 900 + n % 3,
                "shape_area": n % 3,
                "geometry": geometry,
            }
            for n, geometry in enumerate(EDGE_CASE_GEOMETRIES, _FIRST_ID)
        ],
    }
    for name in TABLE_SCHEMAS:
        table = pq.read_table(source / f"{name}.parquet")
        extra = pa.Table.from_pylist(extra_rows.get(name, []), table.schema)
        pq.write_table(pa.concat_tables([table, extra]), target / f"{name}.parquet")
