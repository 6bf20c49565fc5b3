"""Column names and types of the trip tables, from raw input to the clean table."""

PICKUP = "lpep_pickup_datetime"
DROPOFF = "lpep_dropoff_datetime"
ROUTE = ("pulocationid", "dolocationid")

# The fields of a trip record as the meter vendors deliver it, in file order.
SOURCE_TYPES = {
    "vendorid": "bigint",
    PICKUP: "timestamp_ntz",
    DROPOFF: "timestamp_ntz",
    "store_and_fwd_flag": "string",
    "ratecodeid": "bigint",
    "pulocationid": "bigint",
    "dolocationid": "bigint",
    "passenger_count": "int",
    "trip_distance": "double",
    "fare_amount": "double",
    "extra": "double",
    "mta_tax": "double",
    "tip_amount": "double",
    "ehail_fee": "double",
    "improvement_surcharge": "double",
    "total_amount": "double",
    "payment_type": "bigint",
    "trip_type": "bigint",
    "congestion_surcharge": "double",
}
SOURCE_COLUMNS = tuple(SOURCE_TYPES)
SOURCE_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in SOURCE_TYPES.items())

# The charges that add up to ``total_amount``.
CHARGE_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "improvement_surcharge",
    "congestion_surcharge",
)

CALENDAR_COLUMNS = tuple(
    f"{prefix}_{part}"
    for prefix in ("pu", "do")
    for part in ("year", "month", "date", "day", "hour", "minute")
)

# The output columns of the trip table at each pipeline stage.
STAGE_COLUMNS = {
    "fare": (
        "vendorid",
        "pu_datetime",
        "do_datetime",
        "do_year",
        *ROUTE,
        "passenger_count",
        "trip_distance",
        "trip_type",
        "payment_type",
        "fare_amount",
        "total_amount",
    ),
    "features": (
        "vendorid",
        *ROUTE,
        "pu_datetime",
        "do_datetime",
        *CALENDAR_COLUMNS,
        "trip_dur_second",
        "trip_dur_minute",
        "trip_distance",
        "fare_amount",
        "total_amount",
        "passenger_count",
        "trip_type",
        "payment_type",
    ),
    "clean": (
        "vendor",
        *ROUTE,
        *CALENDAR_COLUMNS,
        "trip_dur_minute",
        "trip_distance",
        "fare_amount",
        "total_amount",
        "passenger_count",
        "trip",
        "payment",
    ),
    "basic": (
        "vendorid",
        PICKUP,
        DROPOFF,
        "month",
        "pu_day",
        "pu_time",
        *ROUTE,
        "passenger_count",
        "trip_time_min",
        "trip_distance",
        "payment_type",
        "fare_amount",
        "total_amount",
    ),
}
CLEAN_COLUMNS = STAGE_COLUMNS["clean"]

# Nested arrays of polygons, rings (exterior first, then holes) and vertices.
GEOMETRY_TYPE = "array<array<array<struct<x:double,y:double>>>>"

TABLE_SCHEMAS = {
    "raw_trips": f"trip_id bigint, file_month date, {SOURCE_SCHEMA}",
    "trip_csv_lines": "line_id bigint, file_name string, line_no bigint, line_text string",
    "trip_revisions": (
        "revision_id bigint, trip_id bigint, revised_at timestamp_ntz, withdrawn boolean, "
        + SOURCE_SCHEMA
    ),
    "slice_requests": (
        "request_id bigint, requested_at timestamp_ntz, vendor_list array<string>, "
        "payment_list array<string>, min_passengers int, max_passengers int, "
        "start_date date, end_date date"
    ),
    "zone_lookup": "locationid bigint, borough string, zone_name string, service_zone string",
    "zone_shapes": (
        f"objectid bigint, locationid bigint, shape_area double, geometry {GEOMETRY_TYPE}"
    ),
    "zone_geojson_lines": "feature_id bigint, line_text string",
    "vendor_codes": "id bigint, vendor string",
    "payment_codes": "id bigint, payment string",
    "trip_codes": "id bigint, trip string",
    "rate_codes": "id bigint, rate string",
}
