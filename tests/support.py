"""Test data builders and assertion helpers."""

import json
import tempfile
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from curbline.functions.sql import column_map
from curbline.schemas import DROPOFF, PICKUP, SOURCE_TYPES, TABLE_SCHEMAS
from curbline.session import build_session

BASE_PICKUP_TIME = datetime(2020, 6, 15, 10)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
_SOURCE_FIELDS = [(name, _ARROW_TYPES[dtype]) for name, dtype in SOURCE_TYPES.items()]
TRIP_SCHEMA = pa.schema(
    [("trip_id", pa.int64()), ("file_month", pa.date32()), *_SOURCE_FIELDS]
)
REVISION_SCHEMA = pa.schema(
    [
        ("revision_id", pa.int64()),
        ("trip_id", pa.int64()),
        ("revised_at", pa.timestamp("us")),
        ("withdrawn", pa.bool_()),
        *_SOURCE_FIELDS,
    ]
)


def start_session():
    """Start a local Spark session in a DST time zone. Results must not depend on the time zone."""
    settings = {
        "spark.driver.memory": "4g",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "8",
        "spark.stage.maxConsecutiveAttempts": "50",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


def trip(pickup=BASE_PICKUP_TIME, seconds=900, **changes):
    """Build a trip record that passes every rule by default; ``changes`` overrides columns."""
    return {
        "file_month": date(2020, 6, 1),
        "vendorid": 2,
        PICKUP: pickup,
        DROPOFF: pickup + timedelta(seconds=seconds),
        "store_and_fwd_flag": "N",
        "ratecodeid": 1,
        "pulocationid": 10,
        "dolocationid": 20,
        "passenger_count": 1,
        "trip_distance": 3.0,
        "fare_amount": 12.0,
        "tip_amount": 0.0,
        "total_amount": 14.3,
        "payment_type": 1,
        "trip_type": 1,
        **changes,
    }


def after_pickup(seconds):
    """Return ``BASE_PICKUP_TIME`` offset by the given number of seconds."""
    return BASE_PICKUP_TIME + timedelta(seconds=seconds)


def make_revision(revision_id, trip_id, day, record=None):
    """Build a revision dated ``day`` of February 2021. Omit ``record`` for a withdrawal."""
    ids = {"revision_id": revision_id, "trip_id": trip_id}
    return {
        **(record or {}),
        **ids,
        "revised_at": datetime(2021, 2, day),
        "withdrawn": not record,
    }


def make_trip_table(records, first_id=1):
    """Build an Arrow table, assigning a sequential ``trip_id`` to records that lack one."""
    records_with_ids = [
        {"trip_id": n, **record} for n, record in enumerate(records, first_id)
    ]
    return pa.Table.from_pylist(records_with_ids, TRIP_SCHEMA)


def make_trips_df(spark, records):
    return spark.createDataFrame(make_trip_table(records), TABLE_SCHEMAS["raw_trips"])


def make_revisions_df(spark, records):
    arrow_table = pa.Table.from_pylist(records, REVISION_SCHEMA)
    return spark.createDataFrame(arrow_table, TABLE_SCHEMAS["trip_revisions"])


def make_df(spark, **columns):
    return spark.createDataFrame(pa.table(columns))


def ring(*vertices):
    return [
        None if vertex is None else {"x": vertex[0], "y": vertex[1]}
        for vertex in vertices
    ]


def make_shapes_df(spark, geometries):
    point_type = pa.struct([("x", pa.float64()), ("y", pa.float64())])
    ids = list(range(1, len(geometries) + 1))
    multipolygons = pa.array(geometries, pa.list_(pa.list_(pa.list_(point_type))))
    areas = [1.0] * len(ids)
    return make_df(
        spark, objectid=ids, locationid=ids, shape_area=areas, geometry=multipolygons
    )


def collect_sorted(table, column):
    """Collect a column's values into a sorted list."""
    return sorted(row[0] for row in table.select(column).collect())


def collect_dict(table, key_col, value_col):
    pairs = table.select(key_col, value_col).collect()
    assert len(dict(pairs)) == len(pairs), f"{key_col} is not unique"
    return dict(pairs)


def run_sql(data_dir, statement):
    """Run a DuckDB statement against the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def approx_values(values, rel=1e-9):
    """Wrap the floats in ``values`` in ``pytest.approx`` with relative tolerance ``rel``."""
    return [
        pytest.approx(v, rel=rel, abs=1e-9) if isinstance(v, float) else v
        for v in values
    ]


def assert_same_rows(actual, expected):
    """Assert that columns, types and rows match, ignoring row order and floating-point error."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    scalar_fields = [
        field for field in actual.schema if not pa.types.is_nested(field.type)
    ]
    assert [f.type for f in scalar_fields] == [
        expected.schema.field(f.name).type for f in scalar_fields
    ]

    sort_keys = [
        (f.name, "ascending")
        for f in sorted(scalar_fields, key=lambda f: f.type == pa.float64())
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if not actual[name].equals(expected[name]):
            assert actual[name].to_pylist() == approx_values(
                expected[name].to_pylist()
            ), name


def final_plan(table):
    """Execute a DataFrame and return its final physical plan as a string."""
    table.collect()
    return (
        table._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def make_year_of_trips(spark, n_trips, n_file_months=1):
    """Build valid trips in a single partition, cycling through pickup months and file months."""
    template_df = make_trips_df(spark, [trip()]).drop("trip_id").hint("broadcast")
    trips_df = (
        spark.range(n_trips, numPartitions=1).toDF("trip_id").crossJoin(template_df)
    )
    time_exprs = {
        name: f"{name} + make_ym_interval(0, trip_id % 11 - 5)"
        for name in (PICKUP, DROPOFF)
    }
    file_month_expr = f"add_months(file_month, trip_id % {n_file_months})"
    return trips_df.withColumns(column_map(**time_exprs, file_month=file_month_expr))


def measure_peak_write_memory(spark, job):
    """Run ``job`` and return the peak execution memory of any write task, from the event log."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    conf = context.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    with tempfile.TemporaryDirectory() as log_dir:
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        attempt_id = jvm.scala.Option.empty()
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events", attempt_id, log_uri, conf, context.hadoopConfiguration()
        )
        context.listenerBus().waitUntilEmpty()
        listener.start()
        context.addSparkListener(listener)
        try:
            job()
            context.listenerBus().waitUntilEmpty()
        finally:
            context.removeSparkListener(listener)
            listener.stop()
        events = map(json.loads, Path(log_dir, "events").read_text().splitlines())
    task_metrics = (
        event["Task Metrics"] for event in events if "Task Metrics" in event
    )
    writer_metrics = (m for m in task_metrics if m["Output Metrics"]["Records Written"])
    # "Peak Execution Memory" excludes the fallback sort used when a task hits its open file limit.
    return max(
        m["Peak Execution Memory"] + m["Peak On Heap Execution Memory"]
        for m in writer_metrics
    )
