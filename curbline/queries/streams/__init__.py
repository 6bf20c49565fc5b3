"""Queries that run each streaming job into a new table until all available input is processed."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from curbline.distributed.scratch import new_scratch_path
from curbline.operators.cleaning import enrich_valid_trips
from curbline.sources.keyed_table import KeyedTable
from curbline.sources.parquet import scan_parquet
from curbline.sources.tables import Tables
from curbline.streaming import ingest, reports


def stream_dedupe_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the trip stream, even when duplicates arrive months later."""
    path = new_scratch_path(spark, "distinct")
    trip_stream = Tables(spark, data_dir).stream("raw_trips")
    ingest.stream_dedupe_trips(trip_stream, path).awaitTermination()
    return ingest.read_distinct_trips(spark, path)


def stream_clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and decode trips as they arrive, appending each to the clean table exactly once."""
    tables = Tables(spark, data_dir)
    path = new_scratch_path(spark, "clean")
    ingest.stream_clean_trips(
        tables.stream("raw_trips"), tables.codes, path
    ).awaitTermination()
    return scan_parquet(spark, path)


def stream_apply_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge revisions into the clean table, handling duplicate and out-of-order records."""
    tables = Tables(spark, data_dir)
    path = new_scratch_path(spark, "revised")
    revisions = tables.stream("trip_revisions")
    ingest.stream_apply_revisions(
        tables.raw, revisions, tables.codes, path
    ).awaitTermination()
    return KeyedTable(spark, path).read()


def stream_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running counts of valid trips and of rejected trips per rule."""
    tables = Tables(spark, data_dir)
    path = new_scratch_path(spark, "quality")
    trip_stream = tables.stream("raw_trips")
    reports.stream_quality_counts(trip_stream, tables.codes, path).awaitTermination()
    return KeyedTable(spark, path).read()


def stream_income_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain monthly orders and income per vendor, including late-arriving trips."""
    return _report_on_clean_stream(spark, data_dir, reports.stream_income_report)


def stream_zone_demand_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track pickups and passengers per zone over sliding one-hour windows."""
    return _report_on_clean_stream(spark, data_dir, reports.stream_zone_demand_windows)


def stream_zone_busy_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize incoming pickups into periods of continuous demand per zone."""
    return _report_on_clean_stream(spark, data_dir, reports.stream_zone_busy_spells)


def _report_on_clean_stream(
    spark: SparkSession,
    data_dir: str,
    start: Callable[[DataFrame, str], StreamingQuery],
) -> DataFrame:
    tables = Tables(spark, data_dir)
    path = new_scratch_path(spark, "report")
    start(
        enrich_valid_trips(tables.stream("raw_trips"), tables.codes), path
    ).awaitTermination()
    return KeyedTable(spark, path).read()
