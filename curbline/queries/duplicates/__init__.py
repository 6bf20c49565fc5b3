"""Queries that detect and remove duplicate trips."""

from pyspark.sql import DataFrame, SparkSession

from curbline.distributed.scratch import new_scratch_path
from curbline.operators import duplicates, near_duplicates
from curbline.plans import settlement
from curbline.plans.cleaning import write_distinct_trips
from curbline.queries.shared import raw
from curbline.sources.tables import Tables


def dedupe_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the first occurrence of each record, and return it with its occurrence count."""
    deduplicated = write_distinct_trips(
        raw(spark, data_dir), new_scratch_path(spark, "distinct")
    )
    return deduplicated.select("trip_id", "file_month", "n_copies")


def doubled_trip_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of records with identical times, zones and distance, and their fares."""
    return duplicates.doubled_trip_groups(raw(spark, data_dir))


def match_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match negative records to the charges they cancel, to separate reversals from sign errors."""
    return duplicates.match_reversals(raw(spark, data_dir))


def near_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster records of the same trip that were resent with slightly different timestamps."""
    return near_duplicates.near_duplicate_clusters(raw(spark, data_dir))


def settle_clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish clean trips without exact or near duplicates or cancelled pairs; reconcile counts."""
    tables = Tables(spark, data_dir)
    return settlement.reconcile_clean_trips(
        tables.raw, tables.codes, new_scratch_path(spark, "settled")
    )
