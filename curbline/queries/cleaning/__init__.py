"""Queries that build, incrementally load and correct the clean table."""

from pyspark.sql import DataFrame, SparkSession

from curbline.distributed.scratch import new_scratch_path
from curbline.operators import decoding, features, repairs, revisions
from curbline.plans import cleaning as jobs
from curbline.plans.monthly_load import MonthlyLoad, describe_partitions
from curbline.plans.revisions import read_current_trips, merge_revisions, stage_trips
from curbline.queries.shared import clean, raw, table
from curbline.schemas import CHARGE_COLUMNS
from curbline.sources import parquet
from curbline.sources.tables import Tables


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and decode the raw trips, and write the table that every report reads."""
    tables = Tables(spark, data_dir)
    output_dir = new_scratch_path(spark, "clean")
    return jobs.write_clean_trips(
        tables.raw, tables.codes, output_dir, keep=["trip_id"]
    )


def write_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean table partitioned by pickup year and month, and read it back."""
    trips = features.project_stage(clean(spark, data_dir), "clean")
    return parquet.write_clean(
        trips, new_scratch_path(spark, "clean"), ["pu_year", "pu_month"]
    )


def quarantine_rejected_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every rejected trip with the first cleaning rule it failed."""
    tables = Tables(spark, data_dir)
    quarantine_dir = new_scratch_path(spark, "rejected")
    rejected = jobs.quarantine_rejected_trips(tables.raw, tables.codes, quarantine_dir)
    return rejected.select("trip_id", "file_month", "rule_no", "rule_name")


def incremental_monthly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load monthly batches into the clean table, and summarise its partitions."""
    tables = Tables(spark, data_dir)
    loader = MonthlyLoad(tables.raw, tables.codes, new_scratch_path(spark, "monthly"))
    return describe_partitions(loader.run())


def merge_trip_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the raw trips, and merge updates, inserts and soft deletes into them."""
    staged = stage_trips(raw(spark, data_dir), new_scratch_path(spark, "merged"))
    merge_revisions(staged, table(spark, data_dir, "trip_revisions"))
    return read_current_trips(staged)


def restate_monthly_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how revisions change previously published monthly orders and income."""
    tables = Tables(spark, data_dir)
    return revisions.restate_monthly_income(
        tables.raw, tables.read("trip_revisions"), tables.codes
    )


def flag_doubtful_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each clean trip's average speed and a flag for implausibly slow or fast trips."""
    trips = clean(spark, data_dir)
    return trips.select(
        "trip_id", "trip_dur_second", "trip_dur_minute", "avg_velocity", "doubtful"
    )


def decode_zones_and_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the zone, borough and rate names for each clean trip."""
    tables = Tables(spark, data_dir)
    zone_lookup = tables.read("zone_lookup")
    rate_codes = tables.read("rate_codes")
    decoded = decoding.decode_zones_and_rates(
        clean(spark, data_dir), zone_lookup, rate_codes
    )
    return decoded.select(
        "trip_id", "pu_borough", "pu_zone", "do_borough", "do_zone", "rate"
    )


def repair_all_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each trip's charges to absolute values, and report any discrepancy with its total."""
    return repairs.repair_all_charges(raw(spark, data_dir)).select(
        "trip_id", *CHARGE_COLUMNS, "total_amount", "n_flipped", "unexplained_cents"
    )


def impute_trip_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute distances that the meter failed to record, using clean trips on the same route."""
    imputed = repairs.impute_trip_distance(raw(spark, data_dir), clean(spark, data_dir))
    return imputed.select("trip_id", "imputed_distance", "basis", "n_donors")
