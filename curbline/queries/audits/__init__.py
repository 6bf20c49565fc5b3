"""Data quality audits and impact analysis for the cleaning rules."""

from pyspark.sql import DataFrame, SparkSession

from curbline.operators import audits, rule_impact
from curbline.queries.shared import raw
from curbline.schemas import CHARGE_COLUMNS, DROPOFF, PICKUP, ROUTE
from curbline.sources.tables import Tables

_AMOUNTS = ("trip_distance", "fare_amount", "total_amount")


def audit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows flagged by each of the ten audits at its stage of the cleaning pipeline."""
    return audits.audit_counts(raw(spark, data_dir))


def preview_audit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first twenty rows of the raw table and of each audit."""
    return audits.preview_audit_rows(raw(spark, data_dir)).select(
        "audit",
        "row_no",
        "trip_id",
        "vendorid",
        PICKUP,
        DROPOFF,
        "passenger_count",
        *_AMOUNTS
    )


def audit_null_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records with a null vendor."""
    return audits.audit_null_vendor(raw(spark, data_dir)).drop("file_month")


def audit_dropoff_before(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips that ended before the target year."""
    flagged = audits.audit_dropoff_before(raw(spark, data_dir))
    return flagged.select("trip_id", "vendorid", PICKUP, DROPOFF)


def audit_dropoff_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips that ended after the target year."""
    flagged = audits.audit_dropoff_after(raw(spark, data_dir))
    return flagged.select("trip_id", "vendorid", PICKUP, DROPOFF)


def audit_dropoff_outside_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips that ended before or after the target year."""
    flagged = audits.audit_dropoff_outside_year(raw(spark, data_dir))
    return flagged.select("trip_id", "vendorid", PICKUP, DROPOFF, "do_year", "side")


def audit_year_straddlers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips that ended in the target year but began in the previous year."""
    flagged = audits.audit_cross_year_trips(raw(spark, data_dir))
    return flagged.select(
        "trip_id", PICKUP, DROPOFF, "pu_year", "trip_distance", "total_amount"
    )


def audit_negative_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips whose fare and total are both negative before sign correction."""
    flagged = audits.audit_negative_amounts(raw(spark, data_dir))
    return flagged.select("trip_id", "payment_type", *CHARGE_COLUMNS, "total_amount")


def audit_nonpositive_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return charged trips with a zero or negative recorded distance."""
    flagged = audits.audit_nonpositive_distance(raw(spark, data_dir))
    return flagged.select("trip_id", "vendorid", *ROUTE, *_AMOUNTS)


def audit_under_metered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return long trips that cost less than the standard metered fare."""
    flagged = audits.audit_under_metered(raw(spark, data_dir))
    return flagged.select("trip_id", *_AMOUNTS, "metered_fare", "removed")


def audit_passenger_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return otherwise valid trips with no passengers or more than the allowed maximum."""
    flagged = audits.audit_passenger_count(raw(spark, data_dir))
    return flagged.select("trip_id", "vendorid", "passenger_count", "trip_distance")


def audit_short_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return otherwise valid trips whose rounded duration is under a minute or negative."""
    flagged = audits.audit_short_duration(raw(spark, data_dir))
    return flagged.select(
        "trip_id", PICKUP, DROPOFF, "trip_dur_second", "trip_dur_minute"
    )


def audit_overspeed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips that pass the filters but have an average speed above 100 mph."""
    flagged = audits.audit_overspeed(raw(spark, data_dir))
    return flagged.select("trip_id", "trip_distance", "trip_dur_minute", "avg_velocity")


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the input, rejected and remaining rows for each cleaning rule in order."""
    tables = Tables(spark, data_dir)
    return rule_impact.cleaning_funnel(tables.raw, tables.codes)


def rule_failure_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which rules fail together, to show how many rows relaxing a rule would recover."""
    tables = Tables(spark, data_dir)
    return rule_impact.rule_failure_patterns(tables.raw, tables.codes)


def threshold_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the trips and income retained under alternative cleaning thresholds."""
    tables = Tables(spark, data_dir)
    return rule_impact.threshold_sensitivity(tables.raw, tables.codes)


def metered_fare_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure undercharging against the standard metered fare for all distances and rate codes."""
    return rule_impact.metered_fare_gap(raw(spark, data_dir))
