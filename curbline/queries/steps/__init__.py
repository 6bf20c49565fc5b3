"""Queries that apply each cleaning step to the raw trips in isolation."""

from pyspark.sql import DataFrame, SparkSession

from curbline.operators import decoding, features, filters
from curbline.operators.audits import audit_under_metered
from curbline.queries.shared import clean, raw, table


def drop_null_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop trips with a null vendor."""
    return filters.drop_null_vendor(raw(spark, data_dir))


def keep_dropoff_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep trips with a drop-off in the target year."""
    return filters.keep_dropoff_year(raw(spark, data_dir))


def keep_pickup_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep trips with a pickup in the target year."""
    return filters.keep_pickup_year(raw(spark, data_dir))


def keep_min_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep trips charged at least the minimum fare."""
    return filters.keep_min_fare(raw(spark, data_dir))


def keep_positive_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep trips with a positive distance."""
    return filters.keep_positive_distance(raw(spark, data_dir))


def drop_under_metered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop trips that match rows of the under-metered audit, using an anti join."""
    trips = features.repair_negative_amounts(raw(spark, data_dir))
    return filters.drop_under_metered(trips, rejects=audit_under_metered(trips))


def keep_passenger_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep trips with one to four passengers."""
    return filters.keep_passenger_range(raw(spark, data_dir))


def keep_min_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep trips that lasted at least 30 seconds."""
    return filters.keep_min_duration(raw(spark, data_dir))


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the pickup and drop-off times into ``pu_datetime`` and ``do_datetime``."""
    return features.parse_timestamps(raw(spark, data_dir))


def repair_negative_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the fare and total amounts with their absolute values."""
    return features.repair_negative_amounts(raw(spark, data_dir))


def add_calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add year, month, hour and minute columns for pickup and drop-off."""
    return features.add_calendar_parts(raw(spark, data_dir))


def add_date_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add date and weekday columns for pickup and drop-off."""
    return features.add_date_labels(raw(spark, data_dir))


def add_duration_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the trip duration in wall-clock seconds."""
    return features.add_duration_seconds(raw(spark, data_dir))


def add_duration_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the trip duration in rounded minutes."""
    return features.add_duration_minutes(raw(spark, data_dir))


def add_metered_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the expected metered fare under the standard tariff."""
    return features.add_metered_fare(raw(spark, data_dir))


def add_avg_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the average speed of each trip."""
    return features.add_avg_velocity(raw(spark, data_dir))


def flag_doubtful(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag trips with an implausible speed."""
    return features.flag_doubtful(raw(spark, data_dir))


def decode_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map vendor codes to names, dropping trips with no match in the lookup table."""
    return decoding.decode_vendor(
        raw(spark, data_dir), table(spark, data_dir, "vendor_codes")
    )


def decode_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map payment type codes to labels, dropping trips with no match in the lookup table."""
    return decoding.decode_payment(
        raw(spark, data_dir), table(spark, data_dir, "payment_codes")
    )


def decode_trip_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map trip type codes to labels, dropping trips with no match in the lookup table."""
    return decoding.decode_trip_type(
        raw(spark, data_dir), table(spark, data_dir, "trip_codes")
    )


def project_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the clean trips to the feature stage schema, which retains codes and timestamps."""
    trips = features.parse_timestamps(clean(spark, data_dir))
    return features.project_stage(trips, "features", keep=["trip_id"])
