"""Queries that fit and apply statistical and machine learning models to trip data."""

from pyspark.sql import DataFrame, SparkSession

from curbline.models import anomalies, duration, forecast, payment, tariff, zone_kinds
from curbline.queries.shared import clean
from curbline.sources.tables import Tables


def fit_tariff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the tariff charged per vendor and trip type to validate the assumed standard rates."""
    return tariff.fit_tariff(clean(spark, data_dir))


def predict_trip_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict trip durations from November onwards for comparison with the recorded durations."""
    predictions = duration.predict_trip_duration(clean(spark, data_dir))
    return predictions.select(
        "trip_id", "trip_dur_second", "doubtful", "expected_seconds"
    )


def impute_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict card payment probability for unlabelled trips and a later, labelled holdout set."""
    tables = Tables(spark, data_dir)
    imputed = payment.impute_payment_type(tables.raw, tables.read("payment_codes"))
    return imputed.select("trip_id", "paid_by_card", "p_card")


def forecast_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual daily pickups per zone for the first two weeks of December."""
    return forecast.forecast_zone_demand(clean(spark, data_dir))


def cluster_zone_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into four clusters by their hourly pickup distribution."""
    return zone_kinds.cluster_zone_profiles(clean(spark, data_dir))


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each clean trip's anomaly score, and rank outliers that passed the cleaning rules."""
    return anomalies.trip_anomaly_scores(clean(spark, data_dir))
