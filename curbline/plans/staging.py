"""Jobs that ingest raw CSV lines, as read by ``sources.csv_files.read_csv_lines``."""

import logging

from pyspark.sql import DataFrame

from curbline.operators import csv_lines
from curbline.operators.cleaning import basic_trip_features
from curbline.sources.parquet import publish, stage_parquet

log = logging.getLogger(__name__)


def stage_csv_files(lines: DataFrame, pattern: str, staging_dir: str) -> DataFrame:
    """Parse the matching files into a typed Parquet table, overwriting any existing output."""
    return stage_parquet(csv_lines.parse_trips(lines, pattern), staging_dir)


def stage_inferred_csv(lines: DataFrame, pattern: str, staging_dir: str) -> DataFrame:
    """Like :func:`stage_csv_files`, but keep every column and infer the schema from the data."""
    return stage_parquet(csv_lines.parse_inferred(lines, pattern), staging_dir)


def quarantine_csv_lines(
    lines: DataFrame, pattern: str, quarantine_dir: str
) -> DataFrame:
    """Quarantine lines that cannot be fully parsed, with their raw text and failure reason."""
    return publish(csv_lines.faulty_lines(lines, pattern), quarantine_dir)


def run_feature_job(lines: DataFrame, pattern: str, year: int) -> DataFrame:
    """Log the parsed schema, and return the year's uncleaned trips with basic features."""
    trips = csv_lines.parse_trips(lines, pattern)
    log.info("Read the CSV files with the schema\n%s", trips.schema.treeString())
    return basic_trip_features(trips, year)
