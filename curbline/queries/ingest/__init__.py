"""Queries that ingest raw CSV data into staged and clean Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from curbline.distributed.scratch import new_scratch_path
from curbline.operators import csv_lines, profiling
from curbline.plans import backfill, staging
from curbline.plans.cleaning import CleaningRun, run_cleaning_job
from curbline.queries.shared import raw, table
from curbline.settings import Rules
from curbline.sources import parquet
from curbline.sources.tables import Tables

_PATTERN = csv_lines.year_pattern(Rules.year)


def check_csv_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and unknown columns in each source file before loading it."""
    return csv_lines.check_headers(_read_lines(spark, data_dir), _PATTERN)


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV column's type from all values, and report fields that force a string type."""
    return csv_lines.infer_schema(_read_lines(spark, data_dir), _PATTERN)


def quarantine_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed lines that staging would silently pad, truncate or parse as nulls."""
    quarantine_dir = new_scratch_path(spark, "faulty-lines")
    return staging.quarantine_csv_lines(
        _read_lines(spark, data_dir), _PATTERN, quarantine_dir
    ).drop("line_text")


def stage_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the year's CSV files as a typed Parquet table, parsing each with its own header."""
    return staging.stage_csv_files(
        _read_lines(spark, data_dir), _PATTERN, new_scratch_path(spark, "staged")
    )


def stage_inferred_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage all columns of the year's files with inferred types, and profile them per file."""
    staging_dir = new_scratch_path(spark, "inferred")
    staged = staging.stage_inferred_csv(
        _read_lines(spark, data_dir), _PATTERN, staging_dir
    )
    file_column = staged.columns[0]
    return profiling.profile_columns(staged, file_column).withColumnRenamed(
        file_column, "file_name"
    )


def basic_trip_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add calendar and duration features to uncleaned CSV trips that began in the target year."""
    return staging.run_feature_job(_read_lines(spark, data_dir), _PATTERN, Rules.year)


def csv_to_clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full cleaning job: stage, profile and audit the CSV files, and write clean trips."""
    return _run_cleaning(spark, data_dir).clean


def csv_suspect_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job, and return the records flagged by each audit."""
    return _run_cleaning(spark, data_dir).reports["suspects"]


def csv_cleaning_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job, and return summary statistics for the numeric columns between steps."""
    return _run_cleaning(spark, data_dir).reports["stage_summaries"]


def backfill_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job for the target year and both adjacent years; return yearly totals."""
    lines = _read_lines(spark, data_dir)
    codes = Tables(spark, data_dir).codes
    years = range(Rules.year - 1, Rules.year + 2)
    return backfill.backfill_years(
        lines, codes, years, new_scratch_path(spark, "years")
    )


def stage_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a staged copy of the raw trips, and read it back."""
    return parquet.stage_parquet(
        raw(spark, data_dir), new_scratch_path(spark, "staged")
    )


def scan_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw trips using the schema stored in their Parquet files."""
    return parquet.scan_parquet(spark, Tables(spark, data_dir).path("raw_trips"))


def _run_cleaning(spark: SparkSession, data_dir: str) -> CleaningRun:
    lines = _read_lines(spark, data_dir)
    codes = Tables(spark, data_dir).codes
    staging_dir = new_scratch_path(spark, "staged")
    output_dir = new_scratch_path(spark, "clean")
    return run_cleaning_job(lines, codes, _PATTERN, Rules.year, staging_dir, output_dir)


def _read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw CSV data as one row per line."""
    return table(spark, data_dir, "trip_csv_lines")
