"""Data profiling queries for the raw trips, by column and by delivery."""

from pyspark.sql import DataFrame, SparkSession

from curbline.operators import deliveries, profiling
from curbline.operators.cleaning import clean_trips
from curbline.queries.shared import clean, raw, table
from curbline.schemas import SOURCE_COLUMNS
from curbline.sources import codes
from curbline.sources.codes import CODE_COLUMNS
from curbline.sources.parquet import scan_parquet
from curbline.sources.tables import Tables


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 raw trips, ordered by ``trip_id``."""
    return profiling.preview(raw(spark, data_dir), order_by=["trip_id"])


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts of the raw table."""
    return profiling.table_shape(raw(spark, data_dir))


def schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the schema and size of the trip table before and after cleaning."""
    tables = Tables(spark, data_dir)
    raw_df = scan_parquet(spark, tables.path("raw_trips")).drop("trip_id", "file_month")
    return profiling.schema_report(
        {"raw": raw_df, "clean": clean_trips(raw_df, tables.codes)}
    )


def summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, stddev, min, max and exact quartiles of each source column."""
    return profiling.summary_stats(raw(spark, data_dir).selectExpr(*SOURCE_COLUMNS))


def stage_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the distributions of the main measures at each cleaning stage."""
    return profiling.stage_summaries(raw(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per source column, overall and in rows with a null vendor."""
    return profiling.null_profile(raw(spark, data_dir).selectExpr(*SOURCE_COLUMNS))


def code_domain_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each vendor, rate, payment and trip code and check it against its lookup table."""
    lookups = {name: table(spark, data_dir, f"{name}_codes") for name in CODE_COLUMNS}
    return profiling.code_domain_profile(raw(spark, data_dir), lookups)


def code_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the codes against the built-in lookup tables instead of the feed's own."""
    lookups = {name: codes.code_table(spark, name) for name in CODE_COLUMNS}
    return profiling.code_domain_profile(raw(spark, data_dir), lookups)


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each source column, per delivery and overall."""
    return profiling.approx_distinct_profile(raw(spark, data_dir))


def approx_frequent_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distance/fare pairs in at least 0.15% of rows to detect stuck meters and defaults."""
    columns = ["trip_distance", "fare_amount"]
    frequent_df = profiling.find_frequent_values(
        raw(spark, data_dir), columns, min_share=0.0015
    )
    return frequent_df.withColumnRenamed("n_rows", "approx_rows")


def file_time_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each delivery's time range and its counts of late and future-dated trips."""
    return deliveries.file_time_profile(raw(spark, data_dir))


def vendor_feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of over four hours in a vendor's pickups, and the null-vendor rows in each."""
    tables = Tables(spark, data_dir)
    return deliveries.vendor_feed_gaps(tables.raw, tables.read("vendor_codes"))


def monthly_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution drift in distance, fare and duration between consecutive deliveries."""
    return deliveries.monthly_distribution_drift(clean(spark, data_dir))
