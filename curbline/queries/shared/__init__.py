"""Input readers shared by the queries."""

from pyspark.sql import DataFrame, SparkSession

from curbline.operators.cleaning import enrich_valid_trips
from curbline.sources.tables import Tables


def raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw trips."""
    return Tables(spark, data_dir).raw


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean trips with all source columns and derived features."""
    tables = Tables(spark, data_dir)
    return enrich_valid_trips(tables.raw, tables.codes)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table by name."""
    return Tables(spark, data_dir).read(name)
