"""Read CSV files as a typed table or as numbered lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from curbline.distributed.lookups import materialize_lookup
from curbline.distributed.scratch import checkpoint
from curbline.functions.sql import column_map, identifier, aliased_columns
from curbline.sources.storage import Folder

MIN_SPLITS_SETTING = "spark.sql.files.minPartitionNum"
BASE_NAME = "substring_index(file_name, '/', -1)"
_TIMESTAMP_NTZ_FORMAT = "yyyy-MM-dd[ ]['T']HH:mm:ss[.SSSSSS]"


def scan_csv(
    spark: SparkSession, glob: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read all CSV files matching a glob as one table, inferring the schema if none is given.

    Intended for quick exploration of files with the same header. Reading a column fails on a header
    mismatch instead of silently returning the wrong field. For deliveries with schema drift, stage
    the result of :func:`read_csv_lines` instead.

    Args:
        schema: Target names and types for all columns, in header order.
    """
    reader = spark.read.options(header=True, enforceSchema=False)
    if schema is not None:
        target_schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )
        columns = zip(reader.csv(glob).columns, target_schema, strict=True)
        read_schema = StructType(
            [StructField(name, field.dataType) for name, field in columns]
        )
        return reader.schema(read_schema).csv(glob).toDF(*target_schema.names)

    # Use timestamp_ntz, since inference would wrongly assume the session time zone.
    inferred_df = reader.csv(
        glob, inferSchema=True, timestampFormat=_TIMESTAMP_NTZ_FORMAT
    )
    ntz_schema = ", ".join(
        f"{identifier(name)} {'timestamp_ntz' if dtype == 'timestamp' else dtype}"
        for name, dtype in inferred_df.dtypes
    )
    return reader.schema(ntz_schema).csv(glob)


def read_csv_lines(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Read matching files as rows of ``line_id``, ``file_name``, ``line_no`` and ``line_text``.

    Large files are read in parallel. Line numbering requires deterministic file splits, which Spark
    produces when ``spark.sql.files.minPartitionNum`` is set. Otherwise the splits depend on the
    number of executors, so the lines are checkpointed first.
    """
    if not Folder(spark, folder).has(pattern):
        raise FileNotFoundError(f"nothing in {folder} matches {pattern}")
    lines = with_line_ids(
        add_file_metadata(spark.read.text(folder, pathGlobFilter=pattern))
    )
    if spark.conf.get(MIN_SPLITS_SETTING, None) is None:
        lines = checkpoint(lines)
    return number_lines(lines).withColumns(column_map(file_name=BASE_NAME))


def add_file_metadata(lines: DataFrame) -> DataFrame:
    """Add the file path and split start offset to each line of a text source."""
    return lines.select(
        *aliased_columns(
            file_name="url_decode(replace(_metadata.file_path, '+', '%2B'))",
            split_start="_metadata.file_block_start",
            line_text="value",
        )
    )


def with_line_ids(lines: DataFrame) -> DataFrame:
    """Add a ``line_id`` that is consecutive within each file split."""
    return lines.withColumns(column_map(line_id="monotonically_increasing_id()"))


def number_lines(lines: DataFrame) -> DataFrame:
    """Number each file's lines from 1, shuffling only one count per split.

    ``lines`` is read twice and must have the same splits both times, as a micro-batch does.
    """
    split_stats = lines.groupBy("file_name", "split_start").agg(
        *aliased_columns(last_id="max(line_id)", n_lines="count(*)")
    )
    offsets = split_stats.selectExpr(
        "file_name",
        "split_start",
        "sum(n_lines) OVER (PARTITION BY file_name ORDER BY split_start) - last_id AS shift",
    )
    return lines.join(
        materialize_lookup(offsets), ["file_name", "split_start"]
    ).selectExpr("line_id", "file_name", "line_id + shift AS line_no", "line_text")
