"""Streaming ingestion for the trip tables: staging, deduplication, cleaning and revisions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from curbline.distributed.lookups import join_lookup
from curbline.distributed.scratch import checkpoint
from curbline.functions import clock, money
from curbline.functions.sql import column_map, fingerprint, aliased_columns
from curbline.operators.cleaning import enrich_and_flag_trips, clean_trips
from curbline.operators.csv_lines import parse_trips
from curbline.operators.duplicates import RECORD_COLUMNS
from curbline.operators.revisions import TRIPS_PER_PART, get_latest_revisions
from curbline.schemas import PICKUP, SOURCE_COLUMNS, SOURCE_SCHEMA
from curbline.settings import Rules
from curbline.sources import csv_files
from curbline.sources.codes import CodeLists
from curbline.sources.keyed_table import KeyedTable
from curbline.streaming import sinks

_RECORD_KEY = {
    "pickup_day": f"nvl({clock.day_number(PICKUP)}, 0)",
    **fingerprint(SOURCE_COLUMNS),
}


def watch_landing_folder(
    spark: SparkSession, landing_dir: str, pattern: str, **options: str
) -> DataFrame:
    """Stream the lines of all matching files under a directory, searching recursively.

    Files must appear atomically, for example by being renamed once uploaded. ``options``, such as
    ``maxFilesPerTrigger``, are passed to Spark's text source.
    """
    reader = spark.readStream.options(**options)
    lines = reader.text(landing_dir, pathGlobFilter=pattern, recursiveFileLookup=True)
    return csv_files.add_file_metadata(lines)


def stream_csv_staging(
    raw_lines: DataFrame, table_dir: str, every: str | None = None
) -> StreamingQuery:
    """Parse each file from :func:`watch_landing_folder` using its own header and stage it once."""

    def stage_batch(batch_df: DataFrame, batch_id: int) -> None:
        lines = csv_files.number_lines(csv_files.with_line_ids(batch_df))
        trips = parse_trips(lines).withColumns(
            column_map(file_name=csv_files.BASE_NAME)
        )
        sinks.append_batch(trips, table_dir, batch_id)

    return sinks.start(
        raw_lines.writeStream.foreachBatch(stage_batch), table_dir, every
    )


def summarise_staged_files(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return row counts, pickup range and amount per file staged by :func:`stream_csv_staging`."""
    staged = sinks.read_batches(spark, table_dir, f"file_name string, {SOURCE_SCHEMA}")
    return staged.groupBy("file_name").agg(
        *aliased_columns(
            n_rows="count(*)",
            n_no_pickup=f"count_if({PICKUP} IS NULL)",
            first_pickup=f"min({PICKUP})",
            last_pickup=f"max({PICKUP})",
            amount=money.sum_dollars("abs(total_amount)"),
        )
    )


def stream_dedupe_trips(
    raw: DataFrame, table_dir: str, every: str | None = None, buckets_per_day: int = 1
) -> StreamingQuery:
    """Append each distinct record once, keeping one ``trip_id`` per group of duplicates.

    Seen records are tracked in ``_index`` as 128-bit fingerprints, partitioned by pickup day and
    hash bucket. Each batch is read once and scans only its own index partitions, never the table.

    Args:
        buckets_per_day: Fixed for the lifetime of the table. More buckets mean a few late records
            scan less of a high-volume day, but a full day is written as more files.
    """
    part_by = f"pickup_day * {buckets_per_day:d} + pmod(hash_a, {buckets_per_day:d})"
    keys = list(_RECORD_KEY)
    keys_df = raw.select(*aliased_columns(**_RECORD_KEY))
    index = KeyedTable.open_or_create(f"{table_dir}/_index", keys_df, keys, part_by)

    def append_new_records(batch_df: DataFrame, batch_id: int) -> DataFrame:
        records = batch_df.groupBy(*RECORD_COLUMNS).agg(
            *aliased_columns(trip_id="min(trip_id)")
        )
        records = checkpoint(records.withColumns(column_map(**_RECORD_KEY)))
        index_df = index.read_inserted(index.parts_of(records))
        seen_df = records.select(*keys).join(index_df, keys, "left_semi")
        new_df = join_lookup(records, seen_df, keys, "left_anti").select(
            "trip_id", *SOURCE_COLUMNS
        )
        return sinks.append_batch(new_df, table_dir, batch_id).select(
            *aliased_columns(**_RECORD_KEY)
        )

    return sinks.upsert_batches(raw, index, append_new_records, every=every)


def read_distinct_trips(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read the deduplicated records written by :func:`stream_dedupe_trips`."""
    return sinks.read_batches(spark, table_dir, f"trip_id bigint, {SOURCE_SCHEMA}")


def stream_clean_trips(
    raw: DataFrame,
    codes: CodeLists,
    table_dir: str,
    rules: Rules = Rules(),
    every: str | None = None,
) -> StreamingQuery:
    """Append every clean trip, with its ``trip_id``, to a Parquet table exactly once."""
    clean = clean_trips(raw, codes, rules, keep=["trip_id"])
    writer = clean.writeStream.format("parquet").option("path", table_dir)
    return sinks.start(writer, table_dir, every)


def stream_apply_revisions(
    raw: DataFrame,
    revisions: DataFrame,
    codes: CodeLists,
    table_dir: str,
    rules: Rules = Rules(),
    every: str | None = None,
    trips_per_partition: int = TRIPS_PER_PART,
) -> StreamingQuery:
    """Upsert a stream of revisions into a keyed clean table initialised from ``raw``.

    The streaming state holds the latest revision of each revised trip, so an older, late-arriving
    revision cannot undo an update or delete. A trip is deleted if its latest revision fails
    cleaning.
    """
    unrevised = raw.withColumns(column_map(revision_id="CAST(NULL AS BIGINT)"))
    initial_df = clean_trips(unrevised, codes, rules, keep=["trip_id", "revision_id"])
    part_by = f"trip_id DIV {trips_per_partition:d}"
    table = KeyedTable.open_or_create(table_dir, initial_df, ["trip_id"], part_by)

    latest = enrich_and_flag_trips(get_latest_revisions(revisions), codes, rules)
    return sinks.upsert_batches(
        latest, table, delete_if="withdrawn OR NOT is_clean", every=every
    )
