"""Idempotent streaming sinks: replaying a micro-batch after a restart has no additional effect."""

import json
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from curbline.distributed.scratch import checkpoint
from curbline.functions.sql import aliased_columns
from curbline.sources.keyed_table import KeyedTable
from curbline.sources.parquet import publish, scan_parquet
from curbline.sources.storage import Folder

_CHECKPOINT = "_checkpoint"


def start(
    writer: DataStreamWriter, table_dir: str, every: str | None
) -> StreamingQuery:
    """Start the query that writes to a table, or resume it from its checkpoint."""
    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    return writer.trigger(**trigger).start(
        checkpointLocation=f"{table_dir}/{_CHECKPOINT}"
    )


def append_batch(df: DataFrame, table_dir: str, batch_id: int) -> DataFrame:
    """Create or replace the table's ``batch_id`` partition and return the written rows."""
    return publish(df, f"{table_dir}/batch_id={batch_id}")


def read_batches(spark: SparkSession, table_dir: str, schema: str) -> DataFrame:
    """Read all rows written by :func:`append_batch`."""
    return scan_parquet(spark, table_dir, f"{schema}, batch_id bigint").drop("batch_id")


def upsert_batches(
    stream: DataFrame,
    table: KeyedTable,
    compute_changes: Callable[
        [DataFrame, int], DataFrame
    ] = lambda batch_df, _: batch_df,
    delete_if: str = "false",
    every: str | None = None,
) -> StreamingQuery:
    """Upsert ``compute_changes(batch_df, batch_id)`` into the table exactly once per batch.

    The table records the last committed query ID and batch ID. Other upserts between runs are safe,
    but resuming from a different checkpoint is rejected because its batches would be applied twice.
    """
    checkpoint_dir = Folder(stream.sparkSession, f"{table.path}/{_CHECKPOINT}")

    def read_query_id() -> str | None:
        metadata = (
            checkpoint_dir.read_text("metadata")
            if checkpoint_dir.has("metadata")
            else "{}"
        )
        return json.loads(metadata).get("id")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        current = {"query_id": read_query_id(), "batch_id": batch_id}
        last = table.last_batch or {**current, "batch_id": -1}
        if last == current:
            # Already committed before the restart. Run it anyway so that Spark saves its own state.
            batch_df.write.format("noop").mode("append").save()
        elif last == {**current, "batch_id": batch_id - 1}:
            table.upsert(compute_changes(batch_df, batch_id), delete_if, current)
        else:
            raise RuntimeError(
                f"{table.path} was last fed by {last}, which {current} does not follow"
            )

    if (last := table.last_batch) and last["query_id"] != read_query_id():
        raise RuntimeError(
            f"{table.path} was fed from another checkpoint than the one it now has"
        )
    return start(
        stream.writeStream.outputMode("update").foreachBatch(write_batch),
        table.path,
        every,
    )


def aggregate_incrementally(
    stream: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
    merge_exprs: Mapping[str, str],
    table_dir: str,
    part_by: str = "0",
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``aggregate`` over all rows so far in a keyed table by merging in each batch.

    The table is the only state, and each batch reads only the partitions that it updates.

    Args:
        merge_exprs: Maps each metric column to the SQL aggregate that merges its partial results.
    """
    table = KeyedTable.open_or_create(table_dir, aggregate(stream), keys, part_by)

    def compute_changes(batch_df: DataFrame, _batch_id: int) -> DataFrame:
        partial_df = checkpoint(aggregate(batch_df))
        existing_df = table.read(table.parts_of(partial_df))
        return (
            partial_df.selectExpr("*", "true AS changed")
            .union(existing_df.selectExpr("*", "false"))
            .groupBy(*keys)
            .agg(*aliased_columns(**merge_exprs, changed="bool_or(changed)"))
            .filter("changed")
        )

    return upsert_batches(stream, table, compute_changes, every=every)
