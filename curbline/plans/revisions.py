"""Jobs that upsert revisions into a staged trip table.

Each row stores its source revision, and withdrawn trips are retained as tombstones. This lets
later merges detect and ignore stale revisions that arrive out of order.
"""

from pyspark.sql import DataFrame

from curbline.functions.sql import aliased_columns
from curbline.operators.revisions import TRIPS_PER_PART, get_latest_revisions
from curbline.schemas import SOURCE_COLUMNS
from curbline.sources.keyed_table import KeyedTable

REVISION_DEFAULTS = {
    "revised_at": "CAST(NULL AS TIMESTAMP_NTZ)",
    "revision_id": "CAST(NULL AS BIGINT)",
    "withdrawn": "false",
}


def stage_trips(
    raw: DataFrame, table_dir: str, trips_per_partition: int = TRIPS_PER_PART
) -> KeyedTable:
    """Open the staged table, creating it from ``raw`` if it does not exist."""
    trips = raw.select(
        "trip_id", *aliased_columns(**REVISION_DEFAULTS), *SOURCE_COLUMNS
    )
    partition_expr = f"trip_id DIV {trips_per_partition:d}"
    return KeyedTable.open_or_create(table_dir, trips, ["trip_id"], partition_expr)


def merge_revisions(table: KeyedTable, revisions: DataFrame) -> None:
    """Update, insert and soft-delete trips in a single atomic upsert."""
    revised_trips = table.read(table.parts_of(revisions)).filter(
        "revision_id IS NOT NULL"
    )
    current_versions = revised_trips.selectExpr(
        "trip_id", "struct(revised_at, revision_id) AS standing"
    )
    table.upsert(
        get_latest_revisions(revisions)
        .join(current_versions, "trip_id", "left")
        .filter("standing IS NULL OR struct(revised_at, revision_id) > standing")
    )


def read_current_trips(table: KeyedTable) -> DataFrame:
    """Return current trips, excluding tombstones. ``revision_id`` is null for unrevised trips."""
    return table.read().filter("NOT withdrawn").drop("revised_at", "withdrawn")
