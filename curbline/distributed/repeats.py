"""Cheap hash-based prefilters for jobs that look for a small number of duplicate keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from curbline.distributed.lookups import join_lookup
from curbline.distributed.scratch import checkpoint
from curbline.functions.sql import inline_records, column_map


def find_duplicate_candidates(
    df: DataFrame, key_hash: str, extra_hashes: Sequence[str] = ()
) -> DataFrame:
    """Return the rows whose ``key_hash`` occurs more than once.

    Counting only hashes shuffles far less data than full rows would. Hash collisions can cause
    false positives but never false negatives, so the caller must still compare the values.

    Args:
        extra_hashes: Additional nullable hash expressions that are counted for each row but are not
            used as its join key.
    """
    hashes = df.selectExpr(
        f"explode(array({', '.join([key_hash, *extra_hashes])})) AS _key"
    )
    duplicate_hashes = hashes.dropna().groupBy("_key").count().filter("count > 1")
    keyed = df.withColumns(column_map(_key=key_hash))
    return join_lookup(keyed, duplicate_hashes, ["_key"], row_counts="count").drop(
        "_key"
    )


def find_duplicate_candidates_by_key_or_id(
    df: DataFrame, row_id: str, key_hash: str, extra_hashes: Sequence[str] = ()
) -> DataFrame:
    """Like :func:`find_duplicate_candidates`, but also return rows with a duplicate ``row_id``.

    No excluded row shares an id with a returned row, so decisions the caller makes by id affect
    only the returned rows. Keys and ids are counted in a single pass.
    """
    id_hash = f"xxhash64({row_id})"
    hash_records = [
        {"_key": expr, "is_id": expr == id_hash}
        for expr in (id_hash, key_hash, *extra_hashes)
    ]
    counts = (
        df.selectExpr(inline_records(hash_records))
        .dropna()
        .groupBy("_key", "is_id")
        .count()
    )
    duplicate_hashes = checkpoint(counts.filter("count > 1"))
    duplicate_ids = duplicate_hashes.filter("is_id").selectExpr(
        "_key AS _id", "count", "true AS _shares_id"
    )
    duplicate_keys = duplicate_hashes.filter("NOT is_id").selectExpr(
        "_key", "count", "true AS _shares_key"
    )

    flagged = df.withColumns(column_map(_id=id_hash, _key=key_hash))
    flagged = join_lookup(flagged, duplicate_ids, ["_id"], "left", row_counts="count")
    flagged = join_lookup(flagged, duplicate_keys, ["_key"], "left", row_counts="count")
    candidates = flagged.filter("_shares_id OR _shares_key")
    return candidates.drop("_id", "_key", "_shares_id", "_shares_key")
