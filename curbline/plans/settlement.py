"""Remove duplicates, cancellations and near duplicates from clean trips, and reconcile counts."""

from pyspark.sql import DataFrame, Observation

from curbline.distributed.lookups import join_lookup
from curbline.distributed.scratch import checkpoint, spill
from curbline.functions import money
from curbline.functions.sql import aliased_columns
from curbline.operators.cleaning import to_clean_schema, clean_trips, filter_valid_trips
from curbline.operators.combining import union_by_name
from curbline.operators.duplicates import dedupe_trips, match_reversals
from curbline.operators.near_duplicates import (
    near_duplicate_clusters,
    suspected_repeats,
)
from curbline.settings import Rules
from curbline.sources.codes import CodeLists
from curbline.sources.parquet import publish_all


def find_redundant_records(trips: DataFrame) -> DataFrame:
    """Return the ``trip_id`` and removal reason (``fate``) of each redundant record.

    ``copy`` marks a duplicate of an earlier record, ``cancelled`` a reversal and its matching
    charge, and ``echo`` a near duplicate of a record with a lower id. Each check runs only on the
    records that passed the previous checks, using their original values and signs.
    """
    deduplicated = spill(dedupe_trips(trips))
    exact_duplicates = trips.select("trip_id").join(
        deduplicated, "trip_id", "left_anti"
    )
    cancelled = checkpoint(
        match_reversals(deduplicated)
        .filter("charge_trip_id IS NOT NULL")
        .selectExpr("explode(array(trip_id, charge_trip_id)) AS trip_id")
    )
    uncancelled = join_lookup(deduplicated, cancelled, ["trip_id"], "left_anti")
    near_duplicates = near_duplicate_clusters(uncancelled).filter(
        "trip_id <> cluster_id"
    )
    ids_by_reason = {
        "copy": exact_duplicates,
        "cancelled": cancelled,
        "echo": near_duplicates,
    }
    return union_by_name(
        ids.selectExpr("trip_id", f"'{reason}' AS fate")
        for reason, ids in ids_by_reason.items()
    )


def reconcile_clean_trips(
    raw: DataFrame, codes: CodeLists, output_dir: str, rules: Rules = Rules()
) -> DataFrame:
    """Split the clean trips into ``kept`` and ``removed`` tables, overwriting any existing output.

    Returns trip counts and income per pickup month and ``fate``, after verifying that the number
    of rows written matches the number of clean trips.
    """
    # Most trips have no potential match and are always kept, so only check duplicate candidates.
    candidates = spill(suspected_repeats(filter_valid_trips(raw, codes, rules)))
    removal_reasons = checkpoint(find_redundant_records(candidates))
    removed = join_lookup(
        to_clean_schema(candidates, rules, keep=["trip_id"]),
        removal_reasons,
        ["trip_id"],
    )

    # Unique join keys prevent fan-out, so the clean trips can be counted during the write.
    redundant_ids = removal_reasons.selectExpr(
        "trip_id", "true AS is_surplus"
    ).distinct()
    clean = clean_trips(raw, codes, rules, keep=["trip_id"])
    observation = Observation()
    flagged = join_lookup(clean, redundant_ids, ["trip_id"], "left").observe(
        observation, *aliased_columns(n="count(*)")
    )
    retained = flagged.filter("is_surplus IS NULL").drop("is_surplus")
    published = publish_all({"kept": retained, "removed": removed}, output_dir)

    summary = checkpoint(
        union_by_name(
            [published["kept"].selectExpr("*", "'kept' AS fate"), published["removed"]]
        )
        .groupBy("pu_year", "pu_month", "fate")
        .agg(
            *aliased_columns(
                n_trips="count(*)", income=money.sum_dollars("total_amount")
            )
        )
    )
    n_written = summary.selectExpr("nvl(sum(n_trips), 0)").first()[0]
    n_clean = observation.get["n"]
    if n_written != n_clean:
        raise RuntimeError(
            f"{n_written} kept and removed trips do not make {n_clean} clean ones"
        )
    return summary
