"""Deduplicate trip records, detect repeated trips and match reversals to charges."""

from pyspark.sql import DataFrame

from curbline.distributed.aggregation import run_sort_aggregate
from curbline.distributed.lookups import join_lookup
from curbline.distributed.running import rank_within_groups
from curbline.distributed.scratch import checkpoint
from curbline.functions.sql import column_map, fingerprint, aliased_columns
from curbline.schemas import DROPOFF, PICKUP, ROUTE, SOURCE_COLUMNS

RIDE_COLUMNS = (PICKUP, DROPOFF, *ROUTE, "trip_distance")
# Pickup time goes first: sorts compare the leading column fastest, and it distinguishes most rows.
RECORD_COLUMNS = tuple(dict.fromkeys([PICKUP, *SOURCE_COLUMNS]))

_IS_CHARGE = "fare_amount > 0 AND total_amount > 0"
_IS_REVERSAL = "fare_amount < 0 AND total_amount < 0"


def dedupe_trips(raw: DataFrame) -> DataFrame:
    """Deduplicate on all source columns, keeping the first delivered row and adding ``n_copies``.

    Duplicates are partially aggregated before the shuffle, so heavily duplicated records are
    cheaper to process and do not cause skew.
    """
    return (
        raw.groupBy(*RECORD_COLUMNS)
        .agg(
            *aliased_columns(
                first="min(struct(file_month, trip_id))", n_copies="count(*)"
            )
        )
        .selectExpr("first.trip_id", "first.file_month", *SOURCE_COLUMNS, "n_copies")
    )


def doubled_trip_groups(raw: DataFrame) -> DataFrame:
    """Return counts and fare statistics for records with the same times, zones and distance.

    Records are partially aggregated before a single shuffle. Only a trip's distinct fares are held
    in memory, regardless of how many duplicates it has.
    """
    count_exprs = {"n_rows": "count(*)", "n_null_vendor": "count_if(vendorid IS NULL)"}
    # collect_set treats each NaN as distinct, so track NaN separately. Adding 0 turns -0.0 into 0.0.
    fare_aggs = aliased_columns(
        numbers="collect_set(nanvl(fare_amount, NULL) + 0)",
        has_nan="bool_or(isnan(fare_amount))",
    )
    fare_metrics = aliased_columns(
        n_fares="bigint(size(fares))",
        min_fare="array_min(fares)",
        max_fare="array_max(fares)",
    )
    return run_sort_aggregate(
        raw.groupBy(*RIDE_COLUMNS)
        .agg(*aliased_columns(first_trip_id="min(trip_id)", **count_exprs), *fare_aggs)
        .filter("n_rows > 1")
        .withColumns(
            column_map(
                fares="if(has_nan, array_append(numbers, double('NaN')), numbers)"
            )
        )
        .select("first_trip_id", *RIDE_COLUMNS, *count_exprs, *fare_metrics)
    )


def match_reversals(raw: DataFrame) -> DataFrame:
    """Return each reversal (negative fare and total) with its matching ``charge_trip_id``, if any.

    Reversals match charges on vendor, times, zones, distance, and absolute fare and total. Within
    each match key, the k-th reversal is paired with the k-th charge, ordered by ``trip_id``.
    An unmatched reversal is more likely a sign error.
    """
    # Shuffle a fingerprint of the match key, which is much narrower than the original columns.
    match_key = fingerprint(
        [*RIDE_COLUMNS, "vendorid", "abs(fare_amount)", "abs(total_amount)"]
    )
    transactions = raw.filter(f"({_IS_REVERSAL}) OR ({_IS_CHARGE})").select(
        *aliased_columns(**match_key, is_reversal="total_amount < 0"),
        "trip_id",
        "total_amount",
    )
    reversal_hashes = (
        transactions.groupBy("hash_a")
        .agg(*aliased_columns(n_rows="count(*)", is_reversed="bool_or(is_reversal)"))
        .filter("is_reversed")
        .drop("is_reversed")
    )
    candidates = join_lookup(
        transactions, reversal_hashes, ["hash_a"], row_counts="n_rows"
    )
    ranked = checkpoint(
        rank_within_groups(
            checkpoint(candidates), [*match_key, "is_reversal"], ["trip_id"], "turn"
        )
    )
    charges = ranked.filter("NOT is_reversal").selectExpr(
        *match_key, "turn", "trip_id AS charge_trip_id"
    )
    return (
        ranked.filter("is_reversal")
        .join(charges, [*match_key, "turn"], "left")
        .select("trip_id", "charge_trip_id", "total_amount")
    )
