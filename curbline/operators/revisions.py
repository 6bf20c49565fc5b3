"""Apply corrections to previously ingested trips.

A revision either replaces a trip's full record or withdraws (deletes) the trip. Revisions may be
duplicated or arrive out of order. The latest one per trip applies, with ties broken by the highest
``revision_id``.
"""

from pyspark.sql import DataFrame

from curbline.distributed.lookups import materialize_lookup
from curbline.functions import money
from curbline.functions.sql import aliased_columns
from curbline.operators.cleaning import enrich_valid_trips
from curbline.operators.panels import slice_trips
from curbline.schemas import SOURCE_COLUMNS
from curbline.settings import Rules, Selection
from curbline.sources.codes import CodeLists

REVISION_COLUMNS = ("revised_at", "revision_id", "withdrawn", *SOURCE_COLUMNS)
# Revised tables are partitioned into trip ID ranges of this size, about half a gigabyte each.
TRIPS_PER_PART = 2**24


def get_latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest revision per trip. Uses an aggregation, so it also works on a stream."""
    latest_revision = f"max_by(struct({', '.join(REVISION_COLUMNS)}), struct(revised_at, revision_id))"
    return (
        revisions.groupBy("trip_id")
        .agg(*aliased_columns(winner=latest_revision))
        .select("trip_id", "winner.*")
    )


def restate_monthly_income(
    raw: DataFrame,
    revisions: DataFrame,
    codes: CodeLists,
    rules: Rules = Rules(),
    selection: Selection = Selection(),
) -> DataFrame:
    """Compute monthly orders and income before and after revisions, in one scan of the trips."""

    def clean_and_filter(trips: DataFrame) -> DataFrame:
        selected_trips = slice_trips(enrich_valid_trips(trips, codes, rules), selection)
        return selected_trips.select("trip_id", "pu_year", "pu_month", "total_amount")

    revised_ids = (
        revisions.select("trip_id").distinct().selectExpr("*", "true AS revised")
    )
    originals = (
        clean_and_filter(raw)
        .join(materialize_lookup(revised_ids), "trip_id", "left")
        .selectExpr("* EXCEPT (revised)", "true AS before", "revised IS NULL AS after")
    )
    corrections = clean_and_filter(
        get_latest_revisions(revisions).filter("NOT withdrawn")
    ).selectExpr("*", "false AS before", "true AS after")
    aggregates = aliased_columns(
        orders_before="count_if(before)",
        orders_after="count_if(after)",
        income_before=money.sum_dollars("if(before, total_amount, NULL)"),
        income_after=money.sum_dollars("if(after, total_amount, NULL)"),
    )
    return (
        originals.unionByName(corrections)
        .groupBy("pu_year", "pu_month")
        .agg(*aggregates)
    )
