"""Validation and cleaning of raw trips, with a rejection reason for each dropped row.

Every transformation uses a single scan with no shuffle and supports batch and streaming input.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from curbline.functions import clock, conditions, measures
from curbline.functions.sql import all_of, column_map, case_when, string_array
from curbline.operators import features
from curbline.operators.decoding import add_labels
from curbline.operators.filters import keep_pickup_year
from curbline.schemas import PICKUP
from curbline.settings import Rules
from curbline.sources.codes import CodeLists


def filter_valid_trips(
    raw: DataFrame, codes: CodeLists, rules: Rules = Rules()
) -> DataFrame:
    """Return trips that pass every rule, with labels added and source values unchanged."""
    valid_trips = raw.filter(all_of(*conditions.value_rules(raw, rules).values()))
    return add_labels(valid_trips, codes, "inner")


def enrich_valid_trips(
    raw: DataFrame, codes: CodeLists, rules: Rules = Rules()
) -> DataFrame:
    """Return trips that pass every rule, with their source columns, labels and all features.

    Duplicates are retained. Features that a query does not use are never computed.
    """
    return _enrich(filter_valid_trips(raw, codes, rules), rules)


def enrich_and_flag_trips(
    raw: DataFrame, codes: CodeLists, rules: Rules = Rules()
) -> DataFrame:
    """Like :func:`enrich_valid_trips`, but keep all trips and flag valid ones with ``is_clean``."""
    is_valid = all_of(*conditions.cleaning_rules(raw, rules).values())
    flagged = add_labels(raw, codes).withColumns(
        column_map(is_clean=f"({is_valid}) IS TRUE")
    )
    return _enrich(flagged, rules)


def clean_trips(
    raw: DataFrame, codes: CodeLists, rules: Rules = Rules(), keep: Sequence[str] = ()
) -> DataFrame:
    """Build the clean table, with any ``keep`` columns (e.g. ``trip_id``, ``doubtful``) first."""
    return features.project_stage(enrich_valid_trips(raw, codes, rules), "clean", keep)


def to_clean_schema(
    valid_trips: DataFrame, rules: Rules = Rules(), keep: Sequence[str] = ()
) -> DataFrame:
    """Enrich rows from :func:`filter_valid_trips` and project to the :func:`clean_trips` schema."""
    return features.project_stage(_enrich(valid_trips, rules), "clean", keep)


def first_failed_rule_expr(checks: dict[str, str]) -> str:
    """Build an expression for the 1-based index of the first failed check, or null if all pass."""
    numbered = enumerate(checks.values(), start=1)
    return case_when(
        (f"({check}) IS NOT TRUE", str(rule_no)) for rule_no, check in numbered
    )


def add_failed_rule(
    raw: DataFrame, codes: CodeLists, rules: Rules = Rules()
) -> DataFrame:
    """Add ``rule_no`` and ``rule_name`` of the first failed rule. Both are null for valid trips."""
    checks = conditions.cleaning_rules(raw, rules)
    return (
        add_labels(raw, codes)
        .withColumns(column_map(rule_no=first_failed_rule_expr(checks)))
        .withColumns(column_map(rule_name=f"get({string_array(checks)}, rule_no - 1)"))
        .select(*raw.columns, "rule_no", "rule_name")
    )


def get_rejected_trips(
    raw: DataFrame, codes: CodeLists, rules: Rules = Rules()
) -> DataFrame:
    """Return exactly the rows :func:`clean_trips` drops, unchanged, with the first failed rule."""
    return add_failed_rule(raw, codes, rules).filter("rule_no IS NOT NULL")


def basic_trip_features(raw: DataFrame, year: int = Rules.year) -> DataFrame:
    """Return uncleaned trips picked up in ``year``, with pickup calendar features and duration."""
    trips = keep_pickup_year(features.parse_timestamps(raw, rename=False), year)
    derived = column_map(
        month=f"month({clock.date_of(PICKUP)})",
        pu_day=clock.weekday_label(PICKUP),
        pu_time=clock.hour_of(PICKUP),
        trip_time_min=measures.trip_minutes(trips),
    )
    return features.project_stage(trips.withColumns(derived), "basic")


def _enrich(trips: DataFrame, rules: Rules) -> DataFrame:
    return (
        features.parse_timestamps(trips, rename=False)
        .transform(features.repair_negative_amounts)
        .transform(features.add_all_features, rules)
    )
