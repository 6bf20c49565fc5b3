"""Data quality predicates shared by the cleaning filters, audits and reports.

A trip passes only if the predicate is true, so a null fails every check except under-metering.
"""

from pyspark.sql import DataFrame

from curbline.functions import clock, measures
from curbline.functions.sql import all_of, double
from curbline.settings import Rules, Tariff

HAS_VENDOR = "vendorid IS NOT NULL"
HAS_DISTANCE = "trip_distance > 0"

# Evaluated after joining the code lookup tables: a null label means the code is unknown.
CODE_RULES = {
    "vendor_code": "vendor IS NOT NULL",
    "payment_code": "payment IS NOT NULL",
    "trip_code": "trip IS NOT NULL",
}


def fare_at_least(min_fare: float) -> str:
    """Check that the fare meets the minimum. A negative sign is treated as a data entry error."""
    return f"abs(fare_amount) >= {double(min_fare)}"


def not_under_metered(min_miles: float, tariff: Tariff) -> str:
    """Check that the trip is not under-metered, or has no total to confirm the low fare."""
    return f"({measures.under_metered(min_miles, tariff)} AND total_amount IS NOT NULL) IS NOT TRUE"


def valid_passenger_count(max_passengers: int) -> str:
    """Check that the passenger count is between 1 and ``max_passengers``, inclusive."""
    return f"passenger_count >= 1 AND passenger_count <= {max_passengers:d}"


def duration_at_least(trips: DataFrame, min_minutes: float) -> str:
    """Check that the rounded duration is at least ``min_minutes``; 30 seconds rounds up to 1."""
    return f"{measures.trip_minutes(trips)} >= {double(min_minutes)}"


def value_rules(trips: DataFrame, rules: Rules) -> dict[str, str]:
    """Return the predicates on a trip's own values, keyed by rule name, in evaluation order."""
    _, dropoff = measures.trip_times(trips)
    return {
        "null_vendor": HAS_VENDOR,
        "dropoff_year": clock.in_year(dropoff, rules.year),
        "min_fare": fare_at_least(rules.min_fare),
        "distance": HAS_DISTANCE,
        "under_metered": not_under_metered(rules.meter_miles, rules.tariff),
        "passengers": valid_passenger_count(rules.max_passengers),
        "duration": duration_at_least(trips, rules.min_minutes),
    }


def cleaning_rules(trips: DataFrame, rules: Rules) -> dict[str, str]:
    """Return all ten rules in order: value rules, then code rules."""
    return value_rules(trips, rules) | CODE_RULES


def cumulative_rule_conditions(trips: DataFrame, rules: Rules) -> dict[str, str]:
    """Map each value rule to a predicate for passing both it and all preceding rules."""
    checks = value_rules(trips, rules)
    predicates = list(checks.values())
    return {name: all_of(*predicates[:i]) for i, name in enumerate(checks, start=1)}
