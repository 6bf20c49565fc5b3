"""Derived columns computed from a single trip record."""

from pyspark.sql import DataFrame

from curbline.functions import clock
from curbline.functions.sql import all_of, double
from curbline.schemas import DROPOFF, PICKUP
from curbline.settings import Tariff


def trip_times(trips: DataFrame) -> tuple[str, str]:
    """Return the pickup and drop-off timestamps, parsing the raw columns if necessary."""
    if "pu_datetime" in trips.columns:
        return "pu_datetime", "do_datetime"
    return clock.parse_timestamp_ntz(PICKUP), clock.parse_timestamp_ntz(DROPOFF)


def trip_seconds(trips: DataFrame) -> str:
    """Return the duration in seconds, using the existing column if present."""
    if "trip_dur_second" in trips.columns:
        return "trip_dur_second"
    return clock.seconds_between(*trip_times(trips))


def trip_minutes(trips: DataFrame) -> str:
    """Return the duration in whole minutes, using the existing column if present."""
    if "trip_dur_minute" in trips.columns:
        return "trip_dur_minute"
    return clock.round_to_minutes(trip_seconds(trips))


def calendar_parts(trips: DataFrame) -> dict[str, str]:
    """Return year, month, hour and minute columns for pickup (``pu_``) and drop-off (``do_``)."""
    parts = {}
    for prefix, timestamp in zip(("pu", "do"), trip_times(trips)):
        parts[f"{prefix}_year"] = f"year({clock.date_of(timestamp)})"
        parts[f"{prefix}_month"] = f"month({clock.date_of(timestamp)})"
        parts[f"{prefix}_hour"] = clock.hour_of(timestamp)
        parts[f"{prefix}_minute"] = clock.minute_of(timestamp)
    return parts


def date_labels(trips: DataFrame) -> dict[str, str]:
    """Return formatted date and weekday columns for pickup and drop-off."""
    labels = {}
    for prefix, timestamp in zip(("pu", "do"), trip_times(trips)):
        labels[f"{prefix}_date"] = clock.date_label(timestamp)
        labels[f"{prefix}_day"] = clock.weekday_label(timestamp)
    return labels


def speed(minutes: str) -> str:
    """Compute the average speed in miles per hour, or null for a zero-minute trip."""
    return f"try_divide(trip_distance, {minutes} / 60)"


def speed_outlier_flag(mph: str, min_mph: float, max_mph: float) -> str:
    """Return 1 for a speed outside ``min_mph`` to ``max_mph``, or 0 if it is in range or null."""
    return f"if({mph} < {double(min_mph)} OR {mph} > {double(max_mph)}, 1, 0)"


def metered_fare(tariff: Tariff) -> str:
    """Compute the expected metered fare for the trip's distance.

    The steps are counted in binary floating point, so 40.4 miles are 201 fifths of a mile, not
    202. Published clean tables depend on this; do not rearrange the arithmetic.
    """
    steps = f"floor(trip_distance / {double(tariff.step_miles)})"
    return f"({double(tariff.base)} + {steps} * {double(tariff.step_fare)})"


def under_metered(min_miles: float, tariff: Tariff) -> str:
    """Check whether a trip is longer than ``min_miles`` and cost less than its metered fare."""
    return all_of(
        f"trip_distance > {double(min_miles)}",
        f"abs(fare_amount) < {metered_fare(tariff)}",
    )
