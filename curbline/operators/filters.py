"""Cleaning rules as standalone filters, for exploring source data one step at a time."""

from pyspark.sql import DataFrame

from curbline.distributed.lookups import join_lookup
from curbline.functions import clock, conditions
from curbline.functions.measures import trip_times
from curbline.functions.sql import column_map
from curbline.settings import Rules, Tariff

METER_KEY = ("trip_distance", "fare_amount", "total_amount")


def drop_null_vendor(trips: DataFrame) -> DataFrame:
    """Drop trips with a null vendor."""
    return trips.filter(conditions.HAS_VENDOR)


def keep_dropoff_year(trips: DataFrame, year: int = Rules.year) -> DataFrame:
    """Keep trips with a drop-off in ``year`` and add ``do_year``."""
    _, dropoff = trip_times(trips)
    filtered = trips.filter(clock.in_year(dropoff, year))
    return filtered.withColumns(column_map(do_year=f"year({dropoff})"))


def keep_pickup_year(trips: DataFrame, year: int = Rules.year) -> DataFrame:
    """Keep trips with a pickup in ``year``."""
    pickup, _ = trip_times(trips)
    return trips.filter(clock.in_year(pickup, year))


def keep_min_fare(trips: DataFrame, minimum: float = Rules.min_fare) -> DataFrame:
    """Keep trips whose absolute fare is at least ``minimum``."""
    return trips.filter(conditions.fare_at_least(minimum))


def keep_positive_distance(trips: DataFrame) -> DataFrame:
    """Keep trips with a positive distance."""
    return trips.filter(conditions.HAS_DISTANCE)


def drop_under_metered(
    trips: DataFrame,
    rejects: DataFrame | None = None,
    min_miles: float = Rules.meter_miles,
    tariff: Tariff = Rules.tariff,
) -> DataFrame:
    """Drop long trips that cost less than the expected metered fare.

    If ``rejects`` is given (for example, a reviewed audit list), anti-join against it on distance,
    fare and total instead. Trips with a null total are kept in both cases. Without ``rejects``,
    this is a plain filter and needs no join.
    """
    if rejects is None:
        return trips.filter(conditions.not_under_metered(min_miles, tariff))
    rejected_keys = rejects.select(*METER_KEY).distinct()
    return join_lookup(trips, rejected_keys, METER_KEY, "left_anti").select(
        *trips.columns
    )


def keep_passenger_range(
    trips: DataFrame, maximum: int = Rules.max_passengers
) -> DataFrame:
    """Keep trips with one to ``maximum`` passengers."""
    return trips.filter(conditions.valid_passenger_count(maximum))


def keep_min_duration(
    trips: DataFrame, minutes: float = Rules.min_minutes
) -> DataFrame:
    """Keep trips whose duration, rounded to whole minutes, is at least ``minutes``."""
    return trips.filter(conditions.duration_at_least(trips, minutes))
