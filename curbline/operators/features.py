"""Data corrections and derived columns. These transforms never add or remove rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from curbline.functions import clock, measures
from curbline.functions.sql import column_map, identifier
from curbline.schemas import DROPOFF, PICKUP, SOURCE_TYPES, STAGE_COLUMNS
from curbline.settings import Rules, Tariff


def conform_types(trips: DataFrame) -> DataFrame:
    """Conform source columns to their declared names and types; failed casts become null.

    Use after schema inference, where one malformed value makes a whole column a string. Missing
    source columns are added as nulls, and other columns are unchanged.
    """
    existing_columns = {name.lower() for name in trips.columns}
    columns = {
        name: f"try_cast({name if name in existing_columns else 'NULL'} AS {data_type})"
        for name, data_type in SOURCE_TYPES.items()
    }
    return trips.withColumns(column_map(**columns))


def parse_timestamps(trips: DataFrame, rename: bool = True) -> DataFrame:
    """Parse pickup and drop-off times as ``TIMESTAMP_NTZ``; unparseable values become null.

    With ``rename``, they become ``pu_datetime`` and ``do_datetime``, making later calls a no-op.
    """
    if "pu_datetime" in trips.columns:
        return trips
    parsed = trips.withColumns(
        column_map(**{c: clock.parse_timestamp_ntz(c) for c in (PICKUP, DROPOFF)})
    )
    if rename:
        return parsed.withColumnsRenamed(
            {PICKUP: "pu_datetime", DROPOFF: "do_datetime"}
        )
    return parsed


def repair_negative_amounts(
    trips: DataFrame, columns: Sequence[str] = ("fare_amount", "total_amount")
) -> DataFrame:
    """Replace each column with its absolute value, treating negatives as data entry errors."""
    return trips.withColumns(
        column_map(**{name: f"abs({identifier(name)})" for name in columns})
    )


def add_calendar_parts(trips: DataFrame) -> DataFrame:
    """Add year, month, hour and minute of the pickup (``pu_``) and drop-off (``do_``)."""
    return trips.withColumns(column_map(**measures.calendar_parts(trips)))


def add_date_labels(trips: DataFrame) -> DataFrame:
    """Add ``pu_date`` and ``do_date`` as strings, and the weekdays ``pu_day`` and ``do_day``."""
    return trips.withColumns(column_map(**measures.date_labels(trips)))


def add_duration_seconds(trips: DataFrame, time_zone: str | None = None) -> DataFrame:
    """Add ``trip_dur_second``. Pass the meters' ``time_zone`` to correct for DST transitions."""
    seconds = clock.seconds_between(*measures.trip_times(trips), time_zone)
    return trips.withColumns(column_map(trip_dur_second=seconds))


def add_duration_minutes(trips: DataFrame) -> DataFrame:
    """Add ``trip_dur_minute``, the duration in minutes, rounded half away from zero."""
    minutes = clock.round_to_minutes(measures.trip_seconds(trips))
    return trips.withColumns(column_map(trip_dur_minute=minutes))


def add_metered_fare(trips: DataFrame, tariff: Tariff = Rules.tariff) -> DataFrame:
    """Add ``metered_fare``, the expected fare for the trip distance under ``tariff``."""
    return trips.withColumns(column_map(metered_fare=measures.metered_fare(tariff)))


def add_avg_velocity(trips: DataFrame) -> DataFrame:
    """Add ``avg_velocity`` in miles per hour, using the duration rounded to minutes."""
    return trips.withColumns(
        column_map(avg_velocity=measures.speed(measures.trip_minutes(trips)))
    )


def flag_doubtful(
    trips: DataFrame, low: float = Rules.min_mph, high: float = Rules.max_mph
) -> DataFrame:
    """Add ``doubtful``: 1 for a trip slower than ``low`` or faster than ``high``, else 0."""
    mph = measures.speed(measures.trip_minutes(trips))
    return trips.withColumns(
        column_map(doubtful=measures.speed_outlier_flag(mph, low, high))
    )


def add_all_features(trips: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Add any missing calendar, duration and speed columns in a single projection."""
    minutes = measures.trip_minutes(trips)
    columns = {
        **measures.calendar_parts(trips),
        **measures.date_labels(trips),
        "trip_dur_second": measures.trip_seconds(trips),
        "trip_dur_minute": minutes,
        "avg_velocity": measures.speed(minutes),
        "doubtful": measures.speed_outlier_flag(
            measures.speed(minutes), rules.min_mph, rules.max_mph
        ),
    }
    existing_columns = set(trips.columns)
    return trips.selectExpr(
        "*", *(f"{v} AS {k}" for k, v in columns.items() if k not in existing_columns)
    )


def project_stage(trips: DataFrame, stage: str, keep: Sequence[str] = ()) -> DataFrame:
    """Select the ``keep`` columns, then those for ``stage``: fare, features, clean or basic."""
    if stage not in STAGE_COLUMNS:
        raise ValueError(
            f"stage must be one of {', '.join(STAGE_COLUMNS)}, not {stage!r}"
        )
    return trips.selectExpr(
        *map(identifier, dict.fromkeys([*keep, *STAGE_COLUMNS[stage]]))
    )
