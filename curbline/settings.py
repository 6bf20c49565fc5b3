"""Job parameters: validation thresholds and filters."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date


@dataclass(frozen=True)
class Tariff:
    """Meter rates: ``base`` plus ``step_fare`` for every completed ``step_miles``."""

    base: float = 2.5
    step_miles: float = 0.2
    step_fare: float = 0.5

    def __post_init__(self) -> None:
        if self.step_miles <= 0:
            raise ValueError(f"step_miles must be positive, not {self.step_miles}")


@dataclass(frozen=True)
class Rules:
    """Validation rules for cleaning trips.

    Attributes:
        year: The required drop-off year.
        min_fare: The minimum fare in dollars, checked after negative amounts are repaired.
        meter_miles: The distance above which the fare must be at least the ``tariff`` fare.
        max_passengers: The maximum passenger count (a cab's seating capacity).
        min_minutes: The minimum duration, compared with the duration in rounded minutes.
        min_mph, max_mph: Trips outside this speed range are flagged but not dropped.
    """

    year: int = 2020
    min_fare: float = 2.5
    meter_miles: float = 40
    max_passengers: int = 4
    min_minutes: float = 1
    min_mph: float = 3
    max_mph: float = 100
    tariff: Tariff = Tariff()


@dataclass(frozen=True)
class DateRange:
    """An inclusive pickup date range. ``end`` must be at least ``min_days`` after ``start``."""

    start: date = date(2019, 12, 31)
    end: date = date(2020, 12, 31)
    min_days: int = 30

    def __post_init__(self) -> None:
        if (self.end - self.start).days < self.min_days:
            raise ValueError(
                f"{self.start} to {self.end} is shorter than {self.min_days} days"
            )

    @property
    def n_days(self) -> int:
        """The number of days in the range, including both endpoints."""
        return (self.end - self.start).days + 1


@dataclass(frozen=True)
class Selection:
    """Dashboard filter values.

    Attributes:
        vendors, payments: The labels to match. ``None`` matches all; an empty list matches none.
        passengers: The minimum and maximum passenger count, inclusive.
        dates: The pickup date range; ``None`` disables the filter.
    """

    vendors: Sequence[str] | None = None
    payments: Sequence[str] | None = ("Credit card", "Cash")
    passengers: tuple[int, int] = (1, 2)
    dates: DateRange | None = None

    def __post_init__(self) -> None:
        if isinstance(self.vendors, str) or isinstance(self.payments, str):
            raise TypeError(
                "vendors and payments are lists of labels, not single labels"
            )
