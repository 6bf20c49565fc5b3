"""Daily pickup forecasts per zone.

A forecast is the product of the recent citywide weekly level, the zone's share of it and the zone's
day-of-week share. High-volume zones rely on their own counts. Low-volume zones have noisy counts,
so they are shrunk towards their long-run share and the citywide weekly seasonality. The level's
half-life is selected by backtesting on the history: shorter after a shock, longer in stable periods.
"""

import math
from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame

from curbline.distributed.scratch import checkpoint
from curbline.functions import clock
from curbline.functions.sql import column_map, double, aliased_columns

# Exponential decay half-lives, in weeks.
_LEVEL_HALF_LIVES = (0.1, 0.25, 0.5, 1, 2, 4, 8)
_BACKTEST_HALF_LIFE = 4
_SEASONAL_HALF_LIFE = 12
# Weighted pickup counts at which a zone's own estimate gets 50% weight. Zones differ far more
# in weekly seasonality than in growth, so seasonality needs much less shrinkage.
_LEVEL_SHRINKAGE = 400
_SEASONAL_SHRINKAGE = 70


def forecast_zone_demand(
    clean: DataFrame,
    first_day: date = date(2020, 1, 1),
    last_day: date = date(2020, 11, 30),
    horizon: int = 14,
) -> DataFrame:
    """Return the ``forecast`` and actual ``n_pickups`` per zone for the days after ``last_day``.

    Forecasts use only the pickups from ``first_day`` through ``last_day``, and cover the zones
    with at least one pickup in that period.
    """
    start = clock.date_literal(first_day)
    end = clock.date_literal(last_day)
    daily = checkpoint(
        clean.dropna(subset="pulocationid")
        .groupBy("pulocationid", "pu_date")
        .agg(*aliased_columns(n_pickups="count(*)"))
        .withColumns(column_map(pu_date="date(pu_date)"))
    )
    history = daily.filter(f"pu_date BETWEEN {start} AND {end}").withColumns(
        column_map(weeks_ago=f"datediff({end}, pu_date) div 7")
    )
    n_days = (last_day - first_day).days + 1
    half_life = _select_half_life(history, n_days // 7, math.ceil(horizon / 7))
    counts = _weighted_counts(half_life)
    forecast_dates = clock.explode_date_range(
        last_day + timedelta(1), last_day + timedelta(horizon)
    )
    return (
        history.groupBy("pulocationid")
        .agg(*counts)
        .withColumn("city", history.agg(*counts).selectExpr("struct(*)").scalar())
        .selectExpr("*", f"{forecast_dates} AS pu_date")
        .join(daily.filter(f"pu_date > {end}"), ["pulocationid", "pu_date"], "left")
        .selectExpr(
            "pulocationid",
            "pu_date",
            "coalesce(n_pickups, 0) AS n_pickups",
            f"{_expected_pickups(n_days, half_life)} AS forecast",
        )
    )


def _select_half_life(history: DataFrame, n_weeks: int, weeks_ahead: int) -> float:
    """Select the half-life with the lowest recency-weighted backtest error on citywide totals."""
    totals = dict(history.groupBy("weeks_ago").sum("n_pickups").collect())
    weekly = np.array([totals.get(age, 0) for age in range(n_weeks)], float)

    def mse(half_life: float, origin: int) -> float:
        level = np.average(
            weekly[origin:], weights=0.5 ** (np.arange(n_weeks - origin) / half_life)
        )
        return np.mean((weekly[max(origin - weeks_ahead, 0) : origin] - level) ** 2)

    def backtest(half_life: float) -> float:
        origins = range(1, n_weeks)
        return sum(
            mse(half_life, age) * 0.5 ** (age / _BACKTEST_HALF_LIFE) for age in origins
        )

    return min(_LEVEL_HALF_LIVES, key=backtest)


def _expected_pickups(n_days: int, half_life: float) -> str:
    """Build the ``pu_date`` forecast expression from ``n_days`` of zone and citywide counts."""
    weighted_weeks = sum(0.5 ** (age // 7 / half_life) for age in range(n_days)) / 7
    baseline = "city.level * habit / city.habit"
    growth = f"(level + {_LEVEL_SHRINKAGE}) / ({baseline} + {_LEVEL_SHRINKAGE})"
    seasonal_prior = (
        f"{_SEASONAL_SHRINKAGE} * city.rhythm[weekday(pu_date)] / city.habit"
    )
    day_share = f"(rhythm[weekday(pu_date)] + {seasonal_prior}) / (habit + {_SEASONAL_SHRINKAGE})"
    return f"{baseline} * {growth} / {double(weighted_weeks)} * {day_share}"


def _weighted_counts(half_life: float) -> list[Column]:
    """Build decayed pickup sums: short-term (``level``), long-term, and long-term per weekday."""
    long_term = f"n_pickups * pow(0.5, weeks_ago / {_SEASONAL_HALF_LIFE})"
    per_weekday = ", ".join(
        f"sum(if(weekday(pu_date) = {day}, {long_term}, 0))" for day in range(7)
    )
    return aliased_columns(
        level=f"sum(n_pickups * pow(0.5, weeks_ago / {double(half_life)}))",
        habit=f"sum({long_term})",
        rhythm=f"array({per_weekday})",
    )
