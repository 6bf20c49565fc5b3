"""Trip speed and duration statistics, and outlier detection."""

from pyspark.sql import DataFrame

from curbline.distributed import quantiles
from curbline.distributed.clipping import sigma_clip
from curbline.distributed.lookups import join_lookup
from curbline.distributed.scratch import checkpoint
from curbline.functions import clock
from curbline.functions.sql import double, aliased_columns
from curbline.schemas import ROUTE


def speed_by_day_hour(clean: DataFrame) -> DataFrame:
    """Compute trip count, doubtful trip count and median speed per pickup weekday and hour.

    The median excludes doubtful trips. Requires ``avg_velocity`` and ``doubtful``.
    """
    keys = ["pu_day", "pu_hour"]
    counts = checkpoint(
        clean.groupBy(
            *keys, *aliased_columns(value="if(doubtful = 0, avg_velocity, 0)")
        ).agg(
            *aliased_columns(
                n="count_if(doubtful = 0)", n_doubtful="count_if(doubtful = 1)"
            )
        )
    )
    aggregates = aliased_columns(
        n_trips="sum(n + n_doubtful)",
        n_doubtful="sum(n_doubtful)",
        median_mph=f"if(sum(n) > 0, {quantiles.interpolated_quantile(0.5)}, NULL)",
    )
    return quantiles.add_cumulative_counts(counts, keys).groupBy(*keys).agg(*aggregates)


def clipped_speed_bounds(clean: DataFrame, n_stddevs: float = 3) -> DataFrame:
    """Compute speed statistics per pickup hour after sigma clipping. Requires ``avg_velocity``."""
    counts = quantiles.histogram(clean, ["pu_hour"], "avg_velocity")
    return sigma_clip(counts, "pu_hour", n_stddevs).toDF(
        "pu_hour", "n_trips", "n_kept", "mean_mph", "stddev_mph", "min_mph", "max_mph"
    )


def route_duration_outliers(
    clean: DataFrame, min_trips: int = 10, iqr_multiplier: float = 3
) -> DataFrame:
    """Return trips with a duration over ``iqr_multiplier`` IQRs outside their route's quartiles.

    Adds ``q1`` and ``q3``. Requires ``trip_dur_second``. Routes with fewer than ``min_trips`` trips
    are skipped.
    """
    counts = quantiles.histogram(
        clean.dropna(subset=list(ROUTE)), ROUTE, "trip_dur_second"
    )
    route_quartiles = quantiles.quantiles(counts, ROUTE, q1=0.25, q3=0.75).filter(
        f"n_values >= {min_trips:d}"
    )
    margin = f"{double(iqr_multiplier)} * (q3 - q1)"
    return join_lookup(clean, route_quartiles.drop("n_values"), ROUTE).filter(
        f"trip_dur_second < q1 - {margin} OR trip_dur_second > q3 + {margin}"
    )


def approx_duration_percentiles(clean: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate p50, p90 and p99 duration in seconds per pickup zone, by month and for ``all``.

    Requires ``trip_dur_second``. Each percentile is an observed duration with a relative rank error
    of at most about ``1 / accuracy``. Only fixed-size sketches are shuffled.
    """
    percentiles = (
        f"percentile_approx(trip_dur_second, array(0.5, 0.9, 0.99), {accuracy:d})"
    )
    month = clock.month_label("year_month div 100", "year_month % 100")
    return (
        clean.filter("pulocationid IS NOT NULL")
        .selectExpr("*", "explode(array(pu_year * 100 + pu_month, NULL)) AS year_month")
        .groupBy("pulocationid", "year_month")
        .agg(*aliased_columns(n_trips="count(*)", p=percentiles))
        .select(
            "pulocationid",
            *aliased_columns(
                period=f"if(year_month IS NULL, 'all', {month})", n_trips="n_trips"
            ),
            *aliased_columns(p50="p[0]", p90="p[1]", p99="p[2]"),
        )
    )
