"""Zone clustering by hourly pickup distribution."""

from pyspark.sql import DataFrame

from curbline.distributed.clustering import k_means
from curbline.distributed.scratch import checkpoint
from curbline.functions.sql import aliased_columns

_HOURS = range(24)


def hourly_profiles(clean: DataFrame, min_pickups: int = 30) -> DataFrame:
    """Return ``n_pickups`` and 24 hourly shares (``profile``) for zones meeting ``min_pickups``."""
    shares = ", ".join(
        f"sum(if(pu_hour = {hour}, count, 0)) / sum(count)" for hour in _HOURS
    )
    return (
        clean.dropna(subset="pulocationid")
        .groupBy("pulocationid", "pu_hour")
        .count()
        .groupBy("pulocationid")
        .agg(*aliased_columns(n_pickups="sum(count)", profile=f"array({shares})"))
        .filter(f"n_pickups >= {min_pickups:d}")
    )


def cluster_zone_profiles(
    clean: DataFrame, n_clusters: int = 4, min_pickups: int = 30, restarts: int = 5
) -> DataFrame:
    """Return each zone's ``cluster`` and ``centre_distance`` from the best k-means restart."""
    profiles = checkpoint(hourly_profiles(clean, min_pickups))
    return k_means(profiles, "profile", n_clusters, restarts).drop("profile")
