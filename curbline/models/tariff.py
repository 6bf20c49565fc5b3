"""Tariff estimation from observed fares, which may differ from the tariff assumed in cleaning."""

from pyspark.sql import DataFrame

from curbline.functions.sql import column_map, aliased_columns

# Tolerance for floating-point error, relative to the variances.
_EPSILON = "1e-12"


def fit_tariff(clean: DataFrame, min_trips: int = 30) -> DataFrame:
    """Fit ``fare = base_fare + per_mile * miles + per_minute * minutes`` by least squares.

    Fits one model per vendor and trip type, excluding ``doubtful`` trips. The central moments are
    aggregated in a single pass, and the normal equations are solved in closed form. If miles and
    minutes are collinear or either is constant, the coefficients and ``rmse`` are null.
    """
    moments = (
        clean.filter("doubtful = 0")
        .selectExpr(
            "vendor",
            "trip",
            "trip_distance AS d",
            "trip_dur_minute AS m",
            "fare_amount f",
        )
        .groupBy("vendor", "trip")
        .agg(
            *aliased_columns(
                n_trips="count(*)", both_vary="min(d) < max(d) AND min(m) < max(m)"
            ),
            *aliased_columns(mean_d="avg(d)", mean_m="avg(m)", mean_f="avg(f)"),
            *aliased_columns(dd="var_pop(d)", mm="var_pop(m)", ff="var_pop(f)"),
            *aliased_columns(
                dm="covar_pop(d, m)", df="covar_pop(d, f)", mf="covar_pop(m, f)"
            ),
        )
        .filter(f"n_trips >= {min_trips:d}")
    )
    is_full_rank = f"both_vary AND dd * mm - dm * dm > {_EPSILON} * dd * mm"
    slopes = column_map(
        per_mile=f"if({is_full_rank}, (df * mm - mf * dm) / (dd * mm - dm * dm), NULL)",
        per_minute=f"if({is_full_rank}, (mf * dd - df * dm) / (dd * mm - dm * dm), NULL)",
    )
    residual_variance = "ff - per_mile * df - per_minute * mf"
    return moments.withColumns(slopes).selectExpr(
        "vendor",
        "trip",
        "n_trips",
        "mean_f - per_mile * mean_d - per_minute * mean_m AS base_fare",
        "per_mile",
        "per_minute",
        f"if({residual_variance} <= {_EPSILON} * ff, 0, sqrt({residual_variance})) AS rmse",
    )
