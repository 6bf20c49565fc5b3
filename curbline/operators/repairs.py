"""Repair or impute invalid trip values instead of dropping the rows."""

from pyspark.sql import DataFrame

from curbline.distributed import quantiles
from curbline.distributed.lookups import join_lookup
from curbline.distributed.scratch import checkpoint
from curbline.functions.sql import column_map, aliased_columns
from curbline.operators.features import repair_negative_amounts
from curbline.schemas import CHARGE_COLUMNS, ROUTE


def repair_all_charges(raw: DataFrame) -> DataFrame:
    """Replace negative charges and totals with their absolute values.

    Adds ``n_flipped``, the number of signs changed, and ``unexplained_cents``, the part of the
    total that the charges do not account for, such as a toll.
    """
    amount_cols = (*CHARGE_COLUMNS, "total_amount")
    n_flipped = " + ".join(f"if({name} < 0, 1, 0)" for name in amount_cols)
    remainder = " - ".join(
        ["total_amount", *(f"coalesce({name}, 0)" for name in CHARGE_COLUMNS)]
    )
    return (
        raw.withColumns(column_map(n_flipped=n_flipped))
        .transform(repair_negative_amounts, amount_cols)
        .withColumns(
            column_map(
                unexplained_cents=f"try_cast(rint(({remainder}) * 100) AS BIGINT)"
            )
        )
    )


def impute_trip_distance(
    raw: DataFrame, clean: DataFrame, min_donors: int = 5
) -> DataFrame:
    """Return the raw trips with a null or non-positive distance, along with an imputed distance.

    Uses the median distance of clean trips on the same route if there are at least ``min_donors``
    of them, and falls back to the median of all clean trips. Adds ``imputed_distance``, ``basis``
    and ``n_donors``.
    """
    counts = checkpoint(quantiles.histogram(clean, ROUTE, "trip_distance"))
    route_medians = quantiles.quantiles(
        counts.dropna(subset=list(ROUTE)), ROUTE, median=0.5
    )
    overall_median = (
        quantiles.quantiles(
            counts.groupBy("value").agg(*aliased_columns(n="sum(n)")), [], median=0.5
        )
        .selectExpr("struct(median, coalesce(n_values, 0) AS n_values)")
        .scalar()
    )
    imputation_cols = aliased_columns(
        imputed_distance="coalesce(median, overall.median)",
        basis="if(median IS NULL, 'overall', 'route')",
        n_donors="coalesce(n_values, overall.n_values)",
    )
    return (
        raw.filter("trip_distance IS NULL OR trip_distance <= 0")
        .transform(
            join_lookup,
            route_medians.filter(f"n_values >= {min_donors:d}"),
            ROUTE,
            "left",
        )
        .withColumn("overall", overall_median)
        .select(*raw.columns, *imputation_cols)
    )
