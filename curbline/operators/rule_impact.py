"""Impact of the cleaning rules: rows dropped per rule, rule combination and threshold."""

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame

from curbline.functions import conditions, measures, money
from curbline.functions.sql import (
    all_of,
    inline_records,
    column_map,
    double,
    case_when,
    aliased_columns,
    string,
    string_array,
)
from curbline.operators.cleaning import first_failed_rule_expr
from curbline.operators.decoding import add_labels
from curbline.settings import Rules
from curbline.sources.codes import CodeLists


def cleaning_funnel(
    raw: DataFrame, codes: CodeLists, rules: Rules = Rules()
) -> DataFrame:
    """Count the input, dropped and output rows of each cleaning rule in a single pass."""
    checks = conditions.cleaning_rules(raw, rules)
    n_passed = f"coalesce({first_failed_rule_expr(checks)} - 1, {len(checks)})"
    pass_counts = (
        add_labels(raw, codes)
        .selectExpr(f"{n_passed} AS n_passed")
        .selectExpr(
            *(f"count_if(n_passed >= {n}) AS after_{n}" for n in range(len(checks) + 1))
        )
    )
    return pass_counts.selectExpr(
        inline_records(
            {
                "rule_no": n,
                "rule_name": string(name),
                "n_in": f"after_{n - 1}",
                "n_dropped": f"after_{n - 1} - after_{n}",
                "n_out": f"after_{n}",
            }
            for n, name in enumerate(checks, start=1)
        )
    )


def rule_failure_patterns(
    raw: DataFrame, codes: CodeLists, rules: Rules = Rules()
) -> DataFrame:
    """Aggregate row counts and amounts per combination of failed rules.

    Every rule is evaluated on every row, so a single-rule combination shows what relaxing only
    that rule would recover.
    """
    checks = conditions.cleaning_rules(raw, rules)
    failure_bitmask = " + ".join(
        f"if({check}, 0, {1 << bit})" for bit, check in enumerate(checks.values())
    )
    rule_names = string_array(checks)
    return (
        add_labels(raw, codes)
        .groupBy(*aliased_columns(failures=failure_bitmask))
        .agg(
            *aliased_columns(
                n_rows="count(*)", amount=money.sum_dollars("abs(total_amount)")
            )
        )
        .selectExpr(
            f"concat_ws(',', filter({rule_names}, (name, bit) -> bit_get(failures, bit) = 1))"
            " AS failed_rules",
            "bit_count(failures) AS n_rules",
            "n_rows",
            "amount",
        )
    )


def threshold_sensitivity(
    raw: DataFrame,
    codes: CodeLists,
    rules: Rules = Rules(),
    min_fares: Sequence[float] = (0, 2.5, 5),
    max_passengers: Sequence[int] = (4, 6),
    meter_miles: Sequence[int] = (10, 20, 40),
    min_minutes: Sequence[int] = (1, 2, 5),
) -> DataFrame:
    """Compute the trips and income that cleaning would retain for each combination of thresholds.

    Trips are aggregated once, grouped by the thresholds they meet. Only that small aggregate is
    evaluated against the combinations, so a finer grid adds very little cost.
    """
    # One predicate per threshold and candidate value. Each result is stored in a flag column.
    predicates = {
        "min_fare": {double(x): conditions.fare_at_least(x) for x in min_fares},
        "max_passengers": {
            f"{x:d}": conditions.valid_passenger_count(x) for x in max_passengers
        },
        "meter_miles": {
            f"{x:d}": conditions.not_under_metered(x, rules.tariff) for x in meter_miles
        },
        "min_minutes": {
            f"{x:d}": conditions.duration_at_least(raw, x) for x in min_minutes
        },
    }
    flag_cols = {
        (name, x): f"meets_{name}_{i}"
        for name in predicates
        for i, x in enumerate(predicates[name])
    }
    grid = [
        dict(zip(predicates, combination))
        for combination in itertools.product(*predicates.values())
    ]

    base_checks = conditions.value_rules(raw, rules)
    totals = (
        add_labels(
            raw.filter(all_of(base_checks["dropoff_year"], base_checks["distance"])),
            codes,
            "inner",
        )
        .groupBy(
            *aliased_columns(
                **{flag: predicates[name][x] for (name, x), flag in flag_cols.items()}
            )
        )
        .agg(*aliased_columns(n="count(*)", cents=money.sum_cents("abs(total_amount)")))
    )
    grid_results = inline_records(
        {**c, "kept": all_of(*(flag_cols[item] for item in c.items()))} for c in grid
    )
    default_rows = raw.sparkSession.sql(f"SELECT {inline_records(grid)}, 0L AS n")
    return (
        totals.selectExpr(grid_results, "n", "cents")
        .filter("kept")
        .unionByName(default_rows, allowMissingColumns=True)
        .groupBy(*predicates)
        .agg(
            *aliased_columns(
                n_trips="sum(n)", income=money.cents_to_dollars("sum(cents)")
            )
        )
    )


def metered_fare_gap(
    raw: DataFrame,
    rules: Rules = Rules(),
    bands: Sequence[int] = (0, 1, 2, 5, 10, 20, 40),
) -> DataFrame:
    """Report trips below the metered fare and their ``shortfall`` by rate code and distance band."""
    distance_band = case_when(
        (f"trip_distance > {x:d}", str(x)) for x in sorted(bands)[::-1]
    )
    return (
        raw.filter(conditions.cumulative_rule_conditions(raw, rules)["distance"])
        .withColumns(
            column_map(gap=f"{measures.metered_fare(rules.tariff)} - abs(fare_amount)")
        )
        .groupBy("ratecodeid", *aliased_columns(over_miles=distance_band))
        .agg(
            *aliased_columns(
                n_trips="count(*)",
                n_below="count_if(gap > 0)",
                shortfall=money.sum_dollars("greatest(gap, 0)"),
            )
        )
    )
