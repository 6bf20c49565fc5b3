"""Data quality audits that flag rows for review before a cleaning rule drops or repairs them.

Audits follow the cleaning order, and each applies only to rows that pass the preceding rules.
An audit is not the complement of its rule: a rule can drop nulls that the audit does not flag.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from curbline.functions import clock, conditions, measures
from curbline.functions.sql import (
    all_of,
    inline_records,
    column_map,
    double,
    identifier,
    string,
)
from curbline.operators import features
from curbline.operators.profiling import preview
from curbline.settings import Rules


def audit_conditions(raw: DataFrame, rules: Rules = Rules()) -> dict[str, str]:
    """Return the SQL predicate that flags raw rows for each audit, in cleaning order."""
    pickup, dropoff = measures.trip_times(raw)
    minutes = measures.trip_minutes(raw)
    cumulative_conditions = conditions.cumulative_rule_conditions(raw, rules)

    def after(rule: str, predicate: str) -> str:
        return all_of(cumulative_conditions[rule], predicate)

    return {
        "null_vendor": "vendorid IS NULL",
        "dropoff_before": after(
            "null_vendor", f"{dropoff} < {clock.year_start(rules.year)}"
        ),
        "dropoff_after": after(
            "null_vendor", f"{dropoff} >= {clock.year_start(rules.year + 1)}"
        ),
        "year_straddlers": after("dropoff_year", clock.in_year(pickup, rules.year - 1)),
        "negative_amounts": after(
            "dropoff_year", "fare_amount < 0 AND total_amount < 0"
        ),
        "nonpositive_distance": after("min_fare", "trip_distance <= 0"),
        "under_metered": after(
            "distance", measures.under_metered(rules.meter_miles, rules.tariff)
        ),
        "passenger_count": after(
            "under_metered",
            f"passenger_count = 0 OR passenger_count > {rules.max_passengers:d}",
        ),
        "short_duration": after(
            "passengers", f"{minutes} < {double(rules.min_minutes)}"
        ),
        "overspeed": after(
            "duration", f"{measures.speed(minutes)} > {double(rules.max_mph)}"
        ),
    }


def audit_counts(raw: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Count flagged rows (``n_rows``) per ``audit`` in a single pass, including zero counts."""
    audits = audit_conditions(raw, rules)
    counts = raw.selectExpr(
        *(f"count_if({cond}) AS n_{name}" for name, cond in audits.items())
    )
    return counts.selectExpr(
        inline_records({"audit": string(a), "n_rows": f"n_{a}"} for a in audits)
    )


def filter_flagged_rows(
    raw: DataFrame, audits: Sequence[str], rules: Rules = Rules()
) -> DataFrame:
    """Return the rows flagged by any of the given audits, unchanged."""
    predicates = audit_conditions(raw, rules)
    return raw.filter(" OR ".join(f"({predicates[name]})" for name in audits))


def explode_audit_failures(raw: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Return each row, unchanged, once per ``audit`` that flags it. No row ID is required."""
    predicates = audit_conditions(raw, rules)
    failures = ", ".join(
        f"if({cond}, {string(name)}, NULL)" for name, cond in predicates.items()
    )
    return raw.selectExpr(f"explode(array({failures})) AS audit", "*").filter(
        "audit IS NOT NULL"
    )


def preview_suspects(flagged: DataFrame, size: int = 20) -> DataFrame:
    """Deterministically sample up to ``size`` rows per audit of :func:`explode_audit_failures`."""
    row_hash = f"xxhash64({', '.join(map(identifier, flagged.columns))})"
    return _limit_rows_per_audit(flagged, row_hash, size).drop("row_no")


def preview_audit_rows(
    raw: DataFrame, rules: Rules = Rules(), size: int = 20
) -> DataFrame:
    """Return the first rows by ``trip_id`` for each audit and the whole table (audit ``all``)."""
    raw_preview = preview(raw, size, ["trip_id"]).selectExpr("'all' AS audit", "*")
    return _limit_rows_per_audit(
        raw_preview.unionByName(explode_audit_failures(raw, rules)), "trip_id", size
    )


def audit_null_vendor(raw: DataFrame) -> DataFrame:
    """Return trips with a null ``vendorid``."""
    return filter_flagged_rows(raw, ["null_vendor"])


def audit_dropoff_before(raw: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Return trips that ended before ``rules.year``."""
    return filter_flagged_rows(raw, ["dropoff_before"], rules)


def audit_dropoff_after(raw: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Return trips that ended after ``rules.year``."""
    return filter_flagged_rows(raw, ["dropoff_after"], rules)


def audit_dropoff_outside_year(raw: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Return trips that ended before or after ``rules.year``, with ``do_year`` and ``side``."""
    _, dropoff = measures.trip_times(raw)
    side = f"if(year({dropoff}) < {rules.year:d}, 'before', 'after')"
    flagged = filter_flagged_rows(raw, ["dropoff_before", "dropoff_after"], rules)
    return flagged.withColumns(column_map(do_year=f"year({dropoff})", side=side))


def audit_cross_year_trips(raw: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Return trips that ended in ``rules.year`` but began the year before, with ``pu_year``."""
    pickup, _ = measures.trip_times(raw)
    flagged = filter_flagged_rows(raw, ["year_straddlers"], rules)
    return flagged.withColumns(column_map(pu_year=f"year({pickup})"))


def audit_negative_amounts(raw: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Return trips whose fare and total are both negative, keeping the original signs."""
    return filter_flagged_rows(raw, ["negative_amounts"], rules)


def audit_nonpositive_distance(raw: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Return charged trips with distance <= 0. This and later audits repair negative amounts."""
    return _get_repaired_suspect_rows(raw, "nonpositive_distance", rules)


def audit_under_metered(raw: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Return long trips that cost less than their ``metered_fare``, with a ``removed`` flag."""
    return (
        _get_repaired_suspect_rows(raw, "under_metered", rules)
        .transform(features.add_metered_fare, rules.tariff)
        .withColumns(column_map(removed="total_amount IS NOT NULL"))
    )


def audit_passenger_count(raw: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Return trips with zero passengers or more than ``rules.max_passengers``."""
    return _get_repaired_suspect_rows(raw, "passenger_count", rules)


def audit_short_duration(raw: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Return trips whose duration is too short or negative, adding it in seconds and minutes."""
    return (
        _get_repaired_suspect_rows(raw, "short_duration", rules)
        .transform(features.add_duration_seconds)
        .transform(features.add_duration_minutes)
    )


def audit_overspeed(raw: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Return trips that pass the filters but exceed ``rules.max_mph``, with minutes and speed."""
    return (
        _get_repaired_suspect_rows(raw, "overspeed", rules)
        .transform(features.add_duration_minutes)
        .transform(features.add_avg_velocity)
    )


def _get_repaired_suspect_rows(raw: DataFrame, audit: str, rules: Rules) -> DataFrame:
    return features.repair_negative_amounts(filter_flagged_rows(raw, [audit], rules))


def _limit_rows_per_audit(rows: DataFrame, order: str, size: int) -> DataFrame:
    # Spark applies a limit on row_number in each map task, so few rows reach the shuffle.
    row_no = f"row_number() OVER (PARTITION BY audit ORDER BY {order})"
    return rows.withColumns(column_map(row_no=row_no)).filter(f"row_no <= {size:d}")
