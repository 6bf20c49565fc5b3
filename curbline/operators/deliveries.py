"""Feed quality metrics: late-arriving rows, vendor gaps, rejected rows and distribution drift."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from curbline.distributed import quantiles
from curbline.distributed.lookups import materialize_lookup
from curbline.distributed.scratch import checkpoint
from curbline.functions import clock
from curbline.functions.sql import column_map, identifier, aliased_columns
from curbline.operators.cleaning import add_failed_rule
from curbline.operators.decoding import add_label
from curbline.operators.filters import keep_pickup_year
from curbline.schemas import DROPOFF, PICKUP
from curbline.settings import Rules
from curbline.sources.codes import CodeLists

DRIFT_MEASURES = ("trip_distance", "fare_amount", "trip_dur_minute")


def file_time_profile(raw: DataFrame) -> DataFrame:
    """Return each monthly file's time range and pickup counts before, in and after its month."""
    pickup_month = f"trunc(date({PICKUP}), 'MM')"
    file_month = "trunc(file_month, 'MM')"
    return raw.groupBy("file_month").agg(
        *aliased_columns(
            n_rows="count(*)",
            n_before=f"count_if({pickup_month} < {file_month})",
            n_within=f"count_if({pickup_month} = {file_month})",
            n_after=f"count_if({pickup_month} > {file_month})",
            n_no_pickup=f"count_if({PICKUP} IS NULL)",
            first_pickup=f"min({PICKUP})",
            last_pickup=f"max({PICKUP})",
            first_dropoff=f"min({DROPOFF})",
            last_dropoff=f"max({DROPOFF})",
        )
    )


def quality_counts(
    raw: DataFrame, codes: CodeLists, rules: Rules = Rules()
) -> DataFrame:
    """Count rows by file month, vendor and ``outcome`` (``kept`` or the first failed rule)."""
    return (
        add_failed_rule(raw, codes, rules)
        .groupBy(
            "file_month",
            "vendorid",
            *aliased_columns(outcome="coalesce(rule_name, 'kept')"),
        )
        .agg(*aliased_columns(n_rows="count(*)"))
    )


def vendor_feed_gaps(
    raw: DataFrame,
    vendor_codes: DataFrame,
    year: int = Rules.year,
    max_gap_seconds: int = 4 * 3600,
) -> DataFrame:
    """Find gaps longer than ``max_gap_seconds`` between a known vendor's consecutive pickups.

    ``n_null_vendor`` counts null-vendor pickups strictly inside a gap, which may be the missing
    records. Pickups are bucketed into slots of ``max_gap_seconds``. No gap fits inside one slot, so
    only each slot's first and last pickup are sorted, and null-vendor pickups are matched to gaps
    with an equi-join on the slot.
    """
    pickups = (
        keep_pickup_year(raw, year)
        .selectExpr("vendorid", f"{clock.to_seconds(PICKUP)} AS second")
        .withColumns(column_map(slot=clock.time_slot("second", max_gap_seconds)))
    )
    gaps = checkpoint(
        pickups.groupBy("vendorid", "slot")
        .agg(*aliased_columns(until="min(second)", last="max(second)"))
        .transform(add_label, vendor_codes, "vendor", "inner")
        .withColumns(
            column_map(since="lag(last) OVER (PARTITION BY vendor ORDER BY slot)")
        )
        .select("vendor", "since", "until")
        .filter(f"until - since > {max_gap_seconds:d}")
    )
    return _count_pickups_in_gaps(
        gaps, pickups.filter("vendorid IS NULL"), max_gap_seconds
    ).selectExpr(
        "vendor",
        f"{clock.from_seconds('since')} AS gap_start",
        f"{clock.from_seconds('until')} AS gap_end",
        "until - since AS gap_seconds",
        "n_inside AS n_null_vendor",
    )


def monthly_distribution_drift(
    clean: DataFrame, measures: Sequence[str] = DRIFT_MEASURES
) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance between consecutive file months per measure.

    Requires ``file_month``. Trips are scanned once to build a histogram per month and measure.
    """
    measure_exprs = {name: identifier(name) for name in measures}
    histograms = checkpoint(
        quantiles.histograms(clean, ["file_month"], measure_exprs, "measure")
    )
    group_keys = ["file_month", "measure", "previous_month"]
    # An unpartitioned window is safe here because there is only one row per file month.
    month_pairs = (
        histograms.select("file_month")
        .distinct()
        .selectExpr(
            "file_month", "lag(file_month) OVER (ORDER BY file_month) AS previous_month"
        )
        .filter("previous_month IS NOT NULL")
        .selectExpr("*", "explode(array(file_month, previous_month)) AS member")
    )
    paired_counts = (
        histograms.withColumnRenamed("file_month", "member")
        .join(materialize_lookup(month_pairs), "member")
        .groupBy(*group_keys, "value")
        .agg(
            *aliased_columns(
                now="sum(if(member = file_month, n, 0))",
                before="sum(if(member = previous_month, n, 0))",
            )
        )
    )
    metrics = aliased_columns(
        n_trips="sum(now)",
        n_previous="sum(before)",
        drift="max(abs(try_divide(running_now, total_now)"
        " - try_divide(running_before, total_before)))",
    )
    return (
        quantiles.add_cumulative_counts(paired_counts, group_keys, ["now", "before"])
        .groupBy(*group_keys)
        .agg(*metrics)
    )


def _count_pickups_in_gaps(
    gaps: DataFrame, pickups: DataFrame, slot_seconds: int
) -> DataFrame:
    """Add ``n_inside``, the number of pickups strictly between ``since`` and ``until``."""
    first_slot, last_slot = (
        clock.time_slot(bound, slot_seconds) for bound in ("since", "until")
    )
    gap_slots = gaps.selectExpr(
        "*", f"explode(sequence({first_slot}, {last_slot})) AS slot"
    )
    return (
        gap_slots.join(pickups.groupBy("slot", "second").count(), "slot", "left")
        .groupBy(*gaps.columns)
        .agg(
            *aliased_columns(
                n_inside="sum(if(since < second AND second < until, count, 0))"
            )
        )
    )
